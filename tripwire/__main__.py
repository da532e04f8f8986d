"""Command line: run a query or a job of the alerting library.

    python -m tripwire query alerting.alerts --data /landing --out /out/alerts
    python -m tripwire replay --data /landing --out /out/replay
    python -m tripwire increment --data /landing --store /out/state [--upto SEQ]
    python -m tripwire messages --data /landing --out /out/messages
    python -m tripwire stream --readings /in/readings --rules /in/rules --store /out/s --checkpoints /ckpt [--available-now]
    python -m tripwire live --brokers host:9092 --store /out/live --checkpoints /ckpt/live

Settings such as the master and `spark.checkpoint.dir` come from spark-submit
or `--conf key=value`.
"""

from __future__ import annotations

import argparse
import importlib

from tripwire.schemas import ALERT_TOPIC, READING_TOPIC, RULE_TOPIC
from tripwire.session import build_session


def _session(args):
    overrides = dict(item.split("=", 1) for item in args.conf)
    return build_session(app_name=f"tripwire-{args.command}", **overrides)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripwire", description=__doc__.split("\n\n")[0])
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run a named query (module.function under tripwire.plans) and write it")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)

    r = sub.add_parser("replay", help="batch replay: alerts, device state and quarantine")
    r.add_argument("--data", required=True)
    r.add_argument("--out", required=True)

    i = sub.add_parser("increment", help="process records after the last saved position")
    i.add_argument("--data", required=True)
    i.add_argument("--store", required=True)
    i.add_argument("--upto", type=int)
    i.add_argument("--run-id", type=int)

    m = sub.add_parser("messages", help="the whole job over topic rows in batch")
    m.add_argument("--data", required=True)
    m.add_argument("--out", required=True)

    s = sub.add_parser("stream", help="the streaming alert job over landed reading and rule files")
    s.add_argument("--readings", required=True)
    s.add_argument("--rules", required=True)
    s.add_argument("--store", required=True)
    s.add_argument("--checkpoints", required=True)
    s.add_argument("--max-files", type=int, default=100, help="reading files per micro-batch")
    s.add_argument("--available-now", action="store_true")

    t = sub.add_parser("live", help="the streaming alert job over the reading and rule topics")
    t.add_argument("--brokers", help="Kafka bootstrap servers; without them give both folders")
    t.add_argument("--reading-folder", help="Parquet folder with the rows of the reading topic")
    t.add_argument("--rule-folder", help="Parquet folder with the rows of the rule topic")
    t.add_argument("--reading-topic", default=READING_TOPIC)
    t.add_argument("--rule-topic", default=RULE_TOPIC)
    t.add_argument("--alert-topic", default=ALERT_TOPIC)
    t.add_argument("--store", required=True)
    t.add_argument("--checkpoints", required=True)
    t.add_argument("--max-offsets", type=int, default=5_000_000, help="reading messages per micro-batch from Kafka")
    t.add_argument("--max-files", type=int, default=100, help="reading files per micro-batch from a folder")
    t.add_argument("--available-now", action="store_true", help="process what is there, then stop")

    args = parser.parse_args(argv)
    spark = _session(args)

    if args.command == "query":
        module_name, func_name = args.name.rsplit(".", 1)
        query = getattr(importlib.import_module(f"tripwire.plans.{module_name}"), func_name)
        query(spark, args.data).write.mode("errorifexists").parquet(args.out)
    elif args.command == "replay":
        from tripwire.plans.jobs import replay_alert_job

        replay_alert_job(spark, args.data, out=args.out)
    elif args.command == "increment":
        from tripwire.plans.jobs import run_increment
        from tripwire.sources.store import committed_versions

        run_id = args.run_id if args.run_id is not None else len(committed_versions(spark, f"{args.store}/progress"))
        run_increment(spark, args.data, args.store, run_id, upto=args.upto)
    elif args.command == "messages":
        from tripwire.plans.messages import message_alert_job

        message_alert_job(spark, args.data, out=args.out)
    elif args.command == "stream":
        from tripwire.schemas import READING_SCHEMA, RULE_SCHEMA
        from tripwire.streaming.alert_job import start_alert_query, start_state_query

        readings = (
            spark.readStream.schema(READING_SCHEMA).option("maxFilesPerTrigger", args.max_files).parquet(args.readings)
        )
        rules = spark.readStream.schema(RULE_SCHEMA).parquet(args.rules)
        alerts = start_alert_query(
            readings, rules, args.store, f"{args.checkpoints}/alerts", available_now=args.available_now
        )
        if args.available_now:
            alerts.awaitTermination()
        state = start_state_query(
            spark, args.store, f"{args.checkpoints}/device_state", available_now=args.available_now
        )
        (state.awaitTermination() if args.available_now else spark.streams.awaitAnyTermination())
        if not args.available_now:
            alerts.awaitTermination()
    elif args.command == "live":
        from tripwire.streaming.topic_job import start_topic_job

        start_topic_job(
            spark, args.store, args.checkpoints, bootstrap_servers=args.brokers, reading_path=args.reading_folder,
            rule_path=args.rule_folder, reading_topic=args.reading_topic, rule_topic=args.rule_topic,
            alert_topic=args.alert_topic, max_offsets=args.max_offsets, max_files=args.max_files,
            available_now=args.available_now,
        )
        if not args.available_now:
            spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
