"""tripwire: rule-driven alerting on device telemetry, built on Spark DataFrames.

Devices report readings; threshold rules per device type arrive as a changelog.
Each reading is judged by the rule in force for its device type when it arrived
(an as-of join), readings that break their rule are emitted unchanged as alerts,
and each device's last recorded reading is kept as a queryable JSON state table.
The same DataFrame logic serves batch replays over landed tables, message
tables shaped like Kafka consumer rows, and checkpointed Structured Streaming.
"""

__version__ = "0.1.0"
