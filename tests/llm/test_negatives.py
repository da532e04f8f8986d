"""Hard negatives against a full comparison of all rows, with ties, odd vectors and repeated ids."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tripwire.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor_id string, score string"


def full_comparison(rows):
    """All pairs, for rows (vec_id, label, whole-number vector); anchors are ids divisible by 10."""
    found = []
    for anchor_id, label, vector in rows:
        if anchor_id % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), vec_id, other_label) for vec_id, other_label, other in rows)
        for score, positive_id, _ in [x for x in scores if x[2] == label and x[1] != anchor_id][:5]:
            fits = [x for x in scores if x[2] != label and -30 * score <= -100 * x[0] <= -90 * score]
            found += [(anchor_id, positive_id, rank, x[1], -score, -x[0]) for rank, x in enumerate(fits[:10], 1)]
    return found


@pytest.mark.parametrize("rows_per_block, anchors_per_block", [(150, 30), (10_000, 10_000)])
def test_matches_a_full_comparison(spark, rows_per_block, anchors_per_block):
    random.seed(2)
    # Few distinct components make many equal scores; some vectors are zero, so scores of 0 occur too.
    vectors = [[random.choice([-0.5, 0.0, 0.013, 0.4, 1.0]) for _ in range(4)] for _ in range(400)]
    labels = [random.choice([0, 0, 0, 1, 2, 3]) for _ in vectors]
    vectors[20], vectors[21], vectors[22] = [0.0] * 4, [0.0] * 4, [0.0] * 4
    labels[20] = labels[21] = 0
    rows = [(n, label, vector, "x", "x") for n, (label, vector) in enumerate(zip(labels, vectors))]
    odd = [
        (1000, 1, None, "x", "x"),
        (1010, None, [1.0] * 4, "x", "x"),
        (1020, 1, [1.0, None, 1.0, 1.0], "x", "x"),
        (1030, 1, [math.nan, 1.0, 1.0, 1.0], "x", "x"),
        (1040, 1, [math.inf, 1.0, 1.0, 1.0], "x", "x"),
        (1050, 1, [1e30, 1.0, 1.0, 1.0], "x", "x"),
        (1060, 1, [1.0], "x", "x"),
        (None, 1, [1.0] * 4, "x", "x"),
        rows[10],
        (30, 9, [1.0] * 4, "x", "x"),
    ]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = negatives.hard_negatives(
        table, F.col("vec_id") % 10 == 0, rows_per_block=rows_per_block, anchors_per_block=anchors_per_block
    )
    floats = {row.vec_id: row.embedding for row in table.limit(400).collect()}
    whole = [(n, label, [math.floor(x * 256) for x in floats[n]]) for n, label, *_ in rows]
    want = full_comparison(whole)
    assert any(row[4] == 0 for row in want)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_scores_beyond_doubles_stay_exact(spark):
    one, other = 2.0**20 + 2.0**-3, 2.0**20  # their products need more bits than a double has
    rows = [(0, 0, [one, 1.0]), (1, 0, [one, 1.0]), (2, 1, [other / 2, 0.0]), (3, 1, [other / 2, 1.0])]
    table = spark.createDataFrame([(*row, "x", "x") for row in rows], SCHEMA)
    found = sorted(map(tuple, negatives.hard_negatives(table, F.col("vec_id") == 0).collect()))
    assert found == full_comparison([(n, label, [math.floor(x * 256) for x in vector]) for n, label, vector in rows])
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
