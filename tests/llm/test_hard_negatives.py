"""Hard negatives against a brute-force search.  All vectors are made up for the test."""

import math
import random

import pytest

from shelfline.llm import hard_negatives


def brute_force(rows, is_anchor, positives, negatives):
    """The definition, read off row by row: score everything, sort everything."""
    whole = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
             if i is not None and label is not None and vector is not None
             and all(x is not None and math.isfinite(x) for x in vector)]
    found = []
    for anchor, label, vector in whole:
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(map(int.__mul__, vector, other)), i, other_label == label) for i, other_label, other in whole if i != anchor)
        for positive, i, _ in [pair for pair in scores if pair[2]][:positives]:
            near = [(-s, j) for s, j, same in scores if not same and 30 * -positive <= 100 * -s <= 90 * -positive][:negatives]
            found += [(anchor, i, rank, j, -positive, s) for rank, (s, j) in enumerate(near, 1)]
    return sorted(found)


def made_up(n: int, size: int, seed: int = 3):
    """Vectors that share a direction, so that scores lie close together, with ties and unusable rows."""
    draw = random.Random(seed)
    rows = [(i, draw.randrange(4), [draw.gauss(0.3, 0.3) for _ in range(size)]) for i in range(n)]
    rows += [(n + i, draw.randrange(4), rows[i % 9][2]) for i in range(60)]  # copies under other labels
    rows += [(900, None, rows[0][2]), (910, 1, None), (920, 1, [math.nan] * size), (930, 2, [math.inf] * size),
             (940, 2, [None] * size), (950, 3, [0.0] * size), (None, 3, rows[1][2]), (960, 1, [-1.0] * size)]
    return rows


@pytest.mark.parametrize("anchors_at_once", [4096, 7])
def test_equals_brute_force(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", anchors_at_once)
    rows = made_up(300, 6)
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>").repartition(5)
    found = hard_negatives.mine(vectors, "vec_id % 10 = 0", positives=5, negatives=10)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 10 == 0, 5, 10)


def test_repeated_rows_count_each_time_and_are_never_their_own_partners(spark):
    near, far = [1.0, 0.0], [0.5, 0.0]
    rows = [(0, 1, near), (0, 1, near), (1, 1, near), (2, 2, far), (2, 2, far)]
    found = hard_negatives.mine(spark.createDataFrame(rows, "vec_id long, label int, vector array<double>"), "vec_id = 0")
    # Both rows of the anchor find the one other positive, and each of them the repeated negative twice.
    assert sorted((row["positive_id"], row["rank"], row["negative_id"]) for row in found.collect()) == [(1, 1, 2)] * 2 + [(1, 2, 2)] * 2


def test_tables_without_anchors_or_partners(spark):
    schema = "vec_id long, label int, vector array<double>, anchor_id string, score int"
    one = spark.createDataFrame([(0, 1, [1.0], "x", 1)], schema)
    for vectors in (one.limit(0), one, one.withColumn("vec_id", one["vec_id"] + 1)):
        found = hard_negatives.mine(vectors, "vec_id = 0")
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert found.count() == 0
