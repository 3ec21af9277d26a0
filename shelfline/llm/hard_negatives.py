"""Hard negatives: vectors of another label that score nearly as well as a positive.

Anchors are taken in blocks of a fixed size.  Every task scores its vectors
against a block and keeps only the few that can still be chosen.  What is
left is shuffled once by anchor and sorted by falling score within each
partition.  One pass over the sorted rows then opens a window at every
positive and fills it with the negatives that follow, without ever holding an
anchor's rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.text import stored
from shelfline.session import fresh_dir
from shelfline.sources.sinks import write_table

ANCHORS_AT_ONCE = 4096
ANCHORS_IN_MATRIX = 512
ROWS_IN_MATRIX = 512
LARGEST_SCORE = 2.0**53  # scores are exact up to here and are cut off beyond

Pairs = np.ndarray  # columns: anchor, score, vec_id
PAIRS = "anchor int, score long, vec_id long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Windows:
    """For each anchor (rows) the ranges of scores from which the first ``count`` vectors are sought.

    Either vectors of the anchor's label are sought, or those of others."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool
    count: int
    lowest: np.ndarray
    highest: np.ndarray
    found: Pairs = field(default_factory=lambda: np.zeros((0, 3), np.int64))

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score some vectors and keep those that are among the first of a window so far."""
        new = []
        for at in range(0, len(self.ids), ANCHORS_IN_MATRIX):
            some = slice(at, at + ANCHORS_IN_MATRIX)
            scores = np.clip(self.vectors[some] @ vectors.T, -LARGEST_SCORE, LARGEST_SCORE)
            sought = (self.labels[some, None] == labels) == self.same_label
            sought &= self.ids[some, None] != ids
            inside = np.zeros_like(sought)
            for low, high in zip(self.least()[some].T, self.highest[some].T, strict=True):
                inside |= (scores >= low[:, None]) & (scores <= high[:, None])
            anchor, row = np.nonzero(sought & inside)
            new.append(np.stack([anchor + at, scores[anchor, row].astype(np.int64), ids[row]], 1))
        self.found = self.first(np.concatenate([self.found, *new]))

    def least(self) -> np.ndarray:
        """The least score that can still enter each window."""
        return np.maximum(self.lowest, self.last) if len(self.found) else self.lowest

    def first(self, pairs: Pairs) -> Pairs:
        """The pairs that are among the first ``count`` of a window, by falling score, then id."""
        pairs = pairs[np.lexsort((pairs[:, 2], -pairs[:, 1], pairs[:, 0]))]
        anchors, scores = pairs[:, 0], pairs[:, 1]
        kept = np.zeros(len(pairs), bool)
        self.last = np.full(self.lowest.shape, -np.inf)
        for window in range(self.lowest.shape[1]):
            at = np.flatnonzero((scores >= self.lowest[anchors, window]) & (scores <= self.highest[anchors, window]))
            place = np.arange(len(at)) - np.searchsorted(anchors[at], anchors[at])
            kept[at[place < self.count]] = True
            full = at[place == self.count - 1]
            self.last[anchors[full], window] = scores[full]
        return pairs[kept]


def matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """One row for each list, cut or filled with zeros to ``width``."""
    starts, lengths = lists.offsets.to_numpy()[:-1], lists.value_lengths().to_numpy()
    values = np.append(lists.values.to_numpy(), 0.0)
    columns = np.arange(width)
    return np.where(columns < lengths[:, None], values[np.minimum(starts[:, None] + columns, len(values) - 1)], 0.0)


def scored(vectors: DataFrame, scale: float, windows: Windows) -> DataFrame:
    """The pairs of an anchor and a vector that are among the first of a window within their task."""
    sought = vectors.sparkSession.sparkContext.broadcast(windows)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = sought.value
        state = Windows(state.ids, state.labels, state.vectors, state.same_label, state.count, state.lowest, state.highest)
        for batch in batches:
            for at in range(0, len(batch), ROWS_IN_MATRIX):
                rows = batch.slice(at, ROWS_IN_MATRIX)
                values = np.floor(scale * matrix(rows["vector"], state.vectors.shape[1]))
                state.add(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), values)
        yield pa.record_batch({"anchor": pa.array(state.found[:, 0], pa.int32()), "score": pa.array(state.found[:, 1]),
                               "vec_id": pa.array(state.found[:, 2])})

    return vectors.mapInArrow(of_batches, PAIRS)


def filled_windows(pairs: DataFrame, ids: np.ndarray, negatives: int, low: int, high: int) -> DataFrame:
    """The negatives of every positive, from pairs sorted by anchor, falling score, positives first, and id."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []  # a window: id and score of its positive, negatives so far
        for batch in batches:
            found = []
            for anchor, score, vec_id, positive in zip(*(batch[name].to_pylist() for name in ("anchor", "score", "vec_id", "positive")),
                                                       strict=True):
                if anchor != current:
                    current, windows = anchor, []
                if positive:
                    windows.append([vec_id, score, 0])
                    continue
                for window in windows:
                    positive_id, positive_score, filled = window
                    if filled < negatives and low * positive_score <= 100 * score <= high * positive_score:
                        window[2] += 1
                        found.append((int(ids[anchor]), positive_id, window[2], vec_id, positive_score, score))
            columns = zip(*found, strict=True) if found else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)],
                                  names=[part.split()[0] for part in FOUND.split(", ")])

    return pairs.mapInArrow(of_batches, FOUND)


def mine(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         scale: float = 256.0) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` that fulfil the condition ``is_anchor``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``.  A score is the
    product of two vectors whose components were multiplied by ``scale`` and
    rounded down, so it is a whole number and the same on every machine.  An
    anchor's positives are the first ``positives`` rows of its label; for each
    of them the first ``negatives`` rows of other labels are returned whose
    score is ``low`` to ``high`` percent of the positive's.  First means by
    falling score, then by id.

    Rows without a label, an id or a vector, or with a component that is null
    or not finite, take no part.  Rows with the anchor's own id are never its
    partners; other repeated rows count each time.  A shorter vector is filled
    with zeros and a longer one cut to the longest anchor's length.  Scores
    beyond 2^53 count as 2^53."""
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                            F.col("vector").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: F.abs(x) < F.lit(float("inf"))))
    anchors = stored(usable.where(is_anchor).withColumn("at", F.monotonically_increasing_id()), "anchors")
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    out = fresh_dir(spark, "hard_negatives")
    write_table(spark.createDataFrame([], FOUND), out)
    for block in range(blocks):
        rows = anchors.where(F.pmod(F.xxhash64("at"), F.lit(blocks)) == block).drop("at").toArrow().combine_chunks()
        if not len(rows):
            continue
        lists = rows["vector"].chunk(0)
        queries = (rows["vec_id"].to_numpy(), rows["label"].to_numpy(),
                   np.floor(scale * matrix(lists, max(lists.value_lengths().to_pylist()))))
        any_score = np.full((len(rows), 1), np.inf)
        nearest = scored(usable, scale, Windows(*queries, True, positives, -any_score, any_score))
        order = Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id")
        chosen = stored(nearest.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < positives), "positives")
        of_anchor = chosen.toArrow()
        at = of_anchor["anchor"].to_numpy(), of_anchor["place"].to_numpy()
        lowest, highest = np.full((len(rows), positives), np.inf), np.full((len(rows), positives), -np.inf)
        lowest[at], highest[at] = -(-low * of_anchor["score"].to_numpy() // 100), high * of_anchor["score"].to_numpy() // 100
        others = scored(usable, scale, Windows(*queries, False, negatives, lowest, highest))
        pairs = chosen.drop("place").withColumn("positive", F.lit(True)).unionByName(others.withColumn("positive", F.lit(False)))
        # One shuffle with the sort inside it: the anchor decides the partition, the whole key the order.
        in_order = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), F.desc("positive"), "vec_id")
        write_table(filled_windows(in_order, queries[0], negatives, low, high), out, mode="append")
    return spark.read.schema(FOUND).parquet(out)
