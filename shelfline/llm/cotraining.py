"""A quality classifier from two views of a document, trained together.

One classifier sees the text: which words it has, how they are written and how
often they repeat.  The other sees only what is known of the document without
reading it: source, language and size.  In each round either one also learns from the documents of which
the other is sure.  In the end both are calibrated on the labelled documents
and combined.

Every fit is a logistic regression by Newton's method.  Each step is one pass
over the table of features that returns sums of a fixed size, so all labelled
and pseudo-labelled documents take part, however many there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from shelfline.llm.text import read, stored

ROUNDS = 2
SURE = 0.95
STEPS = 6
RIDGE = 1.0
SOURCE_BUCKETS = 8
LANGUAGE_BUCKETS = 4
WORD_BUCKETS = 64
WORD_WEIGHT = 8.0  # brings shares of words to the size of the other measures
MARKS = "#*$%&|<>!?"

View = np.ndarray


def text_view(text: str, compressor: ZstdCompressor) -> list[float]:
    """Measures of the text: how many words, how long, how varied, how written, and the share of each bucket of hashed words."""
    words, data = text.split(), text.encode()
    n, size, lines = max(len(words), 1), max(len(text), 1), text.count("\n")
    distinct = len(set(words)) / n
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    marks = sum(map(text.count, MARKS)) / n
    upper = sum(map(str.isupper, words)) / n
    buckets = np.fromiter(map(zlib.crc32, data.lower().split()), np.int64) % WORD_BUCKETS
    return [1.0, log1p(len(words)) / 5, size / n / 10, distinct, distinct ** 2, repeats, min(marks, 3.0), upper,
            text.count(".") / n, text.count(",") / n, len(compressor.compress(data)) / max(len(data), 100),
            log1p(lines) / 5, *(WORD_WEIGHT * np.bincount(buckets, minlength=WORD_BUCKETS) / n).tolist()]


def page_view(size: int, source: str | None, lang: str | None) -> list[float]:
    """What is known of the document without reading it."""
    view = [1.0, log1p(size) / 10]
    for value, buckets in ((source, SOURCE_BUCKETS), (lang, LANGUAGE_BUCKETS)):
        known = [0.0] * buckets
        if value is not None:
            known[zlib.crc32(value.encode()) % buckets] = 1.0
        view += known
    return view


def features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the two views of every document, as arrays."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = ZstdCompressor(level=1)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            pages = zip(map(len, texts), batch["source"].to_pylist(), batch["lang"].to_pylist(), strict=True)
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "words": pa.array([text_view(text, compressor) for text in texts], pa.list_(pa.float64())),
                "page": pa.array([page_view(*page) for page in pages], pa.list_(pa.float64()))})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       *[F.col(name).cast("string").alias(name) for name in ("text", "source", "lang")])
    return rows.mapInArrow(of_batches, "doc_id long, words array<double>, page array<double>")


def chance(view: View, weights: np.ndarray) -> np.ndarray:
    """The probability of good quality for each row of a view."""
    return 1 / (1 + np.exp(-np.clip(view @ weights, -30, 30)))


def fit(table: DataFrame, examples: Callable[[View, View, np.ndarray], tuple[View, np.ndarray]], width: int) -> np.ndarray:
    """Logistic regression weights over the rows that ``examples`` picks.

    ``examples`` turns the two views and the labels (NaN where unknown) of a
    batch into features and targets; rows with a NaN target are left out."""
    weights = np.zeros(width)

    def sums(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slope, curve = np.zeros(width), np.zeros((width, width))
            for batch in batches:
                if not len(batch):
                    continue
                view, target = examples(*views(batch))
                view, target = view[~np.isnan(target)], target[~np.isnan(target)]
                p = chance(view, weights)
                slope += view.T @ (target - p)
                curve += (view * (p * (1 - p))[:, None]).T @ view
            values = np.concatenate([slope, curve.ravel()])
            yield pa.record_batch({"at": pa.array(range(len(values)), pa.int32()), "value": pa.array(values)})
        return of_batches

    for _ in range(STEPS):
        found = table.mapInArrow(sums(weights), "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
        total = np.zeros(width + width * width)
        for row in found.collect():
            total[row["at"]] = row["value"]
        slope, curve = total[:width] - RIDGE * weights, total[width:].reshape(width, width) + RIDGE * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def views(batch: pa.RecordBatch) -> tuple[View, View, np.ndarray]:
    """Both views and the labels of a batch; NaN where there is no label."""
    words, page = (np.stack(batch[name].to_numpy(zero_copy_only=False)) for name in ("words", "page"))
    return words, page, batch["label"].cast(pa.float64()).to_numpy(zero_copy_only=False).astype(float)


def taught(label: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The labels, and where there are none the other view's guess if it is sure."""
    guess = np.where(other >= SURE, 1.0, np.where(other <= 1 - SURE, 0.0, np.nan))
    return np.where(np.isnan(label), guess, label)


def classify(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The probability that each row of ``docs`` is of good quality.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``; ``labels``
    has a ``label`` (1 good, 0 poor) for some ids.  Returns one row per input
    row: ``doc_id``, ``words_score``, ``page_score`` (each view alone),
    ``score`` and ``good`` (a score of at least a half).  A null text counts
    as empty, a null source or language as unknown.  Of several labels for an
    id the highest counts.  Without any labels every score is a half.
    """
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("label").cast("double").alias("label"))
    table = stored(features(docs).join(known, "doc_id", "left"), "quality_views")
    empty_text, empty_page = len(text_view("", ZstdCompressor())), len(page_view(0, None, None))
    words = fit(table, lambda words, page, label: (words, label), empty_text)
    page = fit(table, lambda words, page, label: (page, label), empty_page)
    for _ in range(rounds):
        by_words, by_page = words, page
        words = fit(table, lambda w, p, label, other=by_page: (w, taught(label, chance(p, other))), empty_text)
        page = fit(table, lambda w, p, label, other=by_words: (p, taught(label, chance(w, other))), empty_page)

    def margins(w: View, p: View) -> View:
        return np.stack([np.ones(len(w)), np.clip(w @ words, -30, 30), np.clip(p @ page, -30, 30)], 1)

    together = fit(table, lambda w, p, label: (margins(w, p), label), 3)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                w, p, _ = views(batch)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"], "words_score": pa.array(chance(w, words)),
                    "page_score": pa.array(chance(p, page)), "score": pa.array(chance(margins(w, p), together))})

    scored = table.mapInArrow(of_batches, "doc_id long, words_score double, page_score double, score double")
    return scored.withColumn("good", F.col("score") >= 0.5)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document."""
    labels = read(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return classify(read(spark, base_dir, "documents"), labels)
