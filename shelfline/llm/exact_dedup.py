"""Exact duplicates: texts that are equal once white space is removed.

Texts are grouped by a 128-bit hash of their content together with the
content itself, so two texts that only share a hash stay apart.  Each task
first merges its own copies, so a text that fills a third of the table
still reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.text import read, whole, without_blanks


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`duplicate_groups` keeps, with all their columns, each once."""
    kept = grouped(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "original_md5").distinct()
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.md5(whole(docs["text"])) == kept["original_md5"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Each document's group of equal texts and the document that stays.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``.  The longest original text
    stays, then the smallest ``doc_id``; a null id stays only where no other
    row can.  A null text counts as empty, and empty texts are equal.  If an id repeats with equally
    long originals of one text, one original stays; only rows that repeat id
    and original are all marked as kept.
    """
    return grouped(docs).drop("original_md5")


def grouped(docs: DataFrame) -> DataFrame:
    """The same, with ``original_md5`` of each text as it is."""
    rows = (
        docs.select("doc_id", whole(F.col("text")).alias("text"))
        .select("doc_id", F.char_length("text").alias("length"), F.md5("text").alias("original_md5"),
                without_blanks(F.col("text")).alias("content"))
        .withColumn("content_hash", F.md5("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
    )
    # Inverting the bits of an id reverses the order of ids without overflow.
    groups = rows.groupBy("content_hash", "text_sha256", "content").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct("length", F.bitwise_not("doc_id").alias("reversed_id"), "original_md5")).alias("best"),
    )
    chosen = groups.select("content_hash", "text_sha256", "group_size",
                           F.bitwise_not("best.reversed_id").alias("keep_id"), F.col("best.original_md5").alias("keep_md5"))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("original_md5") == F.col("keep_md5"))
    return (
        rows.select("doc_id", "content_hash", "text_sha256", "original_md5")
        .join(chosen, ["content_hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", stays.alias("kept"), "text_sha256", "original_md5")
    )


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The duplicate group of every document."""
    return duplicate_groups(read(spark, base_dir, "documents"))
