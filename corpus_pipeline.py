"""The training corpus: documents filtered, deduplicated, mixed and packed.

Every stage takes the table that the one before it wrote.  The first four
return the columns of the documents they keep, the last one packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import exact_dedup, language, mixing, packing, simhash
from shelfline.llm.text import passing_tables, read, stored
from shelfline.session import fresh_dir
from shelfline.sources.sinks import write_and_read

LEAST_LANGUAGE_SCORE = 0.5


def of_ids(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``chosen``; a null id matches a null id."""
    ids = chosen.select(F.col("doc_id").alias("chosen_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["chosen_id"]), "left_semi")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    found = language.identify(docs)
    return of_ids(docs, found.where((F.col("lang_pred") != language.UNDETERMINED)
                                    & (F.col("score") >= LEAST_LANGUAGE_SCORE)))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; rows that repeat id and text are one document."""
    return exact_dedup.one_of_each(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    groups = simhash.near_duplicate_groups(docs)
    return of_ids(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that good, poor and toxic text have their target weights."""
    labelled = mixing.quality_domains(read(spark, sf_dir, "labels"))
    return of_ids(docs, mixing.mix(docs, labelled, mixing.DOMAIN_WEIGHTS).where("copies > 0"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with their token ids."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", one_of_equal_texts),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("mixing to target weights", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``, every stage's table written and read again.

    Only the last table stays in the work folder; the copies of the documents
    between the stages are removed when it is written, or when a stage fails."""
    table = read(spark, sf_dir, "documents")
    *earlier, (last_name, last) = STAGES
    with passing_tables(spark, "corpus_pipeline"):
        for name, stage in earlier:
            table = stored(stage(spark, table, sf_dir), name.replace(" ", "_"))
        return write_and_read(spark, last(spark, table, sf_dir), fresh_dir(spark, last_name))
