"""Near-duplicates by SimHash: texts whose fingerprints differ in few bits.

A fingerprint of 64 bits is split into ``BLOCKS`` blocks.  Two fingerprints
that differ in at most ``distance`` bits agree on all but ``distance``
blocks, so joining on every choice of that many blocks finds all close
pairs, and counting the differing bits removes the others.  Only distinct
fingerprints are joined: copies add nothing to the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.text import read, stored
from shelfline.operators.graph import connected_components

BLOCKS = 6
SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    A-Z are lower-cased and words cut at ASCII white space.  Each run of
    ``shingle`` words is hashed, repeats included; a shorter text is hashed
    as one run.  A bit is set if more than half of the hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    runs = map(b" ".join, zip(*(islice(words, start, None) for start in range(shingle)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, runs, repeat(SEED))
    set_bits, total = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), np.uint64)):
        set_bits += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(block)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed number, of every row."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "bits": pa.array(bits, pa.int64())})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(of_batches, "doc_id long, bits long")


def block_masks(distance: int) -> list[int]:
    """Signed masks of every choice of blocks on which close pairs may agree."""
    edges = [64 * block // BLOCKS for block in range(BLOCKS + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = (sum(chosen) for chosen in combinations(blocks, BLOCKS - distance))
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct ``bits`` that differ in at most
    ``distance`` bits, as many as it takes to connect all that are so close.

    Fingerprints that agree on a choice of blocks meet in one bucket.  Those
    close to the bucket's smallest one are linked to it and need no comparison
    with each other, so a large group of near copies gives one pair for each
    member; only the others are compared with the whole bucket."""
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(mask)).alias("value"))
                        for i, mask in enumerate(block_masks(distance))])
    blocks = distinct.select("bits", F.inline(choices))
    first = blocks.groupBy("choice", "value").agg(F.min("bits").alias("first"), F.count(F.lit(1)).alias("size"))

    def close(a: str, b: str) -> Column:
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance

    met = blocks.join(first.where("size > 1"), ["choice", "value"]).withColumn("near", close("bits", "first"))
    stars = met.where("near and bits != first").select(F.col("first").alias("a"), F.col("bits").alias("b"))
    far = met.where("not near").select("choice", "value", F.col("bits").alias("a"))
    others = met.select("choice", "value", F.col("bits").alias("b"), "near")
    rest = far.join(others, ["choice", "value"]).where((F.col("near") | (F.col("a") < F.col("b"))) & close("a", "b"))
    return stars.unionByName(rest.select("a", "b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest ``doc_id`` that can be reached over links
    of at most ``distance`` differing bits, the row itself included.  Null,
    empty and blank texts have fingerprint zero and are linked like any
    other.  Rows without an id get a group but never name one, unless the
    group has no other rows: then ``component_id`` is null.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    pairs = stored(links(distinct, distance), "close_fingerprints")
    members = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("a").alias("group")),
                                            F.struct(F.col("b").alias("node"), F.col("a").alias("group")))))
    linked = members.select("node").distinct()
    components = connected_components(members, linked.select("node", F.col("node").alias("label")))
    named = distinct.join(components, distinct["bits"] == components["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select("bits", "component_id")
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by three-word shingles and three bits."""
    return near_duplicate_groups(read(spark, base_dir, "documents"))
