"""URL rules in a sorted array of digests.

Each rule is a host and the beginning of a path.  Its text is hashed to 64
bits; the sorted hashes are written to a file that every worker maps into
memory.  For a URL, all texts that a fitting rule could have are hashed and
looked up together by binary search, and a hit counts only if the stored text
is equal too, so a collision can't block a page.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfline.llm.text import read

ALLOW, BLOCK = "allow", "block"
PAGE_RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}
UPPER_TO_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
ROWS_AT_ONCE = 2_000


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("?")[0].partition("#")[0]
    host, slash, path = rest.partition("/")
    return host.translate(UPPER_TO_LOWER), slash + path


class RuleIndex:
    """The rules of a file written by ``write``, looked up without loading it."""

    def __init__(self, name: str):
        self.name = name

    @staticmethod
    def write(rules: dict[str, str], path: str) -> None:
        """One file: sorted digests, where each text starts, the longest host and the path lengths that occur, then the texts."""
        ordered = sorted((xxh64_intdigest(rule), rule.encode(), verdict == BLOCK) for rule, verdict in rules.items())
        texts = [bytes([blocked]) + rule for _, rule, blocked in ordered]
        lengths = sorted({len(rule) - rule.index("/") for rule in rules})
        longest_host = max((rule.index("/") for rule in rules), default=0)
        with open(path, "wb") as file:
            np.save(file, np.array([digest for digest, _, _ in ordered], np.uint64))
            np.save(file, np.cumsum([0, *map(len, texts)]).astype(np.int64))
            np.save(file, np.array([longest_host, *lengths], np.int64))
            np.save(file, np.frombuffer(b"".join(texts), np.uint8))

    @cached_property
    def arrays(self) -> list[np.ndarray]:
        """The four arrays, mapped into memory."""
        path, arrays = SparkFiles.get(self.name), []
        with open(path, "rb") as file:
            for _ in range(4):
                np.lib.format.read_magic(file)
                shape, _, kind = np.lib.format.read_array_header_1_0(file)
                arrays.append(np.memmap(path, kind, "r", file.tell(), shape) if shape[0] else np.zeros(0, kind))
                file.seek(shape[0] * kind.itemsize, os.SEEK_CUR)
        return arrays

    def __reduce__(self):
        return RuleIndex, (self.name,)

    def look_up(self, urls: list[tuple[str, str]]) -> list[tuple[str | None, str | None]]:
        """The longest fitting rule and its verdict for each host and path."""
        digests, starts, (longest_host, *path_lengths), texts = self.arrays
        possible: list[tuple[int, str]] = []
        for row, (host, path) in enumerate(urls):
            beginnings = [path[:length] for length in path_lengths if length <= len(path)]
            if len(host) > longest_host:  # no rule fits before the dot that leaves few enough characters
                dot = host.find(".", len(host) - longest_host - 1)
                host = host[dot + 1:] if dot >= 0 else ""
            while host and beginnings:
                possible += [(row, host + beginning) for beginning in beginnings]
                host = host.partition(".")[2]
        wanted = np.array([xxh64_intdigest(rule) for _, rule in possible], np.uint64)
        first, last = np.searchsorted(digests, wanted, "left"), np.searchsorted(digests, wanted, "right")
        best: list[tuple[str | None, str | None]] = [(None, None)] * len(urls)
        for hit in np.flatnonzero(first < last):
            row, rule = possible[hit]
            for at in range(first[hit], last[hit]):
                blocked, stored = texts[starts[at]], texts[starts[at] + 1:starts[at + 1]].tobytes()
                if stored == rule.encode() and len(rule) > len(best[row][0] or ""):
                    best[row] = rule, BLOCK if blocked else ALLOW
        return best


def judge_urls(pages: DataFrame, rules: dict[str, str], otherwise: str = ALLOW) -> DataFrame:
    """The verdict on the ``url`` of every row of ``pages``.

    ``rules`` maps texts such as ``example.com/en/`` to allow or block.  A rule
    fits its host and all subdomains if the path starts with the rule's path;
    the longest wins, and on a tie the one with the longer host.  Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``.  A null or incomplete URL has an empty host and path, which no
    rule fits.  The rules are a list kept by people: they reach the driver
    once and every executor as a file.
    """
    # Spark's own folder of files to send; Spark removes it with the session.
    path = os.path.join(SparkFiles.getRootDirectory(), f"url-rules-{uuid.uuid4().hex}.bin")
    RuleIndex.write(rules, path)
    pages.sparkSession.sparkContext.addFile(path)
    index = RuleIndex(os.path.basename(path))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                urls = [split_url(url) for url in rows["url"].to_pylist()]
                found = index.look_up(urls)
                yield pa.record_batch({
                    "page_id": rows["page_id"],
                    "host": pa.array([host for host, _ in urls], pa.string()),
                    "path": pa.array([path for _, path in urls], pa.string()),
                    "rule": pa.array([rule for rule, _ in found], pa.string()),
                    "verdict": pa.array([verdict or otherwise for _, verdict in found], pa.string())})

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    return rows.mapInArrow(of_batches, "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    return judge_urls(read(spark, base_dir, "pages"), PAGE_RULES)
