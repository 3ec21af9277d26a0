"""Secrets in text: known formats, and strings that compression finds new.

Assigned passwords, access key ids and long hexadecimal strings are found by
their format.  Near a word such as "credential" any other long string is a
candidate: it is a secret if it adds almost its full length to the compressed
size of the text around it, with a dictionary of common identifiers given to
the compressor beforehand.  Names, paths and prose add far less.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

from shelfline.llm.text import read

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")  # in lower case; every assignment has one
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "novel")

SENSITIVE = re.compile(r"credential|private|bearer|authorization|passphrase|passcode|signature|access|key|pwd|auth"
                       r"|password|passwd|secret|token", re.IGNORECASE | re.ASCII)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}=*")  # "=" only pads the end; elsewhere it follows the name of a value
CONTEXT = 64  # characters before a candidate that must name something sensitive
SURROUNDINGS = 512  # characters on each side that the candidate is compressed with
NOVEL = 0.68  # compressed bytes for each character; random base64 needs 0.75, hexadecimal 0.5

# Identifiers and phrases that code and configuration files are full of.
IDENTIFIERS = b"""
import return function class public private static const string integer boolean default description version
configuration environment application authorization authentication credentials username password passphrase
access_key_id secret_access_key client_id client_secret private_key public_key api_key bearer token signature
https://www.example.com/index.html Content-Type: application/json Accept-Encoding: gzip, deflate Authorization:
getElementById addEventListener innerHTML setTimeout toString valueOf prototype constructor undefined
self.assertEqual __init__ __main__ kwargs lambda except finally yield async await isinstance
INTEGER VARCHAR PRIMARY KEY NOT NULL SELECT FROM WHERE INSERT INTO VALUES UPDATE DELETE ORDER BY GROUP BY
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 BEGIN PRIVATE KEY END PRIVATE KEY
"""


class Compressor:
    """Measures compressed sizes; built again in each worker, as compressors can't be sent."""

    def __init__(self, dictionary: bytes = IDENTIFIERS):
        self.dictionary = dictionary
        self.zstd = ZstdCompressor(level=19, dict_data=ZstdCompressionDict(dictionary, dict_type=DICT_TYPE_RAWCONTENT),
                                   write_checksum=False, write_content_size=False, write_dict_id=False)

    def __reduce__(self):
        return Compressor, (self.dictionary,)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Compressed bytes that each character of a span adds to the text around it."""
        before, after = text[max(0, start - SURROUNDINGS):start], text[end:end + SURROUNDINGS]
        without = len(self.zstd.compress((before + after).encode()))
        return (len(self.zstd.compress((before + after + text[start:end]).encode())) - without) / (end - start)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of secrets in a known format, in order."""
    spans = []
    lower = text.encode().lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def novel_spans(text: str, known: list[tuple[int, int, int]], compressor: Compressor) -> list[tuple[int, int, int]]:
    """Incompressible strings in sensitive context that no known span overlaps; ``known`` is in order."""
    found, reach, waiting = [], 0, deque(known)
    for match in CANDIDATE.finditer(text):
        while waiting and waiting[0][0] < match.end():
            reach = max(reach, waiting.popleft()[2])
        if (reach <= match.start() and SENSITIVE.search(text, max(0, match.start() - CONTEXT), match.start())
                and compressor.novelty(text, match.start(), match.end()) >= NOVEL):
            found.append((match.start(), 3, match.end()))
    return found


def find_secrets(docs: DataFrame, dictionary: bytes = IDENTIFIERS) -> DataFrame:
    """The secrets in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and
    ``end`` (code points, end exclusive) in order of start, then kind.  A null
    text counts as empty and has none.  Rows are scanned one by one, so null
    and repeated ids change nothing.
    """
    secret = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    compressor = Compressor(dictionary)

    def spans(text: str | None) -> list[dict]:
        known = base_spans(text or "")
        return [{"kind": KINDS[kind], "start": start, "end": end}
                for start, kind, end in sorted(known + novel_spans(text or "", known, compressor))]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "secrets": pa.array(
                [spans(text.as_py()) for text in batch["text"]], pa.list_(secret))})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(of_batches, "doc_id long, secrets array<struct<kind:string,start:int,end:int>>")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where they are."""
    found = find_secrets(read(spark, base_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] != KINDS[3])
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
        count("novel").alias("n_novel"))
