"""Packing token sequences by power-of-two decomposition.

Every document is cut into pieces whose lengths are powers of two: as many
full sequences as fit, then the binary digits of the rest.  Each piece is a
sequence of its own, so no sequence crosses documents and none is padded;
training draws each batch from pieces of one length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfline.llm.text import read

END_OF_TEXT = 0
SEQUENCE_LENGTH = 1024
KNOWN_CHUNKS = 1 << 20
LONGEST_KNOWN = 32  # characters; longer chunks rarely come again and would fill the memory
CHUNKS_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 500
SPACE_AFTER_BLANK = re.compile(r"\s ")
SPACE_IN_PIECE = "Ġ"  # how byte-level vocabularies write a space


class ChunkEncoder:
    """Token ids of texts, with the ids of chunks already met kept in memory.

    The tokenizer never joins a word to the space after it, so a text can be
    cut before each single space and its chunks encoded on their own.  A text
    with white space before a space is encoded as a whole instead."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        self.tokenizer: Tokenizer | None = None
        self.known: dict[str, bytes] = {}
        self.opens = np.zeros(0, bool)  # whether the piece of each id starts with a space

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self.tokenizer = Tokenizer.from_str(self.tokenizer_json)
            self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
            vocabulary = self.tokenizer.get_vocab()
            self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
            self.opens[[id for piece, id in vocabulary.items() if piece.startswith(SPACE_IN_PIECE)]] = True
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in encoded]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk and a space before it.

        They are encoded as one text, which takes half the time, and cut where a piece starts with a space."""
        if not chunks:
            return []
        ids = self.encode([" " + " ".join(chunks)])[0]
        starts = np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")])
        if len(starts) != len(chunks):  # a vocabulary that writes spaces otherwise
            return self.encode([" " + chunk for chunk in chunks])
        return [ids[start:end] for start, end in pairwise([*(4 * starts).tolist(), len(ids)])]

    def after_space(self, chunks: list[str]) -> bytes:
        """The ids of chunks that each follow a space, the space included; none may end with white space."""
        new = list(set(chunks).difference(self.known))
        if len(self.known) + len(new) > KNOWN_CHUNKS:
            self.known, new = {}, list(set(chunks))
        self.known.update(zip(new, self.encode_chunks(new), strict=True))
        ids = b"".join(map(self.known.__getitem__, chunks))
        for chunk in new:
            if len(chunk) > LONGEST_KNOWN:
                del self.known[chunk]
        return ids

    def ids(self, text: str) -> bytes:
        if SPACE_AFTER_BLANK.search(text):
            return self.encode([text])[0]
        first, *rest = text.split(" ")
        # Only the last chunk may end with white space; it then stays out of the others' text.
        last = [" " + rest.pop()] if rest and text[-1].isspace() else []
        opening, *closing = self.encode([first, *last])
        parts = [self.after_space(rest[at:at + CHUNKS_AT_ONCE]) for at in range(0, len(rest), CHUNKS_AT_ONCE)]
        return b"".join([opening, *parts, *closing])


def piece_lengths(tokens: int, longest: int = SEQUENCE_LENGTH) -> list[int]:
    """Powers of two, in falling order, that add up to ``tokens``."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer_file: str, longest: int = SEQUENCE_LENGTH, with_tokens: bool = True) -> DataFrame:
    """Sequences made of the texts of ``docs`` (``doc_id``, ``text``).

    Every text is encoded, ended by token ``END_OF_TEXT`` and cut into
    pieces; each token lies in exactly one.  Returns per piece: ``doc_id``,
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32``
    (of its ids as little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` (always 0: a piece fills its sequence) and,
    if asked for, ``tokens``.  ``longest`` must be a power of two.  A null
    text counts as empty and gives one piece with the end token alone.
    Rows with a null or repeated id are packed like any other.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        # Broadcast objects live as long as a worker, and with them the chunks it has met.
        encoder = docs.sparkSession.sparkContext.broadcast(ChunkEncoder(file.read()))
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
              ("doc_tokens", pa.int64())] + [("tokens", pa.list_(pa.int32()))] * with_tokens

    def pieces(doc_id: int | None, text: str | None) -> Iterator[tuple]:
        data = memoryview(encoder.value.ids(text or "") + end)
        start, total = 0, len(data) // 4
        for length in piece_lengths(total, longest):
            part = data[4 * start:4 * (start + length)]
            yield (doc_id, start, length, zlib.crc32(part), total) + (np.frombuffer(part, "<i4"),) * with_tokens
            start += length

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                found = [piece for row in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist(), strict=True)
                         for piece in pieces(*row)]
                columns = [pa.array(values, kind) for values, (_, kind) in zip(zip(*found, strict=True), fields, strict=True)]
                yield pa.record_batch(columns, names=[name for name, _ in fields])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", tokens array<int>" * with_tokens
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    names = [name for name, _ in fields]
    return rows.mapInArrow(of_batches, schema).select(
        *names[:5], F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), *names[5:])


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences."""
    return pack(read(spark, base_dir, "documents"), default_tokenizer(), with_tokens=False)
