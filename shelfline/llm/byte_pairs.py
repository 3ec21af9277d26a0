"""Byte-pair encoding and decoding, word by word.

The bytes of a word form a linked list of symbols.  A priority queue holds the
neighbours that the vocabulary can merge, the earliest learned merge first;
an entry whose symbols have changed since is skipped.  Each merge therefore
costs logarithmic time, also in a text that is one long word.  Decoding
strings the vocabulary's entries together.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.text import read

# How byte-level vocabularies cut a text into words before merging.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE_AFTER_BLANK = re.compile(r"\s ")
MOST_KNOWN = 1 << 19
LONGEST_KNOWN = 32  # characters; longer words rarely come again and would fill the memory
ROWS_AT_ONCE = 500
GONE = -1


class Known(dict):
    """Tokens of the strings met so far, found by ``tokens_of`` when first asked for."""

    def __init__(self, tokens_of: Callable[[str], bytes]):
        self.tokens_of = tokens_of

    def __missing__(self, string: str) -> bytes:
        found = self.tokens_of(string)
        if len(string) <= LONGEST_KNOWN:
            if len(self) >= MOST_KNOWN:
                self.clear()
            self[string] = found
        return found


def byte_letters() -> dict[str, int]:
    """The letter by which vocabulary files write each byte: printable Latin-1 as itself, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + at): byte for at, byte in enumerate(others)}


class BytePairs:
    """The vocabulary and merges of a byte-level tokenizer file, given as its JSON text."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        self.of_word = Known(lambda word: np.array(self.merged(word), np.int32).tobytes())
        self.after_space = Known(lambda chunk: self.of_words(" " + chunk))

    def __reduce__(self):
        return BytePairs, (self.tokenizer_json,)

    @cached_property
    def file(self) -> dict:
        return json.loads(self.tokenizer_json)

    @cached_property
    def ranks(self) -> dict[tuple[int, int], int]:
        """The rank of every pair of tokens that can be merged; earlier merges rank lower."""
        ids = self.file["model"]["vocab"]
        return {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(self.merges)}

    @cached_property
    def results(self) -> list[int]:
        """The token that each merge gives, by rank."""
        return [self.file["model"]["vocab"][left + right] for left, right in self.merges]

    @cached_property
    def merges(self) -> list[list[str]]:
        return [pair if isinstance(pair, list) else pair.split(" ") for pair in self.file["model"]["merges"]]

    @cached_property
    def special(self) -> dict[str, int]:
        """Tokens that stand for themselves wherever a text holds them."""
        return {token["content"]: token["id"] for token in self.file["added_tokens"]}

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        letters = byte_letters()
        entries = {token: bytes(map(letters.__getitem__, text)) for text, token in self.file["model"]["vocab"].items()}
        return entries | {token: text.encode() for text, token in self.special.items()}

    @cached_property
    def entry(self) -> defaultdict[int, bytes]:
        """What each token stands for; unknown ones stand for nothing."""
        return defaultdict(bytes, self.token_bytes)

    @cached_property
    def of_byte(self) -> list[int]:
        single = {entry[0]: token for token, entry in self.token_bytes.items() if len(entry) == 1}
        return [single[byte] for byte in range(256)]

    @cached_property
    def word(self) -> regex.Pattern:
        return regex.compile(WORD)

    @cached_property
    def special_string(self) -> regex.Pattern | None:
        longest_first = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def merged(self, word: str) -> list[int]:
        """The tokens of one word."""
        tokens = list(map(self.of_byte.__getitem__, word.encode()))
        size, results, rank_of = len(tokens), self.results, self.ranks.get
        following, preceding = list(range(1, size + 1)), list(range(-1, size - 1))
        # The rank at which each symbol now merges with the one after it, if it can.
        ranks = [*map(rank_of, zip(tokens, tokens[1:], strict=False)), None]
        # A queue entry is one number: rank first, then the place.
        queue = [rank * size + at for at, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, at = divmod(heappop(queue), size)
            if ranks[at] != rank:
                continue  # one of the two symbols has changed since
            taken = following[at]
            after, before = following[taken], preceding[at]
            tokens[at], tokens[taken], ranks[taken] = results[rank], GONE, None
            following[at], ranks[at] = after, None
            if after < size:
                preceding[after] = at
                ranks[at] = new = rank_of((tokens[at], tokens[after]))
                if new is not None:
                    heappush(queue, new * size + at)
            if before >= 0:
                ranks[before] = new = rank_of((tokens[before], tokens[at]))
                if new is not None:
                    heappush(queue, new * size + before)
        return [token for token in tokens if token != GONE]

    def of_words(self, text: str) -> bytes:
        """The tokens of a text without special tokens, as 32-bit numbers."""
        return b"".join(map(self.of_word.__getitem__, self.word.findall(text)))

    def of_part(self, text: str) -> bytes:
        """The same, faster: no word reaches over the space after it.

        Only white space does, so a text without white space before a space
        can be cut at its spaces, and most of what follows one is known."""
        if SPACE_AFTER_BLANK.search(text):
            return self.of_words(text)
        first, *chunks = text.split(" ")
        return self.of_words(first) + b"".join(map(self.after_space.__getitem__, chunks))

    def encode(self, text: str) -> np.ndarray:
        """The tokens of a text."""
        parts = self.special_string.split(text) if self.special_string else [text]
        # Every second part is what the pattern matched.
        found = [np.array([self.special[part]], np.int32).tobytes() if at % 2 else self.of_part(part) for at, part in enumerate(parts)]
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, tokens: list[int]) -> str:
        """The text of a token sequence; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.entry.__getitem__, tokens)).decode(errors="replace")


def shared_pairs(spark: SparkSession, tokenizer_file: str):
    """The tokenizer file's merges, sent once to every worker."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(BytePairs(file.read()))


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    The tokens are those of the ``tokenizers`` library without added special
    tokens; where a text holds the string of a special token, it becomes that
    token.  A null text counts as empty and has no tokens.  Rows are encoded
    one by one, so null and repeated ids change nothing."""
    pairs = shared_pairs(docs.sparkSession, tokenizer_file)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                tokens = [pairs.value.encode(text.as_py() or "") for text in rows["text"]]
                yield pa.record_batch({"doc_id": rows["doc_id"], "tokens": pa.array(tokens, pa.list_(pa.int32()))})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(of_batches, "doc_id long, tokens array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``tokens``) with the ``text`` of every token sequence.

    A null sequence gives an empty text; null and unknown tokens stand for nothing."""
    pairs = shared_pairs(encoded.sparkSession, tokenizer_file)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                sequences = (tokens.values.fill_null(GONE).to_numpy().tolist() if tokens.is_valid else [] for tokens in rows["tokens"])
                texts = list(map(pairs.value.decode, sequences))
                yield pa.record_batch({"doc_id": rows["doc_id"], "tokens": rows["tokens"], "text": pa.array(texts, pa.string())})

    rows = encoded.select("doc_id", "tokens")
    return rows.mapInArrow(of_batches, "doc_id long, tokens array<int>, text string")


def document_round_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of every document's tokens and of the text they decode to."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode(encode(read(spark, base_dir, "documents"), tokenizer_file), tokenizer_file)
    return decoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
