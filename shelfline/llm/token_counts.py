"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece inside a word.  Going
through them by where they end, the best score of each beginning of the word
is carried along with its number of pieces, so no path has to be walked back.
White space counts like the tokenizer counts it: a space belongs to the word
after it, runs of spaces are pieces of their own, and line breaks are bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfline.llm.text import read
from shelfline.llm.words import WordTable

WORD_START = "▁"
# No piece reaches over a line break, or from one word into the spaces before the next.
WORD = re.compile(f"\n|{WORD_START}*[^{WORD_START}\n]+|{WORD_START}+")
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the worst piece


class PieceCounter:
    """Counts the pieces of the best segmentation of a word.

    Follows the unigram model's rules: of equal scores the segmentation whose
    last piece starts first wins; a character that is no piece of its own may
    stand alone at the penalty's score, and then takes a token for each byte."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def __reduce__(self):
        return PieceCounter, (self.scores,)

    @cached_property
    def matches(self) -> Automaton:
        automaton = Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    def count(self, marked: str) -> tuple[int]:
        """The number of tokens of a word with the marks before it."""
        by_end: list[list] = [[] for _ in marked]
        if self.scores:
            for end, match in self.matches.iter(marked):
                by_end[end].append(match)
        best, pieces = [0.0], [0]
        for end, found in enumerate(by_end, 1):
            top, tokens = float("-inf"), 0
            for length, score in sorted(found, reverse=True):  # the longest starts first
                if best[end - length] + score > top:
                    top, tokens = best[end - length] + score, pieces[end - length] + 1
            if not any(length == 1 for length, _ in found) and best[-1] + self.unknown > top:
                top, tokens = best[-1] + self.unknown, pieces[-1] + len(marked[end - 1].encode())
            best.append(top)
            pieces.append(tokens)
        return (pieces[-1],)


def marked_words(text: str) -> list[str]:
    """The words of a text, every space written as a mark and one more before the text."""
    return WORD.findall(WORD_START + text.replace(" ", WORD_START)) if text else []


def piece_scores(model_file: str) -> dict[str, float]:
    """The text pieces of a vocabulary file and their scores."""
    model = SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """The number of words and tokens of every row of ``docs`` (``doc_id``, ``text``).

    ``scores`` gives each piece of the vocabulary its score.  No piece may hold
    a line break, or a mark after another character.  Returns ``doc_id``,
    ``n_words`` (separated by white space) and ``n_tokens`` (white space
    included), both 0 for a null or empty text.
    """
    table = docs.sparkSession.sparkContext.broadcast(WordTable(PieceCounter(scores).count, 1))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_tokens = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                n_words.append(len(text.split()))
                n_tokens.append(int(table.value.total(marked_words(text))[0]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                                   "n_tokens": pa.array(n_tokens, pa.int64())})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(of_batches, "doc_id long, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token count of every document under the vocabulary that TOKENIZER_DIR holds."""
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read(spark, base_dir, "documents"), scores)
