"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public
vocabulary.  The probability of a word is the sum over all ways to cut it
into pieces, found by the forward algorithm, and a text is scored by all of
its words.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
import regex
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfline.llm.text import read
from shelfline.llm.words import WordTable

UNDETERMINED = "und"
WORD_START = "\u2581"
LETTERS = regex.compile(r"\p{L}+")
STRETCH = 32  # letters of a run that are scored together; keeps probabilities within a float's range
OUTSIDE = 1e-7  # chance of a letter that stands outside the vocabulary
HELD_OUT_PART = 5


def letter_runs(word: str) -> list[str]:
    """The lower-case letter runs of a word, long runs in stretches."""
    runs = LETTERS.findall(word.lower())
    return [run[at:at + STRETCH] for run in runs for at in range(0, len(run), STRETCH)]


class PieceModel:
    """Piece probabilities of every language; ``probabilities`` has a row of languages for each piece."""

    def __init__(self, pieces: list[str], probabilities: list[list[float]], languages: int):
        self.pieces, self.probabilities, self.languages = pieces, probabilities, languages

    @cached_property
    def matches(self) -> Automaton:
        automaton = Automaton()
        for piece, chances in zip(self.pieces, self.probabilities, strict=True):
            automaton.add_word(piece, (len(piece), chances))
        automaton.make_automaton()
        return automaton

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "matches"}

    def log_likelihoods(self, word: str) -> list[float]:
        """For each language the log probability of the word's letters, then their number."""
        languages = range(self.languages)
        totals, letters = [0.0] * self.languages, 0
        for run in letter_runs(word):
            letters += len(run)
            marked = WORD_START + run
            by_end: list[list] = [[] for _ in marked]
            for end, match in self.matches.iter(marked):
                by_end[end].append(match)
            reach = [[1.0] * self.languages]  # chance of all ways to cut the letters so far
            for end, found in enumerate(by_end, 1):
                here = [chance * OUTSIDE for chance in reach[-1]]
                for length, chances in found:
                    there = reach[end - length]
                    for k in languages:
                        here[k] += there[k] * chances[k]
                reach.append(here)
            for k in languages:
                totals[k] += log(reach[-1][k])
        return [*totals, letters]


def piece_counts(labelled: DataFrame, model_file: str) -> DataFrame:
    """How often each vocabulary piece occurs in the texts of each language."""
    with open(model_file, "rb") as file:
        vocabulary = labelled.sparkSession.sparkContext.broadcast(file.read())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = SentencePieceProcessor(model_proto=vocabulary.value)
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words.setdefault(lang, Counter()).update((text or "").split())
            for lang, counts in words.items():
                runs = Counter()
                for word, n in counts.items():
                    for run in letter_runs(word):
                        runs[run] += n
                pieces = Counter()
                for ids, n in zip(cut.encode(list(runs)), runs.values(), strict=True):
                    for piece in ids:
                        pieces[piece] += n
                yield pa.record_batch({"lang": pa.array([lang] * len(pieces), pa.string()),
                                       "piece": pa.array(list(pieces), pa.int32()),
                                       "n": pa.array(list(pieces.values()), pa.int64())})

    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    found = rows.where("lang is not null").mapInArrow(of_batches, "lang string, piece int, n long")
    return found.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame, model_file: str) -> tuple[list[str], PieceModel]:
    """The languages of ``labelled`` (``lang``, ``text``) and their piece model.

    Only counts per language and piece reach the driver, which the
    vocabulary and the number of languages bound."""
    counts = piece_counts(labelled, model_file).collect()
    vocabulary = SentencePieceProcessor(model_file=model_file)
    languages = sorted({row["lang"] for row in counts})
    table = np.zeros((vocabulary.get_piece_size(), len(languages)))
    for row in counts:
        table[row["piece"], languages.index(row["lang"])] = row["n"]
    used = [i for i in np.flatnonzero(table.sum(1)) if not (
        vocabulary.is_byte(int(i)) or vocabulary.is_control(int(i)) or vocabulary.is_unknown(int(i)))]
    smoothed = (table[used] + 0.5) / (table[used].sum(0) + 0.5 * len(used) + 1)
    pieces = [vocabulary.id_to_piece(int(i)) for i in used]
    return languages, PieceModel(pieces, smoothed.tolist(), len(languages))


def predict(docs: DataFrame, languages: list[str], model: PieceModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of its ``text`` column.

    ``lang_pred`` is the most probable of ``languages`` given the whole text,
    the first in order on a tie, and ``score`` its probability.  A text that
    is null or without letters, or any text when no language was learned, is
    ``und`` with score 0.
    """
    table = docs.sparkSession.sparkContext.broadcast(
        WordTable(model.log_likelihoods, len(languages) + 1))
    others = [field for field in docs.schema if field.name != "text"]

    def language(text: str | None) -> tuple[str, float]:
        if not languages:
            return UNDETERMINED, 0.0
        *scores, letters = table.value.total((text or "").split())
        if not letters:
            return UNDETERMINED, 0.0
        chances = np.exp(np.array(scores) - max(scores))
        best = int(chances.argmax())
        return languages[best], float(chances[best] / chances.sum())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [language(text.as_py()) for text in batch["text"]]
            yield pa.record_batch(
                [batch[field.name] for field in others]
                + [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
                names=[field.name for field in others] + ["lang_pred", "score"])

    schema = docs.select(*[field.name for field in others]).schema
    return docs.mapInArrow(of_batches, schema.add("lang_pred", "string").add("score", "double"))


def default_vocabulary() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def identify(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The language of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Learns from the rows that have a language and are not held out: a fifth
    of the ids, by their checksum, stays out to measure accuracy.  Rows
    without an id are not learned from either.  Returns ``doc_id``,
    ``held_out``, ``lang_pred`` and ``score``, see ``predict``.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_PART == 0, F.lit(True))
    languages, model = learn(docs.where(~held_out), vocabulary or default_vocabulary())
    rows = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    return predict(rows, languages, model)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify(read(spark, base_dir, "documents"))
