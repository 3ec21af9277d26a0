"""Numbers attached to words, computed once for each word a worker meets."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

WORDS_AT_ONCE = 1 << 16
LETTERS_EACH = 16


class WordTable(dict):
    """Sums a vector over all words of a text, keeping the vectors of known words.

    ``vector`` gives the vector of a word and must not depend on anything
    else, so forgetting words when ``capacity`` is reached, or ``LETTERS_EACH``
    times as many letters, changes no result.
    A broadcast table lives as long as the worker that holds it, so a word
    met in one task is known in the next."""

    def __init__(self, vector: Callable[[str], Sequence[float]], width: int, capacity: int = 1 << 20):
        super().__init__()
        self.vector, self.width, self.capacity = vector, width, capacity
        self.rows: np.ndarray | None = None
        self.letters = 0

    def __reduce__(self):
        return WordTable, (self.vector, self.width, self.capacity)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.rows[row] = self.vector(word)
        self.letters += len(word)
        return row

    def total(self, words: list[str]) -> np.ndarray:
        """The sum of the vectors of all words, repeats included."""
        if self.rows is None:
            self.rows = np.zeros((self.capacity + WORDS_AT_ONCE, self.width))
        total = np.zeros(self.width)
        for at in range(0, len(words), WORDS_AT_ONCE):
            if len(self) > self.capacity or self.letters > LETTERS_EACH * self.capacity:
                self.clear()
                self.letters = 0
            block = words[at:at + WORDS_AT_ONCE]
            total += self.rows[np.fromiter(map(self.__getitem__, block), np.int64, len(block))].sum(0)
        return total
