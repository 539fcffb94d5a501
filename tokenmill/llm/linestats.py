"""Counts over the words and lines of texts, for scoring and filtering them."""

from __future__ import annotations

import numpy as np

from tokenmill.llm.textbytes import BYTE_VALUES, Prefix, TextBytes, rows_of


def _kind(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


SYMBOL = _kind("#*$%&|<>")
UPPER, DIGIT, LETTER = (np.array([b < 128 and f(chr(b)) for b in range(256)])
                        for f in (str.isupper, str.isdigit, str.isalpha))
MARK = _kind(".,;:!?")
SHOUT = _kind("!")
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def repeats(keys: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more in their group, and which of them come later."""
    order = np.lexsort((np.arange(len(keys)), keys, group))
    k, g = keys[order], group[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = (k[1:] == k[:-1]) & (g[1:] == g[:-1])
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order], later[order] = same[:-1] | same[1:], same[:-1]
    return again, later


class Lines:
    """The lines with a word of each text (split at line feeds), and their words."""

    def __init__(self, text: TextBytes):
        self.text = text
        data = text.data
        self.doc = rows_of(text.offsets)
        self.starts, self.ends, self.word_offsets = text.words()
        self.word_doc = rows_of(self.word_offsets)
        self.hashes = Prefix(BYTE_VALUES[data])
        self.words = self.hashes.spans(self.starts, self.ends)
        size = np.diff(self.word_offsets)

        windows = Prefix(self.words).windows(3)
        at = np.flatnonzero(self.word_doc[2:] == self.word_doc[:-2]) if len(self.words) > 2 else np.zeros(0, np.int64)
        at = at[repeats(windows[at], self.word_doc[at])[0]]
        self.repeated_word = np.zeros(len(self.words), bool)
        for i in range(3):
            self.repeated_word[at + i] = True

        bounds = np.unique(np.concatenate([text.offsets, np.flatnonzero(data == 10) + 1]))
        self.first_word = np.searchsorted(self.starts, bounds)
        full = np.flatnonzero(np.diff(self.first_word) > 0)
        self.begin, end = bounds[full], bounds[full + 1]
        self.end = np.where(data[end - 1] == 10, end - 1, end) if len(full) else end
        self.first_word, self.last_word = self.first_word[full], self.first_word[full + 1]
        self.line_doc = self.doc[self.begin] if len(full) else np.zeros(0, np.int64)
        self.repeated_line, self.later_line = repeats(self.hashes.spans(self.begin, self.end), self.line_doc)
        self.n_words = size

    def per_line(self, values: np.ndarray) -> np.ndarray:
        """Sums of one value per byte over the lines."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.end] - total[self.begin]

    def words_per_line(self, values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.last_word] - total[self.first_word]

    def per_document(self, values: np.ndarray, doc: np.ndarray | None = None) -> np.ndarray:
        """Sums over documents, of one value per byte or per item of ``doc``."""
        return np.bincount(self.doc if doc is None else doc, values, len(self.text)).astype(np.int64)

    def word_chars(self) -> np.ndarray:
        """Code points in words, by document."""
        total = np.concatenate([[0], np.cumsum(_FIRST_BYTE[self.text.data], dtype=np.int64)])
        return self.per_document(total[self.ends] - total[self.starts], self.word_doc)
