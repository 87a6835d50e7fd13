"""Words of a text as hashed feature ids, for classifiers trained on words."""

import re
import zlib

import numpy as np

WORD = re.compile(r"[^\W\d_]+")
FEATURES = 3
MAX_CACHED_WORDS = 200_000


class WordHasher(dict):
    """Maps a word to a row of `table`: the hashes of the word and of its two stems.

    Inflected forms share the hashes of their first four and six letters.
    The cache is emptied when it is full, so memory stays bounded.
    """

    def __init__(self, bits: int):
        super().__init__()
        self.shift = 32 - bits
        self.table = np.zeros((1024, FEATURES), np.int32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        parts = (word, word[:4] + "\x00", word[:6] + "\x01")
        self.table[row] = [(zlib.crc32(p.encode("utf-8", "replace")) * 0x9E3779B1 & 0xFFFFFFFF) >> self.shift
                           for p in parts]
        self[word] = row
        return row

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Feature ids of all words of all texts in a row, and the word count of each text."""
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        rows, counts = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = WORD.findall(text.lower())
            counts[i] = len(words)
            rows.append(np.fromiter(map(self.__getitem__, words), np.int32, len(words)))
        flat = np.concatenate(rows) if rows else np.zeros(0, np.int32)
        return self.table[flat], counts
