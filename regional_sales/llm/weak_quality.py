"""A quality classifier learned without labels.

Several simple rules each call a document good or poor, or abstain. They
overlap and err, so their accuracies are estimated by expectation
maximisation: documents are counted per pattern of votes, and rule accuracies
and the patterns' chances of being good are fitted to each other in turn.
These chances then label a bounded sample of documents, on which a linear
scorer over hashed words and word shapes is trained. It scores every whole
text.

Counts cover all documents. There are at most 3 to the number of rules
patterns, so they fit on the driver. Null and empty texts have no words and
score 0. Repeated rows get equal scores.
"""

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_slices, texts_of, written

BITS = 18
MAX_SAMPLE = 5000
RULES = ["signs", "capitals", "length", "letters", "sentences", "word_length", "lines"]
SIGNS = list(b"#*$%&|<>!{}=")
STOPS = list(b".?!\n")
MAX_CACHED = 200_000


def votes(text: str) -> list[int]:
    """What each of `RULES` says of a text: 1 good, 0 poor, -1 nothing."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    seen = np.bincount(data, minlength=256)
    size, capitals = len(text), seen[65:91].sum()
    letters = capitals + seen[97:123].sum() + seen[192:].sum()
    words = seen[32] + seen[10] + 1
    lines = text.split("\n")
    different = len(set(lines)) / len(lines)
    signs, stops = seen[SIGNS].sum(), seen[STOPS].sum()
    return [1 if good else 0 if poor else -1 for good, poor in (
        (signs < 0.01 * letters, signs > 0.05 * letters),
        (capitals < 0.1 * letters, capitals > 0.4 * letters),
        (words > 100, words < 30),
        (letters > 0.75 * size, letters < 0.65 * size),
        (0.02 * words <= stops <= 0.25 * words, stops > 0.6 * words),
        (3.5 <= letters / words <= 9, not 2.5 <= letters / words <= 12),
        (different > 0.95, different < 0.7))]


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance that a document is good, by pattern of votes (1, 0, or -1 for none)."""
    said = patterns >= 0
    good = np.where(said.any(axis=1), ((patterns == 1).sum(axis=1) + 0.5) / (said.sum(axis=1) + 1), 0.5)
    for _ in range(rounds):
        weights = np.stack([(1 - good) * counts, good * counts])
        chance = np.stack([[(w @ (patterns == v) + 1) / (w.sum() + 3) for v in (-1, 0, 1)] for w in weights])
        prior = weights.sum(axis=1) / weights.sum()
        logs = np.log(prior)[:, None] + sum(
            np.log(chance[:, patterns[:, k] + 1, k]) for k in range(patterns.shape[1]))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    return good


class ShapeHasher(dict):
    """Maps a token to its row of `table`: the hashes of its letters and of its shape."""

    def __init__(self):
        super().__init__()
        self.table = np.zeros((1024, 2), np.int32)

    def __missing__(self, token: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        shape = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d+", "0", token))
        self.table[row] = [zlib.crc32(x.encode("utf-8", "replace")) >> (32 - BITS) for x in (token.lower(), shape + "\x00")]
        self[token] = row
        return row

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self) > MAX_CACHED:
            self.clear()
        split = [text.split() for text in texts]
        rows = [np.fromiter(map(self.__getitem__, words), np.int32, len(words)) for words in split]
        return self.table[np.concatenate([*rows, np.zeros(0, np.int32)])], np.array([len(x) for x in split])


def mean_weights(weights: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.bincount(owner, weights[ids].sum(axis=1), len(counts)) / np.maximum(counts, 1)


def train_scorer(ids: np.ndarray, counts: np.ndarray, good: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of hashed features, and last a constant, by logistic regression on chances."""
    weights, spread = np.zeros((1 << BITS) + 1), np.full((1 << BITS) + 1, 1e-8)
    owner = np.repeat(np.arange(len(counts)), counts)
    for _ in range(rounds if len(counts) else 0):
        error = 1 / (1 + np.exp(-(mean_weights(weights, ids, counts) + weights[-1]).clip(-30, 30))) - good
        each = (error / np.maximum(counts, 1))[owner] / len(counts)
        slope = sum(np.bincount(ids[:, k], each, len(weights)) for k in (0, 1))
        slope[-1] = error.mean()
        spread += slope ** 2
        weights -= 0.5 * slope / np.sqrt(spread)
    return weights.astype(np.float32)


def fit_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                max_sample: int = MAX_SAMPLE) -> np.ndarray:
    """The scorer's weights, from the votes on all documents and a sample of at most `max_sample` texts."""
    names = RULES

    def polled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.array([votes(x) for x in texts_of(batch.column(0))], np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, found.T)], names=["key", *names])

    voted = written(documents.select(text_column, F.xxhash64(id_column, text_column).alias("key")).mapInArrow(
        polled, "key long, " + ", ".join(f"{x} int" for x in names)), "votes")
    patterns = voted.groupBy(*names).agg(F.count("*").alias("n")).toPandas()
    if patterns.empty:
        return train_scorer(np.zeros((0, 2), np.int32), np.zeros(0, np.int64), np.zeros(0))
    good = fit_votes(patterns[names].to_numpy(), patterns["n"].to_numpy())
    chances = dict(zip(map(tuple, patterns[names].to_numpy().tolist()), good, strict=True))
    sample = voted.orderBy("key").limit(max_sample).distinct()
    texts = documents.withColumn("key", F.xxhash64(id_column, text_column)).select("key", text_column).join(
        F.broadcast(sample), "key").select(F.col(text_column).alias("text"), *names)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShapeHasher()
        for batch in text_slices(batches):
            ids, counts = hasher.texts(texts_of(batch.column(0)))
            parts = np.split(ids, np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary()), *batch.columns[1:]],
                                             names=["ids", *names])

    found = texts.mapInArrow(hashed, "ids binary, " + ", ".join(f"{x} int" for x in names)).toArrow()
    ids = [np.frombuffer(x, np.int32).reshape(-1, 2) for x in found["ids"].to_pylist()]
    labels = [chances.get(x, 0.5) for x in zip(*(found[n].to_pylist() for n in names), strict=True)]
    return train_scorer(np.concatenate([*ids, np.zeros((0, 2), np.int32)]), np.array([len(x) for x in ids]),
                        np.array(labels))


def score_quality(documents: DataFrame, weights: np.ndarray, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(id, score) for every row; good texts score 0.5 or more."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShapeHasher()
        for batch in text_slices(batches):
            ids, counts = hasher.texts(texts_of(batch.column(0)))
            z = (mean_weights(weights, ids, counts) + weights[-1]).clip(-30, 30)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(np.where(counts, 1 / (1 + np.exp(-z)), 0.0))],
                                             names=[id_column, "score"])

    return documents.select(text_column, id_column).mapInArrow(
        scored, f"`{id_column}` {dict(documents.dtypes)[id_column]}, score double")
