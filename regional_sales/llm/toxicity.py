"""A convolutional text classifier for toxicity.

A text is a row of words. Each word is the hashed embedding of itself and of
its stems; filters of several widths slide over the words, the highest
response of each filter in the text is kept, and a logistic layer turns
these into a score. A threshold is calibrated for each language, and scores
are shifted so that 0.5 is the threshold everywhere. The language is guessed
from the words, so a score depends on nothing but the text.

Every labelled text takes part in the training, where it lies: each task
counts and trains on its own texts, a few at a time, and Spark adds up the
counts and averages the networks. What reaches the driver has the size of the
network, however many texts there are.

Null and empty texts have no words and get the score of a text in which no
filter responds. Repeated rows get equal scores. A text of any length is
scored whole; long ones are convolved in blocks.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_dimension
from .common import text_slices, texts_of
from .word_hashes import FEATURES, WordHasher

BITS = 17
DIM = 6
WIDTHS = (1, 2, 3)
FILTERS = 8
BLOCK = 1 << 15
ROUNDS = 2                      # times that the tasks' networks are averaged
EPOCHS = 2                      # passes over a task's texts in each round
RATE = 0.01
UNIT = 1 << 20                  # changes are added up as whole numbers of 1 / UNIT, in any order
LEAST_HELD = 50
MAX_LABELS_TO_BROADCAST = 5_000_000

SHAPES = {"embeddings": (1 << BITS, DIM), **{f"filter{w}": (w, FEATURES * DIM, FILTERS) for w in WIDTHS},
          "biases": (len(WIDTHS), FILTERS), "weights": (len(WIDTHS) * FILTERS,), "bias": (1,)}


def named_parts(blocks: np.ndarray) -> dict[str, np.ndarray]:
    """The parameters by name, as views of `blocks`, which holds them all in rows of DIM."""
    flat, parts, at = blocks.reshape(-1), {}, 0
    for name, shape in SHAPES.items():
        parts[name] = flat[at:at + int(np.prod(shape))].reshape(shape)
        at += parts[name].size
    return parts


@dataclass
class ToxicityModel:
    blocks: np.ndarray              # all parameters of the network, see `named_parts`
    languages: np.ndarray           # bucket x language: log frequency of the word's hash
    thresholds: np.ndarray          # per language, and one last for texts without words

    def responses(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Highest response of every filter in each text; ids are those of all texts in a row."""
        parts = named_parts(self.blocks)
        pooled = np.zeros((len(counts), len(WIDTHS) * FILTERS), np.float32)
        starts = np.concatenate([[0], np.cumsum(counts)])
        for a in range(0, len(ids), BLOCK):
            b = min(len(ids), a + BLOCK)
            x = parts["embeddings"][ids[a:b + max(WIDTHS) - 1]].reshape(-1, FEATURES * DIM)
            first = int(np.searchsorted(starts, a, side="right")) - 1
            last = int(np.searchsorted(starts, b, side="left"))
            docs = np.arange(first, last)
            docs = docs[counts[docs] > 0]
            at = np.maximum(starts[docs], a) - a
            left = np.repeat(starts[docs + 1], np.diff(np.append(at, b - a))) - np.arange(a, b)
            for k, width in enumerate(WIDTHS):
                z = x[:b - a] @ parts[f"filter{width}"][0]
                for j in range(1, width):
                    part = x[j:j + b - a] @ parts[f"filter{width}"][j]
                    z[:len(part)] += part
                z += parts["biases"][k]
                if width > 1:
                    z[left < width] = 0  # would reach into the next text
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                pooled[docs, own] = np.maximum(pooled[docs, own], np.maximum.reduceat(z, at, axis=0))
        return pooled

    def logits(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        parts = named_parts(self.blocks)
        return self.responses(ids, counts) @ parts["weights"] + parts["bias"]

    def language(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Number of the likeliest language of each text; the last number for texts without words."""
        found = np.full(len(counts), len(self.thresholds) - 1)
        some = counts > 0
        if some.any() and self.languages.shape[1]:
            starts = (np.cumsum(counts) - counts)[some]
            votes = np.add.reduceat(self.languages[ids[:, 0]], starts, axis=0)
            found[some] = votes.argmax(axis=1)
        return found

    def scores(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        z = self.logits(ids, counts) - self.thresholds[self.language(ids, counts)]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30).astype(np.float64)))


class Trainer:
    """Fits the parameters of a network in place, by Adam, to one group of texts after another."""

    def __init__(self, blocks: np.ndarray, importance: np.ndarray, seed: int = 7):
        self.parts = named_parts(blocks)
        self.importance = importance            # of a clean and of a toxic text
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.parts.items() if k != "embeddings"}
        self.spread = np.full(1 << BITS, 1e-3, np.float32)
        self.rng = np.random.default_rng(seed)
        self.step = 0

    def fit(self, ids: np.ndarray, counts: np.ndarray, toxic: np.ndarray, epochs: int = EPOCHS) -> None:
        rows, starts = np.flatnonzero(counts), np.cumsum(counts) - counts
        for _ in range(epochs if len(rows) else 0):
            self.rng.shuffle(rows)
            for chosen in np.array_split(rows, max(1, len(rows) // 32)):
                self.descend([ids[starts[d]:starts[d] + counts[d]] for d in chosen], toxic[chosen])

    def descend(self, texts: list[np.ndarray], toxic: np.ndarray) -> None:
        """One step against the error on a few texts, each given by its words' ids."""
        self.step += 1
        parts = self.parts
        grads = {k: np.zeros_like(parts[k]) for k in self.moments}
        pooled = np.zeros((len(texts), len(WIDTHS) * FILTERS), np.float32)
        best = np.zeros((len(texts), len(WIDTHS), FILTERS), np.int64)
        inputs = [parts["embeddings"][text].reshape(-1, FEATURES * DIM) for text in texts]
        for i, x in enumerate(inputs):
            for k, width in enumerate(WIDTHS):
                n = len(x) - width + 1
                if n < 1:
                    continue
                z = sum(x[j:j + n] @ parts[f"filter{width}"][j] for j in range(width)) + parts["biases"][k]
                best[i, k] = z.argmax(axis=0)
                pooled[i, k * FILTERS:(k + 1) * FILTERS] = np.maximum(z.max(axis=0), 0)
        out = 1 / (1 + np.exp(-np.clip(pooled @ parts["weights"] + parts["bias"], -30, 30)))
        error = ((out - toxic) * self.importance[toxic]).astype(np.float32) / len(texts)
        grads["weights"], grads["bias"] = error @ pooled, error.sum(keepdims=True)
        back = np.outer(error, parts["weights"]) * (pooled > 0)
        for i, text in enumerate(texts):
            for k, width in enumerate(WIDTHS):
                g = back[i, k * FILTERS:(k + 1) * FILTERS]
                live = np.flatnonzero(g)
                if not len(live):
                    continue
                grads["biases"][k] += g
                at = best[i, k, live]
                for j in range(width):
                    grads[f"filter{width}"][j][:, live] += inputs[i][at + j].T * g[live]
                    to_words = (parts[f"filter{width}"][j][:, live] * g[live]).T.reshape(-1, DIM)
                    buckets = text[at + j].reshape(-1)
                    np.add.at(self.spread, buckets, (to_words ** 2).sum(axis=1))
                    np.add.at(parts["embeddings"], buckets, -RATE * to_words / np.sqrt(self.spread[buckets])[:, None])
        for name, (m, v) in self.moments.items():
            m += 0.1 * (grads[name] - m)
            v += 0.001 * (grads[name] ** 2 - v)
            parts[name] -= RATE * (m / (1 - 0.9 ** self.step)) / (np.sqrt(v / (1 - 0.999 ** self.step)) + 1e-7)


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic, lang, held) of every document with a label; a fifth is held back from fitting, for calibration."""
    rows = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    texts = documents.where("text IS NOT NULL").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 4
    return join_dimension(texts, rows, ["doc_id"], "inner", MAX_LABELS_TO_BROADCAST).select(
        "text", "toxic", "lang", held.alias("held"))


def count_words(rows: DataFrame) -> pa.Table:
    """How often each hashed word occurs: in texts of each class (`toxic`), and at all in each language (`lang`).

    Held texts count in the languages only. Bucket -1 has the number of texts
    of each class, and of held ones under class 2.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BITS)
        totals = defaultdict(lambda: np.zeros((1 << BITS) + 1, np.int64))
        for batch in text_slices(batches):
            ids, counts = hasher.texts(texts_of(batch.column(0)))
            toxic, lang, held = (np.array(c.to_pylist(), object) for c in batch.columns[1:])
            group = np.where(held.astype(bool), 2, toxic.astype(np.int64))
            doc = np.repeat(np.arange(len(counts)), counts)
            for k in range(3):
                totals[k, None][-1] += (group == k).sum()
            for k, text in zip(group, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
                if k < 2:
                    totals[k, None][text.reshape(-1)] += 1      # once a text, however often it has the word
            for name in {x for x in lang if x is not None}:
                totals[None, name][:-1] += np.bincount(ids[(lang == name)[doc], 0], minlength=1 << BITS)
        for (k, name), n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k] * len(at), pa.int32()), pa.array([name] * len(at), pa.string()),
                 pa.array(np.where(at == 1 << BITS, -1, at), pa.int32()), pa.array(n[at])], names=["toxic", "lang", "bucket", "n"])

    return rows.mapInArrow(counted, "toxic int, lang string, bucket int, n long").groupBy("toxic", "lang", "bucket").agg(
        F.sum("n").alias("n")).toArrow()


def starting_model(counts: pa.Table, seed: int = 7) -> tuple[ToxicityModel, np.ndarray]:
    """A network that goes by the odds of single words, and the number of texts by class, held ones last."""
    toxic = counts["toxic"].fill_null(-1).to_numpy()
    bucket, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
    texts = np.array([n[(toxic == k) & (bucket < 0)].sum() for k in range(3)])
    seen = np.zeros((2, 1 << BITS))
    for k in range(2):
        own = (toxic == k) & (bucket >= 0)
        seen[k, bucket[own]] = n[own]
    rng = np.random.default_rng(seed)
    size = sum(int(np.prod(shape)) for shape in SHAPES.values())
    blocks = np.zeros((-(-size // DIM), DIM), np.float32)
    parts = named_parts(blocks)
    parts["embeddings"][:] = rng.normal(0, 0.05, parts["embeddings"].shape)
    odds = np.log((seen[1] + 3) / (seen[0] + 3) * (max(1, texts[0]) / max(1, texts[1]))).clip(-1, 5)
    parts["embeddings"][:, 0] = np.where(seen.any(axis=0), odds, parts["embeddings"][:, 0])
    for width in WIDTHS:
        parts[f"filter{width}"][:] = rng.normal(0, 0.05, parts[f"filter{width}"].shape)
        parts[f"filter{width}"][:, ::DIM, : FILTERS // 2] += 0.5 / width
    parts["biases"][:], parts["weights"][:], parts["bias"][:] = -0.5, 0.1, -1
    lang = counts["lang"].dictionary_encode().combine_chunks()
    found = lang.dictionary.to_pylist()
    codes, names = lang.indices.fill_null(-1).to_numpy(zero_copy_only=False), sorted(found)
    languages = np.full((1 << BITS, len(names)), 0.1, np.float32)
    for k, name in enumerate(names):
        own = codes == found.index(name)
        languages[bucket[own], k] += n[own]
    return ToxicityModel(blocks, np.log(languages / languages.sum(axis=0)), np.zeros(len(names) + 1)), texts


def average_training(rows: DataFrame, blocks: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """The parameters after each task trained a copy of them on its own texts, averaged by the number of texts.

    Embeddings are averaged over the tasks that changed them.
    """
    changes = [f"change{k}" for k in range(DIM)]

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, own, texts = WordHasher(BITS), blocks.copy(), 0
        trainer = Trainer(own, importance)
        for batch in text_slices(batches):
            trainer.fit(*hasher.texts(texts_of(batch.column(0))), batch.column(1).to_numpy())
            texts += batch.num_rows
        place = np.flatnonzero((own != blocks).any(axis=1))
        change = np.rint((own[place] - blocks[place]).astype(np.float64) * UNIT).astype(np.int64) * texts
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(np.full(len(place), texts)),
                                          *(pa.array(x) for x in change.T)], names=["place", "texts", *changes])

    schema = ", ".join(["place int", "texts long", *(f"{c} long" for c in changes)])
    sums = rows.select("text", "toxic").mapInArrow(trained, schema).groupBy("place").agg(
        *(F.sum(c).alias(c) for c in ("texts", *changes))).toArrow()
    result = blocks.copy()
    total = np.stack([sums[c].to_numpy() for c in changes], axis=1)
    result[sums["place"].to_numpy()] += total / UNIT / sums["texts"].to_numpy()[:, None]
    return result


def best_threshold(z: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The threshold with the best balance of precision and recall, midway between the logits beside it.

    `toxic` and `clean` count the texts with each logit of `z`, all different
    and in falling order.
    """
    if not toxic.any() or not clean.any():
        return 0.0
    hits = np.cumsum(toxic)
    k = int((2 * hits / (np.cumsum(toxic + clean) + hits[-1])).argmax())
    return float(z[k] + z[min(k + 1, len(z) - 1)]) / 2


def calibrate(rows: DataFrame, model: ToxicityModel) -> np.ndarray:
    """A threshold for each language, and one over all texts for languages with few of them.

    Texts are counted by their logit in hundredths.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BITS)
        for batch in text_slices(batches):
            words = hasher.texts(texts_of(batch.column(0)))
            z = np.rint(np.clip(model.logits(*words), -30, 30) * 100)
            yield pa.RecordBatch.from_arrays([pa.array(model.language(*words), pa.int32()), pa.array(z, pa.int32(), safe=False),
                                              batch.column(1)], names=["language", "z", "toxic"])

    found = rows.select("text", "toxic").mapInArrow(measured, "language int, z int, toxic int").groupBy("language", "z").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).toPandas()

    def threshold(part) -> float:
        bins = part.groupby("z")[["toxic", "clean"]].sum().sort_index(ascending=False)
        return best_threshold(bins.index.to_numpy() / 100, bins["toxic"].to_numpy(), bins["clean"].to_numpy())

    thresholds = np.full(len(model.thresholds), threshold(found))
    for k in range(len(thresholds) - 1):
        own = found[found["language"] == k]
        if own["toxic"].sum() >= 10 and own["clean"].sum() >= 10:
            thresholds[k] = threshold(own)
    return thresholds


def fit_toxicity(documents: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> ToxicityModel:
    """Train on all documents with a `toxic` label.

    Rows without an id, label or text take no part. The classes weigh the same
    however many texts they have. With no labelled rows every text scores alike.
    """
    rows = labelled_texts(documents, labels)
    model, texts = starting_model(count_words(rows))
    importance = texts[:2].sum() / 2 / np.maximum(1, texts[:2])
    for _ in range(rounds):
        model.blocks = average_training(rows.where(~F.col("held")), model.blocks, importance)
    model.thresholds = calibrate(rows.where("held") if texts[2] >= LEAST_HELD else rows, model)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, score) for every row; a score of 0.5 or more means toxic."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BITS)
        for batch in text_slices(batches):
            score = model.scores(*hasher.texts(texts_of(batch.column(0))))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(score)], names=[id_column, "score"])

    schema = f"`{id_column}` {dict(documents.dtypes)[id_column]}, score double"
    return documents.select(text_column, id_column).mapInArrow(scored, schema)


def drop_toxic(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The rows whose text scores below 0.5, with all their columns."""
    column = documents.columns.index(text_column)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BITS)
        for batch in text_slices(batches, column):
            yield batch.filter(pa.array(model.scores(*hasher.texts(texts_of(batch.column(column)))) < 0.5))

    return documents.mapInArrow(kept, documents.schema)
