"""Scores documents by the difference of two language models.

A target model is counted over documents known to be good, a background model
over all documents. Both are bigram models over one vocabulary, that of all
documents, with unigrams below them. A document's score is the mean, over its
tokens, of the background's loss less the target's: above 0, the text is more
like the target than like the corpus.

What a document itself adds is taken out of both models before it is scored,
so a document does not look familiar because it was counted.

The counts grow with the corpus and are never held in one place. Texts are cut
into blocks of about `BLOCK_BYTES`. Each block lists its different words and
pairs in order of their hashes, cut into ranges. Spark brings the lists of a
range together, and each list gets the sums over all lists back, in its own
order. The block then finds the counts of its words by their place alone. A
frequent word costs one entry per block. Hashes have 48 bits, so one in some
ten thousand pairs is confused with another once there are 10**10 of them.

Null and empty texts have no tokens and score 0. Repeated rows get equal
scores, and each is counted.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_dimension
from .common import text_slices, texts_of, written

BLOCK_BYTES = 4 << 20       # a task holds some 20 times as much while it sorts a block's words
RANGE_BYTES = 16 << 20      # text per range of hashes
MIN_RANGE_BITS = 5
PAIR_WEIGHT = 0.5
MAX_CACHED = 200_000
PAIR = np.uint64(1 << 16)   # the lowest bit that is kept tells pairs from words
KEPT = np.uint64(2**64 - 2**16)
MIX = np.uint64(0x9E3779B97F4A7C15)
TOKEN = re.compile(r"\w+|[^\w\s]+")


class TokenHashes(dict):
    """Maps a token to its 64-bit hash."""

    def __missing__(self, token: str) -> int:
        if len(self) > MAX_CACHED:
            self.clear()
        found = self[token] = xxhash.xxh3_64_intdigest(token.encode("utf-8", "replace"))
        return found


def grams(texts: list[str], hashes: TokenHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the tokens of all texts: text number, key of the word, and key of the pair with the word before."""
    rows = []
    for text in texts:
        tokens = TOKEN.findall(text.lower())
        rows.append(np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens)))
    sizes = np.array([len(r) for r in rows], np.int64)
    words = np.concatenate([*rows, np.zeros(0, np.uint64)])
    before = np.append(np.uint64(0), words[:-1])[:len(words)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0      # a text starts after nothing
    pairs = (before ^ (before >> np.uint64(29))) * MIX + words
    pairs = (pairs ^ (pairs >> np.uint64(32))) * MIX
    return np.repeat(np.arange(len(texts)), sizes), words & KEPT & ~PAIR, pairs & KEPT | PAIR


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in few bytes: the first bytes of all come together, then the second ones, and so on."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) + len(numbers).to_bytes(8, "little")


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[-8:], "little")
    planes = np.frombuffer(pa.decompress(data[:-8], 8 * size, codec="zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).reshape(-1).view("<u8")


def blocks_of(documents: DataFrame, range_bits: int) -> DataFrame:
    """The texts (text, id, target) with the number of their block, and the lists of each block.

    A list has a `range`, the `keys` of its words and pairs, and how often
    they stand in all texts of the block (`n`) and in the target's (`n_target`),
    all `packed`, the keys as differences.
    """
    id_type = dict(documents.dtypes)["id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, block, size, seen, id_kind = TokenHashes(), TaskContext.get().partitionId() << 32, 0, [], pa.null()
        names = ["text", "id", "target", "block", "range", "keys", "n", "n_target"]

        def lists() -> pa.RecordBatch:
            keys, place, n = np.unique(np.concatenate([x for x, _ in seen]), return_inverse=True, return_counts=True)
            in_target = np.bincount(place[np.concatenate([x for _, x in seen])], minlength=len(keys))
            ranges = (keys >> np.uint64(64 - range_bits)).astype(np.int64)
            starts = np.flatnonzero(np.diff(ranges, prepend=-1))
            parts = [slice(a, b) for a, b in pairwise([*starts.tolist(), len(keys)])]
            return pa.RecordBatch.from_arrays(
                [pa.nulls(len(parts), pa.string()), pa.nulls(len(parts), id_kind), pa.nulls(len(parts), pa.bool_()),
                 pa.array(np.full(len(parts), block)), pa.array(ranges[starts]),
                 pa.array([packed(np.diff(keys[x], prepend=np.uint64(0))) for x in parts], pa.binary()),
                 *(pa.array([packed(c[x]) for x in parts], pa.binary()) for c in (n, in_target))],
                names=names)

        for batch in text_slices(batches, max_bytes=BLOCK_BYTES // 4):
            id_kind = batch.column(1).type
            owner, words, pairs = grams(texts_of(batch.column(0)), hashes)
            target = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)[owner]
            seen.append((np.concatenate([words, pairs]), np.concatenate([target, target])))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(batch), block)), pa.nulls(len(batch), pa.int64()),
                 *(pa.nulls(len(batch), pa.binary()) for _ in range(3))], names=names)
            size += batch.column(0).nbytes
            if size >= BLOCK_BYTES:
                yield lists()
                block, size = block + 1, 0
                seen.clear()
        if seen:
            yield lists()

    return documents.select("text", "id", "target").mapInArrow(
        cut, f"text string, id {id_type}, target boolean, block long, range long, keys binary, n binary, n_target binary")


def summed(lists: pa.Table) -> pa.Table:
    """The lists of one range, with counts summed over all of them.

    One more row, without a block, holds how many different words the range
    has and how often they stand in all texts and in the target.
    """
    keys = [np.cumsum(unpacked(x)) for x in lists["keys"].to_pylist()]
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    borders = np.cumsum([len(x) for x in keys])[:-1]
    is_word = found & PAIR == 0
    columns, words = [], [int(is_word.sum())]
    for name in ("n", "n_target"):
        own = np.concatenate([unpacked(x) for x in lists[name].to_pylist()])
        total = np.bincount(place, own, len(found)).astype(np.int64)
        columns.append([*(packed(x) for x in np.split(total[place], borders)), None])
        words.append(int(total[is_word].sum()))
    return pa.table({
        "block": pa.array([*lists["block"].to_pylist(), None], pa.int64()),
        "range": pa.array([*lists["range"].to_pylist(), None], pa.int64()),
        "n": pa.array(columns[0], pa.binary()), "n_target": pa.array(columns[1], pa.binary()),
        "words": pa.array([*[None] * len(keys), words], pa.list_(pa.int64()))})


def differences(texts: list[str], target: np.ndarray, hashes: TokenHashes, counts: np.ndarray, totals: np.ndarray,
                vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Token count and mean loss difference per token of each text of a block.

    `counts` has a column for each different key of the block, in order;
    its rows, like `totals`, are those of all texts, then of the target.
    """
    owner, words, pairs = grams(texts, hashes)
    sizes = np.bincount(owner, minlength=len(texts))
    if not len(owner):
        return sizes, np.zeros(len(texts))

    def own(at: np.ndarray) -> np.ndarray:
        _, back, n = np.unique(owner << 32 | at, return_inverse=True, return_counts=True)
        return n[back]

    words, pairs = np.split(np.unique(np.concatenate([words, pairs]), return_inverse=True)[1], 2)
    own_words, own_pairs = own(words), own(pairs)
    first = np.append(True, owner[1:] != owner[:-1])
    loss = np.zeros(len(owner))
    for count, total, counted, sign in zip(counts, totals, (np.ones(len(texts), bool), target), (1, -1), strict=True):
        word = count[words] - own_words * counted[owner]
        # A pair at the start of a text has no word before it, so only its word counts.
        pair = np.where(first, 0, count[pairs] - own_pairs * counted[owner])
        before = np.where(first, 0, np.append(0, word[:-1]))
        chance = (word + 0.5) / (total - (sizes * counted)[owner] + 0.5 * vocabulary)
        loss -= sign * np.log((pair + 2 * chance) / (before + 2) * PAIR_WEIGHT + chance * (1 - PAIR_WEIGHT))
    return sizes, np.bincount(owner, loss, len(texts)) / np.maximum(sizes, 1)


def score_difference(documents: DataFrame, target: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """(id, n_tokens, score) for every row; `target` holds the ids of the target's documents."""
    chosen = target.select(F.col(id_column).alias("id")).distinct().withColumn("target", F.lit(True))
    size = documents.agg(F.sum(F.octet_length(F.col(text_column).cast("string")))).first()[0] or 0
    range_bits = max(MIN_RANGE_BITS, (size // RANGE_BYTES).bit_length())
    texts = documents.select(F.col(text_column).cast("string").alias("text"), F.col(id_column).alias("id"))
    blocks = written(blocks_of(join_dimension(texts, chosen, ["id"]).select(
        "text", "id", F.coalesce("target", F.lit(False)).alias("target")), range_bits), "blocks")
    sums = written(blocks.where("range IS NOT NULL").select("block", "range", "keys", "n", "n_target").groupBy(
        "range").applyInArrow(summed, "block long, range long, n binary, n_target binary, words array<long>"), "sums")
    vocabulary, *totals = (x or 0 for x in sums.where("block IS NULL").agg(
        *(F.sum(F.col("words")[k]) for k in range(3))).first())
    dealt = blocks.where("range IS NULL").drop("keys").unionByName(
        sums.where("block IS NOT NULL").drop("words"), allowMissingColumns=True).repartition(
        "block").sortWithinPartitions("block", F.col("range").asc_nulls_last())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, parts = TokenHashes(), None, []

        def block_scores() -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts).combine_chunks()
            lists = rows.filter(rows["range"].is_valid())
            texts = rows.filter(rows["range"].is_null())
            counts = [np.concatenate([np.zeros(0, np.int64), *(unpacked(n).view(np.int64) for n in lists[x].to_pylist())])
                      for x in ("n", "n_target")]
            sizes, score = differences(texts_of(texts["text"]), texts["target"].to_numpy().astype(bool), hashes, counts,
                                       totals, vocabulary)
            return pa.RecordBatch.from_arrays([texts["id"].combine_chunks(), pa.array(sizes), pa.array(score)],
                                              names=[id_column, "n_tokens", "score"])

        for batch in batches:
            block = batch["block"].to_numpy()
            borders = np.flatnonzero(block[1:] != block[:-1]) + 1
            for start, stop in pairwise([0, *borders.tolist(), len(block)] if len(block) else []):
                if parts and block[start] != held:
                    yield block_scores()
                    parts.clear()
                held = block[start]
                parts.append(batch.slice(start, stop - start))
        if parts:
            yield block_scores()

    return dealt.mapInArrow(scored, f"`{id_column}` {dict(documents.dtypes)[id_column]}, n_tokens long, score double")
