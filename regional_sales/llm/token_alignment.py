"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut a text into tokens. Where a token of each ends at the same
byte, the text falls into groups that can be matched on their own. The groups
are found by divide and conquer: a common end near the middle of a stretch is
located by bisection, and both halves are treated likewise until no stretch
has a common end inside. Tokens whose bytes overlap are linked, and every link
is rated by how often its pair of ids is linked in the whole corpus.

Texts that are null, empty or not reproduced byte for byte by both tokenizers
have no tokens and get zeros and an empty digest. Repeated rows count each
time and give a row each. An empty table gives no rows. Other columns are not
read. A text of any length is encoded whole, in a block of its own if it is
long.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_slices, texts_of, written
from .vocabulary import encode_text, encoder

BLOCK_BYTES = 2 << 20        # text whose links share one list of id pairs
STEPS = 24                   # bisections to either side before a whole stretch is looked up
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def next_common(a: np.ndarray, b: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """For each stretch the first place from `start` on, before `stop`, whose value in `a` is also in `b`; else -1.

    Values are sorted, and the last of `a` is also the last of `b`. Each step
    goes to the next value of `b`, and from there to the next of `a`.
    """
    found = np.full(len(start), -1)
    left, at = np.flatnonzero(start < stop), start[start < stop]
    for _ in range(STEPS):
        if not len(left):
            return found
        value = b[np.searchsorted(b, a[at])]
        hit = value == a[at]
        found[left[hit]] = at[hit]
        left, at = left[~hit], np.searchsorted(a, value[~hit])
        inside = at < stop[left]
        left, at = left[inside], at[inside]
    for number, first in zip(left, at, strict=True):
        stretch = a[first:stop[number]]
        hits = np.flatnonzero(b[np.searchsorted(b, stretch)] == stretch)
        if len(hits):
            found[number] = first + hits[0]
    return found


def common_ends(a: np.ndarray, b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in `a` of all ends that are also in `b`, where `last` has the place of each text's last end.

    All stretches of a level are divided at once, each at a common end near
    its middle. Those without one are leaves.
    """
    low, high, found = np.append(0, last[:-1] + 1), last, [last]
    # the same ends from behind, and the common start, to search towards the start of a stretch
    back_a, back_b, top = np.append(-a[::-1], 0), np.append(-b[::-1], 0), len(a) - 1
    while (wide := low < high).any():
        low, high = low[wide], high[wide]
        middle = (low + high) // 2
        cut = next_common(a, b, middle, high)
        missed = np.flatnonzero(cut < 0)
        before = next_common(back_a, back_b, top - middle[missed] + 1, top - low[missed] + 1)
        cut[missed] = np.where(before < 0, -1, top - before)
        low, high, cut = low[cut >= 0], high[cut >= 0], cut[cut >= 0]
        found.append(cut)
        # both halves side by side, so that stretches stay in order
        low, high = np.stack([low, cut + 1], 1).ravel(), np.stack([cut, high], 1).ravel()
    return np.sort(np.concatenate(found))


@cache
def piece_model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A SentencePiece model and the bytes of each of its pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model))]
    return model, pieces


@cache
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary."""
    encoding = encoder(path)
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


@cache
def labels(size: int) -> list[bytes]:
    """Every id in decimal before a comma, then before a bar, then before a semicolon."""
    return [b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(size)]


class Alignment:
    """Groups and links of several texts, each given as ids of both tokenizers."""

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.n_a, self.n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a, b))
        self.a, self.b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        a_ends, b_ends = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        self.a_last = common_ends(a_ends, b_ends, np.cumsum(self.n_a) - 1)        # last token of each group
        self.b_last = np.searchsorted(b_ends, a_ends[self.a_last])
        texts = np.cumsum(self.n_a)
        self.n_groups = np.diff(np.searchsorted(self.a_last, texts), prepend=0)
        # each token of `a` is linked to a run of tokens of `b`
        first = np.searchsorted(b_ends, np.append(0, a_ends[:-1]), side="right")
        runs = np.searchsorted(b_ends, a_ends) - first + 1
        places = np.arange(runs.sum()) + np.repeat(first - np.cumsum(runs) + runs, runs)
        self.pairs = np.repeat(self.a, runs) << 32 | self.b[places]
        self.n_links = np.diff(np.cumsum(runs)[texts - 1], prepend=0)

    def digests(self, size: int) -> list[str]:
        """SHA-256 of the groups of each text, as `a1,a2|b1;a3|b2,b3`."""
        a_marks, b_marks = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_marks[self.a_last], b_marks[self.b_last] = size, 2 * size
        in_group = np.diff(self.a_last, prepend=-1), np.diff(self.b_last, prepend=-1)
        line = np.empty(len(self.a) + len(self.b), np.int64)
        line[np.arange(len(self.a)) + np.repeat(np.append(0, self.b_last[:-1] + 1), in_group[0])] = self.a + a_marks
        line[np.arange(len(self.b)) + np.repeat(self.a_last + 1, in_group[1])] = self.b + b_marks
        ends, names = np.cumsum(self.n_a + self.n_b), labels(size)
        return [hashlib.sha256(b"".join(map(names.__getitem__, line[end - n:end].tolist()))[:-1]).hexdigest()
                for end, n in zip(ends, self.n_a + self.n_b, strict=True)]


def aligner(a_file: str, b_file: str, kind: pa.DataType) -> Callable:
    """Aligns texts block by block.

    A block gives a row for each text, whose links are numbers of id pairs,
    and a row with the list of those pairs and how often each is linked.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, a_bytes = encoder(a_file), token_bytes(a_file)
        model, b_bytes = piece_model(b_file)
        a_sizes, b_sizes = (np.array([len(x) for x in side], np.int64) for side in (a_bytes, b_bytes))
        block, held, keys, texts = TaskContext.get().partitionId() << 32, 0, [], []

        def result() -> pa.RecordBatch:
            n, full = len(keys), [i for i, found in enumerate(texts) if found]
            counts, digests, links = np.zeros((4, n), np.int64), np.full(n, "", object), np.full(n, b"", object)
            pairs = uses = np.zeros(0, np.int64)
            if full:
                own = Alignment(*([texts[i][side] for i in full] for side in (0, 1)), a_sizes, b_sizes)
                counts[:, full] = own.n_a, own.n_b, own.n_groups, own.n_links
                digests[full] = own.digests(max(len(a_bytes), len(b_bytes)))
                pairs, numbers, uses = np.unique(own.pairs, return_inverse=True, return_counts=True)
                numbers = numbers.astype("<u4")
                for i, end, size in zip(full, np.cumsum(own.n_links), own.n_links, strict=True):
                    links[i] = numbers[end - size:end].tobytes()
            return pa.RecordBatch.from_arrays([
                pa.array([block] * (n + 1), pa.int64()), pa.array([*keys, None], kind),
                *(pa.array([*column.tolist(), None], pa.int64()) for column in counts),
                pa.array([*digests, None], pa.string()), pa.array([*links, None], pa.binary()),
                *(pa.array([None] * n + [column], pa.list_(pa.int64())) for column in (pairs, uses))],
                names=["block", "key", *COUNTS, "groups_sha256", "links", "pairs", "uses"])

        for batch in text_slices(batches, max_bytes=BLOCK_BYTES // 4):
            own = texts_of(batch.column(0))
            for key, text, pieces in zip(batch.column(1).to_pylist(), own, model.encode(own, num_threads=1), strict=True):
                ids, whole, found = encode_text(encoding, " " + text), (" " + text).encode(), None
                if text and a_sizes[ids].sum() == len(whole) and whole == b"".join(map(b_bytes.__getitem__, pieces)):
                    found = ids, np.array(pieces, np.int32)
                keys.append(key)
                texts.append(found)
                held += len(whole)
            if held >= BLOCK_BYTES:
                yield result()
                block, held = block + 1, 0
                keys.clear()
                texts.clear()
        if keys:
            yield result()

    return align


def rate(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of the links of each text of a block."""
    counts, best = np.zeros(pairs.num_rows, np.int64), np.zeros(pairs.num_rows, bool)
    places = pairs["place"].to_numpy()
    counts[places], best[places] = pairs["count"].to_numpy(), pairs["best"].to_numpy(zero_copy_only=False)
    links = [np.frombuffer(x, "<u4") for x in texts["links"].to_pylist()]
    return texts.drop_columns(["block", "links"]).append_column(
        "n_best", pa.array([int(best[x].sum()) for x in links], pa.int64())).append_column(
        "count_sum", pa.array([int(counts[x].sum()) for x in links], pa.int64()))


def align_tokens(documents: DataFrame, a_file: str, b_file: str, text_column: str = "text",
                 id_column: str = "doc_id") -> DataFrame:
    """Tokens, groups and links of every document under two tokenizers.

    `a_file` is a byte-level BPE vocabulary, `b_file` a SentencePiece model.
    `n_best` counts the links whose pair is the most frequent one of its
    second id, `count_sum` adds up the frequency of every link's pair.
    """
    texts = documents.select(text_column, id_column)
    key = texts.schema[1].dataType.simpleString()
    numbers = ", ".join(f"{c} long" for c in COUNTS)
    kind = pa.int64() if key == "bigint" else pa.int32() if key == "int" else pa.string()
    aligned = written(texts.mapInArrow(aligner(a_file, b_file, kind), (
        f"block long, key {key}, {numbers}, groups_sha256 string, links binary, pairs array<long>, uses array<long>")),
        "aligned")

    listed = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "uses"))).select(
        F.col("block").alias("pair_block"), F.col("pos").alias("place"), "col.pairs", "col.uses")
    counted = listed.groupBy("pairs").agg(F.sum("uses").alias("count")).withColumn("b", F.expr("pairs & 4294967295L"))
    highest = counted.groupBy("b").agg(F.max("count").alias("highest"))
    rated = counted.join(highest, "b").select("pairs", "count", F.expr("count = highest").alias("best"))
    answers = listed.select("pair_block", "place", "pairs").join(rated, "pairs").drop("pairs")

    found = aligned.where("pairs is null").select("block", "key", *COUNTS, "groups_sha256", "links")
    return found.groupBy("block").cogroup(answers.groupBy("pair_block")).applyInArrow(
        rate, f"key {key}, {numbers}, groups_sha256 string, n_best long, count_sum long").withColumnRenamed(
        "key", id_column)
