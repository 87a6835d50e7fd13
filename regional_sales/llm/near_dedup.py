"""Near-duplicate documents by weighted MinHash over word shingles.

A text is a multiset of its runs of five words. Its signature samples that
multiset without bias: each shingle runs Poisson processes over its count,
split into the levels 0-1, 1-2, 2-4, 4-8 and so on. All texts share the points
of a level, a text takes those below its own count, and each register keeps
its earliest point. Two signatures thus agree in a register with a chance
equal to the weighted Jaccard similarity. Points come in order of time, so a
process ends as soon as no register can still profit.

Registers are hashed in bands. In each bucket of texts that share a band,
every text is compared with two pivots: the text with the most company over
all its buckets, which is mostly the original of a group of edited copies,
and one drawn by hash, which differs from band to band. A bucket thus yields
links in proportion to its size, never all its pairs. A link counts if the
true multiset overlap is high enough, and linked texts form a class.

Texts of one bucket can be alike without being like a pivot, such as form
letters with a few filled-in slots. Where a bucket still holds texts of several
classes, these are searched for all remaining links by their rarest shingles:
two texts that are alike must share one of the first few, in any order common
to all texts. Of the smaller text a ninth is enough (at a similarity of 0.8). If
texts differ in more than that, passages common to all are never looked up; if
in less, they are like every pivot.

Equal texts are one node, so copies cost nothing after the signatures. A
text of fewer than five words is one shingle, and texts without words (null
or empty ones too) are alike. Nodes are 64-bit text hashes.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import keep_rows, text_slices, texts_of, written
from .components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 4
GROUP_ROWS = 256
RARITY_SLOTS = 1 << 18
WORD = re.compile(r"\w+")
M1, M2, M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * M2
    x = (x ^ (x >> np.uint64(27))) * M3
    return x ^ (x >> np.uint64(31))


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of `words` words of a text."""
    found = WORD.findall(text.lower())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    if not size:
        return np.zeros(1, np.uint64)
    total = hashes[:len(hashes) - size + 1].copy()
    for k in range(1, size):
        total = mixed(total) + hashes[k:len(hashes) - size + 1 + k]
    return mixed(total)


def signatures(texts: list[np.ndarray], registers: int = BANDS * ROWS) -> np.ndarray:
    """Weighted MinHash signatures of multisets of hashes; one row per multiset."""
    sizes = np.array([len(x) for x in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    flat = np.concatenate(texts)
    order = np.lexsort((flat, owner))
    flat, owner = flat[order], owner[order]
    new = np.append(True, (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1]))
    at = np.flatnonzero(new)
    element, text, count = flat[at], owner[at], np.diff(np.append(at, len(flat)))
    levels = [(element, text, np.ones(len(at)), count.astype(np.float64), np.zeros(len(at), np.uint64))]
    level, low = 1, 1
    while (some := count > low).any():
        levels.append((element[some], text[some], np.full(some.sum(), float(low)), (count[some] - low).astype(float),
                       np.full(some.sum(), level, np.uint64)))
        level, low = level + 1, low * 2
    element, text, rate, above, level = (np.concatenate(x) for x in zip(*levels, strict=True))
    seed, time = mixed(element + M1 * (level + np.uint64(1))), np.zeros(len(element))
    best = np.full(len(texts) * registers, np.inf)
    step = M1
    while len(seed):
        step = np.uint64((int(step) + int(M1)) % 2**64)
        draw = mixed(seed + step)
        time = time - np.log1p((draw >> np.uint64(11)) * -2.0 ** -53) / rate
        place = mixed(draw + M3)
        taken = (place >> np.uint64(32)) * 2.0 ** -32 * rate < above
        np.minimum.at(best, text[taken] * registers + (place[taken] & np.uint64(0xFFFFFFFF)).astype(np.int64) % registers,
                      time[taken])
        live = time < best.reshape(-1, registers).max(axis=1)[text]
        seed, time, text, rate, above = seed[live], time[live], text[live], rate[live], above[live]
    return best.reshape(-1, registers)


def overlap(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted multisets."""
    values, counts = np.unique(one, return_counts=True)
    common = np.searchsorted(other, values, side="right") - np.searchsorted(other, values, side="left")
    shared = np.minimum(counts, common).sum()
    return shared / (len(one) + len(other) - shared)


def node_of(text_column: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_column).cast("string"), F.lit("")))


def band_keys(documents: DataFrame, text_column: str) -> DataFrame:
    """(node, keys) with one key per band, for each different text."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            found = signatures([shingles(x) for x in texts_of(batch.column(0))]).view(np.uint64)
            keys = np.full((len(found), BANDS), 0, np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                keys = mixed(keys * M1 + found[:, k::ROWS])
            keys = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32),
                                            pa.array(keys.view(np.int64).reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(1), keys], names=["node", "keys"])

    return documents.select(text_column, node_of(text_column).alias("node")).mapInArrow(
        signed, "node long, keys array<long>").groupBy("node").agg(F.first("keys").alias("keys"))


def shared_buckets(signed: DataFrame) -> DataFrame:
    """(key, node, size, drawn) for each text of every bucket with company; `drawn` is a pivot."""
    members = signed.select("node", F.explode("keys").alias("key"))
    buckets = members.groupBy("key").agg(
        F.count("*").alias("size"), F.max_by("node", F.xxhash64("node", "key")).alias("drawn")).where("size > 1")
    return members.join(buckets, "key")


def candidate_links(members: DataFrame) -> DataFrame:
    """(node, pivot): every text beside the pivots of the buckets it is in."""
    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    central = members.join(company, "node").groupBy("key").agg(
        F.max_by("node", F.struct("company", "node")).alias("central"))
    return members.join(central, "key").select("node", F.explode(F.array("drawn", "central")).alias("pivot")).where(
        "node <> pivot").distinct()


def verified_links(documents: DataFrame, links: DataFrame, text_column: str, similarity: float) -> DataFrame:
    """Those links whose texts are as similar as asked.

    Each pivot's text meets the others in groups of about `GROUP_ROWS`; a
    popular pivot is given to several groups.
    """
    sizes = links.groupBy("pivot").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("groups"))
    places = links.join(sizes, "pivot").select(
        "node", "pivot", F.pmod(F.xxhash64("node"), "groups").cast("int").alias("part"), F.lit(1).alias("role"))
    places = places.unionByName(sizes.select(
        F.col("pivot").alias("node"), "pivot", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"),
        F.lit(0).alias("role")))
    texts = documents.select(node_of(text_column).alias("node"),
                             F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")).groupBy(
        "node").agg(F.first("text").alias("text"))
    dealt = texts.join(places, "node").repartition("pivot", "part").sortWithinPartitions("pivot", "part", "role")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, own = None, np.zeros(0, np.uint64)
        for batch in text_slices(batches):
            found = []
            for text, node, group, role in zip(texts_of(batch.column(0)), *(c.to_pylist() for c in batch.columns[1:]),
                                               strict=True):
                if role == 0:
                    if group != pivot:
                        pivot, own = group, np.sort(shingles(text))
                elif overlap(np.sort(shingles(text)), own) >= similarity:
                    found.append((node, group))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)],
                                             names=["node", "pivot"])

    return dealt.select("text", "node", "pivot", "role").mapInArrow(compared, "node long, pivot long")


def unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, root) of the texts in buckets of three or more that hold several classes."""
    rooted = members.where("size > 2").join(classes, "node", "left").select(
        "key", "node", F.coalesce("root", "node").alias("root"))
    mixed_keys = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return rooted.join(mixed_keys, "key", "left_semi").select("node", "root").distinct()


def numbered(found: np.ndarray) -> np.ndarray:
    """A multiset of hashes as a set: the n-th of equal hashes gets a hash of its own."""
    found = np.sort(found)
    starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    nth = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    return mixed(found + M1 * nth.astype(np.uint64))


def rare_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """(node, root, size, shingle, place, leads) for the rarest shingles of each text (text, node, root).

    A text needs these to meet smaller texts that are like it, and those that
    lead to meet larger ones.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_SLOTS, np.int64)
        for batch in text_slices(batches):
            for text in texts_of(batch.column(0)):
                total += np.bincount((numbered(shingles(text)) % np.uint64(RARITY_SLOTS)).astype(np.int64),
                                     minlength=RARITY_SLOTS)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    known = texts.select("text").mapInArrow(counted, "slot long, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(RARITY_SLOTS, np.int64)
    rarity[known["slot"].to_numpy()] = known["n"].to_numpy()

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            chosen, sizes = [], []
            for text in texts_of(batch.column(0)):
                found = numbered(shingles(text))
                order = np.lexsort((found, rarity[(found % np.uint64(RARITY_SLOTS)).astype(np.int64)]))
                chosen.append(found[order[:len(found) - int(np.ceil(similarity * len(found) - 1e-6)) + 1]])
                sizes.append(len(found))
            lengths, sizes = np.array([len(x) for x in chosen]), np.array(sizes)
            place = np.concatenate([np.arange(n) for n in lengths])
            leading = sizes - np.ceil(2 * similarity / (1 + similarity) * sizes - 1e-6) + 1
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.repeat(c.to_numpy(), lengths)) for c in batch.columns[1:]),
                 pa.array(np.repeat(sizes, lengths)), pa.array(np.concatenate(chosen).view(np.int64)), pa.array(place),
                 pa.array(place < np.repeat(leading, lengths))],
                names=["node", "root", "size", "shingle", "place", "leads"])

    return texts.select("text", "node", "root").mapInArrow(
        first, "node long, root long, size long, shingle long, place long, leads boolean")


def remaining_links(documents: DataFrame, open_nodes: DataFrame, text_column: str, similarity: float) -> DataFrame:
    """(node, pivot): all pairs of texts of different classes that can be alike by their sizes and rarest shingles."""
    texts = written(documents.select(
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), node_of(text_column).alias("node")).join(
        open_nodes, "node").groupBy("node", "root").agg(F.first("text").alias("text")), "unsettled")
    rare = written(rare_shingles(texts, similarity), "rare-shingles")
    small, large = rare.where("leads").alias("a"), rare.alias("b")
    needed = similarity / (1 + similarity) * (F.col("a.size") + F.col("b.size")) - 1e-6
    return small.join(large, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") != F.col("b.root")) & (
        F.struct("a.size", "a.node") < F.struct("b.size", "b.node")) & (
        F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")) >= needed)).select(
        F.col("a.node").alias("node"), F.col("b.node").alias("pivot")).distinct()


def near_groups(documents: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per document: id, `class_id` (its largest id), `class_size`, `n_links` and `kept`.

    `n_links` counts the verified links of the document's text. The document
    with the largest id stays; of repeated rows with that id, one does.
    """
    members = written(shared_buckets(written(band_keys(documents, text_column), "bands")), "buckets")
    links = written(verified_links(documents, candidate_links(members), text_column, similarity), "links")
    classes = components(links, "node", "pivot")
    open_nodes = written(unsettled(members, classes), "open")
    if not open_nodes.isEmpty():
        more = written(verified_links(documents, remaining_links(documents, open_nodes, text_column, similarity),
                                      text_column, similarity), "more-links")
        links = links.unionByName(more)
        classes = components(more.unionByName(classes.select("node", F.col("root").alias("pivot"))), "node", "pivot")
    degrees = links.select(F.explode(F.array("node", "pivot")).alias("node")).groupBy("node").agg(
        F.count("*").alias("n_links"))
    known = classes.join(degrees, "node")
    rows = written(documents.select(F.col(id_column).alias("id"), node_of(text_column).alias("node"),
                                    F.monotonically_increasing_id().alias("row")).join(known, "node", "left").select(
        "id", "node", "row", F.coalesce("root", "node").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")),
        "members")
    classes = rows.groupBy("root").agg(F.max(F.struct("id", "row")).alias("keeper"), F.count("*").alias("class_size"))
    return rows.join(classes, "root").select(
        F.col("id").alias(id_column), F.col("keeper.id").alias("class_id"), "class_size", "n_links",
        (F.col("row") == F.col("keeper.row")).alias("kept"), F.col("node").alias("text_id"))


def drop_near_copies(documents: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One document of each class, with all its columns."""
    kept = near_groups(documents, similarity, id_column, text_column).where("kept").select(
        F.xxhash64(id_column).alias("id"), "text_id")
    return keep_rows(documents, kept, {"id": F.xxhash64(id_column), "text_id": node_of(text_column)})
