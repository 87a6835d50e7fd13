"""How the word use of each source differs from that of the other sources of its language.

Equal texts of a language are collapsed first: one text stands for all its
copies, with the number of copies in every source. It is cut into terms once,
and its counts are added as often as it occurs. Distances between sources are
then summed over the terms that both use; what one or both lack follows from
the number of terms with each count.

Nulls in text, lang and source count as empty, repeated rows count each time,
and an empty text still makes its source occur. Ties are broken by the UTF-8
order of the compared name. An empty table gives no rows. Other columns are
not read. Long texts are cut into terms piece by piece.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import join_dimension
from .common import text_slices, written

TERM = re.compile(rb"[a-z\x80-\xff]+")
BETWEEN = re.compile(rb"[^a-z\x80-\xff]")
PIECE = 4 << 20              # bytes of a long text that are cut into terms at once
MAX_HELD = 400_000           # counts that a task holds before it passes them on

PAIR = ["lang", "source", "item"]
SCALE = 1_000_000_000        # a share of all words as a whole number
ADDED = 5                    # added to every count, so that no share is 0


def terms(text: bytes) -> Counter:
    """How often each term of a text occurs; only A-Z are lower-cased."""
    found, start, text = Counter(), 0, text.lower()
    while start < len(text):
        gap = BETWEEN.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        found.update(TERM.findall(text, start, end))
        start = end
    return found


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and numbers of documents by lang, source and term, summed as far as memory allows."""
    counts, documents, held = defaultdict(Counter), defaultdict(Counter), 0

    def result():
        for (lang, source), own in counts.items():
            yield pa.record_batch({
                "lang": pa.array([lang] * len(own), pa.string()), "source": pa.array([source] * len(own), pa.string()),
                "term": pa.array(own.keys(), pa.binary()), "n": pa.array(own.values(), pa.int64()),
                "documents": pa.array(documents[lang, source].values(), pa.int64())})

    for batch in text_slices(batches):
        texts, langs, copies = (column.to_pylist() for column in batch.columns)
        for text, lang, sources in zip(texts, langs, copies, strict=True):
            found = terms(text)
            for source in sources:
                own, seen, times = counts[lang, source["source"]], documents[lang, source["source"]], source["copies"]
                held -= len(own)
                for term, n in found.items():
                    own[term] += n * times
                    seen[term] += times
                held += len(own)
            if held > MAX_HELD:
                yield from result()
                counts.clear()
                documents.clear()
                held = 0
    yield from result()


def common_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """(lang, term, n, uses) of the terms in at least `min_documents` documents of a lang.

    `uses` holds the count of each source that has the term.
    """
    keyed = documents.withColumn("digest", F.sha2("text", 256))
    copies = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies")).groupBy("lang", "digest").agg(
        F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = keyed.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(copies, ["lang", "digest"])
    counted = texts.select(F.col("text").cast("binary"), "lang", "sources").mapInArrow(
        count_terms, "lang string, source string, term binary, n long, documents long")
    # dealt by term, so that sources and then terms are summed without another exchange
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"),
        F.collect_list(F.struct("source", "n")).alias("uses")).where(F.col("documents") >= min_documents).select(
        "lang", F.col("term").cast("string").alias("term"), "n", "uses")


def share(n: str, total: str) -> Column:
    """The share of a count as a whole number; exact for any count."""
    return F.expr(f"1 + ({SCALE} * cast({n} + {ADDED} as decimal(28,0))) div {total}")


def source_divergence(documents: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source prefers.

    Part `pair` ranks the other sources of the lang by their distance from
    the source; part `term` has the `top` terms that are most above their
    share in the whole lang.
    """
    documents = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    kept = written(common_terms(documents, min_documents), "common-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_words"))
    used = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("uses"))
    words = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    total = F.coalesce("words", F.lit(0)) + ADDED * F.col("terms")
    sources = written(documents.select("lang", "source").distinct().join(langs, "lang", "left").join(
        words, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), total.alias("total"),
        (F.col("lang_words") + ADDED * F.col("terms")).alias("lang_total")).withColumn("absent", share("0", "total")), "sources")

    shares = join_dimension(used, sources, ["lang", "source"]).withColumns(
        {"p": share("n", "total"), "lang_p": share("lang_n", "lang_total")})
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    preferred = shares.where("p > lang_p").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("p - lang_p").alias("value"))
    return distances(shares, sources).select("*", rank).unionByName(
        preferred.select("*", rank).where(F.col("rank") <= top))


def distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """The summed difference of shares between each source and every other one of its lang.

    If every term were lacking in one of two sources, the distance would
    follow from how many terms each source has with each share. Terms that
    both have then correct that sum.
    """
    found = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "absent"))).alias("uses"))
    pairs = found.select("lang", "uses", F.explode("uses").alias("a")).select(
        "lang", "a", F.explode(F.filter("uses", lambda b: b["source"] > F.col("a.source"))).alias("b"))
    both = pairs.groupBy("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item")).agg(F.sum(F.expr(
        "abs(a.p - b.p) - abs(a.p - b.absent) - abs(b.p - a.absent) + abs(a.absent - b.absent)")).alias("value"))

    others = sources.select("lang", "source", "terms", "absent").join(sources.select(
        "lang", F.col("source").alias("item"), F.col("absent").alias("item_absent")), "lang").where("source <> item")
    neither = others.select(*PAIR, F.coalesce(F.expr("terms * abs(absent - item_absent)"), F.lit(0)).alias("value"))
    levels = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("with_share"))
    # what the terms of `source` add, were they all lacking in `item`
    one = levels.join(others, ["lang", "source"]).groupBy(*PAIR).agg(F.sum(F.expr(
        "with_share * (abs(p - item_absent) - abs(absent - item_absent))")).alias("value"))

    swapped = [df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value") for df in (both, one)]
    return reduce(DataFrame.unionByName, [neither, one, both, *swapped]).groupBy(*PAIR).agg(
        F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
