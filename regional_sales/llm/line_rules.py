"""Quality rules for documents, with the frequency of their lines across a host.

A line that many different documents of one host carry is boilerplate. Lines
are normalised (lower case, trimmed, numbers as 0) and hashed, the distinct
documents per host and line are counted, and lines in more than
`max_documents` of them are removed. A document of which too little is left is
rejected; the others go on without the removed lines.

Copies must not turn their own text into boilerplate, however many there are.
Equal texts therefore count as one document, and so do near copies: texts that
share at least `SIMILARITY` of their runs of five words. Near copies are looked
for only among texts with a line that would otherwise be removed. Each text has
a sketch, its smallest hashed runs. Texts that share one of their very smallest
are compared with one text drawn from among them.

Only DataFrame functions are used. What is shuffled are hashes and counts; the
texts themselves move only when documents are returned without their removed
lines. Null texts count as empty, a null host is a host of its own, and
repeated rows each get a row with the same verdict.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written

SPACE = r"\x20\x09-\x0D"
MAX_DOCUMENTS = 100
MIN_SHARE_LEFT = 0.3
SIMILARITY = 0.8
SKETCH_SIZE = 64
SKETCH_KEYS = 8


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)`, with `value` computed once per row."""
    return F.transform(F.array(value), then)[0]


def row_key(id_column: str, host_column: str, text_column: str) -> Column:
    """A hash that equal rows share; never null."""
    return F.xxhash64(id_column, host_column, text_column)


def window_hashes(words: Column) -> Column:
    """A hash of each run of three words, in order."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                       lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))


def repeated_words(hashes: Column) -> Column:
    """How many words lie in runs of three that occur twice or more.

    Positions are sorted by the high bits of their hashes, which leaves room
    for the position itself; neighbours then count if their whole hashes agree.
    """
    def covered(room: Column) -> Column:
        place = lambda x: x.bitwiseAND(room - 1).cast("int")
        same = lambda x, y: F.coalesce(x.bitwiseXOR(y).between(0, room - 1), F.lit(False)) & (
            F.get(hashes, place(x)) == F.get(hashes, place(y)))
        ordered = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(-room).bitwiseOR(i.cast("long"))))
        return let(ordered, lambda packed: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(packed, lambda x, i: same(x, F.get(packed, i + 1)) | same(x, F.get(packed, i - 1))),
            lambda x: F.array(place(x), place(x) + 1, place(x) + 2))))))

    room = F.pow(F.lit(2), F.ceil(F.log2(F.size(hashes) + F.lit(1)))).cast("long")
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(room, covered))


def sketch(hashes: Column) -> Column:
    """The smallest 32-bit hashes of runs of five words, from those of runs of three."""
    runs = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
                       lambda run, i: F.hash(run, F.get(hashes, i + 2)))
    return F.slice(F.sort_array(F.array_distinct(runs)), 1, SKETCH_SIZE)


def sketch_similarity(one: Column, other: Column) -> Column:
    """Estimated share of runs that two texts have in common; exact for short texts."""
    return let(F.slice(F.sort_array(F.array_union(one, other)), 1, SKETCH_SIZE), lambda smallest: F.size(
        F.array_intersect(smallest, F.array_intersect(one, other))) / F.size(smallest))


def normal_line(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[0-9]+", "0")


def text_measures(text: Column) -> dict[str, Column]:
    """Counts over one text, and its lines as (hash, words)."""
    spaced = text
    for space in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    counted = let(F.split(spaced, " ", -1), lambda parts: let(F.array_remove(parts, ""), lambda words: let(
        window_hashes(words), lambda hashes: F.struct(
            F.size(words).cast("long").alias("n_words"), (F.size(parts) - 1).alias("n_spaces"),
            repeated_words(hashes).cast("long").alias("n_repeat_words"),
            sketch(hashes).alias("sketch")))))
    normal = F.split(normal_line(text), "\n", -1)
    return {
        "n_chars": F.length(text),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "counted": counted,
        "lines": F.transform(
            F.filter(F.transform(normal, lambda line: F.trim(line)), lambda line: line != ""),
            lambda line: F.struct(F.xxhash64(line).alias("line"),
                                  (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("words"))),
    }


def near_copies(sketches: DataFrame) -> DataFrame:
    """(text_key, family) for texts (text_key, sketch) that are near copies of the text `family` or are that text."""
    keys = sketches.select("text_key", F.explode(F.slice("sketch", 1, SKETCH_KEYS)).alias("key"))
    drawn = keys.groupBy("key").agg(F.count("*").alias("size"), F.min_by("text_key", F.xxhash64(
        "text_key", "key")).alias("family")).where("size > 1")
    pairs = keys.join(drawn, "key").select("text_key", "family").distinct()
    others = sketches.select(F.col("text_key").alias("family"), F.col("sketch").alias("other"))
    return pairs.join(sketches, "text_key").join(others, "family").where(
        sketch_similarity(F.col("sketch"), F.col("other")) >= SIMILARITY).groupBy("text_key").agg(
        F.min("family").alias("family"))


def shared_lines(measured: DataFrame, max_documents: int) -> DataFrame:
    """(row, line, words) for every line that more than `max_documents` documents of its host carry."""
    def frequent(lines: DataFrame, document: str) -> DataFrame:
        return lines.groupBy("host", "line").agg(F.countDistinct(document).alias("documents")).where(
            F.col("documents") > max_documents).select("host", "line")

    lines = measured.select("row", "host", "text_key", F.inline("lines"))
    lines = written(lines.join(frequent(lines, "text_key"), ["host", "line"]), "shared-lines")
    affected = written(lines.select("text_key").distinct(), "affected-texts")
    sketches = written(measured.select("text_key", "sketch").join(
        affected, "text_key", "left_semi").dropDuplicates(["text_key"]), "sketches")
    lines = lines.join(near_copies(sketches), "text_key", "left").withColumn("family", F.coalesce("family", "text_key"))
    return lines.join(frequent(lines, "family"), ["host", "line"]).select("row", "line", "words")


def line_rules(documents: DataFrame, max_documents: int = MAX_DOCUMENTS, min_share_left: float = MIN_SHARE_LEFT,
               id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """One row per document: its counts, the lines and words removed from it, and whether it is depleted.

    Returns the id, `row_key`, `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines`, `n_repeat_words`, `removed_lines` (hashes of the
    normalised lines above the limit), `words_left` and `depleted`.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    measured = documents.select(
        F.col(id_column).alias("id"), row_key(id_column, host_column, text_column).alias("row_key"),
        F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"), F.xxhash64(text).alias("text_key"),
        *[value.alias(name) for name, value in text_measures(text).items()])
    measured = written(measured.select(
        "*", F.monotonically_increasing_id().alias("row"), "counted.*").drop("counted"), "lines")
    removed = shared_lines(measured, max_documents).groupBy("row").agg(
        F.sum("words").alias("removed"), F.collect_set("line").alias("removed_lines"))
    total = F.aggregate("lines", F.lit(0), lambda n, x: n + x["words"])
    left = F.col("total") - F.coalesce("removed", F.lit(0))
    return measured.withColumn("total", total).drop("lines", "host", "text_key", "sketch").join(removed, "row", "left").select(
        F.col("id").alias(id_column), "row_key", "n_words",
        (F.col("n_chars") - F.col("n_spaces")).cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
        "n_repeat_words", F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"),
        left.alias("words_left"), (left < min_share_left * F.col("total")).alias("depleted"))


def base_failed() -> Column:
    """Too short, or half of it in repeated runs of three words."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def with_verdict(rules: DataFrame) -> DataFrame:
    """Add `base_failed` and `kept`."""
    return rules.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & ~F.col("depleted"))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines whose normalised hashes are in `removed`."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(
        removed, F.xxhash64(F.trim(normal_line(line))))), "\n")


def drop_poor(documents: DataFrame, max_documents: int = MAX_DOCUMENTS, id_column: str = "doc_id",
              text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The documents that the rules keep, without their removed lines, with all their columns."""
    rules = with_verdict(line_rules(documents, max_documents, id_column=id_column, text_column=text_column,
                                    host_column=host_column))
    changes = rules.where(~F.col("kept") | (F.size("removed_lines") > 0)).groupBy(
        F.col(id_column).alias("changed_id"), "row_key").agg(
        F.first("kept").alias("kept"), F.first("removed_lines").alias("removed"))
    # packed, so that documents may have columns of any name
    keyed = documents.select(F.struct("*").alias("document"), F.col(id_column).alias("id"),
                             row_key(id_column, host_column, text_column).alias("key"))
    text = F.col("document").getField(text_column)
    return keyed.join(changes, (F.col("key") == F.col("row_key")) & F.col("id").eqNullSafe(F.col("changed_id")),
                      "left").where("kept IS NULL OR kept").select(F.col("document").withField(
        text_column, F.when(F.size("removed") > 0, without_lines(text, F.col("removed"))).otherwise(text)).alias(
        "document")).select("document.*")
