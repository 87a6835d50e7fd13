"""Each corpus operator applied to a whole folder of tables.

Every function takes a session and the folder, and returns one row per
document unless it says otherwise.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table
from .exact_dedup import exact_groups
from .license_scan import scan_licenses
from .line_rules import line_rules, with_verdict
from .lm_difference import score_difference
from .near_dedup import near_groups
from .packing import pack
from .pieces import encode_pieces
from .source_divergence import source_divergence
from .token_alignment import align_tokens
from .token_counts import token_counts
from .toxicity import fit_toxicity, score_toxicity
from .weak_quality import fit_quality, score_quality


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a classifier that never saw the held-out fifth of the labels."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(documents, table(spark, folder, "labels").where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether the quality rules keep it."""
    return with_verdict(line_rules(table(spark, folder, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "words_left", F.size("removed_lines").alias("n_removed_lines"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that every document is in, and which document of it stays."""
    return exact_groups(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document's tokens lies in the packed training sequences; a row per piece."""
    return pack(table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document is in, and which document of it stays."""
    return near_groups(table(spark, folder, "documents")).drop("text_id")


def counted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    return token_counts(table(spark, folder, "documents"), tokenizer_file()).withColumn(
        "over_limit", F.col("n_tokens") > 512)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return scan_licenses(table(spark, folder, "documents"))


def weak_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the votes of simple rules."""
    documents = table(spark, folder, "documents")
    return score_quality(documents, fit_quality(documents)).withColumn("kept", F.col("score") >= 0.5)


def lm_difference(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document is like the documents labelled good than like the whole corpus."""
    return score_difference(table(spark, folder, "documents"), table(spark, folder, "labels").where("quality = 1"))


def pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return encode_pieces(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms each source prefers; a row per source and item."""
    return source_divergence(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in every document."""
    return align_tokens(table(spark, folder, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
