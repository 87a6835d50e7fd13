"""Cleans a table of documents and packs what is left for language-model training.

Each stage takes the session, the documents its predecessor kept and the
folder of input tables. It returns the documents it keeps with all their
columns; the last stage returns packed sequences instead. Documents are
written to shared storage between stages, so a lost executor or a stopped run
repeats one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regional_sales.llm.common import table, written
from regional_sales.llm.exact_dedup import drop_copies
from regional_sales.llm.line_rules import drop_poor
from regional_sales.llm.near_dedup import drop_near_copies
from regional_sales.llm.packing import pack
from regional_sales.llm.queries import tokenizer_file
from regional_sales.llm.toxicity import drop_toxic, fit_toxicity


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, fit_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels").where(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate documents, and from the others the lines that many share."""
    return drop_poor(docs).withColumn("n_chars", F.length("text").cast("long"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each class of near duplicates."""
    return drop_near_copies(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", toxicity),
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
