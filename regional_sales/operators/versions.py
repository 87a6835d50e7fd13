"""Comparing stored versions of the fact table without reading what both share.

A version is stored in parts, each with the facts of some locations of one
state, and a digest of every part. Only parts whose digests differ are read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FACT_SCHEMA

KEY = ["state", "location_id", "row_index"]
VERSION_SCHEMA = T.StructType([T.StructField("row_index", T.LongType()), *FACT_SCHEMA.fields])
SLOTS = 16                # parts of a state, so that a large one is neither written nor read as a whole


def fact_digest(seed: int) -> F.Column:
    """Digest of one fact; nulls count, and columns are told apart by name."""
    return F.xxhash64(F.lit(seed), F.to_json(F.struct(*VERSION_SCHEMA.names), {"ignoreNullFields": "false"}))


def part_name(slots: int = SLOTS) -> F.Column:
    """The part of a version that a row belongs to."""
    return F.concat_ws("-", "state", F.pmod(F.xxhash64("location_id"), F.lit(slots)))


def write_version(facts: DataFrame, folder: str, slots: int = SLOTS) -> None:
    """Store `facts` under `folder` in parts, then the digest of every part.

    Digests are sums over the facts, so the order of rows and files is of no
    account, but repeated facts are. Facts of a location are stored side by side,
    which keeps the files small. Facts that have their `part_name` in a column
    `part` and are partitioned by it are not shuffled again.
    """
    if "part" not in facts.columns:
        facts = facts.withColumn("part", part_name(slots))
    facts.select(*VERSION_SCHEMA.names, "part").repartition("part").sortWithinPartitions(
        "part", "location_id", "row_index").write.partitionBy("part").parquet(f"{folder}/facts")
    sums = [F.sum(fact_digest(seed).cast("decimal(38,0)")).alias(f"digest{seed}") for seed in (1, 2)]
    read_parts(facts.sparkSession, folder).groupBy("part").agg(F.count("*").alias("n"), *sums).write.parquet(f"{folder}/digests")


def read_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The facts of a stored version with the name of their part."""
    return spark.read.schema(T.StructType([*VERSION_SCHEMA.fields, T.StructField("part", T.StringType())])).parquet(
        f"{folder}/facts")


def changed_parts(spark: SparkSession, old: str, new: str) -> list[str]:
    """Parts that only one version has or whose digests differ; a name for each, however many facts they hold."""
    digests = [spark.read.parquet(f"{folder}/digests") for folder in (old, new)]
    differing = digests[0].exceptAll(digests[1]).unionByName(digests[1].exceptAll(digests[0]))
    return [row.part for row in differing.select("part").distinct().collect()]


def diff_versions(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Facts that were added, removed or changed between two stored versions, with both sales figures.

    Facts match by state, location and row index. If a version holds several
    facts of one key, the one with the largest digest stands for them.
    """
    parts = changed_parts(spark, old, new)

    def facts(folder: str, side: str) -> DataFrame:
        return read_parts(spark, folder).where(F.col("part").isin(parts)).select(
            *KEY, F.lit(side).alias("side"), F.struct(fact_digest(1).alias("digest"), "sales").alias("fact"))

    # Dealt by key first: an aggregate before the shuffle would sort whole input splits and combine next to nothing.
    both = facts(old, "old").unionByName(facts(new, "new")).repartition(*KEY)
    sides = both.groupBy(*KEY).agg(*[F.max(F.when(F.col("side") == x, F.col("fact"))).alias(x) for x in ("old", "new")])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return sides.where(~F.col("old.digest").eqNullSafe(F.col("new.digest"))).select(
        *KEY, change.alias("change"), F.col("old.sales").alias("old_sales"), F.col("new.sales").alias("new_sales"))
