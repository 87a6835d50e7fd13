"""Projections, filters, set operations and ordering helpers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import checkpoint_dir

# Report header names as landed, and the fact names they become.
FACT_RENAMES = {"naicstyp": "naics_typ", "total_taxable": "sales"}
CONFORMED_COLUMNS = ("state", "location_name", "location_id", "year", "naics_typ", "naics",
                     "sales", "units")


def tag_rows(df: DataFrame, **values) -> DataFrame:
    """Add constant or computed columns (provenance, levels, labels)."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def conform_columns(df: DataFrame, renames: Mapping[str, str] = FACT_RENAMES,
                    keep: Sequence[str] = CONFORMED_COLUMNS) -> DataFrame:
    """Rename report headers to fact names and fix the column order."""
    return df.withColumnsRenamed(dict(renames)).select(*keep)


def select_grain(facts: DataFrame, grain: str, column: str = "datetyp") -> DataFrame:
    """Facts of one grain, `Q` or `A`; the two are never mixed."""
    return facts.where(F.col(column) == grain)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Leave out rows with a missing group key."""
    return df.dropna(how="any", subset=list(keys))


def union_all(*frames: DataFrame) -> DataFrame:
    """Append by column name, keeping duplicates; absent columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def rank_within(df: DataFrame, by: Sequence[str], order_by: Sequence, name: str = "position"
                ) -> DataFrame:
    """Zero-based position of each row within its `by` group."""
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def global_position(df: DataFrame, order_by: Sequence[str], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Zero-based position of each row in `order_by` order over the whole table.

    The rows are range-partitioned and sorted within partitions; each row's
    offset inside its partition plus the sizes of the earlier partitions give
    its position.  Only the per-partition counts meet in one place, never the
    rows.  Keys must be unique for the positions to be deterministic.
    """
    if not checkpoint_dir(df.sparkSession):
        df.sparkSession.sparkContext.setCheckpointDir(
            df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    cols = [F.col(c) for c in order_by]
    ordered = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition index in the upper bits
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    # Stored once: a second run would draw other range borders, and the sizes
    # would not belong to the rows.
    ordered = ordered.withColumn("_local", local).checkpoint()
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_mid", "_local", "_offset"))
