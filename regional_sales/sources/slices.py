"""Landed slices: raw report rows as CSV files of bounded size.

Slices are written by Spark's CSV writer, at most `max_rows` rows per file,
with every row written (the last, partly filled file included).  They are
read back under a declared all-text schema, binding each file's columns by
the names in its own header: a file whose header lists the columns in
another order still lands every value in its column, and a file whose
header names other columns fails the read, as does a damaged row with too few
or too many cells.  Spark's CSV reader
streams each file, so cells and files may be of any size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import join_dimension
from ..schemas import SLICE_SCHEMA
from .csv_text import READ_OPTIONS, WRITE_OPTIONS

MAX_ROWS_PER_FILE = 12_500
ABSENT = "\\x00absent"     # stands for an unquoted empty cell while a file is read


def read_slices(spark: SparkSession, path: str, schema: T.StructType = SLICE_SCHEMA,
                pattern: str = "*.csv") -> DataFrame:
    """All CSV slices under `path` (recursively) as one table in `schema`.

    Files are read without a header first. The row of each file that holds
    just the column names tells where every column lies in that file.
    """
    names = schema.names
    raw_columns = [f"_{k}" for k in range(len(names))]
    options = READ_OPTIONS | {"header": "false", "mode": "PERMISSIVE", "nullValue": ABSENT,
                              "recursiveFileLookup": "true", "pathGlobFilter": pattern, "columnNameOfCorruptRecord": "_damaged"}
    raw = spark.read.options(**options).schema(", ".join(f"{c} string" for c in [*raw_columns, "_damaged"])).csv(path).select(
        F.array(*raw_columns).alias("_cells"), F.col("_metadata.file_path").alias("_file"), "_damaged")
    is_header = F.array_sort("_cells") == F.array(*map(F.lit, sorted(names)))
    # Columns are looked up once per file: in every row it would take most of the time of the read.
    headers = raw.where(is_header).groupBy("_file").agg(F.first("_cells").alias("_header")).select(
        "_file", "_header", *((F.array_position("_header", F.lit(name)) - 1).cast("int").alias(f"_place{k}")
                              for k, name in enumerate(names)))
    foreign = F.raise_error(F.concat(F.lit("slice header of "), "_file", F.lit(f" does not match the columns {names}")))
    damaged = F.raise_error(F.concat(F.lit("damaged row in "), "_file", F.lit(": "), F.left("_damaged", F.lit(200))))
    sound = F.when(F.col("_header").isNull(), foreign.cast("boolean")).when(
        F.col("_damaged").isNotNull(), damaged.cast("boolean")).otherwise(
        ~F.coalesce(F.col("_cells") == F.col("_header"), F.lit(False)))
    return join_dimension(raw, headers, ["_file"]).where(sound).select(
        *(F.get("_cells", F.col(f"_place{k}")).cast(field.dataType).alias(field.name) for k, field in enumerate(schema.fields)))


def write_slices(rows: DataFrame, path: str, max_rows: int = MAX_ROWS_PER_FILE,
                 mode: str = "append", partition_by=()) -> None:
    """Land `rows` as CSV files with a header, at most `max_rows` rows each."""
    writer = (rows.write.mode(mode).options(**WRITE_OPTIONS)
              .option("maxRecordsPerFile", max_rows))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
