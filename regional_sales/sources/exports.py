"""Published exports: rollups and matrices as CSV with a header and no index.

Each write adds a complete version of the export in a folder of its own.
Readers take the newest one whose write succeeded, so a failed or concurrent
run never leaves them a half-written export.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.reshape import column_name
from ..tables import latest_version, new_version
from .csv_text import READ_OPTIONS, WRITE_OPTIONS


def write_export(df: DataFrame, path: str, order_by: Sequence[str] = (),
                 headers: Mapping[str, str] | None = None, single_file: bool = False) -> str:
    """Write `df` as the newest version of the export at `path`, and return that version's folder.

    Rows are in `order_by` order (part files follow the global sort);
    `headers` renames columns for the file, such as labels with dots or `&`.
    `single_file` gathers the export into one file, for small outputs only.
    """
    out = df.orderBy(*order_by) if order_by else df
    if headers:
        out = out.withColumnsRenamed(dict(headers))
    if single_file:
        out = out.coalesce(1)
    folder = new_version(path)
    out.write.options(**WRITE_OPTIONS).csv(folder)
    return folder


def current_export(spark: SparkSession, path: str) -> str:
    """The newest complete version of an export, or `path` itself if it holds plain CSV files."""
    return latest_version(spark, path) or path


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A long export read back under a declared schema (no inference)."""
    return (spark.read.options(**READ_OPTIONS).option("enforceSchema", "false")
            .schema(schema).csv(current_export(spark, path)))


def read_wide_export(spark: SparkSession, path: str, ids: Sequence[str],
                     value_type: str = "long") -> DataFrame:
    """A wide export whose value columns come from its header.

    Every column is read as text; the id columns keep it, and each value
    column is cast to `value_type` and named in column-safe form.
    """
    text = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(current_export(spark, path))
    values = [c for c in text.columns if c not in ids]
    return text.select(*[F.col(f"`{c}`") for c in ids],
                       *[F.col(f"`{c}`").cast(value_type).alias(column_name(c)) for c in values])
