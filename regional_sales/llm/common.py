"""What the corpus operators share: tables, shared storage and text batches."""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import checkpoint_dir

MAX_BATCH_BYTES = 2 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` of a folder that holds one parquet table per name."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name on storage that every executor reaches."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a table written to shared storage, so that lost executors cost no recomputation."""
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_rows(documents: DataFrame, kept: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """One document for each row of `kept`, matched by `keys`, with all its columns whatever their names."""
    keyed = documents.select(F.struct("*").alias("document"), *(value.alias(name) for name, value in keys.items()))
    return keyed.join(kept, list(keys), "left_semi").dropDuplicates(list(keys)).select("document.*")


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 0,
                max_bytes: int = MAX_BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the text of each has at most `max_bytes`, or is one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(column: pa.Array) -> list[str]:
    """The column's texts, null as empty."""
    return ["" if text is None else text for text in column.to_pylist()]
