"""Stored report pages and other parquet tables, under declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.joins import join_dimension
from ..schemas import PAGE_SCHEMA


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A parquet table, bound to `schema` by column name when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_pages(spark: SparkSession, path: str, schema: StructType = PAGE_SCHEMA) -> DataFrame:
    """Fetched pages, one row per fetch, with `n_chars`, the page length in characters."""
    pages = read_table(spark, path, schema)
    return pages.withColumn("n_chars", F.length("html").cast("int"))


def save_html_files(pages: DataFrame, folder: str) -> None:
    """Save every page as one HTML file, and an index of the pages' other columns beside the files.

    A page has one folder under `files`, named by a digest of its other columns,
    and the index lists each digest once. The writer ends each file with a line break.
    """
    columns = [c for c in pages.columns if c != "html"]
    page = F.md5(F.to_json(F.array(*(F.col(c).cast("string") for c in columns)))).alias("page")
    pages.select(*columns, page).distinct().write.parquet(f"{folder}/index")
    # Tasks move their own files into place: there may be too many for one process to move them all at the end.
    pages.select("html", page).write.partitionBy("page").option("maxRecordsPerFile", 1).option(
        "mapreduce.fileoutputcommitter.algorithm.version", 2).text(f"{folder}/files")


def read_indexed_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pages saved by `save_html_files`, with the text of each from its file."""
    key = StructField("page", StringType())
    index = spark.read.schema(StructType([*(f for f in PAGE_SCHEMA.fields if f.name != "html"), key])).parquet(f"{folder}/index")
    files = spark.read.schema(StructType([StructField("html", StringType()), key])).text(f"{folder}/files", wholetext=True)
    return join_dimension(files, index, ["page"], "inner").select(*PAGE_SCHEMA.names)


def read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pages saved as one HTML file each.

    A file's folders name the page's other columns, such as
    `page_id=7/state=AAA/.../page.html`; they get the declared types back.
    """
    fields = [StructField("value", StringType()), *(f for f in PAGE_SCHEMA.fields if f.name != "html")]
    pages = spark.read.schema(StructType(fields)).text(folder, wholetext=True)
    return pages.withColumnRenamed("value", "html").select(*PAGE_SCHEMA.names)
