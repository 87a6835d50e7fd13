"""The input tables of a reporting run and where a run writes its outputs."""

import hashlib
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .operators.joins import checkpoint_dir
from .schemas import PAGE_SCHEMA, SLICE_SCHEMA
from .sources.pages import read_table

OUTPUT_CONF = "spark.regional_sales.output.dir"

OPTION_PAGE_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("html", T.StringType())])
SECTOR_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("html", T.StringType())])
SECTOR_LABEL_SCHEMA = T.StructType([
    T.StructField("names", T.StringType()), T.StructField("short_names", T.StringType())])

SCHEMAS = {
    "report_slices": SLICE_SCHEMA,
    "report_pages": PAGE_SCHEMA,
    "location_options": OPTION_PAGE_SCHEMA,
    "sector_pages": SECTOR_PAGE_SCHEMA,
    "sector_labels": SECTOR_LABEL_SCHEMA,
}


@dataclass
class Tables:
    """Readers for the tables of one data folder (`<name>.parquet` each)."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS.get(name))

    @property
    def slices(self) -> DataFrame:
        return self.read("report_slices")

    @property
    def pages(self) -> DataFrame:
        return self.read("report_pages")

    @property
    def option_pages(self) -> DataFrame:
        return self.read("location_options")

    @property
    def sector_pages(self) -> DataFrame:
        return self.read("sector_pages")

    @property
    def sector_labels(self) -> DataFrame:
        return self.read("sector_labels")


def output_root(spark: SparkSession) -> str:
    """Shared folder for a run's outputs.

    The folder named by `spark.regional_sales.output.dir`, else one under
    the session's checkpoint folder, else one under its warehouse folder;
    on a cluster each of these is shared storage.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/regional_sales"


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Output folder of job `name` over the tables in `data_dir`."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{name}/{tag}"


def new_version(table: str) -> str:
    """A folder for a new version of a written table; names sort by time.

    Earlier versions stay, so results that still read them stay readable, and
    a write that fails leaves the table as it was.
    """
    return f"{table}/{time.time_ns():020d}"


def latest_version(spark: SparkSession, table: str) -> str | None:
    """The newest completely written version of a table, if there is one."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(x.getPath().getParent().toString() for x in files.globStatus(pattern) or [])
    return found[-1] if found else None


def exists(spark: SparkSession, path: str) -> bool:
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def file_version(spark: SparkSession, path: str) -> str:
    """Length and time of a table that is a single file; empty for a folder of part files.

    A folder gains files, which a stream takes in as they come. A single file
    can only be replaced, and then a stream has to start over.
    """
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(location)
    return "" if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"
