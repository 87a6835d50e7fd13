"""Incremental ingest of landed slices with Structured Streaming.

Slices arrive as files.  Each micro-batch is written idempotently under its
batch id (a replayed batch overwrites its own folder), and the stream's
checkpoint records which files were taken, so a stop and restart neither
loses nor repeats a row.  Counties depend on the order of all locations,
including ones that arrive later, so facts are stored with their location
key and take the county from the location dimension when read: a marker
that arrives late corrects the county of earlier facts without rewriting
them.  Rows are never dropped for being late; there is no watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.dimensions import TOTAL_LOCATION, attach_industry, location_county_map
from ..operators.joins import join_dimension
from ..plans.facts import typed_facts
from ..schemas import FACT_COLUMNS, SLICE_SCHEMA
from ..sources.csv_text import READ_OPTIONS

LOCATION_COLUMNS = ["state", "location_id", "location_seq", "location_name", "fetched_at"]


def slice_stream(spark: SparkSession, path: str, fmt: str = "parquet", pattern: str | None = None,
                 max_files_per_trigger: int | None = None, schema: StructType = SLICE_SCHEMA) -> DataFrame:
    """Landed slices under `path` as a stream, or another table under its declared schema."""
    # Files count however old they are; the default leaves out those a week older than the newest.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.options(**READ_OPTIONS).csv(path)
    return reader.format(fmt).load(path)


def _locations(batch: DataFrame) -> DataFrame:
    return (batch.where(F.col("location_id") != TOTAL_LOCATION)
            .groupBy("state", "location_id", "location_seq", "location_name")
            .agg(F.max("fetched_at").alias("fetched_at")))


def write_batch(df: DataFrame, path: str) -> None:
    """Store a micro-batch; the same batch run again replaces it."""
    df.write.mode("overwrite").parquet(path)


def start_fact_stream(stream: DataFrame, lookup: DataFrame, out_dir: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep appending the facts of arriving slice rows under `out_dir`.

    `read_stream_facts` gives the fact table at any time.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("location_id") != TOTAL_LOCATION)
        facts = attach_industry(typed_facts(rows), lookup)
        write_batch(facts, f"{out_dir}/facts/batch={batch_id}")
        write_batch(_locations(batch), f"{out_dir}/locations/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_locations(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/locations").drop("batch")


def read_stream_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The facts landed so far, each with the county of the current location order."""
    staged = spark.read.parquet(f"{out_dir}/facts").drop("batch")
    counties = location_county_map(read_locations(spark, out_dir)).select(
        "state", "location_id", "county_name")
    return join_dimension(staged, counties, ["state", "location_id"]).select(*FACT_COLUMNS)


def start_quarterly_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep partial quarterly sums per location of arriving slice rows.

    Each batch adds its own pre-aggregated sums per (state, location, date),
    so the stored table grows with locations and quarters, not with rows.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("location_id") != TOTAL_LOCATION)
        q = typed_facts(rows).where((F.col("datetyp") == "Q") & F.col("date").isNotNull())
        sums = (q.groupBy("state", "location_id", "date")
                .agg(F.sum("sales").cast("long").alias("sales"),
                     F.sum("units").cast("long").alias("units")))
        write_batch(sums, f"{out_dir}/partials/batch={batch_id}")
        write_batch(_locations(batch), f"{out_dir}/locations/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_state_quarterly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals per state and quarter over the locations that have a county."""
    partials = spark.read.parquet(f"{out_dir}/partials").drop("batch")
    counties = (location_county_map(read_locations(spark, out_dir))
                .where(F.col("county_name").isNotNull()).select("state", "location_id"))
    kept = join_dimension(partials, counties, ["state", "location_id"], "left_semi")
    return (kept.groupBy("state", "date")
            .agg(F.sum("sales").cast("long").alias("sales"),
                 F.sum("units").cast("long").alias("units")))
