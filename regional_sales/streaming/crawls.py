"""Watching a crawl while its pages and rows arrive.

Both streams keep what they need in their checkpoint and in one folder for
each micro-batch, which a repeated batch overwrites. A stop and restart thus
neither loses nor repeats anything. Nothing is dropped for being late.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.extract import classify_pages
from .slices import write_batch

PAUSE_SECONDS = 300
OVERDUE_DAYS = 21
FETCH = ["state", "location_id", "fetched_at"]
ALERT = ["state", "location_id", "last_fetched_at", "due_at"]


def start_run_stream(pages: DataFrame, out_dir: str, checkpoint: str, pause_seconds: int = PAUSE_SECONDS,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep the table of crawl runs under `out_dir` current while pages arrive.

    Pages of a state belong to one run while each comes less than
    `pause_seconds` after the one before. The stream's state holds one row
    for each run, not its pages. Every batch stores all runs as they are now,
    since a late page can join two of them.
    """
    # a page exactly at the end of a session still joins it, so sessions end a microsecond early
    session = F.session_window("fetched_at", f"{pause_seconds - 1} seconds 999999 microseconds")
    runs = classify_pages(pages).groupBy("state", session).agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("ended_at"), F.count("*").alias("n_pages"),
        F.count_if(F.col("status") == "error").alias("n_failed")).drop("session_window")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/batch={batch_id}")

    writer = runs.writeStream.outputMode("complete").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """All crawl runs as of the last batch."""
    runs = spark.read.parquet(out_dir)
    last = runs.agg(F.max("batch")).first()[0]
    return runs.where(F.col("batch") == last).drop("batch") if last is not None else runs.drop("batch")


def overdue_fetches(fetches: DataFrame, days: int = OVERDUE_DAYS) -> DataFrame:
    """Fetches after which their location had no other one for `days`, as far as that can be told yet.

    `fetches` has state, location_id, fetched_at and `n_rows`; those without
    rows count only as signs of how late it is.
    """
    now = fetches.agg(F.max("fetched_at").cast("string")).first()[0]
    following = F.lead("fetched_at").over(Window.partitionBy("state", "location_id").orderBy("fetched_at"))
    due = F.col("fetched_at") + F.expr(f"INTERVAL {days} DAY")
    timed = fetches.where("n_rows > 0").select(*FETCH).distinct().select(
        "state", "location_id", F.col("fetched_at").alias("last_fetched_at"), due.alias("due_at"), following.alias("following"))
    return timed.where((F.col("due_at") <= F.lit(now).cast("timestamp_ntz")) & (
        F.col("following").isNull() | (F.col("following") > F.col("due_at")))).select(*ALERT)


def start_overdue_stream(arrivals: DataFrame, out_dir: str, checkpoint: str, days: int = OVERDUE_DAYS,
                         trigger: dict | None = None) -> StreamingQuery:
    """Raise an alert for each location that goes `days` without a new fetch, while fetches arrive.

    `arrivals` has the state, location_id and fetched_at of everything that
    arrives, and `n_rows`, which is 0 for an empty or failed page. The latest
    fetched_at of all is the time by which alerts fall due, so an alert needs
    no further fetch of its own location. A batch stores its distinct fetches
    under `fetches` and its news under `alerts`: 1 for an alert raised, -1 for
    one withdrawn because its answer arrived late. `open_alerts` gives the
    alerts that stand.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fetches = batch.groupBy(*FETCH).agg(F.sum("n_rows").alias("n_rows"))
        write_batch(fetches, f"{out_dir}/fetches/batch={batch_id}")
        # later folders belong to batches that a restart repeats
        known = batch.sparkSession.read.parquet(f"{out_dir}/fetches").where(F.col("batch") <= batch_id)
        news = overdue_fetches(known, days).withColumn("change", F.lit(1))
        if batch_id:
            before = open_alerts(batch.sparkSession, out_dir, batch_id)
            news = news.unionByName(before.withColumn("change", F.lit(-1))).groupBy(*ALERT).agg(
                F.sum("change").cast("int").alias("change")).where("change <> 0")
        write_batch(news, f"{out_dir}/alerts/batch={batch_id}")

    writer = arrivals.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def open_alerts(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> DataFrame:
    """Alerts raised and not withdrawn, now or before a batch."""
    changes = spark.read.parquet(f"{out_dir}/alerts")
    if before_batch is not None:
        changes = changes.where(F.col("batch") < before_batch)
    return changes.groupBy(*ALERT).agg(F.sum("change").alias("standing")).where("standing > 0").select(*ALERT)
