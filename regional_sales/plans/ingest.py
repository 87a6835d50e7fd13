"""From fetched pages to landed raw rows, and what the crawl still lacks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.dimensions import request_manifest, results_url
from ..operators.extract import explode_rows, extract_options, parse_pages, row_records
from ..operators.joins import join_dimension
from ..schemas import PAGE_ROW_SCHEMA
from ..sources.slices import MAX_ROWS_PER_FILE, write_slices

PAGE_ROW_COLUMNS = [f.name for f in PAGE_ROW_SCHEMA.fields]


def page_rows(parsed: DataFrame, others: str | None = None) -> DataFrame:
    """Data rows of the ok pages of `parse_pages` output, with page provenance.

    `others` names a variant column for cells under headers nobody declared.
    """
    ok = (parsed.where(F.col("status") == "ok")
          .withColumnRenamed("naics_level", "naicstyp")
          .withColumnRenamed("label", "location_name"))
    keep = ["page_id", "state", "location_seq", "location_id", "naicstyp", "fetched_at",
            "location_name"]
    return explode_rows(ok, keep, others=others).select(*PAGE_ROW_COLUMNS, *([others] if others else []))


def page_record(parsed: DataFrame, *more: Column) -> DataFrame:
    """Per fetch: its status, the number of raw rows it yielded, and `more` columns."""
    return parsed.select(
        "page_id", "state", "location_seq", "location_id", "fetched_at", "status",
        F.col("label").alias("location_name"),
        F.when(F.col("status") == "ok", F.size("_data")).otherwise(0).cast("long")
        .alias("n_rows"), *more)


def ingest_reports(pages: DataFrame) -> DataFrame:
    """Fetched pages to raw text rows; empty and failed fetches yield nothing."""
    return page_rows(parse_pages(pages))


def land_all_columns(pages: DataFrame, path: str) -> DataFrame:
    """Extract pages into one table that holds every column of the reports.

    Declared columns keep their place. Cells under any other header go to the
    variant column `others`, so a new or renamed header needs no change here.
    """
    page_rows(parse_pages(pages), others="others").write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def land_reports(pages: DataFrame, slice_dir: str, record_dir: str,
                 max_rows: int = MAX_ROWS_PER_FILE) -> None:
    """Extract pages into a record of every fetch, and land their rows as slices.

    Each page is parsed once. Its data rows are stored with its record, and
    the slices are written from there.
    """
    parsed = parse_pages(pages)
    rows = F.when(F.col("status") == "ok", row_records())
    page_record(parsed, F.col("naics_level").alias("naicstyp"), rows.alias("rows")).write.parquet(record_dir)
    stored = pages.sparkSession.read.parquet(record_dir)
    provenance = [c for c in PAGE_ROW_COLUMNS if c in stored.columns]
    write_slices(stored.select(*provenance, F.inline("rows")).select(*PAGE_ROW_COLUMNS), slice_dir, max_rows=max_rows)


def ingest_audit(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Outcome of every requested location: ok / empty / error / missing.

    `requests` has state, location_seq and location_id; `pages` are fetched
    pages.  The name and row count come from the latest ok fetch.
    """
    rec = page_record(parse_pages(pages))
    ok = F.col("status") == "ok"
    summary = (rec.groupBy("state", "location_id")
               .agg(F.count(F.lit(1)).alias("n_fetches"),
                    F.max(ok).alias("_ok"),
                    F.max(F.col("status") == "empty").alias("_empty"),
                    F.max_by(F.struct("location_name", "n_rows"),
                             F.when(ok, F.struct("fetched_at", "page_id"))).alias("_latest")))
    status = (F.when(F.col("_ok"), "ok").when(F.col("_empty"), "empty")
              .when(F.col("n_fetches") > 0, "error").otherwise("missing"))
    return (requests.join(summary, ["state", "location_id"], "left")
            .select("state", "location_seq", "location_id", status.alias("status"),
                    F.coalesce("n_fetches", F.lit(0)).cast("long").alias("n_fetches"),
                    F.when(F.col("_ok"), F.col("_latest.location_name")).alias("location_name"),
                    F.coalesce(F.when(F.col("_ok"), F.col("_latest.n_rows")), F.lit(0))
                    .cast("long").alias("n_rows")))


def crawl_requests(option_pages: DataFrame, levels: Sequence[str] = ("2",)) -> DataFrame:
    """The report requests of a crawl: every listed location and the state total."""
    locations = extract_options(option_pages, keep=("state", "url"))
    return request_manifest(locations.withColumn("_base", results_url(F.col("url"))),
                            levels=levels, base_url="_base")


def refetch_requests(option_pages: DataFrame, pages: DataFrame,
                     levels: Sequence[str] = ("2",)) -> DataFrame:
    """Requests of locations whose pages are all empty, failed or missing."""
    audit = ingest_audit(extract_options(option_pages), pages).select(
        "state", "location_seq", "status")
    todo = audit.where(F.col("status") != "ok")
    return crawl_requests(option_pages, levels).join(todo, ["state", "location_seq"])


def resume_ingest(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """Raw rows of pages whose location the landed rows do not hold yet."""
    held = landed.select("state", "location_id").distinct()
    fresh = join_dimension(pages, held, ["state", "location_id"], "left_anti")
    return ingest_reports(fresh)
