"""Reporting jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the tables
(`report_slices`, `report_pages`, `location_options`, `sector_pages`,
`sector_labels`, one parquet file each) and returns a DataFrame.  Jobs that
publish something write it under the session's output folder (see
`tables.output_root`) and return what they wrote, read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import amounts, names, periods
from .functions.chart import axis_label as exact_label
from .functions.chart import cell_value as cell_number
from .operators import crawl, dimensions, extract, forecast, frames, history, reshape, revisions, rollups, summaries
from .operators.joins import join_dimension, materialize
from .plans import facts as facts_plan
from .plans import ingest, reports
from .schemas import COUNTY_ROLLUP_SCHEMA, MERGED_ROW_COLUMNS, PAGE_ROW_SCHEMA
from .sources import exports, slices as slice_io
from .sources.pages import read_pages as read_page_table
from .streaming import crawls
from .streaming import slices as stream_io
from .tables import SCHEMAS, Tables, exists, file_version, job_dir, new_version

TOTAL = dimensions.TOTAL_LOCATION
CHART_START = "Alder County"


# ---------------------------------------------------------------- shared parts

def _lookup(t: Tables) -> DataFrame:
    return facts_plan.local_lookup(facts_plan.industry_lookup(t.sector_pages, t.sector_labels))


def _labels(t: Tables) -> list[str]:
    return reshape.label_values(_lookup(t))


def _facts(t: Tables) -> DataFrame:
    return facts_plan.clean_sales(t.slices, _lookup(t))


def _write_read(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write `df` as a new version of the table at `path` and return it, columns in order."""
    path, writer = new_version(path), df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _write_facts(facts: DataFrame, path: str) -> DataFrame:
    """The fact table, partitioned by grain so that annual and quarterly
    readers each scan only their own files."""
    return _write_read(facts, path, partition_by=("datetyp",))


def _write_landed_facts(facts: DataFrame, path: str) -> DataFrame:
    """The fact table of rows that come straight from stored files.

    A file that compresses well holds very many rows, and the task that read
    it would have to sort them all by grain. They are dealt out in parts of
    even size first.
    """
    return _write_facts(facts.hint("rebalance", *map(F.col, ("state", "location_id", "date", "naics"))), path)


def _base_rollup(facts: DataFrame, folder: str) -> DataFrame:
    """The facts' finest rollup, written once for a job that derives several from it."""
    return _write_read(rollups.base_rollup(facts), f"{folder}/base_rollup")


def _page_rows(t: Tables) -> DataFrame:
    return ingest.ingest_reports(t.pages)


# ---------------------------------------------------------------- sources

def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages under the declared schema, with their length in characters."""
    return read_page_table(spark, Tables(spark, data_dir).path("report_pages"))


def write_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extracted page rows as bounded CSV slices and read them back."""
    t = Tables(spark, data_dir)
    out = new_version(job_dir(spark, "write_slices", data_dir))
    slice_io.write_slices(_page_rows(t), out)
    return slice_io.read_slices(spark, out, PAGE_ROW_SCHEMA)


def write_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the county annual rollup as CSV and read it back with declared types."""
    t = Tables(spark, data_dir)
    out = job_dir(spark, "write_export", data_dir)
    rollup = rollups.county_annual(_facts(t))
    exports.write_export(rollup, out, ["state", "county_name", "date"])
    return exports.read_export(spark, out, COUNTY_ROLLUP_SCHEMA)


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the industry matrix export, then read it back from its header."""
    t = Tables(spark, data_dir)
    labels = _labels(t)
    out = job_dir(spark, "read_export", data_dir)
    reports.write_matrix(reports.industry_matrix(_facts(t), labels), labels, out)
    return exports.read_wide_export(spark, out, reports.MATRIX_IDS)


# ---------------------------------------------------------------- extraction

def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.classify_pages(Tables(spark, data_dir).pages)


def drop_empty_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = extract.parse_pages(Tables(spark, data_dir).pages)
    return parsed.where(F.col("status") == "ok").select(
        "page_id", "state", "location_seq", "location_id", "naics_level", "fetched_at")


def extract_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_table(Tables(spark, data_dir).pages)


def extract_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_field(Tables(spark, data_dir).pages)


def take_while_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.row_widths(Tables(spark, data_dir).pages)


def extract_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_options(Tables(spark, data_dir).option_pages)


def take_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.take_positions(Tables(spark, data_dir).option_pages)


def extract_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_lookup(Tables(spark, data_dir).sector_pages)


def tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page_rows(Tables(spark, data_dir)).select(
        "page_id", "row_index", "state", "location_id", "location_seq", "fetched_at",
        "naicstyp", "location_name")


def ingest_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ok pages, land their rows as slices with a per-page record."""
    t = Tables(spark, data_dir)
    out = new_version(job_dir(spark, "ingest_report_pages", data_dir))
    ingest.land_reports(t.pages, f"{out}/slices", f"{out}/pages")
    return slice_io.read_slices(spark, f"{out}/slices", PAGE_ROW_SCHEMA)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the crawl got per requested location; the locations to fetch
    again (empty, error or missing) are written as their own table."""
    t = Tables(spark, data_dir)
    out = job_dir(spark, "ingest_audit", data_dir)
    audit = _write_read(ingest.ingest_audit(extract.extract_options(t.option_pages), t.pages),
                        f"{out}/audit")
    audit.where(F.col("status") != "ok").write.mode("overwrite").parquet(f"{out}/to_fetch")
    return audit


def period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested period tokens; fixed by the report, whatever the pages list."""
    return dimensions.period_calendar(spark)


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.crawl_requests(Tables(spark, data_dir).option_pages)


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingest.refetch_requests(t.option_pages, t.pages)


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of pages of locations the landed slices do not hold yet.

    They are appended to the job's slice folder, but for those of locations
    that an earlier run landed there.
    """
    t = Tables(spark, data_dir)
    rows = materialize(ingest.resume_ingest(t.pages, t.slices))
    folder, new = job_dir(spark, "resume_ingest", data_dir) + "/slices", rows
    if exists(spark, folder):
        keys = ["state", "location_id"]
        held = slice_io.read_slices(spark, folder, PAGE_ROW_SCHEMA).select(*keys).distinct()
        new = join_dimension(rows, held, keys, "left_anti").select(*rows.columns)
    slice_io.write_slices(new, folder)
    return rows


# ---------------------------------------------------------------- landed rows

def dedupe_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.dedupe_rows(Tables(spark, data_dir).slices)


def upsert_latest_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = job_dir(spark, "upsert_latest_fetch", data_dir)
    return _write_read(crawl.latest_fetch(t.slices), out)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable rows with the reason, written to their own table; the
    readable rows go on to a fact table beside it."""
    t = Tables(spark, data_dir)
    out = job_dir(spark, "quarantine_bad_rows", data_dir)
    _, bad = crawl.split_bad_rows(t.slices)
    quarantined = _write_read(bad, f"{out}/quarantine")
    # a row passes every check exactly when its period, code and both
    # amounts parse (a withheld cell parses to 0)
    readable = _facts(t).dropna(subset=["datetyp", "naics", "sales", "units"])
    _write_landed_facts(readable, f"{out}/facts")
    return quarantined


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return frames.union_all(t.slices, _page_rows(t)).select(*MERGED_ROW_COLUMNS)


def _landed_page_rows(t: Tables, name: str) -> DataFrame:
    """Rows extracted from the pages, written once as a table for the job."""
    return _write_read(_page_rows(t), job_dir(t.spark, name, t.data_dir) + "/page_rows")


def _merged(t: Tables, name: str) -> DataFrame:
    """Slices and page rows, each location at its latest fetch, written as a table."""
    merged = facts_plan.merge_crawls(t.slices, _landed_page_rows(t, name))
    return _write_read(merged, job_dir(t.spark, name, t.data_dir) + "/merged")


def merge_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged raw table, written with each location's rows replaced."""
    return _merged(Tables(spark, data_dir), "merge_crawls")


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.conform_columns(Tables(spark, data_dir).slices)


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Tables(spark, data_dir).slices
    return s.select("state", "location_id", "fetched_at", "row_index", "total_taxable", "units",
                    amounts.parse_amount("total_taxable").alias("sales"),
                    amounts.parse_amount("units").alias("unit_count"))


def fill_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Tables(spark, data_dir).slices
    return s.select("state", "location_id", "fetched_at", "row_index", "total_taxable", "units",
                    amounts.fill_suppressed("total_taxable").alias("sales"),
                    amounts.fill_suppressed("units").alias("unit_count"),
                    amounts.is_suppressed("total_taxable").alias("suppressed"))


def _names(t: Tables) -> DataFrame:
    return (t.slices.select("state", "location_id", "location_name").distinct()
            .withColumn("clean_name", names.clean_location_name("location_name")))


def is_parent_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    return _names(Tables(spark, data_dir)).withColumn(
        "is_marker", names.is_parent_marker("clean_name"))


def parent_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return _names(Tables(spark, data_dir)).select(
        "state", "location_id", "location_name",
        names.parent_name("clean_name").alias("parent_name"))


def period_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    years = Tables(spark, data_dir).slices.select("year").distinct()
    return years.withColumn("grain", periods.period_grain("year"))


def period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    years = Tables(spark, data_dir).slices.select("year").distinct()
    return years.select("year", periods.period_grain("year").alias("grain"),
                        periods.period_start("year").alias("date"))


def parse_code(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = Tables(spark, data_dir).slices.select("naics").distinct()
    return codes.withColumn("code", names.parse_code("naics"))


def location_county_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.location_county_map(Tables(spark, data_dir).slices)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dimensions.assign_counties(Tables(spark, data_dir).slices)
    return rows.select("state", "location_seq", "location_id", "fetched_at", "row_index",
                       "county_name")


# ---------------------------------------------------------------- industries

def build_industry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return facts_plan.industry_lookup(t.sector_pages, t.sector_labels)


def recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short label of every sector name on the listing page and of the added one."""
    t = Tables(spark, data_dir)
    listed = extract.extract_lookup(t.sector_pages).select("names")
    added = spark.createDataFrame([(n,) for _, n in dimensions.EXTRA_SECTORS], "names string")
    sector_names = listed.unionByName(added).distinct()
    return dimensions.recode_names(sector_names, t.sector_labels)


def attach_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(Tables(spark, data_dir)).select(
        "state", "location_id", "datetyp", "date", "naics", "sales", "short_names")


# ---------------------------------------------------------------- facts

def clean_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed facts of the landed slices, written as the fact table."""
    t = Tables(spark, data_dir)
    return _write_landed_facts(_facts(t), job_dir(spark, "clean_sales_facts", data_dir))


def current_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    merged = _merged(t, "current_sales_facts")
    facts = facts_plan.clean_sales(merged, _lookup(t), keep=("row_index",))
    return _write_facts(facts, job_dir(spark, "current_sales_facts", data_dir) + "/facts")


def strict_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the readable rows; a malformed cell that still gets this far stops the job.

    Unreadable rows go to a quarantine table first. Their locations still
    count when counties are assigned.
    """
    t = Tables(spark, data_dir)
    out = job_dir(spark, "strict_sales_facts", data_dir)
    readable, bad = crawl.split_bad_rows(t.slices)
    _write_read(bad, f"{out}/quarantine")
    facts = facts_plan.clean_sales(readable, _lookup(t), strict=True, landed=t.slices)
    return _write_landed_facts(facts, f"{out}/facts")


def check_statewide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published state totals beside the sums of the locations, on the latest fetches."""
    return revisions.statewide_gaps(_merged(Tables(spark, data_dir), "check_statewide_report"))


def revised_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales figures that a later fetch of the same location changed, added or removed."""
    rows = crawl.dedupe_rows(union_all(spark, data_dir)).select(*revisions.RAW_COLUMNS)
    return revisions.revised_figures(_write_read(rows, job_dir(spark, "revised_figures", data_dir) + "/rows")).select(
        "state", "location_id", "fetched_at", "previous_fetched_at", "datetyp", "date", "naics", "old_sales",
        "new_sales")


def _current(t: Tables, name: str) -> DataFrame:
    """Facts of each location's latest fetch, for a job that derives something from them."""
    return facts_plan.clean_sales(_merged(t, name), _lookup(t))


def sales_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """State totals as they were known on every day with a fetch, before later fetches revised them."""
    rows = crawl.dedupe_rows(union_all(spark, data_dir).where(F.col("location_id") != TOTAL)).select(*revisions.RAW_COLUMNS)
    return history.sales_as_known(_write_read(rows, job_dir(spark, "sales_as_known", data_dir) + "/rows"))


def location_sales_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, middle and high annual sales per location by industry, for each year and over all years.

    One summary per label and year is stored; all years together come from those.
    """
    t = Tables(spark, data_dir)
    yearly = _write_read(summaries.sales_summaries(_current(t, "location_sales_spread")),
                         job_dir(spark, "location_sales_spread", data_dir) + "/summaries")
    return summaries.spread(frames.union_all(yearly, summaries.combine_years(yearly)))


def reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many locations reported sales in an industry over any span of quarters.

    One summary per label and quarter is stored; every span is counted from those.
    """
    t = Tables(spark, data_dir)
    quarterly = _write_read(summaries.location_summaries(_current(t, "reporting_locations")),
                            job_dir(spark, "reporting_locations", data_dir) + "/summaries")
    dates = sorted(row.date for row in quarterly.select("date").distinct().collect())     # one for each quarter
    return summaries.locations_in_spans(quarterly, dates)


def trailing_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of the last twelve months by county and industry, at every quarter."""
    return rollups.trailing_year(_current(Tables(spark, data_dir), "trailing_year_sales"))


def totals_at_every_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales totals from single locations and codes up to everything, in one table."""
    return rollups.totals_at_every_level(_current(Tables(spark, data_dir), "totals_at_every_level"))


def largest_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest industries of each county in each year."""
    return rollups.largest_industries(rollups.county_group_annual(_current(Tables(spark, data_dir), "largest_industries")))


def county_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much larger an industry's share of sales is in a county than in its state."""
    return rollups.specialization(rollups.county_group_annual(
        _current(Tables(spark, data_dir), "county_specialization")))


def forecast_county_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each county by industry in the next four quarters, and what past years' forecasts would have been."""
    return forecast.forecast_sales(_current(Tables(spark, data_dir), "forecast_county_sales"))


def facts_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = _landed_page_rows(t, "facts_from_pages")
    facts = facts_plan.clean_sales(rows, _lookup(t), keep=("page_id", "row_index"))
    return _write_facts(facts, job_dir(spark, "facts_from_pages", data_dir) + "/facts")


def select_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.select_grain(_facts(Tables(spark, data_dir)), "Q")


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.drop_null_keys(_facts(Tables(spark, data_dir)),
                                 ["county_name", "short_names", "naics", "date"])


def format_period(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = _facts(Tables(spark, data_dir)).where(F.col("date").isNotNull()).select("date")
    return dates.distinct().select("date", periods.format_period("date").alias("mdy"),
                                   periods.format_period("date", "yyyy").alias("yyyy"))


# ---------------------------------------------------------------- rollups

def county_industry_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.county_industry_quarterly(_facts(Tables(spark, data_dir)))


def county_industry_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.county_industry_annual(_facts(Tables(spark, data_dir)))


def county_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.county_quarterly(_facts(Tables(spark, data_dir)))


def county_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.county_annual(_facts(Tables(spark, data_dir)))


def county_group_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.county_group_annual(_facts(Tables(spark, data_dir)))


def with_statewide(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_cells(_facts(Tables(spark, data_dir)))


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of annual sales by county and state total and by label, on the latest fetches."""
    t = Tables(spark, data_dir)
    return rollups.annual_growth(reports.label_cells(
        facts_plan.clean_sales(_merged(t, "annual_growth"), _lookup(t))))


def state_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.state_annual(_facts(Tables(spark, data_dir)))


def state_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.state_quarterly(_facts(Tables(spark, data_dir)))


def state_industry_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.state_industry_annual(_facts(Tables(spark, data_dir)))


def suppression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.suppression_summary(_facts(Tables(spark, data_dir)))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = _base_rollup(_facts(Tables(spark, data_dir)), job_dir(spark, "reconcile_totals", data_dir))
    return rollups.reconcile_totals(rollups.state_annual(facts), rollups.state_quarterly(facts),
                                    rollups.state_industry_annual(facts))


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    rollup = rollups.county_annual(_facts(Tables(spark, data_dir)))
    return frames.global_position(rollup, ["state", "county_name", "date"])


def export_sales_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four long rollups as CSV exports and return them as one table."""
    t = Tables(spark, data_dir)
    out = job_dir(spark, "export_sales_rollups", data_dir)
    facts = _base_rollup(_facts(t), out)
    reports.write_long_rollups(facts, out)
    return reports.long_rollups(facts)


# ---------------------------------------------------------------- matrix and chart

def _matrix(t: Tables, labels=None) -> DataFrame:
    return reports.industry_matrix(_facts(t), labels if labels is not None else _labels(t))


def industry_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide annual matrix, also written as its CSV export."""
    t = Tables(spark, data_dir)
    labels = _labels(t)
    matrix = materialize(_matrix(t, labels))
    reports.write_matrix(matrix, labels, job_dir(spark, "industry_matrix", data_dir))
    return matrix


def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    labels = _labels(t)
    return reshape.pivot_wide(rollups.county_group_annual(_facts(t)),
                              ["state", "date", "county_name"], "short_names", "sales", labels)


def unpivot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.unpivot_long(_matrix(Tables(spark, data_dir)), reports.MATRIX_IDS)


def stack_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    points = reshape.unpivot_long(_matrix(Tables(spark, data_dir)), reports.MATRIX_IDS)
    return reshape.stack_offsets(points, reports.MATRIX_IDS).select(
        "state", "year", "county", "series", "y", "y0", "y1")


def series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.series_index(rollups.county_group_annual(_facts(Tables(spark, data_dir))))


def sort_chronologically(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.sort_chronologically(_matrix(Tables(spark, data_dir)))


def list_geographies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.list_geographies(_matrix(Tables(spark, data_dir)))


def parse_short_date(spark: SparkSession, data_dir: str) -> DataFrame:
    years = _matrix(Tables(spark, data_dir)).select("year").distinct()
    return years.withColumn("date", periods.parse_short_date("year"))


def cell_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the written matrix export read back as text, made numeric."""
    t = Tables(spark, data_dir)
    labels = _labels(t)
    out = job_dir(spark, "cell_value", data_dir)
    reports.write_matrix(_matrix(t, labels), labels, out)
    text = exports.read_wide_export(spark, out, reports.MATRIX_IDS, value_type="string")
    cells = text.unpivot(reports.MATRIX_IDS, [F.col(reshape.column_name(v)).alias(v)
                                              for v in labels], "series", "cell")
    return cells.select(*reports.MATRIX_IDS, "series",
                        F.coalesce("cell", F.lit("")).alias("cell"),
                        cell_number("cell").alias("y"))


def stacked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual sales stacked by industry label for every county and state total."""
    t = Tables(spark, data_dir)
    return reports.stacked_series(_facts(t), _labels(t))


def select_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.stacked_series(_facts(t), _labels(t), geography=CHART_START)


def list_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.list_periods(stacked_series(spark, data_dir))


def stack_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.stack_extent(stacked_series(spark, data_dir))


def axis_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height of every geography's chart as an axis label that loses no digit."""
    return stack_extent(spark, data_dir).withColumn("label", exact_label("extent"))


def scaled_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.bar_labels(stacked_series(spark, data_dir))


def refresh_sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the facts, write every export, return the chart series."""
    t = Tables(spark, data_dir)
    out = job_dir(spark, "refresh_sales_reports", data_dir)
    lookup = _lookup(t)
    facts = _write_landed_facts(facts_plan.clean_sales(t.slices, lookup), f"{out}/facts")
    return reports.refresh_reports(_base_rollup(facts, out), reshape.label_values(lookup), out)


# ---------------------------------------------------------------- streaming

def _stream(t: Tables, name: str) -> DataFrame:
    """The rows of a table as a stream, whether it is a folder of part files or a single file."""
    path, schema = t.path(name), SCHEMAS[name]
    if not file_version(t.spark, path):
        return stream_io.slice_stream(t.spark, path, schema=schema)
    return stream_io.slice_stream(t.spark, t.data_dir, pattern=f"{name}.parquet", schema=schema)


def _stream_dir(t: Tables, job: str, *names: str) -> str:
    """Folder of a streaming job's output and checkpoint; a replaced single-file table gets a new one."""
    versions = [version for name in names if (version := file_version(t.spark, t.path(name)))]
    return "/".join([job_dir(t.spark, job, t.data_dir), *versions])


def stream_slice_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed slices as a stream until caught up; return the facts."""
    t = Tables(spark, data_dir)
    out = _stream_dir(t, "stream_slice_facts", "report_slices")
    q = stream_io.start_fact_stream(_stream(t, "report_slices"), _lookup(t), f"{out}/data", f"{out}/checkpoint")
    q.awaitTermination()
    return stream_io.read_stream_facts(spark, f"{out}/data")


def stream_state_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed slices into quarterly state totals until caught up."""
    t = Tables(spark, data_dir)
    out = _stream_dir(t, "stream_state_quarterly", "report_slices")
    q = stream_io.start_quarterly_stream(_stream(t, "report_slices"), f"{out}/data", f"{out}/checkpoint")
    q.awaitTermination()
    return stream_io.read_state_quarterly(spark, f"{out}/data")


def crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of the crawler in each state, told apart by pauses, with their failed pages."""
    t = Tables(spark, data_dir)
    out = _stream_dir(t, "crawl_runs", "report_pages")
    crawls.start_run_stream(_stream(t, "report_pages"), f"{out}/runs", f"{out}/checkpoint").awaitTermination()
    return crawls.read_runs(spark, f"{out}/runs")


def overdue_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations that went 21 days without a new fetch, once for each such gap."""
    t = Tables(spark, data_dir)
    out = _stream_dir(t, "overdue_locations", "report_slices", "report_pages")
    landed = _stream(t, "report_slices").select(*crawls.FETCH, F.lit(1).cast("long").alias("n_rows"))
    fetched = ingest.page_record(extract.parse_pages(_stream(t, "report_pages"))).select(*crawls.FETCH, "n_rows")
    crawls.start_overdue_stream(landed.unionByName(fetched), f"{out}/data", f"{out}/checkpoint").awaitTermination()
    return crawls.open_alerts(spark, f"{out}/data")
