"""From raw rows to typed sales facts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions._util import required
from ..functions.amounts import fill_suppressed, is_suppressed
from ..functions.names import clean_location_name, parse_code
from ..functions.periods import period_grain, period_start
from ..operators.crawl import latest_fetch
from ..operators.dimensions import assign_counties, attach_industry, build_industry_lookup
from ..operators.extract import extract_lookup
from ..operators.frames import union_all
from ..schemas import FACT_COLUMNS, LOOKUP_SCHEMA, MERGED_ROW_COLUMNS

# Two-digit codes and ranges of them: far fewer rows than this.
MAX_LOOKUP_ROWS = 10_000


def industry_lookup(sector_pages: DataFrame, sector_labels: DataFrame | None = None
                    ) -> DataFrame:
    """The code lookup of the sector listing page; a code listed by several
    fetches takes its name from the latest one."""
    return build_industry_lookup(extract_lookup(sector_pages, keep=("fetched_at",)),
                                 sector_labels)


def local_lookup(lookup: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """The lookup as a local table, computed once.

    Two-digit codes fit easily, so the table is marked for broadcast, and
    later joins don't run the lookup's plan again.  A lookup of more than
    `max_rows` codes is returned as it is, for Spark to join as its size
    demands.
    """
    rows = lookup.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return lookup
    return F.broadcast(lookup.sparkSession.createDataFrame(rows, LOOKUP_SCHEMA))


def typed_facts(rows: DataFrame, keep: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Parse the text cells of raw rows into fact columns.

    An unreadable or missing period, code or amount gives null, or stops the
    job when `strict` is set.
    """
    facts = rows.select(
        *keep, "state", clean_location_name("location_name").alias("location_name"),
        "location_id", *(["county_name"] if "county_name" in rows.columns else []),
        period_grain("year").alias("datetyp"), period_start("year").alias("date"),
        parse_code("naicstyp").alias("naics_typ"), parse_code("naics").alias("naics"),
        fill_suppressed("total_taxable").alias("sales"), fill_suppressed("units").alias("units"),
        is_suppressed("total_taxable").alias("suppressed"))
    if strict:
        facts = facts.withColumns({c: required(c, c) for c in ("datetyp", "date", "naics", "sales", "units")})
    return facts


def clean_sales(raw: DataFrame, lookup: DataFrame, keep: Sequence[str] = (), strict: bool = False,
                landed: DataFrame | None = None) -> DataFrame:
    """Raw rows to typed facts with county and short industry label.

    State-total rows are left out before counties are assigned, so totals
    come only from counties.  One fact per remaining row, repeats kept.
    Counties follow from the locations of `landed`, by default those of `raw`.
    """
    facts = typed_facts(assign_counties(raw, landed=landed), keep, strict)
    return attach_industry(facts, lookup).select(*keep, *FACT_COLUMNS)


def merge_crawls(slices: DataFrame, page_rows: DataFrame, gather: Sequence[str] = ()) -> DataFrame:
    """Landed slice rows and newer page rows, each location at its latest fetch.

    Both inputs may have more columns, `gather`, by which the result is
    partitioned; they are kept.
    """
    both = union_all(slices, page_rows)
    return latest_fetch(both.select(*MERGED_ROW_COLUMNS, *gather), gather=gather)
