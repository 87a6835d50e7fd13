"""From facts to the published rollups, the industry matrix and the chart series."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import reshape, rollups
from ..operators.frames import union_all
from ..sources.exports import write_export

# Rollups of the long exports, each with its key order.
LONG_EXPORTS = {
    "county_industry_quarterly": (rollups.county_industry_quarterly,
                                  ["state", "county_name", "short_names", "naics", "date"]),
    "county_industry_annual": (rollups.county_industry_annual,
                               ["state", "county_name", "short_names", "naics", "date"]),
    "county_quarterly": (rollups.county_quarterly, ["state", "county_name", "date"]),
    "county_annual": (rollups.county_annual, ["state", "county_name", "date"]),
}
STATE_EXPORTS = {
    "state_annual": (rollups.state_annual, ["state", "date"]),
    "state_quarterly": (rollups.state_quarterly, ["state", "date"]),
    "state_industry_annual": (rollups.state_industry_annual,
                              ["state", "naics", "short_names", "date"]),
}
MATRIX_IDS = ["state", "year", "county"]


def label_cells(facts: DataFrame) -> DataFrame:
    """Annual sales by county and label, plus the state total of each label."""
    return rollups.with_statewide(rollups.county_group_annual(facts))


def industry_matrix(facts: DataFrame, labels) -> DataFrame:
    """Wide annual matrix: one row per (state, year, county), one column per label."""
    return reshape.industry_matrix(label_cells(facts), labels)


def stacked_series(facts: DataFrame, labels, geography: str | None = None) -> DataFrame:
    """Stacked annual sales per county and state total; one geography on request.

    The selection comes after totals and series order are fixed.
    """
    out = reshape.stacked_series(label_cells(facts), labels)
    return out if geography is None else out.where(F.col("county") == geography)


def long_rollups(facts: DataFrame) -> DataFrame:
    """The four long rollups in one table, told apart by `export`."""
    parts = [fn(facts).withColumn("export", F.lit(name)) for name, (fn, _) in LONG_EXPORTS.items()]
    cols = ["export", "state", "county_name", "short_names", "naics", "date", "sales", "units"]
    return union_all(*parts).select(*cols)


def write_long_rollups(facts: DataFrame, out_dir: str) -> None:
    for name, (fn, keys) in LONG_EXPORTS.items():
        write_export(fn(facts), f"{out_dir}/{name}", keys)


def write_matrix(matrix: DataFrame, labels, path: str) -> None:
    """The matrix export: label text as headers, rows by year then county."""
    headers = {reshape.column_name(v): v for v in labels}
    write_export(matrix, path, ["year", "county", "state"], headers=headers)


def refresh_reports(facts: DataFrame, labels, out_dir: str, parallel: int = 4) -> DataFrame:
    """Write every export of `facts` under `out_dir` and return the chart series.

    Each export replaces the one of an earlier run.  `facts` should be a
    written table, since every export reads it.  The exports are small
    jobs of a few tasks each, so up to `parallel` of them are submitted at
    once and share the cluster's cores.
    """
    writes = [lambda n=n, fn=fn, k=k: write_export(fn(facts), f"{out_dir}/{n}", k)
              for n, (fn, k) in {**LONG_EXPORTS, **STATE_EXPORTS}.items()]
    writes.append(lambda: write_matrix(industry_matrix(facts, labels), labels,
                                       f"{out_dir}/industry_matrix"))
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()
    return stacked_series(facts, labels)
