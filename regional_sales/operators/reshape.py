"""Wide matrices and stacked chart series.

The matrix is one aggregate with a conditional sum per label; the chart's
dense grid comes from the same kind of aggregate, stacked back into rows by
a narrow projection, so neither needs a join against the list of series.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.chart import scaled_label
from ..functions.periods import format_period, parse_short_date
from .frames import rank_within
from .joins import materialize


def column_name(label: str) -> str:
    """Column-safe form of a label: lower case, other characters as one `_`."""
    return re.sub(r"[^a-z0-9]+", "_", label.lower()).strip("_")


def label_values(df: DataFrame, column: str = "short_names") -> list[str]:
    """Distinct non-null labels in code-point order.

    Used on the industry lookup, whose size is bounded by the code space;
    these become column names, so they must be known when the plan is built.
    """
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().collect()
    return sorted(r[0] for r in rows)


def pivot_wide(df: DataFrame, index: Sequence[str], column: str, value: str,
               values: Sequence[str] | None = None, agg: str = "sum",
               names: Sequence[str] | None = None) -> DataFrame:
    """One row per `index` and one `value` column per label of `column`.

    Absent cells are null.  `values` fixes the labels and their order (the
    schema is then stable); `names` gives their column names, by default the
    column-safe form.  `agg` is `sum` (exact integers) or `mean`.
    """
    if values is None:
        values = label_values(df, column)
    names = list(names) if names is not None else [column_name(v) for v in values]
    fn = {"sum": lambda c: F.sum(c).cast("long"), "mean": F.avg}[agg]
    cells = [fn(F.when(F.col(column) == v, F.col(value))).alias(n)
             for v, n in zip(values, names)]
    return df.groupBy(*index).agg(*cells)


def unpivot_long(wide: DataFrame, ids: Sequence[str], series: str = "series",
                 value: str = "y") -> DataFrame:
    """Every column after `ids` becomes a series; null cells count as 0."""
    cols = [c for c in wide.columns if c not in ids]
    return (wide.unpivot(list(ids), cols, series, value)
            .withColumn(value, F.coalesce(F.col(value).cast("long"), F.lit(0).cast("long"))))


def stack_offsets(df: DataFrame, by: Sequence[str], series: str = "series",
                  value: str = "y", order: str | None = None) -> DataFrame:
    """Baseline `y0` and top `y1` of each series, stacked from 0 in series order."""
    w = (Window.partitionBy(*by).orderBy(order or series)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (df.withColumn("y1", F.sum(value).over(w).cast("long"))
            .withColumn("y0", (F.col("y1") - F.col(value)).cast("long")))


def series_index(df: DataFrame, series: str = "short_names", name: str = "series_idx"
                 ) -> DataFrame:
    """Zero-based code-point rank of every distinct label over the whole table.

    The distinct labels are bounded by the industry lookup, so ranking them
    in one window is cheap.
    """
    labels = df.where(F.col(series).isNotNull()).select(F.col(series).alias("series")).distinct()
    return labels.withColumn(name, (F.row_number().over(Window.orderBy("series")) - 1).cast("int"))


def stacked_series(cells: DataFrame, labels: Sequence[str], geo: str = "county_name",
                   keys: Sequence[str] = ("state",), date: str = "date",
                   series: str = "short_names", value: str = "sales") -> DataFrame:
    """Stack each geography's labelled values per date.

    `cells` holds (keys, geo, date, series, value) rows; `labels` every label
    that may occur, in code-point order (the industry lookup's labels).  For
    each (keys, geo, date) present there is one row per series that occurs
    anywhere in `cells`: `y` is the summed value (0 when absent or null),
    `y0` the sum of the earlier series and `y1 = y0 + y`.

    One aggregate gives a wide row per geography and date with a sum and a
    presence flag per label; the wide table is small and is computed once
    (see `joins.materialize`) for the two reads below.  Which labels occur anywhere is one row of flags, so the
    series and their ranks are fixed before the rows are stacked by a narrow
    projection - no join and no window.
    """
    labels = list(labels)
    group = [*keys, geo, date]
    sums = [F.sum(F.when(F.col(series) == v, F.col(value))).alias(f"_v{i}")
            for i, v in enumerate(labels)]
    seen = [F.max(F.col(series) == v).alias(f"_h{i}") for i, v in enumerate(labels)]
    wide = materialize(cells.where(F.col(series).isNotNull()).groupBy(*group)
                       .agg(*sums, *seen))
    flags = wide.agg(*[F.max(f"_h{i}") for i in range(len(labels))]).collect()[0]
    occurring = [i for i in range(len(labels)) if flags[i]]
    points, top = [], F.lit(0).cast("long")
    for rank, i in enumerate(occurring):
        y = F.coalesce(F.col(f"_v{i}"), F.lit(0)).cast("long")
        base, top = top, top + y
        points.append(F.struct(F.lit(labels[i]).alias("series"),
                               F.lit(rank).cast("int").alias("series_idx"), y.alias("y"),
                               base.cast("long").alias("y0"), top.cast("long").alias("y1")))
    if not points:
        empty = F.array().cast("array<struct<series:string,series_idx:int,y:bigint,"
                               "y0:bigint,y1:bigint>>")
        points_col = empty
    else:
        points_col = F.array(*points)
    return (wide.select(*group, F.explode(points_col).alias("_p"))
            .select(*keys, F.col(geo).alias("county"), F.col(date).alias("date"), "_p.*"))


def industry_matrix(cells: DataFrame, labels: Sequence[str], geo: str = "county_name",
                    keys: Sequence[str] = ("state",), date: str = "date",
                    series: str = "short_names", value: str = "sales") -> DataFrame:
    """One row per (keys, date, geo): `year` as MM/dd/yy, `county`, one column per label."""
    wide = pivot_wide(cells, [*keys, date, geo], series, value, labels)
    names = [column_name(v) for v in labels]
    return wide.select(*keys, format_period(date).alias("year"), F.col(geo).alias("county"),
                       *names)


def list_geographies(matrix: DataFrame, keys: Sequence[str] = ("state",),
                     geo: str = "county", year: str = "year") -> DataFrame:
    """Geographies of each state ranked by first matrix date, then by name."""
    first = (matrix.groupBy(*keys, geo).agg(F.min(parse_short_date(year)).alias("_first")))
    return (rank_within(first, keys, [F.col("_first"), F.col(geo)])
            .select(*keys, geo, "position"))


def list_periods(stacked: DataFrame, by: Sequence[str] = ("state", "county")) -> DataFrame:
    """Distinct dates of each geography, oldest first."""
    dates = stacked.select(*by, "date").distinct()
    return rank_within(dates, by, [F.col("date")])


def stack_extent(stacked: DataFrame, by: Sequence[str] = ("state", "county")) -> DataFrame:
    """Highest stacked top of each geography over all dates and series."""
    return stacked.groupBy(*by).agg(F.max("y1").cast("long").alias("extent"))


def sort_chronologically(matrix: DataFrame, by: Sequence[str] = ("state", "county"),
                         year: str = "year") -> DataFrame:
    """Matrix rows with their parsed date and rank by date within the geography."""
    dated = matrix.select(*by, year, parse_short_date(year).alias("date"))
    return rank_within(dated, by, [F.col("date")])


def bar_labels(stacked: DataFrame) -> DataFrame:
    """Tooltip text of each stacked bar: series and value in whole billions."""
    return stacked.select("state", "county", "date", "series", "y",
                          scaled_label("y", "series").alias("label"))
