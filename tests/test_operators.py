"""Operators on small hand-made tables: fill order, rollup rules, reshaping."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from regional_sales.operators import dimensions, frames, reshape, rollups
from regional_sales.plans import facts as facts_plan
from regional_sales.schemas import FACT_SCHEMA, SLICE_SCHEMA

AT = dt.datetime(2018, 5, 17, 6, 0, 0, 1)
D05 = dt.date(2005, 1, 1)


def slice_rows(spark, rows):
    """rows: (state, location_seq, location_id, location_name, year, naics, units, sales)."""
    full = [("f.csv", i, y, n, "ind", u, s, name + "/span>", lid, "2", seq, st, AT)
            for i, (st, seq, lid, name, y, n, u, s) in enumerate(rows)]
    return spark.createDataFrame(full, SLICE_SCHEMA)


def test_forward_fill_follows_order_not_row_order(spark):
    # city, marker A, city, marker B, city, given in shuffled order
    rows = [("S", 4, "e", None), ("S", 1, "b", "A"), ("S", 0, "a", None), ("S", 3, "d", "B"),
            ("S", 2, "c", None), ("T", 0, "x", None), ("T", 7, "y", "C")]
    df = spark.createDataFrame(rows, "st string, seq long, id string, county string").repartition(5)
    for width in (1 << 16, 2, 1):
        out = dimensions.forward_fill(df, "county", ["seq"], ["st"], output="filled",
                                      bucket_width=width)
        got = {(r.st, r.seq): r.filled for r in out.collect()}
        assert got == {("S", 0): None, ("S", 1): "A", ("S", 2): "A", ("S", 3): "B",
                       ("S", 4): "B", ("T", 0): None, ("T", 7): "C"}, width


def test_location_map_and_state_total(spark):
    rows = [("S", 0, "0101", "Early City", "2005 Annual", "44", "1", "$1"),
            ("S", 1, "0100", "Unincorporated Alder County", "2005 Annual", "44", "1", "$10"),
            ("S", 2, "0102", "Alder Town", "2005 Annual", "45", "2", "$20"),
            ("S", 3, "0103", "Mill unincorporated", "2005 Annual", "44", "D", "D"),
            ("S", 4, "Statewide", "Statewide", "2005 Annual", "44", "9", "$999")]
    slices = slice_rows(spark, rows)
    got = {r.location_id: (r.is_marker, r.county_name)
           for r in dimensions.location_county_map(slices).collect()}
    assert got == {"0101": (False, None), "0100": (True, "Alder County"),
                   "0102": (False, "Alder County"), "0103": (False, "Alder County")}
    lookup = spark.createDataFrame([(44, "Retail Trade", "Retail"), (45, "Retail Trade", "Retail")],
                                   "codes int, names string, short_names string")
    facts = facts_plan.clean_sales(slices, lookup)
    assert facts.count() == 4
    county = {r.county_name: (r.sales, r.units) for r in rollups.county_annual(facts).collect()}
    # the state total page adds nothing and the city before the first marker stays out
    assert county == {"Alder County": (30, 3)}
    groups = rollups.county_group_annual(facts).collect()
    assert [(r.short_names, r.sales) for r in groups] == [("Retail", 30)]


def _facts(spark, rows):
    """rows: (county, datetyp, date, naics, sales, units, short_names)."""
    full = [("S", "loc", "0001", c, g, d, 2, n, s, u, lbl, False) for c, g, d, n, s, u, lbl in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_unknown_code_counts_in_county_totals_only(spark):
    facts = _facts(spark, [("A", "A", D05, 44, 5, 1, "Retail"), ("A", "A", D05, 98, 7, 1, None),
                           ("A", "Q", D05, 44, 3, 1, "Retail"), (None, "A", D05, 44, 100, 1, "Retail")])
    assert [(r.sales) for r in rollups.county_annual(facts).collect()] == [12]
    assert [(r.naics, r.sales) for r in rollups.county_industry_annual(facts).collect()] == [(44, 5)]
    # a year and its first quarter share a date but are never summed together
    assert [(r.sales) for r in rollups.state_quarterly(facts).collect()] == [3]
    assert [(r.sales) for r in rollups.state_annual(facts).collect()] == [12]
    assert "county_name" not in rollups.state_quarterly(facts).columns
    assert "naics" not in rollups.county_annual(facts).columns


def test_sums_of_nulls_stay_null_and_zero_groups_stay(spark):
    facts = _facts(spark, [("A", "A", D05, 44, None, None, "Retail"),
                           ("A", "A", D05, 45, 0, 0, "Retail")])
    got = sorted((r.naics, r.sales) for r in rollups.state_industry_annual(facts).collect())
    assert got == [(44, None), (45, 0)]


def test_with_statewide_sums_counties(spark):
    facts = _facts(spark, [("A", "A", D05, 44, 5, 1, "Retail"), ("B", "A", D05, 45, 7, 2, "Retail"),
                           ("B", "A", D05, 23, -3, 1, "Building")])
    rows = reshape_cells = rollups.with_statewide(rollups.county_group_annual(facts)).collect()
    total = {r.short_names: r.sales for r in reshape_cells if r.county_name == "Statewide"}
    assert total == {"Retail": 12, "Building": -3}
    assert len(rows) == 5


def test_pivot_sum_and_mean(spark):
    df = spark.createDataFrame([("k", "Ag. and Forestry", 2), ("k", "Ag. and Forestry", 4)],
                               "k string, label string, v long")
    s = reshape.pivot_wide(df, ["k"], "label", "v", ["Ag. and Forestry", "Other"]).collect()[0]
    assert (s.ag_and_forestry, s.other) == (6, None)
    m = reshape.pivot_wide(df, ["k"], "label", "v", ["Ag. and Forestry"], agg="mean").collect()[0]
    assert m.ag_and_forestry == 3.0


def test_stack_offsets_with_absent_series(spark):
    df = spark.createDataFrame([("g", "a", 5), ("g", "b", 0), ("g", "c", 7)],
                               "g string, series string, y long")
    got = [(r.series, r.y0, r.y1) for r in
           reshape.stack_offsets(df, ["g"]).orderBy("series").collect()]
    assert got == [("a", 0, 5), ("b", 5, 5), ("c", 5, 12)]


def test_stacked_series_dense_grid_and_extent(spark):
    cells = spark.createDataFrame(
        [("S", "A", D05, "x", 10), ("S", "A", D05, "y", -4), ("S", "B", D05, "y", 3)],
        "state string, county_name string, date date, short_names string, sales long")
    out = reshape.stacked_series(cells, ["unused", "x", "y"])
    got = sorted((r.county, r.series, r.series_idx, r.y, r.y0, r.y1) for r in out.collect())
    assert got == [("A", "x", 0, 10, 0, 10), ("A", "y", 1, -4, 10, 6),
                   ("B", "x", 0, 0, 0, 0), ("B", "y", 1, 3, 0, 3)]
    ext = {r.county: r.extent for r in reshape.stack_extent(out).collect()}
    assert ext == {"A": 10, "B": 3}


def test_global_position_matches_row_number(spark):
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") * 7919 % 500).alias("k")).repartition(7)
    got = frames.global_position(df, ["k"], partitions=5)
    want = df.withColumn("p", F.row_number().over(Window.orderBy("k")) - 1)
    joined = got.join(want, ["id", "k"])
    assert joined.where("position != p").count() == 0 and joined.count() == 500


def test_industry_lookup_expands_ranges(spark):
    sectors = spark.createDataFrame([("31-33", "Factory"), ("42", "Bulk"), (" 44 - 45 ", "Store"),
                                     ("n/a", "Junk")], "codes string, names string")
    labels = spark.createDataFrame([("Factory", "Manufacturing")], "names string, short_names string")
    got = sorted(tuple(r) for r in dimensions.build_industry_lookup(sectors, labels).collect())
    assert got == [(31, "Factory", "Manufacturing"), (32, "Factory", "Manufacturing"),
                   (33, "Factory", "Manufacturing"), (42, "Bulk", "Bulk"), (44, "Store", "Store"),
                   (45, "Store", "Store"), (99, "Other Govmt.", "Other Govmt.")]


def test_global_position_on_many_rows(spark):
    df = spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("k"), F.lit("x").alias("v"))
    got = frames.global_position(df, ["k"], partitions=5)
    ranks = got.orderBy("k").select("position", "v").toPandas()["position"]
    assert (ranks == range(200_000)).all()
