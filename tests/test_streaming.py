"""The slice stream: stop and restart lose nothing and repeat nothing."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from regional_sales.operators import rollups
from regional_sales.plans import facts as facts_plan
from regional_sales.schemas import SLICE_SCHEMA
from regional_sales.streaming import slices as stream

AT = dt.datetime(2018, 5, 17)
LATE = dt.datetime(2018, 7, 1)


def rows():
    """Made-up slices; the county marker of the second county arrives last."""
    r = []
    locs = [(0, "0100", "Unincorporated Alder County", AT), (1, "0101", "Alder Town", AT),
            (2, "0200", "Unincorporated Birch County", LATE), (3, "0201", "Birch Town", AT),
            (4, "Statewide", "Statewide", AT)]
    for seq, lid, name, at in locs:
        for q in (1, 2):
            for code, amt in (("44", "$10"), ("45", "D"), ("98", "$1")):
                r.append((f"f{seq}.csv", len(r), f"2005 Quarter {q}", code, "i", "1", amt,
                          name + "/span>", lid, "2", seq, "AAA", at))
    r.append(r[0])  # a repeated landing
    return r


def test_restart_neither_loses_nor_repeats(spark):
    data = spark.createDataFrame(rows(), SLICE_SCHEMA)
    src = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    # one file per location, the marker of Birch County in the last file
    order = {"0100": 0, "0101": 1, "0201": 2, "Statewide": 3, "0200": 4}
    for lid, k in order.items():
        data.where(F.col("location_id") == lid).write.mode("overwrite").parquet(f"{src}/part{k}")
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    lookup = spark.createDataFrame([(44, "Retail Trade", "Retail"), (45, "Retail Trade", "Retail")],
                                   "codes int, names string, short_names string")

    def run(paths_upto):
        s = stream.slice_stream(spark, f"{src}/part[0-{paths_upto}]", max_files_per_trigger=1)
        q = stream.start_fact_stream(s, lookup, f"{out}/data", f"{out}/ck")
        q.awaitTermination()
        q2 = stream.start_quarterly_stream(stream.slice_stream(
            spark, f"{src}/part[0-{paths_upto}]", max_files_per_trigger=1),
            f"{out}/qdata", f"{out}/qck")
        q2.awaitTermination()

    run(2)          # stop after the first three files
    run(4)          # restart: the remaining files arrive, the late marker among them
    run(4)          # a further run finds nothing new
    got = stream.read_stream_facts(spark, f"{out}/data")
    want = facts_plan.clean_sales(data, lookup)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    birch = {r.county_name for r in got.where(F.col("location_id") == "0201").collect()}
    assert birch == {"Birch County"}
    totals = stream.read_state_quarterly(spark, f"{out}/qdata")
    expected = rollups.state_quarterly(want)
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, expected.collect()))
