"""Declared schemas of the inputs and outputs.  Nothing is inferred."""

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw rows as landed by the crawler: every report cell is still text.
SLICE_SCHEMA = _struct(
    ("slice_file", _S), ("row_index", _L), ("year", _S), ("naics", _S),
    ("industry", _S), ("units", _S), ("total_taxable", _S),
    ("location_name", _S), ("location_id", _S), ("naicstyp", _S),
    ("location_seq", _L), ("state", _S), ("fetched_at", _TS),
)

# Fetched result pages, one row per fetch.
PAGE_SCHEMA = _struct(
    ("page_id", _L), ("state", _S), ("location_seq", _L), ("location_id", _S),
    ("naics_level", _S), ("fetched_at", _TS), ("html", _S),
)

# Rows extracted from fetched pages, with page provenance.
PAGE_ROW_SCHEMA = _struct(
    ("page_id", _L), ("row_index", _L), ("state", _S), ("location_seq", _L),
    ("location_id", _S), ("naicstyp", _S), ("fetched_at", _TS),
    ("location_name", _S), ("year", _S), ("naics", _S), ("industry", _S),
    ("units", _S), ("total_taxable", _S),
)

# Slice rows and page rows side by side (slice_file or page_id is null).
MERGED_ROW_COLUMNS = [
    "slice_file", "page_id", "row_index", "year", "naics", "industry", "units",
    "total_taxable", "location_name", "location_id", "naicstyp",
    "location_seq", "state", "fetched_at",
]

# Typed sales facts.
FACT_COLUMNS = [
    "state", "location_name", "location_id", "county_name", "datetyp", "date",
    "naics_typ", "naics", "sales", "units", "short_names", "suppressed",
]

FACT_SCHEMA = _struct(
    ("state", _S), ("location_name", _S), ("location_id", _S),
    ("county_name", _S), ("datetyp", _S), ("date", T.DateType()),
    ("naics_typ", _I), ("naics", _I), ("sales", _L), ("units", _L),
    ("short_names", _S), ("suppressed", T.BooleanType()),
)

# A county rollup as exported.
COUNTY_ROLLUP_SCHEMA = _struct(
    ("state", _S), ("county_name", _S), ("date", T.DateType()), ("sales", _L), ("units", _L),
)

# Industry lookup: two-digit code, sector name, short chart label.
LOOKUP_SCHEMA = _struct(("codes", _I), ("names", _S), ("short_names", _S))
