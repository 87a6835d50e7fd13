"""Location names, county markers, sector names and industry codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col, is_digits, strip_ws

# Residue the crawler left at the end of page labels.
LABEL_RESIDUE = "/span>"
# A location whose name holds this word opens a county.
COUNTY_MARKER = "Unincorporated"


def clean_location_name(c, residue: str = LABEL_RESIDUE) -> Column:
    """Remove every occurrence of the markup residue from a name."""
    return F.replace(col(c), F.lit(residue), F.lit(""))


def is_parent_marker(c, marker: str = COUNTY_MARKER) -> Column:
    """True when the name contains the marker word (case-sensitive)."""
    return F.coalesce(col(c).contains(marker), F.lit(False))


def parent_name(c, marker: str = COUNTY_MARKER) -> Column:
    """On marker names, the name without `<marker> `; otherwise null."""
    c = col(c)
    return F.when(is_parent_marker(c, marker), F.replace(c, F.lit(marker + " "), F.lit("")))


def recode(c, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in `mapping`; pass the rest through."""
    c = col(c)
    if not mapping:
        return c
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def parse_code(c) -> Column:
    """An industry code as printed (` 44`, `44 `) read as an integer."""
    bare = strip_ws(c)
    return F.when(is_digits(bare), bare.try_cast("int"))


def snake_label(c) -> Column:
    """Column-safe form of a label: lower case, runs of other characters as `_`."""
    low = F.regexp_replace(F.lower(col(c)), r"[^a-z0-9]+", "_")
    return F.regexp_replace(low, r"^_+|_+$", "")
