"""Extraction from tables of fetched pages.

Every step is a narrow projection over the page rows (regular expressions,
array functions and explode), so extraction parallelises over pages with no
shuffle and the page HTML never leaves the task that read it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import html as H

NO_RECORDS = "That request does not appear to match any records in the database."
RUNTIME_ERROR = "Runtime Error"

# Report headers and the raw-row column each one fills.
REPORT_HEADERS = {
    "Year": "year",
    "NAICS": "naics",
    "Industry": "industry",
    "Units": "units",
    "Total Taxable": "total_taxable",
}
REPORT_WIDTH = 5

# Options before this position on a criteria page list periods and codes.
FIRST_LOCATION_OPTION = 68


def first_bad_width(rows: Column, width: int = REPORT_WIDTH) -> Column:
    """1-based position of the first row without exactly `width` cells, 0 if none."""
    return F.array_position(F.transform(rows, lambda r: H.cell_count(r) != width), True)


def take_while_width(rows: Column, width: int = REPORT_WIDTH, bad=None) -> Column:
    """Rows up to, not including, the first one without exactly `width` cells."""
    off = first_bad_width(rows, width) if bad is None else bad
    return F.when(off == 0, rows).otherwise(F.slice(rows, 1, off - 1))


def parse_pages(pages: DataFrame, html: str = "html", width: int = REPORT_WIDTH,
                headers: Sequence[str] = tuple(REPORT_HEADERS)) -> DataFrame:
    """Add the parsed page parts, dropping the HTML.

    `_rows` holds every `<tr>` after the first, `_data` the data rows (the
    leading run of rows `width` cells wide), `_head` the header texts, `_hpos`
    the 1-based header position of each name in `headers` (0 when missing),
    `label` the raw location label and `status` one of ok / empty / error.
    """
    rows = F.col("_all")
    body = F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0)))
    head = F.transform(H.cells(F.get(rows, 0)), lambda c: H.text_content(c))
    hpos = F.array(*[F.array_position(F.transform("_head", lambda text: F.trim(text)), h).cast("int") for h in headers])
    no_label = F.col("label").isNull() & ~H.has_element_id(F.col("_text"))
    status = (F.when(F.col("_text").contains(RUNTIME_ERROR) | no_label, "error")
              .when(F.col("_text").contains(NO_RECORDS) | (F.size("_data") == 0), "empty")
              .otherwise("ok"))
    staged = (pages
              .withColumn("_text", H.strip_noise(F.col(html)))
              .drop(html)
              .withColumn("_all", H.elements(F.col("_text"), H.ROW))
              .withColumn("label", H.label_text(F.col("_text")))
              .withColumn("_ntr", F.size(rows))
              .withColumn("_rows", body)
              .withColumn("_head", head)
              .withColumn("_bad", first_bad_width(F.col("_rows"), width))
              .withColumn("_data", take_while_width(F.col("_rows"), width, F.col("_bad")))
              .withColumn("_hpos", hpos)
              .withColumn("status", status)
              .drop("_text", "_all", "_bad"))
    # A one-row generator per page keeps later filters (on status, say) from
    # being pushed into the parsing expressions and evaluated twice.
    return staged.select(F.inline(F.array(F.struct(*staged.columns))))


def classify_pages(pages: DataFrame, keep: Sequence[str] = ("page_id", "state", "location_id",
                                                             "fetched_at")) -> DataFrame:
    """Status of every fetch: `error` (server error, or no element with the
    label id), `empty` (no-records notice or no data row) or `ok`."""
    return parse_pages(pages).select(*keep, "status")


def row_records(keep: Sequence[str] = (), headers: Sequence[str] = tuple(REPORT_HEADERS),
                others: str | None = None) -> Column:
    """The data rows of a parsed page as an array of structs, cells keyed by header text.

    They are built while the page is at hand, so the header positions are
    resolved once per page rather than once per row.
    """
    cols = [REPORT_HEADERS.get(h, h) for h in headers]
    hpos = F.col("_hpos")

    def record(cells, i):
        values = [H.text_content(F.get(cells, F.get(hpos, k) - 1)).alias(c)
                  for k, c in enumerate(cols)]
        if others:
            values.append(F.map_from_entries(F.transform("_others", lambda h: F.struct(
                h["header"], H.text_content(F.get(cells, h["place"]))))).alias(others))
        return F.struct(*[F.col(c) for c in keep], i.cast("long").alias("row_index"), *values)

    return F.transform(F.transform("_data", lambda r: H.cells(r)), record)


def explode_rows(parsed: DataFrame, keep: Sequence[str],
                 headers: Sequence[str] = tuple(REPORT_HEADERS), others: str | None = None) -> DataFrame:
    """One row per data row of each parsed page.

    `others` names a column for the cells under all other headers: a variant
    with one field for each such header, the last column's if a header is
    repeated.
    """
    if others:
        parsed = parsed.withColumn("_others", undeclared_headers(headers))
    rows = parsed.select(F.explode(row_records(keep, headers, others)).alias("_r")).select("_r.*")
    return rows.withColumn(others, F.to_variant_object(others)) if others else rows


def undeclared_headers(headers: Sequence[str]) -> Column:
    """Text and place of each header of a parsed page that `headers` lacks, the last one of its name."""
    placed = F.transform("_head", lambda h, i: F.struct(h.alias("header"), i.alias("place")))
    return F.filter(placed, lambda h: ~F.trim(h["header"]).isin(*headers) & ~F.array_contains(
        F.slice("_head", h["place"] + 2, F.size("_head")), h["header"]))


def undeclared_cells(rows: DataFrame, others: str, keep: Sequence[str]) -> DataFrame:
    """One row for each cell of the variant column `others`, with the header it stood under."""
    cells = rows.select(*keep, F.explode(F.col(others).cast("map<string,string>")).alias("header", "cell"))
    return cells.where(F.col("cell").isNotNull())


def extract_table(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Data rows of every page's results table, whatever the page status."""
    return explode_rows(parse_pages(pages), keep)


def extract_field(pages: DataFrame, keep: Sequence[str] = ("page_id", "location_id")) -> DataFrame:
    """The raw location label of each page that has the label span."""
    text = H.strip_noise(F.col("html"))
    return (pages.select(*keep, H.label_text(text).alias("location_name"))
            .where(F.col("location_name").isNotNull()))


def row_widths(pages: DataFrame) -> DataFrame:
    """Per page with a table row: rows after the first, and how many are kept."""
    parsed = parse_pages(pages)
    return (parsed.where(F.col("_ntr") > 0)
            .select("page_id", F.size("_data").cast("long").alias("rows_kept"),
                    F.size("_rows").cast("long").alias("rows_total")))


def option_texts(option_pages: DataFrame, html: str = "html") -> Column:
    """Text of every `<option>` of a page, in document order."""
    opts = H.elements(H.strip_noise(F.col(html)), H.OPTION)
    return F.transform(opts, lambda o: H.text_content(o))


def take_positions(option_pages: DataFrame, start: int = FIRST_LOCATION_OPTION,
                   stop: int = 409, keep: Sequence[str] = ("state",)) -> DataFrame:
    """Options at positions start <= p < stop of each page, with their text."""
    return (option_pages
            .select(*keep, F.posexplode(option_texts(option_pages)).alias("position", "option_text"))
            .where((F.col("position") >= start) & (F.col("position") < stop))
            .withColumn("position", F.col("position").cast("int")))


def extract_options(option_pages: DataFrame, start: int = FIRST_LOCATION_OPTION,
                    id_width: int = 4, total_id: str = "Statewide",
                    keep: Sequence[str] = ("state",)) -> DataFrame:
    """Locations listed on each criteria page, in option order, then the total.

    The location id is the first `id_width` characters of the option text;
    the state total is requested last, after the listed locations.
    """
    opts = option_texts(option_pages)
    n = F.greatest(F.size(opts) - start, F.lit(0))
    listed = F.transform(F.slice(opts, start + 1, n),
                         lambda o, i: F.struct(i.cast("long").alias("location_seq"),
                                               F.substring(o, 1, id_width).alias("location_id")))
    total = F.array(F.struct(n.cast("long").alias("location_seq"),
                             F.lit(total_id).alias("location_id")))
    return (option_pages
            .select(*keep, F.explode(F.concat(listed, total)).alias("_o"))
            .select(*keep, "_o.location_seq", "_o.location_id"))


def extract_lookup(sector_pages: DataFrame, start: int = 1, stop: int = 21,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Code and name cells of table rows start <= p < stop of the sector page."""
    rows = H.elements(H.strip_noise(F.col("html")), H.ROW)
    exploded = (sector_pages.select(*keep, F.posexplode(rows).alias("position", "_tr"))
                .where((F.col("position") >= start) & (F.col("position") < stop)))
    cells = H.cells(F.col("_tr"))
    return exploded.select(*keep, F.col("position").cast("int"),
                           H.text_content(F.get(cells, 0)).alias("codes"),
                           H.text_content(F.get(cells, 1)).alias("names"))
