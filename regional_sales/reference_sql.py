"""DuckDB SQL stating what the jobs return, used to test them.

Each entry computes one job's result from the input tables, registered as
views under their names (`report_slices`, `report_pages`,
`location_options`, `sector_pages`, `sector_labels`).  The SQL shares no
code with the jobs: it parses pages with its own regular expressions and
fills counties with a plain window.
"""

# Page text without comments and script bodies.
_CLEAN_HTML = ("regexp_replace(regexp_replace({col}, '(?s)<!--.*?-->', '', 'g'), "
               "'(?is)<script[^>]*>.*?</script>', '', 'g')")


def _text(expr: str) -> str:
    """Tags removed and the common entities decoded, `&amp;` last."""
    out = f"regexp_replace({expr}, '<[^>]*>', '', 'g')"
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&amp;", "&")):
        out = f"replace({out}, '{ent}', '{ch}')"
    return out


LOOKUP_CTE = f"""
sector_html AS (
  SELECT fetched_at, {_CLEAN_HTML.format(col='html')} AS h FROM sector_pages
), sector_rows AS (
  SELECT fetched_at, rows[i] AS tr, i - 1 AS position
  FROM (SELECT fetched_at, regexp_extract_all(h, '(?is)<tr[^>]*>(.*?)</tr>', 1) AS rows,
               generate_subscripts(regexp_extract_all(h, '(?is)<tr[^>]*>(.*?)</tr>', 1), 1) AS i
        FROM sector_html)
), sector_cells AS (
  SELECT fetched_at, position,
         regexp_extract_all(tr, '(?is)<t[dh][^>]*>(.*?)</t[dh]>', 1) AS cells
  FROM sector_rows WHERE position BETWEEN 1 AND 20
), sectors AS (
  SELECT fetched_at, position, {_text('cells[1]')} AS codes, {_text('cells[2]')} AS names
  FROM sector_cells
), sector_codes AS (
  SELECT unnest(range(CAST(split_part(codes, '-', 1) AS INTEGER),
                      CAST(coalesce(nullif(split_part(codes, '-', 2), ''),
                                    split_part(codes, '-', 1)) AS INTEGER) + 1)) AS codes,
         names, fetched_at
  FROM sectors
  UNION ALL SELECT 99, 'Other Govmt.', NULL
), lookup AS (
  SELECT CAST(c.codes AS INTEGER) AS codes,
         arg_max(c.names, coalesce(c.fetched_at, TIMESTAMP '0001-01-01')) AS names,
         arg_max(coalesce(l.short_names, c.names),
                 coalesce(c.fetched_at, TIMESTAMP '0001-01-01')) AS short_names
  FROM sector_codes c LEFT JOIN sector_labels l ON l.names = c.names
  GROUP BY 1
)"""


def _int_text(expr: str, typ: str = "INTEGER") -> str:
    t = f"trim({expr})"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS {typ}) END"


def _amount(expr: str) -> str:
    bare = f"replace(replace(trim({expr}), '$', ''), ',', '')"
    return (f"CASE WHEN trim({expr}) = 'D' THEN CAST(0 AS BIGINT) "
            f"WHEN regexp_full_match({bare}, '-?[0-9]+') THEN TRY_CAST({bare} AS BIGINT) END")


_GRAIN = ("CASE WHEN regexp_full_match({y}, '[0-9]{{4}} Quarter [1-4]') THEN 'Q' "
          "WHEN regexp_matches({y}, '^[0-9]{{4}} Annual') THEN 'A' END")
_START = ("CASE WHEN regexp_full_match({y}, '[0-9]{{4}} Quarter [1-4]') "
          "THEN make_date(CAST(substr({y}, 1, 4) AS INTEGER), "
          "3 * CAST(substr({y}, 14, 1) AS INTEGER) - 2, 1) "
          "WHEN regexp_matches({y}, '^[0-9]{{4}} Annual') "
          "THEN make_date(CAST(substr({y}, 1, 4) AS INTEGER), 1, 1) END")


def facts_cte(raw: str = "report_slices", keep: str = "") -> str:
    """Typed facts of the rows of relation `raw` (slice columns)."""
    return f"""
raw_rows AS (SELECT * FROM {raw} WHERE location_id <> 'Statewide'),
locations AS (
  SELECT state, location_id, min(location_seq) AS seq,
         replace(arg_max(location_name, fetched_at), '/span>', '') AS clean_name
  FROM raw_rows GROUP BY state, location_id
), counties AS (
  SELECT state, location_id, seq, clean_name,
         last_value(CASE WHEN contains(clean_name, 'Unincorporated')
                         THEN replace(clean_name, 'Unincorporated ', '') END IGNORE NULLS)
           OVER (PARTITION BY state ORDER BY seq, location_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS county_name
  FROM locations
), facts AS (
  SELECT {keep}
         r.state, replace(r.location_name, '/span>', '') AS location_name, r.location_id,
         c.county_name,
         {_GRAIN.format(y='r.year')} AS datetyp,
         {_START.format(y='r.year')} AS date,
         {_int_text('r.naicstyp')} AS naics_typ,
         {_int_text('r.naics')} AS naics,
         {_amount('r.total_taxable')} AS sales,
         {_amount('r.units')} AS units,
         lk.short_names,
         coalesce(trim(r.total_taxable) = 'D', false) AS suppressed
  FROM raw_rows r
  LEFT JOIN counties c ON c.state = r.state AND c.location_id = r.location_id
  LEFT JOIN lookup lk ON lk.codes = {_int_text('r.naics')}
)"""


FACT_COLUMNS = ("state, location_name, location_id, county_name, datetyp, date, naics_typ, naics, "
                "sales, units, short_names, suppressed")
SLICE_COLUMNS = ("slice_file, row_index, year, naics, industry, units, total_taxable, "
                 "location_name, location_id, naicstyp, location_seq, state, fetched_at")
PAGE_ROW_COLUMNS = ("page_id, row_index, state, location_seq, location_id, naicstyp, fetched_at, "
                    "location_name, year, naics, industry, units, total_taxable")
MERGED_COLUMNS = ("slice_file, page_id, row_index, year, naics, industry, units, total_taxable, "
                  "location_name, location_id, naicstyp, location_seq, state, fetched_at")

NO_RECORDS = "That request does not appear to match any records in the database."

# Pages: status, label, header positions and data rows.
PAGES_CTE = f"""
page_html AS (
  SELECT *, {_CLEAN_HTML.format(col='html')} AS h FROM report_pages
), page_parts AS (
  SELECT page_id, state, location_seq, location_id, naics_level, fetched_at, h,
         regexp_extract_all(h, '(?is)<tr[^>]*>(.*?)</tr>', 1) AS trs,
         regexp_matches(h, '<span[^>]*id="MainContent_lblLoc"') AS has_label,
         regexp_matches(h, '<[a-zA-Z][^>]*id="MainContent_lblLoc"') AS has_label_id,
         regexp_extract(h, '<span[^>]*id="MainContent_lblLoc"[^>]*>([^<]*)', 1) AS label_text
  FROM page_html
), page_widths AS (
  SELECT *, list_transform(trs[2:], lambda r: len(regexp_extract_all(r, '(?i)<t[dh]\\b', 0))) AS widths
  FROM page_parts
), page_data AS (
  SELECT *,
         CASE WHEN coalesce(list_position(list_transform(widths, lambda w: w <> 5), true), 0) = 0
              THEN len(widths)
              ELSE list_position(list_transform(widths, lambda w: w <> 5), true) - 1 END AS n_data,
         list_transform(regexp_extract_all(trs[1], '(?is)<t[dh][^>]*>(.*?)</t[dh]>', 1),
                        lambda c: trim({_text('c')})) AS header
  FROM page_widths
), page_status AS (
  SELECT *,
         CASE WHEN contains(h, 'Runtime Error') OR NOT has_label_id THEN 'error'
              WHEN contains(h, '{NO_RECORDS}') OR n_data = 0 THEN 'empty'
              ELSE 'ok' END AS status,
         CASE WHEN has_label THEN label_text END AS label
  FROM page_data
), page_table AS (
  SELECT page_id, state, location_seq, location_id, naics_level, fetched_at, status, label,
         CAST(i - 1 AS BIGINT) AS row_index,
         regexp_extract_all(trs[i + 1], '(?is)<t[dh][^>]*>(.*?)</t[dh]>', 1) AS cells, header
  FROM (SELECT *, unnest(range(1, greatest(n_data, 1) + 1)) AS i FROM page_status)
  WHERE i <= n_data
), page_cells AS (
  SELECT page_id, state, location_seq, location_id, naics_level, fetched_at, status, label,
         row_index,
         {_text("cells[list_position(header, 'Year')]")} AS year,
         {_text("cells[list_position(header, 'NAICS')]")} AS naics,
         {_text("cells[list_position(header, 'Industry')]")} AS industry,
         {_text("cells[list_position(header, 'Units')]")} AS units,
         {_text("cells[list_position(header, 'Total Taxable')]")} AS total_taxable
  FROM page_table
), page_rows AS (
  SELECT page_id, row_index, state, location_seq, location_id, naics_level AS naicstyp,
         fetched_at, label AS location_name, year, naics, industry, units, total_taxable
  FROM page_cells WHERE status = 'ok'
)"""

# Location options of each criteria page, then the state total.
OPTIONS_CTE = f"""
option_html AS (
  SELECT state, url, {_CLEAN_HTML.format(col='html')} AS h FROM location_options
), option_list AS (
  SELECT state, url, list_transform(regexp_extract_all(h, '(?is)<option[^>]*>(.*?)</option>', 1),
                                    lambda o: {_text('o')}) AS opts
  FROM option_html
), options AS (
  SELECT state, url, CAST(i - 1 AS INTEGER) AS position, opts[i] AS option_text
  FROM (SELECT *, generate_subscripts(opts, 1) AS i FROM option_list)
), requests AS (
  SELECT state, CAST(position - 68 AS BIGINT) AS location_seq, substr(option_text, 1, 4) AS location_id
  FROM options WHERE position >= 68
  UNION ALL
  SELECT state, CAST(greatest(len(opts) - 68, 0) AS BIGINT), 'Statewide' FROM option_list
)"""


def _rollup(keys: str, grain: str, need: str) -> str:
    where = " AND ".join([f"datetyp = '{grain}'"] + [f"{k} IS NOT NULL" for k in need.split(", ")])
    return (f"SELECT {keys}, CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(units) AS BIGINT) AS units "
            f"FROM facts WHERE {where} GROUP BY {keys}")


_WITH_FACTS = f"WITH {LOOKUP_CTE}, {facts_cte()}"
_CIQ = _rollup("state, county_name, short_names, naics, date", "Q", "county_name, short_names, naics, date")
_CIA = _rollup("state, county_name, short_names, naics, date", "A", "county_name, short_names, naics, date")
_CQ = _rollup("state, county_name, date", "Q", "county_name, date")
_CA = _rollup("state, county_name, date", "A", "county_name, date")
_CGA = _rollup("state, county_name, short_names, date", "A", "county_name, short_names, date")
_SA = _rollup("state, date", "A", "county_name, date")
_SQ = _rollup("state, date", "Q", "county_name, date")
_SIA = _rollup("state, naics, short_names, date", "A", "county_name, naics, short_names, date")

_STATEWIDE = f"""
cga AS ({_CGA}),
with_statewide AS (
  SELECT * FROM cga
  UNION ALL
  SELECT state, 'Statewide', short_names, date, CAST(sum(sales) AS BIGINT), CAST(sum(units) AS BIGINT)
  FROM cga GROUP BY state, short_names, date
)"""

_STACKED = f"""{_STATEWIDE},
series AS (
  SELECT series, CAST(row_number() OVER (ORDER BY series) - 1 AS INTEGER) AS series_idx
  FROM (SELECT DISTINCT short_names AS series FROM with_statewide)
), geo AS (SELECT DISTINCT state, county_name AS county, date FROM with_statewide),
grid AS (
  SELECT g.state, g.county, g.date, s.series, s.series_idx,
         CAST(coalesce(w.sales, 0) AS BIGINT) AS y
  FROM geo g CROSS JOIN series s
  LEFT JOIN with_statewide w ON w.state = g.state AND w.county_name = g.county
       AND w.date = g.date AND w.short_names = s.series
), stacked AS (
  SELECT state, county, date, series, series_idx, y,
         CAST(sum(y) OVER w - y AS BIGINT) AS y0, CAST(sum(y) OVER w AS BIGINT) AS y1
  FROM grid
  WINDOW w AS (PARTITION BY state, county, date ORDER BY series_idx
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

_BAD_AMOUNT = ("({c} IS NULL OR (trim({c}) <> 'D' AND NOT coalesce(regexp_full_match("
               "replace(replace(trim({c}), '$', ''), ',', ''), '-?[0-9]+'), false)))")

_PARSE_AMOUNT = ("CASE WHEN regexp_full_match(replace(replace(trim({c}), '$', ''), ',', ''), '-?[0-9]+') "
                 "THEN TRY_CAST(replace(replace(trim({c}), '$', ''), ',', '') AS BIGINT) END")

_LATEST = """
latest AS (
  SELECT DISTINCT * FROM {rel}
  WHERE (state, location_id, fetched_at) IN
        (SELECT (state, location_id, max(fetched_at)) FROM {rel} GROUP BY state, location_id)
)"""

_MERGED_REL = f"""
both_rows AS (
  SELECT slice_file, CAST(NULL AS BIGINT) AS page_id, row_index, year, naics, industry, units,
         total_taxable, location_name, location_id, naicstyp, location_seq, state, fetched_at
  FROM report_slices
  UNION ALL
  SELECT CAST(NULL AS VARCHAR), page_id, row_index, year, naics, industry, units, total_taxable,
         location_name, location_id, naicstyp, location_seq, state, fetched_at
  FROM page_rows
),""" + _LATEST.format(rel="both_rows")

ORACLE_SQL: dict[str, str] = {
    "build_industry_lookup": f"WITH {LOOKUP_CTE} SELECT codes, names, short_names FROM lookup",
    "extract_lookup": f"WITH {LOOKUP_CTE} SELECT CAST(position AS INTEGER) AS position, codes, names "
                      "FROM sectors",
    "recode": f"WITH {LOOKUP_CTE} SELECT DISTINCT names, short_names FROM lookup",
    "clean_sales_facts": f"{_WITH_FACTS} SELECT {FACT_COLUMNS} FROM facts",
    "attach_industry": f"{_WITH_FACTS} SELECT state, location_id, datetyp, date, naics, sales, "
                       "short_names FROM facts",
    "select_grain": f"{_WITH_FACTS} SELECT {FACT_COLUMNS} FROM facts WHERE datetyp = 'Q'",
    "drop_null_keys": f"{_WITH_FACTS} SELECT {FACT_COLUMNS} FROM facts WHERE county_name IS NOT NULL "
                      "AND short_names IS NOT NULL AND naics IS NOT NULL AND date IS NOT NULL",
    "format_period": f"{_WITH_FACTS} SELECT DISTINCT date, strftime(date, '%m/%d/%y') AS mdy, "
                     "strftime(date, '%Y') AS yyyy FROM facts WHERE date IS NOT NULL",
    "county_industry_quarterly": f"{_WITH_FACTS} {_CIQ}",
    "county_industry_annual": f"{_WITH_FACTS} {_CIA}",
    "county_quarterly": f"{_WITH_FACTS} {_CQ}",
    "county_annual": f"{_WITH_FACTS} {_CA}",
    "county_group_annual": f"{_WITH_FACTS} {_CGA}",
    "state_annual": f"{_WITH_FACTS} {_SA}",
    "state_quarterly": f"{_WITH_FACTS} {_SQ}",
    "state_industry_annual": f"{_WITH_FACTS} {_SIA}",
    "with_statewide": f"{_WITH_FACTS}, {_STATEWIDE} SELECT * FROM with_statewide",
    "export_sales_rollups": f"""{_WITH_FACTS}
        SELECT 'county_industry_quarterly' AS export, * FROM ({_CIQ})
        UNION ALL SELECT 'county_industry_annual', * FROM ({_CIA})
        UNION ALL SELECT 'county_quarterly', state, county_name, NULL, NULL, date, sales, units
                  FROM ({_CQ})
        UNION ALL SELECT 'county_annual', state, county_name, NULL, NULL, date, sales, units
                  FROM ({_CA})""",
    "write_export": f"{_WITH_FACTS} {_CA}",
    "sort_by_keys": f"""{_WITH_FACTS} SELECT *, row_number() OVER (ORDER BY state, county_name, date) - 1
                        AS position FROM ({_CA})""",
    "suppression_summary": f"""{_WITH_FACTS}
        SELECT state, county_name, date, count(*) AS n_cells,
               count(*) FILTER (WHERE suppressed) AS n_suppressed
        FROM facts WHERE datetyp = 'A' AND county_name IS NOT NULL AND date IS NOT NULL
        GROUP BY state, county_name, date""",
    "reconcile_totals": f"""{_WITH_FACTS},
        sa AS ({_SA}), sq AS ({_SQ}), si AS ({_SIA}),
        q AS (SELECT state, year(date) AS y, CAST(sum(sales) AS BIGINT) AS qs,
                     CAST(count(*) AS INTEGER) AS nq FROM sq GROUP BY state, year(date)),
        i AS (SELECT state, date, CAST(sum(sales) AS BIGINT) AS isales FROM si GROUP BY state, date)
        SELECT sa.state, CAST(year(sa.date) AS INTEGER) AS year, sa.sales AS annual_sales,
               q.qs AS quarterly_sales, coalesce(q.nq, 0) AS n_quarters, i.isales AS industry_sales,
               sa.sales - q.qs AS quarter_gap
        FROM sa LEFT JOIN q ON q.state = sa.state AND q.y = year(sa.date)
        LEFT JOIN i ON i.state = sa.state AND i.date = sa.date""",
    "series_index": f"""{_WITH_FACTS}, cga AS ({_CGA})
        SELECT series, CAST(row_number() OVER (ORDER BY series) - 1 AS INTEGER) AS series_idx
        FROM (SELECT DISTINCT short_names AS series FROM cga)""",
    "stacked_series": f"{_WITH_FACTS}, {_STACKED} SELECT * FROM stacked",
    "select_geography": f"{_WITH_FACTS}, {_STACKED} SELECT * FROM stacked WHERE county = 'Alder County'",
    "list_periods": f"""{_WITH_FACTS}, {_STACKED}
        SELECT state, county, date, CAST(row_number() OVER (PARTITION BY state, county ORDER BY date) - 1
               AS INTEGER) AS position
        FROM (SELECT DISTINCT state, county, date FROM stacked)""",
    "stack_extent": f"""{_WITH_FACTS}, {_STACKED}
        SELECT state, county, CAST(max(y1) AS BIGINT) AS extent FROM stacked GROUP BY state, county""",
    "scaled_label": f"""{_WITH_FACTS}, {_STACKED}
        SELECT state, county, date, series, y,
               series || ' $' || CAST(CAST(floor((y + 500000000) / 1000000000.0) AS BIGINT) AS VARCHAR)
               || 'B' AS label
        FROM stacked""",
    "location_county_map": f"""{_WITH_FACTS}
        SELECT state, location_id, seq AS location_seq, clean_name AS location_name,
               contains(clean_name, 'Unincorporated') AS is_marker, county_name FROM counties""",
    "forward_fill": f"""{_WITH_FACTS}
        SELECT r.state, r.location_seq, r.location_id, r.fetched_at, r.row_index, c.county_name
        FROM raw_rows r JOIN counties c ON c.state = r.state AND c.location_id = r.location_id""",
    "is_parent_marker": """
        SELECT state, location_id, location_name, replace(location_name, '/span>', '') AS clean_name,
               contains(replace(location_name, '/span>', ''), 'Unincorporated') AS is_marker
        FROM (SELECT DISTINCT state, location_id, location_name FROM report_slices)""",
    "parent_name": """
        SELECT state, location_id, location_name,
               CASE WHEN contains(replace(location_name, '/span>', ''), 'Unincorporated')
                    THEN replace(replace(location_name, '/span>', ''), 'Unincorporated ', '') END
               AS parent_name
        FROM (SELECT DISTINCT state, location_id, location_name FROM report_slices)""",
    "period_grain": f"SELECT year, {_GRAIN.format(y='year')} AS grain "
                    "FROM (SELECT DISTINCT year FROM report_slices)",
    "period_start": f"SELECT year, {_GRAIN.format(y='year')} AS grain, {_START.format(y='year')} AS date "
                    "FROM (SELECT DISTINCT year FROM report_slices)",
    "parse_code": f"SELECT naics, {_int_text('naics')} AS code FROM (SELECT DISTINCT naics FROM report_slices)",
    "parse_amount": f"""SELECT state, location_id, fetched_at, row_index, total_taxable, units,
        {_PARSE_AMOUNT.format(c='total_taxable')} AS sales, {_PARSE_AMOUNT.format(c='units')} AS unit_count
        FROM report_slices""",
    "fill_suppressed": f"""SELECT state, location_id, fetched_at, row_index, total_taxable, units,
        {_amount('total_taxable')} AS sales, {_amount('units')} AS unit_count,
        coalesce(trim(total_taxable) = 'D', false) AS suppressed FROM report_slices""",
    "conform_columns": "SELECT state, location_name, location_id, year, naicstyp AS naics_typ, naics, "
                       "total_taxable AS sales, units FROM report_slices",
    "dedupe_slices": f"SELECT DISTINCT {SLICE_COLUMNS} FROM report_slices",
    "upsert_latest_fetch": "WITH " + _LATEST.format(rel="report_slices") + f" SELECT {SLICE_COLUMNS} FROM latest",
    "quarantine_bad_rows": f"""
        SELECT {SLICE_COLUMNS}, reason FROM (
          SELECT *, CASE WHEN ({_GRAIN.format(y='year')}) IS NULL THEN 'bad_period'
                         WHEN ({_int_text('naics')}) IS NULL THEN 'bad_code'
                         WHEN {_BAD_AMOUNT.format(c='total_taxable')} THEN 'bad_sales'
                         WHEN {_BAD_AMOUNT.format(c='units')} THEN 'bad_units' END AS reason
          FROM report_slices) WHERE reason IS NOT NULL""",
    "classify_pages": f"WITH {PAGES_CTE} SELECT page_id, state, location_id, fetched_at, status FROM page_status",
    "drop_empty_pages": f"""WITH {PAGES_CTE} SELECT page_id, state, location_seq, location_id, naics_level,
        fetched_at FROM page_status WHERE status = 'ok'""",
    "extract_field": f"WITH {PAGES_CTE} SELECT page_id, location_id, label AS location_name "
                     "FROM page_status WHERE has_label",
    "take_while_width": f"""WITH {PAGES_CTE} SELECT page_id, CAST(n_data AS BIGINT) AS rows_kept,
        CAST(len(trs) - 1 AS BIGINT) AS rows_total FROM page_status WHERE len(trs) > 0""",
    "extract_table": f"""WITH {PAGES_CTE} SELECT page_id, row_index, year, naics, industry, units,
        total_taxable FROM page_cells""",
    "tag_rows": f"""WITH {PAGES_CTE} SELECT page_id, row_index, state, location_id, location_seq,
        fetched_at, naicstyp, location_name FROM page_rows""",
    "ingest_report_pages": f"WITH {PAGES_CTE} SELECT {PAGE_ROW_COLUMNS} FROM page_rows",
    "write_slices": f"WITH {PAGES_CTE} SELECT {PAGE_ROW_COLUMNS} FROM page_rows",
    "union_all": f"WITH {PAGES_CTE}, {_MERGED_REL.split('latest AS')[0].rstrip().rstrip(',')} "
                 f"SELECT {MERGED_COLUMNS} FROM both_rows",
    "merge_crawls": f"WITH {PAGES_CTE}, {_MERGED_REL} SELECT {MERGED_COLUMNS} FROM latest",
    "resume_ingest": f"""WITH {PAGES_CTE} SELECT {PAGE_ROW_COLUMNS} FROM page_rows p
        WHERE NOT EXISTS (SELECT 1 FROM report_slices s WHERE s.state = p.state
                          AND s.location_id = p.location_id)""",
    "facts_from_pages": f"""WITH {PAGES_CTE}, {LOOKUP_CTE}, {facts_cte('page_rows', 'r.page_id, r.row_index,')}
        SELECT page_id, row_index, {FACT_COLUMNS} FROM facts""",
    "current_sales_facts": f"""WITH {PAGES_CTE}, {LOOKUP_CTE}, {_MERGED_REL},
        {facts_cte('latest', 'r.row_index,')} SELECT row_index, {FACT_COLUMNS} FROM facts""",
    "extract_options": f"WITH {OPTIONS_CTE} SELECT state, location_seq, location_id FROM requests",
    "take_positions": f"""WITH {OPTIONS_CTE} SELECT state, position, option_text FROM options
        WHERE position >= 68 AND position < 409""",
    "ingest_audit": f"""WITH {OPTIONS_CTE}, {PAGES_CTE},
        per_page AS (SELECT state, location_id, fetched_at, page_id, status, label,
                            CASE WHEN status = 'ok' THEN n_data ELSE 0 END AS n_rows FROM page_status),
        summary AS (
          SELECT state, location_id, count(*) AS n_fetches,
                 bool_or(status = 'ok') AS any_ok, bool_or(status = 'empty') AS any_empty,
                 arg_max(label, (fetched_at, page_id)) FILTER (WHERE status = 'ok') AS ok_label,
                 arg_max(n_rows, (fetched_at, page_id)) FILTER (WHERE status = 'ok') AS ok_rows
          FROM per_page GROUP BY state, location_id)
        SELECT r.state, r.location_seq, r.location_id,
               CASE WHEN s.any_ok THEN 'ok' WHEN s.any_empty THEN 'empty'
                    WHEN s.n_fetches > 0 THEN 'error' ELSE 'missing' END AS status,
               CAST(coalesce(s.n_fetches, 0) AS BIGINT) AS n_fetches,
               s.ok_label AS location_name, CAST(coalesce(s.ok_rows, 0) AS BIGINT) AS n_rows
        FROM requests r LEFT JOIN summary s ON s.state = r.state AND s.location_id = r.location_id""",
    "stream_slice_facts": f"{_WITH_FACTS} SELECT {FACT_COLUMNS} FROM facts",
    "stream_state_quarterly": f"{_WITH_FACTS} {_SQ}",
    "period_calendar": """
        SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS position, token,
               CAST(substr(token, 1, 4) AS INTEGER) AS year,
               CASE WHEN substr(token, 5) = 'AN' THEN 'A' ELSE 'Q' END AS grain,
               CASE WHEN substr(token, 5) <> 'AN' THEN CAST(substr(token, 6, 1) AS INTEGER) END AS quarter
        FROM (SELECT unnest(['2018Q1', '2017Q4'] || flatten(
                [[CAST(y AS VARCHAR) || t FOR t IN ['AN', 'Q1', 'Q2', 'Q3', 'Q4']]
                 FOR y IN range(2005, 2017)])) AS token)""",
}

# The matrix in long form: every (state, date, county) of the label rollup
# with its state totals, crossed with every label of the lookup.
_MATRIX_LONG = f"""{_STATEWIDE},
labels AS (SELECT DISTINCT short_names AS label FROM lookup),
matrix_geo AS (SELECT DISTINCT state, date, county_name AS county FROM with_statewide),
matrix_long AS (
  SELECT g.state, strftime(g.date, '%m/%d/%y') AS year, g.date, g.county, l.label,
         trim(regexp_replace(lower(l.label), '[^a-z0-9]+', '_', 'g'), '_') AS series,
         w.sales
  FROM matrix_geo g CROSS JOIN labels l
  LEFT JOIN with_statewide w ON w.state = g.state AND w.date = g.date
       AND w.county_name = g.county AND w.short_names = l.label
)"""

_PERIODS = ("array_to_string(['2018Q1', '2017Q4'] || flatten([[CAST(y AS VARCHAR) || t "
            "FOR t IN ['AN', 'Q1', 'Q2', 'Q3', 'Q4']] FOR y IN range(2005, 2017)]), ',')")

_MANIFEST = f"""
manifest AS (
  SELECT r.state, r.location_seq, r.location_id, '2' AS naics_level, {_PERIODS} AS periods,
         regexp_extract(o.url, '^([^?]*/)', 1) || 'Results.aspx?Year=' || {_PERIODS}
           || '&Code1=11&Code2=99&Sumby=n2&SicNaics=2&Jurisdiction=' || r.state
           || CASE WHEN r.location_id = 'Statewide' THEN '' ELSE '&Location=' || r.location_id END
           || '&Format=HTML&TaxType=45' AS url
  FROM requests r JOIN location_options o ON o.state = r.state
)"""

ORACLE_SQL.update({
    "refresh_sales_reports": ORACLE_SQL["stacked_series"],
    "read_pages": "SELECT page_id, state, location_seq, location_id, naics_level, fetched_at, html, "
                  "CAST(length(html) AS INTEGER) AS n_chars FROM report_pages",
    "unpivot_long": f"""{_WITH_FACTS}, {_MATRIX_LONG}
        SELECT state, year, county, series, CAST(coalesce(sales, 0) AS BIGINT) AS y FROM matrix_long""",
    "stack_offsets": f"""{_WITH_FACTS}, {_MATRIX_LONG}
        SELECT state, year, county, series, y, CAST(sum(y) OVER w - y AS BIGINT) AS y0,
               CAST(sum(y) OVER w AS BIGINT) AS y1
        FROM (SELECT state, year, county, series, CAST(coalesce(sales, 0) AS BIGINT) AS y
              FROM matrix_long)
        WINDOW w AS (PARTITION BY state, year, county ORDER BY series
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
    "cell_value": f"""{_WITH_FACTS}, {_MATRIX_LONG}
        SELECT state, year, county, label AS series, coalesce(CAST(sales AS VARCHAR), '') AS cell,
               CAST(coalesce(sales, 0) AS BIGINT) AS y FROM matrix_long""",
    "sort_chronologically": f"""{_WITH_FACTS}, {_MATRIX_LONG}
        SELECT state, county, year, date,
               CAST(row_number() OVER (PARTITION BY state, county ORDER BY date) - 1 AS INTEGER)
               AS position
        FROM (SELECT DISTINCT state, county, year, date FROM matrix_long)""",
    "list_geographies": f"""{_WITH_FACTS}, {_MATRIX_LONG}
        SELECT state, county, CAST(row_number() OVER (PARTITION BY state ORDER BY first, county) - 1
               AS INTEGER) AS position
        FROM (SELECT state, county, min(date) AS first FROM matrix_long GROUP BY state, county)""",
    "parse_short_date": f"""{_WITH_FACTS}, {_MATRIX_LONG}
        SELECT DISTINCT year, date FROM matrix_long""",
    "request_manifest": f"""WITH {OPTIONS_CTE}, {_MANIFEST}
        SELECT state, location_seq, location_id, naics_level, periods, url FROM manifest""",
})

ORACLE_SQL["refetch_requests"] = f"""WITH {OPTIONS_CTE}, {PAGES_CTE}, {_MANIFEST},
    page_state AS (
      SELECT state, location_id, bool_or(status = 'ok') AS any_ok, bool_or(status = 'empty') AS any_empty
      FROM page_status GROUP BY state, location_id)
    SELECT m.state, m.location_seq, m.location_id, m.naics_level, m.periods, m.url,
           CASE WHEN p.any_empty THEN 'empty' WHEN p.state IS NOT NULL THEN 'error'
                ELSE 'missing' END AS status
    FROM manifest m LEFT JOIN page_state p ON p.state = m.state AND p.location_id = m.location_id
    WHERE NOT coalesce(p.any_ok, false)"""

_CURRENT = f"WITH {PAGES_CTE}, {LOOKUP_CTE}, {_MERGED_REL}, {facts_cte('latest')}"

# Every level groups by its own columns and those above it.
_GEO_LEVELS = {"all": [], "state": ["state"], "county": ["state", "county_name"],
               "location": ["state", "county_name", "location_id"]}
_INDUSTRY_LEVELS = {"all": [], "label": ["short_names"], "code": ["short_names", "naics"]}


def _level(geo: str, industry: str) -> str:
    keys = ["datetyp", "date", *_GEO_LEVELS[geo], *_INDUSTRY_LEVELS[industry]]
    shown = [c if c in keys else f"NULL AS {c}" for c in ("state", "county_name", "location_id", "short_names", "naics")]
    return (f"SELECT '{geo}' AS geo_level, '{industry}' AS industry_level, datetyp, date, {', '.join(shown)}, "
            "CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(units) AS BIGINT) AS units FROM facts "
            f"WHERE datetyp IS NOT NULL AND date IS NOT NULL GROUP BY {', '.join(keys)}")


ORACLE_SQL |= {
    "sales_as_known": f"""WITH {PAGES_CTE}, {_MERGED_REL},
        known_rows AS (
          SELECT DISTINCT * FROM both_rows WHERE location_id <> 'Statewide'
        ), days AS (SELECT DISTINCT state, CAST(fetched_at AS DATE) AS known_on FROM known_rows),
        counting AS (
          SELECT d.state, d.known_on, r.location_id, max(r.fetched_at) AS fetched_at
          FROM days d JOIN (SELECT DISTINCT state, location_id, fetched_at FROM known_rows) r
            ON r.state = d.state AND CAST(r.fetched_at AS DATE) <= d.known_on
          GROUP BY d.state, d.known_on, r.location_id
        ), known AS (
          SELECT c.state, c.known_on, {_GRAIN.format(y='r.year')} AS datetyp, {_START.format(y='r.year')} AS date,
                 {_int_text('r.naics')} AS naics, {_amount('r.total_taxable')} AS sales, r.location_id
          FROM counting c JOIN known_rows r USING (state, location_id, fetched_at)
        )
        SELECT state, known_on, datetyp, date, naics, CAST(sum(sales) AS BIGINT) AS sales,
               count(DISTINCT location_id) AS n_locations
        FROM known WHERE datetyp IS NOT NULL AND date IS NOT NULL AND naics IS NOT NULL
        GROUP BY state, known_on, datetyp, date, naics""",
    "trailing_year_sales": f"""{_CURRENT},
        quarters AS (
          SELECT state, county_name, short_names, date, CAST(sum(sales) AS BIGINT) AS sales FROM facts
          WHERE datetyp = 'Q' AND county_name IS NOT NULL AND short_names IS NOT NULL AND date IS NOT NULL
          GROUP BY state, county_name, short_names, date)
        SELECT q.state, q.county_name, q.short_names, q.date, any_value(q.sales) AS sales,
               CAST(sum(p.sales) AS BIGINT) AS trailing_sales, CAST(count(*) AS INTEGER) AS n_quarters
        FROM quarters q JOIN quarters p USING (state, county_name, short_names)
        WHERE p.date <= q.date AND p.date > q.date - INTERVAL 1 YEAR
        GROUP BY q.state, q.county_name, q.short_names, q.date""",
    "totals_at_every_level": f"{_CURRENT} " + " UNION ALL ".join(
        _level(geo, industry) for geo in _GEO_LEVELS for industry in _INDUSTRY_LEVELS),
    "largest_industries": f"""{_CURRENT}, rollup AS ({_CGA})
        SELECT state, county_name, date, CAST(rank AS INTEGER) AS rank, short_names, sales
        FROM (SELECT *, row_number() OVER (PARTITION BY state, county_name, date ORDER BY sales DESC, short_names) AS rank
              FROM rollup WHERE sales IS NOT NULL)
        WHERE rank <= 5""",
    "county_specialization": f"""{_CURRENT}, rollup AS ({_CGA}), shares AS (
          SELECT r.state, r.county_name, r.short_names, r.date, r.sales,
                 CASE WHEN c.total > 0 THEN r.sales / c.total END AS share,
                 CASE WHEN s.total > 0 THEN l.total / s.total END AS state_share
          FROM rollup r
          JOIN (SELECT state, county_name, date, sum(sales) AS total FROM rollup GROUP BY ALL) c USING (state, county_name, date)
          JOIN (SELECT state, short_names, date, sum(sales) AS total FROM rollup GROUP BY ALL) l USING (state, short_names, date)
          JOIN (SELECT state, date, sum(sales) AS total FROM rollup GROUP BY ALL) s USING (state, date))
        SELECT *, CASE WHEN state_share > 0 THEN share / state_share END AS quotient FROM shares""",
    "crawl_runs": f"""WITH {PAGES_CTE}, numbered AS (
          SELECT state, fetched_at, status, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY state ORDER BY fetched_at) AS run
          FROM (SELECT *, coalesce(fetched_at - lag(fetched_at) OVER (PARTITION BY state ORDER BY fetched_at)
                                   >= INTERVAL 5 MINUTE, true) AS opens FROM page_status))
        SELECT state, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_pages,
               count(*) FILTER (WHERE status = 'error') AS n_failed
        FROM numbered GROUP BY state, run""",
    "overdue_locations": f"""WITH {PAGES_CTE}, {_MERGED_REL}, fetches AS (
          SELECT DISTINCT state, location_id, fetched_at FROM both_rows
        ), clock AS (
          SELECT max(fetched_at) AS now FROM (SELECT fetched_at FROM report_slices UNION ALL SELECT fetched_at FROM report_pages))
        SELECT state, location_id, fetched_at AS last_fetched_at, fetched_at + INTERVAL 21 DAY AS due_at
        FROM fetches f, clock
        WHERE fetched_at + INTERVAL 21 DAY <= now AND NOT EXISTS (
          SELECT 1 FROM fetches n WHERE n.state = f.state AND n.location_id = f.location_id
                 AND n.fetched_at > f.fetched_at AND n.fetched_at <= f.fetched_at + INTERVAL 21 DAY)""",
}
