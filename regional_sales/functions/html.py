"""HTML pieces as Spark expressions.

Report pages are flat tables, so regular expressions evaluated in the JVM
are enough and keep extraction inside Spark's own operators.  Comments and
script bodies are removed first, because both carry `<tr>` text that is not
content.  Cell text has its tags removed and the common entities decoded,
`&amp;` last so that `&amp;lt;` stays `&lt;`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col

_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_SCRIPT = r"(?is)<(script|style)\b[^>]*>.*?(?:</\1\s*>|\z)"

# Opening tags of table rows, cells and options.
ROW = r"(?i)<tr\b"
CELL = r"(?i)<t[dh]\b"
OPTION = r"(?i)<option\b"

# Where an element's content ends when its closing tag is omitted: the next
# sibling's opening tag (handled by the split) or the enclosing closing tag.
ROW_END = ("</tr", "</TR", "</table", "</TABLE")
CELL_END = ("</t", "</T")
OPTION_END = ("</option", "</OPTION", "</select", "</SELECT")
ENDS = {ROW: ROW_END, CELL: CELL_END, OPTION: OPTION_END}

# id of the span holding a results page's location label
LABEL_ID = "MainContent_lblLoc"


def strip_noise(html) -> Column:
    """Drop comments and script/style bodies."""
    return F.regexp_replace(F.regexp_replace(col(html), _COMMENT, ""), _SCRIPT, "")


def decode_entities(c) -> Column:
    """Decode `&lt; &gt; &quot; &#39;` and then `&amp;` (only text with a `&`)."""
    c = col(c)
    out = c
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                         ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.when(c.contains("&"), out).otherwise(c)


def strip_tags(c) -> Column:
    """Remove tags (only text with a `<` goes through the regex)."""
    c = col(c)
    return F.when(c.contains("<"), F.regexp_replace(c, r"<[^>]*>", "")).otherwise(c)


def text_content(c) -> Column:
    """Text of an HTML fragment: tags removed, entities decoded, spaces kept."""
    return decode_entities(strip_tags(c))


def _content(piece, ends) -> Column:
    """Inner HTML of an element from the text after its opening tag name."""
    inner = F.substring(piece, F.instr(piece, ">") + 1, 1 << 30)
    for end in ends:
        inner = F.substring_index(inner, end, 1)
    return inner


def elements(html, opening: str = ROW) -> Column:
    """Inner HTML of every element opened by the `opening` pattern, in order.

    The text is split at each opening tag (one scan), and each piece is cut
    at the element's closing tag, or the enclosing one when it is omitted.
    """
    parts = F.split(col(html), opening)
    pieces = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    ends = ENDS.get(opening, ())
    return F.transform(pieces, lambda p: _content(p, ends))


def cells(row_html) -> Column:
    """Inner HTML of the th/td cells of one table row."""
    return elements(row_html, CELL)


def cell_count(row_html) -> Column:
    """Number of th/td cells that open in a row."""
    return F.size(F.split(col(row_html), CELL)) - 1


def has_element_id(html, element_id: str = LABEL_ID) -> Column:
    """True when some element of the page carries the id."""
    return col(html).rlike(r"<[a-zA-Z][^>]*\bid=[\"']?" + element_id + r"\b")


def label_text(html, element_id: str = LABEL_ID) -> Column:
    """Raw text after the label span's opening tag up to the next `<`; null
    when the page has no such span."""
    pattern = r"<span\b[^>]*\bid=[\"']?" + element_id + r"\b[^>]*>([^<]*)"
    return F.get(F.regexp_extract_all(col(html), F.lit(pattern), F.lit(1)), 0)
