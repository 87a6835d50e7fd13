"""Made-up report pages for the extraction tests (all content is invented)."""

NOISE = ('<script>var t = "<tr><td>1</td><td>2</td><td>3</td><td>4</td><td>5</td></tr>";</script>'
         '<!-- <tr><td>2004 Annual</td><td>44</td><td>x</td><td>1</td><td>$1</td></tr> -->')


def page(rows, label="Unincorporated Alder County",
         header=("Year", "NAICS", "Industry", "<span>Units</span>", "Total Taxable"),
         footer=True, extra=""):
    head = "".join(f"<th>{h}</th>" for h in header)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>\n" for r in rows)
    span = f'<p>  Location: <span id="MainContent_lblLoc">{label}</span></p>' if label else ""
    tail = ('<tr><td colspan="5">Figures marked D are withheld.</td></tr>'
            "<tr><td>2004 Annual</td><td>00</td><td>All</td><td>0</td><td>$0</td></tr>"
            if footer else "")
    return (f"<html><head>{NOISE}</head><body>{span}{extra}<table>"
            f"<tr>{head}</tr>\n{body}{tail}</table></body></html>")


ROWS = [("2005 Annual", "44", "Storefront &amp; Mail", "12", "$1,234"),
        ("2005 Quarter 1", " 45", "Other", "D", "D")]
