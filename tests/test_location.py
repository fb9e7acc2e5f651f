"""Location rules on hand-made breadcrumbs, titles and descriptions."""

from __future__ import annotations

from pagewright.operators.offers import with_location

HEAD = ["Start", "Mieszkania", "mazowieckie", "Warszawa"]

# Breadcrumbs, titles and paragraphs made up for the test: (crumbs after the head, title, paragraphs, borough, street).
CASES = [
    (["Mokotów", "Stegny", "ul. Długa"], "2 pokoje", None, "Stegny", "Długa"),
    (["Mokotów", "Stegny"], "2 pokoje", None, "Stegny", ""),
    (["Wola", "Górczewska"], "2 pokoje", None, "", "Górczewska"),
    (["Mokotów", "Stegny"], "2 pokoje, ul. Jana Kazimierza", None, "", "Jana Kazimierza"),
    (["Wola"], "Kawalerka ul. Długa blisko metra", None, "", "Długa"),
    (["Wola"], "ul. Długa", None, "", ""),
    (["Mokotów", "Stegny"], "2 pokoje", ["Lokal przy ul. Długiej w centrum.", "Blisko ulicy Złotej."], "Stegny", ""),
    (["Mokotów", "Stegny"], "2 pokoje", ["Adres: ul. Długa, parter."], "Stegny", "Długa"),
    (["Wola"], "2 pokoje", ["Lokal przy ulicy Jana Kazimierza."], "", "Jana Kazimierza"),
    (["Wola"], "2 pokoje", ["Lokal przy ulicy Złotej w centrum."], "", "Złotej"),
    (["Wola"], "2 pokoje", ["Ciche miejsce.", "Obok ulicy Żółtej i parku."], "", "Żółtej"),
]


def test_location_rules(spark):
    rows = [(i, f"u{i}", HEAD + crumbs + [title], paragraphs) for i, (crumbs, title, paragraphs, _, _) in enumerate(CASES)]
    rows.append((99, "u99", ["Start", "Mieszkania", "2 pokoje"], None))
    parts = spark.createDataFrame(rows, "page_id long, url string, tokens array<string>, paragraphs array<string>")
    known = spark.createDataFrame([("Mokotów", "Stegny")], "district string, borough string")
    got = {r["page_id"]: (r["borough"], r["street"]) for r in with_location(parts, known).collect()}
    assert 99 not in got
    for i, (_, _, _, borough, street) in enumerate(CASES):
        assert got[i] == (borough, street), CASES[i]
