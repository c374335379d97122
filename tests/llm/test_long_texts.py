"""One very long text or page gives whole results, in a time that does not grow with its square."""

from __future__ import annotations

from sortie.llm import html_text, secrets


def test_secrets_of_a_text_with_very_many(spark):
    # made-up credentials
    n = 60_000
    line = "password=abc{:05d} é " + "aB3" * 12 + "{:05d}, "
    docs = spark.createDataFrame([(1, "".join(line.format(i, i) for i in range(n)), "s")], "doc_id long, text string, source string")
    row = secrets.scan_secrets(docs).first()
    size = len(line.format(0, 0))
    spans = (f"assign:{i * size}:{i * size + 17},opaque:{i * size + 20}:{i * size + 61}" for i in range(n))
    assert row["n_assign"] == n and row["spans"] == ",".join(spans)
    assert secrets.redact_secrets(docs).first()["text"] == "[assign] é [opaque], " * n


def test_opaque_strings_that_touch_other_secrets(spark):
    # made-up credentials; the first string is cut by a hexadecimal one, the last two lie beside an assignment
    text = "Zz" * 20 + "0123456789abcdef" * 2 + " " + "aB3" * 12 + " token=" + "aB3" * 12 + " " + "aB4" * 12
    got = secrets.scan_secrets(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")).first()
    assert got["spans"] == "hex:40:72,opaque:73:109,assign:110:152,opaque:153:189"


def test_page_with_very_many_open_elements():
    n = 200_000
    blocks = html_text.page_blocks('<div class="menu">' + "<div>x</i>" * n + "</div>" * n + "end")
    assert len(blocks) == n + 1 and {text for text, _ in blocks} == {"x", "end"}
    assert all({"<div>", ".menu", "in div"} <= set(features) for _, features in blocks)
