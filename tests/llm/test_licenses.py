"""The license scan against plain searches and expression trees, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from sortie.llm import licenses

TEXTS = [None, "", "MIT", "the MIT license, the mit\nLicense", "Apache-license GNU Lesser General Public License", "mit license mit license", "smit license mit licenses é_mit license é",
         "x SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND bsd-3-clause. More", "license expression of joy", "general public " * 3000 + "license " * 3]


def plain_places(text: str | None) -> list[tuple[int, str]]:
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [(k, label) for phrase, label in licenses.BASE_PHRASES.items() for k in range(len(own)) if own[k:k + phrase.count(" ") + 1] == phrase.split()]


def test_phrases_equal_plain_search(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x")], "doc_id long, text string, found string")
    got = licenses.scan_licenses(docs).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        assert [(f["word"], f["label"]) for f in r["found"] if f["text"] in licenses.BASE_PHRASES] == sorted(plain_places(TEXTS[r["doc_id"]]))
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["found"])
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_expression_in_a_tag():
    words, score, found = licenses.scan(TEXTS[7])
    text = "(mit or gpl-2.0-only with classpath-exception-2.0) and bsd-3-clause."
    assert found == [(1, label, text) for label in ("bsd", "gpl", "mit")] and score == pytest.approx(0.1)


def expression(chance: random.Random, depth: int) -> tuple[str, float, int]:
    """A made-up expression, its value, and how tightly its outermost operator binds."""
    if depth == 0 or chance.random() < 0.3:
        name = chance.choice(["mit", "apache-2.0", "gpl-3.0+", "lgpl-2.1", "unheard-of"])
        value = licenses.STRICTNESS[licenses.license_label(name)]
        return (f"{name} with some-exception", value - licenses.EXCEPTION if value > licenses.EXCEPTION else 0.0, 3) if chance.random() < 0.2 else (name, value, 4)
    operator, binding, pick = chance.choice([("and", 2, max), ("or", 1, min)])
    sides = [expression(chance, depth - 1) for _ in range(2)]
    left, right = (f"({text})" if own < binding else text for text, _, own in sides)
    return f"{left} {operator} {right}", pick(sides[0][1], sides[1][1]), binding


def test_expressions_equal_their_trees():
    chance = random.Random(8)
    for _ in range(500):
        text, value, _ = expression(chance, 4)
        assert licenses.evaluate(text.encode())[::2] == (pytest.approx(value), len(text))


@pytest.mark.parametrize(("text", "value", "end"), [
    ("mit or", 0.1, 3), ("mit this file", 0.1, 3), ("(mit", 0.1, 4), ("gpl and (", 0.8, 3), ("mit) or gpl", 0.1, 3), ("gpl or (mit and", 0.1, 11)])
def test_broken_expressions(text, value, end):
    assert licenses.evaluate(text.encode())[::2] == (value, end)
    assert licenses.evaluate(b"") is None and licenses.evaluate(b"and mit") is None and licenses.evaluate(b"((((") is None


def test_time_grows_with_the_text_only():
    text = "spdx-license-identifier: mit license " * 40_000
    assert len(licenses.scan(text)[2]) == 80_000
