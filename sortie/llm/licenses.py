"""License scan: notice phrases and identifier tags found by an Aho-Corasick automaton.

Phrases are matched word by word, so case, punctuation and line breaks between their words do not
matter. Where a tag such as ``SPDX-License-Identifier:`` stands, the expression after it is parsed by
a shunting yard: ``with`` binds tighter than ``and``, and ``and`` tighter than ``or``. The score says
how strictly the licenses found bind whoever uses the text: of several that apply, and of both sides
of an ``and``, the strictest counts; of an ``or`` the mildest; an exception makes a license milder.

Defined results for odd input: a null or empty text has no words, no findings and score 0; an
expression ends at the first token that cannot continue it, and an operator without a right side is
left out; an unknown identifier is labelled ``other`` and counts as strict; repeated rows are scanned
each; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm.decontaminate import terms
from sortie.llm.text import batches

# How strictly a license binds, from 0 (no conditions) to 1.
STRICTNESS = {
    "cc0": 0.0, "unlicense": 0.0, "mit": 0.1, "isc": 0.1, "bsd": 0.1, "zlib": 0.1, "apache": 0.2, "cc-by": 0.2, "mpl": 0.5, "epl": 0.5,
    "cc-by-sa": 0.6, "lgpl": 0.6, "gpl": 0.8, "cc-by-nc": 0.9, "agpl": 0.9, "other": 1.0,
}

# Identifiers that do not start with their label.
ALIASES = {"0bsd": "bsd"}

# The phrases that are counted in every corpus report.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Further phrases that give a license away.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "released into the public domain": "unlicense",
}

# Words of the tags that a license expression may follow.
TAGS = ("spdx license identifier", "license expression")

BINDING = {b"or": 1, b"and": 2, b"with": 3}
EXCEPTION = 0.2  # by how much an exception makes a license milder

_WORD = rb"0-9a-z\x80-\xff"
_TAG = re.compile(rb"(?<![" + _WORD + rb"])(?:" + b"|".join((rb"[^" + _WORD + rb"]+").join(t.encode().split()) for t in TAGS) + rb")(?![" + _WORD + rb"])")
_START = re.compile(rb"[ \t\"']*[:=][ \t\"']*")
_TOKEN = re.compile(rb"[ \t]*([()]|[0-9a-z.+:-]+)")


def license_label(identifier: str) -> str:
    """The label of an identifier such as ``gpl-2.0-or-later``."""
    parts = identifier.rstrip("+").split("-")
    for n in range(len(parts), 0, -1):
        name = "-".join(parts[:n])
        if name in STRICTNESS or name in ALIASES:
            return ALIASES.get(name, name)
    return "other"


def evaluate(text: bytes, at: int = 0) -> tuple[float, list[str], int] | None:
    """Strictness, labels and end of the lower-case license expression at ``at``; None if there is none."""
    values: list[float] = []
    labels: list[str] = []
    waiting: list[bytes] = []
    operand = True  # whether an operand comes next
    end = at  # of what is complete

    def apply() -> None:
        operator = waiting.pop()
        if operator != b"(":
            right, left = values.pop(), values.pop()
            values.append(max(left, right) if operator == b"and" else min(left, right) if operator == b"or" else max(0.0, left - EXCEPTION))

    while token := _TOKEN.match(text, at):
        word = token[1]
        if operand:
            if word == b"(":
                waiting.append(word)
            elif word in BINDING or word == b")":
                break
            else:
                if waiting and waiting[-1] == b"with":
                    values.append(0.0)  # the exception's name
                else:
                    labels.append(license_label(word.decode().rstrip(".:")))
                    values.append(STRICTNESS[labels[-1]])
                operand = False
        elif word in BINDING:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[word]:
                apply()
            waiting.append(word)
            operand = True
        elif word == b")" and b"(" in waiting:
            while waiting[-1] != b"(":
                apply()
            waiting.pop()
        else:
            break
        at = token.end()
        end = end if operand else at
    while operand and waiting:
        operand = waiting.pop() == b"("  # nothing stands to the right of it
    while waiting:
        apply()
    return (values[0], labels, end) if values else None


@lru_cache(maxsize=1)
def automaton():
    """The automaton over phrases and tags; each ends in (phrase, its number of words)."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *NOTICES, *TAGS):
        found.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple[int, float, list[tuple[int, str, str]]]:
    """Number of words, score and findings of a text: (first word, label, phrase or expression)."""
    own = terms(text)
    line = b" " + b" ".join(own) + b" "
    found, tags, score = [], [], 0.0
    seen = at = 0
    for end, (phrase, length) in automaton().iter(line.decode("latin-1")):
        seen += line.count(b" ", at, end + 1)
        at = end + 1
        label = BASE_PHRASES.get(phrase) or NOTICES.get(phrase)
        if label:
            found.append((seen - 1 - length, label, phrase))
            score = max(score, STRICTNESS[label])
        else:
            tags.append(seen - 1 - length)
    if tags:
        raw = text.encode("utf-8", "replace").lower()
        for word, tag in zip(tags, _TAG.finditer(raw)):
            start = _START.match(raw, tag.end())
            value = start and evaluate(raw, start.end())
            if value:
                strictness, labels, end = value
                expression = raw[start.end():end].decode("utf-8", "replace")
                found += [(word, label, expression) for label in dict.fromkeys(labels)]
                score = max(score, strictness)
    return len(own), score, sorted(found)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, score, found) of every document; ``found`` lists word, label and what was found."""
    finding = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string()), ("text", pa.string())]))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches(parts, 1000):
            n, score, found = zip(*map(scan, part.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), pa.array(score, pa.float64()), pa.array(found, finding)], ["id", "n_words", "score", "found"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_words long, score double, found array<struct<word: long, label: string, text: string>>")
    return found.withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document, with the places of the base phrases."""
    scanned = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("found", lambda x: x["text"].isin(*BASE_PHRASES))
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return scanned.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(F.col("base")["word"]).alias("first_word"), F.array_max(F.col("base")["word"]).alias("last_word"),
        joined(F.col("base")).alias("base_labels"), joined(F.col("found")).alias("labels"), "score")
