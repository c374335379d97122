"""Benchmark decontamination: a positional inverted index of the corpus, searched for benchmark passages.

The index is split by document, so building and searching it needs no shuffle. Each task takes a
block of documents and stores, for every term of the benchmark, the sorted list of its positions.
A window of consecutive benchmark words is then looked up from its rarest term on: lists are
shifted by the term's place in the window and intersected, so most searches end after the first
list. What is left after the last term is every exact occurrence of the phrase. The same lists
answer proximity: an item is near a document if most of its rarest terms stand close together there.
Which terms are rare is counted over the whole corpus first.

The benchmark is searched in blocks of bounded size; a longer benchmark means more passes.

Defined results for odd input: a null or empty text has no words, no hits and is clean; an item
without words occurs nowhere; repeated items count once each by id, and those without an id as one
more item that has no part in the hash of ids; repeated documents each get
their own row; other columns are ignored by ``find_passages`` and kept by ``drop_contaminated``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm.text import batches

WINDOW = 13
NEAR_TERMS, NEAR_FOUND, NEAR_SPAN = 5, 4, 26  # of an item's five rarest terms, four have to stand within so many words
NO_ID = "\0"
BLOCK_CHARS = 16_000_000  # of benchmark text in one pass
DOCS_PER_INDEX = 4000

# Every byte that ends a word becomes a blank, A-Z become a-z; bytes beyond ASCII are parts of words.
FOLD = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """Lower-case words of a text: runs of digits, letters and characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(FOLD).split() if text else []


class Phrases:
    """The windows of some benchmark items as term numbers."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.number: dict[bytes, int] = {}
        self.items = []
        at: dict[tuple, int] = {}
        self.windows: list[tuple[int, ...]] = []
        for item, text in items:
            ids = [self.number.setdefault(w, len(self.number)) for w in terms(text)]
            cuts = [tuple(ids[i:i + window]) for i in range(max(1, len(ids) - window + 1))] if ids else []
            for c in cuts:
                if c not in at:
                    at[c] = len(self.windows)
                    self.windows.append(c)
            self.items.append((item, [at[c] for c in cuts], sorted(set(ids))))

    def rarest(self, counts: dict[int, int]) -> list[list[int]]:
        """Each item's rarest terms by their counts in the whole corpus; none for an item of few terms."""
        return [sorted(ids, key=lambda t: (counts.get(t, 0), t))[:NEAR_TERMS] if len(ids) >= NEAR_TERMS else [] for _, _, ids in self.items]


class PositionalIndex:
    """Positions of the searched terms in a block of documents; documents lie a gap apart."""

    def __init__(self, texts: list[str | None], number: dict[bytes, int], gap: int):
        get, starts, sizes, parts, at = number.get, [], [], [], 0
        for text in texts:
            found = np.fromiter((get(w, -1) for w in terms(text)), np.int32)
            starts.append(at)
            sizes.append(len(found))
            parts += [found, np.full(gap, -1, np.int32)]
            at += len(found) + gap
        tokens = np.concatenate(parts)
        places = np.flatnonzero(tokens >= 0)
        order = np.argsort(tokens[places], kind="stable")
        self.positions = places[order]
        self.bounds = np.searchsorted(tokens[places][order], np.arange(len(number) + 1))
        self.starts, self.sizes, self.length = np.array(starts), np.array(sizes), at
        self.count = np.diff(self.bounds)

    def postings(self, term: int) -> np.ndarray:
        return self.positions[self.bounds[term]:self.bounds[term + 1]]

    def phrase(self, window: tuple[int, ...]) -> np.ndarray:
        """Where the window begins: shifted lists intersected from the rarest term on."""
        places = sorted(range(len(window)), key=lambda i: (self.count[window[i]], i))
        found = self.postings(window[places[0]]) - places[0]
        for i in places[1:]:
            if not len(found):
                break
            other = self.postings(window[i])
            at = np.searchsorted(other, found + i)
            found = found[(at < len(other)) & (other[np.minimum(at, len(other) - 1)] == found + i)]
        return found

    def near(self, rare: list[int]) -> np.ndarray:
        """Positions from which on most of the terms stand within the span."""
        lists = [self.postings(t) for t in rare]
        if sum(len(x) > 0 for x in lists) < NEAR_FOUND:
            return np.zeros(0, np.int64)
        at = np.concatenate(lists)
        return at[sum(np.searchsorted(x, at + NEAR_SPAN) > np.searchsorted(x, at) for x in lists) >= NEAR_FOUND]


def search_block(texts: list[str | None], phrases: Phrases, window: int, rare: list[list[int]]) -> list[tuple]:
    """Per text: words, bits of the words inside exact occurrences, items found, and other items near."""
    index = PositionalIndex(texts, phrases.number, max(window, 2 * NEAR_SPAN) + 1)
    hit = np.zeros(index.length + 1, np.int32)
    exact: dict[int, set[str]] = {}
    near: dict[int, set[str]] = {}
    doc_of = lambda at: np.unique(np.searchsorted(index.starts, at, "right") - 1)
    rarest = index.count[np.array([w + w[-1:] * (window - len(w)) for w in phrases.windows], np.int64)].min(1) if phrases.windows else []
    where = {}
    for w in np.flatnonzero(rarest):
        found = index.phrase(phrases.windows[w])
        if len(found):
            where[w] = doc_of(found)
            np.add.at(hit, found, 1)
            np.add.at(hit, found + len(phrases.windows[w]), -1)
    for (item, windows, _), terms_near in zip(phrases.items, rare):
        inside = {int(d) for w in windows if w in where for d in where[w]}
        for d in inside:
            exact.setdefault(d, set()).add(item)
        for d in doc_of(index.near(terms_near)) if terms_near else ():
            if d not in inside:
                near.setdefault(int(d), set()).add(item)
    covered = np.cumsum(hit)[:-1] > 0
    return [(int(n), np.packbits(covered[s:s + n]).tobytes() if d in exact else b"", sorted(exact.get(d, ())), sorted(near.get(d, ())))
            for d, (s, n) in enumerate(zip(index.starts, index.sizes))]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> list[list[tuple]]:
    """The benchmark in blocks of bounded size."""
    out, size = [[]], 0
    for r in benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit(NO_ID)).alias("i"), F.col(text_col).alias("t")).distinct().orderBy("i", "t").toLocalIterator():
        size += len(r["t"] or "")
        if size > BLOCK_CHARS and out[-1]:
            out.append([])
            size = len(r["t"] or "")
        out[-1].append((r["i"], r["t"]))
    return out


def _term_counts(docs: DataFrame, phrases) -> dict[int, int]:
    """How often every term of the searched items occurs in all documents."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = phrases().number
        total = np.zeros(len(number) + 1, np.int64)
        for part in parts:
            for text in part.column(0).to_pylist():
                total += np.bincount(np.fromiter((number.get(w, len(number)) for w in terms(text)), np.int64), minlength=len(total))
        seen = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    return {r["term"]: r["n"] for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}


FOUND = "_n_words long, _n_hit long, _bits binary, _items array<string>, _near array<string>"


def _search(docs: DataFrame, benchmark: DataFrame, item_col: str, item_text: str, window: int, with_near: bool) -> DataFrame:
    """The rows of ``docs``, without their ``text``, with their words, covered words, items found and items near."""
    out = docs.selectExpr("*", *[f"cast(null as {f.split()[1]}) as {f.split()[0]}" for f in FOUND.split(", ")])
    blocks = _blocks(benchmark, item_col, item_text)
    for k, items in enumerate(blocks):
        shared = docs.sparkSession.sparkContext.broadcast(items)
        make = lambda shared=shared: Phrases(shared.value, window)
        counts = _term_counts(docs, make) if with_near else None

        def search(parts: Iterator[pa.RecordBatch], make=make, counts=counts, last=k == len(blocks) - 1) -> Iterator[pa.RecordBatch]:
            phrases = make()
            rare = [[]] * len(phrases.items) if counts is None else phrases.rarest(counts)
            for part in batches(parts, DOCS_PER_INDEX):
                rows = dict(zip(part.schema.names, part.columns))
                found = search_block(rows["text"].to_pylist(), phrases, window, rare)
                before = zip(*[rows[c].to_pylist() for c in ("_bits", "_items", "_near")])
                merged = [(n, _either(bits, b), sorted({*exact, *(i or ())}), {*near, *(m or ())}) for (n, bits, exact, near), (b, i, m) in zip(found, before)]
                n_words, bits, exact, near = zip(*merged)
                rows |= {"_n_words": pa.array(n_words, pa.int64()), "_n_hit": pa.array([int(np.unpackbits(np.frombuffer(b, np.uint8)).sum()) for b in bits], pa.int64()),
                         "_bits": pa.array(bits, pa.binary()), "_items": pa.array(exact, pa.list_(pa.string())),
                         "_near": pa.array([sorted(x.difference(i)) for x, i in zip(near, exact)], pa.list_(pa.string()))}
                if last:
                    rows["text"] = pa.nulls(part.num_rows, pa.string())
                yield pa.RecordBatch.from_arrays(list(rows.values()), list(rows))

        out = out.mapInArrow(search, out.schema)
    return out.drop("text")


def _either(a: bytes, b: bytes | None) -> bytes:
    if not a or not b:
        return a or b or b""
    return (np.frombuffer(a, np.uint8) | np.frombuffer(b, np.uint8)).tobytes()


def _contaminated():
    return (F.col("_n_hit") > 0) & (20 * F.col("_n_hit") >= F.col("_n_words"))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, the items and the verdict.

    A document is contaminated when a twentieth of its words or more lie in exact occurrences.
    ``near_items`` are those that do not occur but whose rarest terms stand together.
    """
    found = _search(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), benchmark, item_col, item_text, window, True)
    return found.select(
        F.col("id").alias(id_col), F.col("_n_words").alias("n_words"), F.col("_n_hit").alias("n_hit"), F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_remove("_items", NO_ID), ","), 256).alias("items_sha256"), _contaminated().alias("contaminated"), F.size("_near").cast("long").alias("n_near"), F.col("_near").alias("near_items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows that are clean, with all their columns."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    return _search(rows, benchmark, "item_id", "text", WINDOW, False).where(~_contaminated()).select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
