"""Toxicity: Levenshtein automata over a learned lexicon, weighed by the words around each hit.

The lexicon is learned from labelled documents: words that stand in toxic texts, in many different
places, and hardly ever in others. It is a trie; the automaton that accepts every word within one
error of an entry is built state by state as words come in, so a word costs one step per letter and
most words end after a few. Words that other texts use are not taken for misspellings, and a
misspelled entry counts like any other. A hit counts apart when it is only like a stem, stands
inside quotation marks, or has other hits close by, and a logistic model weighs these. Neither
labels nor the language or source of a document take part in its score.

Defined results for odd input: a null or empty text scores the model's base rate; with no labels of
one kind every text scores the share of toxic ones, or 0; repeated rows each get their own row;
other columns are not carried.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm.text import batches
from sortie.runtime import reliable_checkpoint

SAMPLE = 20_000  # most labelled documents that the model is fitted on, taken by a hash of their id
STEM = 4  # fewest letters of an entry
LONGEST = 12  # most letters of a stem that is not a word
LEAST_PLACES = 8  # different preceding words an entry must have been seen after in toxic texts
LEAST_ODDS = 4.0  # log odds of an entry between toxic and other texts
ENDING = 2  # most letters after a misspelled word
FUZZY = 5  # letters from which an entry misspelled after its first letter may have an ending
WINDOW = 6  # words either side of a hit that are its context
KEPT = 1_000_000
EDGES = ".,;:!?()[]{}<>|*#$%&…-_/\\'\"“”„«»‘’`"
QUOTES = ('"', "“", "„", "«", "‘", "`", "'"), ('"', "”", "“", "»", "’", "`", "'")
WORD = "$"  # ends the key of a word by itself; without it, a key stands for all words that begin so
#: Weights before fitting: the model starts from these and is held near them where labels are few.
PRIOR = np.array([-3.0, 3.0, 1.0, 0.5, 1.0])


class Lexicon(dict):
    """Maps a raw word to 0 (no hit), 1 (an entry), 2 (a misspelled word) or 3 (like a stem), learning as it goes.

    A state of the automaton is the set of (trie node, error) that the letters so far can lead to.
    The error is 0 for none, 1 for one after the first letter and 2 for one in the first letter.
    """

    def __init__(self, words: Iterable[str], stems: Iterable[str] = (), ordinary: Iterable[str] = ()):
        """Words and stems are entries; ``ordinary`` words are never misspelled ones."""
        super().__init__()
        self.ordinary = frozenset(ordinary)
        self.trie: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.stems: set[int] = set()
        self.words: set[int] = set()
        for ends, stem in [*((self.words, w) for w in words), *((self.stems, s) for s in stems)]:
            node = 0
            for c in stem:
                if c not in self.trie[node]:
                    self.trie[node][c] = len(self.trie)
                    self.trie.append({})
                node = self.trie[node][c]
            self.ends[node] = len(stem)
            ends.add(node)
        self.states: dict[frozenset, dict] = {}
        self.start = frozenset({(0, 0)})

    def _step(self, state: frozenset, c: str) -> frozenset:
        moves = self.states.setdefault(state, {})
        if c not in moves:
            out = set()
            for node, wrong in state:
                children = self.trie[node]
                if c in children:
                    out.add((children[c], wrong))
                if not wrong:
                    error = 1 if node else 2
                    out.add((node, error))  # a letter too many
                    for other, child in children.items():
                        if other != c:
                            out.add((child, error))  # another letter
                        if c in self.trie[child]:
                            out.add((self.trie[child][c], error))  # a letter left out
            moves[c] = frozenset(out)
        return moves[c]

    def __missing__(self, raw: str) -> int:
        word, state, kinds = raw.strip(EDGES).lower(), self.start, set()
        for left, c in zip(range(len(word) - 1, -1, -1), word):
            state = self._step(state, c)
            if not state:
                break
            for node, wrong in state:
                if node in self.ends and not wrong:
                    kinds.add(1)
                elif wrong == 1 and self.ends.get(node, 0) >= FUZZY:
                    kinds |= {k for k, ends in ((2, self.words if left <= ENDING else ()), (3, self.stems)) if node in ends}
            if 1 in kinds:
                break
        else:
            # The whole word is read: the error may be in the first letter or a short entry, or the last letter is missing.
            if any(n in self.words or not wrong and not self.words.isdisjoint(self.trie[n].values()) for n, wrong in state):
                kinds.add(2)
        if word in self.ordinary:
            kinds.discard(2)
        best = min(kinds, default=0)
        if len(self) >= KEPT:
            self.clear()
        if len(self.states) > KEPT // 10:
            self.states.clear()
        self[raw] = best
        return best


def hit_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """A constant, then entries spelled right or wrong, words like a stem, quoted and crowded hits, each as log(1 + count)."""
    raw = text.split() if text else []
    kinds = list(map(lexicon.__getitem__, raw))
    plain = akin = quoted = crowded = 0
    if any(kinds):
        hits = [i for i, k in enumerate(kinds) if k]
        for n, i in enumerate(hits):
            before, after = raw[max(0, i - WINDOW):i + 1], raw[i:i + WINDOW + 1]
            opened = next((k for k in range(len(before) - 1, -1, -1) if before[k].startswith(QUOTES[0])), None)
            closed = next((k for k, w in enumerate(before[opened:-1]) if w.rstrip(".,;:!?").endswith(QUOTES[1])), None) if opened is not None else None
            if opened is not None and closed is None and any(w.rstrip(".,;:!?").endswith(QUOTES[1]) for w in after):
                quoted += 1
                continue
            plain += kinds[i] < 3
            akin += kinds[i] == 3
            crowded += n > 0 and i - hits[n - 1] <= WINDOW
    return [1.0, *map(math.log1p, (plain, akin, quoted, crowded))]


def _stems(raw: str) -> list[str]:
    word = raw.strip(EDGES).lower()
    if not word.isalpha():
        return []
    stems = [word[:n] for n in range(STEM, min(len(word), LONGEST) + 1)]
    return [*stems, *([word] if len(word) > LONGEST else []), word + WORD]


def learn_lexicon(labelled: DataFrame) -> tuple[list[str], list[str], list[str]]:
    """The arguments of a ``Lexicon`` from (text, toxic) rows.

    Whole words that tell toxic texts from others may be misspelled, if they stand in texts that are
    not copies of each other. The shortest stems that do so stand for all words that begin with them.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches(parts, 500):
            seen: dict[str, list[int]] = {}
            for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                raw, own = (text or "").split(), {}
                for before, word in zip(["", *raw], raw):
                    for stem in _stems(word):
                        own[stem] = own.get(stem, 0) | 1 << crc32(before.encode("utf-8", "replace")) % 63
                for stem, places in own.items():
                    entry = seen.setdefault(stem, [0, 0, 0, 0])
                    entry[0 if toxic else 1] += 1
                    entry[2] |= places if toxic else 0
                    entry[3] |= places & -places if toxic else 0  # one a text, the same in its copies
            rows = [(k, *v) for k, v in seen.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["stem", "toxic", "other", "places", "texts"])

    counts = labelled.mapInArrow(count, "stem string, toxic long, other long, places long, texts long")
    n = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    odds = F.log((F.col("toxic") + 0.5) / (n[0] + 1)) - F.log((F.col("other") + 0.5) / (n[1] + 1))
    known = F.col("stem").endswith(WORD)
    summed = reliable_checkpoint(
        counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.bit_or("places").alias("places"), F.bit_or("texts").alias("texts"))
        .select("stem", "toxic", "other", (F.bit_count("texts") >= LEAST_PLACES).alias("sure"), ((F.bit_count("places") >= LEAST_PLACES) & (odds >= LEAST_ODDS)).alias("telling")).where(known | F.col("telling")))
    # The labelled sample is bounded, and so is the number of words in many places of it.
    found = summed.where("telling").select("stem", "sure").collect()
    stems = {r["stem"] for r in found if not r["stem"].endswith(WORD)}
    shortest = sorted(s for s in stems if not any(s[:k] in stems for k in range(STEM, len(s))))
    words = sorted(r["stem"].removesuffix(WORD) for r in found if r["sure"] and r["stem"].endswith(WORD))

    def near(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(words, shortest)
        for part in parts:
            yield pa.RecordBatch.from_arrays([pa.array([w for w in part.column(0).to_pylist() if lexicon[w] == 2], pa.string())], ["word"])

    # Words of a single text stay out, so that the fit sees how often unknown words mislead.
    used = summed.where(known & (F.col("other") > 1) & ~F.col("telling")).select(F.expr("substring(stem, 1, length(stem) - 1)").alias("word"))
    return words, shortest, sorted(r["word"] for r in used.mapInArrow(near, "word string").collect())


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic model by Newton's method, held near the prior ones."""
    w, hold = PRIOR.copy(), np.diag([0.01, 1, 1, 5, 1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (y - p) - hold @ (w - PRIOR))
        w = w + np.clip(step, -2, 2)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, score, predicted); ``held_out`` is a condition on the id's column.

    ``labels`` has the id and ``toxic``; held-out rows are never learned from.
    """
    sample = (labels.where(~held_out & F.col("toxic").isNotNull()).select(id_col, "toxic").distinct()
              .orderBy(F.xxhash64(id_col), id_col, "toxic").limit(SAMPLE))
    labelled = docs.select(id_col, text_col).join(F.broadcast(sample), id_col).select(F.col(text_col).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    entries = learn_lexicon(labelled)

    def features(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*entries)
        for part in batches(parts, 2000):
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array([hit_features(t, lexicon) for t in part.column(0).to_pylist()], pa.list_(pa.float64()))], ["toxic", "x"])

    rows = labelled.mapInArrow(features, "toxic int, x array<double>").collect()  # at most SAMPLE short rows
    y = np.array([r["toxic"] for r in rows], float)
    if 0 < y.sum() < len(y):
        weights = fit(np.array([r["x"] for r in rows]), y)
    else:
        weights = np.array([6.0 if y.sum() else -6.0, 0, 0, 0, 0])

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*entries)
        for part in batches(parts, 2000):
            x = np.array([hit_features(t, lexicon) for t in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
    return scored.select(id_col, held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"), held_out)
