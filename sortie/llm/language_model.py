"""Hidden Markov language model of a corpus, trained by Baum-Welch and scored exactly.

The model's states emit symbols. The most frequent words are symbols of their own; every other word
belongs to the symbol of its ending, which then emits the word by its share of the corpus counts,
with room for words never seen. So the vocabulary can grow with the corpus while the states stay
small. Each round of training sums expected counts over all partitions of all training texts; the
probability of a text comes from the scaled forward recursion over the whole of it.

Beside it stands a plain word model, the add-one estimate of every token on its own.

Defined results for odd input: a null or empty text is the end token alone; with nothing to learn
from, every token has the probability of an unseen one; repeated rows each get their own row; other
columns are not carried.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm.text import batches, words
from sortie.runtime import output_dir, reliable_checkpoint

STATES = 8
ROUNDS = 5
OWN = 8000  # most words that are symbols of their own
ENDINGS = 512  # symbols for the rest
SENT = 200_000  # most words whose counts every task holds; the counts of rarer ones are joined
PIECE = 512  # tokens of a text that training takes as one sequence
STAY = 0.98  # chance to stay in a state before training
TOKENS = 2_000_000  # tokens a task holds at a time
WORDS_HELD = 400_000  # different words a task counts before it passes them on
SMOOTH = 0.05


def _held(parts: Iterator[pa.RecordBatch], column: int) -> Iterator[list[pa.RecordBatch]]:
    """Small batches gathered until their symbols reach ``TOKENS``."""
    out, size = [], 0
    for part in parts:
        for small in batches([part], 500):
            out.append(small)
            size += small.column(column).nbytes // 2
            if size >= TOKENS:
                yield out
                out, size = [], 0
    if out:
        yield out


class Sequences:
    """Many sequences laid out by time, longest first, so each step is one array operation."""

    def __init__(self, each: list[np.ndarray]):
        sizes = np.array([len(x) for x in each])
        self.order = np.argsort(-sizes, kind="stable")
        sizes = sizes[self.order]
        self.alive = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")  # sequences longer than t
        self.start = np.concatenate([[0], np.cumsum(self.alive)])
        rank = np.repeat(np.arange(len(each)), sizes)
        time = np.arange(len(rank)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.symbols = np.empty(len(rank), np.int64)
        self.symbols[self.start[time] + rank] = np.concatenate([each[i] for i in self.order])


class Model:
    def __init__(self, first: np.ndarray, move: np.ndarray, emit: np.ndarray):
        """Chances of the first state, of moves between states, and of symbols (by symbol, state)."""
        self.first, self.move, self.emit = (np.asarray(x, np.float32) for x in (first, move, emit))

    def forward(self, s: Sequences, keep: bool = False):
        """Natural log likelihood of every sequence; with ``keep``, also all scaled forward values."""
        total = np.zeros(len(s.order))
        kept = np.empty((len(s.symbols), len(self.first)), np.float32) if keep else None
        scales = np.empty(len(s.symbols), np.float32) if keep else None
        seen = self.first
        for t, n in enumerate(s.alive):
            at = slice(s.start[t], s.start[t] + n)
            seen = (seen[:n] @ self.move if t else seen) * self.emit[s.symbols[at]]
            scale = seen.sum(1)
            seen /= scale[:, None]
            total[:n] += np.log(scale)
            if keep:
                kept[at], scales[at] = seen, scale
        out = np.empty(len(total))
        out[s.order] = total
        return (out, kept, scales) if keep else out

    def expected(self, s: Sequences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of first states, moves and emitted symbols."""
        _, ahead, scales = self.forward(s, keep=True)
        moves = np.zeros_like(self.move, dtype=np.float64)
        later = None
        for t in range(len(s.alive) - 1, -1, -1):
            n, at = s.alive[t], slice(s.start[t], s.start[t + 1])
            behind = np.ones((n, len(self.first)), np.float32)
            if later is not None:
                behind[:len(later)] = later @ self.move.T
                moves += ahead[at][:len(later)].T @ later
            later = behind * self.emit[s.symbols[at]] / scales[at][:, None]
            ahead[at] *= behind
        emitted = np.stack([np.bincount(s.symbols, ahead[:, k], len(self.emit)) for k in range(len(self.first))], 1)
        return ahead[:s.alive[0]].sum(0), moves * self.move, emitted


def count_words(texts: DataFrame) -> DataFrame:
    """(word, c) over one column of texts; counted in each task before anything is shuffled."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        give = lambda: pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "c"])
        for part in batches(parts, 500):
            for text in part.column(0).to_pylist():
                found.update(words(text))
            if len(found) >= WORDS_HELD:
                yield give()
                found.clear()
        yield give()

    return texts.mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _least_count(steps: list[tuple[int, int]], most: int) -> int:
    """The smallest power-of-two eighth above which at most ``most`` words lie."""
    total, least = 0, 1 << 62
    for step, n in sorted(steps, reverse=True):
        total += n
        if total > most:
            break
        least = math.ceil(2 ** (step / 8) - 1e-9)
    return least


def ending(word: bytes) -> int:
    return crc32(word[-2:]) % ENDINGS


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its scores; ``held_out`` is a condition on the id's column.

    Scores are base-10 logarithms. Nothing is learned from held-out documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    train = docs.where(~F.col("held_out")).select("text")
    counts = reliable_checkpoint(count_words(train))
    n_docs = train.count()
    steps = [(r["step"], r["n"]) for r in counts.groupBy(F.floor(F.log2("c") * 8).alias("step")).agg(F.count("*").alias("n")).collect()]
    sent_from, own_from = _least_count(steps, SENT), _least_count(steps, OWN)
    of_ending = F.when(F.col("c") < own_from, F.crc32(F.expr("substring(word, -2, 2)")) % ENDINGS)
    by_ending = counts.groupBy(of_ending.alias("e")).agg(F.sum("c").alias("n"), F.count("*").alias("v")).collect()
    train_tokens = sum(r["n"] for r in by_ending) + n_docs
    distinct = sum(r["v"] for r in by_ending) + (n_docs > 0)
    sent = [(bytes(r["word"]), r["c"]) for r in counts.where(F.col("c") >= sent_from).orderBy(F.desc("c"), "word").collect()]
    n_own = sum(c >= own_from for _, c in sent)
    n_symbols = n_own + ENDINGS + 1  # the last is the end of a text

    sizes = np.zeros(n_symbols)
    room = np.ones(ENDINGS)  # an ending's words, each counted once more, and one for all unseen ones
    for r in by_ending:
        if r["e"] is not None:
            sizes[n_own + r["e"]] = r["n"]
            room[r["e"]] += r["n"] + r["v"]
    sizes[:n_own], sizes[-1] = [c for _, c in sent[:n_own]], n_docs
    log_room = np.log10(room)
    shared = spark.sparkContext.broadcast(sent)  # at most SENT words

    def code(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts as symbols, with the sums over frequent words and the rarer words themselves."""
        known = {w: (i if i < n_own else n_own + ending(w), math.log10(c + 1)) for i, (w, c) in enumerate(shared.value)}
        for part in batches(parts, 500):
            rows = []
            for text in part.column(2).to_pylist():
                own = words(text)
                n, logs, class_logs, rare = 0, 0.0, 0.0, []
                code_of = {}
                for w, k in Counter(own).items():
                    if w in known:
                        code_of[w], log = known[w]
                        n += k
                        logs += k * log
                        class_logs += k * log * (code_of[w] >= n_own)
                    else:
                        code_of[w] = n_own + ending(w)
                        rare.append({"word": w, "k": k})
                symbols = np.fromiter(map(code_of.__getitem__, own), np.uint16, len(own))
                class_logs -= float(log_room[symbols[symbols >= n_own].astype(np.int64) - n_own].sum())
                rows.append((len(own) + 1, n, logs, class_logs, np.append(symbols, np.uint16(n_symbols - 1)).tobytes(), rare))
            n_tokens, n_known, logs, class_logs, symbols, rare = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                part.column(0), part.column(1), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(logs, pa.float64()), pa.array(class_logs, pa.float64()),
                pa.array(symbols, pa.binary()), pa.array(rare, pa.list_(pa.struct([("word", pa.binary()), ("k", pa.int64())])))],
                ["id", "held_out", "n_tokens", "n_known", "logs", "class_logs", "symbols", "rare"])

    kind = docs.schema["id"].dataType.simpleString()
    path = output_dir(spark, "language-model")
    docs.mapInArrow(code, f"id {kind}, held_out boolean, n_tokens long, n_known long, logs double, class_logs double, symbols binary, rare array<struct<word: binary, k: long>>") \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    coded = spark.read.parquet(path)

    model = _train(coded.where(~F.col("held_out")).select("symbols"), sizes, n_docs)

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _held(parts, 1):
            table = pa.Table.from_batches(group).combine_chunks()
            each = [np.frombuffer(x, np.uint16) for x in table.column("symbols").to_pylist()]
            yield pa.RecordBatch.from_arrays([table.column("row").combine_chunks(), pa.array(model.forward(Sequences(each)) / math.log(10))], ["row", "path_log"])

    paths = coded.select("row", "symbols").mapInArrow(score, "row long, path_log double")
    rare = (coded.select("row", F.explode("rare").alias("x")).select("row", "x.word", "x.k").join(counts.where(F.col("c") < sent_from), "word")
            .groupBy("row").agg(F.sum("k").alias("rare_known"), F.sum(F.col("k") * F.log10(F.col("c") + 1)).alias("rare_logs")))
    none = F.lit(0.0)
    end_log = math.log10(n_docs + 1)
    return coded.drop("symbols", "rare").join(paths, "row").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + (1 if n_docs else 0)).cast("long").alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", none) + end_log - F.col("n_tokens") * math.log10(train_tokens + distinct + 1)).alias("base_score"),
        (F.col("path_log") + F.col("class_logs") + F.coalesce("rare_logs", none)).alias("score"))


def _train(texts: DataFrame, sizes: np.ndarray, n_docs: int) -> Model:
    """Baum-Welch over all texts, from shaken symbol frequencies and states that mostly stay."""
    chance = np.random.default_rng(11)
    usual = (sizes + SMOOTH) / (sizes + SMOOTH).sum()
    emit = usual[:, None] * chance.lognormal(0, 0.5, (len(sizes), STATES))
    move = np.full((STATES, STATES), (1 - STAY) / (STATES - 1)) + np.eye(STATES) * (STAY - (1 - STAY) / (STATES - 1))
    model = Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(0))
    for _ in range(ROUNDS if n_docs else 0):

        def expect(parts: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            total = None
            for group in _held(parts, 0):
                each = [x[i:i + PIECE] for b in group for x in (np.frombuffer(s, np.uint16) for s in b.column(0).to_pylist()) for i in range(0, len(x), PIECE)]
                found = np.concatenate([x.ravel() for x in model.expected(Sequences(each))])
                total = found if total is None else total + found
            if total is not None:
                at = np.flatnonzero(total > 1e-9)
                yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["i", "n"])

        sums = np.zeros(STATES + STATES**2 + len(sizes) * STATES)
        for r in texts.mapInArrow(expect, "i int, n double").groupBy("i").agg(F.sum("n").alias("n")).collect():  # as many as the model has numbers
            sums[r["i"]] = r["n"]
        first, move, emit = np.split(sums, [STATES, STATES + STATES**2])
        move, emit = move.reshape(STATES, STATES) + SMOOTH, emit.reshape(-1, STATES) + STATES * SMOOTH * usual[:, None]
        model = Model((first + SMOOTH) / (first + SMOOTH).sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), held_out)
