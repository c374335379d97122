"""Hard-negative mining: rows of another label that score nearly as high as an anchor's positives.

Vectors are scaled to whole numbers, and scores are their exact inner products. To score few pairs,
every vector is rotated and written as a sum of one-bit codes: sign vectors, each with its stored
alignment, the factor that fits it to the vector. Anchors are cut into bit planes. Counting differing
bits between codes and planes estimates a score; what codes and planes leave over is bounded by the
Cauchy-Schwarz inequality, so every estimate has an interval that surely holds the score. Pairs whose
interval ends below the worst score kept so far are dropped; the others are scored exactly.

Anchors and rows are dealt into blocks, and every pair of blocks is one group of a co-grouped join.
A block keeps only its best rows per anchor, so no label, anchor or repeated vector fills a task.

Defined results for odd input: rows with a null label, a null vector, or a null or non-finite
component take no part, nor do vectors longer than 2**27 after scaling, whose scores times a hundred
might not fit a long; missing components of shorter vectors are zero; a null id comes last among ties and is no
anchor; repeated rows take part each, and a copy of an anchor is one of its positives; an anchor
without positives, and a positive without negatives, has no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortie.runtime import reliable_checkpoint

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
LOW, HIGH = 50, 95  # percent of the positive's score that a negative may have

CODES = 4  # one-bit codes of a row
PLANES = 5  # bit planes of an anchor
BLOCK = 65_536  # most rows and most anchors in a block, about
TILE = 128, 1024  # anchors and rows compared at a time
PAIRS = 100_000  # pairs scored at a time
SLACK = 1e-5  # of both lengths, for rounding in the estimates

NO_ID = np.iinfo(np.int64).max
NONE = np.iinfo(np.int64).min  # a score below all others


@lru_cache(maxsize=2)
def rotation(size: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))[0]


def pack_bits(signs: np.ndarray) -> np.ndarray:
    """The last axis of a boolean array as 64-bit words."""
    spare = -signs.shape[-1] % 64
    return np.packbits(np.pad(signs, [(0, 0)] * (signs.ndim - 1) + [(0, spare)]), axis=-1).view(np.uint64)


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (n, CODES, words), their alignments (n, CODES) and the length of what they leave over (n)."""
    turned = vectors @ rotation(vectors.shape[1])
    rest, signs = turned, np.empty((len(vectors), 0, vectors.shape[1]))
    for _ in range(CODES):
        signs = np.concatenate([signs, np.where(rest >= 0, 1.0, -1.0)[:, None]], axis=1)
        among = np.einsum("nid,njd->nij", signs, signs) + 1e-6 * np.eye(signs.shape[1])
        fit = np.linalg.solve(among, np.einsum("nid,nd->ni", signs, turned)[..., None])[..., 0]
        rest = turned - np.einsum("ni,nid->nd", fit, signs)
    return pack_bits(signs > 0), fit, np.linalg.norm(rest, axis=1)


class Anchors:
    """Bit planes of some anchors: each is ``step`` times a weighted sum of sign vectors, and a rest."""

    def __init__(self, vectors: np.ndarray):
        turned = vectors @ rotation(vectors.shape[1])
        top = np.maximum(np.abs(turned).max(1), 1e-9)
        self.step = 2 * top / (2 ** PLANES - 1)
        level = np.rint((turned + top[:, None]) / self.step[:, None])
        self.rest = np.linalg.norm(turned - (level * self.step[:, None] - top[:, None]), axis=1)
        self.planes = pack_bits((level.astype(np.int64)[:, None] >> np.arange(PLANES)[:, None]) & 1 > 0)
        self.vectors, self.length, self.size = vectors.astype(np.int64), np.linalg.norm(vectors, axis=1), vectors.shape[1]


class Rows:
    """Coded rows of a block."""

    def __init__(self, table: pa.Table, size: int):
        flat = lambda name, kind: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(table.num_rows, -1)
        column = lambda name: table.column(name).to_numpy()
        self.vectors, self.codes = flat("vector", np.int64), flat("codes", np.int64).view(np.uint64).reshape(table.num_rows, CODES, -1)
        self.fit, self.rest, self.length = flat("fit", np.float32), column("rest"), np.sqrt((self.vectors.astype(float) ** 2).sum(1))
        self.row, self.label = column("row"), column("label")
        self.id = table.column("id").fill_null(NO_ID).to_numpy()
        self.size = size

    def take(self, at: np.ndarray) -> Rows:
        out = object.__new__(Rows)
        out.__dict__ = {k: v[at] if isinstance(v, np.ndarray) else v for k, v in self.__dict__.items()}
        return out


def intervals(anchors: Anchors, a: slice, rows: Rows, x: slice) -> tuple[np.ndarray, np.ndarray]:
    """Estimated scores of a tile and how far they may be off."""
    codes, planes, fit = rows.codes[x], anchors.planes[a], rows.fit[x]
    shape = len(planes), len(codes)
    apart, bits, total = np.empty(shape, np.uint64), np.empty(shape, np.uint8), np.zeros(shape, np.float32)
    for j in range(CODES):
        differing = np.zeros(shape, np.int32)
        for k in range(PLANES):
            for word in range(codes.shape[2]):
                np.bitwise_xor(planes[:, k, word, None], codes[:, j, word], out=apart)
                np.bitwise_count(apart, out=bits)
                differing += np.multiply(bits, 1 << k, dtype=np.int32)
        total += differing * fit[:, j]
    estimate = anchors.step[a, None] * ((2 ** PLANES - 1) * anchors.size / 2 * fit.sum(1) - total)
    off = anchors.length[a, None] * (rows.rest[x] + SLACK * rows.length[x]) + anchors.rest[a, None] * (rows.length[x] + rows.rest[x])
    return estimate, off


def exact_scores(anchors: Anchors, a: np.ndarray, rows: Rows, x: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(
        np.einsum("pd,pd->p", anchors.vectors[a[k:k + PAIRS]], rows.vectors[x[k:k + PAIRS]]) for k in range(0, len(a), PAIRS))])


class Best:
    """The ``keep`` best (score, id) of each of ``n`` lists."""

    def __init__(self, n: int, keep: int):
        self.keep = keep
        self.score, self.id = np.full((n, keep), NONE), np.full((n, keep), NO_ID)

    def add(self, at: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        good = score >= self.score[at, -1]
        at, score, ids = at[good], score[good], ids[good]
        lists = np.unique(at)
        at = np.concatenate([at, np.repeat(lists, self.keep)])
        score, ids = np.concatenate([score, self.score[lists].ravel()]), np.concatenate([ids, self.id[lists].ravel()])
        order = np.lexsort((ids, ~score, at))
        at, score, ids = at[order], score[order], ids[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        kept = place < self.keep
        self.score[at[kept], place[kept]], self.id[at[kept], place[kept]] = score[kept], ids[kept]

    def rows(self, names: list[np.ndarray]) -> list[pa.Array]:
        """Columns of all entries: the names of their lists, the id and the score."""
        at, k = np.nonzero(self.score != NONE)
        ids = self.id[at, k]
        return [*(pa.array(n[at]) for n in names), pa.array(ids, pa.int64(), mask=ids == NO_ID), pa.array(self.score[at, k])]


def tiles(n_anchors: int, n_rows: int) -> Iterator[tuple[slice, slice]]:
    for x in range(0, n_rows, TILE[1]):
        for a in range(0, n_anchors, TILE[0]):
            yield slice(a, a + TILE[0]), slice(x, x + TILE[1])


def best_positives(anchors: Rows, rows: Rows, keep: int) -> Best:
    """The best rows of each anchor's label, the anchor itself left out."""
    best = Best(len(anchors.row), keep)
    by_label = np.argsort(rows.label, kind="stable")
    labels = rows.label[by_label]
    for label in np.unique(anchors.label):
        own = np.flatnonzero(anchors.label == label)
        same = rows.take(by_label[np.searchsorted(labels, label):np.searchsorted(labels, label, "right")])
        coded = Anchors(anchors.vectors[own].astype(float))
        for a, x in tiles(len(own), len(same.row)):
            estimate, off = intervals(coded, a, same, x)
            possible = (estimate + off >= best.score[own[a], -1][:, None]) & (anchors.row[own[a], None] != same.row[x])
            i, j = np.nonzero(possible)
            i, j = i + a.start, j + x.start
            best.add(own[i], exact_scores(coded, i, same, j), same.id[j])
    return best


def best_negatives(anchors: Rows, positives: np.ndarray, rows: Rows, keep: int, low: int, high: int) -> Best:
    """For every anchor and positive the best rows of other labels in the range; ``positives`` has the scores."""
    n, many = positives.shape
    best, coded = Best(n * many, keep), Anchors(anchors.vectors.astype(float))
    usable = positives >= 0
    least, most = -(-low * positives // 100), high * positives // 100
    for a, x in tiles(n, len(rows.row)):
        estimate, off = intervals(coded, a, rows, x)
        worst = np.maximum(best.score[:, -1].reshape(n, many)[a], least[a])
        bottom = np.where(usable[a], worst, NO_ID).min(1)
        top = np.where(usable[a], most[a], NONE).max(1)
        i, j = np.nonzero((estimate + off >= bottom[:, None]) & (estimate - off <= top[:, None]) & (anchors.label[a, None] != rows.label[x]))
        i, j = i + a.start, j + x.start
        score = exact_scores(coded, i, rows, j)
        for p in range(many):
            fits = usable[i, p] & (score >= least[i, p]) & (score <= most[i, p])
            best.add(i[fits] * many + p, score[fits], rows.id[j[fits]])
    return best


def coded_vectors(vectors: DataFrame, anchor: Column, id_col: str, label_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """Every row that takes part with its codes, stored, and the number of components."""
    value = F.col("vector")
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * SCALE))
    length = F.aggregate(value, F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * SCALE, 2))
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")).where(
        F.col("label").isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))) & (length < 2.0 ** 54)).withColumn("vector", whole)
    size = usable.agg(F.max(F.size("vector"))).first()[0] or 1

    def code(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            held = part.column("vector")
            ends = np.cumsum(np.array([len(v) for v in held]))
            padded = np.zeros((part.num_rows, size), np.int64)
            lengths = np.diff(ends, prepend=0)
            padded[np.repeat(np.arange(part.num_rows), lengths), np.arange(lengths.sum()) - np.repeat(ends - lengths, lengths)] = held.flatten().to_numpy(zero_copy_only=False)
            codes, fit, rest = one_bit_codes(padded.astype(float))
            lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.size // len(x)).cast(pa.list_(pa.array(x.ravel()).type))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), part.column("anchor"), lists(padded), lists(codes.view(np.int64)), lists(fit.astype(np.float32)), pa.array(rest)],
                                             ["id", "label", "anchor", "vector", "codes", "fit", "rest"])

    coded = usable.select("id", "label", "anchor", "vector").mapInArrow(code, "id long, label long, anchor boolean, vector array<long>, codes array<long>, fit array<float>, rest double")
    return reliable_checkpoint(coded.withColumn("row", F.monotonically_increasing_id())), size


def mine_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchor`` marks.

    An anchor's positives are its ``positives`` best other rows of its label. For each, the
    ``negatives`` best rows of other labels with ``low`` to ``high`` percent of its score are returned.
    """
    coded, size = coded_vectors(vectors, anchor, id_col, label_col, vector_col)
    n, n_anchors = coded.agg(F.count("*"), F.count_if("anchor")).first()
    row_blocks, anchor_blocks = max(n // BLOCK + 1, coded.sparkSession.sparkContext.defaultParallelism), n_anchors // BLOCK + 1
    others = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = coded.withColumn("r", F.pmod("row", F.lit(row_blocks)).cast("int")).withColumn("a", others(anchor_blocks)).groupBy("r", "a")
    anchors = coded.where("anchor").withColumn("a", F.pmod("row", F.lit(anchor_blocks)).cast("int")).withColumn("r", others(row_blocks))

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"row": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        own = Rows(left, size)
        return pa.table(best_positives(own, Rows(right, size), positives).rows([own.row]), ["row", "id", "score"])

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"row": pa.array([], pa.int64()), "place": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        own = Rows(left, size)
        scores = np.full((left.num_rows, positives), -1)
        for k, held in enumerate(left.column("positives").to_pylist()):
            scores[k, :len(held)] = held
        best = best_negatives(own, scores, Rows(right, size), negatives, low, high)
        return pa.table(best.rows([np.repeat(own.row, positives), np.tile(np.arange(positives), len(own.row))]), ["row", "place", "id", "score"])

    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("id")))
    found = anchors.groupBy("r", "a").cogroup(rows).applyInArrow(find_positives, "row long, id long, score long")
    best = reliable_checkpoint(found.withColumn("place", place("row")).where(F.col("place") <= positives).withColumn("place", F.col("place") - 1))
    scores = best.groupBy("row").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "score"))), lambda p: p["score"]).alias("positives"))
    judged = anchors.join(scores, "row")
    found = judged.toDF(*judged.columns).groupBy("r", "a").cogroup(rows).applyInArrow(find_negatives, "row long, place long, id long, score long")
    ranked = found.withColumn("rank", place("row", "place")).where(F.col("rank") <= negatives)
    names = coded.where("anchor").select("row", F.col("id").alias("anchor_id"))
    known = best.select("row", F.col("place").cast("long").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return ranked.join(known, ["row", "place"]).join(names, "row").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
