"""SimHash near-duplicates: 64-bit fingerprints joined with themselves through binary tries.

A fingerprint takes the majority of every bit over the hashes of a text's word shingles. Two
fingerprints are linked when at most ``max_bits`` bits differ. The join walks pairs of trie nodes
together from the root, adds up the bits in which their prefixes differ and drops a pair as soon
as the error budget is exceeded.

One trie would pair nearly all nodes near its root, so the bits are cut into blocks and the tries
are many: each has some of the blocks at its top, where no error is allowed. Links with few errors
leave enough blocks untouched to meet in at least one trie. A subtree below such a top is small
enough for one task; where it is not, its fingerprints move on to the pairs of its child nodes.
Links are reduced to stars in each task before Spark joins them into components.

Defined results for odd input: a null or empty text has fingerprint zero, linked like any other;
a text shorter than a shingle is one shingle; repeated rows fall into one group; extra columns are
ignored by ``near_duplicates`` and kept by ``drop_near_duplicates``; texts that share an id, or have
none, stay apart unless they are near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm.components import connected_components
from sortie.llm.text import batches, words
from sortie.runtime import reliable_checkpoint

SHINGLE = 4
MAX_BITS = 4
SEED = 42

SUBTREE = 20_000  # most fingerprints that one walk starts with
STEP = 4  # bits by which a larger subtree is taken apart
FRONT = 400_000  # node pairs walked at a time
HASHES = 200_000  # hashes whose bits are counted at a time


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Unsigned 64-bit fingerprint of a text."""
    from xxhash import xxh64_intdigest

    parts = words(text)
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = ends - np.fromiter(map(len, parts), np.int64, len(parts)) - 1
    last = max(0, len(parts) - shingle)
    spans = zip(starts[:last + 1].tolist(), (ends[min(shingle, len(parts)) - 1:] - 1).tolist())
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in spans), np.uint64, last + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES):
        part = hashes[at:at + HASHES]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, fp): every row's fingerprint as a signed 64-bit number."""

    def make(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches(parts, 2000):
            fps = np.array([fingerprint(t, shingle) for t in part.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(fps)], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(make, f"id {kind}, fp long")


def trie_tops(max_bits: int) -> list[Column]:
    """For every trie, the bits at its top as one number that also names the trie."""
    blocks = max_bits + 3
    cuts = [round(i * 64 / blocks) for i in range(blocks + 1)]
    tops = []
    for number, chosen in enumerate(combinations(range(blocks), 3)):
        top = F.lit(number).cast("long")
        for b in chosen:
            width = cuts[b + 1] - cuts[b]
            top = F.shiftleft(top, width).bitwiseOR(F.shiftrightunsigned("fp", cuts[b]).bitwiseAND(F.lit((1 << width) - 1).cast("long")))
        tops.append(top)
    return tops


def walk(group: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the distinct fingerprints of each group, as (fingerprint, lowest one linked).

    ``fp`` is unsigned. A node is a range of the sorted fingerprints; its children part at the
    next bit. Neighbours in sorted order are linked first, and node pairs inside one such run are
    not walked again.
    """
    order = np.lexsort((fp, group))
    group, fp = group[order], fp[order]
    n = len(fp)
    if n < 2:
        return fp[:0], fp[:0]
    near = (group[1:] == group[:-1]) & (np.bitwise_count(fp[1:] ^ fp[:-1]) <= max_bits)
    run = np.concatenate([[0], np.cumsum(~near)])
    left, right = [np.flatnonzero(near)], [np.flatnonzero(near) + 1]
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    ends = np.append(starts[1:], n)
    many = ends - starts > 1
    root = np.stack([starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), np.int64)])
    stack = [(63, root)]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONT:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        # All of both nodes in one run: linked already.
        a, a_end, b, b_end, wrong = pairs[:, run[pairs[0]] != run[pairs[3] - 1]]
        single = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[single], b[single]
        linked = np.bitwise_count(fp[i] ^ fp[j]) <= max_bits
        left.append(i[linked])
        right.append(j[linked])
        a, a_end, b, b_end, wrong = (x[~single] for x in (a, a_end, b, b_end, wrong))
        if not len(a) or bit < 0:
            continue
        ones = np.concatenate([[0], np.cumsum((fp >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        other = a != b
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, wrong]), np.stack([a_mid, a_end, b_mid, b_end, wrong]), np.stack([a, a_mid, b_mid, b_end, wrong + 1]),
            np.stack([a_mid, a_end, b, b_mid, wrong + 1])[:, other]], axis=1)
        stack.append((bit - 1, children[:, (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)]))
    i, j = np.concatenate(left), np.concatenate(right)
    lowest = np.arange(n)
    while True:
        before = lowest.copy()
        m = np.minimum(lowest[i], lowest[j])
        np.minimum.at(lowest, i, m)
        np.minimum.at(lowest, j, m)
        lowest = lowest[lowest]
        if (lowest == before).all():
            break
    tied = lowest != np.arange(n)
    return fp[tied], fp[lowest[tied]]


def link_fingerprints(fps: DataFrame, max_bits: int) -> DataFrame:
    """Star edges (a, b) that connect all of ``fps.fp`` (distinct) that are within ``max_bits``."""
    nodes = fps.select("fp", F.explode(F.array(*trie_tops(max_bits))).alias("top")).select(F.array("top").alias("node"), "fp")
    ready = []
    for bit in range(64 - STEP, -1, -STEP):
        large = nodes.groupBy("node").count().where(F.col("count") > SUBTREE).select("node")
        if large.isEmpty():
            break
        large = reliable_checkpoint(large)
        ready.append(nodes.join(large, "node", "left_anti"))
        # A fingerprint goes to every pair of its child node with another, itself included.
        own = F.shiftrightunsigned("fp", bit).bitwiseAND(F.lit((1 << STEP) - 1).cast("long"))
        near = F.filter(F.array(*[F.lit(x).cast("long") for x in range(1 << STEP)]), lambda x: F.bit_count(x.bitwiseXOR(own)) <= max_bits)
        apart = nodes.join(large, "node").withColumn("other", F.explode(near))
        nodes = reliable_checkpoint(apart.select(F.concat("node", F.array(F.least(own, "other"), F.greatest(own, "other"))).alias("node"), "fp"))
    ready.append(nodes)
    every = ready[0]
    for more in ready[1:]:
        every = every.union(more)

    def link(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def found(rows: np.ndarray) -> pa.RecordBatch:
            a, b = walk(rows[0], rows[1].view(np.uint64), max_bits)
            edges = np.unique(np.stack([a.view(np.int64), b.view(np.int64)]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(edges[0]), pa.array(edges[1])], ["a", "b"])

        for part in parts:
            held.append(np.stack([part.column(0).to_numpy(), part.column(1).to_numpy()]))
            size += part.num_rows
            if size >= 10 * SUBTREE:
                rows = np.concatenate(held, axis=1)
                whole = rows[0] != rows[0, -1]  # the last subtree may go on
                yield found(np.ascontiguousarray(rows[:, whole]))
                held, size = [rows[:, ~whole]], int((~whole).sum())
        if held:
            yield found(np.concatenate(held, axis=1))

    # A chance hit between two nodes' hashes only adds a comparison, never a link.
    keyed = every.select(F.when(F.size("node") == 1, F.element_at("node", 1)).otherwise(F.xxhash64("node")).alias("node"), "fp")
    return keyed.repartition("node").sortWithinPartitions("node").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: id, fingerprint in hexadecimal digits and its group's smallest id."""
    each = reliable_checkpoint(fingerprints(docs, id_col, text_col, shingle))
    firsts = each.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(link_fingerprints(firsts.select("fp"), max_bits))
    rooted = firsts.join(roots, firsts.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fp", "component_id")
    return each.join(groups, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of every group, with all its columns: the one with the smallest id, and text hash where ids repeat."""
    key = F.struct(F.col(id_col).alias("id"), F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), F.col(text_col).alias("text"))
    stay = near_duplicates(rows, "key", "text").select(F.col("component_id").alias("stay")).distinct()
    return rows.drop("text").join(stay, F.col("key").eqNullSafe(F.col("stay")), "left_semi").dropDuplicates(["key"]).select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
