"""Best-fit packing: documents into token sequences by a grouping genetic algorithm on islands.

Pieces of documents are dealt evenly to islands of bounded size, one task each. There, a
chromosome is a whole packing and a gene is a whole sequence. Crossover injects well-filled
sequences of one parent into the other, removes the sequences that now hold a document twice, and
puts the documents displaced by this where they fit best. Between epochs well-filled sequences
settle; the others migrate whole to fewer islands, where they are the first parent's genes, until
one island is left or the last epoch ends.

Defined results for odd input: a null or empty text is the end token alone; documents longer than
a sequence are cut into full pieces and a rest; repeated rows are packed each; an empty table gives
no rows; other columns are not carried.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm.text import batches, word_encoder
from sortie.runtime import reliable_checkpoint

LENGTH = 2048
END = bytes(4)
ISLAND = 20_000  # pieces on an island, about
EPOCHS = 3
PARENTS, GENERATIONS = 4, 8
FULL = 0.998  # fill at which a sequence settles


def word_tokenizer() -> str:
    """The lower-casing tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cut_documents(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, length: int) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of every piece of every document."""

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for part in batches(parts, 2000):
            rows, pieces = [], []
            for k, ids in enumerate(encoder.encode(part.column(1))):
                ids += END
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at:at + 4 * length]
                    rows.append(k)
                    pieces.append((piece, at // 4, len(own) // 4, zlib.crc32(own)))
            piece, start, size, crc = zip(*pieces)
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())],
                                             ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], items: list[int], bins: list[list[int]], length: int) -> list[list[int]]:
    """Put items, in their order, each into the fullest bin that has room; new bins as needed."""
    room: dict[int, list[int]] = {}
    free = 0  # bit r is set while some bin has room for exactly r
    for k, b in enumerate(bins):
        r = length - sum(sizes[i] for i in b)
        room.setdefault(r, []).append(k)
        free |= 1 << r
    for i in items:
        size = sizes[i]
        fitting = free >> size
        if fitting:
            r = size + (fitting & -fitting).bit_length() - 1
            k = room[r].pop()
            if not room[r]:
                free ^= 1 << r
            bins[k].append(i)
        else:
            r, k = length, len(bins)
            bins.append([i])
        room.setdefault(r - size, []).append(k)
        free |= 1 << r - size
    return bins


def evolve(sizes: list[int], immigrants: list[list[int]], length: int, seed: int) -> list[list[int]]:
    """The best packing found for some pieces, as lists of their numbers."""
    chance = random.Random(seed)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    fill = lambda b: sum(sizes[i] for i in b)
    worth = lambda bins: (len(bins), -sum(fill(b) ** 2 for b in bins))
    least = max(-(-sum(sizes) // length), sum(2 * s > length for s in sizes))
    people = [best_fit(sizes, order, [], length)]
    if immigrants:
        people.append([list(b) for b in immigrants])
    while len(people) < PARENTS and len(people[0]) > least:
        shaken = sorted(order, key=lambda i: -sizes[i] * chance.uniform(0.8, 1.2))
        people.append(best_fit(sizes, shaken, [], length))
    people.sort(key=worth)
    for _ in range(GENERATIONS):
        if len(people[0]) <= least:
            break
        giver, taker = chance.sample(people, 2)
        genes = [list(b) for b in giver if fill(b) >= FULL * length and chance.random() < 0.5]
        taken = {i for b in genes for i in b}
        whole = [list(b) for b in taker if taken.isdisjoint(b)]
        displaced = sorted((i for b in taker if not taken.isdisjoint(b) for i in b if i not in taken), key=lambda i: -sizes[i])
        people = sorted([*people, best_fit(sizes, displaced, genes + whole, length)], key=worth)[:PARENTS]
    return people[0]


def pack_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` (with a ``length`` column) and for each its sequence_id and offset."""
    names = pieces.columns
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    left = reliable_checkpoint(pieces.withColumn("sequence_id", F.lit(None).cast("long")).withColumn("offset", F.lit(0).cast("long")))
    settled = []
    for epoch in range(EPOCHS):
        n = left.count()
        islands = n // ISLAND + 1
        last = epoch == EPOCHS - 1 or (epoch > 0 and islands == 1)

        def settle(table: pa.Table) -> pa.Table:
            sizes, groups = table.column("length").to_pylist(), {}
            for i, s in enumerate(table.column("sequence_id").to_pylist()):
                if s is not None:
                    groups.setdefault(s, []).append(i)
            island = table.column("island")[0].as_py()
            at, number, offset = [], [], []
            for k, b in enumerate(evolve(sizes, list(groups.values()), length, island)):
                place = 0
                for i in b:
                    at.append(i)
                    number.append((epoch << 60) + (island << 28) + k)
                    offset.append(place)
                    place += sizes[i]
            out = table.select(names).take(pa.array(at))
            return out.append_column("sequence_id", pa.array(number, pa.int64())).append_column("offset", pa.array(offset, pa.int64()))

        # Rows are stored, so their numbers are the same however often a task runs; migrants stay together.
        home = F.coalesce(F.xxhash64("sequence_id"), F.monotonically_increasing_id()) if epoch else F.monotonically_increasing_id()
        packed = reliable_checkpoint(left.withColumn("island", F.pmod(home, F.lit(islands))).groupBy("island").applyInArrow(settle, f"{kinds}, sequence_id long, offset long"))
        if last:
            settled.append(packed)
            break
        full = packed.groupBy("sequence_id").agg(F.sum("length").alias("fill")).where(F.col("fill") < FULL * length).select("sequence_id")
        settled.append(packed.join(full, "sequence_id", "left_anti").select(*packed.columns))
        left = packed.join(full, "sequence_id", "left_semi").select(*packed.columns)
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per piece: its document, place there, checksum, and its place in a sequence."""
    return pack_pieces(cut_documents(docs, tokenizer, id_col, text_col, length), length).withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), word_tokenizer())
