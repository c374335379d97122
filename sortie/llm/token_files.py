"""Token files: a corpus as token ids, range-coded in blocks, in ascending document order.

A token file is a Parquet folder written by Spark. Each row is a segment: the ids and lengths of
some consecutive documents, and their token ids in independently coded, checksummed blocks (see
``range_coder``). Every document ends with id 0. Rows are whole units of work, so files are
written and read in parallel and a failed task is simply run again.

Defined results for odd input: a null or empty text is the end id alone; repeated rows are written
and read back each; an empty table gives an empty file; other columns are not written.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortie.llm import range_coder
from sortie.llm.text import batches, word_encoder
from sortie.runtime import output_dir

END = bytes(4)
SEGMENT = range_coder.BLOCK  # ids at which a segment is closed
DOCS_AT_ONCE = 2000


def byte_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_file(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode and write all documents, ordered by id, to a new folder."""

    def segments(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        n_ids, shard, begun = encoder.tokenizer.get_vocab_size(), TaskContext.get().partitionId(), 0
        ids: list = []
        texts: list[bytes] = []

        def row() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(texts), "<u4")
            columns = {"shard": shard, "begun": begun, "n_ids": n_ids, "total": len(tokens), "ids": ids, "lengths": [len(t) // 4 for t in texts], "blocks": range_coder.encode(tokens, n_ids)}
            return pa.RecordBatch.from_pylist([columns], schema)

        size = 0
        for part in batches(parts, DOCS_AT_ONCE):
            schema = pa.schema([("shard", pa.int32()), ("begun", pa.int64()), ("n_ids", pa.int32()), ("total", pa.int64()), ("ids", pa.list_(part.schema.types[0])), ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))])
            for doc, coded in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                ids.append(doc)
                texts.append(coded + END)
                size += len(texts[-1]) // 4
                if size >= SEGMENT:
                    yield row()
                    begun += size
                    ids, texts, size = [], [], 0
        if ids:
            yield row()

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(segments, f"shard int, begun long, n_ids int, total long, ids array<{kind}>, lengths array<long>, blocks array<binary>").write.parquet(path)


def read_token_file(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(id, start, n_tokens, ids_crc32, ids): every document of a token file, ids as 32-bit bytes.

    ``start`` counts the tokens of all documents before it. ``ids`` is null unless asked for.
    """
    file = spark.read.parquet(path)
    kind = file.schema["ids"].dataType.elementType.simpleString()

    def documents(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches(parts, 1):
            row = part.to_pylist()[0]
            tokens = range_coder.decode(row["blocks"], row["total"], row["n_ids"])
            ends = np.cumsum(row["lengths"])
            each = [tokens[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, row["lengths"])]
            n = len(each)
            yield pa.RecordBatch.from_arrays([
                pa.array([row["shard"]] * n, pa.int32()), part.column(part.schema.get_field_index("ids"))[0].values, pa.array(row["begun"] + ends - row["lengths"], pa.int64()),
                pa.array(row["lengths"], pa.int64()), pa.array([zlib.crc32(x) for x in each], pa.int64()), pa.array(each if with_ids else [None] * n, pa.binary())],
                ["shard", "id", "begun", "n_tokens", "ids_crc32", "ids"])

    # One row for each task that wrote: few, however large the file.
    shards = file.groupBy("shard").agg(F.sum("total").alias("total"))
    before = shards.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    read = file.mapInArrow(documents, f"shard int, id {kind}, begun long, n_tokens long, ids_crc32 long, ids binary")
    return read.join(F.broadcast(before), "shard").select("id", (F.col("before") + F.col("begun")).alias("start"), "n_tokens", "ids_crc32", "ids")


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token file and report each as it reads back."""
    path = output_dir(spark, "token-file")
    write_token_file(spark.read.parquet(f"{data_dir}/documents.parquet"), path, byte_tokenizer())
    return read_token_file(spark, path, with_ids=False).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
