"""Stored tables that hold one current set of rows per session.

Rows lie in hash buckets of the key. Replacing some sessions rewrites only the buckets in which
something changes; all other files stay as they are, and replacing a session by the same rows changes
nothing at all. A small list says which folder holds each bucket. Every change writes a new list, which
appears whole or not at all, so readers never see half a merge. One job at a time may write a table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sortie.runtime import broadcast_if_small, reliable_checkpoint

BUCKETS = 64


class KeyedTable:
    """The table stored under ``root`` with the columns ``schema``, replaced by ``key``.

    ``buckets`` is fixed when the table is made. Enough of them keep merges small: a merge reads and
    writes the share of the table that its sessions' buckets hold.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str = "session_id", buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root, schema, key, buckets
        self.columns = spark.createDataFrame([], schema).columns

    def folders(self) -> tuple[int, dict[int, str]]:
        """Number of the current list, 0 before the first, and the folder of every bucket that has rows."""
        try:
            lists = self.spark.read.schema("bucket INT, folder STRING, version BIGINT").json(f"{self.root}/versions")
            rows = lists.where(F.col("version") == lists.agg(F.max("version")).first()[0]).collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        return (rows[0]["version"] if rows else 0), {r["bucket"]: r["folder"] for r in rows if r["folder"]}

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        folders = self.folders()[1]
        paths = [f"{self.root}/data/{folder}/bucket={b}" for b, folder in sorted(folders.items()) if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read_one(self, key: str | None) -> DataFrame:
        """The rows of one session. Its bucket's files are sorted by session, so the scan skips most of them as well."""
        wanted = self.spark.range(1).select(F.lit(key).cast("string").alias(self.key))
        return self.read([wanted.select(self._bucket()).first()[0]]).where(F.col(self.key).eqNullSafe(F.lit(key)))

    def read_sessions(self, keys: DataFrame) -> DataFrame:
        """The rows of some sessions; only their buckets are read."""
        keys = keys.select(self.key)
        rows = self.read([r[0] for r in keys.select(self._bucket()).distinct().collect()])
        return rows.join(keys, self._same(rows, keys, [self.key]), "left_semi")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _marks(self, rows: DataFrame) -> DataFrame:
        """Number and order-free hash of each session's rows."""
        whole = F.xxhash64(*self.columns, *[F.col(c).isNull() for c in self.columns])
        return rows.groupBy(self.key).agg(F.count(F.lit(1)).alias("n"), F.sum(whole.cast("decimal(38, 0)")).alias("mark"))

    def _same(self, left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
        return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])

    def replace(self, rows: DataFrame, gone: DataFrame | None = None) -> list[int]:
        """Give every session in ``rows`` these rows instead of its earlier ones, and drop those in ``gone``.

        Returns the buckets that were written anew.
        """
        version, folders = self.folders()
        rows = rows.select(*self.columns)
        if not folders:
            return self._write(rows, version, {}, None)
        rows = reliable_checkpoint(rows)
        marks = self._marks(rows)
        keys = marks.select(self.key) if gone is None else marks.select(self.key).unionByName(gone.select(self.key))
        near = self.read([r[0] for r in keys.select(self._bucket()).distinct().collect()])
        stored = self._marks(near)
        changed = marks.join(stored, self._same(marks, stored, [self.key, "n", "mark"]), "left_anti").select(self.key)
        if gone is not None:
            left = gone.select(self.key).distinct()
            changed = changed.unionByName(left.join(stored, self._same(left, stored, [self.key]), "left_semi")).distinct()
        changed = reliable_checkpoint(changed)
        touched = sorted(r[0] for r in changed.select(self._bucket()).distinct().collect())
        if not touched:
            return []
        before, these = self.read(touched), broadcast_if_small(changed)
        kept = before.join(these, self._same(before, changed, [self.key]), "left_anti")
        fresh = rows.join(these, self._same(rows, changed, [self.key]), "left_semi")
        return self._write(kept.unionByName(fresh), version, folders, touched)

    def _write(self, rows: DataFrame, version: int, folders: dict[int, str], touched: list[int] | None) -> list[int]:
        folder = uuid.uuid4().hex
        path = f"{self.root}/data/{folder}"
        # Rebalancing splits a bucket that one session fills over several tasks and files.
        spread = rows.withColumn("bucket", self._bucket()).hint("rebalance", F.col("bucket"))
        spread.sortWithinPartitions("bucket", self.key).write.partitionBy("bucket").parquet(path)
        filled = [r[0] for r in self.spark.read.schema(f"{self.schema}, bucket INT").parquet(path).select("bucket").distinct().collect()]
        now = {b: f for b, f in folders.items() if b not in (touched or [])} | dict.fromkeys(filled, folder)
        listed = self.spark.createDataFrame(sorted(now.items()) or [(0, None)], "bucket INT, folder STRING")
        listed.coalesce(1).write.json(f"{self.root}/versions/version={version + 1}")
        return sorted(filled) if touched is None else touched
