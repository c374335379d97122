"""Where new scores stand in a stored fleet, without ranking that fleet again.

A fleet is condensed once into the number of sessions at each score, kept in narrow score ranges, and
the number of sessions below each range. A new score then meets the scores of its own range only.
Scores have nine decimal places here, so a range holds a bounded number of different ones, however
many sessions share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortie.config import RISK_CLASSES

RANGES = 1 << 16  # ranges of the scores from 0 to 100


def _score() -> Column:
    return F.round("reliability_score", 9)


def _range() -> Column:
    return F.floor(F.col("score") * (RANGES / 100)).cast("int")


class FleetStanding:
    """Score counts and class boundaries of a scored fleet, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.counts = spark.read.schema("range INT, score DOUBLE, n BIGINT").parquet(f"{root}/counts")
        self.ranges = spark.read.schema("range INT, below BIGINT").parquet(f"{root}/ranges")
        self.sessions, self.high, self.medium = spark.read.schema("sessions BIGINT, high DOUBLE, medium DOUBLE").parquet(f"{root}/bounds").first()

    @classmethod
    def store(cls, fleet: DataFrame, root: str) -> FleetStanding:
        """Condense ``fleet``, which has a score and both class boundaries on every row."""
        spark = fleet.sparkSession
        each = fleet.groupBy(_score().alias("score")).agg(F.count(F.lit(1)).alias("n")).select(_range().alias("range"), "score", "n")
        each.repartitionByRange("range").sortWithinPartitions("range").write.mode("overwrite").parquet(f"{root}/counts")
        filled = spark.read.parquet(f"{root}/counts").groupBy("range").agg(F.sum("n").alias("n"))
        earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over the ranges only, whose number is fixed
        ranges = spark.range(RANGES + 1).select(F.col("id").cast("int").alias("range")).join(filled, "range", "left")
        ranges.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("below")).write.mode("overwrite").parquet(f"{root}/ranges")
        bounds = [F.round(F.min(f"risk_threshold_{c}"), 9).alias(c) for c in ("high", "medium")]
        fleet.agg(F.count(F.lit(1)).alias("sessions"), *bounds).write.mode("overwrite").parquet(f"{root}/bounds")
        return cls(spark, root)

    def place(self, scored: DataFrame) -> DataFrame:
        """Add ``risk_class`` by the fleet's boundaries and ``worse_share``, the share of the fleet with a lower score.

        Both are NULL where the fleet is empty.
        """
        if not self.sessions:
            return scored.withColumns({"risk_class": F.lit(None).cast("string"), "worse_share": F.lit(None).cast("double")})
        asked = scored.select(_score().alias("score")).distinct().select(_range().alias("range"), "score")
        near = self.counts.join(asked.select("range").distinct(), "range", "left_semi")
        lower = F.sum("n").over(Window.partitionBy("range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1))
        merged = near.withColumn("asked", F.lit(0)).unionByName(asked.withColumns({"n": F.lit(0), "asked": F.lit(1)}))
        inside = merged.groupBy("range", "score").agg(F.sum("n").alias("n"), F.max("asked").alias("asked"))
        placed = inside.withColumn("inside", F.coalesce(lower, F.lit(0))).where("asked > 0").join(self.ranges, "range")
        shares = placed.select("score", ((F.col("below") + F.col("inside")) / F.lit(self.sessions)).alias("worse_share"))
        risk = F.when(_score() <= self.high, RISK_CLASSES[0]).when(_score() <= self.medium, RISK_CLASSES[1]).otherwise(RISK_CLASSES[2])
        return scored.withColumn("score", _score()).join(shares, "score", "left").withColumn("risk_class", risk).drop("score")
