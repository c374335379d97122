"""Name the likely cause of failures that were logged without a usable reason."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.config import FAIL_REASONS
from sortie.operators.sessions import FEATURE_COLUMNS
from sortie.runtime import reliable_checkpoint

CAUSES = tuple(r for r in FAIL_REASONS if r != "unknown")

# Weight of the squared feature weights in the loss.
PENALTY = 0.001


def likely_causes(metrics: DataFrame, causes: tuple[str, ...] = CAUSES, penalty: float = PENALTY) -> DataFrame:
    """Probability of every cause for each failed session whose reason is not one of ``causes``.

    Learned from the failed sessions whose reason is: a softmax regression on
    the four features, with ``penalty`` times the sum of squared feature
    weights added to the mean log loss. A cause that no failure has is never
    given, and without any known failure there are no rows.
    """
    failed = metrics.where("had_fail = 1").select("session_id", "fail_reason", *FEATURE_COLUMNS)
    rows = reliable_checkpoint(VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features").transform(failed))
    known = F.coalesce(F.col("fail_reason").isin(*causes), F.lit(False))
    # No more than there are causes.
    seen = sorted(r[0] for r in rows.where(known).select("fail_reason").distinct().collect())
    unexplained = rows.where(~known)
    if len(seen) < 2:
        shares = unexplained.withColumn("shares", F.array(*[F.lit(1.0)] * len(seen)).cast("array<double>"))
    else:
        labelled = rows.where(known).withColumn("label", (F.array_position(F.array(*map(F.lit, seen)), F.col("fail_reason")) - 1).cast("double"))
        # The library halves the squared weights in its penalty.
        fit = LogisticRegression(family="multinomial", regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-10)
        shares = fit.fit(labelled).transform(unexplained).withColumn("shares", vector_to_array("probability"))
    names = F.array(*map(F.lit, seen)).cast("array<string>")
    return shares.select("session_id", F.inline(F.arrays_zip(names.alias("cause"), F.col("shares").alias("probability"))))
