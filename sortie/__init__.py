"""Reliability analytics for flight-test telemetry on Spark.

The package turns per-second drone telemetry into one scored row per flight
session, ranks sessions into risk classes, answers fleet questions over saved
filters and drills into the samples around failures. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL built-ins, so the
work is planned by Catalyst and runs distributed.

Layout:

* ``sortie.config``      thresholds, weights and class fractions
* ``sortie.functions``   column expressions (predicates, labels, score)
* ``sortie.sources``     table reads, raw CSV upload parsing, manifests
* ``sortie.operators``   sessions, metrics, scoring, ranking, fleet, drill-down
* ``sortie.plans``       end-to-end jobs taking ``(spark, data_dir)``
* ``sortie.streaming``   continuous loading and session upserts
"""

__version__ = "0.1.0"
