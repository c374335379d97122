"""Samples in the windows of requests: any length of window, any number of requests for it."""

from __future__ import annotations

import random
from sortie.plans import drilldown as plans


def test_a_window_costs_no_more_for_being_long(spark, workdir):
    sample = "'S1' AS session_id, id * 3000000000000 AS t_s, 15D AS voltage_v, 5D AS current_a, 40D AS temp_c, 30D AS cpu_load_pct, 0.9D AS link_q, 'FAIL' AS event, '' AS fail_reason"
    spark.range(3).selectExpr(*sample.split(", ")).write.parquet(f"{workdir}/telemetry_samples.parquet")
    request = "id AS request_id, 'S1' AS session_id, timestamp'2024-01-01' AS requested_at, 60L AS focus_span_s, false AS auto_focus, 1L AS window_lo, NULL AS window_hi, true AS only_important"
    spark.range(2).selectExpr(*request.replace("NULL", "CAST(NULL AS BIGINT)").split(", ")).write.parquet(f"{workdir}/drilldown_requests.parquet")
    late = [(r, k * 3000000000000) for r in range(2) for k in (1, 2)]
    for query, copies in ((plans.window_slice, 1), (plans.event_timeline, 1), (plans.important_rows, 1), (plans.threshold_overlay, 3)):
        assert sorted((r["request_id"], r["t_s"]) for r in query(spark, workdir).collect()) == sorted(late * copies)
