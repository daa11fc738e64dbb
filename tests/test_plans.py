"""Plan shapes: no query pairs rows without a key or runs Python on rows."""

from __future__ import annotations

import os

import pytest

from orderpay.plans import analytics, landing, reconciliation, report, steps

QUERIES = {
    "declined_legitimate_report": report.declined_legitimate_report,
    "approved_fraud_report": report.approved_fraud_report,
    "join_orders_payments": steps.join_orders_payments_query,
    "sort_report": steps.sort_report_query,
    "preview_rows": steps.preview_rows_query,
    "orders_without_payment": steps.orders_without_payment_query,
    "orphan_payments": steps.orphan_payments_query,
    "payments_distinct": steps.payments_distinct_query,
    "orders_duplicate_keys": steps.orders_duplicate_keys_query,
    "declined_legitimate_report_dedup": steps.declined_legitimate_report_dedup_query,
    "parse_processing_time": steps.parse_processing_time_query,
    "lost_value_by_state_method": analytics.lost_value_by_state_method_query,
    "decline_rate_by_state_method": analytics.decline_rate_by_state_method_query,
    "top_customers_declined_legitimate": analytics.top_customers_declined_legitimate_query,
    "declined_legitimate_recovered": analytics.declined_legitimate_recovered_query,
    "report_outcome_matrix": analytics.report_outcome_matrix_query,
    "score_calibration_bins": analytics.score_calibration_bins_query,
    "processing_delay_by_method": analytics.processing_delay_by_method_query,
    "payments_processed_next_year": analytics.payments_processed_next_year_query,
    "approx_distinct_customers_by_state": analytics.approx_distinct_customers_by_state_query,
    "approx_order_total_quantiles": analytics.approx_order_total_quantiles_query,
    "approx_score_quantiles_by_method": analytics.approx_score_quantiles_by_method_query,
    "orders_column_profile": analytics.orders_column_profile_query,
    "payments_column_profile": analytics.payments_column_profile_query,
    "payment_attempt_sequence": analytics.payment_attempt_sequence_query,
    "landing_file_manifest": landing.landing_file_manifest_query,
    "late_order_lines": landing.late_order_lines_query,
    "payment_amount_mismatch": reconciliation.payment_amount_mismatch_query,
    "recovery_after_decline": reconciliation.recovery_after_decline_query,
}
FORBIDDEN = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    "MapInPandas",
    "FlatMapGroupsInPandas",
)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_keyed_joins_and_no_python(spark, data_root, name):
    df = QUERIES[name](spark, os.path.join(data_root, "sf0.001"))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert not [node for node in FORBIDDEN if node in plan]


def test_scans_read_only_used_columns(spark, data_root):
    df = analytics.score_calibration_bins_query(spark, os.path.join(data_root, "sf0.001"))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("id_pedido" not in line and "data_processamento" not in line for line in read)
