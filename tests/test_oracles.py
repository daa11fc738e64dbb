"""Each query with equivalent SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import collections

import pytest

from orderpay.plans import analytics, attempts, customers, landing, monthly_close, outputs, reconciliation, report, steps
from tests.conftest import byte_key, duckdb_views, norm, rows_of

CASES = [
    ("declined_legitimate_report", report.declined_legitimate_report, report.DECLINED_LEGITIMATE_REPORT_SQL),
    ("approved_fraud_report", report.approved_fraud_report, report.APPROVED_FRAUD_REPORT_SQL),
    ("filter_payment_outcome", steps.filter_payment_outcome_query, steps.FILTER_PAYMENT_OUTCOME_SQL),
    ("filter_order_year", steps.filter_order_year_query, steps.FILTER_ORDER_YEAR_SQL),
    ("derive_order_total", steps.derive_order_total_query, steps.DERIVE_ORDER_TOTAL_SQL),
    ("join_orders_payments", steps.join_orders_payments_query, steps.JOIN_ORDERS_PAYMENTS_SQL),
    ("project_report_columns", steps.project_report_columns_query, steps.PROJECT_REPORT_COLUMNS_SQL),
    ("sort_report", steps.sort_report_query, steps.SORT_REPORT_SQL),
    ("preview_rows", steps.preview_rows_query, steps.PREVIEW_ROWS_SQL),
    ("flatten_fraud_assessment", steps.flatten_fraud_assessment_query, steps.FLATTEN_FRAUD_ASSESSMENT_SQL),
    ("orders_without_payment", steps.orders_without_payment_query, steps.ORDERS_WITHOUT_PAYMENT_SQL),
    ("orphan_payments", steps.orphan_payments_query, steps.ORPHAN_PAYMENTS_SQL),
    ("payments_distinct", steps.payments_distinct_query, steps.PAYMENTS_DISTINCT_SQL),
    ("orders_duplicate_keys", steps.orders_duplicate_keys_query, steps.ORDERS_DUPLICATE_KEYS_SQL),
    ("declined_legitimate_report_dedup", steps.declined_legitimate_report_dedup_query, steps.DECLINED_LEGITIMATE_REPORT_DEDUP_SQL),
    ("parse_processing_time", steps.parse_processing_time_query, steps.PARSE_PROCESSING_TIME_SQL),
    ("lost_value_by_state_method", analytics.lost_value_by_state_method_query, analytics.LOST_VALUE_BY_STATE_METHOD_SQL),
    ("decline_rate_by_state_method", analytics.decline_rate_by_state_method_query, analytics.DECLINE_RATE_BY_STATE_METHOD_SQL),
    ("top_customers_declined_legitimate", analytics.top_customers_declined_legitimate_query, analytics.TOP_CUSTOMERS_DECLINED_LEGITIMATE_SQL),
    ("declined_legitimate_recovered", analytics.declined_legitimate_recovered_query, analytics.DECLINED_LEGITIMATE_RECOVERED_SQL),
    ("report_outcome_matrix", analytics.report_outcome_matrix_query, analytics.REPORT_OUTCOME_MATRIX_SQL),
    ("score_calibration_bins", analytics.score_calibration_bins_query, analytics.SCORE_CALIBRATION_BINS_SQL),
    ("landing_file_manifest", landing.landing_file_manifest_query, landing.LANDING_FILE_MANIFEST_SQL),
    ("late_order_lines", landing.late_order_lines_query, landing.LATE_ORDER_LINES_SQL),
    ("orders_table_merge", landing.orders_table_merge_query, landing.ORDERS_TABLE_MERGE_SQL),
    ("orders_csv_quarantine", landing.orders_csv_quarantine_query, landing.ORDERS_CSV_QUARANTINE_SQL),
    ("payments_json_quarantine", landing.payments_json_quarantine_query, landing.PAYMENTS_JSON_QUARANTINE_SQL),
    ("declined_legitimate_report_by_year", outputs.declined_legitimate_report_by_year_query, outputs.DECLINED_LEGITIMATE_REPORT_BY_YEAR_SQL),
    ("scan_report_parquet", outputs.scan_report_parquet_query, report.DECLINED_LEGITIMATE_REPORT_SQL),
    ("report_write_configurable_format", outputs.report_write_configurable_format_query, report.DECLINED_LEGITIMATE_REPORT_SQL),
    ("sink_parquet_overwrite", outputs.sink_parquet_overwrite_query, "SELECT * FROM pagamentos"),
    ("sink_configurable_format", outputs.sink_configurable_format_query, "SELECT * FROM pagamentos"),
    ("processing_delay_by_method", analytics.processing_delay_by_method_query, analytics.PROCESSING_DELAY_BY_METHOD_SQL),
    ("payments_processed_next_year", analytics.payments_processed_next_year_query, analytics.PAYMENTS_PROCESSED_NEXT_YEAR_SQL),
    ("orders_column_profile", analytics.orders_column_profile_query, analytics.ORDERS_COLUMN_PROFILE_SQL),
    ("payments_column_profile", analytics.payments_column_profile_query, analytics.PAYMENTS_COLUMN_PROFILE_SQL),
    ("payment_amount_mismatch", reconciliation.payment_amount_mismatch_query, reconciliation.PAYMENT_AMOUNT_MISMATCH_SQL),
    ("customer_decline_share", reconciliation.customer_decline_share_query, reconciliation.CUSTOMER_DECLINE_SHARE_SQL),
    ("recovery_after_decline", reconciliation.recovery_after_decline_query, reconciliation.RECOVERY_AFTER_DECLINE_SQL),
    ("card_testing_bursts", attempts.card_testing_bursts_query, attempts.CARD_TESTING_BURSTS_SQL),
    ("retry_funnel_by_method", attempts.retry_funnel_by_method_query, attempts.RETRY_FUNNEL_BY_METHOD_SQL),
    ("decline_streaks_by_customer", attempts.decline_streaks_by_customer_query, attempts.DECLINE_STREAKS_BY_CUSTOMER_SQL),
    ("legitimate_decline_rate_baseline", attempts.legitimate_decline_rate_baseline_query, attempts.LEGITIMATE_DECLINE_RATE_BASELINE_SQL),
    ("fraud_score_auc_by_method", attempts.fraud_score_auc_by_method_query, attempts.FRAUD_SCORE_AUC_BY_METHOD_SQL),
    ("monthly_revenue_reconciliation", reconciliation.monthly_revenue_reconciliation_query, reconciliation.MONTHLY_REVENUE_RECONCILIATION_SQL),
    ("orphan_payment_matches", reconciliation.orphan_payment_matches_query, reconciliation.ORPHAN_PAYMENT_MATCHES_SQL),
    ("landing_month_close", monthly_close.landing_month_close_query, monthly_close.LANDING_MONTH_CLOSE_SQL),
    ("customer_rfm_scores", customers.customer_rfm_scores_query, customers.CUSTOMER_RFM_SCORES_SQL),
    ("customer_return_after_decline", customers.customer_return_after_decline_query, customers.CUSTOMER_RETURN_AFTER_DECLINE_SQL),
    ("declined_orders_bought_again", customers.declined_orders_bought_again_query, customers.DECLINED_ORDERS_BOUGHT_AGAIN_SQL),
]

SORTED = {
    "declined_legitimate_report": ["uf", "forma_pagamento", "data_criacao"],
    "approved_fraud_report": ["uf", "forma_pagamento", "data_criacao"],
    "declined_legitimate_report_dedup": ["uf", "forma_pagamento", "data_criacao"],
    "sort_report": ["uf", "forma_pagamento", "data_criacao"],
    "landing_month_close": ["uf", "forma_pagamento", "data_criacao"],
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, tables, name, query, sql):
    df = query(spark, tables)
    got = rows_of(df)
    want = [norm(r) for r in duckdb_views(tables).execute(sql).fetchall()]
    assert collections.Counter(got) == collections.Counter(want)
    if name in SORTED:
        keys = [df.columns.index(k) for k in SORTED[name]]
        seq = [tuple(byte_key(row[i]) for i in keys) for row in got]
        assert seq == sorted(seq)
