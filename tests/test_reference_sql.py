"""Each query against its DuckDB reference SQL over the same tables."""

import pytest

from tests.compare import assert_same, duck
from tillroll import catalog as C
from tillroll.operators import audit as A
from tillroll.operators import baskets as K
from tillroll.operators import buyers as B
from tillroll.operators import dimensions as D
from tillroll.operators import marts as M
from tillroll.operators import orders as O
from tillroll.operators import raw as R
from tillroll.operators import transactions as T

CASES = {
    "valid_invoice_dates": (C.valid_invoice_dates, T.VALID_INVOICE_DATES_SQL),
    "coerce_fields": (C.coerce_fields, T.COERCE_FIELDS_SQL),
    "split_stock_code": (C.split_stock_code, T.SPLIT_STOCK_CODE_SQL),
    "rejected_transactions": (C.rejected_transactions, T.REJECTED_TRANSACTIONS_SQL),
    "stock_code_variants": (C.stock_code_variants, T.STOCK_CODE_VARIANTS_SQL),
    "dedup_events": (C.dedup_events, R.DEDUP_EVENTS_SQL),
    "interval_filter": (C.interval_filter, R.INTERVAL_FILTER_SQL),
    "interval_count": (C.interval_count, R.INTERVAL_COUNT_SQL),
    "invoice_lookup": (C.invoice_lookup, R.INVOICE_LOOKUP_SQL),
    "purchase_filter": (C.purchase_filter, R.PURCHASE_FILTER_SQL),
    "event_id_collisions": (C.event_id_collisions, R.EVENT_ID_COLLISIONS_SQL),
    "order_info": (C.order_info, O.ORDER_INFO_SQL),
    "completed_invoice_lines": (C.completed_invoice_lines, O.COMPLETED_INVOICE_LINES_SQL),
    "order_detail": (C.order_detail, O.ORDER_DETAIL_SQL),
    "cascade_delete_details": (C.cascade_delete_details, O.CASCADE_DELETE_DETAILS_SQL),
    "order_totals": (C.order_totals, O.ORDER_TOTALS_SQL),
    "orphan_order_lines": (C.orphan_order_lines, O.ORPHAN_ORDER_LINES_SQL),
    "duplicate_headers": (C.duplicate_headers, O.DUPLICATE_HEADERS_SQL),
    "incomplete_invoices": (C.incomplete_invoices, O.INCOMPLETE_INVOICES_SQL),
    "late_lines": (C.late_lines, O.LATE_LINES_SQL),
    "dim_customer": (C.dim_customer, D.DIM_CUSTOMER_SQL),
    "dim_customer_max": (C.dim_customer_max, D.DIM_CUSTOMER_MAX_SQL),
    "dim_product": (C.dim_product, D.DIM_PRODUCT_SQL),
    "dim_product_max": (C.dim_product_max, D.DIM_PRODUCT_MAX_SQL),
    "customer_country_conflicts": (C.customer_country_conflicts, D.CUSTOMER_COUNTRY_CONFLICTS_SQL),
    "product_latest_price": (C.product_latest_price, D.PRODUCT_LATEST_PRICE_SQL),
    "dim_incremental_merge": (C.dim_incremental_merge, D.DIM_INCREMENTAL_MERGE_SQL),
    "product_dim_merge": (C.product_dim_merge, D.PRODUCT_DIM_MERGE_SQL),
    "mart_base": (C.mart_base, M.MART_BASE_SQL),
    "product_enrich": (C.product_enrich, M.PRODUCT_ENRICH_SQL),
    "customer_enrich": (C.customer_enrich, M.CUSTOMER_ENRICH_SQL),
    "mart_daily_orders": (C.mart_daily_orders, M.MART_DAILY_ORDERS_SQL),
    "mart_product_sales": (C.mart_product_sales, M.MART_PRODUCT_SALES_SQL),
    "customer_days": (C.customer_days, M.CUSTOMER_DAYS_SQL),
    "mart_customer_repeat": (C.mart_customer_repeat, M.MART_CUSTOMER_REPEAT_SQL),
    "customer_repeat_cumulative": (C.customer_repeat_cumulative, M.CUSTOMER_REPEAT_CUMULATIVE_SQL),
    "customer_product_repeat": (C.customer_product_repeat, M.CUSTOMER_PRODUCT_REPEAT_SQL),
    "daily_country_sales": (C.daily_country_sales, B.DAILY_COUNTRY_SALES_SQL),
    "customer_cohort_retention": (C.customer_cohort_retention, B.CUSTOMER_COHORT_RETENTION_SQL),
    "cancel_order_match": (C.cancel_order_match, B.CANCEL_ORDER_MATCH_SQL),
    "product_pairs": (C.product_pairs, K.PRODUCT_PAIRS_SQL),
    "order_tables_rebuild": (C.order_tables_rebuild, O.ORDER_TABLES_REBUILD_SQL),
    "peak_hours": (C.peak_hours, M.PEAK_HOURS_SQL),
    "stored_tables_audit": (C.stored_tables_audit, A.STORED_TABLES_AUDIT_SQL),
    "mart_reconciliation": (C.mart_reconciliation, M.MART_RECONCILIATION_SQL),
}

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    import os

    from tests.conftest import data_root
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    fn, sql = CASES[name]
    assert_same(fn(spark, folder), duck(folder), sql)
