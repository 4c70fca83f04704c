"""DuckDB reference SQL for each batch job's stored output, computed over the full input."""

from tallybook.plans.ledger import sql as ledger
from tallybook.plans.nodes import sql as nodes
from tallybook.plans.sales import sql as sales
from tallybook.plans.subscriptions import sql as subs


def _build_summary_sql(**reports: tuple[str, str]) -> str:
    """Build the run summary query from each report's SQL and control total column."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report, count(*) AS row_count,"
        f" sum({control_column}::DECIMAL(32, 6))::DOUBLE AS control_total FROM ({query})"
        for name, (query, control_column) in reports.items()
    )


SUBSCRIPTION_REPORT_RUN = _build_summary_sql(
    sub_customer_journey=(subs.CUSTOMER_JOURNEY, "price"),
    sub_customer_count=(subs.CUSTOMER_COUNT, "customer_count"),
    sub_trial_starts_by_month=(subs.TRIAL_STARTS_BY_MONTH, "trial_starts"),
    sub_plan_events_after_year=(subs.PLAN_EVENTS_AFTER_YEAR, "count_of_events"),
    sub_churn_rate=(subs.CHURN_RATE, "churned_customers_percent"),
    sub_churn_after_trial=(subs.CHURN_AFTER_TRIAL, "percent_churn_after_trial"),
    sub_post_trial_plan_mix=(subs.POST_TRIAL_PLAN_MIX, "customer_percent"),
    sub_plan_mix_as_of=(subs.PLAN_MIX_AS_OF, "percent_of_customers"),
    sub_annual_starts_in_year=(subs.ANNUAL_STARTS_IN_YEAR, "annual_upgrade_customers"),
    sub_monthly_to_annual_upgrades=(
        subs.MONTHLY_TO_ANNUAL_UPGRADES,
        "annual_upgrade_customers",
    ),
    sub_avg_days_to_annual=(
        subs.AVG_DAYS_TO_ANNUAL,
        "average_days_from_trial_to_annual",
    ),
    sub_days_to_annual_histogram=(subs.DAYS_TO_ANNUAL_HISTOGRAM, "customer_count"),
    sub_downgrades=(subs.DOWNGRADES, "NULL"),
)

NODE_LEDGER_REPORT_RUN = _build_summary_sql(
    node_count=(nodes.NODE_COUNT, "unique_nodes"),
    node_count_by_region=(nodes.NODE_COUNT_BY_REGION, "nodes"),
    node_customers_by_region=(nodes.CUSTOMERS_BY_REGION, "unique_customers"),
    node_avg_dwell_days=(nodes.AVG_DWELL_DAYS, "average_days_in_node"),
    node_dwell_percentiles=(nodes.DWELL_PERCENTILES, "value"),
    txn_totals_by_type=(ledger.TOTALS_BY_TYPE, "transaction_count"),
    txn_avg_deposit_profile=(ledger.AVG_DEPOSIT_PROFILE, "avg_transactions"),
    txn_monthly_active_customers=(ledger.MONTHLY_ACTIVE_CUSTOMERS, "customers"),
    txn_monthly_closing_balance=(ledger.MONTHLY_CLOSING_BALANCE, "closing_balance"),
    txn_balance_growth_share=(
        ledger.BALANCE_GROWTH_SHARE,
        "percentage_of_customers_increasing_balance",
    ),
)

SALES_REPORT_RUN = _build_summary_sql(
    clean_weekly_sales=(sales.CLEAN_WEEKLY_SALES, "transactions"),
    sales_week_day_names=(sales.WEEK_DAY_NAMES, "NULL"),
    sales_rows_by_year=(sales.ROWS_BY_YEAR, "transcations_count"),
    sales_by_region_month=(sales.SALES_BY_REGION_MONTH, "total_sales_amount"),
    sales_rows_by_platform=(sales.ROWS_BY_PLATFORM, "transactions_count_for_platform"),
    sales_platform_share_by_month=(
        sales.PLATFORM_SHARE_BY_MONTH,
        "shopify_sales_percentage",
    ),
    sales_demographic_share_by_year=(
        sales.DEMOGRAPHIC_SHARE_BY_YEAR,
        "unknown_percentage",
    ),
    sales_retail_segment_contribution=(
        sales.RETAIL_SEGMENT_CONTRIBUTION,
        "retail_sales_contribution_pct",
    ),
    sales_avg_transaction_size=(sales.AVG_TRANSACTION_SIZE, "transaction_size"),
)

CLEAN_SALES_TABLE = sales.CLEAN_WEEKLY_SALES

CLEAN_SALES_TABLE_BY_YEAR = sales.CLEAN_WEEKLY_SALES

SCREENED_TRANSACTIONS = """
    SELECT customer_id, txn_date, coalesce(proper, txn_type) AS txn_type, txn_amount,
        CASE
            WHEN customer_id IS NULL OR txn_date IS NULL OR txn_type IS NULL OR txn_amount IS NULL
                THEN 'missing_value'
            WHEN proper IS NULL THEN 'unknown_type'
            WHEN txn_amount <= 0 THEN 'bad_amount'
            WHEN customer_id IN (SELECT customer_id FROM customer_nodes) THEN 'accepted'
            ELSE 'unknown_customer'
        END AS status
    FROM customer_transactions
    LEFT JOIN (VALUES ('deposit'), ('purchase'), ('withdrawal')) AS types(proper)
        ON proper = translate(
            trim(txn_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )
"""

RESTATED_SALES = f"""
    SELECT week_date, region, platform, segment, customer_type, final.transactions, final.sales,
        CASE WHEN original IS NULL THEN 'inserted'
            WHEN original IS DISTINCT FROM final THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM (
        SELECT parsed_date AS week_date, region, platform, segment, customer_type,
            arg_max(figures, version) AS final,
            arg_max(figures, version) FILTER (loaded_at IS NULL OR loaded_at < DATE '2021-01-01')
                AS original
        FROM (
            SELECT *, struct_pack(transactions, sales) AS figures, row_number() OVER (
                ORDER BY loaded_at NULLS FIRST, sales NULLS FIRST, transactions NULLS FIRST
            ) AS version
            FROM {sales.PARSED_ROWS} WHERE parsed_date IS NOT NULL
        )
        GROUP BY ALL
    )
"""

RESTATED_BALANCES = f"""
    SELECT customer_id, end_of_month, sum(net) OVER so_far::BIGINT AS closing_balance,
        if(early_rows > 0, sum(early_net) OVER so_far, NULL)::BIGINT AS previous_balance,
        CASE WHEN early_rows = 0 THEN 'inserted'
            WHEN closing_balance IS DISTINCT FROM previous_balance THEN 'updated'
            ELSE 'unchanged' END AS outcome
    FROM (
        SELECT customer_id, last_day(txn_date) AS end_of_month, sum(signed_amount) AS net,
            sum(signed_amount) FILTER (is_early) AS early_net,
            count(*) FILTER (is_early) AS early_rows
        FROM (
            SELECT *, loaded_at IS NULL OR loaded_at < DATE '2021-04-01' AS is_early
            FROM {ledger.SIGNED_TRANSACTIONS}
        )
        GROUP BY ALL
    )
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY end_of_month NULLS FIRST)
"""

PLAN_HISTORY = f"""
    SELECT customer_id, start_date AS valid_from,
        coalesce(next_date - 1, DATE '9999-12-31') AS valid_to, plan_id
    FROM {subs.PLAN_CHANGES}
"""

CLOSED_LEDGER = f"""
    WITH marked AS (
        SELECT *, (customer_id IS NOT NULL AND txn_date <= DATE '2020-12-31') IS TRUE AS closed
        FROM {ledger.SIGNED_TRANSACTIONS}
    )
    SELECT customer_id, txn_date, txn_type, txn_amount, 'transaction' AS entry_kind,
        1::BIGINT AS source_rows
    FROM marked WHERE NOT closed
    UNION ALL
    SELECT customer_id, DATE '2020-12-31', 'deposit', sum(signed_amount)::BIGINT, 'brought_forward',
        count(*)
    FROM marked WHERE closed GROUP BY customer_id
"""

REPAIRED_STAYS = f"""
    WITH kept AS (
        SELECT * EXCLUDE (end_date), min(end_date) AS end_date FROM {nodes.VALID_ASSIGNMENTS} GROUP BY ALL
    ), stretches AS (
        SELECT *,
            lead(first_day) OVER (PARTITION BY customer_id ORDER BY first_day) - 1 AS final_day
        FROM (
            SELECT customer_id, start_date AS first_day FROM kept
            UNION SELECT customer_id, end_date + 1 FROM kept
        )
        QUALIFY final_day IS NOT NULL
    ), held AS (
        SELECT stretches.*, region_id, node_id
        FROM stretches LEFT JOIN kept
            ON kept.customer_id = stretches.customer_id
            AND first_day BETWEEN start_date AND end_date
        QUALIFY row_number() OVER (
            PARTITION BY stretches.customer_id, first_day
            ORDER BY start_date DESC, region_id DESC, node_id DESC
        ) = 1
    )
    SELECT customer_id, min(first_day) AS valid_from, max(final_day) AS valid_to, region_id, node_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY first_day)
            - row_number() OVER (PARTITION BY customer_id, region_id, node_id ORDER BY first_day)
            AS run
        FROM held
    )
    GROUP BY customer_id, region_id, node_id, run
"""
