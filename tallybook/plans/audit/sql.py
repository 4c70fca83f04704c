"""Reference DuckDB queries that define the expected audit results."""

from tallybook.plans.sales.sql import PARSED_ROWS
from tallybook.plans.sql_fragments import percentiles


def _table_quality_sql(
    table: str, foreign_key: str | None = None, parent_table: str | None = None
) -> str:
    rows_sql = f"(SELECT COLUMNS(lambda name: name <> 'loaded_at') FROM {table})"
    orphan_count_sql = f"(SELECT count({foreign_key}) FROM {table} ANTI JOIN {parent_table} USING ({foreign_key}))"
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count,
            count(*) - (SELECT count(*) FROM {rows_sql} WHERE COLUMNS(*) IS NOT NULL)
                AS incomplete_rows,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {rows_sql})) AS repeated_rows,
            {orphan_count_sql if parent_table else 0}::BIGINT AS orphan_rows
        FROM {table}
    """


SOURCE_QUALITY = f"""
    {_table_quality_sql("subscriptions", "plan_id", "subscription_plans")}
    UNION ALL {_table_quality_sql("customer_nodes", "region_id", "regions")}
    UNION ALL {_table_quality_sql("customer_transactions", "customer_id", "customer_nodes")}
    UNION ALL {_table_quality_sql("weekly_sales")}
"""

_ROWS_WITH_DELAY = f"""(
    SELECT table_name, loaded_at::DATE - last_date AS delay,
        loaded_at::DATE >= first_date AND delay <= 3653 AS plausible
    FROM (
        SELECT 'subscriptions', start_date, start_date, loaded_at FROM subscriptions
        UNION ALL
        SELECT 'customer_transactions', txn_date, txn_date, loaded_at FROM customer_transactions
        UNION ALL SELECT 'weekly_sales', parsed_date, parsed_date + 6, loaded_at FROM {PARSED_ROWS}
    ) AS periods(table_name, first_date, last_date, loaded_at)
    WHERE delay IS NOT NULL
)"""
_PLAUSIBLE_DELAYS = f"(SELECT * FROM {_ROWS_WITH_DELAY} WHERE plausible)"
_DELAY_PERCENTILES = (
    "('Median', 50), ('95th Percentile', 95), ('99th Percentile', 99), ('Maximum', 100)"
)

LOAD_DELAYS = f"""
    SELECT table_name, metric, value::INTEGER AS delay_days, implausible_rows
    FROM (
        SELECT table_name, count(*) FILTER (NOT plausible) AS implausible_rows
        FROM {_ROWS_WITH_DELAY} GROUP BY ALL
    )
    LEFT JOIN ({percentiles(_PLAUSIBLE_DELAYS, "table_name", "delay", _DELAY_PERCENTILES)}) USING (table_name)
"""
