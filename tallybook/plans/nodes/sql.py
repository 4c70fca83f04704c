"""Reference DuckDB SQL for each node query, explicitly enumerating every assignment and day."""

from tallybook.plans.ledger.sql import COMPLETE_TRANSACTIONS, MONTHLY_NET_AMOUNTS
from tallybook.plans.sql_fragments import percentiles, rounded_ratio

_CLOSED_ASSIGNMENTS = """(
    SELECT *, end_date - start_date AS days FROM customer_nodes WHERE end_date <> DATE '9999-12-31'
)"""

VALID_ASSIGNMENTS = """(
    SELECT DISTINCT * FROM customer_nodes WHERE COLUMNS(*) IS NOT NULL AND start_date <= end_date
)"""

_REGION_COUNTS = """(
    SELECT region_name, count(DISTINCT node_id) AS nodes,
        count(DISTINCT customer_id) AS unique_customers
    FROM customer_nodes JOIN regions USING (region_id) GROUP BY ALL
)"""

_DWELL_BY_REGION = f"""(
    SELECT region_name, sum(days) AS total_days FROM {_CLOSED_ASSIGNMENTS} JOIN regions USING (region_id)
    GROUP BY region_name, customer_id, node_id
)"""

NODE_COUNT = "SELECT count(DISTINCT node_id) AS unique_nodes FROM customer_nodes"

NODE_COUNT_BY_REGION = f"SELECT region_name, nodes FROM {_REGION_COUNTS}"

CUSTOMERS_BY_REGION = f"SELECT region_name, unique_customers FROM {_REGION_COUNTS}"

AVG_DWELL_DAYS = f"""
    SELECT {rounded_ratio("sum(days)", "count(DISTINCT (customer_id, node_id))", 0)}
        AS average_days_in_node
    FROM {_CLOSED_ASSIGNMENTS} WHERE days IS NOT NULL
"""

DWELL_PERCENTILES = percentiles(_DWELL_BY_REGION, "region_name", "total_days")

CUSTOMER_DAYS_BY_NODE = f"""
    SELECT region_id, node_id, count(*) AS intervals, sum(days)::BIGINT AS total_days
    FROM {_CLOSED_ASSIGNMENTS} GROUP BY ALL
"""

ASSIGNMENT_DURATION_HISTOGRAM = f"""
    SELECT if(edge = 7, 0, edge - 6) || '-' || edge AS bin, count(*) AS stays
    FROM {_CLOSED_ASSIGNMENTS} LEFT JOIN generate_series(7, 91, 7) AS edges(edge)
        ON days <= edge AND (edge = 7 OR days > edge - 7)
    GROUP BY ALL
"""

LATEST_ASSIGNMENTS = """
    SELECT DISTINCT ON (customer_id) * FROM customer_nodes
    WHERE customer_id IS NOT NULL AND start_date <= DATE '2020-12-31'
    ORDER BY start_date DESC, end_date DESC NULLS LAST, region_id DESC NULLS LAST,
        node_id DESC NULLS LAST
"""

OPEN_STAY_SHARE = f"""
    SELECT *, {rounded_ratio("100 * customers", "all_customers", 1)} AS percent_of_customers
    FROM (
        SELECT region_id, count(DISTINCT customer_id) AS customers,
            (SELECT count(DISTINCT customer_id) FROM customer_nodes) AS all_customers
        FROM customer_nodes WHERE end_date = DATE '9999-12-31' GROUP BY region_id
    )
"""

GAPS_AND_OVERLAPS = f"""
    SELECT *, if(start_date <= covered_until, 'overlap', 'gap') AS issue
    FROM (
        SELECT *, max(end_date) OVER (
            PARTITION BY customer_id ORDER BY start_date, end_date, region_id, node_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until
        FROM {VALID_ASSIGNMENTS}
    )
    WHERE start_date <= covered_until OR start_date > covered_until + 1
"""

MERGED_ASSIGNMENTS = f"""
    WITH stays AS {VALID_ASSIGNMENTS},
    openings AS (
        SELECT DISTINCT customer_id, region_id, node_id, start_date FROM stays AS this
        WHERE NOT EXISTS (
            SELECT 1 FROM stays
            WHERE customer_id = this.customer_id AND region_id = this.region_id
                AND node_id = this.node_id
                AND start_date < this.start_date AND end_date >= this.start_date - 1
        )
    )
    SELECT customer_id, region_id, node_id, openings.start_date, max(end_date) AS end_date,
        count(*) AS stays,
        (nullif(max(end_date), DATE '9999-12-31') - openings.start_date)::INTEGER AS days_in_node
    FROM stays ASOF JOIN openings USING (customer_id, region_id, node_id, start_date)
    GROUP BY customer_id, region_id, node_id, openings.start_date
"""

DAILY_OCCUPANCY = f"""
    SELECT region_id, node_id, on_date, count(DISTINCT customer_id) AS customers
    FROM (
        SELECT *, unnest(generate_series(
            start_date, least(end_date, DATE '2021-06-30'), INTERVAL 1 DAY))::DATE AS on_date
        FROM {VALID_ASSIGNMENTS}
    )
    GROUP BY ALL
"""

TRANSACTION_VOLUME = f"""
    SELECT holder.region_id, holder.node_id, last_day(txn_date) AS end_of_month,
        count(*) AS transaction_count,
        sum(if(is_deposit, txn_amount, 0))::BIGINT AS deposits,
        sum(if(is_deposit, 0, txn_amount))::BIGINT AS debits
    FROM (
        SELECT *, (
            SELECT max(struct_pack(start_date, region_id, node_id)) FROM {VALID_ASSIGNMENTS}
            WHERE customer_id = entry.customer_id AND txn_date BETWEEN start_date AND end_date
        ) AS holder
        FROM {COMPLETE_TRANSACTIONS} AS entry
    )
    GROUP BY ALL
"""

REGION_BALANCES = f"""
    SELECT end_of_month, holder.region_id, count(*) AS customers,
        sum(greatest(balance, 0))::BIGINT AS held, sum(least(balance, 0))::BIGINT AS overdrawn
    FROM (
        SELECT *, sum(net) OVER (PARTITION BY customer_id ORDER BY end_of_month) AS balance, (
            SELECT max(struct_pack(start_date, region_id)) FROM {VALID_ASSIGNMENTS}
            WHERE customer_id = months.customer_id AND end_of_month BETWEEN start_date AND end_date
        ) AS holder
        FROM {MONTHLY_NET_AMOUNTS} AS months
    )
    GROUP BY ALL
"""

REGION_TRANSITIONS = f"""
    SELECT last_day(start_date) AS end_of_month, from_region_id, region_id AS to_region_id,
        count(*) AS moves, count(DISTINCT customer_id) AS customers
    FROM (
        SELECT *, lag(region_id) OVER (
            PARTITION BY customer_id ORDER BY start_date, end_date, region_id, node_id
        ) AS from_region_id
        FROM {VALID_ASSIGNMENTS}
    )
    WHERE from_region_id <> region_id GROUP BY ALL
"""
