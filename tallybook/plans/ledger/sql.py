"""Reference DuckDB SQL for each ledger query, explicitly enumerating every row and day."""

from tallybook.plans.sql_fragments import month_ends, percentiles, rounded_ratio

SIGNED_TRANSACTIONS = """(
    SELECT *, txn_type IS NOT DISTINCT FROM 'deposit' AS is_deposit,
        if(is_deposit, txn_amount, -txn_amount) AS signed_amount
    FROM customer_transactions
)"""

COMPLETE_TRANSACTIONS = f"""(
    SELECT * FROM {SIGNED_TRANSACTIONS}
    WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_amount IS NOT NULL
)"""

_FIRST_TXN_DATES = f"""(
    SELECT customer_id, min(txn_date) AS first_day FROM {COMPLETE_TRANSACTIONS} GROUP BY ALL
)"""

MONTHLY_NET_AMOUNTS = f"""(
    SELECT customer_id, end_of_month, coalesce(sum(signed_amount), 0) AS net
    FROM (SELECT customer_id, {month_ends("first_day")} AS end_of_month FROM {_FIRST_TXN_DATES})
    LEFT JOIN (SELECT *, last_day(txn_date) AS end_of_month FROM {COMPLETE_TRANSACTIONS})
        USING (customer_id, end_of_month)
    GROUP BY ALL
)"""

TOTALS_BY_TYPE = """
    SELECT txn_type, sum(txn_amount)::BIGINT AS total_amount, count(*) AS transaction_count
    FROM customer_transactions GROUP BY ALL
"""

AVG_DEPOSIT_PROFILE = f"""
    SELECT {rounded_ratio("sum(mean_units)", "10000 * count(mean_units)", 2)} AS avg_deposit_amount,
        {rounded_ratio("sum(deposits)", "count(*)", 0)} AS avg_transactions
    FROM (
        SELECT {rounded_ratio("10000 * sum(txn_amount)", "count(txn_amount)", 0)} AS mean_units,
            count(*) AS deposits
        FROM {SIGNED_TRANSACTIONS} WHERE is_deposit GROUP BY customer_id
    )
"""

MONTHLY_ACTIVE_CUSTOMERS = """
    SELECT month, count(customer_id) AS customers
    FROM (
        SELECT customer_id, date_trunc('month', txn_date)::DATE::VARCHAR AS month,
            count(txn_type) AS typed, count(*) FILTER (txn_type = 'deposit') AS deposits
        FROM customer_transactions GROUP BY ALL
    )
    WHERE deposits >= 2 AND typed = deposits + 1 GROUP BY ALL
"""

MONTHLY_CLOSING_BALANCE = f"""
    SELECT DISTINCT customer_id, last_day(txn_date) AS end_of_month,
        sum(signed_amount) OVER months::BIGINT AS closing_balance
    FROM {SIGNED_TRANSACTIONS}
    WINDOW months AS (PARTITION BY customer_id ORDER BY last_day(txn_date) NULLS FIRST)
"""

CONSECUTIVE_BALANCES = f"""
    WITH balances AS ({MONTHLY_CLOSING_BALANCE})
    SELECT this.*, later.end_of_month AS next_end_of_month,
        later.closing_balance AS next_closing_balance
    FROM balances AS this ASOF JOIN balances AS later
        ON this.customer_id = later.customer_id AND this.end_of_month < later.end_of_month
"""

BALANCE_GROWTH_SHARE = f"""
    SELECT {rounded_ratio("grown", "pairs", 4)} AS percentage_of_customers_increasing_balance
    FROM (
        SELECT count(*) AS pairs, count(*) FILTER (
            closing_balance > 0
            AND 100 * next_closing_balance::HUGEINT > 105 * closing_balance::HUGEINT
        ) AS grown
        FROM ({CONSECUTIVE_BALANCES}) WHERE closing_balance <> 0
    )
"""

AMOUNT_PERCENTILES = percentiles("customer_transactions", "txn_type", "txn_amount")

DEPOSIT_SHARES = f"""
    SELECT customer_id, sum(txn_amount)::BIGINT AS total_amount,
        100 * sum(txn_amount) / nullif(sum(sum(txn_amount)) OVER (), 0) AS share_pct
    FROM {SIGNED_TRANSACTIONS} WHERE is_deposit GROUP BY customer_id
"""

RUNNING_BALANCE = f"""
    SELECT customer_id, row_number() OVER account AS txn_number, txn_date, signed_amount,
        sum(signed_amount) OVER account::BIGINT AS balance
    FROM {SIGNED_TRANSACTIONS}
    WINDOW account AS (
        PARTITION BY customer_id
        ORDER BY txn_date NULLS FIRST, loaded_at NULLS FIRST, signed_amount DESC NULLS LAST
        ROWS UNBOUNDED PRECEDING
    )
"""

MONTHLY_STATEMENT = f"""
    WITH calendar AS (
        SELECT customer_id, unnest(generate_series(
            date_trunc('month', first_day), DATE '2021-06-30', INTERVAL 1 DAY))::DATE AS txn_date
        FROM {_FIRST_TXN_DATES}
    ),
    days AS (
        SELECT customer_id, txn_date,
            coalesce(sum(txn_amount) FILTER (is_deposit), 0) AS paid_in,
            coalesce(sum(txn_amount) FILTER (NOT is_deposit), 0) AS paid_out,
            sum(paid_in - paid_out) OVER (PARTITION BY customer_id ORDER BY txn_date) AS balance
        FROM calendar LEFT JOIN {COMPLETE_TRANSACTIONS} USING (customer_id, txn_date)
        GROUP BY customer_id, txn_date
    )
    SELECT customer_id, last_day(txn_date) AS end_of_month,
        arg_min((balance - paid_in + paid_out)::BIGINT, txn_date) AS opening_balance,
        sum(paid_in)::BIGINT AS deposits, sum(paid_out)::BIGINT AS debits,
        arg_max(balance::BIGINT, txn_date) AS closing_balance,
        min(balance)::BIGINT AS lowest_balance, max(balance)::BIGINT AS highest_balance,
        {rounded_ratio("sum(balance)", "count(*)", 2)} AS average_balance
    FROM days GROUP BY 1, 2
"""

OVERDRAFT_PERIODS = f"""
    WITH days AS (
        SELECT customer_id, txn_date, sum(signed_amount) AS net,
            sum(net) OVER (PARTITION BY customer_id ORDER BY txn_date) AS balance
        FROM {COMPLETE_TRANSACTIONS} GROUP BY customer_id, txn_date
    )
    SELECT red.customer_id, min(red.txn_date) AS start_date, recovery.txn_date - 1 AS end_date,
        (recovery.txn_date - min(red.txn_date))::INTEGER AS overdrawn_days,
        min(red.balance)::BIGINT AS lowest_balance
    FROM (SELECT * FROM days WHERE balance < 0) AS red
    ASOF LEFT JOIN (SELECT * FROM days WHERE balance >= 0) AS recovery
        ON red.customer_id = recovery.customer_id AND red.txn_date < recovery.txn_date
    GROUP BY red.customer_id, recovery.txn_date
"""

COMPOUND_INTEREST = f"""
    WITH RECURSIVE months AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY end_of_month) AS step
        FROM {MONTHLY_NET_AMOUNTS}
    ),
    bases(customer_id, step, end_of_month, base) AS (
        SELECT customer_id, step, end_of_month, net FROM months WHERE step = 1
        UNION ALL
        SELECT months.customer_id, months.step, months.end_of_month,
            base + greatest(base, 0) // 200 + net
        FROM bases JOIN months
            ON months.customer_id = bases.customer_id AND months.step = bases.step + 1
    )
    SELECT customer_id, end_of_month, (greatest(base, 0) // 200)::BIGINT AS interest,
        (base + interest)::BIGINT AS balance_with_interest
    FROM bases
"""

SECOND_TRANSACTIONS = """
    SELECT customer_id, txn_date, txn_type, txn_amount
    FROM customer_transactions WHERE customer_id IS NOT NULL
    QUALIFY 2 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY txn_date NULLS FIRST, loaded_at NULLS FIRST, txn_amount NULLS FIRST,
            txn_type NULLS FIRST
    )
"""

HEAVY_ACCOUNTS = """
    SELECT end_of_month,
        row_number() OVER (PARTITION BY end_of_month ORDER BY n DESC, customer_id)::INTEGER
            AS place,
        customer_id, n AS estimated_transactions,
        sum(n) OVER (PARTITION BY end_of_month)::BIGINT AS month_transactions
    FROM (
        SELECT last_day(txn_date) AS end_of_month, customer_id, count(*) AS n
        FROM customer_transactions
        WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL
    )
    QUALIFY place <= 10
"""

CUSTOMER_RFM_SCORES = f"""
    SELECT * EXCLUDE (n),
        (1 + 5 * (rank() OVER (ORDER BY last_txn_date) - 1) // n)::INTEGER AS recency_score,
        (1 + 5 * (rank() OVER (ORDER BY transaction_count) - 1) // n)::INTEGER AS frequency_score,
        (1 + 5 * (rank() OVER (ORDER BY deposits) - 1) // n)::INTEGER AS deposit_score
    FROM (
        SELECT customer_id, max(txn_date) AS last_txn_date, count(*) AS transaction_count,
            sum(if(is_deposit, txn_amount, 0))::BIGINT AS deposits, count(*) OVER () AS n
        FROM {COMPLETE_TRANSACTIONS} GROUP BY customer_id
    )
"""

DEBIT_SPIKES = f"""
    WITH days AS (
        SELECT customer_id, txn_date, sum(txn_amount) AS spent
        FROM {COMPLETE_TRANSACTIONS} WHERE NOT is_deposit GROUP BY ALL
    )
    SELECT customer_id, today.txn_date, today.spent::BIGINT AS day_debits,
        count(*) AS prior_days, sum(past.spent)::BIGINT AS prior_debits
    FROM days AS today JOIN days AS past USING (customer_id)
    WHERE today.txn_date - past.txn_date BETWEEN 1 AND 30
    GROUP BY customer_id, today.txn_date, today.spent
    HAVING prior_days >= 3 AND prior_debits > 0 AND today.spent * prior_days > 5 * sum(past.spent)
"""

DORMANT_ACCOUNTS = f"""
    SELECT customer_id, max(txn_date) AS last_txn_date,
        (DATE '2021-06-30' - last_txn_date)::INTEGER AS silent_days,
        sum(signed_amount)::BIGINT AS balance
    FROM {COMPLETE_TRANSACTIONS} WHERE txn_date <= DATE '2021-06-30'
    GROUP BY customer_id HAVING silent_days >= 90
"""

FUNDS_AGING = f"""
    WITH days AS (
        SELECT customer_id, signed_amount > 0 AS incoming, txn_date, sum(abs(txn_amount)) AS cents
        FROM {COMPLETE_TRANSACTIONS} WHERE signed_amount <> 0 GROUP BY ALL
        UNION ALL
        SELECT customer_id, sum(signed_amount) < 0, NULL, abs(sum(signed_amount))
        FROM {COMPLETE_TRANSACTIONS} GROUP BY customer_id
    ), lots AS (
        SELECT *, sum(cents) OVER (PARTITION BY customer_id, incoming ORDER BY txn_date NULLS LAST)
            AS through
        FROM days
    )
    SELECT customer_id, i.txn_date AS in_date, o.txn_date AS out_date,
        (least(i.through, o.through) - greatest(i.through - i.cents, o.through - o.cents))::BIGINT
            AS amount,
        (out_date - in_date)::INTEGER AS days_held
    FROM lots AS i JOIN lots AS o USING (customer_id)
    WHERE i.incoming AND NOT o.incoming AND amount > 0
"""
