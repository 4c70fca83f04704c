"""DuckDB reference queries for each stream's expected output after all input is processed."""

from tallybook.plans.ledger.sql import MONTHLY_CLOSING_BALANCE
from tallybook.plans.sales.sql import CLEAN_WEEKLY_SALES
from tallybook.plans.subscriptions.sql import COMPLETE_SUBSCRIPTIONS

CLEAN_SALES = CLEAN_WEEKLY_SALES

CLOSING_BALANCES = MONTHLY_CLOSING_BALANCE

DAILY_TOTALS = """
    SELECT txn_date, txn_type, count(*) AS transaction_count,
        sum(txn_amount)::BIGINT AS total_amount,
        count(*) - count(DISTINCT (customer_id, txn_amount)) AS suspected_repeats
    FROM customer_transactions WHERE loaded_at::DATE - txn_date BETWEEN 0 AND 7 GROUP BY ALL
"""

CURRENT_PLANS = f"""
    SELECT customer_id, plan_id, plan_name, start_date,
        min(start_date) OVER customer AS first_start_date,
        bool_or(plan_id = 4) OVER customer AS ever_churned
    FROM {COMPLETE_SUBSCRIPTIONS} LEFT JOIN subscription_plans USING (plan_id)
    WINDOW customer AS (PARTITION BY customer_id)
    QUALIFY row_number() OVER (customer ORDER BY start_date DESC, plan_id DESC) = 1
"""

TRIAL_CONVERSIONS = f"""
    SELECT DISTINCT ON (trial.customer_id, trial.start_date)
        trial.customer_id, trial.start_date AS trial_start,
        paid.start_date AS converted_on, paid.plan_id AS paid_plan_id
    FROM {COMPLETE_SUBSCRIPTIONS} AS trial LEFT JOIN {COMPLETE_SUBSCRIPTIONS} AS paid
        ON paid.customer_id = trial.customer_id AND paid.plan_id IN (1, 2, 3)
        AND paid.start_date - trial.start_date BETWEEN 0 AND 30
    WHERE trial.plan_id = 0
    ORDER BY paid.start_date, paid.plan_id DESC
"""
