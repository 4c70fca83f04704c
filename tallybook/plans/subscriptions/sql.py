"""DuckDB reference SQL for the subscription queries, with all rows and pairs expanded."""

from tallybook.plans.sql_fragments import month_ends, rounded_ratio

COMPLETE_SUBSCRIPTIONS = """(
    SELECT customer_id, plan_id, start_date FROM subscriptions
    WHERE customer_id IS NOT NULL AND plan_id IS NOT NULL AND start_date IS NOT NULL
)"""

_DAILY_PLANS = f"""(
    SELECT DISTINCT ON (customer_id, start_date) * FROM {COMPLETE_SUBSCRIPTIONS} ORDER BY plan_id DESC
)"""

PLAN_CHANGES = f"""(
    SELECT *, lead(plan_id) OVER history AS next_plan_id, lead(start_date) OVER history AS next_date
    FROM (
        SELECT * FROM {_DAILY_PLANS}
        QUALIFY plan_id IS DISTINCT FROM
            lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date)
    )
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date)
)"""

_MONTH_END_PLANS = f"""(
    SELECT months.customer_id, end_of_month, first_day, plan_id
    FROM (
        SELECT *, {month_ends("first_day")} AS end_of_month
        FROM (SELECT customer_id, min(start_date) AS first_day FROM {_DAILY_PLANS} GROUP BY ALL)
    ) AS months
    ASOF JOIN {_DAILY_PLANS} AS days
        ON months.customer_id = days.customer_id AND end_of_month >= start_date
)"""

_KNOWN_PLAN_HISTORIES = """(
    SELECT customer_id, list(plan_name ORDER BY start_date NULLS FIRST, plan_id) AS plan_names
    FROM subscriptions JOIN subscription_plans USING (plan_id)
    GROUP BY ALL
)"""

CUSTOMER_JOURNEY = """
    SELECT customer_id, plan_name, price, start_date
    FROM subscriptions JOIN subscription_plans USING (plan_id)
"""

CUSTOMER_COUNT = (
    "SELECT count(DISTINCT customer_id) AS customer_count FROM subscriptions"
)

TRIAL_STARTS_BY_MONTH = """
    SELECT date_trunc('month', start_date)::DATE::VARCHAR AS month,
        count(customer_id) AS trial_starts
    FROM subscriptions WHERE plan_id = 0 GROUP BY ALL
"""

PLAN_EVENTS_AFTER_YEAR = """
    SELECT plan_name, count(*) AS count_of_events
    FROM subscriptions JOIN subscription_plans USING (plan_id)
    WHERE start_date >= DATE '2021-01-01' GROUP BY ALL
"""

CHURN_RATE = f"""
    SELECT customer_count,
        {rounded_ratio("100 * churners", "customer_count", 1)} AS churned_customers_percent
    FROM (
        SELECT count(DISTINCT customer_id) AS customer_count,
            count(DISTINCT customer_id) FILTER (plan_id = 4) AS churners
        FROM subscriptions
    )
"""

CHURN_AFTER_TRIAL = f"""
    SELECT churners AS churned_after_trial_customers,
        {rounded_ratio("100 * churners", "everyone", 0)} AS percent_churn_after_trial
    FROM (
        SELECT count(customer_id) AS churners, ({CUSTOMER_COUNT}) AS everyone
        FROM {_KNOWN_PLAN_HISTORIES} WHERE plan_names[2] = 'churn'
    )
"""

POST_TRIAL_PLAN_MIX = f"""
    SELECT plan_names[2] AS plan_name, count(customer_id) AS customer_count,
        {rounded_ratio("100 * count(customer_id)", "max(everyone)", 1)} AS customer_percent
    FROM (SELECT *, count(customer_id) OVER () AS everyone FROM {_KNOWN_PLAN_HISTORIES})
    WHERE len(plan_names) >= 2 GROUP BY 1
"""

PLAN_MIX_AS_OF = f"""
    SELECT plan_name, count(customer_id) AS customer_count,
        {rounded_ratio("100 * count(customer_id)", "max(everyone)", 1)} AS percent_of_customers
    FROM (
        SELECT customer_id, count(customer_id) OVER () AS everyone,
            list(plan_id ORDER BY start_date, plan_id NULLS FIRST)[-1] AS plan_id
        FROM subscriptions WHERE start_date <= DATE '2020-12-31' GROUP BY customer_id
    )
    JOIN subscription_plans USING (plan_id) GROUP BY 1
"""

ANNUAL_STARTS_IN_YEAR = f"""
    SELECT count(customer_id) AS annual_upgrade_customers
    FROM ({CUSTOMER_JOURNEY}) WHERE plan_name = 'pro annual' AND year(start_date) = 2020
"""

MONTHLY_TO_ANNUAL_UPGRADES = """
    SELECT count(DISTINCT customer_id) AS annual_upgrade_customers
    FROM subscriptions AS later
    WHERE plan_id = 3 AND year(start_date) = 2020 AND EXISTS (
        SELECT 1 FROM subscriptions
        WHERE customer_id = later.customer_id AND plan_id IN (1, 2)
            AND start_date < later.start_date
    )
"""

TRIAL_TO_ANNUAL_GAPS = """
    SELECT customer_id, a.start_date AS first_date, b.start_date AS then_date,
        (b.start_date - a.start_date)::INTEGER AS gap_days
    FROM subscriptions AS a JOIN subscriptions AS b USING (customer_id)
    WHERE a.plan_id = 0 AND b.plan_id = 3
"""

AVG_DAYS_TO_ANNUAL = f"""
    SELECT {rounded_ratio("sum(gap_days)", "count(gap_days)", 0)} AS average_days_from_trial_to_annual
    FROM ({TRIAL_TO_ANNUAL_GAPS})
"""

DAYS_TO_ANNUAL_HISTOGRAM = f"""
    SELECT if(edge = 30, 0, edge - 29) || '-' || edge AS bin, count(*) AS customer_count
    FROM ({TRIAL_TO_ANNUAL_GAPS})
    LEFT JOIN generate_series(30, 360, 30) AS edges(edge)
        ON gap_days <= edge AND (edge = 30 OR gap_days > edge - 30)
    GROUP BY ALL
"""

DOWNGRADES = """
    SELECT customer_id, a.start_date AS pro_monthly_start, b.start_date AS basic_monthly_start
    FROM subscriptions AS a JOIN subscriptions AS b USING (customer_id)
    WHERE a.plan_id = 2 AND b.plan_id = 1
        AND a.start_date < b.start_date AND year(b.start_date) = 2020
"""

SAME_MONTH_TRIAL_CHURN = """
    SELECT month, count(customer_id) AS customers
    FROM (
        SELECT customer_id, date_trunc('month', start_date)::DATE::VARCHAR AS month,
            list(plan_id) AS plans
        FROM subscriptions GROUP BY ALL
    )
    WHERE list_has_all(plans, [0, 4]) AND NOT list_has_any(plans, [1, 2, 3])
    GROUP BY ALL
"""

PLAN_TRANSITIONS = f"""
    SELECT from_plan_id, to_plan_id, moves, customers,
        {rounded_ratio("100 * moves", "moves_out", 1)} AS share_pct,
        {rounded_ratio("days", "moves", 1)} AS avg_days
    FROM (
        SELECT plan_id AS from_plan_id, next_plan_id AS to_plan_id, count(*) AS moves,
            count(DISTINCT customer_id) AS customers, sum(next_date - start_date) AS days,
            sum(count(*)) OVER (PARTITION BY plan_id) AS moves_out
        FROM {PLAN_CHANGES} WHERE next_plan_id IS NOT NULL GROUP BY plan_id, next_plan_id
    )
"""

JOURNEY_PATHS = f"""
    SELECT path, count(*) AS customer_count, {rounded_ratio("sum(days)", "count(*)", 1)} AS avg_days
    FROM (
        SELECT string_agg(plan_id, '>' ORDER BY start_date) AS path,
            max(start_date) - min(start_date) AS days
        FROM {PLAN_CHANGES} GROUP BY customer_id
    )
    GROUP BY path
"""

PLAN_MIX_BY_MONTH = f"""
    SELECT end_of_month, plan_id, plan_name, customer_count,
        {rounded_ratio("100 * customer_count", "everyone", 1)} AS percent_of_customers
    FROM (
        SELECT end_of_month, plan_id, count(*) AS customer_count,
            sum(count(*)) OVER (PARTITION BY end_of_month) AS everyone
        FROM {_MONTH_END_PLANS} GROUP BY end_of_month, plan_id
    )
    LEFT JOIN subscription_plans USING (plan_id)
"""

COHORT_RETENTION = f"""
    SELECT *, {rounded_ratio("100 * paying_customers", "cohort_size", 1)} AS retention_pct
    FROM (
        SELECT date_trunc('month', first_day)::DATE AS cohort_month,
            date_diff('month', first_day, end_of_month)::INTEGER AS months_since,
            count(*) AS cohort_size, count(*) FILTER (plan_id IN (1, 2, 3)) AS paying_customers
        FROM {_MONTH_END_PLANS} GROUP BY ALL
    )
"""

CHURN_SURVIVAL = f"""
    WITH observed AS (SELECT * FROM {_DAILY_PLANS} WHERE start_date <= DATE '2021-06-30'),
    entries AS (
        SELECT customer_id, min(start_date) AS paid_from,
            arg_min(plan_id, start_date) AS first_plan_id
        FROM observed WHERE plan_id IN (1, 2, 3) GROUP BY ALL
    ),
    lifetimes AS (
        SELECT first_plan_id, count(start_date) > 0 AS did_churn,
            (coalesce(min(start_date), DATE '2021-06-30') - paid_from)::INTEGER AS days
        FROM entries LEFT JOIN observed
            ON observed.customer_id = entries.customer_id AND plan_id = 4 AND start_date > paid_from
        GROUP BY entries.customer_id, first_plan_id, paid_from
    ),
    steps AS (
        SELECT first_plan_id, days AS duration_days, count(*) AS churned
        FROM lifetimes WHERE did_churn GROUP BY ALL
    )
    SELECT first_plan_id, duration_days, at_risk, churned,
        product(1 - churned / at_risk) OVER (PARTITION BY first_plan_id ORDER BY duration_days)
            AS survival
    FROM (
        SELECT steps.*, count(*) AS at_risk
        FROM steps JOIN lifetimes USING (first_plan_id) WHERE days >= duration_days GROUP BY ALL
    )
"""

PLAN_MIX_PROJECTION = f"""
    WITH RECURSIVE held AS (
        SELECT *, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY end_of_month) AS next_id
        FROM {_MONTH_END_PLANS}
    ),
    chances AS (
        SELECT plan_id, next_id, count(*) / sum(count(*)) OVER (PARTITION BY plan_id) AS chance
        FROM held WHERE next_id IS NOT NULL GROUP BY plan_id, next_id
        UNION ALL
        SELECT plan_id, plan_id, if(count(next_id) = 0, 1, 0) FROM held GROUP BY plan_id
    ),
    projection(months_ahead, plan_id, expected_customers) AS (
        SELECT 0, plan_id, (count(*) FILTER (end_of_month = DATE '2021-06-30'))::DOUBLE
        FROM held GROUP BY plan_id
        UNION ALL
        SELECT months_ahead + 1, next_id, sum(expected_customers * chance)
        FROM projection JOIN chances USING (plan_id) WHERE months_ahead < 24 GROUP BY 1, 2
    )
    SELECT * FROM projection WHERE months_ahead > 0
"""

REVENUE_MOVEMENTS = f"""
    WITH valued AS (
        SELECT customer_id, end_of_month,
            coalesce(price * CASE WHEN plan_id IN (1, 2) THEN 12 WHEN plan_id = 3 THEN 1 END, 0)
                AS now
        FROM {_MONTH_END_PLANS} LEFT JOIN subscription_plans USING (plan_id)
    ),
    compared AS (
        SELECT *, lag(now, 1, 0) OVER (PARTITION BY customer_id ORDER BY end_of_month) AS was,
            CASE WHEN was = 0 THEN 'started' WHEN now = 0 THEN 'lost'
                WHEN now > was THEN 'expanded' ELSE 'contracted' END AS kind
        FROM valued
    )
    SELECT end_of_month,
        sum(if(kind = 'started', now - was, 0))::DECIMAL(20, 2) AS started,
        sum(if(kind = 'expanded', now - was, 0))::DECIMAL(20, 2) AS expanded,
        sum(if(kind = 'contracted', now - was, 0))::DECIMAL(20, 2) AS contracted,
        sum(if(kind = 'lost', now - was, 0))::DECIMAL(20, 2) AS lost,
        sum(now)::DECIMAL(20, 2) AS recurring_revenue
    FROM compared GROUP BY ALL
"""

_PAYMENTS = f"""
    SELECT customer_id, payment_date, plan_id, price AS amount,
        row_number() OVER (PARTITION BY customer_id ORDER BY payment_date)::INTEGER
            AS payment_number,
        (start_date + to_months(months + if(plan_id = 3, 12, 1)))::DATE AS next_due
    FROM (
        SELECT *, (start_date + to_months(months))::DATE AS payment_date
        FROM (
            SELECT *, unnest(range(0, date_diff('month', start_date, DATE '2021-06-30') + 1,
                if(plan_id = 3, 12, 1))) AS months
            FROM {PLAN_CHANGES} WHERE plan_id IN (1, 2, 3)
        )
    )
    LEFT JOIN subscription_plans USING (plan_id)
    WHERE payment_date <= DATE '2021-06-30' AND (next_date IS NULL OR payment_date < next_date)
"""

BILLING_SCHEDULE = f"SELECT * EXCLUDE (next_due) FROM ({_PAYMENTS})"

REVENUE_RECOGNITION = f"""
    SELECT plan_id, end_of_month, billed,
        (lag(deferred, 1, 0) OVER (PARTITION BY plan_id ORDER BY end_of_month) + billed - deferred)
            ::DECIMAL(20, 2) AS earned,
        deferred
    FROM (
        SELECT plan_id, end_of_month,
            (0.01 * sum(if(last_day(payment_date) = end_of_month, cents, 0)))::DECIMAL(20, 2)
                AS billed,
            (0.01 * sum(cents - floor(
                cents * (least(end_of_month + 1, next_due) - payment_date)
                / (next_due - payment_date)
            )::BIGINT))::DECIMAL(20, 2) AS deferred
        FROM (
            SELECT *, (100 * coalesce(amount, 0))::BIGINT AS cents,
                {month_ends("payment_date")} AS end_of_month
            FROM ({_PAYMENTS})
        )
        GROUP BY ALL
    )
"""

COHORT_REVENUE = f"""
    WITH payments AS (
        SELECT *, date_trunc('month', min(payment_date) OVER (PARTITION BY customer_id))::DATE
            AS cohort_month
        FROM ({BILLING_SCHEDULE})
    ), months AS (
        SELECT *, {month_ends("cohort_month")} AS end_of_month
        FROM (
            SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM payments GROUP BY 1
        )
    )
    SELECT cohort_month, date_diff('month', cohort_month, end_of_month)::INTEGER AS months_since,
        cohort_size, revenue,
        {rounded_ratio("100 * revenue_to_date", "100 * cohort_size", 2)} AS value_per_customer
    FROM (
        SELECT cohort_month, end_of_month, cohort_size,
            coalesce(sum(amount) FILTER (last_day(payment_date) = end_of_month), 0)::DECIMAL(20, 2)
                AS revenue,
            coalesce(sum(amount) FILTER (payment_date <= end_of_month), 0) AS revenue_to_date
        FROM months JOIN payments USING (cohort_month) GROUP BY ALL
    )
"""

WINBACKS = f"""
    SELECT date_trunc('month', start_date)::DATE AS churn_month, count(*) AS churns,
        count(days_away) AS won_back,
        {rounded_ratio("100 * count(days_away)", "count(*)", 1)} AS won_back_pct,
        {rounded_ratio("sum(days_away)", "count(days_away)", 1)} AS avg_days_away
    FROM (
        SELECT start_date, (
            SELECT min(start_date - churn.start_date) FROM {_DAILY_PLANS}
            WHERE customer_id = churn.customer_id AND plan_id IN (1, 2, 3)
                AND start_date - churn.start_date BETWEEN 1 AND 90
        ) AS days_away
        FROM {PLAN_CHANGES} AS churn WHERE plan_id = 4 AND start_date + 90 <= DATE '2021-06-30'
    )
    GROUP BY 1
"""
