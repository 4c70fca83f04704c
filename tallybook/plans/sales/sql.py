"""DuckDB SQL reference implementations of the sales queries, over the cleaned rows."""

from tallybook.plans.sql_fragments import rounded_ratio

# The raw rows, with the ``week_date`` string parsed into ``parsed_date``.
PARSED_ROWS = """(
    SELECT * EXCLUDE (parts, year),
        try(make_date(nullif(year, 0), parts['m']::INTEGER, parts['d']::INTEGER)) AS parsed_date
    FROM (
        SELECT *,
            regexp_extract(
                week_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$', ['d', 'm', 'y']
            ) AS parts,
            try_cast(parts['y'] AS INTEGER)
                + if(len(parts['y']) = 4, 0, if(parts['y'] >= '70', 1900, 2000))
                AS year
        FROM weekly_sales
    )
)"""

CLEAN_WEEKLY_SALES = f"""
    SELECT parsed_date AS week_date, strftime(parsed_date, '%U')::INTEGER AS week_number,
        month(parsed_date)::INTEGER AS month_number, year(parsed_date)::INTEGER AS calendar_year,
        segment, coalesce(ages.label, 'unknown') AS age_band,
        coalesce(households.label, 'unknown') AS demographic,
        {rounded_ratio("sales", "transactions", 2)} AS avg_transaction,
        region, platform, customer_type, sales, transactions
    FROM {PARSED_ROWS}
    LEFT JOIN (
        VALUES ('1', 'Young Adults'), ('2', 'Middle Aged'), ('3', 'Retirees'), ('4', 'Retirees')
    ) AS ages(code, label) ON ends_with(segment, ages.code)
    LEFT JOIN (VALUES ('C', 'Couples'), ('F', 'Families')) AS households(code, label)
        ON starts_with(segment, households.code)
"""

_CLEAN_SALES = f"({CLEAN_WEEKLY_SALES})"
_SLICE_KEY = "region, platform, segment, customer_type"


def _share_of_sales(condition: str) -> str:
    return rounded_ratio(f"100 * sum(sales) FILTER ({condition})", "sum(sales)", 2)


DATE_PARSING_SUMMARY = f"""
    SELECT week_date, parsed_date, count(*) AS row_count FROM {PARSED_ROWS} GROUP BY ALL
"""

WEEK_CALENDAR = f"""
    SELECT week_date, week_number, month_number, calendar_year, count(*) AS row_count
    FROM {_CLEAN_SALES} GROUP BY ALL
"""

SEGMENT_CODES = f"""
    SELECT segment, age_band, demographic, count(*) AS row_count FROM {_CLEAN_SALES} GROUP BY ALL
"""

WEEK_DAY_NAMES = (
    f"SELECT DISTINCT strftime(week_date, '%A') AS week_date_day FROM {_CLEAN_SALES}"
)

ROWS_BY_YEAR = f"""
    SELECT calendar_year, count(transactions) AS transcations_count
    FROM {_CLEAN_SALES} GROUP BY ALL ORDER BY 1 NULLS FIRST
"""

SALES_BY_REGION_MONTH = f"""
    SELECT region, month_number, sum(sales)::BIGINT AS total_sales_amount
    FROM {_CLEAN_SALES} GROUP BY ALL ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

ROWS_BY_PLATFORM = """
    SELECT platform, count(*) AS transactions_count_for_platform FROM weekly_sales GROUP BY ALL
"""

PLATFORM_SHARE_BY_MONTH = f"""
    SELECT calendar_year, month_number,
        {_share_of_sales("platform = 'Retail'")} AS retail_sales_percentage,
        {_share_of_sales("platform = 'Shopify'")} AS shopify_sales_percentage
    FROM {_CLEAN_SALES} GROUP BY ALL
"""

DEMOGRAPHIC_SHARE_BY_YEAR = f"""
    SELECT calendar_year,
        {_share_of_sales("demographic = 'Couples'")} AS couples_percentage,
        {_share_of_sales("demographic = 'Families'")} AS Families_percentage,
        {_share_of_sales("demographic = 'unknown'")} AS unknown_percentage
    FROM {_CLEAN_SALES} GROUP BY ALL
"""

RETAIL_SEGMENT_CONTRIBUTION = f"""
    SELECT age_band, demographic, sum(sales)::BIGINT AS total_retail_sales,
        {rounded_ratio("100 * sum(sales)", "max(all_sales)", 2)} AS retail_sales_contribution_pct
    FROM (SELECT *, sum(sales) OVER () AS all_sales FROM {_CLEAN_SALES} WHERE platform = 'Retail')
    GROUP BY ALL ORDER BY 4 DESC NULLS LAST
"""

AVG_TRANSACTION_SIZE = f"""
    SELECT calendar_year, platform,
        {rounded_ratio("sum(sales)", "sum(transactions)", 0)} AS transaction_size
    FROM {_CLEAN_SALES} GROUP BY ALL ORDER BY 1 NULLS FIRST
"""

MISSING_WEEKS = f"""
    SELECT {_SLICE_KEY}, previous + 7 AS first_missing_week, monday - 7 AS last_missing_week,
        ((monday - previous) // 7 - 1)::INTEGER AS missing_weeks
    FROM (
        SELECT {_SLICE_KEY}, week_date - (isodow(week_date) - 1)::INTEGER AS monday,
            lag(monday) OVER (PARTITION BY {_SLICE_KEY} ORDER BY week_date) AS previous
        FROM {_CLEAN_SALES} WHERE week_date IS NOT NULL
    )
    WHERE monday - previous > 7
"""

PRE_POST_COMPARISON = f"""
    SELECT *, sales_after - sales_before AS sales_change,
        {rounded_ratio("100 * sales_change::HUGEINT", "sales_before", 2)} AS change_pct
    FROM (
        SELECT
            CASE 0 WHEN grouping(region) THEN 'region' WHEN grouping(platform) THEN 'platform'
                WHEN grouping(segment) THEN 'segment'
                WHEN grouping(customer_type) THEN 'customer_type' ELSE 'all' END AS dimension,
            coalesce({_SLICE_KEY}) AS dimension_value,
            coalesce(sum(sales) FILTER (days_after < 0), 0)::BIGINT AS sales_before,
            coalesce(sum(sales) FILTER (days_after >= 0), 0)::BIGINT AS sales_after
        FROM (SELECT *, week_date - DATE '2020-09-07' AS days_after FROM {_CLEAN_SALES})
        WHERE days_after BETWEEN -84 AND 83
        GROUP BY GROUPING SETS ({_SLICE_KEY}, ())
    )
"""

YEAR_OVER_YEAR = f"""
    WITH weeks AS (
        SELECT region, calendar_year, week_number, sum(sales)::BIGINT AS week_sales,
            sum(week_sales) OVER (PARTITION BY region, calendar_year ORDER BY week_number)::BIGINT
                AS year_to_date_sales
        FROM {_CLEAN_SALES} WHERE week_date IS NOT NULL AND sales IS NOT NULL GROUP BY 1, 2, 3
    )
    SELECT this.*, past.week_sales AS prior_year_sales,
        {rounded_ratio("100 * (this.week_sales::HUGEINT - past.week_sales)", "past.week_sales", 2)}
            AS growth_pct
    FROM weeks AS this LEFT JOIN weeks AS past
        ON past.region IS NOT DISTINCT FROM this.region
        AND past.calendar_year = this.calendar_year - 1 AND past.week_number = this.week_number
"""

SUBTOTALS = f"""
    SELECT
        coalesce(nullif(concat_ws(',',
            if(grouping(calendar_year) = 0, 'calendar_year', NULL),
            if(grouping(region) = 0, 'region', NULL),
            if(grouping(platform) = 0, 'platform', NULL),
            if(grouping(customer_type) = 0, 'customer_type', NULL)
        ), ''), 'all') AS grouped_by,
        calendar_year, region, platform, customer_type,
        sum(sales)::BIGINT AS total_sales, sum(transactions)::BIGINT AS total_transactions,
        {rounded_ratio("sum(sales)", "sum(transactions)", 0)} AS transaction_size
    FROM {_CLEAN_SALES}
    GROUP BY CUBE (calendar_year, region, platform, customer_type) HAVING count(*) > 0
"""

CUSTOMER_TYPE_MIX = f"""
    SELECT region, {_share_of_sales("customer_type = 'Existing'")} AS existing_pct,
        {_share_of_sales("customer_type = 'New'")} AS new_pct,
        {_share_of_sales("customer_type = 'Guest'")} AS guest_pct
    FROM weekly_sales GROUP BY ALL
"""

BASKET_SIZES = f"""
    SELECT region, customer_type,
        {rounded_ratio("sum(sales)", "sum(transactions)", 2)} AS transaction_size
    FROM weekly_sales GROUP BY ALL
"""

CUMULATIVE_SALES = f"""
    SELECT DISTINCT region, last_day(week_date) AS end_of_month,
        sum(sales) OVER (PARTITION BY region ORDER BY last_day(week_date) NULLS FIRST)::BIGINT
            AS sales_to_date
    FROM {_CLEAN_SALES}
"""

SLICE_AVERAGES = f"""
    SELECT {_SLICE_KEY}, {rounded_ratio("sum(sales)", "count(sales)", 0)} AS avg_weekly_sales,
        {rounded_ratio("sum(transactions)", "count(transactions)", 1)} AS avg_weekly_transactions,
        {rounded_ratio("sum(sales)", "sum(transactions)", 2)} AS transaction_size
    FROM weekly_sales GROUP BY ALL
"""

OVERALL_SLICE_AVERAGES = f"""
    SELECT {rounded_ratio("sum(mean_units)", "10000 * count(mean_units)", 2)} AS avg_weekly_sales,
        {rounded_ratio("sum(weeks)", "count(*)", 0)} AS avg_rows
    FROM (
        SELECT {rounded_ratio("10000 * sum(sales)", "count(sales)", 0)} AS mean_units, count(*) AS weeks
        FROM weekly_sales GROUP BY {_SLICE_KEY}
    )
"""

SALES_BRIDGE = f"""
    SELECT region, platform, sales_before, sales_after,
        {rounded_ratio("(count_after - count_before) * sales_before", "count_before", 0)}
            AS volume_effect,
        sales_after - sales_before - volume_effect AS basket_effect
    FROM (
        SELECT region, platform,
            sum(if(days_after < 0, sales, 0))::BIGINT AS sales_before,
            sum(if(days_after < 0, 0, sales))::BIGINT AS sales_after,
            sum(if(days_after < 0, transactions, 0)) AS count_before,
            sum(if(days_after < 0, 0, transactions)) AS count_after
        FROM (SELECT *, week_date - DATE '2020-09-07' AS days_after FROM {_CLEAN_SALES})
        WHERE days_after BETWEEN -84 AND 83 AND sales IS NOT NULL AND transactions IS NOT NULL
        GROUP BY ALL
    )
"""

SALES_OVERSTATEMENT = f"""
    SELECT *,
        {rounded_ratio("100 * (reported_sales::HUGEINT - latest_sales)", "latest_sales", 2)}
            AS overstated_pct
    FROM (
        SELECT year(parsed_date)::INTEGER AS calendar_year,
            count(*) FILTER (age > 1) AS superseded_rows, sum(sales)::BIGINT AS reported_sales,
            (sum(sales) FILTER (age = 1))::BIGINT AS latest_sales
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY parsed_date, {_SLICE_KEY}
                ORDER BY loaded_at DESC NULLS LAST, sales DESC NULLS LAST
            ) AS age
            FROM {PARSED_ROWS} WHERE parsed_date IS NOT NULL
        )
        GROUP BY ALL
    )
"""
