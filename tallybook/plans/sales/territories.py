"""Sales metrics by region and slice. Expects cleaned sales data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import ratio
from tallybook.operators.averages import mean_of_group_means, ratio_of_sums
from tallybook.operators.periods import period_closing_balance
from tallybook.operators.shares import pivot_share
from tallybook.plans.sales.cleansing import SLICE_KEY


def customer_type_mix(sales_df: DataFrame) -> DataFrame:
    """Return the percentage of sales to existing, new and guest customers per region."""
    columns = {"existing_pct": "Existing", "new_pct": "New", "guest_pct": "Guest"}
    return pivot_share(sales_df, ["region"], "customer_type", columns, "sales")


def basket_sizes(sales_df: DataFrame) -> DataFrame:
    """Divide total sales by total transactions per region and customer type, rounded to cents."""
    sizes_df = ratio_of_sums(
        sales_df, ["region", "customer_type"], "sales", "transactions", places=2
    )
    return sizes_df.withColumnRenamed("ratio", "transaction_size")


def cumulative_sales(sales_df: DataFrame) -> DataFrame:
    """Return cumulative sales per region and reported month end, counting null dates first."""
    cumulative_df = period_closing_balance(
        sales_df, ["region"], "week_date", F.col("sales")
    )
    return cumulative_df.withColumnRenamed("closing_balance", "sales_to_date")


def slice_averages(sales_df: DataFrame) -> DataFrame:
    """Return the average weekly sales, weekly transactions and transaction size per slice."""
    total_sales = F.sum("sales")
    total_transactions = F.sum("transactions")
    return sales_df.groupBy(*SLICE_KEY).agg(
        ratio(total_sales, F.count("sales"), 0).alias("avg_weekly_sales"),
        ratio(total_transactions, F.count("transactions"), 1).alias(
            "avg_weekly_transactions"
        ),
        ratio(total_sales, total_transactions, 2).alias("transaction_size"),
    )


def typical_slice(sales_df: DataFrame) -> DataFrame:
    """Average the per-slice mean weekly sales and row counts, weighting all slices equally."""
    return mean_of_group_means(sales_df, SLICE_KEY, "sales").withColumnsRenamed(
        {"mean_value": "avg_weekly_sales", "mean_rows": "avg_rows"}
    )
