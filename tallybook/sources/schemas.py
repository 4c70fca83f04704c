"""Schemas for the six source tables and the one derived table that reports read.

Only the keys of the two lookup tables are guaranteed non-null and unique. All other columns are
nullable, and fact tables may contain duplicates. ``loaded_at`` is the row's ingestion timestamp.
"""

from typing import NamedTuple


class SourceTable(NamedTuple):
    """A table's name and its declared schema as a DDL string."""

    name: str
    schema: str


# One row per available plan.
PLANS = SourceTable(
    "subscription_plans", "plan_id bigint, plan_name string, price decimal(10,2)"
)

# One row per plan change. A plan stays in effect until the customer's next change.
SUBSCRIPTIONS = SourceTable(
    "subscriptions",
    "customer_id bigint, plan_id bigint, start_date date, loaded_at timestamp_ntz",
)

# One row per bank region.
REGIONS = SourceTable("regions", "region_id bigint, region_name string")

# One row per assignment of a bank customer to a storage node.
CUSTOMER_NODES = SourceTable(
    "customer_nodes",
    "customer_id bigint, region_id bigint, node_id bigint, start_date date, end_date date",
)

# One row per bank transaction. Amounts are in cents; the transaction type determines the sign.
TRANSACTIONS = SourceTable(
    "customer_transactions",
    "customer_id bigint, txn_date date, txn_type string, txn_amount bigint,"
    " loaded_at timestamp_ntz",
)

# Schema of an incoming weekly sales file.
SALES_DELIVERY_SCHEMA = (
    "week_date string, region string, platform string, segment string, customer_type string,"
    " transactions bigint, sales bigint"
)

# One row per week and combination of sales dimensions. Dates are day/month/year strings.
WEEKLY_SALES = SourceTable(
    "weekly_sales", f"{SALES_DELIVERY_SCHEMA}, loaded_at timestamp_ntz"
)

# Derived one-to-one from the weekly sales rows and read by the sales reports.
CLEAN_WEEKLY_SALES = SourceTable(
    "clean_weekly_sales",
    "week_date date, week_number int, month_number int, calendar_year int, segment string,"
    " age_band string, demographic string, avg_transaction double, region string, platform string,"
    " customer_type string, sales bigint, transactions bigint",
)
