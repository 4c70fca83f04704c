"""Validate transactions before posting, so that a misspelt deposit is not treated as a debit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.predicates import all_not_null
from tallybook.operators.lookups import join_lookup
from tallybook.plans.ledger.entries import TRANSACTION_TYPES
from tallybook.sources.quarantine import ACCEPTED
from tallybook.sources.scratch import stage

_COLUMNS = ("customer_id", "txn_date", "txn_type", "txn_amount")


def standardise_txn_type(txn_type: Column) -> Column:
    """Map a transaction type to its canonical form, ignoring ASCII case and surrounding spaces.

    Unrecognised values are returned unchanged.
    """
    pattern_matches = [
        F.when(txn_type.rlike(rf"(?i)\A *{name} *\z"), name)
        for name in TRANSACTION_TYPES
    ]
    exact_match = F.when(txn_type.isin(*TRANSACTION_TYPES), txn_type)
    return F.coalesce(exact_match, *pattern_matches, txn_type)


def validate_transactions(transactions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Standardise transaction types and add a ``status`` column with the first failed check.

    The failure statuses are ``missing_value``, ``unknown_type``, ``bad_amount`` (zero or negative)
    and ``unknown_customer`` (never assigned to a node). Valid rows are marked ``accepted``.
    """
    # Stage the customer lookup so that its size is known when the join strategy is chosen.
    customers = stage(nodes.select("customer_id").distinct()).withColumn(
        "is_known", F.lit(True)
    )
    status = (
        F.when(~all_not_null(*_COLUMNS), "missing_value")
        .when(~F.col("txn_type").isin(*TRANSACTION_TYPES), "unknown_type")
        .when(F.col("txn_amount") <= 0, "bad_amount")
        .when(F.col("is_known").isNull(), "unknown_customer")
        .otherwise(ACCEPTED)
    )
    return (
        join_lookup(transactions, customers, "customer_id", "left")
        .withColumn("txn_type", standardise_txn_type(F.col("txn_type")))
        .select(*_COLUMNS, status.alias("status"))
    )
