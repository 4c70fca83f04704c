"""Anomaly detection for account activity."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import to_wide_decimal
from tallybook.operators.running import with_running_measures, running_sum
from tallybook.plans.ledger.entries import filter_complete_transactions, is_credit
from tallybook.sources.scratch import stage

# Monthly per-customer metrics that are compared against a baseline.
SIGNALS = ("transaction_count", "money_in", "money_out", "largest_amount")

# Variance floor for log-transformed signals, so that constant data still gives finite scores.
_MIN_VARIANCE = 0.01


class _SignalBaseline(NamedTuple):
    """Baseline statistics for one log-transformed signal, fitted on the whole ledger."""

    mean: float
    variance_between_accounts: float
    variance_within_account: float


def debit_spikes(
    transactions: DataFrame,
    lookback_days: int = 30,
    factor: int = 5,
    min_prior_days: int = 3,
) -> DataFrame:
    """Return the days on which a customer's debits exceed ``factor`` times their trailing mean.

    The mean covers only days with a debit in the preceding ``lookback_days``. There must be at
    least ``min_prior_days`` such days, and their total must be positive.
    """
    lookback_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(-lookback_days, -1)
    )
    day_debits = F.col("day_debits")
    prior_days = F.col("prior_days")
    prior_debits = F.col("prior_debits")
    return (
        filter_complete_transactions(transactions)
        .filter(~is_credit())
        .groupBy("customer_id", "txn_date")
        .agg(F.sum("txn_amount").alias("day_debits"))
        .withColumns(
            {
                "prior_days": F.count("*").over(lookback_window),
                "prior_debits": F.sum(day_debits).over(lookback_window),
            }
        )
        .filter((prior_days >= min_prior_days) & (prior_debits > 0))
        .filter(
            to_wide_decimal(day_debits) * prior_days
            > to_wide_decimal(prior_debits) * factor
        )
    )


def anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Score and rank every active customer-month by how far it exceeds the customer's baseline.

    Each log-transformed signal is modelled as an account-level mean plus monthly noise, with both
    variances estimated from the whole ledger. A month is compared with the account's leave-one-out
    mean, shrunk towards the global mean when the account has few other months. As a result, large
    accounts are not flagged for their size alone, and an outlier cannot mask itself by inflating
    its own baseline.

    ``anomaly_score`` is the L2 norm of the positive z-scores, so months at or below baseline score 0.
    ``main_signal`` is the signal with the highest z-score, and ``review_rank`` 1 is the most anomalous.
    """
    monthly_signals = stage(_aggregate_monthly_signals(transactions))
    baselines = _fit_baselines(monthly_signals)
    z_scores_expr = F.array(
        *[_positive_z_score(signal, baselines[signal]) for signal in SIGNALS]
    )
    z_scores = F.col("excesses")
    l2_norm = F.sqrt(sum(z_scores[i] * z_scores[i] for i in range(len(SIGNALS))))
    main_signal_index = F.array_position(z_scores, F.array_max(z_scores)).cast("int")
    scored = stage(
        monthly_signals.withColumn("excesses", z_scores_expr)
        .withColumn("anomaly_score", F.round(l2_norm, 6))
        .withColumn(
            "main_signal",
            F.when(
                F.col("anomaly_score") > 0,
                F.element_at(F.lit(list(SIGNALS)), main_signal_index),
            ),
        )
        .drop("excesses")
    )
    return with_running_measures(
        scored.withColumn("normality", -F.col("anomaly_score")),
        keys=[],
        order=["normality", "customer_id", "end_of_month"],
        measures={"review_rank": running_sum(F.lit(1))},
    ).drop("normality")


def _aggregate_monthly_signals(transactions: DataFrame) -> DataFrame:
    """Aggregate the signals by customer and month.

    ``money_in`` and ``money_out`` are null, and not scored, in months with no matching transactions.
    """
    abs_amount = F.abs("txn_amount")
    return (
        filter_complete_transactions(transactions)
        .groupBy("customer_id", F.last_day("txn_date").alias("end_of_month"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum(F.when(is_credit(), abs_amount)).alias("money_in"),
            F.sum(F.when(~is_credit(), abs_amount)).alias("money_out"),
            F.max(abs_amount).alias("largest_amount"),
        )
    )


def _fit_baselines(monthly_signals: DataFrame) -> dict[str, _SignalBaseline]:
    def compute_account_stats(signal: str) -> Column:
        return F.struct(
            F.avg(F.log1p(signal)).alias("mean"),
            F.var_samp(F.log1p(signal)).alias("var"),
        )

    def compute_global_stats(signal: str) -> Column:
        return F.array(
            F.coalesce(F.avg(f"{signal}.mean"), F.lit(0.0)),
            F.greatest(F.var_pop(f"{signal}.mean"), F.lit(_MIN_VARIANCE)),
            F.greatest(F.avg(f"{signal}.var"), F.lit(_MIN_VARIANCE)),
        )

    global_stats = (
        monthly_signals.groupBy("customer_id")
        .agg(*[compute_account_stats(signal).alias(signal) for signal in SIGNALS])
        .agg(*[compute_global_stats(signal).alias(signal) for signal in SIGNALS])
        .first()
    )
    return {signal: _SignalBaseline(*global_stats[signal]) for signal in SIGNALS}


def _positive_z_score(signal: str, baseline: _SignalBaseline) -> Column:
    """Return the z-score of the month's log-transformed signal, floored at 0."""
    log_value = F.log1p(signal)
    account_window = Window.partitionBy("customer_id")
    # Weight of the global mean (the prior), as an equivalent number of the account's own months.
    prior_weight = baseline.variance_within_account / baseline.variance_between_accounts
    total_weight = F.count(signal).over(account_window) - 1 + prior_weight
    expected = F.try_divide(
        F.sum(log_value).over(account_window)
        - log_value
        + prior_weight * baseline.mean,
        total_weight,
    )
    stddev = F.sqrt(
        baseline.variance_within_account * (1 + F.try_divide(F.lit(1), total_weight))
    )
    return F.greatest(F.try_divide(log_value - expected, stddev), F.lit(0.0))
