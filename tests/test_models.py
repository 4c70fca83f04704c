"""Tests for the ML models: holdout accuracy, data leakage, and degenerate input."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybook.plans.defaults import YEAR_END
from tallybook.plans.ledger import queries as ledger
from tallybook.plans.ledger.anomalies import anomaly_scores
from tallybook.plans.ledger.segments import customer_clusters
from tallybook.plans.ledger.sql import COMPLETE_TRANSACTIONS
from tallybook.plans.sales import queries as sales
from tallybook.plans.sales.cleansing import filter_dated_sales
from tallybook.plans.sales.forecast import FORECAST_START, weekly_forecast
from tallybook.plans.sales.sql import PARSED_ROWS
from tallybook.plans.subscriptions import queries as subscriptions
from tallybook.plans.subscriptions.churn_model import churn_predictions
from tallybook.plans.subscriptions.sql import COMPLETE_SUBSCRIPTIONS
from tallybook.sources import schemas
from tallybook.sources.readers import read_table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.tables import day, create_dataframe

SCALE_FACTORS = ["sf0.001", "sf0.01", "sf0.1"]


class TestChurnModel:
    @pytest.mark.parametrize("scale", SCALE_FACTORS[1:])
    def test_holdout_auc_and_calibration(self, spark, data_root, scale):
        scored = subscriptions.churn_predictions(
            spark, str(data_root / scale)
        ).toPandas()
        num_churned = scored.churned.sum()
        num_retained = (~scored.churned).sum()
        rank_sum = scored.churn_probability.rank()[scored.churned].sum()
        auc = (rank_sum - num_churned * (num_churned + 1) / 2) / (
            num_churned * num_retained
        )
        assert auc >= 0.7
        assert scored.churn_probability.mean() == pytest.approx(
            scored.churned.mean(), abs=0.03
        )

    def test_scores_exactly_the_paying_customers(self, spark, untidy_dir):
        expected = f"""
            SELECT customer_id,
                arg_max(plan, start_date) FILTER (start_date <= DATE '2020-12-31') AS plan_id,
                bool_or(plan = 4 AND start_date BETWEEN '2021-01-01' AND '2021-03-31') AS churned
            FROM (
                SELECT customer_id, start_date, max(plan_id) AS plan
                FROM {COMPLETE_SUBSCRIPTIONS} GROUP BY ALL
            )
            GROUP BY customer_id HAVING plan_id IN (1, 2, 3)
        """
        scored = subscriptions.churn_predictions(spark, untidy_dir)
        valid_df = scored.where("churn_probability BETWEEN 0 AND 1").drop(
            "churn_probability"
        )
        assert_matches_sql(valid_df, expected, untidy_dir)

    def test_rows_after_cutoff_do_not_leak_into_predictions(self, spark, sample_dir):
        def predict_probabilities(df) -> dict:
            return dict(
                churn_predictions(df)
                .select("customer_id", "churn_probability")
                .collect()
            )

        subscriptions_df = read_table(spark, sample_dir, schemas.SUBSCRIPTIONS)
        history_df = subscriptions_df.where(F.col("start_date") <= YEAR_END)
        assert predict_probabilities(history_df) == predict_probabilities(
            subscriptions_df
        )

    def test_trains_on_outcomes_of_any_age(self, spark):
        old_churn_rows = [(2, 2, "2015-01-01"), (2, 4, "2015-04-01")]
        df = create_dataframe(
            spark, schemas.SUBSCRIPTIONS.schema, [(1, 2, YEAR_END), *old_churn_rows]
        )
        assert_rows_equal(churn_predictions(df), [(1, 2, False, 2 / 3)])

    def test_probability_is_one_half_without_history(self, spark):
        df = create_dataframe(
            spark,
            schemas.SUBSCRIPTIONS.schema,
            [(1, 2, YEAR_END), (1, 4, "2021-03-31")],
        )
        assert_rows_equal(churn_predictions(df), [(1, 2, True, 0.5)])


class TestClusters:
    @pytest.mark.parametrize("scale", SCALE_FACTORS)
    def test_produces_five_compact_clusters(self, spark, data_root, scale):
        clustered = ledger.customer_clusters(spark, str(data_root / scale)).toPandas()
        features = np.c_[
            np.log1p(clustered[["transaction_count", "mean_amount"]]),
            clustered.deposit_share,
        ]
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        labels = clustered.cluster_id.to_numpy()
        assert set(labels) == set(range(5))
        centroids = np.array([features[labels == k].mean(axis=0) for k in range(5)])
        nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == labels).mean() >= 0.97
        assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()

    def test_features(self, spark, untidy_dir):
        expected = f"""
            SELECT customer_id, count(*) AS transaction_count,
                avg(is_deposit::INTEGER) AS deposit_share, avg(abs(txn_amount)) AS mean_amount
            FROM {COMPLETE_TRANSACTIONS} GROUP BY ALL
        """
        clustered = ledger.customer_clusters(spark, untidy_dir).where(
            "cluster_id BETWEEN 0 AND 4"
        )
        assert_matches_sql(clustered.drop("cluster_id"), expected, untidy_dir)

    def test_clusters_are_independent_of_partitioning(
        self, spark, sample_dir, configure
    ):
        transactions = read_table(spark, sample_dir, schemas.TRANSACTIONS)
        expected = customer_clusters(transactions).collect()
        configure("spark.sql.adaptive.enabled", False)
        assert_rows_equal(customer_clusters(transactions.repartition(3)), expected)

    @pytest.mark.parametrize(
        ("amounts", "segments"), [([7, 7, 7], [0, 0, 0]), ([7, 7, 90], [0, 0, 1])]
    )
    def test_fewer_distinct_points_than_clusters(self, spark, amounts, segments):
        rows = [
            (customer, "2020-01-01", "deposit", n) for customer, n in enumerate(amounts)
        ]
        clustered = customer_clusters(
            create_dataframe(spark, schemas.TRANSACTIONS.schema, rows)
        )
        assert_rows_equal(
            clustered.select("customer_id", "cluster_id"), enumerate(segments)
        )


class TestForecast:
    SCHEMA = "region string, platform string, week_date date, sales bigint"

    def forecasts(self, spark, sales_by_week: dict[int, int]) -> list[float]:
        rows = [
            ("EAST", "Retail", FORECAST_START + timedelta(weeks=week), amount)
            for week, amount in sales_by_week.items()
        ]
        result = weekly_forecast(create_dataframe(spark, self.SCHEMA, rows)).orderBy(
            "week_start"
        )
        return [row.forecast_sales for row in result.collect()]

    @pytest.mark.parametrize("scale", SCALE_FACTORS)
    def test_holdout_error(self, spark, data_root, scale):
        forecast_df = sales.weekly_forecast(spark, str(data_root / scale)).where(
            "actual_sales > 0"
        )
        error = forecast_df.agg(
            F.median(F.expr("abs(forecast_sales / actual_sales - 1)"))
        ).first()[0]
        assert error <= 0.08

    def test_covers_exactly_the_series_with_enough_history(self, spark, untidy_dir):
        expected = f"""
            WITH weeks AS (
                SELECT region, platform, date_trunc('week', parsed_date)::DATE AS week_start,
                    sum(sales)::BIGINT AS actual_sales
                FROM {PARSED_ROWS}
                WHERE COLUMNS('^(region|platform|parsed_date|sales)$') IS NOT NULL GROUP BY ALL
            )
            SELECT * FROM (
                SELECT region, platform,
                    DATE '2021-04-05' + 7 * unnest(range(13))::INTEGER AS week_start
                FROM weeks WHERE weeks.week_start < DATE '2021-04-05'
                GROUP BY region, platform HAVING count(*) >= 26
            )
            LEFT JOIN weeks USING (region, platform, week_start)
        """
        valid_df = sales.weekly_forecast(spark, untidy_dir).where(
            "forecast_sales BETWEEN 0 AND 1e19"
        )
        assert valid_df.count() > 0
        assert_matches_sql(valid_df.drop("forecast_sales"), expected, untidy_dir)

    def test_future_rows_do_not_leak_into_forecast(self, spark, sample_dir):
        sales_df = filter_dated_sales(
            read_table(spark, sample_dir, schemas.WEEKLY_SALES)
        )
        without_holdout = weekly_forecast(
            sales_df.where(F.col("week_date") < FORECAST_START)
        )
        with_holdout = weekly_forecast(sales_df)
        assert_rows_equal(
            without_holdout.drop("actual_sales"),
            with_holdout.drop("actual_sales").collect(),
        )

    def test_extrapolates_trend_and_seasonality(self, spark):
        def simulate_sales(week: int) -> float:
            return 1e6 * math.exp(
                0.004 * week + 0.3 * math.sin(math.tau * week / 52.18 + 1)
            )

        history = {
            week: round(simulate_sales(week)) for week in range(-150, 0) if week % 9
        }
        history[-1200] = 1
        expected = [simulate_sales(week) for week in range(13)]
        assert self.forecasts(spark, history) == pytest.approx(expected, rel=0.01)

    @pytest.mark.parametrize("last_week", [-1, -157, -2000])
    def test_extrapolates_constant_series_regardless_of_end_date(
        self, spark, last_week
    ):
        history = {last_week - offset: 1000 for offset in range(40)}
        assert self.forecasts(spark, history) == [1000] * 13

    def test_tracks_level_shift_but_ignores_single_outlier(self, spark):
        baseline = dict.fromkeys(range(-400, 0), 1000)
        shifted = baseline | dict.fromkeys(range(-6, 0), 2000)
        assert self.forecasts(spark, shifted)[0] == pytest.approx(2000, rel=0.02)
        assert self.forecasts(spark, baseline | {-1: 2000})[0] == pytest.approx(
            1000, rel=0.02
        )

    def test_forecasts_zero_without_positive_sales(self, spark):
        assert (
            self.forecasts(spark, {week: week % 2 - 1 for week in range(-26, 0)})
            == [0] * 13
        )

    def test_skips_series_with_insufficient_history(self, spark):
        assert self.forecasts(spark, dict.fromkeys(range(-25, 5), 100)) == []


class TestAnomalies:
    def test_injected_fraud_outranks_consistently_large_accounts(
        self, spark, as_if_huge
    ):
        # Synthetic accounts with two injected fraud cases. Account 0 always has very large amounts.
        rng = random.Random(0)
        base_amounts = [10**8, *(rng.randrange(500, 50_000) for _ in range(80))]
        rows = [
            (
                customer,
                f"2020-{month:02}-15",
                txn_type,
                int(base_amount * rng.lognormvariate(0, 0.4)),
            )
            for customer, base_amount in enumerate(base_amounts)
            for month in range(1, 13)
            for txn_type in ["deposit", "purchase"] * rng.randrange(2, 6)
        ]
        rows += [(5, "2020-07-20", "withdrawal", 10**7)] + [
            (9, "2020-03-02", "purchase", 1)
        ] * 300
        scored = anomaly_scores(
            create_dataframe(spark, schemas.TRANSACTIONS.schema, rows)
        )
        top = {
            row.customer_id: row for row in scored.where("review_rank <= 2").collect()
        }
        assert top[5].end_of_month == day("2020-07-31")
        assert top[5].main_signal in ("money_out", "largest_amount")
        assert (top[9].end_of_month, top[9].main_signal) == (
            day("2020-03-31"),
            "transaction_count",
        )

    def test_every_customer_month_has_finite_score_and_unique_rank(
        self, spark, untidy_dir, as_if_huge
    ):
        scored = ledger.anomaly_scores(spark, untidy_dir)
        months_sql = f"""
            SELECT DISTINCT customer_id, last_day(txn_date) AS end_of_month FROM {COMPLETE_TRANSACTIONS}
        """
        assert_matches_sql(
            scored.select("customer_id", "end_of_month"), months_sql, untidy_dir
        )
        sorted_rows = sorted(scored.select("review_rank", "anomaly_score").collect())
        ranks, scores = zip(*sorted_rows, strict=True)
        assert list(ranks) == list(range(1, len(ranks) + 1))
        assert list(scores) == sorted(scores, reverse=True)
        assert all(0 <= score < math.inf for score in scores)

    def test_uniform_ledger_has_no_anomalies(self, spark):
        rows = [
            (c, f"2020-0{month}-01", "deposit", 5) for c in (1, 2) for month in (1, 2)
        ]
        scored = anomaly_scores(
            create_dataframe(spark, schemas.TRANSACTIONS.schema, rows)
        )
        assert_rows_equal(
            scored.select("anomaly_score", "main_signal"), [(0, None)] * 4
        )
