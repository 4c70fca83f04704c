"""Test the time-based analyses on small examples with non-default parameters."""

from decimal import Decimal
from fractions import Fraction

import pytest

from tallybook.plans.ledger import activity, anomalies, balances
from tallybook.plans.nodes import capacity, stays, traffic
from tallybook.plans.sales import trends
from tallybook.plans.sales.cleansing import clean_weekly_sales
from tallybook.plans.subscriptions import journeys, retention, revenue
from tallybook.sources import schemas
from tests.comparison import assert_rows_equal
from tests.tables import day, create_dataframe

JANUARY = day("2020-01-31")
FEBRUARY = day("2020-02-29")
MARCH = day("2020-03-31")
# April is incomplete, so March is the last reportable month.
MID_APRIL = day("2020-04-15")


class TestSubscriptions:
    @pytest.fixture
    def plans(self, spark):
        rows = [
            (1, "basic", Decimal(10)),
            (2, "pro", Decimal(20)),
            (3, "annual", Decimal(200)),
        ]
        return create_dataframe(spark, schemas.PLANS.schema, rows)

    @pytest.fixture
    def log(self, spark):
        histories = {
            1: [(0, "2020-01-24"), (1, "2020-01-31"), (1, "2020-02-10")],
            2: [(1, "2020-01-05"), (2, "2020-01-05"), (3, "2020-03-05")],
            3: [(1, "2020-02-01"), (4, "2020-03-02"), (2, "2020-04-20")],
        }
        rows = [
            (customer, *change)
            for customer in histories
            for change in histories[customer]
        ]
        return create_dataframe(spark, schemas.SUBSCRIPTIONS.schema, rows)

    def test_paths_ignore_repeated_plans_and_superseded_same_day_changes(self, log):
        expected = [("0>1", 1, 7.0), ("2>3", 1, 60.0), ("1>4>2", 1, 79.0)]
        assert_rows_equal(journeys.journey_paths(log), expected)

    def test_billing_keeps_anchor_day_and_stops_at_plan_change(self, log, plans):
        expected = [
            (1, JANUARY, 1, 10, 1),
            (1, FEBRUARY, 1, 10, 2),
            (1, MARCH, 1, 10, 3),
            (2, day("2020-01-05"), 2, 20, 1),
            (2, day("2020-02-05"), 2, 20, 2),
            (2, day("2020-03-05"), 3, 200, 3),
            (3, day("2020-02-01"), 1, 10, 1),
            (3, day("2020-03-01"), 1, 10, 2),
        ]
        assert_rows_equal(revenue.billing_schedule(log, plans, MID_APRIL), expected)

    def test_revenue_is_recognized_daily_in_whole_cents(self, log, plans):
        expected = [
            (1, JANUARY, "10", "0.34", "9.66"),
            (1, FEBRUARY, "20", "19.98", "9.68"),
            (1, MARCH, "20", "20.01", "9.67"),
            (2, JANUARY, "20", "17.41", "2.59"),
            (2, FEBRUARY, "20", "19.83", "2.76"),
            (2, MARCH, "0", "2.76", "0"),
            (3, MARCH, "200", "14.79", "185.21"),
        ]
        result = revenue.revenue_recognition(log, plans, MID_APRIL)
        assert_rows_equal(
            result, [(*row[:2], *map(Decimal, row[2:])) for row in expected]
        )

    def test_plan_revenue_is_zero_filled_after_last_customer_churns(self, spark, plans):
        log = create_dataframe(
            spark, schemas.SUBSCRIPTIONS.schema, [(1, 1, "2020-01-01"), (1, 4, JANUARY)]
        )
        expected = [
            (1, JANUARY, 10, 10, 0),
            (1, FEBRUARY, 0, 0, 0),
            (1, MARCH, 0, 0, 0),
        ]
        assert_rows_equal(revenue.revenue_recognition(log, plans, MID_APRIL), expected)

    def test_annual_plan_cohort_has_row_for_every_month(self, spark, plans):
        rows = [
            (1, 3, "2020-01-05"),
            (1, 3, "2020-01-05"),
            (2, 3, JANUARY),
            (2, 4, MARCH),
            (3, 3),
        ]
        payments = revenue.billing_schedule(
            create_dataframe(spark, schemas.SUBSCRIPTIONS.schema, rows), plans
        )
        expected = [
            (
                day("2020-01-01"),
                month,
                2,
                {0: 400, 12: 200}.get(month, 0),
                200 + month // 12 * 100,
            )
            for month in range(18)
        ]
        assert_rows_equal(revenue.cohort_revenue(payments), expected)

    def test_monthly_mix_forward_fills_and_includes_unknown_plans(self, log, plans):
        expected = [
            (JANUARY, 1, "basic", 1, 50.0),
            (JANUARY, 2, "pro", 1, 50.0),
            (FEBRUARY, 1, "basic", 2, 66.7),
            (FEBRUARY, 2, "pro", 1, 33.3),
            (MARCH, 1, "basic", 1, 33.3),
            (MARCH, 3, "annual", 1, 33.3),
            (MARCH, 4, None, 1, 33.3),
        ]
        assert_rows_equal(
            retention.plan_mix_by_month(log.union(log), plans, MID_APRIL), expected
        )

    def test_transitions_count_plan_changes_and_distinct_customers(self, spark, log):
        changes = [(1, 1), (4, 2), (1, 3), (4, 6), (None, 7)]
        repeat_churn_rows = [(4, plan, f"2020-05-0{n}") for plan, n in changes]
        expected = [
            (0, 1, 1, 1, 100.0, 7.0),
            (2, 3, 1, 1, 100.0, 60.0),
            (1, 4, 3, 2, 100.0, 11.3),
            (4, 1, 1, 1, 50.0, 1.0),
            (4, 2, 1, 1, 50.0, 49.0),
        ]
        combined_log = log.union(
            create_dataframe(spark, schemas.SUBSCRIPTIONS.schema, repeat_churn_rows)
        )
        assert_rows_equal(journeys.plan_transitions(combined_log), expected)

    def test_movements_sum_to_revenue_change(self, log, plans):
        expected = [
            (JANUARY, 360, 0, 0, 0, 360),
            (FEBRUARY, 120, 0, 0, 0, 480),
            (MARCH, 0, 0, -40, -120, 320),
        ]
        assert_rows_equal(revenue.revenue_movements(log, plans, MID_APRIL), expected)

    def test_cohort_retention_includes_months_without_paying_customers(self, log):
        january = [(day("2020-01-01"), months, 2, 2, 100.0) for months in range(3)]
        february = [
            (day("2020-02-01"), 0, 1, 1, 100.0),
            (day("2020-02-01"), 1, 1, 0, 0.0),
        ]
        assert_rows_equal(
            retention.cohort_retention(log, MID_APRIL), january + february
        )

    def test_survival_counts_censored_customers_as_at_risk(self, log):
        assert_rows_equal(
            retention.churn_survival(log, MID_APRIL), [(1, 30, 2, 1, 0.5)]
        )
        assert_rows_equal(retention.churn_survival(log, FEBRUARY), [])

    def test_churn_is_counted_only_after_winback_window_closes(self, log):
        assert_rows_equal(retention.winbacks(log, 49, day("2020-04-19")), [])
        expected = [(day("2020-03-01"), 1, 1, 100.0, 49.0)]
        assert_rows_equal(retention.winbacks(log, 49, day("2020-04-20")), expected)

    def test_projection_retains_customers_on_plans_without_outgoing_transitions(
        self, log
    ):
        expected = [(1, 1, 2 / 3), (1, 2, 0.0), (1, 3, 1.0), (1, 4, 4 / 3)]
        assert_rows_equal(
            retention.plan_mix_projection(log, months=1, report_date=MID_APRIL),
            expected,
        )


class TestBank:
    @pytest.fixture
    def transactions(self, spark):
        rows = [
            (1, "2020-01-22", "deposit", 310),
            (1, "2020-03-01", "purchase", 400),
            (1, "2020-03-11", "deposit", 90),
            (1, "2020-04-02", "purchase", 5),
        ]
        return create_dataframe(spark, schemas.TRANSACTIONS.schema, rows)

    @pytest.fixture
    def nodes(self, spark):
        rows = [
            (1, 1, 1, "2020-01-01", "2020-03-20"),
            (1, 2, 1, "2020-02-28", "2020-03-01"),
            (1, 1, 2, "2020-04-01", "9999-12-31"),
        ]
        return create_dataframe(spark, schemas.CUSTOMER_NODES.schema, rows)

    def test_statements_include_inactive_days_and_days_before_first_deposit(
        self, transactions
    ):
        expected = [
            (1, JANUARY, 0, 310, 0, 310, 0, 310, 100.0),
            (1, FEBRUARY, 310, 0, 0, 310, 310, 310, 310.0),
            (1, MARCH, 310, 90, 400, 0, -90, 0, -29.03),
        ]
        assert_rows_equal(balances.monthly_statement(transactions, MID_APRIL), expected)

    def test_zero_balance_ends_overdraft(self, transactions):
        recovered = (1, day("2020-03-01"), day("2020-03-10"), 10, -90)
        still_open = (1, day("2020-04-02"), None, None, -5)
        assert_rows_equal(
            balances.overdraft_periods(transactions), [recovered, still_open]
        )

    def test_interest_is_rounded_down_and_compounded(self, transactions):
        expected = [(1, JANUARY, 46, 356), (1, FEBRUARY, 53, 409), (1, MARCH, 14, 113)]
        assert_rows_equal(
            balances.compound_interest(transactions, Fraction(3, 20), MID_APRIL),
            expected,
        )

    def test_dormancy_is_evaluated_as_of_report_date(self, transactions):
        expected = [(1, day("2020-01-22"), 38, 310)]
        assert_rows_equal(
            activity.dormant_accounts(transactions, 38, FEBRUARY), expected
        )
        assert_rows_equal(activity.dormant_accounts(transactions, 39, FEBRUARY), [])

    def test_debit_spike_threshold_is_exclusive(self, spark):
        spending = {
            "2020-01-01": 999,
            "2020-01-04": 10,
            "2020-01-05": 20,
            "2020-01-06": 31,
        }
        rows = [
            (1, txn_date, "purchase", amount) for txn_date, amount in spending.items()
        ]
        transactions = create_dataframe(spark, schemas.TRANSACTIONS.schema, rows)
        spikes = anomalies.debit_spikes(
            transactions, lookback_days=2, factor=2, min_prior_days=1
        )
        assert_rows_equal(spikes, [(1, day("2020-01-06"), 31, 2, 30)])

    def test_gap_is_measured_from_running_max_end_date(self, nodes):
        issues = stays.gaps_and_overlaps(nodes).select(
            "start_date", "covered_until", "issue"
        )
        overlap = (day("2020-02-28"), day("2020-03-20"), "overlap")
        assert_rows_equal(
            issues, [overlap, (day("2020-04-01"), day("2020-03-20"), "gap")]
        )

    def test_open_ended_stay_occupies_node_through_report_date(self, nodes):
        occupancy = capacity.daily_occupancy(nodes, day("2020-04-02")).filter(
            "node_id = 2"
        )
        assert_rows_equal(
            occupancy, [(1, 2, day("2020-04-01"), 1), (1, 2, day("2020-04-02"), 1)]
        )

    def test_enclosing_stay_resumes_after_nested_stay_ends(self, transactions, nodes):
        expected = [
            (1, 1, JANUARY, 1, 310, 0),
            (2, 1, MARCH, 1, 0, 400),
            (1, 1, MARCH, 1, 90, 0),
            (1, 2, day("2020-04-30"), 1, 0, 5),
        ]
        assert_rows_equal(traffic.transaction_volume(transactions, nodes), expected)

    def test_balance_without_active_stay_has_null_region(self, transactions, nodes):
        expected = [
            (JANUARY, 1, 1, 310, 0),
            (FEBRUARY, 2, 1, 310, 0),
            (MARCH, None, 1, 0, 0),
        ]
        assert_rows_equal(
            traffic.region_balances(transactions, nodes, MID_APRIL), expected
        )


class TestSales:
    CHANGE = day("2020-01-13")

    @pytest.fixture
    def clean(self, spark):
        weeks = {
            "7/1/19": (4, 80),
            "6/1/20": (10, 100),
            "13/1/20": (12, 150),
            "3/2/20": (1, 1),
        }
        rows = [(week, "EAST", "Retail", "C1", None, *weeks[week]) for week in weeks]
        return clean_weekly_sales(
            create_dataframe(spark, schemas.WEEKLY_SALES.schema, rows)
        )

    def test_change_date_falls_in_post_period(self, clean):
        result = trends.before_and_after(
            clean, self.CHANGE, weeks=3, dimensions=["customer_type"]
        )
        expected_values = (None, 100, 150, 50, 50.0)
        assert_rows_equal(
            result, [("all", *expected_values), ("customer_type", *expected_values)]
        )

    def test_bridge_components_sum_to_sales_change(self, clean):
        bridge = trends.change_bridge(clean, self.CHANGE, weeks=1)
        assert_rows_equal(bridge, [("EAST", "Retail", 100, 150, 20, 30)])

    def test_yoy_growth_is_null_without_matching_prior_year_week(self, clean):
        expected = [
            ("EAST", 2019, 1, 80, 80, None, None),
            ("EAST", 2020, 1, 100, 100, 80, 25.0),
            ("EAST", 2020, 2, 150, 250, None, None),
            ("EAST", 2020, 5, 1, 251, None, None),
        ]
        assert_rows_equal(trends.year_over_year(clean), expected)

    def test_subtotal_is_distinguished_from_null_dimension_value(self, clean):
        expected = [("all", None, 331, 27, 12), ("customer_type", None, 331, 27, 12)]
        assert_rows_equal(trends.subtotals(clean, ["customer_type"]), expected)
