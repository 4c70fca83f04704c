"""Tests for the standard reports, using small tables with hand-computed expected results."""

from decimal import Decimal

import pytest

from tallybook.plans.ledger import reports as ledger
from tallybook.plans.nodes import assignments
from tallybook.plans.sales import reports as sales
from tallybook.plans.sales.cleansing import clean_weekly_sales
from tallybook.plans.subscriptions import lifecycle
from tallybook.sources import schemas
from tests.comparison import assert_rows_equal
from tests.tables import day, create_dataframe


def collect_as_tuples(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


class TestSubscriptions:
    @pytest.fixture
    def plans(self, spark):
        rows = [
            (0, "trial", Decimal(0)),
            (1, "basic monthly", Decimal(10)),
            (2, "pro monthly", Decimal(20)),
            (3, "pro annual", Decimal(200)),
            (4, "churn", None),
        ]
        return create_dataframe(spark, schemas.PLANS.schema, rows)

    @pytest.fixture
    def log(self, spark):
        histories = {
            1: [(0, "2020-01-01"), (4, "2020-01-08")],
            2: [
                (0, "2020-01-15"),
                (1, "2020-01-22"),
                (2, "2020-02-01"),
                (3, "2020-02-14"),
            ],
            3: [(0, "2020-02-01"), (3, "2020-03-03")],
            4: [
                (0, "2020-01-01"),
                (2, "2020-01-08"),
                (1, "2020-06-01"),
                (3, "2021-01-01"),
            ],
            5: [(0, "2020-12-31")],
            9: [(0, "2021-01-05"), (1, "2021-01-12"), (4, "2021-03-01")],
        }
        rows = [
            (customer, *change)
            for customer in histories
            for change in histories[customer]
        ]
        return create_dataframe(spark, schemas.SUBSCRIPTIONS.schema, rows)

    def test_journey_filters_by_optional_max_customer_id(self, log, plans):
        assert lifecycle.customer_journey(log, plans).count() == 16
        assert lifecycle.customer_journey(log, plans, max_customer_id=8).count() == 13
        assert_rows_equal(
            lifecycle.customer_journey(log, plans, max_customer_id=1),
            [(1, "trial", 0, day("2020-01-01")), (1, "churn", None, day("2020-01-08"))],
        )

    def test_customer_count(self, log):
        assert_rows_equal(lifecycle.customer_count(log), [(6,)])

    def test_trial_starts_skip_empty_months(self, log):
        expected = [
            ("2020-01-01", 3),
            ("2020-02-01", 1),
            ("2020-12-01", 1),
            ("2021-01-01", 1),
        ]
        assert_rows_equal(lifecycle.trial_starts_by_month(log), expected)

    def test_plan_events_include_only_later_years(self, log, plans):
        expected = [("trial", 1), ("basic monthly", 1), ("pro annual", 1), ("churn", 1)]
        assert_rows_equal(lifecycle.plan_events_after_year(log, plans), expected)
        assert_rows_equal(lifecycle.plan_events_after_year(log, plans, year=2021), [])

    def test_churn_rate_counts_all_customers(self, log):
        assert_rows_equal(lifecycle.churn_rate(log), [(6, 33.3)])
        assert_rows_equal(lifecycle.churn_rate(log.filter("plan_id <> 4")), [(6, 0.0)])

    def test_churn_after_trial(self, log, plans):
        assert_rows_equal(lifecycle.churn_after_trial(log, plans), [(1, 17)])

    def test_unknown_plans_are_not_ranked_but_their_customers_are_counted(
        self, spark, plans
    ):
        rows = [
            (1, 0, "2020-01-01"),
            (1, 99, "2020-01-02"),
            (1, 4, "2020-01-03"),
            (2, 99, None),
        ]
        log = create_dataframe(spark, schemas.SUBSCRIPTIONS.schema, rows)
        assert_rows_equal(lifecycle.churn_after_trial(log, plans), [(1, 50)])
        assert_rows_equal(
            lifecycle.post_trial_plan_mix(log, plans), [("churn", 1, 100.0)]
        )

    def test_post_trial_mix_may_total_under_100(self, log, plans):
        other_plans = [
            (name, 1, 16.7) for name in ("pro monthly", "pro annual", "churn")
        ]
        plan_mix_df = lifecycle.post_trial_plan_mix(log, plans)
        assert_rows_equal(plan_mix_df, [("basic monthly", 2, 33.3), *other_plans])

    def test_plan_mix_as_of_date_is_inclusive(self, log, plans):
        other_plans = [(name, 1, 20.0) for name in ("trial", "basic monthly", "churn")]
        assert_rows_equal(
            lifecycle.plan_mix_as_of(log, plans),
            [("pro annual", 2, 40.0), *other_plans],
        )
        assert_rows_equal(
            lifecycle.plan_mix_as_of(log, plans, day("2020-01-01")),
            [("trial", 2, 100.0)],
        )

    def test_annual_starts_do_not_require_prior_plan(self, log, plans):
        assert_rows_equal(lifecycle.annual_starts_in_year(log, plans), [(2,)])

    def test_upgrades_require_prior_monthly_plan(self, log):
        assert_rows_equal(lifecycle.monthly_to_annual_upgrades(log), [(1,)])

    def test_days_to_annual(self, log):
        assert_rows_equal(lifecycle.avg_days_to_annual(log), [(142,)])
        assert_rows_equal(
            lifecycle.days_to_annual_histogram(log),
            [("0-30", 1), ("31-60", 1), (None, 1)],
        )

    def test_downgrades(self, log):
        assert_rows_equal(
            lifecycle.downgrades(log), [(4, day("2020-01-08"), day("2020-06-01"))]
        )
        assert_rows_equal(lifecycle.downgrades(log, year=2021), [])


class TestNodes:
    @pytest.fixture
    def regions(self, spark):
        return create_dataframe(
            spark, schemas.REGIONS.schema, [(1, "North"), (2, "South")]
        )

    @pytest.fixture
    def nodes(self, spark):
        rows = [
            (1, 1, 1, "2020-01-01", "2020-01-04"),
            (1, 1, 2, "2020-01-05", "2020-01-15"),
            (1, 1, 1, "2020-01-16", "2020-01-20"),
            (1, 1, 3, "2020-01-21", "9999-12-31"),
            (2, 1, 1, "2020-01-01", "2020-01-01"),
            (2, 1, 2, "2020-01-02", "2020-01-22"),
            (3, 2, 1, "2020-01-01", "2020-01-06"),
            (3, 2, 2, "2020-01-07", "2020-01-16"),
        ]
        return create_dataframe(spark, schemas.CUSTOMER_NODES.schema, rows)

    def test_counts(self, nodes, regions):
        assert_rows_equal(assignments.node_count(nodes), [(3,)])
        assert_rows_equal(
            assignments.node_count_by_region(nodes, regions),
            [("North", 3), ("South", 2)],
        )
        assert_rows_equal(
            assignments.customers_by_region(nodes, regions),
            [("North", 2), ("South", 1)],
        )

    def test_avg_dwell_days_rounds_half_up(self, nodes):
        assert_rows_equal(assignments.avg_dwell_days(nodes), [(9,)])

    def test_tied_percentiles_keep_first_label(self, nodes, regions):
        expected = [
            ("North", "Median", 7),
            ("North", "80th Percentile", 10),
            ("North", "95th Percentile", 20),
            ("South", "Median", 5),
            ("South", "80th Percentile", 9),
        ]
        assert_rows_equal(assignments.dwell_percentiles(nodes, regions), expected)


class TestLedger:
    @pytest.fixture
    def transactions(self, spark):
        rows = [
            (1, "2020-01-05", "deposit", 60),
            (1, "2020-01-05", "deposit", 60),
            (1, "2020-01-20", "purchase", 20),
            (1, "2020-02-10", "deposit", 5),
            (1, "2020-04-01", "deposit", 95),
            (2, "2020-01-10", "withdrawal", 50),
            (2, "2020-02-10", "deposit", 100),
            (3, "2020-01-03", "deposit", 10),
            (3, "2020-01-04", "deposit", 10),
            (3, "2020-01-05", "purchase", 10),
            (3, "2020-01-06", "withdrawal", 10),
            (3, "2020-02-01", "deposit", 30),
        ]
        return create_dataframe(spark, schemas.TRANSACTIONS.schema, rows)

    def test_totals_by_type_are_unsigned(self, transactions):
        expected = [("deposit", 370, 8), ("purchase", 30, 2), ("withdrawal", 60, 2)]
        assert_rows_equal(ledger.totals_by_type(transactions), expected)

    def test_deposit_profile_is_a_mean_of_means(self, transactions):
        assert_rows_equal(ledger.avg_deposit_profile(transactions), [(57.22, 3)])

    def test_active_customers_have_exactly_one_non_deposit_transaction(
        self, transactions
    ):
        assert_rows_equal(
            ledger.monthly_active_customers(transactions), [("2020-01-01", 1)]
        )

    def test_closing_balances_skip_inactive_months(self, transactions):
        expected = [
            (1, day("2020-01-31"), 100),
            (1, day("2020-02-29"), 105),
            (1, day("2020-04-30"), 200),
            (2, day("2020-01-31"), -50),
            (2, day("2020-02-29"), 50),
            (3, day("2020-01-31"), 0),
            (3, day("2020-02-29"), 30),
        ]
        assert_rows_equal(ledger.monthly_closing_balance(transactions), expected)

    def test_balance_growth_threshold_is_exclusive(self, transactions):
        balances_df = ledger.monthly_closing_balance(transactions)
        assert_rows_equal(ledger.balance_growth_share(balances_df), [(0.3333,)])
        assert_rows_equal(
            ledger.balance_growth_share(balances_df, threshold_pct=4), [(0.6667,)]
        )


class TestSales:
    @pytest.fixture
    def clean(self, spark):
        rows = [
            ("31/8/20", "ASIA", "Retail", "C1", "New", 40, 23),
            ("31/8/20", "ASIA", "Shopify", "F3", "New", 0, 77),
            ("03/08/2020", "EUROPE", "Retail", "null", "Guest", 10, 100),
            ("1/1/18", "ASIA", "Retail", "F2", "Existing", 4, 10),
            ("7/8/95", "ASIA", "Retail", None, "Guest", None, 40),
        ]
        return clean_weekly_sales(
            create_dataframe(spark, schemas.WEEKLY_SALES.schema, rows)
        )

    def test_clean_rows_have_the_declared_schema(self, clean):
        actual_schema = ", ".join(f"{name} {dtype}" for name, dtype in clean.dtypes)
        assert actual_schema == schemas.CLEAN_WEEKLY_SALES.schema

    def test_cleansing(self, clean):
        derived_df = clean.select(
            "week_date", "week_number", "age_band", "demographic", "avg_transaction"
        )
        assert collect_as_tuples(derived_df) == [
            (day("2020-08-31"), 35, "Young Adults", "Couples", 0.58),
            (day("2020-08-31"), 35, "Retirees", "Families", None),
            (day("2020-08-03"), 31, "unknown", "unknown", 10.0),
            (day("2018-01-01"), 0, "Middle Aged", "Families", 2.5),
            (day("1995-08-07"), 32, "unknown", "unknown", None),
        ]

    def test_week_day_names(self, clean):
        assert_rows_equal(sales.week_day_names(clean), [("Monday",)])

    def test_row_counts_do_not_sum_transactions(self, clean):
        assert collect_as_tuples(sales.rows_by_year(clean)) == [
            (1995, 0),
            (2018, 1),
            (2020, 3),
        ]
        assert_rows_equal(
            sales.rows_by_platform(clean), [("Retail", 4), ("Shopify", 1)]
        )

    def test_sales_by_region_month_aggregates_across_years(self, clean):
        expected = [("ASIA", 1, 10), ("ASIA", 8, 140), ("EUROPE", 8, 100)]
        assert collect_as_tuples(sales.sales_by_region_month(clean)) == expected

    def test_missing_platform_has_null_share(self, clean):
        expected = [
            (1995, 8, 100.0, None),
            (2018, 1, 100.0, None),
            (2020, 8, 61.5, 38.5),
        ]
        assert_rows_equal(sales.platform_share_by_month(clean), expected)

    def test_demographic_shares(self, clean):
        expected = [
            (1995, None, None, 100.0),
            (2018, None, 100.0, None),
            (2020, 11.5, 38.5, 50.0),
        ]
        assert_rows_equal(sales.demographic_share_by_year(clean), expected)

    def test_retail_contributions_are_sorted_descending(self, clean):
        assert collect_as_tuples(sales.retail_segment_contribution(clean)) == [
            ("unknown", "unknown", 140, 80.92),
            ("Young Adults", "Couples", 23, 13.29),
            ("Middle Aged", "Families", 10, 5.78),
        ]

    def test_transaction_size_is_a_ratio_of_sums(self, clean):
        sizes_df = sales.avg_transaction_size(clean)
        expected = [(1995, "Retail", None), (2018, "Retail", 3), (2020, "Retail", 2)]
        assert_rows_equal(sizes_df, [*expected, (2020, "Shopify", None)])
        assert [row.calendar_year for row in sizes_df.collect()] == [
            1995,
            2018,
            2020,
            2020,
        ]
