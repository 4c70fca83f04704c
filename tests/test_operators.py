"""Tests for the DataFrame operators, using arbitrary column names and brute-force references."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybook.functions.dates import OPEN_END
from tallybook.operators import (
    averages,
    events,
    intervals,
    markov,
    pairs,
    periods,
    ranks,
    shares,
)
from tallybook.operators.histograms import duration_histogram
from tests.comparison import assert_rows_equal
from tests.tables import day, create_dataframe

START_DATE = date(2020, 1, 1)


def after(days: int) -> date:
    return START_DATE + timedelta(days=days)


class TestEvents:
    @pytest.fixture
    def visits(self, spark):
        rows = [
            ("a", None, 9),
            ("a", after(1), 1),
            ("a", after(1), 1),
            ("a", after(1), None),
        ]
        rows += [("a", after(5), 2), ("b", after(2), 3)]
        return create_dataframe(spark, "user string, seen date, page int", rows)

    def test_nth_event_counts_duplicates_separately(self, visits):
        assert_rows_equal(
            events.nth_event(visits, ["user"], ["seen", "page"], 4),
            [("a", after(1), 1)],
        )

    def test_nth_event_is_one_based(self, visits):
        with pytest.raises(ValueError, match="counts from 1"):
            events.nth_event(visits, ["user"], ["seen"], 0)

    def test_state_as_of_breaks_ties_with_null_lowest(self, visits):
        result = events.state_as_of(
            visits, ["user"], "seen", after(2), tiebreak=["page"]
        )
        assert_rows_equal(result, [("a", after(1), 1), ("b", after(2), 3)])


class TestPairs:
    @pytest.fixture
    def rows(self):
        rng = random.Random(3)
        days = [None, *map(after, range(40))]
        users = [None, "a", "a", "b", "c"]
        return [
            (rng.choice(users), rng.choice(days), rng.randrange(4)) for _ in range(200)
        ]

    @pytest.fixture
    def arguments(self, spark, rows):
        # A row of kind 1 matches both conditions, so it pairs with itself.
        is_first = F.col("kind").isin(0, 1)
        is_second = F.col("kind").isin(1, 2)
        return (
            create_dataframe(spark, "user string, seen date, kind int", rows),
            "user",
            "seen",
            is_first,
            is_second,
        )

    @pytest.fixture
    def expected(self, rows):
        return [
            (
                user,
                first_date,
                second_date,
                (second_date - first_date).days if first_date and second_date else None,
            )
            for user, first_date, kind in rows
            for other_user, second_date, other_kind in rows
            if user and user == other_user and kind in (0, 1) and other_kind in (1, 2)
        ]

    def test_all_pairs(self, arguments, expected):
        assert_rows_equal(pairs.event_pairs(*arguments), expected)

    def test_ordered_pairs_strictly_increase(self, arguments, expected):
        increasing = [pair for pair in expected if (pair[3] or 0) > 0]
        assert_rows_equal(pairs.event_pairs(*arguments, ordered=True), increasing)

    def test_mean_gap(self, arguments, expected):
        gaps = [gap for *_, gap in expected if gap is not None]
        mean = float(round(Fraction(sum(gaps), len(gaps)), 4))
        assert_rows_equal(pairs.mean_pair_gap(*arguments, places=4), [(mean,)])

    def test_gap_histogram_matches_materialized_pairs(self, arguments):
        expected_df = duration_histogram(
            pairs.event_pairs(*arguments), "gap_days", 7, 25
        )
        assert_rows_equal(
            pairs.pair_gap_histogram(*arguments, 7, 25), expected_df.collect()
        )

    def test_orders_by_timestamp_but_measures_gaps_in_calendar_days(self, spark):
        rows = [(datetime(2020, 1, 1, 9), 1), (datetime(2020, 1, 1, 22), 0)]
        rows += [(datetime(2020, 1, 1, 23), 1), (datetime(2020, 1, 4, 1), 1)]
        df = create_dataframe(spark, "seen timestamp_ntz, kind int", rows).withColumn(
            "user", F.lit(1)
        )
        arguments = (df, "user", "seen", F.col("kind") == 0, F.col("kind") == 1)
        assert_rows_equal(
            pairs.event_pairs(*arguments, ordered=True).select("gap_days"), [(0,), (3,)]
        )
        assert_rows_equal(pairs.mean_pair_gap(*arguments), [(1,)])
        assert_rows_equal(
            pairs.pair_gap_histogram(*arguments, 2, 4), [("0-2", 2), ("3-4", 1)]
        )

    def test_aggregates_a_trillion_pairs_without_materializing_them(self, spark):
        kind = F.col("id") % 2
        df = spark.range(2_000_000).select(
            "id",
            F.lit(1).alias("user"),
            F.date_add(F.lit(START_DATE), kind.cast("int") * 9).alias("seen"),
        )
        arguments = (df, "user", "seen", kind == 0, kind == 1)
        assert_rows_equal(pairs.mean_pair_gap(*arguments), [(9,)])
        assert_rows_equal(
            pairs.pair_gap_histogram(*arguments, 7, 14), [("8-14", 10**12)]
        )


def test_histogram_edges_are_inclusive_and_last_bin_may_be_narrower(spark):
    df = create_dataframe(
        spark, "days int", [(n,) for n in (-9, 0, 5, 6, 10, 11, 12, 13, None)]
    )
    expected = [("0-5", 3), ("6-10", 2), ("11-12", 2), (None, 2)]
    assert_rows_equal(duration_histogram(df, "days", width=5, upper=12), expected)


class TestIntervals:
    SCHEMA = "room int, arrive date, leave date, guest int"

    @pytest.fixture
    def bookings(self):
        rng = random.Random(5)
        starts = [after(rng.randrange(-200, 400)) for _ in range(150)]
        lengths = [0, 1, 9, 70]
        rows = [
            (
                rng.randrange(4),
                start,
                start + timedelta(rng.choice(lengths)),
                rng.randrange(3),
            )
            for start in starts
        ]
        return [*rows, *rows[:10], (0, after(100), OPEN_END, 1)]

    def test_merges_adjacent_intervals_but_not_across_gaps(self, spark):
        rows = [
            (1, after(a), after(b))
            for a, b in [(0, 9), (0, 9), (2, 3), (10, 11), (13, 13)]
        ]
        df = create_dataframe(spark, self.SCHEMA, rows)
        merged = intervals.merge_intervals(df, ["room"], "arrive", "leave")
        assert_rows_equal(
            merged, [(1, after(0), after(11), 3), (1, after(13), after(13), 1)]
        )

    def test_trimmed_intervals_cover_each_day_once(self, spark):
        rows = [
            (1, after(a), after(b))
            for a, b in [(0, 9), (0, 9), (2, 3), (5, 11), (13, 13)]
        ]
        df = create_dataframe(spark, self.SCHEMA, rows)
        trimmed = intervals.trim_overlaps(df, ["room"], "arrive", "leave")
        assert_rows_equal(
            trimmed, [(1, after(a), after(b)) for a, b in [(0, 9), (10, 11), (13, 13)]]
        )

    def test_daily_coverage(self, spark, bookings):
        expected = Counter(
            (room, night)
            for room, start, end, _ in bookings
            for night in map(after, range(-200, 301))
            if start <= night <= end
        )
        df = create_dataframe(spark, self.SCHEMA, bookings)
        result = intervals.daily_coverage(
            df, ["room"], "arrive", "leave", through=after(300)
        )
        assert_rows_equal(result, [(*key, count) for key, count in expected.items()])

    @pytest.mark.parametrize("horizon", [after(-900), after(50), after(900)])
    def test_single_shuffle_join_matches_default_for_hot_and_cold_keys(
        self, spark, as_if_huge, bookings, horizon
    ):
        hot_rows = [booking for booking in bookings if booking[0] == 0] * 50
        cold_rows = [(9, after(-70), after(400), 1), *[(9, after(5), after(9), 2)] * 2]
        invalid_rows = [
            (None, after(0), after(9), 3),
            (9, None, after(9), 4),
            (9, after(9), after(0), 5),
        ]
        nights = [None, *map(after, range(-210, 500)), day("2098-01-01")]
        points = [(room, night) for room in (0, 8, 9, 9, None) for night in nights]
        arguments = (
            create_dataframe(spark, "room int, night date", points),
            create_dataframe(spark, self.SCHEMA, hot_rows + cold_rows + invalid_rows),
            *("room", "night", "arrive", "leave", ["guest"], horizon),
        )
        expected = intervals.join_covering_interval(*arguments).collect()
        assert_rows_equal(
            intervals.join_covering_interval(*arguments, shuffle_once=True), expected
        )

    @pytest.mark.parametrize("horizon", [after(-900), after(50), after(900)])
    def test_joins_latest_covering_interval_at_any_horizon(
        self, spark, bookings, horizon
    ):
        def find_expected_guest(room, night):
            covering = [
                (start, guest_id)
                for booked_room, start, end, guest_id in bookings
                if booked_room == room and night and start <= night <= end
            ]
            return max(covering)[1] if covering else None

        nights = [None, *map(after, range(-210, 500)), day("2098-01-01")]
        points = [(room, night) for room in (0, 1, 2, 9, None) for night in nights]
        result = intervals.join_covering_interval(
            create_dataframe(spark, "room int, night date", points),
            create_dataframe(spark, self.SCHEMA, bookings),
            *("room", "night", "arrive", "leave", ["guest"], horizon),
        )
        assert_rows_equal(
            result, [(*point, find_expected_guest(*point)) for point in points]
        )


def test_forward_fills_missing_months_through_last_complete_month(spark):
    rows = [("a", "2020-01-31", 1), ("a", "2020-03-31", 2), ("a", "2020-05-31", 3)]
    df = create_dataframe(spark, "meter string, month date, level int", rows)
    expected = [
        ("2020-01-31", 1),
        ("2020-02-29", 1),
        ("2020-03-31", 2),
        ("2020-04-30", 2),
    ]
    filled = periods.forward_fill_months(
        df, ["meter"], "month", through=day("2020-05-30")
    )
    assert_rows_equal(filled, [("a", day(month), level) for month, level in expected])


def test_finds_missing_periods_within_and_across_bitmap_words(spark):
    rng = random.Random(9)
    weeks_by_meter = {
        "dense": [n for n in range(-200, 200) if rng.random() < 0.9],
        "sparse": sorted(rng.sample(range(-999, 999), 20)),
        "full": list(range(-64, 129)),
        None: [-65, -64, -1, 0, 63, 65, 127, 192],
    }
    rows = [
        (meter, week) for meter, weeks in weeks_by_meter.items() for week in weeks * 2
    ]
    expected = [
        (meter, prev_week + 1, next_week - 1)
        for meter, weeks in weeks_by_meter.items()
        for prev_week, next_week in pairwise(weeks)
        if next_week > prev_week + 1
    ]
    df = create_dataframe(spark, "meter string, week int", rows)
    assert_rows_equal(
        periods.find_missing_periods(df, ["meter"], F.col("week")), expected
    )


def test_period_over_period_skips_gaps_and_keeps_null_values(spark):
    rows = [
        ("a", 1, 10),
        ("a", 4, None),
        ("a", 5, 30),
        ("a", None, 0),
        (None, 1, 0),
        (None, 2, 0),
    ]
    df = create_dataframe(spark, "meter string, week int, level int", rows)
    result = periods.period_over_period(df, ["meter"], "week", "level")
    assert result.columns[-2:] == ["next_week", "next_level"]
    assert_rows_equal(result, [("a", 1, 10, 4, None), ("a", 4, None, 5, 30)])


class TestRanks:
    @pytest.mark.parametrize(
        ("kind", "convert"), [("double", float), ("string", str), ("date", after)]
    )
    def test_percentiles_support_any_orderable_type(
        self, spark, as_if_huge, kind, convert
    ):
        rng = random.Random(7)
        sizes = {None: 2001, "b": 30}
        groups = {
            name: [convert(rng.randrange(900)) for _ in range(sizes[name])]
            for name in sizes
        }
        rows = [(name, value) for name, values in groups.items() for value in values]
        percentiles = {"min": 0, "third": 33, "half": 50, "max": 100}
        expected = [
            (
                name,
                label,
                sorted(values)[max((len(values) * percentile + 50) // 100, 1) - 1],
            )
            for name, values in groups.items()
            for label, percentile in percentiles.items()
        ]
        df = create_dataframe(spark, f"name string, value {kind}", rows)
        assert_rows_equal(
            ranks.rank_percentiles(df, ["name"], "value", percentiles), expected
        )

    def test_small_groups_keep_first_label_when_percentile_ranks_collide(self, spark):
        rows = [(size, value) for size in (1, 2, 3) for value in [None, 20, 30][:size]]
        result = ranks.rank_percentiles(
            create_dataframe(spark, "size int, x int", rows), ["size"], "x"
        )
        expected = [
            (1, "Median", None),
            (2, "Median", None),
            (2, "80th Percentile", 20),
        ]
        assert_rows_equal(
            result, [*expected, (3, "Median", 20), (3, "95th Percentile", 30)]
        )

    def test_percentiles_without_grouping_keys(self, spark, as_if_huge):
        result = ranks.rank_percentiles(spark.range(1, 1001), [], "id")
        assert_rows_equal(
            result,
            [("Median", 500), ("80th Percentile", 800), ("95th Percentile", 950)],
        )

    @pytest.mark.parametrize(
        "values", [[4], [4, 4, 4], [1, 2], [1, 1, 1, 1, 2, 3, 3], range(23)]
    )
    def test_quantile_scores_count_strictly_lower_values(self, spark, values):
        df = create_dataframe(spark, "x int", [(value,) for value in values])
        expected = [
            (x, 1 + 5 * sum(other < x for other in values) // len(values))
            for x in values
        ]
        assert_rows_equal(
            ranks.with_quantile_scores(df, {"score": F.col("x")}, 5), expected
        )


class TestSharesAndAverages:
    @pytest.fixture
    def orders(self, spark):
        rows = [
            ("a", "x", 1, 1),
            ("a", "x", 2, 1),
            ("a", "y", 3, None),
            ("b", "x", 10, 2),
        ]
        rows += [("c", None, None, 0), (None, "z", -16, 4)]
        return create_dataframe(
            spark, "buyer string, shop string, paid int, items int", rows
        )

    def test_entity_share_counts_distinct_entities_per_group(self, orders):
        result = shares.entity_share(
            orders, "buyer", F.col("paid").isNotNull(), by=["shop"]
        )
        assert_rows_equal(
            result, [("x", 2, 3, 66.7), ("y", 1, 3, 33.3), ("z", 0, 3, 0.0)]
        )

    def test_pivot_share_includes_unlisted_categories_in_total(self, orders):
        result = shares.pivot_share(orders, ["buyer"], "shop", {"x_pct": "x"}, "paid")
        assert_rows_equal(
            result, [("a", 50.0), ("b", 100.0), ("c", None), (None, None)]
        )

    def test_shares_are_null_when_total_is_zero(self, orders):
        result = shares.share_of_total(orders, ["buyer"], "paid")
        assert_rows_equal(
            result,
            [("a", 6, None), ("b", 10, None), ("c", None, None), (None, -16, None)],
        )

    def test_share_of_total_supports_fractional_values(self, spark):
        df = create_dataframe(
            spark, "shop string, kilos double", [("x", 0.25), ("y", 0.75)]
        )
        result = shares.share_of_total(df, ["shop"], "kilos")
        assert_rows_equal(result, [("x", 0.25, 25), ("y", 0.75, 75)])

    def test_ratio_of_sums_ignores_nulls_per_column(self, orders):
        result = averages.ratio_of_sums(orders, ["buyer"], "paid", "items")
        assert_rows_equal(result, [("a", 3), ("b", 5), ("c", None), (None, -4)])

    def test_all_null_group_counts_only_toward_mean_group_size(self, orders):
        assert_rows_equal(
            averages.mean_of_group_means(orders, ["buyer"], "paid"), [(-1.33, 2)]
        )


class TestMarkovChains:
    SCHEMA = "source bigint, target bigint, moves bigint"
    STATES = 60

    def counts(self, shape: str) -> np.ndarray:
        rng = np.random.default_rng(11)
        counts = rng.integers(1, 9, (self.STATES,) * 2) * (
            rng.random((self.STATES,) * 2) < 0.03
        )
        if shape == "hub":
            counts[:, 0] = 500
            counts[0, :] = 1
        return counts

    def chain(self, spark, counts):
        rows = [(int(a), int(b), int(counts[a, b])) for a, b in np.argwhere(counts)]
        return create_dataframe(
            spark,
            self.SCHEMA,
            rows + [(None, state, 0) for state in range(self.STATES)],
        )

    @pytest.mark.parametrize("shape", ["sparse", "hub"])
    def test_long_run_shares_approximate_stationary_distribution(
        self, spark, as_if_huge, shape
    ):
        counts = self.counts(shape)
        adjusted_counts = counts + (counts.sum(axis=1, keepdims=True) == 0)
        transition_matrix = adjusted_counts / adjusted_counts.sum(axis=1, keepdims=True)
        exact = np.linalg.solve(
            np.eye(self.STATES) - 0.85 * transition_matrix.T, np.ones(self.STATES)
        )
        result = dict(markov.long_run_shares(self.chain(spark, counts)).collect())
        assert result == pytest.approx(dict(enumerate(exact / exact.sum())), rel=0.001)
        assert sum(result.values()) == pytest.approx(1)

    def test_long_run_shares_raises_when_not_converged(self, spark):
        with pytest.raises(RuntimeError, match="did not settle"):
            markov.long_run_shares(
                self.chain(spark, self.counts("sparse")), max_stages=1
            )

    def test_initial_state_outside_chain_keeps_its_weight(self, spark):
        initial_weights = create_dataframe(
            spark, "state bigint, weight bigint", [(0, 10), (-1, 5)]
        )
        result = markov.project(
            self.chain(spark, self.counts("sparse")), initial_weights, 3
        )
        assert_rows_equal(
            result.filter("state = -1"), [(-1, step, 5) for step in (1, 2, 3)]
        )
        assert_rows_equal(
            result.groupBy("step").sum("weight"), [(step, 15) for step in (1, 2, 3)]
        )

    def test_projection_matches_transition_matrix_powers(self, spark, as_if_huge):
        counts = self.counts("sparse")
        counts[0, :] = 1
        counts_with_self_loops = counts + np.diag(counts.sum(axis=1) == 0)
        transition_matrix = counts_with_self_loops / counts_with_self_loops.sum(
            axis=1, keepdims=True
        )
        initial_weights = create_dataframe(
            spark, "state bigint, weight bigint", [(0, 100), (7, 50)]
        )
        expected = {
            (state, step): weight
            for step in range(1, 9)
            for state, weight in enumerate(
                [100, 50] @ np.linalg.matrix_power(transition_matrix, step)[[0, 7]]
            )
        }
        result = markov.project(self.chain(spark, counts), initial_weights, 8).collect()
        assert len(result) == len(expected)
        assert {(row.state, row.step): row.weight for row in result} == pytest.approx(
            expected
        )
