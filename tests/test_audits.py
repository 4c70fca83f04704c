"""Test the source data audits on small examples with nulls, ties and duplicates."""

from datetime import datetime
from itertools import product

import pytest

from tallybook.plans.audit.quality import source_quality, compute_quality_metrics
from tallybook.plans.audit.timeliness import load_delays
from tallybook.plans.sales.cleansing import filter_dated_sales
from tallybook.plans.sales.restatements import double_counting
from tallybook.sources import schemas
from tests.comparison import assert_rows_equal
from tests.tables import create_dataframe

at = datetime.fromisoformat


def week(week_date, sales, loaded_at, region="EAST"):
    return (
        week_date,
        region,
        "Retail",
        "null",
        "New",
        1,
        sales,
        loaded_at and at(loaded_at),
    )


def test_counts_incomplete_duplicate_and_orphan_rows(spark):
    change = (1, 9, "2020-01-01")
    stay = (1, 1, 1, "2020-01-01", "2020-01-02")
    tables = {
        schemas.SUBSCRIPTIONS: [
            change,
            (*change, at("2020-01-02")),
            (None, 0),
            (None, 0),
            (2,),
        ],
        schemas.PLANS: [(0, "trial")],
        schemas.CUSTOMER_NODES: [stay, stay, (None, 2)],
        schemas.REGIONS: [(1, "North")],
        schemas.TRANSACTIONS: [
            (1, "2020-01-01", "", 5),
            (2, "2020-01-01", "fee", 5),
            (None,),
        ],
        schemas.WEEKLY_SALES: [],
    }
    expected = [
        ("subscriptions", 5, 3, 2, 2),
        ("customer_nodes", 3, 1, 1, 1),
        ("customer_transactions", 3, 1, 0, 1),
        ("weekly_sales", 0, 0, 0, 0),
    ]
    source_dfs = [
        create_dataframe(spark, table.schema, rows) for table, rows in tables.items()
    ]
    assert_rows_equal(source_quality(*source_dfs), expected)


@pytest.mark.parametrize("many_parents", [False, True])
def test_counts_hot_rare_and_null_foreign_keys_consistently(
    spark, as_if_huge, many_parents
):
    hot_key_rows = [(1, 5), (2, 5), (2, None), (None, 5)] * 100
    rare_key_rows = [(3, 5), (3, 5), (3, 6), (4, None), (4, None), (None, None)]
    parent_df = create_dataframe(spark, "parent bigint", [(1,), (3,), (None,)])
    child_df = create_dataframe(
        spark, "parent bigint, amount bigint", hot_key_rows + rare_key_rows
    )
    metrics = compute_quality_metrics(
        "t", child_df, parent_df, many_parents=many_parents
    )
    assert_rows_equal(metrics, [("t", 406, 203, 398, 202)])
    empty_metrics = compute_quality_metrics(
        "t", child_df.limit(0), parent_df, many_parents=many_parents
    )
    assert_rows_equal(empty_metrics, [("t", 0, 0, 0, 0)])


def test_special_strings_do_not_cause_false_duplicates(spark):
    # Synthetic strings that could be mistaken for a delimiter, an escape or a null.
    texts = [
        None,
        "",
        " ",
        "null",
        "a",
        "A",
        "a|",
        "|a",
        "|",
        "\\",
        "\\\\",
        "\\|",
        "\\N",
        "N",
    ]
    rows = [(*values, 1) for values in product(texts, repeat=3)]
    df = create_dataframe(
        spark, "a string, b string, c string, amount bigint", rows * 2
    )
    incomplete_count = sum(None in row for row in rows)
    assert_rows_equal(
        compute_quality_metrics("t", df),
        [("t", 2 * len(rows), 2 * incomplete_count, len(rows), 0)],
    )

    metrics = compute_quality_metrics(
        "t", df, create_dataframe(spark, "a string", [("|",)])
    )
    orphan_count = sum(row[0] not in (None, "|") for row in rows)
    assert_rows_equal(metrics.select("orphan_rows"), [(2 * orphan_count,)])


def test_invalid_utf8_strings_are_compared_by_bytes(spark):
    # Synthetic invalid UTF-8 values that would all render as the replacement character.
    hex_df = create_dataframe(
        spark, "code string", [("FF",), ("FE",), ("C3",), ("FF",)]
    )
    df = hex_df.selectExpr("string(unhex(code)) AS a", "'' AS b")
    assert_rows_equal(compute_quality_metrics("t", df), [("t", 4, 0, 1, 0)])


def test_load_delays_are_measured_from_week_end_and_exclude_mistyped_years(spark):
    on_time = week("7/9/20", 1, "2020-09-14")
    late = week("7/9/20", 1, "2020-10-13")
    mistyped_years = [week("7/9/70", 1, "2020-09-14"), week("7/9/69", 1, "2020-09-14")]
    missing_dates = [week("junk", 1, "2020-09-14"), week("7/9/20", 1, None)]
    result = load_delays(
        create_dataframe(
            spark,
            schemas.SUBSCRIPTIONS.schema,
            [(1, 1, "2020-09-13", at("2020-09-14 23:59"))],
        ),
        create_dataframe(
            spark,
            schemas.TRANSACTIONS.schema,
            [(1, "2020-09-15", "fee", 1, at("2020-09-14"))],
        ),
        create_dataframe(
            spark,
            schemas.WEEKLY_SALES.schema,
            [*[on_time] * 99, late, *mistyped_years, *missing_dates],
        ),
    )
    expected = [
        ("subscriptions", "Median", 1, 0),
        ("customer_transactions", None, None, 1),
        ("weekly_sales", "Median", 1, 2),
        ("weekly_sales", "95th Percentile", 1, 2),
        ("weekly_sales", "99th Percentile", 1, 2),
        ("weekly_sales", "Maximum", 30, 2),
    ]
    assert_rows_equal(result, expected)


def test_superseded_weekly_versions_are_reported_as_double_counted(spark):
    restated = [week("7/9/20", 100, "2020-09-14"), week("07/09/2020", 80, "2020-12-01")]
    tied = [week("7/9/20", sales, "2020-09-14", region=None) for sales in (10, 20, 20)]
    missing_load_time = [
        week("7/9/20", 500, None),
        week("2/9/19", 0, None),
        week("junk", 7, None),
    ]
    sales = create_dataframe(
        spark, schemas.WEEKLY_SALES.schema, [*restated, *tied, *missing_load_time]
    )
    expected = [(2019, 0, 0, 0, None), (2020, 4, 730, 100, 630.0)]
    assert_rows_equal(double_counting(filter_dated_sales(sales)), expected)
