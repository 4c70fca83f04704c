"""Tests for column expressions, using Python's fractions and datetime modules as the reference."""

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallybook.functions import dates
from tallybook.functions.arithmetic import decimal_ratio, percent, ratio
from tallybook.functions.segments import age_band, demographic
from tests.tables import day, create_dataframe

CENTURY_DATES = [date(1970, 1, 1) + timedelta(days=offset) for offset in range(36_525)]


def values(spark, schema, rows, expression) -> list:
    return [
        row[0]
        for row in create_dataframe(spark, schema, rows).select(expression).collect()
    ]


def get_operand_columns() -> tuple:
    return F.col("n"), F.col("d")


def round_fraction(quotient: Fraction, places: int) -> Fraction:
    magnitude = int(abs(quotient) * 10**places + Fraction(1, 2))
    return Fraction(magnitude if quotient > 0 else -magnitude, 10**places)


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("places", [0, 1, 2, 4, 6])
def test_ratio_rounds_exact_quotient_at_every_magnitude(spark, configure, places, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    rng = random.Random(places)

    def generate_operand() -> int:
        return rng.choice([-1, 1]) * rng.randrange(1, 2 ** rng.randrange(1, 64))

    pairs = [(n, d) for n in range(-60, 61) for d in (-40, -8, 2, 3, 16, 200)]
    pairs += [(generate_operand(), generate_operand()) for _ in range(3000)]
    pairs += [
        (2**63 - 1, 1),
        (-(2**63), 2),
        (10**18 // 2 - 1, 10**18),
        (5 * 10**15 - 1, 10**18),
    ]
    result_type = int if places == 0 else float
    expected = [result_type(round_fraction(Fraction(n, d), places)) for n, d in pairs]
    assert (
        values(
            spark, "n bigint, d bigint", pairs, ratio(*get_operand_columns(), places)
        )
        == expected
    )


def test_ratio_returns_null_for_null_operand_or_zero_divisor(spark):
    rows = [(1, 0), (0, 0), (2**62, 0), (None, 1), (1, None)]
    assert values(
        spark, "n bigint, d bigint", rows, ratio(*get_operand_columns(), 2)
    ) == [None] * len(rows)


def test_ratio_accepts_decimal_operands(spark):
    rows = [(Decimal("0.23"), Decimal("0.40")), (Decimal("9.00"), Decimal("0.50"))]
    result = values(
        spark,
        "n decimal(10,2), d decimal(10,2)",
        rows,
        ratio(*get_operand_columns(), 2),
    )
    assert result == [0.58, 18.0]


def test_percent_does_not_overflow(spark):
    rows = [(2**62, 2**63 - 1), (1, 16)]
    assert values(
        spark, "n bigint, d bigint", rows, percent(*get_operand_columns(), 1)
    ) == [50.0, 6.3]


def test_decimal_ratio_preserves_precision(spark):
    result = values(
        spark,
        "n bigint, d bigint",
        [(2**63 - 1, 3)],
        decimal_ratio(*get_operand_columns(), 4),
    )
    assert result == [Decimal("3074457345618258602.3333")]


def test_ratio_rejects_too_many_decimal_places(spark):
    with pytest.raises(ValueError, match="places"):
        ratio(*get_operand_columns(), 7)


@pytest.mark.parametrize("spelling", ["{0.day}/{0.month}/{0:%y}", "{0:%d/%m/%Y}"])
def test_parse_dmy_parses_every_date_in_a_century(spark, spelling):
    rows = [(spelling.format(d),) for d in CENTURY_DATES]
    assert (
        values(spark, "text string", rows, dates.parse_dmy(F.col("text")))
        == CENTURY_DATES
    )


def test_parse_dmy_returns_null_for_invalid_input(spark):
    # Synthetic, deliberately malformed dates.
    inputs = [
        "31/2/20",
        "29/2/2100",
        "0/1/20",
        "1/13/20",
        "1/1/0000",
        "1/1/2",
        "1/1/202",
    ]
    inputs += [
        "1/1/20202",
        "001/1/20",
        " 1/1/20",
        "1/1/20 ",
        "1/1/20\n",
        "2020-01-01",
        "1.1.20",
    ]
    inputs += ["+1/1/20", "١/١/٢٠", "1/1", "1/1/20/1", "", None]
    parsed = values(
        spark, "text string", [(t,) for t in inputs], dates.parse_dmy(F.col("text"))
    )
    assert parsed == [None] * len(inputs)


def test_strict_parse_dmy_reports_invalid_input_but_allows_null(spark):
    expr = dates.parse_dmy(F.col("text"), strict=True)
    assert values(spark, "text string", [("3/8/20",), (None,)], expr) == [
        day("2020-08-03"),
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="31/2/20"):
        values(spark, "text string", [("31/2/20",)], expr)


def test_calendar_functions_match_python_over_a_century(spark):
    date_col = F.col("day")
    result_df = create_dataframe(
        spark, "day date", [(d,) for d in CENTURY_DATES]
    ).select(
        dates.sunday_week(date_col),
        dates.weekday_name(date_col),
        dates.week_start(dates.week_index(date_col)),
        dates.month_label(date_col),
        dates.month_start(dates.month_index(date_col)),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (
            int(f"{d:%U}"),
            f"{d:%A}",
            d - timedelta(d.weekday()),
            f"{d:%Y-%m}-01",
            d.replace(day=1),
        )
        for d in CENTURY_DATES
    ]


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ("2021-06-30", "2021-06-30"),
        ("2021-06-29", "2021-05-31"),
        ("2020-03-01", "2020-02-29"),
    ],
)
def test_last_month_end(given, expected):
    assert dates.last_month_end(day(given)) == day(expected)


def test_segments_are_decoded_from_first_and_last_characters(spark):
    expected = {
        "C1": ("Couples", "Young Adults"),
        "F2": ("Families", "Middle Aged"),
        "F3": ("Families", "Retirees"),
        "Cx4": ("Couples", "Retirees"),
        "c1": ("unknown", "Young Adults"),
        "F2 ": ("Families", "unknown"),
        "null": ("unknown", "unknown"),
        "": ("unknown", "unknown"),
        None: ("unknown", "unknown"),
    }
    expr = F.struct(demographic(F.col("code")), age_band(F.col("code")))
    assert values(spark, "code string", [(c,) for c in expected], expr) == list(
        expected.values()
    )
