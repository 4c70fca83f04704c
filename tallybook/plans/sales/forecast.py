"""Weekly sales forecasts, with one model for each region and platform.

Log sales are fitted with a linear trend and annual seasonality. The forecast extrapolates both from
the weighted median level, so it tracks level shifts and is robust to outliers. The fit and the
level use the full history, with weights that decay exponentially back from the series' latest week.
The fit needs only weighted sums, so all models are trained in a single aggregation.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.dates import week_index
from tallybook.functions.predicates import all_not_null

# The first Monday of the forecast horizon.
FORECAST_START = date(2021, 4, 5)

_SERIES_KEY = ("region", "platform")
_WEEKS_PER_YEAR = 365.25 / 7
# Half-lives in weeks. The decay keeps a row whose year is mistyped by decades from biasing the fit.
_TREND_SEASONALITY_HALF_LIFE = 104
_LEVEL_HALF_LIFE = 4
# Shrinks trend and seasonality towards zero when the history is too short to separate them.
_RIDGE_PENALTY = 0.5
_MAX_LOG_SALES = math.log(2**63)


def weekly_forecast(
    sales_df: DataFrame,
    start: date = FORECAST_START,
    horizon_weeks: int = 13,
    min_history_weeks: int = 26,
) -> DataFrame:
    """Return ``forecast_sales`` and ``actual_sales`` for ``horizon_weeks`` Mondays from ``start``.

    Covers each region and platform with at least ``min_history_weeks`` of history. Rows dated on or
    after ``start`` never affect a forecast. A series that never had positive sales forecasts 0.
    """
    if start.weekday() != 0:
        raise ValueError(f"start must be a Monday, which {start} is not")
    week, sales = F.col("week"), F.col("sales")
    weeks_from_start = week_index(F.col("week_date")) - week_index(F.lit(start))
    is_training = (week < 0) & (sales > 0)
    age = F.max(F.when(is_training, week)).over(Window.partitionBy(*_SERIES_KEY)) - week
    observation = F.struct(
        week, F.log(sales).alias("log_sales"), _decay_weight(_LEVEL_HALF_LIFE)
    )
    actuals = F.collect_list(
        F.when(week.between(0, horizon_weeks - 1), F.struct(week, sales))
    )

    def estimate_level(obs: Column) -> Column:
        residual = obs["log_sales"] - _trend_and_seasonality(obs["week"])
        return F.struct(residual.alias("value"), obs["weight"].alias("weight"))

    models_df = (
        sales_df.filter(all_not_null("week_date", *_SERIES_KEY, "sales"))
        .groupBy(*_SERIES_KEY, weeks_from_start.alias("week"))
        .agg(F.sum(sales).alias("sales"))
        .withColumns(
            {
                "age": F.when(is_training, age),
                "terms": F.array(*_regression_terms(week), F.log(sales)),
            }
        )
        .withColumn("weight", _decay_weight(_TREND_SEASONALITY_HALF_LIFE))
        .groupBy(*_SERIES_KEY)
        .agg(
            F.count_if(week < 0).alias("history_weeks"),
            _normal_equations(F.col("terms"), F.col("weight")).alias("equations"),
            F.collect_list(F.when(is_training, observation)).alias("history"),
            F.map_from_entries(actuals).alias("actuals"),
        )
        .filter(F.col("history_weeks") >= min_history_weeks)
        .withColumn("slopes", _solve_linear_system(F.col("equations")))
        .withColumn("levels", F.sort_array(F.transform("history", estimate_level)))
        .withColumn("level", _weighted_median(F.col("levels")))
    )
    log_forecast = F.least(
        F.col("level") + _trend_and_seasonality(week), F.lit(_MAX_LOG_SALES)
    )
    forecast = F.when(
        F.col("level").isNotNull(), F.round(F.exp(log_forecast), 2)
    ).otherwise(0.0)
    return models_df.withColumn(
        "week", F.explode(F.sequence(F.lit(0), F.lit(horizon_weeks - 1)))
    ).select(
        *_SERIES_KEY,
        F.date_add(F.lit(start), week * 7).alias("week_start"),
        F.try_element_at("actuals", week).alias("actual_sales"),
        forecast.alias("forecast_sales"),
    )


def _regression_terms(week: Column) -> list[Column]:
    years = week / _WEEKS_PER_YEAR
    return [years, F.sin(years * math.tau), F.cos(years * math.tau)]


def _trend_and_seasonality(week: Column) -> Column:
    return sum(
        F.col("slopes")[i] * term for i, term in enumerate(_regression_terms(week))
    )


def _decay_weight(half_life: int) -> Column:
    """Return the exponential decay weight, or null for a week excluded from training."""
    return F.pow(0.5, F.col("age") / half_life).alias("weight")


def _weighted_median(sorted_entries: Column) -> Column:
    """Return the ``value`` where cumulative ``weight`` reaches half the total, or null if empty."""

    def make_state(remaining_weight: Column, value: Column) -> Column:
        return F.struct(remaining_weight.alias("missing"), value.alias("value"))

    def merge(acc: Column, entry: Column) -> Column:
        next_state = make_state(acc["missing"] - entry["weight"], entry["value"])
        return F.when(acc["missing"] > 0, next_state).otherwise(acc)

    half_weight = (
        F.aggregate(
            sorted_entries["weight"], F.lit(0.0), lambda acc, weight: acc + weight
        )
        / 2
    )
    return F.aggregate(
        sorted_entries, make_state(half_weight, F.lit(None).cast("double")), merge
    )["value"]


def _normal_equations(values: Column, weight: Column) -> Column:
    """Aggregate rows into the weighted ridge regression normal equations, as an augmented matrix.

    ``values`` holds the three features followed by the target.
    """

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def covariance(i: int, j: int) -> Column:
        return weighted_mean(values[i] * values[j]) - weighted_mean(
            values[i]
        ) * weighted_mean(values[j])

    rows = []
    for i in range(3):
        row = [covariance(min(i, j), max(i, j)) for j in range(4)]
        row[i] += _RIDGE_PENALTY / F.sum(weight)
        rows.append(F.array(*row))
    return F.array(*rows)


def _solve_linear_system(equations: Column) -> Column:
    """Solve a system of three linear equations using Cramer's rule."""

    def determinant(*columns: int) -> Column:
        (a, b, c), (d, e, f), (g, h, i) = (
            [equations[r][k] for k in columns] for r in range(3)
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    numerators = [determinant(3, 1, 2), determinant(0, 3, 2), determinant(0, 1, 3)]
    denominator = determinant(0, 1, 2)
    return F.array(*[numerator / denominator for numerator in numerators])
