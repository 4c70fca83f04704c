"""DuckDB SQL fragments shared by the ``sql`` modules."""

_REPORTED_PERCENTILES = (
    "('Median', 50), ('80th Percentile', 80), ('95th Percentile', 95)"
)


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Build SQL to divide two integers, rounding half away from zero; null for a zero divisor."""
    n = f"({numerator})::HUGEINT"
    d = f"nullif({denominator}, 0)::HUGEINT"
    magnitude = f"((2 * abs({n}) * {10**places} + abs({d})) // (2 * abs({d})))"
    scaled_ratio = f"(sign({n}) * sign({d}) * {magnitude})"
    return (
        f"{scaled_ratio}::BIGINT"
        if places == 0
        else f"({scaled_ratio}::DOUBLE / {10**places})"
    )


def month_ends(start_date: str, end_date: str = "DATE '2021-06-30'") -> str:
    """Build a SELECT expression with one row per month end, from the start through the end month."""
    months = f"generate_series(date_trunc('month', {start_date}), {end_date}, INTERVAL 1 MONTH)"
    return f"last_day(unnest({months})::DATE)"


def percentiles(
    relation: str,
    group_by: str,
    value_col: str,
    percentile_points: str = _REPORTED_PERCENTILES,
) -> str:
    """Build a query for percentiles of ``value_col`` per ``group_by``, using ``row_number``."""
    return f"""
        SELECT {group_by}, arg_min(metric, share) AS metric, min({value_col})::BIGINT AS value
        FROM (
            SELECT *,
                row_number() OVER (PARTITION BY {group_by} ORDER BY {value_col} NULLS FIRST) AS place,
                count(*) OVER (PARTITION BY {group_by}) AS size
            FROM {relation}
        )
        JOIN (VALUES {percentile_points}) AS points(metric, share) ON place = (size * share + 50) // 100
        GROUP BY {group_by}, place
    """
