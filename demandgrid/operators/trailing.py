"""Lag features and rolling statistics over each zone's trip counts.

Spark re-aggregates a sliding window frame for every row, which costs 168 steps per row for a weekly statistic.
This module computes a frame's sum as the difference of two running sums, at one step each. The sums are
integers, so the differences are exact: constant counts give a standard deviation of exactly 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.functions import clock
from demandgrid.settings import FeatureSettings
from demandgrid.sources.sizing import spread

EARLIER_ROWS = "earlier_rows"

# A message may contain any 64-bit count, and an outlier must neither overflow the running sums nor reduce the
# precision of later frames. Counts are therefore summed separately by magnitude: small ones as bigint, larger
# ones as decimal, and the squares of huge ones as double. All but the small sums are normally null.
IS_SMALL_COUNT = "trip_count BETWEEN -100000 AND 100000"
_IS_HUGE = "trip_count NOT BETWEEN -100000000000000 AND 100000000000000"
_AS_DECIMAL = "CAST(trip_count AS DECIMAL(19, 0))"
_COUNT_EXPRS = {
    "small": f"IF({IS_SMALL_COUNT}, trip_count, 0)",
    "large": f"IF({IS_SMALL_COUNT}, NULL, {_AS_DECIMAL})",
}
_SQUARE_EXPRS = {
    "small_squares": f"IF({IS_SMALL_COUNT}, trip_count * trip_count, 0)",
    "large_squares": f"IF({IS_SMALL_COUNT} OR {_IS_HUGE}, NULL, {_AS_DECIMAL} * {_AS_DECIMAL})",
    "huge_squares": f"IF({_IS_HUGE}, pow(trip_count, 2), NULL)",
}


def with_trailing_features_by_row(
    demand: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add ``earlier_rows``, lags and rolling statistics computed over each zone's preceding rows.

    These are the training semantics: missing hours are skipped, so the frames extend further back in time. Lags
    and standard deviations are null until there are enough rows; means use whatever rows are available.
    """
    window_spec = "PARTITION BY zone_id ORDER BY pickup_hour"
    windowed = spread(demand, "zone_id").selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) - 1 AS {EARLIER_ROWS}",
        *(
            f"double(lag(trip_count, {lag}) OVER ({window_spec})) AS {name}"
            for name, lag in settings.lag_columns.items()
        ),
        *_running_sums(f"{window_spec} ROWS", settings),
    )
    means = [
        f"IF({EARLIER_ROWS} > 0, {_rolling_sum_sql(width)} / least({EARLIER_ROWS}, {width}), NULL) AS {name}"
        for name, width in settings.mean_columns.items()
    ]
    stddevs = [
        f"IF({EARLIER_ROWS} >= {width}, {_rolling_stddev_sql(width)}, NULL) AS {name}"
        for name, width in settings.deviation_columns.items()
    ]
    return windowed.selectExpr(
        *demand.columns, EARLIER_ROWS, *settings.lag_columns, *means, *stddevs
    )


def with_trailing_features_by_time(
    demand: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add lags and rolling statistics computed over the hours before each row, treating missing hours as 0.

    These are the serving semantics. Rows with a null count receive features but do not contribute to any.
    """
    window_spec = "PARTITION BY zone_id ORDER BY _hour_no RANGE"
    lags = [
        f"coalesce(max(trip_count) OVER ({window_spec} BETWEEN {lag} PRECEDING AND {lag} PRECEDING), 0D) AS {name}"
        for name, lag in settings.lag_columns.items()
    ]
    means = [
        f"{_rolling_sum_sql(width)} / {width} AS {name}"
        for name, width in settings.mean_columns.items()
    ]
    stddevs = [
        f"{_rolling_stddev_sql(width)} AS {name}"
        for name, width in settings.deviation_columns.items()
    ]
    return (
        demand.withColumn("_hour_no", clock.epoch_hours("pickup_hour"))
        .selectExpr("*", *lags, *_running_sums(window_spec, settings))
        .selectExpr(*demand.columns, *settings.lag_columns, *means, *stddevs)
    )


def get_frame_boundaries(settings: FeatureSettings) -> list[int]:
    """Return the offsets, in hours back, at which window frames start and end. A lag is a one-hour frame."""
    end_offsets = {0, *(lag - 1 for lag in settings.lags)}
    return sorted(
        {
            *end_offsets,
            *settings.lags,
            *settings.mean_widths,
            *settings.deviation_widths,
        }
    )


def frame_sums(settings: FeatureSettings) -> Column:
    """Aggregate one row per ``edge`` of running ``hours``, ``total`` and ``squares`` into a struct of frame sums."""

    def sum_between(name: str, start: int, end: int = 0) -> Column:
        return F.expr(
            f"max(IF(edge = {end}, {name}, NULL)) - max(IF(edge = {start}, {name}, NULL))"
        )

    sums = {f"hours_{settings.lookback}": sum_between("hours", settings.lookback)}
    sums |= {
        f"total_{width}": sum_between("total", width)
        for width in (*settings.mean_widths, *settings.deviation_widths)
    }
    sums |= {
        f"squares_{width}": sum_between("squares", width)
        for width in settings.deviation_widths
    }
    sums |= {f"lag_{lag}": sum_between("total", lag, lag - 1) for lag in settings.lags}
    return F.struct(*(value.alias(name) for name, value in sums.items()))


def trailing_aggregates(
    settings: FeatureSettings = FeatureSettings(), with_sums: bool = False
) -> list[Column]:
    """Return aggregate expressions for ``known_hours`` and the features of :func:`with_trailing_features_by_time`.

    Each group holds the known counts before one target hour, with ``hours_back`` from 1 to the lookback. If
    ``with_sums`` is set, it also has one row whose ``sums`` are the :func:`frame_sums` of additional counts.
    """

    def frame_value_sql(width: int) -> str:
        return f"IF(hours_back <= {width}, double(trip_count), NULL)"

    def preaggregated_sql(name: str, width: int) -> str:
        return f"max(sums.{name}_{width})" if with_sums else "0"

    def stddev_sql(width: int) -> str:
        """Combine the squared deviations within the individual counts, within all other hours, and between the two."""
        count = f"count({frame_value_sql(width)})"
        other_count = f"({width} - count({frame_value_sql(width)}))"
        total = preaggregated_sql("total", width)
        variance_terms = [
            f"var_pop({frame_value_sql(width)}) * {count}",
            f"try_divide({other_count} * {preaggregated_sql('squares', width)} - {total} * {total}, {other_count})",
            f"pow(avg({frame_value_sql(width)}) - try_divide({total}, {other_count}), 2) * {count} * {other_count} / {width}",
        ]
        return f"sqrt(({' + '.join(f'coalesce({term}, 0)' for term in variance_terms)}) / {width - 1})"

    features = {
        name: f"coalesce(max(IF(hours_back = {lag}, trip_count, NULL)), {preaggregated_sql('lag', lag)})"
        for name, lag in settings.lag_columns.items()
    }
    for name, width in settings.mean_columns.items():
        features[name] = (
            f"(coalesce(sum({frame_value_sql(width)}), 0) + {preaggregated_sql('total', width)}) / {width}"
        )
    features |= {
        name: stddev_sql(width) for name, width in settings.deviation_columns.items()
    }
    return [
        F.expr(
            f"count({frame_value_sql(settings.lookback)}) + {preaggregated_sql('hours', settings.lookback)} AS known_hours"
        ),
        *(
            F.expr(f"coalesce({feature}, 0D) AS {name}")
            for name, feature in features.items()
        ),
    ]


def _running_sums(window_spec: str, settings: FeatureSettings) -> list[str]:
    """Return SQL for the running sums before the start of each frame, and before the current row as width 0."""
    widths_with_squares = {0, *settings.deviation_widths}
    return [
        f"sum({term}) OVER ({window_spec} BETWEEN UNBOUNDED PRECEDING AND {width + 1} PRECEDING) AS _{name}_{width}"
        for width in sorted({*settings.mean_widths, *widths_with_squares})
        for name, term in (
            _COUNT_EXPRS | _SQUARE_EXPRS
            if width in widths_with_squares
            else _COUNT_EXPRS
        ).items()
    ]


def _frame_sum_sql(name: str, width: int) -> str:
    return f"(coalesce(_{name}_0, 0) - coalesce(_{name}_{width}, 0))"


def _rolling_sum_sql(width: int) -> str:
    small, large = (_frame_sum_sql(name, width) for name in _COUNT_EXPRS)
    return _with_decimal_fallback(f"double({small})", f"double({large} + {small})")


def _rolling_stddev_sql(width: int) -> str:
    def variance_numerator_sql(total: str, squares: str) -> str:
        return f"double(({squares}) * {width} - ({total}) * ({total}))"

    small, large = (_frame_sum_sql(name, width) for name in _COUNT_EXPRS)
    small_squares, large_squares, huge_squares = (
        _frame_sum_sql(name, width) for name in _SQUARE_EXPRS
    )
    exact = variance_numerator_sql(
        f"{large} + {small}", f"{large_squares} + {small_squares}"
    )
    approximate = variance_numerator_sql(
        f"double({large} + {small})",
        f"{huge_squares} + {large_squares} + {small_squares}",
    )
    numerator = _with_decimal_fallback(
        variance_numerator_sql(small, small_squares),
        f"IF({huge_squares} > 0, greatest({approximate}, 0), {exact})",
    )
    return f"sqrt({numerator} / {width * (width - 1)})"


def _with_decimal_fallback(fast_path_sql: str, fallback_sql: str) -> str:
    # The lambda keeps the rarely used decimal arithmetic out of codegen. Inlined, it would push the generated
    # method past the JVM's size limit for JIT compilation, making every row several times slower.
    return f"IF(_large_0 IS NULL, {fast_path_sql}, transform(array(0), unused -> {fallback_sql})[0])"
