"""Arithmetic expressions and window specs shared by the dashboard measures."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

SHORT_WINDOW = 7
LONG_WINDOW = 30
WINDOW_SIZES = (SHORT_WINDOW, LONG_WINDOW)

# Relative tolerance for floating-point error when comparing means.
_MEAN_TOLERANCE = 1e-9


def pct_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base``, or null if the base is null or 0."""
    return F.try_divide(100 * (value - base), base)


def exceeds_tolerance(difference: Column, mean: Column) -> Column:
    """Check whether a difference from ``mean`` exceeds the relative floating-point tolerance."""
    return difference > _MEAN_TOLERANCE * mean


def clip(value: Column, limit: float) -> Column:
    """Clip a non-null value to ``[-limit, limit]``."""
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def traded_volume() -> Column:
    """Return the volume, treating null and negative values as 0."""
    return F.greatest("volume", F.lit(0.0))


def has_multiple_values(column: Column | str) -> Column:
    """Aggregate: check for more than one distinct value. Unlike a variance check, this is exact."""
    return F.min(column) < F.max(column)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate: return the Pearson correlation, or null if either series is constant."""
    stddev_product = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_samp(x, y), stddev_product),
    )


def sum_or_zero(counts: Column | str) -> Column:
    """Aggregate: sum the counts, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(counts), F.lit(0))


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date.

    With one row per ticker and date, partition size is bounded by the number of dates.
    """
    return Window.partitionBy("ticker").orderBy("date")


def trailing_window(num_bars: int) -> WindowSpec:
    """Return a window over a ticker's last ``num_bars`` bars, including the current one."""
    return ticker_date_window().rowsBetween(1 - num_bars, Window.currentRow)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(column: str, offset: int = 1) -> Column:
    """Lag the column by ``offset`` bars within each ticker, regardless of date gaps."""
    return F.lag(column, offset).over(ticker_date_window())


def next_bar_value(column: str) -> Column:
    """Return the column's value on the ticker's next bar."""
    return F.lead(column).over(ticker_date_window())


def bar_number() -> Column:
    """Return the bar's 1-based row number in its ticker's history."""
    return F.row_number().over(ticker_date_window())


def close_moving_averages() -> dict[str, Column]:
    """Return the per-ticker moving averages of the close, ``avg_7`` and ``avg_30``, allowing partial windows."""
    return {
        f"avg_{size}": F.avg("close").over(trailing_window(size))
        for size in WINDOW_SIZES
    }
