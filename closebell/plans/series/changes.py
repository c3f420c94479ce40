"""Bar-over-bar changes in each ticker's close, price range and volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.measures import (
    LONG_WINDOW,
    SHORT_WINDOW,
    WINDOW_SIZES,
    bar_number,
    trailing_window,
    pct_change,
    previous,
    ticker_date_window,
)
from closebell.operators.bars import (
    DAY_KEY,
    daily_bars,
    get_daily_closes,
    compute_daily_returns,
)
from closebell.sources.tables import read_facts


def close_trend(facts: DataFrame) -> DataFrame:
    """Return daily bars with the absolute and percent change from the ticker's previous close."""
    close = F.col("close")
    prior_close = F.col("prior_close")
    return (
        daily_bars(facts)
        .select(*DAY_KEY, "open", "high", "low", "close", "volume")
        .withColumns({"prior_date": previous("date"), "prior_close": previous("close")})
        .withColumns(
            {
                "change": close - prior_close,
                "pct_change": pct_change(close, prior_close),
            }
        )
    )


def daily_price_range(facts: DataFrame) -> DataFrame:
    """Compute each valid bar's high-low range and its true range, which includes the overnight gap."""
    high, low = F.col("high"), F.col("low")
    true_range = F.greatest(high, previous("close")) - F.least(low, previous("close"))
    return (
        daily_bars(facts)
        .filter((low > 0) & (high >= low))
        .select(
            *DAY_KEY,
            high,
            low,
            (high - low).alias("price_range"),
            pct_change(high, low).alias("range_pct"),
            true_range.alias("true_range"),
        )
        .withColumn(
            "avg_true_range_7", F.avg("true_range").over(trailing_window(SHORT_WINDOW))
        )
    )


def ticker_volume_movement(facts: DataFrame, spike_factor: float = 2.0) -> DataFrame:
    """Compare each bar's volume with the previous bar's and with the average of the preceding 30 bars.

    Spikes are flagged only once 30 preceding bars exist, to avoid false positives for newly listed tickers.
    """
    volume = F.col("volume")
    baseline_volume = F.col("usual_volume")
    return (
        get_daily_closes(facts)
        .filter(volume >= 0)
        .select(
            *DAY_KEY,
            volume,
            (volume - previous("volume")).alias("change"),
            F.avg(volume)
            .over(ticker_date_window().rowsBetween(-LONG_WINDOW, -1))
            .alias("usual_volume"),
            (bar_number() > LONG_WINDOW).alias("established"),
        )
        .withColumn("relative_volume", F.try_divide(volume, baseline_volume))
        .withColumn(
            "spike", F.col("established") & (volume > spike_factor * baseline_volume)
        )
        .drop("established")
    )


def compute_rolling_volatility(facts: DataFrame) -> DataFrame:
    """Compute the sample standard deviation of each ticker's last 7 and 30 returns; null until the window is full."""
    volatilities = {
        f"volatility_{size}": F.when(
            bar_number() >= size,
            F.stddev_samp("daily_return").over(trailing_window(size)),
        )
        for size in WINDOW_SIZES
    }
    return compute_daily_returns(facts).withColumns(volatilities)


def run_close_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_trend(read_facts(spark, data_dir))


def run_daily_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_price_range(read_facts(spark, data_dir))


def run_ticker_volume_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticker_volume_movement(read_facts(spark, data_dir))


def run_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_rolling_volatility(read_facts(spark, data_dir))
