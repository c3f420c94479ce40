"""Explicit schemas for the feeds and tables. Schema inference is never used, and every field is nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


def struct(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema from ``fields``. With ``base``, matching names override its types and new fields are appended."""
    field_types = {field.name: field.dataType for field in base or []} | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


BAR_VALUE_COLUMNS = ("open", "close", "high", "low", "volume", "vwap", "transactions")

BAR = struct(
    ticker=STRING,
    volume=DOUBLE,
    vwap=DOUBLE,
    open=DOUBLE,
    close=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    timestamp=TIMESTAMP,
    transactions=LONG,
)
STG_PRICES = struct(BAR, loaded_at=TIMESTAMP)
STG_TICKERS = struct(
    ticker=STRING,
    name=STRING,
    market=STRING,
    locale=STRING,
    primary_exchange=STRING,
    type=STRING,
    active=BOOLEAN,
    currency_name=STRING,
    cik=STRING,
    composite_figi=STRING,
    share_class_figi=STRING,
    last_updated_utc=TIMESTAMP,
)

# The bar feed's raw field names, in BAR's column order. T is the ticker and t is the time in epoch milliseconds.
BAR_RECORD = struct(
    T=STRING,
    v=DOUBLE,
    vw=DOUBLE,
    o=DOUBLE,
    c=DOUBLE,
    h=DOUBLE,
    l=DOUBLE,
    t=LONG,
    n=LONG,
)
BAR_DOCUMENT = struct(
    results=ArrayType(BAR_RECORD), status=STRING, request_id=STRING, count=LONG
)
TICKER_RECORD = struct(STG_TICKERS, last_updated_utc=STRING)
TICKER_DOCUMENT = struct(
    BAR_DOCUMENT, results=ArrayType(TICKER_RECORD), next_url=STRING
)
# Document schema for either feed, used to count records without parsing their fields.
ENVELOPE = struct(TICKER_DOCUMENT, results=ArrayType(struct()))

DIM_TICKER = struct(ticker=STRING, market=STRING, type=STRING)
DIM_DATE = struct(date=DATE, year=INT, month=INT, weekyear=INT, weekday=STRING, day=INT)
FACT_DAILY_PRICE = struct(
    ticker=STRING, date=DATE, **{name: BAR[name].dataType for name in BAR_VALUE_COLUMNS}
)
REJECTED_BARS = struct(STG_PRICES, reason=STRING)

# The tables in a data folder, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "bar_files": struct(file_name=STRING, landed_at=TIMESTAMP, body=STRING),
    "ticker_files": struct(
        file_name=STRING, landed_at=TIMESTAMP, request_url=STRING, body=STRING
    ),
    "loaded_files": struct(filename=STRING),
    "loaded_days": struct(table_name=STRING, ingestion_date=DATE),
    "stg_prices": STG_PRICES,
    "stg_tickers": STG_TICKERS,
    "dim_ticker": DIM_TICKER,
    "dim_date": DIM_DATE,
    "fact_daily_price": FACT_DAILY_PRICE,
    "ticker_snapshot": DIM_TICKER,
    "events": struct(
        event_id=LONG, ts=TimestampNTZType(), user_id=LONG, value=DOUBLE, props=STRING
    ),
}
