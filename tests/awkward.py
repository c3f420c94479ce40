"""Small random warehouse tables with frequent edge cases: ties, nulls, duplicates and invalid values.

All test data here is synthetic, including the deliberately corrupted documents.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import utc_timestamp, day

TICKERS = [
    "A",
    "a",
    "A ",
    " A",
    "",
    "ApB",
    "APB",
    "Ä",
    "Ａ",
    "\U0001d400",
    "O'B",
    "B/C",
    "null",
    "HOT",
]
PRICES = [None, -1.0, 0.0, 0.5, 4.0, 4.5, 5.0, 5.0, 5.5, 8.0, 4096.0]
VOLUMES = [None, -5.0, 0.0, 0.5, 100.0, 100.0, 300.0, 1e9]
SEGMENTS = {
    "market": [None, "stocks", "STOCKS", "otc", "Unknown"],
    "type": [None, "", "CS", "cs", "CS ", "ETF"],
}

# Covers New York's repeated hour at the end of DST, midnight UTC, year boundaries, and an exact 120-hour gap.
TIMESTAMPS = [
    utc_timestamp(text)
    for text in (
        "1969-12-31 23:59:59",
        "2021-01-03 21:00:00",
        "2024-02-29 21:00:00",
        "2024-12-30 21:00:00",
        "2025-01-01 00:30:00",
        "2025-01-06 00:30:00",
        "2025-01-11 00:30:01",
        "2025-02-28 15:00:00",
        "2025-02-28 21:00:00",
        "2025-03-01 00:00:00",
        "2025-11-02 05:30:00",
        "2025-11-02 06:30:00",
        "2025-11-02 21:00:00",
        "2025-12-29 21:00:00",
    )
]
ARRIVAL_TIMES = [
    utc_timestamp(text)
    for text in (
        "2025-01-01 02:00",
        "2025-03-01 02:00",
        "2025-03-01 23:59",
        "2025-12-31 02:00",
    )
]
ISO_TIMES = [
    None,
    "",
    "soon",
    "2025-13-01T00:00:00Z",
    "2025-01-01T00:00:00",
    "2025-01-01T00:00:00.250Z",
]
ISO_TIMES += [
    "2025-01-01T00:00:00Z",
    "2025-01-01T02:00:00+02:00",
    "2024-12-31T19:00:01-05:00",
]

INVALID_BODIES = [
    "",
    " ",
    "<html>busy</html>",
    "null",
    "7",
    "[]",
    '[{"results": []}]',
    "{}{}",
    "{'count': 0}",
]
INVALID_BODIES += [
    "{}",
    '{"results": null}',
    '{"results": [], "count": 0}',
    '{"results": {"T": "A"}, "count": "1"}',
]
INVALID_BODIES += ['{"results": "none", "status": "ERROR", "resultsCount": "3"}']


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    days = (
        _date_range("2023-12-26", 10)
        + _date_range("2024-02-24", 9)
        + _date_range("2024-12-24", 20)
        + _date_range("2025-02-22", 9)
    )
    ticker_files = [_ticker_file(rng, index) for index in range(60)]
    snapshot = {tuple(_dimension_row(rng).items()): None for _ in range(12)}
    return {
        "bar_files": [_bar_file(rng, index) for index in range(60)],
        "ticker_files": ticker_files,
        "loaded_files": [
            {"filename": file["file_name"]} for file in rng.choices(ticker_files, k=20)
        ]
        + [{"filename": "gone.json"}],
        "loaded_days": [
            {"table_name": name, "ingestion_date": day(ingestion_date)}
            for name, ingestion_date in (
                ("a", "2026-02-05"),
                ("b", "2026-02-05"),
                ("a", "2026-02-11"),
            )
        ],
        "stg_prices": _with_duplicates(rng, [_staged_bar(rng) for _ in range(500)]),
        "stg_tickers": _with_duplicates(rng, [_staged_listing(rng) for _ in range(60)]),
        "dim_ticker": _with_duplicates(rng, [_dimension_row(rng) for _ in range(12)]),
        "dim_date": _with_duplicates(
            rng, [*map(_calendar_row, [*rng.sample(days, 36), day("2025-06-02")]), {}]
        ),
        "fact_daily_price": _with_duplicates(rng, _facts(rng, days)),
        "ticker_snapshot": [dict(row) for row in snapshot],
        "events": _with_duplicates(rng, [_event(rng) for _ in range(120)]),
    }


def _date_range(start_date: str, days: int) -> list[date]:
    return [day(start_date) + timedelta(days=n) for n in range(days)]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _pick_fields(rng: Random, **choices: list) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _random_bar_values(rng: Random) -> dict:
    price_choices = dict.fromkeys(("open", "close", "high", "low", "vwap"), PRICES)
    return _pick_fields(
        rng, volume=VOLUMES, transactions=[None, 0, 3, 2**40], **price_choices
    )


def _staged_bar(rng: Random) -> dict:
    tickers = [None, "UNLISTED", *TICKERS, *["HOT"] * 7]
    return _random_bar_values(rng) | _pick_fields(
        rng, ticker=tickers, timestamp=[None, *TIMESTAMPS], loaded_at=ARRIVAL_TIMES
    )


def _facts(rng: Random, days: list[date]) -> list[dict]:
    keys = [
        (rng.choice([*TICKERS[:8], *["HOT"] * 4]), rng.choice(days))
        for _ in range(1_100)
    ]
    keys += [(rng.choice(TICKERS), rng.choice(days)) for _ in range(40)]
    constant_close_rows = [
        _random_bar_values(rng) | {"ticker": "FLAT", "date": trade_date, "close": 0.1}
        for trade_date in days
    ]
    return constant_close_rows + [
        _random_bar_values(rng) | {"ticker": ticker, "date": trade_date}
        for ticker, trade_date in keys
    ]


def _listing_fields(rng: Random, tickers: list[str]) -> dict:
    ids = [None, None, None, "", " ", *map(str, rng.sample(range(60), 2))]
    return _pick_fields(
        rng,
        ticker=[None, *tickers],
        name=[None, "Fund", "fund", 'The "Line\nBreak" Co', "Œ" * 40_000],
        primary_exchange=[None, "XNYS", "XNYS", "XNYS "],
        active=[None, True, True, False],
        cik=ids,
        composite_figi=ids,
        share_class_figi=ids,
        **SEGMENTS,
    )


def _staged_listing(rng: Random) -> dict:
    return _listing_fields(rng, TICKERS[3:]) | _pick_fields(
        rng, last_updated_utc=[None, *TIMESTAMPS[2:10]]
    )


def _dimension_row(rng: Random) -> dict:
    return _pick_fields(rng, ticker=[None, "HOT", *TICKERS[1:9]], **SEGMENTS)


def _calendar_row(on: date) -> dict:
    fields = {
        "year": on.year,
        "month": on.month,
        "weekyear": on.isocalendar().week,
        "day": on.day,
    }
    return fields | {"date": on, "weekday": on.strftime("%a")}


def _event(rng: Random) -> dict:
    return _pick_fields(
        rng,
        event_id=[1, 2, 3],
        ts=[
            None,
            datetime(2024, 1, 1),
            datetime(2024, 1, 1, 23, 59, 59, 999_999),
            datetime(2024, 1, 2),
        ],
        user_id=[None, -1, 1, 2],
        value=[*PRICES, float("nan"), float("inf"), float("-inf")],
        props=[
            None,
            "",
            "{}",
            '{"k": 3',
            '{"k": -2}',
            '{"k": 1.5}',
            '{"k": "x"}',
            '{"k": 0}',
            '{"k": 4}',
            '{"k": 9}',
        ],
    )


def _body(rng: Random, records: list[dict], **envelope) -> str:
    """Generate a response body: usually valid JSON with some record fields missing, otherwise malformed or empty."""
    records = [
        {name: value for name, value in fields.items() if rng.random() < 0.95}
        for fields in records
    ]
    counts = _pick_fields(
        rng,
        count=[len(records), len(records), 99, None],
        resultsCount=[len(records), len(records), 0],
    )
    text = json.dumps(
        {"results": records, "status": "OK"} | counts | envelope,
        indent=1,
        ensure_ascii=False,
    )
    malformed = [
        text[:-1],
        text[: len(text) // 2],
        f"{text} and more",
        f"{text}\n{text}",
        f"[{text}]",
    ]
    return rng.choice(
        [
            text,
            text,
            text,
            f"\n {text}\n",
            rng.choice(malformed),
            rng.choice(INVALID_BODIES),
        ]
    )


def _file(rng: Random, default_prefix: str, days: list[str], index: int) -> dict:
    prefix = rng.choice([default_prefix] * 12 + ["_", ".", "a b:c%20[*]"])
    extension = rng.choice([".json"] * 8 + [".JSON", ".json.tmp"])
    return {
        "file_name": f"{prefix}{rng.choice(days)}_{index}{extension}",
        "landed_at": rng.choice(ARRIVAL_TIMES),
    }


def _bar_file(rng: Random, index: int) -> dict:
    epoch_seconds = [
        int(ts.timestamp())
        for ts in (*TIMESTAMPS[-4:], utc_timestamp("2026-02-13 21:00"))
    ]
    field_choices = dict.fromkeys(
        ("o", "c", "h", "l", "vw"), [*PRICES, 5, "5.5", "NaN", "", True, {"c": 1}, [1]]
    ) | {
        "T": [None, "UNLISTED", *TICKERS],
        "t": [
            None,
            "noon",
            *(
                seconds * 1000 + millis
                for seconds in epoch_seconds
                for millis in (0, 999)
            ),
        ],
        "v": [*VOLUMES, "n/a"],
        "n": [None, 3, 2**40, "3"],
        "otc": [True, {"T": "NESTED"}],
    }
    days = [
        "2026-02-09",
        "2026-02-11",
        "2026-02-13",
        "2026-02-14",
        "2026-02-17",
        "2026-02-30",
    ]
    body = _body(
        rng, [_pick_fields(rng, **field_choices) for _ in range(rng.randint(1, 12))]
    )
    return _file(rng, "daily_agg_", days, index) | {"body": body}


def _ticker_file(rng: Random, index: int) -> dict:
    page_urls = [
        f"https://feed.invalid/tickers?{param}={n}"
        for param in ("from", "cursor")
        for n in range(8)
    ]
    records = [
        _listing_fields(rng, TICKERS)
        | _pick_fields(rng, last_updated_utc=ISO_TIMES, name=[None, "Fund", "fund"])
        for _ in range(rng.randint(1, 4))
    ]
    body = _body(rng, records, next_url=rng.choice([None, None, None, *page_urls[6:]]))
    days = ["2025-10-06", "2025-10-13", "2025-11-03", "2026-02-16", "2026-02-30"]
    return _file(rng, "tickers_", days, index) | {
        "request_url": rng.choice(page_urls),
        "body": body,
    }
