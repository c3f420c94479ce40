"""Tests for column expressions: strict JSON parsing, timestamps and calendar fields."""

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.defaults import EXCHANGE_ZONE
from closebell.functions.dates import (
    calendar_fields,
    to_local_date,
    to_local_hour,
    parse_iso_timestamp,
    timestamp_from_millis,
)
from closebell.functions.documents import (
    parse_file_name_date,
    is_json_object,
    parse_json_object,
)
from closebell.functions.splits import nearest_split_ratio
from closebell.schemas import BAR_RECORD
from tests.builders import utc_timestamp, day


def value() -> Column:
    return F.col("value")


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression and maps each input value to its result."""

    def evaluate_expression(
        expression: Column, values, data_type: str = "string"
    ) -> dict:
        result_df = spark.createDataFrame(
            [(x,) for x in values], f"value {data_type}"
        ).select(expression)
        return dict(zip(values, result_df.toArrow()[0].to_pylist(), strict=True))

    return evaluate_expression


def test_is_json_object_accepts_only_single_complete_object(evaluate):
    # The malformed strings are synthetic test data.
    malformed = [
        "",
        " ",
        "null",
        "7",
        "[{}]",
        "{",
        '{"a": [1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    malformed += ['{"results":[]},null] junk', "{},{}] junk", "{},null"]
    expected = dict.fromkeys(malformed, False) | dict.fromkeys(
        ["{}", ' \n{"a": [1, {"b": "]"}]}\n'], True
    )
    assert evaluate(is_json_object(value()), expected) == expected


def test_type_mismatch_nulls_only_affected_field(evaluate):
    text = '{"v": "n/a", "o": {"c": 9}, "c": 2, "t": 5, "T": "A", "n": 5000000000, "extra": 1}'
    (parsed,) = evaluate(
        F.to_json(parse_json_object(value(), BAR_RECORD)), [text]
    ).values()
    assert parsed == '{"T":"A","c":2.0,"t":5,"n":5000000000}'


def test_parse_file_name_date_requires_prefix_valid_date_and_extension(evaluate):
    invalid_names = [
        "bars_2026-02-30.json",
        "bars_2026-02-13.JSON",
        "xbars_2026-02-13.json",
        "bars_2026-2-3.json",
    ]
    expected = dict.fromkeys(invalid_names) | {
        "bars_2026-02-13_7.json": day("2026-02-13")
    }
    assert evaluate(parse_file_name_date(value(), "bars_"), expected) == expected


def test_iso_timestamp_defaults_to_utc_without_offset(evaluate):
    expected = dict.fromkeys([None, "", "2025", "soon", "2025-02-30T00:00:00Z"]) | {
        "2025-01-02": utc_timestamp("2025-01-02"),
        "2025-01-02T03:04": utc_timestamp("2025-01-02 03:04"),
        "2025-01-02T03:04:05.25": utc_timestamp("2025-01-02 03:04:05.25"),
        "2025-01-02T03:04:05+02:00": utc_timestamp("2025-01-02 01:04:05"),
        "2025-01-02T03:04:05-0530": utc_timestamp("2025-01-02 08:34:05"),
    }
    assert evaluate(parse_iso_timestamp(value()), expected) == expected


def test_timestamp_from_millis_truncates_to_seconds_and_returns_null_on_overflow(
    evaluate,
):
    expected = {
        1_730_613_600_999: utc_timestamp("2024-11-03 06:00"),
        2**63 - 1: None,
        None: None,
    }
    assert evaluate(timestamp_from_millis(value()), expected, "long") == expected


def test_exchange_timezone_handles_utc_date_rollover_and_dst_fall_back(evaluate):
    local_time_expr = F.concat_ws(
        " ",
        to_local_date("value"),
        to_local_date("value", EXCHANGE_ZONE),
        to_local_hour("value", EXCHANGE_ZONE),
    )
    expected = {
        utc_timestamp("2025-01-02 00:30"): "2025-01-02 2025-01-01 19",
        utc_timestamp("2025-11-02 05:30"): "2025-11-02 2025-11-02 1",
        utc_timestamp("2025-11-02 06:30"): "2025-11-02 2025-11-02 1",
        utc_timestamp("1969-12-31 23:59:59"): "1969-12-31 1969-12-31 18",
    }
    assert evaluate(local_time_expr, expected, "timestamp") == expected


def test_calendar_fields_use_iso_week_and_calendar_year(evaluate):
    expected = {
        day("2021-01-03"): "2021 1 53 Sun 3",
        day("2024-12-30"): "2024 12 1 Mon 30",
    }
    assert (
        evaluate(F.concat_ws(" ", *calendar_fields(value()).values()), expected, "date")
        == expected
    )


def test_nearest_split_ratio(evaluate):
    expected = {
        66.0: 1.5,
        51.0: 2.0,
        33.0: 3.0,
        11.0: 9.0,
        2.04: 50.0,
        1.0: 100.0,
        990.0: 0.1,
        1480.0: 1 / 15,
    }
    expected |= dict.fromkeys([100.0, 73.0, 135.0, None])
    assert (
        evaluate(nearest_split_ratio(F.lit(100.0), value(), 0.05), expected, "double")
        == expected
    )
