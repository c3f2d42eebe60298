from datetime import date, datetime
from hashlib import md5

import pytest

from coldtrail.functions import dates, text
from coldtrail.functions.columns import create_literal_df
from coldtrail.functions.hashing import hash_key
from tests.support import make_df


def apply_to_values(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            text.parse_integer,
            {"37": 37, " 03 ": 3, "+1": 1, "-2147483648": -(2**31)},
            ["2147483648", "4.6", "1,204", "1\n", "\t1", "1 2"],
        ),
        (
            text.parse_decimal,
            {"4.6": 4.6, " 5 ": 5.0, "-0.25": -0.25},
            ["4,6", "4.", ".5", "1e3", "NaN", "Infinity", "4.5d"],
        ),
        (
            text.parse_iso_date,
            {"2024-02-29": date(2024, 2, 29), " 2026-01-05 ": date(2026, 1, 5)},
            ["2024", "2026-1-5", "2026-02-29", "2026-01-05 10:00", "0000-01-01"],
        ),
        (
            text.parse_long_date,
            {"March 5, 2021": date(2021, 3, 5), " mARCH 05, 2021 ": date(2021, 3, 5)},
            [
                "Mar 5, 2021",
                "February 30, 2022",
                "March 5 2021",
                "March  5, 2021",
                "March 5, 21",
            ],
        ),
    ],
)
def test_parsers_accept_only_expected_format(spark, parse, readable, unreadable):
    expected = readable | dict.fromkeys([None, "", " ", *unreadable])
    assert apply_to_values(spark, parse, expected) == expected


def test_plain_number_avoids_scientific_notation(spark):
    expected = {
        0.0005: "0.0005",
        4.0: "4.0",
        4.6: "4.6",
        -1e10: "-10000000000.0",
        1e-9: "0.000000001",
        None: None,
    }
    assert apply_to_values(spark, text.plain_number, expected, "double") == expected


def test_week_labels_use_iso_year(spark):
    expected = {
        date(2027, 1, 1): "2026-W53",
        date(2027, 2, 1): "2027-W05",
        date(2025, 12, 29): "2026-W01",
    }
    assert apply_to_values(
        spark, dates.iso_week_label, [*expected, None], "date"
    ) == expected | {None: None}


def test_hash_key_is_null_if_any_input_is_null(spark):
    df = make_df(spark, "a string, b string", [("é", ""), ("é", None)])
    assert dict(df.select("b", hash_key("a", "b")).collect()) == {
        "": md5("é|".encode()).hexdigest(),
        None: None,
    }


def test_timestamps_are_preserved_in_session_timezone_dst_gap(spark):
    timestamp = datetime(2026, 9, 6, 0, 30, 0, 123456)
    df = create_literal_df(spark, [(timestamp,)], at="timestamp_ntz").select(
        "at", dates.instant(timestamp)
    )
    assert df.first() == (timestamp, timestamp)
