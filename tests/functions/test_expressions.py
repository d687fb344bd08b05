import datetime

import pytest
from pyspark.sql.functions import col

from carequorum.functions import dates, numbers, text
from tests.support import create_df, properties, parse_utc


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark):
    """Map each input to the value of an expression, with ANSI mode on and off."""

    def run(expression, inputs, data_type="string"):
        df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
        results = df.select(expression(col("value"))).toArrow().column(0).to_pylist()
        return dict(zip(inputs, results, strict=True))

    with properties(spark, {"spark.sql.ansi.enabled": request.param}):
        yield run


def test_to_integer_accepts_only_sign_and_ascii_digits(evaluate):
    expected = {"007": 7, "+7": 7, "-7": -7, str(-(2**63)): -(2**63), "0" * 40 + "1": 1}
    expected |= dict.fromkeys(
        ["", "+", " 7", "7\n", "7.0", "1e3", "7L", "７", str(2**63), None]
    )
    assert evaluate(numbers.to_integer, expected) == expected


def test_is_readable_date_requires_three_32_bit_integers(evaluate):
    parseable = ["2024-2-5", "2024-13-45", "2024-01-05-b", "+1-+2-+3", "2147483647-1-1"]
    unparseable = [
        "",
        "2024-01",
        "2024--1-5",
        "2024-01-05 9",
        "2147483648-1-1",
        "1-1-2147483648",
    ]
    expected = dict.fromkeys(parseable, True) | dict.fromkeys(unparseable, False)
    assert evaluate(dates.is_readable_date, expected) == expected


def test_is_in_year_compares_years_numerically(evaluate):
    expected = {"1999-1-1": True, "01999-1-1": True, "+1999-1-1": True}
    expected |= dict.fromkeys(["19990-1-1", "1999-01", "0999-1-1", " 1999-1-1"], False)
    assert evaluate(lambda value: dates.is_in_year(value, 1999), expected) == expected


def test_is_real_date_requires_valid_zero_padded_date(evaluate):
    expected = dict.fromkeys(
        ["2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10"], True
    )
    expected |= dict.fromkeys(
        ["2023-02-29", "1900-02-29", "0000-01-01", "2024-2-05"], False
    )
    assert evaluate(dates.is_real_date, expected) == expected


def test_calendar_day_parses_leniently_but_rejects_invalid_dates(evaluate):
    day = datetime.date(2024, 2, 5)
    expected = dict.fromkeys(["2024-02-05", "2024-2-5", "+02024-2-5-x"], day)
    expected |= dict.fromkeys(
        ["2024-02-30", "2024-2-30", "0-1-1", "10000-1-1", "2024/02/05", None]
    )
    assert evaluate(dates.calendar_day, expected) == expected


def test_utc_date_ignores_the_session_time_zone(evaluate):
    timestamps = [
        "2024-01-03T23:59:59.999999",
        "2024-01-04T00:00",
        "1969-12-31T23:59",
        "9999-12-30",
    ]
    expected = {
        parse_utc(timestamp): parse_utc(timestamp).date() for timestamp in timestamps
    }
    assert evaluate(dates.utc_date, expected, "timestamp") == expected


def test_normal_form_normalizes_case_spaces_and_unicode(evaluate):
    expected = {" CAFE\u0301   Cough ": "café cough", "a\tb ": "a\tb", "ﬂu": "ﬂu"}
    expected |= {" ": "", None: None}
    assert evaluate(text.normal_form, expected) == expected


def test_town_of_extracts_last_word(evaluate):
    expected = {
        "1 Elm St NORTHWICK  ": "northwick",
        "Örby": "örby",
        "  ": None,
        None: None,
    }
    assert evaluate(text.town_of, expected) == expected


def test_milligrams_requires_amount_and_mass_unit(evaluate):
    expected = {"5mg": 5.0, " 2.5  G at night": 2500.0, "40mcg/day": 0.04}
    expected |= dict.fromkeys(
        ["5mgs", "5.mg", ".5g", "5 ml", "5mg\n", "take 5mg", "", None]
    )
    assert evaluate(text.milligrams, expected) == expected
