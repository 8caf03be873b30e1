"""Edge-case tests for column expressions. All inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from pilotlight.functions import delimited, numbers, times
from tests.rows import evaluate_column_function


def assert_function_outputs(spark, function, expected, input_type="string"):
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, expected, input_type),
            )
        )
        == expected
    )


def test_parse_time_requires_exact_format_and_valid_date(either_mode):
    unparsable = (
        "5/3/2024 06:00",
        "31/02/2024 06:00",
        "05/03/2024 06:00:30",
        "05/03/2024 24:00",
    )
    expected = {
        "05/03/2024 06:00": datetime(2024, 3, 5, 6),
        "31/03/2024 02:30": datetime(2024, 3, 31, 2, 30),
        **dict.fromkeys(
            [*unparsable, " 05/03/2024 06:00", "01/01/0000 00:00", "", None]
        ),
    }
    assert_function_outputs(either_mode, times.parse_time, expected)


def test_parse_time_uses_custom_pattern_and_timezone(spark):
    def parse(text):
        return times.parse_time(text, "yyyy-MM-dd'T'HH:mm", "Europe/Paris")

    assert_function_outputs(
        spark, parse, {"2024-07-01T06:00": datetime(2024, 7, 1, 4), "2024-07-01": None}
    )


def test_parse_alert_time_defaults_to_utc(either_mode):
    expected = {
        "2024-03-31 02:30:10.25": datetime(2024, 3, 31, 2, 30, 10, 250_000),
        " 2024-03-26T08:15:10Z ": datetime(2024, 3, 26, 8, 15, 10),
        "2024-03-26 08:15:10.123456789+02:00": datetime(
            2024, 3, 26, 6, 15, 10, 123_456
        ),
        **dict.fromkeys(
            ["2024-02-30 08:15:10", "\t2024-03-26 08:15:10", "08:15:10", "now", None]
        ),
    }
    assert_function_outputs(either_mode, times.parse_alert_time, expected)


def test_parse_iso_instant_requires_timezone(either_mode):
    expected = {
        "2024-03-26T07:00:00.000Z": datetime(2024, 3, 26, 7),
        "2024-03-26T07:00:00-0130": datetime(2024, 3, 26, 8, 30),
        **dict.fromkeys(["2024-03-26T07:00:00", "2024", "26/03/2024 07:00", None]),
    }
    assert_function_outputs(either_mode, times.parse_iso_instant, expected)


def test_gas_day_starts_at_6am(spark):
    expected = {
        datetime(2024, 3, 31, 5, 59, 59, 999_999): date(2024, 3, 30),
        datetime(2024, 3, 31, 6): date(2024, 3, 31),
        datetime(1969, 12, 31, 5): date(1969, 12, 30),
        None: None,
    }
    assert_function_outputs(spark, times.gas_day, expected, "timestamp")


def test_window_label_is_in_utc(spark):
    def format_label(start):
        end = times.add_seconds(start, 5)
        return times.format_window_label(
            F.struct(start.alias("start"), end.alias("end"))
        )

    expected = {
        datetime(2024, 3, 31, 2, 0, 10): "2024-03-31 02:00:10 - 2024-03-31 02:00:15"
    }
    assert_function_outputs(spark, format_label, expected, "timestamp")


def test_parse_number_accepts_only_finite_ascii_numbers(either_mode):
    unparsable = (
        "12,5",
        "1d",
        "NaN",
        "Infinity",
        "0x10",
        "１２",
        "\t1",
        "1e999",
        ".",
        "",
        None,
    )
    expected = {
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1.53E+01": 15.3,
        **dict.fromkeys(unparsable),
    }
    assert_function_outputs(either_mode, numbers.parse_number, expected)


def test_parse_measure_rounds_exact_value_to_two_decimals(either_mode):
    rounded_by_input = {
        "0.125": "0.13",
        "1.005": "1.01",
        "-2.675": "-2.68",
        "1.00499999999999999999999999999999999999999999": "1.00",
        "99999999.994": "99999999.99",
        "1e-999999999": "0",
        "0e99": "0",
    }
    expected = {text: Decimal(value) for text, value in rounded_by_input.items()}
    invalid_cases = dict.fromkeys(
        ["99999999.995", "123456789.0", "-1e8", "1e999999999", "n/a", None]
    )
    assert_function_outputs(
        either_mode, numbers.parse_measure, {**expected, **invalid_cases}
    )


def test_parse_integer_rejects_non_integers_and_overflow(either_mode):
    invalid_cases = dict.fromkeys(
        ["12.7", "1E3", "abc", "9223372036854775808", "４２", "4\n", None]
    )
    expected = {" 0042 ": 42, "-7": -7, "+0": 0, "0" * 50 + "1": 1, **invalid_cases}
    assert_function_outputs(either_mode, numbers.parse_integer, expected)


def test_non_finite_doubles_become_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate_column_function(spark, numbers.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_hundredths_rounds_half_away_from_zero(spark):
    assert_function_outputs(
        spark, numbers.hundredths, {1.005: 101, -0.125: -13, 0.29: 29}, "double"
    )


def test_split_fields_ignores_quoted_delimiters(spark):
    def parse_fields(text):
        return F.transform(delimited.split_fields(text, ";"), delimited.unquote)

    long_field = 'x"; ' * 50_000
    expected = {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";"";c': ["a;b", "", "c"],
        '"open;b': ['"open', "b"],
        '";': ['"', ""],
        '"' + long_field.replace('"', '""') + '"': [long_field],
    }
    assert_function_outputs(spark, parse_fields, expected)
