"""Test column functions against hand-computed cases and Python's string and CSV routines.

The malformed timestamps, prices and CSV inputs are synthetic test data.
"""

import csv
import io
import itertools
import math
import sys
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, exists, struct, transform, when

from headroom.functions import cells, codes, csv_text, numbers, text, times
from headroom.layouts import LOOKUP_ALIASES
from tests.support import at, parse_date, apply_column_function

hypothesis_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
text_batch_strategy = st.lists(
    st.text("aZñÉ7_-'~ \t\n\x1c\x85\xa0\u2003\u200b", max_size=10),
    min_size=40,
    max_size=80,
)


def assert_expected_outputs(spark, function, cases, input_type="string"):
    assert (
        dict(
            zip(cases, apply_column_function(spark, function, list(cases), input_type))
        )
        == cases
    )


def test_whitespace_matches_python_isspace():
    assert set(text.WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }


@hypothesis_settings
@given(text_batch_strategy)
def test_text_functions_match_python(spark, inputs):
    results = apply_column_function(
        spark,
        lambda c: array(text.strip_text(c), text.resource_key(c), text.title_case(c)),
        inputs,
    )
    assert results == [
        [value.strip(), "".join(value.upper().split()), value.title()]
        for value in inputs
    ]


def test_text_functions_handle_nulls(spark):
    results = apply_column_function(
        spark,
        lambda c: array(text.strip_text(c), text.resource_key(c), text.title_case(c)),
        [None],
    )
    assert results == [[None, "", None]]


def test_parse_timestamp(spark):
    valid_cases = {
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "\xa02024-01-02T03:04:05.999 ": at("2024-01-02 03:04:05"),
        "2024-02-29": at("2024-02-29"),
        "1/2/2024": at("2024-01-02"),
        "01/02/2024 12:07": at("2024-01-02 12:07"),
        "1/2/2024 12:07:09 AM": at("2024-01-02 00:07:09"),
        "1/2/2024 12:07:09 PM": at("2024-01-02 12:07:09"),
        "12/12/2024 1:12:12 PM": at("2024-12-12 13:12:12"),
    }
    invalid_inputs = [
        "2023-02-29",
        "2024-1-2",
        "2024-01-02 03:04",
        "2024-01-02 24:00:00",
        "2024-01-02 03:04:60",
        "0000-01-01",
        "2024-01-02 03:04:05Z",
        "14/35/2024 9:00",
        "1/2/2024 0:07:09 AM",
        "1/2/2024 9:07:09",
        "45383.5",
        "",
        None,
    ]
    assert_expected_outputs(
        spark, times.parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_formatted_timestamp_requires_exact_format(spark):
    invalid_cases = dict.fromkeys(
        [
            " 2024-04-30 23:00:00",
            "2024-04-30T23:00:00",
            "2024-04-30 23:00:00\n",
            "2024-04-31 00:00:00",
        ]
    )
    assert_expected_outputs(
        spark,
        times.parse_formatted_timestamp,
        {"2024-04-30 23:00:00": at("2024-04-30 23:00")} | invalid_cases,
    )


def test_time_functions_ignore_session_time_zone(spark):
    def apply_time_functions(time):
        quarter_hour = times.floor_time(time, timedelta(minutes=15))
        truncated_cols = [
            times.truncate_to_seconds(time),
            quarter_hour,
            times.hour_start(time),
            times.week_start(time),
            times.month_start(time),
        ]
        return struct(
            times.format_timestamp(time), times.to_market_time(time), *truncated_cols
        )

    dst_gap_result, pre_epoch_result = apply_column_function(
        spark,
        apply_time_functions,
        [at("2024-03-10 02:31:15.75"), at("1969-12-31 23:59:59.5")],
        "timestamp_ntz",
    )
    assert list(dst_gap_result.values()) == [
        "2024-03-10 02:31:15",
        at("2024-03-10 10:31:15.75"),
        at("2024-03-10 02:31:15"),
        at("2024-03-10 02:30"),
        at("2024-03-10 02:00"),
        parse_date("2024-03-04"),
        parse_date("2024-03-01"),
    ]
    assert list(pre_epoch_result.values())[2] == at("1969-12-31 23:59:59")


def test_parse_price(spark):
    valid_cases = {
        " 12.5\t": 12.5,
        "-3": -3.0,
        "+.5e1": 5.0,
        "7.": 7.0,
        "INF": math.inf,
        "-Infinity": -math.inf,
    }
    invalid_cases = dict.fromkeys(
        ["NaN", "1,250.50", "12d", "0x1p3", "1e", ".", "--", "", None]
    )
    assert_expected_outputs(spark, numbers.parse_price, valid_cases | invalid_cases)


def test_non_finite_numbers_become_null(spark):
    inputs = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert apply_column_function(spark, numbers.finite_or_null, inputs, "double") == [
        0.0,
        -1e308,
        None,
        None,
        None,
        None,
    ]


def test_codes_are_mapped_by_exact_match_before_title_casing(spark):
    commodities = {
        "Dr": "Dispatchable",
        "DR": "Dr",
        "Fr ": "Fr",
        "non-spin": "Non-Spin",
        " ": None,
        None: None,
    }
    assert_expected_outputs(spark, codes.commodity_name, commodities)
    assert_expected_outputs(
        spark, codes.map_region, {"CVIS": "Visayas", "cvis": "cvis", None: None}
    )


def test_battery_flag_matches_underscore_literally(spark):
    assert_expected_outputs(
        spark,
        codes.battery_flag,
        {"X_BAT": True, "x_bat2": True, "COMBAT": False, None: False},
    )


def test_headers_are_canonicalized_and_made_unique(spark):
    headers = [
        ["Price (PHP/MW)", "###", None],
        ["a", "A", "a 1", "a"],
        ["Owner", "Operator", "Notes"],
        [],
    ]
    names = apply_column_function(
        spark,
        lambda c: cells.make_names_unique(
            cells.canonicalize_headers(c, LOOKUP_ALIASES)
        ),
        headers,
        "array<string>",
    )
    assert names == [
        ["price_php_mw", "", "_1"],
        ["a", "a_1", "a_1_1", "a_2"],
        ["operator_owner", "operator_owner_1", "notes"],
        [],
    ]


def test_rows_are_padded_truncated_and_trimmed(spark):
    rows = [["a"], ["a", "", " ", None, ""], []]
    assert apply_column_function(
        spark, lambda c: cells.pad_or_truncate(c, 2), rows, "array<string>"
    ) == [["a", ""], ["a", ""], ["", ""]]
    assert apply_column_function(
        spark, cells.without_trailing_empties, rows, "array<string>"
    ) == [["a"], ["a", "", " "], []]


def test_csv_parsing_matches_csv_module_for_all_short_documents(spark):
    tokens = ["a", ",", '"', "\n", "\r\n"]
    documents = [
        "".join(parts)
        for n in range(7)
        for parts in itertools.product(tokens, repeat=n)
    ]

    def parse_with_spark(document):
        records = csv_text.csv_records(document)
        return when(
            ~exists(records, csv_text.has_unclosed_quote),
            transform(records, csv_text.csv_values),
        )

    def parse_with_csv_module(document):
        *records, last_record = csv.reader(io.StringIO(document + "\nend", newline=""))
        return (
            [record for record in records if record] if last_record == ["end"] else None
        )

    assert apply_column_function(spark, parse_with_spark, documents) == list(
        map(parse_with_csv_module, documents)
    )


def test_long_quoted_field_is_not_truncated(spark):
    value = 'a"\n,' * 200_000
    document = '"' + value.replace('"', '""') + '",b'
    assert apply_column_function(
        spark, lambda c: csv_text.csv_values(csv_text.csv_records(c)[0]), [document]
    ) == [[value, "b"]]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a,"\r\n \t\ufeff\\#\0', max_size=4), min_size=1, max_size=4),
        min_size=30,
    )
)
def test_csv_records_round_trip(spark, rows):
    def round_trip(row):
        return transform(
            csv_text.csv_records(csv_text.to_csv_record(row)), csv_text.csv_values
        )

    assert apply_column_function(spark, round_trip, rows, "array<string>") == [
        [row] for row in rows
    ]
