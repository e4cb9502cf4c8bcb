"""Example-based and property-based tests for the parsing and normalization functions. All inputs are synthetic."""

import csv
import io
import re
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadsieve.functions import csv_records, numbers, temporal, text
from roadsieve.functions.quoting import literal
from tests.archives import arrow_table

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)


def texts(alphabet, max_length):
    return st.lists(st.text(alphabet, max_size=max_length), min_size=40, max_size=200)


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that maps each input to a column function's result, using a column name that needs quoting."""

    def evaluate(column_fn, values):
        df = spark.createDataFrame(
            arrow_table("raw string", [(value,) for value in values])
        ).toDF("raw `text`.1")
        return dict(df.select("*", column_fn("raw `text`.1")).collect())

    return evaluate


def test_missing_markers_become_null_only_before_trimming(apply):
    assert len(set(text.MISSING_MARKERS)) == 19
    assert set(apply(text.tidy, text.MISSING_MARKERS).values()) == {None}
    cases = {" N/A ": "N/A", "Null": "Null", "  ": "", None: None, "\tTruck ": "Truck"}
    assert apply(text.tidy, cases) == cases
    assert apply(text.null_if_marker, ["NA", " NA"]) == {"NA": None, " NA": " NA"}


def test_trim_strips_all_29_whitespace_characters_and_nothing_else(apply):
    assert len(text.WHITESPACE) == 29
    padded = [
        template.format(char)
        for char in text.WHITESPACE
        for template in ("{}a b", "a b{}", "{0}{0}a b{0}")
    ]
    assert set(apply(text.trim, padded).values()) == {"a b"}
    unchanged = ["\u200ba\u200b", "\ufeffa\x00", "à", "a…", "N/A", ""]
    assert list(apply(text.trim, unchanged).values()) == unchanged


@few_examples
@given(texts(" \t\n\x1f\x85 \u3000\u200baà~!🚗", 5))
def test_trim_matches_python_strip(apply, values):
    assert apply(text.trim, values) == {value: value.strip() for value in values}


def test_label_uppercases_only_ascii_letters(apply):
    cases = {
        " vélo ": "VéLO",
        "straße": "STRAßE",
        "n/a": "UNKNOWN",
        " ": "UNKNOWN",
        None: "UNKNOWN",
        " n/a": "N/A",
    }
    assert apply(text.label, cases) == cases
    assert apply(lambda column: text.label(column, is_tidy=True), ["n/a", ""]) == {
        "n/a": "N/A",
        "": "UNKNOWN",
    }


def test_shape_masks_ascii_letters_and_digits(apply):
    cases = {"03/07/2021": "99/99/9999", "x1é２": "A9é２", "": ""}
    assert apply(text.shape, cases) == cases


def test_integer_parsing_is_exact_across_numeric_formats(apply):
    cases = dict.fromkeys(
        ["12", "+12", "0012", "12.", "12.0", "1.2e1", ".12E+2", "1200e-2", " 12\n"], 12
    )
    cases |= {
        "0" * 60 + "12." + "0" * 60: 12,
        "12" + "0" * 60 + "e-60": 12,
        "-0": 0,
        "0e99999999999999999999": 0,
    }
    cases |= {str(value): value for value in (2**53 + 1, 2**63 - 1, -(2**63))}
    assert apply(numbers.integer, cases) == cases


def test_invalid_integers_parse_to_null_with_failure_reason(apply):
    values_by_reason = {
        "blank": [""],
        "not_a_number": [
            "abc",
            "1,000",
            "1d",
            "1f",
            "0x10",
            "inf",
            "２０",
            ".",
            "1e",
            "1 2",
            "--1",
            "1\x00",
            "\x7f1",
        ],
        "fraction": [
            "2010.5",
            "1." + "0" * 50 + "1",
            "15e-1",
            "100e-3",
            "1e-2147483647",
            "1e-99999999999999999999",
        ],
        "overflow": [
            str(2**63),
            str(-(2**63) - 1),
            "1e19",
            "1.5e400",
            "1e2147483647",
            "1e99999999999999999999",
        ],
    }
    cases = {
        value: reason for reason, values in values_by_reason.items() for value in values
    }
    assert set(
        apply(numbers.integer, [*cases, *text.MISSING_MARKERS, None]).values()
    ) == {None}
    assert apply(numbers.integer_failure, cases) == cases


@few_examples
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[019]{0,20}(\.[05]{0,4})?([eE][+-]?[012]{0,2})?", fullmatch=True
        ),
        min_size=40,
    )
)
def test_integer_parsing_matches_python_fraction(apply, values):
    def parse_exact_integer(value):
        try:
            number = Fraction(value)
        except ValueError:
            return None
        return (
            int(number)
            if number.denominator == 1 and -(2**63) <= number < 2**63
            else None
        )

    assert apply(numbers.integer, values) == {
        value: parse_exact_integer(value) for value in values
    }


def test_date_parsing_validates_format_and_range(apply):
    cases = dict.fromkeys(
        ["02/29/2024", "2024-02-29", "\u300002/29/2024\n"], date(2024, 2, 29)
    )
    cases |= {"01/01/1900": date(1900, 1, 1), "2099-12-31": date(2099, 12, 31)}
    cases |= dict.fromkeys(
        ["02/29/1900", "00/00/2000", "12/31/1899", "2100-01-01", None]
    )
    cases |= dict.fromkeys(["2/3/2024", "2024-02-29 00:00"])
    assert apply(temporal.day, cases) == cases
    iso_cases = {
        "2024-02-29": True,
        "2024-02-29\n": False,
        "2023-02-29": False,
        "02/29/2024": False,
    }
    assert apply(temporal.is_iso_day, iso_cases) == iso_cases


def test_time_of_day_zero_pads_valid_times_and_nulls_invalid_times(apply):
    valid = {
        "1:2": "01:02",
        "9:5:3": "09:05:03",
        " 7:08 ": "07:08",
        "0:0": "00:00",
        "004:7": "04:07",
    }
    valid |= {
        "23:59:59": "23:59:59",
        "10:00:0": "10:00:00",
        "0" * 40 + "20:010": "20:10",
    }
    assert apply(temporal.time_of_day, valid) == valid
    assert list(apply(temporal.time_of_day, valid.values()).values()) == list(
        valid.values()
    )
    invalid = [
        None,
        "",
        "  ",
        "1234",
        ":",
        "12:",
        ":34",
        "ab:cd",
        "24:00",
        "10:60",
        "1:2:60",
        "1: 2",
        "-1:2",
    ]
    assert set(
        apply(
            temporal.time_of_day, [*invalid, "1:2:3:4", "1:2:3.5", "１:２", "100:00"]
        ).values()
    ) == {None}


@few_examples
@given(
    st.lists(
        st.from_regex(r"[0126]{0,3}(:[0569]{0,3}){0,3}", fullmatch=True), min_size=40
    )
)
def test_time_of_day_matches_python_reference(apply, values):
    def normalize_time(value):
        if not re.fullmatch(r"\d+(:\d+){1,2}", value):
            return None
        hour, *rest = parts = [int(part) for part in value.split(":")]
        return (
            ":".join(f"{part:02d}" for part in parts)
            if hour < 24 and max(rest) < 60
            else None
        )

    assert apply(temporal.time_of_day, values) == {
        value: normalize_time(value) for value in values
    }


@few_examples
@given(texts('a,"" \\', 9))
def test_split_record_matches_python_csv_reader(apply, records):
    def parse_record_or_none(record):
        fields, *next_record = csv.reader(io.StringIO(f"{record}\nnext"))
        return (fields or [""]) if next_record else None

    expected = {record: parse_record_or_none(record) for record in records}
    assert apply(csv_records.split_record, records) == expected
    has_unclosed_quote = apply(
        lambda column: csv_records.ends_inside_quotes(column, starts_inside=False),
        records,
    )
    assert has_unclosed_quote == {
        record: fields is None for record, fields in expected.items()
    }


def test_line_breaks_must_be_quoted(apply):
    cases = {'"a\r\nb",c': ["a\r\nb", "c"], "a\nb": None, "a,b\r": None, '"a"\n': None}
    assert apply(csv_records.split_record, cases) == cases


def test_large_records_do_not_cause_stack_overflow(apply):
    many_quotes = '"' + 'x""' * 200_000 + '"'
    many_fields = ",".join(['"x"'] * 100_000)
    fields_by_record = apply(
        csv_records.split_record, [many_quotes, many_fields, many_quotes[:-1]]
    )
    assert [fields and len(fields) for fields in fields_by_record.values()] == [
        1,
        100_000,
        None,
    ]


def test_literal_round_trips_through_sql_parser(spark):
    value = 'it\'s a \\n \\ "quote"\n'
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value
