from datetime import date

import pytest

from roadsieve.datasets import CRASH_DAY, UNIQUE_ID
from roadsieve.operators.conform import (
    Field,
    conform,
    require_columns,
    select_renamed,
    trim_text_columns,
)
from tests.comparing import assert_rows


def test_extra_columns_are_allowed():
    require_columns(["a", "b", "c"], ["b", "a"])


def test_require_columns_is_case_sensitive_and_reports_all_missing_in_order():
    with pytest.raises(KeyError, match="missing: C, A$") as exc_info:
        require_columns(["a", "B"], ["C", "B", "A"])
    assert exc_info.value.missing == ["C", "A"]


def test_select_renamed_uses_first_exact_match(table):
    raw_df = table("a int, b int, c int, d int", (1, 2, 3, 4)).toDF(
        "id", "ID", "odd.name", "ID"
    )
    selected_df = select_renamed(raw_df, {"odd.name": "name", "ID": "id"})
    assert selected_df.columns == ["name", "id"]
    assert_rows(selected_df, [(3, 2)])


def test_trims_only_string_columns(table):
    raw_df = table(
        "n int, a string, b string", (1, " x ", None), (2, "\t", " N/A")
    ).toDF("n", "a.b", "c d")
    assert trim_text_columns(raw_df).columns == raw_df.columns
    assert_rows(trim_text_columns(raw_df), [(1, "x", None), (2, "", "N/A")])


def test_conform_preserves_all_rows_and_field_order(table):
    raw_df = table(
        "n int, crash_date string, note string, unique_id string",
        (1, "01/02/2024", " a", "7.0"),
        (2,),
    )
    typed_df = conform(raw_df, [UNIQUE_ID, Field("note"), CRASH_DAY], keep=["n"])
    assert typed_df.dtypes == [
        ("n", "int"),
        ("unique_id", "bigint"),
        ("note", "string"),
        ("crash_day", "date"),
    ]
    assert_rows(typed_df, [(1, 7, "a", date(2024, 1, 2)), (2, None, None, None)])
