"""Tests for selecting and reading CSV snapshots. The files are synthetic, and some are deliberately malformed."""

import csv
import gzip
import io
import itertools
import os
import random
import re
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from roadsieve.sources import csv_lines
from roadsieve.sources.csv_inferred import read_csv_inferred
from roadsieve.sources.csv_text import read_csv_text, read_header
from roadsieve.sources.snapshots import list_snapshots, newest_snapshot, readable_path
from tests.comparing import assert_rows

JOB_FAILURE = (PySparkException, Py4JJavaError)


def write_file(path: Path, content: str = "", modified: int | None = None) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    if modified is not None:
        os.utime(path, (modified, modified))
    return str(path)


@pytest.fixture(params=["file", "small parts", "large parts"])
def export(request, tmp_path, configure):
    """Write CSV text in each layout to a path containing glob characters. Large parts span multiple input splits."""

    def write_export(content: str) -> str:
        if request.param == "large parts":
            configure({"spark.sql.files.maxPartitionBytes": len(content) // 9 + 1})
        path = tmp_path / "export [a].csv"
        write_file(path if request.param == "file" else path / "part-0.csv", content)
        return str(path)

    return write_export


@pytest.mark.parametrize("folder", ["", "absent"])
def test_missing_snapshot_raises(spark, tmp_path, folder):
    for name in ("a.CSV", "a.csv.tmp", "below/a.csv"):
        write_file(tmp_path / name, "A\n1\n")
    with pytest.raises(FileNotFoundError):
        newest_snapshot(spark, str(tmp_path / folder))


def test_snapshots_are_sorted_by_modification_time_then_name(spark, tmp_path):
    for name, modified in {
        "z_2099.csv": 100,
        "c.csv": 300,
        "b.csv": 300,
        "a.csv": 200,
    }.items():
        write_file(tmp_path / name, modified=modified)
    assert [entry.name for entry in list_snapshots(spark, str(tmp_path))] == [
        "b.csv",
        "c.csv",
        "a.csv",
        "z_2099.csv",
    ]
    assert newest_snapshot(spark, str(tmp_path)).name == "b.csv"


@pytest.mark.parametrize(
    "name", ["_new.csv", ".new.csv", "export 2026-02-27T10:00.csv", "100% a+b #1.csv"]
)
def test_reads_latest_snapshot_with_special_characters_in_name(spark, tmp_path, name):
    write_file(tmp_path / "old.csv", "A\nold\n", 100)
    write_file(tmp_path / name, "A\nnew\n", 200)
    assert_rows(
        read_csv_text(spark, newest_snapshot(spark, str(tmp_path)).path), [("new",)]
    )
    with pytest.raises(JOB_FAILURE, match=re.escape(f"{name}: broken")):
        read_csv_text(spark, write_file(tmp_path / name, "A\n1,2\n")).collect()


def test_unlinkable_hidden_file_raises_descriptive_error(spark):
    with pytest.raises(ValueError, match="_new.csv: .* starts with '_'"):
        readable_path(spark, "http://store.invalid/_new.csv")


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("last_value", ["one line", "a\n\nb\r\nc\rd"])
def test_preserves_raw_values(spark, export, line_end, last_value):
    lines = [
        '\ufeffA,"B.b"',
        ' 007 ,"x, ""y"""',
        "",
        '"N/A", N/A',
        '20" rim,c:\\',
        "#short",
        f',"{last_value}"',
    ]
    df = read_csv_text(spark, export(line_end.join(lines)))
    assert df.columns == ["A", "B.b"]
    assert_rows(
        df,
        [
            (" 007 ", 'x, "y"'),
            (None, " N/A"),
            ('20" rim', "c:\\"),
            ("#short", None),
            (None, last_value),
        ],
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_short_strings_round_trip_from_python_csv_writer(spark, export, quoting):
    values = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in itertools.product('a"\\,# \x00', repeat=length)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("A", "B"), *zip(values, values)])
    assert_rows(
        read_csv_text(spark, export(buffer.getvalue())), list(zip(values, values))
    )


@pytest.mark.parametrize("value", ["2", '"2\n"'])
def test_skips_blank_lines_and_reads_repeated_header_as_data(spark, export, value):
    df = read_csv_text(spark, export(f"\n \nA,B\n \t\nA,B\n1,{value}\n"))
    assert_rows(df, [("A", "B"), ("1", value.strip('"'))])


def test_suffixes_duplicate_column_names_and_preserves_case(spark, export):
    df = read_csv_text(spark, export("A,a,A,A\n1,2,3,4\n"))
    assert df.columns == ["A", "a", "A.1", "A.2"]
    assert_rows(df, [("1", "2", "3", "4")])


def test_text_after_closing_quote_is_appended_to_field(spark, export):
    assert_rows(
        read_csv_text(spark, export('A,B\n"x"y,"2\n3,"4"\n')), [("xy", '2\n3,4"')]
    )


@pytest.mark.parametrize("record", ["1,2,3", "1,2,", "1\r2", '1,"2\n3",4'])
def test_malformed_record_fails_read_despite_column_pruning(spark, export, record):
    with pytest.raises(JOB_FAILURE, match="export"):
        read_csv_text(spark, export(f"A,B\n0,0\n{record}\n")).select("A").collect()


def test_unclosed_quote_raises(spark, export):
    with pytest.raises(ValueError, match=r"export \[a\].*unclosed quote"):
        read_csv_text(spark, export('A,B\n1,"2\n' + "3,4\n" * 999))


@pytest.mark.parametrize("lines", [26, 500])
def test_rejects_record_exceeding_max_size(spark, export, monkeypatch, lines):
    monkeypatch.setattr(csv_lines, "MAX_RECORD_BYTES", 100)
    with pytest.raises((ValueError, *JOB_FAILURE), match="overlong"):
        read_csv_text(
            spark, export('A,B\n1,"2\n' + "3,4\n" * lines + '5,20"\n')
        ).collect()


def test_reads_compressed_part_files(spark, tmp_path):
    (tmp_path / "part-0.csv.gz").write_bytes(gzip.compress(b'A,B\r1,"x\ry"\r'))
    assert_rows(read_csv_text(spark, str(tmp_path)), [("1", "x\ry")])


def test_part_files_require_matching_headers(spark, tmp_path):
    write_file(tmp_path / "0.csv", 'A,B\n1,"x\ny"\n')
    write_file(tmp_path / "1.csv", "A,B\n3,4\n")
    assert_rows(read_csv_text(spark, str(tmp_path)), [("1", "x\ny"), ("3", "4")])
    write_file(tmp_path / "2.csv", "B,A\n6,5\n")
    with pytest.raises((ValueError, *JOB_FAILURE), match="2.csv"):
        read_csv_text(spark, str(tmp_path)).collect()


def test_empty_file_has_no_columns(spark, export):
    assert (
        read_header(spark, export("")) == read_csv_text(spark, export("")).columns == []
    )


@pytest.mark.parametrize("seed", range(3))
def test_reads_multiline_records_across_input_splits(spark, tmp_path, configure, seed):
    configure({"spark.sql.files.maxPartitionBytes": 300})
    rng = random.Random(seed)
    fields = [
        "x",
        "",
        'a"b',
        'a""',
        '"\n"',
        '"\r\n"',
        '",\n,"',
        '"""\n"""',
        '"x\n1,2,3\n"',
        '"' + "line\n" * 150 + '"',
    ]
    records = [
        f"{i},{','.join(rng.choices(fields, [9] * 9 + [1], k=2))}" for i in range(300)
    ]
    content = "\n".join(["N,A,B", *records])
    path = write_file(tmp_path / "a.csv", content)

    assert spark.read.text(path).rdd.getNumPartitions() > 10
    expected = [
        tuple(value or None for value in row)
        for row in csv.reader(io.StringIO(content, newline=""))
    ]
    df = read_csv_text(spark, path)
    # Make a new scan use different splits, as it would after executors are added or removed.
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 777,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    assert_rows(df, expected[1:])


def test_schema_inference_uses_all_values(spark, export):
    lines = [
        "WHOLE,REAL,HUGE,WORD,BLANK,NOTHING",
        *[" +7 ,1,1,1,1,"] * 2_000,
        f"NA,.5e1,{2**63},1d, ,null",
    ]
    inferred = read_csv_inferred(spark, export("\n".join(lines)))
    assert list(inferred.types.values()) == [
        "integer",
        "float",
        "float",
        "text",
        "text",
        "empty",
    ]
    assert_rows(
        inferred.rows.distinct(),
        [(7, 1.0, 1.0, "1", "1", None), (None, 5.0, 2.0**63, "1d", " ", None)],
    )
    assert_rows(
        inferred.describe().filter("column_name IN ('whole', 'nothing')"),
        [("whole", "integer", 2_000), ("nothing", "empty", 0)],
    )
