from __future__ import annotations

import pytest

from quarry.sources.csv import (
    csv_field_scan,
    read_quoted_csv,
    string_schema,
    tsv_named_scan,
    write_csv_with_header,
    write_quoted_csv,
)
from quarry.sources.sinks import tsv_lines, write_predictions, write_tsv_result

# Field values made up for the test: separators, quotes, newlines and padding inside fields.
ODD_TEXT = ['plain', 'with, comma', 'with "quotes"', 'multi\nline', '  padded  ', 'tab\there', 'Ünïcödé ✓', '']


def test_quoted_csv_round_trip_is_exact(spark, tmp_path):
    rows = [(str(i), t) for i, t in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(rows, "k string, text string")
    write_quoted_csv(df.repartition(3), str(tmp_path / "c"), header=True)
    back = read_quoted_csv(spark, str(tmp_path / "c"), "k string, text string", header=True)
    got = {r["k"]: r["text"] for r in back.collect()}
    for k, t in rows:
        assert got[k] == t or (t == "" and got[k] is None)


def test_field_scan_picks_positions_and_keeps_header_records(spark, tmp_path):
    path = tmp_path / "f.csv"
    path.write_text('a,b,c\n1,"x, y",3\n2,"multi\nline"\n')
    out = csv_field_scan(spark, str(path), 3, {"first": 0, "third": 2}).collect()
    assert [(r["first"], r["third"]) for r in out] == [("a", "c"), ("1", "3"), ("2", None)]
    assert {r["file_name"] for r in out} == {"f.csv"}


def test_tsv_named_scan_and_header_csv_sink(spark, tmp_path):
    path = tmp_path / "runs.tsv"
    path.write_text("1\t2.5\t\n2\t\t7\n")
    df = tsv_named_scan(spark, str(path), "id bigint, a double, b double")
    assert [tuple(r) for r in df.collect()] == [(1, 2.5, None), (2, None, 7.0)]
    write_csv_with_header(df, str(tmp_path / "out"))
    lines = [r[0] for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert lines[0] == "id,a,b" and len(lines) == 3


def test_tsv_result_lines_keep_nulls_and_arrays(spark, tmp_path):
    df = spark.createDataFrame([("x", None, [" a", "b"], 3)], "s string, n string, arr array<string>, i int")
    assert tsv_lines(df).first()[0] == 'x\t\\N\t[" a","b"]\t3'
    out = str(tmp_path / "r")
    write_tsv_result(df, out)
    assert spark.read.text(out).count() == 1
    with pytest.raises(Exception):
        write_tsv_result(df, out)  # existing output is never deleted
    assert spark.read.text(out).count() == 1
    write_predictions(spark.createDataFrame([(1, 0.5)], "id long, prediction double"), str(tmp_path / "p"), "id")
    assert spark.read.text(str(tmp_path / "p")).first()[0] == "1,0.5"


def test_string_schema_names():
    assert [f.name for f in string_schema(["a", "b"]).fields] == ["a", "b"]


def test_quoted_csv_without_a_schema_infers_types(spark, tmp_path):
    rows = spark.createDataFrame([(1, 'a "b",\nc', 0.5), (2, "d", 1.25)], "id int, text string, share double")
    write_quoted_csv(rows, str(tmp_path / "t"), header=True)
    found = read_quoted_csv(spark, str(tmp_path / "t"), header=True)
    assert found.dtypes == [("id", "int"), ("text", "string"), ("share", "double")]
    assert sorted(found.collect()) == sorted(rows.collect())
