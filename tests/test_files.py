"""File readers: header handling, malformed records, JSON Lines by name, text part folders."""

import pytest

from skyroute.sources import csv_lines, files

# Made-up summary file: a header, a quoted name with commas and a null origin.
CSV_TEXT = 'dest,origin,count\nAvalon,Brill,3\n"Cove, East, and West",Avalon,5\nAvalon,,7\n'


@pytest.fixture()
def csv_file(tmp_path):
    p = tmp_path / "summary.csv"
    p.write_text(CSV_TEXT, encoding="utf-8")
    return str(p)


def test_header_as_data_and_consumed(spark, csv_file):
    kept = files.read_csv_files(spark, csv_file).collect()
    assert len(kept) == 4
    assert ("dest", "origin", None) in [tuple(r) for r in kept]
    assert files.read_csv_files(spark, csv_file).select("DEST_COUNTRY_NAME").distinct().count() == 3
    consumed = files.read_csv_files(spark, csv_file, header=True).collect()
    assert len(consumed) == 3
    assert ("Avalon", None, 7) in [tuple(r) for r in consumed]


def test_strict_parse_nulls_whole_record(spark, csv_file):
    lines = files.read_csv_text_files(spark, csv_file)
    rows = csv_lines.csv_records(lines, "null_malformed").collect()
    assert len(rows) == 4
    assert (None, None, None) in [tuple(r) for r in rows]
    dests = csv_lines.csv_records(lines, "null_malformed").select("DEST_COUNTRY_NAME").distinct().dropna().count()
    assert dests == 2


@pytest.mark.parametrize("line", ["A,B", "A,B,1,2", "A,B, x, y,5", '"A,B,3', "A,B, 12", "A,B,12.0", "A,B,n/a"])
def test_malformed_lines(spark, line):
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no int, line string")
    assert csv_lines.valid_csv_records(df).count() == 0
    assert csv_lines.with_csv_record(df).first().csv_class == csv_lines.CLASS_MALFORMED


def test_json_lines_bind_by_name(spark, tmp_path):
    p = tmp_path / "s.json"
    p.write_text('{"ORIGIN_COUNTRY_NAME":"B","DEST_COUNTRY_NAME":"A","count":1}\n'
                 '{"DEST_COUNTRY_NAME":"C","count":2,"source_note":"x"}\n', encoding="utf-8")
    rows = [tuple(r) for r in files.read_json_lines_files(spark, str(p)).collect()]
    assert sorted(rows, key=str) == sorted([("A", "B", 1), ("C", None, 2)], key=str)


def test_text_part_dir_skips_markers(spark, tmp_path):
    d = tmp_path / "export"
    d.mkdir()
    (d / "part-00000-x-c000").write_text("Avalon,Brill,3\nCove, East,Avalon,5\n", encoding="utf-8")
    (d / "_committed_1").write_text('{"added":["part-00000-x-c000"]}\n', encoding="utf-8")
    rows = files.read_text_part_dir(spark, str(d)).collect()
    assert sorted(map(tuple, rows), key=str) == [("Avalon", "Brill", 3), (None, None, None)]
