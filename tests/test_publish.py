import pytest

from skyroute.plans.publish import publish_clean_summaries


def test_files_are_cleaned_published_and_quarantined(spark, tmp_path):
    # Made-up deliveries with spellings and errors that feeds make.
    csv = tmp_path / "in" / "2014-summary-a.csv"
    csv.parent.mkdir()
    csv.write_text('﻿DEST_COUNTRY_NAME,ORIGIN_COUNTRY_NAME,count\r\n"Isle, North", PERU ,5\r\nisle,Peru,1\r\n"ISLE,  north",Peru,\r\nPeru,Peru,x\r\n\r\nCôte,Peru,2\r\n', encoding="utf-8")
    json = tmp_path / "in" / "2015-summary-a.json"
    json.write_text('{"DEST_COUNTRY_NAME":"Peru","ORIGIN_COUNTRY_NAME":"Côte","count":null}\n{"count":1}\n{"count"\n', encoding="utf-8")
    countries = spark.createDataFrame([("Isle, North",), ("Peru",), ("Côte",), ("Twin",), ("TWIN",)], "country_name string")
    target = str(tmp_path / "out")
    got = publish_clean_summaries(spark, countries, target, f"{tmp_path}/in/*.csv", str(json)).collect()
    assert sorted(map(tuple, got)) == [
        ("csv", 2014, "Côte", "Peru", 2, 1), ("csv", 2014, "Isle, North", "Peru", 5, 2), ("json", 2015, "Peru", "Côte", None, 1)]
    files = list((tmp_path / "out" / "summaries" / "source=csv" / "year=2014").glob("*.csv"))
    assert [f.read_text(encoding="utf-8") for f in files] == ['DEST_COUNTRY_NAME,ORIGIN_COUNTRY_NAME,count\nCôte,Peru,2\n"Isle, North",Peru,5\n']
    left = spark.read.parquet(f"{target}/quarantine").collect()
    assert sorted(r.line.strip() for r in left) == ["Peru,Peru,x", "isle,Peru,1", '{"count"', '{"count":1}']
    assert all("summary-a" in r.file_name for r in left)
    with pytest.raises(ValueError, match="format"):
        publish_clean_summaries(spark, countries, target)


def test_many_small_files_are_gathered(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for n in range(30):
        (tmp_path / "in" / f"2014-summary-{n}.csv").write_text(f"Peru,Peru,{n}\n", encoding="utf-8")
    countries = spark.createDataFrame([("Peru",)], "country_name string")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")  # every file is read by a task of its own
    try:
        got = publish_clean_summaries(spark, countries, f"{tmp_path}/out", f"{tmp_path}/in").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert list(map(tuple, got)) == [("csv", 2014, "Peru", "Peru", sum(range(30)), 30)]
    assert len(list((tmp_path / "out" / "lines").glob("*.parquet"))) < 5
