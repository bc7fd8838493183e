"""Round trips through CSV, the dialect reader, CSV folders, the history table and an
embedded in-memory Derby database; no server is started."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from segmentkit.config import TIERS
from segmentkit.plans import runs
from segmentkit.plans.history import customer_tier_changes, latest_snapshot
from segmentkit.sources.files import (load_csv_directory, read_csv, read_csv_dialect, table_sizes,
                                      write_csv, write_csv_dialect)
from segmentkit.sources.history import HistoryTable
from segmentkit.sources.schemas import SEGMENTS_SCHEMA, SOURCE_SCHEMAS

D = dt.date
# Made-up segment rows with awkward text: Turkish letters, commas, quotes, spaces, newlines,
# empty text and NULL.
AWKWARD = [
    (1, 10, 341, "Geleceği parlak", "İletişimdeyiz, çok", 'say "x"', 8, " a ", "it's", "a\nb", D(2024, 7, 15)),
    (2, 20, 111, "Umut yok", "", None, 3, "Haber Yok", "Nadiren", "Bronze", D(2024, 7, 15)),
    (3, None, None, None, None, None, None, None, None, None, None),
]


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(AWKWARD, SEGMENTS_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(), "segments")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, SEGMENTS_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_dialect_reader_and_csv_folder(spark, sf_mid):
    config = spark.read.schema(SOURCE_SCHEMAS["config"]).parquet(os.path.join(sf_mid, "config.parquet"))
    path = os.path.join(tempfile.mkdtemp(), "config_text")
    write_csv_dialect(config, path, sep=";", quote="'")
    back = read_csv_dialect(spark, path, SOURCE_SCHEMAS["config"], sep=";", quote="'")
    assert sorted(back.collect()) == sorted(config.collect())
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write('x,y\n1,"p,q"\n2,r\n')
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("z\n")
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("ignored\n")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "sub", "c.csv"), "w", encoding="utf-8") as fh:
        fh.write("w\n1\n")
    sizes = {r.table_name: (r.row_count, r.column_count) for r in table_sizes(load_csv_directory(spark, folder)).collect()}
    assert sizes == {"a": (2, 2), "b": (0, 1)}


def test_history_append_replace_and_truncate(spark):
    location = os.path.join(tempfile.mkdtemp(), "history")
    table = HistoryTable(spark, f"history_{uuid.uuid4().hex[:8]}", location=location)
    assert not table.exists()
    day1 = spark.createDataFrame([AWKWARD[0]], SEGMENTS_SCHEMA)
    day0 = spark.createDataFrame([AWKWARD[1][:-1] + (D(2024, 4, 15),)], SEGMENTS_SCHEMA)
    table.append(day0)
    table.append(day1)
    table.append(day1)
    assert table.read().count() == 3
    table.replace_date(day1, "2024-07-15")
    table.replace_date(day1, "2024-07-15")
    assert sorted(r.provider_id for r in table.read().collect()) == [1, 2]
    table.truncate()
    assert table.exists() and table.read().count() == 0
    assert table.read().schema == SEGMENTS_SCHEMA
    table.append(day0)
    assert table.read().count() == 1


def test_sql_folder_results_are_stored_under_their_file_names(spark, sf_mid):
    from segmentkit.sources.files import run_sql_folder

    config = spark.read.schema(SOURCE_SCHEMAS["config"]).parquet(os.path.join(sf_mid, "config.parquet"))
    config.createOrReplaceTempView("config_codes_for_test")
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "codes.sql"), "w", encoding="utf-8") as fh:
        fh.write("SELECT item_id, value FROM config_codes_for_test WHERE item_type = :kind;\n")
    with open(os.path.join(folder, "kinds.sql"), "w", encoding="utf-8") as fh:
        fh.write("SELECT DISTINCT item_type FROM config_codes_for_test")
    with open(os.path.join(folder, "readme.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a statement")
    out = os.path.join(tempfile.mkdtemp(), "out")
    results = run_sql_folder(spark, folder, out, {"kind": "satisfaction_status"})
    assert sorted(results) == ["codes", "kinds"]
    assert results["codes"].count() == config.where("item_type = 'satisfaction_status'").count()
    results = run_sql_folder(spark, folder, out, {"kind": "city"})
    assert results["codes"].count() == config.where("item_type = 'city'").count()


def test_csv_keeps_texts_that_look_like_the_null_marker(spark):
    path = os.path.join(tempfile.mkdtemp(), "marks")
    texts = ["\\N", "\\\\N", None, "", "N", "a\\N"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    write_csv(df, path)
    assert [r.t for r in read_csv(spark, path, df.schema).orderBy("k").collect()] == texts


def test_csv_takes_plain_timestamps_and_refuses_bad_values(spark):
    folder = tempfile.mkdtemp()
    schema = "k int, at timestamp_ntz"
    # made-up files, the second with a value that is no number
    for name, body in (("good.csv", "k,at\n1,2024-07-01 10:20:30\n2,2024-07-01T10:20:30.000001\n"),
                       ("bad.csv", "k,at\noops,2024-07-01 10:20:30\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(body)
    rows = read_csv(spark, f"{folder}/good.csv", schema).collect()
    assert [r["at"] for r in rows] == [dt.datetime(2024, 7, 1, 10, 20, 30), dt.datetime(2024, 7, 1, 10, 20, 30, 1)]
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        read_csv(spark, f"{folder}/bad.csv", schema).collect()


def test_history_in_dynamic_overwrite_mode(spark):
    table = HistoryTable(spark, f"history_{uuid.uuid4().hex[:8]}", location=os.path.join(tempfile.mkdtemp(), "history"))
    day1 = spark.createDataFrame([AWKWARD[0]], SEGMENTS_SCHEMA)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        table.append(day1)
        runs.publish_snapshot(day1.limit(0), table, os.path.join(tempfile.mkdtemp(), "csv"), replace_date="2024-07-15")
        assert table.read().count() == 0
        table.append(day1)
        table.truncate()
        assert table.read().count() == 0
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_best_tier_that_fell_between_two_dates(spark):
    low, mid, good, top = (name for _, _, name in sorted(TIERS))
    rows = [(1, top, "2024-04-15"), (1, low, "2024-04-15"), (1, good, "2024-07-15"),  # fell
            (2, mid, "2024-04-15"), (2, mid, "2024-07-15"), (2, low, "2024-07-15"),  # stayed
            (3, low, "2024-04-15"), (3, top, "2024-07-15"), (4, top, "2024-04-15"), (3, low, "2024-08-01")]
    history = spark.createDataFrame(rows, "customer_id long, RFMScore_cat string, date string") \
        .withColumn("date", F.col("date").cast("date"))
    fell = customer_tier_changes(history.union(history), "2024-04-15", "2024-07-15").collect()
    assert [tuple(r) for r in fell] == [(1, top, good)]
    rose = customer_tier_changes(history, "2024-07-15", "2024-04-15").collect()
    assert [tuple(r) for r in rose] == [(3, top, low)]
    assert [r["customer_id"] for r in latest_snapshot(history).collect()] == [3]


def test_texts_like_the_null_mark_survive_without_a_schema(spark, tmp_path):
    texts = [("\\N", "a"), ("\\\\N", ""), (None, "\\n"), ("N", None)]
    write_csv(spark.createDataFrame(texts, "x string, y string").coalesce(1), str(tmp_path / "out"))
    (tmp_path / "folder").mkdir()
    next((tmp_path / "out").glob("part-*")).rename(tmp_path / "folder" / "texts.csv")
    for options in ({}, {"multiLine": "false"}):
        loaded = load_csv_directory(spark, str(tmp_path / "folder"), **options)["texts"]
        assert sorted(map(tuple, loaded.collect()), key=str) == sorted(texts, key=str)


def test_large_csv_files_are_read_by_several_tasks(spark, tmp_path):
    lines = [f'{k},"a ""b"", {k}",' for k in range(2000)]
    files = {"plain": lines, "broken": [*lines, '2000,"a\nb",'], "stray": [*lines, '2000,5",6" "'],
             "blank": [*lines, "  "]}
    for name, records in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(["id,name,more", *records, ""]), encoding="utf-8")
    (tmp_path / "windows.csv").write_bytes("\r\n".join(["id,name,more", *lines, ""]).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        tables = load_csv_directory(spark, str(tmp_path))
        tasks = {name: df.rdd.getNumPartitions() for name, df in tables.items()}
        assert tasks.pop("plain") > 2 and tasks.pop("windows") > 2 and set(tasks.values()) == {1}
        whole = load_csv_directory(spark, str(tmp_path), multiLine="true")
        for name, df in tables.items():
            assert sorted(df.collect(), key=str) == sorted(whole[name].collect(), key=str)
        assert read_csv(spark, str(tmp_path / "plain.csv"), whole["plain"].schema).rdd.getNumPartitions() > 2
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
