"""Feed pages, snapshots, upserts, session scans and brake zones on made-up and doubled rows."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pitwall.functions import parse_millis
from pitwall.plans import ingest, telemetry_reports
from pitwall.sources import feeds, snapshots, store


def test_only_arrays_of_objects_are_usable_pages(spark):
    bodies = {
        '[{"a": 1}, {"b": null}]': True,
        " [ ] ": True,
        '["{x", "{y"]': False,
        "[{'a': 1}]": False,
        '[{"a": 1}] tail': False,
        '[{"a": 1}],[{"a": 1}]': False,
        '[{"a": 1}, null]': False,
        '{"a": 1}': False,
        '[{"a": 1': False,
    }
    rows = feeds.mark_pages(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert {r.body: r.usable for r in rows} == bodies


def test_milliseconds_round_once(spark):
    texts = {"0.4999999": 0, "2.5": 3, "-2.5": -3, "98.560e3": 98560, "x": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_millis("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts


def test_snapshots_keep_white_space(spark, tmp_path):
    rows = [(1, "soft "), (1, " "), (2, " a, b"), (2, None)]
    df = spark.createDataFrame(rows, "SessionKey long, Compound string")
    snapshots.write_snapshot(df, str(tmp_path))
    assert sorted(map(str, snapshots.read_snapshot(spark, str(tmp_path), df.schema).collect())) == sorted(map(str, df.collect()))


def test_only_scattered_sessions_are_shuffled_for_snapshots(spark, tmp_path):
    """Sessions that lie together are written from there, also more in one partition than it writes side by side."""
    rows = spark.range(0, 900, 1, 9)
    cases = {
        "together": (rows.selectExpr("id div 100 AS SessionKey", "id AS Time"), False),
        "one_part": (rows.coalesce(1).selectExpr("id % 100 AS SessionKey", "id AS Time"), False),
        "scattered": (rows.selectExpr("id % 100 AS SessionKey", "id AS Time"), True),
    }
    for name, (df, shuffled) in cases.items():
        assert ("Exchange" in snapshots.near_session(df)._jdf.queryExecution().toString()) == shuffled, name
        snapshots.write_snapshot(df, str(tmp_path / name))
        back = snapshots.read_snapshot(spark, str(tmp_path / name), df.schema)
        assert sorted(back.collect()) == sorted(df.collect())
        files = back.select(F.input_file_name().alias("file")).distinct().count()
        assert files == df.select("SessionKey").distinct().count()
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_one_row_per_lap_key(spark):
    rows = [(1, 7, 1, 10, "a"), (1, 7, 1, 20, "b"), (1, 7, None, 5, "c"), (1, 7, None, 5, "c")]
    df = spark.createDataFrame(rows, "SessionKey long, DriverNumber int, LapNumber int, Time long, Team string")
    assert sorted(r.Team for r in store.one_row_per_lap(df).collect()) == ["b", "c"]


def test_default_scan_reads_one_present_session(spark, sf_mid):
    rows = ingest.session_scan(spark, sf_mid)
    assert rows.select("Year", "Event", "Session").distinct().count() == 1
    assert "PartitionFilters: [isnotnull(Year" in rows._jdf.queryExecution().toString()
    assert ingest.session_scan(spark, sf_mid, year=1800).count() == 0


def test_a_session_under_two_keys_has_twice_the_brake_zones(spark, sf_mid, tmp_path):
    for name in ("laps", "car_data"):
        table = pq.read_table(os.path.join(sf_mid, f"{name}.parquet"))
        other = table.set_column(table.column_names.index("SessionKey"), "SessionKey", pc.add(table["SessionKey"], 1000))
        pq.write_table(pa.concat_tables([table, other]), os.path.join(tmp_path, f"{name}.parquet"))
    zones = lambda folder: telemetry_reports.brake_zone_count(spark, str(folder)).agg(F.sum("brake_zones")).first()[0]
    assert zones(tmp_path) == 2 * zones(sf_mid) > 0
