"""Streaming jobs: final tables equal the batch results, over several micro-batches and after restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitwall.plans import ingest, telemetry
from pitwall.schemas import CAR_DATA
from pitwall.streaming import common
from pitwall.streaming import feeds as streaming_feeds
from pitwall.streaming import telemetry as streaming_telemetry
from pitwall.streaming import timing as streaming_timing
from pitwall.streaming import weather as streaming_weather
from tests.conftest import assert_matches_sql, assert_same_rows, oracle_frame

TABLES = ("laps", "car_data", "weather", "feed_pages", "session_list", "timezones", "race_calendar")


@pytest.fixture(scope="module")
def split_dir(sf_odd):
    """A copy of the odd-rows tables whose car samples are split into several files, newest arrivals last."""
    out = tempfile.mkdtemp(prefix="pitwall-split-")
    for t in TABLES:
        table = pq.read_table(os.path.join(sf_odd, f"{t}.parquet"))
        if t == "car_data":
            table = table.sort_by("ReceivedAt")
            os.makedirs(os.path.join(out, "car_data.parquet"))
            n = table.num_rows
            for i in range(4):
                part = table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4)
                pq.write_table(part, os.path.join(out, "car_data.parquet", f"part-{i}.parquet"))
        else:
            pq.write_table(table, os.path.join(out, f"{t}.parquet"))
    return out


def _rows(df):
    return df.toPandas()


def test_lap_telemetry_over_batches(spark, split_dir):
    streamed = streaming_telemetry.streaming_lap_telemetry(spark, split_dir, files_per_batch=1)
    batch = telemetry.lap_telemetry(spark, split_dir).select(*streamed.columns)
    assert_same_rows(_rows(streamed), _rows(batch))
    again = streaming_telemetry.streaming_lap_telemetry(spark, split_dir, files_per_batch=1)
    assert again.count() == streamed.count()


def test_sector_summary_over_batches(spark, split_dir):
    streamed = streaming_telemetry.streaming_sector_summary(spark, split_dir, files_per_batch=1)
    batch = telemetry.sector_summary(spark, split_dir).select(*streamed.columns)
    assert_same_rows(_rows(streamed), _rows(batch))


def test_sample_windows_over_batches(spark, split_dir):
    streamed = streaming_telemetry.streaming_sample_windows(spark, split_dir, files_per_batch=1)
    assert_matches_sql(streamed, split_dir, streaming_telemetry.STREAMING_SAMPLE_WINDOWS_SQL)


def test_latest_weather(spark, sf_mid):
    assert_matches_sql(streaming_weather.streaming_latest_weather(spark, sf_mid), sf_mid, streaming_weather.STREAMING_LATEST_WEATHER_SQL)


def test_feed_ingest_equals_batch(spark, sf_odd):
    streamed = streaming_feeds.streaming_feed_ingest(spark, sf_odd)
    assert_matches_sql(streamed, sf_odd, ingest.SESSION_FEED_INGEST_SQL)


def test_sector_summary_picks_up_a_late_file(spark, sf_odd):
    """A file landing after a completed run only updates the sector groups it touches."""
    out = tempfile.mkdtemp(prefix="pitwall-late-")
    for t in TABLES:
        if t != "car_data":
            pq.write_table(pq.read_table(os.path.join(sf_odd, f"{t}.parquet")), os.path.join(out, f"{t}.parquet"))
    samples = pq.read_table(os.path.join(sf_odd, "car_data.parquet")).sort_by("ReceivedAt")
    folder = os.path.join(out, "car_data.parquet")
    os.makedirs(folder)
    n = samples.num_rows
    bounds = [0, n // 3, 2 * n // 3, n - n // 10, n]
    for i in range(3):
        pq.write_table(samples.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, f"part-{i}.parquet"))
    streaming_telemetry.streaming_sector_summary(spark, out, files_per_batch=1)
    pq.write_table(samples.slice(bounds[3], bounds[4] - bounds[3]), os.path.join(folder, "part-3.parquet"))
    streamed = streaming_telemetry.streaming_sector_summary(spark, out, files_per_batch=1)
    batch = telemetry.sector_summary(spark, out).select(*streamed.columns)
    assert_same_rows(_rows(streamed), _rows(batch))


def test_sample_windows_drop_samples_later_than_the_limit(spark):
    """Made-up samples: a second file holds one sample 55 minutes behind the stream (dropped) and one 15 (kept)."""
    import datetime

    from pitwall.schemas import CAR_DATA

    out = tempfile.mkdtemp(prefix="pitwall-late-windows-")
    base = datetime.datetime(2024, 3, 2, 15, 0)

    def sample(minute, throttle):
        at = base + datetime.timedelta(minutes=minute)
        return (2024, "Test", "R", 9, 1, minute * 60_000, at, 10_000.0, 200.0, 6, throttle, False, 0, "car", at)

    first = [sample(m, 50.0) for m in range(0, 61)]
    second = [sample(5, 90.0), sample(45, 10.0)]
    folder = os.path.join(out, "car_data.parquet")
    spark.createDataFrame(first, CAR_DATA).coalesce(1).write.parquet(folder)
    streaming_telemetry.streaming_sample_windows(spark, out, files_per_batch=1)
    spark.createDataFrame(second, CAR_DATA).coalesce(1).write.mode("append").parquet(folder)
    windows = {
        r.window_start.replace(tzinfo=None) if r.window_start.tzinfo else r.window_start: (r.samples, r.mean_throttle)
        for r in streaming_telemetry.streaming_sample_windows(spark, out, files_per_batch=1).collect()
    }
    assert windows[base + datetime.timedelta(minutes=5)] == (1, 50.0)
    assert windows[base + datetime.timedelta(minutes=45)] == (2, 30.0)
    assert len(windows) == 61


def test_latest_weather_ignores_an_older_reading_arriving_late(spark):
    """Made-up readings: a later file brings an older reading (ignored), a newer one and a new session."""
    from pitwall.schemas import WEATHER

    out = tempfile.mkdtemp(prefix="pitwall-latest-weather-")
    names = WEATHER.fieldNames()

    def reading(session, time, air):
        values = {"Year": 2024, "Event": "Test", "Session": "R", "SessionKey": session, "Time": time,
                  "AirTemp": air, "Humidity": 40.0, "Pressure": 1010.0, "Rainfall": False, "TrackTemp": air + 10,
                  "WindDirection": 90, "WindSpeed": 1.0}
        return tuple(values[n] for n in names)

    folder = os.path.join(out, "weather.parquet")
    spark.createDataFrame([reading(1, 100, 20.0), reading(1, 200, 21.0), reading(2, 150, 25.0)], WEATHER) \
        .coalesce(1).write.parquet(folder)
    streaming_weather.streaming_latest_weather(spark, out)
    spark.createDataFrame([reading(1, 50, 30.0), reading(2, 300, 26.0), reading(3, 10, 18.0)], WEATHER) \
        .coalesce(1).write.mode("append").parquet(folder)
    latest = {r.SessionKey: (r.Time, r.AirTemp) for r in streaming_weather.streaming_latest_weather(spark, out).collect()}
    assert latest == {1: (200, 21.0), 2: (300, 26.0), 3: (10, 18.0)}


def test_no_session_is_too_late_for_the_stream(spark, sf_mid):
    """Made-up second session, decades older and last to arrive, with samples repeated across files."""
    import pyarrow as pa
    import pyarrow.compute as pc

    out = tempfile.mkdtemp(prefix="pitwall-old-session-")

    def older(table):
        table = table.set_column(table.column_names.index("SessionKey"), "SessionKey", pc.add(table["SessionKey"], 1000))
        if "ReceivedAt" in table.column_names:
            early = pc.subtract(table["ReceivedAt"], pa.scalar(40 * 365 * 86_400_000_000, pa.duration("us")))
            table = table.set_column(table.column_names.index("ReceivedAt"), "ReceivedAt", early.cast(table["ReceivedAt"].type))
        return table

    laps = pq.read_table(os.path.join(sf_mid, "laps.parquet"))
    pq.write_table(pa.concat_tables([laps, older(laps)]), os.path.join(out, "laps.parquet"))
    samples = pq.read_table(os.path.join(sf_mid, "car_data.parquet"))
    half = samples.num_rows // 2
    folder = os.path.join(out, "car_data.parquet")
    os.makedirs(folder)
    parts = [samples.slice(0, half), samples.slice(half - 500), older(samples.slice(0, half)), older(samples.slice(half - 500))]
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    streamed = streaming_telemetry.streaming_lap_telemetry(spark, out, files_per_batch=1)
    assert_same_rows(_rows(streamed), _rows(telemetry.lap_telemetry(spark, out).select(*streamed.columns)))
    streamed = streaming_telemetry.streaming_sector_summary(spark, out, files_per_batch=1)
    assert_same_rows(_rows(streamed), _rows(telemetry.sector_summary(spark, out).select(*streamed.columns)))


def test_timing_screen_in_batches_of_any_order(spark, sf_mid, sf_odd, tmp_path):
    for n, source in enumerate((sf_mid, sf_odd)):
        out = tmp_path / str(n)
        laps = pq.read_table(os.path.join(source, "weekend_laps.parquet"))
        (out / "weekend_laps.parquet").mkdir(parents=True)
        for i, start in enumerate((300, 0, 150)):
            pq.write_table(laps.slice(start, 170 if i else laps.num_rows), out / "weekend_laps.parquet" / f"part-{i}.parquet")
        screens = streaming_timing.streaming_timing_screen(spark, str(out), files_per_batch=1)
        assert_same_rows(screens.toPandas(), oracle_frame(source, streaming_timing.STREAMING_TIMING_SCREEN_SQL))


def test_stop_between_updates_loses_no_row(spark, tmp_path):
    path = str(tmp_path / "rows")
    rows = lambda *r: spark.createDataFrame(r, "SessionKey long, value int")
    common.add_updates(path, rows((1, 10), (2, 20), (None, 5)), 0)
    common.add_updates(path, rows((1, 11)), 1)
    common.add_updates(path, rows((1, 11)), 1)  # the batch is run again after a stop
    latest = common.latest_rows(spark, path, rows((1, 1)).schema, ["SessionKey"])
    assert sorted((tuple(r) for r in latest.collect()), key=repr) == [(1, 11), (2, 20), (None, 5)]


def test_sample_windows_keep_only_open_windows_between_batches(spark, split_dir, tmp_path):
    """The watermark bounds what is kept: no streaming state, and no sample from before its minute."""
    one = tmp_path / "tables"
    (one / "car_data.parquet").mkdir(parents=True)
    samples = pq.read_table(os.path.join(split_dir, "car_data.parquet"))
    pq.write_table(samples, one / "car_data.parquet" / "part-0.parquet")
    streaming_telemetry.streaming_sample_windows(spark, str(one), late_limit="1 minute")
    table, checkpoint = common.job_dirs(spark, str(one), "streaming_sample_windows")
    assert not os.path.exists(os.path.join(checkpoint, "state"))
    kept = spark.read.parquet(f"{table}_recent").selectExpr("min(Date) AS first", "max(Date) AS last").first()
    assert (kept.last - kept.first).total_seconds() <= 120


def test_landed_rows_without_a_session_count_once(spark, tmp_path):
    """Made-up rows, repeated in a later file; landed rows carry the streamed columns alone."""
    schema = StructType([StructField("SessionKey", LongType()), StructField("value", LongType())])
    folder = str(tmp_path / "things.parquet")
    landed = []
    use = lambda stored, batch_id: landed.append(stored)
    for rows in ([(None, 1), (1, 1), (1, 1)], [(None, 1), (None, 2), (1, 1), (2, 1)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        common.land_rows(spark, str(tmp_path), "land_things", "things", schema, use)
    assert sorted(landed[-1].columns) == ["SessionKey", "batch", "value"]
    rows = landed[-1].select("SessionKey", "value").collect()
    assert sorted(map(tuple, rows), key=repr) == [(1, 1), (2, 1), (None, 1), (None, 2)]


def test_summarised_sessions_lie_in_few_files(spark, split_dir):
    """Each session's samples of a micro-batch lie in as many files as it has parts, however many tasks wrote them."""
    streaming_telemetry.streaming_sector_summary(spark, split_dir, files_per_batch=1)
    table, _ = common.job_dirs(spark, split_dir, "streaming_sector_summary")
    stored = spark.read.parquet(f"{table}_rows")
    assert set(stored.columns) == {*CAR_DATA.fieldNames(), "batch"}
    files = stored.groupBy("SessionKey", "batch").agg(F.count_distinct("_metadata.file_path").alias("files")).collect()
    assert files and max(f.files for f in files) <= common.SESSION_PARTS


def test_landing_reads_only_the_stored_rows_of_the_sessions_that_arrived(spark, tmp_path, monkeypatch):
    """Made-up rows: each file is compared with the stored rows of its own sessions, whose number is known beforehand."""
    schema = StructType([StructField("SessionKey", LongType()), StructField("value", LongType())])
    compared, place = [], common.place_rows

    def placed(df, *keys, **known):
        compared.append((df.count(), known.get("total")))
        return place(df, *keys, **known)

    monkeypatch.setattr(common, "place_rows", placed)
    for rows in ([(None, 1), (1, 1), (2, 1)], [(2, 1), (2, 2), (3, 1)], [(None, 1), (None, 2)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "things.parquet"))
        common.land_rows(spark, str(tmp_path), "land_sessions", "things", schema, lambda stored, batch_id: None)
    assert compared == [(3, 3), (4, 4), (3, 3)]
    table, _ = common.job_dirs(spark, str(tmp_path), "land_sessions")
    rows = spark.read.parquet(f"{table}_rows").select("SessionKey", "value").collect()
    assert sorted(map(tuple, rows), key=repr) == [(1, 1), (2, 1), (2, 2), (3, 1), (None, 1), (None, 2)]


def test_stored_rows_are_handed_on_for_the_sessions_of_new_rows(spark, tmp_path):
    """Made-up rows: the second file adds to session 2 and to no session, the third only repeats rows."""
    schema = StructType([StructField("SessionKey", LongType()), StructField("value", LongType())])
    handed = []
    use = lambda stored, batch_id: handed.append(sorted(map(tuple, stored.select("SessionKey", "value").collect()), key=repr))
    for rows in ([(1, 1), (2, 1)], [(2, 2), (None, 1)], [(1, 1), (2, 2)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "things.parquet"))
        common.land_rows(spark, str(tmp_path), "land_handed", "things", schema, use)
    assert handed == [[(1, 1), (2, 1)], [(2, 1), (2, 2), (None, 1)]]
