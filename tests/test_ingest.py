"""Feed landing, ingest, upsert, snapshots and session scans."""

import pytest
from pyspark.sql import functions as F

from pitwall.plans import ingest as I
from pitwall.sources import feeds
from tests.conftest import assert_matches_sql, oracle_frame

CASES = [
    (I.lap_feed_landing, I.LAP_FEED_LANDING_SQL),
    (I.weather_feed_landing, I.WEATHER_FEED_LANDING_SQL),
    (I.session_feed_ingest, I.SESSION_FEED_INGEST_SQL),
    (I.csv_snapshot_export, I.CSV_SNAPSHOT_EXPORT_SQL),
    (I.session_scan, I.SESSION_SCAN_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_mid(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, sf_odd, job, sql):
    assert_matches_sql(job(spark, sf_odd), sf_odd, sql)


def test_session_scan_exact_match(spark, sf_mid):
    got = I.session_scan(spark, sf_mid, year=1990, session="FP1")
    assert got.count() == oracle_frame(sf_mid, "SELECT count(*) AS n FROM car_data WHERE Year = 1990 AND Session = 'FP1'")["n"][0]
    assert I.session_scan(spark, sf_mid, year=1990, session="fp1").count() == 0


def test_page_checks(spark):
    # Made-up page bodies for the test: valid, truncated, scalar array, bare object, empty array.
    rows = [
        (1, 7, "laps", 0, '[{"DriverNumber": 4, "LapNumber": 1, "Time": "98.5605e3", "IsAccurate": true}]'),
        (2, 7, "laps", 1, '[{"DriverNumber": 4, "LapNumber": 2, "Time": 1'),
        (3, 7, "laps", 2, "[1, 2]"),
        (4, 7, "laps", 3, '{"DriverNumber": 4}'),
        (5, 7, "laps", 4, "[]"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, SessionKey long, feed string, page_no int, body string").withColumn(
        "fetched_at", F.current_timestamp()
    )
    problems = {r["page_id"]: r["problem"] for r in feeds.mark_pages(pages).collect()}
    assert problems == {1: None, 2: feeds.NOT_ARRAY, 3: feeds.NOT_OBJECTS, 4: feeds.NOT_ARRAY, 5: None}
    laps = feeds.lap_records(pages).collect()
    assert len(laps) == 1 and laps[0]["Time"] == 98561 and laps[0]["IsAccurate"] is True


def test_refetch_replaces_page(spark):
    # Made-up pages: page 0 fetched twice, the later fetch is broken, so the earlier usable one counts.
    rows = [
        (1, 7, "weather", 0, "2024-01-01 00:00:00", '[{"Time": 1}, {"Time": 2}]'),
        (2, 7, "weather", 0, "2024-01-02 00:00:00", '[{"Time": 3}]'),
        (3, 7, "weather", 1, "2024-01-01 00:00:00", '[{"Time": 4}]'),
        (4, 7, "weather", 1, "2024-01-03 00:00:00", '[{"Time": 5}'),
    ]
    pages = spark.createDataFrame(rows, "page_id long, SessionKey long, feed string, page_no int, fetched_at string, body string")
    pages = pages.withColumn("fetched_at", F.to_timestamp("fetched_at"))
    times = sorted(r["Time"] for r in feeds.weather_records(pages).collect())
    assert times == [3, 4]
    counts = feeds.page_counts(feeds.page_marks(pages)).collect()[0]
    assert (counts["pages_read"], counts["pages_quarantined"], counts["records_landed"]) == (4, 1, 2)


def test_upsert_is_idempotent(spark, sf_odd):
    first = sorted(map(tuple, I.session_reload_upsert(spark, sf_odd).collect()), key=repr)
    second = sorted(map(tuple, I.session_reload_upsert(spark, sf_odd).collect()), key=repr)
    assert first == second
    keys = [(r[0], r[1], r[2]) for r in first if None not in (r[0], r[1], r[2])]
    assert len(keys) == len(set(keys))


def test_snapshot_round_trip(spark, sf_odd, tmp_path):
    root = str(tmp_path / "snap")
    I.export_snapshots(spark, sf_odd, root, names=("laps",))
    back = I.load_lap_snapshot(spark, f"{root}/laps")
    stored = spark.read.parquet(f"{sf_odd}/laps.parquet").select(*I.SNAPSHOT_LAP_COLUMNS)
    assert back.schema == I.SNAPSHOT_LAP_SCHEMA
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0


def test_merge_laps_keeps_the_newest_version_of_each_key(spark):
    """Each merge rule on made-up rows: newest fetch, tie breaks, stored-only keys and null keys."""
    import datetime

    from pitwall.sources.store import merge_laps

    t1, t2 = datetime.datetime(2024, 1, 1, 12, 0), datetime.datetime(2024, 1, 1, 12, 5)
    cols = ["SessionKey", "DriverNumber", "LapNumber", "Time", "LapTime"]
    stored = spark.createDataFrame(
        [
            (1, 4, 1, 100, 90),  # only stored: kept
            (1, 4, 2, 200, 91), (1, 4, 2, 210, 92),  # stored twice: the larger Time is kept
            (1, 4, 3, 300, 93),  # replaced by the batch
            (1, None, 5, 500, 95),  # null key: kept as it is
        ],
        "SessionKey long, DriverNumber int, LapNumber int, Time long, LapTime long",
    )
    batch = spark.createDataFrame(
        [
            (1, 4, 3, 305, 94, t2, 1), (1, 4, 3, 306, 95, t1, 2),  # latest fetch wins
            (1, 4, 4, 400, 96, t1, 1), (1, 4, 4, 401, 97, t1, 2),  # same fetch: larger page wins
            (1, 4, 6, 600, 98, t1, 3), (1, 4, 6, 610, 99, t1, 3),  # same page: larger Time wins
            (1, None, 7, 700, 1, t1, 1),  # null key: added
            (1, None, 5, 500, 95, t1, 1),  # the same null-key row again: kept once
        ],
        "SessionKey long, DriverNumber int, LapNumber int, Time long, LapTime long, fetched_at timestamp, page_id long",
    )
    merged = merge_laps(stored, batch, cols)
    got = [tuple(r) for r in merged.collect()]
    want = sorted([
        (1, 4, 1, 100, 90), (1, 4, 2, 210, 92), (1, 4, 3, 305, 94), (1, 4, 4, 401, 97), (1, 4, 6, 610, 99),
        (1, None, 5, 500, 95), (1, None, 7, 700, 1),
    ], key=repr)
    assert sorted(got, key=repr) == want
    again = sorted((tuple(r) for r in merge_laps(merged, batch, cols).collect()), key=repr)
    assert again == want
