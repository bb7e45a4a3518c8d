"""Ingest jobs: landing raw feed pages, merging reloads, CSV snapshots and session scans."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pitwall.plans import inputs
from pitwall.plans.store import save
from pitwall.schemas import CAR_DATA, LAP_KEY, LAP_RECORD_FIELDS, LAPS, WEATHER_RECORD_FIELDS
from pitwall.session import checkpoint_dir, dataset_store
from pitwall.sources import feeds, snapshots, store, tables

LANDED_LAP_COLUMNS = ["SessionKey", *[name for name, _ in LAP_RECORD_FIELDS]]
LANDED_WEATHER_COLUMNS = ["SessionKey", *[name for name, _ in WEATHER_RECORD_FIELDS]]


def lap_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap feed pages as typed lap rows (latest usable fetch of each page); broken pages quarantined."""
    pages = tables.feed_pages(spark, data_dir).where(F.col("feed") == F.lit(feeds.LAP_FEED))
    save(feeds.quarantined_pages(pages), spark, data_dir, "lap_feed_landing_quarantine")
    return save(feeds.lap_records(pages), spark, data_dir, "lap_feed_landing")


def weather_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather feed pages as typed readings (latest usable fetch of each page); broken pages quarantined."""
    pages = tables.feed_pages(spark, data_dir).where(F.col("feed") == F.lit(feeds.WEATHER_FEED))
    save(feeds.quarantined_pages(pages), spark, data_dir, "weather_feed_landing_quarantine")
    return save(feeds.weather_records(pages), spark, data_dir, "weather_feed_landing")


def land_pages(pages: DataFrame, root: str, every_session: bool = False) -> DataFrame:
    """Write typed laps, weather and quarantined pages under ``root``, partitioned by session; return the pages' marks.

    Only the sessions that land rows are replaced, so a re-run or a restart
    after a failed run leaves exactly one copy of each.  If ``pages`` holds
    ``every_session``, the tables are replaced, so that a session that lands
    nothing now keeps no rows from earlier runs.
    """
    checkpoint_dir(pages.sparkSession)
    marks = feeds.page_marks(pages).checkpoint()
    counted = feeds.counted_pages(pages, marks)
    for feed, name, fields in ((feeds.LAP_FEED, "laps", LAP_RECORD_FIELDS), (feeds.WEATHER_FEED, "weather", WEATHER_RECORD_FIELDS)):
        records = feeds.explode_records(counted.where(F.col("feed") == F.lit(feed)), fields)
        store.write_sessions(records, f"{root}/{name}", whole_table=every_session)
    store.write_sessions(feeds.quarantined_pages(marks), f"{root}/quarantine", whole_table=every_session)
    return marks


def session_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every session's lap and weather pages; return pages read, quarantined and records landed per feed."""
    pages = tables.feed_pages(spark, data_dir)
    return feeds.page_counts(land_pages(pages, dataset_store(spark, data_dir, "session_feed_ingest"), every_session=True))


_USABLE_SQL = """CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
       THEN coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                                  lambda e: json_type(e) = 'OBJECT')), true)
       ELSE false END"""

_PAGES_SQL = f"""
p AS (SELECT *, {_USABLE_SQL} AS usable FROM feed_pages),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY SessionKey, feed, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM p WHERE usable)
  WHERE rn = 1
)"""

SESSION_FEED_INGEST_SQL = f"""
WITH {_PAGES_SQL},
r AS (SELECT SessionKey, feed, count(*) AS pages_read, count(*) FILTER (WHERE NOT usable) AS pages_quarantined
      FROM p GROUP BY SessionKey, feed),
n AS (SELECT SessionKey, feed, sum(json_array_length(body)) AS records FROM latest GROUP BY SessionKey, feed)
SELECT r.SessionKey, r.feed, r.pages_read, r.pages_quarantined, CAST(coalesce(n.records, 0) AS BIGINT) AS records_landed
FROM r LEFT JOIN n ON r.SessionKey = n.SessionKey AND r.feed = n.feed
"""
"""Pages read and quarantined, and records in the pages that count, per session and feed."""

def _field_sql(name: str, dtype) -> str:
    raw = f"json_extract_string(r, '$.{name}')"
    kind = dtype.simpleString()
    if kind == "bigint":
        return f"CAST(round(TRY_CAST(trim({raw}) AS DECIMAL(38,6))) AS BIGINT) AS {name}"
    if kind == "int":
        return f"TRY_CAST(round(TRY_CAST(trim({raw}) AS DECIMAL(38,6))) AS INTEGER) AS {name}"
    if kind == "double":
        return f"TRY_CAST(trim({raw}) AS DOUBLE) AS {name}"
    if kind == "boolean":
        return f"TRY_CAST(lower(trim({raw})) AS BOOLEAN) AS {name}"
    return f"{raw} AS {name}"


def _landing_sql(feed: str, fields) -> str:
    cols = ", ".join(_field_sql(n, t) for n, t in fields)
    return f"""
WITH {_PAGES_SQL},
e AS (SELECT SessionKey, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS r FROM latest WHERE feed = '{feed}')
SELECT SessionKey, {cols} FROM e
"""


LAP_FEED_LANDING_SQL = _landing_sql("laps", LAP_RECORD_FIELDS)
"""Typed lap records of the latest usable fetch of every lap-feed page."""

WEATHER_FEED_LANDING_SQL = _landing_sql("weather", WEATHER_RECORD_FIELDS)
"""Typed readings of the latest usable fetch of every weather-feed page."""

UPSERT_COLUMNS = [
    "SessionKey", "DriverNumber", "LapNumber", "Time", "LapTime", "LapStartTime",
    "Sector1SessionTime", "Sector2SessionTime", "Sector3SessionTime", "PitOutTime", "PitInTime",
    "Compound", "TyreLife", "Team", "IsAccurate",
]


def session_reload_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the lap records landed from the feed into the stored lap table by lap key.

    The stored table starts as the laps with one row per lap key; the batch then replaces
    the rows of its lap keys with the newest fetch, only the batch's sessions
    are rewritten, and merging the same batch again changes nothing.
    """
    schema = StructType([StructField(f.name, f.dataType, True) for f in LAPS.fields if f.name in UPSERT_COLUMNS])
    schema = StructType(sorted(schema.fields, key=lambda f: UPSERT_COLUMNS.index(f.name)))
    path = dataset_store(spark, data_dir, "session_reload_upsert", "laps")
    stored = inputs.clean_laps(spark, data_dir).select(*UPSERT_COLUMNS)
    store.write_sessions(store.one_row_per_lap(stored), path)
    pages = tables.feed_pages(spark, data_dir)
    batch = feeds.lap_records(pages, carry=("SessionKey", "fetched_at", "page_id"))
    return store.upsert_sessions(spark, path, batch, schema)


DEFAULT_SNAPSHOT_TABLES = ("weather", "laps", "car_data")


def export_snapshots(spark: SparkSession, data_dir: str, root: str, sessions=None, names=DEFAULT_SNAPSHOT_TABLES) -> DataFrame:
    """Write headed CSV snapshots of the selected sessions of each table under ``root/<table>``.

    Returns one row per (table, session) written with its number of data
    lines.  The counts come from a scan of the session column alone.
    """
    counts = []
    for name in names:
        df = tables.read_table(spark, data_dir, name)
        if sessions is not None:
            df = df.where(F.col("SessionKey").isin([int(s) for s in sessions]))
        snapshots.write_snapshot(df, f"{root}/{name}")
        counts.append(
            df.groupBy("SessionKey").agg(F.count(F.lit(1)).alias("rows_written"))
            .select(F.lit(name).alias("table_name"), "SessionKey", "rows_written")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def csv_snapshot_export(spark: SparkSession, data_dir: str, *, sessions=None) -> DataFrame:
    """Write each session's weather, laps and car samples as headed CSV snapshots that replace older ones."""
    root = dataset_store(spark, data_dir, "csv_snapshots")
    return export_snapshots(spark, data_dir, root, sessions)


CSV_SNAPSHOT_EXPORT_SQL = """
SELECT 'weather' AS table_name, SessionKey, count(*) AS rows_written FROM weather GROUP BY SessionKey
UNION ALL SELECT 'laps', SessionKey, count(*) FROM laps GROUP BY SessionKey
UNION ALL SELECT 'car_data', SessionKey, count(*) FROM car_data GROUP BY SessionKey
"""

SNAPSHOT_LAP_COLUMNS = [
    "SessionKey", "DriverNumber", "LapNumber", "Time", "LapTime", "PitOutTime", "PitInTime",
    "Sector1SessionTime", "Sector2SessionTime", "Sector3SessionTime", "LapStartTime", "LapStartDate",
    "Compound", "Team", "TyreLife", "IsAccurate",
]
SNAPSHOT_LAP_SCHEMA = StructType([LAPS[name] for name in SNAPSHOT_LAP_COLUMNS])
"""Lap columns and types recovered from a lap snapshot."""


def load_lap_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Typed laps from CSV lap snapshots, columns bound by header name in any order."""
    return snapshots.read_snapshot(spark, path, SNAPSHOT_LAP_SCHEMA)


SESSION_PARTITION = ("Year", "Event", "Session")


def landed_samples(spark: SparkSession, data_dir: str) -> str:
    """Path of the car samples partitioned by year, event and session, landed first if that wasn't done yet.

    The path tells the input's files apart by name, time and number of rows, so
    changed samples are landed anew, and a landing counts only once it is complete.
    """
    samples = tables.car_data(spark, data_dir)
    file = F.struct("_metadata.file_path", "_metadata.file_modification_time")
    version = samples.agg(F.hex(F.xxhash64(F.count("*"), F.sort_array(F.collect_set(file)))).alias("v")).first()["v"]
    root = dataset_store(spark, data_dir, "session_scan", version)
    landed = spark.range(1)
    try:
        spark.read.schema(landed.schema).parquet(f"{root}/landed")
    except AnalysisException:
        store.write_sessions(samples.select(*CAR_DATA.fieldNames()), f"{root}/car_data", SESSION_PARTITION, whole_table=True)
        landed.write.mode("overwrite").parquet(f"{root}/landed")
    return f"{root}/car_data"


def session_scan(
    spark: SparkSession, data_dir: str, *, year: int | None = None, event: str | None = None, session: str | None = None
) -> DataFrame:
    """All car samples of one session, read from a store partitioned by year, event and session.

    Values compare exactly.  Where some are not given, the session read is the
    one with the latest year, then the first event and session by name, among
    those that have the given values.  A session that is not there gives no
    rows.  The store is landed once for all scans; the choice reads its
    partition columns and the scan the chosen partition only.
    """
    path = landed_samples(spark, data_dir)
    wanted = store.scan_session(spark, path, year, event, session, schema=CAR_DATA)
    first = wanted.agg(F.min(F.struct((-F.col("Year")).alias("age"), "Event", "Session")).alias("s")).first()["s"]
    chosen = (-first["age"], first["Event"], first["Session"]) if first else (year, event, session)
    found = store.scan_session(spark, path, *chosen, schema=CAR_DATA).select(*CAR_DATA.fieldNames())
    return found if first else found.limit(0)


SESSION_SCAN_SQL = "SELECT " + ", ".join(CAR_DATA.fieldNames()) + """ FROM car_data WHERE (Year, Event, Session) = (
  SELECT (Year, Event, Session) FROM car_data ORDER BY Year DESC, Event, Session LIMIT 1)
"""
"""All samples of the latest year's first session."""


def lap_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps that the store and the lap feed don't agree on, with the columns that differ.

    Both sides are stacked and compared in two aggregations, first by whole
    row, which tells the sides each row is on, then by lap.  Only sessions with
    a lap page in the feed are compared.
    """
    pages = tables.feed_pages(spark, data_dir).where(F.col("feed") == F.lit(feeds.LAP_FEED))
    columns = LANDED_LAP_COLUMNS
    fetched = pages.select("SessionKey").distinct()
    stored = tables.laps(spark, data_dir).join(fetched, "SessionKey", "left_semi").select(*columns, F.lit(False).alias("in_feed"))
    both = stored.unionByName(feeds.lap_records(pages).select(*columns, F.lit(True).alias("in_feed")))
    rows = both.groupBy(*columns).agg(F.bool_or("in_feed").alias("in_feed"), F.bool_or(~F.col("in_feed")).alias("in_store"))
    rest = sorted(c for c in columns if c not in LAP_KEY)
    values = lambda side: F.collect_set(F.when(F.col(side), F.struct(*rest)))
    compared = rows.groupBy(*LAP_KEY).agg(
        F.bool_or("in_feed").alias("feed"),
        F.bool_or("in_store").alias("store"),
        F.bool_or(F.col("in_feed") != F.col("in_store")).alias("unequal"),
        values("in_feed").alias("feed_rows"),
        values("in_store").alias("store_rows"),
    )
    column = lambda side, name: F.array_distinct(F.transform(side, lambda row: row[name]))
    unlike = lambda name: (F.size(F.array_except(column("feed_rows", name), column("store_rows", name))) > 0) | (
        F.size(F.array_except(column("store_rows", name), column("feed_rows", name))) > 0
    )
    status = F.when(~F.col("store"), "missing_in_store").when(~F.col("feed"), "missing_in_feed").otherwise("differs")
    names = F.array_compact(F.array(*[F.when(unlike(name), name) for name in rest]))
    return compared.where("unequal").select(*LAP_KEY, status.alias("status"), F.when(F.col("feed") & F.col("store"), names).alias("differing_columns"))


_RECONCILED = sorted(c for c in LANDED_LAP_COLUMNS if c not in LAP_KEY)

LAP_FEED_RECONCILIATION_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM ({LAP_FEED_LANDING_SQL})),
s AS (SELECT DISTINCT {", ".join(LANDED_LAP_COLUMNS)} FROM laps WHERE SessionKey IN (SELECT SessionKey FROM feed_pages WHERE feed = 'laps')),
d AS (
  SELECT DISTINCT SessionKey, DriverNumber, LapNumber
  FROM ((SELECT * FROM f EXCEPT SELECT * FROM s) UNION ALL (SELECT * FROM s EXCEPT SELECT * FROM f))),
a AS (
  SELECT SessionKey, DriverNumber, LapNumber, bool_or(feed) AS feed, bool_or(NOT feed) AS store,
         {", ".join(f"list_sort(list(DISTINCT coalesce(CAST({c} AS VARCHAR), chr(0))) FILTER (feed)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce(CAST({c} AS VARCHAR), chr(0))) FILTER (NOT feed)) AS {c}" for c in _RECONCILED)}
  FROM (SELECT *, true AS feed FROM f UNION ALL SELECT *, false FROM s) GROUP BY ALL)
SELECT a.SessionKey, a.DriverNumber, a.LapNumber,
       CASE WHEN NOT store THEN 'missing_in_store' WHEN NOT feed THEN 'missing_in_feed' ELSE 'differs' END AS status,
       CASE WHEN feed AND store THEN list_filter([{", ".join(f"CASE WHEN a.{c} THEN '{c}' END" for c in _RECONCILED)}], lambda x: x IS NOT NULL) END AS differing_columns
FROM a JOIN d ON a.SessionKey IS NOT DISTINCT FROM d.SessionKey AND a.DriverNumber IS NOT DISTINCT FROM d.DriverNumber
 AND a.LapNumber IS NOT DISTINCT FROM d.LapNumber
"""
"""Lap keys whose rows differ between the feed and the stored laps, by set difference."""
