"""pitwall: motor-racing timing and telemetry analytics on Spark.

The package turns raw lap timing, car telemetry, weather and calendar feeds
into stint tables, lap-aligned telemetry, sector and lap driving metrics and
session reports.  Every operator is a lazy DataFrame or Column function built
from Spark built-ins, so Catalyst plans it and it runs unchanged on one
session or on many seasons.

Subpackages
-----------
functions   Column-level helpers (time conversions, null-strict means, ...).
sources     Readers and writers: Parquet tables, CSV snapshots, JSON feed
            pages, the session-partitioned store.
operators   DataFrame operators: stints, the lap/sample interval join,
            sector labelling, sector and lap summaries, as-of joins, ...
plans       Complete jobs and reports, one function per named query, each
            taking ``(spark, data_dir)``.
streaming   Structured Streaming versions of the telemetry, weather and feed
            jobs.
"""

__version__ = "0.1.0"
