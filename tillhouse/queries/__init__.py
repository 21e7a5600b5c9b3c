"""Entry points that run each job and report on a snapshot: ``query(spark, folder) -> DataFrame``.

Reports read the snapshot in place. Jobs run in a temporary lakehouse restored from the snapshot and
return the data they wrote. Each module has a companion ``*_sql`` module with equivalent DuckDB
queries, which the tests use as the reference for expected results.
"""

from datetime import datetime, timezone

# Run timestamp for snapshot jobs, fixed so that results are reproducible.
RUN_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)
