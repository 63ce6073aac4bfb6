"""Write Parquet tables with few partitions without buffering all of a task's rows in memory.

By default a task sorts all its rows by partition before writing any. With one open file per
partition the sort is skipped, and only the current row group of each file is buffered.
"""

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrameWriter, SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Twelve months plus one: a task that reaches this limit falls back to sorting its remaining rows.
MAX_OPEN_FILES = 13

# Writer options that cap the buffer size of each open file.
SMALL_ROW_GROUPS = {"parquet.block.size": str(16 * 1024 * 1024)}

_setting_lock = threading.Lock()
_running_writes: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow ``MAX_OPEN_FILES`` concurrent file writers per task.

    The original setting is restored when the session's last active block exits, across all threads.
    """
    with _setting_lock:
        if not _running_writes[spark]:
            _original_settings[spark] = spark.conf.get(OPEN_FILES_SETTING)
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
        _running_writes[spark] += 1
    try:
        yield
    finally:
        with _setting_lock:
            _running_writes[spark] -= 1
            if not _running_writes[spark]:
                del _running_writes[spark]
                spark.conf.set(OPEN_FILES_SETTING, _original_settings.pop(spark))


def write_partitioned(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    partition_by: Sequence[str],
) -> None:
    """Write a Parquet table to ``folder`` with ``writer``, partitioned by ``partition_by``."""
    with unsorted_writes(spark):
        writer.options(**SMALL_ROW_GROUPS).partitionBy(*partition_by).parquet(folder)
