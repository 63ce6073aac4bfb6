"""A versioned Parquet table with atomic updates.

Overwriting a partition in place loses rows if the job fails between the delete and the write.
Instead, each update writes its changed partitions to a new version folder, and becomes visible only
once Spark has committed that folder::

    v000000007/inherited.json    maps the unchanged partitions to earlier versions
    v000000007/inputs/           the names of all inputs loaded so far, if the table tracks them
    v000000007/rows/part=3/      a changed partition
    v000000007/rows/_SUCCESS

Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    exists,
    is_committed,
    list_names,
    read_line,
    write_line,
)


class _TableState(NamedTuple):
    """Table metadata. ``holders`` maps each partition to the version with its current rows."""

    next_version: str
    newest: str | None
    holders: dict[str, str]


def _next_version(version: str) -> str:
    return f"v{int(version[1:]) + 1:09d}"


@dataclass
class VersionedTable:
    """A Parquet table that commits each update as a new version.

    ``schema`` is a DDL string; ``partition`` is a low-cardinality integer SQL expression.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition: str = "0"
    _as_last_written: _TableState | None = field(default=None, init=False, repr=False)

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._scan(self._state().holders)

    def read_around(self, changes_df: DataFrame) -> DataFrame:
        """Read the current rows of the partitions affected by ``changes_df``."""
        partition_values = changes_df.selectExpr(self.partition).distinct().collect()
        affected_partitions = {f"part={value}" for (value,) in partition_values}
        partition_versions = self._state().holders
        return self._scan(
            {
                part: version
                for part, version in partition_versions.items()
                if part in affected_partitions
            }
        )

    def read_inputs(self) -> DataFrame:
        """Return the ``name`` of every input recorded by a committed update."""
        latest_version = self._state().newest
        paths = [f"{self.folder}/{latest_version}/inputs"] if latest_version else []
        return self.spark.read.schema("name string").parquet(*paths)

    def replace_partitions(
        self, rows: DataFrame, inputs: DataFrame | None = None
    ) -> None:
        """Replace the contents of every partition present in ``rows``.

        The names in ``inputs`` are committed atomically with the rows. For a given table, pass
        ``inputs`` on every update or on none.
        """
        version, _, inherited_partitions = self._state()
        version_path = f"{self.folder}/{version}"
        all_inputs_df = None if inputs is None else self.read_inputs().union(inputs)
        write_line(
            self.spark,
            f"{version_path}/inherited.json",
            json.dumps(inherited_partitions),
        )
        if all_inputs_df is not None:
            all_inputs_df.hint("rebalance").write.parquet(f"{version_path}/inputs")
        partitioned_df = rows.withColumn("part", F.expr(self.partition)).hint(
            "rebalance", "part"
        )
        partitioned_df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(
            "part"
        ).parquet(f"{version_path}/rows")
        self._as_last_written = _TableState(
            _next_version(version), version, self._holders(version)
        )

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``changes_df``, matching existing rows on ``keys`` with null-safe equality."""
        existing_df = self.read_around(changes_df)
        join_conditions = [existing_df[key].eqNullSafe(changes_df[key]) for key in keys]
        self.replace_partitions(
            existing_df.join(changes_df, join_conditions, "left_anti").unionByName(
                changes_df
            )
        )

    def obsolete_folders(self) -> list[str]:
        """Return the folders of older versions that have no current rows and can be deleted."""
        _, latest_version, partition_versions = self._state()
        older_versions = (
            name for name in self._versions() if name < (latest_version or "")
        )
        return [
            f"{self.folder}/{name}"
            for name in older_versions
            if name not in partition_versions.values()
        ]

    def _versions(self) -> list[str]:
        names = list_names(self.spark, self.folder)
        return [name for name in names if re.fullmatch(r"v\d{9}", name)]

    def _state(self) -> _TableState:
        """Return the table state, cached from the last write unless another update has started."""
        cached_state = self._as_last_written
        if cached_state and not exists(
            self.spark, f"{self.folder}/{cached_state.next_version}"
        ):
            return cached_state
        versions = self._versions()
        latest_first = reversed(versions)
        committed_versions = (
            v
            for v in latest_first
            if is_committed(self.spark, f"{self.folder}/{v}/rows")
        )
        latest_version = next(committed_versions, None)
        return _TableState(
            _next_version(max(versions, default="v0")),
            latest_version,
            self._holders(latest_version),
        )

    def _holders(self, version: str | None) -> dict[str, str]:
        if version is None:
            return {}
        inherited_partitions = json.loads(
            read_line(self.spark, f"{self.folder}/{version}/inherited.json")
        )
        entries = list_names(self.spark, f"{self.folder}/{version}/rows")
        return inherited_partitions | {
            part: version for part in entries if part.startswith("part=")
        }

    def _scan(self, partition_versions: dict[str, str]) -> DataFrame:
        paths = [
            f"{self.folder}/{version}/rows/{part}"
            for part, version in partition_versions.items()
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)
