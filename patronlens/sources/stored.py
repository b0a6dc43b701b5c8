"""Versioned outputs that can be updated while they are being read.

A write never modifies existing data. It creates a new version directory and commits it by writing the
``_SUCCESS`` marker last. A job that fails partway therefore leaves the previous version readable, and a
job can replace the same table that it reads. Only one writer per path is supported at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from patronlens import filesystem
from patronlens.workspace import run_in_parallel

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d{10})-(full|delta)-\w+")


class Version(NamedTuple):
    """A committed version directory, containing either a full snapshot or a delta from the previous version."""

    number: int
    is_full: bool
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A directory that holds successive versions of one output."""

    spark: SparkSession
    path: str

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, latest first."""
        for name in reversed(filesystem.list_names(self.spark, self.path)):
            match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            if match and filesystem.exists(
                self.spark, f"{self.path}/{name}/{_SUCCESS_MARKER}"
            ):
                yield Version(int(match[1]), match[2] == "full", f"{self.path}/{name}")

    def last_number(self) -> int:
        """Return the latest version number, or -1 if there are no versions."""
        return next((version.number for version in self.versions()), -1)

    def current(self) -> str:
        """Return the directory of the latest version."""
        for version in self.versions():
            return version.path
        raise FileNotFoundError(f"nothing has been stored at {self.path}")

    def publish(
        self,
        write_fn: Callable[[str], None],
        version_number: int | None = None,
        is_full: bool = True,
    ) -> None:
        """Call ``write_fn`` with a new version directory, then commit that version.

        Streams pass their batch id as ``version_number``. The write is skipped unless the number is higher than
        the latest committed one, so replaying a batch after a failure is idempotent.
        """
        latest_number = self.last_number()
        version_number = latest_number + 1 if version_number is None else version_number
        if version_number <= latest_number:
            return
        version_dir = f"{self.path}/v{version_number:010d}-{'full' if is_full else 'delta'}-{uuid.uuid4().hex[:8]}"
        write_fn(version_dir)
        if not filesystem.exists(self.spark, f"{version_dir}/{_SUCCESS_MARKER}"):
            filesystem.write_text(self.spark, f"{version_dir}/{_SUCCESS_MARKER}", "")

    def publish_tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Atomically publish several Parquet tables as one version and read them back."""

        def write_tables(version_dir: str) -> None:
            write_tasks = [
                partial(df.write.parquet, f"{version_dir}/{name}")
                for name, df in tables.items()
            ]
            run_in_parallel(self.spark, *write_tasks)

        self.publish(write_tables)
        version_dir = self.current()
        return [
            self.spark.read.schema(df.schema).parquet(f"{version_dir}/{name}")
            for name, df in tables.items()
        ]

    def read_tables(self, *names: str) -> list[DataFrame]:
        """Read the named tables from the latest version written by :meth:`publish_tables`."""
        version_dir = self.current()
        return [self.spark.read.parquet(f"{version_dir}/{name}") for name in names]

    def superseded(self) -> list[str]:
        """Return the directories that no reader or replayed batch needs, which a retention job can delete."""
        required_versions = {*self._live(), *self._live(before=self.last_number())}
        return [
            version.path
            for version in self.versions()
            if version not in required_versions
        ]

    def _live(self, before: int | None = None) -> list[Version]:
        live_versions = []
        for version in self.versions():
            if before is None or version.number < before:
                live_versions.append(version)
                if version.is_full:
                    break
        return live_versions


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the latest version at ``path`` and read it back."""
    versioned_folder = VersionedFolder(df.sparkSession, path)
    versioned_folder.publish(df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(versioned_folder.current())


@dataclass(frozen=True)
class VersionedTable(VersionedFolder):
    """A versioned Parquet table that supports overwrite, append and upsert.

    :meth:`add` writes only the new rows, as a delta. If the table has a ``key``, they replace earlier rows
    with the same key. After ``max_deltas`` deltas, the next write compacts the table into a full snapshot,
    which bounds the number of directories a reader must merge; ``None`` disables compaction.
    """

    schema: str
    key: Sequence[str] = ()
    max_deltas: int | None = 16

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``. Empty if there is no such version."""
        live_versions = self._live(before)
        df = self._scan(live_versions)
        return (self._newest(df) if len(live_versions) > 1 else df).drop("_version")

    def replace(self, df: DataFrame, version_number: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        version_number = (
            self.last_number() + 1 if version_number is None else version_number
        )
        self.publish(
            partial(self._write, self._stamped(df, version_number)), version_number
        )

    def add(self, df: DataFrame, version_number: int | None = None) -> None:
        """Append ``df``, or upsert it if the table has a key. Keys must be unique within ``df``."""
        version_number = (
            self.last_number() + 1 if version_number is None else version_number
        )
        df = self._stamped(df, version_number)
        is_full = (
            self.max_deltas is not None
            and len(live_versions := self._live()) > self.max_deltas
        )
        if is_full:
            df = self._newest(self._scan(live_versions).unionByName(df))
        self.publish(partial(self._write, df), version_number, is_full)

    def _write(self, df: DataFrame, version_dir: str) -> None:
        df.write.parquet(version_dir)

    def _scan(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self._file_schema()).limit(0)
        return self.spark.read.schema(self._file_schema()).parquet(
            *[version.path for version in versions]
        )

    def _file_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, _version bigint")

    def _stamped(self, df: DataFrame, version_number: int) -> DataFrame:
        return df.withColumn("_version", lit(version_number)).to(self._file_schema())

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        latest_values = [
            max_by(name, "_version").alias(name)
            for name in df.columns
            if name not in self.key
        ]
        return df.groupBy(*self.key).agg(*latest_values).select(*df.columns)
