"""Hash-bucketed versioned tables that support key lookups without a full scan.

Rows are sorted by a hash of their key, and a lookup filters on that hash. Spark uses the filter for partition pruning,
and Parquet uses it to skip row groups and pages; no separate index is maintained.
"""

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronlens import filesystem
from patronlens.sources.stored import VersionedTable, Version
from patronlens.workspace import materialize_counted, scratch_scope

ROWS_PER_BUCKET = 2_000_000
# Maximum number of key hashes collected to the driver for predicate pushdown. Larger lookups use only the semi join.
MAX_PUSHDOWN_KEYS = 100_000
# Up to this many keys are pushed down as equality predicates, which lets Parquet skip pages. Larger lookups filter on
# a set of cells, which Parquet checks against each row group's dictionary.
_MAX_PAGE_FILTER_KEYS = 160
# Spark pushes IN lists of up to this size down to Parquet as individual equality predicates.
_MAX_IN_LIST_SIZE = 10
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 16_384,
    "parquet.page.row.count.limit": 512,
}

# A bucket ID is a prefix of the hash; a cell ID extends that prefix by _CELL_BITS bits.
_HASH_BITS = 48
_MAX_BUCKET_BITS = 16
_CELL_BITS = 12
_BUCKETING_COLUMNS = ["_hash", "_cell", "_bucket"]


@dataclass(frozen=True)
class BucketedTable(VersionedTable):
    """A versioned table whose versions are partitioned and sorted by a hash of the ``by`` column.

    Each version's bucket count is a power of two derived from its row count, and is stored as the name of its only
    subdirectory. A small append therefore writes one file, and a key lookup reads about one page per version
    regardless of table size.
    """

    by: str = field(kw_only=True)

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` that match ``keys_df`` on the ``by`` column, using null-safe equality."""
        live_versions = self._live(before)
        if not live_versions:
            return self.read(before)
        lookup_df, n_keys = materialize_counted(
            keys_df.select(col(self.by).alias("_wanted")).distinct()
        )
        hashes = (
            lookup_df.selectExpr(_hash("_wanted")).toArrow()[0].to_pylist()
            if n_keys <= MAX_PUSHDOWN_KEYS
            else None
        )
        matched_df = self._scan(live_versions, hashes).join(
            lookup_df, col(self.by).eqNullSafe(col("_wanted")), "left_semi"
        )
        return (
            self._newest(matched_df) if len(live_versions) > 1 else matched_df
        ).drop("_version")

    def last_added(self) -> DataFrame:
        """Return the rows added by the latest version."""
        latest_version = next(self.versions())
        return (
            self._scan([latest_version])
            .where(col("_version") == latest_version.number)
            .drop("_version")
        )

    def _write(self, df: DataFrame, path: str) -> None:
        with scratch_scope(self.spark):
            df, n_rows = materialize_counted(df)
            n_buckets = 1 << min(
                (n_rows // ROWS_PER_BUCKET).bit_length(), _MAX_BUCKET_BITS
            )
            bucket_exprs = [
                f"shiftright({_hash(self.by)}, {shift}) AS {name}"
                for name, shift in _get_hash_shifts(n_buckets).items()
            ]
            # Rebalancing writes each bucket as one file, but splits a skewed bucket across multiple tasks.
            df = (
                df.selectExpr("*", *bucket_exprs)
                .hint("rebalance", "_bucket")
                .sortWithinPartitions("_bucket", "_hash")
            )
            df.write.options(**_PARQUET_WRITE_OPTIONS).partitionBy("_bucket").parquet(
                f"{path}/{n_buckets}"
            )

    def _scan(
        self, versions: list[Version], hashes: list[int] | None = None
    ) -> DataFrame:
        def scan_version(version: Version) -> DataFrame:
            n_buckets = next(
                int(name)
                for name in filesystem.list_names(self.spark, version.path)
                if name.isdigit()
            )
            schema = reduce(
                lambda acc, name: acc.add(name, "long"),
                _BUCKETING_COLUMNS,
                self._file_schema(),
            )
            df = self.spark.read.schema(schema).parquet(f"{version.path}/{n_buckets}")
            return (
                df
                if hashes is None
                else df.where(_build_pruning_predicate(hashes, n_buckets))
            ).drop(*_BUCKETING_COLUMNS)

        return reduce(DataFrame.union, map(scan_version, versions), super()._scan([]))


def _hash(name: str) -> str:
    return f"shiftrightunsigned(xxhash64(`{name}`), {64 - _HASH_BITS})"


def _get_hash_shifts(n_buckets: int) -> dict[str, int]:
    """Return the right shift that derives each bucketing column from the key hash."""
    bucket_shift = _HASH_BITS - (n_buckets - 1).bit_length()
    return dict(
        zip(
            _BUCKETING_COLUMNS,
            (0, bucket_shift - _CELL_BITS, bucket_shift),
            strict=True,
        )
    )


def _build_pruning_predicate(hashes: list[int], n_buckets: int) -> str:
    """Build a data-skipping predicate that matches every row with one of the ``hashes``, and possibly other rows."""

    def build_in_predicate(name: str, max_list_size: int) -> str:
        values = list(
            map(
                str,
                sorted(
                    {
                        key_hash >> _get_hash_shifts(n_buckets)[name]
                        for key_hash in hashes
                    }
                ),
            )
        )
        in_lists = (
            ",".join(values[start : start + max_list_size])
            for start in range(0, len(values), max_list_size)
        )
        return " OR ".join(
            ["false", *(f"{name} IN ({in_list})" for in_list in in_lists)]
        )

    data_filter = (
        build_in_predicate("_hash", _MAX_IN_LIST_SIZE)
        if len(hashes) <= _MAX_PAGE_FILTER_KEYS
        else build_in_predicate("_cell", MAX_PUSHDOWN_KEYS)
    )
    return f"({build_in_predicate('_bucket', MAX_PUSHDOWN_KEYS)}) AND ({data_filter})"
