"""Atomic publishing of a job's output tables.

Overwriting a folder deletes the old output before the new one exists, so a failure in between leaves readers
with no data. Instead, each run writes plain Parquet to a new ``release-N`` folder and then commits a small
manifest listing the folders that make up each table. Readers use the latest manifest, so they see either the
complete old output or the complete new one. Any Parquet reader can load a table by scanning its folders.

Nothing is deleted, because a reader may still be scanning a replaced folder. ``Output.superseded`` lists the
folders that a retention job can expire. Concurrent writers to the same output are not supported.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, xxhash64
from pyspark.sql.types import AtomicType, StructType, VariantType

from termloom.functions.text import named
from termloom.operators.skew import (
    broadcast_if_small,
    lookup_join,
    estimate_partition_count,
)
from termloom.session import SPLIT_BYTES, read_compact, new_scratch_path, write_table
from termloom.sinks.filesystem import Folder

_MANIFESTS_FOLDER = "_manifests"

# Target bucket size, and therefore roughly how much data an update to a single key rewrites.
BUCKET_BYTES = 32 << 20

# Target rows per bucket when the table's size in bytes is not known yet.
BUCKET_ROWS = 4_000_000

# Each append adds a folder. Once more than this many are smaller than a bucket, they are compacted into one.
MOST_SMALL_PARTS = 8

# Number of leading sortable columns used to order rows within a key, which splits a hot key across tasks.
_ORDERING_COLUMNS = 5


def _manifest_path(release_number: int) -> str:
    return f"{_MANIFESTS_FOLDER}/{release_number:09d}.json"


def _hash_bucket(value: Column, n_buckets: int) -> Column:
    return pmod(xxhash64(value), lit(n_buckets))


class Output:
    """The folder that a job publishes to. Defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "output"))

    def __iter__(self) -> Iterator[str]:
        """Iterate over the names of the published tables and file sets."""
        return iter(self._next_release().tables)

    @property
    def n_releases(self) -> int:
        """The latest release number. Numbers are contiguous, so an exponential search avoids listing them all."""

        def is_unused(number: int) -> bool:
            return not self.folder.exists(_manifest_path(number))

        upper_bound = next(filter(is_unused, (2**power for power in count())))
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    def read(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Read the latest published version of a table; see ``Release.read``."""
        return self._next_release().read(name, among)

    def paths(self, name: str) -> list[str]:
        """Return the folders of a published table or file set, oldest first."""
        return self._next_release().paths(name)

    def notes(self, name: str) -> dict:
        """Return the metadata published with a table, or an empty dict if the table does not exist."""
        return self._next_release().notes(name)

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Stage writes and commit them atomically if the block exits without an error."""
        release = self._next_release()
        yield release
        staging_path = f"{release.name}/_manifest.json"
        self.folder.write_text(staging_path, json.dumps(release.tables, indent=1))
        self.folder.make(_MANIFESTS_FOLDER)
        self.folder.move(staging_path, _manifest_path(release.number))

    def superseded(self) -> list[str]:
        """List the folders that no published table references: replaced output and orphans from failed runs."""
        pending = self._next_release()
        used = {
            PurePosixPath(part["folder"])
            for table in pending.tables.values()
            for part in table["parts"]
        }
        used_ancestors = {parent for folder in used for parent in folder.parents}

        def find_unused(folder: PurePosixPath) -> Iterator[PurePosixPath]:
            for entry in map(folder.joinpath, self.folder.names_in(str(folder))):
                if entry not in used:
                    yield from (
                        find_unused(entry) if entry in used_ancestors else [entry]
                    )

        releases = [
            name for name in self.folder.names_in(".") if name.startswith("release-")
        ]
        finished = [
            name for name in releases if int(name.split("-")[1]) < pending.number
        ]
        return [
            f"{self.folder.uri}/{path}"
            for release in finished
            for path in find_unused(PurePosixPath(release))
        ]

    def _next_release(self) -> "Release":
        latest = self.n_releases
        return Release(
            self,
            latest + 1,
            json.loads(self.folder.read_text(_manifest_path(latest))) if latest else {},
        )


class Release:
    """A snapshot of an output's tables, including the changes staged in this release.

    Each table's manifest entry has a ``schema`` and ``parts``, each a ``folder`` with its size in ``bytes``. Tables
    that support upserts also have ``bucket_by`` and ``n_buckets``, and each of their parts records its ``bucket``.
    """

    def __init__(self, output: Output, number: int, tables: dict[str, dict]):
        self._spark = output.spark
        self._folder = output.folder
        self.number = number
        self.name = f"release-{number:09d}-{uuid.uuid4().hex[:8]}"
        self.tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return the folders of a table or file set, oldest first."""
        return self._paths(self._parts(name))

    def notes(self, name: str) -> dict:
        """Return the small, mutable metadata dict published with a table. Overwriting the table clears it."""
        return self.tables[name].setdefault("notes", {}) if name in self else {}

    def read(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered by a semi join on all columns of ``among``.

        If the table is bucketed by one of those columns, non-matching buckets are pruned.
        """
        parts, table = self._parts(name), self.tables[name]
        if among is None:
            return self._scan(name, parts)
        if table.get("bucket_by") in among.columns and table["n_buckets"] > 1:
            buckets = self._buckets_of(name, among)
            parts = [part for part in parts if part["bucket"] in buckets]
        df = self._scan(name, parts)
        return lookup_join(
            df, broadcast_if_small(among), among.columns, "left_semi"
        ).select(df.columns)

    def lookup(self, name: str, among: DataFrame) -> DataFrame | None:
        """Like ``read``, but return None if the table does not exist yet."""
        return self.read(name, among) if name in self else None

    def files(self, name: str) -> str:
        """Create and return a folder for the caller to write files to, replacing any file set with this name."""
        self._folder.make(f"{self.name}/{name}")
        self.tables[name] = {"parts": [{"folder": f"{self.name}/{name}"}]}
        return self.paths(name)[0]

    def withdraw(self, *names: str) -> None:
        """Remove tables from the manifest. Their files remain until they are expired."""
        for name in names:
            self.tables.pop(name, None)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return a scan of the written rows."""
        self.tables[name] = {
            "schema": df.schema.json(),
            "parts": [self._part(self._save(name, df, partition_by))],
        }
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to an unpartitioned, append-only table and return a scan of the new rows."""
        if name not in self:
            return self.write(name, df)
        parts = [*self._parts(name), self._part(self._save(name, df))]
        new_parts = parts[-1:]
        small_parts = [part for part in parts if part["bytes"] < BUCKET_BYTES]
        if len(small_parts) > MOST_SMALL_PARTS:
            compacted_folder = self._save(
                f"{name}.united", self._scan(name, small_parts).hint("rebalance")
            )
            parts = [
                *(part for part in parts if part["bytes"] >= BUCKET_BYTES),
                self._part(compacted_folder),
            ]
        self.tables[name]["parts"] = parts
        return self._scan(name, new_parts)

    def create(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        transform: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> DataFrame:
        """Create a large table for ``upsert`` by applying ``transform`` to ``df``, and return a scan of it.

        The bucket count is derived from the input row count, which avoids a second write to rebucket the table.
        ``transform`` also receives the columns to shuffle by; see ``along`` in ``skew.reduce_together``.
        """
        n_buckets = max(1, math.ceil(df.count() / BUCKET_ROWS))
        if n_buckets == 1:
            return self._start(name, transform(df, []), key)
        bucketed_df = transform(
            df.withColumn("of_bucket", _hash_bucket(F.col(key[0]), n_buckets)),
            ["of_bucket"],
        )
        return self._start(
            name, bucketed_df.drop("of_bucket"), key, n_buckets=n_buckets
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        replaced: DataFrame | None = None,
        folder_by: Sequence[str] = (),
        version: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``df`` into a table by ``key`` and return a scan of the incoming rows.

        The table is bucketed by the first key column. Only affected buckets are rewritten; the others are neither
        read nor written. The table is rebucketed only once it has doubled in size.

        When a key identifies a group of rows, ``replaced`` lists the distinct keys to replace, which also allows a
        group to be deleted. Keys must not be null. ``folder_by`` partitions each bucket into folders such as
        ``of_target=Staff``. Without ``replaced``, an existing row is retained if its ``version`` columns are higher
        than those of the incoming row.
        """
        if name not in self:
            return self._start(name, df, key, folder_by)

        incoming_df = self._scan(name, [self._part(self._save(f"{name}.incoming", df))])
        keys_df = (incoming_df if replaced is None else replaced).select(*key)
        if buckets := self._buckets_of(
            name, incoming_df.select(key[0]).union(keys_df.select(key[0]))
        ):
            existing_df, untouched = self._open_buckets(name, buckets)
            if replaced is None:
                merged_df = self._merged(name, incoming_df, existing_df, key, version)
            else:
                retained_df = lookup_join(
                    existing_df, broadcast_if_small(keys_df), key, "left_anti"
                )
                merged_df = self._dealt(name, incoming_df.unionByName(retained_df), key)
            self._set_buckets(
                name,
                untouched + self._save_buckets(name, name, merged_df, folder_by),
                key,
                folder_by,
            )
        return incoming_df

    def upsert_expanded(
        self,
        name: str,
        source_name: str,
        expand: Callable[[DataFrame], DataFrame],
        fanout: int,
        replaced: DataFrame,
        folder_by: Sequence[str] = (),
    ) -> DataFrame:
        """Like ``upsert``, for a derived table where ``expand`` turns each source row into about ``fanout`` rows.

        ``replaced`` has a single column, the bucket column of both tables. Matching rows of ``source_name`` are
        repartitioned by bucket before expansion, and retained rows are copied, so the large table is not shuffled.
        """
        key = replaced.columns
        source_df = self.read(source_name, among=replaced)
        if name not in self:
            layout = {
                "bucket_by": key[0],
                "n_buckets": self._buckets_needed(self._parts(source_name)),
                "parts": [],
            }
            self.tables[name] = {"schema": expand(source_df).schema.json(), **layout}
        existing_df, parts = self._open_buckets(
            name, buckets := self._buckets_of(name, replaced)
        )
        if buckets:
            retained_df = lookup_join(
                existing_df, broadcast_if_small(replaced), key, "left_anti"
            )
            merged_df = expand(self._dealt(name, source_df, key, fanout)).unionByName(
                retained_df
            )
            parts += self._save_buckets(name, name, merged_df, folder_by)
        self._set_buckets(name, parts, key, folder_by)
        return self.read(name, among=replaced)

    def _start(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        folder_by: Sequence[str] = (),
        n_buckets: int = 1,
    ) -> DataFrame:
        self.tables[name] = {
            "schema": df.schema.json(),
            "bucket_by": key[0],
            "n_buckets": n_buckets,
        }
        self._set_buckets(
            name, self._save_buckets(name, name, df, folder_by), key, folder_by
        )
        return self.read(name)

    def _open_buckets(
        self, name: str, buckets: set[int]
    ) -> tuple[DataFrame, list[dict]]:
        """Return a scan of the given buckets and the manifest parts of all other buckets."""
        parts = self._parts(name)
        selected_df = self._scan(
            name, [part for part in parts if part["bucket"] in buckets]
        )
        return selected_df, [part for part in parts if part["bucket"] not in buckets]

    def _in_ranges(
        self, name: str, df: DataFrame, sort_by: Sequence[str], fanout: int = 1
    ) -> DataFrame:
        """Split buckets into task-sized range partitions. Adjacent rows stay together, aiding shuffle compression."""
        n_partitions = estimate_partition_count(self._spark, df.count() * fanout)
        bucketed_df = df.withColumn("of_bucket", self._bucket(name))
        return bucketed_df.repartitionByRange(
            n_partitions, "of_bucket", *map(named, sort_by)
        )

    def _dealt(
        self, name: str, df: DataFrame, key: Sequence[str], fanout: int = 1
    ) -> DataFrame:
        dtypes = {field.name: field.dataType for field in df.schema}
        sortable = [
            col
            for col, dtype in dtypes.items()
            if isinstance(dtype, AtomicType) and dtype != VariantType()
        ]
        sort_by = list(dict.fromkeys([*key, *sortable[:_ORDERING_COLUMNS]]))
        return (
            self._in_ranges(name, df, sort_by, fanout)
            .sortWithinPartitions(*map(named, sort_by))
            .drop("of_bucket")
        )

    def _merged(
        self,
        name: str,
        incoming: DataFrame,
        existing: DataFrame,
        key: Sequence[str],
        version: Sequence[str],
    ) -> DataFrame:
        """Merge incoming and existing rows, using one shuffle to both bucket them and co-locate matching keys."""
        df = incoming.withColumn("of_store", lit(False)).unionByName(
            existing.withColumn("of_store", lit(True))
        )
        rank = F.rank().over(
            Window.partitionBy(*key, "of_bucket").orderBy(
                *map(desc, version), "of_store"
            )
        )
        ranked_df = self._in_ranges(name, df, key).withColumn("of_place", rank)
        return ranked_df.filter("of_place = 1").drop(
            "of_bucket", "of_store", "of_place"
        )

    @staticmethod
    def _buckets_needed(parts: list[dict]) -> int:
        return max(1, math.ceil(sum(part["bytes"] for part in parts) / BUCKET_BYTES))

    def _set_buckets(
        self, name: str, parts: list[dict], key: Sequence[str], folder_by: Sequence[str]
    ) -> None:
        table = self.tables[name]
        while (n_needed := self._buckets_needed(parts)) > 2 * table["n_buckets"]:
            table["n_buckets"] = n_needed
            rebucketed_df = self._dealt(name, self._scan(name, parts), key)
            parts = self._save_buckets(
                name, f"{name}.in-{n_needed}", rebucketed_df, folder_by
            )
        # An empty table still needs a file so that plain Parquet readers can infer its schema.
        table["parts"] = parts or [
            self._part(self._save(f"{name}.empty", self._scan(name, [])))
            | {"bucket": 0}
        ]

    def _bucket(self, name: str) -> Column:
        table = self.tables[name]
        value = F.col(table["bucket_by"]).cast(
            self._schema(name)[table["bucket_by"]].dataType
        )
        return _hash_bucket(value, table["n_buckets"])

    def _buckets_of(self, name: str, df: DataFrame) -> set[int]:
        return {
            bucket for (bucket,) in df.select(self._bucket(name)).distinct().collect()
        }

    def _save_buckets(
        self, name: str, subfolder: str, df: DataFrame, folder_by: Sequence[str]
    ) -> list[dict]:
        """Write rows partitioned by bucket, without a shuffle. The data files retain all table columns."""
        levels = {"of_bucket": self._bucket(name)} | {
            f"of_{column}": F.col(column) for column in folder_by
        }
        df = df.withColumns(levels)
        folders = self._folder.matching(
            self._save(subfolder, df, list(levels)), [f"{level}=" for level in levels]
        )
        return [
            self._part(folder) | {"bucket": int(folder.split("/")[2].partition("=")[2])}
            for folder in folders
        ]

    def _save(
        self, subfolder: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        write_table(
            df,
            f"{self._folder.uri}/{self.name}/{subfolder}",
            partition_by,
            compact=True,
        )
        return f"{self.name}/{subfolder}"

    def _part(self, folder: str) -> dict:
        return {"folder": folder, "bytes": self._folder.size_of(folder)}

    def _parts(self, name: str) -> list[dict]:
        if name not in self:
            raise LookupError(f"Nothing is published as {name} in {self._folder.uri}")
        return self.tables[name]["parts"]

    def _paths(self, parts: list[dict]) -> list[str]:
        return [f"{self._folder.uri}/{part['folder']}" for part in parts]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(json.loads(self.tables[name]["schema"]))

    def _scan(self, name: str, parts: list[dict]) -> DataFrame:
        spark = self._spark
        schema = self._schema(name)
        paths = self._paths(parts)
        is_small = sum(part.get("bytes", 0) for part in parts) <= SPLIT_BYTES
        df = (
            spark.read.schema(schema).parquet(*paths)
            if is_small
            else read_compact(spark, schema, *paths)
        )
        return df.select(*map(named, schema.names))
