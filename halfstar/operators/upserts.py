"""Parquet upserts whose cost scales with the size of the changes rather than the table."""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from halfstar.functions.sql import bucket
from halfstar.operators.skew import can_broadcast, lookup, mark_bloom_matches
from halfstar.sources.scratch import SizedTable, materialize
from halfstar.sources.versions import current_version, new_version, require_version

MAX_PARTS = 8
FOLDER = "key_folder"
FOLDER_BYTES = 64 << 20


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key that supports batch upserts.

    ``merge`` reduces rows with the same non-null ``keys``. Its result must not depend on how the
    input is split and merged in stages. Each batch is written as a part and merged on read; once
    there are too many parts, the newest are compacted into one. A commit manifest lists the parts,
    so an interrupted write leaves the table unchanged.

    With ``lookup_keys``, large parts are hash-partitioned by those columns. The partition count
    scales with part size, so the cost of a point lookup stays constant as the table grows.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    lookup_keys: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return current_version(self.spark, self.path) is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch has already been committed."""
        version = current_version(self.spark, self.path)
        return version is not None and version.note["batch_id"] >= batch_id

    def upsert(self, changes: DataFrame, batch_id: int = -1) -> None:
        """Merge changes into the table, creating it if it does not exist."""
        version = current_version(self.spark, self.path)
        manifest = version.note if version else {"parts": {}, "batch_id": -1}
        manifest = self._commit(
            changes, {**manifest, "batch_id": max(batch_id, manifest["batch_id"])}
        )
        if len(manifest["parts"]) > MAX_PARTS:
            self._compact(manifest, n_newest=2)
        elif self._n_folders(next(reversed(manifest["parts"].values()))) > 1:
            self._compact(manifest, n_newest=1)

    def read(self) -> DataFrame:
        """Read the latest committed snapshot of the table."""
        manifest = require_version(self.spark, self.path).note
        base_part, *delta_parts = manifest["parts"]
        base = self._scan(manifest, [base_part])
        if not delta_parts:
            return base
        changes = self._scan(manifest, delta_parts)
        changed_keys = SizedTable(
            changes.select(*self.keys),
            sum(manifest["parts"][name] for name in delta_parts),
        )
        if not self.keys:
            return self.merge(base.unionByName(changes))
        if can_broadcast(changed_keys):
            changed = lookup(base, changed_keys, self.keys, "left_semi")
            unchanged = lookup(base, changed_keys, self.keys, "left_anti")
        else:
            marked = mark_bloom_matches(base, changes, self.keys, "_touched")
            changed = marked.filter("_touched").drop("_touched")
            unchanged = marked.filter("NOT _touched").drop("_touched")
        return self.merge(changes.unionByName(changed)).unionByName(unchanged)

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose ``lookup_keys`` occur in ``batch``, using partition pruning."""
        manifest = require_version(self.spark, self.path).note
        partition_counts = {
            name: manifest.get("n_folders", {}).get(name, 1)
            for name in manifest["parts"]
        }
        partitions_sql = (
            f"collect_set({bucket(max(partition_counts.values()), *self.lookup_keys)})"
        )
        batch_keys = materialize(
            batch.select(*self.lookup_keys).distinct(), folders=partitions_sql
        )

        def read_pruned_part(name: str) -> DataFrame:
            rows = self.spark.read.schema(manifest["schemas"]["rows"]).parquet(
                self._part_path(name)
            )
            if partition_counts[name] == 1:
                return rows
            partition_ids = {
                partition_id % partition_counts[name]
                for partition_id in batch_keys.figures["folders"]
            }
            return rows.filter(col(FOLDER).isin(partition_ids)).drop(FOLDER)

        stored_rows = functools.reduce(
            DataFrame.union, map(read_pruned_part, partition_counts)
        )
        return self.merge(
            lookup(stored_rows, batch_keys, self.lookup_keys, "left_semi")[
                stored_rows.columns
            ]
        )

    def _compact(self, manifest: dict, n_newest: int) -> None:
        """Compact the newest parts, including older parts only if they are of comparable size."""
        retained_parts = dict(manifest["parts"])
        parts_to_compact = dict(retained_parts.popitem() for _ in range(n_newest))
        while retained_parts and next(reversed(retained_parts.values())) <= 2 * sum(
            parts_to_compact.values()
        ):
            parts_to_compact.update([retained_parts.popitem()])
        n_folders = self._n_folders(sum(parts_to_compact.values()))
        self._commit(
            self._scan(manifest, list(parts_to_compact)),
            {**manifest, "parts": retained_parts},
            n_folders,
        )

    def _commit(self, rows: DataFrame, before: dict, n_folders: int = 1) -> dict:
        merged = self.merge(rows)
        with new_version(self.spark, self.path) as version:
            if n_folders == 1:
                part = version.write_measured("rows", merged)
            else:
                bucketed = merged.withColumn(
                    FOLDER, expr(bucket(n_folders, *self.lookup_keys))
                )
                part = version.write_measured(
                    "rows", bucketed.repartition(FOLDER), FOLDER
                )
            partition_counts = {
                name: before.get("n_folders", {}).get(name, 1)
                for name in before["parts"]
            }
            version.note.update(
                schemas={"rows": merged.schema.toNullable().toDDL()},
                parts={**before["parts"], version.name: part.n_bytes},
                n_folders={**partition_counts, version.name: n_folders},
                batch_id=before["batch_id"],
            )
        return version.note

    def _n_folders(self, n_bytes: int) -> int:
        """Return the partition count for a part of the given size.

        Uses a power of two so a key's partition in a large part determines it in a smaller one.
        """
        return 1 << (n_bytes // FOLDER_BYTES).bit_length() if self.lookup_keys else 1

    def _scan(self, manifest: dict, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(manifest["schemas"]["rows"])
        return reader.parquet(*map(self._part_path, parts), recursiveFileLookup=True)

    def _part_path(self, name: str) -> str:
        return f"{self.path}/{name}/rows"
