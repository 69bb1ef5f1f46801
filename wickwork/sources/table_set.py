"""A set of Parquet tables in one directory, committed atomically.

Spark cannot safely overwrite a table that it is reading, or overwrite two tables atomically. Changed partitions
are therefore written to new directories, and a small index file then records the current directory of each. A job
that fails before writing the index has no visible effect, and readers never see a partial commit.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from wickwork.schemas import to_ddl
from wickwork.sources import folders
from wickwork.sources.scratch import pin
from wickwork.sources.tables import create_empty_table

INDEX_FOLDER = "_published"
PARTITION = "part"
MOST_FOLDERS = 30


def collect_partition_values(rows: DataFrame, partition: Column) -> list[int]:
    """Collect the distinct partition values. The result size is bounded by periods times buckets."""
    return [row[0] for row in rows.select(partition).distinct().collect()]


class TableSet:
    """The latest committed snapshot of a location's tables, plus this instance's uncommitted writes."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.edition = self._latest_edition()
        index = (
            json.loads(folders.read_text(spark, self._index_path(self.edition)))
            if self.edition
            else {}
        )
        self._tables: dict[str, dict] = index.get("tables", {})
        self.notes: dict[str, int | str | list[str]] = index.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def _index_path(self, version: int) -> str:
        return f"{self.location}/{INDEX_FOLDER}/{version:012d}.json"

    def _latest_edition(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not folders.exists(self.spark, self._index_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def declare(self, name: str, columns: Mapping[str, str]) -> None:
        """Register an empty table if it does not already exist."""
        self._tables.setdefault(name, {"columns": dict(columns), "folders": {}})

    def partitions(self, name: str) -> set[int]:
        """Return the partition values of a partitioned table."""
        return set(map(int, self._tables[name]["folders"]))

    def read(
        self,
        name: str,
        partitions: Iterable[int] | None = None,
        extra_columns: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. The result is a snapshot, unaffected by later writes."""
        table = self._tables[name]
        columns = {**table["columns"], **(extra_columns or {})}
        selected_keys = (
            table["folders"]
            if partitions is None
            else {str(partition) for partition in partitions}
        )
        paths = [
            f"{self.location}/{folder}"
            for key, folder in table["folders"].items()
            if key in selected_keys
        ]
        if not paths:
            return create_empty_table(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(*paths)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite an entire table and read it back."""
        folder = self._write_whole(name, rows)
        self._tables[name]["folders"] = {folder: folder}
        return self.read(name)

    def append(self, name: str, rows: DataFrame, compact: bool = False) -> None:
        """Append rows to an unpartitioned table. Set ``compact`` to cap a small table's directory count."""
        self.declare(name, dict(rows.dtypes))
        if compact and len(self._tables[name]["folders"]) >= MOST_FOLDERS:
            self.replace(name, self.read(name).unionByName(rows).hint("rebalance"))
        else:
            folder = self._write_whole(name, rows)
            self._tables[name]["folders"][folder] = folder

    def append_new(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Append any rows whose key is not already in the table. Intended for small tables."""
        self.declare(name, dict(rows.dtypes))
        new_rows = pin(
            rows.join(self.read(name), list(key), "left_anti").select(*rows.columns)
        )
        if not new_rows.isEmpty():
            self.append(name, new_rows, compact=True)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition: Column,
        order: Sequence[str],
        partitions_to_clear: Iterable[int] = (),
    ) -> DataFrame:
        """Overwrite the partitions present in ``rows`` and read them back.

        Any of ``partitions_to_clear`` that receive no rows are dropped. Rebalancing splits large
        partitions across tasks and coalesces small ones, and sorting by ``order`` lets readers skip row groups.
        """
        partitioned_rows = rows.withColumn(PARTITION, partition).hint(
            "rebalance", PARTITION
        )
        return self.write_partitions(name, partitioned_rows, order, partitions_to_clear)

    def write_partitions(
        self,
        name: str,
        partitioned_rows: DataFrame,
        order: Sequence[str],
        partitions_to_clear: Iterable[int] = (),
    ) -> DataFrame:
        """Like :meth:`replace_partitions`, but without a shuffle, for rows already clustered by ``PARTITION``."""
        self.declare(name, dict(partitioned_rows.drop(PARTITION).dtypes))
        folder = self._new_folder(name)
        writer = partitioned_rows.sortWithinPartitions(
            PARTITION, *order
        ).write.partitionBy(PARTITION)
        writer.parquet(f"{self.location}/{folder}")
        written = self._partition_folders(folder)
        cleared_keys = {str(key) for key in partitions_to_clear}
        table = self._tables[name]
        table["folders"] = {
            key: path
            for key, path in table["folders"].items()
            if key not in cleared_keys
        } | written
        return self.read(name, map(int, written))

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        partition: Column | None = None,
    ) -> None:
        """Upsert rows by key. ``rows`` is evaluated more than once, so materialise it with ``pin`` first."""
        self.declare(name, dict(rows.dtypes))
        affected_partitions = (
            None if partition is None else collect_partition_values(rows, partition)
        )
        merged = (
            self.read(name, affected_partitions)
            .join(rows, list(key), "left_anti")
            .unionByName(rows)
        )
        if partition is None:
            self.replace(name, merged.select(*rows.columns).hint("rebalance"))
        else:
            self.replace_partitions(name, merged.select(*rows.columns), partition, key)

    def publish(self) -> None:
        """Atomically commit all writes and ``notes`` metadata. Fails if a concurrent writer committed first."""
        index = json.dumps({"tables": self._tables, "notes": self.notes}, indent=1)
        folders.create_text_file(self.spark, self._index_path(self.edition + 1), index)
        self.edition += 1

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories from earlier versions, for cleanup by a retention policy."""
        unreferenced = []
        for name, table in self._tables.items():
            referenced = set(table["folders"].values())
            referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
            for child in folders.list_children(self.spark, f"{self.location}/{name}"):
                folder = f"{name}/{child}"
                if int(child.partition("-")[0]) <= self.edition:
                    paths = (
                        self._partition_folders(folder).values()
                        if folder in referenced_parents
                        else [folder]
                    )
                    unreferenced += [
                        f"{self.location}/{path}"
                        for path in paths
                        if path not in referenced
                    ]
        return unreferenced

    def _partition_folders(self, folder: str) -> dict[str, str]:
        prefix = f"{PARTITION}="
        names = folders.list_children(self.spark, f"{self.location}/{folder}")
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _write_whole(self, name: str, rows: DataFrame) -> str:
        self.declare(name, dict(rows.dtypes))
        folder = self._new_folder(name)
        rows.write.parquet(f"{self.location}/{folder}")
        return folder

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.edition + 1:012d}-{uuid4().hex[:12]}"
