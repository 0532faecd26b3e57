"""Table sinks that expose common write operations over Parquet directories and catalog tables.

Each table supports a single writer at a time. Every operation is safe to retry after a failure.
"""

import datetime as dt
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickpress import files, mounted
from tickpress.functions.expressions import isin_null_safe, quoted
from tickpress.operators.shaping import (
    collect_if_small,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tickpress.session import cached, settings
from tickpress.sinks.journal import Journal
from tickpress.sinks.partitions import (
    NULL_PARTITION,
    PARALLEL_WRITE_CONF,
    repartition_for_write,
    get_listing_settings,
    collect_partition_values,
    restore_empty_strings,
    staged_partitions,
    partition_columns_from_path,
    write_folder,
)
from tickpress.sources.tables import conform_to_schema, is_path, read_table

# Compaction target: each date partition gets ceil(row_count / ROWS_PER_FILE) files.
ROWS_PER_FILE = 1_000_000
# Maximum number of lookup values to push down to the scan. Larger batches scan whole partitions.
_LOOKUP_VALUES = 1000


@dataclass(frozen=True)
class FolderTable:
    """A table stored as a Parquet directory that any Spark reader can open.

    The schema is saved to `_table.json` after each write, so an empty table stays readable and
    partition columns keep their types and positions. Writes are rejected if the directory contains
    anything other than a table with the same partitioning. The `lookup` column gets Parquet Bloom
    filters, so selective lookups skip most files. With `small_partitions`, tasks write the files
    directly when overwriting a table on a mounted filesystem, which greatly reduces per-file overhead.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    lookup: str | None = None
    small_partitions: bool = False

    def side_table(
        self, name: str, partition_by: tuple[str, ...], lookup: str | None = None
    ) -> "FolderTable":
        """Return an auxiliary bookkeeping table, stored under this table's directory and hidden from readers."""
        return FolderTable(
            self.spark, f"{self.path}/_side/{name}", partition_by, lookup
        )

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(
            self._description()
            or files.list_children(self.spark, self.path)
            or self._journal().unfinished()
        )

    def columns(self) -> list[str]:
        """Return the column names, avoiding a file listing where possible."""
        description = self._description()
        return (
            StructType.fromJson(description["schema"]).names
            if description
            else self.read().columns
        )

    def read(self) -> DataFrame:
        """Read the table with the schema it was written with. An interrupted commit is read as fully applied."""
        for staging_dir, plan in self._journal().unfinished():
            existing_df = self._scan(plan["table"], self.path)
            staged_df = self._staged(staging_dir, plan)
            if plan["replace"]:
                partition_by = plan["table"]["partition_by"]
                existing_df = null_safe_anti_join(
                    existing_df,
                    staged_df.select(*partition_by).distinct(),
                    partition_by,
                )
                existing_df = existing_df.filter(
                    ~isin_null_safe(F.col(partition_by[0]), plan["vacated"]).eqNullSafe(
                        True
                    )
                )
            return existing_df.unionByName(staged_df)
        return self._scan(self._description(), self.path)

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read rows whose first partition column is in `values` (dates or numbers), listing only those partitions."""
        description = self._description()
        if not description or self._journal().unfinished():
            return self.read().filter(
                isin_null_safe(F.col(self.partition_by[0]), values)
            )
        return self._scan(description, self.path, list(self._folders(values).values()))

    def partition_versions(
        self, values: Collection | None = None
    ) -> dict[str | None, int]:
        """Return the directory modification time of the given partitions (default: all), or 0 where unavailable."""
        return {
            value: files.get_modification_time(self.spark, folder)
            for value, folder in self._folders(values).items()
        }

    def missing(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows whose keys are not yet in their partitions. Cache expensive input; it is read several times."""
        if not self.exists():
            return rows
        existing_df = self._read_touched(rows)
        if self.lookup and (
            lookup_values := collect_if_small(
                rows.select(self.lookup).distinct(), _LOOKUP_VALUES
            )
        ):
            existing_df = existing_df.filter(
                isin_null_safe(
                    F.col(self.lookup), [value for (value,) in lookup_values]
                )
            )
        # Semi-join first so that a small batch can be broadcast and the existing rows are not shuffled.
        return null_safe_anti_join(
            rows, null_safe_semi_join(existing_df, rows, keys), keys
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which must not be derived from this table."""
        self._check_layout()
        if self.small_partitions and mounted.mounted_path(self.spark, self.path):
            self._overwrite_in_tasks(rows)
        else:
            self._write(rows, self.path, "all")
        self._describe(rows)

    def append(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        also: "SideRows | None" = None,
    ) -> None:
        """Atomically append `rows`, along with any side table rows in `also`.

        A call with the same `load_id` as the last commit is treated as a retry and is a no-op.
        """
        if self._is_new(load_id):
            self._change(rows, load_id, also, replace=False)

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append the rows whose keys are not yet in their partitions."""
        self.prepare_update()
        if self.exists():
            with cached(rows):
                self._write(self.missing(rows, keys), self.path, "nothing")
        else:
            self._write(rows, self.path, "nothing")
        self._describe(rows)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, which must not be derived from this table."""
        self.prepare_update()
        self._write(rows, self.path, "partitions")
        self._describe(rows)

    def replace_day(self, rows: DataFrame, day: dt.date) -> None:
        """Overwrite the top-level partition for `day` with `rows`. Empty input clears the partition."""
        self.prepare_update()
        self._write_day(rows, str(day))
        self._describe(rows)

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_aggs: Sequence[Column] = (),
        load_id: str | None = None,
    ) -> None:
        """Upsert `updates_df`, matching existing rows on `keys` within the affected partitions.

        If given, `merge_aggs` aggregates the old and new rows instead of replacing. See `append` for `load_id`.
        """
        if not self._is_new(load_id):
            return
        if not self.exists():
            self._change(updates_df, load_id, None, replace=False)
            return
        with cached(updates_df):
            existing_df = self._read_touched(updates_df)
            if merge_aggs:
                merged_df = (
                    existing_df.unionByName(updates_df).groupBy(*keys).agg(*merge_aggs)
                )
            else:
                merged_df = null_safe_anti_join(
                    existing_df, updates_df, keys
                ).unionByName(updates_df)
            self._change(merged_df, load_id, None, replace=True)

    def rewrite(
        self,
        rows: DataFrame,
        vacated: Collection[str | None] = (),
        also: "SideRows | None" = None,
    ) -> None:
        """Overwrite partitions with rows derived from them. Call `prepare_update` first.

        Spark swaps partitions one at a time, so a failure midway would lose the only copy of some
        rows. The new rows are therefore staged first, and the next update completes an interrupted swap.
        Date partitions in `vacated` are cleared if they receive no rows. See `append` for `also`.
        """
        self._change(rows, None, also, replace=True, vacated=list(vacated))

    def compact(self, before: dt.date) -> None:
        """Compact date partitions earlier than `before` that have more files than ROWS_PER_FILE requires."""
        self.prepare_update()
        if not self.exists():
            return
        date_col = F.col(*self.partition_by)
        stats_df = file_counts(
            self.read().filter(date_col < before), date_col.cast("string")
        )
        target_file_count = F.ceil(F.col("row_count") / ROWS_PER_FILE)
        if compaction_targets := dict(
            stats_df.filter(F.col("file_count") > target_file_count)
            .select("key", target_file_count)
            .collect()
        ):
            self._change(
                self.read_partitions(compaction_targets),
                None,
                None,
                replace=True,
                file_counts=compaction_targets,
            )

    def prepare_update(self) -> None:
        """Validate the directory's partition layout and complete any interrupted commit."""
        self._check_layout()
        self._journal().finish()

    def _check_layout(self) -> None:
        if description := self._description():
            layout_matches = tuple(description["partition_by"]) == self.partition_by
        else:
            prefix = f"{self.partition_by[0]}=" if self.partition_by else "part-"
            layout_matches = all(
                name.startswith(prefix)
                for name in files.list_children(self.spark, self.path)
            )
        if not layout_matches:
            raise ValueError(
                f"{self.path} is not a table partitioned by {list(self.partition_by)}"
            )

    def _folders(self, values: Collection | None) -> dict[str | None, str]:
        """Map the given partition values (all if None) to their existing top-level directories."""
        partition_dirs = {
            name.partition("=")[2]: f"{self.path}/{name}"
            for name in files.list_children(self.spark, self.path)
        }
        requested = (
            partition_dirs
            if values is None
            else {NULL_PARTITION if value is None else str(value) for value in values}
        )
        return {
            None if value == NULL_PARTITION else value: path
            for value, path in partition_dirs.items()
            if value in requested
        }

    def _scan(
        self, description: dict, root: str, partition_dirs: list[str] | None = None
    ) -> DataFrame:
        reader = self.spark.read.options(**files.NO_CHECKSUM_FILES)
        if not description:
            return reader.parquet(root)
        schema = StructType.fromJson(description["schema"])
        paths = [root] if partition_dirs is None else partition_dirs
        with settings(
            self.spark, get_listing_settings(self.spark, description["partition_by"])
        ):
            if self.small_partitions:
                # Bypass partition discovery: it runs on the driver and scales superlinearly with partition count.
                df = reader.schema(schema).parquet(*paths, recursiveFileLookup=True)
                partition_cols = partition_columns_from_path(
                    description["partition_by"]
                )
                df = df.withColumns(
                    {
                        name: column.cast(schema[name].dataType)
                        for name, column in partition_cols.items()
                    }
                )
            else:
                df = reader.schema(schema).option("basePath", root).parquet(*paths)
        if df.columns != schema.names:
            df = df.select(*map(quoted, schema.names))
        return restore_empty_strings(df, description["partition_by"])

    def _read_touched(self, rows: DataFrame) -> DataFrame:
        return (
            self.read_partitions(collect_partition_values(rows, self.partition_by[0]))
            if self.partition_by
            else self.read()
        )

    def _write(
        self,
        rows: DataFrame,
        path: str,
        replace: str,
        counts: Mapping[str, int] | None = None,
    ) -> None:
        # Adaptive Bloom filters are sized to the data; a fixed-size filter takes 1 MB however small the file is.
        bloom_options = {
            f"enabled#{self.lookup}": "true",
            "adaptive.enabled": "true",
            "candidates.number": "11",
        }
        options = {
            f"parquet.bloom.filter.{name}": value
            for name, value in bloom_options.items()
            if self.lookup
        }
        write_folder(rows, path, self.partition_by, replace, counts, **options)

    def _overwrite_in_tasks(self, rows: DataFrame) -> None:
        no_success_marker = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
        }
        write_folder(
            rows.limit(0), self.path, self.partition_by, "all", **no_success_marker
        )
        with staged_partitions(rows, self.path, self.partition_by) as staging_dir:
            mounted.commit_staged_files(self.spark, staging_dir, self.path)
        files.write_text(self.spark, f"{self.path}/_SUCCESS", "")

    def _write_day(self, rows: DataFrame, day: str) -> None:
        date_col, *subpartition_cols = self.partition_by
        write_folder(
            rows.drop(date_col),
            f"{self.path}/{date_col}={day}",
            subpartition_cols,
            replace="all",
        )

    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_pending", self._swap_in)

    def _is_new(self, load_id: str | None) -> bool:
        self.prepare_update()
        return load_id is None or load_id != self._description().get("load_id")

    def _change(
        self, rows: DataFrame, load_id: str | None, also: "SideRows | None", **plan
    ) -> None:
        """Commit via the journal. Appends are staged in their final layout and moved; replacements are copied."""

        def stage_changes(staging_dir: str) -> dict:
            appends = [also] if also else []
            if plan["replace"]:
                write_folder(rows, f"{staging_dir}/rows", (), "nothing")
            else:
                appends.insert(0, (self, rows))
            if also:
                also[0]._describe(also[1])
            moves = {
                table.path.removeprefix(self.path): len(table.partition_by) + 1
                for table, _ in appends
            }
            for relative_path, (table, append_df) in zip(moves, appends):
                table._write(append_df, f"{staging_dir}/rows{relative_path}", "nothing")
            return {
                "table": self._describing(rows, load_id),
                "moves": moves,
                "vacated": [],
                **plan,
            }

        self._journal().commit(stage_changes)

    def _staged(self, staging_dir: str, plan: dict) -> DataFrame:
        return self._scan(
            plan["table"] | ({"partition_by": []} if plan["replace"] else {}),
            f"{staging_dir}/rows",
        )

    def _swap_in(self, staging_dir: str, plan: dict) -> None:
        if plan["replace"]:
            staged_df = self._staged(staging_dir, plan)
            self._write(staged_df, self.path, "partitions", plan.get("file_counts"))
            if plan["vacated"]:
                for day in set(plan["vacated"]) - collect_partition_values(
                    staged_df, self.partition_by[0]
                ):
                    self._write_day(staged_df.limit(0), day or NULL_PARTITION)
        for relative_path, depth in plan["moves"].items():
            files.move_new(
                self.spark,
                f"{staging_dir}/rows{relative_path}",
                f"{self.path}{relative_path}",
                depth,
            )
        self._record(plan["table"])

    def _description(self) -> dict:
        return files.read_record(self.spark, f"{self.path}/_table.json")

    def _describing(self, rows: DataFrame, load_id: str | None = None) -> dict:
        layout = {
            "schema": rows.schema.toNullable().jsonValue(),
            "partition_by": list(self.partition_by),
        }
        return layout | {"load_id": load_id or self._description().get("load_id")}

    def _describe(self, rows: DataFrame) -> None:
        self._record(self._describing(rows))

    def _record(self, description: dict) -> None:
        if description != self._description():
            files.write_record(self.spark, f"{self.path}/_table.json", description)


SideRows = tuple[FolderTable, DataFrame]


@dataclass(frozen=True)
class CatalogTable:
    """A managed Parquet table in the session's catalog, such as a Hive metastore.

    See `FolderTable` for `small_partitions`.
    """

    spark: SparkSession
    name: str
    partition_by: tuple[str, ...] = ()
    small_partitions: bool = False

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def columns(self) -> list[str]:
        """Return the column names. The catalog puts partition columns last."""
        return self.read().columns

    def read(self) -> DataFrame:
        """Read the table. An interrupted rewrite is read as fully applied."""
        for staging_dir, plan in self._journal().unfinished():
            return self._staged(staging_dir, plan)
        return restore_empty_strings(self.spark.table(self.name), self.partition_by)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table's data and schema with those of `rows`."""
        self.prepare_update()
        self._save(rows)

    def rewrite(self, rows: DataFrame) -> None:
        """Stage rows derived from this table, then overwrite the table with them. Call `prepare_update` first."""

        def stage_changes(staging_dir: str) -> dict:
            write_folder(rows, f"{staging_dir}/rows", (), "nothing")
            return {"schema": rows.schema.jsonValue()}

        self._journal().commit(stage_changes)

    def prepare_update(self) -> None:
        """Complete any interrupted rewrite."""
        self._journal().finish()

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`."""
        self.prepare_update()
        if not self.exists():
            self.overwrite(rows)
            return
        with settings(
            self.spark,
            {
                **PARALLEL_WRITE_CONF,
                "spark.sql.sources.partitionOverwriteMode": "dynamic",
            },
        ):
            repartition_for_write(
                self._aligned(rows), self.partition_by
            ).write.insertInto(self.name, overwrite=True)

    def replace_day(self, rows: DataFrame, day: dt.date) -> None:
        """Overwrite the top-level partition for `day` with `rows`. Empty input clears the partition."""
        self.prepare_update()
        if not self.exists():
            self.overwrite(rows)
            return
        date_col, *subpartition_cols = self.partition_by
        partition_spec = ", ".join(
            [f"{date_col} = '{day.isoformat()}'", *subpartition_cols]
        )
        statement = f"INSERT OVERWRITE TABLE {self.name} PARTITION ({partition_spec}) SELECT * FROM {{rows}}"
        with settings(
            self.spark,
            {
                **PARALLEL_WRITE_CONF,
                "spark.sql.sources.partitionOverwriteMode": "static",
            },
        ):
            self.spark.sql(
                statement,
                rows=repartition_for_write(
                    self._aligned(rows).drop(date_col), subpartition_cols
                ),
            )

    def _save(self, rows: DataFrame) -> None:
        if self.small_partitions and mounted.mounted_path(
            self.spark, self._database_folder()
        ):
            self._save_in_tasks(rows)
        else:
            self._create(rows)

    def _create(self, rows: DataFrame) -> None:
        writer = repartition_for_write(rows, self.partition_by).write
        with settings(
            self.spark,
            PARALLEL_WRITE_CONF | get_listing_settings(self.spark, self.partition_by),
        ):
            writer.saveAsTable(
                self.name, "parquet", "overwrite", list(self.partition_by) or None
            )

    def _save_in_tasks(self, rows: DataFrame) -> None:
        with staged_partitions(
            rows, self._database_folder(), self.partition_by
        ) as staging_dir:
            self._create(rows.limit(0))
            details = {
                row[0]: row[1]
                for row in self.spark.sql(
                    f"DESCRIBE TABLE EXTENDED {self.name}"
                ).collect()
            }
            mounted.commit_staged_files(self.spark, staging_dir, details["Location"])
        # Per-partition file counts require another listing, and only a Hive metastore uses them.
        is_hive = self.spark.conf.get("spark.sql.catalogImplementation") == "hive"
        with settings(
            self.spark, {} if is_hive else {"spark.sql.hive.gatherFastStats": "false"}
        ):
            self.spark.catalog.recoverPartitions(self.name)

    def _database_folder(self) -> str:
        database = self.name.rpartition(".")[0] or self.spark.catalog.currentDatabase()
        return self.spark.catalog.getDatabase(database).locationUri

    def _journal(self) -> Journal:
        qualified_name = (
            self.name
            if "." in self.name
            else f"{self.spark.catalog.currentDatabase()}.{self.name}"
        )
        journal_dir = f"{self.spark.conf.get('spark.sql.warehouse.dir')}/_pending/{qualified_name.lower()}"
        return Journal(
            self.spark,
            journal_dir,
            lambda staging_dir, plan: self._save(self._staged(staging_dir, plan)),
        )

    def _staged(self, staging_dir: str, plan: dict) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(plan["schema"])).parquet(
            f"{staging_dir}/rows"
        )

    def _aligned(self, rows: DataFrame) -> DataFrame:
        """Validate the table's partitioning and reorder the columns to match its schema.

        Inserts resolve columns by position, and would overwrite the whole table if it lacked the expected partitions.
        """
        table_columns = self.spark.catalog.listColumns(self.name)
        if (
            tuple(column.name for column in table_columns if column.isPartition)
            != self.partition_by
        ):
            raise ValueError(
                f"{self.name} is not a table partitioned by {list(self.partition_by)}"
            )
        return rows.select(*(quoted(column.name) for column in table_columns))


Table = FolderTable | CatalogTable


def open_table(
    spark: SparkSession,
    location: str,
    partition_by: Sequence[str] = (),
    small_partitions: bool = False,
) -> Table:
    """Return a `FolderTable` if `location` contains a slash, otherwise a `CatalogTable`."""
    table_cls = FolderTable if is_path(location) else CatalogTable
    return table_cls(
        spark, location, tuple(partition_by), small_partitions=small_partitions
    )


def read_table_with_recovery(
    spark: SparkSession, location: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a table like `read_table`, including any pending commit that an interrupted job left in its directory."""
    if is_path(location) and files.list_children(spark, f"{location}/_pending"):
        return conform_to_schema(FolderTable(spark, location).read(), columns, location)
    return read_table(spark, location, columns)


def file_counts(df: DataFrame, key: Column) -> DataFrame:
    """Return the `row_count` and `file_count` for each `key`. `df` must come directly from a file scan."""
    per_file_df = (
        df.select(key.alias("key"), F.input_file_name().alias("file"))
        .groupBy("key", "file")
        .count()
    )
    return per_file_df.groupBy("key").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("file_count")
    )
