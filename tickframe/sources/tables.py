"""Tables partitioned by UTC date, so that a job reads and rewrites only the partitions it touches.

They are plain Hive-style directories that any Spark reader can load; see ``tickframe.sources.layout``.
Concurrent writers are not supported.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from itertools import accumulate
from typing import Self

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickframe.functions.utc import as_utc, in_range, midnight, utc_date
from tickframe.operators.columns import conform_to_schema
from tickframe.operators.joins import KeyBloomFilter
from tickframe.operators.marks import (
    high_water_marks,
    advance_watermarks,
    recompute_watermarks,
)
from tickframe.runtime import MAX_DAY_PART_BYTES, materialize, run_concurrently
from tickframe.schemas import (
    DATE,
    DOUBLE,
    FEATURES_SCHEMA,
    KEY_COLUMNS,
    WATERMARKS_SCHEMA,
)
from tickframe.sources.folders import Folder
from tickframe.sources.layout import (
    DAY,
    MAX_SMALL_FILES,
    PART,
    Layout,
    Usage,
    add_part_level,
    day_folder,
    day_of,
    grow_part_count,
    shrink_part_count,
    compute_target_file_counts,
)

log = logging.getLogger(__name__)

# The staging directory and its marker files. _COMPLETE records that all rows are staged and what they replace;
# _PUBLISHED records that a later run has published them.
_STAGED = "_staged"
_COMPLETE = "_COMPLETE"
_PUBLISHED = "_PUBLISHED"
# Marks a staged write whose target partitions have been overwritten. Repeating that would lose files moved in since.
_OVERWRITTEN = "_OVERWRITTEN"
# The directory of a table's per-asset summaries, which are updated in the same commit as its rows.
_SUMMARIES_DIR = "_summaries"
# Compaction publishes a batch once it has accumulated this many leaf partitions.
_LEAF_PARTITIONS_PER_BATCH = 10_000
# Approximate on-disk size of one numeric value; these compress poorly.
_VALUE_BYTES = 7


class IncompleteWriteError(RuntimeError):
    """A write to the table is being published or was interrupted while publishing, so rows may be missing."""


class DatePartitionedTable:
    """A table with a declared schema, partitioned by its ``utc_date`` column or else by the UTC date of ``time``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        time: str = "ts",
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = schema
        self.time = time
        self._format = file_format
        self._options = dict(options or {})
        self._dated_schema = (
            schema
            if DAY in schema.names
            else StructType([*schema, StructField(DAY, DATE)])
        )

    def days(self) -> list[date]:
        """List the partition dates, or none if the table doesn't exist. Raise on an entry that isn't a partition."""
        names = self.folder.names()
        unexpected = [name for name in names if not name.startswith(f"{DAY}=")]
        if unexpected:
            raise ValueError(
                f"{self.path} is not a table of day folders: it holds {unexpected[0]}"
            )
        return list(map(day_of, names))

    def layout(self, days: Collection[date] = ()) -> Layout:
        """Return the partition layout for the given dates."""
        return Layout.of(self.folder, days)

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows with ``start <= time < end``; either bound may be omitted."""
        first_day, last_day = _to_date_range(start, end)
        df = self._load(
            [day_folder(day) for day in self.days() if first_day <= day <= last_day]
        )
        return within(df, self.time, start, end).select(*self.schema.names)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given date partitions without listing the files of any other."""
        return self._rows_in([day_folder(day) for day in set(days) & set(self.days())])

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the existing leaf partitions that ``df`` would be written to."""
        return self._rows_in(self._stored(self._leaves_of(df, self._layout_for(df))))

    def read_spans(
        self, assets: DataFrame, first_ts: Column, last_ts: Column
    ) -> DataFrame:
        """Read only the leaf partitions that cover each asset from ``first_ts`` to ``last_ts``."""
        return self._rows_in(self._spanned_leaves(assets, first_ts, last_ts))

    def days_of(self, df: DataFrame) -> set[date]:
        """Return the partition dates that ``df`` would be written to."""
        return set(map(day_of, self._leaves_of(df, Layout())))

    def replace_days(self, df: DataFrame, covered: Collection[date] = ()) -> None:
        """Overwrite the date partitions present in ``df``, and truncate any other ``covered`` dates."""
        layout, stale_leaves = self.layout(), set()
        if layout.has_parts or set(covered) & set(self.days()):
            df = materialize(conform_to_schema(df, self.schema))
            layout = self._layout_for(df)
            target_leaves = self._leaves_of(df, layout)
            stale_leaves = (
                self._leaves({*covered, *map(day_of, target_leaves)}) - target_leaves
            )
        self._write(self._arranged(df, layout), "overwrite")
        self._empty(stale_leaves)

    def _layout_for(self, df: DataFrame) -> Layout:
        return self.layout(self.days_of(df)) if self.layout().has_parts else Layout()

    def _leaves(self, days: Collection[date]) -> set[str]:
        """Return the existing leaf partitions of the given dates."""
        existing_days = set(days) & set(self.days()) if days else set()
        layout = self.layout() if existing_days else Layout()
        return {
            leaf for day in existing_days for leaf in layout.leaves(self.folder, day)
        }

    def _leaves_of(self, df: DataFrame, layout: Layout) -> set[str]:
        """Return the leaf partitions that ``df`` would be written to."""
        partition_values = self._filed(df, layout).select(*layout.levels).distinct()
        return {
            leaf for (leaf,) in partition_values.select(layout.leaf_column()).collect()
        }

    def _spanned_leaves(
        self, assets: DataFrame, first_ts: Column, last_ts: Column
    ) -> set[str]:
        days = F.sequence(utc_date(first_ts), utc_date(last_ts))
        asset_days = assets.where(first_ts <= last_ts).select(
            "asset", F.explode(days).alias(DAY)
        )
        asset_days = asset_days.where(F.col(DAY).isin(self.days()))
        return self._stored(self._leaves_of(asset_days, self._layout_for(asset_days)))

    def _stored(self, leaves: set[str]) -> set[str]:
        return leaves & self._leaves(set(map(day_of, leaves)))

    def _load(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self._dated_schema)
        reader = self.spark.read.format(self._format).schema(self._dated_schema)
        paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        return reader.options(basePath=self.path, **self._options).load(paths)

    def _rows_in(self, folders: Collection[str]) -> DataFrame:
        return self._load(folders).select(*self.schema.names)

    def _filed(self, df: DataFrame, layout: Layout) -> DataFrame:
        return layout.add_part(
            df if DAY in df.columns else df.withColumn(DAY, utc_date(self.time))
        )

    def _arranged(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Rebalance by the partition columns to avoid small files; AQE splits oversized partitions."""
        return self._filed(conform_to_schema(df, self.schema), layout).hint(
            "rebalance", *layout.levels
        )

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        """Build a writer that produces sorted files, partitioned by the date and part columns if present."""
        partition_cols = [name for name in (DAY, PART) if name in df.columns]
        sort_cols = [
            *partition_cols,
            *(name for name in ("asset", self.time) if name in df.columns),
        ]
        sorted_df = df.sortWithinPartitions(*sort_cols) if sort_cols else df
        return (
            sorted_df.write.format(self._format)
            .mode(mode)
            .options(**self._options)
            .partitionBy(*partition_cols)
        )

    def _write(self, partitioned_df: DataFrame, mode: str) -> None:
        self._writer(partitioned_df, mode).option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)

    def _overwrite(self, folder: str, df: DataFrame) -> None:
        """Overwrite an entire date partition or leaf partition."""
        writer = self._writer(df.drop(DAY), "overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.save(f"{self.path}/{folder}")

    def _empty(self, leaves: Collection[str]) -> None:
        for leaf in leaves:
            self._overwrite(leaf, self._load([]))


class KeyedTable(DatePartitionedTable):
    """A Parquet ``DatePartitionedTable`` with a primary key that includes the asset. Input keys must be unique.

    Writes are not atomic across partitions, so each one is first staged in full under ``_staged``.
    Until it is published, reads raise ``IncompleteWriteError``; if publishing is interrupted, the next
    write completes it.

    A write that grows a date's parts beyond ``MAX_DAY_PART_BYTES`` repartitions that date into more parts, so
    updating a row rewrites roughly that many bytes, unless its asset alone exceeds the limit. Appends compact a
    leaf partition once it has too many small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        time: str = "ts",
    ):
        # Double values rarely repeat, so attempting dictionary encoding only slows the writer.
        options = {
            f"parquet.enable.dictionary#{field.name}": "false"
            for field in schema
            if field.dataType == DOUBLE
        }
        super().__init__(
            spark, path, schema, time=time, options=options | {"compression": "zstd"}
        )
        self.keys = list(keys)

    def days(self) -> list[date]:
        require_published(self.folder)
        return super().days()

    def for_writing(self) -> Self:
        """Recover any interrupted writes, assuming the caller is the sole writer. Every write method calls this."""
        for write_id in _list_unpublished_writes(self.folder):
            staging = self._stage(write_id)
            log.warning(
                "Finishing the interrupted write %s; that folder can then be deleted",
                staging.path,
            )
            self._publish(staging)
            (staging.folder / _PUBLISHED).touch()
        return self

    def append(self, df: DataFrame, *, gathered: bool = False) -> DataFrame:
        """Append rows whose keys are known to be new, and return them. Empty input skips the write.

        Set ``gathered`` to skip the shuffle when each date is already clustered in a few Spark partitions.
        """
        df = materialize(df)
        n_rows = df.count()
        log.info("%d new rows for %s", n_rows, self.path)
        if n_rows:
            self._commit(df, self.for_writing()._layout_for(df), gathered=gathered)
        return df

    def insert_missing(self, df: DataFrame, *, gathered: bool = False) -> None:
        """Insert the rows whose keys aren't in the table yet, leaving existing rows unchanged."""
        if self.for_writing().days():
            df = materialize(df)
            self._commit(
                df.join(self.read_beside(df), self.keys, "left_anti"),
                self._layout_for(df),
            )
        else:
            self._commit(df, Layout(), gathered=gathered)

    def upsert(self, df: DataFrame, *, gathered: bool = False) -> None:
        """Insert rows, replacing any existing row with the same key.

        A missing table is created, without a shuffle if ``gathered`` is set (see ``append``).
        """
        if self.for_writing().days():
            self.merge(
                df,
                lambda existing, new: existing.join(
                    new, self.keys, "left_anti"
                ).unionByName(new),
            )
        else:
            self._commit(df, Layout(), gathered=gathered)

    def replace_keys(self, stale_keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching ``stale_keys`` and insert ``df``, whose keys must be a subset of those.

        Very few other rows are shuffled. Both inputs are evaluated several times, so materialize expensive ones first.
        """
        stale_keys = conform_to_schema(
            stale_keys,
            StructType(
                [self.schema[name] for name in dict.fromkeys((*self.keys, self.time))]
            ),
        )
        layout = self.for_writing()._layout_for(stale_keys)
        bloom_filter = KeyBloomFilter(stale_keys, self.keys)
        false_positives = bloom_filter.candidates(self.read_beside(stale_keys)).join(
            stale_keys, self.keys, "left_anti"
        )
        self.rewrite(
            stale_keys,
            bloom_filter.others,
            self._arranged(
                false_positives.unionByName(conform_to_schema(df, self.schema)), layout
            ),
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        gathers: bool = False,
    ) -> set[date]:
        """Rewrite the leaf partitions that ``df`` maps to as ``merge_fn(existing, df)``, and return their dates.

        If none of those partitions exist, ``df`` is written as is. Set ``gathers`` to skip an extra shuffle when
        ``merge_fn`` already clusters each date in a few Spark partitions.
        """
        df = materialize(conform_to_schema(df, self.schema))
        layout = self.for_writing()._layout_for(df)
        leaves = self._leaves_of(df, layout)
        if existing_leaves := self._stored(leaves):
            self._commit(
                merge_fn(self._rows_in(existing_leaves), df),
                layout,
                existing_leaves,
                gathers,
            )
        elif leaves:
            self._commit(df, layout)
        return set(map(day_of, leaves))

    def rewrite(
        self,
        scope: Collection[date] | DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        gathered: DataFrame | None = None,
    ) -> None:
        """Rewrite the partitions selected by ``scope`` by applying ``transform`` to their rows.

        ``scope`` is either a collection of dates or a DataFrame, which selects the leaf partitions its rows map to.
        Output rows that belong to other partitions are appended. If ``transform`` only filters and the new rows are
        passed as ``gathered``, already clustered by date (see ``append``), neither side is shuffled.
        """
        self.for_writing()
        if isinstance(scope, DataFrame):
            layout = self._layout_for(scope)
            leaves = self._stored(self._leaves_of(scope, layout))
        else:
            layout = self.layout(scope)
            leaves = self._leaves(scope)
        df = transform(self._rows_in(leaves))
        if gathered is not None:
            # Rows retained from a file stay colocated, so a shuffle is only needed to compact many small files.
            df = (
                self._arranged(df, layout) if any(map(self._is_crowded, leaves)) else df
            )
            df = conform_to_schema(df, self.schema).union(
                conform_to_schema(gathered, self.schema)
            )
        self._commit(df, layout, leaves, gathered is not None)

    def compact(
        self, target_bytes: int, first_day: date | None = None
    ) -> dict[date, tuple[Usage, Usage]]:
        """Compact fragmented dates into files of about ``target_bytes``; return each date's usage before and after.

        Rows are unchanged. Parts smaller than the target are coalesced, until a later write splits the date again.
        """
        if target_bytes < 1:
            raise ValueError("target_bytes must be positive")
        pending_days = [
            day for day in self.for_writing().days() if day >= (first_day or date.min)
        ]
        layout = self.layout()
        before = {}
        after = {}
        batch = {}
        while pending_days:
            day = pending_days.pop()
            usage_by_leaf = {
                leaf: Usage.of(self.folder / leaf)
                for leaf in layout.leaves(self.folder, day)
            }
            usage = Usage.total(usage_by_leaf.values())
            if usage.is_scattered(target_bytes) and (
                day not in after or usage.n_files < after[day].n_files
            ):
                batch |= usage_by_leaf
            before.setdefault(day, usage)
            after[day] = usage
            if batch and (len(batch) >= _LEAF_PARTITIONS_PER_BATCH or not pending_days):
                self._merge_files(batch, target_bytes)
                # Compacted files are smaller than their inputs combined, sometimes enough to need another pass.
                pending_days = pending_days + sorted(set(map(day_of, batch)))
                batch = {}
        return {day: (before[day], after[day]) for day in sorted(before)}

    def _merge_files(
        self, usage_by_leaf: Mapping[str, Usage], target_bytes: int
    ) -> None:
        """Compact the leaf partitions that have too many files, using one task per output file.

        ``usage_by_leaf`` must include every leaf partition of the dates it covers.
        """
        bytes_by_day = Counter()
        for leaf, usage in usage_by_leaf.items():
            bytes_by_day[day_of(leaf)] += usage.n_bytes
        old_layout = self.layout(bytes_by_day)
        new_layout = Layout(
            old_layout.has_parts,
            {
                day: shrink_part_count(
                    old_layout.n_parts(day), bytes_by_day[day], target_bytes
                )
                for day in bytes_by_day
            },
        )
        target_counts = compute_target_file_counts(
            usage_by_leaf, new_layout, target_bytes
        )
        fragmented = {
            leaf
            for leaf, usage in usage_by_leaf.items()
            if usage.n_files > target_counts.get(leaf, 0)
        }

        leaves = sorted(set(map(new_layout.successor, fragmented)))
        *task_offsets, n_tasks = accumulate(
            (target_counts[leaf] for leaf in leaves), initial=0
        )
        task_lookup = pa.table(
            {
                "_leaf": leaves,
                "_first": task_offsets,
                "_n_files": [target_counts[leaf] for leaf in leaves],
            }
        )
        df = self._filed(self._load(fragmented), new_layout).withColumn(
            "_leaf", new_layout.leaf_column()
        )
        task_id = (F.col("_first") + F.pmod(F.hash(*self.keys), "_n_files")).cast("int")
        repartitioned_df = df.join(
            F.broadcast(self.spark.createDataFrame(task_lookup)), "_leaf"
        ).repartitionById(n_tasks, task_id)
        staging = self._stage(uuid.uuid4().hex)
        # A scan never splits a file with a single row group, so publishing it also produces a single file.
        writer = staging._writer(
            repartitioned_df.drop(*task_lookup.column_names), "errorifexists"
        )
        writer.option("parquet.block.size", max(2 * target_bytes, 128 << 20)).save(
            staging.path
        )
        self._complete(
            staging,
            new_layout,
            {
                leaf if leaf in target_counts else day_folder(day_of(leaf))
                for leaf in fragmented
            },
        )

    def _summaries_after(
        self, staging: DatePartitionedTable, replaced: set[str]
    ) -> dict[str, DataFrame]:
        """Return the summaries by name, as they will be once the staged rows supersede the ``replaced`` partitions."""
        return {}

    def _summary(self, name: str, schema: StructType) -> DataFrame | None:
        """Read a stored summary, if any. A table populated externally has none until its next write."""
        require_published(self.folder)
        folder = self.folder / _SUMMARIES_DIR / name
        return (
            self.spark.read.schema(schema).parquet(folder.path)
            if folder.exists()
            else None
        )

    def _rows_after(
        self, staging: DatePartitionedTable, replaced: set[str]
    ) -> DataFrame:
        """Return all rows of the table, as they will be once the staged rows supersede the ``replaced`` partitions."""
        affected_days = set(map(day_of, replaced))
        retained = set(map(day_folder, set(self.days()) - affected_days)) | (
            self._leaves(affected_days) - replaced
        )
        return self._rows_in(retained).union(staging.read())

    def _commit(
        self,
        df: DataFrame,
        layout: Layout,
        replaced: Collection[str] = (),
        gathered: bool = False,
    ) -> None:
        """Stage and publish ``df``, overwriting the ``replaced`` leaf partitions and appending to any others."""
        if gathered and (layout.has_parts or not replaced):
            layout = self._with_new_days(df, layout)
        staging = self._staged(df, layout, gathered)
        for name, summary in self._summaries_after(staging, set(replaced)).items():
            summary.write.parquet((staging.folder / _SUMMARIES_DIR / name).path)
        self._complete(*self._fitted(staging, layout, set(replaced)))

    def _with_new_days(self, df: DataFrame, layout: Layout) -> Layout:
        """Choose part counts for the new dates in ``df`` by estimated size, to avoid staging a large date twice."""
        existing_days = set(self.days())
        max_bytes = MAX_DAY_PART_BYTES.of(self.spark)
        row_bytes = _VALUE_BYTES * len(self.schema)
        row_counts = self._filed(df, Layout()).groupBy(DAY).count().collect()
        part_counts = {
            day: grow_part_count(1, n_rows * row_bytes, max_bytes)
            for day, n_rows in row_counts
            if day not in existing_days
        }
        return Layout(
            layout.has_parts or max(part_counts.values(), default=1) > 1,
            {**layout.counts, **part_counts},
        )

    def _fitted(
        self, staging: DatePartitionedTable, staged_layout: Layout, replaced: set[str]
    ) -> tuple[DatePartitionedTable, Layout, set[str]]:
        """Restage a write with existing rows as needed to split oversized dates and compact fragmented partitions."""
        days = staging.days()
        max_bytes = MAX_DAY_PART_BYTES.of(self.spark)
        existing_days = set(days) & set(self.days())
        old_layout = self.layout(existing_days | set(map(day_of, replaced)))
        old_layout = Layout(
            old_layout.has_parts or staged_layout.has_parts,
            {**staged_layout.counts, **old_layout.counts},
        )
        if not existing_days and staging.folder.size() <= max_bytes:
            return staging, old_layout, replaced
        bytes_by_day = Counter(
            {day: (staging.folder / day_folder(day)).size() for day in days}
        )
        bytes_by_day.update(
            {day: (self.folder / day_folder(day)).size() for day in existing_days}
        )
        for leaf in replaced:
            bytes_by_day[day_of(leaf)] -= (self.folder / leaf).size()
        part_counts = {
            day: grow_part_count(old_layout.n_parts(day), bytes_by_day[day], max_bytes)
            for day in days
        }
        split_days = {
            day for day in days if part_counts[day] != old_layout.n_parts(day)
        }
        new_layout = Layout(
            old_layout.has_parts or bool(split_days),
            {**old_layout.counts, **part_counts},
        )

        staged = staging._leaves(days)
        retained = self._leaves(existing_days) - replaced
        mispartitioned = {
            leaf
            for leaf in staged
            if part_counts[day_of(leaf)] != staged_layout.n_parts(day_of(leaf))
        }
        fragmented = set(filter(self._is_crowded, (staged & retained) - mispartitioned))
        if not (mispartitioned or fragmented):
            return staging, new_layout, replaced

        leaves_to_rewrite = fragmented | {
            leaf for leaf in retained if day_of(leaf) in split_days
        }
        new_staging = self._staged(
            staging._rows_in(mispartitioned | fragmented).union(
                self._rows_in(leaves_to_rewrite)
            ),
            new_layout,
        )
        for leaf in staged - mispartitioned - fragmented:
            (staging.folder / leaf).move_to(
                new_staging.folder / new_layout.successor(leaf)
            )
        for name in (staging.folder / _SUMMARIES_DIR).names():
            (staging.folder / _SUMMARIES_DIR / name).move_to(
                new_staging.folder / _SUMMARIES_DIR / name
            )
        staging.folder.remove()
        leaves = {
            new_layout.successor(leaf)
            for leaf in replaced | fragmented
            if day_of(leaf) not in split_days
        }
        return (
            new_staging,
            new_layout,
            leaves | set(map(day_folder, split_days & existing_days)),
        )

    def _is_crowded(self, leaf: str) -> bool:
        """Return whether an existing leaf partition has reached the small-file limit."""
        return Usage.of(self.folder / leaf).is_scattered(
            MAX_DAY_PART_BYTES.of(self.spark) // 4, MAX_SMALL_FILES - 1
        )

    def _complete(
        self, staging: DatePartitionedTable, layout: Layout, replaced: set[str]
    ) -> None:
        """Write the manifest and publish a staged write, replacing the given leaf and repartitioned date partitions."""
        repartitioned_days = {
            folder for folder in replaced if layout.has_parts and "/" not in folder
        }
        adds_parts = layout.has_parts and not self.layout().has_parts
        manifest = {
            "adds_parts": adds_parts,
            "days": sorted(repartitioned_days),
            "leaves": sorted(replaced - repartitioned_days),
        }
        manifest["summaries"] = (self.folder / _SUMMARIES_DIR).names()
        manifest["moved"] = [
            f"{leaf}/{name}"
            for leaf in manifest["leaves"]
            for name in _list_files_except_smallest(staging.folder / leaf)
        ]
        (staging.folder / _COMPLETE).write_text(json.dumps(manifest))
        self._publish(staging)
        # Remove the marker first, so that a crash here can't cause partially deleted staging data to be republished.
        (staging.folder / _COMPLETE).remove()
        staging.folder.remove()

    def _publish(self, staging: DatePartitionedTable) -> None:
        """Publish a fully staged write to the table. This is idempotent, so it can be retried after an interruption.

        Each replaced leaf partition is overwritten with a copy of its smallest staged file; the rest are then moved in.
        """
        manifest = json.loads((staging.folder / _COMPLETE).read_text())
        if manifest["adds_parts"]:
            add_part_level(self.folder)
        repartitioned_days = manifest["days"]
        run_concurrently(
            self.spark,
            [
                partial(self._overwrite, day, staging._load([day]))
                for day in repartitioned_days
            ],
        )

        staged = staging._leaves(
            set(staging.days()) - set(map(day_of, repartitioned_days))
        )
        replaced = set(manifest["leaves"])
        files_to_move = set(manifest.get("moved", ()))
        if replaced & staged and not (staging.folder / _OVERWRITTEN).exists():
            files = {
                f"{leaf}/{name}"
                for leaf in replaced & staged
                for name in (staging.folder / leaf).names()
            }
            self._write(staging._load(files - files_to_move), "overwrite")
            (staging.folder / _OVERWRITTEN).touch()
        for file in files_to_move:
            if (staging.folder / file).exists():
                (staging.folder / file).move_to(self.folder / file)
        self._empty(replaced - staged)
        for leaf in staged - replaced:
            (staging.folder / leaf).move_to(self.folder / leaf)

        for name in (staging.folder / _SUMMARIES_DIR).names():
            source, target = (
                table.folder / _SUMMARIES_DIR / name for table in (staging, self)
            )
            if name in manifest["summaries"]:
                self.spark.read.parquet(source.path).write.parquet(
                    target.path, mode="overwrite"
                )
            else:
                source.move_to(target)
        counts = len(replaced), len(staged - replaced), len(repartitioned_days)
        log.info(
            "Rewrote %d leaves, added to %d and divided %d days anew in %s",
            *counts,
            self.path,
        )

    def _staged(
        self, df: DataFrame, layout: Layout, gathered: bool = False
    ) -> DatePartitionedTable:
        staging = self._stage(uuid.uuid4().hex)
        partitioned_df = (
            self._filed(conform_to_schema(df, self.schema), layout)
            if gathered
            else self._arranged(df, layout)
        )
        staging._write(partitioned_df, "errorifexists")
        return staging

    def _stage(self, write_id: str) -> DatePartitionedTable:
        path = (self.folder / _STAGED / write_id).path
        return DatePartitionedTable(
            self.spark, path, self.schema, time=self.time, options=self._options
        )


class FeatureTable(KeyedTable):
    """The feature table. Every write also updates the per-asset watermarks, so reading them needs no table scan."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, FEATURES_SCHEMA, KEY_COLUMNS)

    def marks(self) -> DataFrame:
        """Return the table's ``high_water_marks``. The result must be evaluated before the next write."""
        watermarks = self._summary("marks", WATERMARKS_SCHEMA)
        return high_water_marks(self.read()) if watermarks is None else watermarks

    def _summaries_after(
        self, staging: DatePartitionedTable, replaced: set[str]
    ) -> dict[str, DataFrame]:
        if not replaced:
            return {"marks": advance_watermarks(self.marks(), staging.read())}

        def read_retained_rows(
            assets: DataFrame, first_ts: Column, last_ts: Column
        ) -> DataFrame:
            return self._rows_in(
                self._spanned_leaves(assets, first_ts, last_ts) - replaced
            )

        start = midnight(self.days()[0])
        return {
            "marks": recompute_watermarks(
                self.marks(),
                self._rows_in(replaced),
                staging.read(),
                read_retained_rows,
                start,
            )
        }


def require_published(table_folder: Folder) -> None:
    """Raise if a write to the table is fully staged but not yet fully published. This check is read-only."""
    if write_ids := _list_unpublished_writes(table_folder):
        raise IncompleteWriteError(
            f"The write {write_ids[0]} to {table_folder.path} is unfinished; wait for it, or rerun its job"
        )


def _list_unpublished_writes(table_folder: Folder) -> list[str]:
    staging_root = table_folder / _STAGED
    write_ids = staging_root.names() if table_folder.is_folder() else []
    fully_staged = (
        write_id
        for write_id in write_ids
        if (staging_root / write_id / _COMPLETE).exists()
    )
    return [
        write_id
        for write_id in fully_staged
        if not (staging_root / write_id / _PUBLISHED).exists()
    ]


def _list_files_except_smallest(leaf: Folder) -> list[str]:
    """List the names of all files in a leaf partition except the smallest."""
    names = leaf.names()
    return (
        sorted(names, key=lambda name: (leaf / name).size())[1:]
        if len(names) > 1
        else []
    )


def _list_date_partitions(folder: Folder) -> list[str]:
    """List a Parquet dataset's date partitions in ascending order, or none if it contains anything else."""
    names = folder.names()
    return names if all(name.startswith(f"{DAY}=") for name in names) else []


def feature_table(spark: SparkSession, path: str) -> FeatureTable:
    """Return the feature table at ``path``, which may not exist yet."""
    return FeatureTable(spark, path)


def read_features(
    spark: SparkSession,
    path: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read feature rows with ``start <= ts < end`` from a feature table or any other Parquet dataset.

    The schema is inferred from the files, so a missing input column is absent rather than filled with nulls.
    A partially published table raises ``IncompleteWriteError``.
    """
    folder, (first_day, last_day) = Folder(spark, path), _to_date_range(start, end)
    require_published(folder)
    partitions = _list_date_partitions(folder) if start or end else []
    partition_paths = [
        f"{folder.path}/{name}"
        for name in partitions
        if first_day <= day_of(name) <= last_day
    ]
    try:
        df = (
            spark.read.option("basePath", path).parquet(*partition_paths)
            if partition_paths
            else spark.read.parquet(path)
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_empty_df(spark, FEATURES_SCHEMA)
    return within(df, "ts", start, end).drop(DAY, PART)


def get_latest_feature_date(spark: SparkSession, path: str) -> date | None:
    """Return the latest UTC date with a feature row. For a feature table, only the newest partitions are scanned."""
    for start in [
        midnight(day_of(name))
        for name in reversed(_list_date_partitions(Folder(spark, path)))
    ] or [None]:
        if (
            latest := read_features(spark, path, start)
            .select(utc_date(F.max("ts")))
            .first()[0]
        ):
            return latest
    return None


def within(
    df: DataFrame, time: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to a half-open time range, also filtering on the date column, if present, for partition pruning."""
    if not (start or end):
        return df
    first_day, last_day = _to_date_range(start, end)
    if start and DAY in df.columns:
        df = df.where(df[DAY] >= first_day)
    if end and DAY in df.columns:
        df = df.where(df[DAY] <= last_day)
    return df.where(in_range(time, start, end))


def _to_date_range(start: datetime | None, end: datetime | None) -> tuple[date, date]:
    """Convert a half-open time range to an inclusive range of UTC dates."""
    first_day = as_utc(start).date() if start else date.min
    return first_day, (as_utc(end) - datetime.resolution).date() if end else date.max


def append_new_rows(df: DataFrame, path: str, key: str) -> None:
    """Append rows to a plain Parquet directory, skipping those whose ``key`` already exists there."""
    spark = df.sparkSession
    if Folder(spark, path).names():
        df = df.join(spark.read.parquet(path), key, "left_anti")
    df.write.mode("append").parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
