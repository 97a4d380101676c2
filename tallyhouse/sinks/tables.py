"""Crash-safe output tables at fixed paths.

Data is stored as a plain Spark table in ``<table>/current``, which any tool can read. It may be
partitioned by a date column, so Spark can read or overwrite one day without touching the others.

Overwriting in place would delete the old rows before the new ones are durable, and fails if the job
is still reading them. Each change is therefore staged in a draft folder and recorded in a small
versioned commit file before Spark overwrites ``current`` from the draft. If the job fails in
between, ``read`` serves the changed rows from the draft, and the next write completes the change.
"""

import dataclasses
import json
import uuid
from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.cluster import cached, folder_name, run_concurrently
from tallyhouse.errors import (
    ConcurrentWriteError,
    EmptyOutputError,
    TallyhouseError,
    UnreadableTableError,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sinks.encodings import reader_for, writer_for
from tallyhouse.sinks.storage import Storage

# None selects rows with a null date.
Days = Collection[date | None]

_STREAM_BATCH = "stream_batch"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclasses.dataclass(frozen=True)
class _Commit:
    """Table state at one version. ``schema`` is None during an initial load or rebuild.

    ``draft`` points to a staged change that may not be in ``current`` yet. It either replaces the
    whole table, or overwrites the partitions in ``filled`` and truncates those in ``emptied``.
    """

    version: int = 0
    batch_id: int = -1
    schema: dict | None = None
    encoding: str = "parquet"
    partitioning: list[str] = dataclasses.field(default_factory=list)
    draft: str | None = None
    filled: list[str] | None = None
    emptied: list[str] = dataclasses.field(default_factory=list)


class StoredTable:
    """A single-writer table at a fixed path.

    Parquet tables are partitioned by ``day_column``, if given. CSV tables are unpartitioned and
    keep all columns in each file, as spreadsheet users expect, so any change is a full rewrite.
    Reading a table that has never been written returns ``initial_rows``, if given.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_column: str | None = None,
        initial_rows: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = folder_name(path)
        self.location = f"{self.path}/current"
        self._initial_rows = initial_rows
        self._storage = Storage(spark, self.path)
        if self._storage.is_file():
            raise UnreadableTableError(f"{self.path} is a plain file, not a table")
        self._state = self._last_commit()
        partition_col = next(
            (name for name in self._state.partitioning if name != _STREAM_BATCH), None
        )
        if day_column and partition_col not in (None, day_column):
            raise ValueError(
                f"{self.path} is partitioned by {partition_col}, not by {day_column}"
            )
        self.day_column = day_column or partition_col

    @property
    def encoding(self) -> str:
        """The file format: ``parquet`` or ``csv``."""
        return self._state.encoding

    def exists(self) -> bool:
        """Return whether the table has committed data or initial rows to read."""
        return self._state.schema is not None or self._initial_rows is not None

    def has_batch(self, batch_id: int) -> bool:
        """Apply any pending change and return whether ``batch_id`` is the last committed batch."""
        if batch_id < self._state.batch_id:
            raise TallyhouseError(
                f"{self.path} is ahead of the stream, whose checkpoint was reset"
            )
        self._apply_draft()
        return batch_id == self._state.batch_id

    def days(self) -> set[date | None]:
        """Return the distinct dates in the table."""
        if not self._is_partitioned() or self._state.draft:
            return self.days_of(self.read()) if self.exists() else set()
        partition_values = (name.partition("=")[2] for name in self._partitions())
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in partition_values
        }

    def days_of(self, rows: DataFrame) -> set[date | None]:
        """Return the distinct dates in ``rows``."""
        return {day for (day,) in rows.select(self.day_column).distinct().collect()}

    def read(self, days: Days | None = None, batch_id: int | None = None) -> DataFrame:
        """Read all rows, the given days or one appended batch; valid only until the next write."""
        state = self._state
        if not self.exists():
            raise UnreadableTableError(f"nothing has been written to {self.path}")
        if state.schema is None:
            df = self._initial_rows
        elif state.draft is None:
            df = self._scan_current(days, batch_id)
        elif state.filled is None:
            df = self._scan_draft(state.draft, state.schema)
        else:
            df = union_by_name(
                self._scan_current(days), self._scan_draft(state.draft, state.schema)
            )
        return df if days is None else df.filter(self._is_among(days))

    def replace(
        self,
        rows: DataFrame,
        *,
        encoding: str | None = None,
        allow_empty: bool = True,
        batch_id: int | None = None,
    ) -> Self:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself.

        The file format is unchanged unless ``encoding`` is given.
        """
        self._apply_draft()
        if not allow_empty and rows.isEmpty():
            raise EmptyOutputError(
                f"refusing to replace {self.path} with an empty result"
            )
        if self._state.schema is None:
            return self.rebuild(rows, encoding=encoding, batch_id=batch_id)
        draft, rows = self._write_draft(rows)
        return self._change(
            draft, **self._layout_for(rows, encoding), batch_id=batch_id
        )

    def rebuild(
        self,
        rows: DataFrame,
        *,
        encoding: str | None = None,
        batch_id: int | None = None,
    ) -> Self:
        """Overwrite the table without staging. A failure leaves it unavailable until a rerun."""
        self._claim()
        layout = self._layout_for(rows, encoding)
        self._overwrite(rows, dataclasses.replace(self._state, **layout), "static")
        return self._commit(**layout, batch_id=batch_id)

    def append(self, rows: DataFrame, batch_id: int) -> Self:
        """Append a micro-batch in its own partitions, skipping it if already committed."""
        if self.has_batch(batch_id):
            return self
        if self._state.schema is None:
            self._claim()
        layout = {
            "schema": rows.schema.jsonValue(),
            "partitioning": [name for name in (self.day_column, _STREAM_BATCH) if name],
        }
        batch_df = rows.withColumn(_STREAM_BATCH, F.lit(batch_id))
        self._overwrite(batch_df, dataclasses.replace(self._state, **layout), "dynamic")
        return self._commit(**layout, batch_id=batch_id)

    def replace_days(
        self, rows: DataFrame, days: Days | None = None, batch_id: int | None = None
    ) -> Self:
        """Overwrite the dates present in ``rows``, or the superset given in ``days``."""
        self._apply_draft()
        if not self.exists():
            return self.replace(rows, batch_id=batch_id)
        if not self._is_partitioned():
            is_replaced = self._is_among(self.days_of(rows) if days is None else days)
            retained_df = self.read().filter(~is_replaced.eqNullSafe(True))
            return self.replace(union_by_name(retained_df, rows), batch_id=batch_id)
        draft, rows = self._write_draft(union_by_name(self.read(days=()), rows))
        incoming_days = self.days_of(rows)
        # Dynamic overwrite replaces only leaf partitions, so truncate a day's other batches first.
        is_batch_partitioned = _STREAM_BATCH in self._state.partitioning
        days_to_truncate = (
            {*(days or ()), *incoming_days}
            if is_batch_partitioned
            else set(days or ()) - incoming_days
        )
        return self._change(
            draft,
            schema=rows.schema.jsonValue(),
            filled=sorted(map(self._partition, incoming_days)),
            emptied=sorted(map(self._partition, days_to_truncate & self.days())),
            batch_id=batch_id,
        )

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> Self:
        """Merge ``rows`` into the table, rewriting the affected dates.

        ``merge_fn`` takes the union of those dates' existing and new rows and returns rows to keep.
        """
        if not self.exists():
            return self.replace(merge_fn(rows))
        with cached(rows):
            days = self.days_of(rows)
            return (
                self.replace_days(merge_fn(union_by_name(self.read(days), rows)), days)
                if days
                else self
            )

    def drop_days(self, days: Days) -> Self:
        """Delete all rows for the given dates."""
        return self.replace_days(self.read(days=()), days)

    def _last_commit(self) -> _Commit:
        commit_file = self._storage.last_name("_commits/*.json")
        try:
            fields = (
                json.loads(self._storage.read_text(f"_commits/{commit_file}"))
                if commit_file
                else {}
            )
            return _Commit(**fields)
        except (OSError, ValueError, TypeError) as error:
            raise UnreadableTableError(
                f"{self.path}/_commits/{commit_file} is damaged"
            ) from error

    def _commit(self, batch_id: int | None = None, **changes) -> Self:
        state = dataclasses.replace(
            self._state,
            version=self._state.version + 1,
            batch_id=self._state.batch_id if batch_id is None else batch_id,
            **{"draft": None, "filled": None, "emptied": []} | changes,
        )
        commit_json = json.dumps(dataclasses.asdict(state))
        if not self._storage.create(f"_commits/{state.version:012d}.json", commit_json):
            raise ConcurrentWriteError(
                f"{self.path} was changed by another job; run again"
            )
        self._state = state
        return self

    def _claim(self) -> None:
        """Mark ``current`` as being written; refuse an existing folder that has no commit log."""
        if not self._state.version and self._storage.exists("current"):
            if self._last_commit().version:
                raise ConcurrentWriteError(
                    f"{self.path} was made by another job; run again"
                )
            raise TallyhouseError(f"{self.location} exists, and belongs to no table")
        self._commit(schema=None)

    def _layout_for(self, rows: DataFrame, encoding: str | None) -> dict:
        encoding = encoding or self.encoding
        day_cols = (
            [self.day_column] if self.day_column and encoding == "parquet" else []
        )
        batch_cols = [
            name for name in self._state.partitioning if name == _STREAM_BATCH
        ]
        schema = rows.schema.jsonValue()
        return {
            "schema": schema,
            "encoding": encoding,
            "partitioning": day_cols + batch_cols,
        }

    def _write_draft(self, rows: DataFrame) -> tuple[str, DataFrame]:
        draft = f"_drafts/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{draft}")
        return draft, self._scan_draft(draft, rows.schema.jsonValue())

    def _change(self, draft: str, **changes) -> Self:
        self._commit(draft=draft, **changes)
        self._apply_draft()
        Storage(self.spark, f"{self.path}/{draft}").remove()
        return self

    def _apply_draft(self) -> None:
        """Apply the last commit's staged change to ``current``. This is idempotent."""
        state = self._state
        if state.draft is None:
            return
        staged_df = self._scan_draft(state.draft, state.schema)
        run_concurrently(
            self.spark, *(partial(self._empty, name) for name in state.emptied)
        )
        self._overwrite(
            staged_df, state, "static" if state.filled is None else "dynamic"
        )
        self._commit()

    def _overwrite(self, rows: DataFrame, layout: _Commit, overwrite_mode: str) -> None:
        if _STREAM_BATCH in layout.partitioning and _STREAM_BATCH not in rows.columns:
            rows = rows.withColumn(_STREAM_BATCH, F.lit(layout.batch_id))
        if self.day_column in layout.partitioning:
            # Rebalancing splits skewed date partitions, but needs AQE, which stateful streams disable.
            aqe_enabled = (
                rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            repartition_fn = (
                partial(rows.hint, "rebalance") if aqe_enabled else rows.repartition
            )
            rows = repartition_fn(self.day_column)
        writer = writer_for(rows, layout.encoding).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.save(
            self.location, mode="overwrite", partitionBy=layout.partitioning or None
        )

    def _empty(self, partition: str) -> None:
        """Truncate one partition, which a dynamic partition overwrite can't do."""
        empty_df = self.spark.range(0).withColumn(_STREAM_BATCH, F.lit(0))
        empty_df.write.parquet(
            f"{self.location}/{partition}", "overwrite", partitionBy=_STREAM_BATCH
        )

    def _is_partitioned(self) -> bool:
        return (
            self._state.schema is not None
            and self.day_column in self._state.partitioning
        )

    def _partition(self, day: date | None) -> str:
        return f"{self.day_column}={day or _NULL_PARTITION}"

    def _partitions(self) -> set[str]:
        """Return the folder names of the non-empty date partitions."""
        pattern = f"current/{self.day_column}=*"
        if _STREAM_BATCH in self._state.partitioning:
            return set(self._storage.parent_names(f"{pattern}/{_STREAM_BATCH}=*"))
        # Only truncated partitions have their own _SUCCESS marker.
        truncated_partitions = self._storage.parent_names(f"{pattern}/_SUCCESS")
        return set(self._storage.names(pattern)).difference(truncated_partitions)

    def _scan_current(
        self, days: Days | None, batch_id: int | None = None
    ) -> DataFrame:
        state, paths = self._state, [self.location]
        if self._is_partitioned() and (days is not None or state.draft):
            partitions = self._partitions().difference(
                state.filled or (), state.emptied
            )
            partitions = (
                partitions
                if days is None
                else partitions.intersection(map(self._partition, days))
            )
            paths = [f"{self.location}/{name}" for name in sorted(partitions)]
        schema = StructType.fromJson(state.schema)
        columns = schema.fieldNames()
        reader = reader_for(self.spark, state.encoding).option(
            "basePath", self.location
        )
        if _STREAM_BATCH not in state.partitioning:
            return reader.schema(schema).load(paths).select(*columns)
        df = reader.schema(schema.add(_STREAM_BATCH, "long")).load(paths)
        batch_filter = (
            df[_STREAM_BATCH] <= state.batch_id
            if batch_id is None
            else df[_STREAM_BATCH] == batch_id
        )
        return df.filter(batch_filter).select(*columns)

    def _scan_draft(self, draft: str, schema: dict) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(
            f"{self.path}/{draft}"
        )

    def _is_among(self, days: Days) -> Column:
        # Build one SQL expression so that hundreds of dates need only a single JVM call.
        date_literals = ", ".join(f"DATE '{day}'" for day in days if day is not None)
        predicate = (
            f"{self.day_column} IN ({date_literals})" if date_literals else "false"
        )
        return F.expr(
            f"{predicate} OR {self.day_column} IS NULL" if None in days else predicate
        )


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    return StoredTable(rows.sparkSession, path).replace(rows).read()
