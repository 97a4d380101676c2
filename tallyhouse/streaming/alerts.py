"""Alert on slots whose last two counts both had discrepancies, handling out-of-order counts."""

import json
import struct
from collections.abc import Iterator, Sequence
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.records import parse_valid_counts
from tallyhouse.reports.counts import filter_located_counts
from tallyhouse.schemas import COUNT_ORDER, ROW_ID, SLOT_KEY
from tallyhouse.sinks.tables import StoredTable
from tallyhouse.streaming.runner import start

_CHANGE_SCHEMA = (
    "almox string, endereco string, item_id string, lote string, last_count timestamp_ntz, "
    "last_dif double, previous_count timestamp_ntz, previous_dif double, is_raised boolean"
)
_CHANGE_COLUMNS = pd.Index([field.split()[0] for field in _CHANGE_SCHEMA.split(",")])
_STATE_SCHEMA = (
    "last_micros bigint, last_file_id bigint, last_row_idx bigint, last_dif double, "
    "previous_micros bigint, previous_file_id bigint, previous_row_idx bigint, previous_dif double"
)
# Null file IDs and row indices sort first.
_NULL_ID_SENTINEL = -(1 << 63)


class _Reading(NamedTuple):
    """A count's quantity difference, ordered by count time, then by file ID and row index."""

    micros: int
    file_id: int
    row_idx: int
    dif: float


_NULL_READING = (None,) * len(_Reading._fields)
_READING_STRUCT_FORMAT = "<qqqd"


def keep_slot_alerts(
    lines: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the open alerts in ``<output>/alerts``, partitioned by the day of their last count.

    Spark's state store holds each slot's two latest readings, the only ones a late row needs to be
    compared with. The state is one fixed-size row per slot, so a micro-batch updates only the slots
    it contains and the partitions whose alerts change.
    """

    def resolve_open_alerts(alerts: DataFrame) -> DataFrame:
        # Existing rows have a null flag, so precedence is new alert > retraction > existing row.
        latest = latest_per_key(alerts, [*SLOT_KEY, "alert_day"], ["is_raised"])
        return latest.where("is_raised IS NOT FALSE").drop("is_raised")

    def process_batch(changes: DataFrame, _: int) -> None:
        table = StoredTable(changes.sparkSession, f"{output}/alerts", "alert_day")
        table.merge(
            changes.withColumn("alert_day", F.to_date("last_count")),
            resolve_open_alerts,
        )

    counts = filter_located_counts(parse_valid_counts(lines)).where(
        "qtd_dif IS NOT NULL"
    )
    row_id_cols = (
        F.coalesce(name, F.lit(_NULL_ID_SENTINEL)).alias(name) for name in ROW_ID
    )
    slot_col = F.to_json(F.array(*SLOT_KEY)).alias("slot")
    counts = counts.select(slot_col, "data_contagem", *row_id_cols, "qtd_dif")
    # Pre-aggregate within each task to shuffle fewer rows for frequently counted slots. Spark
    # converts every column to pandas once per group, so pack slot and reading into one column each.
    changes = (
        counts.mapInPandas(
            lambda batches: map(_get_latest_two_readings, batches),
            "slot string, reading binary",
        )
        .groupBy("slot")
        .applyInPandasWithState(
            _update_slot_state,
            _CHANGE_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return start(changes, process_batch, output, every)


def _update_slot_state(
    key: tuple[str], arriving: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new readings into a slot's state and emit any raised or retracted alerts."""
    stored_readings = batched(state.get if state.exists else (), len(_NULL_READING))
    readings = [
        _Reading(*fields) for fields in stored_readings if fields != _NULL_READING
    ]
    old_alert = _build_alert(readings)
    for counts in arriving:
        fields = struct.iter_unpack(
            _READING_STRUCT_FORMAT, b"".join(counts["reading"].tolist())
        )
        new_readings = map(_Reading._make, fields)
        readings_by_time = {
            reading.micros: reading for reading in sorted([*readings, *new_readings])
        }
        readings = sorted(readings_by_time.values(), reverse=True)[:2]
    state.update(tuple(chain.from_iterable([*readings, _NULL_READING][:2])))
    new_alert = _build_alert(readings)
    if new_alert != old_alert:
        slot = json.loads(*key)
        changes = ((old_alert, False), (new_alert, True))
        rows = [(*slot, *alert, is_raised) for alert, is_raised in changes if alert]
        yield pd.DataFrame(rows, columns=_CHANGE_COLUMNS)


def _get_latest_two_readings(counts: pd.DataFrame) -> pd.DataFrame:
    """Return the binary-packed readings for each slot's two latest distinct timestamps."""
    latest = (
        counts.sort_values(list(COUNT_ORDER))
        .drop_duplicates(["slot", "data_contagem"], keep="last")
        .groupby("slot", sort=False)
        .tail(2)
    )
    micros = latest["data_contagem"].to_numpy("datetime64[us]").view(np.int64).tolist()
    readings = zip(micros, *(latest[name].tolist() for name in (*ROW_ID, "qtd_dif")))
    packed = [struct.pack(_READING_STRUCT_FORMAT, *reading) for reading in readings]
    return pd.DataFrame({"slot": latest["slot"], "reading": packed}, dtype=object)


def _build_alert(readings: Sequence[_Reading]) -> tuple | None:
    """Return the timestamps and differences of a slot's two readings, latest first.

    Return None if either reading is missing or has no discrepancy.
    """
    if len(readings) < 2 or any(reading.dif == 0 for reading in readings):
        return None
    last, previous = (
        (np.datetime64(reading.micros, "us"), reading.dif) for reading in readings
    )
    return (*last, *previous)
