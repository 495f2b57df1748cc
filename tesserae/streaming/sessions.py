"""Activity sessions kept as state: a run reads new files only and corrects the sessions they touch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tesserae.plans.music.activity import SESSION_GAP_MS
from tesserae.plans.music.common import is_play, user_id
from tesserae.session import ship_by_value
from tesserae.streaming.common import DEFAULT_WATERMARK, batch_folder, read_day_files, run_available, with_event_time

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_COLUMNS = ("start_ms", "end_ms", "events", "plays")
_STATE = ", ".join(f"{name} array<bigint>" for name in _COLUMNS)
_CHANGES = "user_id int, " + ", ".join(f"{name} bigint" for name in _COLUMNS)


def merge_sessions(parts: np.ndarray, gap_ms: int) -> np.ndarray:
    """Join sessions and single events, rows of (start, end, events, plays), that lie within the gap."""
    parts = parts[np.argsort(parts[:, 0], kind="stable")]
    reached = np.maximum.accumulate(parts[:, 1])
    first = np.flatnonzero(np.concatenate([[True], parts[1:, 0] - reached[:-1] > gap_ms]))
    return np.column_stack([parts[first, 0], np.maximum.reduceat(parts[:, 1], first),
                            np.add.reduceat(parts[:, 2], first), np.add.reduceat(parts[:, 3], first)])


class SessionTracker(StatefulProcessor):
    """Keeps the sessions of a user that late events may still change.

    Emits every session that changed. One that became part of another is emitted with no
    events. A timer drops sessions once the watermark has passed them by the gap.
    """

    def __init__(self, gap_ms: int):
        self.gap_ms = gap_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.recent = handle.getValueState("recent", _STATE)

    def _load(self) -> np.ndarray:
        if not self.recent.exists():
            return np.zeros((0, 4), np.int64)
        return np.column_stack([np.asarray(column, np.int64) for column in self.recent.get()])

    def _store(self, sessions: np.ndarray, watermark: int) -> None:
        sessions = sessions[sessions[:, 1] + self.gap_ms >= watermark]
        if len(sessions):
            self.recent.update(tuple(column.tolist() for column in sessions.T))
            self.handle.registerTimer(int(sessions[:, 1].max()) + self.gap_ms + 1)
        else:
            self.recent.clear()

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = self._load()
        sessions = before
        for batch in rows:
            ts = batch["ts"].to_numpy(np.int64)
            events = np.column_stack([ts, ts, np.ones_like(ts), batch["is_play"].to_numpy(np.int64)])
            sessions = merge_sessions(np.concatenate([sessions, events]), self.gap_ms)
        known = {tuple(row) for row in before.tolist()}
        changed = [row for row in sessions.tolist() if tuple(row) not in known]
        gone = np.setdiff1d(before[:, 0], sessions[:, 0])
        changed += [[start, start, 0, 0] for start in gone.tolist()]
        self._store(sessions, timerValues.getCurrentWatermarkInMs())
        yield pd.DataFrame([(key[0], *row) for row in changed], columns=["user_id", *_COLUMNS])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._store(self._load(), timerValues.getCurrentWatermarkInMs())
        yield pd.DataFrame(columns=["user_id", *_COLUMNS])

    def close(self) -> None:
        pass


def stream_activity_sessions(spark: SparkSession, landing: str, out: str, checkpoint: str,
                             watermark: str = DEFAULT_WATERMARK, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each user's events, a new one after more than ``gap_ms`` without an event.

    Each run reads the files that landed since the last one. Recent sessions are state;
    late events extend them, join two of them or open new ones. Every batch writes the
    changed sessions to a folder of its own, and the last version of each counts.
    """
    ship_by_value(__name__)
    known = read_day_files(spark, landing).withColumn("user_id", user_id()).where(F.col("user_id").isNotNull())
    events = with_event_time(known, watermark).select(
        "sessionId", "itemInSession", "event_time", "user_id", "ts", is_play().alias("is_play"))
    unique = events.dropDuplicatesWithinWatermark(["sessionId", "itemInSession"])
    changes = (unique.select("user_id", "ts", "is_play").groupBy("user_id")
               .transformWithStateInPandas(SessionTracker(gap_ms), _CHANGES, "Append", "EventTime"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out, batch_id))

    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        run_available(changes.writeStream.foreachBatch(write_changes), checkpoint)
    finally:
        spark.conf.set(_PROVIDER, before)
    last = (spark.read.schema(_CHANGES + ", batch bigint").parquet(out).groupBy("user_id", "start_ms")
            .agg(F.max_by(F.struct("end_ms", "events", "plays"), "batch").alias("last")))
    return last.where("last.events > 0").select(
        "user_id", F.timestamp_millis("start_ms").alias("session_start"),
        F.timestamp_millis("last.end_ms").alias("session_end"), "last.events", "last.plays")
