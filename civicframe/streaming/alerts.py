"""Judge every sensor temperature as it arrives against the device's own history.

State is kept per device: the instants already judged, by day, and a summary of
the temperatures so far.  Spark stores both with the stream's progress, so a
restart neither loses, doubles nor changes a flag.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from civicframe.operators.columns import where_computed
from civicframe.plans.sensors import DEVICE, Z_FACTOR, Z_THRESHOLD, typed_records
from civicframe.streaming.readings import RAW_SCHEMA

ALERTS = ("device_id string, measured_at timestamp, received_at timestamp, temperature double, n_history bigint, "
          "zscore double, is_anomaly boolean")
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DAY = 86_400_000_000
_MOST_VALUES = 4096


@dataclass
class Spread:
    """Median and median absolute deviation of a growing history, within one percent of its ranks.

    Distinct values are counted.  Beyond some thousand of them, neighbours are
    merged while they hold less than a thousandth of the history together.  Both
    medians are computed again once the history has grown by half a percent, at
    counts that don't depend on how the history arrives.
    """

    values: np.ndarray = field(default_factory=lambda: np.zeros(0))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    count: int = 0
    median: float = 0.0
    deviation: float = 0.0
    judged_until: int = 0
    pending: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def judge(self, temperatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length of the history before each temperature, and its robust z-score; then they join the history."""
        scores = np.full(len(temperatures), np.nan)
        history = self.count + np.arange(len(temperatures))
        at = 0
        while at < len(temperatures):
            if self.count == self.judged_until:
                self._settle()
            to = min(len(temperatures), at + self.judged_until - self.count)
            part = temperatures[at:to]
            if self.count:
                away = part - self.median
                scores[at:to] = Z_FACTOR * away / self.deviation if self.deviation else 0.0
            self.pending = np.append(self.pending, part)
            self.count += to - at
            at = to
        return history, scores

    def _settle(self) -> None:
        """Count the pending values, and compute both medians for the next stretch of the history."""
        values, place = np.unique(np.append(self.values, self.pending), return_inverse=True)
        weights = np.bincount(place, np.append(self.weights, np.ones(len(self.pending))), len(values)).astype(np.int64)
        if len(values) > _MOST_VALUES:
            # Neighbours whose running weight falls into the same two-thousandth become their middle one.
            step = np.cumsum(weights) * 2000 // self.count
            first = np.flatnonzero(np.append(True, step[1:] != step[:-1]))
            middle = (first + np.append(first[1:], len(values))) // 2
            values, weights = values[middle], np.add.reduceat(weights, first)
        self.values, self.weights, self.pending = values, weights, np.zeros(0)
        if self.count:
            self.median = _weighted_median(values, weights)
            away = np.abs(values - self.median)
            order = np.argsort(away, kind="stable")
            self.deviation = _weighted_median(away[order], weights[order])
        self.judged_until = self.count + max(1, self.count // 200)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    upto = np.cumsum(weights)
    low, high = np.searchsorted(upto, [(upto[-1] - 1) // 2, upto[-1] // 2], "right")
    return float(values[low] + values[high]) / 2


class AlertProcessor(StatefulProcessor):
    """Keeps each device's judged instants and temperature history."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getMapState("seen", "day bigint", "instants binary")
        self._spread = handle.getValueState("spread", "arrays array<binary>, count bigint, median double, "
                                                      "deviation double, judged_until bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows)).sort_values(["received_at", "reading_id"], kind="stable")
        new = self._first_arrivals(new.drop_duplicates("instant"))
        if new.empty:
            return
        spread = self._load()
        history, scores = spread.judge(new["temperature"].to_numpy())
        self._save(spread)
        yield pd.DataFrame({
            DEVICE: key[0], "measured_at": new["measured_at"].to_numpy(), "received_at": new["received_at"].to_numpy(),
            "temperature": new["temperature"].to_numpy(), "n_history": history,
            "zscore": scores,
            "is_anomaly": np.abs(scores) >= Z_THRESHOLD})

    def _first_arrivals(self, rows: pd.DataFrame) -> pd.DataFrame:
        """The rows whose instant wasn't judged before; a day's instants are stored together."""
        fresh = np.zeros(len(rows), bool)
        instants = rows["instant"].to_numpy()
        days = instants // _DAY
        for day in np.unique(days).tolist():
            here = np.flatnonzero(days == day)
            seen = np.frombuffer(self._seen.getValue((day,))[0], np.int64) if self._seen.containsKey((day,)) else instants[:0]
            fresh[here] = ~np.isin(instants[here], seen)
            self._seen.updateValue((day,), (np.append(seen, instants[here][fresh[here]]).tobytes(),))
        return rows[fresh]

    def _load(self) -> Spread:
        if not self._spread.exists():
            return Spread()
        (values, weights, pending), *rest = self._spread.get()
        return Spread(np.frombuffer(values), np.frombuffer(weights, np.int64), *rest, np.frombuffer(pending))

    def _save(self, spread: Spread) -> None:
        values, weights, *rest, pending = astuple(spread)
        self._spread.update(([x.tobytes() for x in (values, weights, pending)], *rest))

    def close(self) -> None:
        pass


def judge_temperatures(raw: DataFrame) -> DataFrame:
    """Flag the temperatures of a stream of raw sensor records.

    The first record of a device and instant counts; the history of a temperature
    is what arrived before it, whenever measured.  Records of one batch are taken by
    arrival, then id.  The score is null without a history and 0 if the history
    doesn't vary.
    """
    typed = where_computed(typed_records(raw), F.col("measured_at").isNotNull() & F.col("temperature").isNotNull())
    rows = typed.select(DEVICE, "reading_id", "measured_at", "received_at", "temperature",
                        F.unix_micros("measured_at").alias("instant"))
    judged = rows.groupBy(DEVICE).transformWithStateInPandas(AlertProcessor(), ALERTS, "Append", "None")
    return judged.withColumn("zscore", F.nanvl("zscore", F.lit(None).cast("double")))


def start_alert_stream(spark: SparkSession, landing_dir: str, alerts_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Judge all records that have landed as Parquet files and append the results to ``alerts_dir``.

    Files are taken in the order in which they landed, all at once or some per batch.
    """
    stream = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)  # a started stream keeps the settings of its start
    try:
        return (judge_temperatures(stream.parquet(landing_dir)).writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(alerts_dir))
    finally:
        spark.conf.set(_STATE_STORE, before)
