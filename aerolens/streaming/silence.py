"""Alerts for cities that fall silent, raised while they are silent.

A stateful operator keeps a few report times for each city and sets a timer
for the moment at which the silence would be long enough. Event time drives
the timers, so the alert of a silent city goes out as soon as the other
cities' reports move the watermark past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from aerolens.functions.clock import MICROS_PER_SECOND

ALERT, ALL_CLEAR = "alert", "all_clear"
EVENTS = "city string, silent_since timestamp, event string, at timestamp"
# Timers and several values for each key need this state store.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"


def _first_and_last(limit_us: int):
    """Of each city's reports within one span as long as the silence limit,
    keep the first and the last: the others neither start nor end a silence.
    This runs before the shuffle, so a busy city sends few rows."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            micros = rows["at_us"]
            ends = rows.groupby([rows["city"], micros // limit_us], sort=False)["at_us"].agg(["min", "max"])
            cities = ends.index.get_level_values(0)
            both = pd.DataFrame({"city": cities.append(cities), "at_us": pd.concat([ends["min"], ends["max"]]).to_numpy()})
            yield both.drop_duplicates()

    return reduce


def settler(limit_us: int):
    """The rule by which silences are found, as ``settle(times, alerted,
    watermark_us)``. It and the operator below are local functions, so that
    they travel to the workers by value."""

    def settle(times: list[int], alerted: bool, watermark_us: int):
        """What is certain about a city once all reports up to the watermark
        are in. ``times`` are sorted report times; ``alerted`` tells whether
        the first has an alert. Returns the times still needed, whether their
        first has an alert, and the events as (silent since, kind, at)."""
        events = []
        while times:
            since, back = times[0], times[1] if len(times) > 1 else None
            if not alerted and back is not None and back - since <= limit_us:
                times = times[1:]
                continue
            if not alerted and since + limit_us <= watermark_us:
                events.append((since, "alert", since + limit_us))
                alerted = True
            if not alerted or back is None or back > watermark_us:
                break
            events.append((since, "all_clear", back))
            times, alerted = times[1:], False
        return times, alerted, events

    return settle


def _watcher(limit_us: int) -> StatefulProcessor:
    settle = settler(limit_us)

    class Watcher(StatefulProcessor):
        def init(self, handle) -> None:
            self.handle = handle
            self.reports = handle.getValueState("reports", "times array<long>, alerted boolean")

        def _advance(self, key, new: set[int], watermark_ms: int):
            times, alerted = self.reports.get() if self.reports.exists() else ([], False)
            # The watermark is behind the epoch until the first batch has ended.
            watermark = max(watermark_ms, 0) * 1000 + 999
            times = list(times)
            if alerted or times:
                new = {t for t in new if t > times[0]}
            times, alerted, events = settle(sorted({*times, *new}), alerted, watermark)
            self.reports.update((times, alerted))
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            if times and not (alerted and len(times) == 1):
                due = times[1] if alerted else times[0] + limit_us
                self.handle.registerTimer(max(due // 1000 - 1, 1))
            if events:
                yield pd.DataFrame({
                    "city": key[0],
                    "silent_since": pd.to_datetime([e[0] for e in events], unit="us", utc=True),
                    "event": [e[1] for e in events],
                    "at": pd.to_datetime([e[2] for e in events], unit="us", utc=True),
                })

        def handleInputRows(self, key, rows, timerValues):
            new = set()
            for batch in rows:
                new.update(batch["at_us"].tolist())
            yield from self._advance(key, new, timerValues.getCurrentWatermarkInMs())

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            yield from self._advance(key, set(), timerValues.getCurrentWatermarkInMs())

        def close(self) -> None:
            pass

    return Watcher()


def silence_events(reports: DataFrame, limit_hours: float, delay_minutes: int) -> DataFrame:
    """Alerts and all-clears of a stream of reports (``key``, ``ingest_ts``)."""
    limit_us = int(limit_hours * 3600 * MICROS_PER_SECOND)
    times = reports.select(F.col("key").alias("city"), F.unix_micros("ingest_ts").alias("at_us"))
    ends = times.mapInPandas(_first_and_last(limit_us), "city string, at_us long")
    return (
        ends.withColumn("at", F.timestamp_micros("at_us"))
        .withWatermark("at", f"{delay_minutes} minutes")
        .groupBy("city")
        .transformWithStateInPandas(_watcher(limit_us), EVENTS, "append", "eventTime")
    )
