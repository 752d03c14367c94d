"""Streaming jobs for lead activity: user edit sessions and idle lead alerts."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    size,
)

from leadmill.functions.literals import or_zero
from leadmill.operators.skew import lookup_join
from leadmill.operators.union import union_all
from leadmill.plans.extraction.documents import VERSION_KEY
from leadmill.plans.upsert import upsert
from leadmill.settings import ENTITY_KEY
from leadmill.sources.warehouse import Warehouse
from leadmill.streaming.runner import MicroBatch, StreamJob
from leadmill.streaming.state import track_inactivity_gaps

SESSION_GAP_SECONDS = 1_800
IDLE_SECONDS = 7 * 86_400
# The stored tables are partitioned into periods of this length.
PERIOD_SECONDS = 28 * 86_400

_USER_KEY = ["source", "user_id"]
_SLOT_KEY = [*_USER_KEY, "slot"]
_ALERT_KEY = [*ENTITY_KEY, "idle_since"]
_DETAIL_COLUMNS = ("responsible_user_id", "status_id")


class EditSessions:
    """Maintains a table of user edit sessions, which late edits can extend or merge.

    Spark's session windows require a watermark, which would drop late edits. Instead, time is
    bucketed into slots the length of the session gap, so a user's edits within a slot always share
    a session. The state store aggregates edits by slot and lead, and slots are then merged into
    sessions. The number of slots is bounded by elapsed time, even for a very active shared login.
    Each batch reads only the partitions that its sessions fall in.
    """

    def __init__(self, warehouse: Warehouse, gap_seconds: int = SESSION_GAP_SECONDS):
        self.gap = gap_seconds
        self.sessions = warehouse.partitioned(
            "edit_sessions", _period_index(col("started_at"))
        )
        self._slots = warehouse.partitioned(
            "edit_slots", _period_index(col("slot") * gap_seconds)
        )

    def changes(self, docs: DataFrame) -> DataFrame:
        """Return an update-mode stream of running edit aggregates per user, slot and lead."""
        slot = self._slot("updated_at").alias("slot")
        return (
            docs.where(col("updated_by") != 0)
            .groupBy("source", col("updated_by").alias("user_id"), slot, "id")
            .agg(
                F.min("updated_at").alias("started_at"),
                F.max("updated_at").alias("ended_at"),
                size(collect_set("updated_at")).alias("edits"),
            )
        )

    def add(self, batch: MicroBatch) -> None:
        upsert(self._slots, batch.rows, [*_SLOT_KEY, "id"], batch=batch.number)
        bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
            "ended_at"
        )
        intervals_df = batch.rows.groupBy(*_SLOT_KEY).agg(*bounds)
        max_duration = self.sessions.note().get("longest", 0)
        if self.sessions.exists():
            intervals_df = union_all(
                [intervals_df, self._sessions_around(batch.rows, max_duration)]
            )

        affected_df = batch.store(self._touched_spans(intervals_df))
        covered_slots = explode(
            sequence(self._slot("started_at"), self._slot("ended_at"))
        )
        slots_df = affected_df.select(
            *_USER_KEY, "session", covered_slots.alias("slot")
        ).distinct()
        stored_slots_df = self._slots.read_parts(self._slots.parts_of(slots_df))
        sessions_df = batch.store(
            lookup_join(stored_slots_df, slots_df, _SLOT_KEY, spread_by=["id"])
            .where(col("session").isNotNull())
            .groupBy(*_USER_KEY, "session")
            .agg(
                *bounds,
                F.sum("edits").alias("edits"),
                count_distinct("id").alias("leads"),
            )
            .drop("session")
        )
        (batch_max_duration,) = sessions_df.agg(
            F.max(col("ended_at") - col("started_at"))
        ).first()
        metadata = {
            "batch": batch.number,
            "longest": max(max_duration, batch_max_duration or 0),
        }
        superseded_df = affected_df.where(col("slot").isNull())
        upsert(
            self.sessions,
            sessions_df,
            [*_USER_KEY, "started_at"],
            superseded_df,
            **metadata,
        )

    def _slot(self, time_column: str) -> Column:
        return floor(col(time_column) / self.gap)

    def _sessions_around(self, slots_df: DataFrame, max_duration: int) -> DataFrame:
        """Read the stored sessions that start close enough to the slots to merge with them."""
        margins = max_duration + self.gap, 2 * self.gap
        lookback, lookahead = (ceil(seconds / PERIOD_SECONDS) for seconds in margins)
        periods = {int(period) for period in self._slots.parts_of(slots_df)}
        partitions = {
            str(period + offset)
            for period in periods
            for offset in range(-lookback, lookahead + 1)
        }
        return self.sessions.read_parts(partitions).drop("edits", "leads")

    def _touched_spans(self, intervals_df: DataFrame) -> DataFrame:
        """Sessionize overlapping or nearby intervals, keeping the sessions with an updated slot."""
        user_window = Window.partitionBy(*_USER_KEY).orderBy("started_at", "slot")
        prev_max_end = F.max("ended_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        has_updated_slot = (
            count("slot").over(Window.partitionBy(*_USER_KEY, "session")) > 0
        )
        return (
            intervals_df.withColumn(
                "is_start", col("started_at") - prev_max_end > self.gap
            )
            .withColumn("session", count_if("is_start").over(user_window))
            .withColumn("is_touched", has_updated_slot)
            .where("is_touched")
        )


class IdleAlerts:
    """Maintains a table of alerts for open leads that were inactive for too long.

    The state store tracks each lead's inactivity gaps. Gaps that follow an open version are stored,
    and are marked `raised` once they exceed the limit. The event-time clock is the maximum
    `updated_at` seen so far, and is saved in each commit's metadata. A batch rewrites the
    partitions of its own gaps, plus those with gaps that timed out as the clock advanced.
    """

    def __init__(self, warehouse: Warehouse, limit: int = IDLE_SECONDS):
        self.limit = limit
        self._pauses = warehouse.partitioned(
            "idle_alerts", _period_index(col("idle_since"))
        )

    def changes(self, docs: DataFrame) -> DataFrame:
        is_open = (or_zero("closed_at") == 0).alias("is_open")
        versions_df = docs.select(*VERSION_KEY, "doc_id", *_DETAIL_COLUMNS, is_open)
        gaps_df = track_inactivity_gaps(
            versions_df, ENTITY_KEY, "updated_at", "doc_id", self.limit
        )
        return gaps_df.withColumnRenamed("updated_at", "idle_since")

    def add(self, batch: MicroBatch) -> None:
        idle_since = col("idle_since")
        output_cols = [*_ALERT_KEY, *_DETAIL_COLUMNS, "resumed_at"]
        prev_clock = self._pauses.note().get("clock")
        (current_clock,) = batch.rows.agg(
            greatest(F.max(idle_since), lit(prev_clock))
        ).first()
        cutoff = lit(current_clock).cast("bigint") - self.limit
        gaps_df = batch.rows.where("stands and is_open").select(*output_cols)
        if prev_clock is not None and current_clock > prev_clock:
            first_period, last_period = (
                (clock - self.limit) // PERIOD_SECONDS
                for clock in (prev_clock, current_clock)
            )
            partitions = [
                name
                for name in self._pauses.part_names()
                if first_period <= int(name) <= last_period
            ]
            timed_out_df = self._pauses.read_parts(partitions).where(
                ~col("raised") & (idle_since < cutoff)
            )
            gaps_df = gaps_df.union(
                timed_out_df.join(batch.rows, _ALERT_KEY, "left_anti").select(
                    *output_cols
                )
            )
        flagged_df = gaps_df.withColumn("raised", idle_since < cutoff)
        upsert(
            self._pauses,
            flagged_df,
            _ALERT_KEY,
            batch.rows,
            batch=batch.number,
            clock=current_clock,
        )

    def alerts(self) -> DataFrame:
        return self._pauses.read().where("raised").drop("raised")


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's lead edits as documents arrive."""
    job = StreamJob(spark, "edit_sessions", data_dir, warehouse_dir)
    tracker = EditSessions(job.warehouse)
    job.catch_up(
        tracker.changes(job.read("lead_docs", *VERSION_KEY, "updated_by")), tracker.add
    )
    return tracker.sessions.read()


def stream_idle_lead_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag open leads that are inactive for a week, and resolve the alert when activity resumes."""
    job = StreamJob(spark, "idle_lead_alerts", data_dir, warehouse_dir)
    tracker = IdleAlerts(job.warehouse)
    docs = job.read("lead_docs", *VERSION_KEY, "doc_id", "closed_at", *_DETAIL_COLUMNS)
    job.catch_up(tracker.changes(docs), tracker.add)
    return tracker.alerts()


def _period_index(epoch: Column) -> Column:
    return floor(epoch / PERIOD_SECONDS)
