"""Sessionization of device traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebreaker.streaming.job import NO_DATA_BATCHES_KEY, RunOptions
from ratebreaker.streaming.windowed import WindowedJob

_MERGE_LOCAL_SESSIONS_KEY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


class DeviceSessions(WindowedJob):
    """Groups each device's messages into session windows, using the state TTL as the gap duration.

    Once event time is more than the TTL past a session's last message, the session is
    emitted and evicted from state.
    """

    output_mode = "append"

    def closed_sessions(self) -> DataFrame:
        """Return the sessions that have ended."""
        return self.changelog.read().drop("batch_id")

    def open_sessions(self) -> DataFrame:
        """Read the sessions that are still open from the checkpointed state."""
        state_df = self.spark.read.format("statestore").load(self.checkpoint)
        return self._judged(
            state_df.select(
                "value.device_token",
                F.col("value.min").alias("first_seen"),
                F.col("value.max").alias("last_seen"),
                F.col("value.count").alias("messages"),
            )
        )

    def result(self) -> DataFrame:
        """Return all closed and open sessions of a stopped job."""
        return self.closed_sessions().unionByName(self.open_sessions())

    def _judged(self, sessions_df: DataFrame) -> DataFrame:
        exceeds_threshold = F.col("messages") > self.limits.device_threshold
        return sessions_df.withColumn("is_over_threshold", exceeds_threshold)

    def _grace_seconds(self) -> int:
        # A message exactly at the end of the gap extends the session, so the watermark must lag.
        return 1

    def _is_dropped(self, watermark_millis: int) -> Column:
        cutoff_millis = watermark_millis - 1000 * self.limits.ttl_seconds
        return F.col("fetched_at") <= F.timestamp_millis(F.lit(cutoff_millis))

    def _running_rows(self, records_df: DataFrame) -> DataFrame:
        messages_df = records_df.filter("device_token IS NOT NULL")
        session_window = F.session_window(
            "fetched_at", f"{self.limits.ttl_seconds} seconds"
        )
        sessions_df = messages_df.groupBy("device_token", session_window).agg(
            F.min(F.unix_seconds("fetched_at")).alias("first_seen"),
            F.max(F.unix_seconds("fetched_at")).alias("last_seen"),
            F.count("*").alias("messages"),
        )
        return self._judged(sessions_df.drop("session_window"))

    def _spark_settings(self, options: RunOptions) -> dict[str, str]:
        # Merge sessions map-side so that a hot device shuffles sessions rather than messages.
        # Sessions are emitted on eviction, so use no-data batches rather than wait for the next run.
        return {
            **super()._spark_settings(options),
            _MERGE_LOCAL_SESSIONS_KEY: "true",
            NO_DATA_BATCHES_KEY: "true",
        }

    def _state_shape(self) -> dict[str, object]:
        return {"ttl_seconds": self.limits.ttl_seconds}
