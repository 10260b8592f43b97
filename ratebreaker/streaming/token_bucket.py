"""Per-device token bucket rate limiter, as an alternative to windowed counts."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.config import InvalidSettings, require_positive
from ratebreaker.functions.arrays import states_after
from ratebreaker.functions.time import DAY, MICROS, period_begin, utc_date
from ratebreaker.storage.commits import Transaction
from ratebreaker.streaming.carried import Batch, StatefulBatchJob

_SLOT = ("device_token", "slot")


@dataclass(kw_only=True)
class TokenBucket(StatefulBatchJob):
    """Admits a message if its device has a credit. This allows short bursts and uses no windows.

    A device starts with `capacity` credits and regains one every `refill_seconds`. The balance
    is stored as `full_at`, the epoch microsecond at which the bucket will be full again. This
    allows exact integer arithmetic, and a device with a full bucket needs no state.
    """

    capacity: int = 10
    refill_seconds: int = 60

    carried_schemas = {"buckets": "device_token STRING, full_at BIGINT"}

    def __post_init__(self) -> None:
        require_positive(capacity=self.capacity, refill_seconds=self.refill_seconds)
        if self.capacity < 2:
            raise InvalidSettings("a bucket must hold at least two credits")

    def result(self) -> DataFrame:
        """Return `admitted` and `refused` message counts per device and day."""
        by_device_day = self.log.read("decisions").groupBy("device_token", "fetch_date")
        return by_device_day.agg(
            F.sum("admitted").alias("admitted"), F.sum("refused").alias("refused")
        )

    def _advance(self, batch: Batch, transaction: Transaction) -> None:
        transaction.write("decisions", self._decisions(batch))

        state_df = batch.carried["buckets"]
        combined_df = (
            transaction.read("decisions")
            .select(*state_df.columns)
            .unionByName(state_df)
        )
        refilling_by_device = combined_df.filter(
            F.col("full_at") > batch.clock_micros
        ).groupBy("device_token")
        transaction.write(
            "buckets", refilling_by_device.agg(F.max("full_at").alias("full_at"))
        )

    def _deciding_arrivals(self, messages_df: DataFrame) -> DataFrame:
        """Reduce messages to at most `capacity` + 1 representative rows per device and time slot.

        Less than one credit is refilled within a slot. After the first `capacity` messages, at
        most one more is admitted, and only if a credit is available by the slot's last message.
        The bucket is well below capacity by then, so the exact time does not affect its state.
        """
        slotted_df = messages_df.select(
            "device_token",
            period_begin("fetched_at", math.gcd(self.refill_seconds, DAY)).alias(
                "slot"
            ),
            F.unix_micros("fetched_at").alias("micros"),
        )
        row_number = F.row_number().over(Window.partitionBy(*_SLOT).orderBy("micros"))
        first_messages_df = slotted_df.withColumn("place", row_number).filter(
            F.col("place") <= self.capacity
        )
        last_overflow_micros = F.when(F.count("*") > self.capacity, F.max("micros"))
        slot_summary_df = slotted_df.groupBy(*_SLOT).agg(
            last_overflow_micros.alias("micros"), F.count("*").alias("messages")
        )
        return first_messages_df.drop("place").unionByName(
            slot_summary_df, allowMissingColumns=True
        )

    def _decisions(self, batch: Batch) -> DataFrame:
        """Return the batch's admitted and refused counts and ending state per device and day."""
        arrivals_df = self._deciding_arrivals(batch.messages)
        arrivals_df = arrivals_df.unionByName(
            batch.carried["buckets"], allowMissingColumns=True
        )
        daily_df = arrivals_df.groupBy(
            "device_token", utc_date(F.col("slot")).alias("fetch_date")
        ).agg(
            F.sort_array(F.collect_list("micros")).alias("times"),
            F.sum("messages").alias("messages"),
            F.max("full_at").alias("full_at"),
        )
        day = F.when(F.col("messages") > 0, F.struct("fetch_date", "messages", "times"))
        days = F.sort_array(F.collect_list(day))
        bucket_states = states_after(
            days, _bucket_state(F.max("full_at"), F.lit(0)), self._after_day
        )
        devices_df = daily_df.groupBy("device_token").agg(
            days.alias("day"), bucket_states.alias("bucket")
        )
        return devices_df.select(
            "device_token", F.inline(F.arrays_zip("day", "bucket"))
        ).select(
            "device_token",
            "day.fetch_date",
            "bucket.admitted",
            (F.col("day.messages") - F.col("bucket.admitted")).alias("refused"),
            "bucket.full_at",
        )

    def _after_day(self, bucket: Column, day: Column) -> Column:
        return F.aggregate(
            day["times"],
            _bucket_state(bucket["full_at"], F.lit(0)),
            self._after_message,
        )

    def _after_message(self, bucket: Column, arrival_micros: Column) -> Column:
        refill_micros = self.refill_seconds * MICROS
        full_at = F.greatest(bucket["full_at"], arrival_micros) + refill_micros
        has_credit = full_at - arrival_micros <= self.capacity * refill_micros
        return F.when(
            has_credit, _bucket_state(full_at, bucket["admitted"] + 1)
        ).otherwise(bucket)

    def _state_shape(self) -> dict[str, object]:
        return {"refill_seconds": self.refill_seconds}


def _bucket_state(full_at: Column, admitted_count: Column) -> Column:
    return F.struct(full_at, admitted_count).cast(
        "struct<full_at: bigint, admitted: bigint>"
    )
