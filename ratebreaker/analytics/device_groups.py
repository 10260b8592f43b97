"""Group devices by shared hardware or correlated breaker trips."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.keys import MISSING_TOKEN
from ratebreaker.functions.time import period_begin
from ratebreaker.operators.components import (
    find_connected_components,
    contract_edges_locally,
)
from ratebreaker.operators.counts import count_by_device
from ratebreaker.operators.lookup import lookup, with_group_aggregates
from ratebreaker.operators.similarity import find_similar_pairs
from ratebreaker.storage.scratch import materialize

# Tokens sent by unconfigured hardware. Excluded because they would link unrelated senders.
PLACEHOLDER_TOKENS = ("", MISSING_TOKEN)


def sender_identity_groups(
    messages: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Group tokens into connected components linked by shared senders.

    `hidden_trips` counts the windows in which a group exceeded the device threshold but none
    of its individual tokens did, as happens when hardware rotates its token.
    """
    window_begin = period_begin("fetched_at", limits.window_seconds).alias(
        "window_begin"
    )
    valid_messages = messages.filter(~F.col("device_token").isin(*PLACEHOLDER_TOKENS))
    counts = valid_messages.groupBy("device_token", "sender_key", window_begin).count()
    counts = materialize(counts, "sender-counts")

    # Linking each token to its sender's minimum token gives the same components as all pairs.
    token_senders = counts.select("device_token", "sender_key").distinct()
    token_senders = with_group_aggregates(
        token_senders,
        ["sender_key"],
        F.min,
        {"hub": "device_token"},
        spread="device_token",
    )
    token_senders = materialize(token_senders, "token-uses")
    # Count each sender only once, under its minimum token.
    sender_count = F.count_if(F.col("device_token") == F.col("hub")).alias("senders")
    tokens = _with_group_token(
        token_senders.groupBy("device_token").agg(sender_count),
        find_connected_components(token_senders, "device_token", "hub"),
        "device_token",
    )
    size_columns = {"group_tokens": F.lit(1), "group_senders": "senders"}
    tokens = with_group_aggregates(
        tokens, ["group_token"], F.sum, size_columns, spread="device_token"
    )
    tokens = materialize(
        tokens.select("device_token", "group_token", *size_columns), "token-groups"
    )

    hidden_trips = materialize(
        _count_hidden_trips(counts, tokens, limits.device_threshold), "hidden-trips"
    )
    enriched_tokens = lookup(
        tokens, hidden_trips, ["group_token"], size="members", how="left"
    )
    return enriched_tokens.select(*tokens.columns, "hidden_trips").fillna(
        {"hidden_trips": 0}
    )


def _count_hidden_trips(counts: DataFrame, tokens: DataFrame, limit: int) -> DataFrame:
    """Return `members` and `hidden_trips` counts for each group with more than one token."""
    linked_tokens = tokens.filter("group_tokens > 1").withColumnRenamed(
        "group_tokens", "members"
    )
    return (
        counts.groupBy("device_token", "window_begin")
        .agg(F.sum("count").alias("count"))
        .join(linked_tokens, "device_token")
        .groupBy("group_token", "members", "window_begin")
        .agg(((F.sum("count") > limit) & (F.max("count") <= limit)).alias("is_hidden"))
        .groupBy("group_token", "members")
        .agg(F.count_if("is_hidden").alias("hidden_trips"))
    )


def co_tripping_groups(
    messages: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    min_overlap: int = 3,
    min_jaccard: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Group devices that repeatedly trip in the same windows into connected components.

    Two devices are linked if their sets of tripped windows share at least `min_overlap` windows
    and have a Jaccard similarity of at least `min_jaccard`. Devices with identical sets collapse
    into one *pattern*, so a fleet that always trips together generates no pairs. Pattern pairs are
    computed twice, to count links and to find components, and are never shuffled.
    """
    devices = materialize(_collect_tripped_windows(messages, limits), "trip-lists")
    patterns = devices.groupBy("elements").agg(
        F.min("device_token").alias("set_id"), F.count("*").alias("members")
    )
    patterns = materialize(patterns, "trip-patterns")
    pairs = find_similar_pairs(patterns, min_overlap, min_jaccard)

    endpoints = [
        F.struct(F.col(src).alias("set_id"), F.col(f"{dst}_set.members"))
        for src, dst in [("smaller", "larger"), ("larger", "smaller")]
    ]
    by_pattern = pairs.select(F.inline(F.array(*endpoints))).groupBy("set_id")
    external_links = by_pattern.agg(F.sum("members").alias("outside_links"))
    spanning_edges = contract_edges_locally(pairs.select("smaller", "larger"))
    grouped_patterns = _with_group_token(
        patterns,
        find_connected_components(spanning_edges, "smaller", "larger"),
        "set_id",
    )
    patterns_with_size = with_group_aggregates(
        grouped_patterns,
        ["group_token"],
        F.sum,
        {"group_size": "members"},
        spread="set_id",
    )
    enriched_patterns = materialize(
        patterns_with_size.join(external_links, "set_id", "left"), "pattern-groups"
    )

    # Devices with fewer than `min_overlap` trips have no links, even within their own pattern.
    is_linkable = F.size("elements") >= min_overlap
    link_count = F.col("members") - 1 + F.coalesce("outside_links", F.lit(0))
    group_token = F.coalesce(F.when(is_linkable, F.col("group_token")), "device_token")
    return lookup(devices, enriched_patterns, ["elements"], size="members").select(
        "device_token",
        F.size("elements").cast("bigint").alias("tripped_windows"),
        F.when(is_linkable, link_count).otherwise(0).alias("links"),
        group_token.alias("group_token"),
        F.when(is_linkable, F.col("group_size")).otherwise(1).alias("group_size"),
    )


def _collect_tripped_windows(messages: DataFrame, limits: Limits) -> DataFrame:
    """Collect each device's tripped windows into `elements`, by ascending overall trip count."""
    counts = count_by_device(messages, limits.window_seconds)
    trips = materialize(
        counts.filter(F.col("accumulate") > limits.device_threshold), "trips"
    )
    trips_with_frequency = with_group_aggregates(
        trips, ["window_begin"], F.sum, {"crowd": F.lit(1)}, "device_token"
    )
    sorted_windows = F.sort_array(F.collect_list(F.struct("crowd", "window_begin")))
    return trips_with_frequency.groupBy("device_token").agg(
        sorted_windows["window_begin"].alias("elements")
    )


def _with_group_token(
    df: DataFrame, components: DataFrame, token_col: str
) -> DataFrame:
    """Add `group_token`, the minimum token in the connected component of `token_col`."""
    joined = df.join(components.withColumnRenamed("node", token_col), token_col, "left")
    return joined.withColumn("group_token", F.coalesce("least", token_col)).drop(
        "least"
    )
