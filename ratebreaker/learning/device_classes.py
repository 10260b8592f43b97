"""Kinds of devices: faulty or merely busy, and classes of traffic."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.functions.time import period_begin
from ratebreaker.learning.models import with_probability
from ratebreaker.operators.counts import count_by_device
from ratebreaker.operators.verdicts import get_latest_verdicts
from ratebreaker.storage.scratch import cached, materialize


def score_faulty_devices(
    messages: DataFrame,
    reviews: DataFrame,
    train_until: datetime,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Learn from operators' verdicts to tell runaway from busy devices, and score every device.

    A device's verdict is that of its latest decided review. Verdicts from `train_until` on are
    held out: `label_set` marks them 'test', and they have no bearing on any `fault_score`.
    """
    verdicts = get_latest_verdicts(reviews)
    is_early = F.col("reviewed_at") < train_until
    label_set = (
        F.when(is_early, "train").when(~is_early, "test").otherwise("unlabelled")
    )
    devices = _build_fault_features(messages, limits).join(
        verdicts, "device_token", "left"
    )
    devices = devices.select(
        "device_token", "is_faulty", label_set.alias("label_set"), "features"
    )
    devices = materialize(devices, "fault-features")
    is_training = F.col("label_set") == "train"
    return with_probability(
        devices, "is_faulty", is_training, "fault_score", 0.01
    ).drop("features")


def _build_fault_features(messages: DataFrame, limits: Limits) -> DataFrame:
    """How much a device sends, how unevenly, and how much of it is one payload sent again."""
    window_begin = period_begin("fetched_at", limits.window_seconds).alias(
        "window_begin"
    )
    # Repeats under a single record id are the stream's redeliveries, not the device's doing.
    resent = F.when(
        F.min("record_id") < F.max("record_id"), F.count("*") - 1
    ).otherwise(0)
    windows = (
        messages.groupBy("device_token", window_begin, F.xxhash64("payload"))
        .agg(F.count("*").alias("sent"), resent.alias("resent"))
        .groupBy("device_token", "window_begin")
        .agg(F.sum("sent").alias("sent"), F.sum("resent").alias("resent"))
    )
    sent = F.col("sent")
    is_tripped = sent > limits.device_threshold
    magnitudes = [
        F.sum(sent),
        F.count("*"),
        F.max(sent),
        F.count_if(is_tripped),
        F.max("resent"),
    ]
    shares = [
        F.sum("resent") / F.sum(sent),
        F.sum(sent * is_tripped.cast("int")) / F.sum(sent),
    ]
    features = F.array(*map(F.log1p, magnitudes), *shares)
    return windows.groupBy("device_token").agg(features.alias("features"))


def behaviour_clusters(
    messages: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    clusters: int = 5,
    attempts: int = 3,
) -> DataFrame:
    """Sort devices into traffic classes by k-means on the logarithms of three measures.

    The measures are `messages`, `active_windows` and `peak_count`. The best of several seeded
    attempts is kept, since one may end in a poor local optimum.
    """
    devices = (
        count_by_device(messages, limits.window_seconds)
        .groupBy("device_token")
        .agg(
            F.sum("accumulate").alias("messages"),
            F.count("*").alias("active_windows"),
            F.max("accumulate").alias("peak_count"),
        )
    )
    devices = materialize(devices, "device-measures")
    if devices.isEmpty():
        return devices.withColumn("cluster_no", F.lit(0))

    logarithms = F.array(F.ln("messages"), F.ln("active_windows"), F.ln("peak_count"))
    points = devices.withColumn("features", array_to_vector(logarithms))

    def attempt(seed: int) -> KMeansModel:
        return KMeans(
            k=clusters, initSteps=clusters, maxIter=50, tol=0.01, seed=seed
        ).fit(points)

    # An attempt is a long series of short jobs, so several fit side by side.
    with cached(points), ThreadPoolExecutor(attempts) as pool:
        in_session = inheritable_thread_target(messages.sparkSession)
        best = min(pool.map(in_session(attempt), range(attempts)), key=_model_sort_key)
    return best.setPredictionCol("cluster_no").transform(points).drop("features")


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Prefers the model with the most non-empty clusters, then the tightest."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
