"""Calibrate rejection rule cutoffs with a guaranteed bound on the false rejection rate.

The guarantee is distribution-free and based on a labelled holdout set. Suppose each of `R` rules
rejects fewer than `r / R` of a stratum's `n` good holdout rows. Together, the rules then exclude
at most `r` of the `n + 1` statistically equivalent blocks into which those rows divide the good
population (Tukey, 1947). The probability that these blocks contain more than a fraction `a` of the
good rows is at most the exact binomial tail P(Binomial(n, a) < r), the Clopper-Pearson bound. One
test per stratum therefore covers all rules, with a Bonferroni correction across strata.

Any cutoff looser than a safe one is also safe, so bad rows can be used to select among them freely.
All steps are DataFrame operations on histograms, whose size does not grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.operators.lookup import lookup
from ratebreaker.storage.scratch import materialize

# Scores range from 0 to 1, and cutoffs are quantized to this many steps.
_STEPS = 1000


@dataclass(frozen=True)
class RiskLimit:
    """Bounds every stratum's false rejection rate at `false_rejection` with the given `confidence`.

    Within that bound, rejecting one good row must be offset by rejecting `good_row_worth` bad rows.
    A stratum with too few labels for a safe cutoff rejects nothing or, with `pool_small_strata`,
    falls back to the pooled cutoffs, whose guarantee holds only for the corpus as a whole.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    good_row_worth: float = 10.0
    pool_small_strata: bool = True

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "the false rejection rate and the confidence must be between 0 and 1"
            )


def calibrate_cutoffs(
    holdout: DataFrame,
    stratum: Column,
    is_good: Column,
    rules: Mapping[str, Column],
    limit: RiskLimit,
) -> DataFrame:
    """Return a materialized table of per-rule `cutoffs` for each stratum with enough labels.

    The `stratum` column wraps the value in a struct and is null for the pooled row. Rules with no
    positive gain get no cutoff. Among equivalent cutoffs, the midpoint is used.
    """
    score_bins = [F.ceil(score * _STEPS).cast("int") for score in rules.values()]
    scored = holdout.select(
        F.explode(F.array(_stratum_key(stratum), F.lit(None))).alias("stratum"),
        is_good.alias("is_good"),
        F.map_from_arrays(F.lit(list(rules)), F.array(*score_bins)).alias("steps"),
    )
    histogram = (
        scored.select("stratum", "is_good", F.explode("steps").alias("rule", "step"))
        .groupBy(F.struct("stratum").alias("group"), "rule", "step")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )
    histogram = materialize(histogram, "histogram")
    first_rule_histogram = histogram.filter(F.col("rule") == next(iter(rules)))
    groups = first_rule_histogram.groupBy("group").agg(F.sum("good").alias("trials"))
    alpha = (1 - limit.confidence) / max(1, groups.count())
    budgets = with_binomial_budgets(groups, limit.false_rejection, alpha)
    budgets = budgets.filter(F.col("budget") >= len(rules))

    # Each row represents the cutoffs between its bin and the next lower non-empty bin.
    running_window = Window.partitionBy("group", "rule").orderBy(F.desc("step"))
    good_rejected = F.sum("good").over(running_window)
    bad_rejected = F.sum("bad").over(running_window)
    midpoint = (
        F.floor((F.col("step") + F.lead("step").over(running_window)) / 2) / _STEPS
    )
    candidates = histogram.withColumns(
        {
            "lost": good_rejected,
            "gain": bad_rejected - limit.good_row_worth * good_rejected,
            "cutoff": midpoint,
        }
    )
    is_safe = (F.col("lost") + 1) * len(rules) <= F.col("budget")
    best_cutoff = F.max(
        F.when(is_safe & (F.col("gain") > 0), F.struct("gain", "cutoff"))
    )["cutoff"]
    cutoff_entry = F.when(F.col("cutoff").isNotNull(), F.struct("rule", "cutoff"))
    cutoffs = (
        candidates.join(budgets, "group")
        .groupBy("group", "trials", "rule")
        .agg(best_cutoff.alias("cutoff"))
        .groupBy("group", "trials")
        .agg(
            F.map_from_entries(F.sort_array(F.collect_list(cutoff_entry))).alias(
                "cutoffs"
            )
        )
    )
    return materialize(
        cutoffs.selectExpr("group.stratum", "trials AS n_good", "cutoffs"), "cutoffs"
    )


def with_cutoffs(
    df: DataFrame, stratum: Column, cutoffs: DataFrame, limit: RiskLimit
) -> DataFrame:
    """Add the applicable `cutoffs` to each row of a materialized table, or null if none apply."""
    df = df.withColumn("stratum", _stratum_key(stratum))
    strata = (
        df.groupBy("stratum").count().join(cutoffs.drop("n_good"), "stratum", "left")
    )
    if limit.pool_small_strata:
        pooled_cutoffs = cutoffs.filter("stratum IS NULL").select("cutoffs").scalar()
        strata = strata.withColumn("cutoffs", F.coalesce("cutoffs", pooled_cutoffs))
    joined = lookup(df, materialize(strata, "strata"), ["stratum"], "count")
    return joined.drop("stratum", "count")


def find_violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of the rules whose score strictly exceeds their entry in `cutoffs`."""
    violations = [
        F.when(F.ceil(score * _STEPS) / _STEPS > F.col("cutoffs")[name], name)
        for name, score in rules.items()
    ]
    return F.array_compact(F.array(*violations))


def with_binomial_budgets(groups: DataFrame, rate: float, alpha: float) -> DataFrame:
    """Add `budget`: the largest `r` such that P(Binomial(`trials`, rate) < r) <= alpha.

    Probabilities are computed from the ratios of consecutive PMF terms. Terms more than twelve
    standard deviations from the mean are far below the precision of the sum and are omitted.
    """
    trials = F.col("trials")
    outcome = F.col("outcome")
    half_width = 12 * F.sqrt(trials * rate) + 50
    min_outcome = F.greatest(F.lit(0), F.floor(trials * rate - half_width))
    outcomes = F.sequence(
        min_outcome, F.least(trials, F.ceil(trials * rate + half_width))
    )
    full_window = Window.partitionBy(*groups.columns)
    running_window = full_window.orderBy("outcome")
    log_ratio = F.log((trials - outcome + 1) / outcome) + math.log(rate / (1 - rate))
    return (
        groups.withColumn("outcome", F.explode(outcomes))
        .withColumn(
            "log",
            F.sum(F.when(outcome > min_outcome, log_ratio).otherwise(0.0)).over(
                running_window
            ),
        )
        .withColumn("weight", F.exp(F.col("log") - F.max("log").over(full_window)))
        .withColumn(
            "tail",
            F.sum("weight").over(running_window) / F.sum("weight").over(full_window),
        )
        .groupBy(*groups.columns)
        .agg(F.min(F.when(F.col("tail") > alpha, outcome)).alias("budget"))
    )


def _stratum_key(stratum: Column) -> Column:
    return F.struct(stratum.cast("string").alias("name"))
