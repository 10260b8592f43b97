"""Quality filtering with risk-controlled cutoffs, using only built-in DataFrame functions.

Two base rules are fixed: a minimum word count and a maximum share of repeated phrases. Cutoffs for
the other rules are calibrated per stratum from labelled documents (see `risk_control`). Signals
are computed once per document, without shuffling the text or exploding it into words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebreaker.llm.risk_control import (
    RiskLimit,
    find_violated_rules,
    calibrate_cutoffs,
    with_cutoffs,
)
from ratebreaker.llm.text import WORD_PATTERN, text_or_empty, split_words
from ratebreaker.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    carry: Column,
    stratum: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Compute signals and apply quality rules to documents (`doc_id`, `text`, `stratum` column).

    `labels` (`doc_id`, `quality`: 1 good, 0 bad) is the holdout set; no rule is fitted to it.
    `limit` applies to good documents that pass the base rules. Returns one row per input row with
    the passthrough column `carry`, the `signals` struct, `base_failed`, `broken_rules` and `kept`.

    Null text is treated as empty and fails the base rules. Null strata form their own group. Null
    labels are ignored, and a document with multiple labels is good if any label is good. With too
    few labels, only the base rules apply. Duplicate rows are all returned but count once in the
    holdout. Other columns are ignored, regardless of name, unless `carry` references them.
    """
    doc_signals = docs.select(
        carry.alias("carry"),
        "doc_id",
        F.col(stratum).alias("group"),
        compute_text_signals(text_or_empty()).alias("signals"),
    )
    doc_signals = materialize(doc_signals, "signals")

    signals = F.col("signals")
    rules = _compute_rule_scores(signals)
    too_short = signals.n_words < MIN_WORDS
    base_failed = too_short | (
        100 * signals.n_repeat_words > MAX_REPEAT_PERCENT * signals.n_words
    )
    doc_labels = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("is_good"))
    holdout = (
        doc_signals.join(doc_labels, "doc_id")
        .filter(
            F.when(F.col("is_good"), ~base_failed).when(~F.col("is_good"), ~too_short)
        )
        .select("doc_id", "group", "signals", "is_good")
        .distinct()
    )
    cutoffs = calibrate_cutoffs(holdout, F.col("group"), F.col("is_good"), rules, limit)
    evaluated = with_cutoffs(doc_signals, F.col("group"), cutoffs, limit).select(
        "carry",
        "signals",
        base_failed.alias("base_failed"),
        find_violated_rules(rules).alias("broken_rules"),
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def filter_quality_documents(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, preserving all columns.

    Rejected rows are materialized as ids and hashes only, without their text.
    """
    doc_id = F.zeroifnull("doc_id")
    row_hash = F.xxhash64(F.isnull(stratum), stratum, "text")
    evaluated = evaluate_quality(
        docs, labels, F.array(doc_id, row_hash), stratum, limit
    )
    rejected = evaluated.filter("NOT kept").selectExpr(
        "carry[0] AS id", "carry[1] AS lot"
    )
    keyed_docs = docs.select(
        doc_id.alias("id"), row_hash.alias("lot"), F.struct("*").alias("row")
    )
    return keyed_docs.join(
        materialize(rejected, "rejected"), ["id", "lot"], "left_anti"
    ).select("row.*")


def compute_text_signals(text: Column) -> Column:
    """Return a struct of document-level counts used to compute the rule scores."""

    def build_signals(tokens: Column, non_lowercase: Column) -> Column:
        def count_matching_chars(pattern: str) -> Column:
            return F.length(non_lowercase) - F.length(
                F.regexp_replace(non_lowercase, pattern, "")
            )

        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        word_chars = F.length(F.concat_ws("", tokens))
        signals = {
            "n_words": F.size(tokens),
            "word_chars": word_chars,
            "n_symbols": count_matching_chars(r"[#*$%&|<>]+"),
            "n_dup_lines": _let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": F.when(
                F.size(tokens) > 3, _count_repeated_trigram_words(tokens)
            ).otherwise(0),
            "n_letters": word_chars - count_matching_chars(r"[^\p{L}\p{M}]+"),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in signals.items())
        )

    def compute_from_tokens(tokens: Column) -> Column:
        # Strip lowercase letters once so the remaining regexes scan a much shorter string.
        non_lowercase = F.regexp_replace(F.concat_ws("", tokens), r"\p{Ll}+", "")
        return _let(non_lowercase, lambda chars: build_signals(tokens, chars))

    return _let(split_words(text), compute_from_tokens)


def _compute_rule_scores(signals: Column) -> dict[str, Column]:
    """Return a score from 0 to 1 for each rule, where higher is worse."""
    char_count = F.greatest(signals.word_chars, F.lit(1))
    word_count = F.greatest(signals.n_words, F.lit(1))
    return {
        "symbols": signals.n_symbols / char_count,
        "non_letters": (signals.word_chars - signals.n_letters) / char_count,
        "capitals": signals.n_capitals / char_count,
        "repeated_lines": signals.n_dup_lines / word_count,
        "repeated_phrases": signals.n_repeat_words / word_count,
    }


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is encoded as a string with its position appended as a fourth word. Sorting makes
    duplicates adjacent, so the cost for long texts is bounded by the sort.
    """
    num_trigrams = F.size(tokens) - 2
    trigrams = F.transform(
        F.sequence(F.lit(0), num_trigrams - 1),
        lambda pos: F.concat_ws(
            " ", tokens[pos], tokens[pos + 1], tokens[pos + 2], pos
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_trigram(i: Column) -> Column:
            return F.substring_index(sorted_trigrams[i], " ", 3)

        matches = F.filter(
            F.sequence(F.lit(1), num_trigrams - 1),
            lambda i: get_trigram(i) == get_trigram(i - 1),
        )
        duplicates = F.array_distinct(
            F.flatten(F.transform(matches, lambda i: F.array(i - 1, i)))
        )
        starts = F.transform(
            duplicates,
            lambda i: F.substring_index(sorted_trigrams[i], " ", -1).cast("int"),
        )
        spans = F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2))
        return F.size(F.array_distinct(F.flatten(spans)))

    return _let(F.sort_array(trigrams), count_covered_words)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would re-evaluate it in every lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
