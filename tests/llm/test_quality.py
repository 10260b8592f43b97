from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebreaker.llm.quality import (
    evaluate_quality,
    filter_quality_documents,
    compute_text_signals,
)
from ratebreaker.llm.queries import QUALITY_SIGNALS_SQL, quality_rules
from ratebreaker.llm.risk_control import (
    RiskLimit,
    with_binomial_budgets,
    calibrate_cutoffs,
)
from ratebreaker.llm.text import text_or_empty
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    make_documents_df,
    generate_prose,
    read_stored_rows,
    split_words,
)

LABEL_SCHEMA = "doc_id LONG, quality INT"


def plain_signals(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(map(str.isalpha, text)),
        sum(map(str.isupper, text)),
    )


def test_signals_match_reference_without_python_udfs(spark, capsys):
    rng = random.Random(0)
    repetitive_texts = ["".join(rng.choices("ab  \n", k=size)) for size in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generate_prose(60_000, "long"),
        "same " * 60_000,
    ]
    signals_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "each", compute_text_signals(text_or_empty())
    )
    assert collect_sorted_rows(signals_df, "doc_id", "each") == list(
        enumerate(map(plain_signals, texts))
    )
    signals_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_budgets_match_exact_binomial_tail(spark):
    def compute_exact_budget(trials, rate=Fraction(1, 20)):
        terms = (
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(trials + 1)
        )
        return next(
            k for k, tail in enumerate(accumulate(terms)) if tail > Fraction(1, 100)
        )

    sizes = [0, 1, 89, 90, 325, 1000, 6000]
    groups_df = spark.createDataFrame([(size,) for size in sizes], "trials LONG")
    assert collect_sorted_rows(with_binomial_budgets(groups_df, 0.05, 0.01)) == [
        (size, compute_exact_budget(size)) for size in sizes
    ]


def test_every_stratum_respects_risk_limit_when_objective_favors_rejection(spark):
    # Scores of good rows are uniform and independent, so the true risk of any cutoffs is known.
    uniform = np.random.default_rng(0).random
    rows = [(n % 40, n // 40 % 2 == 0, uniform(), uniform()) for n in range(32_000)]
    holdout_df = spark.createDataFrame(
        rows, "name INT, good BOOLEAN, x DOUBLE, y DOUBLE"
    )
    rules = {"x": F.col("x"), "y": F.col("y")}
    limit = RiskLimit(0.1, 0.95, good_row_worth=0)
    cutoffs = calibrate_cutoffs(
        holdout_df, F.col("name"), F.col("good"), rules, limit
    ).collect()
    risks = [1 - math.prod(row.cutoffs.values()) for row in cutoffs]
    assert len(risks) == 41 and max(risks) <= 0.1
    assert np.mean(risks) > 0.04


@pytest.fixture(scope="module")
def corpus(spark):
    """Return synthetic documents and labels: clean (IDs 0-399), low-quality (400-439), unlabelled (1000+)."""

    def make_low_quality_text(seed):
        return [
            generate_prose(80, seed).replace(" ", " ## "),
            generate_prose(80, seed).upper(),
        ][seed % 2]

    labelled = [
        (n, generate_prose(80, n) if n < 400 else make_low_quality_text(n), "aa")
        for n in range(440)
    ]
    texts = [
        generate_prose(80, "new"),
        make_low_quality_text(1000),
        make_low_quality_text(1001),
        "short",
        None,
        "again and " * 40,
    ]
    unlabelled = [(1000 + n, text, "aa") for n, text in enumerate(texts)]
    small_stratum = [
        (2000, generate_prose(80, "rare"), None),
        (2001, make_low_quality_text(2000), None),
    ]
    labels = [
        *((n, int(n < 400)) for n in range(440)),
        (0, 0),
        (1000, None),
        (None, 1),
        (9999, 0),
    ]
    rows = [*labelled, *unlabelled, unlabelled[0], *small_stratum]
    return make_documents_df(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)


def test_reports_violated_rules_and_uses_pooled_cutoffs_for_small_strata(corpus):
    evaluated_df = evaluate_quality(*corpus, carry=F.col("doc_id")).filter(
        "carry >= 1000"
    )
    assert collect_sorted_rows(
        evaluated_df, "carry", "base_failed", "get(broken_rules, 0)", "kept"
    ) == [
        *[(1000, False, None, True)] * 2,
        (1001, False, "symbols", False),
        (1002, False, "capitals", False),
        *((doc_id, True, None, False) for doc_id in (1003, 1004)),
        (1005, True, "repeated_phrases", False),
        (2000, False, None, True),
        (2001, False, "symbols", False),
    ]


def test_small_stratum_skips_cutoffs_when_pooling_is_disabled(corpus):
    filtered_df = filter_quality_documents(
        *corpus, limit=RiskLimit(pool_small_strata=False)
    )
    assert filtered_df.columns == corpus[0].columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")] == [
        *range(400),
        1000,
        1000,
        2000,
        2001,
    ]


def test_only_base_rules_apply_without_labels(spark):
    labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    numeric_texts = [" ".join(f"#{n}" for n in range(count)) for count in (49, 50)]
    half_repeated_texts = [numeric_texts[1] + " x" * count for count in (50, 51)]
    docs_df = make_documents_df(
        spark, enumerate([*numeric_texts, *half_repeated_texts])
    )
    assert collect_sorted_rows(
        filter_quality_documents(docs_df, labels_df), "doc_id"
    ) == [(1,), (2,)]
    assert filter_quality_documents(make_documents_df(spark, []), labels_df).isEmpty()


def test_query_matches_reference_sql_and_labels(spark, small_dir):
    evaluated_df = quality_rules(spark, small_dir)
    assert_columns_match_sql(evaluated_df, QUALITY_SIGNALS_SQL, small_dir)
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(small_dir, "labels")
    }
    base_passed_rows = evaluated_df.filter("NOT base_failed").collect()
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in base_passed_rows
        if row.doc_id in labels
    ]
    assert np.mean(label_matches) > 0.99
