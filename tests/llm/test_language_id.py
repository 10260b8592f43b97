from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

import pytest
import regex

from ratebreaker.llm.language_id import filter_known_languages, train_identifier
from ratebreaker.llm.queries import language_id
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_prose,
    read_stored_rows,
)

LABELLED = [
    (None, generate_prose(15, n, lang), lang) for lang in SYLLABLES for n in range(5)
]


def reference_features(word, ngram_size):
    ngrams = (
        f" {word} "[start : start + ngram_size]
        for start in range(len(word) + 3 - ngram_size)
    )
    return [ngram for ngram in ngrams if ngram != " "] if ngram_size else [word]


def extract_letter_words(text):
    return regex.findall(r"\p{L}[\p{L}\p{M}]{0,63}", (text or "").lower())


def build_reference_identifier():
    counts = defaultdict(Counter)
    for _, text, lang in LABELLED:
        for ngram_size in range(6):
            counts[lang, ngram_size].update(
                f
                for word in extract_letter_words(text)
                for f in reference_features(word, ngram_size)
            )
    totals = {
        model_key: feature_counts.total()
        for model_key, feature_counts in counts.items()
    }

    def compute_gain(feature, *model_key):
        count = counts[model_key][feature]
        return 7 + math.log10(count / totals[model_key]) if count else 0

    def compute_word_gains(word):
        for ngram_size in (0, 5, 4, 3, 2, 1):
            known_features = [
                f
                for f in reference_features(word, ngram_size)
                if any(counts[lang, ngram_size][f] for lang in SYLLABLES)
            ]
            if known_features:
                return {
                    lang: fmean(
                        compute_gain(f, lang, ngram_size) for f in known_features
                    )
                    for lang in SYLLABLES
                }
        return {}

    def predict_language(text):
        gains = list(map(compute_word_gains, extract_letter_words(text)))
        if not gains:
            return "und", 0
        mean_gains = {
            lang: fmean(word_gains.get(lang, 0) for word_gains in gains)
            for lang in SYLLABLES
        }
        best_lang = max(mean_gains, key=mean_gains.get)
        probability = 1 / sum(
            10 ** (mean - mean_gains[best_lang]) for mean in mean_gains.values()
        )
        return best_lang, pytest.approx(probability * fmean(map(bool, gains)))

    return predict_language


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(1, None, "aa"), (2, "no label", None), (3, "123", "dd")]
    return train_identifier(
        make_documents_df(spark, [*LABELLED, *LABELLED[:3], *invalid_rows])
    )


def test_predictions_match_reference_at_every_backoff_level(spark, identifier):
    unseen_texts = [generate_prose(6, "new", lang) for lang in SYLLABLES]
    backoff_texts = [
        "kakikutatitu",
        "xxschorxx",
        "xbrüx",
        "xzex",
        "Ж",
        "ωωω",
        "ka ωωω",
        "k" * 200,
    ]
    texts = [
        *unseen_texts,
        *backoff_texts,
        *EDGE_CASE_TEXTS,
        generate_prose(5000, "long", "bb"),
        unseen_texts[0],
    ]
    predictions_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "best", identifier.predict()
    )
    actual = [
        tuple(prediction)
        for _, prediction in collect_sorted_rows(predictions_df, "doc_id", "best")
    ]
    assert actual == list(map(build_reference_identifier(), texts))
    assert [lang for lang, _ in actual[:8]] == [
        "aa",
        "bb",
        "cc",
        "aa",
        "bb",
        "bb",
        "bb",
        "cc",
    ]


def test_rejects_only_texts_without_a_known_language(spark, identifier):
    mixed_text = f"{generate_prose(40, 1, 'aa')} {generate_prose(40, 2, 'bb')}"
    docs_df = make_documents_df(
        spark, enumerate([generate_prose(40, 0), mixed_text, "ωωω ψψψ", "12 34", None])
    )
    filtered_df = filter_known_languages(docs_df, identifier)
    assert (filtered_df.columns, collect_sorted_rows(filtered_df, "doc_id")) == (
        docs_df.columns,
        [(0,), (1,)],
    )
    assert filter_known_languages(make_documents_df(spark, []), identifier).isEmpty()


def test_rejects_unknown_language_in_known_alphabet(spark):
    # The unknown-language text (mislabelled in the training data) and the gibberish are synthetic.
    unknown_lang_text = generate_prose(60, "far").translate(
        str.maketrans("katinu", "ermolb")
    )
    training_rows = [
        (0, generate_prose(60, n, lang), lang) for lang in SYLLABLES for n in range(30)
    ]
    identifier = train_identifier(
        make_documents_df(spark, [*training_rows, (0, unknown_lang_text, "bb")])
    )
    texts = [
        *(generate_prose(60, "new", lang) for lang in SYLLABLES),
        unknown_lang_text,
        "tnkk uuaik ndrfz hlmvs",
    ]
    filtered_df = filter_known_languages(
        make_documents_df(spark, enumerate(texts)), identifier
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(0,), (1,), (2,)]


def test_training_sample_and_model_size_are_bounded(spark):
    words = [f"{first}{second}" for first in "abcdefgh" for second in "abcdefgh"]
    docs_df = make_documents_df(
        spark, [(0, word, lang) for word in words for lang in ("aa", "bb")]
    )
    gains = train_identifier(
        docs_df, texts_per_language=5, features_per_kind=7
    ).gains.value
    feature_counts = Counter(zip(gains["lang"].to_pylist(), gains["kind"].to_pylist()))
    assert (
        feature_counts["aa", 0] == feature_counts["bb", 0] == 5
        and max(feature_counts.values()) == 7
    )


def test_rarest_word_in_large_vocabulary_predicts_its_language(spark):
    common_words = " ".join(map("".join, product("abcdefghijk", repeat=4)))
    docs_df = make_documents_df(
        spark, [(0, f"{common_words} {common_words} zyzzy", "aa"), (1, "zyzzyx", "bb")]
    )
    predictions_df = make_documents_df(spark, [(0, "zyzzy")]).select(
        train_identifier(docs_df).predict()["lang"]
    )
    assert collect_sorted_rows(predictions_df) == [("aa",)]


def test_duplicate_and_null_texts_do_not_count_towards_sample_limit(spark):
    texts = ["one", "two", "three", *["four"] * 3000, *[None] * 3000]
    docs_df = make_documents_df(spark, [(0, text, "aa") for text in texts])
    gains = train_identifier(docs_df, texts_per_language=4).gains.value.to_pylist()
    assert {gain["feature"] for gain in gains if gain["kind"] == 0} == set(texts) - {
        None
    }


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    identifier = train_identifier(make_documents_df(spark, []))
    docs_df = make_documents_df(spark, [(1, "text"), (2, "!")])
    assert (
        collect_sorted_rows(docs_df.select(identifier.predict()))
        == [(("und", 0.0),)] * 2
    )
    assert collect_sorted_rows(
        filter_known_languages(docs_df, identifier), "doc_id"
    ) == [(1,)]


def test_query_is_accurate_on_held_out_documents(spark, small_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(small_dir, "documents")
    }
    predictions = language_id(spark, small_dir).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        fmean(
            row.lang_pred == true_labels[row.doc_id]
            for row in predictions
            if row.held_out
        )
        > 0.97
    )
