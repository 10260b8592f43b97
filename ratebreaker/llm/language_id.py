"""Word-based language identification with backoff to character n-grams.

Implements the method of Jauhiainen, Lindén and Jauhiainen (2016). A word in any language's
vocabulary is scored by its log frequency in each language, with a fixed penalty where it is missing.
An out-of-vocabulary word is scored in the same way by its longest known n-grams. A text is assigned
the language with the best mean score over its words.

This only ranks the languages. Whether a text is in any of them is determined by the fraction of its
n-grams that are *familiar*: present in at least two texts of a language, so that a training text
cannot match only itself. Short n-grams are familiar in any text of the same script, so each language
uses the longest n-grams that reach 90% leave-one-out coverage on its own training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebreaker.llm.batches import concat_ranges, slice_by_weight
from ratebreaker.llm.text import text_or_empty
from ratebreaker.session import get_task_slots
from ratebreaker.storage.scratch import materialize
from ratebreaker.storage.shipping import ship_library

UNDETERMINED = "und"

# Negative log10 frequency assigned to a feature that is missing from a language.
_PENALTY = 7.0
_MAX_NGRAM_LENGTH = 5
_WHOLE_WORD = 0
_HELD_OUT_COVERAGE = 0.9
_MAX_LANGUAGES, _MAX_MODEL_ROWS = 2000, 5_000_000
_MAX_SCORES_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: its `languages` and a table of feature weights (`gains`) per language.

    `telling_lengths` holds the n-gram length used for each language's familiarity check, or 0 if
    the language has too little training text for any length.
    """

    languages: tuple[str, ...]
    gains: Broadcast[pa.Table]
    telling_lengths: tuple[int, ...]

    def predict(self, text_column: str = "text") -> Column:
        """Return a struct column with each text's predicted `lang` and a `score` from 0 to 1.

        The score is the language's probability for an average word of the text, times the fraction
        of words with known features. Ties are broken by language name. Null texts and texts without
        letters yield `und` with score 0, as does every text if the model has no languages.
        """
        languages, gains = self.languages, self.gains

        @F.arrow_udf("lang STRING, score DOUBLE")
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = None
            for texts in batches:
                scorer = scorer or _Scorer(languages, gains.value)
                yield scorer.identify(texts)

        return identify(_extract_letter_words(text_or_empty(text_column)))

    def recognises(self, min_score: float, min_familiar: float) -> Column:
        """Return whether `text` meets `min_score` and the familiar n-gram ratio `min_familiar`."""
        languages, gains = self.languages, self.gains
        ngram_lengths = np.array(self.telling_lengths or [0])

        @F.arrow_udf("boolean")
        def is_known_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = None
            for texts in batches:
                scorer = scorer or _Scorer(languages, gains.value)
                scores, familiar_ratios = scorer.weigh(texts, ngram_lengths)
                yield pa.array(
                    (scores >= min_score) & (familiar_ratios >= min_familiar)
                )

        return is_known_language(_extract_letter_words(text_or_empty()))


def train_identifier(
    labelled_docs: DataFrame,
    texts_per_language: int = 2000,
    features_per_kind: int | None = None,
) -> LanguageIdentifier:
    """Train a language identifier using only the `text` and `lang` columns.

    At most `texts_per_language` distinct texts are sampled per language, by hash. The model keeps
    all their words and n-grams unless `features_per_kind` limits it to the most frequent words and
    the most frequent n-grams of each length. Rows with a null text or language are ignored, and
    texts are deduplicated.
    """
    spark = labelled_docs.sparkSession
    ship_library(spark)
    sample = _sample_per_language(labelled_docs, texts_per_language).repartition(
        get_task_slots(spark), "text"
    )
    word = F.explode(_extract_letter_words(F.col("text"))).alias("word")
    text_id = F.col("place")
    vocabulary = (
        sample.select("lang", text_id, word)
        .groupBy("lang", "word")
        .agg(
            F.count("*").alias("count"),
            F.min(text_id).alias("first"),
            F.max(text_id).alias("last"),
        )
        .repartition(get_task_slots(spark), "word")
    )

    kind = F.col("kind")
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    last_start = F.when(kind == _WHOLE_WORD, 1).otherwise(F.length(padded) - kind + 1)
    ngram = padded.substr(F.col("start"), kind)
    feature = F.when(kind == _WHOLE_WORD, F.col("word")).otherwise(ngram)
    counts = (
        vocabulary.withColumn(
            "kind", F.explode(F.sequence(F.lit(0), F.lit(_MAX_NGRAM_LENGTH)))
        )
        .filter(last_start >= 1)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy("lang", "kind", feature.alias("feature"))
        .agg(
            F.sum("count").alias("count"),
            (F.min("first") < F.max("last")).alias("familiar"),
        )
        .filter(F.col("feature") != " ")
    )
    window = Window.partitionBy("lang", "kind")
    if features_per_kind is not None:
        rank = F.row_number().over(window.orderBy(F.desc("count"), "feature"))
        counts = counts.withColumn("place", rank).filter(
            F.col("place") <= features_per_kind
        )
    gain = _PENALTY + F.log10(F.col("count") / F.sum("count").over(window))
    gains = counts.withColumn("gain", gain).filter("gain > 0")
    gains = materialize(gains.drop("place"), "languages")
    if gains.count() > _MAX_MODEL_ROWS:
        raise ValueError(
            "the model is too large to broadcast; set a lower features_per_kind"
        )
    table = gains.drop("count").toArrow()
    table = table.sort_by([(name, "ascending") for name in ("kind", "feature", "lang")])
    languages = tuple(sorted(table["lang"].unique().to_pylist()))
    ngram_lengths = _select_ngram_lengths(gains)
    return LanguageIdentifier(
        languages,
        spark.sparkContext.broadcast(table),
        tuple(ngram_lengths.get(language, 0) for language in languages),
    )


def filter_known_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.3,
    min_familiar: float = 0.5,
) -> DataFrame:
    """Filter `docs` to rows in one of the model's languages, preserving all columns.

    A text must reach `min_score` and have a familiar n-gram ratio of at least `min_familiar`.
    If the model has no languages, texts cannot be scored and only those without letters are dropped.
    """
    has_letter = text_or_empty().rlike(r"\p{L}")
    if not identifier.languages:
        return docs.filter(has_letter)
    return docs.filter(has_letter & identifier.recognises(min_score, min_familiar))


def _select_ngram_lengths(gains: DataFrame) -> dict[str, int]:
    """Return each language's maximum n-gram length that reaches `_HELD_OUT_COVERAGE`."""
    coverage = F.sum(F.col("count") * F.col("familiar").cast("int")) / F.sum("count")
    coverage_by_kind = gains.groupBy("lang", "kind").agg(coverage.alias("coverage"))
    eligible_kinds = coverage_by_kind.filter(F.col("coverage") >= _HELD_OUT_COVERAGE)
    return dict(eligible_kinds.groupBy("lang").max("kind").collect())


def _extract_letter_words(text: Column) -> Column:
    """Extract lowercased runs of letters. Scripts without spaces split every 64 characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}[\p{L}\p{M}]{0,63}"), 0)


def _sample_per_language(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` texts per language, shuffling only a small multiple of that.

    Duplicates have the same hash, so the sampling rate is based on the distinct text count.
    """
    valid_docs = labelled_docs.select("lang", "text").dropna()
    distinct_counts = valid_docs.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts = dict(distinct_counts.take(_MAX_LANGUAGES + 1))
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {_MAX_LANGUAGES} values")
    count_by_lang = F.map_from_arrays(
        F.lit(list(counts)).cast("array<string>"),
        F.lit(list(counts.values())).cast("array<long>"),
    )
    hash_fraction = F.pmod(F.xxhash64("text"), 2**52) / 2**52
    candidates = valid_docs.filter(
        hash_fraction * count_by_lang[F.col("lang")] < 2 * sample_size
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(hash_fraction, "text")
    )
    return (
        candidates.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
    )


class _FeatureMatrix:
    """A sparse feature-by-language matrix of gains for one kind of feature."""

    def __init__(self, table: pa.Table, languages: tuple[str, ...]) -> None:
        encoded = table["feature"].combine_chunks().dictionary_encode()
        self._features = encoded.dictionary
        self._width = len(languages)
        self._sizes = np.bincount(encoded.indices.to_numpy())
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._language = pc.index_in(
            table["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        self._gain = table["gain"].to_numpy()
        self._familiar = table["feature"].filter(table["familiar"]).combine_chunks()

    def are_strange(self, features: pa.Array) -> np.ndarray:
        """Return a mask of the features that are not familiar in any language."""
        return ~pc.is_in(features, self._familiar).to_numpy(zero_copy_only=False)

    def means(
        self, features: pa.Array, word_ids: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return the mean gain of the known features for each word and language."""
        feature_ids = pc.index_in(features, self._features).fill_null(-1).to_numpy()
        feature_ids, word_ids = (
            feature_ids[feature_ids >= 0],
            word_ids[feature_ids >= 0],
        )
        entries = concat_ranges(self._starts[feature_ids], self._sizes[feature_ids])
        flat_indices = (
            word_ids.repeat(self._sizes[feature_ids]) * self._width
            + self._language[entries]
        )
        sums = np.bincount(flat_indices, self._gain[entries], n_words * self._width)
        known_counts = np.bincount(word_ids, minlength=n_words)
        return sums.reshape(n_words, self._width) / np.maximum(known_counts, 1)[:, None]


class _Scorer:
    def __init__(self, languages: tuple[str, ...], gains: pa.Table) -> None:
        self._languages = languages or (UNDETERMINED,)
        self._kinds = [
            _FeatureMatrix(gains.filter(pc.field("kind") == kind), self._languages)
            for kind in range(_MAX_NGRAM_LENGTH + 1)
        ]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and score of each tokenized text."""
        word_counts = pc.list_value_length(texts).to_numpy()
        lang_ids = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        for chunk, words in self._parts(texts, word_counts):
            lang_ids[chunk], scores[chunk] = self._judge(words, word_counts[chunk])
        lang = pc.if_else(
            word_counts > 0, pa.array(self._languages).take(lang_ids), UNDETERMINED
        )
        return pa.StructArray.from_arrays([lang, pa.array(scores)], ["lang", "score"])

    def weigh(
        self, texts: pa.Array, ngram_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and familiar n-gram ratio of each tokenized text."""
        word_counts = pc.list_value_length(texts).to_numpy()
        scores, familiar_ratios = np.zeros((2, len(texts)))
        for chunk, words in self._parts(texts, word_counts):
            lang_ids, scores[chunk] = self._judge(words, word_counts[chunk])
            familiar_ratios[chunk] = self._familiar_shares(
                words, word_counts[chunk], ngram_lengths[lang_ids]
            )
        return scores, familiar_ratios

    def _parts(
        self, texts: pa.Array, word_counts: np.ndarray
    ) -> Iterator[tuple[slice, pa.Array]]:
        for chunk in slice_by_weight(
            word_counts, _MAX_SCORES_PER_BATCH // max(4, len(self._languages))
        ):
            yield chunk, texts[chunk].flatten().dictionary_encode()

    def _familiar_shares(
        self, encoded: pa.Array, word_counts: np.ndarray, ngram_lengths: np.ndarray
    ) -> np.ndarray:
        words = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        text_ids = np.arange(len(word_counts)).repeat(word_counts)
        ratios = np.ones(len(word_counts))
        # Skip familiar words, since all their n-grams are familiar too.
        unfamiliar_word_ids = np.flatnonzero(
            self._kinds[_WHOLE_WORD].are_strange(words)
        )
        for length in np.unique(ngram_lengths[ngram_lengths > 0]).tolist():
            ngrams, source_indices = _ngrams(words.take(unfamiliar_word_ids), length)
            is_unfamiliar = self._kinds[length].are_strange(ngrams)
            n_unfamiliar = np.bincount(
                unfamiliar_word_ids[source_indices], is_unfamiliar, len(words)
            )
            n_total = np.maximum(pc.utf8_length(words).to_numpy() + 3 - length, 0)
            n_unfamiliar, n_total = (
                np.bincount(text_ids, n[word_ids], len(word_counts))
                for n in (n_unfamiliar, n_total)
            )
            ratios = np.where(
                ngram_lengths == length,
                1 - n_unfamiliar / np.maximum(n_total, 1),
                ratios,
            )
        return ratios

    def _judge(
        self, encoded: pa.Array, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        gains = self._word_gains(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        text_ids = np.arange(len(word_counts)).repeat(word_counts)
        columns = [*gains.T, gains.any(axis=1)]
        sums = [
            np.bincount(text_ids, column[word_ids], len(word_counts))
            for column in columns
        ]
        *means, scored_ratios = sums / np.maximum(word_counts, 1)
        relative_likelihoods = 10 ** (means - np.max(means, axis=0))
        return np.argmax(means, axis=0), scored_ratios / relative_likelihoods.sum(
            axis=0
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = self._kinds[_WHOLE_WORD].means(words, np.arange(len(words)), len(words))
        for length in range(_MAX_NGRAM_LENGTH, 0, -1):
            unscored_ids = np.flatnonzero(~gains.any(axis=1))
            ngrams, source_indices = _ngrams(words.take(unscored_ids), length)
            gains[unscored_ids] = self._kinds[length].means(
                ngrams, source_indices, len(unscored_ids)
            )
        return gains


def _ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams of the space-padded words and the index of each n-gram's source word."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    counts = pc.utf8_length(padded).to_numpy() - length + 1
    source_indices = [
        np.flatnonzero(counts > start) for start in range(counts.max(initial=1))
    ]
    ngrams = [
        pc.utf8_slice_codeunits(padded.take(indices), start, start + length)
        for start, indices in enumerate(source_indices)
    ]
    return pa.concat_arrays(ngrams), np.concatenate(source_indices)
