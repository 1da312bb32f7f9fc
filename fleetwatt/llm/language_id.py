"""Language identification with word-to-n-gram backoff (HeLI, Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known character n-grams, using the largest n with
a match. A text's score for a language is the mean of its word scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64

from fleetwatt.llm import ragged
from fleetwatt.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    quoted_col,
    sanitized_text_col,
)
from fleetwatt.llm.words import (
    Words,
    split_casefolded_words,
    lookup_indices,
    string_array,
    utf8_bytes,
)
from fleetwatt.sources.scratch import materialize

UNDETERMINED = "und"
# Fallback relative frequency for a feature that was not seen in a language.
UNSEEN_FEATURE_FREQUENCY = 1e-7
_WHOLE_WORD_WIDTH = 0
_SAMPLE_HASH_BUCKETS = 1 << 53


class LanguageIdentifier:
    """Language classifier based on relative frequencies of words and character n-grams.

    ``features`` has columns ``lang``, ``width`` (0 for whole words), ``feature`` and ``frequency``.
    """

    def __init__(self, features: pa.Table):
        self.languages: list[str] = sorted(features["lang"].unique().to_pylist())
        widths = sorted(
            set(features["width"].unique().to_pylist()) - {_WHOLE_WORD_WIDTH},
            reverse=True,
        )
        self._backoff = [
            (
                width,
                _LogRatioTable(
                    features.filter(pc.field("width") == width), self.languages
                ),
            )
            for width in (_WHOLE_WORD_WIDTH, *widths)
        ]

    def predict(
        self,
        docs: DataFrame,
        *,
        text_col: str = "text",
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``keep`` columns plus ``lang_pred`` and ``score`` for each row's full text.

        ``score`` is the predicted language's normalized per-word likelihood: near 1 for monolingual
        text, near 0.5 for an even mix of two languages. Ties are broken alphabetically. Null texts
        and texts without letters get ``und`` with score 0, as do all texts if the model has no
        languages. Duplicate rows are scored independently. Runs in one scan with no shuffle.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double"
        return map_texts(
            docs,
            text_col,
            keep,
            schema,
            lambda texts: broadcast_model.value.classify(texts),
        )

    def classify(self, texts: pa.StringArray) -> tuple[list[str], np.ndarray]:
        """Return the predicted language and score for each text in a batch."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words = split_casefolded_words(texts, digits=False)
        encoded = words.values.dictionary_encode()
        text_ids = words.owners
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        log_ratios = self._word_gains(encoded.dictionary)
        totals = np.array(
            [
                np.bincount(text_ids, row.take(word_ids), len(texts))
                for row in log_ratios
            ]
        )
        means = totals / np.maximum(words.counts, 1)
        scores = 1 / np.exp(means - means.max(axis=0)).sum(axis=0)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages, object)[means.argmax(axis=0)]
        return (
            np.where(has_letters, predictions, UNDETERMINED).tolist(),
            scores * has_letters,
        )

    def _word_gains(self, words: pa.StringArray) -> np.ndarray:
        """Return log-likelihood ratios against an unseen feature, indexed by language and word."""
        log_ratios = np.zeros((len(self.languages), len(words)))
        pending = np.arange(len(words))
        for width, table in self._backoff:
            found, means = table.mean_gains(_features(words.take(pending), width))
            log_ratios[:, pending[found]] = means[:, found]
            pending = pending[~found]
        return log_ratios


def fit_language_identifier(
    docs: DataFrame,
    *,
    rows_per_language: int = 4000,
    max_features: int = 400_000,
    max_gram: int = 4,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
) -> LanguageIdentifier:
    """Fit a language identifier on labeled rows, ignoring unlabeled rows and null texts.

    Languages with more than ``rows_per_language`` rows are downsampled to roughly that many by
    hashing the ID. Only the top ``max_features`` words and n-grams by relative frequency are kept,
    which bounds the model size for any corpus. Rarer words are scored by backoff.
    """
    input_df = docs.select(
        quoted_col(lang_col).cast("string").alias("lang"),
        (
            pmod(xxhash64(quoted_col(id_col)), lit(_SAMPLE_HASH_BUCKETS))
            / _SAMPLE_HASH_BUCKETS
        ).alias("draw"),
        quoted_col(text_col).alias("text"),
    )
    rates_df = materialize(
        input_df.groupBy("lang").agg((rows_per_language / count("*")).alias("rate"))
    )
    sample_df = input_df.join(rates_df, "lang").where(col("draw") < col("rate"))

    def count_features(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                words, counts = (
                    split_casefolded_words(texts, digits=False)
                    .values.value_counts()
                    .flatten()
                )
                for width in range(max_gram + 1):
                    features = _features(words, width)
                    encoded = features.values.dictionary_encode()
                    totals = np.bincount(
                        encoded.indices, np.repeat(counts, features.counts)
                    )
                    size = len(totals)
                    yield [
                        pa.repeat(lang, size),
                        np.full(size, width),
                        encoded.dictionary,
                        totals,
                    ]

    schema = "lang string, width int, feature string, n double"
    texts_df = sample_df.select("lang", sanitized_text_col("text").alias("text"))
    partial_counts_df = map_batches(texts_df, schema, count_features)
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "width", "feature").agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.groupBy("lang", "width").agg(F.sum("n").alias("total"))
    features_df = (
        counts_df.join(materialize(totals_df), ["lang", "width"])
        .select(
            "lang", "width", "feature", (col("n") / col("total")).alias("frequency")
        )
        .where(col("frequency") > UNSEEN_FEATURE_FREQUENCY)
        .orderBy(desc("frequency"), "feature", "width", "lang")
    )
    return LanguageIdentifier(features_df.limit(max_features).toArrow())


class _LogRatioTable:
    """Sparse lookup table of log(frequency / unseen frequency) for features of one width."""

    def __init__(self, table: pa.Table, languages: list[str]):
        table = table.sort_by("feature")
        self._features, sizes = (
            table["feature"].combine_chunks().value_counts().flatten()
        )
        self._sizes = sizes.to_numpy()
        self._starts = ragged.lengths_to_offsets(self._sizes)
        self._n_languages = len(languages)
        self._languages = lookup_indices(
            table["lang"], pa.array(languages, pa.string())
        ).astype(np.int64)
        self._gains = np.log(table["frequency"].to_numpy() / UNSEEN_FEATURE_FREQUENCY)

    def mean_gains(self, features: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of words with known features and their mean log ratios per language."""
        n_words = len(features.counts)
        feature_ids = lookup_indices(features.values, self._features)
        word_ids = features.owners[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        sizes = self._sizes[feature_ids]
        entry_indices = ragged.concat_ranges(self._starts[feature_ids], sizes)
        flat_indices = self._languages[entry_indices] * n_words + np.repeat(
            word_ids, sizes
        )
        sums = np.bincount(
            flat_indices, self._gains[entry_indices], self._n_languages * n_words
        )
        n_known = np.bincount(word_ids, minlength=n_words)
        return n_known > 0, sums.reshape(self._n_languages, n_words) / np.maximum(
            n_known, 1
        )


def _features(words: pa.StringArray, width: int) -> Words:
    """Return the character n-grams of each space-padded word, or the word itself for width 0."""
    if width == _WHOLE_WORD_WIDTH:
        return Words(words, np.arange(len(words) + 1))
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    data, _ = utf8_bytes(padded)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    lengths = pc.utf8_length(padded).to_numpy()
    counts = np.maximum(lengths - width + 1, 0)
    starts = ragged.concat_ranges(ragged.lengths_to_offsets(lengths)[:-1], counts)
    sizes = char_offsets[starts + width] - char_offsets[starts]
    ngrams = string_array(
        data[ragged.concat_ranges(char_offsets[starts], sizes)],
        ragged.lengths_to_offsets(sizes),
    )
    return Words(ngrams, ragged.lengths_to_offsets(counts))
