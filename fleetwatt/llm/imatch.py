"""I-Match fingerprints (Chowdhury et al., 2002) with randomized lexicons (Kolcz et al., 2004).

The lexicon contains the terms within an inverse document frequency (IDF) range, excluding the most
and least common words. A digest hashes a text's sorted, distinct lexicon terms, so it is invariant
to word order, case and out-of-lexicon words. A fingerprint has one digest per random subset of the
lexicon, so an edit only affects the subsets containing the changed terms. Matching digests on a
dense subset indicate a near duplicate, while sparse subsets measure lower levels of similarity.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    log,
    sha2,
    split,
    struct,
    try_divide,
    when,
)
from xxhash import xxh3_64_hexdigest, xxh3_64_intdigest, xxh32_hexdigest

from fleetwatt.llm import ragged
from fleetwatt.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    prepare_executors,
    release_memory,
    sanitized_text_col,
)
from fleetwatt.llm.words import split_casefolded_words, lookup_indices
from fleetwatt.sources.scratch import materialize

# Number of subsets per lexicon sampling rate. Partially overlapping texts tend to match only on
# subsets containing one or two of their terms, so each text length needs many at a suitable rate.
SUBSETS_BY_RATE = {
    1.0: 1,
    2 / 3: 3,
    1 / 4: 3,
    1 / 16: 6,
    1 / 48: 12,
    1 / 128: 16,
    1 / 512: 23,
}
KEEP_RATES = tuple(
    rate for rate, n_subsets in SUBSETS_BY_RATE.items() for _ in range(n_subsets)
)
# Subsets below this rate have too few terms to identify a text, so they use 32-bit digests, not 64.
_MIN_DENSE_RATE = 1 / 8
_SEPARATOR = "-"


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of the terms within the IDF range, and its row count."""

    terms: DataFrame
    size: int


@dataclass(frozen=True)
class FingerprintConfig:
    """Fingerprint settings. Fingerprints are only comparable under the same config and lexicon.

    Texts with fewer than ``min_terms`` lexicon terms fall back to using all their terms, so that
    unrelated short texts don't collide on an empty term set.
    """

    keep_rates: Sequence[float] = KEEP_RATES
    min_terms: int = 5
    seed: int = 0

    def fingerprints(
        self, texts: pa.StringArray, lexicon: pa.StringArray
    ) -> pa.StringArray:
        """Return each text's hyphen-separated hex digests, with "" for each empty subset."""
        text_indices, term_ids, terms = _distinct_terms(texts)
        in_lexicon = np.zeros(len(terms) + 1, bool)
        in_lexicon[lookup_indices(lexicon, terms)] = True
        use_all_terms = (
            np.bincount(text_indices, in_lexicon[term_ids], len(texts)) < self.min_terms
        )
        is_included = in_lexicon[term_ids] | use_all_terms[text_indices]

        term_strings = terms.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, term_strings), "<u8", len(terms))
        hashes, ranks = np.unique(hashes, return_inverse=True)
        sorted_keys = np.sort(
            text_indices[is_included] << 32 | ranks[term_ids[is_included]]
        )
        offsets = np.searchsorted(sorted_keys >> 32, np.arange(len(texts) + 1))
        ranks = sorted_keys & 0xFFFFFFFF

        digests = []
        for subset_idx, rate in enumerate(self.keep_rates):
            # Multiply by a random odd number to derive a separate hash function for each subset.
            subset_hashes = hashes * np.uint64(
                xxh3_64_intdigest(f"{self.seed}/{subset_idx}") | 1
            )
            sampled_indices = np.flatnonzero(
                (subset_hashes <= rate * 2.0**64).take(ranks)
            )
            hash_bytes = hashes.take(ranks.take(sampled_indices)).tobytes()
            byte_ranges = pairwise(
                (8 * np.searchsorted(sampled_indices, offsets)).tolist()
            )
            hash_fn = xxh3_64_hexdigest if rate >= _MIN_DENSE_RATE else xxh32_hexdigest
            digests.append(
                [
                    hash_fn(hash_bytes[start:stop]) if start < stop else ""
                    for start, stop in byte_ranges
                ]
            )
        return pa.array(map(_SEPARATOR.join, zip(*digests)), pa.string())


def build_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(5000),
    *,
    text_col: str = "text",
) -> Lexicon:
    """Build a lexicon of terms whose IDF, ``ln(n_docs / doc_freq)``, is in ``[min_idf, max_idf]``.

    Terms are case-folded alphanumeric sequences. Null texts and duplicate rows count as documents.
    Regardless of corpus size, the lexicon is bounded by ``exp(max_idf)`` times the average number
    of distinct terms per document.
    """

    def count_doc_freqs(batches: Batches) -> Iterator[list]:
        for batch in batches:
            _, term_ids, terms = _distinct_terms(batch.column(0))
            yield [terms, np.bincount(term_ids)]

    partial_counts_df = map_batches(
        docs.select(sanitized_text_col(text_col)),
        "term string, holders long",
        count_doc_freqs,
    )
    idf = log(lit(docs.count()) / F.sum("holders"))
    idf_df = partial_counts_df.groupBy("term").agg(idf.alias("idf"))
    terms_df = materialize(idf_df.where(col("idf").between(min_idf, max_idf)))
    return Lexicon(terms_df, terms_df.count())


def with_fingerprints(
    df: DataFrame,
    lexicon: Lexicon,
    columns: Mapping[str, str] | None = None,
    config: FingerprintConfig = FingerprintConfig(),
    *,
    broadcast_terms: int = 2_000_000,
) -> DataFrame:
    """Add full-text fingerprints; ``columns`` maps each output column to its input text column.

    By default, ``fingerprint`` is computed from ``text``, replacing any existing column of that
    name. Identical texts have identical fingerprints. Nulls are treated as empty strings, which
    have no digests. A lexicon of up to ``broadcast_terms`` terms is broadcast to avoid a shuffle.
    Larger lexicons use a join and produce the same result.
    """
    prepare_executors(df.sparkSession)
    columns = columns or {"fingerprint": "text"}
    if lexicon.size > broadcast_terms:
        for output_col, text_col in columns.items():
            df = _with_joined_fingerprint(df, lexicon, config, output_col, text_col)
        return df
    fingerprint_udf = _broadcast_fingerprint(lexicon, config)
    return df.withColumns(
        {
            output_col: fingerprint_udf(sanitized_text_col(input_col))
            for output_col, input_col in columns.items()
        }
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching digests, ignoring subsets empty in both fingerprints."""
    left_digests, right_digests = (
        split(fingerprint, _SEPARATOR) for fingerprint in (left, right)
    )
    pairs = arrays_zip(left_digests.alias("a"), right_digests.alias("b"))
    non_empty = F.filter(pairs, lambda pair: (pair["a"] != "") | (pair["b"] != ""))
    matches = F.filter(non_empty, lambda pair: pair["a"] == pair["b"])
    return when(left == right, 1.0).otherwise(
        try_divide(F.size(matches), F.size(non_empty))
    )


def _broadcast_fingerprint(
    lexicon: Lexicon, config: FingerprintConfig
) -> Callable[[Column], Column]:
    terms = lexicon.terms.select("term").toArrow()["term"].combine_chunks()
    broadcast_lexicon = lexicon.terms.sparkSession.sparkContext.broadcast(terms)

    # A scalar UDF lets all columns share one Python worker. An iterator UDF needs one per column.
    @arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = config.fingerprints(texts, broadcast_lexicon.value)
        release_memory()
        return fingerprints

    return fingerprint


def _with_joined_fingerprint(
    df: DataFrame,
    lexicon: Lexicon,
    config: FingerprintConfig,
    output_col: str,
    text_col: str,
) -> DataFrame:
    """Add a fingerprint column by joining the terms of each distinct text to the lexicon."""

    @arrow_udf("string")
    def fingerprint(texts: pa.Array, terms: pa.Array) -> pa.Array:
        return config.fingerprints(texts, terms.flatten())

    def tokenize_batch(texts: pa.StringArray) -> list:
        return [split_casefolded_words(texts).as_lists()]

    join_key = sha2(sanitized_text_col(text_col), 256).alias("key")
    texts_df = df.select(
        join_key, sanitized_text_col(text_col).alias("text")
    ).distinct()
    words_df = map_texts(
        texts_df, "text", ["key"], "words array<string>", tokenize_batch
    )
    terms_df = words_df.select("key", explode(array_distinct("words")).alias("term"))
    matched_terms_df = terms_df.join(lexicon.terms, "term", "left_semi")
    term_lists_df = matched_terms_df.groupBy("key").agg(
        collect_list("term").alias("terms")
    )
    fingerprints_df = texts_df.join(term_lists_df, "key", "left").select(
        "key", fingerprint("text", "terms")
    )
    # Materialize so that Spark can split skewed join partitions caused by heavily duplicated texts.
    materialized_df = materialize(fingerprints_df.toDF("key", "print"))
    joined_df = df.select(join_key, struct("*").alias("row")).join(
        materialized_df, "key"
    )
    return joined_df.select(
        col("row").withField(output_col, col("print")).alias("row")
    ).select("row.*")


def _distinct_terms(
    texts: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Return the distinct (text index, term id) pairs as two arrays, plus the term dictionary."""
    words = split_casefolded_words(texts)
    encoded = words.values.dictionary_encode()
    pairs = ragged.distinct(words.owners << 32 | encoded.indices.to_numpy())
    return pairs >> 32, pairs & 0xFFFFFFFF, encoded.dictionary
