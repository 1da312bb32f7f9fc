"""Text scoring with a hidden Markov language model trained on the full corpus using Baum-Welch.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. States emit
the most frequent tokens directly. All other tokens map to a single rare-word symbol, whose
probability is divided by add-one smoothed corpus counts, so every word has its own probability.

The full word counts stay in a DataFrame. A bounded set of the most frequent words is broadcast to
the executors, which removes the hot keys from the join that looks up the remaining counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log10,
    monotonically_increasing_id,
    size,
    struct,
    zeroifnull,
)

from fleetwatt.llm import ragged
from fleetwatt.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    quoted_col,
    sanitized_text_col,
)
from fleetwatt.llm.hmm import Hmm
from fleetwatt.llm.words import Words, lookup_indices, split_on_whitespace, utf8_bytes
from fleetwatt.sources.scratch import materialize, scratch_scope

_END, _RARE, _FIRST_WORD = 0, 1, 2
_SYMBOL_DTYPE = np.dtype("<u2")
_TOKENS_PER_STEP = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words and their counts; the top ``n_emitted`` get their own HMM symbols."""

    words: pa.StringArray
    counts: np.ndarray
    n_emitted: int

    def encode(self, texts: pa.StringArray) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return words, vocabulary ranks (-1 if absent) and symbols with an end token per text."""
        words = split_on_whitespace(texts)
        ranks = lookup_indices(words.values, self.words)
        symbols = np.where(
            (ranks >= 0) & (ranks < self.n_emitted), ranks + _FIRST_WORD, _RARE
        )
        return (
            words,
            ranks,
            np.insert(symbols.astype(_SYMBOL_DTYPE), words.bounds[1:], _END),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM and the word counts of its training corpus (columns ``word`` and ``n``)."""

    hmm: Hmm
    vocabulary: Vocabulary
    word_counts: DataFrame
    n_docs: int
    n_words: int
    n_distinct_words: int

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return self.n_words + self.n_docs

    def score(
        self,
        docs: DataFrame,
        *,
        text_col: str = "text",
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Score each row's full text and return the ``keep`` columns plus four metrics.

        ``n_tokens`` counts all tokens and ``n_known`` counts those seen in training. ``score`` is
        the text's log10 probability under the model, and ``base_score`` is an add-one unigram
        baseline. Null and empty texts contain only the end token. Duplicate rows are scored
        independently.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.hmm, self.vocabulary)
        )

        def score_batch(texts: pa.StringArray) -> list:
            hmm, vocabulary = broadcast_model.value
            words, ranks, symbols = vocabulary.encode(texts)
            log_counts = np.append(np.log10(vocabulary.counts + 1), 0.0)[ranks]
            rare_log_counts = log_counts * (ranks >= vocabulary.n_emitted)
            is_rare = (ranks < 0) | (ranks >= vocabulary.n_emitted)
            text_ids, lengths = words.owners, words.counts + 1
            sums = [
                np.bincount(text_ids, values, len(texts))
                for values in (log_counts, rare_log_counts, is_rare)
            ]
            tail_words = words.where(ranks < 0).as_lists()
            return [lengths, hmm.log_likelihoods(symbols, lengths), *sums, tail_words]

        schema = (
            "n_tokens long, symbol_score double, head_logs double, rare_logs double, "
            "n_rare double, tail array<string>"
        )
        output_cols = ("n_tokens", "n_known", "base_score", "score")
        passthrough = struct(
            *(quoted_col(name) for name in keep if name.lower() not in output_cols)
        )
        input_df = docs.select(
            passthrough.alias("kept"), quoted_col(text_col).alias("text")
        )
        partial_scores_df = map_texts(input_df, "text", ["kept"], schema, score_batch)
        partial_scores_df = materialize(
            partial_scores_df.withColumn("row", monotonically_increasing_id())
        )
        tail_stats_df = (
            partial_scores_df.select("row", explode("tail").alias("word"))
            .join(self.word_counts, "word")
            .groupBy("row")
            .agg(count("*"), F.sum(log10(col("n") + 1)))
            .toDF("row", "tail_known", "tail_logs")
        )
        scored_df = partial_scores_df.withColumn("tail", size("tail")).join(
            tail_stats_df, "row", "left"
        )

        n_types = self.n_distinct_words + (self.n_docs > 0)
        emitted_counts = self.vocabulary.counts[: self.vocabulary.n_emitted]
        rare_mass = (
            self.n_words + self.n_distinct_words + 1 - int((emitted_counts + 1).sum())
        )
        tail_log_sum = zeroifnull("tail_logs")
        n_known = col("n_tokens") - col("tail") + zeroifnull("tail_known")
        base_score = col("head_logs") + tail_log_sum + math.log10(self.n_docs + 1)
        base_score -= col("n_tokens") * math.log10(self.n_tokens + n_types + 1)
        rare_log_prob = (
            col("rare_logs") + tail_log_sum - col("n_rare") * math.log10(rare_mass)
        )
        return scored_df.select(
            "kept.*",
            "n_tokens",
            (n_known - int(self.n_docs == 0)).alias("n_known"),
            base_score.alias("base_score"),
            (col("symbol_score") + rare_log_prob).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    *,
    n_states: int = 8,
    iterations: int = 4,
    emitted_words: int = 30_000,
    head_words: int = 200_000,
    segment_tokens: int = 256,
    seed: int = 0,
    text_col: str = "text",
) -> LanguageModel:
    """Train on all tokens of all rows, including duplicates. Null texts are treated as empty.

    Each iteration scans the encoded corpus once and aggregates expected counts with a shuffle.
    Training splits texts into consecutive segments of ``segment_tokens`` to bound memory use;
    scoring never splits a text. ``emitted_words`` and ``head_words`` limit how much data is
    collected and broadcast. Empty input produces a model with no known tokens.
    """
    if (
        not 0
        <= emitted_words
        <= min(head_words, np.iinfo(_SYMBOL_DTYPE).max - _FIRST_WORD)
    ):
        raise ValueError("emitted_words must fit in head_words and in 16-bit symbols")

    def count_words(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield split_on_whitespace(batch.column(0)).values.value_counts().flatten()

    texts_df = docs.select(sanitized_text_col(text_col).alias("text"))
    partial_counts_df = map_batches(texts_df, "word string, n long", count_words)
    word_counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    )
    n_distinct, n_words = word_counts_df.agg(count("*"), zeroifnull(F.sum("n"))).first()
    n_docs = docs.count()
    vocabulary = _build_vocabulary(word_counts_df, head_words, emitted_words)

    emitted_counts = vocabulary.counts[: vocabulary.n_emitted]
    hmm = Hmm.seeded(
        np.array([n_docs, n_words - emitted_counts.sum(), *emitted_counts]),
        n_states,
        seed,
    )
    with scratch_scope():
        segments_df = materialize(
            _encode_segments(texts_df, vocabulary, segment_tokens)
        )
        for _ in range(iterations):
            hmm = Hmm.from_counts(_expected_counts(segments_df, hmm))
    return LanguageModel(hmm, vocabulary, word_counts_df, n_docs, n_words, n_distinct)


def _build_vocabulary(
    word_counts_df: DataFrame, head_words: int, emitted_words: int
) -> Vocabulary:
    """Build a vocabulary using the lowest count threshold that keeps at most ``head_words`` words.

    Singletons never get their own symbol, so the rare-word symbol learns the rate of unseen words.
    """
    histogram = (
        word_counts_df.groupBy("n").count().orderBy(desc("n")).take(head_words + 1)
    )
    running_totals = np.cumsum([row["count"] for row in histogram])
    excluded_counts = [
        row["n"] for row, total in zip(histogram, running_totals) if total > head_words
    ]
    top_words = word_counts_df.where(
        col("n") > max(excluded_counts, default=0)
    ).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    counts = top_words["n"].to_numpy()
    n_emitted = min(emitted_words, int((counts > 1).sum()))
    return Vocabulary(top_words["word"].combine_chunks(), counts, n_emitted)


def _encode_segments(
    texts_df: DataFrame, vocabulary: Vocabulary, segment_tokens: int
) -> DataFrame:
    broadcast_vocabulary = texts_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            words, _, symbols = broadcast_vocabulary.value.encode(batch.column(0))
            positions = ragged.concat_ranges(
                np.zeros_like(words.counts), words.counts + 1
            )
            segment_starts = np.flatnonzero(positions % segment_tokens == 0)
            yield [
                [segment.tobytes() for segment in np.split(symbols, segment_starts[1:])]
            ]

    return map_batches(texts_df, "symbols binary", encode_batches)


def _expected_counts(segments_df: DataFrame, hmm: Hmm) -> np.ndarray:
    """Run the E-step: accumulate expected counts per task, then sum matrix rows across tasks."""
    n_states = len(hmm.initial)
    shape = (1 + n_states + len(hmm.emission), n_states)
    broadcast_hmm = segments_df.sparkSession.sparkContext.broadcast(hmm)

    def accumulate_counts(batches: Batches) -> Iterator[list]:
        counts = np.zeros(shape)
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(0))
            symbols = data.view(_SYMBOL_DTYPE)
            offsets = offsets // _SYMBOL_DTYPE.itemsize
            lengths = np.diff(offsets)
            for start, stop in ragged.split_by_size(lengths, _TOKENS_PER_STEP):
                chunk = symbols[offsets[start] : offsets[stop]]
                counts += broadcast_hmm.value.expected_counts(
                    chunk, lengths[start:stop]
                )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield [nonzero_rows, *counts[nonzero_rows].T]

    state_cols = [f"state_{state}" for state in range(n_states)]
    schema = ", ".join(["row long", *(f"{state} double" for state in state_cols)])
    totals = (
        map_batches(segments_df, schema, accumulate_counts)
        .groupBy("row")
        .sum(*state_cols)
        .toArrow()
    )
    broadcast_hmm.destroy()
    counts = np.zeros(shape)
    counts[totals["row"].to_numpy()] = np.column_stack(totals.columns[1:])
    return counts
