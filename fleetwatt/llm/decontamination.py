"""Detect benchmark contamination in training documents with BM25 retrieval and n-gram overlap.

Documents are split into sliding-window passages with 50% overlap. Benchmark items are bucketed by
length, rounded up to a power of two, and each bucket's index is queried with passages of twice that
length, so any copy of an item is fully contained in at least one passage. The indexes are broadcast
to avoid shuffling the documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    log1p,
    pmod,
    size,
    xxhash64,
)

from fleetwatt.llm import ragged
from fleetwatt.llm.batches import (
    Batches,
    map_batches,
    quoted_col,
    prepare_executors,
    release_memory,
    sanitized_text_col,
)
from fleetwatt.llm.bm25 import Bm25Index
from fleetwatt.llm.words import Words, split_casefolded_words, lookup_indices
from fleetwatt.sources.scratch import materialize

MAX_INDEX_WORDS = 2_000_000
_MIN_STRIDE = 64


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for matching a passage to a benchmark item.

    A passage is a candidate if its BM25 score is at least ``min_score`` times the item's
    self-score. Question and answer overlap are the fractions of their words covered by n-grams of
    size ``run_words`` that also occur in the passage. Either both must reach ``joint_overlap``, or
    one must reach ``lone_overlap`` with at least ``lone_words`` matched words, so a leaked question
    is flagged but a short answer is not. Matches of fewer than ``min_words`` words in total are
    ignored as common phrases, even if they cover the entire item.
    """

    min_score: float = 0.4
    run_words: int = 3
    joint_overlap: float = 0.5
    lone_overlap: float = 0.8
    lone_words: int = 8
    min_words: int = 5

    def __post_init__(self):
        if not 0 < self.min_score <= 1:
            raise ValueError(
                f"min_score must be above 0 and at most 1, not {self.min_score}"
            )

    def verify(
        self, item: list[int], n_question: int, passage: list[int]
    ) -> list[float] | None:
        """Return the question and answer overlaps, or None if they do not meet the thresholds.

        An empty question or answer has an overlap of 1.
        """
        parts = (item[:n_question], item[n_question:])
        match_counts = [
            _count_shared_ngram_words(part, passage, self.run_words) for part in parts
        ]
        overlaps = [
            n / len(part) if part else 1.0 for n, part in zip(match_counts, parts)
        ]
        single_match = any(
            n >= self.lone_words and overlap >= self.lone_overlap
            for n, overlap in zip(match_counts, overlaps)
        )
        joint_match = (
            min(overlaps) >= self.joint_overlap and sum(match_counts) >= self.min_words
        )
        return overlaps if single_match or joint_match else None


def prepare_benchmark_items(
    benchmark: DataFrame,
    *,
    id_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Tokenize items into ``item_id``, case-folded ``words`` and question length ``n_question``.

    Without ``answer_col``, each item is treated as a completion task: the first half of its words
    is the question and the rest is the answer. Duplicates and items with no words are dropped.
    """
    answer = sanitized_text_col(answer_col) if answer_col else lit("")
    qa_df = benchmark.select(
        quoted_col(id_col), sanitized_text_col(question_col), answer
    ).toDF("item_id", "q", "a")

    def tokenize_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield [
                batch["item_id"],
                *(
                    split_casefolded_words(batch[col_name]).as_lists()
                    for col_name in "qa"
                ),
            ]

    schema = (
        f"item_id {dict(qa_df.dtypes)['item_id']}, q array<string>, a array<string>"
    )
    qa_df = map_batches(qa_df.distinct(), schema, tokenize_batches)
    n_question = size("q") if answer_col else ceil(size("q") / 2)
    items = qa_df.select("item_id", concat("q", "a"), n_question)
    return items.toDF("item_id", "words", "n_question").where(size("words") > 0)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    *,
    index_words: int = MAX_INDEX_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and matching item from ``prepare_benchmark_items``.

    The columns are ``doc_id``, ``item_id`` and the best passage's ``bm25_score``,
    ``question_overlap`` and ``answer_overlap``, each in [0, 1]. Matching ignores case and
    punctuation. Null and empty texts never match, and documents are not deduplicated. The result
    is empty if either input is empty.

    Each scan covers about ``index_words`` benchmark words, which limits the broadcast size. Larger
    benchmarks require multiple scans, all using global term statistics.
    """
    spark = docs.sparkSession
    texts_df = docs.select(
        quoted_col(id_col).alias("doc_id"), sanitized_text_col(text_col).alias("text")
    )
    schema = (
        f"doc_id {dict(texts_df.dtypes)['doc_id']}, item_id {dict(items.dtypes)['item_id']}, "
        "bm25_score double, question_overlap double, answer_overlap double"
    )

    def search_shard(searcher: _BenchmarkSearcher) -> DataFrame:
        broadcast_searcher = spark.sparkContext.broadcast(searcher)

        def match_batches(batches: Batches) -> Iterator[list]:
            for batch in batches:
                text_indices, *match_columns = broadcast_searcher.value.matches(
                    batch["text"], criteria
                )
                yield [batch["doc_id"].take(text_indices), *match_columns]

        matches_df = materialize(map_batches(texts_df, schema, match_batches))
        broadcast_searcher.destroy()
        return matches_df

    shard_dfs = list(map(search_shard, _build_searchers(items, index_words)))
    return (
        reduce(DataFrame.union, shard_dfs)
        if shard_dfs
        else spark.createDataFrame([], schema)
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    *,
    index_words: int = MAX_INDEX_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns.

    Rows are filtered within their partitions, so there is no shuffle regardless of duplicate texts.
    If the benchmark exceeds ``index_words`` words, results are materialized between scans.
    """
    prepare_executors(docs.sparkSession)
    broadcast_searcher = None
    for searcher in _build_searchers(items, index_words):
        if broadcast_searcher is not None:
            docs = materialize(docs)
            broadcast_searcher.destroy()
        broadcast_searcher = docs.sparkSession.sparkContext.broadcast(searcher)
        docs = docs.where(
            _is_clean(sanitized_text_col(text_col), broadcast_searcher, criteria)
        )
    return docs


def _is_clean(
    text: Column,
    broadcast_searcher: Broadcast[_BenchmarkSearcher],
    criteria: ContaminationCriteria,
) -> Column:
    @arrow_udf("boolean")
    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            text_indices, *_ = broadcast_searcher.value.matches(texts, criteria)
            yield pa.array(np.bincount(text_indices, minlength=len(texts)) == 0)
        release_memory()

    return is_clean(text)


def _build_searchers(
    items: DataFrame, index_words: int
) -> Iterator[_BenchmarkSearcher]:
    """Yield one searcher per shard of about ``index_words`` words, using global BM25 statistics."""
    items = materialize(items)
    n_items, n_words = items.agg(count("*"), F.sum(size("words"))).first()
    if not n_items:
        return
    n_shards = math.ceil(n_words / index_words)
    items = items.withColumn("part", pmod(xxhash64("item_id", "words"), lit(n_shards)))
    doc_freq = count("*")
    terms_df = (
        items.select("part", explode(array_distinct("words")).alias("term"))
        .groupBy("term")
        .agg(
            log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf"),
            collect_set("part").alias("parts"),
        )
    )
    for shard in range(n_shards):
        yield _BenchmarkSearcher(
            items.where(col("part") == shard).toArrow(),
            terms_df.where(array_contains("parts", shard)).drop("parts").toArrow(),
            mean_length=n_words / n_items,
        )


class _BenchmarkSearcher:
    """A shard of benchmark items and their BM25 indexes, broadcast to the executors."""

    def __init__(self, items: pa.Table, terms: pa.Table, mean_length: float):
        words = items["words"].combine_chunks()
        lengths = words.value_lengths().to_numpy()
        self._item_ids = items["item_id"].combine_chunks()
        self._n_question = items["n_question"].to_numpy()
        self._vocabulary = terms["term"].combine_chunks()
        self._terms = lookup_indices(words.flatten(), self._vocabulary)
        self._bounds = ragged.lengths_to_offsets(lengths)
        self._indexes = []
        strides = np.maximum(1 << np.ceil(np.log2(lengths)).astype(int), _MIN_STRIDE)
        for stride in np.unique(strides).tolist():
            item_indices = np.flatnonzero(strides == stride)
            bucket_terms = self._terms[
                ragged.concat_ranges(self._bounds[item_indices], lengths[item_indices])
            ]
            index = Bm25Index(
                bucket_terms,
                lengths[item_indices],
                terms["idf"].to_numpy(),
                mean_length,
            )
            self._indexes.append((stride, item_indices.tolist(), index))

    def matches(self, texts: pa.StringArray, criteria: ContaminationCriteria) -> list:
        """Return the ``find_contamination`` columns, using batch row indices as document ids."""
        best_matches: dict[tuple[int, int], tuple[float, ...]] = {}
        for text_idx, passage, item_idx, score in self._retrieve(
            texts, criteria.min_score
        ):
            item_terms = self._terms[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            if overlaps := criteria.verify(
                item_terms, self._n_question[item_idx], passage
            ):
                scores = (sum(overlaps), round(score, 6), *overlaps)
                best_matches[text_idx, item_idx] = max(
                    scores, best_matches.get((text_idx, item_idx), scores)
                )
        text_indices, item_indices = (
            np.array(list(best_matches), np.int64).reshape(-1, 2).T
        )
        _, *score_columns = (
            np.array(list(best_matches.values()), float).reshape(-1, 4).T
        )
        return [text_indices, self._item_ids.take(item_indices), *score_columns]

    def _retrieve(self, texts: pa.StringArray, min_score: float) -> Iterator[tuple]:
        """Yield (text index, passage term ids, item index, score) for each BM25 hit."""
        words = split_casefolded_words(texts)
        term_ids = lookup_indices(words.values, self._vocabulary)
        in_vocab_positions = np.flatnonzero(term_ids >= 0)
        for stride, item_indices, index in self._indexes:
            text_indices, starts, stops = _split_passages(words, stride)
            query_starts = np.searchsorted(in_vocab_positions, starts)
            query_lengths = np.searchsorted(in_vocab_positions, stops) - query_starts
            query_terms = term_ids[in_vocab_positions][
                ragged.concat_ranges(query_starts, query_lengths)
            ]
            for passage_idx, bucket_item_idx, score in index.search(
                ragged.lengths_to_segment_ids(query_lengths), query_terms, min_score
            ):
                passage = term_ids[starts[passage_idx] : stops[passage_idx]].tolist()
                yield int(text_indices[passage_idx]), passage, item_indices[
                    bucket_item_idx
                ], score


def _split_passages(
    words: Words, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, starts and stops of ``2 * stride``-word windows, ``stride`` apart."""
    passage_counts = np.maximum((words.counts - 1) // stride, 1)
    text_indices = ragged.lengths_to_segment_ids(passage_counts)
    starts = words.bounds[text_indices] + stride * ragged.concat_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    return (
        text_indices,
        starts,
        np.minimum(starts + 2 * stride, words.bounds[text_indices + 1]),
    )


def _count_shared_ngram_words(
    terms: list[int], passage: list[int], ngram_size: int
) -> int:
    n = min(ngram_size, len(terms))
    passage_ngrams = set(_ngrams(passage, n))
    starts = [
        start
        for start, ngram in enumerate(_ngrams(terms, n))
        if ngram in passage_ngrams
    ]
    return len({start + offset for start in starts for offset in range(n)})


def _ngrams(terms: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[offset:] for offset in range(n)))
