"""Tests for HMM recursions against path enumeration, and corpus scores against unigram counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from fleetwatt.llm import jobs
from fleetwatt.llm.hmm import Hmm
from fleetwatt.llm.language_model import train_language_model
from tests.llm.corpus import collect_by_id, make_documents_df, tokenize_on_whitespace

SEQUENCES = [[0, 2], [1, 3, 3, 0, 2], [3], [2, 2, 1, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array(list(map(len, SEQUENCES)))


@pytest.fixture
def hmm():
    return Hmm.from_counts(np.random.default_rng(1).uniform(size=(1 + 3 + 4, 3)))


def path_probabilities(hmm, sequence):
    return {
        path: hmm.initial[path[0]]
        * math.prod(hmm.transition[step] for step in pairwise(path))
        * math.prod(hmm.emission[symbol_state] for symbol_state in zip(sequence, path))
        for path in product(range(len(hmm.initial)), repeat=len(sequence))
    }


def test_forward_algorithm_sums_over_all_paths(hmm):
    expected = [math.log10(sum(path_probabilities(hmm, s).values())) for s in SEQUENCES]
    assert hmm.log_likelihoods(SYMBOLS, LENGTHS) == pytest.approx(expected)


def test_scaling_prevents_underflow_on_long_sequences():
    uniform_hmm = Hmm.from_counts(np.ones((1 + 2 + 10, 2)))
    assert uniform_hmm.log_likelihoods(
        np.zeros(20_000, int), np.array([20_000])
    ) == pytest.approx(-20_000)


def test_expected_counts_match_weighted_sum_over_all_paths(hmm):
    expected = np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        paths = path_probabilities(hmm, sequence)
        total = sum(paths.values())
        for path, probability in paths.items():
            cells = [(0, path[0]), *((1 + a, b) for a, b in pairwise(path))]
            for cell in cells + [
                (4 + symbol, state) for symbol, state in zip(sequence, path)
            ]:
                expected[cell] += probability / total
    assert hmm.expected_counts(SYMBOLS, LENGTHS) == pytest.approx(expected)


def test_each_em_iteration_increases_likelihood(hmm):
    log_likelihoods = []
    for _ in range(6):
        log_likelihoods.append(hmm.log_likelihoods(SYMBOLS, LENGTHS).sum())
        hmm = Hmm.from_counts(hmm.expected_counts(SYMBOLS, LENGTHS))
    assert log_likelihoods == sorted(set(log_likelihoods))


def test_job_counts_exactly_and_beats_baseline_on_held_out_texts(
    spark, corpus_data, documents
):
    tokens = {
        doc["doc_id"]: [*tokenize_on_whitespace(doc["text"]), None] for doc in documents
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    scores = collect_by_id(jobs.language_model_scores(spark, corpus_data))
    assert scores.keys() == tokens.keys()
    for doc_id, doc_tokens in tokens.items():
        n_in_vocab = sum(token in counts for token in doc_tokens)
        baseline = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        assert scores[doc_id][1:5] == (
            doc_id in held_out,
            len(doc_tokens),
            n_in_vocab,
            total,
        )
        assert scores[doc_id].base_score == pytest.approx(baseline)
        assert -math.inf < scores[doc_id].score < 0
    assert np.mean([scores[i].score > scores[i].base_score for i in held_out]) > 0.8


def test_scores_are_independent_of_vocabulary_head_size_and_partitioning(
    spark, documents
):
    texts = [doc["text"] for doc in documents[20:50]]
    docs = make_documents_df(
        spark, [*texts, *texts[:2], None], ids=[*range(30), 0, 1, None]
    )

    def train_and_score(train_df, head_words):
        model = train_language_model(
            train_df, iterations=1, emitted_words=3, head_words=head_words
        )
        return np.array(sorted(row[1:] for row in model.score(docs).collect()))

    expected = train_and_score(docs, head_words=10**5)
    assert train_and_score(docs.repartition(5), head_words=10) == pytest.approx(
        expected
    )


def test_token_probabilities_sum_to_one(spark):
    model = train_language_model(
        make_documents_df(spark, ["a a a b b c", "a d"]), n_states=1, iterations=1
    )
    docs = make_documents_df(spark, ["", "a", "b", "c", "d", "unseen"])
    eos_prob, *word_probs = (
        10**row.score for row in sorted(model.score(docs, keep=docs.columns).collect())
    )
    assert eos_prob + sum(word_probs) / eos_prob == pytest.approx(1)


def test_handles_empty_tables(spark, empty_data):
    assert jobs.language_model_scores(spark, empty_data).collect() == []
    model = train_language_model(make_documents_df(spark, []), iterations=1)
    assert model.score(make_documents_df(spark, ["two words"])).first()[1:4] == (
        3,
        0,
        0.0,
    )
