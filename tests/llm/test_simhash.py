"""Tests for SimHash fingerprints, near-duplicate pairs and groups against brute force."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from fleetwatt.llm import jobs, simhash
from fleetwatt.llm.components import connected_components
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    tokenize_on_whitespace,
    write_corpus_tables,
)
from tests.support import get_physical_plan, settings


def reference_fingerprint(text):
    words = tokenize_on_whitespace(text)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def hamming_distance(a, b):
    return ((a ^ b) & (1 << 64) - 1).bit_count()


def test_job_matches_brute_force(spark, documents, tmp_path):
    words = [f"word{number}" for number in range(400)]
    truncated_docs = [
        {"doc_id": -offset, "text": " ".join(words[offset:])}
        for offset in range(2, 120, 2)
    ]
    documents = documents + truncated_docs
    corpus_data = write_corpus_tables(tmp_path, documents=documents)
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in documents
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    roots = reference_component_roots(fingerprints, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert collect_by_id(jobs.simhash_groups(spark, corpus_data)) == {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    }


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(0, 8), (1, 16), (2, 24), (3, 1000)]
)
def test_finds_all_pairs_in_skewed_buckets(spark, max_distance, bucket_size):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) - (1 << 63) for _ in range(3)]
    bit_masks = [-(1 << 63), *(1 << bit for bit in range(63))]
    fingerprints = {
        centres[0] ^ sum(rng.sample(bit_masks[::7], rng.randrange(6)))
        for _ in range(150)
    }
    fingerprints |= {
        centre ^ sum(rng.sample(bit_masks, rng.randrange(3))) for centre in centres * 50
    }
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    actual = set(
        map(
            tuple,
            simhash.find_near_duplicate_pairs(df, max_distance, bucket_size).collect(),
        )
    )
    pairs = combinations(sorted(fingerprints), 2)
    assert actual == {pair for pair in pairs if hamming_distance(*pair) <= max_distance}


def test_connected_components_handles_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 70)),
        (200, 200),
        (50, 99),
    ]
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(spark.createDataFrame(edges).coalesce(2))
    assert dict(components_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    texts = [
        "a b c d",
        "A  b\nc d",
        "a b c d",
        "other words here",
        None,
        " ",
        "alone without id",
    ]
    docs = make_documents_df(spark, texts, ids=[3, 4, 3, 9, 8, 7, None])
    deduped_df = simhash.drop_near_duplicates(docs)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            "Exchange"
            not in get_physical_plan(deduped_df).partition("SortMergeJoin")[0]
        )
    assert deduped_df.columns == docs.columns
    assert sorted(row.text for row in deduped_df.collect()) == sorted(
        texts[2:4] + texts[5:]
    )


def test_empty_table_produces_no_groups(spark, empty_data):
    assert jobs.simhash_groups(spark, empty_data).collect() == []
