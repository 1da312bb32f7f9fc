"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonring filtering.

The pigeonring principle (Qin and Xiao, 2018): arrange the bits in a ring of ``m`` segments. If two
fingerprints differ in at most ``d`` bits, there is a starting segment from which every chain of
``l`` consecutive segments differs in at most ``l * d / m`` bits. Short chains have a threshold of
zero and serve as join keys. Longer ones prune candidates before the full Hamming distance check.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    floor,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fleetwatt.llm.batches import map_texts, quoted_col
from fleetwatt.llm.components import connected_components
from fleetwatt.sources.scratch import materialize

SEED = 42
_SHINGLES_PER_STEP = 1 << 15


def fingerprints(
    docs: DataFrame,
    shingle_words: int = 3,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and the SimHash ``fingerprint`` (long) of its full text.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates. Text shorter than ``shingle_words``
    words forms a single shingle. Null text and text without words have a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.StringArray) -> list:
        return [
            [
                _fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return map_texts(docs, text_col, keep, "fingerprint long", fingerprint_batch)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) per row.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``.
    Fingerprints are deduplicated first, so exact duplicates add only one row to the search. Texts
    without words form one group. Duplicate rows are preserved, rows with a null id are grouped by
    their text as usual, and empty input produces an empty result.
    """
    texts = docs.select(
        quoted_col(id_col).alias("doc_id"), quoted_col(text_col).alias("text")
    )
    doc_fingerprints = materialize(fingerprints(texts, shingle_words))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_near_duplicate_pairs(
            distinct_fingerprints.select("fingerprint"), max_distance
        )
    )
    members = doc_fingerprints.join(
        _with_component_ids(distinct_fingerprints, roots), "fingerprint"
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` group, with all columns.

    Rows are keyed by id and text, so exact duplicates are reduced to one row. Null ids sort last.
    Texts are shuffled once, after map-side deduplication.
    """
    row_key = struct(
        quoted_col(id_col).isNull().alias("unnamed"),
        quoted_col(id_col).alias("id"),
        xxhash64(quoted_col(text_col)).alias("text_hash"),
    )
    rows = docs.select(row_key.alias("doc_id"), struct("*").alias("row"))
    texts = rows.select("doc_id", col("row")[text_col].alias("text"))
    groups = near_duplicate_groups(texts, shingle_words, max_distance)
    canonical_ids = groups.select(col("component_id").alias("doc_id")).distinct()
    # Match the join key types exactly, including nullability, to reuse the window's shuffle.
    keyed = rows.withColumn(
        "doc_id", col("doc_id").cast(canonical_ids.schema["doc_id"].dataType)
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    deduplicated = keyed.withColumn("copy", row_number).where(col("copy") == 1)
    return deduplicated.join(canonical_ids, "doc_id").select("row.*")


def find_near_duplicate_pairs(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Return all fingerprint pairs within ``max_distance``. The result may contain duplicates.

    The ring has ``2 * max_distance + 1`` segments. Buckets larger than ``max_bucket_size`` are
    split again before being searched, using a new ring built from the bits that vary among their
    members. This avoids skewed keys in the self-join without losing any pairs.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must be from 0 to 31, not {max_distance}")
    num_segments = 2 * max_distance + 1
    thresholds = [
        length * max_distance // num_segments for length in range(1, num_segments + 1)
    ]
    initial_ring = array(
        *(lit(mask).cast("long") for mask in _even_segment_masks(num_segments))
    )
    members = distinct_fingerprints.select(
        "fingerprint", lit(0).alias("bucket"), initial_ring.alias("ring")
    )
    pair_dfs = []
    while True:
        entries = materialize(_chain_entries(members, thresholds))
        bucket_stats = entries.groupBy("bucket").agg(
            count("*").alias("size"),
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
        )
        can_split = bit_count("varying") >= num_segments
        oversized_buckets = materialize(
            bucket_stats.where((col("size") > max_bucket_size) & can_split).select(
                "bucket", _split_mask(col("varying"), num_segments).alias("ring")
            )
        )
        pair_dfs.append(
            _find_matching_pairs(
                entries.join(oversized_buckets, "bucket", "left_anti"), thresholds
            )
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.union, pair_dfs)
        members = entries.select("fingerprint", "bucket").join(
            oversized_buckets, "bucket"
        )


def _with_component_ids(
    distinct_fingerprints: DataFrame, roots: DataFrame
) -> DataFrame:
    """Add each component's minimum id, materialized so that a skewed component can be split."""
    with_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    component_ids = materialize(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return with_roots.join(component_ids, "root")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _even_segment_masks(num_segments: int) -> list[int]:
    """Return signed bitmasks that split all 64 bits into consecutive segments."""
    boundaries = [
        1 << 64 * segment // num_segments for segment in range(num_segments + 1)
    ]
    masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_mask(mask: Column, num_segments: int) -> Column:
    """Return bitmasks that split the set bits of ``mask`` into consecutive segments."""
    all_bits = array(*(lit(bit).cast("long") for bit in _even_segment_masks(64)))
    set_bits = F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_segment_mask(segment: Column) -> Column:
        segment_bits = F.filter(
            set_bits,
            lambda _, index: floor(index * num_segments / size(set_bits)) == segment,
        )
        return aggregate(
            segment_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_segments - 1)), build_segment_mask)


def _chain_entries(members: DataFrame, thresholds: list[int]) -> DataFrame:
    """Explode to one row per member and starting segment, bucketed by the exact-match chain.

    ``chains[t]`` masks the longest chain with threshold ``t``, which subsumes the shorter ones.
    """
    num_segments = len(thresholds)
    chain_lengths = [
        sum(t <= threshold for t in thresholds)
        for threshold in range(max(thresholds[-1], 1))
    ]

    def build_chain_mask(start: int, length: int) -> Column:
        masks = (
            col("ring")[(start + offset) % num_segments] for offset in range(length)
        )
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    chains_by_start = array(
        *(
            array(*(build_chain_mask(start, n) for n in chain_lengths))
            for start in range(num_segments)
        )
    )
    entries = members.select(
        "fingerprint", "bucket", posexplode(chains_by_start).alias("start", "chains")
    )
    bucket_key = xxhash64(
        "bucket", "start", col("fingerprint").bitwiseAND(col("chains")[0])
    )
    return entries.select(bucket_key.alias("bucket"), "fingerprint", "chains")


def _find_matching_pairs(entries: DataFrame, thresholds: list[int]) -> DataFrame:
    other_entries = entries.select("bucket", col("fingerprint").alias("other"))
    diff_bits = col("fingerprint").bitwiseXOR(col("other"))
    is_candidate = col("fingerprint") < col("other")
    for threshold in range(1, thresholds[-1]):
        is_candidate &= (
            bit_count(diff_bits.bitwiseAND(col("chains")[threshold])) <= threshold
        )
    matches = entries.join(other_entries, "bucket").where(
        is_candidate & (bit_count(diff_bits) <= thresholds[-1])
    )
    return matches.select("fingerprint", "other")
