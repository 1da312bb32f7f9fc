"""Store a corpus as a single stream of token ids in Re-Pair compressed shards.

A corpus directory holds two Parquet tables, so Spark's commit protocol protects against failed and
retried tasks on any file system:

``shards``
    One row per shard of whole documents. ``part`` identifies its file and ``part_start`` is its
    token offset in that file. ``doc_ids`` and ``doc_lengths`` list its documents. The grammar is
    stored as little-endian arrays: ``terminals`` and ``expansion_lengths`` use 32 bits per element,
    and ``rules`` and ``sequence`` use ``symbol_bytes`` bytes per element.
``parts``
    One row per file, with its token offset in the stream. This table is written last, so a
    directory without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    substring,
    when,
    zeroifnull,
)

from fleetwatt.llm import ragged
from fleetwatt.llm.batches import (
    Batches,
    map_batches,
    quoted_col,
    cache_per_worker,
    sanitized_text_col,
)
from fleetwatt.llm.grammar import Grammar, compress
from fleetwatt.llm.token_ids import Encoder
from fleetwatt.sources import files

_SHARD_SCHEMA = (
    "part int, part_start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "symbol_bytes int, terminals binary, rules binary, expansion_lengths binary, sequence binary"
)
# Shard rows are large, so use small row groups to limit reader and writer memory.
_SHARD_FILE_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_RANGE_KEY_BYTES = 32


def write_corpus(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    shard_tokens: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the tokens by ascending document id.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, and ``path`` must not already contain a
    corpus. A shard holds at most ``shard_tokens`` tokens, unless it is a single longer document.
    Null or empty text produces only the EOS token. Rows with duplicate ids are all written, ordered
    by text, and null ids sort first. Empty input produces an empty corpus. Texts are shuffled once.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, partial(Encoder, Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def build_shards(batches: Batches) -> Iterator[list]:
        part_start = 0
        for batch in batches:
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            lengths = np.diff(offsets) + 1
            offsets = ragged.lengths_to_offsets(lengths)
            for start, stop in ragged.split_by_size(lengths, shard_tokens):
                shard = ids[offsets[start] : offsets[stop]]
                shard_metadata = [batch["part"][0].as_py(), part_start, len(shard)]
                doc_metadata = [
                    batch["doc_id"][start:stop].to_pylist(),
                    lengths[start:stop].tolist(),
                ]
                yield [
                    [value]
                    for value in (
                        *shard_metadata,
                        *doc_metadata,
                        *_serialize_grammar(compress(shard)),
                    )
                ]
                part_start += len(shard)

    # Range-partition on a text prefix too, so rows with one id can span partitions in sort order.
    text_prefix = substring(col("text").cast("binary"), 1, _RANGE_KEY_BYTES)
    sorted_docs = (
        docs.select(
            quoted_col(id_col).cast("long").alias("doc_id"),
            quoted_col(text_col).alias("text"),
        )
        .repartitionByRange("doc_id", text_prefix)
        .sortWithinPartitions("doc_id", "text")
        .select(
            spark_partition_id().alias("part"),
            "doc_id",
            sanitized_text_col("text").alias("text"),
        )
    )
    shards = map_batches(sorted_docs, _SHARD_SCHEMA, build_shards)
    shards.write.options(**_SHARD_FILE_OPTIONS).parquet(files.join(path, "shards"))

    parts = (
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    parts.select("part", part_offset.alias("ids_before")).write.parquet(
        files.join(path, "parts")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids, including the EOS token.
    """

    def decode_documents(batches: Batches) -> Iterator[list]:
        for shard in _iter_shards(batches):
            offsets = ragged.lengths_to_offsets(shard["doc_lengths"])
            ids = [
                doc_tokens.tobytes()
                for doc_tokens in np.split(
                    _deserialize_grammar(shard).expand(), offsets[1:-1]
                )
            ]
            yield [
                shard["doc_ids"],
                shard["start"] + offsets[:-1],
                shard["doc_lengths"],
                ids,
            ]

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(_read_shards_with_offsets(spark, path), schema, decode_documents)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens at stream offsets ``[start, stop)``, as ``start`` and ``ids`` per shard.

    Only the files that contain the range are read, and only the rules that overlap it are expanded.
    """

    def decode_range(batches: Batches) -> Iterator[list]:
        for shard in _iter_shards(batches):
            overlap_start = max(start, shard["start"])
            ids = _deserialize_grammar(shard).expand(
                overlap_start - shard["start"], stop - shard["start"]
            )
            yield [[overlap_start], [ids.tobytes()]]

    parts = spark.read.parquet(files.join(path, "parts"))
    part_bounds = [
        F.max(when(col("ids_before") <= offset, col("part")))
        for offset in (start, stop - 1)
    ]
    first_part, last_part = parts.agg(*map(zeroifnull, part_bounds)).first()
    shard_end = col("start") + col("n_tokens")
    shards = _read_shards_with_offsets(spark, path).where(
        col("part").between(first_part, last_part)
        & (greatest("start", lit(start)) < least(shard_end, lit(stop)))
    )
    return map_batches(shards, "start long, ids binary", decode_range)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(files.join(path, "shards"))


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read shards with ``start`` offsets, broadcasting at most one row per shuffle partition."""
    parts = broadcast(spark.read.parquet(files.join(path, "parts")))
    shards = _read_shards(spark, path).join(parts, "part")
    return shards.withColumn("start", col("ids_before") + col("part_start"))


def _iter_shards(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _serialize_grammar(grammar: Grammar) -> list:
    arrays = (grammar.terminals, grammar.rules, grammar.lengths, grammar.sequence)
    return [grammar.sequence.itemsize, *(array.tobytes() for array in arrays)]


def _deserialize_grammar(shard: dict) -> Grammar:
    symbol_dtype = f"<u{shard['symbol_bytes']}"
    return Grammar(
        np.frombuffer(shard["terminals"], "<u4"),
        np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        np.frombuffer(shard["expansion_lengths"], "<u4"),
        np.frombuffer(shard["sequence"], symbol_dtype),
    )
