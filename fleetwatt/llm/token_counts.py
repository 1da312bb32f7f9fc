"""Count BPE tokens using a heap and a linked list, without generating token ids."""

from __future__ import annotations

import json
from base64 import b64decode
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetwatt.llm import ragged
from fleetwatt.llm.batches import map_texts, cache_per_worker
from fleetwatt.llm.token_ids import is_plain_byte_level, build_pair_table, spelled
from fleetwatt.llm.words import ChunkCache, byte_pairs, split_into_chunks


def count_tokens(
    docs: DataFrame,
    model_path: str,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns with ``n_bytes`` and ``n_tokens`` for its full text.

    ``model_path`` is a tokenizer file supported by ``get_counter_factory`` and is shipped to the
    executors. Counts match the tokenizer's own library, excluding BOS and EOS tokens. Null or empty
    text has zero bytes and tokens, duplicate rows are counted separately, and empty input produces
    an empty result. Runs in a single scan with no shuffle.
    """
    get_counter = cache_per_worker(docs.sparkSession, get_counter_factory(model_path))

    def count_batch(texts: pa.StringArray) -> list:
        return [pc.binary_length(texts), get_counter().count(texts)]

    return map_texts(docs, text_col, keep, "n_bytes long, n_tokens long", count_batch)


def get_counter_factory(
    model_path: str,
) -> Callable[[], SentencePieceCounter | ByteLevelCounter]:
    """Return a token counter factory for a tokenizer file, raising if it is not plain BPE.

    ``.model``
        SentencePiece BPE with byte fallback. Strings such as ``<s>`` are treated as ordinary text.
    ``.json``
        Byte-level BPE from the ``tokenizers`` library. Each added token counts as one token.
    ``.tiktoken``
        Merge ranks of byte strings, applied after byte-level BPE pre-tokenization.
    """
    path = Path(model_path)
    content = path.read_bytes()
    if path.suffix == ".json":
        return partial(
            ByteLevelCounter, *_parse_merges_and_added_tokens(content.decode())
        )
    if path.suffix == ".tiktoken":
        lines = filter(None, map(bytes.split, content.splitlines()))
        return partial(
            ByteLevelCounter,
            {spelled(b64decode(token_b64)): int(rank) for token_b64, rank in lines},
        )
    SentencePieceCounter(content).require_agreement()
    return partial(SentencePieceCounter, content)


def count_merges(chunk: str, ranks: Mapping[str, int]) -> int:
    """Count the BPE merges in a chunk, merging the lowest-ranked pair first (leftmost on ties).

    Each symbol is identified by its start offset and ends where the next one starts. Heap entries
    made stale by an earlier merge are skipped when popped.
    """
    size, get_rank = len(chunk), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, left, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(chunk[left : left + 2])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_start[left]
        if next_start[right] != end:
            continue
        next_start[left], next_start[right], prev_start[end] = end, size, left
        num_merges += 1
        if left and (rank := get_rank(chunk[prev_start[left] : end])) is not None:
            heappush(heap, (rank, prev_start[left], end))
        if end < size and (rank := get_rank(chunk[left : next_start[end]])) is not None:
            heappush(heap, (rank, left, next_start[end]))
    return num_merges


class SentencePieceCounter:
    """Counts tokens from a SentencePiece model's ranks, running the model only to normalize text.

    A merge cannot span two bytes that are never adjacent in a vocabulary piece. Texts are split at
    all such boundaries, and the count for each distinct chunk is cached.
    """

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in reserved_checks)
        ]
        _, ranks = np.unique(
            [-processor.get_score(i) for i in ids], return_inverse=True
        )
        self._ranks = dict(zip(processor.id_to_piece(ids), ranks.tolist()))
        self._alphabet = frozenset(piece for piece in self._ranks if len(piece) == 1)
        self._separable = np.arange(1 << 16) & 0xC0 != 0x80
        piece_bytes = b"\xff".join(piece.encode() for piece in self._ranks)
        self._separable[byte_pairs(np.frombuffer(piece_bytes, np.uint8))] = False
        self._memo = ChunkCache(self._count_chunks)

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = pa.array(
            map(self._library.normalize, texts.to_pylist()), pa.string()
        )
        return _sum_over_chunks(normalized, self._separable, self._memo)

    def require_agreement(self) -> None:
        """Raise if the count for a sample text differs from SentencePiece's (e.g. unigram models)."""
        sample_text = "".join(list(self._ranks)[::16]) + "\U0010fffd\U0010fffd"
        if self.count(pa.array([sample_text]))[0] != len(
            self._library.encode(sample_text)
        ):
            raise ValueError(
                "Token counts need a SentencePiece BPE model with byte fallback"
            )

    def _count_chunks(self, chunks: pa.StringArray) -> pa.Array:
        return pa.array(
            map(self._count_chunk, chunks.to_numpy(zero_copy_only=False)), pa.int32()
        )

    def _count_chunk(self, chunk: str) -> int:
        num_symbols = len(chunk)
        if not self._alphabet.issuperset(chunk):
            num_symbols = sum(
                1 if char in self._alphabet else len(char.encode()) for char in chunk
            )
        return num_symbols - count_merges(chunk, self._ranks)


class ByteLevelCounter:
    """Counts tokens from byte-level BPE ranks, using ``tokenizers`` only for pre-tokenization.

    A visible ASCII character followed by a space is always a word boundary. Texts are split at
    these boundaries, and the count for each distinct chunk is cached.
    """

    def __init__(self, ranks: Mapping[str, int], added_tokens: Iterable[str] = ()):
        self._ranks = ranks
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        sorted_tokens = sorted(added_tokens, key=len, reverse=True)
        self._added = regex.compile(
            "|".join(map(regex.escape, sorted_tokens)) or "(?!)"
        )
        self._separable = build_pair_table(bytes(range(33, 127)), b" ")
        added_token_bytes = b"\xff".join(token.encode() for token in sorted_tokens)
        self._separable[byte_pairs(np.frombuffer(added_token_bytes, np.uint8))] = False
        self._memo = ChunkCache(self._count_chunks)

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        return _sum_over_chunks(texts, self._separable, self._memo)

    def _count_chunks(self, chunks: pa.StringArray) -> pa.Array:
        return pa.array(map(self._count_chunk, chunks.to_pylist()), pa.int32())

    def _count_chunk(self, chunk: str) -> int:
        parts = self._added.split(chunk)
        words = (word for part in parts for word, _ in self._split(part))
        return (
            len(parts)
            - 1
            + sum(len(word) - count_merges(word, self._ranks) for word in words)
        )


def _sum_over_chunks(
    texts: pa.StringArray, is_boundary: np.ndarray, count_cache: ChunkCache
) -> np.ndarray:
    chunks = split_into_chunks(texts, lambda data: is_boundary.take(byte_pairs(data)))
    return np.diff(
        ragged.lengths_to_offsets(count_cache(chunks.values).to_numpy())[chunks.bounds]
    )


def _parse_merges_and_added_tokens(
    tokenizer_json: str,
) -> tuple[dict[str, int], list[str]]:
    """Return each token's merge rank and the added tokens, which are matched verbatim."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    if not is_plain_byte_level(tokenizer) or tokenizer.model.ignore_merges:
        raise ValueError("Token counts need a plain byte-level BPE tokenizer")
    merged_tokens = [
        "".join(pair).replace(" ", "") for pair in config["model"]["merges"]
    ]
    ranks = {token: rank for rank, token in enumerate(dict.fromkeys(merged_tokens))}
    return ranks, [token["content"] for token in config["added_tokens"]]
