"""Token ids from the ``tokenizers`` library, which is asked once for each distinct word."""

from __future__ import annotations

import codecs
import os
import string
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from fleetwatt.llm import ragged
from fleetwatt.llm.words import (
    ChunkCache,
    byte_pairs,
    split_into_chunks,
    string_array,
    utf8_bytes,
)

# The first bytes of the white space characters beyond ASCII.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_WORD_ENDINGS = string.punctuation.encode() + b"\n"
# Byte-level BPE spells a printable byte as itself, and these as the code points from 256 on.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)
# One word of Latin, Greek or Cyrillic letters, which are letters in every version of Unicode.
_SINGLE_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ȗΑ-ΡΣ-ωА-я]+$"
_WORD_SEPARATOR = "\0"
_ENDS_WORD, _OPENS_WORD = 1, 2
_CHUNKS_PER_TEXT = 64
_ID_LIST_TYPE = pa.list_(pa.uint32())


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated.

    A plain byte-level BPE tokenizer begins a token at every space before a visible character, and
    at punctuation after a letter. Its texts are cut there, and the ids of chunks are remembered.
    Chunks that are a single word go straight to its model. Any other tokenizer is given whole
    texts.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token in added else token
            )
        visible = set(range(33, 256)) - {
            *_UNICODE_SPACE_LEAD_BYTES,
            *(a.encode()[0] for a in added),
        }
        self._opens_word = build_pair_table(b" ", bytes(visible))
        endings = set(_WORD_ENDINGS) - set("".join(added).encode())
        ends_word = build_pair_table(string.ascii_letters.encode(), bytes(endings))
        self._roles = (ends_word * _ENDS_WORD + self._opens_word * _OPENS_WORD).astype(
            np.uint8
        )
        added_stay_whole = (
            split_into_chunks(pa.array(added, pa.string()), self._cuts).counts == 1
        ).all()
        self._by_chunk = added_stay_whole and is_plain_byte_level(tokenizer)
        self._model_alone = Tokenizer(tokenizer.model)
        self._separator_id = None
        if self._by_chunk and not tokenizer.model.ignore_merges:
            self._separator_id = _separator_id(vocabulary, added)
        self._memo = ChunkCache(self._encode_chunks)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text in them."""
        if self._by_chunk:
            chunks = split_into_chunks(texts, self._cuts)
            lists = self._memo(chunks.values)
            return lists.values.to_numpy(), lists.offsets.to_numpy()[chunks.bounds]
        lists = _encode_texts(self._tokenizer, texts.to_pylist())
        return lists.values.to_numpy(), lists.offsets.to_numpy()

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        roles = pa.array(self._roles).take(byte_pairs(data)).to_numpy()
        cuts = roles == _ENDS_WORD
        cuts[:-1] |= roles[1:] == _OPENS_WORD
        return cuts

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        if self._separator_id is None:
            return self._encode_phrases(chunks)
        single = pc.match_substring_regex(chunks, _SINGLE_WORD).to_numpy(
            zero_copy_only=False
        )
        words = self._encode_words(chunks.filter(single))
        lists = pa.concat_arrays([words, self._encode_phrases(chunks.filter(~single))])
        return lists.take(
            np.where(single, np.cumsum(single), len(words) + np.cumsum(~single)) - 1
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Many words are merged in one call, each closed by a byte that merges with nothing."""
        data, bounds = utf8_bytes(
            pc.binary_join_element_wise(words, "", _WORD_SEPARATOR)
        )
        runs = np.split(data, bounds[_CHUNKS_PER_TEXT::_CHUNKS_PER_TEXT])
        ids = _encode_texts(self._model_alone, map(spelled, runs)).values.to_numpy()
        closes = ids == self._separator_id
        ends = np.flatnonzero(closes) - np.arange(len(words))
        return pa.ListArray.from_arrays(np.append(0, ends), ids[~closes])

    def _encode_phrases(self, chunks: pa.StringArray) -> pa.ListArray:
        """A chunk that opens a word is appended to the one before; bytes tell their ids apart."""
        data, bounds = utf8_bytes(chunks)
        openings = byte_pairs(data).take(bounds[:-1] + 1, mode="clip")
        appended = self._opens_word[openings] & (np.diff(bounds) > 1)
        appended[::_CHUNKS_PER_TEXT] = False
        texts = string_array(data, bounds[np.append(~appended, True)])
        ids = _encode_texts(self._tokenizer, texts.to_pylist()).values
        ends = ragged.lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(np.searchsorted(ends, bounds), ids)


def is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Whether a tokenizer only splits texts into words of bytes and merges within these."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
    )


def build_pair_table(firsts: bytes, seconds: bytes) -> np.ndarray:
    """For each value of ``byte_pairs``, whether it is one of the firsts and one of the seconds."""
    table = np.zeros((256, 256), bool)
    table[np.ix_(list(firsts), list(seconds))] = True
    return table.ravel()


def spelled(data: bytes | np.ndarray) -> str:
    """Bytes as a byte-level vocabulary spells them, one character each."""
    return codecs.charmap_decode(data, "strict", _BYTE_TO_UNICODE)[0]


def _encode_texts(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.ListArray:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return pa.array((encode([text])[0].ids for text in texts), _ID_LIST_TYPE)


def _separator_id(vocabulary: dict[str, int], added: list[str]) -> int | None:
    """The id of the word separator, unless it merges or an added token can stand inside a word."""
    separator = spelled(_WORD_SEPARATOR.encode())
    merges = any(separator in token and token != separator for token in vocabulary)
    inside_words = any(token == " " or token.lstrip(" ").isalpha() for token in added)
    return None if merges or inside_words else vocabulary[separator]
