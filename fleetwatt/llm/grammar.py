"""Re-Pair compression of an id sequence (Larsson and Moffat, 1999), with random access.

The original algorithm replaces one pair at a time. This implementation counts all pairs once per
round and replaces the most frequent ones in bulk, resolving overlaps in favour of the more frequent
pair. Each round therefore takes only a few vectorized operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetwatt.llm import ragged
from fleetwatt.llm.words import lookup_indices

# Each rule stores two symbols and a length, so replacing less frequent pairs would save no space.
MIN_PAIR_COUNT = 4
_MAX_NARROW_TERMINALS = 48_000
_SLOTS_PER_PAIR = 32
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and its compressed ``sequence``.

    Symbol ``s`` is either the id ``terminals[s]`` or the pair ``rules[s - len(terminals)]``.
    ``lengths`` holds the expanded length of each rule.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the rules that overlap the range."""
        n_terminals = len(self.terminals)
        symbol_lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        offsets = ragged.lengths_to_offsets(symbol_lengths.take(self.sequence))
        start, stop, _ = slice(start, stop).indices(offsets[-1])
        decoded = np.empty(max(stop - start, 0), self.sequence.dtype)
        rule_lefts, rule_rights = np.ascontiguousarray(self.rules.T)
        symbols = self.sequence
        positions = offsets[:-1] - start
        while len(symbols) and len(decoded):
            if len(decoded) < offsets[-1]:
                overlaps = (positions < len(decoded)) & (
                    positions + symbol_lengths.take(symbols) > 0
                )
                symbols = symbols[overlaps]
                positions = positions[overlaps]
            # A nonterminal written here is later overwritten by its first terminal.
            decoded.put(positions, symbols, mode="clip")
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            rule_ids = symbols.take(nonterminal_indices) - n_terminals
            positions = positions.take(nonterminal_indices)
            left_symbols = rule_lefts.take(rule_ids)
            symbols = np.concatenate([left_symbols, rule_rights.take(rule_ids)])
            positions = np.concatenate(
                [positions, positions + symbol_lengths.take(left_symbols)]
            )
        return self.terminals.take(decoded)


def compress(
    ids: np.ndarray, pairs_per_round: int = 8192, min_gain: float = 0.05
) -> Grammar:
    """Compress ``ids`` by iteratively replacing frequent pairs with new symbols.

    Stops when no frequent pairs remain, the symbol range is exhausted (16 bits if there are few
    enough distinct ids), or a round shortens the sequence by no more than the fraction ``min_gain``.
    """
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present).astype("<u4")
    symbol_dtype = np.dtype("<u2" if len(terminals) <= _MAX_NARROW_TERMINALS else "<u4")
    sequence = (np.cumsum(is_present) - 1).astype(symbol_dtype).take(ids)
    rules = np.empty((0, 2), symbol_dtype)
    symbol_lengths = np.ones(len(terminals), "<u4")
    while max_pairs := min(
        pairs_per_round, np.iinfo(symbol_dtype).max - len(symbol_lengths)
    ):
        prev_length = len(sequence)
        sequence, pairs = _replace_pairs(
            sequence, max_pairs, first_symbol=len(symbol_lengths)
        )
        rules = np.concatenate([rules, pairs])
        symbol_lengths = np.concatenate(
            [symbol_lengths, symbol_lengths[pairs[:, 0]] + symbol_lengths[pairs[:, 1]]]
        )
        if len(sequence) >= prev_length * (1 - min_gain):
            break
    return Grammar(terminals, rules, symbol_lengths[len(terminals) :], sequence)


def _replace_pairs(
    sequence: np.ndarray, max_pairs: int, first_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement round and return the shortened sequence and the new rules."""
    # Build each pair's key by reinterpreting its two symbols as one double-width integer.
    key_dtype = f"<u{2 * sequence.itemsize}"
    keys = np.ndarray(
        sequence[1:].shape, key_dtype, sequence, strides=sequence.strides
    ).copy()
    pairs, counts = _count_frequent_pairs(keys)
    # Break ties by hash. Otherwise, overlaps in a run of ascending ids would resolve sequentially.
    pairs = pairs[np.lexsort((_hash_keys(pairs), -counts))[:max_pairs]]
    ranks = _lookup_ranks(keys, pairs)
    positions = _non_overlapping_positions(ranks)
    ranks = ranks.take(positions).astype(np.intp)
    is_frequent = np.bincount(ranks, minlength=len(pairs)) >= MIN_PAIR_COUNT
    new_symbols = (is_frequent * (first_symbol - 1 + np.cumsum(is_frequent))).astype(
        sequence.dtype
    )

    # New symbols exceed all existing ones, so np.maximum applies them. Zero means no replacement.
    replacements = np.zeros(len(sequence) + 1, sequence.dtype)
    replacements[1:][positions] = new_symbols.take(ranks)
    rewritten = np.maximum(sequence, replacements[1:]).compress(replacements[:-1] == 0)
    return rewritten, pairs[is_frequent].view(sequence.dtype).reshape(-1, 2)


def _count_frequent_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys that occur at least ``MIN_PAIR_COUNT`` times, and their counts."""
    sorted_keys = np.sort(keys)
    lag = MIN_PAIR_COUNT - 1
    is_repeated = sorted_keys[lag:] == sorted_keys[:-lag]
    starts, stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    return sorted_keys.take(starts), stops - starts + lag


def _lookup_ranks(keys: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return each key's index in the distinct ``pairs``, or -1 if it is absent.

    Uses a single probe into a sparse hash table, falling back to a search for colliding slots.
    """
    if not len(pairs):
        return np.full(len(keys), -1)
    bits = (_SLOTS_PER_PAIR * len(pairs) - 1).bit_length()
    multiplier = _GOLDEN_RATIO.astype(keys.dtype)
    shift = 8 * keys.itemsize - bits
    slots = pairs * multiplier >> shift
    pair_indices = np.arange(len(pairs))
    table = np.zeros(1 << bits, np.min_scalar_type(-len(pairs)))
    table[slots] = pair_indices
    table[slots[table[slots] != pair_indices]] = -1

    ranks = table.take(keys * multiplier >> shift)
    collisions = np.flatnonzero(ranks < 0)
    ranks |= -(pairs.take(ranks) != keys).view(np.int8)
    ranks[collisions] = lookup_indices(pa.array(keys.take(collisions)), pa.array(pairs))
    return ranks


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    mixed = keys.astype(np.uint64) * _GOLDEN_RATIO
    return (mixed ^ mixed >> 32) * _GOLDEN_RATIO


def _non_overlapping_positions(ranks: np.ndarray) -> np.ndarray:
    """Select positions of non-overlapping pairs, preferring lower ranks and skipping rank -1."""
    is_candidate = ranks >= 0
    # Pairs overlap within a run of identical symbols, so skip every second one.
    repeats = np.flatnonzero((ranks[1:] == ranks[:-1]) & is_candidate[1:]) + 1
    is_run_start = ragged.run_start_mask(repeats - np.arange(len(repeats)))
    is_candidate[
        repeats[(repeats - np.maximum.accumulate(repeats * is_run_start)) % 2 == 0]
    ] = False

    outranks_next = ranks[:-1] <= ranks[1:]
    is_selected = np.zeros_like(is_candidate)
    while is_candidate.any():
        is_local_min = is_candidate.copy()
        is_local_min[:-1] &= outranks_next | ~is_candidate[1:]
        is_local_min[1:] &= ~(outranks_next & is_candidate[:-1])
        is_selected |= is_local_min
        is_candidate &= ~is_local_min
        is_candidate[1:] &= ~is_local_min[:-1]
        is_candidate[:-1] &= ~is_local_min[1:]
    return np.flatnonzero(is_selected)
