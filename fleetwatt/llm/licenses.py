"""License detection using word-level automata compiled from template markup."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_join, array_sort

from fleetwatt.llm.batches import map_texts
from fleetwatt.llm.license_templates import LICENSES, Template
from fleetwatt.llm.templates import ANY_WORD, WordAutomaton
from fleetwatt.llm.words import Words, lookup_indices, split_on_punctuation

_SCHEMA = (
    "n_words long, coverage double, "
    "matches array<struct<label: string, kind: string, start: long, stop: long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = LICENSES,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_words``, ``coverage`` and license ``matches`` per row.

    Each match has its template's ``label`` and ``kind``, and zero-based ``start`` and ``stop`` word
    offsets. Only the longest match at each start is kept, and matches nested within another match
    of the same template are dropped. ``coverage`` is the fraction of words inside a match, near 1
    for a license file. Null and empty texts have no words, no matches and coverage 0. Duplicate
    rows are scanned independently. Runs in one scan with no shuffle.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(
        _LicenseScanner(templates)
    )
    return map_texts(
        docs, text_col, keep, _SCHEMA, lambda texts: broadcast_scanner.value.scan(texts)
    )


def join_labels(matches: Column) -> Column:
    """Join the sorted, distinct match labels with commas; empty if there are no matches."""
    return array_join(array_sort(array_distinct(matches["label"])), ",")


class _LicenseScanner:
    """Template matcher that runs automata only where a template's two-word prefix occurs."""

    def __init__(self, templates: Sequence[Template]):
        self._templates = list(templates)
        self._automata = [WordAutomaton(template.markup) for template in templates]
        self._opened_by: dict[tuple[str, str | None], set[int]] = defaultdict(set)
        for template_id, automaton in enumerate(self._automata):
            for prefix in automaton.openings():
                self._opened_by[prefix].add(template_id)
        words = sorted(
            {word for prefix in self._opened_by for word in prefix} - {ANY_WORD}
        )
        self._vocabulary = pa.array(words, pa.string())
        word_to_index = {ANY_WORD: slice(None)} | {
            word: index for index, word in enumerate(words)
        }
        # The last row and column represent out-of-vocabulary words.
        self._opens = np.zeros((len(words) + 1, len(words) + 1), bool)
        for first, second in self._opened_by:
            self._opens[word_to_index[first], word_to_index[second]] = True

    def scan(self, texts: pa.StringArray) -> list:
        """Compute the ``scan_licenses`` output columns for a batch of texts."""
        words = split_on_punctuation(texts)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        covered = np.zeros(len(words.values), bool)
        for text_id, template, start, stop in self._matches(words):
            offset = int(words.bounds[text_id])
            matches[text_id].append(
                (template.label, template.kind, start - offset, stop - offset)
            )
            covered[start:stop] = True
        coverage = words.where(covered).counts / np.maximum(words.counts, 1)
        return [words.counts, coverage, matches]

    def _matches(self, words: Words) -> Iterator[tuple[int, Template, int, int]]:
        word_ids = lookup_indices(words.values, self._vocabulary)
        starts = np.flatnonzero(self._opens[word_ids, np.roll(word_ids, -1)])
        text_ids = np.searchsorted(words.bounds, starts, "right") - 1
        last_match_ends = [0] * len(self._automata)
        for start, text_id in zip(starts.tolist(), text_ids.tolist()):
            remaining = words.values[start : words.bounds[text_id + 1]]
            first, *second = remaining[:2].to_pylist()
            candidates = (
                self._opened_by.get((first, word), ()) for word in (ANY_WORD, *second)
            )
            for template_id in sorted(set().union(*candidates)):
                length = self._automata[template_id].longest_match(
                    word.as_py() for word in remaining
                )
                if length and start + length > last_match_ends[template_id]:
                    last_match_ends[template_id] = start + length
                    yield text_id, self._templates[template_id], start, start + length
