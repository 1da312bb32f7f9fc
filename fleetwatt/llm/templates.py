"""Text templates with optional and wildcard regions, compiled to word-level automata.

=====================  ==========================================================
``[some words]``       an optional region
``(this|that one)``    one of several alternatives
``{holder:8}``         a wildcard region matching any one to eight words
=====================  ==========================================================

Regions can be nested. All other words are required and must match exactly, ignoring ASCII case
and ASCII punctuation.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

ANY_WORD = None

_MARKUP = re.compile(
    r"\{\w+:(\d+)\}|[\[\]()|{}]|[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
)
_CLOSING_BRACKETS = {"[": "]", "(": ")"}
_END = ""


class WordAutomaton:
    """A nondeterministic finite automaton (NFA) that accepts word sequences matching a template."""

    def __init__(self, template: str):
        self._moves: list[dict[str | None, list[int]]] = []
        self._skips: list[list[int]] = []
        start = self._new_state()
        self._accepting = self._compile_region(_MARKUP.finditer(template), start, _END)
        self._initial = self._closure([start])
        if self._accepting in self._initial or ANY_WORD in self._next_words(
            self._initial
        ):
            raise ValueError(
                f"A template must begin with mandatory wording: {template!r}"
            )

    def openings(self) -> Iterator[tuple[str, str | None]]:
        """Yield all two-word match prefixes. A wildcard or absent second word is ``ANY_WORD``."""
        for first in self._next_words(self._initial):
            states = self._step(self._initial, first)
            second_words = (
                [ANY_WORD] if self._accepting in states else self._next_words(states)
            )
            yield from ((first, second) for second in second_words)

    def longest_match(self, words: Iterable[str]) -> int:
        """Return the length of the longest matching prefix of ``words``, or 0 if none matches."""
        states, longest = self._initial, 0
        for length, word in enumerate(words, 1):
            if not (states := self._step(states, word)):
                break
            if self._accepting in states:
                longest = length
        return longest

    def _compile_region(
        self, tokens: Iterator[re.Match], start: int, terminator: str
    ) -> int:
        """Add alternatives up to ``terminator`` as paths from ``start``; return the end state."""
        state = start
        end = self._new_state()
        symbol = _END
        for token in tokens:
            symbol = token[0]
            if symbol in _CLOSING_BRACKETS:
                nested_end = self._compile_region(
                    tokens, state, _CLOSING_BRACKETS[symbol]
                )
                if symbol == "[":
                    self._skips[state].append(nested_end)
                state = nested_end
            elif symbol == "|":
                self._skips[state].append(end)
                state = start
            elif symbol in ("]", ")", "{", "}"):
                break
            elif token[1]:
                state = self._compile_gap(state, int(token[1]))
            else:
                state = self._add_move(state, symbol.encode().lower().decode())
            symbol = _END
        if symbol != terminator:
            raise ValueError(
                f"Template markup has {symbol or 'its end'} for {terminator or 'its end'}"
            )
        self._skips[state].append(end)
        return end

    def _compile_gap(self, state: int, max_words: int) -> int:
        end = self._new_state()
        for _ in range(max_words):
            state = self._add_move(state, ANY_WORD)
            self._skips[state].append(end)
        return end

    def _new_state(self) -> int:
        self._moves.append(defaultdict(list))
        self._skips.append([])
        return len(self._moves) - 1

    def _add_move(self, state: int, word: str | None) -> int:
        target = self._new_state()
        self._moves[state][word].append(target)
        return target

    def _next_words(self, states: set[int]) -> set[str | None]:
        return {word for state in states for word in self._moves[state]}

    def _step(self, states: set[int], word: str) -> set[int]:
        transitions = (
            self._moves[state].get(key, ())
            for state in states
            for key in (word, ANY_WORD)
        )
        return self._closure([target for targets in transitions for target in targets])

    def _closure(self, stack: list[int]) -> set[int]:
        visited: set[int] = set()
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self._skips[state]
        return visited
