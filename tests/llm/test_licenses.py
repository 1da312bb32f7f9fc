"""Tests for word automata against regexes, and license templates against real license text."""

import re
from itertools import product

import pytest

from fleetwatt.llm import jobs
from fleetwatt.llm.license_templates import Template
from fleetwatt.llm.licenses import scan_licenses
from fleetwatt.llm.templates import WordAutomaton
from tests.llm.corpus import (
    ascii_lower,
    collect_by_id,
    make_documents_df,
    write_corpus_tables,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# The copyright holders and products named here are fictional.
BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
 1. Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
 2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
 3. Neither the name of Example Turbines Ltd. nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior permission."""
LABELS = {
    BSD: "bsd-3-clause",
    re.sub(r"\d\.", "*", BSD): "bsd-3-clause",
    BSD.replace("must retain", "need not retain"): "",
    "Released UNDER\nthe (MIT) license; parts under the MIT License, or CC BY-NC": "cc-by-nc,mit",
    "under the MIT licensee, cc by nce": "",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "Apache License, Version 2.0": "apache-2",
    "GNU General Public License as published by the Free Software Foundation, either "
    "version 3 of the License": "gpl-3",
    "GNU Lesser General Public License v3": "lgpl-3",
    "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
    "Copyright 2020 Example Inc. All Rights Reserved.": "all-rights-reserved",
    "it ends with cc by": "",
    "nc begins the next": "",
}


@pytest.mark.parametrize(
    "template, pattern",
    [
        ("a [b] c", "ab?c"),
        ("A, [b [c]] a", "a(bc?)?a"),
        ("a {gap:2} c", "a.{1,2}c"),
        ("(a|b c) [{gap:1}] (a|b|)", "(a|bc).?(a|b|)"),
        ("[a] b | c [a (b|c)]", "a?b|c(a(b|c))?"),
    ],
)
def test_automaton_matches_equivalent_regex(template, pattern):
    automaton = WordAutomaton(template)
    for words in map("".join, product("abc", repeat=5)):
        match_lengths = [n for n in range(6) if re.fullmatch(pattern, words[:n])]
        assert automaton.longest_match(words) == max(match_lengths, default=0)
        if match_lengths:
            assert {(words[0], words[1]), (words[0], None)} & set(automaton.openings())


@pytest.mark.parametrize(
    "template", ["", "[a]", "{x:2} a", "a [b", "a b)", "a (b]", "a {x}"]
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        WordAutomaton(template)


def test_job_reports_all_phrase_matches_and_template_labels(spark, documents, tmp_path):
    cases = [{"doc_id": -1 - n, "text": text} for n, text in enumerate(LABELS)]
    report = collect_by_id(
        jobs.license_report(
            spark, write_corpus_tables(tmp_path, documents=cases + documents)
        )
    )
    assert [report[case["doc_id"]].labels for case in cases] == list(LABELS.values())
    assert report[-1].score > 0.9
    for doc in cases + documents:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(doc["text"]))
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        row = report[doc["doc_id"]]
        bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (len(words), len(matches), *bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_matches_can_overlap_but_do_not_span_rows(spark):
    docs = make_documents_df(
        spark, ["x x x y", "x x x y", "y x", "x y", None], ids=[1, 1, None, 3, 4]
    )
    rows = scan_licenses(
        docs, [Template("xx", "notice", "x x")], keep=docs.columns
    ).collect()
    spans = [[match[2:] for match in row.matches] for row in rows]
    assert spans == [[(0, 2), (1, 3)]] * 2 + [[]] * 3
    assert [row.coverage for row in rows] == [0.75, 0.75, 0, 0, 0]


def test_empty_table_produces_empty_report(spark, empty_data):
    assert jobs.license_report(spark, empty_data).collect() == []
