"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Each page is tokenized into words, with positive scores, and tags, with negative scores. The article
is the contiguous span with the highest total. Scores are learned from labelled pages: given the
probability ``p`` that a token kind is content, a tag scores ``log(p)`` and a word ``-log(1 - p)``.

Pages with an ``<article>`` or ``<main>`` element provide the labels. On these pages, scores depend
on both the token kind and its region (inside or outside that element). All other pages are scored
by token kind alone.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from fleetwatt.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    quoted_col,
    sanitized_text_col,
)
from fleetwatt.llm.markup import (
    DISTANT_TEXT,
    INLINE_TAGS,
    LINK_TEXT,
    PROSE_TAGS,
    STRAY_TEXT,
    TEXT,
    WORD_KINDS,
    Token,
    tokenize,
)

UNMARKED = "unmarked"
INSIDE = "inside"
OUTSIDE = "outside"
# Prior probabilities that a token is content, updated with counts from labelled pages.
_PRIOR_BY_SIDE = {INSIDE: 0.99, OUTSIDE: 0.01}
_PRIOR_BY_KIND = {TEXT: 0.9, DISTANT_TEXT: 0.3, STRAY_TEXT: 0.3, LINK_TEXT: 0.2}
_PRIOR_BY_KIND |= dict.fromkeys([*INLINE_TAGS, *PROSE_TAGS, "br"], 0.8)
_PRIOR_OF_OTHER_TAGS = 0.05
# Cap word probabilities so that a few boilerplate words can't outweigh a long run of tags.
_MAX_WORD_PROBABILITY = 0.9
_SAMPLE_HASH_BUCKETS = 1 << 53


@dataclass(frozen=True)
class TokenWeights:
    """Content and total token counts, keyed by region and token kind."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def score(self, region: str, kind: str) -> float:
        """Return the score of a single word or tag."""
        prior = _PRIOR_BY_KIND.get(kind.lstrip("/"), _PRIOR_OF_OTHER_TAGS)
        n_content, n_total = self.counts.get((region, kind), (0, 0))
        probability = (n_content + _PRIOR_BY_SIDE.get(region, prior)) / (n_total + 1)
        if kind in WORD_KINDS:
            return -math.log1p(-min(probability, _MAX_WORD_PROBABILITY))
        return math.log(probability)

    def main_text(self, page: str) -> str:
        """Return the top-scoring span, one block per line, or "" if it contains only link text."""
        tokens = tokenize(page)
        keys = [
            (region, token.kind)
            for region, token in zip(_label_article_sides(tokens), tokens)
        ]
        score_by_key = {key: self.score(*key) for key in set(keys)}
        start, stop = find_max_subarray(
            [score_by_key[key] * _token_size(token) for key, token in zip(keys, tokens)]
        )
        has_prose = any(
            token.n_words and token.kind != LINK_TEXT for token in tokens[start:stop]
        )
        return _render_text(tokens, start, stop) if has_prose else ""


def fit_weights(
    pages: DataFrame,
    *,
    sample_pages: int = 2000,
    max_kinds: int = 2000,
    html_col: str = "html",
    id_col: str = "page_id",
) -> TokenWeights:
    """Fit token weights on the self-labelled pages in a sample of about ``sample_pages`` pages.

    Pages are sampled by a hash of their id. Only the ``max_kinds`` most frequent (region, kind)
    pairs are kept. If there are no labelled pages, scoring falls back to the priors.
    """
    fraction = sample_pages / max(pages.count(), 1)
    sample_df = pages.where(
        pmod(xxhash64(quoted_col(id_col)), lit(_SAMPLE_HASH_BUCKETS))
        / _SAMPLE_HASH_BUCKETS
        < fraction
    )

    def count_token_kinds(batches: Batches) -> Iterator[list]:
        counts: Counter[tuple[str, str, bool]] = Counter()
        for batch in batches:
            for tokens in map(tokenize, batch.column(0).to_pylist()):
                for region, token in zip(_label_article_sides(tokens), tokens):
                    if region != UNMARKED:
                        counts[region, token.kind, region == INSIDE] += _token_size(
                            token
                        )
                        counts[UNMARKED, token.kind, region == INSIDE] += _token_size(
                            token
                        )
        if counts:
            yield [*map(list, zip(*counts)), list(counts.values())]

    schema = "side string, kind string, is_content boolean, n long"
    totals_df = (
        map_batches(
            sample_df.select(sanitized_text_col(html_col)), schema, count_token_kinds
        )
        .groupBy("side", "kind")
        .agg(F.sum(col("n") * col("is_content").cast("long")), F.sum("n").alias("seen"))
    )
    rows = totals_df.orderBy(desc("seen"), "side", "kind").take(max_kinds)
    return TokenWeights(
        {
            (region, kind): (n_content, n_total)
            for region, kind, n_content, n_total in rows
        }
    )


def extract_text(
    pages: DataFrame,
    weights: TokenWeights,
    *,
    html_col: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns and the extracted article ``text`` for each page.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Ads and similar boilerplate inside the article are removed. Pages that are null,
    empty or have no text produce an empty string. Rows are not deduplicated. Runs in a single scan
    with no shuffle, in time linear in the page size.
    """

    def extract_batch(html: pa.StringArray) -> list:
        return [[weights.main_text(page) for page in html.to_pylist()]]

    return map_texts(pages, html_col, keep, "text string", extract_batch)


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return (start, stop) of the first maximum-sum subarray; empty if no score is positive."""
    best_span, best_total = (0, 0), 0.0
    start, total = 0, 0.0
    for stop, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            start, total = stop, 0.0
        elif total > best_total:
            best_span, best_total = (start, stop), total
    return best_span


def _token_size(token: Token) -> int:
    return token.n_words if token.text else 1


def _label_article_sides(tokens: list[Token]) -> list[str]:
    """Label each token as inside or outside the main article element, or unmarked if there is none.

    Selects the article with the most non-link words, preferring those with an ``<h1>``, then
    narrows it to the innermost nested article that contains more than half of those words.
    """
    word_counts: Counter[int] = Counter()
    for token in tokens:
        if token.n_words and token.kind != LINK_TEXT:
            for article in token.articles:
                word_counts[article] += token.n_words
    if not word_counts:
        return [UNMARKED] * len(tokens)
    titled_articles = {
        token.articles[-1] for token in tokens if token.kind == "h1" and token.articles
    }
    outer_article = max(
        sorted(titled_articles & word_counts.keys() or word_counts), key=word_counts.get
    )
    candidates = {
        a for token in tokens if outer_article in token.articles for a in token.articles
    }
    main_article = max(
        article
        for article in candidates
        if 2 * word_counts[article] > word_counts[outer_article]
    )
    return [INSIDE if main_article in token.articles else OUTSIDE for token in tokens]


def _render_text(tokens: list[Token], start: int, stop: int) -> str:
    """Render a token span as text, extending it to the enclosing block boundaries."""
    while start and not tokens[start - 1].ends_block:
        start -= 1
    while stop < len(tokens) and not tokens[stop].ends_block:
        stop += 1
    blocks: list[list[str]] = [[]]
    for token in tokens[start:stop]:
        if token.ends_block:
            blocks.append([])
        blocks[-1].append(token.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
