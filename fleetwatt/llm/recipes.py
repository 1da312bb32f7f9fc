"""Target mix of domains, languages and sources used by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from fleetwatt.llm.mixing import MixLevel, MixRecipe

# Catalog of curated sources. Unlisted sources default to the web domain.
SOURCES_BY_DOMAIN = {
    "news": ("src1", "src2", "src3", "src4"),
    "books": ("src5", "src6", "src7"),
    "encyclopedic": ("src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "news": 0.2, "books": 0.2, "encyclopedic": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.49, "de": 0.17, "fr": 0.17, "es": 0.17}
OTHER_LANGUAGE_WEIGHT = 0.02


def domain() -> Column:
    """Map a document's ``source`` to its domain."""
    source = col("source")
    cases = (
        when(source.isin(*sources), name) for name, sources in SOURCES_BY_DOMAIN.items()
    )
    return coalesce(*cases, lit("web"))


def pretraining_mix(max_epochs: float) -> MixRecipe:
    """Build a recipe with a budget of 80% of corpus tokens and equally weighted sibling sources."""
    levels = (
        MixLevel(domain(), DOMAIN_WEIGHTS),
        MixLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixLevel("source"),
    )
    return MixRecipe(levels, budget_share=0.8, max_epochs=max_epochs, seed=42)
