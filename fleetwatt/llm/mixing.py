"""Weighted source mixing with hierarchical token budgets, using only DataFrame operations.

Documents are grouped into the leaves of a hierarchy such as domain, language, source. The token
budget is allocated top-down in proportion to the weights. A node's shortfall is redistributed to
its siblings first, and to its parent's siblings only if they cannot cover it. Each leaf then samples
from successive epochs, each a seeded permutation of its documents, until it reaches its quota.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from fleetwatt.llm.batches import quoted_col
from fleetwatt.session import enable_skew_join_optimization
from fleetwatt.sources.scratch import materialize

_MAX_SAMPLE_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: a grouping column and the relative weights of sibling nodes.

    Weights are looked up by full path, such as ``books/en``, then by node name. Unlisted and null
    nodes use ``default``. A weight of zero excludes the subtree.
    """

    column: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node identified by ``path``."""
        default = lit(float(self.default))
        if not self.weights:
            return default
        entries = (
            (lit(name), lit(float(weight))) for name, weight in self.weights.items()
        )
        weight_map = create_map(*chain.from_iterable(entries))
        lookup_keys = (array_join(path, "/", ""), element_at(path, -1))
        return coalesce(
            *(try_element_at(weight_map, key) for key in lookup_keys), default
        )


@dataclass(frozen=True)
class MixRecipe:
    """Mix configuration: hierarchy levels from the top down, token budget and epoch limit.

    The budget is ``budget_tokens`` if set, otherwise ``budget_share`` times the corpus token count.
    """

    levels: Sequence[MixLevel]
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    @property
    def path(self) -> Column:
        """The path to a document's leaf node, as an array column."""
        columns = (level.column for level in self.levels)
        return array(
            *(
                (quoted_col(c) if isinstance(c, str) else c).cast("string")
                for c in columns
            )
        )

    def draw(self, doc_id: Column, epoch: Column) -> Column:
        """Return the seeded hash that orders a document within an epoch."""
        return shiftrightunsigned(xxhash64(lit(self.seed), epoch, doc_id), 1)


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-separated words to approximate the token count without a tokenizer."""
    return regexp_count(quoted_col(text_col), lit(r"\S+"))


def mix_documents(
    docs: DataFrame,
    recipe: MixRecipe,
    tokens: Column | None = None,
    *,
    whole_documents: bool = False,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``epoch`` and ``n_tokens`` columns.

    ``tokens`` is the per-document token count and defaults to ``word_count()``. Texts are never
    truncated, but for the document at a leaf's quota boundary, ``n_tokens`` counts only the part
    within the quota. The column therefore sums to the budget, or to the maximum that ``max_epochs``
    allows if that is lower. With ``whole_documents``, the boundary document counts in full if at
    least half of it fits and is dropped otherwise. The new columns replace any of the same name.

    Null grouping values form a regular node. Null and empty texts are sampled normally and count as
    zero tokens. Rows with the same ID and leaf are selected together and split the remaining quota
    evenly at the boundary, rounded up. Empty input produces an empty result. Sampling depends on the
    seed and IDs, never on partitioning. Texts are shuffled only if there are too many leaves to
    broadcast.
    """
    enable_skew_join_optimization(docs.sparkSession)
    token_count = greatest(
        (word_count() if tokens is None else tokens).cast("long"), lit(0)
    )
    passthrough_cols = [
        quoted_col(name)
        for name in docs.columns
        if name.lower() not in ("epoch", "n_tokens")
    ]
    input_df = docs.select(
        recipe.path.alias("path"),
        quoted_col(id_col).alias("id"),
        token_count.alias("tokens"),
        struct(*passthrough_cols).alias("row"),
    )
    sizes_df = materialize(input_df.drop("row"))
    leaves_df = sizes_df.groupBy("path").agg(
        count("*").alias("docs"), F.sum("tokens").alias("supply")
    )
    cutoffs_df = materialize(
        _find_sampling_cutoffs(sizes_df, allocate_quotas(leaves_df, recipe), recipe)
    )
    if whole_documents:
        rounded_cutoff = col("last_draw") - (col("last_share") < 0.5).cast("long")
        cutoffs_df = cutoffs_df.withColumns(
            {"last_draw": rounded_cutoff, "last_part": lit(None)}
        )

    sample_hash = recipe.draw(col("id"), col("last_epoch"))
    n_epochs = col("last_epoch") + (sample_hash <= col("last_draw")).cast("long")
    is_boundary = (col("epoch") == col("last_epoch")) & (
        sample_hash == col("last_draw")
    )
    sampled_tokens = when(is_boundary, least("tokens", "last_part")).otherwise(
        col("tokens")
    )
    return (
        input_df.join(cutoffs_df, "path")
        .where(n_epochs > 0)
        .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
        .select("row.*", "epoch", sampled_tokens.alias("n_tokens"))
    )


def allocate_quotas(leaves_df: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Add a token ``quota`` to each leaf, given its ``path`` and available tokens (``supply``)."""
    leaves_df = materialize(leaves_df)
    levels = list(enumerate(recipe.levels, 1))
    weights = (level.weight(F.slice("path", 1, depth)) for depth, level in levels)
    is_included = reduce(and_, (weight > 0 for weight in weights))
    capacity = F.sum(
        when(is_included, floor(col("supply") * recipe.max_epochs)).otherwise(0)
    )
    default_budget = floor(F.sum("supply") * recipe.budget_share)
    budget = (
        default_budget if recipe.budget_tokens is None else lit(recipe.budget_tokens)
    )

    def group_at_depth(depth: int):
        return leaves_df.groupBy(F.slice("path", 1, depth).alias("path"))

    quotas_df = group_at_depth(0).agg(least(budget, capacity).alias("quota"))
    for depth, level in levels:
        children_df = (
            group_at_depth(depth)
            .agg(capacity.alias("capacity"))
            .where(col("capacity") > 0)
        )
        children_df = children_df.withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": level.weight(col("path")),
            }
        )
        quotas_df = _distribute_budget(
            children_df.join(quotas_df.toDF("parent", "budget"), "parent")
        )
    return leaves_df.join(quotas_df, "path", "left").fillna(0, "quota")


def _distribute_budget(children_df: DataFrame) -> DataFrame:
    """Allocate the full budget by water-filling: each child gets ``min(capacity, level * weight)``.

    Each candidate level assumes the children that saturate earlier are at capacity and divides the
    remaining budget among the others. The highest candidate is the correct level. Tokens lost to
    rounding are assigned by the largest remainder method.
    """
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(col("capacity") / col("weight"), "path")
    desc_window = parent_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )
    remaining_budget = (
        col("budget") - F.sum("capacity").over(asc_window) + col("capacity")
    )
    levels_df = children_df.withColumn(
        "level", remaining_budget / F.sum("weight").over(desc_window)
    )
    exact_quota = least("capacity", F.max("level").over(parent_window) * col("weight"))
    allocated_df = levels_df.withColumn("ideal", exact_quota).withColumn(
        "floor", floor("ideal")
    )

    at_capacity = col("floor") >= col("capacity")
    remainder_rank = row_number().over(
        parent_window.orderBy(at_capacity, col("floor") - col("ideal"), "path")
    )
    rounds_up = ~at_capacity & (
        remainder_rank <= col("budget") - F.sum("floor").over(parent_window)
    )
    return allocated_df.select(
        "path", (col("floor") + rounds_up.cast("long")).alias("quota")
    )


def _find_sampling_cutoffs(
    sizes_df: DataFrame, leaves_df: DataFrame, recipe: MixRecipe
) -> DataFrame:
    """Return the final epoch, cutoff hash and tokens left at the cutoff for each leaf with a quota.

    The final epoch's hashes are bucketed by range. Bucket totals locate the bucket where the quota
    is reached, and only that bucket is searched hash by hash. Each step sorts about sqrt(n) rows for
    a leaf of n documents, so a very large source does not create an oversized task.
    """
    last_epoch = expr("(quota - 1) div supply")
    n_buckets = ceil(sqrt("docs"))
    leaves_df = leaves_df.where(col("quota") > 0).select(
        "path",
        last_epoch.alias("last_epoch"),
        (col("quota") - last_epoch * col("supply")).alias("wanted"),
        call_function("div", lit(_MAX_SAMPLE_HASH), n_buckets).alias("width"),
    )
    hashed_df = sizes_df.join(materialize(leaves_df), "path")
    hashed_df = hashed_df.withColumn("draw", recipe.draw(col("id"), col("last_epoch")))
    hashed_df = hashed_df.withColumn("bucket", expr("draw div width"))
    buckets_df = _find_quota_boundary(hashed_df, "bucket").select(
        "path", "bucket", "wanted"
    )
    cutoffs_df = _find_quota_boundary(
        hashed_df.drop("wanted").join(buckets_df, ["path", "bucket"]), "draw"
    )
    return cutoffs_df.select(
        "path",
        "last_epoch",
        col("draw").alias("last_draw"),
        ceil(col("wanted") / col("rows")).alias("last_part"),
        (col("wanted") / col("tokens")).alias("last_share"),
    )


def _find_quota_boundary(hashed_df: DataFrame, order_col: str) -> DataFrame:
    """Find where each leaf's running token total reaches ``wanted``, and the quota left there."""
    totals_df = hashed_df.groupBy("path", "last_epoch", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens"), count("*").alias("rows")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("tokens")
    remaining_df = totals_df.withColumn("wanted", col("wanted") - preceding_tokens)
    return remaining_df.where(col("wanted").between(1, col("tokens")))
