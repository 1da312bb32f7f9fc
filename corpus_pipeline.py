"""Corpus pipeline: language ID, near deduplication, decontamination, mixing and tokenization.

Each stage consumes the previous stage's output. All but the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from fleetwatt.llm import jobs, recipes
from fleetwatt.llm.decontamination import prepare_benchmark_items, drop_contaminated
from fleetwatt.llm.mixing import mix_documents
from fleetwatt.llm.simhash import drop_near_duplicates
from fleetwatt.sources.scratch import materialize

# Below this score, a text's language is either unknown to the model or ambiguous.
MIN_LANGUAGE_SCORE = 0.65


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a confident language prediction and set ``lang`` to that prediction.

    Drops null texts and texts without letters. Returns no rows if no document has a language label.
    """
    packed_df = docs.select("text", struct("*").dropFields("text").alias("rest"))
    scored_df = jobs.train_language_identifier(docs).predict(
        packed_df, keep=packed_df.columns
    )
    confident_df = scored_df.where(col("score") >= MIN_LANGUAGE_SCORE)
    overrides = {"text": col("text"), "lang": col("lang_pred")}
    columns = [
        overrides.get(name, col("rest")[name]).alias(name) for name in docs.columns
    ]
    return confident_df.select(*columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping a single document with the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(
        docs, prepare_benchmark_items(jobs.read(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to the target weights, capped at one epoch to avoid new duplicates."""
    packed_df = docs.select(
        "doc_id", "text", "lang", "source", struct("*").alias("row")
    )
    return mix_documents(
        packed_df, recipes.pretraining_mix(max_epochs=1), whole_documents=True
    ).select("row.*")


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token shards and return each one's location and checksum."""
    return jobs.export_and_verify(docs, output_dir)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("source_mixing", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet.

    Shards are written to ``output_dir``, which defaults to a scratch directory.
    """
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        options = {"output_dir": output_dir} if stage is write_token_shards else {}
        docs = materialize(stage(spark, docs, sf_dir, **options))
    return docs
