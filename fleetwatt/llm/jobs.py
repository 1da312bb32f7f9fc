"""Jobs that process the ``documents``, ``benchmark`` and ``pages`` tables in a data directory.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    size,
)

from fleetwatt.errors import MissingInputError
from fleetwatt.llm import recipes
from fleetwatt.llm.decontamination import prepare_benchmark_items, find_contamination
from fleetwatt.llm.html_extraction import extract_text, fit_weights
from fleetwatt.llm.imatch import build_lexicon, with_fingerprints
from fleetwatt.llm.language_id import LanguageIdentifier, fit_language_identifier
from fleetwatt.llm.language_model import train_language_model
from fleetwatt.llm.license_templates import PHRASE
from fleetwatt.llm.licenses import join_labels, scan_licenses
from fleetwatt.llm.mixing import mix_documents
from fleetwatt.llm.simhash import near_duplicate_groups
from fleetwatt.llm.tables import read
from fleetwatt.llm.token_counts import count_tokens
from fleetwatt.llm.token_shards import read_documents, write_corpus
from fleetwatt.sources.scratch import create_scratch_folder

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
ENCODING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def source_mix(
    spark: SparkSession, data_dir: str, max_epochs: float = 2.0
) -> DataFrame:
    """Sample documents to match the pretraining mix's target weights, upsampling where needed."""
    mixed_df = mix_documents(
        read(spark, data_dir, "documents"), recipes.pretraining_mix(max_epochs)
    )
    domain = recipes.domain().alias("domain")
    return mixed_df.select("doc_id", domain, "lang", "source", "epoch", "n_tokens")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those longer than the context window."""
    model_path = _tokenizer_path(tokenizer_dir, COUNTING_TOKENIZER)
    counts_df = count_tokens(read(spark, data_dir, "documents"), model_path)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents with their matching benchmark items and match scores."""
    items = prepare_benchmark_items(read(spark, data_dir, "benchmark"))
    return find_contamination(read(spark, data_dir, "documents"), items)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = read(spark, data_dir, "pages")
    texts_df = extract_text(pages, fit_weights(pages))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def token_shard_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export all documents as compressed token shards and read them back for verification."""
    return export_and_verify(
        read(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses and the positions of fixed license phrases."""
    phrases = F.filter("matches", lambda match: match["kind"] == PHRASE)
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["start"]).alias("first_word"),
        array_max(phrases["start"]).alias("last_word"),
        join_labels(phrases).alias("base_labels"),
        join_labels(col("matches")).alias("labels"),
        col("coverage").alias("score"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the full corpus."""
    docs = read(spark, data_dir, "documents")
    return with_fingerprints(docs, build_lexicon(docs)).select("doc_id", "fingerprint")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on six of seven folds."""
    docs = read(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, folds=7)
    )
    model = train_language_model(docs.where(~col("held_out")))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs, keep=["doc_id", "held_out"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one third from training."""
    docs = read(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, folds=3)
    )
    return train_language_identifier(docs).predict(docs, keep=["doc_id", "held_out"])


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on the labelled documents, excluding the held-out third."""
    return fit_language_identifier(docs.where(~_in_fold(1, folds=3)))


def export_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and CRC-32.

    ``output_dir`` defaults to a scratch directory that exists for the lifetime of the application.
    """
    spark = docs.sparkSession
    path = output_dir or create_scratch_folder(spark)
    write_corpus(docs, path, _tokenizer_path(tokenizer_dir, ENCODING_TOKENIZER), END_ID)
    exported_df = read_documents(spark, path)
    return exported_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` maps to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"Give tokenizer_dir or set TOKENIZER_DIR to the folder of {name}"
        )
    return os.path.join(directory, name)
