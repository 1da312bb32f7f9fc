"""Tests for reading corpus tables and running a job from the CLI."""

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetwatt import cli
from fleetwatt.errors import MissingColumnsError, MissingInputError
from fleetwatt.llm import jobs, tables


def test_errors_name_missing_tables_columns_and_tokenizers(
    spark, tmp_path, monkeypatch
):
    with pytest.raises(MissingInputError, match="pages"):
        tables.read(spark, str(tmp_path), "pages")
    spark.range(1).toDF("page_id").write.parquet(str(tmp_path / "pages.parquet"))
    with pytest.raises(MissingColumnsError, match="html, url"):
        tables.read(spark, str(tmp_path), "pages")
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        jobs.document_token_counts(spark, str(tmp_path))


def test_single_file_is_split_into_multiple_partitions(spark, small_data, monkeypatch):
    monkeypatch.setattr(tables, "_BYTES_PER_TASK", 1000)
    partition_sizes = (
        tables.read(spark, small_data, "documents")
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [row["count"] for row in partition_sizes.collect()]
    assert sum(counts) == 200 and len(counts) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_cli_runs_corpus_job(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    output_path = str(tmp_path / "licenses")
    assert (
        cli.main(
            ["license_report", "--data-dir", small_data, "--save", output_path], [jobs]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 200
    assert len(cli.discover_jobs([jobs])) == 10
