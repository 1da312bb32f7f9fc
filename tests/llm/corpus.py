"""Small corpora for the tests."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id="int64",
            text="string",
            lang="string",
            source="string",
            n_chars="int64",
        )
    ),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
}

# Synthetic texts that are null, blank, very long or contain special characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "12 + 30 = 42 !!!",
    "  leading,  double and trailing spaces ,\n\n \n x ",
    "ÉCOLE İstanbul STRAẞE ΣΟΦΟΣ ǅ e\u0301",
    "no\u00a0break \u2003 em \u3000wide \x85next \x1cfile line",
    "日本語のテキストには空白がありません。😀👩\u200d👩\u200d👧 \U0010fffd",
    "nul\x00inside <s> </s> <unk> <0x41> ▁ ▁▁ a  <|endoftext|> b<|endoftext|>. it's we'll",
    "a" * 20_000,
    "the quick, brown fox; " * 12_000,
]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    *"score fingerprint n_tokens epoch row path key kept bucket component_id part tail".split(),
    *["column_0", "odd.name"],
]


def sample(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_corpus_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write each corpus table as three Parquet files and return the data directory.

    Tables not in ``rows_by_table`` are written empty.
    """
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            table = pa.Table.from_pylist(rows_by_table.get(name, [])[part::3], schema)
            pq.write_table(table, data_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(data_dir)


def make_documents_df(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Create a documents DataFrame with extra conflicting columns. IDs default to 0, 1, 2, ..."""
    pairs = enumerate(texts) if ids is None else zip(ids, texts)
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS["documents"]))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
