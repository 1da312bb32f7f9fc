"""Tests for the Parquet encoding of materialized training data."""

import pyarrow.parquet as pq
import pytest

from fleetwatt import cli
from fleetwatt.models import boosting


class StopAfterInspection(Exception):
    """Raised to abort a job after its training data has been inspected."""


@pytest.mark.parametrize(
    "job",
    [
        "nowcast_training",
        "day_ahead_feature_importance",
        "day_ahead_training",
    ],
)
def test_double_columns_are_not_dictionary_encoded(
    spark, awkward_data, monkeypatch, job
):
    def check_encoding(df, *_):
        metadata = max(
            map(pq.read_metadata, df.inputFiles()), key=lambda file: file.num_rows
        )
        columns = map(metadata.row_group(0).column, range(metadata.num_columns))
        dict_encoded_types = {
            column.physical_type for column in columns if column.has_dictionary_page
        }
        assert "BYTE_ARRAY" in dict_encoded_types and "DOUBLE" not in dict_encoded_types
        raise StopAfterInspection

    monkeypatch.setattr(boosting, "fit", check_encoding)
    with pytest.raises(StopAfterInspection):
        cli.discover_jobs()[job](spark, awkward_data)
