"""Gold tables and pooled models stay readable when the job overwriting them is interrupted."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from fleetwatt.models.specs import NOWCAST
from fleetwatt.sources import files
from fleetwatt.sources.lake import STAGING_DIR, SUPERSEDED_DIR, Lake
from tests.support import column

TABLE = "gold/powers"
WRITERS = [Lake.write, Lake.write_by_asset]


def make_power_df(spark, start, stop):
    return spark.range(start, stop, 1, 2).select(lit("WIND_A").alias("asset_id"), "id")


@pytest.mark.parametrize("write", WRITERS)
def test_failed_write_leaves_gold_table_unchanged(spark, lake, write):
    write(lake, TABLE, make_power_df(spark, 0, 3))
    failing_id = when(col("id") < 13, col("id")).otherwise(
        raise_error("stopped by the test")
    )
    with pytest.raises(Exception, match="stopped by the test"):
        write(lake, TABLE, make_power_df(spark, 10, 14).withColumn("id", failing_id))
    assert column(lake.read(TABLE), "id", "id") == [0, 1, 2]
    assert not list(Path(lake.root).glob(f"{STAGING_DIR}/*"))


@pytest.mark.parametrize("write", WRITERS)
def test_superseded_gold_versions_are_archived_chronologically(spark, lake, write):
    for start in (0, 10, 20):
        assert column(
            write(lake, TABLE, make_power_df(spark, start, start + 1)), "id"
        ) == [start]
    archived = [
        Lake(spark, str(root))
        for root in sorted(Path(lake.root, SUPERSEDED_DIR).iterdir())
    ]
    assert [column(version.read(TABLE), "id") for version in (*archived, lake)] == [
        [0],
        [10],
        [20],
    ]


def test_failed_swap_restores_previous_table(spark, lake, monkeypatch):
    lake.write(TABLE, make_power_df(spark, 0, 2))
    original_move = files.move

    def fail_staging_move(session, source, target):
        if STAGING_DIR in source:
            raise OSError("refused by the test")
        original_move(session, source, target)

    monkeypatch.setattr(files, "move", fail_staging_move)
    with pytest.raises(OSError, match="refused by the test"):
        lake.write(TABLE, make_power_df(spark, 5, 7))
    assert column(lake.read(TABLE), "id", "id") == [0, 1]


def test_overwritten_silver_table_is_not_archived(spark, lake):
    for start in (0, 10):
        lake.write("silver/powers", make_power_df(spark, start, start + 1))
    assert [folder.name for folder in Path(lake.root).iterdir()] == ["silver"]
