"""Tests for persisting and unpersisting executor data when training on large datasets."""

from pyspark import StorageLevel

from fleetwatt.models.histogram_trees import binned_rows


def test_labels_are_persisted_to_disk_and_unpersisted_on_exit(spark):
    df = spark.range(200).selectExpr("id % 7 AS a", "id AS y", "xxhash64(id) AS place")
    with binned_rows(df, ["a"], "y", "place", 200, 16) as binned:
        assert binned.labels.getStorageLevel() == StorageLevel.DISK_ONLY
        assert sorted(y for block in binned.labels.collect() for y in block) == list(
            range(200)
        )
    assert not binned.labels.is_cached and not binned.blocks.is_cached
