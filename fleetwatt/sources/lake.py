"""Data lake storage: layered Parquet tables, JSON reports and catalog entries."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from fleetwatt.errors import MissingInputError, NoUsableRowsError
from fleetwatt.session import run_concurrently
from fleetwatt.sources import files, scratch
from fleetwatt.sources.csv_files import TIMESTAMP_OPTIONS

log = logging.getLogger(__name__)

JSON_OPTIONS = {"ignoreNullFields": False, **TIMESTAMP_OPTIONS}
ASSET_BUCKETS = 16
STAGING_DIR = "_drafts"
SUPERSEDED_DIR = "_superseded"


class Lake:
    """Job outputs stored under one root directory, addressed by names like ``gold/asset_hourly``.

    Without a root, output goes to a scratch folder that lasts as long as the Spark application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.to_absolute_path(
            spark, root or scratch.create_scratch_folder(spark)
        )

    def path(self, name: str) -> str:
        """Return the storage path of a table, report or model."""
        return files.join(self.root, name)

    def has(self, name: str) -> bool:
        """Return whether the table or report was completely written."""
        return files.is_complete(self.spark, self.path(name))

    def has_rows(self, name: str) -> bool:
        """Return whether the table is complete and non-empty."""
        return self.has(name) and self.count(name) > 0

    def locate(self, name: str) -> str:
        """Return the path of a table or report, raising if it is missing or incomplete."""
        if not self.has(name):
            raise MissingInputError(
                f"{name} is missing or unfinished under {self.root}; run the job that writes it"
            )
        return self.path(name)

    def read(self, name: str) -> DataFrame:
        """Read a stored Parquet table."""
        return self.spark.read.parquet(self.locate(name)).drop("asset_bucket")

    def read_available(self, names: Iterable[str]) -> DataFrame:
        """Union several tables by column name, skipping missing and empty ones."""
        tables = []
        for name in names:
            if self.has_rows(name):
                tables.append(self.read(name))
            else:
                log.warning("Skipping %s, which is missing or empty", self.path(name))
        if not tables:
            raise NoUsableRowsError(
                f"None of the tables asked for has rows under {self.root}"
            )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)

    def count(self, name: str) -> int:
        """Return the number of rows in a stored table."""
        # Skip schema inference: an empty partitioned table has no files to infer a schema from.
        return self.spark.read.schema(StructType()).parquet(self.locate(name)).count()

    def refuse_to_empty(self, name: str, df: DataFrame) -> DataFrame:
        """Return ``df``, raising if it is empty and would overwrite a non-empty table."""
        if self.has(name) and df.isEmpty() and self.count(name):
            raise NoUsableRowsError(
                f"No usable rows have come to replace {name}, so it is kept"
            )
        return df

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path that replaces ``name`` if the block succeeds.

        Readers see the previous version until then. It is never deleted: the swap takes two
        renames and leaves it under ``SUPERSEDED_DIR`` for rollback.
        """
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        staging, backup = (
            self.path(f"{folder}/{version}/{name}")
            for folder in (STAGING_DIR, SUPERSEDED_DIR)
        )
        try:
            yield staging
            with ExitStack() as rollback:
                if files.exists(self.spark, self.path(name)):
                    files.move(self.spark, self.path(name), backup)
                    rollback.callback(files.move, self.spark, backup, self.path(name))
                files.move(self.spark, staging, self.path(name))
                rollback.pop_all()
            self.spark.catalog.refreshByPath(self.path(name))
        finally:
            file_system, staging_root = files.resolve_hadoop_path(
                self.spark, self.path(f"{STAGING_DIR}/{version}")
            )
            file_system.delete(staging_root, True)

    def write(
        self, name: str, df: DataFrame, table_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table and read it back. Gold tables stay readable during the write."""
        with self._destination(name) as path:
            _create_overwrite_writer(df).save(path, table_format)
        return self.spark.read.load(self.path(name), table_format, df.schema)

    def write_by_asset(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in a layout optimized for single-asset lookups with ``read_asset``.

        Partitioning by asset would create millions of small files and put ids in file names.
        Assets are instead hashed into a few buckets and sorted within them, so Parquet statistics
        allow data skipping. Rebalancing spreads a skewed asset over several write tasks.
        """
        bucketed_df = df.withColumn("asset_bucket", _asset_bucket(col("asset_id")))
        sorted_df = bucketed_df.hint("rebalance", "asset_bucket").sortWithinPartitions(
            "asset_bucket", "asset_id", *(["ts"] if "ts" in df.columns else [])
        )
        writer = _create_overwrite_writer(sorted_df).option(
            "partitionOverwriteMode", "static"
        )
        with self._destination(name) as path:
            writer.partitionBy("asset_bucket").parquet(path)
        return (
            self.spark.read.schema(bucketed_df.schema)
            .parquet(self.path(name))
            .drop("asset_bucket")
        )

    def read_asset(self, name: str, asset_id: str) -> DataFrame:
        """Read one asset's rows from a table written by ``write_by_asset``."""
        return read_asset(self.spark, self.locate(name), asset_id)

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a JSON Lines report and return the stored records."""
        _create_overwrite_writer(df).options(**JSON_OPTIONS).json(self.path(name))
        return self.spark.read.schema(df.schema).json(self.path(name))

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent reports concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.write_report, *entry) for entry in reports.items()],
        )

    def read_report(self, name: str) -> DataFrame:
        """Read a stored JSON Lines report."""
        return self.spark.read.json(self.locate(name))

    def report_problems(
        self, name: str, problems_df: DataFrame, description: str
    ) -> DataFrame:
        """Write a report with one record per problem, and log a warning if there are any."""
        report_df = self.write_report(name, problems_df)
        if count := report_df.count():
            log.warning("%s: %d, listed in %s", description, count, self.path(name))
        return report_df

    def publish(
        self, name: str, catalog_name: str, table_format: str = "parquet"
    ) -> DataFrame:
        """Register a stored table in the catalog, replacing any existing table of that name."""
        location = self.locate(name)
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": catalog_name})
        return self.spark.catalog.createTable(catalog_name, location, table_format)

    def append_load(
        self,
        name: str,
        df: DataFrame,
        load_id: str,
        catalog_name: str,
        table_format: str = "parquet",
    ) -> DataFrame:
        """Append rows to a catalog table partitioned by ``event_date`` and return the full table.

        Each load has its own subpartition within each date. Appending the same load again, as a
        restarted run does, overwrites only those partitions, so the append is idempotent.
        """
        partition_cols = ["event_date", "load_id"]
        load_df = df.withColumn("load_id", lit(load_id))
        writer = load_df.hint("rebalance", "event_date").write.partitionBy(
            *partition_cols
        )
        writer.save(
            self.path(name), table_format, "overwrite", partitionOverwriteMode="dynamic"
        )

        sql_params = {"name": catalog_name, "path": self.path(name)}
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", sql_params)
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({load_df.schema.toNullable().toDDL()})"
            f" USING {table_format} PARTITIONED BY ({', '.join(partition_cols)}) LOCATION :path",
            sql_params,
        )
        self.spark.catalog.recoverPartitions(catalog_name)
        return self.spark.table(catalog_name).select(*df.columns)

    def _destination(self, name: str) -> AbstractContextManager[str]:
        """Stage gold writes. Lower layers are too large to store twice, so write them in place."""
        return (
            self.replacing(name)
            if name.startswith("gold/")
            else nullcontext(self.path(name))
        )


def read_asset(spark: SparkSession, path: str, asset_id: str) -> DataFrame:
    """Read one asset's rows from a table written to ``path`` by ``Lake.write_by_asset``."""
    in_bucket = col("asset_bucket") == _asset_bucket(lit(asset_id))
    df = spark.read.parquet(path).where(in_bucket & (col("asset_id") == asset_id))
    return df.drop("asset_bucket")


def _create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(**files.SUCCESS_MARKER_OPTIONS)


def _asset_bucket(asset_id: Column) -> Column:
    return pmod(xxhash64(asset_id), ASSET_BUCKETS).cast("int")
