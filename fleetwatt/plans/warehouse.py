"""All-or-nothing refresh of the analytics warehouse."""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from fleetwatt.errors import NoUsableRowsError, RejectedFilesError
from fleetwatt.operators.deliveries import validate_deliveries
from fleetwatt.plans import ingestion
from fleetwatt.schemas import DELIVERIES
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.scratch import materialize, scratch_scope
from fleetwatt.sources.tables import read_table

log = logging.getLogger(__name__)

WAREHOUSE = "warehouse"
WAREHOUSE_QUALITY = "reports/warehouse_load_quality"
BRONZE_TABLE = "bronze"
SILVER_TABLE = "silver_energy"
GOLD_TABLE = "gold_asset_hourly"


@scratch_scope()
def strict_warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Run a strict load of the valid files, then of all files; report warehouse metrics after each.

    The second load fails if any file is invalid, and must then leave the first load published.
    The default ``database`` name is derived from a hash of the output directory path.
    """
    deliveries = read_table(spark, data_dir, DELIVERIES)
    lake = Lake(spark, output_dir)
    database = (
        database or f"warehouse_{hashlib.sha256(lake.root.encode()).hexdigest()[:12]}"
    )
    rejected_ids = materialize(
        validate_deliveries(deliveries).where(~col("accepted")).select("file_id")
    )
    results = []
    for load_no, files_df in enumerate(
        [deliveries.join(rejected_ids, "file_id", "anti"), deliveries], 1
    ):
        rejected_count, published = 0, True
        try:
            load_strictly(files_df, lake, database, table_format)
        except (RejectedFilesError, NoUsableRowsError) as exc:
            log.warning("Load %d isn't published. %s", load_no, exc)
            rejected_count, published = getattr(exc, "count", 0), False
        metrics = _get_published_metrics(spark.newSession(), database)
        results.append((load_no, files_df.count(), rejected_count, published, *metrics))
    return spark.createDataFrame(
        results,
        "load_no int, file_count long, rejected_files long, published boolean,"
        " bronze_rows long, silver_rows long, mart_rows long, mart_power_mw double",
    )


def strict_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    database: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Replace the warehouse tables and mart, or fail if any delivered file is invalid."""
    deliveries = read_table(spark, data_dir, DELIVERIES)
    return load_strictly(deliveries, Lake(spark, output_dir), database, table_format)


@scratch_scope()
def load_strictly(
    deliveries: DataFrame, lake: Lake, database: str, table_format: str = "parquet"
) -> DataFrame:
    """Publish bronze, silver, gold and the mart to a database and return data quality metrics.

    An invalid file or a delivery with no records fails before any write. The layers are written to
    a new directory and the catalog is updated only once all are complete, so an interrupted write
    leaves the previous load published. Earlier load directories are retained for active readers.
    """
    records = ingestion.load_records_strict(deliveries)
    load_dir = f"{WAREHOUSE}/load_{uuid.uuid4().hex}"

    def write_layer(table: str, df: DataFrame) -> DataFrame:
        return lake.write(f"{load_dir}/{table}", df, table_format)

    bronze = write_layer(BRONZE_TABLE, ingestion.with_ingested_at(records))
    silver = write_layer(SILVER_TABLE, ingestion.build_delivered_silver(bronze))
    write_layer(GOLD_TABLE, ingestion.gold_rollup(silver))

    sql_args = {"database": database, "path": lake.path(WAREHOUSE)}
    lake.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :path", sql_args
    )
    for table in (BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE):
        lake.publish(f"{load_dir}/{table}", f"{database}.{table}", table_format)
    ingestion.create_persistent_mart_views(lake.spark, database, SILVER_TABLE)
    return lake.write_report(
        WAREHOUSE_QUALITY, ingestion.compute_load_metrics(bronze, silver)
    )


def _get_published_metrics(
    spark: SparkSession, database: str
) -> tuple[int, int, int, float]:
    """Return the bronze, silver and mart row counts and total mart power, read via the catalog."""
    table_names = [
        f"{database}.{name}"
        for name in (BRONZE_TABLE, SILVER_TABLE, ingestion.FACT_VIEW)
    ]
    if not all(map(spark.catalog.tableExists, table_names)):
        return 0, 0, 0, 0.0
    bronze, silver, mart = map(spark.table, table_names)
    totals = mart.agg(count("*"), zeroifnull(F.sum("total_power_mw"))).first()
    return bronze.count(), silver.count(), *totals
