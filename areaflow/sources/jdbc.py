"""Export of flow rows to an external relational database over JDBC.

The database table keeps its own primary key on the flow key and already holds rows
from earlier exports. Each export reads only that key back (the key columns, pushed
into the database as a sub-query), anti-joins the flows against it in Spark, and
appends what is left in batches of ``batch_size`` rows per statement. Spark's JDBC
writer commits once per partition, so ``connections`` caps both the number of open
connections and of transactions. A stored row is never updated.

A partition that fails before its commit is rolled back and retried by Spark. If an
executor is lost after a commit, the retried partition meets the database's key and
fails; run the export again: the anti-join then skips everything already committed,
so a repeated export adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.operators.loads import absent_rows

EXPORT_BATCH_ROWS = 100
FLOW_EXPORT_KEY = ("date", "from_province", "to_province", "from_district", "to_district")


def stored_keys(spark: SparkSession, url: str, table: str, keys: Sequence[str],
                properties: dict[str, str]) -> DataFrame:
    """The key columns of ``table``, read through a sub-query so only they leave the database."""
    query = f"(SELECT {', '.join(keys)} FROM {table}) stored_keys"
    return spark.read.jdbc(url, query, properties=properties)


def rows_to_export(flows: DataFrame, stored: DataFrame, keys: Sequence[str] = FLOW_EXPORT_KEY) -> DataFrame:
    """Flow rows whose key the database lacks, one per key (the smallest counts win a repeat).

    The stored flow table has one row per key; the ``min_by`` guards an input with
    repeated keys, which the database's key would otherwise reject mid-export.
    """
    keys = list(keys)
    values = [c for c in flows.columns if c not in keys]
    once = (flows.groupBy(*keys)
            .agg(F.min(F.struct(*values)).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))
    return absent_rows(once, stored, keys).select(*flows.columns)


def export_flows(flows: DataFrame, url: str, table: str, properties: dict[str, str],
                 keys: Sequence[str] = FLOW_EXPORT_KEY, batch_size: int = EXPORT_BATCH_ROWS,
                 connections: int = 8) -> None:
    """Append the flow rows the database table lacks, ``batch_size`` rows per statement."""
    spark = flows.sparkSession
    new_rows = rows_to_export(flows, stored_keys(spark, url, table, keys, properties), keys)
    (new_rows.repartition(connections).write
     .option("batchsize", str(batch_size))
     .option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, mode="append", properties=properties))
