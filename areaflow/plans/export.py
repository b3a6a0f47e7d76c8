"""Export of the flows in landed answers to an external database.

The answers are parsed, conformed and reduced to one row per flow key (the accepted
item fetched first) exactly as the parquet flow load does; the database then receives
only the keys it lacks (``sources.jdbc``), in batches of 100 rows per statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from areaflow.operators.conform import conform_flow_items
from areaflow.plans.answers import flow_winners
from areaflow.plans.ingest import FLOW_COLUMNS
from areaflow.sources.jdbc import EXPORT_BATCH_ROWS, export_flows
from areaflow.sources.xml_answers import flow_items


def flow_rows_of_answers(answers: DataFrame) -> DataFrame:
    """One stored-type flow row per key delivered by the answers."""
    keep = ["response_id", "fetched_at"]
    items = conform_flow_items(flow_items(answers, keep), keep + ["item_no"])
    return flow_winners(items).select(*FLOW_COLUMNS)


def export_flow_answers(answers: DataFrame, url: str, table: str, properties: dict[str, str],
                        batch_size: int = EXPORT_BATCH_ROWS, connections: int = 8) -> None:
    """Append to the database table every flow row of ``answers`` whose key it lacks."""
    export_flows(flow_rows_of_answers(answers), url, table, properties,
                 batch_size=batch_size, connections=connections)
