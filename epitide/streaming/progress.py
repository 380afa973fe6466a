"""Run a checkpointed streaming query until all available input is processed."""

from __future__ import annotations

import uuid

from pyspark.sql.streaming import DataStreamWriter

from epitide.sources import files
from epitide.sources.batches import KeyedTable
from epitide.sources.outputs import OutputFolder

_TABLE_ID_PATH = "_identity"


def get_table_id(table: KeyedTable) -> str:
    """Get or create the table's id. It is stored inside the table, so a recreated table gets a new one."""
    folder = OutputFolder(table.spark, table.path)
    if (metadata := folder.read_json(_TABLE_ID_PATH)) is None:
        folder.write_json(_TABLE_ID_PATH, metadata := {"id": uuid.uuid4().hex})
    return metadata["id"]


def run_available_now(
    writer: DataStreamWriter, out: OutputFolder, name: str, *tables: KeyedTable
) -> None:
    """Process all input that arrived since the stream ``name`` last ran against the same ``tables``.

    If the checkpoint or a table is lost, or if they have moved, the stream restarts from its
    first file. The writer must therefore be idempotent and must not rely on Spark's batch
    ids.
    """
    table_identities = [
        (files.qualify_path(out.spark, table.path), get_table_id(table))
        for table in tables
    ]
    checkpoint = out.location(
        f"_progress/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, repr(table_identities))}"
    )
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
