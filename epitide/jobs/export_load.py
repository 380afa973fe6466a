"""Incrementally load delivered notification files into a fact table, each line exactly once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide import schemas
from epitide.operators import exports
from epitide.runtime import broadcast_if_small, materialize
from epitide.sources import deliveries
from epitide.sources.batches import AppendTable
from epitide.sources.outputs import OutputFolder
from epitide.study import DEFAULT_STUDY, Study

_FILE_MANIFEST_COLUMNS = {
    "file_id": "bigint",
    "accepted": "boolean",
    "bad_columns": "array<string>",
    "last_line": "int",
}


@dataclass(frozen=True)
class ExportLoader:
    """Incremental loader that maintains the cases, quarantine, file manifest and delivery log.

    A load commits by writing to the file manifest last, and only committed loads are read. An
    interrupted load therefore stays invisible until the next load overwrites it.
    """

    out: OutputFolder
    study: Study = DEFAULT_STUDY

    @property
    def _lines(self) -> AppendTable:
        path = self.out.location("exports")
        return AppendTable(self.out.spark, path, exports.OUTCOME_COLUMNS, ["outcome"])

    @property
    def _files(self) -> AppendTable:
        return AppendTable(
            self.out.spark, self.out.location("export_files"), _FILE_MANIFEST_COLUMNS
        )

    @property
    def _deliveries(self) -> AppendTable:
        path = self.out.location("export_deliveries")
        return AppendTable(self.out.spark, path, deliveries.DELIVERY_COLUMNS)

    def _with_outcome(self, outcome: str) -> DataFrame:
        return self._lines.read_batches(self._files.batch_ids()).filter(
            F.col("outcome") == outcome
        )

    def cases(self) -> DataFrame:
        """Return the valid cases with their source file and line number."""
        return self._with_outcome(exports.CASE).select(
            "file_id", "line_no", *schemas.FACT_SCHEMA
        )

    def quarantine(self) -> DataFrame:
        """Return lines from rejected files and invalid records from other files, with the reason."""
        return self._with_outcome(exports.QUARANTINED).select(
            *schemas.EXPORT_LINE_SCHEMA, "reason"
        )

    def files(self) -> DataFrame:
        """Return the file manifest: header errors and the last line loaded, per file and load."""
        return self._files.read()

    def deliveries(self) -> DataFrame:
        """Return the delivery log: every file discovered so far, with its ``file_id`` and status."""
        return self._deliveries.read()

    def last_load_id(self) -> int:
        """Return the id of the latest load that added lines, or -1 if there is none."""
        return self._files.last_batch_id()

    def load(self, lines: DataFrame) -> None:
        """Load all lines of new files, and lines past the last loaded offset of known files."""
        load_id = self.last_load_id() + 1
        new_lines = exports.attach_layouts(lines)
        if load_id > 0:
            offsets = (
                self.files()
                .groupBy("file_id")
                .agg(F.max("last_line").alias("last_line"))
            )
            new_lines = new_lines.join(broadcast_if_small(offsets), "file_id", "left")
            new_lines = new_lines.filter("last_line IS NULL OR line_no > last_line")
        self._lines.write(load_id, exports.classify_lines(new_lines, self.study))
        file_statuses = exports.summarize_file_status(
            self._lines.read_batches([load_id])
        )
        if load_id == 0 or not file_statuses.isEmpty():
            self._files.write(load_id, file_statuses)

    def load_folder(self, folder: str) -> None:
        """Recursively load new content from a folder. Unchanged files are never opened."""
        known_files = self.deliveries()
        listed_files = deliveries.list_files(self.out.spark, folder)
        changed_files = materialize(
            listed_files.join(known_files, ["path", "bytes", "modified"], "left_anti")
        )
        if not changed_files.isEmpty():
            new_deliveries, lines = deliveries.read_new_content(
                changed_files, known_files
            )
            self.load(lines)
            self._deliveries.write(self._deliveries.last_batch_id() + 1, new_deliveries)
