"""Publish raw climate readings as a validated monthly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide.operators.climate import build_climate_panel, is_calendar_month
from epitide.schemas import CLIMATE_PANEL_SCHEMA
from epitide.sources.outputs import OutputFolder, collect_single_record

PANEL_TABLE = "climate_panel"
AUDIT_TABLE = "climate_audit"


def publish_climate_panel(readings: DataFrame, out: OutputFolder) -> DataFrame:
    """Write the climate panel and an audit counting the readings dropped for an invalid month."""
    panel = out.write_table(PANEL_TABLE, build_climate_panel(readings))
    audit = readings.agg(
        F.count("*").alias("rows_read"),
        F.count_if(~is_calendar_month()).alias("rows_left_out"),
    )
    out.write_json(AUDIT_TABLE, collect_single_record(audit))
    return panel


def read_climate_panel(out: OutputFolder) -> DataFrame:
    """Read the published climate panel."""
    return out.read_table(PANEL_TABLE, CLIMATE_PANEL_SCHEMA)
