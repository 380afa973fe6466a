"""Schema definitions for the input tables and the fact table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

PLACE_NAME_COLUMNS = ("region", "province", "district")
PLACE_COLUMNS = (*PLACE_NAME_COLUMNS, "geo_code")
CLIMATE_MEASURES = ("temperature", "humidity", "precipitation")

# Notification fields required to build a case record.
REQUIRED_FIELDS = (
    *PLACE_COLUMNS,
    "health_office",
    "disease",
    "diagnosis_code",
    "year",
    "week",
    "age",
    "age_unit",
    "sex",
)

# Column names used by Spanish-language exports of notifications, cases and climate readings.
HEADER_ALIASES = {
    "departamento": "region",
    "provincia": "province",
    "distrito": "district",
    "ubigeo": "geo_code",
    "diresa": "health_office",
    "enfermedad": "disease",
    "diagnostic": "diagnosis_code",
    "ano": "year",
    "semana": "week",
    "edad": "age",
    "tipo_edad": "age_unit",
    "sexo": "sex",
    "id_tiempo": "period_key",
    "severidad": "severity",
    "es_grave": "is_severe",
    "edad_anios": "age_years",
    "grupo_edad": "age_band",
    "casos": "cases",
    "aniomes": "year_month",
    "t2m": "temperature",
    "rh2m": "humidity",
    "prec": "precipitation",
}

NOTIFICATION_SCHEMA = dict.fromkeys(REQUIRED_FIELDS, "string")

FEED_SCHEMA = {
    "report_id": "bigint",
    "reported_at": "timestamp_ntz",
    **NOTIFICATION_SCHEMA,
}

CORRECTION_SCHEMA = {
    "correction_id": "bigint",
    "report_id": "bigint",
    "corrected_at": "timestamp_ntz",
    "change_kind": "string",
    **NOTIFICATION_SCHEMA,
}

EXPORT_LINE_SCHEMA = {"file_id": "bigint", "line_no": "int", "line_text": "string"}

FACT_SCHEMA = {
    "period_key": "string",
    "year": "int",
    "week": "int",
    "region": "string",
    "province": "string",
    "district": "string",
    "geo_code": "string",
    "health_office": "string",
    "severity": "string",
    "diagnosis_code": "string",
    "is_severe": "int",
    "sex": "string",
    "age_years": "double",
    "age_band": "string",
    "cases": "int",
}

# Adds lineage columns: file_id and line_no for export rows, report_id for feed rows.
SOURCED_FACT_SCHEMA = {
    "source": "string",
    "file_id": "bigint",
    "line_no": "int",
    "report_id": "bigint",
    **FACT_SCHEMA,
}

CLIMATE_SCHEMA = {
    "region": "string",
    "year_month": "int",
    **dict.fromkeys(CLIMATE_MEASURES, "double"),
}

CLIMATE_PANEL_SCHEMA = {**CLIMATE_SCHEMA, "source_rows": "bigint"}

VISIT_SCHEMA = {
    "visit_id": "bigint",
    "patient_id": "bigint",
    "seen_at": "timestamp_ntz",
    "age": "int",
    "bmi": "double",
    "glucose": "double",
    "hba1c": "double",
    "systolic": "double",
    "creatinine": "double",
    "adverse_outcome": "int",
}

ACCIDENT_SCHEMA = {
    "accident_id": "bigint",
    "occurred_on": "string",
    "state_name": "string",
    "deaths": "string",
    "injured": "string",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str
) -> DataFrame:
    """Return ``df``, failing fast with ``MissingColumnsError`` if it lacks any of ``columns``."""
    present = {column.lower() for column in df.columns}
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"Missing in {source_name}: {', '.join(missing)}")
    return df
