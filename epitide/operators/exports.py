"""Parse notification export files whose headers differ from file to file.

Spark's CSV reader applies one column order to all files and does not provide line numbers.
Instead, each line is joined to its own file's header and fields are resolved by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitide.functions.parsing import BYTE_ORDER_MARK, split_fields
from epitide.operators.cleaning import (
    discard_reason,
    has_valid_period,
    parse_periods,
    standardize,
)
from epitide.operators.relational import with_columns_no_pushdown
from epitide.runtime import BROADCAST_ROW_LIMIT, fits_broadcast, materialize
from epitide.schemas import (
    EXPORT_LINE_SCHEMA,
    FACT_SCHEMA,
    REQUIRED_FIELDS,
    require_columns,
)
from epitide.study import DEFAULT_STUDY, Study

HEADER_LINE = 1
LINES_PER_BLOCK = 250_000
REJECTED_FILE = "file_rejected"

CASE = "case"
QUARANTINED = "quarantined"
HEADER = "header"
OUTCOME_COLUMNS = {
    **EXPORT_LINE_SCHEMA,
    **FACT_SCHEMA,
    "reason": "string",
    "bad_columns": "array<string>",
    "outcome": "string",
}


def _parse_header_layouts(headers: DataFrame) -> DataFrame:
    """Return each header's ``width`` and the ``positions`` of ``REQUIRED_FIELDS``, in that order.

    A position is 0 if the field is missing from the header or duplicated.
    """
    names = F.col("names")

    def find_position(field: Column) -> Column:
        appears_once = F.size(names) - F.size(F.array_remove(names, field)) == 1
        return (
            F.when(appears_once, F.array_position(names, field))
            .otherwise(0)
            .cast("int")
        )

    header = F.lower(F.regexp_replace("line_text", f"^{BYTE_ORDER_MARK}", ""))
    return with_columns_no_pushdown(headers, names=split_fields(header)).select(
        "file_id",
        F.size(names).alias("width"),
        F.transform(F.lit(list(REQUIRED_FIELDS)), find_position).alias("positions"),
    )


def attach_layouts(
    lines: DataFrame, max_broadcast_files: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Join each line to its file's ``width``, ``positions`` and ``accepted`` flag.

    Layouts have a fixed size, so up to ``max_broadcast_files`` of them are broadcast to avoid
    shuffling the lines. Above that limit, the join key is salted with a line block number, which
    spreads a very large file across many tasks.
    """
    require_columns(lines, EXPORT_LINE_SCHEMA, "the export lines")
    layouts = materialize(
        _parse_header_layouts(lines.filter(F.col("line_no") == HEADER_LINE))
    )
    if fits_broadcast(layouts, max_broadcast_files):
        joined = lines.join(F.broadcast(layouts), "file_id", "left")
    else:
        salted_lines = lines.withColumn(
            "block", F.floor(F.col("line_no") / LINES_PER_BLOCK)
        )
        salted_layouts = (
            salted_lines.select("file_id", "block").distinct().join(layouts, "file_id")
        )
        joined = salted_lines.join(salted_layouts, ["file_id", "block"], "left").drop(
            "block"
        )
    return joined.withColumn(
        "accepted", F.coalesce(F.array_min("positions") > 0, F.lit(False))
    )


def _is_body_line() -> Column:
    return F.col("line_no") != HEADER_LINE


def _is_record_line() -> Column:
    return _is_body_line() & (F.trim("line_text") != "")


def _with_parsed_fields(lines_with_layout: DataFrame) -> DataFrame:
    """Add ``field_count`` and the required fields. Empty and missing fields are null."""

    def extract_field(index: int) -> Column:
        value = F.get("fields", F.col("positions")[index] - 1)
        return F.when(value != "", value)

    return with_columns_no_pushdown(
        lines_with_layout, fields=split_fields(F.col("line_text"))
    ).withColumns(
        {
            "field_count": F.size("fields"),
            **{
                name: extract_field(index) for index, name in enumerate(REQUIRED_FIELDS)
            },
        }
    )


def _bad_columns() -> Column:
    """Return the missing or duplicated required fields, sorted; all of them if there is no header."""
    unresolved_fields = F.filter(
        F.lit(list(REQUIRED_FIELDS)),
        lambda _, i: F.coalesce(F.get("positions", i), F.lit(0)) == 0,
    )
    return F.sort_array(unresolved_fields).alias("bad_columns")


def classify_lines(
    lines_with_layout: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Parse each line once and assign its ``outcome``. Blank lines in accepted files are dropped.

    A ``case`` has the fact columns. Invalid records and all lines of rejected files are
    ``quarantined`` with their raw text and a ``reason``. Any remaining line is a ``header``.
    """
    accepted = F.col("accepted")
    reason = F.when(~accepted, REJECTED_FILE).when(
        _is_body_line(), discard_reason(study)
    )
    parsed = parse_periods(
        _with_parsed_fields(
            lines_with_layout.filter(_is_record_line() | ~_is_body_line() | ~accepted)
        )
    )
    is_rejected = F.col("reason").isNotNull()
    classified = parsed.withColumn("reason", reason).withColumns(
        {
            "outcome": F.when(is_rejected, QUARANTINED)
            .when(_is_body_line(), CASE)
            .otherwise(HEADER),
            "line_text": F.when(is_rejected, F.col("line_text")),
            "bad_columns": F.when(~accepted, _bad_columns()),
        }
    )
    return standardize(
        classified, [name for name in OUTCOME_COLUMNS if name not in FACT_SCHEMA]
    )


def summarize_file_status(outcomes: DataFrame) -> DataFrame:
    """Return each file's ``accepted`` flag, its header's ``bad_columns`` and its ``last_line``."""
    return (
        outcomes.groupBy("file_id", "bad_columns")
        .agg(F.max("line_no").alias("last_line"))
        .withColumns(
            {
                "accepted": F.isnull("bad_columns"),
                "bad_columns": F.nvl("bad_columns", F.array()),
            }
        )
    )


def audit_exports(
    lines_with_layout: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per file with its header errors and its blank, malformed and valid line counts."""
    accepted = F.col("accepted")
    is_record = _is_record_line()
    field_count_diff = F.col("field_count") - F.col("width")
    counts = {
        "blank_lines": F.count_if(_is_body_line() & ~is_record),
        "records": F.count_if(is_record),
        "short_records": F.when(
            accepted, F.count_if(is_record & (field_count_diff < 0))
        ),
        "long_records": F.when(
            accepted, F.count_if(is_record & (field_count_diff > 0))
        ),
        "kept": F.count_if(accepted & is_record & has_valid_period(study)),
    }
    return (
        parse_periods(_with_parsed_fields(lines_with_layout))
        .groupBy("file_id", "accepted", "positions")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select("file_id", "accepted", _bad_columns(), *counts)
    )
