"""Publish raw notifications as a star schema, with the dashboard's summaries and indicators."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from epitide.operators import dimensions
from epitide.operators.counts import aggregate_fact
from epitide.operators.indicators import KPI_COLUMNS, national_indicators
from epitide.operators.quality import build_fact_with_audit
from epitide.operators.summaries import SUMMARIES
from epitide.runtime import materialize, run_concurrently
from epitide.schemas import PLACE_COLUMNS, PLACE_NAME_COLUMNS
from epitide.sources.outputs import OutputFolder, collect_single_record
from epitide.study import DEFAULT_STUDY, Study

TIME_DIMENSION = "dim_time"
GEOGRAPHY_DIMENSION = "dim_geography"
CONFORMED_GEOGRAPHY = "geography_conformed"
INDICATORS_OUTPUT = "kpis"
AUDIT_TABLE = "load_audit"

_log = logging.getLogger(__name__)


def publish_fact(
    raw_df: DataFrame, out: OutputFolder, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Write the fact table and record how many rows were read, kept and discarded."""
    observation = Observation()
    fact = out.write_fact(build_fact_with_audit(raw_df, observation, study))
    audit = observation.get
    out.write_json(AUDIT_TABLE, audit)
    _log.info(
        "Read %(rows_read)d rows: %(rows_kept)d kept, %(rows_discarded)d discarded",
        audit,
    )
    return fact


def publish_time_dimension(fact: DataFrame, out: OutputFolder) -> DataFrame:
    """Write the time dimension as a single CSV file, sorted by year and week."""
    return out.write_csv(
        TIME_DIMENSION, dimensions.build_time_dimension(fact), ["year", "week"]
    )


def publish_geography_dimension(fact: DataFrame, out: OutputFolder) -> DataFrame:
    """Write the geography dimension as CSV part files, sorted by place name."""
    geography_df = dimensions.build_geography_dimension(fact)
    out.write_csv_parts(GEOGRAPHY_DIMENSION, geography_df.orderBy(*PLACE_COLUMNS))
    return geography_df


def publish_conformed_geography(fact: DataFrame, out: OutputFolder) -> DataFrame:
    """Write the conformed geography dimension, with one row per district code (the join key)."""
    return out.write_table(
        CONFORMED_GEOGRAPHY, dimensions.build_conformed_geography(fact)
    )


def publish_indicators(
    fact: DataFrame, out: OutputFolder, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Write the national KPIs as a single JSON document."""
    out.write_json(
        INDICATORS_OUTPUT, collect_single_record(national_indicators(fact, study))
    )
    return out.read_json_row(INDICATORS_OUTPUT, KPI_COLUMNS)


def _publish_summary(name: str, fact: DataFrame, out: OutputFolder) -> None:
    summary = SUMMARIES[name]
    out.write_csv(f"cases_by_{name}", summary.of(fact), summary.order())


def compute_base_aggregates(fact: DataFrame) -> dict[str, DataFrame]:
    """Compute the three small aggregates from which all other outputs are derived.

    The measure is the only stored column they share, so together they cost about one full scan
    of the fact table.
    """
    return {
        "weeks": aggregate_fact(fact, "year", "week"),
        "places": aggregate_fact(fact, "year", *PLACE_COLUMNS, severity=True),
        "patients": aggregate_fact(fact, "severity", "age_band", "sex"),
    }


def publish_star_schema(
    raw_df: DataFrame, out: OutputFolder, study: Study = DEFAULT_STUDY
) -> None:
    """Publish the fact table and all derived outputs in a single pass over the notifications."""
    publish_aggregates(
        compute_base_aggregates(publish_fact(raw_df, out, study)), out, study
    )


def publish_aggregates(
    aggregates: Mapping[str, DataFrame], out: OutputFolder, study: Study
) -> None:
    """Publish the dimensions, seven summaries and KPIs from :func:`compute_base_aggregates`."""
    weeks, places, patients = run_concurrently(
        out.spark,
        *(
            partial(materialize, aggregates[name])
            for name in ("weeks", "places", "patients")
        ),
    )
    summary_sources = (
        (
            name,
            next(
                df
                for df in (places, weeks, patients)
                if set(summary.by) <= set(df.columns)
            ),
        )
        for name, summary in SUMMARIES.items()
    )
    run_concurrently(
        out.spark,
        partial(publish_time_dimension, weeks, out),
        partial(publish_geography_dimension, places, out),
        partial(publish_conformed_geography, places, out),
        lambda: out.write_csv(
            INDICATORS_OUTPUT, publish_indicators(places, out, study), KPI_COLUMNS
        ),
        *(
            partial(_publish_summary, name, source_df, out)
            for name, source_df in summary_sources
        ),
    )


def read_summary(out: OutputFolder, name: str) -> DataFrame:
    """Read a published summary by name."""
    return out.read_csv(f"cases_by_{name}", SUMMARIES[name].columns)


def read_summaries(out: OutputFolder) -> DataFrame:
    """Union all published summaries, with each one's string grouping key (if any) as ``label``."""

    def read_with_common_schema(name: str) -> DataFrame:
        summary_df = read_summary(out, name)

        def first_column_or_null(candidates: Sequence[str], data_type: str) -> Column:
            existing_columns = (
                F.col(column) for column in candidates if column in summary_df.columns
            )
            return next(existing_columns, F.lit(None).cast(data_type))

        return summary_df.select(
            F.lit(name).alias("summary"),
            first_column_or_null(["year"], "int").alias("year"),
            first_column_or_null(["week"], "int").alias("week"),
            first_column_or_null(
                [*PLACE_NAME_COLUMNS, "severity", "age_band", "sex"], "string"
            ).alias("label"),
            "cases",
            first_column_or_null(["severe_cases"], "bigint").alias("severe_cases"),
        )

    return reduce(DataFrame.union, map(read_with_common_schema, SUMMARIES))


def query_star_schema(
    out: OutputFolder, group_by: Sequence[str], years: Sequence[int] | None = None
) -> DataFrame:
    """Count cases and districts in a published star schema, grouped by any of its attributes."""
    time_df = out.read_csv(TIME_DIMENSION, dimensions.TIME_COLUMNS)
    geography_df = out.read_table(CONFORMED_GEOGRAPHY, dimensions.CONFORMED_COLUMNS)
    return dimensions.star_query(
        out.read_fact(), time_df, geography_df, group_by, years
    )
