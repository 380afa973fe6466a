"""Summary tables and breakdowns for the surveillance dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitide.functions.labels import (
    CATEGORIES,
    encode_label,
    age_band_sort_key,
    decode_label,
)
from epitide.functions.numeric import trend_ratio
from epitide.operators.counts import REGION_KEYS, case_counts
from epitide.operators.relational import join_null_safe, block_filter_pushdown
from epitide.operators.series import series_window, yearly_series
from epitide.runtime import materialize, get_shuffle_partitions
from epitide.schemas import FACT_SCHEMA
from epitide.study import DEFAULT_STUDY, Study

CUBE_FILTERS = ("year", "region", "severity", "sex", "age_band")
_PLACE_LEVELS = ("nation", "region", "province", "district")
_PLACE_HIERARCHY = ("region", "province", "geo_code")


@dataclass(frozen=True)
class SummarySpec:
    """Definition of a published table of case counts grouped by low-cardinality columns."""

    by: tuple[str, ...]
    with_severe: bool = False
    largest_first: bool = False

    @property
    def columns(self) -> dict[str, str]:
        """The output schema, as a mapping of column name to type."""
        measures = ("cases", "severe_cases") if self.with_severe else ("cases",)
        return {
            **{name: FACT_SCHEMA[name] for name in self.by},
            **dict.fromkeys(measures, "bigint"),
        }

    def order(self) -> list[Column]:
        """Return the sort expressions used to display the table."""
        sort_keys = [
            age_band_sort_key(F.col(c)) if c == "age_band" else F.col(c)
            for c in self.by
        ]
        return [F.desc("cases"), *sort_keys] if self.largest_first else sort_keys

    def of(self, fact: DataFrame) -> DataFrame:
        """Aggregate ``fact`` into the summary table. The result is unsorted."""
        return case_counts(fact, *self.by).select(*self.columns)


SUMMARIES = {
    "year": SummarySpec(("year",), with_severe=True),
    "year_week": SummarySpec(("year", "week")),
    "region": SummarySpec(("region",), with_severe=True, largest_first=True),
    "severity": SummarySpec(("severity",), largest_first=True),
    "age_band": SummarySpec(("age_band",)),
    "sex": SummarySpec(("sex",)),
    "region_year": SummarySpec(("region", "year")),
}


def _case_sums() -> list[Column]:
    return [F.sum("cases").alias("cases"), F.sum("severe_cases").alias("severe_cases")]


def build_filter_cube(
    fact: DataFrame, filters: Sequence[str] = CUBE_FILTERS
) -> DataFrame:
    """Count cases, severe cases and distinct districts for every subset of ``filters``.

    ``grouped_by`` identifies the grouping set, which distinguishes null values from subtotals.

    ``cube`` with a distinct count would shuffle one copy of each row per grouping set. Instead,
    districts are hashed into shards and packed into 64-bit bitmaps. Only the packed rows are
    exploded, and they are merged within each shard's task, so only subtotals are shuffled after
    that. Category labels make up much of the row size, so they are encoded to reduce shuffle data.
    """
    string_cols = [name for name in filters if (name, "string") in fact.dtypes]
    known_labels = {
        name: CATEGORIES[name] for name in string_cols if name in CATEGORIES
    }
    encoded = fact.withColumns(
        {name: encode_label(F.col(name), known_labels[name]) for name in known_labels}
    )
    subset_mask = F.col("subset")
    grouping_flags = {
        name: F.getbit(subset_mask, F.lit(bit)) == 1 for bit, name in enumerate(filters)
    }
    grouped_by = F.concat_ws(
        ",", *(F.when(is_grouped, name) for name, is_grouped in grouping_flags.items())
    )
    num_shards = get_shuffle_partitions(fact.sparkSession)
    district_index = F.dense_rank().over(
        Window.partitionBy("shard").orderBy("geo_code")
    )
    merge_aggs = [*_case_sums(), F.bit_or("bits").alias("bits")]
    return (
        case_counts(encoded, "geo_code", *filters)
        .withColumn("shard", F.pmod(F.hash("geo_code"), F.lit(num_shards)))
        .repartitionById(num_shards, "shard")
        .withColumn("number", district_index)
        .withColumn(
            "bits", F.expr("if(geo_code IS NULL, 0, shiftleft(1L, number % 64))")
        )
        .groupBy("shard", F.expr("number DIV 64").alias("word"), *filters)
        .agg(*merge_aggs)
        .withColumn(
            "subset", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(filters) - 1)))
        )
        .withColumns(
            {
                name: F.when(is_grouped, F.col(name))
                for name, is_grouped in grouping_flags.items()
            }
        )
        .groupBy("shard", "word", "subset", *filters)
        .agg(*merge_aggs)
        .groupBy("subset", *filters)
        .agg(*_case_sums(), F.sum(F.bit_count("bits")).alias("districts"))
        .withColumns(
            {
                name: decode_label(F.col(name), known_labels[name])
                for name in known_labels
            }
        )
        .select(
            F.when(subset_mask == 0, "total").otherwise(grouped_by).alias("grouped_by"),
            *filters,
            "cases",
            "severe_cases",
            "districts",
        )
    )


def place_drilldown(fact: DataFrame) -> DataFrame:
    """Roll up yearly cases at the district, province, region and national levels.

    ``parent_share`` is each place's share of its parent's cases. Parent totals use a join rather
    than a window to avoid skew, since one province may contain a large share of all districts.
    """
    depth = F.col("depth")
    grouping_sets = [["year", *_PLACE_HIERARCHY[:n]] for n in range(len(_PLACE_LEVELS))]
    rollup = materialize(
        case_counts(fact, "year", *_PLACE_HIERARCHY)
        .groupingSets(grouping_sets, "year", *_PLACE_HIERARCHY)
        .agg(
            (len(_PLACE_HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth"),
            *_case_sums(),
        )
    )
    parents = rollup.filter(depth < len(_PLACE_HIERARCHY)).select(
        "year",
        F.slice(F.array(*_PLACE_HIERARCHY), 1, depth).alias("parent"),
        F.col("cases").alias("parent_cases"),
    )
    children = rollup.withColumn(
        "parent", F.when(depth > 0, F.slice(F.array(*_PLACE_HIERARCHY), 1, depth - 1))
    )
    return join_null_safe(children, parents, ["year", "parent"], "left").select(
        F.get(F.lit(list(_PLACE_LEVELS)), depth).alias("level"),
        "year",
        *_PLACE_HIERARCHY,
        "cases",
        "severe_cases",
        (F.col("cases") / F.col("parent_cases")).alias("parent_share"),
    )


def region_year_grid(fact: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return zero-filled cases per region and year, with share of the yearly total and trend."""
    cases = F.col("cases")
    return yearly_series(fact, REGION_KEYS, study, whole_study=True).select(
        "region",
        "year",
        "cases",
        F.try_divide(cases, F.sum(cases).over(Window.partitionBy("year"))).alias(
            "year_share"
        ),
        trend_ratio(cases, F.lag(cases).over(series_window(REGION_KEYS, "year"))).alias(
            "trend"
        ),
    )


def demographic_severity(fact: DataFrame) -> DataFrame:
    """Return case and severe case counts and percentages by region, age band and sex."""
    cases = F.col("cases")
    return case_counts(fact, "region", "age_band", "sex").select(
        "region",
        "age_band",
        "sex",
        age_band_sort_key(F.col("age_band")).alias("band_order"),
        "cases",
        "severe_cases",
        (F.col("severe_cases") * 100 / cases).alias("severe_pct"),
        (cases * 100 / F.sum(cases).over(Window.partitionBy("region"))).alias(
            "region_pct"
        ),
    )


def age_quartiles(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the quartiles of non-null ages per group, without interpolation.

    Ages are whole numbers of years, months or days, so each group's histogram is small and
    mergeable. This is exact and several times faster than a quantile sketch.
    """
    window = Window.partitionBy(*keys)
    histogram = block_filter_pushdown(
        case_counts(fact, *keys, "age_years"), "age_years"
    )
    cumulative_share = F.sum("cases").over(window.orderBy("age_years")) / F.sum(
        "cases"
    ).over(window)
    return (
        histogram.filter(F.col("age_years").isNotNull())
        .withColumn("reached", cumulative_share)
        .groupBy(*keys)
        .agg(
            F.sum("cases").alias("cases"),
            *(
                F.min(F.when(F.col("reached") >= p / 100, F.col("age_years"))).alias(
                    f"p{p}"
                )
                for p in (25, 50, 75)
            ),
        )
    )
