"""Jobs that publish a set of reports from a single snapshot of the tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netcord.concurrency import map_concurrently
from netcord.operators.selection import union_all
from netcord.plans import competitions, countries, dashboard, rankings, venues
from netcord.sources.editions import new_edition
from netcord.sources.tables import Source, Tables, open_tables
from netcord.workspace import new_temp_path

Report = Callable[[SparkSession, Source], DataFrame]

ANALYSIS_REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        competitions.competitions_with_category,
        competitions.competition_count_by_category,
        competitions.competitions_of_type,
        competitions.competitions_in_category,
        competitions.parent_child_competitions,
        competitions.type_distribution_by_category,
        competitions.top_level_competitions,
        venues.venues_with_complex,
        venues.venue_count_by_complex,
        venues.venues_in_country,
        venues.venue_timezones,
        venues.multi_venue_complexes,
        venues.venue_count_by_country,
        venues.venues_in_complex,
        rankings.competitors_with_rank,
        rankings.top_ranked_competitors,
        rankings.stable_rank_competitors,
        countries.country_total_points,
        countries.competitor_count_by_country,
        rankings.latest_top_points,
    )
}

# A tile is a single metric, a chart starts with label and value columns, and a list is any table.
DASHBOARD_TILES: dict[str, Report] = {
    "total_competitors": dashboard.total_competitors,
    "countries_represented": dashboard.countries_represented,
    "highest_points": dashboard.highest_points,
}
DASHBOARD_CHARTS: dict[str, Report] = {
    "competitions_by_category": competitions.competition_count_by_category,
    "venues_by_country": dashboard.venues_by_country_series,
    "country_analysis": countries.country_analysis,
}
DASHBOARD_LISTS: dict[str, Report] = {
    "competition_list": competitions.competitions_with_category,
    "venue_list": venues.venue_directory,
    "leaderboard": rankings.ranking_leaderboard,
    "top_five": dashboard.top_ranked_summary,
}


def publish(
    spark: SparkSession,
    tables: Tables,
    reports: Mapping[str, Report],
    output: str | None,
) -> dict[str, DataFrame]:
    """Write the reports concurrently as plain Parquet to `<output>/<report>` and read them back.

    Previous results are replaced only after all new reports have been written.
    """
    output = new_temp_path(spark, "reports") if output is None else output
    with new_edition(spark, output) as staging_path:

        def write_report(name: str) -> StructType:
            df = reports[name](spark, tables)
            df.write.parquet(f"{staging_path}/{name}")
            return df.schema

        schemas = zip(reports, map_concurrently(spark, write_report, reports))
    return {
        name: spark.read.schema(schema).parquet(f"{output}/{name}")
        for name, schema in schemas
    }


def publish_analysis_reports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the twenty standard reports under `output` and return their row counts and columns."""
    published = publish(spark, open_tables(spark, source), ANALYSIS_REPORTS, output)
    return union_all(
        df.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in published.items()
    )


def refresh_dashboard(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the ten dashboard datasets to directories under `output`.

    Returns (dataset, label, value) from the written data: each tile's metric, each chart's data
    points and each list's row count.
    """
    datasets = DASHBOARD_TILES | DASHBOARD_CHARTS | DASHBOARD_LISTS
    published = publish(spark, open_tables(spark, source), datasets, output)

    def summarize_dataset(name: str) -> DataFrame:
        df = published[name]
        if name in DASHBOARD_CHARTS:
            label, value = df[0], df[1]
        else:
            label = F.lit(None)
            value = df[0] if name in DASHBOARD_TILES else F.count("*")
        summary = df.select(F.lit(name), label.cast("string"), value.cast("bigint"))
        return summary.toDF("dataset", "label", "value")

    return union_all(summarize_dataset(name) for name in datasets)
