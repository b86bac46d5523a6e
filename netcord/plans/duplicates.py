"""Detect duplicate competitor records with fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.functions.text import fold_case_and_accents
from netcord.operators.components import connected_components
from netcord.operators.joins import prepare_for_skew_join
from netcord.operators.near_matches import find_one_edit_links
from netcord.sources.tables import Source, open_tables
from netcord.workspace import materialize


def duplicate_competitor_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group likely duplicate competitors, using each group's minimum id as its group_id.

    Two competitors are linked if they share a country code and their non-empty names are within
    edit distance 1, ignoring case and accents. Each group is a connected component of these links.
    Names are deduplicated first, so a very common name is matched only once.
    """
    competitors = (
        open_tables(spark, source)["competitors"]
        .select("competitor_id", "name", F.col("country_code").alias("scope"))
        .withColumn("text", fold_case_and_accents("name"))
        .filter("text != ''")
    )
    distinct_names = materialize(
        competitors.groupBy("scope", "text").agg(
            F.min("competitor_id").alias("id"), F.count("*").alias("bearers")
        )
    )
    duplicates = (
        distinct_names.join(
            connected_components(find_one_edit_links(distinct_names)), "id", "left"
        )
        .filter("component IS NOT NULL OR bearers > 1")
        .withColumn("group_id", F.coalesce("component", "id"))
    )
    sizes = duplicates.groupBy("group_id").agg(F.sum("bearers").alias("group_size"))
    members = competitors.join(
        duplicates.join(prepare_for_skew_join(sizes), "group_id"), ["scope", "text"]
    )
    return members.select("competitor_id", "name", "group_id", "group_size")
