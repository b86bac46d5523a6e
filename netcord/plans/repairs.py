"""Jobs that repair the stored tables.

Each job leaves its source unchanged, writes the full repaired tables to the `output` store, and
returns a row-level change report. Jobs are idempotent: running one on its own output is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.concurrency import map_concurrently
from netcord.functions.text import fold_case_and_accents
from netcord.operators.hierarchy import find_roots
from netcord.operators.joins import broadcast_if_small, prepare_for_skew_join
from netcord.operators.ordered import assign_range_blocks, with_preceding_max
from netcord.operators.selection import union_all
from netcord.plans.duplicates import duplicate_competitor_groups
from netcord.plans.store_audits import check_foreign_keys
from netcord.schema import (
    COMPETITIONS,
    COMPETITORS,
    RANKING_METRICS,
    RANKINGS,
    STORED_TABLES,
    UNKNOWN_COUNTRY_CODE,
    VENUES,
)
from netcord.sources.store import Snapshot
from netcord.sources.tables import Source, open_tables, get_output_store
from netcord.workspace import materialize

RETIRED_COMPETITORS = "retired_competitors"
DROPPED_RANKINGS = "dropped_rankings"


def quarantine_table_name(table_name: str) -> str:
    return f"{table_name}_orphans"


def merge_duplicate_competitors(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate competitors and rankings using the group ids from `duplicate_competitor_groups`.

    Keeps the last loaded ranking per group and date. The others go to `dropped_rankings`, and
    superseded competitor ids go to `retired_competitors`. Returns every ranking with its old and
    new competitor id and, if it was dropped, the surviving rank_id in `replaced_by`.
    """
    tables = open_tables(spark, source)
    groups = duplicate_competitor_groups(spark, tables).select(
        "competitor_id", "group_id"
    )
    groups = broadcast_if_small(groups)
    retired_ids = groups.filter("competitor_id != group_id")
    rankings = tables[RANKINGS.name].join(groups, "competitor_id", "left")
    has_dedup_key = "group_id IS NOT NULL AND ranking_date IS NOT NULL"
    dedup_key = ["group_id", "ranking_date"]
    latest_ids = (
        rankings.filter(has_dedup_key)
        .groupBy(dedup_key)
        .agg(F.max("rank_id").alias("survivor"))
    )
    remapped = materialize(
        rankings.filter(has_dedup_key)
        .join(prepare_for_skew_join(latest_ids), dedup_key)
        .unionByName(
            rankings.filter(f"NOT ({has_dedup_key})"), allowMissingColumns=True
        )
        .selectExpr(
            "rank_id",
            *RANKING_METRICS,
            "ranking_date",
            "competitor_id AS original_id",
            "coalesce(group_id, competitor_id) AS competitor_id",
            "nullif(survivor, rank_id) AS replaced_by",
        )
    )
    snapshot = _write(
        spark,
        output,
        {
            COMPETITORS.name: tables[COMPETITORS.name].join(
                retired_ids, "competitor_id", "anti"
            ),
            RANKINGS.name: remapped.filter("replaced_by IS NULL"),
            RETIRED_COMPETITORS: retired_ids,
            DROPPED_RANKINGS: remapped.filter("replaced_by IS NOT NULL"),
        },
    )
    report = remapped.join(snapshot.read(COMPETITORS.name), "competitor_id", "left")
    return report.select(*remapped.columns[:-1], "name", "replaced_by")


def date_undated_rankings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Impute a missing ranking date when the nearest dated rows loaded before and after it agree.

    Returns each originally undated ranking with those two dates and its imputed date, if any.
    """
    rankings = open_tables(spark, source)[RANKINGS.name]
    with_blocks, _ = assign_range_blocks(
        rankings.select("rank_id", "ranking_date"), ["rank_id"]
    )
    nearest_dfs = []
    for column, sign in (("date_before", 1), ("date_after", -1)):
        ordered = with_blocks.selectExpr(
            "rank_id",
            f"block * {sign} AS block",
            f"rank_id * {sign} AS place",
            f"IF(ranking_date IS NULL, NULL, struct(rank_id * {sign}, ranking_date)) AS dated",
        )
        nearest = with_preceding_max(ordered, "nearest", "dated", ["place"]).filter(
            "dated IS NULL"
        )
        nearest_dfs.append(
            nearest.select("rank_id", F.col("nearest.ranking_date").alias(column))
        )
    imputed_date = F.expr("IF(date_before = date_after, date_before, NULL)")
    adjacent_dates = broadcast_if_small(nearest_dfs[0].join(nearest_dfs[1], "rank_id"))

    def impute_dates(join_type: str) -> DataFrame:
        joined = rankings.join(adjacent_dates, "rank_id", join_type)
        return joined.withColumn(
            "ranking_date", F.coalesce("ranking_date", imputed_date)
        )

    _write(spark, output, {RANKINGS.name: impute_dates("left")})
    columns = ["rank_id", "competitor_id", "date_before", "date_after", "ranking_date"]
    return impute_dates("inner").select(columns)


def quarantine_orphans(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Copy the six tables, excluding rows that violate a foreign key and their descendants.

    Excluded rows are written in full to `<table>_orphans`. Returns each with its cause: the nearest
    row (itself or an ancestor) with a missing reference, the distance to it, and that reference.
    """
    tables = open_tables(spark, source)
    violations = materialize(
        check_foreign_keys(spark, tables)
        .groupBy("table_name", F.col("row_key").alias("cause_key"))
        .agg(F.min(F.struct("column_name", "missing_value")).alias("reference"))
        .select("table_name", "cause_key", "reference.*")
    )
    output_dfs = {name: tables[name] for name in STORED_TABLES}
    child_tables = [table for table in STORED_TABLES.values() if table.foreign_keys]
    for table in child_tables:
        df = output_dfs[table.name].withColumn(
            "row_key", F.col(table.key).cast("string")
        )
        table_violations = violations.filter(F.col("table_name") == table.name)
        if table is COMPETITIONS:
            # Null out each violating competition's parent so it becomes the root of its subtree.
            edges = df.join(
                table_violations, F.expr("row_key = cause_key"), "left"
            ).selectExpr(
                "row_key AS id", "IF(cause_key IS NULL, parent_id, NULL) AS parent"
            )
            roots = find_roots(materialize(edges)).toDF(
                "row_key", "cause_key", "distance"
            )
            orphans = roots.join(table_violations, "cause_key")
        else:
            orphans = table_violations.selectExpr(
                "*", "cause_key AS row_key", "0 AS distance"
            )
        orphans = broadcast_if_small(orphans)
        output_dfs[table.name] = df.join(orphans, "row_key", "anti")
        output_dfs[quarantine_table_name(table.name)] = df.join(orphans, "row_key")
    snapshot = _write(spark, output, output_dfs)
    columns = [
        "table_name",
        "row_key",
        "cause_key",
        "distance",
        "column_name",
        "missing_value",
    ]
    return union_all(
        snapshot.read(quarantine_table_name(t.name)).select(columns)
        for t in child_tables
    )


def standardize_countries(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rewrite venues and competitors with a canonical code and name for each country.

    A row's code identifies its country if it is valid (three letters and not 'UNK'). Otherwise it
    gets the most frequent valid code for its name, ignoring case, accents and surrounding spaces.
    Its name becomes that country's most frequent one. Returns every row's name and code as written.
    """
    tables = open_tables(spark, source)
    name_columns = {VENUES: "country_name", COMPETITORS: "country"}
    countries = union_all(
        tables[table.name].selectExpr(
            f"{column} AS old_name", "country_code AS old_code"
        )
        for table, column in name_columns.items()
    )
    is_valid_code = rf"old_code RLIKE r'^[A-Za-z]{{3}}\z' AND upper(old_code) != '{UNKNOWN_COUNTRY_CODE}'"
    variant_counts = materialize(
        countries.groupBy("old_name", "old_code")
        .count()
        .withColumn(
            "folded", F.nullif(F.trim(fold_case_and_accents("old_name")), F.lit(""))
        )
        .withColumn("own_code", F.expr(f"IF({is_valid_code}, upper(old_code), NULL)"))
    )
    canonical_codes = _mode_per_group(variant_counts, "folded", "own_code").toDF(
        "folded", "usual_code"
    )
    resolved = variant_counts.join(canonical_codes, "folded", "left").withColumn(
        "code", F.coalesce("own_code", "usual_code")
    )
    canonical_names = _mode_per_group(
        resolved.filter("folded IS NOT NULL"), "code", "old_name"
    )
    country_lookup = broadcast_if_small(
        resolved.join(
            canonical_names.toDF("code", "usual_name"), "code", "left"
        ).selectExpr(
            "old_name",
            "old_code",
            "coalesce(usual_name, old_name) AS new_name",
            "coalesce(code, old_code) AS new_code",
        )
    )
    output_dfs, reports = {}, []
    for table, column in name_columns.items():
        join_condition = F.expr(f"{column} = old_name AND country_code = old_code")
        joined = tables[table.name].join(country_lookup, join_condition)
        output_dfs[table.name] = joined.withColumns(
            {column: F.col("new_name"), "country_code": F.col("new_code")}
        )
        reports.append(
            joined.selectExpr(
                f"'{table.name}' AS table_name",
                f"{table.key} AS row_key",
                "new_name AS country_name",
                "new_code AS country_code",
                "new_name != old_name OR new_code != old_code AS changed",
            )
        )
    _write(spark, output, output_dfs)
    return union_all(reports)


def _mode_per_group(counts: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the value with the highest total `count` per group; ties go to the smallest value."""
    non_null = counts.dropna(subset=[group_col, value_col])
    totals = non_null.groupBy(group_col, value_col).agg(F.sum("count").alias("n"))
    return totals.groupBy(group_col).agg(
        F.min_by(value_col, F.struct(-F.col("n"), value_col))
    )


def _write(
    spark: SparkSession, output: str | None, output_dfs: dict[str, DataFrame]
) -> Snapshot:
    """Overwrite the tables in one commit, using the declared schema and layout for stored tables."""
    store = get_output_store(spark, output)
    with store.transaction() as transaction:

        def replace_table(name: str) -> None:
            df = output_dfs[name]
            if table := STORED_TABLES.get(name):
                transaction.create(name, table.schema, table.layout)
                df = df.select(table.column_names)
            transaction.replace(name, df)

        map_concurrently(spark, replace_table, output_dfs)
    return store.snapshot()
