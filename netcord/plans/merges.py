"""Jobs that merge feeds at row level, so one invalid row does not reject its whole document.

Foreign keys are not checked. Each job leaves its source unchanged and writes to the `output` store.
"""

from __future__ import annotations

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netcord.concurrency import map_concurrently
from netcord.feeds.loader import append_numbered, new_documents, upsert_rows
from netcord.feeds.mapping import COMPETITOR_MAPPING, RANKING_MAPPING
from netcord.feeds.rows import feed_rows, valid_rows
from netcord.operators.joins import prefilter
from netcord.operators.observations import (
    HAS_OBSERVATION_KEY,
    OBSERVATION_KEY,
    career_observations,
)
from netcord.operators.selection import latest_per_key
from netcord.operators.versions import build_version_history
from netcord.schema import (
    COMPETITORS,
    DOCUMENT_ORDER,
    RANKING_METRICS,
    RANKINGS,
    SOURCE_ORDER,
)
from netcord.sources.tables import (
    Source,
    Tables,
    open_tables,
    get_output_store,
    working_copy,
)
from netcord.workspace import materialize, materialize_and_measure

QUARANTINE = "ranking_quarantine"
APPENDED_DOCUMENTS = "appended_documents"
RANKINGS_BY_DATE = "rankings_by_date"
EXCLUDED_RANKINGS = "rankings_set_aside"
COMPETITOR_HISTORY = "competitor_history"

# Date comes first so each file covers few dates and a merge only rewrites files for affected dates.
_DATE_COMPETITOR_KEY = ["ranking_date", "competitor_id"]
_HIGH_WATER_MARK_KEY = f"greatest rank_id in {RANKINGS_BY_DATE}"
_REJECTION_REASON_EXPR = (
    "array_join(transform(problems, p -> concat(p.column_name, ': ', p.rule)), ', ')"
)


def upsert_competitors(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the latest valid feed row for each competitor and return the merged table.

    `action` is 'inserted', 'updated', 'unchanged' (matches the feed) or 'untouched' (not in the feed).
    """
    tables = open_tables(spark, source)
    store = working_copy(tables, [COMPETITORS], get_output_store(spark, output))
    existing = store.read(COMPETITORS.name)
    incoming = valid_rows(tables["ranking_feed"], COMPETITOR_MAPPING)
    updates = materialize(latest_per_key(incoming, [COMPETITORS.key], SOURCE_ORDER))
    with store.transaction() as transaction:
        upsert_rows(transaction, COMPETITORS, updates)

    values = F.struct(COMPETITORS.value_names)
    action = (
        F.when(F.col("doc_id").isNull(), "untouched")
        .when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == values, "unchanged")
        .otherwise("updated")
    )
    return (
        store.read(COMPETITORS.name, COMPETITORS.schema)
        .join(updates.select("competitor_id", "doc_id"), "competitor_id", "left")
        .join(
            existing.select("competitor_id", values.alias("before")),
            "competitor_id",
            "left",
        )
        .select(*COMPETITORS.column_names, action.alias("action"))
    )


def append_rankings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append valid ranking rows with new sequential ids and return the appended rows.

    Invalid rows are written to `ranking_quarantine` with a rejection reason in the same commit.
    `appended_documents` tracks processed documents, so a rerun appends only new ones.
    """
    tables = open_tables(spark, source)
    store = get_output_store(spark, output)
    stored_tables = Tables.in_snapshot(store.snapshot())
    new_docs = new_documents(tables["ranking_feed"], stored_tables, APPENDED_DOCUMENTS)
    tasks = [
        partial(_parse_ranking_lines, new_docs),
        partial(working_copy, tables, [RANKINGS], store),
    ]
    parsed, _ = map_concurrently(spark, call, tasks)
    valid = parsed.filter("is_valid")
    doc_row_counts = valid.groupBy(DOCUMENT_ORDER).agg(F.count("*").alias("row_count"))
    index = F.row_number().over(Window.partitionBy("doc_id").orderBy("pos")) - 1
    indexed = valid.withColumn("index", index)
    with store.transaction() as transaction:
        processed_docs = new_docs.selectExpr("doc_id", "'taken' AS status").distinct()
        tasks = [
            partial(append_numbered, transaction, RANKINGS, indexed, doc_row_counts),
            partial(
                transaction.append,
                QUARANTINE,
                parsed.filter("NOT is_valid").drop("is_valid"),
            ),
            partial(transaction.append, APPENDED_DOCUMENTS, processed_docs),
        ]
        appended, *_ = map_concurrently(spark, call, tasks)
    return appended.select("rank_id", "doc_id", "pos", *RANKINGS.value_names)


def merge_rankings_by_date(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the feed into `rankings_by_date`, which has one row per competitor and date.

    Keeps the last feed row in source order, falling back to the last loaded stored row. A rerun
    merges rows stored since the previous run and rewrites only files with changed rows. `action`
    indicates whether the feed 'inserted', 'replaced' or 'kept' a row.
    Invalid rows, and rows without a competitor or date, go to `rankings_set_aside`.
    """
    tables = open_tables(spark, source)
    stored = tables["competitor_rankings"]
    parsed = _parse_ranking_lines(tables["ranking_feed"])
    is_mergeable = F.expr(f"is_valid AND {HAS_OBSERVATION_KEY}")
    excluded = (
        parsed.filter(~is_mergeable)
        .unionByName(
            stored.filter(f"NOT ({HAS_OBSERVATION_KEY})"), allowMissingColumns=True
        )
        .withColumn(
            "reason", F.expr("IF(NOT is_valid, reason, 'no competitor or no date')")
        )
        .drop("is_valid")
    )
    store = get_output_store(spark, output)
    with store.transaction() as transaction:
        schema = RANKINGS.schema_with_origin.toNullable()
        transaction.create(RANKINGS_BY_DATE, schema, RANKINGS.layout)
        target = transaction.read(RANKINGS_BY_DATE)
        if _HIGH_WATER_MARK_KEY in transaction.marks:
            stored = stored.filter(
                F.col("rank_id") > transaction.marks[_HIGH_WATER_MARK_KEY]
            )
        newly_stored, metrics = materialize_and_measure(
            career_observations(stored).to(target.schema), greatest=F.max("rank_id")
        )
        incoming = _classify_changes(
            target.unionByName(newly_stored),
            parsed.filter(is_mergeable).to(target.schema),
        )
        changes = (
            incoming.filter("is_later").select(target.columns).unionByName(newly_stored)
        )
        deduplicate = partial(
            latest_per_key, key=_DATE_COMPETITOR_KEY, order=[*SOURCE_ORDER, "rank_id"]
        )
        transaction.merge(
            RANKINGS_BY_DATE,
            changes,
            _DATE_COMPETITOR_KEY,
            deduplicate,
            is_reduced=True,
        )
        transaction.replace(EXCLUDED_RANKINGS, excluded)
        if metrics["greatest"] is not None:
            transaction.marks[_HIGH_WATER_MARK_KEY] = metrics["greatest"]
    # Feed rows take precedence over stored rows, so only rows from a feed can have an action.
    merged = store.read(RANKINGS_BY_DATE)
    return (
        merged.filter("pos IS NOT NULL")
        .join(
            incoming.select(*_DATE_COMPETITOR_KEY, "action"),
            _DATE_COMPETITOR_KEY,
            "left",
        )
        .unionByName(merged.filter("pos IS NULL"), allowMissingColumns=True)
        .selectExpr(
            *OBSERVATION_KEY, *RANKING_METRICS, "coalesce(action, 'kept') AS action"
        )
    )


def competitor_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write `competitor_history`, an SCD Type 2 history of each competitor's name and country.

    The stored row is the first version and has no valid_from. Each valid feed row that differs from
    the previous row starts a new version.
    """
    tables = open_tables(spark, source)
    records = valid_rows(tables["ranking_feed"], COMPETITOR_MAPPING).unionByName(
        tables["competitors"], allowMissingColumns=True
    )
    history = build_version_history(
        records, COMPETITORS.key, COMPETITORS.value_names, SOURCE_ORDER
    )
    store = get_output_store(spark, output)
    with store.transaction() as transaction:
        transaction.replace(COMPETITOR_HISTORY, history)
    return store.read(COMPETITOR_HISTORY)


def _classify_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest update per key, with `action` and `is_later` relative to `existing`."""
    incoming = latest_per_key(updates, _DATE_COMPETITOR_KEY, SOURCE_ORDER)
    source_order = F.struct(*SOURCE_ORDER)
    matched = prefilter(existing, updates.select("ranking_date")).join(
        updates, _DATE_COMPETITOR_KEY, "semi"
    )
    latest_existing = matched.groupBy(_DATE_COMPETITOR_KEY).agg(
        F.max(source_order).alias("known")
    )
    is_new = F.isnull("known")
    return materialize(
        incoming.join(latest_existing, _DATE_COMPETITOR_KEY, "left")
        .withColumn("action", F.when(is_new, "inserted").otherwise("replaced"))
        .withColumn("is_later", is_new | (source_order > F.col("known")))
        .drop("known")
    )


def _parse_ranking_lines(documents: DataFrame) -> DataFrame:
    """Parse all ranking rows with `is_valid` and `reason`, materialized for reuse across outputs."""
    columns = [
        *SOURCE_ORDER,
        *RANKINGS.value_names,
        "is_valid",
        f"{_REJECTION_REASON_EXPR} AS reason",
    ]
    return materialize(feed_rows(documents, RANKING_MAPPING).selectExpr(*columns))
