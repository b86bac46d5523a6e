"""Streaming jobs over appended ranking rows.

Each job takes a stream and a store root, and returns an unstarted writer. Results are independent
of arrival order and micro-batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from netcord.functions.numbers import subtract_as_bigint
from netcord.operators.observations import HAS_OBSERVATION_KEY, observations
from netcord.operators.totals import merge_totals, totals_per_competitor
from netcord.sources.store import Transaction
from netcord.streaming.sink import StoreSink

COUNTRY_METRICS = "country_figures"
CURRENT_STANDINGS = "current_standings"

_COUNTRY_SCHEMA = """
    country string, ranking_rows bigint, total_points bigint, avg_points double, max_points int,
    latest_date date"""
_STANDING_SCHEMA = """
    competitor_id string, ranking_date date, rank_pos int, points int, rank_id bigint,
    previous_date date, previous_rank int, previous_rank_id bigint, places_gained bigint"""

# Maps each previous-observation column of a standing to its source column.
_PREVIOUS_COLUMN_MAP = {
    "previous_date": "ranking_date",
    "previous_rank": "rank_pos",
    "previous_rank_id": "rank_id",
}


def track_country_figures(
    rankings: DataFrame, root: str, competitors: DataFrame
) -> DataStreamWriter:
    """Maintain each country's ranking row count, points and latest date in `country_figures`.

    Each micro-batch is pre-aggregated by competitor, so a hot key cannot skew the `competitors`
    join, then merged into the stored country totals. Its cost therefore does not grow with history.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        stored_totals = transaction.read(COUNTRY_METRICS).drop("avg_points")
        batch_totals = totals_per_competitor(batch_df).join(
            competitors, "competitor_id"
        )
        metrics = merge_totals(
            stored_totals.unionByName(batch_totals.select(stored_totals.columns)),
            ["country"],
        )
        metrics = metrics.withColumn(
            "avg_points", F.expr("total_points / ranking_rows")
        )
        transaction.replace(
            COUNTRY_METRICS, metrics.to(transaction.schema(COUNTRY_METRICS))
        )

    sink = StoreSink(root, COUNTRY_METRICS, process_batch)
    return sink.writer(rankings, {COUNTRY_METRICS: _COUNTRY_SCHEMA})


def track_current_standings(rankings: DataFrame, root: str) -> DataStreamWriter:
    """Maintain each competitor's latest observation and rank change in `current_standings`.

    A standing stores the rank_id of its two observations. This is enough state to apply late rows
    and corrections, since an older date can never become one of the latest two again.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        # Treat each incoming row as a standing with no previous observation.
        updates = batch_df.filter(HAS_OBSERVATION_KEY).to(
            transaction.schema(CURRENT_STANDINGS)
        )
        transaction.merge(
            CURRENT_STANDINGS, updates, ["competitor_id"], _combine_standings
        )

    sink = StoreSink(root, CURRENT_STANDINGS, process_batch)
    return sink.writer(rankings, {CURRENT_STANDINGS: _STANDING_SCHEMA})


def _combine_standings(standings: DataFrame) -> DataFrame:
    """Merge each competitor's standings into one row, using their latest two observations."""
    unpivoted = standings.selectExpr(
        "competitor_id",
        """stack(2,
            ranking_date, rank_pos, points, rank_id,
            previous_date, previous_rank, NULL, previous_rank_id
        ) AS (ranking_date, rank_pos, points, rank_id)""",
    )
    recency_window = Window.partitionBy("competitor_id").orderBy(F.desc("ranking_date"))
    previous_columns = {
        name: F.lead(column).over(recency_window)
        for name, column in _PREVIOUS_COLUMN_MAP.items()
    }
    return (
        observations(unpivoted, ["rank_pos", "points"])
        .withColumns(previous_columns)
        .withColumn("recency", F.row_number().over(recency_window))
        .filter("recency = 1")
        .withColumn(
            "places_gained",
            subtract_as_bigint(F.col("previous_rank"), F.col("rank_pos")),
        )
        .select(standings.columns)
    )
