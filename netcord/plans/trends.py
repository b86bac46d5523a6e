"""Reports on ranking trends over time.

These reports use observations: the last loaded ranking row for each competitor and date. Weeks
run from Monday to Sunday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netcord.functions.dates import week_start
from netcord.functions.numbers import subtract_as_bigint
from netcord.operators.joins import prefilter
from netcord.operators.observations import (
    HAS_OBSERVATION_KEY,
    OBSERVATION_KEY,
    competitor_history_window,
    career_observations,
)
from netcord.operators.selection import top_k_per_group
from netcord.sources.tables import Source, Tables, open_tables

# The max of this struct identifies a group's latest observation without deduplicating first.
_RECENCY = "struct(ranking_date, rank_id)"


def rank_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the places and points gained since each competitor's previous observation.

    `movement_agrees` validates the feed's reported movement when the two are exactly a week apart.
    """
    change_columns = {
        "previous_date": F.lag("ranking_date").over(competitor_history_window()),
        "places_gained": subtract_as_bigint(
            F.lag("rank_pos").over(competitor_history_window()), F.col("rank_pos")
        ),
        "points_gained": subtract_as_bigint(
            F.col("points"), F.lag("points").over(competitor_history_window())
        ),
    }
    movement_agrees = (
        "IF(datediff(ranking_date, previous_date) = 7, movement = places_gained, NULL)"
    )
    return (
        career_observations(open_tables(spark, source)["competitor_rankings"])
        .withColumns(change_columns)
        .withColumn("movement_agrees", F.expr(movement_agrees))
        .select(
            *OBSERVATION_KEY, "rank_pos", "movement", *change_columns, "movement_agrees"
        )
    )


def rolling_points_form(
    spark: SparkSession, source: Source, weeks: int = 12
) -> DataFrame:
    """Compute rolling mean points and best rank over `weeks` weeks, and flag career-high points."""
    rolling_window = competitor_history_window().rangeBetween(1 - 7 * weeks, 0)
    previous_peak = F.max("points").over(
        competitor_history_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return career_observations(
        open_tables(spark, source)["competitor_rankings"]
    ).select(
        *OBSERVATION_KEY,
        "points",
        F.count("*").over(rolling_window).alias("window_count"),
        F.avg("points").over(rolling_window).alias("mean_points"),
        F.min("rank_pos").over(rolling_window).alias("best_rank"),
        F.coalesce(F.col("points") > previous_peak, F.lit(True)).alias("career_high"),
    )


def month_end_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each competitor's latest observation in the last four weeks of each month.

    No month is shorter than four weeks, so an observation can only count for its own month's end.
    """
    latest = F.expr(
        f"max_by(struct(ranking_date, rank_pos, points), {_RECENCY}) AS latest"
    )
    return (
        open_tables(spark, source)["competitor_rankings"]
        .filter(HAS_OBSERVATION_KEY)
        .withColumn("month_end", F.last_day("ranking_date"))
        .filter("datediff(month_end, ranking_date) < 28")
        .groupBy("month_end", "competitor_id")
        .agg(latest)
        .select("month_end", "competitor_id", "latest.*")
    )


def weekly_top_points(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top `k` known competitors by points per date; ties go to the row loaded first."""
    observations = _observations_with_competitors(open_tables(spark, source))
    leaders = top_k_per_group(
        observations, ["ranking_date"], [F.desc("points"), "rank_id"], k
    )
    return leaders.select("ranking_date", "place", "competitor_id", "name", "points")


def country_weekly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute competitor count, total points, points share and weekly change per country and date."""
    previous_week_window = (
        Window.partitionBy("country").orderBy("day").rangeBetween(-7, -7)
    )
    date_window = Window.partitionBy("ranking_date")
    total = F.col("total_points")
    return (
        _observations_with_competitors(open_tables(spark, source))
        .groupBy("country", "ranking_date")
        .agg(F.count("*").alias("ranked_count"), F.sum("points").alias("total_points"))
        .withColumn("points_share", F.try_divide(total, F.sum(total).over(date_window)))
        .withColumn("day", F.unix_date("ranking_date"))
        .withColumn("points_change", total - F.max(total).over(previous_week_window))
        .drop("day")
    )


def career_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each competitor's career: date range, best and latest rank, peak and median points."""
    tables = open_tables(spark, source)
    career_stats = (
        career_observations(tables["competitor_rankings"])
        .groupBy("competitor_id")
        .agg(
            F.count("*").alias("dates_ranked"),
            F.count_if(F.col("rank_pos") <= 5).alias("dates_in_top_five"),
            F.min("ranking_date").alias("first_date"),
            F.max("ranking_date").alias("last_date"),
            F.min("rank_pos").alias("best_rank"),
            F.min_by("ranking_date", F.struct("rank_pos", "ranking_date")).alias(
                "best_rank_date"
            ),
            F.max("points").alias("peak_points"),
            F.median("points").alias("median_points"),
            F.max_by("rank_pos", "ranking_date").alias("last_rank"),
        )
    )
    competitors = tables["competitors"].select("competitor_id", "name")
    count_columns = ["dates_ranked", "dates_in_top_five"]
    return competitors.join(career_stats, "competitor_id", "left").fillna(
        0, count_columns
    )


def top_five_streaks(
    spark: SparkSession, source: Source, max_rank: int = 5
) -> DataFrame:
    """Find each streak of consecutive weeks that a competitor finished at `max_rank` or better.

    Only weeks with a qualifying row can count, so prefiltering on them avoids shuffling most rows.
    """
    rankings = open_tables(spark, source)["competitor_rankings"]
    with_week = rankings.filter(HAS_OBSERVATION_KEY).withColumn(
        "week", week_start("ranking_date")
    )
    key = ["competitor_id", "week"]
    candidates = prefilter(
        with_week, with_week.filter(F.col("rank_pos") <= max_rank).select(key)
    )
    competitor_window = Window.partitionBy("competitor_id").orderBy("week")
    # Gaps and islands: subtracting row_number weeks maps consecutive weeks to the same date.
    streak_key = F.date_sub("week", 7 * F.row_number().over(competitor_window))
    return (
        candidates.groupBy(key)
        .agg(F.expr(f"max_by(rank_pos, {_RECENCY}) AS rank_pos"))
        .filter(F.col("rank_pos") <= max_rank)
        .withColumn("streak", streak_key)
        .groupBy("competitor_id", "streak")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count("*").cast("int").alias("weeks"),
            F.min("rank_pos").alias("best_rank"),
        )
        .drop("streak")
    )


def weekly_entries_and_exits(spark: SparkSession, source: Source) -> DataFrame:
    """Count listed, new, retained, returning and exited competitors per week, including empty weeks."""
    listings = (
        open_tables(spark, source)["competitor_rankings"]
        .filter(HAS_OBSERVATION_KEY)
        .select("competitor_id", week_start("ranking_date").alias("week_start"))
    )
    competitor_window = Window.partitionBy("competitor_id").orderBy("week_start")
    weekly_counts = (
        listings.distinct()
        .withColumn(
            "gap", F.datediff("week_start", F.lag("week_start").over(competitor_window))
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("listed"),
            F.count_if(F.col("gap").isNull()).alias("debuts"),
            F.count_if(F.col("gap") == 7).alias("stayed"),
        )
    )
    date_spine = listings.selectExpr(
        "sequence(unix_date(min(week_start)), unix_date(max(week_start)), 7) AS days"
    ).selectExpr(
        "explode(transform(days, day -> date_from_unix_date(day))) AS week_start"
    )
    # A week's exits are the previous week's listed competitors minus those retained.
    deltas = weekly_counts.selectExpr("""stack(2,
            week_start, listed, debuts, stayed, listed - debuts - stayed, -stayed,
            date_add(week_start, 7), 0L, 0L, 0L, 0L, listed
        ) AS (week_start, listed, debuts, stayed, returned, exits)""")
    totals = [F.sum(name).alias(name) for name in deltas.columns[1:]]
    return (
        date_spine.join(deltas, "week_start", "left")
        .groupBy("week_start")
        .agg(*totals)
        .fillna(0)
    )


def yearly_top_climbers(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return each year's top `k` known competitors by places gained from first to last observation."""
    tables = open_tables(spark, source)
    rank_gains = (
        tables["competitor_rankings"]
        .filter(HAS_OBSERVATION_KEY)
        .groupBy("competitor_id", F.year("ranking_date").alias("season"))
        .agg(
            F.expr(
                "max_by(rank_pos, struct(-unix_date(ranking_date), rank_id)) AS first_rank"
            ),
            F.expr(f"max_by(rank_pos, {_RECENCY}) AS last_rank"),
        )
        .withColumn(
            "places_gained", subtract_as_bigint(F.col("first_rank"), F.col("last_rank"))
        )
        .filter("places_gained > 0")
        .join(tables["competitors"], "competitor_id")
    )
    top_climbers = top_k_per_group(
        rank_gains, ["season"], [F.desc("places_gained"), "competitor_id"], k
    )
    return top_climbers.select(
        "season",
        "place",
        "competitor_id",
        "name",
        "first_rank",
        "last_rank",
        "places_gained",
    )


def _observations_with_competitors(tables: Tables) -> DataFrame:
    observations = career_observations(tables["competitor_rankings"])
    return observations.join(tables["competitors"], "competitor_id")
