"""History of each title across deliveries: versions (SCD type 2), field changes, daily diff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.asof import join_latest
from marquee.operators.normalize import normalize
from marquee.operators.ranking import top_k
from marquee.operators.sequence import previous_in_group
from marquee.plans.movies import MOVIES
from marquee.session import run_dir
from marquee.sources import bronze
from marquee.sources.tables import read_table, write_table

SCD_TRACKED = ["title", "status", "budget", "revenue", "vote_count", "vote_average", "popularity"]
CHANGE_TRACKED = ["title", "budget", "revenue", "popularity", "vote_count", "vote_average", "status", "tagline", "release_date", "runtime"]


def _sequenced(deliveries: DataFrame, tracked: list[str]) -> DataFrame:
    """Distinct deliveries with their position per id and the previous delivery's tracked
    values (``prev_<c>``), in event-time order. Sequencing runs per event-time range, so a
    title re-sent in every batch is spread over many tasks."""
    d = deliveries.select("id", "event_time", *tracked).distinct().withColumn("_t", F.unix_micros("event_time"))
    return previous_in_group(d, ["id"], "_t", list(tracked))


def versions(deliveries: DataFrame, tracked: list[str]) -> DataFrame:
    """SCD type 2 versions from movie deliveries: a delivery opens a version when a tracked
    attribute differs from the previous delivery of the same id (NULL equals NULL)."""
    seq = _sequenced(deliveries, tracked)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    starts = seq.filter((F.col("position") == 1) | ~same).select("id", "event_time", "position", *tracked)
    # The next version's start is the previous one in reverse order; positions also order equal times.
    nxt = previous_in_group(starts.withColumn("_r", -F.col("position")).drop("position"), ["id"], "_r", ["event_time"], prefix="next_")
    return nxt.select(
        F.col("id").alias("movie_id"),
        *tracked,
        F.col("event_time").alias("valid_from"),
        F.col("next_event_time").alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def movie_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each title's tracked attributes with validity intervals."""
    cols = ["movie_id", *SCD_TRACKED, "valid_from", "valid_to", "is_current"]
    return versions(bronze.movies(spark, root), SCD_TRACKED).select(*cols)


def change_log(deliveries: DataFrame, tracked: list[str]) -> DataFrame:
    """One row per tracked field that differs between consecutive deliveries of an id."""
    seq = _sequenced(deliveries, tracked).filter(F.col("position") > 1)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("field_name"),
                F.col(f"prev_{c}").cast("string").alias("old_value"),
                F.col(c).cast("string").alias("new_value"),
                F.col(f"prev_{c}").eqNullSafe(F.col(c)).alias("_same"),
            )
            for c in tracked
        ]
    )
    out = seq.select(F.col("id").alias("movie_id"), "event_time", F.inline(entries))
    return out.filter(~F.col("_same")).drop("_same")


def movie_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Which tracked movie fields changed between consecutive deliveries of each title."""
    return change_log(bronze.movies(spark, root), CHANGE_TRACKED)


def day_start_micros(ts_col) -> F.Column:
    """Start (00:00 UTC) of the calendar day of a timestamp, as epoch microseconds; does not
    depend on the session time zone."""
    day = F.lit(86_400_000_000)
    return F.floor(F.unix_micros(ts_col) / day) * day


def bag_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs between two bags (NULLs equal)."""
    cols = before.columns
    both = before.select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    g = both.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.sum("_b").cast("bigint").alias("before"), F.sum("_a").cast("bigint").alias("after")
    )
    return g.filter(F.col("before") != F.col("after"))


def daily_silver_diff(spark: SparkSession, root: str) -> DataFrame:
    """What the latest day's deliveries changed in silver movies compared with the refresh
    before that day. Both snapshots are published side by side, so the earlier one stays
    readable after the later one is written."""
    m = bronze.movies(spark, root)
    latest = m.agg(F.max(day_start_micros(F.col("event_time"))).alias("d")).first()["d"]
    folder = run_dir(spark, "snapshots")
    before_path, after_path = f"{folder}/movies_before", f"{folder}/movies_after"
    early = m if latest is None else m.filter(F.unix_micros("event_time") < F.lit(int(latest)))
    write_table(normalize(early, MOVIES), before_path)
    write_table(normalize(m, MOVIES), after_path)
    return bag_diff(read_table(spark, before_path), read_table(spark, after_path))


def weekly_vote_gains(spark: SparkSession, root: str) -> DataFrame:
    """The ten titles that gained the most votes in each week (Monday to Sunday, UTC), ties included.

    A title's gain is its last vote count of the week less that of its last earlier week.
    """
    day = F.floor(F.unix_seconds("event_time") / 86400)
    monday = F.date_from_unix_date((F.floor((day + 3) / 7) * 7 - 3).cast("int"))
    last = F.max(F.struct("event_time", "vote_count"))["vote_count"].cast("bigint")
    rows = bronze.movies(spark, root).filter("vote_count is not null").select(F.col("id").alias("movie_id"), monday.alias("week_start"), "event_time", "vote_count")
    weekly = rows.groupBy("movie_id", "week_start").agg(last.alias("votes"))
    before = F.lag("votes").over(Window.partitionBy("movie_id").orderBy("week_start"))
    gains = weekly.withColumn("previous_votes", before).withColumn("gained", F.col("votes") - F.col("previous_votes")).filter("gained > 0")
    return top_k(gains, ["week_start"], "gained", 10).select("week_start", "rank", "movie_id", "votes", "previous_votes", "gained")


def credits_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Each credits delivery with the votes and popularity that were known about its title then."""
    credits = bronze.credits(spark, root).select("movie_id", "event_time")
    movies = bronze.movies(spark, root).select(F.col("id").alias("movie_id"), "event_time", "vote_count", "popularity")
    return join_latest(credits, movies, "movie_id", "event_time", ["vote_count", "popularity"])
