"""Streaming jobs that keep the profile's features and the cleaned position reports current.

Every job reads its input as a file stream and keeps its state in Spark's state store under a
checkpoint folder, so a stopped job resumes where it left off: rows are neither lost nor
counted twice, and the final result does not depend on how the input was cut into batches.

Where a repeated row would change a result (counts), it is removed with streaming
``dropDuplicates`` on the row's copy key, whose state is keyed by that id and so spreads evenly
however skewed the authors are; results that repeats cannot change (maxima, the newest
version) need no dedup state. Aggregates are
Spark's own streaming aggregations in update mode; each micro-batch of changed keys is upserted
into a result table (:func:`forumlens.streaming.sources.upsert`). Appends of cleaned rows use
the file sink, whose commit log makes them exactly-once.

Each function named after its stream (``comment_rates_stream`` and so on) starts the job with
``trigger(availableNow=True)``, waits until the available input has passed, and returns the
result table. On a cluster, start the same ``start_*`` function with a processing-time trigger
to keep it running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens.functions.columns import cutoff_timestamp, elapsed_months, exact_label_flag, month_start, ntz_literal
from forumlens.operators.badges import FLAG_LABELS
from forumlens.operators.comments import rate_over_active_months, rate_over_span
from forumlens.operators.posts import DEFAULT_AS_OF, DEFAULT_DAYS
from forumlens.operators.positions import rejection_reason, valid_position
from forumlens.operators.users import USER_COLUMNS, newest_first_key
from forumlens.schemas import ALL_TABLES
from forumlens.session import fresh_work_dir
from forumlens.sources import storage
from forumlens.streaming.sources import read_upserted, stream_table, upserting

CATCH_UP = {"availableNow": True}


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoints and result tables (shared storage)."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"


def start_query(df: DataFrame, paths: StreamPaths, name: str, trigger: dict, foreach=None,
                output_mode: str = "update", sink_path: str | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint, which hands micro-batches to ``foreach`` or appends to ``sink_path``."""
    writer = (df.writeStream.queryName(f"{name}_{abs(hash(paths.root)) % 10**8}")
              .option("checkpointLocation", paths.checkpoint(name)).outputMode(output_mode).trigger(**trigger))
    if foreach is not None:
        return writer.foreachBatch(foreach).start()
    return writer.format("parquet").option("path", sink_path).start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait until queries have passed all available input."""
    for q in queries:
        q.awaitTermination()


# Comment rates.

def start_comment_rates(comments: DataFrame, paths: StreamPaths, trigger: dict = CATCH_UP) -> StreamingQuery:
    """Both rates of each user whose comments arrive, from a count, two times and the set of active months in state.

    The set holds one entry per calendar month, however many comments the user writes.
    """
    month = F.coalesce(month_start("creation_date").cast("string"), F.lit("undated"))
    per_user = (comments.dropDuplicates(["id"]).where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.size(F.collect_set(month)).alias("months"),
                     F.min("creation_date").alias("first_ts"), F.max("creation_date").alias("last_ts")))
    rates = per_user.select(
        "user_id",
        rate_over_span(F.col("n"), elapsed_months("last_ts", "first_ts")).alias("AverageComment_OverPeriod"),
        rate_over_active_months(F.col("n"), F.col("months")).alias("AverageValue_OverActiveMonths"))
    return start_query(rates, paths, "comment_rates", trigger, upserting(paths.table("comment_rates"), ["user_id"]))


def comment_rates_stream(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the comment-rates stream over the available comments; the per-user rates table."""
    paths = paths or StreamPaths(fresh_work_dir(spark, "comment-rates-stream"))
    run_to_end(start_comment_rates(stream_table(spark, tables_dir, "comments", max_files_per_trigger), paths))
    return read_upserted(spark, paths.table("comment_rates"), ["user_id"])


# Post counts.

def start_post_counts(posts: DataFrame, paths: StreamPaths, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                      trigger: dict = CATCH_UP) -> StreamingQuery:
    """Per-owner total, recent and last-commented-post features, upserted as they change."""
    recent = F.col("creation_date") >= cutoff_timestamp(as_of, days)
    counts = (posts.dropDuplicates(["id"]).where(F.col("owner_user_id").isNotNull())
              .groupBy("owner_user_id")
              .agg(F.count(F.lit(1)).alias("TotalPostsCount"),
                   F.nullif(F.count_if(recent), F.lit(0)).cast("bigint").alias("PostsCountLast90Days"),
                   F.max(F.when(F.col("comment_count") >= 1, F.col("creation_date"))).alias("Last_creationDate")))
    return start_query(counts, paths, "post_counts", trigger, upserting(paths.table("post_counts"), ["owner_user_id"]))


def post_counts_stream(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                       max_files_per_trigger: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the post-counts stream; the per-owner features table."""
    paths = paths or StreamPaths(fresh_work_dir(spark, "post-counts-stream"))
    run_to_end(start_post_counts(stream_table(spark, tables_dir, "posts", max_files_per_trigger), paths, as_of))
    return read_upserted(spark, paths.table("post_counts"), ["owner_user_id"])


# Badge flags.

def start_badge_flags(badges: DataFrame, paths: StreamPaths, trigger: dict = CATCH_UP) -> StreamingQuery:
    """Per-holder Editor and Critic flags; ``max`` makes repeats harmless and keeps a 1 at 1."""
    flags = (badges.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(*[F.max(exact_label_flag("name", label)).alias(flag) for flag, label in FLAG_LABELS.items()]))
    return start_query(flags, paths, "badge_flags", trigger, upserting(paths.table("badge_flags"), ["user_id"]))


def badge_flags_stream(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the badge-flags stream; the per-holder flags table."""
    paths = paths or StreamPaths(fresh_work_dir(spark, "badge-flags-stream"))
    run_to_end(start_badge_flags(stream_table(spark, tables_dir, "badges", max_files_per_trigger), paths))
    return read_upserted(spark, paths.table("badge_flags"), ["user_id"])


# Latest user versions.

def start_users_latest(users: DataFrame, paths: StreamPaths, trigger: dict = CATCH_UP) -> StreamingQuery:
    """The newest version of each user id, kept in state with the same order as in batch."""
    latest = (users.groupBy("id")
              .agg(F.min_by(F.struct(*[F.col(c) for c in USER_COLUMNS]), newest_first_key()).alias("row"))
              .select("row.*"))
    return start_query(latest, paths, "users_latest", trigger, upserting(paths.table("users_latest"), ["id"]))


def users_stream_latest(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the current-users stream; one row per user id."""
    paths = paths or StreamPaths(fresh_work_dir(spark, "users-latest-stream"))
    run_to_end(start_users_latest(stream_table(spark, tables_dir, "users", max_files_per_trigger), paths))
    return read_upserted(spark, paths.table("users_latest"), ["id"]).select(*USER_COLUMNS)


# Deduplicated comments and cleaned positions: exactly-once appends through the file sink.

def start_comments_dedup(comments: DataFrame, paths: StreamPaths, trigger: dict = CATCH_UP) -> StreamingQuery:
    """Append each comment id once to the staged comments folder."""
    return start_query(comments.dropDuplicates(["id"]), paths, "comments_dedup", trigger, output_mode="append",
                  sink_path=paths.table("comments"))


def comments_stream_dedup(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the comment staging stream; the staged comments."""
    paths = paths or StreamPaths(fresh_work_dir(spark, "comments-dedup-stream"))
    run_to_end(start_comments_dedup(stream_table(spark, tables_dir, "comments", max_files_per_trigger), paths))
    return spark.read.schema(ALL_TABLES["comments"].schema).parquet(paths.table("comments"))


def start_positions_clean(reports: DataFrame, paths: StreamPaths, trigger: dict = CATCH_UP) -> list[StreamingQuery]:
    """Two appends from one source: kept rows to the cleaned table, rejected rows (with the
    reason) to quarantine. Each has its own checkpoint and commit log."""
    kept = start_query(reports.where(valid_position()), paths, "positions_clean", trigger, output_mode="append",
                  sink_path=paths.table("position_reports_clean"))
    rejected = start_query(reports.where(~valid_position()).withColumn("reason", rejection_reason()), paths,
                      "positions_quarantine", trigger, output_mode="append",
                      sink_path=paths.table("position_reports_quarantine"))
    return [kept, rejected]


def positions_stream_clean(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the position cleaning stream; the cleaned reports table."""
    paths = paths or StreamPaths(fresh_work_dir(spark, "positions-clean-stream"))
    run_to_end(*start_positions_clean(stream_table(spark, tables_dir, "position_reports", max_files_per_trigger), paths))
    return spark.read.schema(ALL_TABLES["position_reports"].schema).parquet(paths.table("position_reports_clean"))


# Windowed position counts.

WINDOW = "5 minutes"
ALLOWED_LATENESS_MINUTES = 10


def start_positions_windowed(reports: DataFrame, paths: StreamPaths, trigger: dict = CATCH_UP) -> StreamingQuery:
    """Valid reports per route and five-minute window of recording time.

    A report is late when it arrived more than ten minutes after its window closed. Lateness
    is decided per row from its two times, so it never depends on batch boundaries; late
    reports are not counted, only tallied in ``late_dropped``. Distinct vehicles are a set per
    window, bounded by the vehicles one route has in five minutes.

    ``route_windows`` follows every change, late tallies included. ``final_windows`` gets each window's reports
    and vehicles when arrivals have passed the last time at which a report still counts; read it with ``read_upserted``. Until then a window waits in
    ``open_windows``, which each micro-batch reads as the one before left it; windows already final are not read again.
    """
    w = F.window("recorded_at", WINDOW)
    late = F.col("received_at") > F.col("w.end") + F.expr(f"INTERVAL {ALLOWED_LATENESS_MINUTES} MINUTES")
    counted = (reports.where(valid_position()).dropDuplicates(["report_id"])
               .select("route_id", "vehicle_id", "received_at", w.alias("w")).withColumn("late", late))
    counts = (counted.groupBy("route_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"))
              .agg(F.count_if(~F.col("late")).alias("reports"),
                   F.size(F.collect_set(F.when(~F.col("late"), F.col("vehicle_id")))).cast("bigint").alias("vehicles"),
                   F.count_if(F.col("late")).alias("late_dropped"), F.max("received_at").alias("last_arrival")))
    keys = ["route_id", "window_start"]
    add_windows = upserting(paths.table("route_windows"), keys)
    add_final = upserting(paths.table("final_windows"), keys)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch, spark = batch.persist(), batch.sparkSession
        add_windows(batch.drop("last_arrival"), batch_id)
        left = lambda table, number: f"{paths.table(table)}/{number}"
        arrivals = batch.agg(F.max("last_arrival").alias("until"))
        windows, before = batch.drop("late_dropped", "last_arrival").where(F.col("reports") > 0), None
        if batch_id:
            earlier = storage.read_table(spark, left("arrivals", batch_id - 1))
            before = earlier.first().until
            arrivals = arrivals.unionByName(earlier).agg(F.max("until").alias("until"))
            waiting = storage.read_table(spark, left("open_windows", batch_id - 1))
            changed = [waiting[key].eqNullSafe(windows[key]) for key in keys]
            windows = windows.unionByName(waiting.join(windows, changed, "left_anti"))
        now = arrivals.first().until
        closes = F.col("window_start") + F.expr(f"INTERVAL {WINDOW}") + F.expr(f"INTERVAL {ALLOWED_LATENESS_MINUTES} MINUTES")
        passed = lambda time: closes < ntz_literal(time) if time else F.lit(False)
        add_final(windows.where(passed(now) & ~passed(before)), batch_id)
        storage.write_table(windows.where(~passed(now)), left("open_windows", batch_id), mode="overwrite")
        storage.write_table(arrivals, left("arrivals", batch_id), mode="overwrite")
        batch.unpersist()

    return start_query(counts, paths, "positions_windowed", trigger, apply)


def positions_windowed_counts_stream(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the windowed counts stream; windows with at least one counted report."""
    paths = paths or StreamPaths(fresh_work_dir(spark, "positions-windowed-stream"))
    run_to_end(start_positions_windowed(stream_table(spark, tables_dir, "position_reports", max_files_per_trigger), paths))
    return read_upserted(spark, paths.table("route_windows"), ["route_id", "window_start"]).where(F.col("reports") > 0)
