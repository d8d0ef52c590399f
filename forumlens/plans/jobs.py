"""Runnable batch jobs over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables (``users.parquet``,
``posts.parquet`` and so on) and returns the job's result as a lazy DataFrame. Jobs that write
outputs are in :mod:`forumlens.plans.writing_jobs`, streams in :mod:`forumlens.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import activity, badges, comments, graph, models, positions, posts, quality, sketches, users
from forumlens.operators.dedup import distinct_projection, distinct_table
from forumlens.plans import profile, timeline
from forumlens.sources.dump import read_table

AS_OF = posts.DEFAULT_AS_OF


def dump_tables(spark: SparkSession, tables_dir: str) -> profile.DumpTables:
    """The four dump tables read with their declared schemas (not yet deduplicated)."""
    return profile.DumpTables(*(read_table(spark, tables_dir, t) for t in ("users", "posts", "comments", "badges")))


def _distinct(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows of a table; with ``columns``, only those (plus the copy key) are kept."""
    raw = read_table(spark, tables_dir, name)
    return distinct_projection(raw, name, columns) if columns else distinct_table(raw, name)


# Profile and its variants.

def user_profile(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The flagship per-user profile (badge flags: holds the badge at all)."""
    return profile.user_profile(dump_tables(spark, tables_dir), as_of)


def user_profile_first_badge(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The profile with badge flags read from each user's lowest-id award."""
    return profile.user_profile(dump_tables(spark, tables_dir), as_of, badge_mode="first")


def user_profile_as_of_snapshot(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The profile as it stood at the end of ``as_of``."""
    return profile.user_profile_as_of_snapshot(dump_tables(spark, tables_dir), as_of)


def profile_history(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The features of every user at each month end."""
    return profile.profile_history(dump_tables(spark, tables_dir), as_of)


def profile_changes(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Every day on which a user's features changed."""
    return timeline.profile_changes(dump_tables(spark, tables_dir), as_of)


def comments_with_author_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment with its author's features as they stood the day before."""
    return timeline.comments_with_author_profile(dump_tables(spark, tables_dir))


def profile_preview(spark: SparkSession, tables_dir: str, n: int = 20, as_of=AS_OF) -> DataFrame:
    """The first ``n`` profile rows in a fixed order."""
    return profile.profile_preview(user_profile(spark, tables_dir, as_of), n)


def profile_diff(spark: SparkSession, tables_dir: str, old_as_of="2021-03-31", new_as_of=AS_OF) -> DataFrame:
    """Ids whose features changed between two as-of dates."""
    return profile.profile_diff(dump_tables(spark, tables_dir), old_as_of, new_as_of)


def profile_join_audit(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Row and key counts after each enrichment join."""
    return profile.profile_join_audit(dump_tables(spark, tables_dir), as_of)


def profile_sink_contract_check(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Profile values that would not fit the legacy database table, per column."""
    return quality.sink_contract_check(user_profile(spark, tables_dir, as_of))


def profile_invariants(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Violations of the profile's laws, one row per law."""
    tables = dump_tables(spark, tables_dir)
    return quality.profile_invariants(profile.user_profile(tables, as_of), distinct_table(tables.users, "users"))


def user_post_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct user row with its total post count (null without posts)."""
    base = profile.profile_users(_distinct(spark, tables_dir, "users")).select("Id")
    totals = posts.total_posts_per_owner(_distinct(spark, tables_dir, "posts"))
    return base.join(totals.withColumnRenamed("owner_user_id", "Id"), "Id", "left")


# Post features.

def recent_posts_filter(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Post rows created on or after the cutoff, repeats included."""
    return posts.recent_posts_filter(read_table(spark, tables_dir, "posts"), as_of, days)


def commented_posts(spark: SparkSession, tables_dir: str, minimum: int = 1) -> DataFrame:
    """Post rows whose stored comment counter is at least ``minimum``."""
    return posts.commented_posts(read_table(spark, tables_dir, "posts"), minimum)


def total_posts_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TotalPostsCount per owner."""
    return posts.total_posts_per_owner(_distinct(spark, tables_dir, "posts"))


def recent_posts_per_owner(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """PostsCountLast90Days per owner."""
    return posts.recent_posts_per_owner(_distinct(spark, tables_dir, "posts"), as_of, days)


def last_commented_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last_creationDate per owner."""
    return posts.last_commented_post(_distinct(spark, tables_dir, "posts"))


# Badge features.

def badge_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct award with Editor and Critic indicators."""
    return badges.badge_indicators(_distinct(spark, tables_dir, "badges", ["user_id", "name"]))


def badge_flags_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per holder: holds Editor, holds Critic."""
    return badges.badge_flags_any(_distinct(spark, tables_dir, "badges", ["user_id", "name"]))


def badge_flags_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per holder: flags of the lowest-id award."""
    return badges.badge_flags_first(_distinct(spark, tables_dir, "badges", ["user_id", "name"]))


def badge_counts_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Awards and holders per badge name and class."""
    return badges.badge_counts_by_name(_distinct(spark, tables_dir, "badges", ["user_id", "name", "class", "date"]))


# Comment features.

def comment_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commenter: count, first and last time, elapsed months."""
    return comments.comment_activity_span(_distinct(spark, tables_dir, "comments"))


def comment_rate_over_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AverageComment_OverPeriod per commenter."""
    return comments.comment_rate_over_span(_distinct(spark, tables_dir, "comments"))


def monthly_comment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments per commenter and calendar month."""
    return comments.monthly_comment_counts(_distinct(spark, tables_dir, "comments"))


def active_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commenter: active months, total, first and last month."""
    return comments.active_month_summary(_distinct(spark, tables_dir, "comments"))


def comment_rate_active_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AverageValue_OverActiveMonths per commenter."""
    return comments.comment_rate_active_months(_distinct(spark, tables_dir, "comments"))


def top_commenters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most comments."""
    return comments.top_commenters(_distinct(spark, tables_dir, "comments"), k)


# User versions.

def latest_user_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of each user."""
    return users.latest_user_version(read_table(spark, tables_dir, "users"))


def duplicate_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids carried by more than one distinct user row."""
    return users.duplicate_user_ids(read_table(spark, tables_dir, "users"))


def inactive_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who never posted nor commented."""
    return users.inactive_users(read_table(spark, tables_dir, "users"), read_table(spark, tables_dir, "posts"),
                                read_table(spark, tables_dir, "comments"))


# Data quality.

def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and distinct ids of every input table."""
    return quality.table_row_counts({t: read_table(spark, tables_dir, t)
                                     for t in ("users", "posts", "comments", "badges", "position_reports")})


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References to users and posts missing from the dump, per referring column."""
    return quality.orphan_references(*(_distinct(spark, tables_dir, t) for t in ("users", "posts", "comments", "badges")))


def comment_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose stored comment counter differs from the comments present."""
    return quality.comment_count_reconciliation(_distinct(spark, tables_dir, "posts"),
                                                _distinct(spark, tables_dir, "comments"))


def late_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments dated before their post or after the regular span."""
    return quality.late_comments(_distinct(spark, tables_dir, "comments"), _distinct(spark, tables_dir, "posts"))


# Activity reports.

def site_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New users, questions, answers, comments and active users per month."""
    return activity.site_monthly_activity(*(_distinct(spark, tables_dir, t) for t in ("users", "posts", "comments")))


def user_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and comments per user and month."""
    return activity.user_monthly_activity(_distinct(spark, tables_dir, "posts"), _distinct(spark, tables_dir, "comments"))


def signup_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users per sign-up cohort and months after sign-up."""
    return activity.signup_cohort_retention(*(_distinct(spark, tables_dir, t) for t in ("users", "posts", "comments")))


def question_answer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers and time to first answer per question."""
    return activity.question_answer_summary(_distinct(spark, tables_dir, "posts"))


# Position reports.

def vehicle_latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid position of every vehicle."""
    return positions.vehicle_latest_position(read_table(spark, tables_dir, "position_reports"))


def route_hourly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reports and vehicles per route and hour."""
    return positions.route_hourly_reports(read_table(spark, tables_dir, "position_reports"))


# Comment graph.

def user_interaction_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of users linked by comments on each other's posts."""
    return graph.user_interaction_components(*(_distinct(spark, tables_dir, t) for t in ("users", "posts", "comments")))


def user_interaction_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank influence of each user in the comment graph."""
    return graph.user_interaction_rank(*(_distinct(spark, tables_dir, t) for t in ("users", "posts", "comments")))


# Sketches.

def approx_distinct_commenters_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct commenters per month."""
    return sketches.approx_distinct_commenters_monthly(read_table(spark, tables_dir, "comments"))


def approx_comment_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of comments per commenter."""
    return sketches.approx_comment_count_quantiles(_distinct(spark, tables_dir, "comments"))


def approx_heavy_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users writing at least one percent of all comments, with estimated counts."""
    return sketches.approx_heavy_commenters(read_table(spark, tables_dir, "comments"))


# Models.

def editor_badge_model(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Editor-badge probability for every user from a classifier trained on activity."""
    features = models.activity_features(user_profile(spark, tables_dir, as_of), as_of)
    return models.editor_badge_model(features).scores


def user_activity_clusters(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Activity segment of every user."""
    features = models.activity_features(user_profile(spark, tables_dir, as_of), as_of)
    return models.user_activity_clusters(features)


def comment_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly comment volume: fitted history and forecast weeks after the regular span."""
    return models.comment_volume_forecast(_distinct(spark, tables_dir, "comments"))


def user_tag_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions, answers and summed score per user and tag."""
    return activity.user_tag_activity(_distinct(spark, tables_dir, "posts",
                                                ["post_type_id", "parent_id", "owner_user_id", "score", "tags"]))


def comment_thread_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments, commenters and the owner's own comments per commented post."""
    return activity.comment_thread_summary(_distinct(spark, tables_dir, "posts", ["owner_user_id"]),
                                           _distinct(spark, tables_dir, "comments", ["post_id", "user_id"]))


def vehicle_trip_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, reports and distance per vehicle trip."""
    return positions.vehicle_trip_segments(read_table(spark, tables_dir, "position_reports"))


def first_badge_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from sign-up to the first award of each badge."""
    return badges.first_badge_latency(_distinct(spark, tables_dir, "badges", ["user_id", "name", "date"]),
                                      _distinct(spark, tables_dir, "users"))


def top_answer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top answer of each answered question and its share of the positive answer score."""
    return activity.top_answer_share(_distinct(spark, tables_dir, "posts",
                                               ["post_type_id", "parent_id", "score", "creation_date"]))


def answer_latency_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: questions, the share without an answer, and the median hours to the first answer."""
    return activity.answer_latency_by_tag(_distinct(spark, tables_dir, "posts",
                                                    ["id", "post_type_id", "parent_id", "creation_date", "tags"]))
