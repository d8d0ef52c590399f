"""Per-commenter activity: spans, monthly counts and the two monthly comment rates.

Comments are the largest table and one user writes about a tenth of them, so every feature is
built from decomposable partial aggregates (count, min, max, sum) that Spark combines map-side.
The two-level form (per user and month, then per user) keeps each intermediate row count
bounded by users x months, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.columns import elapsed_months, month_start


def _authored(comments: DataFrame) -> DataFrame:
    return comments.where(F.col("user_id").isNotNull())


def comment_activity_span(comments: DataFrame) -> DataFrame:
    """Per commenter: comment count, first and last comment time, whole months elapsed."""
    return (_authored(comments).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("comment_count"),
                 F.min("creation_date").alias("first_comment"),
                 F.max("creation_date").alias("last_comment"))
            .withColumn("elapsed_months", elapsed_months("last_comment", "first_comment")))


def rate_over_span(n: F.Column, months: F.Column) -> F.Column:
    """Comments per month over the span, idle months included, rounded half-up to 2 places."""
    return F.round(n.cast("double") / (months + F.lit(1)).cast("double"), 2)


def rate_over_active_months(total: F.Column, months: F.Column) -> F.Column:
    """Comments per active month, rounded half-up to a whole number."""
    return F.round(total.cast("double") / months.cast("double"), 0).cast("int")


def comment_rate_over_span(comments: DataFrame) -> DataFrame:
    """AverageComment_OverPeriod per commenter; null when all their times are null."""
    span = comment_activity_span(comments)
    return span.select("user_id", rate_over_span(F.col("comment_count"), F.col("elapsed_months"))
                       .alias("AverageComment_OverPeriod"))


def monthly_comment_counts(comments: DataFrame) -> DataFrame:
    """Comments per commenter and calendar month; null times form one null-month group."""
    return (_authored(comments)
            .groupBy("user_id", month_start("creation_date").alias("comment_month"))
            .agg(F.count(F.lit(1)).alias("comment_count")))


def active_month_summary(comments: DataFrame) -> DataFrame:
    """Per commenter: active months (the null-time group counts as one), total, first and last month."""
    monthly = monthly_comment_counts(comments)
    return (monthly.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("active_months"),
                 F.sum("comment_count").alias("total_comments"),
                 F.min("comment_month").alias("first_month"),
                 F.max("comment_month").alias("last_month")))


def comment_rate_active_months(comments: DataFrame) -> DataFrame:
    """AverageValue_OverActiveMonths per commenter."""
    summary = active_month_summary(comments)
    return summary.select("user_id", rate_over_active_months(F.col("total_comments"), F.col("active_months"))
                          .alias("AverageValue_OverActiveMonths"))


def comment_features(comments: DataFrame) -> DataFrame:
    """Both rates from one scan: aggregate per (user, month), then per user.

    Counting months as groups (not ``count_distinct``) keeps the null-time group as a month.
    """
    monthly = (_authored(comments)
               .groupBy("user_id", month_start("creation_date").alias("comment_month"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.min("creation_date").alias("first_ts"),
                    F.max("creation_date").alias("last_ts")))
    per_user = (monthly.groupBy("user_id")
                .agg(F.sum("n").alias("n"),
                     F.count(F.lit(1)).alias("months"),
                     F.min("first_ts").alias("first_ts"),
                     F.max("last_ts").alias("last_ts")))
    return per_user.select(
        "user_id",
        rate_over_span(F.col("n"), elapsed_months("last_ts", "first_ts")).alias("AverageComment_OverPeriod"),
        rate_over_active_months(F.col("n"), F.col("months")).alias("AverageValue_OverActiveMonths"),
    )


def sort_by_activity(comments: DataFrame) -> DataFrame:
    """Commenters with their comment counts, most active first (ties by user id)."""
    counts = _authored(comments).groupBy("user_id").agg(F.count(F.lit(1)).alias("comment_count"))
    return counts.orderBy(F.col("comment_count").desc(), F.col("user_id").asc())


def top_commenters(comments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most comments, ties to the smaller user id.

    The limit runs as a per-task top-k (TakeOrderedAndProject), so only k rows per task move;
    the rank is numbered over those k rows.
    """
    counts = _authored(comments).groupBy("user_id").agg(F.count(F.lit(1)).alias("comment_count"))
    top = counts.orderBy(F.col("comment_count").desc(), F.col("user_id").asc()).limit(k)
    order = Window.orderBy(F.col("comment_count").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "user_id", "comment_count")
