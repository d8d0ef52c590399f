"""Editor and Critic badge indicators and per-holder flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.columns import exact_label_flag

# Badge names that become flags, with the flag column each one sets. Matching is exact.
FLAG_LABELS = {"is_Editor": "Editor", "is_critic": "Critic"}


def badge_indicators(badges: DataFrame, labels: dict[str, str] = FLAG_LABELS) -> DataFrame:
    """Each award with a 0/1 column per label (case and white space count)."""
    return badges.select("id", "user_id", "name",
                         *[exact_label_flag("name", label).alias(flag) for flag, label in labels.items()])


def badge_flags_any(badges: DataFrame, labels: dict[str, str] = FLAG_LABELS) -> DataFrame:
    """Per holder, 1 if any award carries the label. Orphan holders included."""
    return (badges.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(*[F.max(exact_label_flag("name", label)).alias(flag) for flag, label in labels.items()]))


def badge_flags_first(badges: DataFrame, labels: dict[str, str] = FLAG_LABELS) -> DataFrame:
    """Per holder, the flags of the single award with the lowest id.

    ``min_by`` is a partial aggregate, so a holder with many awards costs one row per task.
    """
    first = (badges.where(F.col("user_id").isNotNull())
             .groupBy("user_id")
             .agg(F.min("id").alias("first_badge_id"),
                  F.min_by("name", "id").alias("first_name")))
    return first.select("user_id", "first_badge_id",
                        *[exact_label_flag("first_name", label).alias(flag) for flag, label in labels.items()])


def badge_counts_by_name(badges: DataFrame) -> DataFrame:
    """Awards, distinct holders and first/last award time per stored (name, class)."""
    return (badges.groupBy("name", "class")
            .agg(F.count(F.lit(1)).alias("awards"),
                 F.count_distinct("user_id").alias("holders"),
                 F.min("date").alias("first_awarded"),
                 F.max("date").alias("last_awarded")))


def first_badge_latency(badges: DataFrame, users: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per badge name (as stored): holders among known users, and the days from a holder's
    sign-up to their first award of that badge: minimum, mean, approximate median and 90th
    percentile (rank error at most holders / ``accuracy``).

    Awards are reduced to each (name, user) pair's first award before the join with the
    one-row-per-user sign-up table, so a badge held by very many users costs one row per holder.
    """
    signup = users.groupBy(F.col("id").alias("user_id")).agg(F.min("creation_date").alias("signed_up"))
    first = (badges.where(F.col("user_id").isNotNull())
             .groupBy("name", "user_id").agg(F.min("date").alias("first_award")))
    days = (first.join(signup, "user_id")
            .select("name", (F.timestamp_diff("MICROSECOND", F.col("signed_up"), F.col("first_award"))
                             .cast("double") / F.lit(86_400_000_000.0)).alias("days")))
    return days.groupBy("name").agg(
        F.count(F.lit(1)).alias("holders"),
        F.min("days").alias("min_days"),
        F.avg("days").alias("mean_days"),
        F.percentile_approx("days", F.lit(0.5), accuracy).alias("median_days"),
        F.percentile_approx("days", F.lit(0.9), accuracy).alias("p90_days"))
