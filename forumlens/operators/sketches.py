"""Approximate answers in one cheap pass: distinct commenters, count quantiles, heavy commenters.

Each keeps per-task state bounded by a parameter, not by the data: HyperLogLog sketches per
month, a quantile summary, and a frequent-items sketch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.columns import month_start

HLL_LG_K = 14


def approx_distinct_commenters_monthly(comments: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct commenters per calendar month from mergeable HLL sketches.

    With ``lg_k=14`` the relative standard error is about 0.8%; small months stay in the
    sketch's exact list mode. The per-month sketches can be stored and unioned later to roll up
    quarters or years without rescanning comments.
    """
    sketches = (comments.where(F.col("user_id").isNotNull() & F.col("creation_date").isNotNull())
                .groupBy(month_start("creation_date").alias("month"))
                .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))
    return sketches.select("month", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_commenters"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_comment_count_quantiles(comments: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of comments per commenter; rank error at most N / ``accuracy``.

    Per-user counts come from a combinable aggregation; ``percentile_approx`` then keeps a
    bounded summary per task and returns values that occur in the data.
    """
    per_user = (comments.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("c")))
    values = per_user.agg(F.percentile_approx("c", list(quantiles), accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"))


def approx_heavy_commenters(comments: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Users writing at least ``share`` of all comments (rows with an author, repeats included).

    One pass with Spark's frequent-items sketch, which keeps up to ``tracked`` users per task. Its estimates are
    never below the true count and above it by a small multiple of N / ``tracked`` at most, so every user
    at or above ``share`` is reported.
    """
    most = math.ceil(2 / share)
    found = (comments.where(F.col("user_id").isNotNull())
             .agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(user_id, {most}, {max(tracked, most)})").alias("top")))
    return (found.select("n", F.inline("top")).where(F.col("count") >= F.lit(share) * F.col("n"))
            .select(F.col("item").alias("user_id"), F.col("count").alias("est_comments")))


def monthly_commenters(comments: DataFrame, lg_k: int = 14) -> DataFrame:
    """One small summary (a theta sketch) of the distinct commenters of each calendar month.

    Up to 2**``lg_k`` commenters are kept exactly. Summaries can be stored, and merged or compared later.
    """
    dated = comments.where("user_id is not null and creation_date is not null")
    return dated.groupBy(month_start("creation_date").alias("month")).agg(F.theta_sketch_agg("user_id", lg_k).alias("commenters"))


def returning_commenters(summaries: DataFrame) -> DataFrame:
    """Estimated users who commented in both months, for every pair of months in :func:`monthly_commenters`.

    The error is a small part (about 2**(-lg_k / 2)) of the users who commented in either month, and none while
    these fit into a summary.
    """
    last = summaries.agg(F.max("month")).first()[0]
    following = F.sequence(F.add_months("month", 1), F.lit(last), F.expr("interval 1 month"))
    pairs = summaries.where(F.col("month") < F.lit(last)).select("month", F.col("commenters").alias("earlier"), F.explode(following).alias("later_month"))
    both = pairs.join(summaries.select(F.col("month").alias("later_month"), "commenters"), "later_month")
    shared = F.theta_sketch_estimate(F.theta_intersection("earlier", "commenters"))
    return both.select("month", "later_month", shared.cast("bigint").alias("active_in_both"))
