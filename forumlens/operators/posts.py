"""Per-owner post features: total posts, recent posts, last commented post.

Every aggregate here is decomposable (count, max), so Spark combines rows map-side before the
shuffle. The hot owners (the system account and a few early users) therefore send one partial
row per task, not their posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.columns import cutoff_timestamp

DEFAULT_AS_OF = "2021-06-30"
DEFAULT_DAYS = 90


def recent_posts_filter(posts: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Posts created on or after midnight ``days`` before ``as_of``; no upper bound; null dropped."""
    return posts.where(F.col("creation_date") >= cutoff_timestamp(as_of, days))


def commented_posts(posts: DataFrame, minimum: int = 1) -> DataFrame:
    """Posts whose stored comment counter is at least ``minimum``; a null counter is dropped."""
    return posts.where(F.col("comment_count") >= F.lit(minimum))


def total_posts_per_owner(posts: DataFrame) -> DataFrame:
    """TotalPostsCount: posts of any type per non-null owner."""
    return (posts.where(F.col("owner_user_id").isNotNull())
            .groupBy("owner_user_id")
            .agg(F.count(F.lit(1)).alias("TotalPostsCount")))


def recent_posts_per_owner(posts: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """PostsCountLast90Days: recent posts per owner; owners with only older posts are absent."""
    recent = recent_posts_filter(posts.where(F.col("owner_user_id").isNotNull()), as_of, days)
    return recent.groupBy("owner_user_id").agg(F.count(F.lit(1)).alias("PostsCountLast90Days"))


def last_commented_post(posts: DataFrame, minimum: int = 1) -> DataFrame:
    """Last_creationDate: creation time of the owner's newest post that has a comment."""
    commented = commented_posts(posts.where(F.col("owner_user_id").isNotNull()), minimum)
    return commented.groupBy("owner_user_id").agg(F.max("creation_date").alias("Last_creationDate"))


def post_features(posts: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                  minimum: int = 1, extra_recent: dict | None = None) -> DataFrame:
    """All three post features in one scan and one aggregation, one row per owner.

    An owner with posts but none recent gets a null (not 0) recent count, and one with no
    commented post a null Last_creationDate, exactly as if the three features were joined
    separately. ``extra_recent`` maps column names to further as-of dates whose recent counts
    are computed in the same aggregation.
    """
    def recent_count(date) -> F.Column:
        hit = F.col("creation_date") >= cutoff_timestamp(date, days)
        return F.nullif(F.count_if(hit), F.lit(0)).cast("bigint")

    commented = F.col("comment_count") >= F.lit(minimum)
    extra = [recent_count(date).alias(name) for name, date in (extra_recent or {}).items()]
    return (posts.where(F.col("owner_user_id").isNotNull())
            .groupBy("owner_user_id")
            .agg(F.max(F.when(commented, F.col("creation_date"))).alias("Last_creationDate"),
                 F.count(F.lit(1)).alias("TotalPostsCount"),
                 recent_count(as_of).alias("PostsCountLast90Days"),
                 *extra))
