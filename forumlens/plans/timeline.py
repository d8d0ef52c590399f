"""The profile features of every user as they change from day to day.

Activity is first reduced to one row per user and day, which bounds the rows of even the busiest user by the number
of days. Running totals over these rows give the features at the end of each day. A post's departure from the
90-day count is known when it arrives, and is entered on the day it happens: the count falls as days pass, without any new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.columns import as_date, elapsed_months, exact_label_flag
from forumlens.operators.badges import FLAG_LABELS
from forumlens.operators.comments import rate_over_active_months, rate_over_span
from forumlens.operators.joins import join_version_before
from forumlens.operators.posts import DEFAULT_AS_OF, DEFAULT_DAYS
from forumlens.plans.profile import FEATURE_NAMES, DumpTables
from forumlens.schemas import FEATURE_COLUMNS

#: How the parts of one user's day are put together.
DAY_PARTS = {"signed_up": F.max, "posts": F.sum, "last_commented": F.max, "comments": F.sum, "first_comment": F.min, "last_comment": F.max,
             **{flag: F.max for flag in FLAG_LABELS}}
#: The day of badges without a date, which count from the beginning.
BEGINNING = "0001-01-01"


def activity_events(users: DataFrame, posts: DataFrame, comments: DataFrame, badges: DataFrame) -> dict[str, DataFrame]:
    """Per table, what each row adds to its user's day: ``Id``, ``day`` (null if undated) and some of DAY_PARTS."""
    one, created = F.lit(1).cast("long"), F.col("creation_date")
    day = F.to_date(created).alias("day")
    flags = [exact_label_flag("name", label).alias(flag) for flag, label in FLAG_LABELS.items()]
    return {
        "users": users.select(F.col("id").alias("Id"), day, F.lit(True).alias("signed_up")),
        "posts": posts.select(F.col("owner_user_id").alias("Id"), day, one.alias("posts"),
                              F.when(F.col("comment_count") >= 1, created).alias("last_commented")),
        "comments": comments.select(F.col("user_id").alias("Id"), day, one.alias("comments"), created.alias("first_comment"),
                                    created.alias("last_comment")),
        "badges": badges.select(F.col("user_id").alias("Id"), F.coalesce(F.to_date("date"), F.lit(BEGINNING).cast("date")).alias("day"), *flags),
    }


def daily_activity(tables: DumpTables) -> DataFrame:
    """One row per user and day with anything dated on it; repeated input rows count once."""
    distinct = tables.distinct()
    events = activity_events(distinct.users, distinct.posts, distinct.comments, distinct.badges)
    out = None
    for name, rows in events.items():
        parts = [c for c in rows.columns if c in DAY_PARTS]
        days = rows.where("Id is not null and day is not null").groupBy("Id", "day").agg(*[DAY_PARTS[c](c).alias(c) for c in parts])
        out = days if out is None else out.unionByName(days, allowMissingColumns=True)
    return out


def feature_changes(activity: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per user the day of sign-up and every later day on which a feature differs from the day before, with all seven features.

    ``activity`` has ``Id``, ``day`` and the DAY_PARTS, in any number of rows per user and day. The last rows may lie
    in the future: they say how features will change if nothing else happens. Users without a sign-up are left out.
    """
    leaves = activity.where("posts > 0").select("Id", F.date_add("day", days + 1).alias("day"), (-F.col("posts")).alias("recent"))
    rows = (activity.withColumn("recent", F.col("posts")).unionByName(leaves, allowMissingColumns=True)
            .groupBy("Id", "day").agg(*[how(c).alias(c) for c, how in DAY_PARTS.items()], F.sum("recent").alias("recent")))
    by_day = Window.partitionBy("Id").orderBy("day")
    so_far, before = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(Window.unboundedPreceding, -1)
    month = F.when(F.col("comments") > 0, F.trunc("day", "month"))
    earlier = F.max(month).over(before)
    rows = rows.withColumns({"new_month": (month.isNotNull() & (earlier.isNull() | (month > earlier))).cast("int"),
                             "signup": F.min(F.when(F.col("signed_up"), F.col("day"))).over(Window.partitionBy("Id"))})
    n, months = F.sum("comments").over(so_far), F.sum("new_month").over(so_far)
    features = {
        "Last_creationDate": F.max("last_commented").over(so_far),
        "TotalPostsCount": F.sum("posts").over(so_far),
        "PostsCountLast90Days": F.nullif(F.sum("recent").over(so_far), F.lit(0)),
        **{flag: F.max(flag).over(so_far) for flag in FLAG_LABELS},
        "AverageComment_OverPeriod": rate_over_span(n, elapsed_months(F.max("last_comment").over(so_far), F.min("first_comment").over(so_far))),
        "AverageValue_OverActiveMonths": rate_over_active_months(n, F.nullif(months, F.lit(0))),
    }
    daily = rows.select("Id", "day", "signup", *[features[name].cast(kind).alias(name) for name, kind in FEATURE_COLUMNS])
    same = F.lit(True)
    for name in FEATURE_NAMES:
        same &= F.col(name).eqNullSafe(F.lag(name).over(by_day))
    changed = daily.withColumn("changed", ~same)
    return changed.where((F.col("day") == F.col("signup")) | ((F.col("day") > F.col("signup")) & F.col("changed"))).select("Id", "day", *FEATURE_NAMES)


def profile_changes(tables: DumpTables, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Every day up to ``as_of`` on which a user's features changed, from their sign-up on."""
    return feature_changes(daily_activity(tables), days).where(F.col("day") <= F.lit(as_date(as_of)))


def comments_with_author_profile(tables: DumpTables, days: int = DEFAULT_DAYS) -> DataFrame:
    """Each distinct comment with its author's seven features as they stood at the end of the day before.

    They are null for comments without author or date, by unknown authors, or from the author's first day or earlier.
    """
    changes = feature_changes(daily_activity(tables), days).withColumnRenamed("Id", "user_id")
    comments = tables.distinct().comments.select("id", "user_id", "creation_date")
    return join_version_before(comments.withColumn("_on", F.to_date("creation_date")), changes, "user_id", "_on", "day").drop("_on")
