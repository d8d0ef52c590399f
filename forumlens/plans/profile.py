"""The user profile: the twelve user columns plus seven activity features.

Each fact table is reduced to distinct rows and aggregated to at most one row per user before
any join, so the three enrichment joins never fan out and the skewed authors are combined
map-side. Users without activity keep null features (never 0); null and orphan keys never reach
the profile because the joins start from the users.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.columns import as_date, elapsed_months, end_of_day, exact_label_flag
from forumlens.operators.badges import FLAG_LABELS, badge_flags_any, badge_flags_first
from forumlens.operators.comments import comment_features, rate_over_active_months, rate_over_span
from forumlens.operators.dedup import distinct_projection, distinct_table
from forumlens.operators.joins import enrich_many
from forumlens.operators.posts import DEFAULT_AS_OF, DEFAULT_DAYS, post_features
from forumlens.schemas import FEATURE_COLUMNS, USER_PROFILE, USER_PROFILE_COLUMNS

PROFILE_COLUMNS = [f.name for f in USER_PROFILE.fields]

# Columns of the fact tables that the profile's features read.
POST_COLUMNS = ["id", "owner_user_id", "creation_date", "comment_count"]
COMMENT_COLUMNS = ["id", "user_id", "creation_date"]
BADGE_COLUMNS = ["id", "user_id", "name", "date"]
FEATURE_NAMES = [name for name, _ in FEATURE_COLUMNS]


@dataclass
class DumpTables:
    """The four dump tables a profile is built from."""

    users: DataFrame
    posts: DataFrame
    comments: DataFrame
    badges: DataFrame

    def distinct(self) -> "DumpTables":
        """Exact repeated rows removed from every table, keeping the columns the profile reads."""
        return DumpTables(distinct_table(self.users, "users"),
                          distinct_projection(self.posts, "posts", POST_COLUMNS),
                          distinct_projection(self.comments, "comments", COMMENT_COLUMNS),
                          distinct_projection(self.badges, "badges", BADGE_COLUMNS))


def profile_users(users: DataFrame) -> DataFrame:
    """The twelve user columns under their profile names."""
    return users.select(*[F.col(src).alias(dst) for dst, src, _ in USER_PROFILE_COLUMNS])


def feature_tables(tables: DumpTables, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                   badge_mode: str = "any") -> list[tuple[DataFrame, str]]:
    """The three per-user feature tables and their key columns, in profile column order."""
    if badge_mode == "any":
        flags = badge_flags_any(tables.badges)
    elif badge_mode == "first":
        flags = badge_flags_first(tables.badges).drop("first_badge_id")
    else:
        raise ValueError(f"badge_mode must be 'any' or 'first', not {badge_mode!r}")
    return [
        (post_features(tables.posts, as_of, days), "owner_user_id"),
        (flags, "user_id"),
        (comment_features(tables.comments), "user_id"),
    ]


def user_profile(tables: DumpTables, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                 badge_mode: str = "any", inputs_distinct: bool = False,
                 join_strategy: str | None = None) -> DataFrame:
    """One profile row per distinct users row, 19 columns in contract order.

    ``badge_mode="any"`` flags a user holding the badge at all; ``"first"`` reads the flags from
    the user's lowest-id award. ``inputs_distinct`` skips deduplication for staged inputs.
    """
    if not inputs_distinct:
        tables = tables.distinct()
    base = profile_users(tables.users)
    enriched = enrich_many(base, feature_tables(tables, as_of, days, badge_mode), "Id", join_strategy)
    return enriched.select(*PROFILE_COLUMNS)


def snapshot_tables(tables: DumpTables, as_of=DEFAULT_AS_OF) -> DumpTables:
    """The dump as it stood at the end of ``as_of``: later or undated activity is removed."""
    end = end_of_day(as_of)
    return DumpTables(
        users=tables.users.where(~(F.col("creation_date") > end) | F.col("creation_date").isNull()),
        posts=tables.posts.where(F.col("creation_date") <= end),
        comments=tables.comments.where(F.col("creation_date") <= end),
        badges=tables.badges.where(~(F.col("date") > end) | F.col("date").isNull()),
    )


def user_profile_as_of_snapshot(tables: DumpTables, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """The profile computed only from what existed at the end of ``as_of``."""
    return user_profile(snapshot_tables(tables, as_of), as_of, days)


def month_ends(users: DataFrame, as_of) -> DataFrame:
    """Per user id, the last day of each month from the first sign-up to the last month over by ``as_of``."""
    last = (as_date(as_of) + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1)
    first = F.last_day(F.to_date(F.min("creation_date"))).alias("first")
    months = F.sequence(F.trunc("first", "month"), F.trunc(F.lit(last), "month"), F.expr("interval 1 month"))
    return (users.groupBy(F.col("id").alias("Id")).agg(first).where(F.col("first") <= F.lit(last))
            .select("Id", F.explode(months).alias("month")).select("Id", F.last_day("month").alias("month_end")))


def profile_history(tables: DumpTables, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """The seven features of every user id at each month end, as a snapshot of that day would give them.

    Activity is first reduced to one row per user and month; running totals over these rows then give
    all month ends at once. A window holds a few rows per month of one user, however active. A post
    counts as recent at the end of its own month and of the next ``days // 28`` at most.
    """
    tables = tables.distinct()
    created = F.to_date("creation_date")
    month = F.last_day(created).alias("month_end")
    later = range(days // 28 + 1)
    posts = (tables.posts.where("owner_user_id is not null and creation_date is not null")
             .groupBy(F.col("owner_user_id").alias("Id"), month)
             .agg(F.count(F.lit(1)).alias("posts"),
                  F.max(F.when(F.col("comment_count") >= 1, F.col("creation_date"))).alias("last_commented"),
                  *[F.count_if(created >= F.date_sub(F.last_day(F.add_months(created, k)), days)).alias(f"recent_{k}") for k in later]))
    comments = (tables.comments.where("user_id is not null and creation_date is not null")
                .groupBy(F.col("user_id").alias("Id"), month)
                .agg(F.count(F.lit(1)).alias("comments"), F.min("creation_date").alias("first_comment"),
                     F.max("creation_date").alias("last_comment")))
    awarded = F.last_day(F.coalesce(F.to_date("date"), F.lit("0001-01-01").cast("date")))
    flags = (tables.badges.where("user_id is not null").groupBy(F.col("user_id").alias("Id"), awarded.alias("month_end"))
             .agg(*[F.max(exact_label_flag("name", label)).alias(flag) for flag, label in FLAG_LABELS.items()]))
    rows = month_ends(tables.users, as_of).withColumn("reported", F.lit(True))
    for activity in (posts, comments, flags):
        rows = rows.unionByName(activity, allowMissingColumns=True)
    rows = rows.withColumn("month", F.year("month_end") * 12 + F.month("month_end"))
    by_month = Window.partitionBy("Id").orderBy("month")
    so_far = by_month.rangeBetween(Window.unboundedPreceding, 0)
    recent = sum((F.coalesce(F.sum(f"recent_{k}").over(by_month.rangeBetween(-k, -k)), F.lit(0)) for k in later), F.lit(0))
    running = rows.select(
        "Id", "month_end", "reported",
        F.max("last_commented").over(so_far).alias("Last_creationDate"),
        F.sum("posts").over(so_far).alias("TotalPostsCount"),
        F.nullif(recent, F.lit(0)).cast("bigint").alias("PostsCountLast90Days"),
        *[F.max(flag).over(so_far).alias(flag) for flag in FLAG_LABELS],
        F.sum("comments").over(so_far).alias("n"), F.count("comments").over(so_far).alias("months"),
        F.min("first_comment").over(so_far).alias("first_ts"), F.max("last_comment").over(so_far).alias("last_ts"))
    rates = {"AverageComment_OverPeriod": rate_over_span(F.col("n"), elapsed_months("last_ts", "first_ts")),
             "AverageValue_OverActiveMonths": rate_over_active_months(F.col("n"), F.nullif("months", F.lit(0)))}
    return running.where("reported").withColumns(rates).select("Id", "month_end", *FEATURE_NAMES)


def profile_preview(profile: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` profile rows by Id, LastAccessDate (nulls first), Reputation, Views."""
    return profile.orderBy(F.col("Id").asc(), F.col("LastAccessDate").asc_nulls_first(),
                           F.col("Reputation").asc(), F.col("Views").asc()).limit(n)


def profile_diff(tables: DumpTables, old_as_of="2021-03-31", new_as_of=DEFAULT_AS_OF,
                 days: int = DEFAULT_DAYS) -> DataFrame:
    """Ids whose features differ between two as-of dates, with the changed feature names.

    Null against non-null counts as a change; two nulls are equal. Both dates come from one
    pass: the posts aggregation carries the recent-post count for each cutoff, and the other
    features, which do not depend on the date, are computed and joined once.
    """
    tables = tables.distinct()
    posts = post_features(tables.posts, old_as_of, days, extra_recent={"_new_recent": new_as_of})
    flags = badge_flags_any(tables.badges)
    rates = comment_features(tables.comments)
    ids = tables.users.select(F.col("id").alias("Id")).distinct()
    joined = enrich_many(ids, [(posts, "owner_user_id"), (flags, "user_id"), (rates, "user_id")], "Id")
    new_value = {name: F.col(name) for name in FEATURE_NAMES}
    new_value["PostsCountLast90Days"] = F.col("_new_recent")
    changed = F.concat_ws(",", *[F.when(~new_value[f].eqNullSafe(F.col(f)), F.lit(f)) for f in FEATURE_NAMES])
    return joined.select("Id", changed.alias("changed")).where(F.col("changed") != "")


def audit_join_rows(base: DataFrame, features: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Row count, distinct ids and repeated ids of ``base`` and after each left join of a feature table.

    ``features`` lists (step name, table, key column). A left join multiplies each base row by the number of
    matching feature rows (at least one), so the counts follow from the rows per id of every table, without
    running the joins: one aggregation counts them for all tables together, so no task sorts or buffers rows.
    A difference between steps means that a feature table repeats a key.
    """
    counts = {table: f"c{i}" for i, table in enumerate(dict.fromkeys((feature, key) for _, feature, key in features), start=1)}
    marked = base.select("Id", F.lit(1).alias("m0"))
    for (feature, key), count in counts.items():
        marked = marked.unionByName(feature.where(F.col(key).isNotNull()).select(F.col(key).alias("Id"), F.lit(1).alias(count)),
                                    allowMissingColumns=True)
    per_id = marked.groupBy("Id").agg(*[F.sum(c).alias(c) for c in ("m0", *counts.values())]).where("m0 is not null")
    rows = [F.col("m0")]
    for _, feature, key in features:
        rows.append(rows[-1] * F.greatest(F.coalesce(F.col(counts[feature, key]), F.lit(0)), F.lit(1)))
    per_step = per_id.select(*[r.alias(f"r{i}") for i, r in enumerate(rows)])
    wide = per_step.agg(F.count(F.lit(1)).alias("ids"),
                        *[F.sum(f"r{i}").alias(f"n{i}") for i in range(len(rows))],
                        *[F.count_if(F.col(f"r{i}") > 1).alias(f"k{i}") for i in range(len(rows))])
    names = ["users"] + [name for name, _, _ in features]
    stack = ", ".join(f"{i}, '{name}', n{i}, ids, k{i}" for i, name in enumerate(names))
    out = wide.selectExpr(f"stack({len(names)}, {stack}) as (step, step_name, row_count, distinct_ids, repeated_ids)")
    return out.select(F.col("step").cast("int"), "step_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                               for c in ("row_count", "distinct_ids", "repeated_ids")])


def profile_join_audit(tables: DumpTables, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """The join audit of the profile's features, seven rows; see :func:`audit_join_rows`."""
    tables = tables.distinct()
    posts = post_features(tables.posts, as_of, days)
    rates = comment_features(tables.comments)
    return audit_join_rows(profile_users(tables.users), [
        ("last_commented_post", posts, "owner_user_id"),
        ("total_posts", posts, "owner_user_id"),
        ("recent_posts", posts, "owner_user_id"),
        ("badge_flags", badge_flags_any(tables.badges), "user_id"),
        ("rate_over_span", rates, "user_id"),
        ("rate_over_active_months", rates, "user_id"),
    ])
