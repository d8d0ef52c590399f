"""User versions: the latest export of each profile, its validity history, repeated ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.ordering import sequence_within_key
from forumlens.schemas import USERS

USER_COLUMNS = [f.name for f in USERS.fields]


def _micros(ts: str) -> F.Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ, independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(ts))


def newest_first_key(columns: list[str] = USER_COLUMNS) -> F.Column:
    """A struct whose smallest value marks the newest version of a user.

    Later ``last_access_date`` first (null is oldest), then higher reputation, then higher
    views, then the row whose columns in table order are smallest with nulls first. Struct
    comparison orders fields ascending with nulls first, so negated numbers give the descending
    parts.
    """
    return F.struct(
        F.col("last_access_date").isNull().alias("k0"),
        (-_micros("last_access_date")).alias("k1"),
        (-F.col("reputation").cast("bigint")).alias("k2"),
        (-F.col("views").cast("bigint")).alias("k3"),
        *[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)],
    )


def latest_user_version(users: DataFrame) -> DataFrame:
    """One row per user id: the newest version under :func:`newest_first_key`.

    ``min_by`` is a partial aggregate, so versions are reduced map-side before the shuffle.
    """
    best = (users.groupBy("id")
            .agg(F.min_by(F.struct(*[F.col(c) for c in USER_COLUMNS]), newest_first_key()).alias("row")))
    return best.select("row.*")


def user_versions_history(users: DataFrame, partitions: int | None = None) -> DataFrame:
    """A validity history: every distinct user row with version number, validity span, current flag.

    Versions of one id are ordered by last_access_date (nulls first), reputation, views, and
    then the remaining columns (descending, nulls last) so that the order is total and the
    current version is exactly the row :func:`latest_user_version` keeps. The numbering does not gather an id
    into one task (see :func:`forumlens.operators.ordering.sequence_within_key`), so an id with
    very many versions is still spread over many tasks.
    """
    distinct = users.dropDuplicates()
    order = [F.col("last_access_date").asc_nulls_first(), F.col("reputation").asc(), F.col("views").asc(),
             *[F.col(c).desc_nulls_last() for c in USER_COLUMNS if c not in ("id", "last_access_date",
                                                                              "reputation", "views")]]
    numbered = sequence_within_key(distinct, "id", order, ["last_access_date"], partitions)
    return numbered.select(
        *USER_COLUMNS,
        F.col("_seq").cast("int").alias("version"),
        F.col("last_access_date").alias("valid_from"),
        F.col("_next_last_access_date").alias("valid_to"),
        F.col("_is_last").alias("is_current"),
    )


def merge_user_versions(history: DataFrame, new_users: DataFrame) -> DataFrame:
    """Merge a new export into a history table: new versions are added, replaced ones closed."""
    return user_versions_history(history.select(*USER_COLUMNS).unionByName(new_users.select(*USER_COLUMNS)))


def duplicate_user_ids(users: DataFrame) -> DataFrame:
    """Ids carried by two or more distinct rows, with their version count and access range."""
    return (users.dropDuplicates().groupBy("id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("last_access_date").alias("first_access"),
                 F.max("last_access_date").alias("last_access"))
            .where(F.col("versions") > 1))


def inactive_users(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Users who never posted nor commented, with times from their latest version.

    The active ids are reduced to distinct values before the anti join, so hot authors cost one
    row each.
    """
    active = (posts.select(F.col("owner_user_id").alias("id"))
              .unionByName(comments.select(F.col("user_id").alias("id")))
              .where(F.col("id").isNotNull())
              .distinct())
    latest = latest_user_version(users).select("id", "creation_date", "last_access_date")
    return latest.join(active, "id", "left_anti")
