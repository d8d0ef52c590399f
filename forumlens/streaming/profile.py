"""A user profile that stays current while users, posts, comments and badges arrive, and while days pass.

One stream reads all four tables. Spark's state holds one entry per user: what each of their days adds to the
profile, and the different versions of their user row. A micro-batch therefore touches only the users it has rows for.
It hands on all their days, from which two tables are brought up to date:

- ``user_profile``: the profile's rows. They note how many posts each recent day has, so a reader gets the
  90-day count of any later date although nothing was written since.
- ``profile_changes``: every day on which a user's features changed, known future days included.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from forumlens.functions.columns import as_date, elapsed_months, ntz_literal
from forumlens.operators.badges import FLAG_LABELS
from forumlens.operators.comments import rate_over_active_months, rate_over_span
from forumlens.operators.posts import DEFAULT_AS_OF, DEFAULT_DAYS
from forumlens.plans.profile import PROFILE_COLUMNS
from forumlens.plans.timeline import activity_events, feature_changes
from forumlens.schemas import USER_PROFILE, USER_PROFILE_COLUMNS
from forumlens.session import fresh_work_dir, rocksdb_state
from forumlens.streaming.jobs import CATCH_UP, StreamPaths, run_to_end, start_query
from forumlens.streaming.sources import read_upserted, stream_table, upserting

#: What is kept of a user's day, as whole numbers, and how two parts of a day are put together.
MERGED = {"signed_up": "max", "posts": "sum", "last_commented": "max", "comments": "sum", "first_comment": "min", "last_comment": "max",
          **{flag: "max" for flag in FLAG_LABELS}}
TIMES = ("last_commented", "first_comment", "last_comment")
DAY = "day int, version string, " + ", ".join(f"{part} bigint" for part in MERGED)
EVENT = f"Id bigint, {DAY}"
EPOCH = dt.datetime(1970, 1, 1)
TO_THE_MICROSECOND = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
USER_ROW = ", ".join(f"{name} {kind.simpleString()}" for name, _, kind in USER_PROFILE_COLUMNS)


def _as_numbers(events: DataFrame) -> DataFrame:
    """Activity events in the columns of EVENT."""
    def number(part: str) -> F.Column:
        if part not in events.columns:
            return F.lit(None).cast("bigint").alias(part)
        value = F.timestamp_diff("MICROSECOND", ntz_literal(EPOCH), F.col(part)) if part in TIMES else F.col(part)
        return value.cast("bigint").alias(part)

    version = F.col("version") if "version" in events.columns else F.lit(None).cast("string").alias("version")
    return events.select("Id", F.unix_date("day").alias("day"), version, *map(number, MERGED))


def _from_numbers(users: DataFrame) -> DataFrame:
    """The activity events of users whose ``days`` are given as JSON."""
    rows = users.select("Id", F.inline(F.from_json("days", f"array<struct<{DAY}>>")))
    parts = {part: F.timestamp_add("MICROSECOND", F.col(part), ntz_literal(EPOCH)) for part in TIMES}
    parts |= {flag: F.col(flag).cast("int") for flag in FLAG_LABELS} | {"signed_up": F.col("signed_up") == 1}
    return rows.withColumns({"day": F.date_from_unix_date("day"), **parts})


def _versions(users: DataFrame) -> F.Column:
    """A text that differs wherever two user rows differ and holds the profile's user columns."""
    columns = [F.col(source).alias(name) for name, source, _ in USER_PROFILE_COLUMNS]
    return F.to_json(F.struct(*columns, F.xxhash64("about_me").alias("rest")), TO_THE_MICROSECOND)


def _user_events(users: DataFrame, posts: DataFrame, comments: DataFrame, badges: DataFrame) -> DataFrame:
    """All four streams as EVENT rows, each post and comment once, combined per user and day before they are shuffled."""
    counted = {"posts": posts, "comments": comments}
    for name, rows in counted.items():
        counted[name] = rows.dropDuplicates(["id"])
    events = activity_events(users, counted["posts"], counted["comments"], badges)
    events["users"] = users.select(F.col("id").alias("Id"), F.to_date("creation_date").alias("day"), F.lit(1).alias("signed_up"),
                                   _versions(users).alias("version"))
    rows = reduce(DataFrame.unionByName, (_as_numbers(e.where("Id is not null")) for e in events.values()))
    merged = dict(MERGED)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days = pa.Table.from_batches([batch]).group_by(["Id", "day", "version"]).aggregate(list(merged.items()))
            days = days.rename_columns([c.removesuffix(f"_{merged.get(c.rpartition('_')[0])}") for c in days.column_names])
            yield from days.select(batch.schema.names).cast(batch.schema).to_batches()

    return rows.mapInArrow(combine, EVENT)


def _user_days() -> StatefulProcessor:
    """Adds arriving events to a user's days and hands on all of these. Defined in a function, so that Spark sends the code along."""
    merged, how = dict(MERGED), {"sum": lambda a, b: a + b, "max": max, "min": min}

    class UserDays(StatefulProcessor):
        def init(self, handle) -> None:
            self.known = handle.getValueState("days", "days string")

        def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
            known = self.known.get()
            days = {(d["day"], d["version"]): d for d in (json.loads(known[0]) if known else [])}
            for row in rows:
                parts = days.setdefault((row.day, row.version), {"day": row.day, "version": row.version})
                for part, merge in merged.items():
                    if row[part] is not None:
                        parts[part] = how[merge](parts[part], row[part]) if part in parts else row[part]
            text = json.dumps(list(days.values()))
            self.known.update((text,))
            yield Row(Id=key[0], days=text)

        def close(self) -> None:
            pass

    return UserDays()


def profile_rows(events: DataFrame, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """Profile rows of the users in ``events``, which hold all their days; undated and future activity counts.

    ``recent_posts`` lists the posts per day from the first that counts on ``as_of``; see :func:`with_recent_count`.
    """
    commented = F.col("comments") > 0
    since = F.date_sub(F.lit(as_date(as_of)), days)
    features = events.groupBy("Id").agg(
        F.max("last_commented").alias("Last_creationDate"), F.sum("posts").alias("TotalPostsCount"),
        F.collect_list(F.when((F.col("day") >= since) & (F.col("posts") > 0), F.struct("day", "posts"))).alias("recent_posts"),
        *[F.max(flag).alias(flag) for flag in FLAG_LABELS], F.sum("comments").alias("n"),
        F.count_distinct(F.when(commented, F.coalesce(F.date_format("day", "yyyy-MM"), F.lit("undated")))).alias("months"),
        F.min("first_comment").alias("first"), F.max("last_comment").alias("last"))
    features = features.withColumns({
        "AverageComment_OverPeriod": rate_over_span(F.col("n"), elapsed_months("last", "first")),
        "AverageValue_OverActiveMonths": rate_over_active_months(F.col("n"), F.nullif("months", F.lit(0)))}).drop("n", "months", "first", "last")
    versions = events.where("version is not null").select(F.from_json("version", USER_ROW, TO_THE_MICROSECOND).alias("user")).select("user.*")
    return versions.join(features, "Id")


def with_recent_count(profile: DataFrame, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """The 19 profile columns of stored :func:`profile_rows`, with the posts that are recent on ``as_of``."""
    counts = F.filter("recent_posts", lambda post: post["day"] >= F.date_sub(F.lit(as_date(as_of)), days))
    recent = F.nullif(F.aggregate(counts, F.lit(0).cast("bigint"), lambda total, post: total + post["posts"]), F.lit(0))
    types = {f.name: f.dataType for f in USER_PROFILE.fields}
    return profile.withColumn("PostsCountLast90Days", recent).select(*[F.col(c).cast(types[c]).alias(c) for c in PROFILE_COLUMNS])


def start_user_profile(users: DataFrame, posts: DataFrame, comments: DataFrame, badges: DataFrame, paths: StreamPaths,
                       as_of=None, trigger: dict = CATCH_UP) -> StreamingQuery:
    """Keep ``user_profile`` and ``profile_changes`` current while the four streams run.

    Rows may arrive in any order, repeated or late. ``as_of`` is the earliest date that readers will ask for; by
    default the day of each micro-batch.
    """
    add_profiles = upserting(paths.table("user_profile"), ["Id"])
    add_changes = upserting(paths.table("profile_changes"), ["Id"])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        events = _from_numbers(batch.persist())
        add_profiles(profile_rows(events, as_of or dt.date.today()), batch_id)
        add_changes(feature_changes(events.where("day is not null")), batch_id)
        batch.unpersist()

    days = (_user_events(users, posts, comments, badges).groupBy("Id")
            .transformWithState(_user_days(), "Id bigint, days string", outputMode="Update", timeMode="None"))
    # A state of its own per user needs RocksDB; Spark's default store refuses it.
    with rocksdb_state(users.sparkSession):
        return start_query(days, paths, "user_profile", trigger, refresh)


def read_profile(spark: SparkSession, paths: StreamPaths, as_of=None) -> DataFrame:
    """The stored profile as it counts on ``as_of`` (today by default)."""
    return with_recent_count(read_upserted(spark, paths.table("user_profile"), ["Id"]), as_of or dt.date.today())


def read_profile_changes(spark: SparkSession, paths: StreamPaths, as_of=None) -> DataFrame:
    """The days up to ``as_of`` (today by default) on which a user's features changed."""
    return read_upserted(spark, paths.table("profile_changes"), ["Id"]).where(F.col("day") <= F.lit(as_date(as_of or dt.date.today())))


def _run(spark: SparkSession, tables_dir: str, paths: StreamPaths, max_files_per_trigger: int | None, as_of) -> None:
    streams = [stream_table(spark, tables_dir, name, max_files_per_trigger) for name in ("users", "posts", "comments", "badges")]
    run_to_end(start_user_profile(*streams, paths, as_of))


def user_profile_stream(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                        max_files_per_trigger: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the profile stream over the available input; the stored profile."""
    paths = paths or StreamPaths(fresh_work_dir(spark, "profile-stream"))
    _run(spark, tables_dir, paths, max_files_per_trigger, as_of)
    return read_profile(spark, paths, as_of)


def profile_changes_stream(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                           max_files_per_trigger: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the profile stream over the available input; the days on which a user's features changed."""
    paths = paths or StreamPaths(fresh_work_dir(spark, "profile-stream"))
    _run(spark, tables_dir, paths, max_files_per_trigger, as_of)
    return read_profile_changes(spark, paths, as_of)
