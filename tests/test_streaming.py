"""Streams give the batch result whatever the batch sizes, across a stop and restart.

The odd tables (nulls, repeated rows, repeated keys) are cut into several files; the first
run sees only some of them, one file per micro-batch, and stops; the remaining files then
arrive and a second run resumes from the same checkpoints.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forumlens.plans import jobs, writing_jobs
from forumlens.schemas import ALL_TABLES
from forumlens.sources import storage
from forumlens.sources.dump import read_table
from forumlens.streaming import jobs as stream_jobs
from forumlens.streaming import profile as profile_streams
from forumlens.streaming.jobs import StreamPaths
from forumlens.streaming.sources import compact, live_versions, read_upserted, upsert, upserting

from comparison import assert_same_rows, spark_rows
from conftest import data_root

TABLES = ["users", "posts", "comments", "badges", "position_reports"]


def _split(spark, source: str, target: str, name: str, parts: int, first: bool):
    df = spark.read.parquet(f"{source}/{name}.parquet").withColumn("_part", F.monotonically_increasing_id() % parts)
    keep = F.col("_part") < parts // 2 if first else F.col("_part") >= parts // 2
    df.where(keep).drop("_part").repartition(parts).write.mode("append").parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("name,batch", [
    ("comment_rates_stream", None),
    ("post_counts_stream", None),
    ("badge_flags_stream", "badge_flags_any"),
    ("users_stream_latest", "latest_user_version"),
    ("comments_stream_dedup", None),
    ("positions_stream_clean", "clean_positions"),
    ("positions_windowed_counts_stream", None),
    ("user_profile_stream", "user_profile"),
    ("profile_changes_stream", "profile_changes"),
])
def test_stream_survives_restart_and_batching(spark, tmp_path, name, batch):
    source = str(data_root() / "odd")
    arriving = str(tmp_path / "arriving")
    paths = StreamPaths(str(tmp_path / "state"))
    run = getattr(stream_jobs, name, None) or getattr(profile_streams, name)
    for t in TABLES:
        _split(spark, source, arriving, t, parts=4, first=True)
    run(spark, arriving, paths=paths, max_files_per_trigger=1)
    for t in TABLES:
        _split(spark, source, arriving, t, parts=4, first=False)
    resumed = run(spark, arriving, paths=paths, max_files_per_trigger=1)
    fresh = run(spark, source, paths=StreamPaths(str(tmp_path / "fresh")))
    batch_job = getattr(jobs, batch, None) or getattr(writing_jobs, batch, None) if batch else None
    expected = batch_job(spark, source) if batch_job else fresh
    assert_same_rows(resumed, expected.columns, spark_rows(expected))
    assert_same_rows(fresh, expected.columns, spark_rows(expected))


@pytest.mark.parametrize("name", ["user_profile", "profile_changes"])
def test_profile_streams_run_in_a_session_with_default_settings(spark, tmp_path, name):
    """Spark's default state store cannot hold these streams' state; the session's own setting stays as it was."""
    plain, source = spark.newSession(), str(data_root() / "sf0.001")
    plain.conf.set("spark.sql.session.timeZone", "UTC")
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    plain.conf.set("spark.sql.streaming.stateStore.providerClass", default)
    found = getattr(profile_streams, f"{name}_stream")(plain, source, StreamPaths(str(tmp_path)))
    expected = getattr(jobs, name)(spark, source)
    assert_same_rows(found, expected.columns, spark_rows(expected))
    assert plain.conf.get("spark.sql.streaming.stateStore.providerClass") == default


def test_profile_stream_users_arriving_after_their_activity(spark, tmp_path):
    source = str(data_root() / "odd")
    arriving = str(tmp_path / "arriving")
    paths = StreamPaths(str(tmp_path / "state"))
    for t in ("posts", "comments", "badges"):
        _split(spark, source, arriving, t, parts=2, first=True)
        _split(spark, source, arriving, t, parts=2, first=False)
    spark.read.parquet(f"{source}/users.parquet").limit(0).write.parquet(f"{arriving}/users.parquet")
    profile_streams.user_profile_stream(spark, arriving, paths=paths)
    _split(spark, source, arriving, "users", parts=2, first=True)
    _split(spark, source, arriving, "users", parts=2, first=False)
    resumed = profile_streams.user_profile_stream(spark, arriving, paths=paths)
    expected = jobs.user_profile(spark, source)
    assert_same_rows(resumed, expected.columns, spark_rows(expected))


def test_maintained_table_writes_only_what_a_batch_holds(spark, scratch):
    """Newer rows replace older ones per key, null keys included, before and after the table is compacted."""
    table = f"{scratch}/table"
    batch = lambda *rows: spark.createDataFrame(rows, "k bigint, part string, n int")
    upsert(batch((1, "a", 1), (1, "b", 1), (2, "a", 1), (None, "a", 1)), table)
    upsert(batch((1, "a", 2), (None, "a", 2)), table)
    now = [(1, "a", 2), (1, "b", 1), (2, "a", 1), (None, "a", 2)]
    current = lambda **only: sorted(map(tuple, read_upserted(spark, table, ["k", "part"], **only).collect()), key=str)
    assert [spark.read.parquet(f"{table}/{name}").count() for name, _ in storage.run_folders(spark, table)] == [4, 2]
    assert current() == sorted(now, key=str)
    assert current(only=batch((1, "x", 0)).select("k")) == now[:2]
    compact(spark, table, ["k", "part"])
    assert current() == sorted(now, key=str)
    upsert(batch((2, "a", 3)), table)
    assert current() == sorted([*now[:2], (2, "a", 3), now[3]], key=str)


def test_maintaining_a_table_costs_what_arrives(spark, scratch):
    """Over many batches each row is written once per level, and readers open a few versions only."""
    table, batches, fanout = f"{scratch}/table", 64, 4
    add = upserting(table, ["k"], fanout)
    for number in range(batches):
        add(spark.createDataFrame([(number, number), (0, number)], "k bigint, n int").coalesce(1), number)
    names = storage.run_names(spark, table)
    assert len(names) == batches + 16 + 4 + 1
    assert spark.read.parquet(*(f"{table}/{name}" for name in names)).count() <= 4 * 2 * batches
    assert len(live_versions(spark, table)) == 1
    upsert(spark.createDataFrame([(5, -5)], "k bigint, n int"), table)
    expected = {0: batches - 1, **{k: k for k in range(1, batches)}, 5: -5}
    assert dict(map(tuple, read_upserted(spark, table, ["k"]).collect())) == expected


def test_an_interrupted_merge_hides_nothing(spark, scratch):
    """The versions that a merge was to replace are read until it is committed."""
    table = f"{scratch}/table"
    for n in range(3):
        upsert(spark.createDataFrame([(n, n)], "k bigint, n int"), table)
    compact(spark, table, ["k"])
    merged = live_versions(spark, table)
    assert len(merged) == 1
    (Path(table) / merged[0] / storage.SUCCESS_MARKER).unlink()
    assert len(live_versions(spark, table)) == 3
    assert read_upserted(spark, table, ["k"]).count() == 3


def test_each_window_is_emitted_once_when_no_report_can_count_any_more(spark, tmp_path):
    reports = read_table(spark, str(data_root() / "odd"), "position_reports")
    cuts = [F.lit(c) for c in reports.select(F.percentile_approx(F.unix_seconds(F.col("received_at").cast("timestamp")), [0.3, 0.6])).first()[0]]
    part = F.when(F.unix_seconds(F.col("received_at").cast("timestamp")) < cuts[0], 0).when(
        F.unix_seconds(F.col("received_at").cast("timestamp")) < cuts[1], 1).otherwise(2)
    paths = StreamPaths(str(tmp_path / "state"))
    for number in range(3):
        reports.where(part == number).coalesce(1).write.mode("append").parquet(f"{tmp_path}/position_reports.parquet")
        windows = stream_jobs.positions_windowed_counts_stream(spark, str(tmp_path), paths=paths)
    emitted = read_upserted(spark, paths.table("final_windows"), ["route_id", "window_start"]).select("route_id", "window_start", "reports", "vehicles")
    end = reports.agg(F.max("received_at")).first()[0]
    closed = windows.where(F.col("window_start") + F.expr("INTERVAL 15 MINUTES") < F.lit(str(end)).cast("timestamp_ntz"))
    assert_same_rows(emitted, emitted.columns, spark_rows(closed.select(*emitted.columns)))
    assert 0 < emitted.count() <= windows.count()
    assert storage.read_appended(spark, paths.table("final_windows")).count() == emitted.count()


def test_recent_posts_expire_while_nothing_arrives(spark, tmp_path):
    """Time moves on without new rows: the 90-day count falls, then is null, and each change has its day."""
    folder, paths = str(tmp_path), StreamPaths(f"{tmp_path}/state")
    def write(name, *rows):
        schema = ALL_TABLES[name].schema
        full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    at = dt.datetime
    write("users", {"id": 1, "creation_date": at(2021, 1, 1)})
    write("posts", *({"id": i, "owner_user_id": 1, "creation_date": at(2021, 1, i + 1, 23, 59)} for i in (1, 2, 9)))
    write("comments")
    write("badges")
    profile_streams.profile_changes_stream(spark, folder, paths, as_of="2021-01-10")
    count = lambda day: profile_streams.read_profile(spark, paths, day).first().PostsCountLast90Days
    assert [count(d) for d in ("2021-01-10", "2021-04-02", "2021-04-03", "2021-04-04", "2021-04-10", "2021-04-11")] == [3, 3, 2, 1, 1, None]
    changes = profile_streams.read_profile_changes(spark, paths, "2021-12-31").orderBy("day").collect()
    assert [(str(r.day), r.PostsCountLast90Days) for r in changes] == [
        ("2021-01-01", None), ("2021-01-02", 1), ("2021-01-03", 2), ("2021-01-10", 3), ("2021-04-03", 2), ("2021-04-04", 1), ("2021-04-11", None)]
    write("users", {"id": 2, "creation_date": at(2021, 2, 1)})
    profile_streams.profile_changes_stream(spark, folder, paths, as_of="2021-01-10")
    newest = max(name for name, _ in storage.run_folders(spark, paths.table("user_profile")))
    assert [r.Id for r in spark.read.parquet(f"{paths.table('user_profile')}/{newest}").collect()] == [2], "untouched users are not written again"
