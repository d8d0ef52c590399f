"""Physical plans keep the properties that matter at scale.

Filters reach the Parquet scan, scans read only the columns a job uses, the flagship profile
runs without Python, cartesian products or sort-based aggregation, and each fact table is
scanned once.
"""

from __future__ import annotations

import re

import pytest
from forumlens.plans import jobs
from forumlens.plans.profile import user_profile
from forumlens.sources.dump import read_table

from conftest import data_root


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def tables_dir() -> str:
    return str(data_root() / "sf0.01")


def test_recent_posts_filter_is_pushed_into_the_scan(spark, tables_dir, capsys):
    plan = plan_text(jobs.recent_posts_filter(spark, tables_dir), capsys)
    assert re.search(r"PushedFilters: \[IsNotNull\(creation_date\), GreaterThanOrEqual\(creation_date", plan)


def test_owner_counts_read_only_needed_columns(spark, tables_dir, capsys):
    plan = plan_text(jobs.total_posts_per_owner(spark, tables_dir), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas == ["id:bigint,owner_user_id:bigint"]


def test_flagship_plan_shape(spark, tables_dir, capsys):
    plan = plan_text(jobs.user_profile(spark, tables_dir), capsys)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                   "SortAggregate", "Window"):
        assert banned not in plan
    scans = re.findall(r"Scan parquet[^\n]*\n[^\n]*Output[^\n]*\n[^\n]*\n[^\n]*Location: InMemoryFileIndex \[([^\]]*)\]",
                       plan)
    assert sorted(s.rsplit("/", 1)[-1] for s in scans) == ["badges.parquet", "comments.parquet",
                                                            "posts.parquet", "users.parquet"]
    comments_schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "id:bigint,creation_date:timestamp_ntz,user_id:bigint" in comments_schema


def test_merge_strategy_forces_sort_merge_joins_with_the_same_rows(spark, tables_dir, capsys):
    tables = jobs.dump_tables(spark, tables_dir)
    merged = user_profile(tables, join_strategy="merge")
    plan = plan_text(merged, capsys)
    assert len(re.findall(r"^\(\d+\) SortMergeJoin", plan, re.M)) == 3 and "BroadcastHashJoin" not in plan
    default = user_profile(tables)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, default.collect()), key=repr)


def test_join_audit_shows_a_repeated_key(spark):
    """The second feature table holds user 2 twice, so every later step has one more row."""
    from forumlens.plans.profile import audit_join_rows

    base = spark.createDataFrame([(1,), (2,), (3,)], "Id bigint")
    once = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    rows = audit_join_rows(base, [("a", once, "user_id"), ("b", once.unionByName(once.where("user_id = 2")), "user_id"), ("c", once, "user_id")])
    assert sorted(tuple(r) for r in rows.collect()) == [(0, "users", 3, 3, 0), (1, "a", 3, 3, 0), (2, "b", 4, 3, 1), (3, "c", 4, 3, 1)]


def test_join_audit_buffers_no_rows_per_task(spark):
    """However large the tables, a task only adds up counts: nothing is joined or sorted. Users with no id count, too."""
    from forumlens.plans.profile import audit_join_rows

    base = spark.createDataFrame([(1,), (1,), (None,)], "Id bigint")
    feature = spark.createDataFrame([(1,), (5,), (None,), (None,)], "user_id bigint")
    audit = audit_join_rows(base, [("a", feature, "user_id"), ("b", feature, "user_id")])
    assert sorted(tuple(r) for r in audit.collect()) == [(0, "users", 3, 2, 1), (1, "a", 3, 2, 1), (2, "b", 3, 2, 1)]
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Sort" not in plan
