"""Graph, sketch and model jobs against brute-force answers computed in plain Python."""

from __future__ import annotations

import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from forumlens.operators.graph import connected_components
from forumlens.operators.sketches import approx_heavy_commenters
from forumlens.plans import jobs

from conftest import data_root

EDGES_SQL = """
WITH u AS (SELECT DISTINCT id FROM read_parquet('{d}/users.parquet')),
p AS (SELECT DISTINCT id, owner_user_id FROM read_parquet('{d}/posts.parquet')),
c AS (SELECT DISTINCT * FROM read_parquet('{d}/comments.parquet'))
SELECT c.user_id AS src, p.owner_user_id AS dst, count(*) AS w
FROM c JOIN p ON c.post_id = p.id
WHERE c.user_id IN (SELECT id FROM u) AND p.owner_user_id IN (SELECT id FROM u) AND c.user_id <> p.owner_user_id
GROUP BY 1, 2
"""


def _graph(tables_dir):
    nodes = [r[0] for r in duckdb.sql(f"SELECT DISTINCT id FROM read_parquet('{tables_dir}/users.parquet')").fetchall()]
    edges = duckdb.sql(EDGES_SQL.format(d=tables_dir)).fetchall()
    return nodes, edges


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_components_match_union_find(spark, tables):
    tables_dir = str(data_root() / tables)
    nodes, edges = _graph(tables_dir)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(group) for group in members.values() for n in group}
    got = {r.user_id: r.component_id for r in jobs.user_interaction_components(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_pagerank_matches_power_iteration(spark, tables):
    tables_dir = str(data_root() / tables)
    nodes, edges = _graph(tables_dir)
    index = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(nodes)
    out = np.zeros(n)
    for a, _, w in edges:
        out[index[a]] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n) + 0.85 * rank[out == 0].sum() / n
        for a, b, w in edges:
            new[index[b]] += 0.85 * rank[index[a]] * w / out[index[a]]
        if np.abs(new - rank).max() < 1e-15:
            rank = new
            break
        rank = new
    got = {r.user_id: r.rank_score for r in jobs.user_interaction_rank(spark, tables_dir).collect()}
    assert set(got) == set(index)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for node, i in index.items():
        assert abs(got[node] - rank[i]) <= 1e-4 * rank[i]


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_distinct_commenters_within_bounds(spark, tables):
    tables_dir = str(data_root() / tables)
    exact = dict(duckdb.sql(f"""SELECT date_trunc('month', creation_date)::DATE, count(DISTINCT user_id)
        FROM read_parquet('{tables_dir}/comments.parquet')
        WHERE user_id IS NOT NULL AND creation_date IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.month: r.approx_commenters for r in jobs.approx_distinct_commenters_monthly(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for month, count in exact.items():
        if count <= 100:
            assert got[month] == count
        assert abs(got[month] - count) <= 0.05 * count


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_quantiles_within_rank_band(spark, tables):
    tables_dir = str(data_root() / tables)
    counts = sorted(r[0] for r in duckdb.sql(f"""SELECT count(*) FROM (SELECT DISTINCT * FROM
        read_parquet('{tables_dir}/comments.parquet')) WHERE user_id IS NOT NULL GROUP BY user_id""").fetchall())
    n = len(counts)
    rows = {r.q: r.value for r in jobs.approx_comment_count_quantiles(spark, tables_dir).collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99]
    for q, value in rows.items():
        target = math.ceil(q * n)
        positions = [i + 1 for i, c in enumerate(counts) if c == value]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_heavy_commenters_bounds(spark, tables):
    tables_dir = str(data_root() / tables)
    exact = dict(duckdb.sql(f"""SELECT user_id, count(*) FROM read_parquet('{tables_dir}/comments.parquet')
        WHERE user_id IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(exact.values())
    got = {r.user_id: r.est_comments for r in jobs.approx_heavy_commenters(spark, tables_dir).collect()}
    assert 1 in got
    for user, c in exact.items():
        if c >= 0.01 * total:
            assert user in got
        if c < 0.009 * total:
            assert user not in got
    for user, est in got.items():
        assert abs(est - exact[user]) <= 0.001 * total


def test_heavy_commenter_among_more_users_than_the_sketch_tracks(spark):
    """One user with 1.01% of the rows and 30,000 equally active others."""
    others = spark.range(1_200_000).select((F.col("id") % 30_000 + 10).alias("user_id"))
    heavy = spark.range(12_244).select(F.lit(1).cast("long").alias("user_id"))
    rows = approx_heavy_commenters(others.unionByName(heavy).repartition(6)).collect()
    assert [r.user_id for r in rows] == [1]
    assert abs(rows[0].est_comments - 12_244) <= 0.001 * 1_212_244


@pytest.mark.parametrize("model", ["user_activity_clusters", "editor_badge_model"])
def test_models_train_on_features_joined_by_sorting(spark, model):
    """Tables too large to broadcast are joined by sorting; training passes over the features many times."""
    session, tables_dir = spark.newSession(), str(data_root() / "sf0.001")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert getattr(jobs, model)(session, tables_dir).count() == jobs.user_profile(spark, tables_dir).select("Id").distinct().count()


def test_forecast_covers_horizon(spark):
    tables_dir = str(data_root() / "sf0.01")
    rows = jobs.comment_volume_forecast(spark, tables_dir).collect()
    future = [r for r in rows if r.kind == "forecast"]
    assert len(future) == 13
    assert all(r.predicted >= 0 and r.comments is None for r in future)
    fitted = [r for r in rows if r.kind == "fitted"]
    weeks = sorted(r.week_start for r in rows)
    assert all((b - a).days == 7 for a, b in zip(weeks, weeks[1:]))
    comments = duckdb.sql(f"""SELECT count(*) FROM (SELECT DISTINCT * FROM read_parquet('{tables_dir}/comments.parquet'))
        WHERE creation_date < '2021-06-28'""").fetchall()[0][0]
    assert sum(r.comments for r in fitted) == comments


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_first_badge_latency_against_exact_days(spark, tables):
    tables_dir = str(data_root() / tables)
    exact = duckdb.sql(f"""
        WITH u AS (SELECT id, min(creation_date) AS s FROM read_parquet('{tables_dir}/users.parquet') GROUP BY id),
        f AS (SELECT name, user_id, min(date) AS a FROM read_parquet('{tables_dir}/badges.parquet')
              WHERE user_id IS NOT NULL GROUP BY name, user_id)
        SELECT name, list((epoch_us(a) - epoch_us(s)) / 86400000000.0 ORDER BY 1) FROM f JOIN u ON f.user_id = u.id
        GROUP BY name""").fetchall()
    got = {r.name: r for r in jobs.first_badge_latency(spark, tables_dir).collect()}
    assert set(got) == {name for name, _ in exact}
    for name, days in exact:
        days = sorted(days)
        row = got[name]
        n = len(days)
        assert row.holders == n
        assert math.isclose(row.min_days, days[0], abs_tol=1e-9)
        assert math.isclose(row.mean_days, sum(days) / n, rel_tol=1e-9, abs_tol=1e-9)
        for q, value in ((0.5, row.median_days), (0.9, row.p90_days)):
            positions = [i + 1 for i, d in enumerate(days) if math.isclose(d, value, abs_tol=1e-9)]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= max(1, 0.01 * n)


def test_components_of_a_long_shuffled_chain(spark):
    """A chain of 5,000 nodes with shuffled ids is one component, and isolated nodes stay alone."""
    order = list(range(5_000))
    random.Random(7).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src bigint, dst bigint")
    nodes = spark.range(5_003).withColumnRenamed("id", "node")
    labels = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert {labels[n] for n in order} == {0}
    assert [labels[n] for n in (5_000, 5_001, 5_002)] == [5_000, 5_001, 5_002]
