"""Loading the next dump, erasing users, version history and profile history over small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from forumlens.plans import jobs, writing_jobs
from forumlens.plans.profile import FEATURE_NAMES, DumpTables, user_profile
from forumlens.sources.dump import read_table

from conftest import data_root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_history_equals_the_snapshot_of_each_month_end(spark, tables):
    tables_dir = str(data_root() / tables)
    history = jobs.profile_history(spark, tables_dir).cache()
    assert history.count() == history.select("Id", "month_end").distinct().count() > 0
    for month_end in ("2018-02-28", "2020-11-30", "2021-03-31", "2021-06-30"):
        snapshot = jobs.user_profile_as_of_snapshot(spark, tables_dir, month_end).select("Id", *FEATURE_NAMES).distinct()
        assert _rows(history.where(F.col("month_end") == month_end).drop("month_end")) == _rows(snapshot)


def test_profile_from_staged_tables_equals_the_direct_one(spark):
    tables_dir = str(data_root() / "odd")
    assert _rows(writing_jobs.staged_user_profile(spark, tables_dir)) == _rows(jobs.user_profile(spark, tables_dir))
