"""User versions: merging new exports into the history closes replaced versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from forumlens.operators.users import latest_user_version, merge_user_versions, user_versions_history
from forumlens.sources.dump import read_table

from conftest import data_root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merging_a_later_export_equals_the_history_of_everything(spark):
    users = read_table(spark, str(data_root() / "odd"), "users")
    cut = F.coalesce(F.col("last_access_date") < F.lit("2021-01-01").cast("timestamp_ntz"), F.lit(True))
    earlier, later = users.where(cut), users.where(~cut)
    merged = merge_user_versions(user_versions_history(earlier), later)
    assert _rows(merged) == _rows(user_versions_history(users))
    current = merged.where("is_current").drop("version", "valid_from", "valid_to", "is_current")
    assert _rows(current) == _rows(latest_user_version(users))
