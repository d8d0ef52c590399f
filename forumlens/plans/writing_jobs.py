"""Runnable jobs that write outputs, as functions of (session, folder of input tables).

Outputs go to a fresh folder under the session's shared checkpoint root
(``spark.checkpoint.dir``), so every run writes new folders and never touches earlier ones.
Each function returns what the job reports or wrote, as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import positions, quality, sketches
from forumlens.operators.dedup import distinct_table
from forumlens.plans import maintenance, profile, staging
from forumlens.plans.jobs import AS_OF
from forumlens.schemas import POSITION_REPORTS, USERS
from forumlens.session import fresh_work_dir, stored
from forumlens.sources import storage
from forumlens.sources.area_store import Area, read_area, write_area_store
from forumlens.sources.dump import read_table
from forumlens.sources.files import scan_csv, scan_delimited, sink_csv
from forumlens.sources.jdbc import JdbcTarget, sink_jdbc


def stage_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the four dump tables; rows read and staged per table."""
    return staging.stage_dump(spark, tables_dir, fresh_work_dir(spark, "stage"))


def _stage_one(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    stage_dir = fresh_work_dir(spark, "stage")
    staging.stage_table(read_table(spark, tables_dir, name), name, stage_dir)
    return staging.read_staged(spark, stage_dir, name)


def stage_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged users table: distinct rows with the declared schema."""
    return _stage_one(spark, tables_dir, "users")


def stage_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged posts table."""
    return _stage_one(spark, tables_dir, "posts")


def stage_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged comments table."""
    return _stage_one(spark, tables_dir, "comments")


def stage_badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged badges table."""
    return _stage_one(spark, tables_dir, "badges")


def staged_user_profile(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The profile built from freshly staged tables, as the whole job builds it."""
    stage_dir = fresh_work_dir(spark, "stage")
    staging.stage_dump(spark, tables_dir, stage_dir)
    return profile.user_profile(maintenance.staged_tables(spark, stage_dir), as_of, inputs_distinct=True)


def user_versions_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users merged into a fresh version history table; the table."""
    return maintenance.update_user_versions(read_table(spark, tables_dir, "users"), fresh_work_dir(spark, "user-versions"))


def sink_csv_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users written as CSV with a header and read back with the users schema."""
    path = fresh_work_dir(spark, "users-csv")
    sink_csv(read_table(spark, tables_dir, "users"), path, header=True)
    return scan_csv(spark, path, USERS, header=True)


def posts_by_month_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts written one folder per creation month; rows per month folder."""
    path = fresh_work_dir(spark, "posts-by-month")
    staging.write_posts_by_month(read_table(spark, tables_dir, "posts"), path)
    return staging.posts_month_counts(spark, path)


def clean_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with valid coordinates, appended to a fresh ``position_reports_clean`` table.

    Returns the appended rows. Repeats are kept as often as they arrive.
    """
    path = f"{fresh_work_dir(spark, 'positions')}/position_reports_clean"
    storage.append_table(positions.clean_positions(read_table(spark, tables_dir, "position_reports")), path)
    return storage.read_appended(spark, path)


def positions_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected reports with their reason, appended to a fresh quarantine table; the rows appended."""
    path = f"{fresh_work_dir(spark, 'positions')}/position_reports_quarantine"
    storage.append_table(positions.positions_quarantine(read_table(spark, tables_dir, "position_reports")), path)
    return storage.read_appended(spark, path)


def clean_positions_to_tables(spark: SparkSession, tables_dir: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Append kept reports to ``clean_path`` and rejected ones (with reasons) to ``quarantine_path``.

    Each append is a new committed version folder, so an interrupted run never half-appends;
    the tables are the union of their committed versions. Returns the kept rows of this run.
    """
    reports = read_table(spark, tables_dir, "position_reports")
    written = storage.append_table(positions.clean_positions(reports), clean_path)
    storage.append_table(positions.positions_quarantine(reports), quarantine_path)
    return spark.read.parquet(written)


def position_feed_job(spark: SparkSession, feed_path: str, target: JdbcTarget) -> None:
    """Read the tab-separated feed and append its reports with valid coordinates to a database table.

    Repeated lines stay repeated, and a second run appends the same rows again.
    """
    sink_jdbc(positions.clean_positions(scan_delimited(spark, feed_path, POSITION_REPORTS)), target, mode="append")


#: The part of the city and the two weeks that the area report covers unless told otherwise.
CENTRE = Area((51.0, 51.1), (7.0, 7.1), dt.datetime(2021, 6, 1), dt.datetime(2021, 6, 15))


def positions_area_store(spark: SparkSession, tables_dir: str, area: Area = CENTRE) -> DataFrame:
    """The cleaned reports written to a fresh area store; one area read from it."""
    path = fresh_work_dir(spark, "area-store")
    write_area_store(positions.clean_positions(read_table(spark, tables_dir, "position_reports")), path)
    return read_area(spark, path, area)


def returning_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly commenter summaries stored; the users active in both of any two months, from the summaries alone."""
    return sketches.returning_commenters(stored(sketches.monthly_commenters(read_table(spark, tables_dir, "comments")), "monthly-commenters"))


def _validate(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    work = fresh_work_dir(spark, f"validate-{table}")
    return validate_to_quarantine(spark, tables_dir, table, f"{work}/quarantine", f"{work}/passed")


def validate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows breaking the dump's rules, with the rules named; written to a quarantine table."""
    return _validate(spark, tables_dir, "users")


def validate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post rows breaking the dump's rules, with the rules named; written to a quarantine table."""
    return _validate(spark, tables_dir, "posts")


def validate_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment rows breaking the dump's rules, with the rules named; written to a quarantine table."""
    return _validate(spark, tables_dir, "comments")


def validate_to_quarantine(spark: SparkSession, tables_dir: str, table: str, quarantine_path: str,
                           passed_path: str) -> DataFrame:
    """Check one dump table against its rules; append flagged rows (with the rule codes) to the
    quarantine table and the rows that pass, unchanged, to ``passed_path``. Returns the flagged rows.

    The rules run once, on the columns they need; whole rows only meet the keys of the flagged ones."""
    distinct = {t: distinct_table(read_table(spark, tables_dir, t), t) for t in ("users", "posts", "comments")}
    if table == "users":
        result = quality.validate_users(distinct["users"])
    elif table == "posts":
        result = quality.validate_posts(distinct["posts"], distinct["users"])
    elif table == "comments":
        result = quality.validate_comments(distinct["comments"], distinct["posts"], distinct["users"])
    else:
        raise ValueError(f"no rules for table {table!r}")
    written = storage.append_table(result.flagged, quarantine_path)
    flagged = spark.read.schema(result.flagged.schema).parquet(written)
    same = [distinct[table][k].eqNullSafe(flagged[k]) for k in flagged.columns if k != "rules"]
    storage.append_table(distinct[table].join(flagged, same, "left_anti"), passed_path)
    return storage.read_appended(spark, quarantine_path)
