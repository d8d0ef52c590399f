"""Command line: the whole profile job, the profile alone, upkeep of stored tables, and the position feed.

    spark-submit --py-files forumlens.zip forumlens/cli.py profile-job \\
        --input /data/dump --stage /data/staged --csv /data/out/csv \\
        --jdbc-url jdbc:postgresql://db/site --jdbc-table stack.user_profile \\
        --jdbc-properties /secure/db.properties --as-of 2021-06-30

    python -m forumlens.cli profile --input /data/dump --output /data/out/profile

    spark-submit --py-files forumlens.zip forumlens/cli.py upkeep --input /data/next-dump --stage /data/staged \\
        --profile /data/profile --erased /secure/erased-ids.txt --jdbc-url jdbc:postgresql://db/site

``upkeep`` loads the next dump, keeps erased users erased and brings the database table in line; ``load-next-dump`` and
``erase-users`` do the first two on their own. A list of erased users is a text file with one id per line.

The database properties file holds ``key=value`` lines (``user``, ``password``, ``driver``);
its values are handed to the JDBC driver and never printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys


def read_properties(path: str) -> dict[str, str]:
    """``key=value`` lines; blank lines and lines starting with ``#`` are skipped."""
    props = {}
    with open(path, encoding="utf-8") as f:
        for line in f:
            line = line.strip()
            if line and not line.startswith("#") and "=" in line:
                key, value = line.split("=", 1)
                props[key.strip()] = value.strip()
    return props


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forumlens")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("profile-job", help="stage, build, check and publish the user profile")
    job.add_argument("--input", required=True, help="folder of <table>.parquet inputs or of the dump's XML files")
    job.add_argument("--input-format", choices=["parquet", "xml"], default="parquet")
    job.add_argument("--stage", required=True, help="staging folder")
    job.add_argument("--csv", required=True, help="CSV output folder")
    job.add_argument("--jdbc-table", default="user_profile")
    job.add_argument("--as-of", default=dt.date.today().isoformat(), help="count back from this day (default: today)")
    job.add_argument("--mode", choices=["error", "overwrite"], default="error")
    prof = sub.add_parser("profile", help="build the profile and write it as Parquet")
    prof.add_argument("--input", required=True)
    prof.add_argument("--output", required=True)
    prof.add_argument("--as-of", default=dt.date.today().isoformat(), help="count back from this day (default: today)")
    job.add_argument("--run-id", help="publish this run to the database once, however often it is repeated (needs --mode overwrite)")
    upkeep = sub.add_parser("upkeep", help="load the next dump and bring the published table in line with it")
    upkeep.add_argument("--jdbc-table", default="user_profile")
    load = sub.add_parser("load-next-dump", help="bring staged tables and profile up to date with the next full dump")
    erase = sub.add_parser("erase-users", help="remove users' personal data from staged tables and profile")
    for sub_parser in (upkeep, load, erase):
        sub_parser.add_argument("--stage", required=True, help="staging folder")
        sub_parser.add_argument("--profile", required=True, help="folder of the stored profile")
        sub_parser.add_argument("--erased", required=sub_parser is erase, help="text file with one user id per line")
    for sub_parser in (upkeep, load):
        sub_parser.add_argument("--input", required=True, help="folder of the next dump's <table>.parquet inputs")
        sub_parser.add_argument("--as-of", default=dt.date.today().isoformat(), help="count back from this day (default: today)")
    feed = sub.add_parser("position-feed", help="append the valid reports of a tab-separated feed to a database table")
    feed.add_argument("--input", required=True, help="feed file or folder")
    feed.add_argument("--jdbc-table", default="position_reports_clean")
    for sub_parser in (job, feed, upkeep):
        sub_parser.add_argument("--jdbc-url", required=True)
        sub_parser.add_argument("--jdbc-properties", help="file of key=value connection properties")
        sub_parser.add_argument("--jdbc-connections", type=int, default=32, help="connections to the database at a time")
    for sub_parser in (job, prof, feed, upkeep, load, erase):
        sub_parser.add_argument("--cluster-defaults", action=argparse.BooleanOptionalAction, default=True,
                                help="partition sizing for terabytes of input (off for small local runs)")
    args = parser.parse_args(argv)

    from forumlens.plans import jobs, maintenance, publish, writing_jobs
    from forumlens.session import build_session
    from forumlens.sources import storage
    from forumlens.sources.jdbc import JdbcTarget

    spark = build_session(app_name=f"forumlens-{args.command}", cluster_defaults=args.cluster_defaults)
    if args.command == "profile":
        storage.write_table(jobs.user_profile(spark, args.input, args.as_of), args.output)
        return 0
    erased = spark.read.text(args.erased).selectExpr("try_cast(trim(value) as bigint) as id") if getattr(args, "erased", None) else None
    if args.command in ("load-next-dump", "erase-users"):
        if args.command == "erase-users":
            report = maintenance.erase_users(spark, args.stage, args.profile, erased)
        else:
            changes = maintenance.load_next_dump(spark, args.input, args.stage, args.profile, args.as_of, erased)
            report = changes.groupBy("table_name", "change").count()
        for row in report.collect():
            print("\t".join(map(str, row)))
        return 0
    props = read_properties(args.jdbc_properties) if args.jdbc_properties else {}
    target = JdbcTarget(args.jdbc_url, args.jdbc_table, props, args.jdbc_connections)
    if args.command == "position-feed":
        writing_jobs.position_feed_job(spark, args.input, target)
    elif args.command == "upkeep":
        maintenance.upkeep_job(spark, args.input, args.stage, args.profile, target, erased, args.as_of)
    else:
        result = publish.profile_job(spark, args.input, args.stage, args.csv, target, args.as_of, args.mode,
                                     args.input_format, args.run_id)
        for row in result.report.collect():
            print(f"{row.step}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
