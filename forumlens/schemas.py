"""Declared schemas of the dump tables, the user profile and its export.

Inputs are always read with these schemas, never inferred: inference would turn text such as
``007`` into a number and would fail on an attribute that no row carries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(
    ("id", LongType()),
    ("reputation", IntegerType()),
    ("creation_date", TimestampNTZType()),
    ("display_name", StringType()),
    ("website_url", StringType()),
    ("last_access_date", TimestampNTZType()),
    ("location", StringType()),
    ("about_me", StringType()),
    ("views", IntegerType()),
    ("up_votes", IntegerType()),
    ("down_votes", IntegerType()),
    ("profile_image_url", StringType()),
    ("account_id", LongType()),
)

POSTS = _schema(
    ("id", LongType()),
    ("post_type_id", IntegerType()),
    ("parent_id", LongType()),
    ("creation_date", TimestampNTZType()),
    ("score", IntegerType()),
    ("view_count", LongType()),
    ("owner_user_id", LongType()),
    ("owner_display_name", StringType()),
    ("last_activity_date", TimestampNTZType()),
    ("title", StringType()),
    ("tags", StringType()),
    ("answer_count", IntegerType()),
    ("comment_count", IntegerType()),
    ("body", StringType()),
)

COMMENTS = _schema(
    ("id", LongType()),
    ("post_id", LongType()),
    ("score", IntegerType()),
    ("text", StringType()),
    ("creation_date", TimestampNTZType()),
    ("user_id", LongType()),
    ("user_display_name", StringType()),
)

BADGES = _schema(
    ("id", LongType()),
    ("user_id", LongType()),
    ("name", StringType()),
    ("date", TimestampNTZType()),
    ("class", IntegerType()),
    ("tag_based", BooleanType()),
)

POSITION_REPORTS = _schema(
    ("report_id", LongType()),
    ("vehicle_id", StringType()),
    ("recorded_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("route_id", StringType()),
    ("trip_id", StringType()),
    ("phase", StringType()),
    ("distance_along_trip", DoubleType()),
)


@dataclass(frozen=True)
class TableSpec:
    """An input table: its declared schema, first (id) column, and copy key.

    ``copy_key`` names columns that identify a row completely: rows equal in it are exact
    copies, so deduplicating on it equals deduplicating on every column while hashing far less
    (posts and comments carry long HTML bodies). ``None`` means rows sharing an id may differ
    (users: a later export of the same profile), so deduplication compares every column.
    """

    name: str
    schema: StructType
    id_column: str
    copy_key: tuple[str, ...] | None


DUMP_TABLES = {
    "users": TableSpec("users", USERS, "id", None),
    "posts": TableSpec("posts", POSTS, "id", ("id",)),
    "comments": TableSpec("comments", COMMENTS, "id", ("id",)),
    "badges": TableSpec("badges", BADGES, "id", ("id",)),
}

ALL_TABLES = {
    **DUMP_TABLES,
    "position_reports": TableSpec("position_reports", POSITION_REPORTS, "report_id", ("report_id",)),
}

# The 19 profile columns, in output order. The first twelve copy the user row.
USER_PROFILE_COLUMNS = [
    ("Id", "id", LongType()),
    ("Reputation", "reputation", IntegerType()),
    ("CreationDate", "creation_date", TimestampNTZType()),
    ("DisplayName", "display_name", StringType()),
    ("WebsiteUrl", "website_url", StringType()),
    ("LastAccessDate", "last_access_date", TimestampNTZType()),
    ("_Location", "location", StringType()),
    ("Views", "views", IntegerType()),
    ("UpVotes", "up_votes", IntegerType()),
    ("DownVotes", "down_votes", IntegerType()),
    ("ProfileImageUrl", "profile_image_url", StringType()),
    ("AccountId", "account_id", LongType()),
]

FEATURE_COLUMNS = [
    ("Last_creationDate", TimestampNTZType()),
    ("TotalPostsCount", LongType()),
    ("PostsCountLast90Days", LongType()),
    ("is_Editor", IntegerType()),
    ("is_critic", IntegerType()),
    ("AverageComment_OverPeriod", DoubleType()),
    ("AverageValue_OverActiveMonths", IntegerType()),
]

USER_PROFILE = StructType(
    [StructField(name, dtype, True) for name, _, dtype in USER_PROFILE_COLUMNS]
    + [StructField(name, dtype, True) for name, dtype in FEATURE_COLUMNS]
)

# The published rows: counts narrowed to 32-bit integers and both rates to 4-byte floats.
# WebsiteUrl stays text (the legacy database table declared it int, which destroys every URL).
PROFILE_EXPORT = StructType(
    [
        StructField(f.name, {
            "TotalPostsCount": IntegerType(),
            "PostsCountLast90Days": IntegerType(),
            "AverageComment_OverPeriod": FloatType(),
            "AverageValue_OverActiveMonths": FloatType(),
        }.get(f.name, f.dataType), True)
        for f in USER_PROFILE.fields
    ]
)

# Column types of the legacy database target table, in profile order.
LEGACY_PROFILE_TABLE_TYPES = [
    ("Id", "int"),
    ("Reputation", "int"),
    ("CreationDate", "timestamp"),
    ("DisplayName", "varchar(255)"),
    ("WebsiteUrl", "int"),
    ("LastAccessDate", "timestamp"),
    ("_Location", "varchar(255)"),
    ("Views", "int"),
    ("UpVotes", "int"),
    ("DownVotes", "int"),
    ("ProfileImageUrl", "varchar(255)"),
    ("AccountId", "int"),
    ("Last_creationDate", "timestamp"),
    ("TotalPostsCount", "int"),
    ("PostsCountLast90Days", "int"),
    ("is_Editor", "int"),
    ("is_critic", "int"),
    ("AverageComment_OverPeriod", "float"),
    ("AverageValue_OverActiveMonths", "float"),
]

DATE = DateType()
