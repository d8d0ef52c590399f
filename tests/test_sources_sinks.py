"""Edge cases of the sources, sinks and staging on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import os
import pytest

from forumlens.operators.comments import sort_by_activity
from forumlens.operators.dedup import one_per_key
from forumlens.plans.jobs import dump_tables
from forumlens.plans.profile import user_profile
from forumlens.sources.dump import read_table

from conftest import data_root

# A made-up users document: byte-order mark, entities, umlauts, emoji, an empty attribute, an
# attribute absent from one row, a value with a leading zero, padding, a malformed timestamp,
# a line break as an entity, and a truncated last element.
USERS_XML = (
    "\ufeff<?xml version=\"1.0\" encoding=\"utf-8\"?>\n"
    "<users>\n"
    "  <row Id=\"1\" Reputation=\"5\" CreationDate=\"2020-01-02T03:04:05.123456\" DisplayName=\"  Jörg &amp; 🙂 \" "
    "WebsiteUrl=\"007\" Location=\"\" AboutMe=\"a&#xA;b &lt;p&gt;\" Views=\"1\" UpVotes=\"0\" DownVotes=\"0\" "
    "AccountId=\"10\" />\n"
    "  <row Id=\"2\" Reputation=\"x\" CreationDate=\"not a time\" Views=\"2\" UpVotes=\"1\" DownVotes=\"3000000000\" />\n"
    "  <row Id=\"3\" Reputation=\"7\" Crea\n"
)


def _write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_one_per_key_is_deterministic(spark):
    df = spark.createDataFrame([(1, 3, "b"), (1, 2, "z"), (1, 2, "a"), (2, None, "x"), (2, 0, "y")],
                               "k int, o int, v string")
    got = sorted(map(tuple, one_per_key(df.repartition(3), ["k"], ["o"]).collect()))
    assert got == [(1, 2, "a"), (2, None, "x")]


def test_sort_by_activity_orders_counts(spark):
    comments = read_table(spark, str(data_root() / "odd"), "comments")
    rows = [(r.comment_count, r.user_id) for r in sort_by_activity(comments).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[0], r[1]))
    assert rows[0][1] == 1


def _write_dump_xml(xml_dir):
    # Made-up dump documents, one per table; the posts file repeats a row and ends truncated.
    _write(xml_dir, "Users.xml", "\ufeff<users>\n  <row Id=\"1\" Reputation=\"3\" CreationDate=\"2015-01-01T00:00:00\" "
           "DisplayName=\"Ann\" Views=\"0\" UpVotes=\"0\" DownVotes=\"0\" AccountId=\"9\" />\n</users>\n")
    _write(xml_dir, "Posts.xml", "<posts>\n"
           "  <row Id=\"10\" PostTypeId=\"1\" CreationDate=\"2021-05-01T10:00:00.5\" Score=\"2\" OwnerUserId=\"1\" "
           "CommentCount=\"1\" Body=\"&lt;p&gt;Hallo&lt;/p&gt;\" LastActivityDate=\"2021-05-02T00:00:00\" />\n"
           "  <row Id=\"10\" PostTypeId=\"1\" CreationDate=\"2021-05-01T10:00:00.5\" Score=\"2\" OwnerUserId=\"1\" "
           "CommentCount=\"1\" Body=\"&lt;p&gt;Hallo&lt;/p&gt;\" LastActivityDate=\"2021-05-02T00:00:00\" />\n"
           "  <row Id=\"11\" PostTypeId=\"2\" ParentId=\"10\"\n")
    _write(xml_dir, "Comments.xml", "<comments>\n  <row Id=\"5\" PostId=\"10\" Score=\"0\" Text=\"ok\" "
           "CreationDate=\"2021-05-03T00:00:00\" UserId=\"1\" />\n</comments>\n")
    _write(xml_dir, "Badges.xml", "<badges>\n  <row Id=\"7\" UserId=\"1\" Name=\"Editor\" Date=\"2020-01-01T00:00:00\" "
           "Class=\"3\" TagBased=\"False\" />\n</badges>\n")
