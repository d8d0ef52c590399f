"""The profile on small hand-built tables whose expected features were worked out by hand.

as_of 2021-06-30 puts the 90-day cutoff at 2021-04-01 00:00. The rows exercise the edge cases:
the cutoff itself, an exact duplicate, a null owner, a null counter, case-sensitive badge
names, an orphan badge holder, month-end spans, a null comment time, and one user id carried
by two different rows.
"""

from __future__ import annotations

import datetime as dt

import pytest

from forumlens.operators.comments import comment_features
from forumlens.plans.profile import DumpTables, user_profile
from forumlens.schemas import BADGES, COMMENTS, POSTS, USERS


def T(s):
    return dt.datetime.fromisoformat(s) if s else None


def _user(i, access="2021-06-01 00:00:00", rep=10):
    return (i, rep, T("2015-01-01 00:00:00"), f"user {i}", None, T(access), None, None, 1, 0, 0, None, 100 + i)


def _post(i, created, owner, count):
    return (i, 1, None, T(created), 0, None, owner, None, T("2021-06-01 00:00:00"), None, None, 0, count, "b")


def _comment(i, created, user):
    return (i, 1, 0, "t", T(created), user, None)


def _badge(i, name, user):
    return (i, user, name, T("2020-01-01 00:00:00"), 3, False)


@pytest.fixture
def golden(spark):
    users = [_user(-1), _user(1), _user(2), _user(3), _user(4), _user(4),
             _user(5, "2021-06-02 00:00:00", 11), _user(5, "2021-06-03 00:00:00", 12)]
    posts = [
        _post(1, "2021-03-31 23:59:59.999999", 1, 2),
        _post(2, "2021-04-01 00:00:00", 1, 0),
        _post(2, "2021-04-01 00:00:00", 1, 0),
        _post(3, "2021-07-15 08:00:00", 2, 1),
        _post(4, "2020-01-01 00:00:00", 3, None),
        _post(5, "2021-05-01 00:00:00", None, 3),
        _post(6, "2021-06-01 00:00:00", -1, 0),
        _post(7, None, 5, 4),
    ]
    comments = [
        _comment(1, "2021-01-31 10:00:00", 1), _comment(2, "2021-02-01 10:00:00", 1),
        _comment(3, "2021-01-15 23:00:00", 2), _comment(4, "2021-01-16 00:00:00", 2),
        _comment(5, "2021-01-17 00:00:00", 2), _comment(6, "2021-04-02 00:00:00", 2),
        _comment(7, "2021-04-15 01:00:00", 2),
        _comment(8, "2021-01-31 00:00:00", 3), _comment(9, "2021-02-28 00:00:00", 3),
        _comment(9, "2021-02-28 00:00:00", 3),
        _comment(10, "2021-03-01 00:00:00", None),
        _comment(11, None, 5), _comment(12, "2021-03-05 00:00:00", 5),
    ]
    badges = [_badge(1, "Teacher", 1), _badge(2, "Editor", 1), _badge(3, "Critic", 1), _badge(4, "Editor", 2),
              _badge(5, "editor", 3), _badge(6, "Critic", 99), _badge(7, "Editor ", 5)]
    return DumpTables(spark.createDataFrame(users, USERS), spark.createDataFrame(posts, POSTS),
                      spark.createDataFrame(comments, COMMENTS), spark.createDataFrame(badges, BADGES))


FEATURES = ["Last_creationDate", "TotalPostsCount", "PostsCountLast90Days", "is_Editor", "is_critic",
            "AverageComment_OverPeriod", "AverageValue_OverActiveMonths"]

EXPECTED = {
    -1: (None, 1, 1, None, None, None, None),
    1: (T("2021-03-31 23:59:59.999999"), 2, 1, 1, 1, 2.0, 1),
    2: (T("2021-07-15 08:00:00"), 1, 1, 1, 0, 1.25, 3),
    3: (None, 1, None, 0, 0, 1.0, 1),
    4: (None, None, None, None, None, None, None),
    # One dated comment plus one undated: two "months", span of zero elapsed months.
    5: (None, 1, None, 0, 0, 2.0, 1),
}


def test_profile_features_by_hand(golden):
    rows = user_profile(golden, "2021-06-30").collect()
    # The duplicate row of user 4 collapses; user 5's two different versions both stay.
    assert len(rows) == 7
    assert sorted(r.Id for r in rows) == [-1, 1, 2, 3, 4, 5, 5]
    for r in rows:
        assert tuple(r[f] for f in FEATURES) == EXPECTED[r.Id], r.Id


def test_first_badge_mode(golden):
    rows = {r.Id: (r.is_Editor, r.is_critic) for r in user_profile(golden, "2021-06-30", badge_mode="first").collect()}
    assert rows[1] == (0, 0)
    assert rows[2] == (1, 0)
    assert rows[3] == (0, 0)
    assert rows[4] == (None, None)


def test_profile_keeps_row_count_and_is_stable_under_repartition(golden):
    profile = user_profile(golden, "2021-06-30")
    shuffled = DumpTables(golden.users.repartition(3), golden.posts.repartition(5),
                          golden.comments.union(golden.comments).repartition(2), golden.badges.repartition(4))
    assert sorted(map(tuple, profile.collect()), key=str) == sorted(map(tuple, user_profile(shuffled, "2021-06-30").collect()), key=str)


def test_rates_tie_rounding(spark):
    # 23 comments over 40 months: 0.575 rounds half up to 0.58; 5 comments in 2 months: 2.5 rounds to 3.
    rows = [_comment(100 + i, "2018-01-10 00:00:00", 7) for i in range(22)]
    rows += [_comment(200, "2021-04-10 00:00:00", 7)]
    rows += [_comment(300 + i, "2021-01-05 00:00:00", 8) for i in range(3)]
    rows += [_comment(400 + i, "2021-02-05 00:00:00", 8) for i in range(2)]
    got = {r.user_id: (r.AverageComment_OverPeriod, r.AverageValue_OverActiveMonths)
           for r in comment_features(spark.createDataFrame(rows, COMMENTS)).collect()}
    assert got[7][0] == 0.58
    assert got[8][1] == 3
