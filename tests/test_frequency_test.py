"""Users join the test of mail frequencies once, in groups that stay balanced."""

import datetime as dt
from collections import Counter

import pytest

from propensio.plans import frequency_test as ft
from propensio.sources.tables import EmptyPartitionError
from propensio.spec import PLACEHOLDER_UUID

DAY = dt.date(2026, 10, 29)


def _scores(spark, users, day=DAY):
    rows = [(f"u{u}", day, d) for u in users for d in {u * 7 % 10, u % 3}]
    return spark.createDataFrame([*rows, (PLACEHOLDER_UUID, day, 9), (None, day, 1)], "user_uuid string, ds date, prob_decile long")


def _members(spark, target):
    return {r["user_uuid"]: tuple(r)[1:] for r in ft.read_or_empty(spark, target, ft.MEMBER_SCHEMA).select("user_uuid", "joined_on", "prob_decile", "test_group").collect()}


def _balanced(members, groups):
    sizes = Counter((decile, group) for _, decile, group in members.values())
    return all(max(held) - min(held) <= 1 for d in range(10) for held in [[sizes[d, g] for g in range(groups)]])


@pytest.mark.parametrize("groups", [1, 3, 4])
def test_groups_stay_balanced_and_nobody_moves(spark, scratch, monkeypatch, groups):
    monkeypatch.setattr(ft, "PIECE_ROWS", 40)
    target = f"{scratch}/test"
    before = {}
    for i, users in enumerate([range(0, 101), range(50, 333), range(5, 12)]):
        joined = ft.join_test(_scores(spark, users, DAY + dt.timedelta(days=i)), target, groups)
        now = _members(spark, target)
        assert joined == len(now) - len(before) and before.items() <= now.items()
        assert _balanced(now, groups)
        before = now
    assert set(before) == {f"u{u}" for u in range(333)}
    assert all(decile == max(int(u[1:]) * 7 % 10, int(u[1:]) % 3) for u, (_, decile, _) in before.items())
    assert ft.join_test(_scores(spark, range(0, 101)), target, groups) == 0
    assert ft.join_test(_scores(spark, range(0, 120)), f"{scratch}/again", groups) == 120
    # late users of the first day join it without moving anyone
    ft.join_test(_scores(spark, range(320, 345)), target, groups)
    late = _members(spark, target)
    assert before.items() <= late.items() and len(late) == 345 and _balanced(late, groups)


def test_the_same_days_give_the_same_groups(spark, scratch):
    for name in ("a", "b"):
        for users, day in ((range(60), 0), (range(30, 100), 1)):
            ft.join_test(_scores(spark, users, DAY + dt.timedelta(days=day)).repartition(5 if name == "a" else 2), f"{scratch}/{name}")
    assert _members(spark, f"{scratch}/a") == _members(spark, f"{scratch}/b")


def test_refused_days_change_nothing(spark, scratch):
    target = f"{scratch}/test"
    ft.join_test(_scores(spark, range(50)), target)
    before = _members(spark, target)
    with pytest.raises(EmptyPartitionError):
        ft.join_test(_scores(spark, []).limit(0), target)
    with pytest.raises(ValueError, match="one scoring day"):
        ft.join_test(_scores(spark, [1]).unionByName(_scores(spark, [2], DAY + dt.timedelta(days=1))), target)
    with pytest.raises(ValueError, match="not begun with 5 groups"):
        ft.join_test(_scores(spark, range(70)), target, groups=5)
    assert _members(spark, target) == before


def test_members_are_the_scored_users_of_both_days(spark, sf0001):
    members = ft.assign_frequency_test(spark, sf0001).collect()
    assert len({r["user_uuid"] for r in members}) == len(members) > 0
    assert {r["joined_on"] for r in members} <= {DAY, DAY + dt.timedelta(days=1)}
    assert _balanced({r["user_uuid"]: tuple(r)[1:] for r in members}, 3)
