"""Closed accounts leave stored tables, and a stopped run loses nobody else's rows."""

import datetime as dt

import pytest

from propensio.plans import erasure
from propensio.sources.tables import write_partitions
from propensio.spec import PLACEHOLDER_UUID

DAYS = [dt.date(2026, 10, d) for d in (1, 2, 3)]
ROWS = [
    ("gone", 1, DAYS[0]), (" GONE ", 2, DAYS[0]), ("kept", 3, DAYS[0]), ("kept", 3, DAYS[0]), (None, 4, DAYS[0]),
    ("Gone", 5, DAYS[1]), (PLACEHOLDER_UUID, 6, DAYS[2]), ("back", 7, DAYS[2]),
]


def _users(spark):
    rows = [
        ("Gone", 1, "closed"), ("gone ", 1, " CLOSED"), ("gone", 0, "active"), ("back", 1, "closed"), ("BACK", 1, "active"),
        ("kept", 0, "closed"), (PLACEHOLDER_UUID, 1, "closed"), (None, 1, "closed"), ("unsure", 1, "closed"), ("unsure", 1, None),
    ]
    return spark.createDataFrame(rows, "uuid string, current_ind int, status string")


def _stored(spark, scratch):
    target = f"{scratch}/table"
    write_partitions(spark.createDataFrame(ROWS, "user_uuid string, n int, ds date"), target, "ds")
    return target


def _left(spark, target):
    return sorted(r["n"] for r in spark.read.parquet(target).collect())


def test_closed_accounts_by_any_spelling(spark):
    assert [r["closed_id"] for r in erasure.closed_accounts(_users(spark)).collect()] == ["gone"]


def test_rows_leave_and_a_second_run_finds_none(spark, scratch):
    target, closed = _stored(spark, scratch), erasure.closed_accounts(_users(spark))
    counts = [{tuple(r) for r in erasure.erase_users(spark, {"t": target}, closed, f"{scratch}/journal").collect()} for _ in range(2)]
    assert counts[0] == {("t", DAYS[0], 2, 3), ("t", DAYS[1], 1, 0), ("t", DAYS[2], 0, 2)}
    assert counts[1] == {("t", DAYS[0], 0, 3), ("t", DAYS[2], 0, 2)}
    assert _left(spark, target) == [3, 3, 4, 6, 7]


def test_a_stopped_run_is_finished_by_the_next(spark, scratch, monkeypatch):
    target, closed = _stored(spark, scratch), erasure.closed_accounts(_users(spark))

    def stop_halfway(rows, path, by):
        # the day's old files are gone and the new ones not yet there
        spark.createDataFrame([], "user_uuid string, n int").write.mode("overwrite").parquet(f"{path}/ds={DAYS[0]}")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(erasure, "write_partitions", stop_halfway)
        erasure.erase_users(spark, {"t": target}, closed, f"{scratch}/journal")
    assert 3 not in _left(spark, target)
    with pytest.warns(UserWarning, match="finished a stopped erasure"):
        erasure.erase_users(spark, {"t": target}, closed, f"{scratch}/journal")
    assert _left(spark, target) == [3, 3, 4, 6, 7]


def test_rows_are_put_back_without_a_shuffle(spark, scratch, monkeypatch):
    target, closed = _stored(spark, scratch), erasure.closed_accounts(_users(spark)).localCheckpoint()
    hints, hint = [], type(closed).hint
    monkeypatch.setattr(type(closed), "hint", lambda rows, name, *by: hints.append(name) or hint(rows, name, *by))
    erasure.erase_users(spark, {"t": target}, closed, f"{scratch}/journal")
    assert "rebalance" not in hints and _left(spark, target) == [3, 3, 4, 6, 7]
