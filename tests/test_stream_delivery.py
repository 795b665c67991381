"""Bulk delivery of a change feed: lost connections, a stop halfway, and redelivered changes."""

from __future__ import annotations

import json

import pytest

from reelsync.session import new_run_folder
from reelsync.sources.catalog import SCHEMAS
from reelsync.streaming.delivery import Outbox, run_index_delivery
from reelsync.streaming.feed import one_attempt_per_batch
from tests.fixture import ts, write_catalogue

# Made up for the test: changes of a film, a person, a rejected film and a deleted one, the first delivered twice.
FIRST = [(1, "filmwork", "f2", ts(2021, 6, 17), ts(2021, 6, 17)), (2, "filmwork", "f8", ts(2021, 6, 17), ts(2021, 6, 17)),
         (3, "filmwork", "f4", ts(2021, 6, 18), ts(2021, 6, 18))]
SECOND = [FIRST[0], (4, "person", "p1", ts(2021, 6, 16), ts(2021, 6, 19)), (5, "filmwork", "f2", ts(2021, 6, 19), ts(2021, 6, 19)),
          (6, "person", "p9", ts(2021, 6, 19), ts(2021, 6, 19)), (7, "other", "f3", ts(2021, 6, 19), ts(2021, 6, 19))]


def service(folder):
    """A service that keeps what it gets in ``folder``: it loses its first connection, and is down while ``folder/state`` says so."""
    def make():
        def send(actions: list[str]) -> list[int]:
            if (folder / "state").read_text() == "down":
                raise RuntimeError("the service is down")
            if not (folder / "lost").exists():
                (folder / "lost").touch()
                raise ConnectionError("connection lost")
            with open(folder / "got", "a", encoding="utf-8") as file:
                file.writelines(f"{action}\n" for action in actions)
            return [200] * len(actions)
        return send
    return make


def test_stop_and_restart(spark, tmp_path):
    root, run = write_catalogue(spark), new_run_folder(spark, "test_delivery")
    outbox = Outbox(spark, f"{run}/outbox")

    def arrive(rows, number: int) -> None:
        spark.createDataFrame(rows, SCHEMAS["content_changes"]).coalesce(1).write.parquet(f"{run}/feed/part={number}")

    def go_on() -> None:
        run_index_delivery(spark, root, f"{run}/feed/*", outbox, f"{run}/checkpoint", transport=service(tmp_path), parallelism=1, sleep=lambda s: None)

    (tmp_path / "state").write_text("up")
    arrive(FIRST, 1)
    go_on()
    assert {row["id"]: row["action"] for row in outbox.delivered().collect()} == {"f2": "index", "f8": "delete"}
    arrive(SECOND, 2)
    (tmp_path / "state").write_text("down")
    with pytest.raises(Exception, match="the service is down"):
        go_on()
    assert outbox.delivered().count() == 2
    (tmp_path / "state").write_text("up")
    go_on()
    rows = {row["id"]: row for row in outbox.delivered().collect()}
    assert {film: row["action"] for film, row in rows.items()} == {"f1": "index", "f2": "index", "f6": "index", "f8": "delete"}
    assert rows["f1"]["director"] == ["Sam Reed"] and rows["f8"]["title"] is None
    assert outbox.delivered().count() == 4 and sorted(row["delivered"] for row in outbox.commits().collect()) == [2, 3]
    assert {row["id"] for row in outbox.quarantine.all().collect()} == {"f4"}
    lines = [json.loads(line) for line in (tmp_path / "got").read_text(encoding="utf-8").splitlines()]
    assert [line["delete"]["_id"] for line in lines if "delete" in line] == ["f8"]
    assert sorted(line["index"]["_id"] for line in lines if "index" in line) == ["f1", "f2", "f2", "f6"]


def test_batches_are_not_read_by_one_task(spark):
    """The rows of a batch share its name, so they must stay where they are when the newest attempts are picked."""
    landed = spark.createDataFrame([(i, "000000000000-a") for i in range(10)], "id long, batch string")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = one_attempt_per_batch(landed)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
