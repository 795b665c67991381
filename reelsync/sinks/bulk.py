"""Bulk delivery of index actions, to a folder or to a live search service.

:func:`write_batches` lets Spark write the actions as text files of many batches each, so
the folder may be in any store the cluster reaches; another process ships them onward.

:func:`deliver` sends batches from the executors (``parallelism`` caps how many tasks
talk to the service at once).  Lost connections and actions the service is too busy
for are tried again within a time budget.  Actions it refuses for good are handed back in
the report.  Any other error fails the task, and Spark's task retry sends the partition
again, which is harmless: every action indexes a whole document by id.

The transport is injected: a picklable factory returning ``send(actions) -> statuses``,
one HTTP status for each action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelsync.retry import keep_trying

BATCH_SIZE = 100
# Batches in one file, so that the number of files stays far below that of documents.
FILE_BATCHES = 1000
# HTTP statuses of a service that is overloaded or restarting.
BUSY = (429, 502, 503, 504)

REPORT_DDL = ("partition_id int, batch long, actions long, delivered long, attempts long, "
              "refused array<struct<action: string, status: int>>")


def http_transport(url: str, timeout: float = 30.0):
    """Factory of a sender that POSTs NDJSON to ``<url>/_bulk`` and returns each action's status."""
    def make():
        import json
        import urllib.error
        import urllib.request

        def send(actions: list[str]) -> list[int]:
            request = urllib.request.Request(
                url.rstrip("/") + "/_bulk", data=("\n".join(actions) + "\n").encode("utf-8"),
                headers={"Content-Type": "application/x-ndjson"}, method="POST")
            try:
                with urllib.request.urlopen(request, timeout=timeout) as response:
                    items = json.loads(response.read().decode("utf-8"))["items"]
            except urllib.error.HTTPError as error:
                if error.code in BUSY:
                    return [error.code] * len(actions)
                raise RuntimeError(f"bulk request refused: HTTP {error.code}") from error
            except urllib.error.URLError as error:
                if isinstance(error.reason, (ConnectionError, TimeoutError)):
                    raise error.reason from error
                raise
            return [next(iter(item.values()))["status"] for item in items]
        return send
    return make


def write_lines(lines: DataFrame, folder: str, batch_size: int = BATCH_SIZE) -> None:
    """Write bulk lines to a new ``folder``, in files of whole batches."""
    lines.select("value").write.option("maxRecordsPerFile", batch_size * FILE_BATCHES).text(folder)


def write_batches(lines: DataFrame, folder: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Write bulk lines of whole documents to a new ``folder``; the report, a row for each batch, is read back from the files."""
    write_lines(lines, folder, batch_size)
    written = lines.sparkSession.read.option("lineSep", "\n").text(folder)
    held = F.floor(F.count(F.lit(1)) / 2).cast("long")  # an action's metadata and its source
    files = written.groupBy(F.input_file_name().alias("file")).agg(held.alias("held"))
    starts = files.select("held", F.explode(F.sequence(F.lit(0).cast("long"), F.col("held") - 1, F.lit(batch_size).cast("long"))).alias("start"))
    return (starts.select(F.least(F.lit(batch_size).cast("long"), F.col("held") - F.col("start")).alias("actions"))
            .select("actions", F.col("actions").alias("delivered"), F.lit(1).cast("long").alias("attempts")))


def deliver(lines: DataFrame, transport, batch_size: int = BATCH_SIZE, parallelism: int | None = None,
            seconds: float = 300.0, sleep=None) -> DataFrame:
    """Send bulk lines (``value``: action and source line of one document) in batches.

    Returns one report row per batch: partition, batch number, actions, delivered, attempts and
    the refused actions.  A batch is given up, failing its task, after ``seconds``.
    """
    source = lines.select("value")
    if parallelism:
        source = source.repartition(parallelism)
    source = source.withColumn("partition_id", F.spark_partition_id())

    def run(frames):
        import time
        import pandas as pd

        send = transport()

        def report(partition: int, number: int, actions: list[str]) -> pd.DataFrame:
            refused, waiting = [], actions

            def attempt() -> None:
                nonlocal waiting
                answered = list(zip(waiting, send(waiting), strict=True))
                refused.extend({"action": a, "status": s} for a, s in answered if s >= 300 and s not in BUSY)
                waiting = [a for a, s in answered if s in BUSY]
                if waiting:
                    raise ConnectionError(f"the service was too busy for {len(waiting)} actions")

            _, attempts = keep_trying(attempt, seconds, sleep=sleep or time.sleep)
            row = (partition, number, len(actions), len(actions) - len(refused), attempts, refused)
            return pd.DataFrame([row], columns=["partition_id", "batch", "actions", "delivered", "attempts", "refused"])

        pending, partition, number = [], 0, 0
        for frame in frames:
            for partition, value in zip(frame["partition_id"], frame["value"]):
                pending.append(value)
                if len(pending) == batch_size:
                    number += 1
                    yield report(partition, number, pending)
                    pending = []
        if pending:
            yield report(partition, number + 1, pending)

    return source.mapInPandas(run, REPORT_DDL)


def refused_actions(report: DataFrame) -> DataFrame:
    """``action, status`` of every action that the service refused for good."""
    return report.select(F.explode("refused").alias("r")).select("r.*")


def summary(report: DataFrame) -> DataFrame:
    """``batches, actions, delivered, failed, attempts`` over a delivery report."""
    return report.agg(F.count(F.lit(1)).alias("batches"), F.sum("actions").alias("actions"),
                      F.sum("delivered").alias("delivered"),
                      (F.sum("actions") - F.sum("delivered")).alias("failed"),
                      F.sum("attempts").alias("attempts"))
