"""Report streaming query progress at a fixed interval, whether the query is busy or idle."""

import json
import logging
import threading
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placetally.operators.counts import as_event_time
from placetally.sources.folders import Folder

_log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "reported_at TIMESTAMP, query_name STRING, query_id STRING, is_active BOOLEAN, status STRING,"
    " last_input_rows BIGINT, batches ARRAY<STRUCT<"
    "batch_id BIGINT, input_rows BIGINT, state_rows BIGINT, late_groups BIGINT, newest_stream_time STRING>>"
)
# Spark retains progress for only the last 100 batches, so fetch it well before it is evicted.
_POLL_SECONDS = 0.5
_BATCHES_PER_FETCH = 25


@contextmanager
def reporting(
    query: StreamingQuery, seconds: float, folder: Folder | None
) -> Iterator[None]:
    """Report query progress every ``seconds`` while the context is active, and once more on exit.

    Reports are logged, and written to ``folder`` if given. Reporting runs on the driver, so batches never block it.
    """
    reporter = _Reporter(query, folder)
    stop_event = threading.Event()

    def poll_progress() -> None:
        next_report_time = time.monotonic() + seconds
        while not stop_event.wait(
            min(next_report_time - time.monotonic(), _POLL_SECONDS)
        ):
            reporter.fetch(at_least=_BATCHES_PER_FETCH)
            if time.monotonic() >= next_report_time:
                next_report_time = time.monotonic() + seconds
                reporter.report()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(poll_progress)
        try:
            yield
        finally:
            stop_event.set()
            future.result()
            reporter.report()


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored progress reports. Each lists the non-empty ``batches`` since the previous report."""
    return spark.read.schema(_REPORT_SCHEMA).json(folder)


def batch_history(reports: DataFrame) -> DataFrame:
    """Return one row per reported batch, numbered from 1, with the running row total and maximum event time.

    Batches replayed after a failure are deduplicated. Numbering and totals restart with a new checkpoint.
    """
    cumulative_window = Window.partitionBy("query_id").orderBy("batch_id")
    batches = reports.select("query_id", F.inline("batches")).dropDuplicates(
        ["query_id", "batch_id"]
    )
    return batches.select(
        F.row_number().over(cumulative_window).alias("batch_no"),
        "input_rows",
        F.sum("input_rows").over(cumulative_window).alias("total_rows"),
        F.max(as_event_time(F.col("newest_stream_time").cast("timestamp")))
        .over(cumulative_window)
        .alias("newest_event_time"),
    )


class _Reporter:
    def __init__(self, query: StreamingQuery, folder: Folder | None):
        self._query, self._folder = query, folder
        self._is_heard = folder is not None or _log.isEnabledFor(logging.INFO)
        self._unreported: list[dict] = []
        self._last_fetched = -1
        if folder is not None:
            folder.create()

    def fetch(self, at_least: int = 1) -> None:
        """Buffer metrics for newly completed non-empty batches, once the batch ID has advanced by ``at_least``."""
        last_progress = self._query.lastProgress if self._is_heard else None
        if (
            last_progress is None
            or last_progress.batchId < self._last_fetched + at_least
        ):
            return
        for batch in self._query.recentProgress:
            if batch.batchId > self._last_fetched and batch.numInputRows > 0:
                self._last_fetched = batch.batchId
                self._unreported.append(
                    {
                        "batch_id": batch.batchId,
                        "input_rows": batch.numInputRows,
                        "state_rows": sum(
                            operator.numRowsTotal for operator in batch.stateOperators
                        ),
                        "late_groups": sum(
                            operator.numRowsDroppedByWatermark
                            for operator in batch.stateOperators
                        ),
                        "newest_stream_time": batch.eventTime.get("max"),
                    }
                )

    def report(self) -> None:
        if not self._is_heard:
            return
        self.fetch()
        query = self._query
        last_progress = self._query.lastProgress
        report = {
            "reported_at": datetime.now(timezone.utc).isoformat(),
            "query_name": query.name,
            "query_id": str(query.id),
            "is_active": query.isActive,
            "status": query.status["message"],
            "last_input_rows": (
                None if last_progress is None else last_progress.numInputRows
            ),
            "batches": self._unreported,
        }
        _log.info(
            "%s: %s; %d batches read %d rows and dropped %d late groups since the last report",
            query.name,
            report["status"],
            len(self._unreported),
            sum(batch["input_rows"] for batch in self._unreported),
            sum(batch["late_groups"] for batch in self._unreported),
        )
        if self._folder is not None:
            self._folder.put(f"report-{time.time_ns()}.json", json.dumps(report) + "\n")
        self._unreported = []
