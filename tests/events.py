"""Capture executed plans and shuffle metrics for part of a test from the Spark event log."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

_SQL_EVENT_PREFIX = "org.apache.spark.sql.execution.ui.SparkListener"
_TIMEOUT_MS = 300_000
_IGNORED_EVENTS = ("JobStart", "StageSubmitted", "StageCompleted", "TaskStart")

SETTINGS = {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.includeTaskMetricsAccumulators": "false",
    "spark.eventLog.excludedPatterns": ",".join(
        [
            *(f"SparkListener{name}" for name in _IGNORED_EVENTS),
            f"{_SQL_EVENT_PREFIX}SQLAdaptiveExecutionUpdate",
        ]
    ),
}


@dataclass
class ExecutionSummary:
    """Plan node names and the shuffle records read by each task, grouped by stage."""

    nodes: set[str] = field(default_factory=set)
    shuffle_reads: dict[int, list[int]] = field(
        default_factory=lambda: defaultdict(list)
    )


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionSummary]:
    """Yield an execution summary that is populated when the block exits."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
    wait_for_events = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    wait_for_events(_TIMEOUT_MS)
    start_offset = log_path.stat().st_size
    summary = ExecutionSummary()
    yield summary
    wait_for_events(_TIMEOUT_MS)
    with log_path.open("rb") as log:
        log.seek(start_offset)
        lines = [
            line
            for line in log
            if line.startswith(b'{"Event"') and line.endswith(b"\n")
        ]
    for event in map(json.loads, lines):
        if "sparkPlanInfo" in event:
            summary.nodes.update(_node_names(event["sparkPlanInfo"]))
        if "Task Metrics" in event:
            records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            summary.shuffle_reads[event["Stage ID"]].append(records_read)


def _node_names(plan: dict) -> Iterator[str]:
    yield plan["nodeName"]
    for child in plan["children"]:
        yield from _node_names(child)
