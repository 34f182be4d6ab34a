"""Helpers for running jobs and inspecting their physical plans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from threading import Lock
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from tillroll.operators.groups import HOT_ROWS_SETTING

# Exercise the large-scale code paths on small data: split hot keys and disable auto-broadcast joins.
LARGE_SCALE_CONF = {HOT_ROWS_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"}

# Disallowed in every plan: Cartesian and nested loop joins, row-at-a-time Python UDFs, and
# single-partition sorts, which is how Spark executes an unpartitioned window.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
)
_stdout_lock = Lock()


def run_concurrently(func, job_names):
    """Call ``func`` for each job name concurrently, since one small job leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(func, name) for name in job_names}


def get_downstream_operators(plan: str, source: str) -> list[list[str]]:
    """Return the operator path from each scan of ``source`` to the plan root, scan first."""
    lines, operator_paths = plan.splitlines(), []
    for scan_index in (
        i for i, line in enumerate(lines) if "FileScan" in line and source in line
    ):
        operators, depth = [], len(lines[scan_index])
        for line in reversed(lines[: scan_index + 1]):
            if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
                operators.append(line[indent:].split()[0])
                depth = indent
        operator_paths.append(operators)
    return operator_paths


def get_physical_plan(df: DataFrame) -> str:
    with _stdout_lock, redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_scalable(plan: str) -> None:
    assert not _UNSCALABLE_PLAN_PATTERN.search(plan), plan


@contextmanager
def checked_writes() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write in the block and assert it is scalable."""
    plans = []
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **options):
        plan = get_physical_plan(writer._df)
        assert_scalable(plan)
        plans.append(plan)
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", check_and_write):
        yield plans
