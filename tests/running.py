"""Test helpers for injecting failures, simulating large inputs and inspecting job execution."""

import uuid
from collections.abc import Callable
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallywright.operators.joins import BROADCAST_LIMIT_SETTING
from tallywright.sources import files

# Disable broadcast joins and partition coalescing so small tables follow the same code paths as large ones.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def stopping_at_commit(number: int, after: bool = False):
    """Inject and expect a failure just before (or after) a job's nth commit, once its data files are written."""
    original_publish = files.publish_text
    commit_counter = count(1)

    def publish_or_fail(*args):
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_publish(*args)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(files, "publish_text", publish_or_fail)
        yield


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given SQL expressions (all columns by default) as tuples, sorted with nulls first."""
    selected_df = df.selectExpr(*columns or ["*"])
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def list_data_files(directory: str) -> set[str]:
    """Return the relative paths of all Parquet part files under a directory."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("part-*.parquet")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_max_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the maximum number of shuffle records written by any of its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return max(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )
