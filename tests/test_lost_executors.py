"""Test that row numbers and running totals stay correct when shuffle output is recomputed."""

import threading

import pytest

from starwright.operators.numbering import number_rows
from starwright.operators.running import running_total
from starwright.runtime.scratch import Scratch
from tests.support.frames import collect_sorted_tuples

ROWS = 30_000
# Spark aborts a stage after four consecutive failed attempts.
EXECUTOR_LOSS_COUNT = 3


@pytest.fixture
def losses(spark, settings):
    """Simulate executor loss by discarding all shuffle output partway through a wide stage."""
    settings(
        {
            "spark.sql.shuffle.partitions": 96,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark.sparkContext.statusTracker()
    affected_stage_ids = set()
    stop_event = threading.Event()

    def inject_executor_loss():
        while len(affected_stage_ids) < EXECUTOR_LOSS_COUNT and not stop_event.wait(
            0.01
        ):
            for stage in map(
                tracker.getStageInfo,
                set(tracker.getActiveStageIds()) - affected_stage_ids,
            ):
                if stage and stage.numTasks >= 96 and stage.numCompletedTasks > 0:
                    affected_stage_ids.add(stage.stageId)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )

    injector_thread = threading.Thread(target=inject_executor_loss)
    injector_thread.start()
    yield affected_stage_ids
    stop_event.set()
    injector_thread.join()


@pytest.fixture
def rows(spark):
    """Return a DataFrame with a single hot key, where a third of the rows are identical."""
    range_df = spark.range(ROWS, numPartitions=12)
    return range_df.selectExpr(
        "'hot' AS who", "if(id % 3 = 0, 7, id) AS at", "1 AS step"
    )


def test_row_numbers_stay_consecutive_and_ordered(spark, rows, losses):
    with Scratch(spark, "test") as scratch:
        row_numbers, sort_keys = zip(
            *collect_sorted_tuples(number_rows(rows, "n", scratch, ["at"]), "n", "at")
        )
    assert losses
    assert list(row_numbers) == list(range(1, ROWS + 1))
    assert list(sort_keys) == sorted(
        7 if row_id % 3 == 0 else row_id for row_id in range(ROWS)
    )


def test_running_totals_count_every_row_once(rows, losses):
    totals = running_total(rows, "who", ["at"], "step", "total", chunk_width=10)
    assert [total for _, total in collect_sorted_tuples(totals, "at", "total")] == list(
        range(1, ROWS + 1)
    )
    assert losses
