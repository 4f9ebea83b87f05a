import os
import threading
from types import SimpleNamespace

import pytest

from starwright.operators.components import connected_components
from starwright.runtime import filesystem
from starwright.runtime.parallel import run_concurrently
from starwright.runtime.scratch import Scratch, releasing_scratch, get_checkpoint_dir
from starwright.sources.jdbc import Database


def make_unconfigured_session(master):
    """Return a stub session with no checkpoint directory or JDBC URL configured."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_path(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    other_scratch = Scratch(spark, "kept")
    retained_df = other_scratch.materialize(spark.range(2))
    with Scratch(spark, "gone") as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        assert os.path.dirname(scratch.path) == checkpoint_dir
    assert not os.path.exists(scratch.path)
    assert retained_df.count() == 2


def test_releasing_scratch_deletes_only_dirs_created_in_scope(spark):
    existing_df = Scratch(spark, "earlier").materialize(spark.range(2))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_entries = set(os.listdir(checkpoint_dir))
    with releasing_scratch():
        edges = spark.range(5).selectExpr("id AS a", "id + 1 AS b")
        assert connected_components(edges, "a", "b").count() == 5
        assert set(os.listdir(checkpoint_dir)) > initial_entries
    assert (
        set(os.listdir(checkpoint_dir)) == initial_entries and existing_df.count() == 2
    )


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.ManagedFolder(spark, str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir_and_jdbc_url(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_unconfigured_session(master))
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.of_session(make_unconfigured_session(master))


def test_local_mode_falls_back_to_temp_checkpoint_dir():
    assert os.path.isdir(
        get_checkpoint_dir(make_unconfigured_session("local[2]")).removeprefix(
            "file://"
        )
    )


def test_actions_run_concurrently_and_inherit_job_group(spark):
    barrier = threading.Barrier(2, timeout=30)

    def action():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, action, action) == ["nightly", "nightly"]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_exception_propagates_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
