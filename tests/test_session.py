"""Session defaults, scratch space and parallel job execution."""

import time
from types import SimpleNamespace

import pytest

from trastienda import session


def test_defaults_apply_only_to_unset_config_keys(spark, settings):
    configured_key, unset_key, *_ = session.RUNTIME_DEFAULTS
    settings({configured_key: "false"})
    spark.conf.unset(unset_key)
    session.prepare(spark)
    assert spark.conf.get(configured_key) == "false"
    assert spark.conf.get(unset_key) == session.RUNTIME_DEFAULTS[unset_key]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "stage"
        )


def test_run_in_parallel_waits_for_other_jobs_before_raising(spark):
    completed = []

    def slow_job() -> None:
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(spark, lambda: 1 / 0, slow_job)
    assert completed == ["slow"]
