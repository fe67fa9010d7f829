"""Plan shape: batch jobs stay in the JVM and never funnel fact rows through one task."""

from __future__ import annotations

import pytest

from partledger.plans import jobs
from partledger.plans.warehouse import Inputs, WarehouseLoad

BATCH_JOBS = ["conform_order_events", "order_status_timeline", "latest_status", "backward_transitions",
              "daily_open_backlog", "order_conflicts", "ingest_order_messages", "audit_coverage",
              "status_transition_counts", "build_batch_orders"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_cartesian_product(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plan holds {node}"


def _single_partition_inputs(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_fold_and_timeline_have_no_single_partition_exchange(spark, small_dir):
    for df in (jobs.order_status_timeline(spark, small_dir), jobs.latest_status(spark, small_dir)):
        assert "SinglePartition" not in _plan(df)
    # The fold reads the user dimension, whose new keys are numbered from per-partition
    # counts: one row per partition is the only thing gathered into one task.
    load = WarehouseLoad(Inputs.from_folder(spark, small_dir))
    for fed in _single_partition_inputs(_plan(load.folded)):
        assert "keys=[_pid" in fed


def test_status_log_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(jobs.nil_uuid_profile(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_uuid), EqualTo(order_uuid," in plan
    assert "ReadSchema: struct<order_uuid:string,manufacturer_id:bigint,part_no:bigint,serial_no:bigint," in plan


@pytest.mark.parametrize("job", [jobs.status_as_of, jobs.status_transition_counts, jobs.status_dwell_times])
def test_histories_do_not_parse_messages_again(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "payload" not in plan
