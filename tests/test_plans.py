"""Physical plans: no nested-loop or Cartesian joins, no row-at-a-time Python, filters reach the scan."""

from __future__ import annotations

import pytest

from fleetlens import jobs

JOBS = ["fleet_activity_export", "session_report", "token_ledger", "peak_concurrent_sessions",
        "device_utilization_daily", "overlapping_sessions_audit", "double_booked_reservations",
        "unreserved_sessions", "orphan_references_audit", "monthly_activity_by_role", "user_last_activity_any",
        "weekly_activity_trend", "token_order_depletion", "billing_reconciliation_monthly", "idle_hours_corrections"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, banned


def test_session_scan_is_pruned_and_filtered(spark, sf0001):
    plan = jobs.monthly_active_users(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: ["):]
    # Spark cuts the list of filters after a number of characters.
    assert "EqualTo(event_type,HS_C" in pushed and "IsNotNull(status)" in pushed
    assert "event_data" not in plan and "cradle_id" not in plan
