"""Plan shape of the scorers: no Python in the plan, one scan and one shuffle of activity."""

from __future__ import annotations

from refillwise.operators.scores import patient_matrix
from refillwise.sources import tables as tb


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matrix_plan_is_jvm_only_and_reads_activity_once(spark, small_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(patient_matrix(tb.patients(spark, small_root), tb.activity(spark, small_root)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("activity_log") == 1
    # activity: one shuffle for its aggregate; patients: one for the join.
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "PushedFilters: [IsNotNull(patient_id)]" in plan
