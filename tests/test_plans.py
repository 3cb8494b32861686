"""Physical plans: filters reach the scan, columns are pruned, enrichment stays in the JVM."""

from tests.conftest import tables
from tests.jobs import job


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_label_filter_is_pushed_into_the_scan(spark):
    plan = _plan(job("banking_filter")(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,banking)]" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(job("content_gate")(spark, tables("sf0.001")))
    assert "ReadSchema: struct<msg_offset:bigint,value:binary>" in plan


def test_enrichment_and_triage_run_without_python_workers(spark):
    for name in ("summarize", "classify", "route_banking", "critical_triage", "watchlist_mentions"):
        plan = _plan(job(name)(spark, tables("sf0.001")))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan, (name, python_node)
