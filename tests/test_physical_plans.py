"""Test physical plan properties that only affect performance at scale."""

from __future__ import annotations

import re

import pytest

from ratebreaker.plans import (
    audits,
    stages,
    traffic_reports,
    trip_reports,
    tuning_reports,
)
from ratebreaker.session import session_settings

FULL_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxMetadataStringLength": "999",
}


@pytest.fixture
def explain(spark, tiny_dir, capsys):
    def get_physical_plan(plan):
        with session_settings(spark, FULL_PLAN_CONF):
            plan(spark, tiny_dir).explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_both_breakers_share_one_column_pruned_scan_and_one_shuffle(explain):
    plan = explain(stages.circuit_breaker)
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<fetched_at:timestamp,payload:string>"
    ]
    assert plan.count("Exchange") == 1


def test_decoding_and_partial_aggregation_share_one_codegen_stage(explain):
    plan = explain(stages.circuit_breaker)
    _, *before_shuffle = plan.partition("Exchange")[2].strip().splitlines()
    assert "partial_count" in before_shuffle[0]
    assert all("*(1) " in node for node in before_shuffle[:-1])


def test_token_filter_does_not_reparse_payload(explain):
    assert explain(trip_reports.trip_episodes).count("get_json_object") == 1


def test_latest_window_predicate_is_pushed_down(explain):
    assert "GreaterThanOrEqual(fetched_at" in explain(stages.current_global_window)


def test_top_devices_limit_is_applied_before_shuffle(explain):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial", explain(trip_reports.overload_top_devices)
    )


def test_metadata_reports_prune_payload_column(explain):
    assert "payload" not in explain(traffic_reports.shard_lag_and_skew)
    assert "payload" not in explain(traffic_reports.approx_lag_quantiles)


@pytest.mark.parametrize(
    "report",
    [
        audits.breaker_transitions,
        audits.gate_decisions,
        audits.rejected_writes,
        traffic_reports.traffic_rollup,
        trip_reports.backlog_false_trips,
        trip_reports.boundary_bursts,
        trip_reports.overload_top_devices,
        trip_reports.retry_loops,
        tuning_reports.settings_backtest,
        tuning_reports.threshold_calibration,
    ],
)
def test_reports_avoid_payload_rescans_cross_joins_and_python_udfs(explain, report):
    plan = explain(report)
    assert len(re.findall(r"ReadSchema: \S*payload", plan)) <= 1
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)
