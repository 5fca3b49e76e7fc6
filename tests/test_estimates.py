"""Tests that sketches, samples and models stay within tolerance of exact results or a simple baseline."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from rackledger.defaults import TRAINING_CUTOFF
from rackledger.models.backup_durations import backup_duration_model
from rackledger.models.backup_failures import backup_failure_model
from rackledger.models.machines import UTILIZATION_RATIOS, assign_profiles
from rackledger.models.ownership import vm_app_suggestions
from rackledger.session import create_small_dataframe
from rackledger.sinks.warehouse import Warehouse
from tests.brute_force import ExpectedResults, application
from tests.comparing import assert_same_rows, records, to_sorted_tuples
from tests.landing_builder import NAS_HEADER


@pytest.fixture(scope="module", params=["odd_estate", "sample"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(source) -> ExpectedResults:
    return ExpectedResults(source)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(scores) - num_positives)
    )


def test_failure_risk_does_not_leak_data_from_after_job_start(spark, landing):
    start = datetime(2025, 3, 5, 12)
    for job_id in range(60):
        status = "failed" if job_id % 2 else "success"
        landing.job(
            job_id,
            status,
            client_name=status,
            started_at=TRAINING_CUTOFF - timedelta(job_id // 2 + 1),
        )
    for job_id, status in [(100, "success"), (200, "failed")]:
        shared_fields = {"client_name": f"c{job_id}", "server_name": f"s{job_id}"}
        landing.job(
            job_id,
            status,
            started_at=start,
            finished_at=start - timedelta(2),
            **shared_fields,
        )
        landing.job(
            job_id + 1,
            status,
            started_at=start - timedelta(1),
            finished_at=start + timedelta(hours=1),
            **shared_fields,
        )
    risks = {
        job_id: risk
        for job_id, _, risk in to_sorted_tuples(
            backup_failure_model(spark, landing.write())
        )
    }
    assert risks[100] == risks[200]


@pytest.mark.parametrize("model", [backup_failure_model, backup_duration_model])
def test_model_scores_jobs_without_training_data(spark, landing, model):
    landing.job(1, client_name=None, finished_at=datetime(2025, 3, 9, 13))
    ((_, _, prediction),) = to_sorted_tuples(model(spark, landing.write()))
    assert prediction > 0


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_assigns_one_profile_per_distinct_point_up_to_k(spark, distinct):
    points = [(0.0, 0.5, 0.5)] * 200 + [(0.1**i, 0.5, 0.5) for i in range(distinct - 1)]
    machines_df = create_small_dataframe(
        spark, points, ", ".join(f"{name} double" for name in UTILIZATION_RATIOS)
    )
    assert sorted(
        row[-1]
        for row in set(to_sorted_tuples(assign_profiles(machines_df, 5, seed=0)))
    ) == list(range(distinct))


def test_app_suggestions_meet_accuracy_threshold_on_tagged_vms(spark, sample, target):
    suggestions_df = vm_app_suggestions(spark, sample, target)
    untagged_vms = [
        (vm["resource_id"],)
        for vm in ExpectedResults(sample).current_vms()
        if not application(vm["app_id"])
    ]
    assert_same_rows(suggestions_df.select("resource_id"), untagged_vms)
    (metrics,) = records(
        Warehouse(spark, target).table("vm_app_suggestions_quality").read()
    )
    assert (
        metrics["accuracy"] > 0.7 and metrics["suggested"] > 0.7 * metrics["tagged_vms"]
    )


def test_each_evidence_type_produces_a_suggestion(spark, landing):
    tag_key = "summary|customTag:AppID|customTagValue"
    folder_key = "summary|folder"
    host_key = "summary|parentHost"
    machines = {
        "tagged": {tag_key: " app-1", folder_key: "billing", host_key: "hv1"},
        "folder": {folder_key: "billing"},
        "host": {host_key: "HV1.corp.example", tag_key: " "},
        "database": {"config|name": "db1"},
        "share": {"config|name": "web1"},
        "nothing": {},
    }
    landing.listing("VirtualMachine", list(machines))
    for resource_id, properties in machines.items():
        landing.properties(resource_id, properties)
    landing.view(
        "view_database_assets",
        [{"Host_Name": "DB1", "App_ID": "APP-2"}, {"App_ID": "APP-9"}],
    )
    landing.export("nas", NAS_HEADER + "/a,,,,,APP-3,other web1")
    assert to_sorted_tuples(
        vm_app_suggestions(spark, landing.write()).select(
            "resource_id", "suggested_app", "evidence"
        )
    ) == [
        ("database", "APP-2", "database"),
        ("folder", "APP-1", "folder"),
        ("host", "APP-1", "host"),
        ("nothing", None, None),
        ("share", "APP-3", "share"),
    ]
