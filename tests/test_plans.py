"""Verify the physical plan properties that affect performance on a large cluster."""

import re

import pytest

from tidyvault import operators
from tidyvault.operators.ordered import number_stored_rows
from tidyvault.operators.row_changes import apply_changes, compute_row_changes
from tidyvault.plans.backups.queries import customer_state
from tidyvault.plans.staging.standardize import BIRTH_DATE_FORMATS
from tidyvault.registry import all_queries
from tidyvault.sources.scratch import materialize


@pytest.fixture(scope="module")
def large_cluster(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def plan_of(large_cluster, sample_data, explain):
    return lambda name: explain(all_queries()[name](large_cluster, sample_data))


def get_shuffle_keys(plan):
    """Return the first partitioning column of each shuffle that has one."""
    return re.findall(
        r"Arguments: (?:(?:hash|range)partitioning|\w+passthrough\(\w+)\((\w+)", plan
    )


@pytest.mark.parametrize(
    "name, keys",
    [
        ("stage_customers", []),
        ("invalid_field_counts", []),
        ("repairable_rejects", ["raw_id", "email", "raw_id"]),
        ("accepted_records", ["email"]),
        ("reject_reason_distribution", ["email"]),
        ("layer_summary", ["email"]),
        ("merge_duplicate_customers", ["email"]),
        ("unknown_customers", ["email", "email"]),
        ("validate_customers", ["raw_id", "_key", "raw_id"]),
        ("backup_run_log", ["log_id"]),
    ],
)
def test_queries_have_no_unnecessary_shuffles(plan_of, name, keys):
    assert get_shuffle_keys(plan_of(name)) == keys


@pytest.mark.parametrize(
    "name",
    [
        "clean_listing",
        "etl_run_history",
        "customer_contact_history",
        "backup_failure_streaks",
        "overlapping_backups",
        "differential_bases",
        "raw_backup_lag",
    ],
)
def test_ordered_queries_shuffle_once_and_partition_windows_by_slice(plan_of, name):
    plan = plan_of(name)
    assert get_shuffle_keys(plan).count("_slice") == 1
    assert set(re.findall(r"windowspecdefinition\((\w+)", plan)) == {
        "_slice",
        "_sequence",
    }
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|from_json", plan)


@pytest.mark.parametrize(
    "name", ["accepted_records", "unknown_customers", "daily_reject_trend"]
)
def test_dates_are_parsed_once_in_filtered_queries(plan_of, name):
    assert plan_of(name).count("gettimestamp") == len(BIRTH_DATE_FORMATS)


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<phone:string>" in plan_of("invalid_phone_count")
    assert "EqualTo(status,SUCCEEDED)" in plan_of("last_successful_backup")
    assert "EqualTo(database_name,customer_hub)" in plan_of("raw_backup_lag")


def test_restore_without_removals_scans_base_once(large_cluster, sample_data, explain):
    base_df, current_df = (
        customer_state(large_cluster, sample_data, n) for n in (1, 2)
    )
    changes_df = compute_row_changes(current_df.limit(0), current_df)
    assert (
        explain(apply_changes(base_df, changes_df, removals=0)).count(
            "EqualTo(state_no,1)"
        )
        == 1
    )


def test_large_differential_shuffles_only_changed_rows(
    large_cluster, sample_data, monkeypatch
):
    base_df, current_df = (
        materialize(customer_state(large_cluster, sample_data, n)) for n in (1, 3)
    )
    expected = sorted(compute_row_changes(base_df, current_df).collect(), key=repr)
    monkeypatch.setattr(operators.row_changes, "MIN_ROWS_TO_NARROW", 1)
    prefiltered_df = compute_row_changes(base_df, current_df)
    assert (
        prefiltered_df._jdf.queryExecution()
        .simpleString()
        .count("LeftSemi, BuildRight")
        == 2
    )
    assert sorted(prefiltered_df.collect(), key=repr) == expected


def test_number_stored_rows_shuffles_only_file_counts(large_cluster, explain):
    numbered_df = number_stored_rows(
        materialize(large_cluster.range(0, 1000, 1, 7)), "n", start=5
    )
    # Both shuffles exchange only one row count per file.
    assert get_shuffle_keys(explain(numbered_df)) == ["_file", "_all_files"]
    assert sorted(row.n for row in numbered_df.collect()) == list(range(5, 1005))


def test_only_duplicated_variants_are_joined_back_to_records(plan_of):
    assert len(get_shuffle_keys(plan_of("near_duplicate_customers"))) == 4
