"""Tests for a full refresh after a prior load and an interrupted run, and for the CLI."""

import pytest

from churnmart import TableStore, cli
from churnmart.plans.refresh import NULL_PROFILE_TABLE
from churnmart.queries.warehouse import warehouse_full_refresh
from churnmart.sources.entities import ENTITIES
from tests.comparison import assert_same_rows, index_by_key, run_reference_sql
from tests.faults import stopped_before_publishing
from tests.tables import write_tables

YEAR_END_ARGS = ["--as-of", "2025-12-31", "--loaded-at", "2026-01-15 02:00:00"]


@pytest.fixture(scope="module")
def loaded_dir(awkward_dir, tmp_path_factory):
    """Write the raw tables expected from loading the source data."""
    raw_tables = {
        entity.raw_table: run_reference_sql(f"load_{entity.name}", awkward_dir)
        for entity in ENTITIES
    }
    return write_tables(tmp_path_factory.mktemp("loaded"), **raw_tables)


@pytest.fixture(scope="module")
def refreshed(spark, small_dir, awkward_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    prior_calendar_args = [
        "--calendar-start",
        "2022-11-01",
        "--calendar-end",
        "2023-01-31",
    ]
    cli.main(["refresh", small_dir, root, *prior_calendar_args])
    with stopped_before_publishing("dim_feature"):
        warehouse_full_refresh(spark, awkward_dir, output=root)
    report_df = warehouse_full_refresh(spark, awkward_dir, output=root)
    return TableStore(spark, root), index_by_key(report_df, "object_name")


def test_refresh_stores_null_profile(refreshed, awkward_dir):
    store, _ = refreshed
    assert_same_rows(
        store.read(NULL_PROFILE_TABLE),
        run_reference_sql("staging_null_profile", awkward_dir),
    )


def test_cli_runs_reports_and_sql_against_warehouse(
    spark, refreshed, loaded_dir, tmp_path
):
    store, _ = refreshed
    risk_sql = "SELECT account_id, risk_score, risk_level FROM customer_360_account"
    commands = {
        "churn_kpis": ["query", "churn_kpis", store.root],
        "raw_row_counts": ["query", "raw_row_counts", store.root],
        "account_risk": [
            "sql",
            store.root,
            f"{risk_sql} JOIN dim_account USING (account_id)",
        ],
    }
    for name, command in commands.items():
        cli.main([*command, *YEAR_END_ARGS, "--save", str(tmp_path / name)])
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)),
            run_reference_sql(name, loaded_dir),
        )


def test_merging_already_loaded_data_is_noop(spark, refreshed, awkward_dir, tmp_path):
    store, _ = refreshed
    output_path = str(tmp_path / "counts")
    cli.main(["merge", awkward_dir, store.root, *YEAR_END_ARGS, "--save", output_path])
    counts = spark.read.parquet(output_path).collect()
    assert [(row.inserted_rows, row.updated_rows) for row in counts] == [(0, 0)] * 5


def test_cli_lists_queries_with_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("churn_kpis") and "churn rate" in line for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_compaction_preserves_rows_and_lists_unused_folders(spark, store, capsys):
    for _ in range(2):
        store.append("numbers", spark.range(5))
    cli.main(["compact", store.root, "numbers"])
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert store.read("numbers").count() == 10


def test_cli_exits_with_error_message_on_invalid_input(store, awkward_dir, capsys):
    error_cases = {
        "holds no raw_accounts": ["merge", awkward_dir, store.root],
        "primary_key(account_id)": ["refresh", awkward_dir, store.root, "--strict"],
        "whole months": [
            "query",
            "churn_kpis",
            awkward_dir,
            "--calendar-end",
            "2025-12-30",
        ],
    }
    for expected_message, command in error_cases.items():
        with pytest.raises(SystemExit) as exc_info:
            cli.main(command)
        assert exc_info.value.code != 0 and expected_message in capsys.readouterr().err
    assert store.tables() == []
