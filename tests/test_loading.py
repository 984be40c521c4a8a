"""Tests for staging imports and raw-layer loads. The malformed values are synthetic."""

import csv
from collections import Counter
from datetime import date, datetime

import pytest

from churnmart import Settings
from churnmart.operators.loading import cast_and_validate
from churnmart.plans import layout, refresh
from churnmart.queries import warehouse
from churnmart.sources.entities import ACCOUNTS, CHURN_EVENTS, ENTITIES, SUBSCRIPTIONS
from churnmart.sources.readers import read_raw_parquet, staged_catalog, staged_csv
from tests.comparison import index_by_key
from tests.tables import rows, write_tables

CSV_EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "  padded  ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\n",
    "#no comment",
    "null",
    "\\N",
    "\ufeffmark",
    "nul\0",
    "n\0ul",
    "解約 🙁",
]


def write_exports(
    export_dir, line_separator="\n", header=lambda entity: entity.columns
):
    """Write CSV exports with every edge-case value in every column, using a non-Spark writer."""
    for entity in ENTITIES:
        (export_dir / entity.name).mkdir(parents=True)
        with open(
            export_dir / entity.name / "export.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.writer(
                file, quoting=csv.QUOTE_NOTNULL, lineterminator=line_separator
            )
            writer.writerow(header(entity))
            writer.writerows(
                [value] * len(entity.columns) for value in CSV_EDGE_CASE_VALUES * 2
            )
    return str(export_dir)


@pytest.mark.parametrize("line_separator", ["\n", "\r\n"])
def test_csv_import_preserves_values(spark, store, tmp_path, line_separator):
    export_dir = write_exports(tmp_path / "exports", line_separator)
    refresh.import_staging(staged_csv(spark, export_dir, line_separator), store)
    for entity in ENTITIES:
        imported_counts = Counter(
            map(tuple, store.read(entity.staging_table).collect())
        )
        assert imported_counts == {
            (value,) * len(entity.columns): 2 for value in CSV_EDGE_CASE_VALUES
        }


def test_csv_import_reports_control_totals(spark, tmp_path):
    report = warehouse.import_csv_exports(spark, write_exports(tmp_path)).collect()
    char_count = 2 * sum(len(value or "") for value in CSV_EDGE_CASE_VALUES)
    assert [row[2:] for row in report] == [
        (2 * len(CSV_EDGE_CASE_VALUES), 2, 2, char_count)
    ] * 50


@pytest.mark.parametrize(
    "change",
    [
        lambda columns: columns[::-1],
        lambda columns: columns[:-1],
        lambda columns: [*columns, "x"],
        lambda columns: ["id", *columns[1:]],
        lambda columns: [columns[0].upper(), *columns[1:]],
    ],
)
def test_header_mismatch_aborts_entire_import(spark, store, tmp_path, change):
    def build_header(entity):
        return change(entity.columns) if entity is CHURN_EVENTS else entity.columns

    export_dir = write_exports(tmp_path / "exports", header=build_header)
    with pytest.raises(Exception, match="(?i)header"):
        refresh.import_staging(staged_csv(spark, export_dir), store)
    assert store.tables() == []


def test_typed_catalog_tables_can_be_staged(spark, tmp_path):
    typed_rows = rows(
        "account_id signup_date seats is_trial", (" a ", "2024-02-29", 3, True)
    )
    data_dir = write_tables(tmp_path, raw_accounts=typed_rows)
    read_raw_parquet(spark, data_dir)(ACCOUNTS).createOrReplaceTempView("stg_accounts")
    (row,) = cast_and_validate(
        staged_catalog(spark)(ACCOUNTS), ACCOUNTS, datetime(2030, 1, 1)
    )[0].collect()
    assert (row.account_id, row.signup_date, row.seats) == ("a", date(2024, 2, 29), 3)


@pytest.fixture
def flawed_delivery(tmp_path):
    staged_rows = rows(
        "subscription_id account_id seats is_trial",
        ("same", "a", "1", "true"),
        (" same ", "a ", "+01", "1"),
        ("disputed", "a", "1", None),
        ("disputed", "a", "1", None),
        ("disputed ", "a", "2", None),
        ("half bad", "a", "12.0", ""),
        ("half bad", None, "3", " yes "),
        ("x" * 31, "a", None, None),
        ("  ", "a", None, None),
        (None, None, None, None),
    )
    return write_tables(tmp_path / "delivery", stg_subscriptions=staged_rows)


def test_rejected_rows_are_quarantined_with_original_values_and_reason(
    spark, store, flawed_delivery
):
    settings = Settings(loaded_at=datetime(2030, 3, 10, 2, 30))
    report_df = warehouse.reload_raw_layer(spark, flawed_delivery, settings, store.root)
    assert list(index_by_key(report_df, "table_name")["raw_subscriptions"].values())[
        1:
    ] == [10, 2, 5, 1, 2]
    loaded_by_id = index_by_key(store.read(SUBSCRIPTIONS.raw_table), "subscription_id")
    assert {key: row["seats"] for key, row in loaded_by_id.items()} == {
        "same": 1,
        "half bad": None,
    }
    assert loaded_by_id["same"]["created_at"] == settings.loaded_at
    quarantine_df = store.read(SUBSCRIPTIONS.quarantine_table)
    assert Counter(
        quarantine_df.select("subscription_id", "is_trial", "reject_reason").collect()
    ) == {
        ("disputed", None, "primary_key(subscription_id)"): 2,
        ("disputed ", None, "primary_key(subscription_id)"): 1,
        ("half bad", " yes ", "not_null(account_id), convertible(is_trial)"): 1,
        ("x" * 31, None, "max_length(subscription_id)"): 1,
    }


def test_strict_load_fails_before_writing(spark, store, flawed_delivery):
    for load in (warehouse.reload_raw_layer, warehouse.warehouse_full_refresh):
        with pytest.raises(
            refresh.LoadValidationError, match=r"4 x primary_key\(subscription_id\)"
        ):
            load(spark, flawed_delivery, output=store.root, strict=True)
    assert store.files.names_in(store.root) == []


def test_reload_overwrites_existing_data(spark, store, flawed_delivery, empty_dir):
    initial_df = warehouse.load_subscriptions(spark, flawed_delivery, output=store.root)
    warehouse.reload_raw_layer(spark, empty_dir, output=store.root, strict=True)
    assert layout.read_raw_layer(store)(SUBSCRIPTIONS).dtypes == initial_df.dtypes
    assert [store.read(table).count() for table in store.tables()] == [0] * 10
