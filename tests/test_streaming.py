"""Streams end with the batch result when rows arrive shuffled, in parts and across stops."""

import random
from datetime import date
from pathlib import Path

import pytest

from churnmart.plans.layout import read_clean_layer
from churnmart.queries import streams
from churnmart.sources.entities import FEATURE_USAGE
from churnmart.sources.readers import read_parquet_stream, table_path
from churnmart.streaming import support, usage
from tests.comparison import assert_same_rows, run_reference_sql
from tests.faults import stopped_before_publishing
from tests.tables import SCHEMAS, append_parquet_file, read_table, write_tables

# Each job with the tables that it streams, and the table that a batch writes last.
JOBS = [
    (streams.stream_usage_ingest, ["stg_feature_usage"], FEATURE_USAGE.clean_table),
    (
        streams.stream_daily_feature_usage,
        ["raw_feature_usage"],
        usage.DAILY_TOTALS_TABLE,
    ),
    (streams.stream_account_activation, ["raw_feature_usage"], usage.ACTIVATION_TABLE),
    (
        streams.stream_support_risk_alerts,
        ["raw_support_tickets"],
        support.ALERT_PROGRESS_TABLE,
    ),
    (streams.stream_account_health, ["raw_support_tickets"], support.HEALTH_TABLE),
    (
        streams.stream_tickets_before_churn,
        ["raw_support_tickets", "raw_churn_events"],
        support.CHURN_TICKETS_TABLE,
    ),
]


def remove_last_checkpoint_commit(store):
    """Leave the checkpoint as a stop between the last write and Spark's own commit would."""
    commit = max(Path(store.root).glob("_streams/*/commits/[0-9]*"))
    for path in commit.parent.glob(f"*{commit.name}*"):
        path.unlink()


@pytest.mark.parametrize(("query", "feeds", "last_table"), JOBS)
def test_arrival_order_and_stops_make_no_difference(
    spark, store, awkward_dir, tmp_path, query, feeds, last_table
):
    tables = {name: read_table(awkward_dir, name) for name in SCHEMAS}
    arriving = {name: tables.pop(name) for name in feeds}
    for content in arriving.values():
        random.Random(0).shuffle(content)
    data_dir = write_tables(tmp_path / "input", **tables)

    def deliver(part):
        for name, content in arriving.items():
            append_parquet_file(data_dir, name, content[part::3])

    def run():
        return query(spark, data_dir, output=store.root)

    deliver(0)
    run()
    deliver(1)
    with stopped_before_publishing(last_table):
        run()
    run()
    remove_last_checkpoint_commit(store)
    deliver(2)
    assert_same_rows(run(), run_reference_sql(query.__name__, awkward_dir))


def test_replaying_a_batch_without_alerts_raises_none(spark, store, tmp_path):
    data_dir = write_tables(tmp_path / "input")
    ticket = {"account_id": "a", "submitted_at": "2024-01-01", "priority": "urgent"}
    for name in ("first", "second"):
        append_parquet_file(
            data_dir, "raw_support_tickets", [ticket | {"ticket_id": name}]
        )
        streams.stream_support_risk_alerts(spark, data_dir, output=store.root)
    remove_last_checkpoint_commit(store)
    assert (
        streams.stream_support_risk_alerts(spark, data_dir, output=store.root).collect()
        == []
    )


def test_a_job_with_an_interval_takes_in_files_while_it_runs(
    spark, store, awkward_dir, tmp_path
):
    table = FEATURE_USAGE.staging_table
    data_dir = write_tables(tmp_path / "input")
    staged = read_table(awkward_dir, table)
    path = table_path(data_dir, table)
    feed = read_parquet_stream(
        spark, path, FEATURE_USAGE.staging_schema, bytes_per_batch=1
    )
    running = usage.ingest_usage(feed, store, interval="100 milliseconds")
    try:
        for part in range(2):
            append_parquet_file(data_dir, table, staged[part::2])
            running.processAllAvailable()
    finally:
        running.stop()
    expected = run_reference_sql("stream_usage_ingest", awkward_dir)
    assert_same_rows(read_clean_layer(store).usage, expected)


def get_shuffle_records_by_stage(spark):
    """The records that all stages so far have written to shuffles, by stage."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(300)
    )
    return {
        s.stageId(): s.shuffleWriteRecords()
        for s in map(stages.apply, range(stages.size()))
    }


def build_customer_tables(numbers):
    """For each number an account with one record of every kind, all on the same day."""
    dates = ["signup_date", "start_date", "churn_date", "usage_date", "submitted_at"]
    shared = dict.fromkeys(dates, date(2024, 1, 15))
    shared |= {"priority": "urgent", "feature_name": "export"}
    ids = ["account_id", "subscription_id", "churn_event_id", "usage_id", "ticket_id"]
    records = [shared | dict.fromkeys(ids, str(number)) for number in numbers]
    return {
        table: [{name: record.get(name) for name in schema.names} for record in records]
        for table, schema in SCHEMAS.items()
        if table.startswith("raw")
    }


@pytest.mark.parametrize("query", [query for query, _, _ in JOBS[1:]])
def test_a_small_batch_shuffles_no_more_after_history_has_grown(
    spark, store, tmp_path, query
):
    data_dir = write_tables(tmp_path / "input")

    def take_in(numbers):
        for table, content in build_customer_tables(numbers).items():
            append_parquet_file(data_dir, table, content)
        last_stage = max(get_shuffle_records_by_stage(spark), default=-1)
        query(spark, data_dir, output=store.root)
        return sum(
            n
            for stage, n in get_shuffle_records_by_stage(spark).items()
            if stage > last_stage
        )

    _, early, large, late = map(take_in, [[0], [1], range(10, 5000), [2]])
    assert large > 4000 and late <= early + 50
