"""Tests for sketch error bounds and for the size and uniformity of the audit sample."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from churnmart.operators import engagement, support
from churnmart.queries import behaviour, quality
from churnmart.queries.inputs import read_clean
from churnmart.runtime import map_concurrently
from tests.comparison import (
    assert_same_rows,
    index_by_key,
    collect_records,
    run_reference_sql,
)
from tests.tables import write_tables


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, expected, rel_tol, abs_tol):
    return abs(estimate - expected) <= max(rel_tol * expected, abs_tol)


def test_feature_reach_is_within_tolerance_and_derivable_from_stored_sketches(
    spark, store, data_dir
):
    key_columns = ["feature_name", "period_kind", "period_start"]
    estimates = index_by_key(
        behaviour.approx_feature_reach(spark, data_dir, output=store.root), *key_columns
    )
    exact = index_by_key(
        run_reference_sql("exact_feature_reach", data_dir), *key_columns
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert row["approx_accounts"] >= 1
        assert is_close(row["approx_accounts"], exact[key]["accounts"], 0.05, 2)
    recomputed_df = engagement.estimate_feature_reach(
        store.read(behaviour.REACH_SKETCHES_TABLE)
    )
    assert index_by_key(recomputed_df, *key_columns).keys() == exact.keys()


def test_staging_cardinality(spark, data_dir):
    key_columns = ["table_name", "column_name"]
    profile = index_by_key(
        quality.approx_staging_cardinality(spark, data_dir), *key_columns
    )
    exact = index_by_key(
        run_reference_sql("exact_staging_cardinality", data_dir), *key_columns
    )
    for column, row in profile.items():
        estimate = row.pop("approx_distinct")
        expected = exact[column].pop("distinct_values")
        assert is_close(estimate, expected, 0.05, 2 if expected else 0)
    assert profile == exact


def test_duration_quantiles_are_within_rank_error_bound(spark, data_dir):
    durations = defaultdict(list)
    for row in run_reference_sql("clean_feature_usage", data_dir).to_pylist():
        if (seconds := row["usage_duration_secs"]) is not None:
            durations[row["feature_name"], row["is_beta_feature"]].append(seconds)
    estimates = behaviour.approx_usage_quantiles(spark, data_dir)
    estimates = index_by_key(estimates, "feature_name", "is_beta_feature")
    assert estimates.keys() == durations.keys()
    for feature, row in estimates.items():
        sorted_durations, count = sorted(durations[feature]), row["usage_rows"]
        assert count == len(sorted_durations)
        for column, quantile in {
            "p50_secs": 0.5,
            "p90_secs": 0.9,
            "p99_secs": 0.99,
        }.items():
            ranks = range(
                bisect_left(sorted_durations, row[column]) + 1,
                bisect_right(sorted_durations, row[column]) + 1,
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_audit_sample_selects_up_to_fifty_tickets_per_stratum(spark, data_dir):
    stages = index_by_key(
        run_reference_sql("account_lifecycle_stage", data_dir), "account_id"
    )
    tickets_by_stratum = defaultdict(set)
    samples_by_stratum = defaultdict(list)
    for ticket in run_reference_sql("clean_support_tickets", data_dir).to_pylist():
        account_id = ticket["account_id"]
        if account_id in stages and ticket["priority"] in ("high", "urgent"):
            stratum = stages[account_id]["churn_category"], ticket["priority"]
            tickets_by_stratum[stratum].add((ticket["ticket_id"], account_id))
    for row in collect_records(behaviour.ticket_audit_sample(spark, data_dir)):
        samples_by_stratum[row["churn_category"], row["priority"]].append(row)
    assert samples_by_stratum.keys() == tickets_by_stratum.keys()
    for stratum, sample in samples_by_stratum.items():
        population_size = len(tickets_by_stratum[stratum])
        sample_size = min(50, population_size)
        assert sorted(row["sample_number"] for row in sample) == list(
            range(1, sample_size + 1)
        )
        assert (
            len(
                {(r["ticket_id"], r["account_id"]) for r in sample}
                & tickets_by_stratum[stratum]
            )
            == sample_size
        )
        weights = {(row["stratum_tickets"], row["sample_weight"]) for row in sample}
        assert weights == {(population_size, population_size / sample_size)}


def test_audit_sample_is_independent_of_input_partitioning(spark, medium_dir):
    clean = read_clean(spark, medium_dir)
    repartitioned = clean.replacing(support_tickets=clean.tickets.repartition(5))
    assert_same_rows(
        support.sample_tickets_for_audit(repartitioned),
        support.sample_tickets_for_audit(clean),
    )


def test_audit_sample_is_unbiased_across_accounts_and_id_ranges(spark, tmp_path):
    common_fields = {"priority": "high", "submitted_at": "2024-01-01"}
    tickets = [
        {
            "ticket_id": f"{n:04}",
            "account_id": "big" if n < 750 else "small",
            **common_fields,
        }
        for n in range(1000)
    ]
    accounts = [{"account_id": "big"}, {"account_id": "small"}]
    data_dir = write_tables(
        tmp_path, raw_accounts=accounts, raw_support_tickets=tickets
    )

    def draw_sample(seed):
        clean = read_clean(spark, data_dir)
        return collect_records(
            support.sample_tickets_for_audit(clean, per_stratum=200, seed=seed)
        )

    samples = map_concurrently(spark, draw_sample, range(8))
    quartile_counts = Counter(
        int(row["ticket_id"]) // 250 for sample in samples for row in sample
    )
    assert all(abs(quartile_counts[quartile] - 400) < 60 for quartile in range(4))
