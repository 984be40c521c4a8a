"""Tests for model accuracy on holdout data, temporal leakage and edge-case input.

The feedback texts and the modified post-cutoff data are synthetic.
"""

import random
from datetime import date, datetime
from decimal import Decimal
from itertools import batched, islice, product

import numpy as np
import pytest

from churnmart.models import forecast, propensity, reasons, segments, topics
from churnmart.queries import predictions
from churnmart.queries.inputs import read_clean
from churnmart.queries.specification import build_sql
from tests.comparison import (
    assert_same_rows,
    index_by_key,
    collect_records,
    run_sql,
    run_reference_sql,
)
from tests.tables import SCHEMAS, read_table, rows, write_tables

CUTOFF = date(2025, 6, 30)


@pytest.fixture(scope="module")
def other_future_dir(medium_dir, tmp_path_factory):
    """Write a dataset that matches `medium_dir` up to the cutoff and differs after it."""
    tables = {
        name: read_table(medium_dir, name) for name in SCHEMAS if name.startswith("raw")
    }
    date_columns = {
        "raw_accounts": "signup_date",
        "raw_subscriptions": "start_date",
        "raw_churn_events": "churn_date",
        "raw_feature_usage": "usage_date",
        "raw_support_tickets": "submitted_at",
    }
    for name, column in date_columns.items():
        tables[name] = [
            row for row in tables[name] if (row[column] or CUTOFF) <= CUTOFF
        ]
        for row in tables[name]:
            row["created_at"] = None
            if "churn_flag" in row:
                row["churn_flag"] = not row["churn_flag"]
    for subscription in tables["raw_subscriptions"]:
        if (subscription["end_date"] or date.max) > CUTOFF:
            subscription["end_date"] = (
                None if subscription["end_date"] else date(2025, 7, 1)
            )
    for ticket in tables["raw_support_tickets"]:
        if (ticket["closed_at"] or datetime.max).date() > CUTOFF:
            ticket |= {"closed_at": datetime(2025, 7, 1), "resolution_time_hours": 1}
            ticket |= {"satisfaction_score": 1, "escalation_flag": True}
    return write_tables(tmp_path_factory.mktemp("other_future"), **tables)


def test_weights_are_null_unless_both_classes_are_present(spark, empty_dir, tmp_path):
    for data_dir in (
        empty_dir,
        write_tables(tmp_path, raw_accounts=[{"account_id": "a"}]),
    ):
        weights = collect_records(predictions.risk_weight_refit(spark, data_dir))
        assert [row["weight"] for row in weights] == [None] * 4


def test_propensity_auc_calibration_and_model_reload(spark, store, large_dir):
    scores_df = predictions.churn_propensity_model(spark, large_dir, output=store.root)
    scores_pdf = scores_df.toArrow().to_pandas()
    churned = scores_pdf.churned_later == 1
    mean_rank = scores_pdf.churn_probability.rank()[churned].mean()
    assert (mean_rank - (churned.sum() + 1) / 2) / (~churned).sum() >= 0.70
    assert abs(scores_pdf.churn_probability.mean() - churned.mean()) <= 0.03
    model = store.load_model(propensity.MODEL_NAME)
    clean = read_clean(spark, large_dir)
    assert_same_rows(propensity.score_propensity(model, clean, CUTOFF), scores_df)


def test_propensity_has_no_temporal_leakage(spark, medium_dir, other_future_dir):
    original_df, modified_df = (
        predictions.churn_propensity_model(spark, data_dir).drop("churned_later")
        for data_dir in (medium_dir, other_future_dir)
    )
    assert_same_rows(original_df, modified_df)


def test_propensity_scores_exactly_the_accounts_active_at_cutoff(
    cluster_like, awkward_dir
):
    active_accounts_sql = f"""
        SELECT account_id, coalesce(first_churn <= '2025-12-31', false)::INT AS churned_later
        FROM ({build_sql("account_first_churn")})
        WHERE signup_date <= '{CUTOFF}' AND coalesce(first_churn > '{CUTOFF}', true)
    """
    scores_df = predictions.churn_propensity_model(cluster_like, awkward_dir)
    valid_df = scores_df.where("churn_probability BETWEEN 0 AND 1").drop(
        "churn_probability"
    )
    assert_same_rows(valid_df, run_sql(active_accounts_sql, awkward_dir))


def test_propensity_defaults_to_50_percent_without_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_accounts=[{"account_id": "a", "signup_date": CUTOFF}]
    )
    assert predictions.churn_propensity_model(spark, data_dir).collect() == [
        ("a", 0.5, 0)
    ]


def compute_usage_profiles(data_dir):
    counts_sql = f"""
        SELECT account_id, feature_name, count(*) AS uses
        FROM ({build_sql("account_usage")}) SEMI JOIN raw_accounts USING (account_id)
        WHERE feature_name IS NOT NULL
        GROUP BY ALL
    """
    counts = run_sql(counts_sql, data_dir).to_pandas()
    counts = counts.pivot(
        index="account_id", columns="feature_name", values="uses"
    ).fillna(0)
    return counts.sum(axis=1), counts.div(counts.sum(axis=1), axis=0)


def validate_segments(accounts_df, centroids_df, data_dir):
    """Check distances and stored centroids against a dense pandas computation.

    Return the segment assignments, usage profiles and recomputed centroids.
    """
    usage_rows, profiles = compute_usage_profiles(data_dir)
    assignments = accounts_df.toArrow().to_pandas().set_index("account_id").sort_index()
    assert assignments.usage_rows.to_dict() == usage_rows.to_dict()
    centroids = profiles.groupby(assignments.segment).mean()
    distances = ((profiles - centroids.loc[assignments.segment].to_numpy()) ** 2).sum(
        axis=1
    )
    np.testing.assert_allclose(assignments.squared_distance, distances, atol=1e-9)
    for row in collect_records(centroids_df):
        assert row["mean_share"] == pytest.approx(
            centroids.loc[row["segment"], row["feature_name"]]
        )
    return assignments, profiles, centroids


def test_segments_have_low_inertia_and_converge(spark, store, medium_dir):
    accounts_df = predictions.account_usage_segments(
        spark, medium_dir, output=store.root
    )
    centroids_df = store.read(predictions.SEGMENT_PROFILES_TABLE)
    assignments, profiles, centroids = validate_segments(
        accounts_df, centroids_df, medium_dir
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (
        assignments.squared_distance.sum()
        <= 0.8 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.min(axis=1) >= assignments.squared_distance - 1e-9).mean() >= 0.98


def test_segment_distances_are_exact_on_edge_case_data(cluster_like, awkward_dir):
    clean = read_clean(cluster_like, awkward_dir)
    validate_segments(*segments.segment_accounts(clean, starts=1), awkward_dir)


def test_segmentation_handles_70k_features_without_collisions(spark, tmp_path):
    dominant_features = [1, 2, 3, 1 + 2**16, 2 + 2**16]
    usage_events = [(feature % 40, feature) for feature in range(70_000)]
    usage_events += [
        (account, dominant_features[account % 5]) for account in range(40)
    ] * 1000
    ids = [{"account_id": str(n), "subscription_id": str(n)} for n in range(40)]
    data_dir = write_tables(
        tmp_path,
        raw_accounts=[{"account_id": str(n)} for n in range(40)],
        raw_subscriptions=[row | {"start_date": CUTOFF} for row in ids],
        raw_feature_usage=rows(
            "subscription_id usage_date feature_name",
            *(
                (str(account), CUTOFF, f"{feature:05}")
                for account, feature in usage_events
            ),
        ),
    )
    accounts_df, centroids_df = segments.segment_accounts(read_clean(spark, data_dir))
    assignments, profiles, centroids = validate_segments(
        accounts_df, centroids_df.limit(100), data_dir
    )
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.min(axis=1) >= assignments.squared_distance - 1e-9).all()
    assert assignments.segment.value_counts().tolist() == [8] * 5


def test_fewer_profiles_than_segments_get_one_segment_each(spark, tmp_path):
    ids = [{"account_id": name, "subscription_id": name} for name in "abc"]
    data_dir = write_tables(
        tmp_path,
        raw_accounts=[{"account_id": name} for name in "abc"],
        raw_subscriptions=[row | {"start_date": CUTOFF} for row in ids],
        raw_feature_usage=rows(
            "subscription_id usage_date feature_name", *zip("abc", [CUTOFF] * 3, "xxy")
        ),
    )
    a, b, c = sorted(predictions.account_usage_segments(spark, data_dir).collect())
    assert a.segment == b.segment != c.segment
    assert a.squared_distance == c.squared_distance == 0


def test_reason_holdout_accuracy_calibration_and_model_reload(spark, store, large_dir):
    predictions_df = predictions.churn_reason_from_feedback(
        spark, large_dir, output=store.root
    )
    holdout = predictions_df.where("is_holdout").toArrow().to_pandas()
    accuracy = (holdout.predicted_reason == holdout.reason_code).mean()
    assert len(holdout) >= 500 and accuracy >= 0.8
    assert abs(holdout.confidence.mean() - accuracy) <= 0.05
    model = reasons.ReasonModel.load(store)
    events_df = read_clean(spark, large_dir).churn_events
    assert_same_rows(
        reasons.predict_reasons(model, events_df, date(2025, 7, 1)), predictions_df
    )


def test_reason_model_trains_only_on_labeled_events_before_holdout(spark, tmp_path):
    events = rows(
        "churn_event_id churn_date reason_code feedback_text",
        ("example 1", "2025-06-30", " Support", "Große Wartezeit"),
        ("example 2", "2024-01-01", "competitor", "A rival won"),
        ("later", "2025-07-01", "pricing", "große wartezeit"),
        ("unknown", "2024-01-01", "unknown", "GROSSE WARTEZEIT"),
        ("uncoded", "2024-01-01", None, "rival"),
        ("silent", "2025-07-01", "pricing", " None "),
        ("undated", None, None, "rival"),
    )
    trained, untrained = (
        index_by_key(
            predictions.churn_reason_from_feedback(spark, data_dir), "churn_event_id"
        )
        for data_dir in (
            write_tables(tmp_path / "all", raw_churn_events=events),
            write_tables(tmp_path / "no examples", raw_churn_events=events[2:]),
        )
    )
    assert {
        key: (row["is_holdout"], row["predicted_reason"])
        for key, row in trained.items()
    } == {
        "later": (True, "support"),
        "unknown": (False, "support"),
        "uncoded": (False, "competitor"),
    }
    assert trained["later"]["confidence"] == trained["unknown"]["confidence"]
    fallbacks = {
        key: (r["predicted_reason"], r["confidence"]) for key, r in untrained.items()
    }
    assert fallbacks == dict.fromkeys(trained, (None, None))


def predict_reasons_for_texts(spark, directory, examples, texts):
    records = [("2024-01-01", *example) for example in examples]
    records += [("2025-08-01", None, text) for text in texts]
    columns = "churn_event_id churn_date reason_code feedback_text"
    events = rows(columns, *((f"{n:05}", *event) for n, event in enumerate(records)))
    data_dir = write_tables(directory, raw_churn_events=events)
    predictions_df = predictions.churn_reason_from_feedback(spark, data_dir)
    return [
        (row.predicted_reason, row.confidence)
        for row in sorted(predictions_df.collect())
    ]


@pytest.mark.parametrize("text", ["No reply for weeks", "123 !"])
def test_reason_model_predicts_only_labels_seen_in_training(spark, tmp_path, text):
    assert predict_reasons_for_texts(
        spark, tmp_path, [("support", text)] * 3, ["budget"]
    ) == [("support", 1)]


def generate_distinct_words(count):
    return [
        "".join(letters)
        for letters in islice(product("abcdefghijklmn", repeat=4), count)
    ]


def test_reason_model_uses_rarest_words_in_large_vocabulary(spark, tmp_path):
    texts = [" ".join(words) for words in batched(generate_distinct_words(20_000), 100)]
    examples = [
        *product(["pricing", "support"], texts),
        ("pricing", "steep"),
        ("support", "rude"),
    ]
    results = predict_reasons_for_texts(
        spark, tmp_path, examples, ["aaaa steep", "aaaa rude"]
    )
    assert [reason for reason, _ in results] == ["pricing", "support"]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_forecast_reports_actual_and_baseline_mrr(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    forecast_df = predictions.mrr_forecast(spark, data_dir)
    valid_df = forecast_df.where("forecast_mrr BETWEEN 0 AND 1e30").drop("forecast_mrr")
    assert_same_rows(valid_df, run_reference_sql("holdout_tier_mrr", data_dir))


def test_forecast_outperforms_last_value_baseline(spark, large_dir):
    result = collect_records(predictions.mrr_forecast(spark, large_dir))
    error, baseline_error = (
        sum(abs(Decimal(row[column]) - row["actual_mrr"]) for row in result)
        for column in ("forecast_mrr", "baseline_mrr")
    )
    assert error < min(
        baseline_error, sum(row["actual_mrr"] for row in result) * Decimal("0.12")
    )


def test_forecast_outperforms_baseline_in_every_tier_at_scale(spark):
    start_date_expr = (
        "date_add(DATE'2020-01-01', int(2192 * pow(rand(1), 1 - id % 3 * 0.2)))"
    )
    subscriptions_df = spark.range(400_000, numPartitions=4).selectExpr(
        "array('basic', 'pro', 'enterprise')[id % 3] AS plan_tier",
        f"{start_date_expr} AS start_date",
        "int(-600 * ln(rand(2))) AS days",
        "cast(exp(4 + id % 3 + randn(3)) AS decimal(10,2)) AS mrr_amount",
    )
    subscriptions_df = subscriptions_df.selectExpr(
        "*", "date_add(start_date, days) AS end_date"
    )
    result = (
        forecast.forecast_mrr(subscriptions_df, CUTOFF)
        .toArrow()
        .to_pandas()
        .set_index("plan_tier")
    )
    errors = result.astype(float).sub(result.actual_mrr.astype(float), axis=0).abs()
    errors_by_tier = errors.groupby("plan_tier").sum()
    assert (errors_by_tier.forecast_mrr < errors_by_tier.baseline_mrr).all()


def test_forecast_has_no_temporal_leakage(spark, medium_dir, other_future_dir):
    original_df, modified_df = (
        predictions.mrr_forecast(spark, data_dir).drop("actual_mrr")
        for data_dir in (medium_dir, other_future_dir)
    )
    assert_same_rows(original_df, modified_df)
    with pytest.raises(ValueError, match="last day"):
        forecast.forecast_mrr(
            read_clean(spark, medium_dir).subscriptions, date(2025, 6, 29)
        )


def test_topics_separate_complaints_with_same_reason_code(spark, tmp_path):
    complaints = {
        "invoice": [
            "The invoice was wrong",
            "Wrong invoice again",
            "Invoice totals were wrong",
        ],
        "login": ["Login is slow", "The login page is slow", "Such a slow login"],
        "export": [
            "Export crashes",
            "The export crashes daily",
            "Export still crashes",
        ],
    }
    event_specs = [("2023-06-01", ["invoice"])] * 30 + [
        ("2023-06-01", ["invoice", "login"])
    ] * 10
    event_specs += [("2025-06-01", ["export", "export"])] * 15 + [
        ("2025-06-01", ["login"])
    ] * 5
    choose = random.Random(0).choice
    sign_offs = ["", ". Thanks anyway", ". Kind regards", "。解約します"]
    events = [
        {
            "churn_event_id": str(event_id),
            "account_id": "a",
            "churn_date": churn_date,
            "reason_code": "unknown",
            "feedback_text": ". ".join(
                choose(complaints[name]) for name in complaint_names
            )
            + choose(sign_offs),
        }
        for event_id, (churn_date, complaint_names) in enumerate(event_specs)
    ]
    account = {"account_id": "a", "signup_date": "2023-01-01"}
    data_dir = write_tables(tmp_path, raw_accounts=[account], raw_churn_events=events)
    topic_rows = collect_records(topics.feedback_topics(read_clean(spark, data_dir)))
    boilerplate = {
        row["top_terms"] for row in topic_rows if row["kind"] == topics.BOILERPLATE
    }
    assert boilerplate == {"thanks anyway", "kind regards", "解約します"}
    shares = {
        (row["stage"], *(c for c in complaints if c in row["top_terms"])): row[
            "stage_share"
        ]
        for row in topic_rows
        if row["kind"] == topics.PAIN_POINT
    }
    assert shares == {
        ("early", "invoice"): 1.0,
        ("early", "login"): 0.25,
        ("late", "export"): 0.75,
        ("late", "login"): 0.25,
    }


def test_sample_data_has_one_topic_per_complaint_ranked_above_boilerplate(
    spark, large_dir
):
    early_df = predictions.churn_feedback_topics(spark, large_dir).where(
        "stage = 'early'"
    )
    topic_rows = sorted(collect_records(early_df), key=lambda row: row["topic"])
    pain_points = [row for row in topic_rows if row["kind"] == topics.PAIN_POINT]
    assert topic_rows[: len(pain_points)] == pain_points
    assert all(row["main_reason_share"] > 0.5 for row in pain_points[:15])
    for complaint in ("too steep", "went quiet", "went up", "no funds", "cannot link"):
        assert sum(complaint in row["example_sentence"] for row in pain_points) == 1


def test_topics_detect_rare_words_and_leave_noise_unassigned(spark, tmp_path):
    noise = generate_distinct_words(20_000) * 4
    random.Random(0).shuffle(noise)
    texts = [*map(" ".join, batched(noise, 100)), *["Webhooks misfire"] * 3]
    events = rows(
        "churn_event_id account_id churn_date feedback_text",
        *((str(n), "a", CUTOFF, text) for n, text in enumerate(texts)),
    )
    account = {"account_id": "a", "signup_date": CUTOFF}
    data_dir = write_tables(tmp_path, raw_accounts=[account], raw_churn_events=events)
    topic_rows = collect_records(predictions.churn_feedback_topics(spark, data_dir))
    assert {row["kind"]: (row["top_terms"], row["events"]) for row in topic_rows} == {
        topics.PAIN_POINT: ("webhooks misfire", 3),
        topics.UNASSIGNED: ("(other)", 800),
    }


def test_topics_handle_edge_case_feedback(cluster_like, awkward_dir):
    result = index_by_key(
        predictions.churn_feedback_topics(cluster_like, awkward_dir), "stage", "topic"
    )
    assert {stage for stage, _ in result} == {"early", "late"}
    assert all(
        0 < row["stage_share"] <= 1 and row["top_terms"] for row in result.values()
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.account_usage_segments,
        predictions.churn_reason_from_feedback,
        predictions.churn_feedback_topics,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
