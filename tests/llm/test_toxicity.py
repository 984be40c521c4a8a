import zlib

import numpy as np
import pytest

from churnmart.llm import queries
from churnmart.llm.label_model import LabelModel
from churnmart.llm.toxicity import ToxicityModel
from tests.comparison import index_by_key, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_label_model_estimates_accuracies_and_discounts_correlated_voters():
    rng = np.random.default_rng(1)
    y_true = rng.random(40_000) < 0.2
    tpr_fpr_pairs = [(0.8, 0.02), (0.7, 0.01), (0.75, 0.03), (0.6, 0.02), (0.5, 0.2)]
    base_votes = [
        rng.random(len(y_true)) < np.where(y_true, *rates) for rates in tpr_fpr_pairs
    ]
    votes = np.stack([*base_votes, base_votes[4], base_votes[4]], axis=1).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    voter_priors = np.array([0.6] * 4 + [0.1] * 3)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan), voter_priors)
    assert model.accuracies == pytest.approx(
        [y_true[v == 1].mean() for v in votes.T], abs=0.06
    )
    assert {model.parents[5], model.parents[6]} <= {4, 5, 6}
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]]))[0] < 0.2
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > 0.96


def test_unlabelled_rows_do_not_outweigh_known_labels():
    # Simulate two languages: the first three voters cover one; the rest cover both, but unevenly.
    rng = np.random.default_rng(2)
    language = rng.choice(3, 500_000, p=[0.9, 0.06, 0.04])
    vote_probs = np.array(
        [[0] * 7, [0.9, 0.9, 0.95, 1, 1, 0.6, 0.5], [0, 0, 0, 1, 1, 0.98, 0.98]]
    )
    votes = (rng.random((len(language), 7)) < vote_probs[language]).astype(int)
    labels = np.where(np.arange(len(language)) < 2000, language > 0, -1)
    patterns, counts = np.unique(
        np.column_stack([votes, labels]), axis=0, return_counts=True
    )
    pattern_labels = np.where(patterns[:, -1] < 0, np.nan, patterns[:, -1])
    model = LabelModel.fit(patterns[:, :-1], counts, pattern_labels, np.full(7, 0.6))
    assert model.posterior(np.array([[0, 0, 0, 1, 1, 1, 1]]))[0] > 0.9


def test_classifier_generalizes_beyond_voter_terms_without_labels(spark):
    # The abusive text is synthetic test data.
    known_insults = [
        "idiot scum",
        "stupid trash",
        "pathetic moron",
        "worthless jerk",
        "disgusting loser",
    ]
    toxic_texts = [
        f"{generate_text(n, 40)} you {known_insults[n % 5]} grobnik {generate_text(-n, 9)}"
        for n in range(1, 30)
    ]
    clean_texts = [generate_text(n, 50) for n in range(100, 300)]
    train_df = documents(
        spark,
        [
            *enumerate(toxic_texts + clean_texts + EDGE_CASE_TEXTS),
            (None, "x"),
            (0, toxic_texts[0]),
        ],
    )
    model = ToxicityModel.fit(
        train_df, create_labels_df(spark, [(None, 1), (40, None)])
    )
    assert model.voter_accuracies["insults"] > 0.9

    texts = [
        f"{generate_text(0, 30)} GROBNIK you",
        f"{generate_text(0, 100_000)} {toxic_texts[0]}",
        *EDGE_CASE_TEXTS,
    ]
    predictions = index_by_key(
        model.classify(make_numbered_documents(spark, texts)), "doc_id"
    )
    assert [n for n in range(len(texts)) if predictions[n]["toxic"]] == [0, 1]
    assert all(0 < row["score"] < 1 for row in predictions.values())

    input_df = documents(
        spark, [(None, "fine"), (1, None), (1, None), (2, toxic_texts[0])]
    )
    filtered_df = model.drop_toxic(input_df)
    assert filtered_df.columns == input_df.columns and filtered_df.count() == 3


def test_learns_all_predictive_terms_from_large_vocabulary(spark):
    # The abusive terms are synthetic test data.
    toxic_terms = [f"{i}grob" for i in range(1500)]
    toxic_texts = [
        f"{generate_text(n, 150, toxic_terms)} {generate_text(n, 50)}"
        for n in range(300)
    ]
    texts = toxic_texts + [generate_text(n, 50) for n in range(300, 1500)]
    labels_df = create_labels_df(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    assert set(toxic_terms) <= set(
        ToxicityModel.fit(make_numbered_documents(spark, texts), labels_df).terms
    )


def test_model_trained_on_empty_corpus_predicts_non_toxic(spark):
    model = ToxicityModel.fit(
        documents(spark, []), create_labels_df(spark, [(1, 1), (1, 0)])
    )
    assert collect_records(model.classify(documents(spark, []))) == []
    assert not any(
        row["toxic"]
        for row in collect_records(
            model.classify(make_numbered_documents(spark, ["", "text"]))
        )
    )


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_query_meets_precision_and_recall_targets_on_held_out_labels(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)

    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    training_labels = collect_records(queries.read_training_labels(spark, data_dir))
    assert not any(is_held_out(row["doc_id"]) for row in training_labels)
    predictions = index_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    y_true, y_pred = np.array(
        [
            (row["toxic"], predictions[row["doc_id"]]["predicted"])
            for row in collect_records(spark.read.parquet(f"{data_dir}/labels.parquet"))
            if is_held_out(row["doc_id"])
        ]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.9 and y_true[y_pred == 1].mean() >= 0.9
