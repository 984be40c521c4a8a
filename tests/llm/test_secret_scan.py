import hashlib
import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from churnmart.llm import queries, starter_examples, trees
from churnmart.llm.secret_scan import GENERATORS, SecretScanner, find_candidates
from churnmart.llm.spans import find_spans
from tests.comparison import index_by_key, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)


def make_fake_secret(seed):
    """Return a synthetic hex string that resembles a credential."""
    return hashlib.sha1(str(seed).encode()).hexdigest()


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.starter(spark)


def test_classifier_distinguishes_secrets_from_similar_non_secrets(spark, scanner):
    secret = make_fake_secret(1)
    cases = [
        (f'é token = "{secret}" é', "app.py", 'é token = "[SECRET]" é'),
        (f"API_KEY={secret}", None, "API_KEY=[SECRET]"),
        (f'token = "{secret}"', "tests/fixtures/reply.json", None),
        (f"fixed in commit {secret}", "app.py", None),
        ('token = "your_api_key_here"', "app.py", None),
        (
            f"{generate_text(1, 100_000)} password: {secret}",
            "",
            f"{generate_text(1, 100_000)} password: [SECRET]",
        ),
        *((text, None, None) for text in EDGE_CASE_TEXTS),
    ]
    docs = documents(
        spark, [(doc_id, text, path) for doc_id, (text, path, _) in enumerate(cases)]
    )
    redacted_df = scanner.redact(docs)
    assert redacted_df.dtypes == docs.dtypes
    before = index_by_key(docs, "doc_id")
    after = index_by_key(redacted_df, "doc_id")
    for doc_id, (_, _, text) in enumerate(cases):
        assert after[doc_id] == before[doc_id] | (
            {"text": text, "n_chars": len(text)} if text else {}
        )


def test_vendor_keys_without_digits_are_redacted_in_prose(spark, scanner):
    # These keys are synthetic test data.
    key_formats = [
        ("sk_live_", string.ascii_letters, 24),
        ("ghp_", string.ascii_letters, 36),
        ("glpat-", string.ascii_letters, 20),
        ("AIza", string.ascii_letters, 35),
        ("AKIA", string.ascii_uppercase, 16),
        ("ASIA", string.ascii_uppercase, 16),
    ]
    keys = [
        prefix + "".join(random.Random(seed).choices(alphabet, k=length))
        for prefix, alphabet, length in key_formats
        for seed in range(10)
    ]
    cases = [
        (template, key)
        for template in ("we paid with {} today", "step 2, use {}")
        for key in keys
    ]
    docs = documents(
        spark,
        [
            (doc_id, template.format(key))
            for doc_id, (template, key) in enumerate(cases)
        ],
    )
    actual = index_by_key(scanner.scan(docs), "doc_id")
    assert sum(row["n_candidates"] for row in actual.values()) == len(cases)
    for doc_id, (template, _) in enumerate(cases):
        assert actual[doc_id]["text"] == template.format("[SECRET]")


def test_token_prefilter_hint_accepts_all_vendor_formats(spark):
    prefixes = "AKIA ASIA ghp_ ghr_ github_pat_ glpat- sk_ sk- xoxb- AIza eyJ -----BEGIN 7".split()
    # These keys are synthetic test data.
    docs = documents(
        spark,
        [(doc_id, f"use {prefix}{'z' * 20}") for doc_id, prefix in enumerate(prefixes)],
    )
    spans = docs.select(F.inline(find_spans(F.col("text"), GENERATORS))).collect()
    assert sorted(span.value[:-20] for span in spans) == sorted(prefixes)


def test_identifiers_with_vendor_prefixes_are_candidates_but_not_secrets(
    spark, scanner
):
    names = [
        *(
            "sk_stream_wait_memory",
            "sk_receive_queue_length",
            "sk-learn-compatible-estimators",
        ),
        *(
            "ghs_hazard_statement_codes",
            "ASIA-PACIFIC-REGIONAL-OFFICE",
            "ASIA_SOUTHEAST_ENDPOINT",
        ),
    ]
    docs = documents(
        spark, [(doc_id, f"see {name} for more") for doc_id, name in enumerate(names)]
    )
    actual = index_by_key(scanner.scan(docs), "doc_id")
    assert [actual[doc_id]["n_candidates"] for doc_id in range(len(names))] == [
        1
    ] * len(names)
    assert [
        name for doc_id, name in enumerate(names) if actual[doc_id]["secrets"]
    ] == []


def test_accuracy_on_held_out_synthetic_examples(spark, scanner):
    held_out = collect_records(
        starter_examples.generate_examples(
            spark, starter_examples.SECRET_TEMPLATES, 5000
        )
    )[4000:]
    docs = documents(
        spark,
        [(doc_id, row["text"], row["path"]) for doc_id, row in enumerate(held_out)],
    )
    actual = index_by_key(scanner.scan(docs), "doc_id")
    num_correct = sum(
        bool(actual[doc_id]["secrets"]) == bool(row["spans"])
        for doc_id, row in enumerate(held_out)
    )
    assert num_correct >= 0.95 * len(held_out)


def test_classifier_learns_custom_rules_from_labeled_candidates(spark):
    rows = [
        (doc_id, f"commit {make_fake_secret(doc_id)}", ["app.py", ".env"][doc_id % 2])
        for doc_id in range(120)
    ]
    candidates_df = find_candidates(documents(spark, rows[:100]))
    scanner = SecretScanner.fit(
        candidates_df.withColumn("is_secret", F.col("path") == ".env")
    )
    for row in collect_records(scanner.scan(documents(spark, rows[100:]))):
        assert len(row["secrets"]) == row["doc_id"] % 2
    with pytest.raises(ValueError, match="both"):
        SecretScanner.fit(candidates_df.withColumn("is_secret", F.lit(True)))


def test_tree_compiled_to_sql_matches_model_predictions(spark):
    features = F.array(F.sin("id"), F.cos(F.col("id") * 3) / 10**6)
    label = (features[0] * features[1] > 0).alias("label")
    examples = spark.range(300).select(
        features.alias("x"), features.alias("value"), label
    )
    training_df = trees.sample_training_data(examples, 200)
    model = RandomForestClassifier(numTrees=1, maxDepth=4).fit(training_df)
    sql_prediction = trees.score_feature_arrays(
        "array(x)", trees.ensemble_to_sql(model)
    )[0]
    assert (
        model.transform(training_df)
        .filter(sql_prediction == F.col("prediction"))
        .count()
        == 200
    )


def test_preserves_rows_with_null_or_duplicate_ids(spark, scanner):
    docs = documents(
        spark, [(doc_id, f"secret={make_fake_secret(2)}") for doc_id in (None, 1, 1)]
    )
    assert [row["text"] for row in collect_records(scanner.scan(docs))] == [
        "secret=[SECRET]"
    ] * 3
    assert collect_records(scanner.scan(documents(spark, []))) == []


def test_query_finds_sample_secrets_without_python_udfs_or_shuffle(
    spark, medium_dir, scanner, monkeypatch
):
    monkeypatch.setattr(SecretScanner, "starter", lambda _: scanner)
    result_df = queries.secret_findings(spark, medium_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    actual = index_by_key(result_df, "doc_id")
    for doc in collect_records(spark.read.parquet(f"{medium_dir}/documents.parquet")):
        tokens = re.findall(r'(?i)token = "\w{40}"', doc["text"])
        assert actual[doc["doc_id"]]["n_secrets"] == len(tokens)
