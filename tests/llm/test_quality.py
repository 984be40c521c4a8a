import random
import re
from collections import Counter

import pytest

from churnmart.llm import queries
from churnmart.llm.quality import (
    fit_beta_prior,
    evaluate_documents,
    compute_document_metrics,
)
from tests.comparison import index_by_key, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    get_physical_plan,
    generate_text,
)


def brute_force_quality_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_quality_metrics_match_brute_force(spark):
    half_repeated_text = (
        f"{generate_text(1, 15)} {' '.join(map(str, range(30)))} {generate_text(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n\n \na b\n a b\na b\n \n#1 <b>$5 & 7%|*",
        "a b c",
        "a a a a",
        half_repeated_text,
        generate_text(2, 49),
        generate_text(2, 50),
        generate_text(3, 100_000, "abcdefghijklmnopqrstuvwxyzäöüß0123456789"),
        *(generate_text(seed, 60, "abcde") for seed in range(20)),
    ]
    actual = index_by_key(
        evaluate_documents(make_numbered_documents(spark, texts)), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].items() >= brute_force_quality_metrics(text).items()
        assert actual[doc_id]["kept"] == (not actual[doc_id]["base_failed"])
    assert actual[texts.index(half_repeated_text)]["kept"]


def test_rejects_all_documents_from_low_quality_host_unless_sample_is_small(
    cluster_like,
):
    host_counts = {f"site{n}.example": (20, 1 + n % 4) for n in range(10)}
    host_counts |= {
        "spam.example": (3, 57),
        "tiny.example": (1, 3),
        "giant.example": (540, 60),
    }
    rows = [
        (
            generate_text(n, 60) if n < num_passing else "buy now",
            f"https://WWW.{host}:8080/page/{n}",
        )
        for host, (num_passing, num_failing) in host_counts.items()
        for n in range(num_passing + num_failing)
    ]
    docs = documents(cluster_like, ((doc_id, *row) for doc_id, row in enumerate(rows)))
    evaluated_rows = collect_records(evaluate_documents(docs))
    retained_counts = Counter(row["host"] for row in evaluated_rows if row["kept"])
    assert retained_counts == {
        host: num_passing
        for host, (num_passing, _) in host_counts.items()
        if host != "spam.example"
    }
    failure_rates = {row["host"]: row["host_failure_rate"] for row in evaluated_rows}
    assert failure_rates["tiny.example"] < 0.65 and failure_rates[
        "giant.example"
    ] == pytest.approx(0.1, abs=0.01)


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(5)
    sizes = [rng.randint(2, 60) for _ in range(5000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(3, 12))) for size in sizes
    ]
    prior = fit_beta_prior(
        spark.createDataFrame(host_counts, "documents long, failures long")
    )
    assert prior == pytest.approx((3, 12), rel=0.15)


def test_preserves_rows_with_null_or_duplicate_ids(spark):
    valid_text = generate_text(1, 60)
    docs = documents(
        spark,
        [
            (None, valid_text, "a"),
            (1, valid_text, " "),
            (1, valid_text, " "),
            (2, valid_text, None),
        ],
    )
    assert [row["kept"] for row in collect_records(evaluate_documents(docs))] == [
        True
    ] * 4
    assert collect_records(evaluate_documents(documents(spark, []))) == []


def test_query_matches_brute_force_and_metrics_use_no_python_udfs(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(compute_document_metrics(docs))
    )
    actual = index_by_key(queries.host_quality(spark, small_dir), "doc_id")
    for doc in collect_records(docs):
        assert (
            actual[doc["doc_id"]].items()
            >= brute_force_quality_metrics(doc["text"]).items()
        )
