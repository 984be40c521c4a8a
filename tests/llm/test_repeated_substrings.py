import hashlib
import re

import pytest

from churnmart.llm import queries
from churnmart.llm.repeated_substrings import RepeatRule, remove_repeats
from tests.comparison import index_by_key, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
)


def brute_force_repeated_substrings(texts, min_length):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": [
                {"byte_start": match.start(), "byte_end": match.end()}
                for match in re.finditer(b"\1+", removal_mask)
            ],
            "kept": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }
    return results


def test_removal_of_100_byte_repeats_matches_brute_force(cluster_like):
    passage = generate_text(1, 40)
    digits = "".join(map(str, range(100, 200)))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"<{digits[:99]}>",
            f"[{digits[:99]}]",
            f"<{digits[100:200]}>",
            f"[{digits[100:200]}]",
        ),
        *(digits[200:260], digits[260:], digits[200:], digits[200:]),
        *("é" + passage + "é", "©" + passage + "è", "abc" * 200),
        f"{generate_text(2, 30_000)} {passage} {generate_text(2, 30)}",
        *(
            f"{generate_text(seed, seed % 7)} {passage} {generate_text(-seed, seed % 5)}"
            for seed in range(3, 200)
        ),
    ]
    actual = index_by_key(
        remove_repeats(make_numbered_documents(cluster_like, texts)), "doc_id"
    )
    assert actual == brute_force_repeated_substrings(dict(enumerate(texts)), 100)


@pytest.mark.parametrize(
    "rule",
    [
        RepeatRule(min_length=21, seed_length=1, anchor_shares=()),
        RepeatRule(min_length=21, seed_length=6),
        RepeatRule(min_length=1, anchor_shares=(1,)),
    ],
    ids=[
        "doubling alone from single bytes",
        "sieves and doubling",
        "shortest threshold",
    ],
)
def test_prefilter_and_seed_length_do_not_affect_results(spark, rule):
    texts = [generate_text(seed, seed, "aab") for seed in range(80)]
    actual = index_by_key(
        remove_repeats(make_numbered_documents(spark, texts), rule), "doc_id"
    )
    assert actual == brute_force_repeated_substrings(
        dict(enumerate(texts)), rule.min_length
    )


def test_duplicate_rows_do_not_count_as_repeated_substrings(spark):
    text = generate_text(1, 50)
    (row,) = collect_records(
        remove_repeats(documents(spark, [(None, text), (4, text), (4, text)]))
    )
    assert (row["doc_id"], row["kept"]) == (4, text.encode())
    assert collect_records(remove_repeats(documents(spark, []))) == []


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    texts = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert index_by_key(queries.repeated_bytes(spark, small_dir), "doc_id") == {
        doc_id: {
            "doc_id": doc_id,
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in brute_force_repeated_substrings(dict(texts), 100).items()
    }
