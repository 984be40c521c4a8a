import hashlib
import re

import numpy as np
import pytest

from churnmart.llm import decontamination, positional_index, queries
from churnmart.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from churnmart.llm.positional_index import PositionalIndex
from tests.comparison import index_by_key, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    make_numbered_documents,
    generate_text,
)


def words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(text, items):
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in ((item_id, words(item)) for item_id, item in items):
        ngram_size = min(len(item), 13)
        ngrams = {
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(doc_words)):
            if doc_words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return {
        "n_words": len(doc_words),
        "n_hit": len(matched_positions),
        "item_ids": sorted(map(str, matched_item_ids - {None})),
        "contaminated": bool(matched_positions)
        and 20 * len(matched_positions) >= len(doc_words),
    }


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_contamination_matches_brute_force(spark):
    long_item = generate_text(100, 30)
    single_ngram_item = generate_text(101, 13)
    items = [
        (2, long_item),
        (10, long_item),
        (10, long_item),
        (3, single_ngram_item),
        (4, "One!"),
        (5, None),
    ]
    items += [(6, "..."), (None, "same same"), (7, "ÜNï çode"), (8, "İSTANBUL ΣΊΣΥΦΟΣ")]
    texts = [
        *EDGE_CASE_TEXTS,
        long_item.replace(" ", ", ").replace("b", "B"),
        " ".join(long_item.split()[:12]),
        " ".join(long_item.split()[12:24]),
        f"{generate_text(1, 247)} {single_ngram_item}",
        f"{generate_text(1, 248)} {single_ngram_item}",
        f"{single_ngram_item} {generate_text(2, 50_000)} {long_item} {single_ngram_item}",
    ]
    actual = index_by_key(
        find_contamination(
            make_numbered_documents(spark, texts, 1), create_benchmark_df(spark, items)
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].items() >= brute_force_contamination(text, items).items()
    assert [actual[len(texts) - n]["contaminated"] for n in (3, 2)] == [True, False]


def find_minimal_match_spans(doc_words, phrase, slop):
    def contains_phrase(start, end):
        remaining_words = iter(doc_words[start:end])
        return all(word in remaining_words for word in phrase)

    return {
        (start, end)
        for start in range(len(doc_words))
        for end in range(start + 1, min(start + len(phrase) + slop, len(doc_words)) + 1)
        if contains_phrase(start, end)
        and not contains_phrase(start + 1, end)
        and not contains_phrase(start, end - 1)
    }


@pytest.mark.parametrize("slop", [0, 2])
def test_saved_index_finds_all_phrase_and_proximity_matches(
    spark, tmp_path, monkeypatch, slop
):
    monkeypatch.setattr(positional_index, "PHRASES_PER_BLOCK", 8)
    monkeypatch.setattr(positional_index, "CANDIDATES_AT_ONCE", 50)
    texts = [generate_text(seed, seed % 40, "aaabbcd") for seed in range(60)]
    phrases = [
        (str(seed), generate_text(seed, 1 + seed % 5, "abcde").split())
        for seed in range(25)
    ]
    PositionalIndex.build(
        make_numbered_documents(spark, texts),
        str(tmp_path / "index"),
        segment_bytes=300,
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    matches_df = index.search(
        spark.createDataFrame(phrases, "label string, words array<string>"), slop
    )
    assert sorted(map(tuple, matches_df.collect())) == sorted(
        (label, doc_id, *span)
        for label, phrase in phrases
        for doc_id, text in enumerate(texts)
        for span in find_minimal_match_spans(text.split(), phrase, slop)
    )


def test_one_off_search_stores_only_required_postings(spark, monkeypatch):
    stored_postings = []
    original_search = decontamination.contamination_in

    def search_and_record(index, *args):
        stored_postings.extend(index.rows.collect())
        return original_search(index, *args)

    monkeypatch.setattr(decontamination, "contamination_in", search_and_record)
    texts = [f"{generate_text(1, 500)} needle thread", generate_text(2, 500), None]
    items = [(1, "Needle, thread")]
    actual = index_by_key(
        find_contamination(
            make_numbered_documents(spark, texts), create_benchmark_df(spark, items)
        ),
        "doc_id",
    )
    assert {row.term for row in stored_postings} == {"needle", "thread", None}
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].items() >= brute_force_contamination(text, items).items()


def test_gap_encoding_round_trips_and_uses_one_byte_per_small_gap():
    gaps = [2**bits + delta for bits in (7, 14, 21, 28) for delta in (-1, 0, 1)]
    position_lists = [[2**31 - 1], range(0, 3000, 3), np.cumsum(gaps), [0]]
    positions = np.concatenate(position_lists)
    offsets = np.cumsum([0, *map(len, position_lists)])
    encoded = positional_index._encode_gaps(positions.astype(np.uint32), offsets)
    assert len(encoded[1].as_py()) == 1000
    assert (
        positional_index._decode_gaps(encoded, offsets).tolist() == positions.tolist()
    )


def test_drop_contaminated_deduplicates_clean_documents_and_preserves_columns(spark):
    rows = [
        (1, "a b INSERTED c d"),
        (2, "a"),
        (2, "clean"),
        (2, "clean"),
        (None, "clean"),
    ]
    docs = documents(spark, rows)
    clean_df = drop_contaminated(
        docs, create_benchmark_df(spark, [(1, "a b c d")]), ContaminationRule(slop=1)
    )
    assert clean_df.columns == docs.columns
    assert [(row["doc_id"], row["text"]) for row in collect_records(clean_df)] == [
        (2, "clean")
    ]


def test_empty_tables(spark):
    assert (
        collect_records(
            find_contamination(
                documents(spark, []), create_benchmark_df(spark, [(1, "a")])
            )
        )
        == []
    )
    (row,) = collect_records(
        find_contamination(
            make_numbered_documents(spark, ["a"]), create_benchmark_df(spark, [])
        )
    )
    assert row.items() >= brute_force_contamination("a", []).items()


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()
    actual = index_by_key(queries.benchmark_contamination(spark, small_dir), "doc_id")
    for doc in collect_records(spark.read.parquet(f"{small_dir}/documents.parquet")):
        expected = brute_force_contamination(doc["text"], items)
        item_ids = expected.pop("item_ids")
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected |= {
            "doc_id": doc["doc_id"],
            "n_items": len(item_ids),
            "items_sha256": digest,
        }
        assert actual[doc["doc_id"]] == expected
    assert any(row["contaminated"] for row in actual.values())
