import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from churnmart.llm import blocks, near_duplicates, queries
from churnmart.llm.components import connected_components
from churnmart.llm.minmax_hash import compute_signatures
from churnmart.llm.near_duplicates import (
    NearDuplicateRule,
    drop_near_duplicates,
    find_near_duplicates,
)
from churnmart.sources.scratch import work_tables
from tests.comparison import index_by_key, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    make_numbered_documents,
    generate_text,
)


def brute_force_near_duplicates(texts, shingle_size):
    def build_shingles(text):
        words = tuple(re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)))
        return {
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged_ids = {component_ids[a], component_ids[b]}
            component_ids |= {
                doc_id: min(merged_ids)
                for doc_id, component_id in component_ids.items()
                if component_id in merged_ids
            }
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, component_id in component_ids.items()
    }


def apply_random_edits(text, seed, num_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def test_groups_match_all_pairs_comparison(cluster_like):
    long_text = generate_text(1, 30_000)
    chain_words = generate_text(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        *("a b c d e", "A b\nc d e f", "u v w x", "u v w x y"),
        *(long_text, apply_random_edits(long_text, 0, 500)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            apply_random_edits(generate_text(3, 100), seed, seed % 9)
            for seed in range(120)
        ),
        *(
            f"{generate_text(4, 100)} {generate_text(10 + seed // 2, 14 + seed % 2)}"
            for seed in range(60)
        ),
    ]
    random.Random(0).shuffle(texts)
    rule = NearDuplicateRule(shingle_words=2, block_shingles=3000)
    actual = index_by_key(
        find_near_duplicates(make_numbered_documents(cluster_like, texts), rule),
        "doc_id",
    )
    assert actual == brute_force_near_duplicates(dict(enumerate(texts)), 2)


def test_pages_sharing_template_skip_pairwise_comparison(spark, monkeypatch):
    fringe_sizes = []
    original_confirmed_links = near_duplicates._confirmed_links

    def confirm_and_record(members, texts, rule, save):
        fringe_df = members.filter(members["role"] == near_duplicates.FRINGE)
        fringe_sizes.extend(
            row["count"] for row in fringe_df.groupBy("group").count().collect()
        )
        return original_confirmed_links(members, texts, rule, save)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", confirm_and_record)
    pages = make_numbered_documents(
        spark,
        [
            f"{generate_text(0, 100)} {generate_text(seed, 20)}"
            for seed in range(1, 400)
        ],
    )
    result_df = find_near_duplicates(pages, NearDuplicateRule(block_shingles=3000))
    assert result_df.filter("kept").count() == 399 and max(fringe_sizes) < 20


def test_page_in_hot_bucket_matches_near_duplicates_outside_hot_buckets(spark):
    template = generate_text(0, 100)
    boilerplate_pages = [
        f"{template} {generate_text(seed, 20)}" for seed in range(1, 100)
    ]
    pages = [f"{template} {generate_text(seed, 100)}" for seed in range(100, 120)]
    # Each excerpt's two whitespace variants outnumber the source page, so the page gets the FRINGE role.
    excerpts = [
        separator.join(page.split()[35:]) for page in pages for separator in " \n"
    ]
    texts = [*boilerplate_pages, *excerpts, *pages]
    result_df = find_near_duplicates(
        make_numbered_documents(spark, texts), NearDuplicateRule(block_shingles=3000)
    )
    assert result_df.filter("kept").count() == len(boilerplate_pages) + len(pages)
    assert index_by_key(result_df, "doc_id") == brute_force_near_duplicates(
        dict(enumerate(texts)), 5
    )


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    texts = [
        " ".join(f"{n}w{w}" for w in range(start, start + 3))
        for n in range(3000)
        for start in (0, 1)
    ]
    signatures = compute_signatures(
        blocks.split_words(pa.array(texts), blocks.BY_WHITESPACE), 1, 32
    )
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.8 * 0.5 * 0.5 / 64


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((1000, n) for n in range(100, 400)),
        (7, 7),
        (2000, 2000),
    ]
    with work_tables(spark, "test") as save:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long"), save
        ).collect()
    star_component = dict.fromkeys([*range(101, 400), 1000], 100)
    assert dict(actual) == dict.fromkeys(range(1, 40), 0) | star_component


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (-3, apply_random_edits(text, 1, 1)),
        (None, "no id"),
        (8, None),
        (9, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and index_by_key(
        deduplicated_df, "doc_id"
    ).keys() == {-3, 8, 9}


def test_empty_table(spark):
    assert collect_records(find_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    texts = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = index_by_key(queries.near_duplicate_groups(spark, small_dir), "doc_id")
    assert actual == brute_force_near_duplicates(dict(texts), 2)
