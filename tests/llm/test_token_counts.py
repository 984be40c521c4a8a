import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from churnmart.llm import queries, tokenizing
from churnmart.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_words,
)
from churnmart.llm.tokenizing import ChunkCache, read_tokenizer, tokenizer_path
from tests.comparison import index_by_key, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    get_physical_plan,
    generate_text,
)

FRAGMENTS = [" ", "\n", " ", " ", "\u0085", "'s", "é", "́", "A", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path(queries.COUNTING_TOKENIZER)


def reference_token_counts(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [len(encoding) for encoding in encodings]


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_token_counts_match_reference_tokenizer(name):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    counter = TokenCounter(read_tokenizer(tokenizer_path(name)))

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_counts_match(texts):
        expected = [
            len(reference_tokenizer.encode(text, add_special_tokens=False))
            for text in texts
        ]
        assert counter.count(pa.array(texts)).tolist() == expected

    assert_counts_match()


def test_counts_edge_case_and_long_texts_without_truncation(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    actual = index_by_key(
        count_tokens(make_numbered_documents(spark, texts), vocabulary), "doc_id"
    )
    texts = [text or "" for text in texts]
    assert [actual[n]["n_tokens"] for n in range(len(texts))] == reference_token_counts(
        vocabulary, texts
    )
    assert [actual[n]["n_bytes"] for n in range(len(texts))] == [
        len(t.encode()) for t in texts
    ]


def test_preserves_rows_with_null_or_duplicate_ids(spark, vocabulary):
    docs_df = documents(spark, [(None, "a cat"), (1, "a cat"), (1, "a cat")])
    assert [
        row["n_tokens"] for row in collect_records(count_tokens(docs_df, vocabulary))
    ] == [2, 2, 2]
    assert collect_records(count_tokens(documents(spark, []), vocabulary)) == []


def test_single_token_words_exclude_entries_unreachable_by_merges():
    vocab = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocab, [("a", "b"), ("b", "c"), ("a", "bc")]))
    assert find_single_token_words(tokenizer) == {"a", "b", "c", "ab", "bc"}


def test_rejects_tokenizer_that_can_merge_across_word_boundaries(tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.save(str(tmp_path / "spanning.json"))
    with pytest.raises(ValueError, match="neither"):
        read_tokenizer(str(tmp_path / "spanning.json"))


def test_read_tokenizer_disables_truncation(tmp_path, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "truncating.json"))
    assert (
        json.loads(read_tokenizer(str(tmp_path / "truncating.json")))["truncation"]
        is None
    )


def test_full_cache_evicts_only_newest_entries(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_CHUNKS", 4)
    cache_misses = []
    cache = ChunkCache(lambda texts: cache_misses.extend(texts) or map(len, texts))
    words = pa.array([b"x" * size for size in range(1, 7)])
    assert cache.results(words) == cache.results(words) == [1, 2, 3, 4, 5, 6]
    assert [len(text) for text in cache_misses[6:]] == [4, 5, 6]


def test_query_matches_reference_tokenizer_without_shuffle(
    spark, small_dir, vocabulary
):
    docs = collect_records(spark.read.parquet(f"{small_dir}/documents.parquet"))
    result_df = queries.token_counts(spark, small_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    actual = index_by_key(result_df, "doc_id")
    for doc, count in zip(
        docs, reference_token_counts(vocabulary, [doc["text"] for doc in docs])
    ):
        row = actual[doc["doc_id"]]
        assert (row["n_tokens"], row["over_limit"]) == (count, count > 2048)
