import math
import zlib
from collections import Counter, defaultdict

import pytest

from churnmart.llm import queries
from churnmart.llm.ppm import PpmModel
from churnmart.llm.unigram import unigram_scores
from tests.comparison import index_by_key, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
)


class ReferencePpmModel:
    """Byte-level reference implementation of PPM, using escape method C with exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for start in range(order + 1):
                    self.seen[context[start:]][byte] += 1

    def steps(self, text):
        padded = b"\xff" * self.order + (text or "").encode() + b"\xff"
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def probability(self, context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            byte_counts = {
                b: n for b, n in self.seen[context[start:]].items() if b not in excluded
            }
            total = sum(byte_counts.values()) + len(byte_counts)
            if byte in byte_counts:
                return escape_prob * byte_counts[byte] / total
            escape_prob *= len(byte_counts) / total if byte_counts else 1
            excluded |= byte_counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        ngram_counts = Counter(self.steps(text))
        return sum(
            n * math.log10(self.probability(*ngram))
            for ngram, n in ngram_counts.items()
        )


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(text, counts):
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    token_counts = [counts[token] for token in tokenize(text)]
    score = sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts)
    return [
        len(token_counts),
        sum(map(bool, token_counts)),
        counts.total(),
        pytest.approx(score),
    ]


def test_reference_ppm_probabilities_sum_to_one():
    reference_model = ReferencePpmModel(["abracadabra", "cabaret"], 3)
    for context in (b"bra", b"xra", b"zzz", b"\xff\xff\xff"):
        assert sum(
            reference_model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 6])
def test_saved_ppm_model_scores_match_reference(spark, tmp_path, order):
    training = [*EDGE_CASE_TEXTS[:6], *(generate_text(seed, 30) for seed in range(20))]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30),
        generate_text(99, 30),
        generate_text(100, 10_000),
    ]
    PpmModel.train(
        make_numbered_documents(spark, training), order, str(tmp_path / "model")
    )
    scored_df = PpmModel.open(spark, str(tmp_path / "model")).score(
        make_numbered_documents(spark, texts)
    )
    actual = index_by_key(scored_df, "doc_id")
    reference_model = ReferencePpmModel(training, order)
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["log10_probability"] == pytest.approx(
            reference_model.score(text)
        )
        assert actual[doc_id]["n_bytes"] == len((text or "").encode())


@pytest.mark.parametrize("training", [[], [None, "one ONE two", generate_text(1, 100)]])
def test_unigram_scores_match_reference(spark, training):
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 20_000)]
    counts = Counter(token for text in training for token in tokenize(text))
    actual = index_by_key(
        unigram_scores(
            make_numbered_documents(spark, texts),
            make_numbered_documents(spark, training),
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        assert list(actual[doc_id].values()) == [
            doc_id,
            *reference_unigram_scores(text, counts),
        ]


def test_ppm_handles_empty_tables_and_null_or_duplicate_ids(spark):
    empty_model = PpmModel.train(documents(spark, []))
    (row,) = collect_records(
        empty_model.score(documents(spark, [(None, "a"), (1, "abc"), (1, "abc")]))
    )
    assert (row["doc_id"], row["bits_per_byte"]) == (1, pytest.approx(8))
    assert collect_records(empty_model.score(documents(spark, []))) == []


def test_query_excludes_held_out_documents_from_training(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    training = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    counts = Counter(token for text in training for token in tokenize(text))
    actual = index_by_key(queries.language_model_scores(spark, small_dir), "doc_id")
    reference_model = ReferencePpmModel(training, 4)
    for doc_id, text in texts.items():
        expected = [
            doc_id,
            doc_id in held_out_ids,
            *reference_unigram_scores(text, counts),
        ]
        assert list(actual[doc_id].values())[:6] == expected
    for doc_id in held_out_ids:
        assert actual[doc_id]["score"] == pytest.approx(
            reference_model.score(texts[doc_id])
        )
