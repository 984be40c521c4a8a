import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from churnmart.llm.queries import PACKING_TOKENIZER
from churnmart.llm.tokenizing import tokenizer_path
from tests.comparison import collect_records
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

BENCHMARK_ITEM = generate_text(1000, 30)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    def write_corpus(docs):
        tables = {
            "documents": docs,
            "labels": spark.createDataFrame(
                [(300, 1), (100, 0)], "doc_id long, toxic int"
            ),
            "benchmark": spark.createDataFrame(
                [(1, BENCHMARK_ITEM)], "item_id long, text string"
            ),
        }
        for name, table in tables.items():
            table.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    clean = dict(
        enumerate(
            [*EDGE_CASE_TEXTS[:4], *EDGE_CASE_TEXTS[5:], generate_text(0, 30_000)]
        )
    )
    clean |= {doc_id: generate_text(doc_id, 120) for doc_id in range(100, 200)}
    # The toxic text and the credential are synthetic test data.
    toxic = {
        doc_id: f"{generate_text(doc_id, 40)} you idiot, worthless scum"
        for doc_id in range(300, 320)
    }
    with_secret = {
        600: f'{generate_text(600, 40)} token = "{hashlib.sha1(b"test").hexdigest()}"'
    }
    duplicates = {400: clean[100], 401: f"{clean[101]} more"}
    contaminated = {500: f"{generate_text(500, 60)} {BENCHMARK_ITEM}"}
    texts = clean | toxic | duplicates | contaminated | with_secret
    docs = documents(spark, [*texts.items(), (102, clean[102]), (None, "nameless")])

    pieces = collect_records(
        corpus_pipeline.run(spark, corpus_dir(docs), str(tmp_path / "out"))
    )

    remaining_ids = {*texts, None}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic, [*duplicates, None], contaminated, []]
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        remaining_ids -= set(dropped_ids)
        assert (
            stage_df.dtypes == docs.dtypes
            and {row["doc_id"] for row in collect_records(stage_df)} == remaining_ids
        )
    token_ids = dict.fromkeys(remaining_ids, b"")
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids[piece["doc_id"]] += piece["ids"]
    decode = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER)).decode
    decoded = {
        doc_id: decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist(), False)
        for doc_id, token_bytes in token_ids.items()
    }
    redacted = {600: f'{generate_text(600, 40)} token = "[SECRET]"'}
    assert decoded == {doc_id: text or "" for doc_id, text in clean.items()} | redacted


def test_empty_corpus_produces_no_pieces(spark, corpus_dir):
    assert (
        collect_records(corpus_pipeline.run(spark, corpus_dir(documents(spark, []))))
        == []
    )
