import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnmart.llm import queries
from churnmart.llm.cutting_stock import (
    solve_cutting_stock,
    first_fit_decreasing,
    solve_relaxation,
)
from churnmart.llm.packing import assemble_sequences, pack_documents
from churnmart.llm.tokenizing import tokenizer_path
from tests.comparison import assert_same_rows, index_by_key, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path(queries.PACKING_TOKENIZER)


def reference_token_ids(path, texts):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [np.array([*encoding.ids, 0], "<u4").tobytes() for encoding in encodings]


def check_contiguous_and_sum_tokens(pieces, group_col, position_col):
    """Assert that each group's pieces are contiguous from position 0 and return token counts by group."""
    totals = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert piece[position_col] == totals[piece[group_col]] and piece["length"] > 0
        totals[piece[group_col]] += piece["length"]
    return totals


def padding_ratio(pieces, capacity):
    sequence_lengths = check_contiguous_and_sum_tokens(pieces, "sequence_id", "offset")
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return 1 - sequence_lengths.total() / (capacity * len(sequence_lengths))


def build_length_histogram(capacity, counts):
    return np.bincount(list(Counter(counts).elements()), minlength=capacity + 1)


def test_linear_program_reaches_known_optimum():
    demand = build_length_histogram(100, {45: 97, 36: 610, 31: 395, 14: 211})
    assert solve_relaxation(demand, 0).uses.sum() == pytest.approx(452.25)
    assert solve_cutting_stock(demand, 0).total() == 453


def test_column_generation_beats_first_fit_on_its_worst_case():
    demand = build_length_histogram(100, {51: 600, 27: 600, 26: 600, 23: 1200})
    assert sum(count for _, count in first_fit_decreasing(demand, whole=True)) == 1100
    assert solve_cutting_stock(demand, 0).total() == 900


@pytest.mark.parametrize("scale", [1, 30, 10**10])
def test_plans_meet_demand_exactly(scale):
    rng = np.random.default_rng(scale)
    for capacity in (2, 7, 64):
        demand = rng.integers(0, 3 * scale, capacity + 1) * (
            np.arange(capacity + 1) > 0
        )
        plan = solve_cutting_stock(demand, 0)
        packed_counts = sum(
            count * np.bincount(p, minlength=capacity + 1) for p, count in plan.items()
        )
        assert (packed_counts == demand).all() and all(
            sum(pattern) <= capacity for pattern in plan
        )


def test_documents_round_trip_through_pieces_and_sequences(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        generate_text(0, 20_000),
        *(generate_text(n, n % 50) for n in range(300)),
    ]
    packed_df = pack_documents(
        make_numbered_documents(spark, texts), vocabulary, capacity=64
    )
    pieces = sorted(
        collect_records(packed_df), key=lambda piece: (piece["doc_id"], piece["start"])
    )
    pieces_by_doc = groupby(pieces, lambda piece: piece["doc_id"])
    reconstructed_ids = [
        b"".join(piece["ids"] for piece in doc_pieces)
        for _, doc_pieces in pieces_by_doc
    ]
    assert reconstructed_ids == reference_token_ids(vocabulary, texts)
    assert padding_ratio(pieces, 64) < 0.01

    sequences = index_by_key(assemble_sequences(packed_df, 64), "sequence_id")
    for piece in pieces:
        assert sequences[piece["sequence_id"]]["ids"].startswith(
            piece["ids"], 4 * piece["offset"]
        )
    assert_same_rows(
        pack_documents(
            make_numbered_documents(spark, texts, 1), vocabulary, capacity=64
        ),
        packed_df,
    )


def test_remainders_are_split_only_when_padding_exceeds_limit(spark, vocabulary):
    docs = make_numbered_documents(spark, [" a" * 39] * 160)
    assert padding_ratio(collect_records(pack_documents(docs, vocabulary, 64)), 64) == 0
    assert (
        len(collect_records(pack_documents(docs, vocabulary, 64, max_padding=1))) == 160
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(n, n, 0, n, b"\x07\0\0\0" * n) for n in (3, 4)]
    schema = "sequence_id long, doc_id long, offset long, length long, ids binary"
    sequences = assemble_sequences(
        spark.createDataFrame(rows, schema), capacity=8, pad_id=9
    )
    token_ids = {
        row["n_tokens"]: list(np.frombuffer(row["ids"], "<u4"))
        for row in collect_records(sequences)
    }
    assert token_ids == {3: [7, 7, 7, 9, 9, 9, 9, 9], 4: [7, 7, 7, 7]}


def test_packing_handles_empty_table_and_null_or_duplicate_ids(spark, vocabulary):
    docs = documents(spark, [(None, "a"), (1, "a b"), (1, "a b"), (1, None)])
    (piece,) = collect_records(pack_documents(docs, vocabulary))
    assert (piece["doc_id"], piece["length"]) == (1, 3)
    assert collect_records(pack_documents(documents(spark, []), vocabulary)) == []


def test_query_packs_sample_data_with_low_padding(spark, small_dir, vocabulary):
    docs = collect_records(spark.read.parquet(f"{small_dir}/documents.parquet"))
    token_ids = dict(
        zip(
            [d["doc_id"] for d in docs],
            reference_token_ids(vocabulary, [d["text"] for d in docs]),
        )
    )
    pieces = collect_records(queries.packed_pieces(spark, small_dir))
    assert check_contiguous_and_sum_tokens(pieces, "doc_id", "start") == {
        doc_id: len(token_bytes) / 4 for doc_id, token_bytes in token_ids.items()
    }
    for piece in pieces:
        token_bytes = token_ids[piece["doc_id"]]
        assert piece["ids_crc32"] == zlib.crc32(
            token_bytes[4 * piece["start"] :][: 4 * piece["length"]]
        )
        assert piece["doc_tokens"] == len(token_bytes) / 4
    assert padding_ratio(pieces, 1024) < 0.01
