import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from churnmart.llm import queries, starter_examples
from churnmart.llm.personal_data import (
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    PersonalDataScanner,
)
from churnmart.llm.spans import find_spans
from tests.comparison import index_by_key, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    get_physical_plan,
)


def is_luhn_valid(digits):
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}


def brute_force_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def get_span_keys(spans):
    return {(span["kind"], span["start"], span["end"]) for span in spans}


@pytest.fixture(scope="module")
def scanner(spark):
    return PersonalDataScanner.starter(spark)


def test_strict_spans_match_reference_regexes_and_are_always_reported(spark, scanner):
    # All addresses and numbers in this file are synthetic test data.
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "😀",
        "é",
        "255",
        "256",
        "0007",
    ]
    fragments += ["1.2.3", "(5)", "4111 1111 1111 1111", "+49 30 1234567"]
    random_texts = [
        "".join(random.Random(seed).choices(fragments, k=12)) for seed in range(400)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "a@b.c_d@e.f"]
    actual = index_by_key(scanner.scan(make_numbered_documents(spark, texts)), "doc_id")
    for doc_id, text in enumerate(texts):
        assert get_span_keys(actual[doc_id]["strict_spans"]) == set(
            brute_force_pii_spans(text)
        )
        assert get_span_keys(actual[doc_id]["spans"]) >= set(
            brute_force_pii_spans(text)
        )
    assert [
        actual[doc_id]["text"] for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS


def test_loose_candidates_are_classified_by_context(spark, scanner):
    expected_redactions = {
        "😀 Please call 2025550143 today.": "😀 Please call [PHONE] today.",
        "Your order 2025550143 has shipped.": None,
        "Her card 4111111111111112 bounced.": "Her card [CARD] bounced.",
        "The lot 4111111111111112 sold.": None,
        "She was born on 1984-03-12 in Lyon.": "She was born on [BIRTHDATE] in Lyon.",
        "It was published 1984-03-12 in print.": None,
        "Ask Dr. Erika Musterfrau about it.": "Ask Dr. [NAME] about it.",
        "Licensed under the Apache License, Version 2.0.": None,
        "é jo@mail.example, jo [at] mail [dot] org": "é [EMAIL], [EMAIL]",
        "It is +1 (202) 555-0143 or 192.0.2.7.": "It is [PHONE] or [IP].",
    }
    actual = index_by_key(
        scanner.scan(make_numbered_documents(spark, expected_redactions)), "doc_id"
    )
    assert [actual[doc_id]["text"] for doc_id in range(len(expected_redactions))] == [
        v or k for k, v in expected_redactions.items()
    ]


def test_prefilter_hints_do_not_drop_pattern_matches(spark):
    # Build synthetic addresses covering every obfuscation variant.
    def build_obfuscations(word):
        delimiters = product(("", " "), "[(", "])", ("", " "))
        return [f" {word} ", *(f"{a}{b}{word}{c}{d}" for a, b, c, d in delimiters)]

    texts = [
        f"jo{at}example{dot}com"
        for at in build_obfuscations("at")
        for dot in [".", *build_obfuscations("dot")]
    ]
    texts += ["a@b.c", "192.0.2.7", "+49 30 1234567", "ab::cd:ef"]
    examples = starter_examples.generate_examples(
        spark, starter_examples.PERSONAL_DATA_TEMPLATES, 300
    )
    docs = make_numbered_documents(
        spark, texts + [row["text"] for row in collect_records(examples)]
    )
    for generator in STRICT_GENERATORS + LOOSE_GENERATORS:
        span_cols = (
            find_spans(F.col("text"), [g])
            for g in (generator, generator._replace(hint=""))
        )
        rows = docs.select(F.array(*span_cols)).collect()
        assert any(unhinted for ((_, unhinted),) in rows)
        assert (
            sum(hinted != unhinted for ((hinted, unhinted),) in rows) == 0
        ), generator.kind


def test_emails_with_spelled_out_at_and_literal_dot_are_classified_by_context(
    spark, scanner
):
    # These addresses are synthetic.
    expected_redactions = {
        "contact jane at example.com": "contact [EMAIL]",
        "Please email jane.doe at example.org today.": "Please email [EMAIL] today.",
        "Have a look at example.com today.": None,
        "The manual is available at example.org": None,
    }
    actual = index_by_key(
        scanner.scan(make_numbered_documents(spark, expected_redactions)), "doc_id"
    )
    assert [actual[doc_id]["text"] for doc_id in range(len(expected_redactions))] == [
        v or k for k, v in expected_redactions.items()
    ]


def test_accuracy_on_held_out_synthetic_examples(spark, scanner):
    held_out = collect_records(
        starter_examples.generate_examples(
            spark, starter_examples.PERSONAL_DATA_TEMPLATES, 7000
        )
    )[6000:]
    actual = index_by_key(
        scanner.scan(make_numbered_documents(spark, [row["text"] for row in held_out])),
        "doc_id",
    )
    num_correct = sum(
        bool(actual[doc_id]["spans"]) == bool(row["spans"])
        for doc_id, row in enumerate(held_out)
    )
    assert num_correct >= 0.95 * len(held_out)


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(
    spark, scanner
):
    texts = ["1" * 300_000 + "@", "a@" + "b." * 100_000 + "c", "é a@b.c " * 30_000]
    actual = index_by_key(scanner.scan(make_numbered_documents(spark, texts)), "doc_id")
    assert [actual[doc_id]["text"] for doc_id in range(3)] == [
        texts[0],
        "[EMAIL]",
        "é [EMAIL] " * 30_000,
    ]


def test_preserves_rows_with_null_or_duplicate_ids(spark, scanner):
    docs = documents(spark, [(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c")])
    assert [row["text"] for row in collect_records(scanner.scan(docs))] == [
        "[EMAIL]"
    ] * 3
    assert collect_records(scanner.scan(documents(spark, []))) == []


def test_query_matches_brute_force_without_python_udfs_or_shuffle(
    spark, small_dir, scanner, monkeypatch
):
    monkeypatch.setattr(PersonalDataScanner, "starter", lambda _: scanner)
    result_df = queries.personal_data_findings(spark, small_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    actual = index_by_key(result_df, "doc_id")
    for doc in collect_records(spark.read.parquet(f"{small_dir}/documents.parquet")):
        spans, row = brute_force_pii_spans(doc["text"]), actual[doc["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PII_RULES
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert re.search("[0-9]", doc["text"]) or not row["spans"]
