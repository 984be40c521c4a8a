"""Detect and redact personally identifiable information (PII).

Strict rules match email addresses, IPv4 addresses, valid card numbers and international phone
numbers; their spans are always accepted. Loose generators produce many more candidates, often on
the same digits. Gradient-boosted trees score each candidate by its format and context, and it is
accepted if its calibrated probability meets the threshold for its kind.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm import starter_examples, trees
from churnmart.llm.arrays import count_matches, let, replace_byte_spans
from churnmart.llm.documents import text_or_empty
from churnmart.llm.spans import (
    CandidateGenerator,
    keyword_distance,
    find_spans,
    finding,
    drop_nested_spans,
)
from churnmart.runtime import checkpoint

# Possessive quantifiers prevent stack overflows in Java's regex engine on long runs, and the
# lookbehinds prevent retries inside a run that has already failed. Neither changes what is matched.
STRICT_GENERATORS = [
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++"),
    CandidateGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]

_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+"

LOOSE_GENERATORS = [
    CandidateGenerator(
        "email",
        rf"(?<![\w.])[\w.]{{1,64}}+{_AT}\w{{1,63}}+{_DOT}[a-z]{{2,6}}\b",
        rf"at[\]) ] ?\w{{1,63}}+{_DOT}[a-z]",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])", ":"
    ),
    CandidateGenerator("card", r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)"),
    CandidateGenerator(
        "phone", r"(?<![\w(])(?:\(\d{2,4}\) ?|\d{2,4}[ .-]?)?\d{3}[ .-]?\d{4}(?!\w)"
    ),
    CandidateGenerator("id", r"(?<!\w)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\w)"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "birthdate",
        rf"(?<!\w)(?:\d{{1,4}}[./-]\d\d?[./-]|\d\d? {_MONTH} |{_MONTH} \d\d?, )\d{{2,4}}(?!\w)",
    ),
    CandidateGenerator("address", rf"(?<!\w)\d{{1,5}}(?: {_CAPITALISED}){{2,4}}"),
    CandidateGenerator(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,30}}+(?: {_CAPITALISED}){{1,2}}",
        " ",
    ),
]

PII_KINDS = list(
    dict.fromkeys(generator.kind for generator in STRICT_GENERATORS + LOOSE_GENERATORS)
)

# Keywords that precede each kind of PII, and keywords that precede or follow non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write",
    "ip": "ip client host address",
    "card": "card visa mastercard amex karte carte tarjeta",
    "phone": "call tel phone telephone mobile fax telefon",
    "id": "ssn security passport taxpayer",
    "iban": "iban bank account konto compte cuenta",
    "birthdate": "born birth birthday dob geboren naissance nacimiento",
    "address": "address live resident ship adresse",
    "name": "mr mrs ms dr name patient signed herr frau madame monsieur",
}
NEGATIVE_KEYWORDS = "order invoice tracking isbn serial sku total version chapter time published updated"
UNIT_PATTERN = r"(?i)^ ?(?:eur|usd|bytes|views|km|kg|ms)\b"
STREET_PATTERN = r" (?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Way|Square)$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0), to_luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _by_kind(span: Column, values_by_kind: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(span["kind"] == kind, value) for kind, value in values_by_kind.items())
    )


def _is_valid(span: Column) -> Column:
    def validate(digits: Column) -> Column:
        checks = {
            "email": F.lit(True),
            "ip": ~span["value"].rlike(
                r"[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]"
            ),
            "card": F.length(digits).between(14, 19) & _passes_luhn(digits),
            "phone": F.length(digits).between(10, 15),
        }
        return _by_kind(span, checks)

    return let(_digits(span["value"]), validate)


def find_strict_matches(text: Column) -> Column:
    """Return the spans that the strict rules accept. Invalid matches are not retried."""
    valid_spans = F.filter(find_spans(text, STRICT_GENERATORS), _is_valid)
    return F.transform(valid_spans, lambda span: finding(span, F.lit(1.0)))


def _build_features(span: Column) -> Column:
    value = span["value"]
    left_context = span["before"]
    right_context = span["after"]
    features = {
        **{kind: span["kind"] == kind for kind in PII_KINDS},
        "length": F.length(value),
        "digits": count_matches(value, "[0-9]"),
        "letters": count_matches(value, r"\p{L}"),
        "separators": count_matches(value, "[ .:/-]"),
        "dashes": count_matches(value, "-"),
        "brackets": value.rlike(r"[\[(]"),
        "luhn": _passes_luhn(_digits(value)),
        "street": value.rlike(STREET_PATTERN),
        "own_cue": _by_kind(
            span,
            {
                kind: keyword_distance(left_context, CONTEXT_KEYWORDS[kind])
                for kind in PII_KINDS
            },
        ),
        "any_cue": keyword_distance(left_context, " ".join(CONTEXT_KEYWORDS.values())),
        "harmless_cue": keyword_distance(left_context, NEGATIVE_KEYWORDS),
        "unit_follows": right_context.rlike(UNIT_PATTERN),
        "inside_longer_number": left_context.rlike(r"\d\)?[ .-]?$")
        | right_context.rlike(r"^[ .-]?\d"),
    }
    return trees.feature_array(features)


@dataclass(frozen=True)
class PersonalDataScanner:
    """Detects PII using a SQL expression for calibrated probability and a threshold per kind."""

    probability_sql: str
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        annotated_docs: DataFrame,
        max_examples: int = 100_000,
        recall_weight: float = 2.0,
    ) -> PersonalDataScanner:
        """Fit on rows of `text` and their ground-truth `spans` (kind, start, end).

        A candidate is positive if it overlaps a ground-truth span of the same kind. Of at most
        `max_examples` candidates, three quarters train the trees. The rest are held out to
        calibrate the margins (Platt scaling) and tune thresholds by F-beta score, with
        `recall_weight` as beta.
        """
        span = F.col("span")

        def matches_candidate(true_span: Column) -> Column:
            overlaps = (true_span["start"] < span["end"]) & (
                span["start"] < true_span["end"]
            )
            return overlaps & (true_span["kind"] == span["kind"])

        with_candidates = annotated_docs.select(
            "spans", find_spans(text_or_empty(), LOOSE_GENERATORS).alias("proposed")
        )
        candidates = with_candidates.select(
            "spans", F.explode("proposed").alias("span")
        ).select(
            "span.value",
            _build_features(span).alias("x"),
            F.exists(F.coalesce("spans", F.array()), matches_candidate).alias("label"),
        )
        sample = trees.sample_training_data(candidates, max_examples)
        is_holdout = F.col("lot") % 4 == 0
        gbt = GBTClassifier(
            maxIter=12, maxDepth=6, stepSize=0.5, minInstancesPerNode=5, seed=1
        )
        ensemble_sql = trees.ensemble_to_sql(gbt.fit(sample.filter(~is_holdout)))

        margins = checkpoint(
            sample.filter(is_holdout).select(
                "label",
                F.element_at(
                    F.lit(PII_KINDS), F.array_position("x", 1.0).cast("int")
                ).alias("kind"),
                trees.score_feature_arrays("array(x)", ensemble_sql).alias("margin"),
            )
        )
        calibrator = LogisticRegression(maxIter=10, regParam=0.001).fit(
            margins.withColumn("features", array_to_vector("margin"))
        )
        slope = float(calibrator.coefficients[0])
        intercept = calibrator.intercept

        def to_probability_sql(margin_sql: str) -> str:
            return f"1 / (1 + exp(-({slope}D * ({margin_sql}) + {intercept}D)))"

        scored = margins.withColumn(
            "probability", F.expr(to_probability_sql("margin[0]"))
        )
        return cls(
            to_probability_sql(ensemble_sql), _tune_thresholds(scored, recall_weight)
        )

    @classmethod
    def starter(cls, spark: SparkSession) -> PersonalDataScanner:
        """Fit a scanner on synthetic examples, for corpora without annotations."""
        return cls.fit(
            starter_examples.generate_examples(
                spark, starter_examples.PERSONAL_DATA_TEMPLATES, 6000
            )
        )

    def scan(
        self,
        docs: DataFrame,
        replacement_fn: Callable[[Column], Column] = lambda span: F.format_string(
            "[%S]", span["kind"]
        ),
    ) -> DataFrame:
        """Detect and redact PII in every row, without a shuffle.

        Returns `doc_id`, `strict_spans`, all `spans` and the redacted `text`.

        Spans have `start` and `end` (code points), `byte_start`, `byte_end`, `kind` and
        `probability`, and are sorted by start. A candidate nested in another span is dropped, as is
        the less probable of two with the same range. Thresholds are inclusive.

        A null or empty text has no spans and is returned unchanged; long texts are not truncated.
        Rows with a null or duplicate id are processed independently, empty input gives empty
        output, and other columns are ignored.
        """
        text = text_or_empty()
        thresholds = {kind: F.lit(self.thresholds.get(kind, 0.5)) for kind in PII_KINDS}
        scored_spans = F.zip_with(
            "proposed", trees.score_feature_arrays("x", self.probability_sql), finding
        )
        accepted_spans = F.filter(
            scored_spans, lambda span: span["probability"] >= _by_kind(span, thresholds)
        )
        spans = F.concat(
            "strict_spans", drop_nested_spans(F.concat("strict_spans", accepted_spans))
        )
        return (
            docs.select(
                "doc_id",
                "text",
                F.sort_array(find_strict_matches(text)).alias("strict_spans"),
                find_spans(text, LOOSE_GENERATORS).alias("proposed"),
            )
            .withColumn("x", F.transform("proposed", _build_features))
            .select(
                "doc_id", "strict_spans", _sorted_distinct(spans).alias("spans"), "text"
            )
            .withColumn(
                "text",
                replace_byte_spans(F.col("text"), F.col("spans"), replacement_fn),
            )
        )


def _sorted_distinct(values: Column) -> Column:
    """Sort and deduplicate an array, avoiding the quadratic cost of `array_distinct` on structs."""
    return let(
        F.sort_array(values),
        lambda xs: F.filter(xs, lambda x, i: ~x.eqNullSafe(F.get(xs, i - 1))),
    )


def _tune_thresholds(scored: DataFrame, recall_weight: float) -> dict[str, float]:
    """Return the threshold with the best F-beta score per kind, breaking ties towards 0.5."""
    threshold = F.col("threshold")
    label = F.col("label")
    prediction = (F.col("probability") >= threshold).cast("double")
    f_score = F.try_divide(
        F.sum(prediction * label), recall_weight**2 * F.sum(label) + F.sum(prediction)
    )
    sort_key = F.struct(F.zeroifnull("f_score"), -F.abs(threshold - 0.5), threshold)
    best_thresholds = (
        scored.withColumn(
            "threshold", F.explode(F.lit([step / 20 for step in range(1, 20)]))
        )
        .groupBy("kind", "threshold")
        .agg(f_score.alias("f_score"))
        .groupBy("kind")
        .agg(F.max_by(threshold, sort_key))
    )
    return dict(best_thresholds.collect())
