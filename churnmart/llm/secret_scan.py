"""Credential detection and redaction.

Regexes alone cannot distinguish a token from a commit hash or a placeholder, so they only generate
candidates. A random forest trained on reviewed findings then filters out the false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm import starter_examples, trees
from churnmart.llm.arrays import count_matches, replace_byte_spans
from churnmart.llm.documents import text_or_empty
from churnmart.llm.spans import (
    CandidateGenerator,
    keyword_distance,
    find_spans,
    finding,
    drop_nested_spans,
)

REDACTION_MARKER = "[SECRET]"

# Documented token prefixes of widely used services.
VENDOR_PREFIX = (
    r"(?:AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|sk[_-]|xox[abp]-|AIza|eyJ|-----BEGIN)"
)
# Matches a digit or part of any vendor prefix. Leading with a few rare characters keeps it fast.
TOKEN_HINT = "[0-9_IJ-](?<=[0-9_-]|AKI|ASI|AI|eyJ)"

GENERATORS = [
    CandidateGenerator(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++"
        r"(?:-----END [A-Z ]{11,31}-----)?",
        "PRIVATE KEY",
    ),
    CandidateGenerator(
        "url_password", r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s:/@]{3,}+(?=@)", "[=:]"
    ),
    CandidateGenerator(
        "assigned_value",
        r"""(?<=[=:]["']|[=:] ["']?|=)[^\s"'=,;][^\s"',;]{5,}+""",
        "[=:]",
    ),
    CandidateGenerator(
        "long_token",
        rf"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9]|{VENDOR_PREFIX})"
        r"[\w+/-]{20,}+(?:\.[\w-]{10,}+)*+={0,2}",
        TOKEN_HINT,
    ),
]

# Words that are common in identifiers and placeholders but unlikely in random strings.
DICTIONARY = """
    access account admin api app auth base build cache change check class client code com config
    create data default demo dev dummy env environ example fake false field file find from get here
    host http index input insert item key list local login main model name new none null number
    option output pass password path placeholder private project public read replace request sample
    secret server service set settings src string test text the todo token true type update url
    user value version with word write your
""".split()

# Keywords that typically precede a credential or a benign random-looking value, respectively.
SECRET_KEYWORDS = (
    "token key apikey secret password passwd pwd credential bearer authorization auth"
)
NEGATIVE_KEYWORDS = (
    "sha sha1 sha256 md5 hash checksum digest commit revision etag id uuid integrity"
)

PATH_PATTERNS = {
    "test_path": r"(?i)(?:^|[/_.-])(?:tests?|fixtures?|mocks?|spec)[/_.-]",
    "lock_path": r"(?i)[.-]lock\b|\.sum$|\.min\.js$",
    "settings_path": r"(?i)\.env\b|credential|secret|config|settings",
}


def _build_features(span: Column, path: Column) -> Column:
    value, after = span["value"], span["after"]
    before = F.regexp_replace(span["before"], "(?<=[a-z])(?=[A-Z])", " ")
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    features = {
        "length": length,
        "class_transitions": count_matches(value, "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
        / length,
        "repeated_characters": count_matches(value, r"(.)(?=\1)") / length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "punctuation": match_ratio("[^a-zA-Z0-9]"),
        "dictionary_coverage": match_ratio(
            f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}"
        ),
        "vendor_prefix": value.rlike(f"^{VENDOR_PREFIX}"),
        **{name: path.rlike(pattern) for name, pattern in PATH_PATTERNS.items()},
        "secret_cue": keyword_distance(before, SECRET_KEYWORDS),
        "harmless_cue": keyword_distance(before, NEGATIVE_KEYWORDS),
        "assigned": before.rlike("[=:] ?[\"']?$"),
        "before_host": after.startswith("@"),
        "called_an_example": after.rlike(
            r"(?i)\b(?:dummy|fake|placeholder|not real)\b"
        ),
    }
    return trees.feature_array(features)


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per candidate secret, for manual labelling.

    The output has the span fields from `spans.find_spans`, the `path`, and the full input `row`.
    """
    candidates = find_spans(text_or_empty(), GENERATORS).alias("proposed")
    candidates_df = docs.select(
        F.struct("*").alias("row"), F.col(path).alias("path"), candidates
    )
    return candidates_df.select("row", "path", F.inline("proposed"))


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector backed by a random forest compiled to SQL.

    `votes_sql` computes the fraction of trees that classify a candidate as a secret. Candidates
    scoring at or above `threshold` are reported.

    Null or empty texts have no findings and are left unchanged. Long texts are not truncated, and
    null paths are treated as empty. Rows with null or duplicate IDs are processed independently,
    and empty input yields empty output. Scanning requires no shuffle.
    """

    votes_sql: str
    threshold: float = 0.5

    @classmethod
    def fit(cls, findings: DataFrame, max_examples: int = 100_000) -> SecretScanner:
        """Train on up to `max_examples` rows from `find_candidates` with a boolean `is_secret`."""
        span = F.struct(
            *(text_or_empty(name).alias(name) for name in ("value", "before", "after"))
        )
        examples = findings.select(
            "value",
            _build_features(span, text_or_empty("path")).alias("x"),
            F.col("is_secret").alias("label"),
        )
        forest = RandomForestClassifier(
            numTrees=25, maxDepth=8, featureSubsetStrategy="0.4", seed=1
        )
        return cls(
            trees.ensemble_to_sql(
                forest.fit(trees.sample_training_data(examples, max_examples))
            )
        )

    @classmethod
    def starter(cls, spark: SparkSession) -> SecretScanner:
        """Train a scanner on synthetic examples, for corpora with no reviewed findings."""
        examples = starter_examples.generate_examples(
            spark, starter_examples.SECRET_TEMPLATES, 4000
        )
        start, end = F.col("start"), F.col("end")
        is_secret = F.exists(
            "row.spans", lambda s: (s["start"] == start) & (s["end"] <= end)
        )
        return cls.fit(
            find_candidates(examples, "path").withColumn("is_secret", is_secret)
        )

    def scan(self, docs: DataFrame, path: str = "source") -> DataFrame:
        """Return `doc_id`, `n_candidates`, detected `secrets` and redacted `text` for each row.

        `path` names the file path or URL column; extra columns are ignored. Each secret has
        `start` and `end` (in code points), `byte_start`, `byte_end`, `kind` and `probability`.
        """
        return self._scanned(docs, path).select(
            "row.doc_id", "n_candidates", "secrets", "text"
        )

    def redact(self, docs: DataFrame, path: str = "source") -> DataFrame:
        """Redact secrets in `text` and update `n_chars` if present, keeping all rows and columns."""
        row = F.col("row").withField("text", F.col("text"))
        if "n_chars" in docs.columns:
            redacted_length = F.when(F.array_size("secrets") > 0, F.length("text"))
            row = row.withField("n_chars", F.coalesce(redacted_length, "row.n_chars"))
        return self._scanned(docs, path).select(row.alias("row")).select("row.*")

    def _scanned(self, docs: DataFrame, path: str) -> DataFrame:
        scored = F.zip_with(
            "proposed", trees.score_feature_arrays("x", self.votes_sql), finding
        )
        secrets = drop_nested_spans(
            F.filter(scored, lambda span: span["probability"] >= self.threshold)
        )
        redacted = replace_byte_spans(
            F.col("row.text"), F.col("secrets"), lambda _: F.lit(REDACTION_MARKER)
        )
        return (
            docs.select(
                F.struct("*").alias("row"),
                text_or_empty(path).alias("path"),
                find_spans(text_or_empty(), GENERATORS).alias("proposed"),
            )
            .withColumn(
                "x",
                F.transform(
                    "proposed", lambda span: _build_features(span, F.col("path"))
                ),
            )
            .select(
                "row",
                F.array_size("proposed").alias("n_candidates"),
                secrets.alias("secrets"),
            )
            .withColumn("text", redacted)
        )
