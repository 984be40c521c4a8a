"""A toxicity classifier trained with weak supervision (Ratner et al., 2016).

1. Lexicons are mined from any available labels and added to the supplied labelling functions.
2. Every labelling function votes on every document, and a `LabelModel` estimates their accuracies.
3. A logistic regression on words and stems is trained on the resulting soft labels. It picks up
   terms that no labelling function covers and scores each text independently, in a single pass
   without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.llm import blocks
from churnmart.llm.documents import select_texts, text_or_empty, select_unique_texts
from churnmart.llm.label_model import LabelModel
from churnmart.llm.minmax_hash import compute_signatures
from churnmart.llm.shipping import ship_library
from churnmart.llm.toxicity_voters import (
    DEFAULT_LABELLING_FUNCTIONS,
    Lexicon,
    TextBlock,
    LabellingFunction,
    apply_labelling_functions,
)
from churnmart.operators.ranking import top_n_per_group
from churnmart.sources.scratch import Materializer, work_tables

BLOCK_BYTES = 4 * blocks.MEGABYTE

# Bounds the number of distinct vote patterns used to fit the label model.
MAX_VOTERS = 18

# Minimum ratio of a predictive term's document rate in toxic texts to its rate in clean texts.
# The pseudocount smooths the clean rate so that a few labels cannot flag a common word as toxic.
MIN_LIFT = 5
CLEAN_PSEUDOCOUNT = 3

# Minimum occurrence count and fraction of a text's words for terms to count as dense.
DENSE_HITS, DENSE_SHARE = 2, 0.005

# The classifier's L2 penalty and its prior log-odds for a text with no evidence.
REGULARISATION = 0.1
DEFAULT_BIAS = -4.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with two weights per term: one for presence and one for density.

    Null or empty texts score the same as texts with no matching terms, and long texts are not
    truncated. Scores depend only on `text`, so identical texts get identical scores. A score of
    0.5 or higher is toxic. Rows with null or duplicate IDs are processed independently, and empty
    input yields empty output.
    """

    terms: list[str]
    weights: list[float]
    bias: float
    voter_accuracies: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        labelling_functions: Sequence[LabellingFunction] = DEFAULT_LABELLING_FUNCTIONS,
        max_examples: int = 20_000,
    ) -> ToxicityModel:
        """Train on deduplicated documents (see `deduplicate_documents`) and any available labels.

        `labels` (`doc_id`, `toxic`) may be partial or empty. Null labels are ignored, and conflicts
        resolve to toxic. The label model uses all votes and labels. The lexicons and the classifier
        each train on up to `max_examples` documents and keep every term that is predictive in that
        sample. With no evidence, nothing is classified as toxic.
        """
        texts = select_unique_texts(docs).withColumn("text", F.make_valid_utf8("text"))
        with work_tables(docs.sparkSession, "toxicity") as materialize:
            label = F.max(F.col("toxic").cast("double")).alias("target")
            gold_labels = labels.groupBy("doc_id").agg(label).dropna()
            gold_sample = F.broadcast(_sample_by_hash(gold_labels, max_examples))
            gold_examples = materialize(
                _deduplicate_examples(
                    texts.join(gold_sample, "doc_id").withColumn("weight", F.lit(1.0))
                )
            )
            labelling_functions = [
                *labelling_functions,
                *_build_lexicons(_select_predictive_terms(gold_examples)),
            ]

            soft_labels, accuracies = _infer_soft_labels(
                texts, gold_labels, labelling_functions, materialize
            )
            sample = F.broadcast(_balanced_sample(soft_labels, max_examples))
            examples = materialize(_deduplicate_examples(texts.join(sample, "doc_id")))
            lexicon_terms = {
                t
                for lf in labelling_functions
                if isinstance(lf, Lexicon)
                for t in lf.terms
            }
            terms = sorted(lexicon_terms.union(_select_predictive_terms(examples)))
            return cls(terms, *_fit_classifier(examples, terms), accuracies)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic."""
        terms = self.terms
        weights = np.array(self.weights)
        bias = self.bias

        def predict_proba(block: TextBlock) -> np.ndarray:
            rows, columns, values = _build_features(block, terms)
            return _sigmoid(
                bias + np.bincount(rows, values * weights[columns], len(block.texts))
            )

        return _apply_text_udf(
            predict_proba, "double", F.make_valid_utf8(text_or_empty(text))
        )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` and `toxic` for each row."""
        scored = select_texts(docs).select("doc_id", self.score().alias("score"))
        return scored.withColumn("toxic", F.col("score") >= 0.5)

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out toxic rows, keeping all columns."""
        ship_library(docs.sparkSession)
        return docs.filter(self.score() < 0.5)


def _apply_text_udf(
    compute: Callable[[TextBlock], np.ndarray], result_type: str, text: Column
) -> Column:
    def process_blocks(texts: pa.Array) -> pa.Array:
        batches = blocks.iter_blocks([pa.record_batch({"text": texts})], BLOCK_BYTES)
        return pa.array(
            np.concatenate([compute(TextBlock(batch["text"])) for batch in batches])
        )

    return F.arrow_udf(process_blocks, result_type)(text)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    return df.orderBy(F.xxhash64("doc_id")).limit(max_rows)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every word of a repeated text look predictive."""

    def compute_packed_signatures(block: TextBlock) -> np.ndarray:
        return compute_signatures(block.words, 4, 1).view(np.int64).ravel()

    signature = F.col("extremes")
    examples = examples.withColumn(
        "extremes", _apply_text_udf(compute_packed_signatures, "long", F.col("text"))
    )
    for hash_key in (F.shiftright(signature, 32), F.shiftleft(signature, 32)):
        keyed = examples.withColumn("family", F.struct(hash_key, F.round("target")))
        examples = top_n_per_group(keyed, ["family"], ["doc_id"], 1, "place")
    return examples.select("doc_id", "text", "target", "weight")


def _select_predictive_terms(examples: DataFrame) -> list[str]:
    """Select terms significantly associated with a high `target`, using a likelihood-ratio test.

    Each term is tested for both presence and density. The threshold grows with the number of tests
    to correct for multiple comparisons: each text contributes about 100 new terms, but rarely a
    dense one.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks.iter_blocks(batches, BLOCK_BYTES // 2):
            block = TextBlock(batch["text"])
            terms = pa.concat_arrays(block.forms).drop_null().unique()
            text_idx, term_idx, counts = block.occurrences(terms)
            is_dense = counts >= np.maximum(
                DENSE_HITS, DENSE_SHARE * block.words.sizes[text_idx]
            )
            feature_ids = np.concatenate([2 * term_idx, 2 * term_idx[is_dense] + 1])
            targets = batch["target"].to_numpy()[
                np.concatenate([text_idx, text_idx[is_dense]])
            ]
            unique_ids, inverse, doc_counts = np.unique(
                feature_ids, return_inverse=True, return_counts=True
            )
            columns = [terms.take(unique_ids // 2), unique_ids % 2 == 1, doc_counts]
            toxic_counts = np.bincount(inverse, targets).astype(float)
            yield pa.record_batch(
                [*columns, toxic_counts], ["term", "dense", "texts", "toxic"]
            )

    n_texts, n_toxic = examples.agg(F.count("*"), F.zeroifnull(F.sum("target"))).first()
    if min(n_toxic, n_texts - n_toxic) < 1:
        return []
    base_rate = n_toxic / n_texts
    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")

    def llr_component(observed: Column, expected: Column) -> Column:
        return F.zeroifnull(observed * F.log(observed / expected))

    llr = llr_component(toxic_freq, doc_freq * base_rate) + llr_component(
        doc_freq - toxic_freq, doc_freq * (1 - base_rate)
    )
    predictive_terms = (
        examples.mapInArrow(
            count_terms, "term string, dense boolean, texts long, toxic double"
        )
        .groupBy("term", "dense")
        .agg(F.sum(doc_freq).alias("texts"), F.sum(toxic_freq).alias("toxic"))
        .filter(
            toxic_freq / base_rate
            >= MIN_LIFT * (doc_freq - toxic_freq + CLEAN_PSEUDOCOUNT) / (1 - base_rate)
        )
        .filter(llr >= F.log(F.when(F.col("dense"), 1).otherwise(100) * n_texts))
    )
    return sorted({row["term"] for row in predictive_terms.select("term").collect()})


def _build_lexicons(terms: list[str]) -> list[Lexicon]:
    """Build one lexicon for whole words and one for each stem length."""
    groups: dict[str, list[str]] = {}
    for term in terms:
        name = f"mined_stems_{len(term) - 1}" if term.endswith("*") else "mined_words"
        groups.setdefault(name, []).append(term)
    return [
        Lexicon(name, groups[name], 0.7, DENSE_HITS, DENSE_SHARE)
        for name in sorted(groups)
    ]


def _infer_soft_labels(
    texts: DataFrame,
    gold_labels: DataFrame,
    labelling_functions: Sequence[LabellingFunction],
    materialize: Materializer,
) -> tuple[DataFrame, dict[str, float]]:
    """Fill in missing labels with the label model's posteriors.

    Returns a DataFrame of `doc_id` and `target`, and each labelling function's estimated accuracy.
    """
    if not 0 < len(labelling_functions) <= MAX_VOTERS:
        raise ValueError(f"1 to {MAX_VOTERS} voters can be used, mined ones included")
    vote_mask = _apply_text_udf(
        lambda block: apply_labelling_functions(block, labelling_functions),
        "long",
        F.col("text"),
    )
    votes_df = materialize(
        texts.select("doc_id", vote_mask.alias("ballot")).join(
            gold_labels, "doc_id", "left"
        )
    )
    vote_counts = votes_df.groupBy("ballot", "target").count().toArrow()
    vote_counts = vote_counts.sort_by(
        [("ballot", "ascending"), ("target", "ascending")]
    )
    vote_masks, targets, counts = (column.to_numpy() for column in vote_counts.columns)
    votes = (vote_masks[:, None] >> np.arange(len(labelling_functions))) & 1
    model = LabelModel.fit(
        votes, counts, targets, np.array([lf.trust for lf in labelling_functions])
    )
    vote_masks, first_idx = np.unique(vote_masks, return_index=True)
    posteriors = pa.table(
        {"ballot": vote_masks, "belief": model.posterior(votes[first_idx])}
    )
    joined_df = votes_df.join(
        F.broadcast(texts.sparkSession.createDataFrame(posteriors)), "ballot"
    )
    accuracies = dict(
        zip((lf.name for lf in labelling_functions), model.accuracies.tolist())
    )
    return (
        joined_df.select("doc_id", F.coalesce("target", "belief").alias("target")),
        accuracies,
    )


def _balanced_sample(soft_labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to half of `max_rows` per class, with a `weight` that restores the class ratio."""
    is_toxic = F.col("target") >= 0.5
    class_sizes = soft_labels.agg(F.count_if(is_toxic), F.count_if(~is_toxic)).first()
    downsample_factors = [max(size / (max_rows // 2), 1) for size in class_sizes]
    toxic_df, clean_df = (
        _sample_by_hash(soft_labels.filter(condition), max_rows // 2).withColumn(
            "weight", F.lit(factor / min(downsample_factors))
        )
        for condition, factor in zip((is_toxic, ~is_toxic), downsample_factors)
    )
    return toxic_df.union(clean_df)


def _build_features(block: TextBlock, terms: list[str]) -> tuple[np.ndarray, ...]:
    """Build a sparse COO matrix (rows, columns, values) of presence and density for each term.

    Density is capped at 0.5, reached when the term makes up 1% of the words. The L2 penalty thus
    favours presence wherever it is sufficient, so abuse at the end of a long, otherwise clean text
    is still detected.
    """
    text_idx, term_idx, counts = block.occurrences(terms)
    values = [
        np.ones(len(counts)),
        np.minimum(50 * counts / block.words.sizes[text_idx], 0.5),
    ]
    return (
        np.repeat(text_idx, 2),
        (2 * term_idx[:, None] + [0, 1]).ravel(),
        np.stack(values, 1).ravel(),
    )


def _fit_classifier(examples: DataFrame, terms: list[str]) -> tuple[list[float], float]:
    """Fit a logistic regression on soft labels and return its weights and bias.

    Weights are constrained to be non-negative so that adding benign words cannot mask abuse.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks.iter_blocks(batches, BLOCK_BYTES):
            rows, *entries = _build_features(TextBlock(batch["text"]), terms)
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            columns, values = (
                pa.ListArray.from_arrays(offsets, array) for array in entries
            )
            metadata = batch.drop_columns("text")
            yield metadata.append_column("columns", columns).append_column(
                "values", values
            )

    schema = "doc_id long, target double, weight double, columns array<long>, values array<double>"
    matrix = examples.mapInArrow(featurise, schema).toArrow().sort_by("doc_id")
    targets = matrix["target"].to_numpy()
    sample_weights = matrix["weight"].to_numpy()
    columns, values = (matrix[name].combine_chunks() for name in ("columns", "values"))
    rows = blocks.parent_indices(columns.value_lengths().to_numpy())
    columns, values = columns.flatten().to_numpy(), values.flatten().to_numpy()

    # Projected gradient descent with Adam step sizes. The last parameter is the bias offset.
    n_weights, n_steps = 2 * len(terms), 400
    params, momentum, second_moment = np.zeros((3, n_weights + 1))
    for step in range(n_steps):
        log_odds = np.bincount(rows, values * params[columns], len(targets))
        errors = sample_weights * (
            _sigmoid(log_odds + DEFAULT_BIAS + params[-1]) - targets
        )
        gradient = np.append(
            np.bincount(columns, values * errors[rows], n_weights), errors.sum()
        )
        gradient += REGULARISATION * params
        momentum += 0.1 * (gradient - momentum)
        second_moment += 0.05 * (gradient**2 - second_moment)
        params -= (
            0.2 * (1 - step / n_steps) * momentum / (np.sqrt(second_moment) + 1e-6)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1].tolist(), DEFAULT_BIAS + float(params[-1])
