"""Train a toxicity model on labelled documents: term scores, extreme-value parameters and logistic calibration."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    col,
    desc,
    expr,
    get,
    greatest,
    lit,
    ln,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from wardflow.llm.arrays import let
from wardflow.llm.batches import map_batches, get_offsets, spans, whole_text
from wardflow.llm.toxicity import (
    SIGNIFICANCE_LEVEL,
    ToxicityModel,
    add_passage_p_values,
    scan_passages,
    build_term_levels,
    total_evidence,
)
from wardflow.llm.words import WordBatch
from wardflow.operators.joins import union_tables
from wardflow.operators.ordering import first_per_group
from wardflow.session import materialize_as_table

# Number of terms allowed to appear toxic by chance. These are rare words, and calibration discounts an isolated match.
EXPECTED_FALSE_POSITIVE_TERMS = 100

_COUNT_BATCH_BYTES = 2 << 20


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    max_terms: int = 200_000,
    prior_weight: float = 1.0,
    min_log_odds: float = 2.0,
) -> ToxicityModel:
    """Fit a model to the ``docs`` (``doc_id``, ``text``) that have ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_labelled`` labels are used, sampled by a hash of their id. The model keeps the ``max_terms``
    most significant terms with log-odds of at least ``min_log_odds``. The Dirichlet prior adds ``prior_weight``
    class-neutral pseudocounts to every term. Null labels are ignored, and conflicting labels resolve to toxic.
    With no labels at all, every text scores below 0.5.
    """
    examples = materialize_as_table(
        _build_training_examples(docs, labels, max_labelled)
    )
    counts = _TermCounts.gather(examples, max_terms, prior_weight, min_log_odds)

    # Scan each example with leave-one-out counts, otherwise its own rare words would leak its label.
    scans = materialize_as_table(
        union_tables(
            examples.filter(col("toxic") == is_toxic).select(
                "toxic", scan_passages("text", counts.model(is_toxic)).alias("scanned")
            )
            for is_toxic in (False, True)
        )
    )
    model = _fit_extreme_values(
        scans.filter("NOT toxic").select("scanned.*"), counts.model()
    )
    evidence = F.round(
        let(add_passage_p_values(col("scanned"), model), total_evidence), 2
    )
    # Safe to collect: the rounded log values have at most a few thousand distinct values.
    intercept, slope = _fit_logistic(scans.groupBy(evidence, "toxic").count().collect())
    return replace(model, intercept=intercept, slope=slope)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return ``text`` and ``toxic``, deduplicated within each class by the MinHash of five-word shingles.

    Without deduplication, every word of a toxic text with many duplicates or near-duplicates would appear toxic.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = examples.select("toxic", whole_text("text").alias("text"))

    def compute_minhash(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - 5, lit(0)))
        return array_min(
            transform(
                starts,
                lambda start: xxhash64(
                    *[get(words, start + offset) for offset in range(5)]
                ),
            )
        )

    keyed = examples.withColumn("family", let(split("text", " "), compute_minhash))
    return first_per_group(keyed, ["toxic", "family"], [xxhash64("text")]).drop(
        "family"
    )


@dataclass(frozen=True)
class _TermCounts:
    """Toxic and clean document frequencies of the candidate terms, plus their totals over all terms."""

    terms: pa.Table
    toxic_total: int
    clean_total: int
    min_support: float
    prior_weight: float
    min_log_odds: float

    @classmethod
    def gather(
        cls,
        examples: DataFrame,
        max_terms: int,
        prior_weight: float,
        min_log_odds: float,
    ) -> _TermCounts:
        partial_counts = map_batches(
            examples, _count_terms, "term string, toxic long, clean long"
        )
        sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
        counts = materialize_as_table(partial_counts.groupBy("term").agg(*sums))
        totals = counts.agg(*sums, expr("count_if(toxic + clean > 2)")).first()
        toxic_total, clean_total, num_tested = (1 + (total or 0) for total in totals)

        # Support is the log-likelihood ratio against the null hypothesis that a term is equally common in both
        # classes. Under the null, a term reaches a support of s with probability below exp(-s).
        toxic_share = toxic_total / (toxic_total + clean_total)
        min_support = -math.log(
            min(SIGNIFICANCE_LEVEL, EXPECTED_FALSE_POSITIVE_TERMS / num_tested)
        )
        holdout_counts = {
            "support": (0, 0),
            "support_less_toxic": (1, 0),
            "support_less_clean": (0, 1),
        }
        support_cols = {
            name: _log_likelihood_ratio(
                col("toxic") - toxic_holdout,
                greatest(col("clean") - clean_holdout, lit(0)),
                toxic_share,
            )
            for name, (toxic_holdout, clean_holdout) in holdout_counts.items()
        }
        candidates = (
            counts.filter(col("toxic") / toxic_total > col("clean") / clean_total)
            .withColumns(support_cols)
            .filter(col("support_less_clean") >= min_support)
            .orderBy(desc("support"), "term")
        )
        return cls(
            candidates.limit(max_terms).toArrow(),
            toxic_total,
            clean_total,
            min_support,
            prior_weight,
            min_log_odds,
        )

    def model(self, holdout_label: bool | None = None) -> ToxicityModel:
        """Build the term scores, optionally leaving one toxic (True) or clean (False) example out of each term's counts."""
        support_col = {
            None: "support",
            True: "support_less_toxic",
            False: "support_less_clean",
        }[holdout_label]
        toxic = self.terms["toxic"].to_numpy() - (holdout_label is True)
        clean = np.maximum(self.terms["clean"].to_numpy() - (holdout_label is False), 0)
        log_odds = self._log_odds(toxic, clean)
        is_selected = (log_odds >= self.min_log_odds) & (
            self.terms[support_col].to_numpy() >= self.min_support
        )
        other_log_odds = self._log_odds(
            self.toxic_total - toxic[is_selected].sum(),
            self.clean_total - clean[is_selected].sum(),
        )
        terms = self.terms["term"].filter(is_selected).to_pylist()
        return ToxicityModel(
            dict(zip(terms, log_odds[is_selected].tolist())),
            float(other_log_odds),
            self.min_log_odds,
        )

    def _log_odds(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        prior = self.prior_weight / (self.toxic_total + self.clean_total)
        return np.log(toxic / self.toxic_total + prior) - np.log(
            clean / self.clean_total + prior
        )


def _log_likelihood_ratio(toxic: Column, clean: Column, toxic_share: float) -> Column:
    classes = ((toxic, toxic_share), (clean, 1 - toxic_share))
    return sum(
        when(observed > 0, observed * ln(observed / (toxic + clean) / share)).otherwise(
            0.0
        )
        for observed, share in classes
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in spans(get_offsets(batch["text"]), _COUNT_BATCH_BYTES):
            words = WordBatch.of(batch["text"][start:stop])
            levels = build_term_levels(words)
            encoded = pa.concat_arrays(levels).dictionary_encode()
            terms, dictionary_indices = (
                encoded.dictionary,
                encoded.indices.fill_null(-1).to_numpy(),
            )
            term_ids = dictionary_indices.reshape(len(levels), -1)[:, words.indices]
            doc_term_keys = np.sort(
                (words.texts * len(terms) + term_ids)[term_ids >= 0]
            )
            doc_indices, term_ids = np.divmod(
                doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0],
                max(len(terms), 1),
            )
            is_toxic = batch["toxic"][start:stop].to_numpy(zero_copy_only=False)[
                doc_indices
            ]
            counts = [
                np.bincount(term_ids[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch([terms, *counts], ["term", "toxic", "clean"])


def _fit_extreme_values(clean_scans: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Estimate K as passages per clean word and λ as their inverse mean excess score, with add-one smoothing."""
    doc_excess = aggregate(
        "passages",
        lit(0.0),
        lambda acc, passage: acc + passage["log_odds"] - model.floor,
    )
    sums = clean_scans.agg(
        F.sum(size("passages")),
        F.sum("n_words"),
        F.sum(doc_excess.cast("decimal(28, 6)")),
    ).first()
    num_passages, num_words, total_excess = (1 + float(value or 0) for value in sums)
    return replace(
        model, rate=num_passages / num_words, decay=num_passages / total_excess
    )


def _fit_logistic(histogram: list[tuple[float, bool, int]]) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method, with a small L2 penalty in case the classes are perfectly separable.

    Two pseudo-observations, one clean with no evidence and one toxic with strong evidence, favour a positive slope.
    """
    evidence, labels, weights = np.array(
        [(0.0, False, 1), (4.0, True, 1), *sorted(histogram)], float
    ).T
    features = np.column_stack([np.ones_like(evidence), evidence])
    l2_penalty = 0.1
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (weights * (labels - predicted)) - l2_penalty * coefficients,
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
