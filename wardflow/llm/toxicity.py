"""Toxicity scoring based on the maximal-scoring passages of a text.

1. Each word is scored by its log-odds of appearing in toxic versus clean documents, smoothed by a Dirichlet prior.
   Words that are not clearly toxic share one slightly negative score.
2. A linear scan finds all maximal-scoring passages (Ruzzo and Tompa, 1999), so a short toxic passage is not
   diluted by a long text.
3. In clean text of n words, passages that score S or more occur K·n·exp(-λ·S) times on average (Karlin and
   Altschul, 1990). This extreme-value distribution gives each passage a p-value adjusted for text length.
4. The surprisal (negative log p-value) of a text's significant passages is summed and mapped to a probability.

See ``toxicity_training`` for model training.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    exp,
    expm1,
    greatest,
    lit,
    ln,
    log1p,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from wardflow.llm.arrays import let
from wardflow.llm.batches import map_slices, whole_text
from wardflow.llm.words import WordBatch
from wardflow.sources.files import Folder

STEM_LENGTHS = (7, 5, 3)
SIGNIFICANCE_LEVEL = 0.05

_PASSAGE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "log_odds": pa.float64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Term scores, extreme-value parameters for clean text, and logistic calibration coefficients."""

    log_odds: Mapping[str, float]
    """Log-odds of each toxic term. A term is a word, or a stem such as ``idiot*`` used as a fallback for unlisted words."""
    other_log_odds: float
    floor: float
    """Minimum score of a toxic term, and hence of a passage. S in the extreme-value distribution is the excess over it."""
    rate: float = 1.0
    """Parameter K of the extreme-value distribution."""
    decay: float = 1.0
    """Parameter λ of the extreme-value distribution."""
    intercept: float = 0.0
    slope: float = 0.0

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``model.json`` to ``folder``. An existing model is never overwritten."""
        Folder(spark, folder).publish_text("model.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        return cls(**json.loads(Folder(spark, folder).read_text("model.json")))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add a struct column with each text's overall ``score`` from 0 to 1 and its significant ``passages``.

    Each passage has a ``start`` and an exclusive ``end`` in code points, its ``log_odds`` and a ``p_value``.
    Texts with no toxic words, including empty and null texts, get the model's minimum score.
    """
    return docs.withColumn(output_col, _score_text(text_col, model))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``."""
    return docs.where(_score_text(text_col, model)["score"] < threshold)


def _score_text(text_col: str, model: ToxicityModel) -> Column:
    def build_result(passages: Column) -> Column:
        score = 1 / (1 + exp(-model.intercept - model.slope * total_evidence(passages)))
        significant = F.filter(
            passages, lambda passage: passage["p_value"] <= SIGNIFICANCE_LEVEL
        )
        output_passages = transform(
            significant, lambda passage: passage.dropFields("surprise")
        )
        return struct(score.alias("score"), output_passages.alias("passages"))

    return let(
        add_passage_p_values(scan_passages(text_col, model), model), build_result
    )


def scan_passages(text_col: str, model: ToxicityModel) -> Column:
    """Return a struct with the text's word count and all of its maximal-scoring passages."""
    terms = pa.array(model.log_odds.keys(), pa.string())
    log_odds = pa.array(model.log_odds.values(), pa.float64())

    def scan(texts: pa.Array) -> pa.Array:
        words = WordBatch.of(texts)
        level_scores = [
            log_odds.take(pc.index_in(level, value_set=terms))
            for level in build_term_levels(words)
        ]
        scores = pc.coalesce(*level_scores, model.other_log_odds).to_numpy()
        results = []
        for first, stop in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            segments = find_maximal_segments(scores[words.indices[first:stop]])
            starts, ends = words.starts[first:stop], words.ends[first:stop]
            results.append(
                (
                    stop - first,
                    [
                        (starts[start], ends[end - 1], total)
                        for start, end, total in segments
                    ],
                )
            )
        return pa.array(results, _SCAN_RESULT_TYPE)

    return map_slices(
        whole_text(text_col), scan, from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
    )


def build_term_levels(words: WordBatch) -> list[pa.Array]:
    """Return the distinct words, then their stems by decreasing length. A stem is null unless the word is longer."""
    distinct_words = pa.array(words.distinct, pa.string())

    def build_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(distinct_words, 0, length), "*", ""
        )
        return pc.if_else(
            pc.greater(pc.utf8_length(distinct_words), length), stems, None
        )

    return [distinct_words, *map(build_stems, STEM_LENGTHS)]


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, exclusive end, score) of each maximal segment: the best one, then recursively on both sides."""
    positive_indices = np.flatnonzero(scores > 0)
    if not len(positive_indices):
        return []
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Each entry holds start, end, the prefix sum at both, and the index of the nearest earlier segment with a lower starting sum.
    segments: list[tuple[int, int, float, float, int]] = []
    for start, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        end, prev_index = start + 1, len(segments) - 1
        while prev_index >= 0:
            prev_start, _, prev_low, prev_high, prev_link = segments[prev_index]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del segments[prev_index:]
            prev_index = prev_link
        segments.append((start, end, low, high, prev_index))
    return [(start, end, high - low) for start, end, low, high, _ in segments]


def add_passage_p_values(scan_result: Column, model: ToxicityModel) -> Column:
    """Add each passage's ``p_value`` against clean text of the same length, and its negative log as ``surprise``."""

    def add_p_value(passage: Column, n_words: Column) -> Column:
        log_expected = ln(model.rate * n_words) - model.decay * (
            passage["log_odds"] - model.floor
        )
        p_value = -expm1(-exp(log_expected))
        # A tiny p-value is effectively the expected count, so use its log directly to avoid underflow.
        surprisal = when(log_expected < -30, -log_expected).otherwise(-ln(p_value))
        return passage.withField("p_value", p_value).withField("surprise", surprisal)

    return let(
        scan_result,
        lambda scan: transform(
            scan["passages"], lambda passage: add_p_value(passage, scan["n_words"])
        ),
    )


def total_evidence(passages: Column) -> Column:
    """Return log1p of the total surprisal of significant passages, or of the best passage if none is significant."""
    significant = F.filter(
        passages["surprise"],
        lambda surprisal: surprisal >= -math.log(SIGNIFICANCE_LEVEL),
    )
    total = aggregate(significant, lit(0.0), lambda acc, surprisal: acc + surprisal)
    return log1p(greatest(total, array_max(passages["surprise"])))
