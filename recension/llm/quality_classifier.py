"""A quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

Each text has a Bradley-Terry strength that is linear in its features, and text A is preferred to text B with
probability sigmoid(strength(A) - strength(B)). The weights minimise the logistic loss on the feature differences of a
bounded sample of pairs. Strengths only define a ranking, so the decision threshold is a quantile over all documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recension.llm.quality_features import FEATURE_COUNT, extract_quality_features
from recension.llm.tasks import apply_sliced_udf
from recension.llm.texts import unflatten_lists, sanitize_text
from recension.plans.groups import first_per_group
from recension.plans.scratch import stored
from recension.plans.sizes import create_local_df

MAX_PAIRS = 20_000

_PAIRS_PER_DOC = 4
_L2_PENALTY = 1e-4
_CALIBRATION_PENALTY = 1e-7
# Bin width of the strength histogram. Features are bounded, so the number of bins is too.
_BIN_WIDTH = 0.01


@dataclass(frozen=True)
class Ranker:
    weights: np.ndarray

    def strength(self, text: Column | str = "text") -> Column:
        """Return the log odds that the text is preferred to a text of strength 0."""
        return apply_sliced_udf(self._strengths, "double", sanitize_text(text))

    def _strengths(self, texts: pa.Array) -> pa.Array:
        return pa.array((extract_quality_features(texts) * self.weights).sum(axis=1))


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker, its decision threshold (`pass_mark`), and the `doc_id` and `strength` of the calibration documents."""

    ranker: Ranker
    pass_mark: float
    strengths: DataFrame

    def scores(self) -> DataFrame:
        """Return `strengths` with `score` (0 to 1, with the threshold at 0.5) and `predicted` (1 for a pass) added."""
        score = self._score(F.col("strength"))
        return self.strengths.withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter any documents to those that meet the threshold. Scoring is map-side, so no text is shuffled."""
        return docs.filter(self._score(self.ranker.strength()) >= 0.5)

    def _score(self, strength: Column) -> Column:
        return 1 / (1 + F.exp(self.pass_mark - strength))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
    seed: int = 0,
) -> QualityClassifier:
    """Train on `labels` (`doc_id`, and `quality` of 1 for high or 0 for low) and score all documents.

    The threshold is the `reject_share` quantile of all strengths. By default, `reject_share` is the expected fraction
    of low-quality documents, estimated from all labels. Tied documents get the same prediction. Only the weights are
    fitted on a sample, of at most `max_pairs` pairs.

    Null labels, conflicting labels and labels with no matching document are ignored. Unless both classes are
    present, the weights are zero and every document passes.
    """
    valid_labels = stored(
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    ranker = fit_ranker(
        docs, sample_preference_pairs(valid_labels, max_pairs, seed), max_pairs, seed
    )
    strengths = stored(docs.select("doc_id", ranker.strength().alias("strength")))
    histogram = (
        strengths.join(valid_labels, "doc_id", "left")
        .groupBy(F.floor(F.col("strength") / _BIN_WIDTH).alias("bin"))
        .agg(
            F.count("*"),
            F.expr("count_if(quality = 1)"),
            F.expr("count_if(quality = 0)"),
        )
        .toArrow()
        .sort_by("bin")
    )
    if not ranker.weights.any():
        return QualityClassifier(ranker, 0.0, strengths)
    bins, doc_counts, positive_counts, negative_counts = (
        column.to_numpy() for column in histogram.columns
    )
    if reject_share is None:
        reject_share = _estimate_low_quality_fraction(
            bins * _BIN_WIDTH, doc_counts, positive_counts, negative_counts
        )
    return QualityClassifier(
        ranker,
        _histogram_quantile(bins * _BIN_WIDTH, doc_counts, reject_share),
        strengths,
    )


def sample_preference_pairs(
    labels: DataFrame, max_pairs: int = MAX_PAIRS, seed: int = 0
) -> DataFrame:
    """Sample up to `max_pairs` (`better`, `worse`) pairs, matching each sampled document with a few of the other class."""
    shuffled_labels = labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"))
    positive_ids, negative_ids = (
        shuffled_labels.filter(F.col("quality") == label)
        .limit(max(max_pairs // _PAIRS_PER_DOC, 1))
        .toArrow()["doc_id"]
        .to_numpy()
        for label in (1, 0)
    )
    num_pairs = (
        min(_PAIRS_PER_DOC * max(len(positive_ids), len(negative_ids)), max_pairs)
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    better_ids = np.resize(positive_ids, num_pairs)
    worse_ids = np.random.default_rng(seed).permutation(
        np.resize(negative_ids, num_pairs)
    )
    pairs = list(zip(better_ids.tolist(), worse_ids.tolist(), strict=True))
    return create_local_df(labels.sparkSession, pairs, "better bigint, worse bigint")


def fit_ranker(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS, seed: int = 0
) -> Ranker:
    """Fit the weights on at most `max_pairs` (`better`, `worse`) id pairs, which may come from any preference source.

    Pairs that reference an unknown document are ignored. For duplicate ids, the text that sorts first is used.
    """
    sampled_pairs = (
        pairs.select("better", "worse")
        .orderBy(F.xxhash64(F.lit(seed), "better", "worse"))
        .take(max_pairs)
    )
    sampled_ids = create_local_df(
        docs.sparkSession,
        list({(doc_id,) for pair in sampled_pairs for doc_id in pair}),
        "doc_id bigint",
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_ids), "doc_id", "semi"
    )
    feature_table = (
        first_per_group(texts, ["doc_id"], "text")
        .select(
            "doc_id",
            apply_sliced_udf(
                _extract_feature_lists, "array<float>", F.col("text")
            ).alias("features"),
        )
        .toArrow()
    )
    index_by_id = {
        doc_id: index
        for index, doc_id in enumerate(feature_table["doc_id"].to_pylist())
    }
    pair_indices = np.array(
        [
            (index_by_id[a], index_by_id[b])
            for a, b in sampled_pairs
            if a in index_by_id and b in index_by_id
        ]
    )
    if not len(pair_indices):
        return Ranker(np.zeros(FEATURE_COUNT))
    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    differences = (features[pair_indices[:, 0]] - features[pair_indices[:, 1]]).astype(
        np.float64
    )
    return Ranker(
        _fit_logistic_regression(differences, np.ones(len(pair_indices)), _L2_PENALTY)
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return unflatten_lists(
        extract_quality_features(texts).astype(np.float32).ravel(),
        np.arange(len(texts) + 1) * FEATURE_COUNT,
    )


def _fit_logistic_regression(
    features: np.ndarray, counts: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Find the w that minimises the weighted mean of -log sigmoid(x . w) plus an L2 penalty, by damped Newton steps."""
    sample_weights = counts / counts.sum()

    def loss(w: np.ndarray) -> float:
        return sample_weights @ np.logaddexp(0, -(features @ w)) + l2_penalty / 2 * (
            w @ w
        )

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        residuals = _sigmoid(-(features @ weights))
        gradient = l2_penalty * weights - (sample_weights * residuals) @ features
        hessian = (
            features.T * (sample_weights * residuals * (1 - residuals))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-10:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _estimate_low_quality_fraction(
    strengths: np.ndarray,
    doc_counts: np.ndarray,
    positive_counts: np.ndarray,
    negative_counts: np.ndarray,
) -> float:
    """Return the mean probability of low quality over all documents, using a logistic fit to the labelled ones."""
    features = np.column_stack(
        [strengths - np.average(strengths, weights=doc_counts), np.ones(len(strengths))]
    )
    coefficients = _fit_logistic_regression(
        np.vstack([features, -features]),
        np.concatenate([negative_counts, positive_counts]),
        _CALIBRATION_PENALTY,
    )
    return float(np.average(_sigmoid(features @ coefficients), weights=doc_counts))


def _histogram_quantile(
    lower_edges: np.ndarray, doc_counts: np.ndarray, quantile: float
) -> float:
    """Return the threshold closest to the given quantile, placed midway between adjacent non-empty bins."""
    thresholds = np.concatenate(
        [
            lower_edges[:1] - _BIN_WIDTH,
            (lower_edges[:-1] + _BIN_WIDTH + lower_edges[1:]) / 2,
        ]
    )
    fraction_below = (np.cumsum(doc_counts) - doc_counts) / doc_counts.sum()
    return float(thresholds[np.argmin(np.abs(fraction_below - quantile))])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
