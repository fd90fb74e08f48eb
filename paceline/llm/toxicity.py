"""Grade toxicity severity with cumulative-link ordinal regression (McCullagh, 1980).

The features are a text's distinct words and their stems, written as in ``idiot-``. Stems let the
model detect insults with suffixes not seen in training. All grades share one weight vector:
``P(grade > k) = sigmoid(sum of weights - threshold[k])``, with ascending thresholds.
A text's score is the maximum over sliding windows of words, so false matches scattered across a long
text do not accumulate. Weights are non-negative, so padding with harmless text cannot hide an insult.

Regularization is an adaptive elastic net. The L2 term is weak for words strongly associated with
high grades, so insults that usually co-occur each keep a weight and are also detected alone. The
L1 term keeps the model sparse enough to score documents with a native column expression.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.frames import balanced_sample, lookup, save_table
from paceline.scale.joins import broadcast_if_small
from paceline.session import checkpoint

# Minimum number of distinct abusive words for a flagged text to get grade 2 and 3, respectively.
ABUSIVE_WORDS_PER_GRADE = (3, 6)

_MIN_WEIGHT = 0.01
# A stem is a word with its suffix removed. Both lengths are in characters.
_MIN_STEM_LENGTH = 4
_MAX_SUFFIX_LENGTH = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and training.

    Attributes:
        max_examples: Maximum number of labeled documents to use, split equally across grades.
        min_z: Minimum z-score of a candidate feature: how many standard errors the mean grade of
            its occurrences lies above the overall mean.
        min_lift: Minimum for the same difference in standard deviations. This excludes common
            words, for which even a tiny effect is significant in a large sample.
        min_forms: Minimum number of distinct suffixes a candidate stem has in harmful documents.
        penalty: L1 penalty: roughly how many documents a word must explain to get a nonzero weight.
        weight_per_z: L2 penalty, expressed as the standard deviation of a normal prior on a
            word's weight per unit of its z-score.
        steps: Number of gradient steps.
    """

    max_examples: int = 24_000
    min_z: float = 4.0
    min_lift: float = 0.5
    min_forms: int = 6
    penalty: float = 0.1
    weight_per_z: float = 0.5
    steps: int = 600


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with feature weights, ascending ``grades``, and the thresholds between them.

    Scoring windows are ``window_words`` words long and overlap by half.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    grades: tuple[int, ...] = (0,)
    thresholds: tuple[float, ...] = ()
    window_words: int = 200

    def evidence(self, text: Column) -> Column:
        """Return the maximum summed weight of distinct words and their stems over all windows."""
        prefixes = sorted({feature[:_MIN_STEM_LENGTH] for feature in self.weights})
        stride = F.lit(self.window_words // 2)

        def get_half_window_candidates(words: Column) -> Column:
            def get_candidates(start: Column) -> Column:
                half_window = F.slice(words, start + 1, stride)
                return F.filter(
                    half_window,
                    lambda word: word.substr(1, _MIN_STEM_LENGTH).isin(prefixes),
                )

            return F.transform(
                F.sequence(F.lit(0), F.size(words), stride), get_candidates
            )

        def get_max_score(half_windows: Column) -> Column:
            def score_window(half_window: Column, idx: Column) -> Column:
                candidates = F.array_union(
                    half_window, F.coalesce(F.get(half_windows, idx + 1), half_window)
                )
                features = F.flatten(F.transform(candidates, _extract_features))
                return F.aggregate(
                    features,
                    F.lit(0.0),
                    lambda acc, feature: acc + self._weight(feature),
                )

            return F.array_max(F.transform(half_windows, score_window))

        # Wrap in single-element arrays so Spark evaluates the words and half-windows only once.
        return F.transform(
            F.transform(F.array(_words(text)), get_half_window_candidates),
            get_max_score,
        )[0]

    def at_least(self, grade: int, evidence: Column) -> Column:
        """Return the probability of ``grade`` or higher."""
        grade_idx = int(np.searchsorted(self.grades, grade))
        if not 0 < grade_idx < len(self.grades):
            return F.lit(float(grade_idx == 0))
        return 1 / (1 + F.exp(self.thresholds[grade_idx - 1] - evidence))

    def severity(self, evidence: Column) -> Column:
        """Return the expected grade."""
        grade_pairs = zip(self.grades, self.grades[1:])
        increments = (
            (high - low) * self.at_least(high, evidence) for low, high in grade_pairs
        )
        return sum(increments, F.lit(float(self.grades[0])))

    def _weight(self, feature: Column) -> Column:
        return F.zeroifnull(lookup(self.weights, feature))


def train_on_grades(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, integer ``grade``), where 0 is harmless.

    Labels that contain a null or have no matching document are ignored. If a document has several
    labels, the highest grade is used. With fewer than two distinct grades there is nothing to
    learn, and the model classifies every text as harmless.
    """
    return _SparseFeatureMatrix.collect(docs, labels, config).fit(config)


def train_on_flags(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model with grades 0 to 3 from ``labels`` that only have a binary ``toxic`` flag.

    An initial fit on the flags identifies abusive words. Flagged documents are then graded by how
    many of these words they contain, and the model is refit on those grades.
    """
    flags_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("grade")
    )
    examples = _SparseFeatureMatrix.collect(docs, flags_df, config)
    weights = examples.fit(config).weights
    abusive_counts = examples.sums(
        np.array([weights.get(name, 0) >= 1 for name in examples.features])
    )
    grades = examples.grades * (
        1 + np.searchsorted(ABUSIVE_WORDS_PER_GRADE, abusive_counts, "right")
    )
    return replace(examples, grades=grades).fit(config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, reject_grade: int = 1
) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``p_toxic``, expected ``severity`` and median ``grade`` per row.

    A row is ``toxic`` if its probability of reaching ``reject_grade`` exceeds 0.5. Each row is
    scored independently on its full text, regardless of its id. Null text is treated as empty.
    Empty input produces an empty DataFrame.
    """
    evidence = F.col("evidence")
    grade_idx = sum(
        ((evidence > threshold).cast("int") for threshold in model.thresholds), F.lit(0)
    )
    return docs.select(
        "doc_id", model.evidence(F.col("text")).alias("evidence")
    ).select(
        "doc_id",
        (model.at_least(reject_grade, evidence) > 0.5).alias("toxic"),
        model.at_least(reject_grade, evidence).alias("p_toxic"),
        model.severity(evidence).alias("severity"),
        F.get(F.lit(list(model.grades)), grade_idx).alias("grade"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, reject_grade: int = 1
) -> DataFrame:
    """Filter out the rows of ``docs`` that ``score_toxicity`` classifies as toxic."""
    return docs.where(
        model.at_least(reject_grade, model.evidence(F.col("text"))) <= 0.5
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )


def _extract_features(word: Column) -> Column:
    """Return an array of the word and its stems."""
    stem_lengths = (
        F.length(word) - suffix_length
        for suffix_length in range(1, _MAX_SUFFIX_LENGTH + 1)
    )
    stems = (
        F.when(n >= _MIN_STEM_LENGTH, F.concat(F.left(word, n), F.lit("-")))
        for n in stem_lengths
    )
    return F.array_compact(F.array(word, *stems))


def _select_candidate_features(
    occurrences_df: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return each candidate ``feature`` and its z-score ``z``.

    The input has one row per document and distinct word. The baseline mean grade is computed over
    all these rows, so a word's score is not inflated when harmful texts are longer.
    """
    grade = F.col("grade")
    min_grade, mean, stddev = occurrences_df.agg(
        F.min(grade), F.avg(grade), F.stddev_pop(grade)
    ).first()
    word_stats_df = occurrences_df.groupBy("word").agg(
        F.count("*").alias("uses"),
        F.sum(grade).alias("grades"),
        F.max(grade).alias("worst"),
    )
    lift = (F.sum("grades") / F.sum("uses") - (mean or 0)) / (stddev or 1)
    feature_stats_df = (
        word_stats_df.withColumn("feature", F.explode(_extract_features(F.col("word"))))
        .groupBy("feature")
        .agg(
            lift.alias("lift"),
            (lift * F.sqrt(F.sum("uses"))).alias("z"),
            F.count_if(F.col("worst") > min_grade).alias("forms"),
        )
    )
    is_associated = (F.col("z") >= config.min_z) & (F.col("lift") >= config.min_lift)
    has_support = ~F.col("feature").endswith("-") | (F.col("forms") >= config.min_forms)
    return feature_stats_df.where(is_associated & has_support).select("feature", "z")


@dataclass(frozen=True)
class _SparseFeatureMatrix:
    """Sparse feature matrix in COO format: a word in example ``rows[i]`` has ``features[columns[i]]``.

    ``z`` holds each feature's z-score: how many standard errors its mean grade is above the baseline.
    """

    features: list[str]
    z: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    grades: np.ndarray

    @classmethod
    def collect(
        cls, docs: DataFrame, labels: DataFrame, config: TrainingConfig
    ) -> _SparseFeatureMatrix:
        """Sample the labels, select candidate features in Spark, and collect only their occurrences."""
        grades_df = labels.groupBy("doc_id").agg(
            F.max("grade").cast("int").alias("grade")
        )
        matched_labels_df = grades_df.join(docs.select("doc_id"), "doc_id", "semi")
        sampled_labels_df = checkpoint(
            balanced_sample(matched_labels_df, "grade", config.max_examples)
        )
        texts_df = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels_df), "doc_id"
        )
        distinct_words = F.array_distinct(_words(F.col("text"))).alias("words")
        sample_df = save_table(
            texts_df.select("doc_id", "grade", distinct_words), "toxicity-sample"
        )
        occurrences_df = sample_df.select(
            "doc_id", "grade", F.explode("words").alias("word")
        )
        candidates_df = broadcast_if_small(
            _select_candidate_features(occurrences_df, config)
        )
        doc_features = (
            occurrences_df.withColumn(
                "feature", F.explode(_extract_features(F.col("word")))
            )
            .join(candidates_df, "feature", "semi")
            .distinct()
            .select("doc_id", "feature")
            .toArrow()
            .sort_by([("doc_id", "ascending"), ("feature", "ascending")])
        )
        examples = sampled_labels_df.toArrow().sort_by("doc_id")
        features = candidates_df.toArrow().sort_by("feature")
        return cls(
            features["feature"].to_pylist(),
            features["z"].to_numpy(),
            pc.index_in(doc_features["doc_id"], examples["doc_id"]).to_numpy(),
            pc.index_in(doc_features["feature"], features["feature"]).to_numpy(),
            examples["grade"].to_numpy(),
        )

    def sums(self, feature_values: np.ndarray) -> np.ndarray:
        """Sum ``feature_values`` over each example's features (a matrix-vector product)."""
        return np.bincount(self.rows, feature_values[self.columns], len(self.grades))

    def fit(self, config: TrainingConfig) -> ToxicityModel:
        """Maximize the penalized likelihood with projected Adam.

        The parameter vector holds the first threshold, the gaps between thresholds, and the weights.
        """
        unique_grades, ranks = np.unique(self.grades, return_inverse=True)
        n_thresholds = len(unique_grades) - 1
        if n_thresholds < 1:
            return ToxicityModel()
        lower_bounds = np.concatenate(
            [[-np.inf], np.full(n_thresholds - 1, 1e-3), np.zeros(len(self.z))]
        )
        params = np.concatenate([np.ones(n_thresholds), np.zeros(len(self.z))])
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        l2_penalty = (config.weight_per_z * np.maximum(self.z, 1)) ** -2
        for step in range(config.steps):
            gradient = self._gradient(
                np.cumsum(params[:n_thresholds]), params[n_thresholds:], ranks
            )
            gradient[n_thresholds:] += (
                config.penalty + l2_penalty * params[n_thresholds:]
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            learning_rate = 0.2 * (1 - step / config.steps)
            params = np.maximum(
                params - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6),
                lower_bounds,
            )
        fitted_weights = zip(self.features, params[n_thresholds:].round(6).tolist())
        weights = {
            feature: weight
            for feature, weight in fitted_weights
            if weight > _MIN_WEIGHT
        }
        thresholds = np.cumsum(params[:n_thresholds]).round(6)
        return ToxicityModel(
            weights, tuple(unique_grades.tolist()), tuple(thresholds.tolist())
        )

    def _gradient(
        self, thresholds: np.ndarray, weights: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of ``-log(sigmoid(upper - evidence) - sigmoid(lower - evidence))``."""
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        evidence = self.sums(weights)
        p_below = 0.5 + 0.5 * np.tanh((cutpoints[ranks] - evidence) / 2)
        p_above = 0.5 - 0.5 * np.tanh((cutpoints[ranks + 1] - evidence) / 2)
        gaps = np.diff(cutpoints)
        gap_term = (np.exp(-gaps) / -np.expm1(-gaps))[ranks]
        lower_terms = np.bincount(ranks, p_below + gap_term)[1:]
        upper_terms = np.bincount(ranks, p_above + gap_term)[:-1]
        gap_gradient = np.cumsum((lower_terms - upper_terms)[::-1])[::-1]
        weight_gradient = np.bincount(
            self.columns, (p_above - p_below)[self.rows], len(weights)
        )
        return np.concatenate([gap_gradient, weight_gradient])
