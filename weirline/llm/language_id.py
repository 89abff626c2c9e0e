"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use linear SVMs on hashed character n-grams: one-vs-rest for the family, then one-vs-one voting within
the family. Each pairwise SVM is trained only on examples of its two related languages, so it learns the features
that distinguish them rather than those they share. Pairs are formed only within a family.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weirline.llm.corpus import map_text_batches, select_texts
from weirline.llm.subwords import NgramBag, SubwordFeaturizer, sample_labelled_texts
from weirline.llm.words import Words

MAX_EXAMPLES = 3000
MAX_EXAMPLE_BYTES = 16 << 20
UNDETERMINED = "und"

# ISO 639-1 codes by language family. Each unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_SVM_COST = 10.0
_TOLERANCE = 0.01
_MAX_EPOCHS = 30
_LOGIT_AT_MARGIN = 4.0
_MAX_MODEL_BYTES = 256 << 20


def _extract_alphabetic_words(batch: pa.Array) -> Words:
    return Words.of(batch).folded(r"[^\pL\pM]+")


FEATURES = SubwordFeaturizer(
    _extract_alphabetic_words, char_widths=(1, 2, 3, 4), buckets=1 << 16
)


def _train_linear_svm(
    positive: list[NgramBag], negative: list[NgramBag], n_buckets: int
) -> np.ndarray:
    """Train a hinge-loss linear SVM on L2-normalised bags using dual coordinate descent (Hsieh et al., 2008).

    The returned weights are rescaled to give the margin for an unnormalised bag with the median norm.
    """
    if not negative:
        return np.zeros(n_buckets, np.float32)
    bags = positive + negative
    labels = [1] * len(positive) + [-1] * len(negative)
    norms = [np.linalg.norm(bag.shares) for bag in bags]
    rows = [label * bag.shares / norm for bag, label, norm in zip(bags, labels, norms)]
    weights = np.zeros(n_buckets, np.float32)
    duals = np.zeros(len(bags))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        prev_duals = duals.copy()
        for example in rng.permutation(len(bags)):
            indices = bags[example].buckets
            row = rows[example]
            step = (
                min(max(duals[example] + 1 - weights.take(indices) @ row, 0), _SVM_COST)
                - duals[example]
            )
            if step:
                duals[example] += step
                weights[indices] += step * row
        if np.abs(duals - prev_duals).max() < _TOLERANCE:
            break
    return weights / np.median(norms)


def _confidence(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_LOGIT_AT_MARGIN * margin / 2)) / 2


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One-vs-one voting over the classes in ``names``. Pairwise SVMs are stored consecutively from ``first_machine``."""

    names: tuple[str, ...]
    first_machine: int

    def decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted class index and the confidence derived from that class's minimum margin.

        The class with the most pairwise votes is chosen, with ties broken by the larger minimum margin.
        """
        votes = np.zeros((len(margins), len(self.names)))
        min_margins = np.full_like(votes, np.inf)
        for svm_idx, pair in enumerate(
            combinations(range(len(self.names)), 2), self.first_machine
        ):
            for class_idx, margin in zip(
                pair, (margins[:, svm_idx], -margins[:, svm_idx])
            ):
                votes[:, class_idx] += margin > 0
                min_margins[:, class_idx] = np.minimum(
                    min_margins[:, class_idx], margin
                )
        confidence = _confidence(min_margins)
        predictions = np.argmax(2 * votes + confidence, axis=1)
        return predictions, confidence[np.arange(len(margins)), predictions]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Hierarchical language classifier. ``machines`` has one row of SVM weights per family, then one per in-family pair."""

    features: SubwordFeaturizer
    machines: np.ndarray
    families: dict[str, OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_bytes: int = MAX_EXAMPLE_BYTES,
        families: Mapping[str, Sequence[str]] = FAMILIES,
        featurizer: SubwordFeaturizer = FEATURES,
    ) -> "LanguageIdentifier":
        """Train on a sample balanced by ``lang`` label, limited to ``max_examples`` texts and ``max_bytes`` in total.

        Rows with no language label or no letters are ignored, and document IDs do not affect training. With no
        training examples, every text is predicted as undetermined.
        """
        sample, labels = sample_labelled_texts(
            docs_df, col("lang"), max_examples, max_bytes, balanced=True
        )
        family_by_language = {
            language: family
            for family, members in families.items()
            for language in members
        }
        examples: dict[str, dict[str, list[NgramBag]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for bag, language in zip(featurizer.bags(sample), labels):
            if len(bag.buckets):
                examples[family_by_language.get(language, language)][language].append(
                    bag
                )
        examples = examples or {UNDETERMINED: {UNDETERMINED: []}}
        model_bytes = (
            4
            * featurizer.buckets
            * sum(1 + comb(len(members), 2) for members in examples.values())
        )
        if model_bytes > _MAX_MODEL_BYTES:
            raise ValueError(
                f"a model of {model_bytes} bytes is too large to broadcast: use fewer buckets"
            )

        family_bags = {
            family: [bag for bags in members.values() for bag in bags]
            for family, members in examples.items()
        }
        weights = [
            _train_linear_svm(
                positive,
                [
                    bag
                    for bags in family_bags.values()
                    if bags is not positive
                    for bag in bags
                ],
                featurizer.buckets,
            )
            for positive in family_bags.values()
        ]
        classifiers = {}
        for family, members in examples.items():
            classifiers[family] = OneVsOneClassifier(tuple(members), len(weights))
            weights += [
                _train_linear_svm(*pair, featurizer.buckets)
                for pair in combinations(members.values(), 2)
            ]
        return cls(featurizer, np.array(weights), classifiers)

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, a confidence ``score`` and ``family`` for each document.

        Texts with no letters are labelled ``und`` with a score of 0.
        """
        broadcast_weights = docs_df.sparkSession.sparkContext.broadcast(self.machines)
        featurizer = self.features
        families = self.families

        def predict_batch(batch: pa.RecordBatch) -> dict:
            margins = featurizer.average(batch["text"], broadcast_weights.value)
            has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
                zero_copy_only=False
            )
            family_margins = np.column_stack(
                (margins[:, : len(families)], np.full(len(batch), -np.inf))
            )
            second_best, best = np.sort(family_margins)[:, -2:].T
            best_family_idx = family_margins.argmax(axis=1)
            score = _confidence((best - second_best) / 2)
            family, language = (
                np.full(len(batch), UNDETERMINED, object) for _ in range(2)
            )
            for family_idx, (name, classifier) in enumerate(families.items()):
                mask = has_letter & (best_family_idx == family_idx)
                predictions, confidence = classifier.decide(margins[mask])
                family[mask], language[mask] = (
                    name,
                    np.array(classifier.names, object)[predictions],
                )
                score[mask] *= confidence
            score[language == UNDETERMINED] = 0
            return {
                "doc_id": batch["doc_id"],
                "lang_pred": language,
                "score": score,
                "family": family,
            }

        return map_text_batches(
            select_texts(docs_df),
            predict_batch,
            "doc_id BIGINT, lang_pred STRING, score DOUBLE, family STRING",
        )
