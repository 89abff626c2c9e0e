"""Quality classifier based on supervised subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Each document is represented by the mean embedding of its hashed word and character n-grams, which a softmax layer
maps to class probabilities. Training uses stochastic gradient descent on a bounded sample. Scoring is a single
pass with no shuffle, and the broadcast size depends only on the number of hash buckets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weirline.llm.corpus import map_text_batches, select_texts
from weirline.llm.subwords import NgramBag, SubwordFeaturizer, sample_labelled_texts
from weirline.llm.words import Words

MAX_EXAMPLES = 5000
MAX_EXAMPLE_BYTES = 20 << 20

# Contains a space so that it cannot collide with a real token.
_REPEAT_TOKEN = "the same"


def _tokenize_with_repeat_markers(batch: pa.Array) -> Words:
    """Tokenize and replace consecutive repeats with a marker token, since mean pooling cannot detect repetition."""
    words = Words.of(batch)
    starts = words.window_starts(2)
    ids = words.ids.copy()
    ids[starts[words.ids[starts] == words.ids[starts + 1]] + 1] = len(words.vocabulary)
    return Words(
        pa.concat_arrays(
            [words.vocabulary, pa.array([_REPEAT_TOKEN], words.vocabulary.type)]
        ),
        ids,
        words.bounds,
    )


FEATURES = SubwordFeaturizer(
    _tokenize_with_repeat_markers, char_widths=(2, 3, 4), word_widths=(2,)
)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class GradientDescentConfig:
    """SGD hyperparameters for training the embeddings. The learning rate decays linearly to zero."""

    dimensions: int = 8
    epochs: int = 5
    min_steps: int = 4000
    rate: float = 0.1
    seed: int = 0

    def run(
        self, bags: list[NgramBag], labels: list[int], num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train and return the embeddings and output weights. The weights are zero if there are no examples."""
        rng = np.random.default_rng(self.seed)
        embeddings = (
            rng.uniform(-1, 1, (num_buckets, self.dimensions)).astype(np.float32)
            / self.dimensions
        )
        output_weights = np.zeros((2, self.dimensions), np.float32)
        epochs = max(self.epochs, self.min_steps // max(len(bags), 1))
        order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
        for example_idx, lr in zip(
            order, np.linspace(self.rate, 0, len(order), dtype=np.float32)
        ):
            bucket_ids, freqs = bags[example_idx]
            vectors = embeddings.take(bucket_ids, axis=0)
            hidden = freqs @ vectors
            error = _softmax(output_weights @ hidden)
            error[labels[example_idx]] -= 1
            # Divide by the bag's squared norm so the update to the mean embedding is independent of text length.
            embeddings[bucket_ids] = vectors - np.outer(
                freqs / (freqs @ freqs), lr * error @ output_weights
            )
            output_weights -= lr * np.outer(error, hidden)
        return embeddings, output_weights


@dataclass(frozen=True)
class QualityClassifier:
    features: SubwordFeaturizer
    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_bytes: int = MAX_EXAMPLE_BYTES,
        featurizer: SubwordFeaturizer = FEATURES,
        sgd_config: GradientDescentConfig = GradientDescentConfig(),
    ) -> "QualityClassifier":
        """Train on ``labels`` (``doc_id``, ``label``), using at most ``max_examples`` texts and ``max_bytes`` in total.

        Labels other than 0 and 1 are ignored. With no training examples, every document scores 0.5.
        """
        texts, targets = sample_labelled_texts(
            docs, labels.filter("label IN (0, 1)"), max_examples, max_bytes
        )
        return cls(
            featurizer,
            *sgd_config.run(featurizer.bags(texts), targets, featurizer.buckets)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1. A text with no words scores 0.5."""
        # Mean pooling and the output layer are both linear, so only two logits per bucket need to be broadcast.
        logits = docs.sparkSession.sparkContext.broadcast(
            self.output @ self.embeddings.T
        )
        featurizer = self.features

        def score_batch(batch: pa.RecordBatch) -> dict:
            return {
                "doc_id": batch["doc_id"],
                "score": _softmax(featurizer.average(batch["text"], logits.value))[
                    :, 1
                ],
            }

        return map_text_batches(
            select_texts(docs), score_batch, "doc_id BIGINT, score DOUBLE"
        )
