"""A quality classifier based on averaged subword embeddings.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (EACL 2017). The features of a text are its
words, word bigrams and within-word character n-grams, hashed into a learned embedding table. The mean embedding
is fed to a softmax layer. The text is the model's only input.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, lit, xxhash64

from scanward.arguments import require_between, require_probability
from scanward.llm.expressions import null_to_empty
from scanward.llm.sequences import Sequences, decode_texts, map_texts, chunk_texts
from scanward.llm.staging import row_key

BUCKET_BITS = 18
EMBEDDING_DIM = 16
NGRAM_SIZES = (3, 4, 5)
LEARNING_RATE = 0.2
EPOCHS = 4
# Small samples are trained for extra epochs to reach at least this many SGD steps.
MIN_STEPS = 3_000
KEEP_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Model weights: one embedding per hash bucket and a softmax layer over the labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null is scored as an empty string."""
        # Mean pooling and the output layer are both linear, so tasks only need one scalar per bucket.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        intercept = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: list[bytes]) -> pa.Array:
            features = _extract_features(texts)
            mean_margin = sum(group.totals(margins) for group in features) / sum(
                group.lengths() for group in features
            )
            return pa.array(0.5 + 0.5 * np.tanh((mean_margin + intercept) / 2))

        return map_texts(text, predict_proba, "double")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 4_000,
    sample_bytes: int = 32 * 1024**2,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to `docs` (doc_id, text) and `labels` (doc_id, label) by stochastic gradient descent.

    Training uses a pseudo-random sample of untruncated labelled texts, capped at `sample_rows` rows and
    `sample_bytes` total bytes. The sample does not depend on partitioning. Null ids and labels other than 0 and 1
    are ignored, multiple labels for a document are averaged, and duplicate rows count once. If there are no
    labelled texts, the model scores every text 0.5.
    """
    require_between("sample_rows", sample_rows, 1)
    require_between("sample_bytes", sample_bytes, 1)
    sample = _sample_labelled_docs(
        docs, labels, sample_rows, sample_bytes, seed
    ).collect()
    sample.sort(key=lambda row: row.draw)
    bags = _build_feature_bags([bytes(row.text) for row in sample])
    return _fit(bags, [row.label for row in sample], np.random.default_rng(seed))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` (1 if score >= `threshold`) to `docs`, replacing any columns with those names.

    Texts are never truncated, duplicate rows are each scored, and empty input produces empty output.
    """
    require_probability("threshold", threshold)
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def keep_high_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows that score at least `threshold`, leaving all columns unchanged."""
    require_probability("threshold", threshold)
    return docs.filter(model.score("text") >= threshold)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample labelled documents using only row keys and lengths, so that unsampled texts are never shuffled."""
    mean_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    texts = docs.select(
        "doc_id",
        row_key().alias("key"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    sampled_keys = (
        texts.select("doc_id", "key", length("text").alias("bytes"))
        .filter(col("bytes") <= max_bytes)
        .distinct()
        .join(mean_labels, "doc_id")
        .withColumn("draw", xxhash64("key", lit(seed)))
        .orderBy("draw")
        .limit(max_rows)
        .withColumn("bytes_so_far", F.sum("bytes").over(Window.orderBy("draw")))
        .filter(col("bytes_so_far") <= max_bytes)
    )
    return (
        texts.join(broadcast(sampled_keys), "key")
        .select("draw", "label", "text")
        .distinct()
    )


def _extract_features(texts: list[bytes]) -> list[Sequences]:
    """Return the hash buckets of all texts, one `Sequences` per feature type. Every text has at least one feature."""
    characters = Sequences.of_characters(
        [" ".join(["", *text.split(), ""]) for text in decode_texts(texts)]
    )
    is_space = characters.symbols == ord(" ")
    # Each word includes its leading space, and the trailing space acts as an end-of-text token.
    words = characters.grouped(np.flatnonzero(is_space))
    # Map every word that repeats the previous one to the same symbol, so repetition is detected in unseen words too.
    words = Sequences(
        np.where(words.repeats_previous(), np.uint64(0), words.symbols), words.bounds
    )
    features = [words, words.grams(2)]
    for width in NGRAM_SIZES:
        within_word = np.ones_like(is_space)
        for offset in range(1, width - 1):
            within_word[:-offset] &= ~is_space[offset:]
        features.append(characters.grams(width, within_word))
    return [group.buckets(BUCKET_BITS) for group in features]


def _build_feature_bags(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct hash buckets and its feature count per bucket.

    All arrays are views into one buffer, because a single large allocation is released to the OS when freed, while
    many small ones are not. The unused tail of the buffer is never touched, so it uses no physical memory.
    """
    max_buckets = sum(
        min((len(NGRAM_SIZES) + 2) * (len(text) + 2), 2**BUCKET_BITS) for text in texts
    )
    free_buffer, bags = np.empty(2 * max_buckets, np.int32), []

    def copy_to_buffer(values: np.ndarray) -> np.ndarray:
        nonlocal free_buffer
        allocated, free_buffer = np.split(
            free_buffer, [math.ceil(values.nbytes / free_buffer.itemsize)]
        )
        allocated = allocated.view(values.dtype)[: len(values)]
        allocated[:] = values
        return allocated

    for chunk in chunk_texts(texts):
        for features in zip(*[group.split() for group in _extract_features(chunk)]):
            buckets, counts = np.unique(
                np.concatenate(features).astype(np.int32), return_counts=True
            )
            bags.append(
                (
                    copy_to_buffer(buckets),
                    copy_to_buffer(counts.astype(np.min_scalar_type(counts.max()))),
                )
            )
    return bags


def _fit(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: list[float],
    rng: np.random.Generator,
) -> QualityModel:
    embeddings = np.zeros((2**BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output = rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    epochs = max(EPOCHS, math.ceil(MIN_STEPS / len(bags))) if bags else 0
    training_order = [
        example for _ in range(epochs) for example in rng.permutation(len(bags))
    ]
    for step, example in enumerate(training_order):
        buckets, counts = bags[example]
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        logits = mean_embedding @ output + bias
        exp_logits = np.exp(logits - logits.max())
        gradient = exp_logits / exp_logits.sum() - np.float32(
            [1 - labels[example], labels[example]]
        )
        gradient *= LEARNING_RATE * (1 - step / len(training_order))
        # Normalize the update so that the mean embedding's step size is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), output @ gradient
        )
        output -= np.outer(mean_embedding, gradient)
        bias -= gradient
    return QualityModel(embeddings, output, bias)
