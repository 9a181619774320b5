"""Score document quality with a weighted k-nearest-neighbours vote over labelled examples.

Each text is represented as a bag of terms: hashed words plus style features (word shape, word length, line length
and repetition). Latent semantic analysis of the labelled texts projects these to low-dimensional unit vectors.
The labelled vectors are broadcast, and every document is compared with all of them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staypipe.llm.batches import flatten_texts, split_buffer, text_udf
from staypipe.llm.rows import pack_row, unpack_row
from staypipe.llm.words import HASH_MULTIPLIER, Words
from staypipe.operators.skew import repartition_small_scan

# Number of terms in each feature group.
_FEATURE_GROUP_SIZES = {
    "word": 512,
    "shape": 128,
    "word_length": 24,
    "line_length": 12,
    "repetition": 4,
}
_NUM_TERMS = sum(_FEATURE_GROUP_SIZES.values())

_LOWER, _INITIAL, _UPPER, _DIGIT, _STOP, _SYMBOL, _NON_ASCII = (
    1 << bit for bit in range(7)
)

# Documents scored per block, which bounds the similarity matrix held in memory.
_BLOCK_ROWS = 256


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if byte >= 0x80:
        return _NON_ASCII
    if character.isalpha():
        return _LOWER if character.islower() else _UPPER
    if character.isdigit():
        return _DIGIT
    return (
        0 if character.isspace() else _STOP if character in b".,;:?'\"()-" else _SYMBOL
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _word_shapes(data: bytes, words: Words) -> np.ndarray:
    """Return a bitmask of the character classes in each word. An initial capital has its own class."""
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8).copy()
    classes[words.starts[classes[words.starts] == _UPPER]] = _INITIAL
    return np.bitwise_or.reduceat(classes, words.starts)


def _repetition_flags(words: Words) -> np.ndarray:
    """Return flags per word: 1 if it repeats the previous word, plus 2 if it ends a duplicate trigram in its text."""
    positions = np.arange(len(words.owners)) - words.bounds[words.owners]
    lag1, lag2 = (
        np.where(positions >= lag, np.roll(words.hashes, lag), 0) for lag in (1, 2)
    )
    trigrams = (
        (lag2 * HASH_MULTIPLIER + lag1) * HASH_MULTIPLIER
        + words.hashes
        + words.owners.astype(np.uint64)
    )
    order = np.argsort(trigrams)
    is_duplicate = np.zeros(len(trigrams), bool)
    is_duplicate[order[1:]] = np.diff(trigrams[order]) == 0
    return (lag1 == words.hashes) + 2 * is_duplicate


def _line_word_counts(data: bytes, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and word count of each non-blank line."""
    is_line_start = np.zeros(len(words.starts) + 1, bool)
    is_line_start[
        np.searchsorted(
            words.starts, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
        )
    ] = True
    is_line_start[words.bounds] = True
    bounds = np.flatnonzero(is_line_start)
    return words.owners[bounds[:-1]], np.diff(bounds)


def term_weights(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Build the document-term matrix: the square root of each term's relative frequency within its feature group."""
    data, _ = flatten_texts(texts)
    words = Words.split(texts)
    line_text_indices, line_lengths = _line_word_counts(data, words)
    occurrences = {
        "word": (words.owners, words.hashes % np.uint64(_FEATURE_GROUP_SIZES["word"])),
        "shape": (words.owners, _word_shapes(data, words)),
        # Count the end of each text as a zero-length word, so its relative frequency encodes the text length.
        "word_length": (
            np.append(words.owners, range(len(texts))),
            np.pad(words.ends - words.starts, (0, len(texts))),
        ),
        "line_length": (line_text_indices, np.log2(line_lengths)),
        "repetition": (words.owners, _repetition_flags(words)),
    }
    frequencies = []
    for group, (text_indices, terms) in occurrences.items():
        group_size = _FEATURE_GROUP_SIZES[group]
        flat_indices = text_indices * group_size + np.minimum(
            terms.astype(np.int64), group_size - 1
        )
        counts = np.bincount(flat_indices, minlength=len(texts) * group_size).reshape(
            -1, group_size
        )
        frequencies.append(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return np.sqrt(np.hstack(frequencies)).astype(np.float32)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the LSA projection and the training examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vectors(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        return _normalize_rows(term_weights(texts) @ self.projection)

    def scores(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = self.vectors(texts)
        blocks = (
            vectors[start : start + _BLOCK_ROWS]
            for start in range(0, len(vectors), _BLOCK_ROWS)
        )
        return np.concatenate([self._vote(block @ self.examples.T) for block in blocks])

    def _vote(self, similarities: np.ndarray) -> np.ndarray:
        kth = -min(self.neighbours, len(self.labels))
        # Include ties with the k-th neighbour, so the result does not depend on ordering or rounding error.
        cutoffs = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - 1e-9, 1e-9
        )
        rows, cols = np.nonzero(similarities >= cutoffs[:, None])
        weights = similarities[rows, cols]
        total, positive = (
            np.bincount(rows, votes, len(cutoffs))
            for votes in (weights, weights * self.labels[cols])
        )
        return np.divide(
            positive,
            total,
            out=np.full(len(cutoffs), self.labels.mean()),
            where=total > 0,
        ).round(9)


def _collect_training_data(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect term weights and labels for up to ``max_examples`` labelled documents, sampled by lowest id hash."""
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .dropna()
    )
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )

    def encode_term_weights(texts: pa.LargeBinaryArray) -> pa.Array:
        weights = term_weights(texts)
        return split_buffer(
            weights, np.arange(len(texts) + 1) * weights.strides[0]
        ).cast(pa.binary())

    terms = text_udf(docs.sparkSession, encode_term_weights, "binary")("text").alias(
        "terms"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("doc_id", "label", terms)
    )
    table = (
        examples.groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    weights = np.frombuffer(b"".join(table["terms"].to_pylist()), np.float32).reshape(
        -1, _NUM_TERMS
    )
    return weights, table["label"].to_numpy()


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 6000,
    dimensions: int = 48,
    neighbours: int = 7
) -> QualityModel:
    """Fit the model on the documents labelled in ``labels`` (doc_id, quality 0 or 1).

    At most ``max_examples`` are used, which bounds the data collected to the driver (2.8 kB per example) and
    broadcast (8 bytes per dimension per example). Null labels and labels with no matching document are ignored.
    Multiple labels for one id are averaged, and only one text is used per id.
    """
    weights, targets = _collect_training_data(docs, labels, max_examples)
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    tfidf = _normalize_rows(weights * idf)
    # The eigenvectors of this Gram matrix are the right singular vectors, in ascending order of singular value.
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    return QualityModel(
        projection, _normalize_rows(weights @ projection), targets, neighbours
    )


def _with_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = text_udf(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
    )
    return repartition_small_scan(docs).select(
        pack_row(), score_udf("text").alias("score")
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the estimated probability (0 to 1) of label 1, based only on the text.

    An empty text is scored like the shortest examples. A text with no similar examples gets the mean training
    label, and a model with no examples scores every text 0.5.
    """
    return unpack_row(_with_score(docs, model), score=F.col("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    return unpack_row(_with_score(docs, model).filter(F.col("score") >= threshold))
