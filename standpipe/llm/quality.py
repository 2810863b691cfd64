"""NBSVM quality classifier: a linear SVM over naive Bayes features (Wang and Manning, 2012)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standpipe.llm.features import Indicators, Tokens, Vocabulary, hash_ngrams
from standpipe.llm.linear import PlattCalibration, LinearClassifier, log_count_ratios
from standpipe.llm.sampling import SampleLimits, draw_sample
from standpipe.llm.texts import Texts, make_text_udf, mix_bits

SAMPLE_LIMITS = SampleLimits(texts=10_000, text_bytes=16 << 20)
TOKEN_NGRAMS = (1, 2)
SHAPE_NGRAMS = (2, 5)

# Lookup table by byte value: 1 for an uppercase letter, 2 for a digit, otherwise 0.
BYTE_SHAPES = np.array(
    [bytes([n]).isupper() + 2 * bytes([n]).isdigit() for n in range(256)]
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Stores every training n-gram, so its size is bounded by the sample."""

    vocabulary: Vocabulary
    machine: LinearClassifier
    calibration: PlattCalibration

    def probabilities(self, texts: Texts) -> pa.Array:
        """Return the probability that each text is labelled high quality."""
        features = self.vocabulary.encode(Indicators.of(texts, _features))
        return pa.array(self.calibration.probabilities(self.machine.margins(features)))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample: SampleLimits = SAMPLE_LIMITS,
    cost: float = 1.0,
) -> QualityModel:
    """Train a quality classifier on a ``sample`` of the labelled documents.

    ``labels`` must have ``doc_id`` and the column named by ``label`` (1 for high quality, 0 for
    low). Each binary n-gram feature is scaled by its log-count ratio between the classes, and a
    hinge-loss model is fitted with the given ``cost``.

    Rows with a null label or id are ignored. A text counts once per distinct label. If one class
    is missing, all scores are biased towards the other; with no labels, every score is 0.5.
    """
    training_set = draw_sample(documents, label, sample, labels)
    targets = np.where(training_set.labels == 1, 1, -1)
    features = Indicators.of(training_set.texts, _features)
    vocabulary = Vocabulary.of(features)
    features = vocabulary.encode(features)

    def fit(train_targets: np.ndarray) -> LinearClassifier:
        ratios = log_count_ratios(features, train_targets, len(vocabulary)).astype(
            np.float32
        )
        return LinearClassifier.fit(features, train_targets, ratios**2, cost)

    calibration = PlattCalibration.cross_validated(
        lambda train_targets: fit(train_targets).margins(features),
        targets,
        training_set.weights,
    )
    return QualityModel(vocabulary, fit(targets), calibration)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``quality_score``, a value in [0, 1] that depends only on the full text.

    Null text is treated as empty and scores the same as any text with no known n-grams. Very long
    texts are processed in chunks, with the same result. Duplicate rows are each scored, and empty
    input produces empty output.
    """
    score_udf = make_text_udf(model.probabilities, "double")
    return documents.withColumn("quality_score", score_udf(F.make_valid_utf8("text")))


def _features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed token n-grams, character n-grams for unspaced text, and word-shape n-grams.

    Shape features generalise to unseen words. A shape encodes a word's casing (or the punctuation
    token itself) and whether the token repeats either of the previous two in the n-gram.
    """
    tokens = Tokens.of(texts)
    text_indices = tokens.owners
    hashes = tokens.hashes
    for length in TOKEN_NGRAMS:
        yield hash_ngrams(text_indices, hashes, length)
    yield from tokens.character_ngrams(texts.data)

    casing = (
        3 * BYTE_SHAPES[texts.data[tokens.starts]]
        + BYTE_SHAPES[texts.data[tokens.ends - 1]]
    )
    shapes = np.where(tokens.is_word, casing.astype(np.uint64) + np.uint64(1), hashes)
    ngram_hashes = mix_bits(shapes)
    for lag in range(1, max(SHAPE_NGRAMS)):
        shapes = shapes[1:]
        if lag <= 2:
            shapes = shapes << np.uint64(1) | (hashes[lag:] == hashes[:-lag])
        ngram_hashes = mix_bits(ngram_hashes[:-1] + shapes)
        if lag + 1 in SHAPE_NGRAMS:
            in_same_text = text_indices[lag:] == text_indices[:-lag]
            yield text_indices[lag:][in_same_text], ngram_hashes[in_same_text]
