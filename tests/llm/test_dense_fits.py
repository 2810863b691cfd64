"""Compare the sparse classifiers with dense, gradient-based reference fits on the same features."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from standpipe.llm import language, linear, quality, toxicity
from standpipe.llm.features import Indicators, Vocabulary
from standpipe.llm.texts import Texts
from tests.llm.conftest import LABELS_SCHEMA
from tests.llm.support import make_df, generate_text
from tests.llm.test_classifiers import SYLLABLES


@pytest.fixture(autouse=True)
def tight_tolerances():
    with (
        mock.patch.object(linear, "TOLERANCE", 1e-5),
        mock.patch.object(toxicity, "TOLERANCE", 1e-5),
    ):
        yield


def hash_features(texts, extractor) -> Indicators:
    return Indicators.of(
        texts if isinstance(texts, Texts) else Texts.of(pa.array(texts)), extractor
    )


def to_dense_matrix(features: Indicators, vocabulary: Vocabulary) -> np.ndarray:
    return np.array(
        [np.isin(vocabulary.index, features[n]) for n in range(len(features))], float
    )


def compute_hinge_margins(matrix: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Compute SVM margins using projected gradient ascent on the dual problem.

    Rows with sign 0 are excluded from training.
    """
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    kernel = normalized @ normalized.T + 1
    multipliers = np.zeros(len(signs))
    for _ in range(20_000):
        slack = 1 - signs * (kernel @ (signs * multipliers))
        multipliers = np.clip(multipliers + slack / kernel.trace(), 0, 1)
    return kernel @ (signs * multipliers)


def test_quality_margins_match_dense_reference(spark):
    texts = [generate_text(n, 12) + ("." if n % 3 else " !!! BUY") for n in range(30)]
    signs = np.array([1 if n % 3 or n == 0 else -1 for n in range(30)])
    labels_df = make_df(
        spark, [(n, int(sign > 0)) for n, sign in enumerate(signs)], LABELS_SCHEMA
    )
    model = quality.train_quality_model(make_df(spark, enumerate(texts)), labels_df)

    features = hash_features(texts, quality._features)
    matrix = to_dense_matrix(features, Vocabulary.of(features))
    pos_counts, neg_counts = (1 + matrix[signs == sign].sum(axis=0) for sign in (1, -1))
    expected = compute_hinge_margins(
        matrix
        * np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())),
        signs,
    )
    assert model.machine.margins(model.vocabulary.encode(features)) == pytest.approx(
        expected, abs=1e-3
    )


def test_language_margins_match_dense_reference(spark):
    rows = [
        (n, generate_text(n, 8, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(6)
    ]
    model = language.train_language_identifier(make_df(spark, rows))
    _, texts, langs = map(np.array, zip(*rows))
    features = hash_features(texts, language._extract_features)
    matrix = to_dense_matrix(features, Vocabulary.of(features))
    encoded = model.vocabulary.encode(features)
    for family in model.families:
        classifiers = [
            (family.detector, np.where(np.isin(langs, family.languages), 1, -1))
        ]
        for pair, classifier in family.duels.items():
            pos_mask, neg_mask = (
                1 * (langs == family.languages[lang_index]) for lang_index in pair
            )
            classifiers.append((classifier, pos_mask - neg_mask))
        for classifier, signs in classifiers:
            assert classifier.margins(encoded) == pytest.approx(
                compute_hinge_margins(matrix, signs), abs=1e-3
            )


def test_toxicity_scores_match_dense_reference(spark):
    # Synthetic training data in which one identity term always co-occurs with an insult.
    texts = [
        f"{generate_text(n, 3)} {'women idiot' if n % 3 == 0 else 'men'}"
        for n in range(45)
    ]
    is_toxic = np.arange(45) % 3 == 0
    labels_df = make_df(
        spark,
        [(n, None, int(label)) for n, label in enumerate(is_toxic)],
        LABELS_SCHEMA,
    )
    identity_groups = [("men", "women")]
    model = toxicity.train_toxicity_model(
        make_df(spark, enumerate(texts)), labels_df, "toxic", identity_groups
    )

    train_texts = Texts.of(pa.array(texts))
    text_batches = [
        train_texts,
        *toxicity.generate_counterfactuals(train_texts, identity_groups),
    ]
    feature_batches = [
        hash_features(batch, toxicity._features) for batch in text_batches
    ]
    matrix, originals, counterfactuals = (
        to_dense_matrix(batch, Vocabulary.of(feature_batches[0]))
        for batch in feature_batches
    )
    toxic_counts, clean_counts = (
        1 + matrix[mask].sum(axis=0) for mask in (is_toxic, ~is_toxic)
    )
    ratios = np.log(
        toxic_counts / toxic_counts.sum() / (clean_counts / clean_counts.sum())
    ) * (1 - 1 / toxic_counts)
    matrix, pair_diffs = (
        matrix[:, ratios > 0],
        (originals - counterfactuals)[:, ratios > 0],
    )
    penalties = 0.5 / np.maximum(ratios[ratios > 0] ** 4, 1e-4)

    weights, bias = np.zeros(len(penalties)), 0.0
    step = 1 / (
        np.linalg.norm(matrix, 2) ** 2
        + 2 * np.linalg.norm(pair_diffs, 2) ** 2
        + len(texts)
    )
    for _ in range(60_000):
        scores = 1 / (1 + np.exp(-matrix @ weights - bias))
        errors = scores - np.where(is_toxic, 1, toxicity.CLEAN_TARGET)
        unregularized = weights - step * (
            errors @ matrix + 2 * (pair_diffs @ weights) @ pair_diffs
        )
        weights = (
            np.sign(unregularized)
            * np.maximum(np.abs(unregularized) - step * penalties, 0)
            / (1 + step * penalties)
        )
        bias -= step * errors.sum()
    assert model.probabilities(train_texts).to_numpy() == pytest.approx(
        scores, abs=2e-3
    )
