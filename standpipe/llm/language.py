"""Two-stage language identification: predict the family, then the language within it.

Each family has a one-vs-rest classifier. Within a family, each language pair has a one-vs-one
classifier, whose weights can focus on the features that distinguish those two languages.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standpipe.llm.features import (
    WORD,
    Indicators,
    Vocabulary,
    classify_bytes,
    lower_case,
    hash_ngrams,
    hash_tokens,
)
from standpipe.llm.linear import LinearClassifier, sigmoid
from standpipe.llm.rows import with_struct_fields
from standpipe.llm.sampling import SampleLimits, draw_sample
from standpipe.llm.texts import (
    SPACE,
    Texts,
    Words,
    lengths_to_parent_indices,
    make_text_udf,
    struct_array,
)

UNDETERMINED = "und"
SAMPLE_LIMITS = SampleLimits(texts=10_000, text_bytes=16 << 20)
MAX_CLASSIFIER_WEIGHTS = 1 << 19
MIN_SCORE = 0.2
# Scales the sigmoid so that a classifier margin of 1 maps to 98% probability.
STEEPNESS = 4.0

# ISO 639-1 codes of related languages. Each unlisted language forms its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}


@dataclass(frozen=True)
class LanguageFamilyModel:
    """A family's ``languages``, one-vs-rest ``detector`` and one-vs-one classifiers (``duels``)."""

    languages: Sequence[str]
    detector: LinearClassifier
    duels: Mapping[tuple[int, int], LinearClassifier]

    def choose(self, features: Indicators) -> tuple[np.ndarray, np.ndarray]:
        """Predict each row's language by one-vs-one voting.

        Also returns that language's minimum pairwise probability, which is used to break ties.
        """
        votes = np.zeros((len(self.languages), len(features)))
        min_probs = np.ones_like(votes)
        for pair, classifier in self.duels.items():
            positive_probs = sigmoid(STEEPNESS * classifier.margins(features))
            for language, probs in zip(pair, (positive_probs, 1 - positive_probs)):
                votes[language] += probs > 0.5
                min_probs[language] = np.minimum(min_probs[language], probs)
        predictions = np.argmax(2 * votes + min_probs, axis=0)
        return (
            np.array(self.languages, object)[predictions],
            min_probs[predictions, np.arange(len(features))],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identifier with at most ``width`` weights per classifier."""

    vocabulary: Vocabulary
    width: int
    families: Sequence[LanguageFamilyModel]

    def predict(self, texts: Texts) -> pa.Array:
        """Return ``lang_pred`` and ``lang_score``, the probability that both stages are correct.

        The classifiers predict a language even for unseen scripts, so the score is also scaled
        down when fewer than half of a text's features are in the vocabulary.
        """
        hashed_features = Indicators.of(texts, _extract_features)
        features = self.vocabulary.encode(hashed_features)
        vocab_coverage = np.diff(features.offsets) / np.maximum(
            np.diff(hashed_features.offsets), 1
        )
        features = features.folded(self.width)
        margins = np.array(
            [family.detector.margins(features) for family in self.families]
        )
        predicted_families = margins.argmax(axis=0)
        odds = np.exp(STEEPNESS * (margins - margins.max(axis=0)) / 2)
        scores = np.minimum(2 * vocab_coverage, 1) / odds.sum(axis=0)
        languages = np.empty(len(features), object)
        for family_index in np.unique(predicted_families):
            row_indices = np.flatnonzero(predicted_families == family_index)
            languages[row_indices], probs = self.families[family_index].choose(
                features.take(row_indices)
            )
            scores[row_indices] *= probs
        return struct_array(
            lang_pred=pa.array(languages, pa.string()), lang_score=scores
        )


def train_language_identifier(
    documents: DataFrame,
    label_col: str = "lang",
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    sample_limits: SampleLimits = SAMPLE_LIMITS,
    cost: float = 1.0,
    machine_weights: int = MAX_CLASSIFIER_WEIGHTS,
) -> LanguageIdentifier:
    """Train a language identifier on a sample of ``documents`` labeled by ``label_col``.

    All features in the sample are used. If there are more than ``machine_weights``, some share a
    weight, as in feature hashing, so that the model stays small with many languages.

    Rows with no label or no letters are ignored. A text counts once per distinct label.
    """
    sample = draw_sample(documents.filter(_has_letter()), label_col, sample_limits)
    labels = sample.labels.astype(str)
    family_by_language = {
        code: tuple(codes) for codes in families.values() for code in codes
    }
    languages_by_family = {}
    for language in np.unique(labels).tolist():
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    features = Indicators.of(sample.texts, _extract_features)
    vocabulary = Vocabulary.of(features)
    features = vocabulary.encode(features).folded(machine_weights)
    unit_scales = np.ones(min(len(vocabulary), machine_weights), np.float32)

    def fit_family(languages: list[str]) -> LanguageFamilyModel:
        label_masks = [1 * (labels == language) for language in languages]
        pairwise_classifiers = {
            (i, j): LinearClassifier.fit(
                features, label_masks[i] - label_masks[j], unit_scales, cost
            )
            for i, j in combinations(range(len(languages)), 2)
        }
        return LanguageFamilyModel(
            languages,
            LinearClassifier.fit(features, 2 * sum(label_masks) - 1, unit_scales, cost),
            pairwise_classifiers,
        )

    return LanguageIdentifier(
        vocabulary, machine_weights, list(map(fit_family, languages_by_family.values()))
    )


def identify_language(documents: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add or replace ``lang_pred`` and ``lang_score`` (0 to 1), based only on the full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no trained languages. Ties between or within families go to the language code that sorts
    first. Very long texts are processed in pieces without affecting the result. Duplicate rows
    each get a prediction, and empty input returns no rows.
    """
    return with_struct_fields(
        documents, _predict_language(model), ["lang_pred", "lang_score"]
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageIdentifier,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows predicted as one of ``languages`` with at least ``min_score``, unchanged.

    If ``languages`` is None, any language is accepted. Texts without letters are dropped. If the
    model has no trained languages, all other rows are kept.
    """
    if not model.families:
        return documents.filter(_has_letter())
    prediction = _predict_language(model)
    language = prediction["lang_pred"]
    is_allowed = (
        language != UNDETERMINED
        if languages is None
        else language.isin(list(languages))
    )
    return documents.filter(is_allowed & (prediction["lang_score"] >= min_score))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageIdentifier) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("lang_score")
    )
    if not model.families:
        return undetermined
    predict_udf = make_text_udf(model.predict, "lang_pred string, lang_score double")
    return F.when(_has_letter(), predict_udf(F.make_valid_utf8("text"))).otherwise(
        undetermined
    )


def _extract_features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed words and byte trigrams after lowercasing and removing punctuation."""
    lowercased = lower_case(texts)
    normalized_bytes = np.where(
        classify_bytes(lowercased.data) == WORD, lowercased.data, np.uint8(SPACE)
    )
    words = Words.of(Texts(normalized_bytes, lowercased.offsets))
    text_indices, leading_spaces, trailing_spaces = words.windows(1)
    yield text_indices, hash_tokens(
        words.texts.data, leading_spaces + 1, trailing_spaces
    )
    yield hash_ngrams(
        lengths_to_parent_indices(words.texts.lengths), words.texts.data, 3
    )
