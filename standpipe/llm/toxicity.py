"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Frequently targeted groups are overrepresented in toxic text, so a naive classifier learns to treat
any mention of them as toxic. To reduce this bias, each labelled sentence containing an identity
term is paired with a counterfactual that mentions other groups, and the loss penalises any
difference between their logits.
"""

import re
import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standpipe.llm.features import (
    Indicators,
    Tokens,
    Vocabulary,
    lower_case,
    hash_ngrams,
)
from standpipe.llm.linear import log_count_ratios, sigmoid
from standpipe.llm.sampling import Sample, SampleLimits, draw_sample
from standpipe.llm.texts import (
    Texts,
    sliding_uint64,
    make_text_udf,
    run_start_mask,
    mix_bits,
)

SAMPLE_LIMITS = SampleLimits(texts=20_000, text_bytes=24 << 20)
STEM_BYTES = (4, 5, 6, 7, 8)
# A stem that repeats within this many words produces a separate repetition feature.
REPEAT_WINDOW_WORDS = 64
# Label smoothing: clean texts target this probability instead of zero. Otherwise the bias term
# becomes so negative that it takes several insults to outweigh it.
CLEAN_TARGET = 0.01
MAX_STEPS = 5000
TOLERANCE = 1e-3

# Groups of terms that are interchangeable without affecting whether a sentence is toxic.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indian",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "refugees",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "straight",
        "transgender",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over the training features with non-zero weights."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: Texts) -> pa.Array:
        """Predict the probability that each text would be labelled toxic."""
        features = self.vocabulary.encode(Indicators.of(texts, _features))
        return pa.array(sigmoid(features.row_sums(self.weights) + self.bias))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    penalty: float = 0.5,
    sample: SampleLimits = SAMPLE_LIMITS,
) -> ToxicityModel:
    """Train on ``labels``, which has ``doc_id`` and a ``label`` column (1 for toxic, otherwise 0).

    The objective is computed on a ``sample`` of the labelled texts. It is the log loss, plus
    ``pairing`` times the squared logit difference when a sentence's ``identity_terms`` are swapped,
    plus elastic net regularisation of strength ``penalty``. Most words get zero weight, so an
    insult contributes equally in long and short texts, and long clean texts accumulate no noise.

    Rows with a null label or id are ignored. A text counts once per label. If one class is missing,
    all scores skew towards the other; with no labels at all, every score is 0.5.
    """
    return _fit(
        draw_sample(documents, label, sample, labels), identity_terms, pairing, penalty
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``toxicity_score``, a value from 0 to 1 that depends only on the full text.

    Null text is treated as empty and scores like any text with no known words. Very long texts are
    processed in chunks with the same result. Duplicate rows are each scored, and empty input yields
    no rows.
    """
    score_udf = make_text_udf(model.probabilities, "double")
    return documents.withColumn("toxicity_score", score_udf(F.make_valid_utf8("text")))


def generate_counterfactuals(
    texts: Texts, identity_terms: Sequence[Sequence[str]]
) -> tuple[Texts, Texts]:
    """Return sentences containing identity terms, and copies with each term randomly swapped."""
    replacements = {
        term.lower(): [other.lower() for other in group if other != term] or [term]
        for group in identity_terms
        for term in group
    }
    longest_first = sorted(map(re.escape, replacements), key=len, reverse=True)
    term_pattern = re.compile(rf"\b(?:{'|'.join(longest_first) or '(?!)'})\b")
    originals = [
        sentence
        for text in map(bytes.decode, lower_case(texts).to_arrow().to_pylist())
        if term_pattern.search(text)
        for sentence in re.split(r"[.!?\n]+", text)
        if term_pattern.search(sentence)
    ]
    choose = Random(0).choice
    swapped = [
        term_pattern.sub(lambda match: choose(replacements[match[0]]), sentence)
        for sentence in originals
    ]
    return Texts.of(pa.array(originals, pa.string())), Texts.of(
        pa.array(swapped, pa.string())
    )


@dataclass(frozen=True)
class Objective:
    """The training objective, with per-feature regularisation strengths in ``prices``.

    ``rows`` holds the features of the labelled texts; ``originals`` and ``swapped`` hold those of
    the counterfactual sentence pairs.
    """

    rows: Indicators
    originals: Indicators
    swapped: Indicators
    prices: np.ndarray
    targets: np.ndarray
    importance: np.ndarray
    pairing: float

    def smooth_loss(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and gradient at ``params`` (weights, then bias), excluding L1."""
        weights = params[:-1]
        bias = params[-1]
        num_features = len(self.prices)
        logits = self.rows.row_sums(weights) + bias
        logit_diffs = self.originals.row_sums(weights) - self.swapped.row_sums(weights)
        logit_gradients = self.importance * (sigmoid(logits) - self.targets)
        log_loss = self.importance @ (np.logaddexp(0, logits) - self.targets * logits)
        gradient = self.prices * weights
        loss = (
            log_loss + self.pairing * logit_diffs @ logit_diffs + gradient @ weights / 2
        )
        gradient += self.rows.column_sums(logit_gradients, num_features)
        gradient += self.originals.column_sums(
            2 * self.pairing * logit_diffs, num_features
        )
        gradient -= self.swapped.column_sums(
            2 * self.pairing * logit_diffs, num_features
        )
        return loss, np.append(gradient, logit_gradients.sum())

    def restricted(self, is_active: np.ndarray) -> "Objective":
        """Restrict the objective to the active features, fixing all other weights at zero."""
        index_map = np.where(is_active, np.cumsum(is_active, dtype=np.int32) - 1, -1)
        matrices = self.rows, self.originals, self.swapped
        submatrices = [matrix.renumbered(index_map.take) for matrix in matrices]
        return Objective(
            *submatrices,
            self.prices[is_active],
            self.targets,
            self.importance,
            self.pairing,
        )

    def solve(self, is_allowed: np.ndarray) -> np.ndarray:
        """Return the optimal weights using only the allowed features, followed by the bias.

        Few of the millions of features get a non-zero weight, so this uses an active-set method:
        minimise over the active set, then add every feature whose gradient magnitude exceeds its
        L1 penalty. When none are left to add, the result is optimal over all allowed features.
        """
        params = np.zeros(len(is_allowed) + 1)
        is_active = np.zeros_like(is_allowed)
        while True:
            subproblem = self.restricted(is_active)
            param_mask = np.append(is_active, True)
            counts = subproblem.rows.column_sums(
                self.importance, len(subproblem.prices)
            )
            curvatures = 1 + np.append(
                counts + subproblem.prices, self.importance.sum()
            )
            penalties = np.append(subproblem.prices, 0)
            params[param_mask] = _minimise(
                subproblem.smooth_loss, penalties, curvatures, params[param_mask]
            )
            is_candidate = is_allowed & (
                np.abs(self.smooth_loss(params)[1][:-1]) > self.prices
            )
            if not (is_candidate & ~is_active).any():
                return params
            is_active |= is_candidate


def _fit(
    sample: Sample,
    identity_terms: Sequence[Sequence[str]],
    pairing: float,
    penalty: float,
) -> ToxicityModel:
    signed_labels = np.where(sample.labels == 1, 1, -1)
    features = Indicators.of(sample.texts, _features)
    vocabulary = Vocabulary.of(features)
    features = vocabulary.encode(features)
    paired_texts = generate_counterfactuals(sample.texts, identity_terms)
    paired_features = [
        vocabulary.encode(Indicators.of(texts, _features)) for texts in paired_texts
    ]

    # Regularise features most heavily if they barely separate the classes or occur in few toxic
    # texts. Features that indicate clean text get zero weight, so polite words can't offset insults.
    log_ratios = log_count_ratios(features, signed_labels, len(vocabulary))
    log_ratios *= 1 - 1 / (
        1 + features.column_sums(1.0 * (signed_labels == 1), len(vocabulary))
    )
    penalties = penalty / np.maximum(log_ratios**4, 1e-4)
    targets = np.where(signed_labels == 1, 1, CLEAN_TARGET)
    sample_weights = sample.weights / sample.weights.min(initial=np.inf)
    params = Objective(
        features, *paired_features, penalties, targets, sample_weights, pairing
    ).solve(log_ratios > 0)
    nonzero_indices = np.flatnonzero(params[:-1])
    return ToxicityModel(
        Vocabulary(vocabulary.index[nonzero_indices]),
        params[nonzero_indices],
        params[-1],
    )


def _minimise(
    smooth_loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    penalties: np.ndarray,
    curvatures: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Minimise a smooth loss plus weighted L1 ``penalties`` by accelerated proximal gradient.

    Steps are scaled inversely to ``curvatures``, and the step size is chosen by backtracking line
    search.
    """
    params = lookahead = start
    step_size, momentum_steps = 1.0, 0
    for _ in range(MAX_STEPS):
        loss, gradient = smooth_loss(lookahead)
        step_size *= 1.25
        while True:
            unthresholded = lookahead - step_size * gradient / curvatures
            next_params = np.sign(unthresholded) * np.maximum(
                np.abs(unthresholded) - step_size * penalties / curvatures, 0
            )
            step = next_params - lookahead
            upper_bound = (
                loss + gradient @ step + curvatures @ step**2 / (2 * step_size)
            )
            if smooth_loss(next_params)[0] <= upper_bound + 1e-9:
                break
            step_size /= 2
        if np.abs(step * np.sqrt(curvatures)).max() < TOLERANCE * step_size:
            return next_params
        momentum_steps = (
            momentum_steps + 1
            if (curvatures * step) @ (next_params - params) > 0
            else 0
        )
        params, lookahead = next_params, next_params + momentum_steps / (
            momentum_steps + 3
        ) * (next_params - params)
    warnings.warn(f"no convergence in {MAX_STEPS} steps", RuntimeWarning, stacklevel=2)
    return params


def _features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and feature hashes for the lowercased texts.

    Features are word unigrams and bigrams, character n-grams for text written without spaces,
    prefix stems to match inflected forms, and repeated stems.
    """
    lowercased = lower_case(texts)
    tokens = Tokens.of(lowercased)
    word_indices = np.flatnonzero(tokens.is_word)
    text_indices = tokens.owners[word_indices]
    starts = tokens.starts[word_indices]
    for ngram_size in (1, 2):
        yield hash_ngrams(text_indices, tokens.hashes[word_indices], ngram_size)
    yield from tokens.character_ngrams(lowercased.data)
    prefixes = sliding_uint64(lowercased.data)[starts]
    lengths = tokens.ends[word_indices] - starts
    for stem_bytes in STEM_BYTES:
        positions = np.flatnonzero(lengths >= stem_bytes)
        stems = mix_bits(prefixes[positions] & np.uint64((1 << 8 * stem_bytes) - 1))
        yield text_indices[positions], stems
        yield _find_repeated_stems(text_indices[positions], positions, stems)


def _find_repeated_stems(
    text_indices: np.ndarray, places: np.ndarray, stems: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find stems that repeat within ``REPEAT_WINDOW_WORDS`` words in the same text.

    Local repetition distinguishes sustained abuse from harmless use of an ambiguous word. A count
    over the whole text would not, because long texts repeat many words by chance.
    """
    order = np.argsort(stems, kind="stable")
    text_indices = text_indices[order]
    places = places[order]
    stems = stems[order]
    is_repeat = ~run_start_mask(stems, text_indices) & (
        np.diff(places, prepend=0) <= REPEAT_WINDOW_WORDS
    )
    return text_indices[is_repeat], mix_bits(stems[is_repeat] + np.uint64(1))
