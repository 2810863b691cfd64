"""Linear support vector machines on binary features, with probability calibration."""

import warnings
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

from standpipe.llm.features import Indicators

FOLDS = 3
MAX_EPOCHS = 1000
TOLERANCE = 0.05


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class LinearClassifier:
    """A linear SVM that applies per-feature scaling followed by L2 row normalisation.

    ``squares`` holds the squared scale of each feature. ``weights`` already includes the scale.
    """

    squares: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        rows: Indicators,
        labels: np.ndarray,
        squared_scales: np.ndarray,
        cost: float,
    ) -> Self:
        """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008).

        ``labels`` is 1 or -1 for each row, or 0 to exclude it. Each step solves exactly for one
        row's dual variable (alpha), and each epoch visits the rows whose alpha isn't optimal yet.
        """
        norms = _row_norms(rows, squared_scales)
        weights = np.zeros(len(squared_scales))
        bias = 0.0
        alphas = np.zeros(len(rows))
        rng = np.random.default_rng(0)
        for _ in range(MAX_EPOCHS):
            gradients = labels * (rows.row_sums(weights) / norms + bias) - 1
            is_active = np.where(gradients > 0, alphas > 0, alphas < cost) & (
                labels != 0
            )
            if np.abs(gradients[is_active]).max(initial=0) < TOLERANCE:
                break
            for row in rng.permutation(np.flatnonzero(is_active)):
                columns = rows[row].astype(np.intp)
                row_weights = weights[columns]
                gradient = labels[row] * (row_weights.sum() / norms[row] + bias) - 1
                # Including the constant bias feature, each row has a squared norm of 2.
                step = min(max(-gradient / 2, -alphas[row]), cost - alphas[row])
                if step:
                    alphas[row] += step
                    weights[columns] = (
                        row_weights
                        + step * labels[row] / norms[row] * squared_scales[columns]
                    )
                    bias += step * labels[row]
        else:
            warnings.warn(
                f"no convergence in {MAX_EPOCHS} epochs", RuntimeWarning, stacklevel=2
            )
        return cls(squared_scales, weights.astype(np.float32), bias)

    def margins(self, rows: Indicators) -> np.ndarray:
        """Return decision values: positive for class 1, and at least 1 beyond its margin."""
        return rows.row_sums(self.weights) / _row_norms(rows, self.squares) + self.bias


def _row_norms(rows: Indicators, squared_scales: np.ndarray) -> np.ndarray:
    norms = np.sqrt(rows.row_sums(squared_scales))
    return np.where(norms > 0, norms, 1)


def log_count_ratios(
    rows: Indicators, labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's log ratio of smoothed relative frequency in class 1 to class -1."""
    positive, negative = (
        rows.column_sums(1.0 * (labels == label), n_features) + 1 for label in (1, -1)
    )
    return np.log(positive / positive.sum()) - np.log(negative / negative.sum())


@dataclass(frozen=True)
class PlattCalibration:
    """Platt scaling: a logistic mapping from margins to probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def cross_validated(
        cls,
        fit_and_score: Callable[[np.ndarray], np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> Self:
        """Fit the calibration on out-of-fold margins from stratified cross-validation.

        ``fit_and_score`` fits a model to the given labels and returns the margins of all rows.
        A class with fewer rows than there are folds is never held out.
        """
        folds = np.full(len(labels), -1)
        for class_mask in (labels == 1, labels == -1):
            if class_mask.sum() >= FOLDS:
                folds[class_mask] = np.arange(class_mask.sum()) % FOLDS
        margins = np.zeros(len(labels))
        for fold in range(FOLDS):
            eval_mask = (folds == fold) | (folds < 0)
            margins[eval_mask] = fit_and_score(np.where(folds == fold, 0, labels))[
                eval_mask
            ]
        return cls.fit(margins, labels, weights)

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Self:
        """Fit by Newton's method, with sample ``weights`` restoring the true class proportions.

        Targets are smoothed away from 0 and 1, so separable margins still give a finite slope.
        Fitting on empty input gives a constant probability of 0.5.
        """
        n_positive = (labels == 1).sum()
        n_negative = (labels == -1).sum()
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        weights = weights * len(weights) / max(weights.sum(), 1)
        design = np.column_stack([margins, np.ones(len(margins))])

        def loss(params: np.ndarray) -> float:
            return weights @ (
                np.logaddexp(0, design @ params) - targets * (design @ params)
            )

        params = np.zeros(2)
        while True:
            probs = sigmoid(design @ params)
            hessian = design.T * (
                weights * probs * (1 - probs)
            ) @ design + 1e-6 * np.eye(2)
            step = np.linalg.solve(hessian, design.T @ (weights * (probs - targets)))
            best_params = min(
                (params - step / 2**halvings for halvings in range(10)), key=loss
            )
            if loss(best_params) > loss(params) - 1e-9:
                return cls(*params)
            params = best_params

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each margin."""
        return sigmoid(self.slope * margins + self.intercept)
