"""Linear classifiers trained in memory on a bounded sample of a few thousand examples."""

import numpy as np

_NEWTON_STEPS = 25
_PRIOR_WEIGHT = 0.05


def fit_linear_svm(
    features: np.ndarray, signed_labels: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM and return its coefficients and intercept.

    Minimises the L2-regularised squared hinge loss (Keerthi and DeCoste, 2005).
    """
    signed_features = (
        np.column_stack([features, np.ones(len(features))]) * signed_labels[:, None]
    )

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + penalties @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights, previous_loss = np.zeros(signed_features.shape[1]), np.inf
    while loss(weights) <= 0.999 * previous_loss:
        previous_loss = loss(weights)
        support_mask = signed_features @ weights < 1
        scaled = signed_features[support_mask] * np.sqrt(penalties[support_mask, None])
        rhs = penalties[support_mask] @ signed_features[support_mask]
        step = np.linalg.solve(np.eye(len(weights)) + scaled.T @ scaled, rhs) - weights
        weights = min(
            [weights + step / 2**n_halvings for n_halvings in range(8)], key=loss
        )
    return weights[:-1], float(weights[-1])


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression by Newton's method, with L2 regularisation towards ``prior``."""
    weights = np.zeros(len(prior))
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = (probabilities - labels) @ features + _PRIOR_WEIGHT * (
            weights - prior
        )
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        weights -= np.linalg.solve(
            hessian + _PRIOR_WEIGHT * np.eye(len(prior)), gradient
        )
    # Round away floating-point differences caused by the order of the examples.
    return weights.round(6)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2
