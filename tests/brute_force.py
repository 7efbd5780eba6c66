"""Naive NumPy reference implementations of the library's distributed computations."""

import numpy as np


def auc(labels, scores):
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return ((score_diffs > 0) + (score_diffs == 0) / 2).mean()


def ks_at_threshold(labels, scores, threshold):
    return (scores[labels == 1] >= threshold).mean() - (
        scores[labels == 0] >= threshold
    ).mean()


def ks(labels, scores):
    return max(
        abs(ks_at_threshold(labels, scores, threshold)) for threshold in set(scores)
    )


def average_precision(labels, scores):
    return np.mean(
        [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
    )


def best_threshold(labels, scores, n_bins):
    candidates = np.interp(
        np.arange(n_bins + 1) * (len(scores) - 1) / n_bins,
        np.arange(len(scores)),
        np.sort(scores),
    )
    return max(
        candidates,
        key=lambda threshold: round(ks_at_threshold(labels, scores, threshold), 12),
    )


def impute_median(pdf):
    finite_pdf = pdf.replace([np.inf, -np.inf], np.nan)
    return finite_pdf.fillna(finite_pdf.median())


def vif(pdf, feature):
    target = pdf[feature] - pdf[feature].mean()
    predictors = pdf.drop(columns=feature)
    predictors = (predictors - predictors.mean()) / predictors.std()
    tolerance = (
        (target - predictors @ np.linalg.lstsq(predictors, target, rcond=1e-9)[0]) ** 2
    ).sum() / (target**2).sum()
    return np.inf if tolerance < 1e-10 else 1 / tolerance


def stepwise_vif(pdf, limit=5):
    """Return the dropped (feature, VIF) pairs in elimination order and the final VIFs of the remaining features."""
    dropped = []
    while True:
        vifs = {feature: vif(pdf, feature) for feature in pdf}
        worst_feature = max(vifs, key=vifs.get)
        if len(vifs) <= 2 or vifs[worst_feature] <= limit:
            return dropped, vifs
        dropped.append((worst_feature, vifs[worst_feature]))
        pdf = pdf.drop(columns=worst_feature)


def design_matrix(pdf, model):
    finite_pdf = pdf.replace([np.inf, -np.inf], np.nan)
    return np.column_stack(
        [
            (finite_pdf[s.feature].fillna(s.impute_median) - s.scaler_mean)
            / s.scaler_std
            for s in model.scales
        ]
    )


def predict_probabilities(pdf, model):
    log_odds = model.intercept + (design_matrix(pdf, model) * model.coefficients).sum(
        axis=1
    )
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def optimality_gap(pdf, labels, model, c=1.0, balanced=True):
    """Return the largest subgradient optimality violation divided by the row count. It is 0 only at the minimum."""
    labels = np.asarray(labels, int)
    coefficients = np.array(model.coefficients)
    weights = len(labels) / (2 * np.bincount(labels)[labels]) if balanced else 1.0
    residuals = weights * (predict_probabilities(pdf, model) - labels)
    gradient = design_matrix(pdf, model).T @ residuals
    if model.penalty == "l2":
        violations = np.abs(gradient + coefficients / c)
    else:
        violations = np.where(
            coefficients == 0,
            np.abs(gradient) - 1 / c,
            np.abs(gradient + np.sign(coefficients) / c),
        )
    return max(*violations, abs(residuals.sum())) / len(labels)
