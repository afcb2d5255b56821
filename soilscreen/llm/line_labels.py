"""A linear-chain conditional random field that labels lines as content or boilerplate.

Every line has a score for being content (a weighted sum of its features) and
neighbouring lines prefer the same label, so a short odd line inside prose stays
content and a clean line inside a navigation bar doesn't rescue it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from soilscreen.llm.text_statistics import Lines

FEATURES = (
    "constant",
    "symbols",
    "upper case",
    "exclamations",
    "repeated words",
    "earlier copy",
    "under 4 words",
    "under 12 words",
    "over 30 words",
    "no sentence end",
    "address",
    "under 12 words, first or last of several lines",
)


class LineField(NamedTuple):
    """Weight of each feature for the content label, and the gain when neighbours share a label."""

    weights: tuple[float, ...]
    same_label: float


def line_features(lines: Lines) -> np.ndarray:
    """One row of feature values, each between 0 and 1, per line."""
    words = np.maximum(lines.n_words, 1)
    outer = np.zeros(len(words), bool)
    several = np.diff(lines.first) > 2
    outer[lines.first[:-1][several]] = outer[lines.first[1:][several] - 1] = True
    return np.column_stack(
        (
            np.ones(len(words)),
            np.minimum(lines.symbols / words, 1),
            lines.upper / np.maximum(lines.letters, 1),
            np.minimum(lines.shouts / words, 1),
            lines.repeated / words,
            lines.later_copy,
            lines.n_words < 4,
            lines.n_words < 12,
            lines.n_words > 30,
            ~lines.sentence_end,
            lines.addresses > 0,
            outer & (lines.n_words < 12),
        )
    )


def best_labels(scores: list[float], same_label: float) -> list[bool]:
    """Viterbi decoding: the label sequence (True: content) with the highest total score."""
    content = other = 0.0
    came_from_other, came_from_content = [], []
    for score in scores:
        switch_in, switch_out = other > content + same_label, content > other + same_label
        came_from_other.append(switch_in)
        came_from_content.append(switch_out)
        content, other = (
            (other if switch_in else content + same_label) + score,
            content if switch_out else other + same_label,
        )
    label, labels = content >= other, []
    for from_other, from_content in zip(reversed(came_from_other), reversed(came_from_content)):
        labels.append(label)
        label = not from_other if label else from_content
    return labels[::-1]


def content_shares(lines: Lines, field: LineField) -> np.ndarray:
    """Share of each row's words that lie in lines labelled content; 0 for a row without words."""
    scores = (line_features(lines) @ np.array(field.weights)).tolist()
    first = lines.first.tolist()
    content = np.fromiter(
        (label for a, b in zip(first, first[1:]) for label in best_labels(scores[a:b], field.same_label)), bool, first[-1]
    )
    totals = np.concatenate(([[0, 0]], np.cumsum(np.column_stack((lines.n_words * content, lines.n_words)), axis=0)))
    in_content, all_words = (totals[lines.first[1:]] - totals[lines.first[:-1]]).T
    return in_content / np.maximum(all_words, 1)


def _log_add(a: float, b: float) -> float:
    return float(np.logaddexp(a, b))


def _expected(scores: np.ndarray, same: float) -> tuple[np.ndarray, float]:
    """Probability of content per line and the expected number of equal neighbours (forward-backward)."""
    n = len(scores)
    ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = scores[0], 0.0
    for i in range(1, n):
        c, o = ahead[i - 1]
        ahead[i] = _log_add(c + same, o) + scores[i], _log_add(c, o + same)
    for i in range(n - 2, -1, -1):
        c, o = behind[i + 1, 0] + scores[i + 1], behind[i + 1, 1]
        behind[i] = _log_add(c + same, o), _log_add(c, o + same)
    total = _log_add(*ahead[-1])
    equal = sum(
        np.exp(ahead[i - 1, 0] + same + scores[i] + behind[i, 0] - total) + np.exp(ahead[i - 1, 1] + same + behind[i, 1] - total)
        for i in range(1, n)
    )
    return np.exp(ahead[:, 0] + behind[:, 0] - total), float(equal)


def fit_line_field(
    texts: list[tuple[np.ndarray, np.ndarray]], steps: int = 200, rate: float = 2.0, penalty: float = 1e-3
) -> LineField:
    """Fit the field to (features, labels) of sample texts by gradient ascent on the conditional likelihood.

    Meant for a sample of a few thousand texts that fits one process.
    """
    weights, same = np.zeros(len(FEATURES)), 0.0
    n_lines = sum(len(labels) for _, labels in texts)
    for _ in range(steps):
        slope, same_slope = -penalty * n_lines * weights, -penalty * n_lines * same
        for features, labels in texts:
            content, equal = _expected(features @ weights, same)
            slope += (labels - content) @ features
            # A text of one label shows nothing of where labels change.
            if labels.min() < labels.max():
                same_slope += float(np.sum(labels[1:] == labels[:-1])) - equal
        weights = weights + rate * slope / n_lines
        same += rate * same_slope / n_lines
    return LineField(tuple(round(float(w), 2) for w in weights), round(same, 2))
