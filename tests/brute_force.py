"""Brute-force reference implementations of the library's distributed algorithms."""

import re
import unicodedata
from collections import defaultdict

import numpy as np


def folded(label):
    decomposed = unicodedata.normalize("NFD", label.rstrip(" ").lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def csv_records(content, columns, multiline):
    """Parse CSV content sequentially, yielding each record's line number, kind and fields."""
    field_pattern = re.compile(r'(?:"((?:[^"]|"")*)"|([^",\n]*?))(,|\r?\n)')
    content = content.removeprefix("\ufeff").removesuffix("\n") + "\n"
    position = 0
    while position < len(content):
        line = content.count("\n", 0, position) + 1
        line_end = content.index("\n", position) + 1
        fields = []
        is_complete = False
        limit = len(content) if multiline else line_end
        while not is_complete and (
            match := field_pattern.match(content, position, limit)
        ):
            fields.append(
                (match[2] if match[1] is None else match[1].replace('""', '"')) or None
            )
            position = match.end()
            is_complete = match[3] != ","
        if is_complete and (fields[0] or "").removeprefix("\ufeff") in (
            columns[0],
            "column1",
        ):
            yield line, "header", None
        elif is_complete and len(fields) == len(columns):
            yield line, "data", fields
        else:
            position = line_end
            yield line, "malformed", None


def component_roots(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def distance_sum(points, center):
    return np.hypot(*(np.asarray(points, float) - center).T).sum()


def min_distance_sum(points):
    """Minimize the sum of distances by nested grid refinement over x and y.

    The objective is convex, so the search converges to the global minimum.
    """
    xs, ys = np.asarray(points, float).T

    def minimize(cost_fn, low, high):
        for _ in range(10):
            grid = np.linspace(low, high, 17, axis=-1)
            costs, step = cost_fn(grid), (high - low) / 16
            best = low + step * costs.argmin(axis=-1)
            low, high = best - step, best + step
        return costs.min(axis=-1)

    def minimize_over_y(x):
        dx_squared = (x[:, None, None] - xs) ** 2
        bounds = np.full(len(x), ys.min()), np.full(len(x), ys.max())
        return minimize(
            lambda y: np.sqrt(dx_squared + (y[..., None] - ys) ** 2).sum(axis=-1),
            *bounds,
        )

    return minimize(minimize_over_y, xs.min(), xs.max())


def area_under_roc(labels, scores):
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    return np.mean(
        [np.mean(np.sign(score - negatives) + 1) / 2 for score in scores[labels == 1]]
    )
