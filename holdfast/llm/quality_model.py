"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of whole texts.  Counts,
sums and products of all training rows are added up by Spark, so only two rows
reach the driver.  Covariances are shrunk towards the pooled one and then
towards its diagonal.  Their Cholesky factors are inverted once, and a score is
then a few linear combinations per document.

Defined cases: null and blank texts have zero statistics and are scored like
others; rows without a label don't train; with no rows of one class the score
is the share of label 1 among the training rows, or 0.5 without any.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shrinkage of a class covariance towards the pooled one, and of the result towards its diagonal.
TO_POOLED = 0.1
TO_DIAGONAL = 0.05


def statistics() -> dict[str, Column]:
    """Transformed statistics over the measurements of ``quality_rules.measure``, each within a few units."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")
    return {
        "length": F.log1p("n_words") / 4,
        "word_length": F.log1p(share("word_chars", "n_words")),
        "symbols": F.log(0.02 + share("n_symbols", "n_words")),
        "repeats": F.sqrt(share("n_repeat_words", "n_words")) * 4,
        "capitals": F.log(0.02 + share("n_capitals", "word_chars")),
        "same_lines": F.sqrt(share("n_dup_lines", "n_lines")) * 4,
    }


def _moments(labelled: DataFrame, label: str) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Rows, mean and covariance of each class."""
    names = list(statistics())
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = [F.sum(n) for n in names] + [F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]
    found = {}
    for kind, rows, *values in labelled.groupBy(label).agg(F.count("*"), *sums).collect():
        mean = np.array(values[: len(names)]) / rows
        cov = np.empty((len(names), len(names)))
        for (i, j), total in zip(pairs, values[len(names) :], strict=True):
            cov[i, j] = cov[j, i] = total / rows - mean[i] * mean[j]
        found[int(kind)] = rows, mean, cov
    return found


def fit(labelled: DataFrame, label: str = "quality") -> Column:
    """Probability of label 1 as a column expression over ``statistics``, from rows of statistics and labels 0 or 1."""
    classes = _moments(labelled.where(F.col(label).isin(0, 1)), label)
    total = sum(rows for rows, _, _ in classes.values())
    if len(classes) < 2:
        return F.lit(classes[1][0] / total if 1 in classes else 0.0 if classes else 0.5)
    pooled = sum(rows * cov for rows, _, cov in classes.values()) / total
    density = {}
    for kind, (rows, mean, cov) in classes.items():
        shrunk = (1 - TO_POOLED) * cov + TO_POOLED * pooled
        shrunk = (1 - TO_DIAGONAL) * shrunk + TO_DIAGONAL * np.diag(np.diag(shrunk)) + 1e-4 * np.eye(len(mean))
        factor = np.linalg.cholesky(shrunk)
        distance = F.lit(0.0)
        for row in np.linalg.inv(factor):
            terms = [float(w) * (F.col(n) - float(m)) for w, n, m in zip(row, statistics(), mean, strict=True) if w]
            distance = distance + F.pow(sum(terms[1:], terms[0]), F.lit(2.0))
        density[kind] = math.log(rows / total) - float(np.log(np.diag(factor)).sum()) - distance / 2
    return 1 / (1 + F.exp(F.least(density[0] - density[1], F.lit(700.0))))
