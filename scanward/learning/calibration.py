"""Platt scaling: fit a slope and intercept per disease to calibrate model probabilities against reader labels."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get

from scanward.functions.json_text import nested_literal, create_literal_df
from scanward.functions.numbers import is_finite
from scanward.operators.outputs import count_reader_labels
from scanward.operators.scorers import OutputClass
from scanward.schemas import column_names
from scanward.workspace import materialize

MAX_ITERATIONS = 200
TOLERANCE = 1e-6

_SCHEMA = "class_no bigint, disease string, case_count bigint, positive_count bigint, slope double, intercept double"

# Log loss and its first two derivatives at the calibrated logit z, written to avoid overflow.
_TERM_EXPRS = {
    "loss": "(positives + negatives) * log1p(exp(-abs(z))) + IF(z > 0, negatives * z, -positives * z)",
    "error": "negatives / (1 + exp(-z)) - positives / (1 + exp(z))",
    "spread": "(positives + negatives) / (2 + exp(z) + exp(-z))",
}
_SUM_EXPRS = (
    "positives + negatives",
    "positives",
    "loss",
    "error * logit",
    "error",
    "spread * logit * logit",
    "spread * logit",
    "spread",
)


def calibrate(outputs: DataFrame, classes: Sequence[OutputClass]) -> DataFrame:
    """Minimize each disease's log loss with an L2 penalty of (slope^2 + intercept^2) / 2.

    Runs Newton's method for all diseases at once, with one aggregation per iteration. Backtracking halves
    any step that increases the loss, ensuring convergence from any starting point.
    """
    label_counts = materialize(
        count_reader_labels(outputs, classes).filter(is_finite(col("logit")))
    )
    coefficients = np.zeros((len(classes), 2))
    best_loss = np.full(len(classes), np.inf)
    step = np.zeros_like(coefficients)
    for _ in range(MAX_ITERATIONS):
        candidate = coefficients + step
        counts, loss, gradient, hessian = _evaluate_objective(label_counts, candidate)
        improved = loss <= best_loss * (1 + 1e-12)
        coefficients[improved], best_loss[improved] = (
            candidate[improved],
            loss[improved],
        )
        newton_step = -np.linalg.solve(hessian, gradient[..., None])[..., 0]
        step = np.where(improved[:, None], newton_step, step / 2)
        if (abs(step) <= TOLERANCE * abs(coefficients) + 1e-12).all():
            break
    else:
        raise ArithmeticError(
            f"calibration did not converge in {MAX_ITERATIONS} passes"
        )

    rows = [
        dict(
            zip(
                column_names(_SCHEMA),
                (
                    *output_class,
                    *map(int, counts[class_index]),
                    *(coefficients + step)[class_index].tolist(),
                ),
            )
        )
        for class_index, output_class in enumerate(classes)
        if output_class.disease
    ]
    return create_literal_df(outputs.sparkSession, rows, _SCHEMA)


def _evaluate_objective(
    label_counts: DataFrame, coefficients: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the case and positive counts, regularized loss, gradient and Hessian for each class."""
    class_coefficients = get(
        nested_literal(coefficients.tolist(), "array<array<double>>"), "place"
    )
    calibrated = label_counts.withColumn(
        "z", class_coefficients[0] * col("logit") + class_coefficients[1]
    )
    terms = calibrated.withColumns(
        {name: expr(formula) for name, formula in _TERM_EXPRS.items()}
    )
    sums = terms.groupBy("place").agg(*[expr(f"sum({term})") for term in _SUM_EXPRS])
    totals = np.zeros((len(coefficients), len(_SUM_EXPRS)))
    for class_index, *values in sums.collect():
        totals[class_index] = values
    return (
        totals[:, :2],
        totals[:, 2] + (coefficients**2).sum(axis=1) / 2,
        totals[:, 3:5] + coefficients,
        totals[:, [5, 6, 6, 7]].reshape(-1, 2, 2) + np.eye(2),
    )
