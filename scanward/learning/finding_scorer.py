"""Train a replacement image scorer on the disease labels that readers recorded in the manifest.

The model is linear discriminant analysis (LDA) with covariance shrinkage, fitted per disease on the 64 grid
features. Its posterior is a sigmoid of a linear score, which is the form that `LinearScorer` evaluates. The
sufficient statistics are sums of features and of their products, so one pass fits every cross-validation
fold and the final model together.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_prepend,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    xxhash64,
    zip_with,
)

from scanward.arguments import require_between
from scanward.functions.json_text import nested_literal
from scanward.functions.labels import NO_FINDING
from scanward.functions.numbers import sigmoid
from scanward.functions.paths import INBOX_ROOT
from scanward.imaging.pixels import FEATURE_COUNT
from scanward.operators.bounded import collect_at_most
from scanward.operators.images import extract_features
from scanward.operators.manifest import parse_manifest
from scanward.operators.ordering import first_per_key
from scanward.operators.scorers import MAX_CLASSES, LinearScorer, OutputClass
from scanward.workspace import materialize

FOLDS = 10
MAX_FOLDS = 20

# Minimum multiple of the mean variance added to the covariance diagonal. Small training sets get more shrinkage.
_MIN_SHRINKAGE = 0.1
_FEATURE_DIM = FEATURE_COUNT + 1


@dataclass(frozen=True)
class TrainingResult:
    scorer: LinearScorer
    held_out: DataFrame


def build_labelled_examples(
    lines: DataFrame, files: DataFrame, inbox_root: str = INBOX_ROOT
) -> DataFrame:
    """Return `image_index`, `patient_id`, `diseases` and `features` for each labelled, decodable inbox image."""
    readings = parse_manifest(lines).filter(
        "image_index IS NOT NULL AND finding_labels IS NOT NULL"
    )
    readings = readings.select("image_index", "line_no", "patient_id", "finding_labels")
    first_readings = materialize(
        first_per_key(readings, ["image_index"], ["line_no"]).select(
            concat(lit(inbox_root), "image_index").alias("file_path"),
            "image_index",
            "patient_id",
            array_except("finding_labels", lit([NO_FINDING])).alias("diseases"),
        )
    )
    return first_readings.join(
        extract_features(files, first_readings), "file_path"
    ).drop("file_path")


def train(examples: DataFrame, folds: int = FOLDS) -> TrainingResult:
    """Fit a scorer on all examples and compute out-of-fold predictions, with folds grouped by patient."""
    require_between("folds", folds, 2, MAX_FOLDS)
    examples = materialize(
        examples.withColumns(
            {
                "fold": pmod(xxhash64("patient_id"), lit(folds)).cast("int"),
                # With an intercept term, the outer products include counts and sums, and the bias is a weight.
                "features": array_prepend("features", 1.0),
            }
        )
    )
    products = _sum_outer_products(examples, folds)
    diseases, positive_sums = _sum_positives(examples, folds)

    all_products = products.sum(axis=0)
    all_positives = positive_sums.sum(axis=0)
    coefs = _fit(all_products, all_positives)
    fold_coefs = [
        _fit(all_products - products[k], all_positives - positive_sums[k])
        for k in range(folds)
    ]
    scorer = LinearScorer(
        [OutputClass(*entry) for entry in enumerate(diseases)],
        coefs[:, 0],
        coefs[:, 1:],
    )

    models = [
        [dict(disease=d, weights=w) for d, w in zip(diseases, fit.tolist())]
        for fit in fold_coefs
    ]
    fold_model = get(
        nested_literal(
            models, "array<array<struct<disease:string,weights:array<double>>>>"
        ),
        "fold",
    )
    terms = zip_with("features", "weights", lambda feature, weight: feature * weight)
    held_out = examples.select(
        "image_index", "diseases", "features", inline(fold_model)
    ).select(
        "image_index",
        "disease",
        array_contains("diseases", col("disease")).alias("confirmed"),
        sigmoid(aggregate(terms, lit(0.0), lambda total, term: total + term)).alias(
            "probability"
        ),
    )
    return TrainingResult(scorer, held_out)


def _sum_outer_products(examples: DataFrame, folds: int) -> np.ndarray:
    """Sum the outer products of the feature vectors for each fold."""
    partial = examples.select("fold", "features").mapInArrow(
        _outer_products_per_batch, "fold int, sums array<double>"
    )
    cells = (
        partial.select("fold", posexplode("sums"))
        .groupBy("fold", "pos")
        .agg(F.sum("col").alias("total"))
    )
    cells = cells.toArrow()
    products = np.zeros((folds, _FEATURE_DIM * _FEATURE_DIM))
    products[cells["fold"].to_numpy(), cells["pos"].to_numpy()] = cells[
        "total"
    ].to_numpy()
    return products.reshape(folds, _FEATURE_DIM, _FEATURE_DIM)


def _outer_products_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fold_ids = batch["fold"].to_numpy()
        features = batch["features"].flatten().to_numpy().reshape(-1, _FEATURE_DIM)
        folds = np.unique(fold_ids)
        sums = [
            (features[fold_ids == fold].T @ features[fold_ids == fold]).ravel()
            for fold in folds
        ]
        yield pa.record_batch(
            {"fold": folds, "sums": pa.array(sums, pa.list_(pa.float64()))}
        )


def _sum_positives(examples: DataFrame, folds: int) -> tuple[list[str], np.ndarray]:
    """Return the disease names and the summed feature vectors of the positive examples per fold and disease."""
    vectors = (
        examples.select("fold", "features", explode("diseases").alias("disease"))
        .groupBy("fold", "disease")
        .agg(array(*[expr(f"sum(features[{i}])") for i in range(_FEATURE_DIM)]))
    )
    rows = collect_at_most(
        vectors, folds * MAX_CLASSES, "combinations of fold and disease"
    )
    diseases = sorted({row.disease for row in rows})
    sums = np.zeros((folds, len(diseases), _FEATURE_DIM))
    for fold, disease, vector in rows:
        sums[fold, diseases.index(disease)] = vector
    return diseases, sums


def _fit(products: np.ndarray, positive_sums: np.ndarray) -> np.ndarray:
    """Fit the bias and weights per disease. An all-positive or all-negative disease gets only its base rate."""
    count, total = products[0, 0], products[0, 1:]
    fitted = np.zeros_like(positive_sums)
    for coefs, sums in zip(fitted, positive_sums):
        n_pos, n_neg = sums[0], count - sums[0]
        coefs[0] = np.log((n_pos + 0.5) / (n_neg + 0.5))
        if n_pos and n_neg:
            pos_mean = sums[1:] / n_pos
            neg_mean = (total - sums[1:]) / n_neg
            scatter = (
                products[1:, 1:]
                - n_pos * np.outer(pos_mean, pos_mean)
                - n_neg * np.outer(neg_mean, neg_mean)
            )
            mean_variance = (np.trace(products[1:, 1:]) - total @ total / count) / (
                count * FEATURE_COUNT
            )
            ridge = (_MIN_SHRINKAGE + FEATURE_COUNT / count) * max(mean_variance, 1e-9)
            coefs[1:] = np.linalg.solve(
                scatter / count + ridge * np.eye(FEATURE_COUNT), pos_mean - neg_mean
            )
            coefs[0] -= coefs[1:] @ (pos_mean + neg_mean) / 2
    return fitted
