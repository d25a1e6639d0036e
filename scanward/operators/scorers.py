"""Models that compute one logit per class for a preprocessed image."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from scanward import schemas
from scanward.arguments import require_between
from scanward.functions.json_text import create_literal_df
from scanward.imaging import pixels
from scanward.operators.bounded import collect_at_most

MAX_CLASSES = 1000
MAX_NETWORK_BYTES = 512 * 1024 * 1024


class OutputClass(NamedTuple):
    class_no: int
    disease: str


class Scorer(Protocol):
    """`classes` lists the outputs in order; an unused output has an empty disease."""

    classes: Sequence[OutputClass]

    def logits(self, image: np.ndarray) -> np.ndarray:
        """Compute logits for a 224 x 224 8-bit grayscale image. Runs inside a Spark task."""


def load_classes(model_classes: DataFrame) -> list[OutputClass]:
    rows = collect_at_most(
        model_classes.select("class_no", "disease"), MAX_CLASSES, "model classes"
    )
    return sorted(OutputClass(*row) for row in rows)


def get_active_classes(
    spark: SparkSession, classes: Sequence[OutputClass]
) -> DataFrame:
    """Return the classes in use with their logit index as `place`. The result is small enough to broadcast."""
    require_between("the number of classes", len(classes), 0, MAX_CLASSES)
    rows = [
        {"place": index, **cls._asdict()}
        for index, cls in enumerate(classes)
        if cls.disease
    ]
    return create_literal_df(spark, rows, "place int, class_no bigint, disease string")


@dataclass(frozen=True, eq=False)
class LinearScorer:
    """Linear model over an image's grid features, with a bias and 64 weights per class."""

    classes: Sequence[OutputClass]
    biases: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, model_classes: DataFrame) -> "LinearScorer":
        rows = sorted(
            collect_at_most(model_classes, MAX_CLASSES, "model classes"),
            key=lambda row: row.class_no,
        )
        return cls(
            [OutputClass(row.class_no, row.disease) for row in rows],
            np.array([row.bias for row in rows], float),
            np.array([row.weights for row in rows], float).reshape(
                len(rows), pixels.FEATURE_COUNT
            ),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            {**output_class._asdict(), "bias": bias, "weights": weights}
            for output_class, bias, weights in zip(
                self.classes, self.biases.tolist(), self.weights.tolist()
            )
        ]
        return create_literal_df(spark, rows, schemas.MODEL_CLASSES)

    def logits(self, image: np.ndarray) -> np.ndarray:
        return self.biases + (self.weights * pixels.grid_features(image)).sum(axis=1)


@dataclass(eq=False)
class NetworkScorer:
    """ONNX convolutional network that maps a float[1, 1, 224, 224] input in [0, 1] to one logit per class.

    Each task loads the model once. Requires the onnxruntime package on the executors.
    """

    classes: Sequence[OutputClass]
    network: bytes

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, diseases: Sequence[str]
    ) -> "NetworkScorer":
        files_df = (
            spark.read.format("binaryFile")
            .load(path)
            .filter(f"length <= {MAX_NETWORK_BYTES}")
        )
        for row in collect_at_most(files_df.select("content"), 1, "network file"):
            return cls(
                [OutputClass(*entry) for entry in enumerate(diseases)],
                bytes(row.content),
            )
        raise ValueError(f"no network of at most {MAX_NETWORK_BYTES} bytes at {path}")

    def logits(self, image: np.ndarray) -> np.ndarray:
        input_tensor = image[None, None].astype(np.float32) / 255
        return (
            self._session.run(None, {self._session.get_inputs()[0].name: input_tensor})[
                0
            ]
            .ravel()
            .astype(float)
        )

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.network, options, providers=["CPUExecutionProvider"]
        )

    def __getstate__(self) -> dict[str, object]:
        return {"classes": self.classes, "network": self.network}
