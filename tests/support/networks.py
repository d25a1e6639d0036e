"""Build a test ONNX model that implements a linear scorer as two convolutional layers.

An ONNX file is a protocol buffer; the numbers below are its field numbers.
"""

import numpy as np

from scanward.imaging.pixels import GRID_SIZE, IMAGE_SIZE
from scanward.operators.scorers import LinearScorer

_IR_VERSION, _OPSET = 8, 13
_FLOAT, _INTS = 1, 7


def to_onnx(scorer: LinearScorer) -> bytes:
    """Export the scorer to ONNX: one convolution averages each of the 64 cells, a second applies the class weights."""
    cell_size = IMAGE_SIZE // GRID_SIZE
    num_classes = len(scorer.classes)
    strides = _encode_message(
        (1, "strides"), (8, cell_size), (8, cell_size), (20, _INTS)
    )
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "image"), (1, "mean"), (2, "features"), (4, "Conv"), (5, strides)
            ),
        ),
        (
            1,
            _encode_message(
                (1, "features"),
                (1, "weights"),
                (1, "biases"),
                (2, "logits"),
                (4, "Conv"),
            ),
        ),
        (2, "scorer"),
        (
            5,
            _encode_tensor(
                "mean", np.full((1, 1, cell_size, cell_size), 1 / cell_size**2)
            ),
        ),
        (
            5,
            _encode_tensor(
                "weights", scorer.weights.reshape(num_classes, 1, GRID_SIZE, GRID_SIZE)
            ),
        ),
        (5, _encode_tensor("biases", scorer.biases)),
        (11, _encode_value_info("image", (1, 1, IMAGE_SIZE, IMAGE_SIZE))),
        (12, _encode_value_info("logits", (1, num_classes, 1, 1))),
    )
    return _encode_message(
        (1, _IR_VERSION), (7, graph), (8, _encode_message((2, _OPSET)))
    )


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    dims = [(1, size) for size in values.shape]
    return _encode_message(
        *dims, (2, _FLOAT), (8, name), (9, values.astype("<f4").tobytes())
    )


def _encode_value_info(name: str, shape: tuple[int, ...]) -> bytes:
    dims = _encode_message(*[(1, _encode_message((1, size))) for size in shape])
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, _FLOAT), (2, dims)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
