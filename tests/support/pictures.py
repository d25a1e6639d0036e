"""Helpers for generating, encoding and decoding synthetic test images."""

import struct
import zlib

import numpy as np
from pyspark.sql import SparkSession

COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def encode_png(
    samples: np.ndarray,
    filters=(0,),
    *,
    palette: np.ndarray | None = None,
    chunk_bytes=10**6,
) -> bytes:
    """Encode height x width (x channels) samples as a PNG, cycling through the given row filters."""
    samples = samples.reshape(*samples.shape[:2], -1)
    height, width, channels = samples.shape
    raw = samples.astype(samples.dtype.newbyteorder(">")).view(np.uint8).astype(int)
    padded = np.pad(raw, ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbours = np.stack([left, up, upper_left])
    paeth = np.take_along_axis(
        neighbours,
        abs(left + up - upper_left - neighbours).argmin(axis=0)[None],
        axis=0,
    )[0]
    predictors = [0 * left, left, up, (left + up) // 2, paeth]

    scanlines = b""
    for y in range(height):
        filter_type = filters[y % len(filters)]
        scanlines += (
            bytes([filter_type])
            + ((raw[y] - predictors[filter_type][y]) % 256).astype(np.uint8).tobytes()
        )
    compressed = zlib.compress(scanlines)

    colour_type = COLOUR_TYPES[channels] if palette is None else 3
    chunks = [
        (
            b"IHDR",
            struct.pack(
                ">IIBBBBB", width, height, samples.itemsize * 8, colour_type, 0, 0, 0
            ),
        )
    ]
    chunks += [] if palette is None else [(b"PLTE", palette.tobytes())]
    chunks += [
        (b"IDAT", compressed[offset : offset + chunk_bytes])
        for offset in range(0, len(compressed), chunk_bytes)
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in [*chunks, (b"IEND", b"")]
    )


def make_grid_image(bright_cells, side=224, background=40) -> np.ndarray:
    """Return a dark image in which the given cells of the 8 x 8 grid are bright."""
    grid = np.full(64, background, np.uint8)
    grid[list(bright_cells)] = 230
    cell_indices = np.arange(side) * 8 // side
    return grid.reshape(8, 8)[np.ix_(cell_indices, cell_indices)]


def java_encode(
    spark: SparkSession, samples: np.ndarray, image_format: str, *, progressive=False
) -> bytes:
    """Encode an image with the JVM's ImageIO codecs, which are independent of this project's codecs."""
    jvm = spark._jvm
    image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(encode_png(samples))
    )
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName(image_format).next()
    write_params = writer.getDefaultWriteParam()
    write_params.setProgressiveMode(1 if progressive else 0)
    buffer = jvm.java.io.ByteArrayOutputStream()
    stream = jvm.javax.imageio.stream.MemoryCacheImageOutputStream(buffer)
    writer.setOutput(stream)
    writer.write(None, jvm.javax.imageio.IIOImage(image, None, None), write_params)
    stream.close()
    return bytes(buffer.toByteArray())


def decode_with_spark(
    spark: SparkSession, files: dict[object, bytes | None], tmp_dir
) -> dict[object, np.ndarray]:
    """Decode `files` with Spark's image data source, skipping invalid images."""
    keys = list(files)
    for index, key in enumerate(keys):
        data = files[key] or b""
        # Skip truncated JPEGs, because Spark's reader would fill in the missing pixels.
        if not data.startswith(b"\xff\xd8") or data.endswith(b"\xff\xd9"):
            (tmp_dir / f"{index}.img").write_bytes(data)
    images = {}
    for (image,) in (
        spark.read.format("image")
        .option("dropInvalid", True)
        .load(str(tmp_dir))
        .collect()
    ):
        samples = np.frombuffer(image.data, np.uint8).reshape(
            image.height, image.width, image.nChannels
        )
        images[keys[int(image.origin.rsplit("/", 1)[1].removesuffix(".img"))]] = (
            samples[:, :, ::-1]
        )
    return images
