"""Column expressions for image file names and paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    substring_index,
    when,
)

from scanward.functions.clock import format_utc_timestamp
from scanward.functions.text import text_or_null

LANDING_ROOT = "/imaging/images/"
INBOX_ROOT = "/imaging/inbox/"
IMAGE_EXTENSIONS = (".png", ".jpg", ".jpeg")


def store_path(uri: Column) -> Column:
    """Strip the hdfs://host:port prefix from a message's file URI. Return null if the URI is null or empty."""
    return regexp_replace(text_or_null(uri), r"\Ahdfs://[^/]+", "")


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return everything before the last slash, or an empty string if there is no slash."""
    return left(path, length(path) - length(file_name(path)) - 1)


def extension(name: Column) -> Column:
    """Return the file extension with its leading dot and original case, or null if there is no dot."""
    return when(name.contains("."), concat(lit("."), substring_index(name, ".", -1)))


def has_image_extension(name: Column) -> Column:
    return coalesce(lower(extension(name)).isin(*IMAGE_EXTENSIONS), lit(False))


def numbered_batch_folder(batch_no: Column) -> Column:
    return format_string("batch_%03d", batch_no)


def timestamped_batch_folder(timestamp: Column) -> Column:
    return concat(lit("batch_"), format_utc_timestamp(timestamp))
