"""Row-level helpers that use only built-in Spark expressions and never shuffle."""
