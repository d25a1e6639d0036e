"""A Bloom filter over 64-bit hashes, built by an aggregation and applied by a broadcast join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, get

# Pack several words into each row, since the overhead of a broadcast row is many times the size of a word.
_WORDS_PER_ROW = 16


class BloomFilter:
    """A Bloom filter of about `words` 64-bit words, built from the SQL expression `key_hash` over `keys`."""

    def __init__(self, keys: DataFrame, key_hash: str, words: int):
        self._row = expr(
            f"(({key_hash}) & {2**24 - 1}) % {max(words // _WORDS_PER_ROW, 1)}"
        )
        self._place = expr(f"int(shiftright({key_hash}, 42) & {_WORDS_PER_ROW - 1})")
        self._bits = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
                for shift in (24, 30, 36)
            )
        )
        bitmasks = keys.select(
            self._row.alias("_bloom_row"),
            self._place.alias("place"),
            self._bits.alias("bits"),
        )
        word_exprs = ", ".join(
            f"bit_or(IF(place = {word_index}, bits, 0L))"
            for word_index in range(_WORDS_PER_ROW)
        )
        self._rows = bitmasks.groupBy("_bloom_row").agg(
            expr(f"array({word_exprs}) AS _bloom_words")
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Return rows whose `key_hash` passes the filter, without shuffling `df`. May include false positives."""
        has_bits = self._bits.bitwiseAND(get("_bloom_words", self._place)) == self._bits
        return df.join(
            broadcast(self._rows),
            (self._row == col("_bloom_row")) & has_bits,
            "left_semi",
        )
