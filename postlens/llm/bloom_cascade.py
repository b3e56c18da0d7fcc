"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

Level 0 stores the members. Level 1 stores the false positives of level 0 over the universe, level 2 stores the
members that are false positives of level 1, and so on until a level has no false positives. The first level that
rejects a key determines its membership. The result is exact for every key in the universe and takes a few bytes per
member, regardless of key length.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.sources.scratch import temporary_scratch

MAX_BYTES = 64 * 1024 * 1024

_LATER_LEVEL_ERROR_RATE = 1 / 16
_MIN_FILTER_WORDS = 4
_MAX_HASHES = 32


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter whose bitset, `words`, is a string of decimals that Catalyst constant-folds into one array."""

    seed: int
    n_words: int
    n_hashes: int
    words: str = ""

    def bits(self, key: Column) -> Column:
        hash_indices = F.sequence(F.lit(1), F.lit(self.n_hashes))
        return F.transform(hash_indices, lambda hash_idx: self._bit(key, hash_idx))

    def accepts(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")

        def is_bit_set(hash_idx: Column) -> Column:
            bit = self._bit(key, hash_idx)
            return (
                F.getbit(
                    F.get(words, F.shiftright(bit, 6).cast("int")),
                    (bit % 64).cast("int"),
                )
                == 1
            )

        return F.forall(F.sequence(F.lit(1), F.lit(self.n_hashes)), is_bit_set)

    def _bit(self, key: Column, hash_idx: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed), hash_idx, key), F.lit(64 * self.n_words)
        )


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade created by `build_cascade`."""

    levels: tuple[_BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Return whether `key` is a member. Keys outside the universe may produce false positives."""
        is_member = F.lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = F.when(level.accepts(key), is_member).otherwise(depth % 2 == 1)
        return key.isNotNull() & is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade that separates `members_df` from the rest of `universe_df`. Both need a `key` column.

    Duplicate keys are allowed, and nulls are never members. The universe is scanned twice, to size level 0 and to
    find its false positives, and only the distinct keys that pass level 0 are shuffled. The cascade is embedded in
    the query plan, so a ValueError is raised before building a level that would take it over `max_bytes`.
    """
    universe_df = universe_df.select("key").dropna()
    with temporary_scratch(members_df.sparkSession) as scratch:
        included_df = scratch.materialize(members_df.select("key").dropna().distinct())
        n_universe = universe_df.agg(F.approx_count_distinct("key")).first()[0]
        levels: list[_BloomFilter] = []
        excluded_df = universe_df
        while n_included := included_df.count():
            # Level 0 targets one false positive per member, so later levels do not grow with the universe.
            error_rate = (
                _LATER_LEVEL_ERROR_RATE
                if levels
                else min(0.5, n_included / max(1, n_universe))
            )
            level = _create_empty_filter(len(levels), n_included, error_rate)
            if (
                8 * sum(bloom_filter.n_words for bloom_filter in (*levels, level))
                > max_bytes
            ):
                raise ValueError(f"The cascade would need more than {max_bytes} bytes.")
            level = _populate_filter(level, included_df)
            false_positives_df = excluded_df.filter(level.accepts(F.col("key")))
            if not levels:
                false_positives_df = _exclude_members(false_positives_df, included_df)
            levels.append(level)
            included_df, excluded_df = (
                scratch.materialize(false_positives_df),
                included_df,
            )
    return BloomCascade(tuple(levels))


def _exclude_members(keys_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return the distinct non-member keys. Unlike a join, partial aggregation collapses hot keys before the shuffle."""
    flagged_df = keys_df.withColumn("is_member", F.lit(False)).union(
        members_df.withColumn("is_member", F.lit(True))
    )
    return (
        flagged_df.groupBy("key")
        .agg(F.bool_or("is_member").alias("is_member"))
        .filter("NOT is_member")
        .select("key")
    )


def _create_empty_filter(seed: int, n_keys: int, error_rate: float) -> _BloomFilter:
    n_words = max(
        _MIN_FILTER_WORDS,
        math.ceil(-n_keys * math.log(error_rate) / math.log(2) ** 2 / 64),
    )
    return _BloomFilter(
        seed, n_words, min(_MAX_HASHES, math.ceil(-math.log2(error_rate)))
    )


def _populate_filter(empty_filter: _BloomFilter, keys_df: DataFrame) -> _BloomFilter:
    bits_df = keys_df.select(F.explode(empty_filter.bits(F.col("key"))).alias("bit"))
    masks_df = bits_df.selectExpr(
        "shiftright(bit, 6) AS place", "shiftleft(1L, int(bit % 64)) AS word"
    )
    zeros_df = keys_df.sparkSession.range(empty_filter.n_words).selectExpr(
        "id AS place", "0L AS word"
    )
    words_df = (
        masks_df.union(zeros_df).groupBy("place").agg(F.bit_or("word").alias("word"))
    )
    sorted_words = F.array_sort(F.collect_list(F.struct("place", "word")))["word"].cast(
        "array<string>"
    )
    chunks_df = words_df.groupBy(F.shiftright("place", 16)).agg(
        F.array_join(sorted_words, ",")
    )
    return replace(
        empty_filter, words=",".join(text for _, text in sorted(chunks_df.collect()))
    )
