"""Similarity joins that use signature-based blocking to avoid all-pairs comparisons."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, levenshtein

from civicspark.operators.relational import skew_join
from civicspark.session import materialize, get_parallelism

MAX_EDITS = 2
# Number of blocks each string is split into. Two edits affect at most two blocks.
_BLOCKS = 6

# The probability of matching in at least one LSH band is 99.9% at a similarity of 0.6, and 0.5% at 0.1.
_BANDS = 52
_HASHES_PER_BAND = 4
_SETS_PER_PART = 64


def _edit_masks(length_delta: int) -> list[tuple[int, int, int]]:
    """Return the masks for two edits that change a string's length by ``length_delta``.

    Each mask holds two block indices and the length change of the first block. Two edits within the same block are
    covered by masking that block and an adjacent one.
    """
    first_deltas = [
        first
        for first, second in product((-1, 0, 1), repeat=2)
        if first + second == length_delta
    ]
    return [
        (first, second, shift)
        for first, second in combinations(range(_BLOCKS), 2)
        for shift in ([0] if second == first + 1 else first_deltas)
    ]


def _mask_array_sql(masks: list[tuple[int, int, int]]) -> str:
    return f"array({', '.join(f'struct{mask}' for mask in masks)})"


def _with_signatures(df: DataFrame, text_col: str, masks_sql: str) -> DataFrame:
    """Emit one row per mask with a hash of the unmasked parts of ``text_col``. Block offsets depend on ``_length``."""

    def block_offset_sql(block: str) -> str:
        return f"int(({block}) * _length div {_BLOCKS})"

    prefix = f"left({text_col}, {block_offset_sql('_first')})"
    middle = f"substr({text_col}, {block_offset_sql('_first + 1')} + _shift + 1, {block_offset_sql('_second')} - {block_offset_sql('_first + 1')})"
    suffix = f"right({text_col}, _length - {block_offset_sql('_second + 1')})"
    return (
        df.repartition(get_parallelism(df.sparkSession))
        .selectExpr("*", f"inline({masks_sql}) as (_first, _second, _shift)")
        .selectExpr(
            "*",
            f"xxhash64(_length, _first, _second, {prefix}, {middle}, {suffix}) as _signature",
        )
        .drop("_length", "_first", "_second", "_shift")
    )


def fuzzy_join(
    texts_df: DataFrame,
    words_df: DataFrame,
    scope_cols: Sequence[str],
    outranks: tuple[str, str] = ("1", "0"),
) -> DataFrame:
    """Join ``texts_df.text`` to every ``words_df.word`` in the same scope with an ``edit_distance`` of at most two.

    The result is exact and includes the columns of both sides. Words are indexed under every two-block mask, and
    texts probe the index with every mask and length reachable in two edits. ``outranks`` optionally names a column
    of ``words_df`` and a column of ``texts_df``; only pairs where the first is greater are kept.
    """
    word_rank, text_rank = outranks
    words_df = words_df.withColumn("_length", length("word"))
    index_df = _with_signatures(
        words_df,
        "word",
        _mask_array_sql([mask for mask in _edit_masks(0) if mask[2] == 0]),
    )

    # Probe only the lengths for which the text's scope has an eligible word.
    word_lengths_df = words_df.groupBy(*scope_cols, "_length").agg(
        expr(f"max({word_rank}) as _best")
    )
    lengths_sql = f"explode(sequence(length(text) - {MAX_EDITS}, length(text) + {MAX_EDITS})) as _length"
    candidates_df = skew_join(
        texts_df.selectExpr("*", lengths_sql), word_lengths_df, [*scope_cols, "_length"]
    ).filter(f"_best > {text_rank}")
    mask_cases_sql = " ".join(
        f"when {delta} then {_mask_array_sql(_edit_masks(delta))}"
        for delta in range(-MAX_EDITS, MAX_EDITS + 1)
    )
    probes_df = _with_signatures(
        candidates_df.drop("_best"),
        "text",
        f"case length(text) - _length {mask_cases_sql} end",
    )

    # Size estimates ignore the signatures' fan-out, so hint a sort-merge join to prevent a broadcast.
    return (
        probes_df.join(index_df.hint("merge"), ["_signature", *scope_cols])
        .filter(f"{word_rank} > {text_rank}")
        .drop("_signature")
        .withColumn("edit_distance", levenshtein("text", "word", MAX_EDITS))
        .filter("edit_distance >= 0")
        .distinct()
    )


def find_similar_sets(members_df: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of sets ``a`` < ``b`` with a Jaccard similarity of at least ``threshold``.

    ``members_df`` has the columns ``set_id`` and ``member``. MinHash LSH, tuned for a ``threshold`` of 0.6 or more,
    generates candidate pairs; ``n_shared`` and ``similarity`` are then computed exactly. Identical sets are
    deduplicated before comparison and represented by their lowest ID.
    """
    members_df = materialize(members_df.select("set_id", "member").distinct())
    checksums_sql = ", ".join(
        f"sum(cast(xxhash64({seed}, member) as decimal(28)))" for seed in (1, 2)
    )
    sets_df = members_df.groupBy("set_id").agg(
        expr("count(*) as size"), expr(f"struct({checksums_sql}) as content")
    )
    canonical_ids_df = sets_df.groupBy("content").agg(F.min("set_id").alias("original"))
    sets_df = materialize(
        skew_join(sets_df, canonical_ids_df, ["content"]).drop("content")
    )
    members_df = skew_join(
        members_df,
        sets_df.filter("set_id = original").select("set_id", "size"),
        ["set_id"],
    )

    minhashes_sql = ", ".join(
        f"min(xxhash64(hashed, band, {hash_index}))"
        for hash_index in range(_HASHES_PER_BAND)
    )
    bands_df = materialize(
        members_df.selectExpr("set_id", "size", "xxhash64(member) as hashed")
        .selectExpr("*", f"explode(sequence(1, {_BANDS})) as band")
        .groupBy("set_id", "size", "band")
        .agg(expr(f"xxhash64(band, {minhashes_sql}) as bucket"))
    )
    # Salt hot buckets explicitly: they have few input rows but produce many pairs, so AQE cannot detect the skew.
    bucket_counts_df = bands_df.groupBy("bucket").count().filter("count > 1")
    bands_df = skew_join(
        bands_df,
        bucket_counts_df.selectExpr(
            "bucket", f"ceil(count / {_SETS_PER_PART}) as parts"
        ),
        ["bucket"],
    )
    left_df = bands_df.selectExpr(
        "bucket",
        "pmod(xxhash64(set_id), parts) as part",
        "set_id as a",
        "size as size_a",
    )
    right_df = bands_df.selectExpr(
        "bucket",
        "explode(sequence(0, parts - 1)) as part",
        "set_id as b",
        "size as size_b",
    )
    candidates_df = (
        left_df.repartition(get_parallelism(members_df.sparkSession), "bucket", "part")
        .join(right_df.hint("merge"), ["bucket", "part"])
        .filter(
            f"a < b and least(size_a, size_b) / greatest(size_a, size_b) >= {threshold}d"
        )
        .drop("bucket", "part")
        .distinct()
    )
    verified_df = (
        skew_join(candidates_df, members_df.selectExpr("set_id as a", "member"), ["a"])
        .join(members_df.selectExpr("set_id as b", "member"), ["b", "member"])
        .groupBy("a", "b", "size_a", "size_b")
        .count()
        .selectExpr(
            "a",
            "b",
            "count as n_shared",
            "count / (size_a + size_b - count) as similarity",
        )
        .filter(f"similarity >= {threshold}d")
    )
    identical_df = (
        sets_df.filter("set_id != original")
        .selectExpr("original", "original", "size", "1d")
        .distinct()
    )

    pairs_df = verified_df.union(identical_df)
    for side in "ab":
        pairs_df = skew_join(
            pairs_df,
            sets_df.selectExpr(f"original as {side}", f"set_id as copy_{side}"),
            [side],
        )
    return pairs_df.filter("a != b or copy_a < copy_b").selectExpr(
        "least(copy_a, copy_b) as a",
        "greatest(copy_a, copy_b) as b",
        "n_shared",
        "similarity",
    )
