"""Benchmark contamination detection in training documents by winnowing, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken) selects the k-gram with the minimum hash in each window of words.
Identical windows select the same k-gram, so joining on these fingerprints cannot miss a shared window, even though
only about a third of the k-grams are used. Each candidate match is then expanded to its surrounding windows, which
are verified word for word against the benchmark's windows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    stack,
    transform,
    when,
    xxhash64,
)

from civicspark.llm import corpus
from civicspark.operators.relational import broadcast_if_small, skew_join
from civicspark.session import materialize_as_table

# Matches digits, letters and all non-ASCII. Java uses a lookup table for single characters but tests ranges one by one.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# A k-gram's hash is packed with its position in the low bits, so the minimum packed value is the leftmost minimum hash.
_POSITION_BITS = 28
_POSITION_MASK = 2**_POSITION_BITS - 1


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, and ``hit_words`` and ``item_ids`` from ``find_leaks`` (or empty)."""
    word_counts = docs.select(
        corpus.row_key(),
        regexp_count(corpus.text(), lit(_WORD_PATTERN)).cast("long").alias("n_words"),
    )
    return skew_join(
        word_counts, find_leaks(docs, benchmark, window), ["row_key"], "left"
    ).selectExpr(
        "row_key.doc_id",
        "n_words",
        "coalesce(hit_words, array()) as hit_words",
        "coalesce(item_ids, array()) as item_ids",
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find documents that share ``window`` consecutive words with an item of ``benchmark`` (``item_id``, ``text``).

    Shorter items must match in full. Matching ignores ASCII case and the separators between words. Returns
    ``row_key``, ``hit_words`` (the sorted, zero-based positions of the matched words) and ``item_ids`` (sorted).

    Null and empty texts have no words and never match. Rows with the same id and text share one result row. Items
    with the same id count as one, and an item with a null id contributes to ``hit_words`` but not to ``item_ids``.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    items = benchmark.select("item_id", _words()).withColumn(
        "width", least(size("words"), lit(window))
    )
    items = materialize_as_table(items, "items").filter("width > 0")
    short_widths = sorted(
        width
        for (width,) in items.filter(f"width < {window}")
        .select("width")
        .distinct()
        .collect()
    )
    item_fingerprints = winnow(
        items.withColumnRenamed("width", "own"), window, short_widths
    ).filter("width = own")
    item_fingerprints = broadcast_if_small(
        materialize_as_table(
            item_fingerprints.select("fingerprint").distinct(), "fingerprints"
        )
    )
    item_windows = (
        items.select("item_id", explode(_word_ngrams(col("words"))).alias("window"))
        .groupBy("window")
        .agg(collect_set("item_id").alias("item_ids"))
    )

    candidates = winnow(
        docs.select(corpus.row_key(), _words()), window, short_widths
    ).join(item_fingerprints, "fingerprint", "semi")
    candidate_windows = (
        candidates.select(
            "row_key",
            "width",
            "first",
            posexplode(_word_ngrams(col("context"))).alias("skip", "window"),
        )
        .groupBy("row_key", "window")
        .agg(
            expr(
                "collect_set(sequence(first + skip, first + skip + width - 1)) as spans"
            )
        )
    )
    return (
        skew_join(candidate_windows, item_windows, ["window"])
        .groupBy("row_key")
        .agg(
            expr(
                "sort_array(array_distinct(flatten(collect_list(flatten(spans))))) as hit_words"
            ),
            expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) as item_ids"
            ),
        )
    )


def winnow(df: DataFrame, window: int, short_widths: Sequence[int] = ()) -> DataFrame:
    """Explode ``words`` into one row per ``fingerprint``, with the ``width`` of the windows it represents.

    ``context`` holds the words those windows can cover, and ``first`` is its start position. N-grams with a length
    in ``short_widths`` are too short to winnow, so each is fingerprinted directly. Positions are processed as rows
    to benefit from code generation, which is several times faster than higher-order array functions.
    """
    start, kgram_size = col("at"), window // 2 + 1
    hash_cols = {
        f"hash_{offset + 1}": get("hashes", start + offset)
        for offset in range(-1, window)
    }

    def pack_ngram_hash(offset: int, length: int, width: int) -> Column:
        ngram_hash = xxhash64(
            lit(width), *list(hash_cols)[offset + 1 : offset + 1 + length]
        )
        return shiftleft(ngram_hash, _POSITION_BITS).bitwiseOR(start + offset)

    # Emit a window's minimum packed hash unless the previous window has the same minimum.
    previous, *inner, last = (
        pack_ngram_hash(offset, kgram_size, window)
        for offset in range(-1, window - kgram_size + 1)
    )
    current_min, previous_min = (least("inner", edge) for edge in ("last", previous))
    packed_hashes = {width: pack_ngram_hash(0, width, width) for width in short_widths}
    packed_hashes[window] = when(
        (start == 0) | (current_min != previous_min), current_min
    )
    stack_args = [
        c
        for width in packed_hashes
        for c in (
            lit(width),
            when(start + width <= size("hashes"), packed_hashes[width]),
        )
    ]

    position = col("mark").bitwiseAND(_POSITION_MASK).cast("int")
    width = col("width")
    context_start = when(width < window, position).otherwise(
        greatest(position - (window - kgram_size), lit(0))
    )
    # With a non-outer explode, Catalyst would infer a filter that tokenises every text a second time.
    return (
        df.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .select("*", posexplode_outer("hashes").alias("at", "hash"))
        .withColumns(hash_cols)
        .withColumns(
            {"inner": reduce(least, inner, lit(None).cast("long")), "last": last}
        )
        .select(
            *df.columns,
            stack(lit(len(packed_hashes)), *stack_args).alias("width", "mark"),
        )
        .filter("mark is not null")
        .select(
            *(name for name in df.columns if name != "words"),
            "width",
            shiftright("mark", _POSITION_BITS).alias("fingerprint"),
            context_start.alias("first"),
            F.slice("words", context_start + 1, position + width - context_start).alias(
                "context"
            ),
        )
    )


def _words() -> Column:
    return regexp_extract_all(
        corpus.ascii_lower(corpus.text()), lit(_WORD_PATTERN), 0
    ).alias("words")


def _word_ngrams(words: Column) -> Column:
    """Return every n-gram of ``width`` consecutive ``words`` as a space-separated string."""
    starts = sequence(lit(1), size(words) - col("width") + 1)
    return transform(
        starts, lambda start: array_join(F.slice(words, start, col("width")), " ")
    )
