"""Hierarchical packing of documents into training sequences of several context sizes.

A document is split into chunks of the largest size and a remainder. Each chunk belongs to the smallest *tier* that
fits it. Tiers are packed from largest to smallest: a chunk starts a sequence of its tier, which is filled greedily with
the longest remaining chunks that fit. Any leftover capacity is filled by splitting the shortest chunks, so every
sequence but the last has exactly the size of its tier.

Chunks of equal length are interchangeable. The layout is therefore planned on the length histogram, whose size depends
on the largest tier and not on the corpus, and each chunk is placed by its rank among chunks of the same length.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from civicspark.llm import arrays, corpus
from civicspark.llm.tokenization import Encoder
from civicspark.operators.ordering import with_row_number
from civicspark.session import materialize_as_table


@dataclass
class _Layout:
    """A layout shared by ``count`` sequences of ``size`` tokens. ``chunks`` maps length to whole chunks per sequence."""

    size: int
    chunks: dict[int, int]
    count: int

    @property
    def gap(self) -> int:
        return self.size - sum(
            length * n_chunks for length, n_chunks in self.chunks.items()
        )


class _Placement(NamedTuple):
    """The destination of tokens ``first`` to ``last`` (exclusive) in the concatenation of all chunks of ``length``.

    The tokens fill slots of ``width`` tokens at ``offset`` in consecutive sequences starting at ``sequence_id``,
    after the ``taken`` tokens already assigned by earlier placements.
    """

    length: int
    first: int
    last: int
    sequence_id: int
    sequence_size: int
    offset: int
    width: int
    taken: int


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    tiers: Sequence[int] = (128, 256, 512, 1024),
    step_tokens: int = 2**16,
    n_workers: int = 8,
) -> DataFrame:
    """Tokenise the documents, append ``end_id`` to each, and pack them. Every token belongs to exactly one piece.

    Returns one row per piece with ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``, ``ids``
    (little-endian uint32), and the placement columns from ``place_documents``.

    A null or empty text consists of only the end id. Rows with null or duplicate ids are packed as usual; the
    ``document`` column distinguishes their pieces. Other columns are ignored, and empty input produces empty output.
    """
    encoder = Encoder(docs.sparkSession, vocabulary, end_id)
    id_type = encoder.id_type

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in encoder.encode(batches):
            columns = [
                batch["doc_id"],
                pa.array(np.diff(offsets)),
                arrays.binary_column(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "doc_tokens", "ids"])

    @arrow_udf("binary")
    def cast_to_uint32(ids: pa.Array) -> pa.Array:
        data, offsets = arrays.byte_view(ids)
        return arrays.binary_column(
            data.view(id_type).astype("<u4"), offsets // id_type.itemsize
        )

    texts = docs.select(corpus.doc_id(), make_valid_utf8(corpus.text()).alias("text"))
    tokens = texts.mapInArrow(tokenise, "doc_id long, doc_tokens long, ids binary")
    tokens = materialize_as_table(
        tokens.withColumn("document", monotonically_increasing_id()), "tokens"
    )
    pieces = place_documents(tokens.drop("ids"), tiers, step_tokens, n_workers)
    ids = expr(
        f"substring(ids, int(start * {id_type.itemsize} + 1), int(length * {id_type.itemsize}))"
    )
    return pieces.join(tokens.select("document", "ids"), "document").withColumn(
        "ids", cast_to_uint32(ids)
    )


def place_documents(
    doc_sizes: DataFrame, tiers: Sequence[int], step_tokens: int, n_workers: int
) -> DataFrame:
    """Assign documents to sequences, given a unique ``document`` key, a ``doc_id`` and ``doc_tokens`` of at least 1.

    Returns one row per piece, adding ``start``, ``length``, ``sequence_id``, ``offset`` (contiguous from 0),
    ``sequence_size``, ``step`` and ``worker``. A step holds ``step_tokens`` in sequences of equal size and similar
    attention cost, assigned to workers in snake order to avoid stragglers. Shuffle the steps before training.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1]:
        raise ValueError("tiers must be positive and no larger than step_tokens")
    chunks = doc_sizes.selectExpr(
        "document",
        "doc_id",
        "doc_tokens",
        f"explode(sequence(0L, doc_tokens - 1, {tiers[-1]}L)) as start",
    ).withColumn("length", expr(f"least(doc_tokens - start, {tiers[-1]})"))

    histogram = dict(chunks.groupBy("length").count().collect())
    layouts, filler = _release_filler_chunks(_pack_best_fit(histogram, tiers), tiers)
    placements = np.array(list(_plan_placements(layouts, filler)), np.int64).reshape(
        -1, len(_Placement._fields)
    )
    plan = doc_sizes.sparkSession.createDataFrame(
        pa.table(list(placements.T), list(_Placement._fields))
    )

    ranked = with_row_number(
        chunks, ["length"], [xxhash64("doc_id", "start"), "document"], "rank"
    )
    pieces = materialize_as_table(_apply_placements(ranked, plan), "pieces")
    return pieces.join(
        _schedule_sequences(pieces, layouts, step_tokens, n_workers), "sequence_id"
    )


def _pack_best_fit(histogram: Mapping[int, int], tiers: list[int]) -> list[_Layout]:
    """Bin-pack all chunks into layouts without splitting any, from the largest tier to the smallest."""
    remaining, layouts = Counter(histogram), []
    while lengths := sorted(+remaining):
        size = capacity = tiers[bisect_left(tiers, lengths[-1])]
        chunks, index = {}, len(lengths)
        while index := bisect_right(lengths, capacity, hi=index):
            index -= 1
            length = lengths[index]
            chunks[length] = min(capacity // length, remaining[length])
            capacity -= length * chunks[length]
        n_sequences = min(
            remaining[length] // n_chunks for length, n_chunks in chunks.items()
        )
        remaining.subtract(
            {length: n_chunks * n_sequences for length, n_chunks in chunks.items()}
        )
        layouts.append(_Layout(size, chunks, n_sequences))
    return layouts


def _release_filler_chunks(
    layouts: list[_Layout], tiers: list[int]
) -> tuple[list[_Layout], Counter]:
    """Unpack trailing sequences until their chunks can fill all other gaps; return the layouts and filler counts."""
    filler = Counter()
    total_gap = sum(layout.gap * layout.count for layout in layouts)
    for layout in reversed(layouts):
        n_released = max(0, min(layout.count, -(-total_gap // layout.size)))
        filler.update(
            {
                length: n_chunks * n_released
                for length, n_chunks in layout.chunks.items()
            }
        )
        layout.count -= n_released
        total_gap -= n_released * layout.size
    overflow = (
        [_Layout(tiers[bisect_left(tiers, -total_gap)], {}, 1)] if total_gap else []
    )
    return [layout for layout in layouts if layout.count] + overflow, +filler


def _plan_placements(layouts: list[_Layout], filler: Counter) -> Iterator[_Placement]:
    used, sequence_id = Counter(), 0
    filler_stack = [
        (length, length * count) for length, count in sorted(filler.items())
    ]

    def allocate(
        length: int, n_tokens: int, size: int, offset: int, width: int, n_filled: int
    ) -> _Placement:
        used[length] += n_tokens
        return _Placement(
            length,
            used[length] - n_tokens,
            used[length],
            sequence_id,
            size,
            offset,
            width,
            n_filled,
        )

    for layout in layouts:
        offset = n_filled = 0
        for length, n_chunks in layout.chunks.items():
            yield allocate(
                length,
                length * n_chunks * layout.count,
                layout.size,
                offset,
                length * n_chunks,
                0,
            )
            offset += length * n_chunks
        while filler_stack and (capacity := layout.gap * layout.count - n_filled):
            length, n_tokens = filler_stack.pop()
            if n_tokens > capacity:
                filler_stack.append((length, n_tokens - capacity))
            yield allocate(
                length,
                min(n_tokens, capacity),
                layout.size,
                offset,
                layout.gap,
                n_filled,
            )
            n_filled += min(n_tokens, capacity)
        sequence_id += layout.count


def _apply_placements(chunks: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each chunk to the overlapping placements for its length, and split it into one piece per target slot."""
    return (
        chunks.withColumn("at", expr("(rank - 1) * length"))
        .join(broadcast(plan), "length")
        .filter("at < last and at + length > first")
        .withColumn("shift", expr("taken - first"))
        .selectExpr(
            "*",
            "greatest(at, first) + shift as low",
            "least(at + length, last) + shift as high",
        )
        .withColumn(
            "hole", expr("explode(sequence(low div width, (high - 1) div width))")
        )
        .withColumns(
            {
                "low": expr("greatest(low, hole * width)"),
                "high": expr("least(high, (hole + 1) * width)"),
            }
        )
        .selectExpr(
            "document",
            "doc_id",
            "doc_tokens",
            "start + low - shift - at as start",
            "high - low as length",
            "sequence_id + hole as sequence_id",
            "offset + low - hole * width as offset",
            "sequence_size",
        )
    )


def _schedule_sequences(
    pieces: DataFrame, layouts: list[_Layout], step_tokens: int, n_workers: int
) -> DataFrame:
    """Assign each sequence a ``step`` and ``worker`` by attention cost, the sum of its squared piece lengths."""
    first_step, n_steps = lit(0), 0
    for size in sorted({layout.size for layout in layouts}):
        first_step = when(col("sequence_size") == size, n_steps).otherwise(first_step)
        n_steps += -(
            -sum(layout.count for layout in layouts if layout.size == size)
            // (step_tokens // size)
        )

    costs = pieces.groupBy("sequence_id", "sequence_size").agg(
        expr("sum(length * length) as cost")
    )
    sequences_per_step = f"({step_tokens} div sequence_size)"
    cycle_position = expr(f"(rank - 1) % {sequences_per_step} % {2 * n_workers}")
    return with_row_number(
        costs, ["sequence_size"], ["cost", "sequence_id"], "rank"
    ).select(
        "sequence_id",
        (first_step + expr(f"(rank - 1) div {sequences_per_step}")).alias("step"),
        least(cycle_position, 2 * n_workers - 1 - cycle_position).alias("worker"),
    )
