"""Exact substring deduplication across documents, using suffix arrays and longest previous factors.

A *window* is a substring of ``min_length`` bytes. Its *anchor* is its minimizer: the substring of a fixed, shorter
length with the lowest hash, so equal windows have equal anchors. Adjacent windows usually share an anchor and together
form a *segment*. This partitions the corpus's suffix array into independent shards without missing any match:

1. Count the anchors. Windows whose anchor occurs only once cannot be duplicates and are filtered out.
2. Deduplicate the remaining segments within each block and shard them by anchor. To avoid skew, windows with a very
   frequent anchor are sharded individually by their full content.
3. Sort the suffixes in each shard. A suffix's longest previous factor comes from the nearest suffix of an earlier
   document on either side (Crochemore and Ilie, "Computing Longest Previous Factor in linear time").
4. Map the windows that have such a factor back to their documents as spans.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, pmod

from civicspark.llm import arrays
from civicspark.llm.blocks import BLOCK_BYTES, Blocks, group_by_bucket
from civicspark.llm.corpus import select_keyed_texts
from civicspark.session import materialize_as_table

# Positions are byte offsets into a block's concatenated texts. ``first_at`` lists a segment's positions in the
# block's earliest document that contains it, and ``again_at`` lists its positions in later documents.
_SEGMENTS_SCHEMA = "block int, anchor int, doc_id long, bytes binary, first_at array<int>, again_at array<int>"
_SPANS_SCHEMA = "recipient int, start int, end int"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
)
# Process this many positions at a time so that temporary arrays fit in the CPU cache.
_STRIDE = 2**15


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    shard_windows: int = 2**18,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``removed`` (maximal spans, as ``start`` and exclusive
    ``end`` in UTF-8 bytes) and ``kept`` (the remaining bytes; a span boundary may split a character). Substrings are
    matched exactly against the original input and never cross document boundaries. ``block_bytes`` and
    ``shard_windows`` only affect task size.

    Null text is treated as empty. Repeats within a document, or across rows with the same id, are kept. Rows with a
    null id have no ordering, so they are left intact and cause no removals. Other columns are ignored, and empty input
    produces empty output.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    blocks = Blocks.of(select_keyed_texts(docs), block_bytes)
    find_shared = partial(
        _find_shared_segments, window=min_length, crowded=shard_windows // min_length
    )
    segments = blocks.map_with_counts(
        lambda block: _find_segments(_sort_block(block), min_length)[2],
        find_shared,
        _SEGMENTS_SCHEMA,
    )
    segments = materialize_as_table(segments, "segments")

    n_windows = segments.agg(F.sum(length("bytes") - min_length + 1)).first()[0] or 0
    n_shards = max(blocks.count, n_windows // shard_windows)
    shard_id = pmod(coalesce("anchor", F.hash("bytes")), lit(n_shards)).alias("shard")
    shards = group_by_bucket(
        segments.select(shard_id, "block", "doc_id", "bytes", "first_at"),
        "shard",
        n_shards,
    )
    inter_block_spans = shards.applyInArrow(
        lambda shard: _find_repeated_spans(shard, min_length), _SPANS_SCHEMA
    )
    intra_block_spans = segments.selectExpr(
        "block", "length(bytes) as length", "explode(again_at) as start"
    )
    spans = materialize_as_table(
        inter_block_spans.union(
            intra_block_spans.selectExpr("block", "start", "start + length")
        ),
        "spans",
    )
    return blocks.map_with(spans, _remove_spans, _RESULT_SCHEMA)


def longest_previous_factors(
    data: np.ndarray,
    suffixes: np.ndarray,
    doc_ids: np.ndarray,
    min_length: int,
    max_length: int,
) -> np.ndarray:
    """Return the length of each suffix's longest common prefix (LCP) with any suffix that has a smaller document id.

    ``suffixes`` holds offsets into ``data``. Each suffix must have at least ``max_length`` bytes, and only that many
    are compared. Lengths below ``min_length`` are returned as 0.
    """
    prefixes = sliding_window_view(data, max_length)[suffixes]
    # Presort by the first eight bytes as integers to reduce the work of the much slower string sort.
    presort_order = np.argsort(arrays.sliding_uint64(data)[suffixes].byteswap())
    suffix_array = presort_order[
        np.argsort(
            prefixes.view(f"S{max_length}").ravel()[presort_order], kind="stable"
        )
    ]
    prefixes = prefixes[suffix_array]
    doc_ids = doc_ids[suffix_array]
    mismatches = np.ones((len(suffixes) - 1, max_length + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[:, :-1])
    lcp = mismatches.argmax(axis=1)

    factors = np.empty(len(suffixes), np.int64)
    factors[suffix_array] = np.maximum(
        _lcp_with_previous_smaller(doc_ids, lcp, min_length),
        _lcp_with_previous_smaller(doc_ids[::-1], lcp[::-1], min_length)[::-1],
    )
    return np.where(factors >= min_length, factors, 0)


def _lcp_with_previous_smaller(
    doc_ids: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix that has a smaller document id.

    Uses pointer jumping, and stops early for a suffix once its LCP falls below ``min_length``.
    """
    previous = np.arange(-1, len(doc_ids) - 1)
    min_lcp = np.append(0, lcp)
    active = np.arange(len(doc_ids))
    while len(
        active := active[
            (min_lcp[active] >= min_length)
            & (doc_ids[previous[active]] >= doc_ids[active])
        ]
    ):
        skipped = previous[active]
        min_lcp[active], previous[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            previous[skipped],
        )
    return min_lcp


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically so that byte offsets are consistent across passes."""
    rows = block.append_column("doc_id", pc.struct_field(block["row_key"], "doc_id"))
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _find_segments(
    block: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, window count and anchor hash of each segment."""
    data, offsets = arrays.byte_view(block["text"])
    sizes = np.diff(offsets)
    n_windows = (sizes - window + 1).clip(min=0) * block["doc_id"].is_valid().to_numpy()
    is_window = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([n_windows, sizes - n_windows]).ravel(),
    )

    chunks = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for chunk_start in range(0, len(data) - window + 1, _STRIDE):
        hashes, anchors = _select_anchors(
            data[chunk_start : chunk_start + _STRIDE + window - 1], window
        )
        anchors[~is_window[chunk_start : chunk_start + len(anchors)]] = -1
        run_offsets = arrays.run_offsets(anchors)
        anchors = anchors[run_offsets[:-1]]
        is_valid = anchors >= 0
        chunks.append(
            (
                chunk_start + run_offsets[:-1][is_valid],
                np.diff(run_offsets)[is_valid],
                arrays.splitmix64(hashes[anchors[is_valid]]),
            )
        )
    return tuple(map(np.concatenate, zip(*chunks)))


def _select_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the candidate anchor at each position, and the position of each window's anchor."""
    anchor_length = _anchor_length(window)
    uint64_hashes = arrays.sliding_uint64(data) * arrays.ODD_MULTIPLIER
    uint64_hashes ^= uint64_hashes >> 32
    hashes = np.zeros(len(data) - anchor_length + 1, np.uint64)
    for offset in [*range(0, anchor_length - 8, 8), anchor_length - 8]:
        hashes += uint64_hashes[offset : offset + len(hashes)]
        hashes *= arrays.ODD_MULTIPLIER

    sliding_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window - anchor_length + 1 - width):
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width = width + step
    return hashes, sliding_min.astype(np.int32)


def _anchor_length(window: int) -> int:
    """Return just over half the window length. Longer anchors match by chance less often but yield shorter segments."""
    return max(8, window * 9 // 16)


def _find_shared_segments(
    block: pa.Table,
    count_of: Callable[[np.ndarray], np.ndarray],
    window: int,
    crowded: int,
) -> pa.Table:
    """Return the block's distinct segments whose anchor occurs more than once in the corpus."""
    block = _sort_block(block)
    data, offsets = arrays.byte_view(block["text"])
    starts, n_windows, anchors = _find_segments(block, window)
    counts = count_of(anchors)
    n_splits = np.where(counts > crowded, n_windows, 1) * (counts > 1)
    starts, source_indices = arrays.concat_ranges(
        starts, n_splits
    ), arrays.offsets_to_row_indices(arrays.lengths_to_offsets(n_splits))
    lengths = np.where(counts > crowded, window, n_windows + window - 1)[source_indices]

    distinct_segments, codes = _deduplicate_substrings(
        data, starts, lengths, 2 * window - _anchor_length(window)
    )
    sort_order = np.argsort(codes, kind="stable")
    starts, codes = starts[sort_order].astype(np.int32), codes[sort_order]
    first_indices = arrays.run_offsets(codes)[:-1]
    doc_ids = (
        block["doc_id"]
        .fill_null(0)
        .to_numpy()[np.searchsorted(offsets, starts, "right") - 1]
    )
    is_duplicate = doc_ids > doc_ids[first_indices][codes]
    source_indices = source_indices[sort_order[first_indices]]

    def collect_positions(mask: np.ndarray) -> pa.Array:
        return arrays.list_column(
            starts[mask],
            arrays.lengths_to_offsets(
                np.bincount(codes[mask], minlength=len(first_indices))
            ),
        )

    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(first_indices)),
            "anchor": pa.array(
                anchors[source_indices].astype(np.int32),
                mask=counts[source_indices] > crowded,
            ),
            "doc_id": doc_ids[first_indices],
            "bytes": distinct_segments,
            "first_at": collect_positions(~is_duplicate),
            "again_at": collect_positions(is_duplicate),
        }
    )


def _deduplicate_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the given substrings of ``data``, returning the distinct values and each substring's index."""
    windows = sliding_window_view(
        np.append(data, np.zeros(max_length, np.uint8)), max_length
    )
    chunks = []
    for chunk_start in range(0, len(starts) + 1, _STRIDE):
        chunk_lengths = lengths[chunk_start : chunk_start + _STRIDE]
        content = windows[starts[chunk_start : chunk_start + _STRIDE]][
            np.arange(max_length) < chunk_lengths[:, None]
        ]
        chunks.append(
            arrays.binary_column(
                content, arrays.lengths_to_offsets(chunk_lengths)
            ).dictionary_encode()
        )
    encoded = pa.chunked_array(chunks).unify_dictionaries()
    return encoded.chunk(0).dictionary, np.concatenate(
        [chunk.indices.to_numpy() for chunk in encoded.chunks]
    )


def _find_repeated_spans(shard: pa.Table, window: int) -> pa.Table:
    """Find spans of consecutive windows in a shard's segments that also occur in a segment of an earlier document."""
    data, offsets = arrays.byte_view(shard["bytes"])
    n_windows = np.diff(offsets) - window + 1
    suffixes = arrays.concat_ranges(offsets[:-1], n_windows)
    doc_ids = np.repeat(shard["doc_id"].to_numpy(), n_windows)
    repeated = suffixes[
        longest_previous_factors(data, suffixes, doc_ids, window, window) > 0
    ]
    run_offsets = arrays.run_offsets(repeated - np.arange(len(repeated)))
    segment_indices = np.searchsorted(offsets, repeated[run_offsets[:-1]], "right") - 1
    relative_starts = repeated[run_offsets[:-1]] - offsets[segment_indices]
    lengths = np.diff(run_offsets) + window - 1

    positions, position_offsets = arrays.list_view(shard["first_at"])
    n_occurrences = np.diff(position_offsets)[segment_indices]
    starts = positions[
        arrays.concat_ranges(position_offsets[segment_indices], n_occurrences)
    ] + np.repeat(relative_starts, n_occurrences)
    ends = starts + np.repeat(lengths, n_occurrences)
    block_ids = np.repeat(shard["block"].to_numpy()[segment_indices], n_occurrences)
    return pa.table(
        {
            "recipient": block_ids,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    block = _sort_block(block)
    data, offsets = arrays.byte_view(block["text"])
    # Merge overlapping spans: with starts and ends sorted separately, a new span begins once all earlier ones end.
    starts = np.sort(spans["start"].to_numpy())
    ends = np.sort(spans["end"].to_numpy())
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_indices[1:] != row_indices[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    row_indices = row_indices[is_boundary[:-1]]

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], ends - offsets[row_indices]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": arrays.list_column(removed_spans, span_offsets),
            "kept": arrays.binary_column(
                kept_bytes,
                offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
