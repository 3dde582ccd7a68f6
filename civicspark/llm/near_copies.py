"""Near-duplicate detection using an exact self-join on the Jaccard similarity of word shingles.

1. Shingles are counted over the corpus and ordered by ascending frequency. Those unique to one document count towards
   its size but are dropped, as is every document with too few shared shingles to reach the threshold.
2. Similar documents with the same size and shared shingles, including exact duplicates, are interchangeable. They are
   collapsed into one *node* with a member count.
3. Nodes are partitioned into *tiles* of bounded size, in an order that co-locates near duplicates. Two nodes can only
   be similar if their prefixes share a shingle, so a node is compared only with the tiles that pass this prefix filter.
4. Each candidate pair of tiles is joined in one task using a prefix tree. The task emits link counts and a spanning
   forest instead of all pairs, and connected components produce the final groups.

Grouping does not require every link. Unless link counts are requested, nodes are first compared with only one *pivot*
per prefix shingle, which connects nearly all of a group in linear time. The subsequent full join skips pairs that are
already connected, and still finds every link that would merge two groups.

Shingles are compared by a 57-bit hash. Nothing is sampled or capped.
"""

import hashlib
from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, xxhash64

from civicspark.llm import arrays
from civicspark.llm.blocks import BLOCK_BYTES, Blocks
from civicspark.llm.corpus import select_keyed_texts
from civicspark.llm.prefix_tree import OrderedSets, find_similar_probes
from civicspark.operators.graphs import connected_components, with_component
from civicspark.operators.ordering import with_window_columns
from civicspark.operators.relational import skew_join
from civicspark.session import materialize_as_table

# A token is a shingle's frequency bucket followed by this many bits of its hash, so tokens sort rarest first.
_HASH_BITS = 57
# Per-node overhead added to the token count when sizing tiles. This also bounds the number of nodes per tile.
_NODE_WEIGHT = 64
_PROFILES_SCHEMA = "row_key struct<doc_id:long,text_hash:long>, n_shingles long, tokens array<long>, signature binary, family long"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    count_links: bool = False,
    block_bytes: int = BLOCK_BYTES,
    tile_tokens: int = 2**17,
) -> DataFrame:
    """Link documents whose shingle sets have Jaccard similarity of at least ``threshold``, and find the components.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text with fewer than ``shingle_words``
    words forms one shingle. Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in the connected component), ``row_key`` and ``kept`` (true for one ``row_key`` per component).
    ``count_links`` adds ``n_links``, at a cost quadratic in the number of distinct texts in a component.
    ``block_bytes`` and ``tile_tokens`` only affect task size.

    A null text, or one without words, has no shingles and no links. Rows with duplicate ids are separate documents.
    Rows with a null id are linked as usual, but ``component_id`` is null only if no member has an id. Other columns
    are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    profiles = Blocks.of(select_keyed_texts(docs), block_bytes).map_with_counts(
        lambda block: build_shingle_sets(block["text"], shingle_words)[0],
        partial(_build_profiles, shingle_words=shingle_words, threshold=ratio),
        _PROFILES_SCHEMA,
    )
    profiles = materialize_as_table(
        profiles.withColumn("n_tokens", F.size("tokens")), "profiles"
    )
    nodes = materialize_as_table(
        _build_nodes(profiles.filter("n_tokens > 0"), tile_tokens), "nodes"
    )
    components = materialize_as_table(
        (_find_components_with_link_counts if count_links else _find_components)(
            nodes, ratio
        ),
        "components",
    )
    canonical = components.groupBy("component").agg(
        F.min("first_member")["row_key"].alias("leader")
    )

    members = skew_join(
        profiles.filter("n_tokens > 0"),
        skew_join(components, canonical, ["component"]),
        ["signature"],
    )
    singletons = profiles.filter("n_tokens = 0").withColumn("leader", col("row_key"))
    return members.unionByName(singletons, allowMissingColumns=True).selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "leader.doc_id as component_id",
        *(["coalesce(n_links, 0) as n_links"] if count_links else []),
        "row_key",
        "row_key = leader as kept",
    )


def build_shingle_sets(
    texts: arrays.ArrowColumn, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, along with the per-text offsets."""
    words, offsets = arrays.hash_words(texts)
    n_words = np.diff(offsets)
    # Zero-pad each text so that shingles never span two texts and a short text still forms a full shingle.
    padded_offsets = arrays.lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], n_words)] = words
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_words):
        hashes = hashes * arrays.ODD_MULTIPLIER + padded[shift : shift + len(hashes)]

    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    hashes = arrays.splitmix64(
        hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]
    )
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    run_starts = np.flatnonzero(is_first)
    return hashes[run_starts[:-1]], np.searchsorted(run_starts, offsets)


def _build_profiles(
    block: pa.Table,
    count_of: Callable[[np.ndarray], np.ndarray],
    shingle_words: int,
    threshold: Fraction,
) -> pa.Table:
    """Compute each document's shingle count, plus shared ``tokens``, ``signature`` and ``family`` if it can match."""
    hashes, offsets = build_shingle_sets(block["text"], shingle_words)
    doc_freqs = count_of(hashes)
    sizes = np.diff(offsets)
    n_shared = np.diff(arrays.lengths_to_offsets(doc_freqs > 1)[offsets])
    n_shared[n_shared * threshold.denominator < sizes * threshold.numerator] = 0
    keep_mask = (doc_freqs > 1) & np.repeat(n_shared > 0, sizes)
    hashes = (hashes[keep_mask] >> 64 - _HASH_BITS).view(np.int64)
    offsets = arrays.lengths_to_offsets(n_shared)
    tokens = (
        np.frexp(doc_freqs[keep_mask].astype(float) ** 2)[1].astype(np.int64)
        << _HASH_BITS
        | hashes
    )

    signatures = [None] * len(block)
    min_hashes = [None] * len(block)
    for row in np.flatnonzero(n_shared).tolist():
        doc_slice = slice(offsets[row], offsets[row + 1])
        size = int(sizes[row])
        tokens[doc_slice].sort()
        # Documents with the same size and shared tokens may still miss the threshold; each then gets its own node.
        can_collapse = len(tokens[doc_slice]) >= threshold * (
            2 * size - len(tokens[doc_slice])
        )
        key_prefix = f"{size};" if can_collapse else f"{block['block'][0]},{row};"
        signatures[row] = hashlib.blake2b(
            key_prefix.encode() + tokens[doc_slice].tobytes(), digest_size=16
        ).digest()
        min_hashes[row] = hashes[doc_slice].min()
    return pa.table(
        {
            "row_key": block["row_key"].cast(
                pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
            ),
            "n_shingles": sizes,
            "tokens": arrays.list_column(tokens, offsets),
            "signature": pa.array(signatures, pa.binary()),
            "family": pa.array(min_hashes, pa.int64()),
        }
    )


def _build_nodes(profiles: DataFrame, tile_tokens: int) -> DataFrame:
    """Deduplicate profiles by signature and assign each a ``node`` id and a ``tile``.

    Nodes are ordered by their minimum hash (``family``), which near duplicates usually share.
    """
    groups = profiles.groupBy("signature", "family", "n_shingles", "n_tokens").agg(
        count("*").alias("n_members"),
        expr("min(struct(row_key.doc_id is null as unnamed, row_key)) as first_member"),
    )
    numbered = with_window_columns(
        groups,
        [],
        ["family", "signature"],
        totals={"node": f"n_tokens + {_NODE_WEIGHT}"},
    )
    tokens = profiles.select("signature", "tokens").dropDuplicates(["signature"])
    return numbered.withColumn("tile", expr(f"node div {tile_tokens}")).join(
        tokens, "signature"
    )


def _find_components(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each node's ``signature``, ``first_member`` and connected ``component``."""
    prefixes = _extract_prefix_tokens(nodes, threshold)
    pivot_aggs = (
        min_by(name, xxhash64("node")).alias(f"pivot_{name}")
        for name in ("node", "tile")
    )
    with_pivots = skew_join(
        prefixes, prefixes.filter("stored").groupBy("token").agg(*pivot_aggs), ["token"]
    )
    assignments = with_pivots.filter("node != pivot_node").selectExpr(
        "pivot_tile as stored_tile",
        "tile as probe_tile",
        "stack(2, pivot_node, false, node, true) as (node, probe)",
    )
    groups = _components_from_links(
        _meet(assignments, nodes.withColumn("label", col("node")), threshold)
    )
    groups = materialize_as_table(
        with_component(nodes.select("node"), groups, [], "node").toDF("node", "label"),
        "groups",
    )

    prefixes = prefixes.join(groups, "node")
    top_labels = prefixes.groupBy("token", "label").count().groupBy("token")
    top_labels = top_labels.agg(
        expr("max(struct(count, label)).label as majority"),
        expr("count(*) as n_groups"),
    )
    candidates = skew_join(prefixes, top_labels.filter("n_groups > 1"), ["token"])
    candidates = materialize_as_table(
        candidates.withColumn("settled", expr("label = majority")), "prefixes"
    )
    merged = _components_from_links(
        _meet(_assign_tile_pairs(candidates), nodes.join(groups, "node"), threshold)
    )
    return with_component(
        nodes.select("node", "signature", "first_member").join(groups, "node"),
        merged,
        [],
        "label",
    )


def _find_components_with_link_counts(
    nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Like ``_find_components``, but evaluate all links and add ``n_links``, the link count per member of a node."""
    assignments = _assign_tile_pairs(
        _extract_prefix_tokens(nodes, threshold).withColumn("settled", lit(False))
    )
    links = _meet(assignments, nodes.withColumn("label", col("node")), threshold)
    counts = links.groupBy(col("label").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    return with_component(
        nodes.join(counts, "node", "left"), _components_from_links(links), [], "node"
    ).selectExpr(
        "signature",
        "first_member",
        "component",
        "coalesce(n_links, 0) + n_members - 1 as n_links",
    )


def _components_from_links(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("label as a", "partner as b"), [])


def _extract_prefix_tokens(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``token`` in a node's probe prefix, flagged as ``stored`` if it is also in the index prefix.

    The smaller set of a pair is the stored one. A larger fraction of it must overlap, so the index prefix is shorter.
    """

    def prefix_length_sql(ratio: Fraction) -> str:
        return f"n_tokens + 1 - (n_shingles * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"

    exploded = nodes.selectExpr(
        "*",
        f"posexplode(slice(tokens, 1, int({prefix_length_sql(threshold)}))) as (place, token)",
    )
    return exploded.selectExpr(
        "node",
        "tile",
        "token",
        f"place < {prefix_length_sql(2 * threshold / (1 + threshold))} as stored",
    )


def _assign_tile_pairs(prefixes: DataFrame) -> DataFrame:
    """Assign each ``node`` to the ``probe`` or stored side of its (``stored_tile``, ``probe_tile``) pairs.

    Two nodes that share a token are a candidate pair, unless that token is ``settled`` for both.
    """

    def assign_side(side: DataFrame, other: DataFrame, is_probe: bool) -> DataFrame:
        allowed_flags = expr("explode(if(settled, array(false), array(false, true)))")
        joined = skew_join(
            side,
            other.drop("node").withColumn("settled", allowed_flags).distinct(),
            ["token", "settled"],
        )
        return joined.select(
            "stored_tile", "probe_tile", "node", lit(is_probe).alias("probe")
        )

    stored = prefixes.filter("stored").selectExpr(
        "node", "token", "settled", "tile as stored_tile"
    )
    probes = prefixes.selectExpr("node", "token", "settled", "tile as probe_tile")
    return assign_side(stored, probes, False).union(assign_side(probes, stored, True))


def _meet(seats: DataFrame, nodes: DataFrame, threshold: Fraction) -> DataFrame:
    assigned_nodes = seats.distinct().join(
        nodes.select("node", "label", "n_shingles", "n_members", "tokens"), "node"
    )
    links = assigned_nodes.groupBy("stored_tile", "probe_tile").applyInArrow(
        lambda tile_pair: _join_tiles(tile_pair, threshold),
        "label long, partner long, n_links long",
    )
    return materialize_as_table(links, "links")


def _join_tiles(tile_pair: pa.Table, threshold: Fraction) -> pa.Table:
    """Join two tiles and return each linked node's ``label``, group representative (``partner``) and ``n_links``.

    A pair can be compared twice with its sides swapped, so it is counted only when the stored node is the smaller one.
    """
    tile_pair = tile_pair.sort_by([("probe", "descending"), ("node", "ascending")])
    n_probes = pc.sum(tile_pair["probe"]).as_py()
    labels, sizes, n_members = (
        tile_pair[name].to_numpy() for name in ("label", "n_shingles", "n_members")
    )
    probes = OrderedSets(
        *arrays.list_view(tile_pair["tokens"][:n_probes]), sizes[:n_probes]
    )
    stored = OrderedSets(
        *arrays.list_view(tile_pair["tokens"][n_probes:]), sizes[n_probes:]
    )

    n_links = np.zeros(len(labels), np.int64)
    roots = np.arange(len(labels))
    for stored_index, matches in find_similar_probes(stored, probes, threshold):
        row = n_probes + stored_index
        merge_mask = np.zeros(len(labels), bool)
        merge_mask[roots[matches]] = True
        roots[merge_mask[roots]] = row
        is_larger = np.where(
            sizes[matches] == sizes[row],
            labels[matches] > labels[row],
            sizes[matches] > sizes[row],
        )
        n_links[row] += n_members[matches[is_larger]].sum()
        n_links[matches[is_larger]] += n_members[row]
    has_links = (n_links > 0) | (labels != labels[roots])
    return pa.table(
        {
            "label": labels[has_links],
            "partner": labels[roots[has_links]],
            "n_links": n_links[has_links],
        }
    )
