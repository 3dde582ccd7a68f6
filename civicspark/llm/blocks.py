"""Corpus-wide lookups for operators that query every word or n-gram of every document.

Shuffling one row per occurrence would move many times the corpus size, and a common passage would cause skew.
Instead, documents are hash-partitioned into blocks of a few megabytes. Each block sends its distinct keys, packed
into arrays, to the buckets that own them. Each bucket responds to the requesting blocks, and the responses are
cogrouped with the block's documents. There are as many buckets as blocks, so neither grows in size with the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from civicspark.llm import arrays
from civicspark.session import get_parallelism

BLOCK_BYTES = 4 * 2**20
_BYTES_PER_ROW = 64
_GROUPS_PER_TASK = 16
_COUNTS_SCHEMA = "recipient int, sender int, fingerprint array<int>, count array<int>"


@dataclass(frozen=True)
class Blocks:
    """Documents with a ``block`` id in ``[0, count)``, derived only from their id and text."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Hash-partition rows with ``row_key`` and ``text``. Duplicate texts with distinct ids are spread out too."""
        total_bytes = (
            docs.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
        )
        n_blocks = max(get_parallelism(docs.sparkSession), total_bytes // block_bytes)
        return cls(
            docs.withColumn("block", pmod(F.hash("row_key"), lit(n_blocks))), n_blocks
        )

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return group_by_bucket(self.rows, "block", self.count).applyInArrow(
            lambda block: func(block), schema
        )

    def answer(
        self, messages: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Group ``messages`` by ``recipient`` and apply ``func`` to each group."""
        return group_by_bucket(messages, "recipient", self.count).applyInArrow(
            lambda requests: func(requests), schema
        )

    def map_with(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages`` by ``recipient`` and apply ``func`` to each pair."""
        grouped_messages = group_by_bucket(messages, "recipient", self.count)
        cogrouped = group_by_bucket(self.rows, "block", self.count).cogroup(
            grouped_messages
        )
        return cogrouped.applyInArrow(
            lambda block, block_messages: func(block, block_messages), schema
        )

    def map_with_counts(
        self,
        fingerprint_func: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, Callable[[np.ndarray], np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count 64-bit fingerprints across all blocks, then call ``func`` with each block and a count lookup.

        Only 32 bits of a fingerprint are compared within a bucket, so collisions inflate about one count in ten
        thousand. Counts are never underestimated, and every block gets the same count for a fingerprint.
        """
        n_buckets = self.count

        def to_bucketed_keys(hashes: np.ndarray) -> np.ndarray:
            return ((hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF).view(
                np.int64
            )

        def compute_partial_counts(block: pa.Table) -> pa.Table:
            keys, counts = arrays.value_counts(
                to_bucketed_keys(fingerprint_func(block))
            )
            return pack_messages(
                block["block"][0],
                keys >> 32,
                fingerprint=keys.astype(np.int32),
                count=counts.astype(np.int32),
            )

        def merge_counts(requests: pa.Table) -> pa.Table:
            senders, fingerprints, counts = unpack_messages(requests)
            _, codes = arrays.factorize(fingerprints)
            totals = (
                np.bincount(codes, counts).clip(max=2**31 - 1).astype(np.int32)[codes]
            )
            is_repeated = totals > 1
            return pack_messages(
                requests["recipient"][0],
                senders[is_repeated],
                fingerprint=fingerprints[is_repeated],
                count=totals[is_repeated],
            )

        def apply_with_counts(block: pa.Table, responses: pa.Table) -> pa.Table:
            buckets, fingerprints, totals = unpack_messages(responses)
            repeated_keys = buckets.astype(np.int64) << 32 | fingerprints.view(
                np.uint32
            )
            counts = np.append(totals, 1)
            return func(
                block,
                lambda hashes: counts[
                    arrays.index_of(to_bucketed_keys(hashes), repeated_keys)
                ],
            )

        return self.map_with(
            self.answer(
                self.map(compute_partial_counts, _COUNTS_SCHEMA),
                merge_counts,
                _COUNTS_SCHEMA,
            ),
            apply_with_counts,
            schema,
        )


def group_by_bucket(df: DataFrame, bucket_col: str, n_buckets: int) -> GroupedData:
    """Group by a column of bucket ids in ``[0, n_buckets)``, distributing the groups evenly across partitions."""
    n_partitions = max(get_parallelism(df.sparkSession), n_buckets // _GROUPS_PER_TASK)
    return df.repartitionById(n_partitions, bucket_col).groupBy(bucket_col)


def pack_messages(
    sender: pa.Scalar, recipients: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one message per run of equal ``recipients``, packing each column's values for that run into a list."""
    offsets = arrays.run_offsets(recipients)
    headers = {
        "recipient": recipients[offsets[:-1]].astype(np.int32),
        "sender": pa.repeat(sender, len(offsets) - 1),
    }
    return pa.table(
        headers
        | {
            name: arrays.list_column(values, offsets)
            for name, values in columns.items()
        }
    )


def unpack_messages(messages: pa.Table) -> list[np.ndarray]:
    """Flatten messages into an array with each element's sender, followed by one array per list column."""
    list_views = [
        arrays.list_view(column)
        for column in messages.drop_columns(["recipient", "sender"]).columns
    ]
    return [
        np.repeat(messages["sender"].to_numpy(), np.diff(list_views[0][1])),
        *(values for values, _ in list_views),
    ]
