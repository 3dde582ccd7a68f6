"""Exact deduplication with built-in Spark functions only."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, substring, unhex

from civicspark.llm.corpus import select_keyed_texts
from civicspark.operators.relational import skew_join
from civicspark.session import materialize_as_table


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lambda text: text,
    keep: Literal["smallest", "largest"] = "smallest",
    hash_bytes: int = 16,
) -> DataFrame:
    """Group documents by normalised text and flag the smallest or largest id in each group, according to ``keep``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the normalised text) and
    ``row_key`` for each input row. Rows are grouped by the first ``hash_bytes`` of that digest. Only rows that share
    a hash are then compared byte by byte, so a collision never merges different texts. To handle skew, groups of any
    size are partially aggregated before every shuffle and split in every join.

    Null and empty texts form one group. A row with a null id is kept only if none of its duplicates has an id. Rows
    that share the retained id and text are all counted and flagged ``kept``; ``corpus.keep_rows`` then deduplicates
    them. Other columns are ignored, and empty input produces an empty result.
    """
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    texts = select_keyed_texts(docs)
    digests = materialize_as_table(
        texts.select("row_key", sha2(normalise(col("text")), 256).alias("text_sha256")),
        "digests",
    )
    hashed = digests.withColumn(
        "hash", unhex(substring("text_sha256", 1, 2 * hash_bytes))
    )
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")

    unique_docs = skew_join(hashed, duplicate_hashes, ["hash"], "anti").selectExpr(
        "*", "row_key.doc_id as keep_id", "1L as group_size"
    )
    candidates = skew_join(
        texts,
        skew_join(hashed, duplicate_hashes, ["hash"], "semi").distinct(),
        ["row_key"],
    )
    candidates = materialize_as_table(
        candidates.withColumn("text", normalise(col("text"))), "suspects"
    )
    groups = candidates.groupBy("hash", "text").agg(
        keep_agg("row_key.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return unique_docs.unionByName(
        skew_join(candidates, groups, ["hash", "text"]).drop("text")
    ).selectExpr(
        "row_key.doc_id",
        "keep_id",
        "group_size",
        "row_key.doc_id <=> keep_id as kept",
        "text_sha256",
        "row_key",
    )
