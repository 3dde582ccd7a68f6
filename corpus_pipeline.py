"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``documents``, ``labels`` and
``benchmark``. The first four filter ``docs`` and preserve all its columns, regardless of their names. Null text is
treated as empty, rows with a null id are processed like any other, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from civicspark.llm.corpus import ascii_lower, drop_rows, keep_rows, read_table
from civicspark.llm.decontamination import find_leaks
from civicspark.llm.exact_copies import find_exact_duplicates
from civicspark.llm.near_copies import find_near_duplicates
from civicspark.llm.queries import build_packing_report
from civicspark.llm.toxicity import learn_lexicon
from civicspark.session import materialize_as_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a lexicon trained on the labelled documents.

    Duplicate rows are either all kept or all dropped.
    """
    lexicon = learn_lexicon(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(lexicon.score(col("text")) < 0.5)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep exactly one row with the largest id per group."""
    canonical_rows = find_exact_duplicates(docs, ascii_lower, keep="largest").filter(
        "kept"
    )
    return keep_rows(
        docs,
        canonical_rows.groupBy("text_sha256", "keep_id").agg(
            F.min("row_key").alias("row_key")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row with the smallest id from each cluster of near-duplicates.

    Texts without words never count as near-duplicates, but rows with the same id and text are still deduplicated.
    """
    return keep_rows(
        docs, find_near_duplicates(docs, shingle_words=5, threshold=0.75).filter("kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Duplicate rows are either all kept or all dropped.
    """
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"), window=10)
    return drop_rows(docs, materialize_as_table(leaks.select("row_key"), "leaks"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequences of up to 1,024 tokens and return the position of each chunk."""
    return build_packing_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared folder for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir), name)
    return docs
