"""Report queries that run the corpus operators with production settings on the tables in a data directory.

Large outputs such as texts and token ids are reported as digests. See each operator's docstring for its semantics.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from civicspark.llm import corpus
from civicspark.llm.corpus import read_table
from civicspark.llm.decontamination import compute_benchmark_overlap
from civicspark.llm.exact_copies import find_exact_duplicates
from civicspark.llm.language_model import score_documents
from civicspark.llm.near_copies import find_near_duplicates
from civicspark.llm.packing import pack_documents
from civicspark.llm.personal_data import KINDS, find_personal_data
from civicspark.llm.repeated_passages import remove_repeated_passages
from civicspark.llm.token_files import read_token_files, write_token_files
from civicspark.llm.tokenization import get_vocabulary_path
from civicspark.llm.toxicity import learn_lexicon
from civicspark.session import new_scratch_path

VOCABULARY = "byte_bpe_50k.json"


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document with the largest id in each group as kept."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, corpus.ascii_lower, keep="largest").drop(
        "row_key"
    )


def tiered_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1,024 tokens and report the placement of each chunk."""
    return build_packing_report(read_table(spark, data_dir, "documents"))


def build_packing_report(docs: DataFrame) -> DataFrame:
    return pack_documents(docs, get_vocabulary_path(VOCABULARY), end_id=0).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) as ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_size",
        "step",
        "worker",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize the result per document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "bigint(size(removed)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``. The counts and digest cover rule-based matches only."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_seed_spans(kind: str) -> Column:
        return (
            size(F.filter(seed_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span["seed"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_seed_spans, KINDS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(seed_spans)).cast("long").alias("n_discovered"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files to a scratch directory, read them back and summarize each document."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_vocabulary_path(VOCABULARY),
        end_id=2,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) as ids_crc32"
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), training=~corpus.in_fold(2, 7)
    ).selectExpr(
        "doc_id",
        "not training as held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return compute_benchmark_overlap(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) as n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(sort_array(cast(item_ids as array<string>)), ','), 256) as items_sha256",
        "size(hit_words) > 0 as contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on four of five folds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = corpus.in_fold(0, 5)
    lexicon = learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = docs.select(
        corpus.doc_id(),
        held_out.alias("held_out"),
        lexicon.score(col("text")).alias("score"),
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates, linking documents whose five-word shingles have Jaccard similarity of at least 0.75."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=5, threshold=0.75).drop(
        "row_key", "kept"
    )


def jaccard_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same clusters as ``jaccard_components``, plus the number of documents each one is linked to."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, shingle_words=5, threshold=0.75, count_links=True
    ).drop("row_key", "kept")
