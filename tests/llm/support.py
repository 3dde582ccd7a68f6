"""Small test corpora. All words, addresses and numbers are synthetic."""

import os
import random
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from civicspark.llm.queries import VOCABULARY

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row_key",
    "row",
    "block",
    "hash",
    "words",
    "width",
    "kind",
    "start",
    "length",
    "training",
    "toxic",
    "kept",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[bytes]:
    return ascii_lower(text).encode().split()


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = ["ka", "lo", "mi", "nu", "ré", "sa", "tö", "ve", "xi", "zu", "Ba", "漢"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(1, 2)
        ).split(" ")
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return rows with null, empty, very long and (near-)duplicate texts, and null, duplicate, negative and extreme ids."""
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    passage = random_text(rng, 30)
    long_text = random_text(rng, 40_000)
    rows = [
        (n, f"{random_text(rng, rng.randint(0, 90))} {passage * (n % 3 == 0)}.")
        for n in range(100, 160)
    ]
    rows += [(n, apply_random_edits(rng, base_text, n % 6)) for n in range(200, 230)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "ONE"),
        (6, "É"),
        (7, "é"),
        (8, "😀\x00 a b\r\nc"),
    ]
    rows += [
        (9, long_text),
        (10, apply_random_edits(rng, long_text, 20)),
        (11, "a" * 70_000),
        (12, "a" * 300),
        (13, "ab " * 500),
    ]
    rows += [
        (None, base_text),
        (None, passage),
        (None, None),
        (14, "twice the same"),
        (14, "twice the same"),
    ]
    rows += [
        (15, passage + " left"),
        (15, "right " + passage),
        (-(2**63), "lowest"),
        (2**63 - 1, base_text),
    ]
    rng.shuffle(rows)
    return rows


def make_corpus_table(rows: Rows, id_column: str = "doc_id") -> pa.Table:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        id_column: pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return pa.table(
        columns
        | {
            name: pa.nulls(len(rows), pa.string())
            for name in ["lang", *CONFLICTING_COLUMNS]
        }
    )


def make_documents_df(
    spark: SparkSession, rows: Rows, id_column: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(make_corpus_table(rows, id_column)).repartition(3)


def write_data_folder(
    path: Path, docs: Rows, benchmark: Rows = (), labels: list[tuple] = ()
) -> str:
    pq.write_table(make_corpus_table(docs), path / "documents.parquet")
    pq.write_table(make_corpus_table(benchmark, "item_id"), path / "benchmark.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    records = [dict(zip(schema.names, row)) for row in labels]
    pq.write_table(pa.Table.from_pylist(records, schema), path / "labels.parquet")
    return str(path)


def sample_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def read_sample_rows(table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{sample_folder()}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def reference_token_ids(
    texts: list[str | None], vocabulary: str = VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def many_partitions(spark: SparkSession) -> SparkSession:
    """Return a session with partition coalescing and automatic broadcast joins disabled, to mimic a large input."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for config_key in (
        "autoBroadcastJoinThreshold",
        "adaptive.autoBroadcastJoinThreshold",
    ):
        session.conf.set(f"spark.sql.{config_key}", "-1")
    return session
