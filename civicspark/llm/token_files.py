"""A compact binary format for a tokenized corpus.

Token ids are replaced by their frequency rank in the corpus, so the most frequent take one byte. Ranks are encoded
with Stream VByte (Lemire, Kurz and Rupp): each control byte holds the lengths of four values, which are stored in a
separate data stream, allowing branchless decoding with a lookup table.

A directory contains ``manifest.json``, which lists the token ids in rank order, and ``frames/part-*`` files, which
hold the documents in ascending id order. Each file is a sequence of frames. All numbers are little-endian:

====================  ================================================================================
header                ``TOK1``, then int64 counts: documents, preceding tokens, control bytes, data bytes
document table        per document: int64 id, one-byte validity flag for the id, int64 token count
control, data bytes   the encoded ranks, zero-padded to a multiple of four values
line feed             frame terminator
====================  ================================================================================
"""

import json
import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, make_valid_utf8, spark_partition_id

from civicspark import filesystem
from civicspark.llm import arrays, corpus
from civicspark.llm.tokenization import Encoder
from civicspark.session import materialize, shuffle_cleanup

_MAGIC = b"TOK1"
_HEADER_FORMAT = "<4s4q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Maps each control byte to a mask of the stored bytes among the 16 bytes of four 32-bit values.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary_path: str,
    end_id: int,
    frames_per_file: int = 8,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them in id order to a new ``output_dir``.

    Each frame covers about 4 MB of text. The manifest is written last, so its presence marks the output as complete.

    Null or empty text is encoded as just ``end_id``. Rows with a null id come first, and rows with duplicate ids are
    all written in a deterministic order. Other columns are ignored, and empty input produces a directory with no frames.
    """
    spark = docs.sparkSession
    encoder = Encoder(spark, vocabulary_path, end_id)
    id_type = encoder.id_type
    vocab_size = encoder.n_ids

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch, ids, offsets in encoder.encode(batches):
            doc_ids = batch["row_key"].field("doc_id")
            fields = [
                doc_ids.fill_null(0).to_numpy(),
                np.asarray(doc_ids.is_valid()),
                np.diff(offsets),
            ]
            doc_table = np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE).tobytes()
            yield pa.record_batch(
                {"start": [start], "documents": [doc_table], "ids": [ids.tobytes()]}
            )
            start += len(ids)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for ids in (ids for batch in batches for ids in batch["ids"]):
            counts += np.bincount(
                np.frombuffer(ids.as_buffer(), id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    # Checkpointing preserves partitioning and order, so the files can be written without another shuffle.
    texts = docs.select(corpus.row_key(), make_valid_utf8(corpus.text()).alias("text"))
    with shuffle_cleanup(spark):
        tokenized = texts.orderBy("row_key").mapInArrow(
            tokenize_partition, "start long, documents binary, ids binary"
        )
        tokenized = materialize(tokenized.withColumn("part", spark_partition_id()))

    # Safe to collect on the driver: these results have one row per token id and one per partition, respectively.
    counts = (
        tokenized.select("ids")
        .mapInArrow(count_tokens, "id long, count long")
        .groupBy("id")
        .agg(F.sum("count").alias("n"))
    )
    ids_by_rank = (
        counts.toArrow()
        .sort_by([("n", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
    )
    partition_sizes = dict(
        sorted(tokenized.groupBy("part").agg(F.sum(length("ids"))).collect())
    )
    partition_starts = dict(
        zip(
            partition_sizes,
            accumulate(
                (size // id_type.itemsize for size in partition_sizes.values()),
                initial=0,
            ),
        )
    )
    ranks_by_id = np.zeros(vocab_size, "<u4")
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, doc_table, ids, partition_id in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            control, data = encode_values(
                ranks_by_id[np.frombuffer(ids.as_buffer(), id_type)]
            )
            n_documents = doc_table.as_buffer().size // _DOCUMENT_DTYPE.itemsize
            token_offset = partition_starts[partition_id.as_py()] + start.as_py()
            header = struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                n_documents,
                token_offset,
                len(control),
                len(data),
            )
            yield pa.record_batch(
                {"frame": [b"".join([header, doc_table.as_py(), control, data])]}
            )

    # The text writer passes bytes through unchanged, and commits a task's files only if the task succeeds.
    frames = tokenized.mapInArrow(encode_frames, "frame binary").select(
        col("frame").cast("string")
    )
    frames.write.option("maxRecordsPerFile", frames_per_file).text(
        f"{output_dir}/frames", "none", lineSep="\n"
    )
    manifest = {"end_id": end_id, "ids_by_rank": ids_by_rank.tolist()}
    filesystem.create_text_atomically(
        spark, f"{output_dir}/manifest.json", json.dumps(manifest)
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into a DataFrame with one row per document.

    Returns ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32).
    A corrupt frame fails the job.
    """
    ids_by_rank = np.array(
        json.loads(filesystem.read_text(spark, f"{input_dir}/manifest.json"))[
            "ids_by_rank"
        ],
        "<u4",
    )

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in (row for batch in batches for row in zip(*batch.columns)):
            for token_offset, doc_table, ranks in _parse_frames(
                np.frombuffer(content.as_buffer(), np.uint8), path.as_py()
            ):
                offsets = arrays.lengths_to_offsets(doc_table["n_tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            doc_table["doc_id"].copy(), mask=~doc_table["has_id"]
                        ),
                        "start": token_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": arrays.binary_column(ids_by_rank[ranks], offsets),
                    }
                )

    files = spark.read.load(f"{input_dir}/frames", "binaryFile").select(
        "path", "content"
    )
    return files.mapInArrow(
        decode_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values as Stream VByte control bytes and data bytes."""
    values = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4))
    extra_bytes = (
        (values >= 2**8).view(np.uint8) + (values >= 2**16) + (values >= 2**24)
    )
    control = extra_bytes.reshape(-1, 4) @ (1 << _SHIFTS)
    return control, np.compress(
        _STORED_BYTE_MASKS[control].ravel(), values.view(np.uint8)
    )


def decode_values(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the output of ``encode_values``. The result is zero-padded to a multiple of four values."""
    values = np.zeros(16 * len(control), np.uint8)
    values[np.flatnonzero(_STORED_BYTE_MASKS[control])] = data
    return values.view("<u4")


def _parse_frames(
    content: np.ndarray, path: str
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    while len(content):
        if len(content) < _HEADER_BYTES or content[: len(_MAGIC)].tobytes() != _MAGIC:
            raise ValueError(f"not a token frame in {path}")
        _, n_documents, token_offset, n_control, n_data = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        split_points = np.cumsum(
            [
                _HEADER_BYTES,
                n_documents * _DOCUMENT_DTYPE.itemsize,
                n_control,
                n_data,
                1,
            ]
        )
        _, doc_table, control, data, terminator, content = np.split(
            content, split_points
        )
        if terminator.tobytes() != b"\n":
            raise ValueError(f"a token frame is cut off in {path}")
        yield token_offset, doc_table.view(_DOCUMENT_DTYPE), decode_values(
            control, data
        )
