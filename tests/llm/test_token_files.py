import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from civicspark.llm.queries import VOCABULARY
from civicspark.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)
from civicspark.llm.tokenization import WordCachingTokenizer, get_vocabulary_path
from tests.llm.support import (
    edge_case_rows,
    make_documents_df,
    reference_token_ids,
    many_partitions,
    read_sample_rows,
)
from tests.support.data import assert_same_rows


@pytest.mark.parametrize(
    "vocabulary, cache_bytes",
    [(VOCABULARY, 2**20), (VOCABULARY, 0), ("word_bpe_49k.json", 0)],
)
def test_word_caching_tokenizer_matches_reference(vocabulary, cache_bytes):
    rng = random.Random(6)
    fragments = [
        *"  \n\n\t\r.,'aZs1é漢😀\x00\x1c\x7f \u0085 　",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    tokenizer = WordCachingTokenizer(
        Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text(),
        np.uint16,
        cache_bytes,
    )
    for n_texts in (1, 3000, 3000):
        texts = ["".join(rng.choices(fragments, k=n % 14)) for n in range(n_texts)]
        ids, offsets = tokenizer.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, vocabulary)


def test_each_control_byte_encodes_four_value_lengths():
    values = np.array([1, 0x0302, 0x060504, 0x0A090807, 255])
    control, data = encode_values(values)
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 255, 0, 0, 0]
    assert decode_values(control, data).tolist() == [*values, 0, 0, 0]


def test_round_trip_preserves_token_ids_and_document_order(spark, tmp_path):
    rows = edge_case_rows() + read_sample_rows("documents", "doc_id", "text")[:300]
    write_token_files(
        make_documents_df(many_partitions(spark), rows),
        str(tmp_path),
        get_vocabulary_path(VOCABULARY),
        2,
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    expected = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids([text for _, text in rows])
    ]
    assert_same_rows(
        [(r.doc_id, r.ids) for r in actual],
        [(row[0], ids.tobytes()) for row, ids in zip(rows, expected)],
    )
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda n: (n is not None, n or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]

    files = sorted(tmp_path.glob("frames/part-*"))
    start_offsets = [
        int.from_bytes(file.read_bytes()[12:20], "little") for file in files
    ]
    assert len(files) > 1 and start_offsets == sorted(start_offsets)
    token_counts = np.bincount(np.concatenate(expected))[
        json.loads((tmp_path / "manifest.json").read_text())["ids_by_rank"]
    ]
    assert (np.diff(token_counts) <= 0).all()
    assert sum(file.stat().st_size for file in files) < 1.6 * token_counts.sum()


def test_large_eos_id_round_trips_and_truncated_file_raises(spark, tmp_path):
    valid_dir = tmp_path / "whole"
    truncated_dir = tmp_path / "damaged"
    write_token_files(
        make_documents_df(spark, [(1, None)]),
        str(valid_dir),
        get_vocabulary_path(VOCABULARY),
        70_000,
    )
    assert_same_rows(
        read_token_files(spark, str(valid_dir)),
        [(1, 0, 1, (70_000).to_bytes(4, "little"))],
    )

    (truncated_dir / "frames").mkdir(parents=True)
    (truncated_dir / "manifest.json").write_bytes(
        (valid_dir / "manifest.json").read_bytes()
    )
    (truncated_dir / "frames/part-0").write_bytes(
        next(valid_dir.glob("frames/part-*")).read_bytes()[:-2]
    )
    with pytest.raises(PythonException, match="cut off"):
        read_token_files(spark, str(truncated_dir)).collect()
