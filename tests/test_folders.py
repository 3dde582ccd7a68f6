"""Test that reading delivery folders preserves every file and its contents."""

import pytest
from civicspark.sources.folders import read_files
from tests.support.data import assert_same_rows, frame
from tests.support.files import write_site_file

UTF8_BOM = b"\xef\xbb\xbf"
FILES = {
    "marked.txt": UTF8_BOM + b"N;a\r\nN;a\n" * 40 + b"N;a",
    "lone.txt": UTF8_BOM + b"\n",
    "x%41.txt": b"N;b\n" + UTF8_BOM + b"\n",
}


@pytest.fixture
def folder(tmp_path):
    for name, content in FILES.items():
        write_site_file(tmp_path / "in", 1, name, content)
    (tmp_path / "in/_SUCCESS").touch()
    return tmp_path / "in"


def test_reads_encoded_names_and_empty_files(spark, tmp_path):
    write_site_file(tmp_path, "3.encoded", "%5Fa%3A%2541.csv", "a")
    write_site_file(tmp_path, 4, "empty.csv", "")
    write_site_file(tmp_path, 4, "other.txt", "b")
    assert_same_rows(
        read_files(spark, str(tmp_path), "csv"),
        [("_a:%41.csv", 3, b"a"), ("empty.csv", 4, b"")],
    )
