"""Character folding for obfuscated words (homoglyphs, leetspeak), so a lexicon needs only canonical spellings."""

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from civicspark.llm import arrays

# Cyrillic and Greek letters mapped to their Latin homoglyphs.
_HOMOGLYPHS = {
    "авекмнорстухѕіјһԁԛԝ": "abekmhopctyxsijhdqw",
    "αβεζηικμνορτυχω": "abeznikmvoptuxw",
    "ΗΝΥ": "hny",
}
# Leetspeak digits and symbols mapped to the letters they replace.
_LEET_SUBSTITUTIONS = {"0134578@$": "oieastbas"}
# Mathematical and enclosed letters end below this code point; characters outside the table are left unchanged.
_TABLE_SIZE = 0x1F200
_DROPPED, _SPACE = 0, ord(" ")


@cache
def build_folding_table() -> np.ndarray:
    """Map each code point to its folded form: a canonical lowercase character, a space, or 0 if it is invisible."""
    substitutions = {
        variant: letter
        for group in (_HOMOGLYPHS | _LEET_SUBSTITUTIONS).items()
        for variant, letter in zip(*group, strict=True)
    }

    def fold_char(char: str) -> int:
        category = unicodedata.category(char)
        if len(normalised := unicodedata.normalize("NFKC", char)) == 1:
            char = normalised
        char = substitutions.get(char, char).lower()[0]
        char = substitutions.get(char, char)
        return (
            _DROPPED
            if category == "Cf"
            else ord(char) if char.isalnum() or category[0] == "M" else _SPACE
        )

    return np.array([fold_char(chr(code)) for code in range(_TABLE_SIZE)], "<u4")


def fold_texts(texts: list[str], table: np.ndarray) -> list[str]:
    """Fold each text, leaving exactly one space before, between and after its words."""
    padded = [f" {text} " for text in texts]
    starts = arrays.lengths_to_offsets([len(text) for text in padded])[:-1]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    codes = np.where(codes < len(table), table.take(codes, mode="clip"), codes)
    # The table maps all line feeds to spaces, so a line feed can safely mark the start of each text.
    codes[starts] = ord("\n")
    codes = codes[codes != _DROPPED]
    codes = np.delete(
        codes, 1 + np.flatnonzero((codes[1:] == _SPACE) & (codes[:-1] <= _SPACE))
    )
    return [
        f" {words}" for words in codes.tobytes().decode("utf-32-le").split("\n")[1:]
    ]


def fold_column(texts: pa.Array, table: np.ndarray) -> Iterator[str]:
    """Apply ``fold_texts`` to a column of any size, one batch at a time."""
    for row_slice in arrays.slice_by_bytes(texts, 2**18):
        yield from fold_texts(texts[row_slice].to_pylist(), table)
