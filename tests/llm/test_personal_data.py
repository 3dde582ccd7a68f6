"""Tests for PII detection. All addresses and numbers in this file are synthetic."""

import hashlib
import random
import re

from civicspark.llm import queries
from civicspark.llm.personal_data import find_personal_data
from tests.llm.support import (
    edge_case_rows,
    write_data_folder,
    make_documents_df,
    sample_folder,
    read_sample_rows,
)
from tests.support.data import assert_same_rows


def extract_digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_card_number(value):
    digits = extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_matches(rows):
    for doc_id, text in rows:
        text = text if re.search("[0-9@]", text or "") else ""
        spans_by_type = [
            [
                f"{pii_type}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            ]
            for pii_type, (pattern, is_valid) in RULES.items()
        ]
        yield doc_id, *map(len, spans_by_type), hashlib.sha256(
            ",".join(sum(spans_by_type, [])).encode()
        ).hexdigest()


def test_sample_corpus_yields_seed_matches_without_false_positives(spark):
    actual = queries.personal_data(spark, sample_folder()).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        reference_pii_matches(read_sample_rows("documents", "doc_id", "text")),
    )
    assert all(
        hashlib.sha256(row.spans.encode()).hexdigest() == row.base_sha256
        for row in actual
    )


def test_seeds_match_reference_on_edge_cases_and_fuzzed_text(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        " ",
        "😀é",
        "\n",
        "10.0.0.255",
        "256",
        "007",
        "+1 (555) 010-0199",
        "+4",
    ]
    fragments += ["4111 1111 1111 1111", "4111-1111-1111-1112", "0" * 25, "9" * 25]
    rows = [
        (1000 + n, "".join(rng.choices(fragments, k=rng.randint(1, 14))))
        for n in range(600)
    ]
    rows += [
        (None, "a@b.c"),
        (None, " a@b.c"),
        (20, "1.2.3.4 a@b.c"),
        (20, "1.2.3.4 a@b.c"),
        (20, "a@b.c_x@d.e"),
    ]
    rows += [
        (21, "1 " * 100_000),
        (22, "x@y" + ".z" * 50_000),
        (23, "1.1.1.1 and " * 5_000),
        *edge_case_rows(),
    ]
    result_df = queries.personal_data(spark, write_data_folder(tmp_path, rows))
    assert_same_rows(
        result_df.drop("spans", "n_discovered"), reference_pii_matches(rows)
    )


def test_bootstraps_new_formats_from_seed_contexts_over_two_passes(spark):
    local_numbers = [f"0555/0101{n:02}" for n in range(12)]
    texts = [f"Ring me on +1 555 010 {n:04} tonight" for n in range(50)]
    texts += [f"Ring me on {number} tonight" for number in local_numbers] + [
        f"Fax: {number}" for number in local_numbers
    ]
    texts += [f"See part AB-{n:04} here" for n in range(9)] + [
        "See part +1 555 010 0001 here"
    ] * 30
    rows = [
        *enumerate(texts, 10),
        (1, "Fax: 555.0199.00"),
        (2, f"é {local_numbers[0]}."),
        (3, "See part XY-9999 here"),
    ]

    def detect_spans(max_passes):
        results = (
            find_personal_data(make_documents_df(spark, rows), max_passes=max_passes)
            .filter("doc_id <= 10")
            .collect()
        )
        return {row.doc_id: [span[:4] for span in row.spans] for row in results}

    first_pass_spans = {
        1: [],
        2: [("phone", 2, 13, False)],
        3: [],
        10: [("phone", 11, 26, True)],
    }
    assert detect_spans(1) == first_pass_spans
    assert detect_spans(3) == first_pass_spans | {1: [("phone", 5, 16, False)]}
