"""Text and graph helpers."""

import re
from collections.abc import Hashable, Iterable


def strip(text: str | None) -> str | None:
    return text and text.strip(" \t\n\v\f\r")


def normalize_name(name: str | None) -> str | None:
    return name and name.strip(" ").lower()


def transliterate(text: str) -> str:
    return text.translate(
        {ord("ä"): "ae", ord("ö"): "oe", ord("ü"): "ue", ord("ß"): "ss"}
    )


def normalize_street_name(name: str) -> str:
    return re.sub(r"str\.\Z", "strasse", transliterate(normalize_name(name)))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def read_records(text: str, delimiter: str) -> list[list[str | None]] | None:
    """Parse CSV text character by character, skipping empty records. Return ``None`` on a stray or unclosed quote."""
    records = []
    record = []
    value = None
    state = "start"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), "\n"]:
        if state == "quoted":
            value, state = (value, "closed") if token == '"' else (value + token, state)
        elif token == '"':
            if state == "plain":
                return None
            value = "" if state == "start" else value + '"'
            state = "quoted"
        elif token in (delimiter, "\n", "\r\n"):
            record = [*record, value]
            value = None
            state = "start"
            if token != delimiter:
                records = records + [record] * (record != [None])
                record = []
        elif state == "closed":
            return None
        else:
            value, state = (value or "") + token, "plain"
    return None if state == "quoted" else records


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[list]:
    """Return the connected components of an undirected graph as lists of nodes."""
    component_by_node = {node: [node] for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger += smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
