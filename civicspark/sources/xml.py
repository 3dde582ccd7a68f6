"""Helpers for parsing a single XML document inside a Spark task.

Spark's XPath functions fail the whole job on a malformed document, and its XML reader ignores malformed content
outside the row tag. Ingestion jobs need to know whether each document is well-formed, so they use Python's parser.
"""

from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def parse_document(text: str | None) -> Element | None:
    """Return the root element, or ``None`` if the XML is malformed. Tags keep their prefixes, as in ``gml:pos``."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(text or "", True)
    except expat.ExpatError:
        return None
    return builder.close()


def children(parent: Element, *tags: str) -> list[Element]:
    return [child for child in parent if child.tag in tags]


def get_text(element: Element) -> str:
    return "".join(element.itertext())


def get_child_text(parent: Element, tag: str) -> str:
    """Return the text of the first child named ``tag``, or an empty string if there is none."""
    return next((get_text(child) for child in children(parent, tag)), "")
