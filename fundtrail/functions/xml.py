"""Strict XML parsing in Arrow batches on the executors.

Spark's `from_xml` is unsuitable for disclosures: it stops at the end of the root element and so accepts some
malformed files, requires string input and so fails the job on invalid UTF-16, and loses the order of mixed content.
These helpers only parse bytes into nested values. Casting and downstream processing are left to Spark.
"""

from __future__ import annotations

import codecs
import sys
from collections.abc import Callable
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_type

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reserved schema field for the element's own tag. It is not a valid XML name, so it can't collide with a child.
TAG = "#tag"

_OUTLINE_SCHEMA = (
    StructType()
    .add("root_tag", "string")
    .add("texts", MapType(StringType(), ArrayType(StringType())))
)


def parse_xml(document: Column | str, schema: StructType) -> Column:
    """Parse binary XML using `schema`, regardless of the root tag. Returns null for malformed documents.

    Each field maps to the first child with that name, or to all matching children for array fields. String
    fields hold the element's text before its first child, with surrounding whitespace stripped.
    """
    return _make_xml_udf(lambda root: _read(root, schema), schema)(document)


def extract_xml_outline(document: Column | str) -> Column:
    """Extract `root_tag` and `texts`, a map from each tag path under the root to its text values in document order.

    Returns null for malformed documents.
    """
    return _make_xml_udf(_build_outline, _OUTLINE_SCHEMA)(document)


def _make_xml_udf(
    extract: Callable[[ElementTree.Element], object], return_type: DataType
) -> Callable:
    arrow_type = to_arrow_type(return_type)

    def read_xml(documents):
        roots = map(_parse_root, documents.to_pylist())
        return pa.array(
            [None if root is None else extract(root) for root in roots], arrow_type
        )

    # Mark as nondeterministic so Catalyst doesn't inline the UDF into downstream filters and parse each file twice.
    return F.arrow_udf(read_xml, return_type).asNondeterministic()


def _parse_root(document: bytes) -> ElementTree.Element | None:
    is_utf16 = document.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    try:
        return ElementTree.fromstring(
            document.decode("utf-16" if is_utf16 else "utf-8-sig")
        )
    except (UnicodeDecodeError, ElementTree.ParseError):
        return None


def _get_text(element: ElementTree.Element) -> str:
    return (element.text or "").strip(" \t\r\n")


def _read(element: ElementTree.Element, schema: DataType) -> object:
    if not isinstance(schema, StructType):
        return _get_text(element)
    values: dict[str, object] = {TAG: element.tag}
    for field in schema:
        children = [child for child in element if child.tag == field.name]
        if isinstance(field.dataType, ArrayType):
            values[field.name] = [
                _read(child, field.dataType.elementType) for child in children
            ]
        elif children:
            values[field.name] = _read(children[0], field.dataType)
    return values


def _build_outline(
    root: ElementTree.Element,
) -> tuple[str, list[tuple[str, list[str]]]]:
    texts: dict[str, list[str]] = {}
    stack = [(child.tag, child) for child in reversed(root)]
    while stack:
        path, element = stack.pop()
        texts.setdefault(path, []).append(_get_text(element))
        stack.extend((f"{path}/{child.tag}", child) for child in reversed(element))
    return root.tag, list(texts.items())
