"""Extract string fields from a column of XML documents that may be malformed.

A full XML parser is required: Spark's ``xpath`` functions fail the job on malformed input, and ``from_xml``
accepts any root element, ignores trailing content and matches element names case-insensitively.
"""

from collections.abc import Mapping
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType, StructField, StructType

from tradeloom.functions.columns import ColumnOrName


def extract_xml_fields(
    documents: ColumnOrName, root_tag: str, paths: Mapping[str, str]
) -> Column:
    """Return a struct with one string field per path relative to the root element, such as 'Command/Text'.

    Each field is the trimmed text of the first matching element, or null if it is missing or empty. The struct
    is null if the document is malformed or its root is not ``root_tag``. External entities are never loaded.
    """

    def parse_document(document: str | None) -> dict[str, str | None] | None:
        try:
            root = ElementTree.fromstring(document or "")
        except ElementTree.ParseError:
            return None
        if root.tag != root_tag:
            return None
        elements = ((name, root.find(path)) for name, path in paths.items())
        return {
            name: "".join(elem.itertext()).strip(" \t\r\n") or None
            for name, elem in elements
            if elem is not None
        }

    @arrow_udf(StructType([StructField(name, StringType()) for name in paths]))
    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_document, batch.to_pylist()),
            pa.struct(dict.fromkeys(paths, pa.string())),
        )

    return parse_batch(documents)
