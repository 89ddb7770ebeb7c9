"""Parsers for text records: one CSV record, XML element or JSON document per row, in the `body` column.

Each parser keeps all rows, adds the parsed fields and a `problem` column, and retains `body` only for malformed rows.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import Any
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from mapstrata.frames import evaluate_once, aliased_columns, with_batch_column
from mapstrata.functions.sql import let, literal, quoted
from mapstrata.functions.text import is_json_object, matches

UNREADABLE = "unreadable"

_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
# XML allows a declaration before the root element, and whitespace, comments and processing instructions around it.
_XML_DECLARATION = r"\ufeff?+(?:<\?xml\s[^<>]*\?>)?+"
_XML_MISC = r"(?:\s++|<!--(?s:.*?)-->|<\?(?s:.*?)\?>)*+"
_XML_PROLOG = rf"\A{_XML_DECLARATION}{_XML_MISC}(?:<!DOCTYPE[^<>\[]*+>{_XML_MISC})?+"
_STRING_MAP_TYPE = pa.map_(pa.string(), pa.string())
_ODATA_ATTRIBUTES_TYPE = pa.list_(
    pa.struct({"attribute": pa.string(), "edm_type": pa.string(), "value": pa.string()})
)


def readable(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed records, without the `problem` and `body` columns."""
    return parsed.where("problem IS NULL").drop("problem", "body")


def _with_parse_status(
    parsed: DataFrame, records: DataFrame, is_valid: str, *fields: str
) -> DataFrame:
    passthrough_columns = [
        quoted(column) for column in records.columns if column != "body"
    ]
    status_columns = aliased_columns(
        problem=f"IF({is_valid}, NULL, '{UNREADABLE}')",
        body=f"IF({is_valid}, NULL, body)",
    )
    return parsed.select(*passthrough_columns, *status_columns, *fields)


def parse_csv(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add one string column per field, with empty fields as null. A record with the wrong field count is malformed."""
    # Spark's parser accepts an unclosed quote, so a regex is needed to detect truncated records.
    is_well_formed = matches(
        "body", rf"{_CSV_FIELD}(?:,{_CSV_FIELD}){{{len(fields) - 1}}}+(?:\r?\n)?"
    )
    schema = literal(", ".join(f"{quoted(field)} STRING" for field in fields))
    values = (
        f"""from_csv(trim(TRAILING '\\r\\n' FROM body), {schema}, map('escape', '"'))"""
    )
    parsed = evaluate_once(records, _values=f"IF({is_well_formed}, {values}, NULL)")
    return _with_parse_status(parsed, records, "_values IS NOT NULL", "_values.*")


def parse_feature_collections(
    records: DataFrame, properties: Sequence[str], geometry_type: str = "STRING"
) -> DataFrame:
    """Add `features` with each feature's `id`, `geometry` and requested `properties`. Any JSON object is valid.

    Values are parsed as strings regardless of JSON type. So is the geometry, unless `geometry_type` is a struct type.
    """
    property_types = ", ".join(f"{quoted(name)}: STRING" for name in properties)
    feature_type = f"STRUCT<id: STRING, geometry: {geometry_type}, properties: STRUCT<{property_types}>>"
    parsed_array = (
        f"from_json(body, {literal(f'features ARRAY<{feature_type}>')}).features"
    )
    # A single non-object entry nulls the whole array above, so fall back to parsing each entry separately.
    raw_entries = "from_json(body, 'features ARRAY<STRING>').features"
    parsed_entries = f"transform({raw_entries}, _entry -> from_json(_entry, {literal(feature_type)}))"
    features = f"IF({is_json_object('body')}, coalesce({parsed_array}, {parsed_entries}, array()), NULL)"
    return _with_parse_status(
        evaluate_once(records, features=features),
        records,
        "features IS NOT NULL",
        "features",
    )


def _parse_root_element(body: str | None) -> Element | None:
    """Parse XML without resolving prefixes, since a record extracted from a feed lacks its namespace declarations."""
    if body is None:
        return None
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return None
    return builder.close()


def _text(element: Element) -> str:
    return "".join(element.itertext()) if len(element) else element.text or ""


def _iter_odata_attributes(
    entry: Element,
) -> Iterator[tuple[str, str | None, str | None]]:
    """Yield each attribute's name, declared type and value. GML values, large copies of the geometry, are nulled."""
    for content in entry:
        for properties in content if content.tag == "content" else ():
            for child in properties if properties.tag == "m:properties" else ():
                if child.tag.startswith("d:"):
                    is_null = child.get("m:null") == "true" or child.tag.endswith("Gml")
                    yield child.tag[2:], child.get("m:type"), (
                        None if is_null else _text(child)
                    )


def _parse_xml(
    records: DataFrame,
    root_tag: str,
    extract: Callable[[Element], Any],
    result_type: pa.DataType,
) -> DataFrame:
    """Add `attributes`, extracted from each well-formed record whose root element is `root_tag`.

    Used when the child elements aren't known in advance, which rules out `from_xml`.
    """

    def parse_batch(bodies: pa.Array) -> pa.Array:
        elements = map(_parse_root_element, bodies.to_pylist())
        return pa.array(
            [None if e is None or e.tag != root_tag else extract(e) for e in elements],
            result_type,
        )

    parsed = with_batch_column(
        records, "attributes", parse_batch, from_arrow_type(result_type), "body"
    )
    return _with_parse_status(parsed, records, "attributes IS NOT NULL", "attributes")


def parse_xml_rows(records: DataFrame, row_tag: str = "row") -> DataFrame:
    """Add `attributes`, a map of child element names to their text. Empty elements map to null."""
    return _parse_xml(
        records,
        row_tag,
        lambda row: {child.tag: _text(child) or None for child in row},
        _STRING_MAP_TYPE,
    )


def parse_odata(records: DataFrame) -> DataFrame:
    """Add `attributes`, a map of an entry's values by name, excluding GML. Nulls and empty strings stay distinct."""

    def extract_attributes(entry: Element) -> dict[str, str | None]:
        return {
            name: value
            for name, _, value in _iter_odata_attributes(entry)
            if not name.endswith("Gml")
        }

    return _parse_xml(records, "entry", extract_attributes, _STRING_MAP_TYPE)


def parse_odata_with_types(records: DataFrame) -> DataFrame:
    """Add `attributes`, an array of an entry's `(attribute, edm_type, value)` structs in document order."""
    return _parse_xml(
        records,
        "entry",
        lambda entry: list(_iter_odata_attributes(entry)),
        _ODATA_ATTRIBUTES_TYPE,
    )


def parse_row_fields(
    records: DataFrame, fields: Sequence[str], row_tag: str = "row"
) -> DataFrame:
    """Parse only the given child elements into a struct. Like `parse_xml_rows`, but runs entirely in the JVM."""
    child_schema = ", ".join(f"{quoted(field)}: STRING" for field in fields)
    values = ", ".join(
        f"nullif(_root.{quoted(field)}, '') AS {quoted(field)}" for field in fields
    )
    return _parse_known_xml(records, row_tag, child_schema, f"struct({values})")


def parse_odata_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse only the given attributes into a struct. Like `parse_odata`, but runs entirely in the JVM."""
    properties_schema = ", ".join(f"{quoted(f'd:{field}')}: STRING" for field in fields)

    def build_value_expr(field: str) -> str:
        # Detect m:null by regex: parsing the element as a struct exposes attributes but drops whitespace-only text.
        null_pattern = literal(
            rf"""<d:{re.escape(field)}\s(?:[^<>]*\s)?m:null\s*=\s*["']true["']"""
        )
        return f"IF(body RLIKE {null_pattern}, NULL, _root.content.`m:properties`.{quoted(f'd:{field}')})"

    values = ", ".join(
        f"{build_value_expr(field)} AS {quoted(field)}" for field in fields
    )
    content_schema = f"content: STRUCT<`m:properties`: STRUCT<{properties_schema}>>"
    return _parse_known_xml(records, "entry", content_schema, f"struct({values})")


def _parse_known_xml(
    records: DataFrame, root_tag: str, child_schema: str, attributes_expr: str
) -> DataFrame:
    """Add `attributes` by evaluating `attributes_expr` on the `_root` of each well-formed `root_tag` record.

    `from_xml` neither validates the root tag nor reads past the root element, so each record is wrapped. The wrapper
    must contain exactly one root element, no text, and a trailing sentinel that is only reached if parsing succeeds.
    """
    prolog = f"regexp_extract(body, {literal(_XML_PROLOG)}, 0)"
    after_prolog = "substring(body, length(_prolog) + 1)"
    wrapped_xml = let(
        "_prolog",
        prolog,
        f"concat(ltrim('\\uFEFF', _prolog), '<_all>', {after_prolog}, '<_end>1</_end></_all>')",
    )
    schema = literal(
        f"{quoted(root_tag)} ARRAY<STRUCT<{child_schema}>>, _VALUE STRING, _end STRING"
    )
    options = "map('ignoreSurroundingSpaces', 'false', 'attributePrefix', '@')"
    escaped_tag = re.escape(root_tag)
    has_root_tags = matches(
        "body",
        rf"{_XML_PROLOG}<{escaped_tag}(?=[\s/>])(?:[^<>]*/>|(?s:.*)</{escaped_tag}\s*>){_XML_MISC}",
    )
    has_single_root = (
        f"size(_all.{quoted(root_tag)}) = 1 AND _all._VALUE IS NULL AND _all._end = '1'"
    )
    parsed_wrapper = f"from_xml({wrapped_xml}, {schema}, {options})"
    root_expr = let(
        "_all",
        parsed_wrapper,
        f"IF({has_single_root}, _all.{quoted(root_tag)}[0], NULL)",
    )
    parsed = evaluate_once(records, _root=f"IF({has_root_tags}, {root_expr}, NULL)")
    return _with_parse_status(
        evaluate_once(parsed, attributes=attributes_expr),
        records,
        "_root IS NOT NULL",
        "attributes",
    )
