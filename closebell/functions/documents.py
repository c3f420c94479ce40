"""Strict JSON parsing and file name parsing for landed files."""

import re
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from closebell.schemas import BOOLEAN, struct

JSON_SUFFIX = ".json"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Generated randomly on every run so that it cannot collide with a key in the input.
_END_MARKER = f"end_{uuid.uuid4().hex}"


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object with ``schema``, returning null unless the text is exactly one complete object.

    A value of the wrong type becomes null without affecting other fields. Keys are case-sensitive.

    Spark's JSON readers stop after the first value and ignore trailing content. Parsing the text as the
    first element of an array that ends in a marker forces them to consume all of it, still in a single pass.
    """

    def unwrap_if_complete(elements: Column) -> Column:
        parsed = F.get(elements, 0)
        has_end_marker = F.get(elements, 1)[_END_MARKER]
        is_complete = (
            (F.array_size(elements) == 2) & parsed.isNotNull() & has_end_marker
        )
        return F.when(
            is_complete,
            F.struct(*(parsed[name].alias(name) for name in indexed_schema.names)).cast(
                schema
            ),
        )

    # Rename fields by index, since names such as T and t are ambiguous in a case-insensitive session.
    indexed_schema = struct(
        **{f"field_{index}": field.dataType for index, field in enumerate(schema)}
    )
    named_type, indexed_type = (
        ArrayType(struct(fields, **{_END_MARKER: BOOLEAN}))
        for fields in (schema, indexed_schema)
    )
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARKER}":true}}]'))
    # Bind the array to a lambda argument so it is evaluated once, however often it is referenced.
    return F.transform(
        F.array(F.from_json(wrapped, named_type, _STRICT_JSON).cast(indexed_type)),
        unwrap_if_complete,
    )[0]


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object."""
    return parse_json_object(text, StructType()).isNotNull()


def has_json_suffix(file_name: Column) -> Column:
    """Check whether the name ends in lowercase .json. Other suffixes indicate partial uploads and backups."""
    return file_name.endswith(JSON_SUFFIX)


def parse_file_name_date(file_name: Column, prefix: str) -> Column:
    """Extract the date from a file named ``<prefix><yyyy-MM-dd>*.json``, or null for any other name."""
    date_str = F.regexp_extract(
        file_name, rf"\A{re.escape(prefix)}(\d{{4}}-\d\d-\d\d)", 1
    )
    return F.when(has_json_suffix(file_name), date_str.try_cast("date"))
