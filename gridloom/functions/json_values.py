"""Strictly typed access to JSON parsed as variants: ``"7"`` and ``7.0`` are not coerced to integers."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mappings from variant types to JSON type names, and from column types to the variant types they accept.
JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}
VARIANT_TYPES = {
    "long": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
}


def parse_json_once(raw_json: Column) -> Column:
    """Parse strict JSON into a variant, or null if invalid. Use as the top-level expression in ``withColumn``.

    The single-row generator prevents Catalyst from inlining the parse into every filter that references the result.
    """
    return F.explode(F.array(F.try_parse_json(raw_json)))


def is_json_object(raw_json: Column, parsed: Column) -> Column:
    """Check whether ``raw_json``, with its variant ``parsed``, is a JSON object. Never returns null."""
    return parsed.isNotNull() & raw_json.rlike(r"^\s*\{")


def get_json_field(parsed: Column, key: str) -> Column:
    """Extract a top-level field as a variant: SQL null if the key is missing, variant null for a JSON ``null``."""
    quote = "'" if '"' in key else '"'
    return F.try_variant_get(parsed, f"$[{quote}{key}{quote}]", "variant")


def set_json_field(
    raw_json: Column, parsed: Column, key: str, number: Column
) -> Column:
    """Set a top-level key to a finite number in the JSON object string ``raw_json``, whose variant is ``parsed``.

    The rest of the string is preserved unless the key already exists, in which case the object is reserialized.
    """
    other_fields = F.map_filter(
        parsed.cast("map<string, variant>"), lambda name, _: name != key
    )
    base_json = F.when(get_json_field(parsed, key).isNull(), raw_json).otherwise(
        F.to_json(other_fields)
    )
    suffix = F.substr(base_json, F.instr(base_json, "{") + 1)
    separator = F.when(suffix.rlike(r"^\s*\}"), "").otherwise(", ")
    return F.concat(
        F.lit(f"{{{json.dumps(key)}: "), number.cast("string"), separator, suffix
    )


def has_json_type(value: Column, data_type: str) -> Column:
    """Check whether a variant is compatible with the given column type. Returns null if the value is missing."""
    return _variant_type(value).isin(VARIANT_TYPES[data_type])


def get_typed_json_field(parsed: Column, key: str, data_type: str) -> Column:
    """Extract a top-level field as ``data_type``, or null if it is missing, ``null`` or of another JSON type."""
    value = get_json_field(parsed, key)
    return F.when(has_json_type(value, data_type), value.try_cast(data_type))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name: string, number, boolean, null, array or object."""
    return F.map_from_arrays(F.lit(list(JSON_TYPES)), F.lit(list(JSON_TYPES.values())))[
        _variant_type(value)
    ]


def _variant_type(value: Column) -> Column:
    """Return a variant's base type name, without precision, element types or fields."""
    return F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
