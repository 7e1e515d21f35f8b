"""Strict JSON parsing."""

import secrets

# Randomized so that input text cannot spoof this field name.
_SENTINEL = f"m{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'corrupt')"""


def parse_json_object(text: str, fields: str, result_expr: str = "parsed") -> str:
    """Parse ``text`` with the given ``fields``; null unless it is exactly one JSON object.

    ``result_expr`` is an expression over the struct ``parsed``, which it can reference multiple
    times without reparsing the text.

    On its own, ``from_json`` ignores anything after the first value and returns partial results.
    To detect this, the text is wrapped as the first element of a two-element array. The array and
    its second element use a sentinel field name that the input cannot spoof, so both parse only
    if the text is not truncated and has no trailing content.
    """
    envelope = f"""concat('{{"{_SENTINEL}":[', {text}, ',{{"{_SENTINEL}":true}}]}}')"""
    schema = (
        f"{_SENTINEL} array<struct<{fields}, {_SENTINEL}: boolean>>, corrupt string"
    )
    objects = f"read.{_SENTINEL}"
    is_valid = f"read.corrupt IS NULL AND array_size({objects}) = 2 AND get({objects}, 1).{_SENTINEL}"
    return f"""transform(
        array(from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})),
        read -> IF({is_valid}, transform(array({objects}[0]), parsed -> {result_expr})[0], NULL))[0]"""


def get_json_field(text: str, field_name: str) -> str:
    """Extract a top-level field as a string; null if missing or the text is not one JSON object."""
    return parse_json_object(text, f"{field_name}: string", f"parsed.{field_name}")


def variant_as_string(variant: str) -> str:
    """Return the value of a string variant, or null for any other type."""
    return (
        f"IF(schema_of_variant({variant}) = 'STRING', CAST({variant} AS STRING), NULL)"
    )
