"""Expressions for cleaning up language model responses."""

# Markdown code fences, in removal order.
_CODE_FENCES = ("```sql", "```")

# Python's definition of whitespace: the Unicode White_Space characters (the highest is U+3000)
# and the separators U+001C to U+001F. By default, Spark's ``trim`` removes only spaces.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_code_fences(response: str) -> str:
    """Remove code fences and surrounding whitespace from a response, leaving the rest intact."""
    for fence in _CODE_FENCES:
        response = f"replace({response}, '{fence}')"
    return f"btrim({response}, '{_WHITESPACE}')"
