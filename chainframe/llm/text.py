"""SQL expressions for ASCII-only lowercasing and whitespace trimming."""

import string


def lower_ascii(text_expr: str) -> str:
    """Return a SQL expression that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def strip_ascii(text_expr: str) -> str:
    """Return a SQL expression that trims leading and trailing ASCII whitespace."""
    return rf"btrim({text_expr}, ' \t\n\u000B\u000C\r')"
