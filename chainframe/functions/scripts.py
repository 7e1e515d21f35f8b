"""Expressions for extracting fields from an output's script JSON."""

from chainframe.functions.json_text import variant_as_string, parse_json_object


def extract_script_address(script: str) -> str:
    """Extract the recipient address: the first of ``addresses``, else ``address``, else null.

    Older nodes return the ``addresses`` array and newer ones the ``address`` string.
    """
    first_address = variant_as_string("try_variant_get(parsed.addresses, '$[0]')")
    address = f"coalesce({first_address}, {variant_as_string('parsed.address')})"
    return parse_json_object(script, "addresses: variant, address: variant", address)
