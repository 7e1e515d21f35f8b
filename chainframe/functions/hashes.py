"""Expressions for Bitcoin hashing and hash encodings."""


def double_sha256(data: str) -> str:
    """Apply SHA-256 twice and return the 32-byte digest."""
    return f"unhex(sha2(unhex(sha2({data}, 256)), 256))"


def hash_hex_to_bytes(hash_hex: str) -> str:
    """Decode a hash from its byte-reversed display form; null unless it is 64 hex digits."""
    return rf"IF({hash_hex} RLIKE r'^[0-9a-fA-F]{{64}}\z', {_reverse_bytes(f'unhex({hash_hex})')}, NULL)"


def hash_bytes_to_hex(hash_bytes: str) -> str:
    """Encode a hash in its display form: byte-reversed, lowercase hex."""
    return f"lower(hex({_reverse_bytes(hash_bytes)}))"


def pack_id(text: str) -> str:
    """Losslessly encode a string as binary; only a lowercase hex hash encodes to 32 bytes.

    The shuffle codec barely compresses hex digits, so this halves the shuffle size of hash keys.
    """
    return rf"""CASE WHEN {text} RLIKE r'^[0-9a-f]{{64}}\z' THEN unhex({text})
        WHEN octet_length({text}) < 32 THEN CAST({text} AS BINARY)
        ELSE concat(X'00', CAST({text} AS BINARY)) END"""


def unpack_id(packed_id: str) -> str:
    """Decode the output of ``pack_id`` back to the original string."""
    return f"""CASE WHEN length({packed_id}) = 32 THEN lower(hex({packed_id}))
        ELSE CAST(substring({packed_id}, IF(length({packed_id}) < 32, 1, 2)) AS STRING) END"""


def _reverse_bytes(data: str) -> str:
    # ``reverse`` operates on characters, and ISO-8859-1 maps each byte to exactly one character.
    return f"encode(reverse(decode({data}, 'ISO-8859-1')), 'ISO-8859-1')"
