"""Exact arithmetic on amounts: compute in integer satoshis and convert to floating point last."""

SATOSHIS_PER_BTC = 100_000_000
BTC_TYPE = "DECIMAL(16, 8)"


def to_satoshis(btc: str) -> str:
    """Convert BTC to integer satoshis, or null if out of range.

    Casts to decimal because a double would lose a satoshi on values such as 0.29.
    """
    return f"CAST(try_cast({btc} AS {BTC_TYPE}) * {SATOSHIS_PER_BTC} AS BIGINT)"


def to_btc(satoshis: str) -> str:
    """Convert satoshis to BTC as a double."""
    return f"(CAST({satoshis} AS DOUBLE) / {SATOSHIS_PER_BTC})"


def decimal_sum(satoshis: str) -> str:
    """Sum as a decimal, since totals such as the full ledger's volume overflow 64 bits."""
    return f"sum(CAST({satoshis} AS DECIMAL(20, 0)))"


def list_sum(numbers: str) -> str:
    """Sum an integer array, returning 0 for an empty or null array."""
    return f"coalesce(aggregate({numbers}, 0L, (total, number) -> total + number), 0)"


def divide_half_up(total: str, count: str) -> str:
    """Round ``total / count`` to the nearest integer, ties away from zero; null if count is 0."""
    magnitude = f"(2 * abs({total}) + ({count})) div nullif(2 * ({count}), 0)"
    return f"(IF(({total}) < 0, -1, 1) * ({magnitude}))"


def mean_btc(total: str, count: str) -> str:
    """Return the mean of satoshi amounts in BTC, rounded to 8 decimal places."""
    return to_btc(divide_half_up(total, count))


def percentage(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, rounded to 2 decimal places."""
    return f"({divide_half_up(f'10000 * ({part})', total)} / 100)"
