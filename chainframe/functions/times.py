"""UTC date and time expressions that are independent of the session time zone."""

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def format_timestamp(timestamp: str) -> str:
    """Format a ``TIMESTAMP_NTZ`` as ``YYYY-MM-DD HH:MM:SS``, truncating fractional seconds."""
    return f"substring_index(CAST({timestamp} AS STRING), '.', 1)"


def microseconds_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``, both ``TIMESTAMP_NTZ``."""
    return f"((({end}) - ({start})) div INTERVAL '0.000001' SECOND)"


def format_epoch_seconds(epoch_seconds: str) -> str:
    """Format epoch seconds as ``YYYY-MM-DD HH:MM:SS``."""
    return f"CAST({_EPOCH} + INTERVAL '1' SECOND * ({epoch_seconds}) AS STRING)"


def hour_start(epoch_seconds: str) -> str:
    """Round epoch seconds down to the start of the hour."""
    return _floor_to(epoch_seconds, SECONDS_PER_HOUR)


def utc_day(epoch_seconds: str) -> str:
    """Convert epoch seconds to a UTC date."""
    days = f"{_floor_to(epoch_seconds, SECONDS_PER_DAY)} div {SECONDS_PER_DAY}"
    return f"date_from_unix_date(CAST({days} AS INT))"


def utc_week(epoch_seconds: str) -> str:
    """Convert epoch seconds to the date of the Monday that starts that UTC week."""
    return f"date_sub(next_day({utc_day(epoch_seconds)}, 'Monday'), 7)"


def _floor_to(number: str, step: int) -> str:
    return f"(({number}) - pmod({number}, {step}))"
