"""Read block fetches from JSON Lines files, and read and write tables as CSV."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from chainframe.schema import FEED_SCHEMAS

UNREADABLE_LINE_ERROR = "unreadable line in a fetch file"

# RFC 4180 quoting. Null is written as an empty field and the empty string as a pair of quotes.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Fields may contain newlines, so files are not splittable and must be small enough for one task.
_CSV_ROWS_PER_FILE = 1_000_000


def read_fetch_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``block_fetches`` rows from JSON Lines files.

    A malformed line is returned as a failed fetch with the raw line as its body,
    so it is quarantined rather than silently dropped.
    """
    schema = f"{FEED_SCHEMAS['block_fetches']}, _corrupt_record string"
    # The body is a single JSON string, and a full block can exceed the parser's default limit.
    options = f"map('maxStringLen', '{2**31 - 1}', 'columnNameOfCorruptRecord', '_corrupt_record')"
    lines_df = spark.read.text(path).selectExpr(
        "value AS line", f"inline(array(from_json(value, '{schema}', {options})))"
    )
    is_valid = "_corrupt_record IS NULL AND fetch_id IS NOT NULL AND height IS NOT NULL"
    return lines_df.filter("trim(line) <> ''").selectExpr(
        "fetch_id",
        "fetched_at",
        "height",
        f"IF({is_valid}, body, line) AS body",
        f"IF({is_valid}, error, '{UNREADABLE_LINE_ERROR}') AS error",
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a directory that must not already exist."""
    df.write.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_csv``, failing on a mismatched header or malformed row."""
    # Spark's default nullValue is the empty string, which would also turn a quoted "" into null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(
        path,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=null_sentinel,
    )
