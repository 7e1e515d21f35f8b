"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA.append(pa.field("source", pa.string())),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "variant",
    "block",
    "count",
    "row",
    "key",
    "words",
    "node",
    "pool",
    "odd.name",
)


def table(rows, schema=DOCUMENT_SCHEMA):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema=DOCUMENT_SCHEMA):
    return spark.createDataFrame(table(rows, schema)).repartition(3)


def with_conflicting_columns(documents, *extra_names):
    """Add a constant 'mine' column for each internal column name and each of ``extra_names``."""
    return documents.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*INTERNAL_COLUMN_NAMES, *extra_names))
    )


def assert_conflicting_columns_preserved(df):
    assert len(set(df.columns)) == len(df.columns)
    distinct_rows = (
        df.selectExpr(*(f"`{name}`" for name in INTERNAL_COLUMN_NAMES))
        .distinct()
        .collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def make_random_text(seed, num_words, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text, seed, num_substitutions):
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_substitutions):
        words[position] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents():
    """Return edge-case document rows.

    Covers nulls, blanks, duplicate rows and IDs, non-ASCII and control characters, and very long
    texts and words.
    """
    shared_text = make_random_text("shared", 40)
    long_text = make_random_text("long", 30_000)
    unicode_text = "École ÉCOLE Straße İstanbul K 漢字 🙂 a b \x00 \x1c\x85 " * 3
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, None),
        (5, "one"),
        (6, "ONE"),
        (7, "two words"),
        (8, " two\twords\n"),
        (10, shared_text),
        (10, shared_text),
        (10, make_random_text("other", 30) + "\n" + shared_text),
        (11, shared_text.upper()),
        (12, f"\t{shared_text}\r\n{shared_text}\n"),
        (None, shared_text),
        (None, make_random_text("nameless", 25)),
        (None, None),
        (-(2**63), unicode_text),
        (2**63 - 1, unicode_text),
        (13, unicode_text.lower()),
        (14, unicode_text),
        (20, long_text),
        (21, mutate_text(long_text, 1, 30)),
        (22, "z" * 100_000 + "a"),
        (23, "z" * 100_000 + "b"),
        (24, "echo " * 2_000),
        (25, "echo " * 20),
    ]


def write_folder(folder, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(table(tables.get(name, []), schema), folder / f"{name}.parquet")
    return str(folder)
