"""Small test corpora and helpers for inspecting results and query plans."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# The operators' internal column names, one that differs only in case, and one that needs quoting.
CONFLICTING_COLUMNS = (
    *"document position place partition ends run salt draw plan copy source_id size key spans prediction".split(),
    "Words",
    "odd.name",
)


def make_random_text(seed, num_words=60, alphabet="abcdefghijklmnop"):
    """Generate a text of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate texts, IDs and rows."""
    return [
        (1, make_random_text(1), "aa", "web"),
        (1, make_random_text(1), "aa", "web"),
        (1, make_random_text(2), "aa", "web"),
        (2, make_random_text(1), None, None),
        (None, make_random_text(3), "aa", "books"),
        (None, None, None, None),
        (3, None, "aa", "web"),
        (4, "", "aa", ""),
        (5, " \t\n", "aa", "web"),
        (6, make_random_text(4, 70_000), "aa", "books"),
        (7, "x" * 100_000, "aa", "Éire"),
        (-8, "İstanbul ÉCOLE 😀\x00 a\u00a0b\x1cc", "bb", "web"),
    ]


def make_document_table(rows):
    """Build an Arrow table from tuples of ID, text and optionally language and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows_with_length],
        DOCUMENT_SCHEMA,
    )


def documents(spark, rows):
    return spark.createDataFrame(make_document_table(rows))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def write_documents(folder, rows):
    pq.write_table(make_document_table(rows), folder / "documents.parquet")
    return str(folder)


def read_sample_rows(sample_dir):
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=DOCUMENT_SCHEMA.names[:4]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def to_multiset(rows):
    return Counter(map(tuple, rows))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def has_python_operator(df):
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
