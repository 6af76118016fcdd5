"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
import re
import string
from collections import Counter

import duckdb

from tests.helpers import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Extra columns whose names collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "version",
    "doc",
    "kept",
    "copies",
    "cuts",
    "spans",
    "lines",
    "size",
    "copy",
    "a.b",
)


def run_duckdb_query(query, data_dir, *tables):
    """Run a query in DuckDB and return the result as a multiset of tuples."""
    connection = duckdb.connect()
    for table in tables:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return Counter(connection.execute(query).fetchall())


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width=5):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def connected_components(sets):
    """Link sets with Jaccard similarity >= 0.75; label each with its component's lowest index."""
    roots = list(range(len(sets)))
    for j, right in enumerate(sets):
        for i, left in enumerate(sets[:j]):
            if roots[i] != roots[j] and left and not left.isdisjoint(right):
                if 4 * len(left & right) >= 3 * len(left | right):
                    new_root, old_root = sorted((roots[i], roots[j]))
                    roots = [new_root if root == old_root else root for root in roots]
    return roots


class TextGenerator:
    """Generates random words so that texts overlap only where a test intends them to."""

    def __init__(self, seed=0):
        self.draws = random.Random(seed)

    def words(self, count):
        letters = "abcdefghijklmnopqrstuvwxyzéßñ"
        lengths = [self.draws.randint(3, 19) for _ in range(count)]
        return ["".join(self.draws.choices(letters, k=length)) for length in lengths]

    def text(self, count):
        return " ".join(self.words(count)) + "."

    def edited(self, text, n_edits):
        words = text.split(" ")
        for index in self.draws.sample(range(len(words)), n_edits):
            words[index] = self.words(1)[0]
        return " ".join(words)


def make_documents_df(spark, rows, n_partitions=3):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CLASHING_COLUMNS``."""
    extra_ddl = ", ".join(f"`{name}` string" for name in CLASHING_COLUMNS)
    rows = [
        (
            doc_id,
            text,
            *(source or ["web"]),
            None if text is None else len(text),
            *CLASHING_COLUMNS,
        )
        for doc_id, text, *source in rows
    ]
    schema = f"doc_id long, text string, source string, n_chars long, {extra_ddl}"
    return make_df(spark, rows, schema).repartition(n_partitions)


def texts_by_id(docs_df):
    """Return sorted ``(doc_id, text)`` pairs from a :func:`make_documents_df` DataFrame.

    Also assert that ``CLASHING_COLUMNS`` are unchanged and ``n_chars`` matches the text.
    """
    rows = docs_df.collect()
    for row in rows:
        assert tuple(row[name] for name in CLASHING_COLUMNS) == CLASHING_COLUMNS
        assert row.n_chars == (None if row.text is None else len(row.text))
    return sorted(((row.doc_id, row.text) for row in rows), key=repr)
