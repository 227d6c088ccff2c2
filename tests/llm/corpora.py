"""Synthetic corpora and simple reference implementations for testing the corpus operators."""

import random
import re
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def generate_text(
    seed,
    n_words,
    syllables=(
        "ka",
        "lo",
        "mi",
        "ten",
        "ru",
        "sa",
        "vor",
        "ne",
        "di",
        "gu",
        "pel",
        "ö",
    ),
):
    """Generate text of ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(text, seed, n_edits=1):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**5)}"
    return " ".join(words)


def make_edge_case_rows(long_text_words=40_000):
    """Build rows with nulls in each column, empty, wordless and very long texts, a duplicate row and a reused ID."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, None),
        (9003, " \t\n", "en", "web"),
        (9004, "?! … 42", "en", None),
        (9005, generate_text("long", long_text_words), None, "web"),
        (None, generate_text("no id", 60), "en", "web"),
        (None, generate_text("no id either", 60), "en", None),
        (9006, generate_text("twice", 60), "en", "web"),
        (9006, generate_text("twice", 60), "en", "web"),
        (9007, generate_text("one id", 60), "en", "web"),
        (9007, generate_text("two texts", 60), "en", "web"),
        (-(2**63), "ÉCOLE 東京 😀 \x00 end", "fr", "wéb"),
    ]


def corpus(spark, rows, *extra_columns, partitions=3):
    """Create a documents DataFrame from tuples, with ``extra_columns`` set to 'mine' to test column name collisions."""
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in extra_columns)
    )
    return docs.repartition(partitions)


def by_id(row):
    """Return a sort key that orders rows by ID, nulls first."""
    return row[0] is not None, row[0] or 0


def read_parquet_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(data_dir, statement):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
    return connection.sql(statement).fetchall()


def words_of(text):
    return _WORD_PATTERN.findall((text or "").encode().lower().decode())


def make_ngram_set(items, n):
    return (
        {tuple(items[start : start + n]) for start in range(max(len(items) - n + 1, 1))}
        if items
        else set()
    )


def find_similar_set_pairs(sets, threshold=0.8):
    """Return {(key, later key): Jaccard similarity} for all pairs in ``sets`` at or above the threshold."""
    pairs = {}
    for (left, a), (right, b) in combinations(sets.items(), 2):
        if a and b and min(len(a), len(b)) >= threshold * max(len(a), len(b)) - 1:
            intersection_size = len(a & b)
            if (
                jaccard := intersection_size / (len(a) + len(b) - intersection_size)
            ) >= threshold:
                pairs[left, right] = jaccard
    return pairs


def find_component_roots(nodes, edges):
    """Map each node to the root of its connected component, defined as the member listed first in ``nodes``."""
    neighbours, roots = defaultdict(list), {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for start in nodes:
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots
