"""Small test corpora and shared pure-Python reference implementations."""

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import create_small_df

# Synthetic texts with no words, unusual whitespace or non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "one  TWO\tthree",
    "ÉTÉ été İ ΟΔΟΣ straße",
    "no\u00a0break\u2003spaces \x00 nul \x1c",
    "世界 🙂🙂 a\u0301 the end.",
    "123 456 !!!",
    "x" * 5000,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Create a two-partition DataFrame of `doc_id` and `text`. Ids default to the row index."""
    texts = list(texts)
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return create_small_df(spark, rows, "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.`name")})


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    """Collect the rows, sorted by `id_col`."""
    return sorted(df.collect(), key=lambda row: row[id_col])


def generate_text(rng: random.Random, size: int, vocab_size: int = 5000) -> str:
    """Generate `size` random words, skewed towards the start of the vocabulary."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(size))


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split a text into words, lowercasing only ASCII letters."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def make_shingles(text: str | None, size: int) -> list[str]:
    """Return all shingles of `size` words. A shorter, non-empty text yields a single shingle."""
    words = split_words(text)
    num_shingles = max(len(words) - size + 1, bool(words))
    return [" ".join(words[i : i + size]) for i in range(num_shingles)]


def reference_connected_components(items: Sequence, has_edge: Callable) -> list[int]:
    """Return the smallest index in each item's connected component by comparing all pairs."""
    components = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if components[i] != components[j] and has_edge(items[i], items[j]):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return components
