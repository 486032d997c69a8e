"""Normalization and tokenization of raw comments, shared by training and all scoring paths."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from talante.functions.vectors import once

# Letters allowed in tokens, as the body of a regex character class.
SPANISH_LETTERS = "a-záéíóúñü"

# Unicode White_Space plus the separators U+001C to U+001F. Java's `\s` covers only ASCII.
WHITESPACE = (
    r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Matches `http` and everything after it up to the next whitespace.
URL_PATTERN = f"http[^{WHITESPACE}]+"


def lowercase(text: Column) -> Column:
    """Convert text to lowercase (Unicode-aware). Null becomes an empty string."""
    return F.lower(F.coalesce(text, F.lit("")))


def strip_links(lowercase_text: Column) -> Column:
    """Replace each URL with a space, even in the middle of a word."""
    return F.regexp_replace(lowercase_text, URL_PATTERN, " ")


def keep_letters(lowercase_text: Column, letters: str = SPANISH_LETTERS) -> Column:
    """Replace each character that is neither a letter nor whitespace with a space."""
    return F.regexp_replace(lowercase_text, f"[^{letters}{WHITESPACE}]", " ")


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"[{WHITESPACE}]+", " "))


def clean(text: Column, letters: str = SPANISH_LETTERS) -> Column:
    """Normalize raw text to lowercase words separated by single spaces, with URLs removed."""
    return F.trim(F.regexp_replace(strip_links(lowercase(text)), f"[^{letters}]+", " "))


def tokens(text: Column, letters: str = SPANISH_LETTERS) -> Column:
    """Return the tokens of `clean(text)` as a non-null array with no empty strings."""
    return F.regexp_extract_all(strip_links(lowercase(text)), F.lit(f"[{letters}]+"), 0)


def without(words: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    if not stop_words:
        return words
    return F.filter(words, lambda word: ~word.isin(sorted(stop_words)))


def tally(words: Column) -> Column:
    """Return the term frequencies of a token array as structs of `term` and `occurrences`.

    Run-length encoding the sorted array keeps this O(n log n) for very long texts.
    """

    def find_run_ends(sorted_words: Column) -> Column:
        run_ends = F.transform(
            sorted_words,
            lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i + 1),
        )
        return F.array_compact(run_ends)

    def encode_runs(sorted_words: Column, run_ends: Column) -> Column:
        return F.transform(
            run_ends,
            lambda end, i: F.struct(
                sorted_words[end - 1].alias("term"),
                (end - F.coalesce(F.get(run_ends, i - 1), F.lit(0))).alias(
                    "occurrences"
                ),
            ),
        )

    return once(
        F.sort_array(words),
        lambda sorted_words: once(
            find_run_ends(sorted_words),
            lambda run_ends: encode_runs(sorted_words, run_ends),
        ),
    )
