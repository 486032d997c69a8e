"""Test NumPy word tokenization and kernel execution in Spark."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from talante.llm.mapped import ArrayFolder
from talante.llm.words import ALPHANUMERIC, CACHED_ROWS, NON_SPACE, Words, hash_rows
from talante.llm.workers import iter_slices, apply_kernel
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
    split_words,
)

TEXTS = st.lists(
    st.none() | st.text("aB1 .\n\x00é世🙂", max_size=12), min_size=1, max_size=6
)
PIECES = st.sampled_from(["a", "A", "\x00", "é", "12345678", "abcdefgh", " "])


@given(TEXTS)
@settings(deadline=None)
def test_words_and_spans_match_reference_regex(texts):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = Words.of(pa.array(["left out", *texts], pa.string())[1:], ALPHANUMERIC)
    actual = [word[:-1].decode() for word in words.strings().to_pylist()]
    assert actual == [word for text in texts for word in split_words(text, pattern)]
    assert words.counts.tolist() == [len(split_words(text, pattern)) for text in texts]
    spans = zip(*words.spans(np.arange(len(actual)), np.arange(len(actual)) + 1))
    matches = [
        match for text in texts for match in re.finditer(pattern, (text or "").lower())
    ]
    assert list(spans) == [match.span() for match in matches]


@given(st.lists(PIECES, max_size=60))
@settings(deadline=None)
def test_words_map_one_to_one_to_keys(pieces):
    permuted = (
        "12345678abcdefgh12345678 1234567812345678abcdefgh abcdefgh1234567812345678"
    )
    words = Words.of(
        pa.array(["".join(pieces), None, permuted, "".join(pieces)]), NON_SPACE
    )
    strings = words.strings().to_pylist()
    keys = words.keys().tolist()
    assert (
        len(set(strings)) == len(set(keys)) == len(set(zip(strings, keys, strict=True)))
    )


def test_row_hash_is_independent_of_position():
    values = np.arange(2 * CACHED_ROWS + 5)
    idx = [0, CACHED_ROWS - 1, CACHED_ROWS, len(values) - 1]
    assert (
        hash_rows(values, values % 7)[idx] == hash_rows(values[idx], values[idx] % 7)
    ).all()


@given(TEXTS, st.integers(1, 20))
@settings(deadline=None)
def test_slices_cover_each_text_exactly_once(texts, max_bytes):
    batches = [
        texts[bounds] for bounds in iter_slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(batches, []) == texts
    assert all(
        len("".join(filter(None, batch[:-1])).encode()) < max_bytes for batch in batches
    )


def test_kernel_runs_once_and_overwrites_only_output_columns(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "size")
    result = apply_kernel(
        docs,
        lambda texts: [Words.of(texts, NON_SPACE).counts],
        "size int",
        max_bytes=16,
    )
    assert result.columns == ["doc_id", "text", "odd.`name", "size"]
    assert [row.size for row in collect_sorted_by_id(result)] == [
        len(split_words(text)) for text in EDGE_CASE_TEXTS
    ]
    assert get_physical_plan(result.filter("size > 1")).count(") ArrowEvalPython") == 1


def test_unmounted_array_folder_is_distributed_by_spark(spark, monkeypatch):
    folder = ArrayFolder.create(spark, "arrays")
    name = folder.write({"numbers": np.arange(3), "names": pa.array(["a", None])})
    monkeypatch.setattr(ArrayFolder, "mounted", False)
    folder.distribute(spark)
    arrays = folder.read(name)
    assert (arrays["numbers"].tolist(), arrays["names"].to_pylist()) == (
        [0, 1, 2],
        ["a", None],
    )
    assert not arrays["numbers"].flags.owndata
