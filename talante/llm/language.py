"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text, indexed by a suffix automaton. A document is greedily parsed
into the longest phrases that occur in the reference. Each phrase costs the bits needed to encode a
reference offset or a literal byte, which makes references of different sizes comparable. The
language with the lowest total cost is predicted.
"""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talante.cluster import collect_small
from talante.llm.mapped import ArrayFolder
from talante.llm.words import ALPHABETIC, Words, concat_ranges
from talante.llm.workers import apply_kernel
from talante.operators.ranking import top_n_per_group

UNDETERMINED = "und"
SAMPLE_ROWS = 500
REFERENCE_BYTES = 65_536
MAX_LANGUAGES = 1_000
# Long texts are split into chunks that are parsed in lockstep. Phrases never span two chunks.
CHUNK_BYTES = 1024

_PASSAGE_BYTES = 256
_LITERALS = 256
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with one automaton file per language, in alphabetical order."""

    languages: list[str]
    files: list[str]
    folder: ArrayFolder

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its probability `score` and its cross-entropy `bits_per_byte`.

        Only `text` is used. Scores are normalized over the languages and a raw-byte baseline, so an
        unknown script scores near 0. Ties go to the first language. A text that is null or has no
        letters gets `und` with score 0, as does every text if the model has no languages.
        """
        schema = "lang_pred string, score double, bits_per_byte double"
        return apply_kernel(docs, self._identify, schema)

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows, unchanged, that score at least `min_score` for a known language.

        A model with no languages cannot score texts, so it keeps every text that contains a letter.
        """
        if not self.languages:
            return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
        scored = self.identify(docs.select(F.struct("*").alias("row"), "text"))
        is_identified = (F.col("lang_pred") != UNDETERMINED) & (
            F.col("score") >= min_score
        )
        return scored.filter(is_identified).select("row.*")

    def _identify(self, texts: pa.Array) -> list:
        if not self.languages:
            nulls = pa.nulls(len(texts), pa.float64())
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts)), nulls]
        data, offsets = _normalize_to_bytes(texts)
        automata = [self.folder.read(file_name) for file_name in self.files]
        bits_per_phrase = [
            math.log2(automaton["size"][0] + _LITERALS) for automaton in automata
        ]
        bits = (
            count_phrases(data, offsets, automata) * np.array(bits_per_phrase)[:, None]
        )
        sizes = np.diff(offsets)
        min_bits = bits.min(axis=0)
        candidate_bits = np.vstack([bits, sizes * math.log2(_LITERALS)])
        score = np.exp2(-min_bits - np.logaddexp2.reduce(-candidate_bits, axis=0))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        return [
            pc.if_else(
                has_letter, pc.take(self.languages, bits.argmin(axis=0)), UNDETERMINED
            ),
            pc.if_else(has_letter, np.minimum(score, 1.0), 0.0),
            pc.if_else(has_letter, min_bits / np.maximum(sizes, 1), None),
        ]


def fit(
    labelled: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    reference_bytes: int = REFERENCE_BYTES,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, skipping rows with a null language or no letters.

    Up to `sample_rows` distinct texts per language are sampled by hash. Distinct passages from
    anywhere in those texts form a reference of at most `reference_bytes`.
    """
    spark = labelled.sparkSession
    folder = ArrayFolder.create(spark, "languages")

    def write_automaton(rows: pa.Table) -> pa.Table:
        reference = _build_reference(rows["text"], reference_bytes)
        file_name = folder.write(build_suffix_automaton(reference))
        return pa.table({"lang": rows["lang"][:1], "file": [file_name]})

    sample = _sample_per_language(labelled, sample_rows)
    files = dict(
        sample.groupBy("lang")
        .applyInArrow(write_automaton, "lang string, file string")
        .collect()
    )
    folder.distribute(spark)
    return LanguageModel(sorted(files), [files[lang] for lang in sorted(files)], folder)


def build_suffix_automaton(reference: bytes) -> dict[str, np.ndarray]:
    """Build the suffix automaton of `reference` as a transition table for greedy parsing.

    `symbols` maps bytes to columns, and `moves[state + column]` is the next state. When a match
    cannot be extended, the transition starts a new phrase and is stored as a negative index, which
    addresses the same row and flags the phrase boundary. The last row, `start`, extends no match.
    """
    transitions = _build_transitions(reference)
    alphabet = sorted(set(reference))
    symbols = np.zeros(256, np.int32)
    symbols[alphabet] = np.arange(1, len(alphabet) + 1)
    height = len(transitions) + 1
    width = len(alphabet) + 1
    restarts = (
        np.array([height - 1, *[transitions[0][byte] for byte in alphabet]], np.int32)
        - height
    )
    table = np.tile(restarts, (height, 1))
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    source, byte, target = np.array(edges, np.int32).reshape(-1, 3).T
    table[source, symbols[byte]] = target
    return {
        "symbols": symbols,
        "moves": table.ravel() * width,
        "start": np.array([(height - 1) * width]),
        "size": np.array([len(reference)]),
    }


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, automata: list[dict]
) -> np.ndarray:
    """Count the phrases (longest matches and unknown bytes) per automaton and text."""
    chunk_counts = -(-np.diff(offsets) // CHUNK_BYTES)
    doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = (
        offsets[doc_idx]
        + concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * CHUNK_BYTES
    )
    sizes = np.minimum(offsets[doc_idx + 1] - starts, CHUNK_BYTES)
    # Sort by descending length so that the active chunks always form a prefix.
    order = np.argsort(-sizes)
    starts, doc_idx = starts[order], doc_idx[order]
    active_counts = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
    bytes_by_step = [
        data[starts[:count] + step] for step, count in enumerate(active_counts)
    ]

    totals = []
    for automaton in automata:
        transitions = automaton["moves"]
        symbols = automaton["symbols"]
        states = np.full(len(starts), automaton["start"][0], np.int32)
        phrase_counts = np.zeros(len(starts), np.int32)
        for step in bytes_by_step:
            states = transitions.take(states[: len(step)] + symbols.take(step))
            phrase_counts[: len(step)] += states < 0
        totals.append(np.bincount(doc_idx, phrase_counts, len(chunk_counts)))
    return np.array(totals)


def _normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and strip ASCII digits and symbols. Return the bytes and per-text offsets."""
    words = Words.of(pc.utf8_lower(texts), ALPHABETIC)
    return words.data, words.starts[words.bounds]


def _sample_per_language(labelled: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` distinct texts per language, oversampling first to avoid a full sort."""
    valid_df = labelled.select(
        "lang", "text", F.xxhash64("text").alias("ticket")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    counts = valid_df.groupBy("lang").agg(
        F.approx_count_distinct("ticket").alias("texts")
    )
    counts = collect_small(counts, "languages", MAX_LANGUAGES)
    with_counts = valid_df.join(
        F.broadcast(labelled.sparkSession.createDataFrame(counts)), "lang"
    )
    sample = with_counts.filter(F.pmod("ticket", "texts") < 2 * size)
    return top_n_per_group(sample.distinct(), ["lang"], [F.col("ticket")], size).select(
        "lang", "text"
    )


def _build_reference(texts: pa.ChunkedArray, max_bytes: int) -> bytes:
    data, offsets = _normalize_to_bytes(texts.combine_chunks())
    passages = {
        data[start : min(start + _PASSAGE_BYTES, text_end)].tobytes()
        for text_start, text_end in zip(offsets, offsets[1:])
        for start in range(text_start, text_end, _PASSAGE_BYTES)
    }
    return b"".join(sorted(passages, key=lambda p: hashlib.sha256(p).digest()))[
        :max_bytes
    ]


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction of Blumer et al. (1985)."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions
