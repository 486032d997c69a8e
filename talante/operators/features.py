"""Feature extraction from raw text to hashed term frequencies."""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF, NGram
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talante.cluster import materialize
from talante.functions import text, vectors
from talante.functions.stop_words import spanish_stop_words

DEFAULT_WIDTH = 2048

_MAX_CONSTANT_BYTES = 4 * 2**20
# Spark map lookups are linear scans, so the vocabulary is sharded across many small maps.
_NUM_MAPS = 4096


@dataclass(frozen=True)
class Featurizer:
    """Extracts features from the `text` column, row by row, for batch and streaming DataFrames.

    Attributes:
        stop_words: words to drop, case-insensitive.
        width: number of hash buckets. Bounds the model size regardless of vocabulary size.
        letters: valid token characters, as the contents of a regex character class.
        word_pairs: whether to also count bigrams, including stop words, so that a model can
            distinguish "no bueno" from "bueno".
    """

    stop_words: Collection[str] = field(default_factory=spanish_stop_words, repr=False)
    width: int = DEFAULT_WIDTH
    letters: str = text.SPANISH_LETTERS
    word_pairs: bool = False

    def __post_init__(self):
        if self.width < 1:
            raise ValueError(f"width must be positive, not {self.width}")
        object.__setattr__(
            self, "stop_words", frozenset(map(str.lower, self.stop_words))
        )

    def tokens(self) -> Column:
        """Tokenize the `text` column, keeping stop words."""
        return text.tokens(F.col("text"), self.letters)

    def with_terms(self, rows: DataFrame, tokens: Column | None = None) -> DataFrame:
        """Add `terms`, the array of strings to count. Pass `tokens` if already computed."""
        rows = rows.withColumn("_words", self.tokens() if tokens is None else tokens)
        terms = self._single_words
        if self.word_pairs:
            rows = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(rows)
            terms = F.concat(terms, F.col("_pairs"))
        return rows.withColumn("terms", terms).drop("_words", "_pairs")

    def with_tf(self, rows: DataFrame) -> DataFrame:
        """Add `tf`, the sparse vector of term counts per bucket."""
        return self.hash_terms(self.with_terms(rows)).drop("terms")

    def hash_terms(
        self, rows: DataFrame, terms: str = "terms", into: str = "tf"
    ) -> DataFrame:
        """Add the hashed term frequency vector of an array column.

        The bucket is MurmurHash3 (x86, 32 bits, seed 42) of the UTF-8 bytes, modulo the width.
        Spark SQL's `hash` is not equivalent: it handles a term's trailing bytes differently.
        """
        return HashingTF(
            numFeatures=self.width, inputCol=terms, outputCol=into
        ).transform(rows)

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        """Add the hash `bucket` of each row's `term`; null for a null term."""
        wrapped_df = rows.withColumn("_term", F.array(F.coalesce("term", F.lit(""))))
        bucket = F.when(F.col("term").isNotNull(), vectors.buckets(F.col("_tf"))[0])
        hashed_df = self.hash_terms(wrapped_df, "_term", "_tf")
        return hashed_df.withColumn("bucket", bucket).drop("_term", "_tf")

    def bucket_lookup(self, rows: DataFrame) -> Callable[[Column], Column] | None:
        """Build a bucket lookup for each `term` in `rows`, for use in array expressions.

        Matches `with_bucket`. Returns None if the vocabulary is too large to embed in the plan.
        """
        vocab_df = materialize(
            self.with_bucket(rows.select("term").dropna().distinct())
        )
        size_bytes = (
            vocab_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
            or 0
        )
        if size_bytes > _MAX_CONSTANT_BYTES:
            return None

        def shard_id(term: Column) -> Column:
            return F.pmod(F.hash(term), F.lit(_NUM_MAPS))

        shards = [{} for _ in range(_NUM_MAPS)]
        for term, bucket, i in vocab_df.select(
            "term", "bucket", shard_id(F.col("term"))
        ).collect():
            shards[i][term] = bucket
        shards_literal = F.from_json(
            F.lit(json.dumps(shards)), "array<map<string, int>>"
        )
        unknown_term_error = F.raise_error(
            "the terms changed after their buckets were looked up"
        )
        return lambda term: F.when(
            term.isNotNull(),
            F.coalesce(shards_literal[shard_id(term)][term], unknown_term_error),
        )

    @cached_property
    def _single_words(self) -> Column:
        # Cached because building the expression takes one JVM call per stop word.
        return text.without(F.col("_words"), self.stop_words)


def scale_vector(
    features: DataFrame, factors: np.ndarray, vector: str, into: str
) -> DataFrame:
    """Add column `into` as the element-wise product of the `vector` column and `factors`."""
    product = ElementwiseProduct(
        scalingVec=Vectors.dense(factors), inputCol=vector, outputCol=into
    )
    return product.transform(features)


def explode_buckets(features: DataFrame, *keep: str) -> DataFrame:
    """Explode the non-zero `tf` entries into `bucket` and `amount`, retaining `keep` columns."""
    return features.select(*keep, F.inline(vectors.entries(F.col("tf"))))


def explode_terms(rows: DataFrame, terms: Column, *keep: str) -> DataFrame:
    """Explode an array of terms into one row per `term`, retaining the `keep` columns.

    A plain `explode` makes Spark add a filter on the array's size, which tokenizes each text twice.
    """
    exploded_df = rows.select(*keep, F.explode_outer(terms).alias("term"))
    return exploded_df.filter(F.col("term").isNotNull())
