"""Predefined queries that run each operator with its defaults on a table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import create_small_df, spread
from talante.llm import (
    decontamination,
    language,
    minhash,
    packing,
    simhash,
    tokens,
    toxicity,
    urls,
)
from talante.llm.ngrams import model as kneser_ney
from talante.llm.pii.candidates import RULE_BASED_KINDS, SCORED_KINDS
from talante.llm.pii.detector import default_detector
from talante.sources.tables import TableCatalog

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.7
URL_RULES = [
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
]


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return minhash.near_duplicates(read(spark, data_dir, "documents"))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the rule-based spans."""
    annotated = default_detector(spark).with_spans(read(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            kind_order = F.array_position(
                F.lit([*RULE_BASED_KINDS, *SCORED_KINDS]), span.kind
            )
            name = F.concat_ws(":", span.kind, span.start, span.end).alias("name")
            return F.struct(kind_order, span.start, name)

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["name"], ","
        )

    return annotated.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ],
        F.sha2(format_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return their positions and checksums."""
    return packing.pack(
        checksummed_pieces(_read_documents(spark, data_dir)).drop("token_ids")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    rules = create_small_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    verdicts = urls.apply_rules(read(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest `doc_id` in its component."""
    components = simhash.near_duplicates(_read_documents(spark, data_dir))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    model = language.fit(read(spark, data_dir, "documents").filter(~_is_held_out(3, 1)))
    return model.identify(_read_documents(spark, data_dir)).select(
        "doc_id",
        _is_held_out(3, 1).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    labels = read(spark, data_dir, "labels").filter(~_is_held_out(3, 1))
    model = toxicity.fit(read(spark, data_dir, "documents"), labels)
    return model.score(_read_documents(spark, data_dir)).select(
        "doc_id",
        _is_held_out(3, 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the documents."""
    docs = _read_documents(spark, data_dir)
    model = kneser_ney.fit(docs.filter(~_is_held_out(7, 2)))
    return model.score(docs).select(
        "doc_id",
        _is_held_out(7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.with_benchmark_matches(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks and add a CRC-32 of each chunk's token ids.

    `tokenizer_dir` defaults to `$TOKENIZER_DIR`.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = tokens.token_pieces(
        docs, path, END_OF_DOCUMENT, packing.CAPACITY, by_word=True
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "token_ids"
    )


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` using its stored schema."""
    return spark.read.parquet(TableCatalog(spark, data_dir).path(table_name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(True)
    )
