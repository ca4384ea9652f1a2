"""Queries that run each corpus operator on a full table from a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    when,
)

from tillbook.llm import bpe
from tillbook.llm.corpus import read_table, text_or_empty
from tillbook.llm.jaccard_join import SimilarityConfig, jaccard_components
from tillbook.llm.katz import score_texts, train_katz
from tillbook.llm.licences import scan_licences
from tillbook.llm.mixing import MixtureConfig, fit_mixture
from tillbook.llm.packing import PackingConfig, split_into_pieces, assign_to_sequences
from tillbook.llm.quality import evaluate_quality
from tillbook.llm.resampling import ResamplingConfig, importance_ranks
from tillbook.llm.substring_dedup import with_kept_bytes
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.top_k import quantize_embeddings, top_k
from tillbook.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tillbook.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tillbook.operators.lookup import salted_left_join

TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

LOW_QUALITY = "low_quality"
TRAINING_MIX = MixtureConfig(
    {"en": 0.5, "de": 0.18, "fr": 0.17, "es": 0.15, LOW_QUALITY: 0.0}
)


def domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled document's ``domain``: ``LOW_QUALITY`` if labelled as such, otherwise its language."""
    quality_df = (
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()
    )
    labelled_df = docs.select("doc_id", "lang").distinct().join(quality_df, "doc_id")
    domain = when(col("quality") == 0, LOW_QUALITY).otherwise(col("lang"))
    return labelled_df.select("doc_id", domain.alias("domain"))


def _text_byte_length() -> Column:
    return octet_length(text_or_empty()).cast("long").alias("n_bytes")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(width=3, threshold=0.9),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz trigram model, holding out 20% from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(1)
    model = train_katz(docs.filter(~is_held_out))
    train_tokens = lit(model.statistics.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(
        docs, Vocabulary(resolve_tokenizer_path(TOKENIZER))
    ).select(
        "doc_id",
        expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        Vocabulary(resolve_tokenizer_path(TOKENIZER)),
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", _text_byte_length(), "n_tokens", over_limit)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its path template.

    A page whose path ends in the id of a labelled document inherits that document's label. It is
    marked ``bad`` if the document is toxic or low quality.
    """
    trailing_id = regexp_extract("url", r"^[^?#]*/(\d+)(?:/|\.html?)?(?:[?#]|$)", 1)
    pages_df = read_table(spark, data_dir, "pages").select(
        "page_id", "url", trailing_id.try_cast("long").alias("doc_id")
    )
    is_bad = bool_or((col("quality") == 0) | (col("toxic") == 1))
    labels_df = (
        read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad.alias("bad"))
    )
    return filter_urls(salted_left_join(pages_df, labels_df, ["doc_id"]), URL_RULES)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ``TRAINING_MIX`` and return each document's domain membership, sampling rate, copies and fit diagnostics."""
    docs = read_table(spark, data_dir, "documents")
    rates_df, report = fit_mixture(
        docs, domain_labels(docs, read_table(spark, data_dir, "labels")), TRAINING_MIX
    )
    report_cols = lit(report.largest_miss).alias("largest_miss"), lit(
        report.converged
    ).alias("converged")
    return rates_df.select(
        "doc_id", "source", "n_tokens", "membership", "rate", "copies", *report_cols
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by integer inner product, excluding itself."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails the base checks, and whether it passes all rules."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), report=metric_names
    )
    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining bytes."""
    return with_kept_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        _text_byte_length(),
        (_text_byte_length() - octet_length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences each document consists of or includes, and their most restrictive terms."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by unigram similarity to the benchmark, and sample 10% by importance resampling."""
    docs = read_table(spark, data_dir, "documents")
    target_df = read_table(spark, data_dir, "benchmark")
    ranked_df = importance_ranks(
        docs, target_df, ResamplingConfig(share=0.1, min_words=20, width=1, seed=2024)
    )
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each piece's position and a checksum of its token ids."""
    config = PackingConfig(CONTEXT_TOKENS, end_id=0)
    vocabulary = Vocabulary(resolve_tokenizer_path(PACKING_TOKENIZER))
    pieces_df = split_into_pieces(
        read_table(spark, data_dir, "documents"), vocabulary, config
    )
    return assign_to_sequences(
        pieces_df.withColumn("ids_crc32", crc32("packed_ids")).drop("packed_ids"),
        config,
    )
