"""Training corpus pipeline: quality filtering, near-duplicate and substring dedup, mixing, tokenization.

Each stage consumes the full output of the previous one. All but the last return the columns of
``documents`` and pass any extra columns through. Null ids, languages and sources are preserved,
very long texts are processed without truncation, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tillbook.llm import bpe
from tillbook.llm.corpus import (
    ShuffleCleanupStaging,
    limit_arrow_batch_size,
    read_table,
    materialize_result,
)
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.mixing import mix_to_targets
from tillbook.llm.quality import drop_low_quality
from tillbook.llm.queries import TOKENIZER, TRAINING_MIX, domain_labels
from tillbook.llm.substring_dedup import remove_repeated_spans
from tillbook.llm.vocabulary import Vocabulary, resolve_tokenizer_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_family(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles).

    Exact duplicate rows also form a cluster.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring, recompute ``n_chars``, and drop blank documents."""
    limit_arrow_batch_size(spark)
    deduplicated_df = remove_repeated_spans(docs).withColumn(
        "n_chars", length("text").cast("long")
    )
    return deduplicated_df.filter(col("text").rlike(r"\S"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the per-domain token shares in ``TRAINING_MIX``.

    If no document is labelled, each is kept exactly once.
    """
    return mix_to_targets(
        docs, domain_labels(docs, read_table(spark, sf_dir, "labels")), TRAINING_MIX
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and ``n_tokens``. Null text produces no tokens."""
    limit_arrow_batch_size(spark)
    encoded_df = bpe.encode(docs, Vocabulary(resolve_tokenizer_path(TOKENIZER)))
    return encoded_df.withColumn("n_tokens", size("ids").cast("long")).drop("text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_family),
    ("repeated_passages", cut_repeated_passages),
    ("domain_mixing", mix_domains),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with ShuffleCleanupStaging(spark) as staging:
        for stage in cleaning_stages:
            docs = staging.write(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
