"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output, and the table directory, from
which the filters read their labelled training data. All stages except the last preserve the
input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm import jobs
from viewledger.llm.jaccard_join import drop_near_duplicates
from viewledger.llm.mixing import cyclic_weights, mix_documents
from viewledger.llm.quality_rules import drop_low_quality, learn_quality_rules
from viewledger.llm.toxicity import drop_toxic
from viewledger.llm.tree_encoding import with_token_ids
from viewledger.sources.files import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base or learned rules, including null and empty texts."""
    rules = learn_quality_rules(
        jobs.read_documents(spark, sf_dir), jobs.read_labels(spark, sf_dir)
    )
    return drop_low_quality(docs, rules)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely toxic. Null and empty texts are kept."""
    return drop_toxic(docs, jobs.fit_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates, choosing the smallest ID.

    Rows with a null ID are kept, as are null and blank texts, which never count as duplicates.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count.

    Repeated documents keep their ID, and texts with no words are dropped. The last document of
    a source may be truncated, so `n_chars` is recomputed.
    """
    mixed_df = mix_documents(docs, cyclic_weights(jobs.SOURCE_WEIGHTS))
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `n_tokens` and `token_ids`. Null and empty texts produce no tokens.

    `lossless` is true if the IDs decode to the original bytes, which holds for all valid UTF-8.
    """
    encoded_df = with_token_ids(docs, jobs.load_training_vocabulary(), decode=True)
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return encoded_df.withColumn("lossless", F.col("decoded") == text_bytes).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet on shared storage."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
