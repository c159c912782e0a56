"""Jobs that run each corpus operator with its production settings on the tables in a directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars) and, for jobs that
train a model, `labels.parquet` (doc_id, quality, toxic).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.fingerprints import with_fingerprints
from viewledger.llm.jaccard_join import link_near_duplicates
from viewledger.llm.licenses import with_licenses
from viewledger.llm.mixing import allocate_word_budget, cyclic_weights
from viewledger.llm.packing import SequencePacker
from viewledger.llm.quality_classifier import (
    train_quality_classifier,
    with_quality_scores,
)
from viewledger.llm.quality_rules import learn_quality_rules, with_quality_verdicts
from viewledger.llm.statistics import COUNTS, with_statistics
from viewledger.llm.token_counts import with_token_counts
from viewledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity,
    with_toxicity,
)
from viewledger.llm.tree_encoding import with_token_ids
from viewledger.llm.vocabulary import (
    Vocabulary,
    read_rank_file,
    read_tokenizer_json,
    get_tokenizer_path,
)
from viewledger.sizes import repartition_for_parsing
from viewledger.sources.files import materialize, new_scratch_path
from viewledger.sources.tables import read_as_delivered

SOURCE_WEIGHTS = (1, 2, 3)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_for_parsing(read_as_delivered(spark, tables_dir, "documents"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_as_delivered(spark, tables_dir, "labels")


def load_training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return read_rank_file(get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir))


def fit_toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a quarter for testing."""
    labels = (
        read_labels(spark, tables_dir)
        .where(~_is_toxicity_holdout())
        .select("doc_id", "toxic")
    )
    return train_toxicity(read_as_delivered(spark, tables_dir, "documents"), labels)


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's 128-byte fingerprint, to store and compare against later crawls."""
    return with_fingerprints(read_documents(spark, tables_dir)).select(
        "doc_id", "fingerprint"
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect the licenses in each document, with match positions and template coverage."""
    scanned = with_licenses(read_documents(spark, tables_dir))
    return scanned.select("doc_id", "license", "category", "coverage", "matches")


def packed_sequences(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as sequences of 2,048 token ids, then read back and return the output.

    `output_dir` defaults to a shared scratch directory that lasts as long as the application.
    """
    packer = SequencePacker(load_training_vocabulary(tokenizer_dir))
    output_dir = output_dir or new_scratch_path(spark, "packed")
    return packer.write(read_documents(spark, tables_dir), output_dir)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocate each document's word budget in a mix whose source weights cycle through 1, 2, 3."""
    return allocate_word_budget(
        read_documents(spark, tables_dir), cyclic_weights(SOURCE_WEIGHTS)
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans."""
    scored = with_toxicity(
        read_documents(spark, tables_dir), fit_toxicity_model(spark, tables_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", predicted, "spans"
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each document against the base and learned rules, and report rejection reasons."""
    documents = read_documents(spark, tables_dir)
    rules = learn_quality_rules(documents, read_labels(spark, tables_dir))
    evaluated = with_quality_verdicts(documents, rules)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def token_counts(
    spark: SparkSession,
    tables_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over a context length of `limit`."""
    vocabulary = read_tokenizer_json(
        get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    counted = with_token_counts(read_documents(spark, tables_dir), vocabulary)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counted.select("doc_id", "n_bytes", "n_tokens", over_limit)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels."""
    documents = read_documents(spark, tables_dir)
    statistics = materialize(with_statistics(documents).select("doc_id", *COUNTS))
    held_out = _assign_fold(3) == 1
    model = train_quality_classifier(
        statistics, read_labels(spark, tables_dir).where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = with_quality_scores(statistics, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "ridge_score"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and its number of direct matches."""
    return link_near_duplicates(read_documents(spark, tables_dir))


def encoding_digests(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute checksums of each document's token ids and decoded bytes."""
    vocabulary = load_training_vocabulary(tokenizer_dir)
    return with_token_ids(
        read_documents(spark, tables_dir), vocabulary, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _is_toxicity_holdout() -> Column:
    return _assign_fold(4) == 2
