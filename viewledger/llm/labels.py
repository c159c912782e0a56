"""Prepare labelled documents for training."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.sources.files import materialize


def get_binary_labels(labels: DataFrame, column: str, *extra_columns: str) -> DataFrame:
    """Return one `doc_id` and `label` per document, from the rows where `column` is 0 or 1.

    Rows with a null id or label are ignored. Conflicting labels resolve to 1.
    """
    label = F.col(column).cast("int")
    valid_labels = labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
    extra_aggregations = [F.max(name).alias(name) for name in extra_columns]
    return valid_labels.groupBy("doc_id").agg(
        F.max(label).alias("label"), *extra_aggregations
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Sample at most `limits[label]` documents per label, adding `text` and `draw`.

    `labels` is the output of `get_binary_labels`. The rows with the lowest `draw`, a hash of the id
    between 0 and 1, are selected, so the sample does not depend on partitioning. Texts are shuffled
    only if a labelled id has multiple rows, in which case the text that sorts last is used.
    """
    matched = labels.join(
        documents.groupBy("doc_id").agg(F.count("*").alias("rows")), "doc_id"
    )
    candidates = materialize(
        matched.withColumn("draw", F.xxhash64("doc_id") / 2.0**64 + 0.5)
    )
    count_exprs = [F.count_if(F.col("label") == label) for label in range(len(limits))]
    num_duplicate_ids, *label_counts = candidates.agg(
        F.count_if(F.col("rows") > 1), *count_exprs
    ).first()

    def sample_label(label: int, limit: int) -> DataFrame:
        # Pre-filter to keep the row count of the final sort close to the limit.
        fraction = (2 * limit + 100) / max(label_counts[label], 1)
        prefiltered = candidates.where(
            (F.col("label") == label) & (F.col("draw") <= fraction)
        )
        return prefiltered.drop("rows").orderBy("draw", "doc_id").limit(limit)

    sampled = reduce(
        DataFrame.unionByName,
        [sample_label(*label_limit) for label_limit in enumerate(limits)],
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return (
        texts.groupBy(*sampled.columns).agg(F.max("text").alias("text"))
        if num_duplicate_ids
        else texts
    )
