"""Mix sources to target weights using exact word budgets.

Each document gets a pseudorandom hash key. A source is sampled in key order until its budget is
exhausted: zero or more full epochs, then a partial epoch up to a cutoff. The cutoff is computed
from prefix sums over key ranges, so no task holds an entire source. The mix plan has one row per
source, and applying it shuffles no text unless there are too many sources to broadcast.

A document's size is its word count, splitting on ASCII whitespace. Null and blank texts have size 0
and are never sampled. A null source is treated as a regular source. Rows with the same ID and text
(including nulls) share a key and get the same allocation: if the cutoff falls on that key, the
remaining words are split evenly among them, rounded down.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.operators.groups import SkewAwareGroups, skew_aware_join
from viewledger.operators.sequences import with_position
from viewledger.sizes import fits_broadcast
from viewledger.sources.files import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_ROWS_PER_RANGE = 500_000
_MIN_RANGES = 1024


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up each source in `weights`, defaulting to 0."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    weight_exprs = [
        F.when(F.col("source").eqNullSafe(name), float(weights[name]))
        for name in weights
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*weight_exprs, F.lit(0.0))
    )


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    if not cycle or min(cycle) < 0:
        raise ValueError("the cycle needs weights, and they cannot be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
        weight = F.get(F.lit([float(value) for value in cycle]), cycle_index)
        return materialize(
            _numbered(sources).withColumn("weight", weight).drop("position")
        )

    return assign_weights


def allocate_word_budget(
    documents: DataFrame,
    weight_fn: WeightFunction,
    total: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each row contributes to the mix, including repeats.

    The `total` word budget is split across sources and defaults to the corpus word count. Each
    source's target is capped at `max_epochs` times its size, and the excess is redistributed to the
    other sources by weight. A source contributes its target rounded to the nearest word.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` and `source`, one row per input row.
    """
    sized_df = materialize(documents.select("doc_id", *_sampling_columns(seed)))
    joined_df = skew_aware_join(
        sized_df,
        _build_mix_plan(sized_df, weight_fn, total, max_epochs),
        ["source_key"],
        stored=True,
    )
    allocated_words = F.col("epochs") * F.col("size") + _words_in_last_epoch()
    return joined_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        allocated_words.alias("taken"),
        "source",
    )


def mix_documents(
    documents: DataFrame,
    weight_fn: WeightFunction,
    total: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix defined by `allocate_word_budget`, emitting a row each time it is sampled.

    The copy that exhausts a source's budget has its `text` truncated after the last allocated word.
    """
    plan = _build_mix_plan(
        materialize(documents.select(*_sampling_columns(seed))),
        weight_fn,
        total,
        max_epochs,
    )
    sized_df = documents.select(F.struct("*").alias("row"), *_sampling_columns(seed))
    joined_df = skew_aware_join(sized_df, plan, ["source_key"], stored=True)
    full_copy_sizes = F.array_repeat("size", F.col("epochs").cast("int"))
    copy_sizes = F.array_remove(
        F.array_append(full_copy_sizes, _words_in_last_epoch()), 0
    )
    exploded_df = joined_df.select("row", "size", F.explode(copy_sizes).alias("words"))
    prefix_words = F.slice(
        F.split("row.text", r"(?<=\S)(?=\s)"), 1, F.col("words").cast("int")
    )
    truncated_text = F.when(
        F.col("words") < F.col("size"), F.array_join(prefix_words, "")
    )
    row = F.col("row").withField("text", truncated_text.otherwise(F.col("row.text")))
    return exploded_df.select(row.alias("row")).select("row.*")


def _numbered(sources: DataFrame) -> DataFrame:
    """Add each source's `position`, sorting in one partition if small enough to broadcast."""
    if fits_broadcast(sources):
        return sources.withColumn(
            "position", F.row_number().over(Window.orderBy("source_key"))
        )
    return with_position(
        sources, SkewAwareGroups(sources, []), ["source_key"], "position"
    )


def _sampling_columns(seed: int) -> list[Column]:
    source = F.col("source").cast("string")
    text = F.col("text").cast("string")
    word_count = F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))
    return [
        source.alias("source"),
        F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("source_key"),
        F.xxhash64(F.lit(seed), "doc_id", text).alias("key"),
        word_count.cast("bigint").alias("size"),
    ]


def _words_in_last_epoch() -> Column:
    size_before_cutoff = F.when(F.col("key") < F.col("cut_key"), F.col("size"))
    is_at_cutoff = F.col("key") == F.col("cut_key")
    return size_before_cutoff.when(
        is_at_cutoff, F.least("size", "cut_words")
    ).otherwise(0)


def _build_mix_plan(
    sized_df: DataFrame, weight_fn: WeightFunction, total: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's target, full epoch count and partial epoch cutoff (key and word)."""
    if max_epochs < 0 or (total or 0) < 0:
        raise ValueError("total and max_epochs cannot be negative")
    agg_exprs = F.sum("size").alias("source_size"), F.count("*").alias("rows")
    sources = materialize(sized_df.groupBy("source_key", "source").agg(*agg_exprs))
    corpus_size, max_source_rows = sources.agg(
        F.sum("source_size"), F.max("rows")
    ).first()
    total = (corpus_size or 0) if total is None else total
    targets = _with_targets(weight_fn(sources), total, max_epochs)
    budgets = targets.withColumn("budget", F.floor(F.col("target") + 0.5)).select(
        "source_key",
        "source_size",
        "target",
        F.expr("budget div greatest(source_size, 1)").alias("epochs"),
        F.expr("budget % greatest(source_size, 1)").alias("rest"),
    )
    range_bits = (
        max((max_source_rows or 0) // _ROWS_PER_RANGE, _MIN_RANGES) - 1
    ).bit_length()
    cutoffs = _find_cutoffs(sized_df, budgets.select("source_key", "rest"), range_bits)
    return materialize(budgets.drop("rest").join(cutoffs, "source_key", "left"))


def _with_targets(sources: DataFrame, total: int, max_epochs: int) -> DataFrame:
    """Allocate `total` by weight, redistributing the excess until no more sources hit their cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    allocation, prev_num_capped = F.lit(0.0), -1
    while True:
        is_capped = cap <= allocation
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(allocation, cap.cast("double")))
        allocation = weight * float(total - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _find_cutoffs(
    sized_df: DataFrame, remainders: DataFrame, range_bits: int
) -> DataFrame:
    """Find where each source's cumulative word count, in key order, reaches its `rest` budget.

    Keys are uniformly distributed, so their high bits split each source into balanced ranges
    without sampling. Prefix sums identify the range containing the cutoff, and only that range's
    rows are shuffled.
    """
    range_keys = ["source_key", "range"]
    ranged_df = sized_df.withColumn("range", F.shiftright("key", 64 - range_bits))
    word_count = F.sum("size").alias("words")

    def filter_to_cutoff(groups: DataFrame, order_col: str) -> DataFrame:
        """Keep the group containing each source's cutoff, with `rest` set to its remaining budget."""
        cumulative_words = F.sum("words").over(
            Window.partitionBy("source_key").orderBy(order_col)
        )
        remaining_df = groups.withColumn(
            "rest", F.col("rest") - cumulative_words + F.col("words")
        )
        return remaining_df.where(F.col("rest").between(1, F.col("words")))

    cutoff_ranges = filter_to_cutoff(
        ranged_df.groupBy(*range_keys).agg(word_count).join(remainders, "source_key"),
        "range",
    )
    candidates = skew_aware_join(
        ranged_df, materialize(cutoff_ranges.drop("words")), range_keys, stored=True
    )
    key_totals = candidates.groupBy("source_key", "rest", "key").agg(
        word_count, F.count("*").alias("copies")
    )
    cutoffs = filter_to_cutoff(key_totals, "key")
    return cutoffs.selectExpr(
        "source_key", "key AS cut_key", "rest div copies AS cut_words"
    )
