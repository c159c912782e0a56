"""Backfill a live table from existing data."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.sources.files import Location, new_scratch_path
from viewledger.streaming.catalog import inbox_path, open_live_table


def replay(
    df: DataFrame,
    name: str,
    tables_dir: str,
    store_dir: str | None,
    num_batches: int = 3,
) -> DataFrame:
    """Stream `df` unchanged into the named live table and return the table's contents.

    Rows are split randomly into batches, regardless of event time, and moved to the table's inbox
    one batch at a time. The stream resumes from its checkpoint for each batch, as in a scheduled
    run. After the backfill, it can continue processing new files from the same inbox.
    """
    spark = df.sparkSession
    store_dir = store_dir or new_scratch_path(spark, "store")
    inbox_dir = inbox_path(name, store_dir)
    backfill_id = f"backfill-{uuid4().hex}"
    staging_dir = f"{inbox_dir}-{backfill_id}"
    batch_col = F.floor(F.rand(seed=0) * num_batches)
    df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
        staging_dir
    )

    live_table = open_live_table(spark, name, tables_dir, store_dir)
    for batch_index in range(num_batches):
        batch_dir = Location(spark, f"{staging_dir}/delivery={batch_index}")
        if batch_dir.exists():
            batch_dir.move_to(
                Location(spark, f"{inbox_dir}/{backfill_id}-{batch_index}")
            )
            live_table.catch_up()
    return live_table.read()
