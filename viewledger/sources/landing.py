"""The landing directory, where the collector writes API responses as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.schemas import INPUT_TABLES
from viewledger.sources.files import with_isolated_append

# Spark's default format would truncate timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_landing(responses: DataFrame, folder: str) -> None:
    """Append responses to a landing directory, one per line."""
    with_isolated_append(responses.write).option(
        "timestampNTZFormat", _TIME_FORMAT
    ).json(folder)


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses in a landing directory, including redeliveries.

    A malformed line becomes the body of a row with a null status, so that it is quarantined as
    corrupt rather than dropped.
    """
    raw_df = spark.read.json(
        folder,
        f"{INPUT_TABLES['raw_responses']}, torn string",
        columnNameOfCorruptRecord="torn",
    )
    status = F.when(F.isnull("torn"), F.col("http_status"))
    body = F.coalesce("torn", "body")
    return raw_df.withColumns({"http_status": status, "body": body}).drop("torn")
