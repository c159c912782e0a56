"""Responses ingested from the collector, retained so that any run can be reprocessed."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators.groups import skew_aware_join
from viewledger.operators.intake import parse_responses
from viewledger.schemas import PARSED_RESPONSE
from viewledger.sizes import fits_broadcast, repartition_for_parsing
from viewledger.sources.files import Location, with_isolated_append, materialize


class ParsedResponseTable:
    """All landed responses in parsed form, one per row. May contain duplicates."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def take_in(self, responses: DataFrame) -> None:
        """Parse and append responses with new IDs. Parsing is skipped if there are none."""
        if Location(self._spark, self.folder).exists():
            incoming_ids = responses.select("response_id", "run_id").distinct()
            existing_ids = self.read().select("response_id").distinct()
            new_ids = materialize(
                incoming_ids.join(existing_ids, "response_id", "left_anti")
            )
            if new_ids.isEmpty():
                return
            # Reparsing whole runs is cheaper than shuffling bodies to join on response ID.
            key = "response_id" if fits_broadcast(new_ids) else "run_id"
            responses = skew_aware_join(
                responses, new_ids.select(key).distinct(), [key], "left_semi"
            )
        with_isolated_append(
            parse_responses(repartition_for_parsing(responses)).write
        ).parquet(self.folder)

    def read(self) -> DataFrame:
        return self._spark.read.schema(PARSED_RESPONSE).parquet(self.folder)
