"""Answer score requests as they arrive.

Requests are a stream of Parquet files. Saved models are applied row by row,
so the job keeps no state and drops no request, however late. Answers go to a
table through Spark's file sink: its log and the stream's checkpoint give each
request one answer across restarts. The checkpoint lies inside the table's
folder, so that the two can't be parted.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refillwise.models.answers import answer_requests
from refillwise.sources.tables import EXPLAIN_REQUEST_SCHEMA


def request_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 100) -> DataFrame:
    """The requests of a folder, with the declared schema, as files arrive there."""
    return (
        spark.readStream.schema(EXPLAIN_REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def start_score_answers(
    requests: DataFrame, models: dict[str, PipelineModel], table_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append one answer per request to the Parquet table at ``table_dir``.

    The models stay as loaded for the whole run. With ``available_now`` the
    query ends once all requests that have arrived are answered; otherwise it
    looks for new ones every ten seconds.
    """
    writer = answer_requests(requests, models).writeStream.option("checkpointLocation", f"{table_dir.rstrip('/')}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.format("parquet").outputMode("append").start(table_dir)
