"""Sales messages from a topic into the cleaned Parquet dataset.

Two streaming queries read the same topic: one appends cleaned rows
partitioned by month and region, the other appends undecodable records to a
quarantine folder.  Both use Spark's file sink, whose commit log together with
the query checkpoint gives exactly-once output: a restart neither loses nor
repeats a message.  No watermark is used; a late message is simply appended
to the folder of its own month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesforge.operators.cleaning import clean_sales
from salesforge.operators.records import (
    corrupt_messages,
    decoded_rows,
    drop_header_rows,
    with_decoded,
)
from salesforge.schema import PARTITION_COLUMNS


def cleaned_messages(records: DataFrame, policy: str = "keep_null") -> DataFrame:
    """Decodable, non-header records cleaned by ``policy`` (stream rule by default)."""
    rows = drop_header_rows(decoded_rows(with_decoded(records), keep=()))
    return clean_sales(rows, policy)


def quarantined_messages(records: DataFrame) -> DataFrame:
    """Records that do not decode: partition, offset, timestamp and value."""
    return corrupt_messages(records)


@dataclass
class StreamEtl:
    cleaned: StreamingQuery
    quarantine: StreamingQuery

    def await_termination(self) -> None:
        """Wait until both queries have ended; if one fails, stop the other and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in (self.cleaned, self.quarantine)]):
                pass
        except Exception:
            self.stop()
            raise

    def stop(self) -> None:
        self.cleaned.stop()
        self.quarantine.stop()


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def clustered(cleaned: DataFrame, files_per_folder: int = 1) -> DataFrame:
    """Rows of one month and region together, so that a micro-batch writes few files to each folder."""
    part = F.pmod(F.xxhash64("order_id", "product_name"), F.lit(files_per_folder))
    return cleaned.repartition(*PARTITION_COLUMNS, part)


def start_stream_etl(
    records: DataFrame,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    policy: str = "keep_null",
    available_now: bool = False,
    processing_time: str | None = None,
    files_per_folder: int = 1,
) -> StreamEtl:
    """Start the cleaned-rows and quarantine queries over a stream of topic
    records.  By default micro-batches run back to back and their size is set
    by the source (see ``kafka_records``); ``available_now`` drains what is
    there and stops, committing everything read. Raise ``files_per_folder`` when
    micro-batches are so large that one task can't write a month of a region."""
    cleaned = (
        clustered(cleaned_messages(records, policy), files_per_folder)
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", output_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/cleaned")
        .outputMode("append")
    )
    quarantine = (
        quarantined_messages(records)
        .writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append")
    )
    return StreamEtl(
        _trigger(cleaned, available_now, processing_time).start(),
        _trigger(quarantine, available_now, processing_time).start(),
    )
