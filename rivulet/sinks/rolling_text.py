"""UTF-8 text part files that roll over by record count and by time.

Spark's file sink closes its files at the end of every micro-batch, so the
trigger interval is the time-based rollover and ``maxRecordsPerFile`` caps
the records per file.  The sink writes a log of committed files next to the
data; readers that go through it never see a half-written or repeated file
after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.streaming.runner import run_available


def write_rolling_text(lines: DataFrame, folder: str, checkpoint: str, records_per_file: int = 50000,
                       interval: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Write the single string column of ``lines`` as newline-ended text lines.

    With ``available_now`` the run ends once the current input is written;
    otherwise files roll every ``interval``.
    """
    writer = (lines.writeStream.format("text").option("path", folder)
                   .option("maxRecordsPerFile", records_per_file)
                   .option("lineSep", "\n").outputMode("append"))
    if available_now:
        return run_available(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed files back with newline as the only separator."""
    return spark.read.option("lineSep", "\n").text(folder)
