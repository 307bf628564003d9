"""Incrementally ingest incoming files into a single table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallymill.streaming.base import StreamJob


class ParquetIngest(StreamJob):
    """Append the rows of each incoming file to a Parquet table exactly once."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/rows"
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """Return the rows from all committed micro-batches."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/rows")
