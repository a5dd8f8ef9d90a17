"""Document frequencies updated incrementally, without reprocessing earlier documents."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.journal import JournalTable, sum_by


class FrequencyStore:
    """A table of ``field``, ``bucket`` and ``doc_freq`` from ``compute_document_frequencies``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = JournalTable(spark, folder, sum_by(["field", "bucket"]))

    def add(self, counts: DataFrame, source: str, sequence: int = 0) -> None:
        """Add the counts from a batch of new documents."""
        self._table.merge(
            counts.select("field", "bucket", "doc_freq"), source, sequence
        )

    def read(self) -> DataFrame:
        """Return the total document frequencies, for use with ``with_idf`` or ``Idf.from_counts``."""
        return self._table.read()
