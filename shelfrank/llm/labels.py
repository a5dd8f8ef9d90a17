"""Sample labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from shelfrank.llm.frames import stored


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return (text, label) rows for up to ``max_documents`` labelled ids, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, and labels with a
    null or unknown id, are ignored. Multiple labels for an id are resolved by majority vote, with
    ties going to 1. Only the sampled ids are broadcast, so no text is shuffled.
    """
    majority_label = (avg(col("label").cast("int")) >= 0.5).cast("int").alias("label")
    valid_labels = labels.filter(col("label").cast("double").isin(0, 1))
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(majority_label)
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = stored(
        doc_labels.orderBy(xxhash64("doc_id")).limit(max_documents), "labels"
    )
    texts = docs.select("doc_id", col("text").cast("string"))
    return texts.join(broadcast(sampled_labels), "doc_id").select("text", "label")
