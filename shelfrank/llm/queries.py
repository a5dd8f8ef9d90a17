"""Predefined reports, each applying one operator to a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Every report has one row per
input row.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from shelfrank.llm.contamination import find_contamination
from shelfrank.llm.embeddings import find_near_duplicate_vectors
from shelfrank.llm.jaccard import jaccard_join
from shelfrank.llm.language import identify_languages, train_language_model
from shelfrank.llm.mixing import assign_round_robin_weights, plan_mix
from shelfrank.llm.quality import score_quality, train_quality_model
from shelfrank.llm.repeats import remove_repeats
from shelfrank.llm.secret_ledger import BASE_RULES, BlobLedger
from shelfrank.llm.token_store import TokenStore
from shelfrank.llm.toxicity import score_toxicity, train_toxicity_model
from shelfrank.operators.skew import spread
from shelfrank.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = [5, 2, 1]
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if the input is a single small file."""
    docs = read_table(spark, folder, "documents")
    return spread(docs) if len(docs.inputFiles()) == 1 else docs


def is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Flag documents in the holdout fold by the CRC-32 of their id. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def compute_token_digests(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token ids and read back each one's offset, length and checksum.

    Writes to a scratch folder unless ``path`` is given.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    path = path or create_scratch_folder(docs.sparkSession, "tokens")
    tokenized_docs = TokenStore.write(
        docs, path, tokenizer_path, END_OF_DOCUMENT
    ).documents()
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each text after removing all 400-byte substrings that occur more than once."""
    cleaned = remove_repeats(read_documents(spark, folder))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(
    spark: SparkSession, folder: str, keep_in: str | None = None
) -> DataFrame:
    """Report the spans of secrets in each text, with counts and a digest for the three base kinds.

    If ``keep_in`` is set, the ledger is persisted in that folder and later scans are incremental.
    """
    ledger = BlobLedger(spark, keep_in or create_scratch_folder(spark, "ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return ledger.scan(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components at cosine similarity >= 0.9 and flag the vector to keep in each."""
    components = find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return components.select("vec_id", "n_links", "component_id", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report words sampled per document for a mix of 150% of the corpus, capped at two copies."""
    docs = read_table(spark, folder, "documents")
    plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", sampled_words)


def token_shards(
    spark: SparkSession, folder: str, keep_in: str | None = None
) -> DataFrame:
    """Report each document's offset, length and checksum in a compressed stream of token ids.

    If ``keep_in`` is set, the token files are persisted there. It must be a new folder.
    """
    return compute_token_digests(read_table(spark, folder, "documents"), keep_in)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each text with a model trained on 75% of the documents."""
    docs = read_documents(spark, folder)
    held_out = is_held_out(folds=4, fold=2)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each text is good quality, training on 80% of the labels."""
    docs = read_documents(spark, folder)
    model = train_quality_model(docs, read_training_labels(spark, folder, "quality"))
    return _select_predictions(score_quality(docs, model), MIN_QUALITY)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each text covered by a 10-gram that also occurs in a benchmark item."""
    docs = read_documents(spark, folder)
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each text is toxic, training on 80% of the labels."""
    docs = read_documents(spark, folder)
    model = train_toxicity_model(docs, read_training_labels(spark, folder, "toxic"))
    return _select_predictions(score_toxicity(docs, model), MIN_TOXICITY)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of texts with Jaccard similarity >= 0.8 on five-word shingles."""
    components = jaccard_join(read_documents(spark, folder), count_links=False)
    return components.select("doc_id", "n_shingles", "component_id")


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select("doc_id", is_held_out(), "score", predicted)
