"""From raw documents to a stream of training tokens, in five stages.

Each stage takes the session, the previous stage's output, and the directory with the auxiliary
tables ``labels`` and ``benchmark``. All stages but the last preserve the input schema, regardless
of column names. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from shelfrank.llm import queries
from shelfrank.llm.contamination import find_contamination
from shelfrank.llm.frames import stored
from shelfrank.llm.jaccard import drop_near_duplicates
from shelfrank.llm.mixing import assign_round_robin_weights, mix_sources
from shelfrank.llm.toxicity import score_toxicity, train_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or higher.

    Null and empty texts are kept. Duplicates are either all kept or all dropped.
    """
    model = train_toxicity_model(
        docs, queries.read_training_labels(spark, sf_dir, "toxic")
    )
    scored_df = score_toxicity(_wrap_documents(docs), model)
    return _unwrap_documents(scored_df.filter(col("score") < queries.MIN_TOXICITY))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows.

    One row with the lowest id is kept per group. Blank texts are kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain benchmark text.

    Null and empty texts are kept. Duplicates are either all kept or all dropped.
    """
    hits_df = find_contamination(
        _wrap_documents(docs), queries.read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_documents(hits_df.filter("n_hit = 0"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning each row 0, 1 or 2 times.

    A null source counts as its own source. Texts with no words are excluded.
    """
    weights = assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    return _unwrap_documents(mix_sources(_wrap_documents(docs, "source"), weights))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token ids of every row and return its doc_id, start, n_tokens and ids_crc32.

    Duplicates are included. A null text is written as just the end token id. Null ids sort last.
    """
    return queries.compute_token_digests(docs, output)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    Token files are saved to ``output`` if given; otherwise they last until the session ends.
    """
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        options = {"output": output} if stage is write_tokens else {}
        docs = stored(stage(spark, docs, sf_dir, **options), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="the folder of Parquet tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the token files"
    )
    options = parser.parse_args(argv)
    digests_df = run(SparkSession.builder.getOrCreate(), options.data, options.output)
    n_docs, n_tokens = digests_df.agg(count("*"), F.sum("n_tokens")).first()
    print(f"Wrote {n_docs} documents with {n_tokens or 0} tokens to {options.output}")


def _wrap_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Pack each row into a struct so operator outputs cannot overwrite its columns."""
    return docs.select("doc_id", "text", *extra_cols, struct("*").alias("document"))


def _unwrap_documents(df: DataFrame) -> DataFrame:
    return df.select("document.*")


if __name__ == "__main__":
    main()
