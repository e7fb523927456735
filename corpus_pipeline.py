"""From raw documents to training tokens, in five stages.

Each stage takes the Spark session, the output of the previous stage, and the data directory containing the labels
and benchmark tables. All stages except the last preserve the input columns, including any extra ones. Null, empty
and duplicate rows are handled by each stage's operator, and empty input produces empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from windrow.llm import decontamination, jaccard, plans, quality_classifier, repeats
from windrow.llm.columns import NON_WHITESPACE_WORD
from windrow.runtime import build_session, materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in `sf_dir`."""
    return quality_classifier.drop_low_quality(docs, plans.quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages, drop documents left with no words, and recompute `n_chars` if present."""
    cleaned_df = repeats.remove_repeats(docs).filter(
        col("text").rlike(NON_WHITESPACE_WORD)
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the benchmark table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, plans.table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as `token_ids` (little-endian uint32) and decode them as a round-trip check."""
    return plans.tokenized(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = source_df = plans.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_df = materialize(stage(spark, docs, sf_dir)), docs
        if previous_df is not source_df:
            release(previous_df)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
