"""Predefined reports that run each operator with its default settings on the tables in a data directory.

documents       doc_id, text, lang, source, n_chars
benchmark       item_id, text
labels          doc_id, quality (1 is good), for a subset of the documents
pages           page_id, url, html
conversations   conv_id, turn, role, text

Texts, tokens and payloads are reported as lengths and digests, which makes two runs easy to compare.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from windrow.llm import (
    bpe,
    chat,
    context_model,
    decontamination,
    jaccard,
    licenses,
    quality_classifier,
    quality_rules,
    repeats,
    unigrams,
    warc,
)
from windrow.llm.columns import join_skewed_lookup, text_digest, text_or_empty
from windrow.llm.license_templates import COMMON_NAMES
from windrow.llm.vocabulary import load_vocabulary
from windrow.runtime import create_scratch_folder

DOCUMENT_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of common license names, all matched labels and the highest similarity per document."""
    scanned = licenses.with_licenses(table(spark, data_dir, "documents"))
    common_matches = F.filter(
        "matches", lambda match: match["template"] < len(COMMON_NAMES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(common_matches).cast("long").alias("n_base"),
        array_min(common_matches["first_word"]).alias("first_word"),
        array_max(common_matches["first_word"]).alias("last_word"),
        _listed(common_matches["label"]).alias("base_labels"),
        _listed(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words covered by benchmark 10-grams, and the matching items, per document."""
    docs = decontamination.with_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return docs.select(
        "doc_id",
        "n_words",
        _total_span_length("hit_spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(_listed(col("item_ids").cast("array<string>")), 256).alias("items_sha256"),
        (size("hit_spans") > 0).alias("contaminated"),
    )


def chat_round_trip(turns: DataFrame, tokenizer: str = CHAT_TOKENIZER) -> DataFrame:
    """Pack conversations into prefix trees, unpack them, and report lengths and digests per conversation."""
    vocabulary = load_vocabulary(turns.sparkSession, tokenizer)
    unpacked = chat.unpack_conversations(
        chat.pack_conversations(turns, vocabulary), vocabulary
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    loss_text = array_join("learned", "")
    return unpacked.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC files, read them back, and resolve revisit records."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    warc.write_archives(table(spark, data_dir, "pages"), archive_dir)
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's connected component and edge count at a Jaccard threshold of 0.8 on 5-word shingles."""
    groups = jaccard.with_similarity_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text counts and whether it passes the fixed and learned quality rules."""
    docs = table(spark, data_dir, "documents")
    rules = quality_rules.learn_quality_rules(docs, table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = quality_rules.with_quality_verdict(docs, rules)
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of removing previously seen substrings of at least 100 bytes from each document."""
    return repeats.with_repeated_spans(table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        _total_span_length("repeated_spans").alias("n_removed"),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2(repeats.remaining_bytes(col("repeated_spans")), 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    return tokenized(table(spark, data_dir, "documents")).drop("token_ids")


def tokenized(docs: DataFrame, tokenizer: str = DOCUMENT_TOKENIZER) -> DataFrame:
    """Return each document's `token_ids` and token count, with digests of the ids and the decoded text."""
    vocabulary = load_vocabulary(docs.sparkSession, tokenizer)
    return bpe.with_token_ids(docs, vocabulary, decode=True).select(
        "doc_id",
        "token_ids",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being good quality. A quarter of the labels are held out."""
    model = quality_model(spark, data_dir)
    return quality_classifier.with_quality_score(
        table(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        (col("score") >= quality_classifier.MIN_SCORE).cast("int").alias("predicted"),
    )


def quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Fit the classifier used by `quality_scores`, excluding the held-out fold."""
    labels = table(spark, data_dir, "labels").filter(~_in_fold(2, of=4))
    return quality_classifier.fit_quality_model(
        table(spark, data_dir, "documents"), labels
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under unigram and context-mixing models, with a 10% holdout."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=10)
    code_lengths = context_model.code_lengths(
        docs, context_model.train_context_model(docs.filter(~held_out))
    )
    # Compute the digest first so that neither join has to carry the text column.
    scored = unigrams.with_unigram_score(
        docs.withColumn("digest", text_digest()), ~held_out
    )
    return join_skewed_lookup(
        scored, col("digest"), code_lengths, spread_by="doc_id"
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Test fold membership using a deterministic checksum of `doc_id`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _listed(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
