from pyspark.sql.functions import col

from tests.llm.corpus import create_documents_df
from tests.support import assert_same_rows, create_df
from windrow.llm import jaccard, unigrams, warc
from windrow.llm.columns import join_skewed_lookup

DUPLICATE_DOCS = [
    *((doc_id, "the same text") for doc_id in range(1, 1501)),
    (None, "the same text"),
    (2000, "other"),
]


def test_skewed_lookup_join_overwrites_conflicting_columns(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id", "IF(id % 2 = 1, 0, NULLIF(id % 3, 0)) AS key", "'mine' AS name"
    )
    joined_df = join_skewed_lookup(
        skewed_df,
        col("key"),
        create_df(spark, [(0, "hot")], "key BIGINT, name STRING"),
        spread_by="id",
    )
    assert joined_df.columns == skewed_df.columns
    assert_same_rows(joined_df.groupBy("name").count(), [("hot", 4500), (None, 4500)])


def test_hot_key_duplicates_share_similarity_group(spark):
    actual_df = jaccard.with_similarity_groups(
        create_documents_df(spark, DUPLICATE_DOCS)
    )
    assert_same_rows(
        actual_df.groupBy("component_id", "n_links").count(),
        [(1, 1500, 1501), (2000, 0, 1)],
    )


def test_hot_key_duplicates_share_unigram_score(spark):
    scored_df = unigrams.with_unigram_score(
        create_documents_df(spark, DUPLICATE_DOCS), col("doc_id") == 1
    )
    assert_same_rows(
        scored_df.groupBy("n_tokens", "n_known").count(), [(4, 4, 1501), (2, 1, 1)]
    )


def test_hot_key_payload_revisits_refer_to_first_capture(spark, tmp_path):
    pages_df = create_documents_df(spark, DUPLICATE_DOCS).selectExpr(
        "doc_id AS page_id", "'https://example.org/' AS url", "text AS html"
    )
    warc.write_archives(pages_df, f"{tmp_path}/archives")
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, f"{tmp_path}/archives")
    )
    expected = [
        ("response", 13, None, 1),
        ("revisit", 13, 1, 1500),
        ("response", 5, None, 1),
    ]
    assert_same_rows(
        records_df.groupBy("record_type", "payload_bytes", "refers_to").count(),
        expected,
    )
