import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    generate_labelled_texts,
    labels,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted
from windrow.llm import plans
from windrow.runtime import materialize

RNG = random.Random(7)
ORIGINAL, PASSAGE, ITEM, OPENING = (
    generate_text(RNG, size) for size in (200, 60, 30, 150)
)
EXAMPLES = generate_labelled_texts(8, 120)
PLANTED_DOCS = [
    (1000, ORIGINAL),
    (1001, ORIGINAL),
    (1002, f"{ORIGINAL} again"),
    (1003, f"{generate_text(RNG, 150)}\n{PASSAGE}"),
    (1004, f"{OPENING} {PASSAGE}"),
    (1005, f"{generate_text(RNG, 150)} {ITEM}"),
]


def write_corpus_folder(spark, path, rows) -> str:
    docs = with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "BIGINT(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{path}/documents.parquet")
    labels(spark, [(doc_id, quality) for doc_id, _, quality in EXAMPLES]).write.parquet(
        f"{path}/labels.parquet"
    )
    create_df(spark, [(1, ITEM)], "item_id BIGINT, text STRING").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    folder = write_corpus_folder(
        spark,
        tmp_path,
        [*(row[:2] for row in EXAMPLES), *PLANTED_DOCS, *edge_case_rows()],
    )
    stage_dfs = [plans.table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted(df.select("doc_id"))} & set(range(2000))
        for df in stage_dfs
    ]
    low_quality_ids = {doc_id for doc_id, _, quality in EXAMPLES if not quality}
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [low_quality_ids, {1001, 1002}, set(), {1005}, set()]
    changed_df = (
        stage_dfs[-2].subtract(stage_dfs[0]).filter("doc_id BETWEEN 0 AND 1999")
    )
    assert collect_sorted(changed_df.select("doc_id", "text", "n_chars")) == [
        (1004, f"{OPENING} ", len(OPENING) + 1)
    ]
    assert stage_dfs[-1].filter("n_tokens > 0").count() == stage_dfs[-2].count()


@pytest.mark.parametrize("rows", [[], [(1, None), (1, None), (None, "")]], ids=len)
def test_corpus_without_words_produces_no_tokens(spark, tmp_path, rows):
    actual_df = corpus_pipeline.run(spark, write_corpus_folder(spark, tmp_path, rows))
    assert (actual_df.columns[:3], actual_df.count()) == (
        ["doc_id", "token_ids", "n_tokens"],
        0,
    )
