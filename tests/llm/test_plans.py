"""Validate reports over a data folder against SQL or brute-force reference implementations."""

import math
import os
import re
import struct
import subprocess
import sys
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.support import assert_same_rows
from windrow.llm import bpe, plans, repeats, sql
from windrow.llm.__main__ import main


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.001"


def column_by_id(folder: str, table: str, column: str) -> dict:
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "plan",
    [
        plans.benchmark_contamination,
        plans.archived_pages,
        plans.near_duplicate_groups,
        plans.repeated_passages,
    ],
)
def test_report_matches_sql(spark, folder, plan):
    connection = duckdb.connect()
    for table in "documents", "benchmark", "pages":
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    assert_same_rows(
        plan(spark, folder),
        connection.sql(sql.get_report_sql(plan.__name__)).to_arrow_table(),
    )


def test_license_mentions(spark, folder):
    label_by_name = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    texts = column_by_id(folder, "documents", "text")
    actual = plans.license_mentions(spark, folder).collect()
    assert len(actual) == len(texts) and any(row.n_base for row in actual)
    for row in actual:
        words = brute_force.alphanumeric_words(texts[row.doc_id])
        ngrams = (
            (start, " ".join(window))
            for size in (2, 4)
            for start, window in enumerate(brute_force.windows(words, size))
        )
        matches = {
            start: label_by_name[ngram]
            for start, ngram in ngrams
            if ngram in label_by_name
        }
        labels = ",".join(sorted(set(matches.values())))
        assert row[1:6] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )
        assert set(matches.values()) <= set(
            row.labels.split(",")
        ) and row.score == bool(row.labels)


def test_quality_verdicts_keep_high_quality_documents(spark, data_dir):
    quality_by_id = column_by_id(data_dir, "labels", "quality")
    labelled_rows = [
        row
        for row in plans.quality_verdicts(spark, data_dir).collect()
        if row.doc_id in quality_by_id
    ]
    misclassified_rows = [
        row
        for row in labelled_rows
        if row.kept != (quality_by_id[row.doc_id] and not row.base_failed)
    ]
    assert len(misclassified_rows) <= 0.01 * len(labelled_rows)


@pytest.mark.parametrize("plan", [plans.license_mentions, plans.quality_verdicts])
def test_license_scans_and_quality_rules_run_no_python_on_executors(
    spark, folder, capsys, plan
):
    plan(spark, folder).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_token_round_trip(spark, folder):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], plans.DOCUMENT_TOKENIZER)
    )
    expected = [
        (
            doc_id,
            len(ids),
            brute_force.sha256(struct.pack(f"<{len(ids)}I", *ids)),
            brute_force.sha256(decoded),
        )
        for doc_id, text in column_by_id(folder, "documents", "text").items()
        for ids in [reference_tokenizer.encode(text, add_special_tokens=False).ids]
        for decoded in [reference_tokenizer.decode(ids, skip_special_tokens=False)]
    ]
    assert_same_rows(plans.token_round_trip(spark, folder), expected)


def test_quality_scores_predict_held_out_labels(spark, data_dir):
    quality_by_id = column_by_id(data_dir, "labels", "quality")
    actual = plans.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    is_correct = [
        row.predicted == quality_by_id[row.doc_id]
        for row in actual
        if row.held_out and row.doc_id in quality_by_id
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_language_model_scores(spark, folder):
    texts = column_by_id(folder, "documents", "text")
    actual = plans.language_model_scores(spark, folder).collect()
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    for row in actual:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0)
        assert row.held_out or row.n_known == row.n_tokens
        assert row.score == pytest.approx(
            -math.log10(2) * row.bits_per_byte * (len(texts[row.doc_id].encode()) + 1)
        )


def test_cli_writes_report(spark, folder, tmp_path):
    main(["quality_scores", folder, str(tmp_path / "scores")])
    assert pq.read_table(tmp_path / "scores").num_rows == len(
        column_by_id(folder, "documents", "text")
    )


def test_tasks_deserialize_without_package_installed(chat_vocabulary):
    load_script = "import pickle, sys; sys.modules['windrow'] = None; pickle.load(sys.stdin.buffer)"
    serialized = cloudpickle.dumps(
        [chat_vocabulary, bpe.text_encoder, repeats._cut_pieces, repeats._search_shards]
    )
    subprocess.run([sys.executable, "-c", load_script], input=serialized, check=True)
