"""End-to-end tests for the corpus pipeline. All documents and the password are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from factwatch.sources.files import Folder
from factwatch.sources.workspace import shared_folder
from tests.llm import plain
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    apply_random_edits,
    generate_text,
)

QUESTION = generate_text(9, 15)


@pytest.fixture(autouse=True)
def benchmark_table(spark, tmp_path):
    items = make_documents(spark, [(1, QUESTION)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    items.write.parquet(f"{tmp_path}/benchmark.parquet")


def run_pipeline_on_rows(spark, data_dir, rows: list[tuple]) -> list:
    docs = make_documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, str(data_dir))
    assert set(docs.columns) - set(result.columns) == {"text", "N_TOKENS"}
    return result.collect()


def test_pipeline_applies_all_stages(spark, tmp_path, library_encoding):
    retained = {
        1: generate_text(1, 120),
        2: generate_text(2, 15_000),
        None: generate_text(3, 40),
    }
    template = generate_text(4, 40) + ' The password = "{}" ' + generate_text(5, 40)
    dropped = {
        10: None,
        11: "",
        12: generate_text(6, 50).upper(),
        13: apply_random_edits(retained[1], 1, 1),
        14: retained[1],
        15: f"{generate_text(7, 50)} {QUESTION}",
    }
    rows = [
        *retained.items(),
        (1, retained[1]),
        (3, template.format("hunter2")),
        *dropped.items(),
    ]
    result = run_pipeline_on_rows(spark, tmp_path, rows)
    decoded = {
        row.doc_id: library_encoding.decode(
            np.frombuffer(row.token_ids, "<u4").tolist()
        )
        for row in result
    }
    assert (len(result), decoded) == (4, retained | {3: template.format("<SECRET>")})
    assert all(row.n_chars == len(decoded[row.doc_id]) for row in result)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, docs, rows, name):
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    output_ids = row_multiset(result, "doc_id")
    input_ids = row_multiset(docs, "doc_id")
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes
    if name == "quality_rules":
        short_ids = {
            (doc_id,)
            for doc_id, text in rows
            if doc_id and len(plain.split_words(text)) < 10
        }
        assert (
            output_ids and output_ids <= input_ids and not short_ids & set(output_ids)
        )
    elif name == "jaccard_join":
        # Two dissimilar texts share a doc_id here, and their clusters differ in size.
        clusters = {row[2:] for row in plain.jaccard_classes(rows, 5, 80)}
        assert output_ids == Counter((min_id,) for min_id, _ in clusters)
    else:
        assert output_ids == input_ids


def test_only_stage_outputs_remain_in_shared_folder(spark, tmp_path):
    make_documents(spark, [(1, generate_text(1, 60))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    shared_dir = Folder(spark, shared_folder(spark))
    before = set(shared_dir.names("factwatch"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    remaining = [
        name.rpartition("-")[0] for name in set(shared_dir.names("factwatch")) - before
    ]
    assert sorted(remaining) == sorted(dict(corpus_pipeline.STAGES))


def test_empty_table(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, []) == []
