"""Test the predefined corpus queries and the pipeline on the small tables."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from paceline.llm import queries, queries_sql
from paceline.llm.frames import save_table
from paceline.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    get_vocabulary_path,
)
from tests.support import assert_same_rows, collect_records, run_sql


@pytest.fixture(scope="module")
def given(spark, small_tables):
    return {
        row["doc_id"]: row
        for row in collect_records(read_table(spark, small_tables, "documents"))
    }


@pytest.mark.parametrize(
    "query",
    [queries.exact_dedup, queries.warc_round_trip, queries.source_divergence_audit],
)
def test_query_matches_reference_sql(spark, small_tables, query):
    expected = run_sql(getattr(queries_sql, query.__name__.upper()), small_tables)

    assert_same_rows(query(spark, small_tables), expected.to_pylist())


def test_predicts_language_of_held_out_documents(spark, small_tables, given):
    held_out = collect_records(
        queries.language_id(spark, small_tables).where("held_out"), "doc_id"
    )

    assert [row["doc_id"] for row in held_out] == sorted(
        doc_id for doc_id in given if zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    assert (
        np.mean([row["lang_pred"] == given[row["doc_id"]]["lang"] for row in held_out])
        > 0.95
    )


def test_pipeline_applies_every_stage_and_handles_edge_case_rows(
    spark, small_tables, given
):
    toxic_labels = collect_records(
        read_table(spark, small_tables, "labels").where("toxic = 1")
    )
    toxic_text = " ".join(given[label["doc_id"]]["text"] for label in toxic_labels)
    benchmark_text = read_table(spark, small_tables, "benchmark").first().text
    clean_texts = {n: generate_text(n, 300) for n in range(20)} | dict(
        enumerate(EDGE_CASE_TEXTS, start=20)
    )
    texts_to_drop = {
        -1: toxic_text,
        99: clean_texts[0] + " more",
        -3: f"{generate_text(50, 300)} {benchmark_text}",
    }
    docs = create_documents_df(
        spark,
        [*clean_texts.items(), *texts_to_drop.items(), (None, generate_text(51, 30))],
    )
    columns = docs.columns
    remaining_ids = [{*clean_texts, *texts_to_drop, None}]

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = save_table(stage(spark, docs, small_tables), name)
        assert docs.columns == columns
        remaining_ids.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert [remaining_ids[n] - remaining_ids[n + 1] for n in range(3)] == [
        {-1},
        {99, 21, 22},
        {-3},
    ]
    assert set() < remaining_ids[4] < remaining_ids[3]

    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    expected = []
    for row in collect_records(docs):
        token_ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        digest = {"n_tokens": len(token_ids), "ids_crc32": zlib.crc32(token_ids)}
        expected.append({"doc_id": row["doc_id"], **digest})
    written_df = corpus_pipeline.write_tokens(spark, docs, small_tables)
    assert_same_rows(written_df.drop("start"), expected)


def test_pipeline_runs_on_empty_tables(spark, small_tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_tables, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
