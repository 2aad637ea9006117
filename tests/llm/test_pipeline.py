"""End-to-end tests for the pipeline and the stored-corpus queries. The email address and secret are synthetic."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

import corpus_pipeline
from hashmark.llm import queries
from hashmark.llm.training import is_held_out
from hashmark.runtime import literal_table, materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZERS,
    to_arrow_array,
    create_documents_df,
    collect_sorted,
    junk,
    prose,
)
from tests.support.compare import rows_of, collect_values

GOOD, JUNK = range(240), range(240, 330)
REPETITIVE, COPY, NEAR_COPY, PRIVATE = range(330, 334)
TEXTS = [
    prose(0, 3000),
    *map(prose, GOOD[1:]),
    *map(junk, JUNK),
    f"{prose(500, 60)} {prose(500, 60)}",
    prose(1),
    prose(0, 3001),
    f"kim@example.com password=abcdefgh {prose(501)}",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(spark, corpus_dir, flip_held_out=False):
    docs_df = create_documents_df(spark, TEXTS).selectExpr(
        "*", "'en' AS lang", "'web' AS source", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    is_junk = col("doc_id").between(JUNK[0], JUNK[-1]) != (
        is_held_out() & lit(flip_held_out)
    )
    labels_df = docs_df.select(
        "doc_id",
        (~is_junk).cast("int").alias("quality"),
        is_junk.cast("int").alias("toxic"),
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df = source_df = queries.read_documents(spark, folder)
    remaining_ids = set(range(len(TEXTS)))
    removed_by_stage = [JUNK, [REPETITIVE], [COPY, NEAR_COPY], []]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        remaining_ids = remaining_ids.difference(removed_ids)
        assert (docs_df.dtypes, collect_values(docs_df, "doc_id")) == (
            source_df.dtypes,
            sorted(remaining_ids),
        )
    redacted = TEXTS[PRIVATE].replace("kim@example.com", "[EMAIL]")
    assert rows_of(docs_df.exceptAll(source_df), "doc_id", "text", "n_chars") == [
        (PRIVATE, redacted, len(redacted))
    ]


def test_full_pipeline_packs_filtered_and_redacted_documents(spark, folder):
    pieces = collect_sorted(corpus_pipeline.run_pipeline(spark, folder))
    assert {piece.doc_id for piece in pieces} == {*GOOD, PRIVATE}
    tokenizer = Tokenizer.from_file(str(TOKENIZERS / queries.PACKING_TOKENIZER))
    expected = tokenizer.encode(
        TEXTS[PRIVATE].replace("kim@example.com", "[EMAIL]")
    ).ids
    assert np.frombuffer(pieces[-1].ids, "<u4").tolist() == [*expected, 0]
    assert all(
        piece.ids_crc32 == zlib.crc32(piece.ids) and piece.offset + piece.length <= 2048
        for piece in pieces
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(8)),
        (20, prose(9)),
        (20, prose(9)),
    ]
    extra_columns = [
        "bigint(NULL) AS n_chars",
        *(
            f"'extra' AS {conflicting_name}"
            for conflicting_name in ("score", "kept", "spans", "length")
        ),
    ]
    edge_case_df = (
        literal_table(spark, rows, "doc_id bigint, text string")
        .coalesce(1)
        .selectExpr("*", *extra_columns)
    )
    result_df = stage(spark, edge_case_df, folder)
    empty_result_df = stage(spark, edge_case_df.filter("false"), folder)
    expected_ids = (
        [None, 20] if stage is corpus_pipeline.keep_one_copy else [None, 20, 20]
    )
    assert [
        doc_id
        for doc_id in collect_values(result_df, "doc_id")
        if doc_id in expected_ids
    ] == expected_ids
    assert (empty_result_df.collect(), empty_result_df.dtypes) == ([], result_df.dtypes)
    assert stage is corpus_pipeline.pack or result_df.dtypes == edge_case_df.dtypes


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_training(spark, folder, tmp_path, query):
    scored_rows = rows_of(query(spark, folder))
    assert scored_rows == rows_of(
        query(spark, write_corpus(spark, tmp_path, flip_held_out=True))
    )
    assert (
        len({(held_out, predicted) for _, held_out, _, predicted in scored_rows}) == 4
    )


def test_findings_and_tokens_are_reported_with_their_digests(spark, folder, codec):
    def get_pii_doc_result(query):
        return tuple(collect_sorted(query(spark, folder))[PRIVATE])[1:]

    (ids,) = codec.encode(to_arrow_array([TEXTS[PRIVATE]])).to_pylist()
    assert get_pii_doc_result(queries.personal_data_findings) == (
        1,
        0,
        0,
        0,
        sha256("email:0:15"),
        "email:0:15",
    )
    assert get_pii_doc_result(queries.secret_findings) == (
        1,
        0,
        0,
        sha256("assign:16:33"),
        "assign:16:33",
    )
    assert get_pii_doc_result(queries.byte_pair_round_trip) == (
        len(ids),
        sha256(" ".join(map(str, ids))),
        sha256(TEXTS[PRIVATE]),
    )
