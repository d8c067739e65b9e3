"""End-to-end tests for the cleaning pipeline, using the sample corpus plus synthetic documents."""

import os
import shutil

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scorelake.llm.queries import read_table
from scorelake.operators.scratch import materialize
from tests.llm.corpus import generate_prose, sample_rows, with_clashing_columns
from tests.support import create_df, sample_dir

# This secret and the corrupted text below are synthetic test data.
SECRET = "3e9d07c1b5a2486f90d1c7e3a5b8f2046c1d9e7a"


def write_corpus(spark, corpus_dir, docs_df):
    for table_name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir('sf0.001')}/{table_name}.parquet", corpus_dir)
    with_clashing_columns(docs_df).write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


@pytest.fixture
def sample(spark):
    return read_table(spark, sample_dir("sf0.001"), "documents")


def test_each_stage_produces_expected_output(spark, tmp_path, sample):
    (benchmark_text,), *_ = sample_rows("benchmark", "text")
    extra_docs = {
        1001: generate_prose(1, 1500),
        1002: generate_prose(2).replace(" ", "### "),
        1003: generate_prose(1, 1500) + " Again.",
        1004: f"{generate_prose(4)} {benchmark_text}",
        1005: f'{generate_prose(5, 300)} token = "{SECRET}" {generate_prose(6, 300)}',
        1006: None,
        1007: generate_prose(7, 40_000),
    }
    extra_df = create_df(
        spark, "doc_id long, text string", *extra_docs.items(), (1001, extra_docs[1001])
    )
    corpus_dir = write_corpus(
        spark, tmp_path, sample.unionByName(extra_df, allowMissingColumns=True)
    )
    docs_df, doc_ids_by_stage = read_table(spark, corpus_dir, "documents"), []
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, corpus_dir)
        )
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id > 1000").collect())
        )
    assert doc_ids_by_stage == [
        [1001, 1001, 1003, 1004, 1005, 1007],
        [1001, 1004, 1005, 1007],
        [1001, 1005, 1007],
        [1001, 1005, 1007],
    ]
    assert docs_df.count() > 140 and docs_df.filter("n_chars != length(text)").isEmpty()

    pieces = sorted(pack(spark, docs_df, corpus_dir).filter("doc_id = 1005").collect())
    *token_ids, _ = np.frombuffer(
        b"".join(piece.ids for piece in pieces), "<u4"
    ).tolist()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert tokenizer.decode(token_ids) == extra_docs[1005].replace(SECRET, "[REDACTED]")


def test_empty_corpus_produces_empty_output(spark, tmp_path, sample):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, sample.limit(0))
        ).count()
        == 0
    )
