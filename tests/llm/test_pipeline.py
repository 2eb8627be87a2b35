from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from counterfoil.llm.queries import SECRET_CONFIG_KEY
from counterfoil.session import configured
from counterfoil.storage.scratch import materialize
from tests.llm.support import (
    documents,
    isolate_session_folder,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_pieces import MODEL_PATH
from tests.support.spark import records

# Synthetic test values.
ADDRESS = "jo.doe@example.com"
SECRET = "not a real secret"


@pytest.fixture(autouse=True)
def secret(spark):
    with configured(spark, {SECRET_CONFIG_KEY: SECRET}):
        yield


def test_each_stage_processes_previous_stage_output(spark):
    rows = [
        (doc_id, generate_text(200, doc_id), "en", "big" if doc_id % 4 else "small")
        for doc_id in range(40)
    ]
    rows += [
        (50, "too short", "en", "big"),
        (51, generate_text(200, 51).replace(" ", " | "), "en", "big"),
    ]
    rows += [
        (52, generate_text(200, 1), "en", "big"),
        (53, generate_text(200, 2) + " more", "en", "big"),
    ]
    rows += [
        (doc_id, f"{generate_text(200, doc_id)} {ADDRESS}", "en", "small")
        for doc_id in (60, 61)
    ]
    docs_df, outputs = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        outputs[name] = records(docs_df)
    ids_by_stage = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert ids_by_stage["quality_rules"] == Counter([*range(40), 52, 53, 60, 61])
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["pseudonyms"]
        == Counter([*range(40), 60, 61])
    )
    (pseudonym,) = {
        row.text.split()[-1] for row in outputs["source_mix"] if row.doc_id >= 60
    }
    assert pseudonym != ADDRESS and pseudonym.endswith("@example.com")
    assert Counter(row.source for row in outputs["source_mix"]) == pytest.approx(
        {"big": 14, "small": 28}, abs=1
    )
    decode = SentencePieceProcessor(model_file=MODEL_PATH).decode
    assert Counter(decode(row.ids) for row in outputs["sentencepiece"]) == Counter(
        row.text for row in outputs["source_mix"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_columns(spark, name, stage):
    rows = make_edge_case_rows()
    docs_df = documents(spark, rows)
    result_df = stage(spark, docs_df, "unused")
    result_rows = records(result_df)
    if name != "sentencepiece":
        assert result_df.dtypes == docs_df.dtypes
        assert {
            (row.doc_id, row.text, row.lang, row.source, row.row_key)
            for row in result_rows
        } <= {(*row, "mine") for row in rows}
    if name == "source_mix":
        assert sum(row.doc_id == 9102 for row in result_rows) == 3
    else:
        assert len(result_rows) == {
            "quality_rules": 8,
            "near_duplicates": len(rows) - 1,
        }.get(name, len(rows))


def test_run_leaves_only_final_output_in_shared_folder(spark, tmp_path, monkeypatch):
    rows = [
        (doc_id, generate_text(200, doc_id % 10) + " more" * (doc_id // 20))
        for doc_id in range(30)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(
        "counterfoil.storage.scratch.new_folder",
        isolate_session_folder(spark, tmp_path / "shared"),
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert len(list(tmp_path.glob("shared/*"))) == 1
    assert sorted(row.doc_id for row in records(tokens_df)) == list(range(10))
    assert spark.read.parquet(str(tmp_path / "documents.parquet")).count() == 30


def test_run_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens_df.isEmpty() and {"doc_id", "ids", "n_tokens"} <= set(
        tokens_df.columns
    )
