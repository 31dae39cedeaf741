"""Tests for the corpus CLI. All texts, "insults", email addresses and chat turns are synthetic."""

from __future__ import annotations

import shlex
from random import Random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import create_documents_df, reference_token_ids
from tests.llm.test_chat import SCHEMA as TURNS
from tests.llm.test_neighbours import table as vectors
from tests.llm.test_toxicity import LABELS_SCHEMA, example
from tests.tables import create_df
from wardflow.llm import cli
from wardflow.llm.token_files import read_token_files
from wardflow.llm.vocabulary import BYTE_BPE_FILE, get_tokenizer_path


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Return a function that runs a CLI command, expanding ``~`` to the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_chained_commands_pack_raw_documents_into_sequences(spark, run, tmp_path):
    rng = Random(5)
    texts = [example(rng, doc_id % 5 == 0) for doc_id in range(150)]
    create_documents_df(
        spark, enumerate([*texts, texts[1], "Ask nobody@example.org"])
    ).write.parquet(f"{tmp_path}/raw")
    create_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)]
    ).write.parquet(f"{tmp_path}/labels")

    run("learn-toxicity --docs ~/raw --labels ~/labels --out ~/model")
    run("drop-toxic --docs ~/raw --model ~/model --out ~/clean")
    run("drop-duplicates --docs ~/clean --out ~/unique")
    run("redact --docs ~/unique --out ~/redacted")
    run(
        f"pack --docs ~/redacted --tokenizer '{get_tokenizer_path(BYTE_BPE_FILE)}' --end-id 50256 --out ~/packed"
    )

    expected_docs = {
        doc_id: text for doc_id, text in enumerate(texts) if doc_id % 5
    } | {151: "Ask [EMAIL]"}
    sequences = spark.read.parquet(f"{tmp_path}/packed").collect()
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    ) == list(expected_docs)
    for sequence in sequences:
        expected_ids = [
            token
            for doc_id in sequence.doc_ids
            for token in (
                *reference_token_ids(BYTE_BPE_FILE, expected_docs[doc_id]),
                50256,
            )
        ]
        assert np.frombuffer(sequence.ids, "<u4").tolist() == expected_ids


def test_count_tokens_write_tokens_and_group_similar_commands(spark, run, tmp_path):
    create_df(
        spark, "doc_id bigint, text string", [(1, "the ward"), (2, "The ward!")]
    ).write.parquet(f"{tmp_path}/docs")
    run(
        f"count-tokens --docs ~/docs --tokenizer '{get_tokenizer_path(BYTE_BPE_FILE)}' --limit 2 --out ~/counts"
    )
    run(
        f"write-tokens --docs ~/docs --tokenizer '{get_tokenizer_path(BYTE_BPE_FILE)}' --end-id 0 --out ~/tokens"
    )
    run("group-similar --docs ~/docs --out ~/classes")
    counts_df = spark.read.parquet(f"{tmp_path}/counts").select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert_same_rows(counts_df, [(1, 2, False), (2, 3, True)])
    assert_same_rows(
        read_token_files(spark, f"{tmp_path}/tokens").drop("ids"), [(1, 0), (2, 3)]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/classes"), [(1, 1), (2, 1)])


def test_search_uses_saved_index_and_rejects_invalid_k(spark, run, tmp_path, capsys):
    vectors(spark, [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [0.0, 1.0])]).write.parquet(
        f"{tmp_path}/vectors"
    )
    run("index-vectors --vectors ~/vectors --out ~/index")
    run("search --index ~/index --queries ~/vectors --k 1 --out ~/found")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/found"),
        [(1, 1, 2, 0.6), (2, 1, 3, 0.8), (3, 1, 2, 0.8)],
    )
    with pytest.raises(SystemExit):
        run("search --index ~/index --queries ~/vectors --k 0 --out ~/none")
    assert "must be at least 1" in capsys.readouterr().err


def test_does_not_overwrite_existing_output(spark, run, tmp_path):
    create_df(spark, TURNS, [(1, 0, "user", "Hi")]).write.parquet(f"{tmp_path}/turns")
    run("format-chats --turns ~/turns --out ~/chats")
    with pytest.raises(Exception, match="already exists"):
        run("format-chats --turns ~/turns --out ~/chats")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/chats").select("text"), [("[INST]Hi[/INST]",)]
    )
