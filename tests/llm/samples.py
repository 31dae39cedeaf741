"""Shared test data and helpers for the corpus operator tests. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from random import Random

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.tables import create_df
from wardflow.llm.vocabulary import get_tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "word",
    "It's what we'll say, isn't it? They'Re 'v 'l 'r' ''s  'd",
    "  two  blanks \n and\N{NO-BREAK SPACE} a\N{IDEOGRAPHIC SPACE} \x85 \x1c break  ",
    "a<|endoftext|>b  <|endoftext|> <|endof<|endoftext|><|startoftext|>",
    "ΟΔΟΣ İstanbul Straße cafe\N{COMBINING ACUTE ACCENT} voilà 病院 \N{HOSPITAL} ½ ٣٤ \x00 \N{BYTE ORDER MARK}",
    "a" * 5001,
    "=" * 3000 + " " * 3000 + "1" * 3000,
    "A longer sentence, said again and again.\n" * 5000,
]

# Covers duplicate rows, a duplicate id, the minimum and maximum bigint ids, and a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "word"),
    (4, "other"),
    (-(2**63), "low"),
    (2**63 - 1, "high"),
    (None, "nameless"),
]

# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "ids decoded n_tokens start length piece offset fingerprint key row draw group part shard pii toxicity toxic"

_FRAGMENTS = [
    *"aeinstrlvdm019'.,:!<|> \n\t\r",
    "  ",
    "the",
    "ing",
    "é",
    "à",
    "病",
    "\N{HOSPITAL}",
    "\N{NO-BREAK SPACE}",
]
_FRAGMENTS += [
    "\N{EM SPACE}",
    "\x85",
    "\x1c",
    "\N{COMBINING ACUTE ACCENT}",
    "Σ",
    "<|endoftext|>",
    "<|endof",
    "'ll",
]

edge_case_text_strategy = st.lists(
    st.sampled_from(_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns to test for column name collisions."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS.split()})


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def generate_words(rng: Random, num_words: int) -> list[str]:
    """Generate random words, about 25% of which are stop words."""
    return [
        (
            rng.choice(["the", "a", "is"])
            if rng.random() < 0.25
            else f"w{rng.randrange(3000)}"
        )
        for _ in range(num_words)
    ]


def reference_component_ids(ids: list[int], is_linked) -> list[int]:
    """Return the smallest id in each row's connected component, by brute force over all pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and is_linked(i, j):
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
