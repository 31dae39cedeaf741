from __future__ import annotations

from random import Random

import pytest
import regex

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    reference_component_ids,
)
from tests.tables import create_df
from wardflow.llm import spotsigs
from wardflow.llm.spotsigs import (
    SpotSigsConfig,
    fingerprint,
    compute_fingerprints,
    jaccard_similarity,
    cluster_similar_documents,
)


def reference_signatures(
    text: str | None, config: SpotSigsConfig = SpotSigsConfig()
) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    chains = []
    next_words = []
    for word in reversed(words):
        chains.append(
            (word, *next_words[config.spot_distance - 1 :: config.spot_distance])
        )
        if word not in config.anchors:
            next_words = [word, *next_words][
                : config.spot_distance * config.chain_length
            ]
    return {
        chain for chain in chains if chain[0] in config.anchors and chain[1:]
    } or set(chains)


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def generate_near_duplicate_texts(count: int) -> list[str]:
    """Generate texts, mostly by changing or appending a few words in an earlier one.

    About a third use the first text as their base.
    """
    rng = Random(9)
    texts = [generate_words(rng, 120)]
    while len(texts) < count:
        words = list(
            rng.choice(
                [
                    texts[0],
                    rng.choice(texts),
                    rng.choice([*texts[-2:], generate_words(rng, 60)]),
                ]
            )
        )
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = generate_words(rng, 1)[0]
        texts.append(words + generate_words(rng, rng.choice([0, 0, 15, 30])))
    return list(map(" ".join, texts))


@pytest.mark.parametrize(
    "settings",
    [
        SpotSigsConfig(),
        SpotSigsConfig(frozenset(["the"]), chain_length=2, spot_distance=2),
    ],
)
def test_jaccard_similarity_of_signatures_matches_reference(spark, settings):
    texts = [
        *generate_near_duplicate_texts(40),
        None,
        "",
        "?!",
        "the",
        "the the",
        "no anchor here",
        "no anchor there",
        "The cat.",
        "the CAT",
    ]
    pairs = list(zip(texts, texts[1:]))
    fingerprints_df = create_df(spark, "a string, b string", pairs).select(
        *[fingerprint(column, settings).alias(column) for column in "ab"]
    )
    expected = [
        [reference_signatures(text, settings) for text in pair] for pair in pairs
    ]
    actual = fingerprints_df.select("a", jaccard_similarity("a", "b")).collect()
    assert [(len(signatures), similarity) for signatures, similarity in actual] == [
        (len(a), jaccard(a, b)) for a, b in expected
    ]


def test_multiple_columns_are_fingerprinted_in_one_udf_evaluation(spark, capsys):
    texts = [
        *EDGE_CASE_TEXTS,
        "the very long text " * 70_000,
        *generate_near_duplicate_texts(10),
    ]
    pairs_df = create_df(spark, "a string, b string", zip(texts, texts[1:])).coalesce(1)
    combined_df = pairs_df.select(
        compute_fingerprints(["a", "b"]).alias("both")
    ).selectExpr("`both`[0]", "`both`[1]")
    combined_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert_same_rows(combined_df, pairs_df.select(fingerprint("a"), fingerprint("b")))


def test_similarity_ignores_navigation_boilerplate(spark):
    article = "The ward opened three new beds and a second night shift began work"
    pages = [
        (
            f"Home | News | Login {article} Imprint",
            f"Sports Weather {article} Contact Careers",
        )
    ]
    assert (
        create_df(spark, "a string, b string", pages)
        .select(jaccard_similarity(fingerprint("a"), fingerprint("b")))
        .first()[0]
        == 1
    )


def test_length_filter_skips_sets_that_cannot_reach_threshold(spark):
    sets_df = spark.sql("SELECT array(1L) AS a, array(1L, 2L) AS b")
    assert tuple(
        sets_df.select(
            jaccard_similarity("a", "b", at_least=0.5),
            jaccard_similarity("a", "b", at_least=0.6),
        ).first()
    ) == (0.5, 0)


@pytest.mark.parametrize(
    ("rows", "threshold"),
    [
        (list(enumerate(generate_near_duplicate_texts(300))), 0.8),
        (list(enumerate(generate_near_duplicate_texts(60))), 1),
        (EDGE_CASE_ROWS, 0.8),
        ([], 0.8),
    ],
    ids=["drifting", "equal", "odd", "empty"],
)
def test_clusters_match_brute_force(spark, rows, threshold):
    ids = [row[0] for row in rows]
    signature_sets = [reference_signatures(row[1]) for row in rows]
    expected = reference_component_ids(
        ids, lambda a, b: jaccard(signature_sets[a], signature_sets[b]) >= threshold
    )
    assert_same_rows(
        cluster_similar_documents(create_documents_df(spark, rows), threshold),
        zip(ids, expected),
    )


@pytest.mark.parametrize("with_bare_passage", [False, True])
def test_overlap_below_threshold_does_not_explode_candidate_pairs(
    spark, monkeypatch, with_bare_passage
):
    def make_passage(prefix: str, count: int) -> str:
        return " ".join(f"the {prefix}x{i} y z" for i in range(count))

    # Jaccard similarity is 17 / 23 between any two documents, and 17 / 20 against the shared passage alone.
    rows = [
        (i, f"{make_passage('shared', 17)} {make_passage(f'own{i}', 3)}")
        for i in range(400)
    ]
    rows += [(400, make_passage("shared", 17))] * with_bare_passage
    candidate_counts = []
    original_verify = spotsigs._verified

    def count_and_verify(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(spotsigs, "_verified", count_and_verify)
    clusters_df = cluster_similar_documents(create_documents_df(spark, rows))
    assert_same_rows(
        clusters_df,
        [(doc_id, 0 if with_bare_passage else doc_id) for doc_id, _ in rows],
    )
    assert sum(candidate_counts) < 5 * len(rows)
