import math
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from listing_lake.llm import factorization
from listing_lake.llm.factorization import FactorizationMachine, PairSearch, TermMatrix
from listing_lake.llm.language_id import LanguageIdModel, build_codewords, language_id
from listing_lake.llm.toxicity import ToxicityModel, toxicity
from tests.llm import corpus
from tests.llm.corpus import documents, generate_words
from tests.support import assert_rows_equal, collect_dicts, table_rows

LANGUAGE_SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_language_text(language: int, seed: int, length: int) -> str:
    """Generate text in a synthetic language defined by its own small vocabulary."""
    return " ".join(random.Random(seed).choices(generate_words(language, 30), k=length))


def share(flags) -> float:
    return float(np.mean(list(flags)))


@pytest.mark.parametrize("n_languages", [4, 6, 7, 60])
def test_codewords_correct_single_bit_errors(n_languages):
    codes = build_codewords(n_languages)
    model = LanguageIdModel(
        tuple(map(str, range(n_languages))), codes, np.zeros(0), np.ones(codes.shape)
    )
    for bit in range(codes.shape[1]):
        margins = 3.0 * codes
        margins[:, bit] *= -1
        assert model.decode(margins).argmax(axis=1).tolist() == list(range(n_languages))


def test_decode_downweights_unreliable_bits():
    codes = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    predictions = [
        LanguageIdModel(("a", "b"), codes, np.zeros(0), np.tile(reliability, (2, 1)))
        .decode(margins)
        .argmax()
        for reliability in ([1, 1], [1.5, 0.5])
    ]
    assert predictions == [1, 0]


def test_margins_and_decode_match_reference_implementation():
    rng = np.random.default_rng(1)
    codes = build_codewords(3)
    model = LanguageIdModel(
        ("a", "b", "c"),
        codes,
        rng.normal(0, 0.1, (3, 2**17)),
        rng.uniform(0.5, 1.5, (3, 3)),
    )
    texts = ["Ab, çd", generate_language_text(1, 1, 40), "x"]
    for text, margins, probabilities in zip(
        texts, all_margins := model.margins(pa.array(texts)), model.decode(all_margins)
    ):
        normalized = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text.lower()}   ".encode())
        windows = [
            normalized[start : start + 4]
            for start in range(len(normalized) - 3)
            if normalized[start : start + 2] != b"  "
        ]
        ngrams = [
            int.from_bytes(window[:n], "little")
            for window in windows
            for n in (2, 3, 4)
        ]
        buckets = [ngram * 2654435761 % 2**32 >> 15 for ngram in ngrams]
        assert margins == pytest.approx(
            [
                sum(bit_weights[buckets]) * 48 / max(len(windows), 48)
                for bit_weights in model.weights
            ]
        )
        likelihoods = [
            math.prod(
                (1 + math.exp(-margin * sign)) ** -reliability
                for margin, sign, reliability in zip(margins, *language_params)
            )
            for language_params in zip(codes, model.reliability)
        ]
        assert probabilities == pytest.approx(
            [likelihood / sum(likelihoods) for likelihood in likelihoods]
        )


def test_ties_resolve_to_first_language_for_duplicate_rows(spark):
    model = LanguageIdModel(
        ("de", "en"), build_codewords(2), np.zeros((1, 2**17)), np.ones((2, 1))
    )
    assert_rows_equal(
        model.predict(documents(spark, [(1, "word")] * 2)),
        [(1, "word", "de", 0.5, True)] * 2,
    )


def test_language_id_handles_many_languages_edge_cases_and_ambiguity(spark):
    training_rows = [
        (n, generate_language_text(n % 9, n, 60), f"l{n % 9}") for n in range(180)
    ] + [(None, None, "l0"), (1, "123", "digits"), (2, "x", None)]
    model = LanguageIdModel.fit(documents(spark, training_rows, LANGUAGE_SCHEMA))
    assert model.languages == tuple(f"l{n}" for n in range(9))
    rows = [
        *((n, generate_language_text(n, 500 + n, 8).upper()) for n in range(9)),
        (
            20,
            f"{generate_language_text(1, 1, 300)} {generate_language_text(2, 2, 50_000)}",
        ),
        *enumerate([None, "", "12 + 3 😀"], 30),
        (None, "zzz"),
    ]
    predictions = collect_dicts(
        model.predict(corpus.with_conflicting_columns(documents(spark, rows), "score"))
    )
    corpus.assert_extra_columns_preserved(predictions)
    by_doc_id = {
        row["doc_id"]: (row["lang_pred"], row["ambiguous"]) for row in predictions
    }
    assert all(by_doc_id[n] == (f"l{n}", False) for n in range(9)) and by_doc_id[
        20
    ] == ("l2", False)
    assert (
        by_doc_id[30] == by_doc_id[31] == by_doc_id[32] == ("und", True)
        and by_doc_id[None][1]
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_language_id_handles_empty_input_and_single_language(spark):
    docs = documents(spark, [(1, "some words", "en")], LANGUAGE_SCHEMA)
    assert_rows_equal(
        LanguageIdModel.fit(docs.limit(0)).predict(docs).select("lang_pred", "score"),
        [("und", 0.0)],
    )
    assert_rows_equal(
        LanguageIdModel.fit(docs).predict(docs).select("lang_pred", "score"),
        [("en", 1.0)],
    )
    assert_rows_equal(LanguageIdModel.fit(docs).predict(docs.limit(0)), [])


def test_language_id_is_accurate_on_holdout_without_label_leakage(
    spark, sample, tmp_path
):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    masked_lang_expr = (
        "if(crc32(cast(doc_id AS string)) % 5 = 0, 'secret', lang) AS lang"
    )
    docs.selectExpr("doc_id", "text", masked_lang_expr).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = collect_dicts(language_id(spark, str(tmp_path)))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in predictions
    )
    assert "secret" not in {row["lang_pred"] for row in predictions}
    assert (
        share(
            row["lang_pred"] == true_labels[row["doc_id"]]
            for row in predictions
            if row["held_out"]
        )
        >= 0.98
    )


def test_toxicity_learns_term_interactions_that_linear_model_misses(spark):
    # Synthetic posts: each slur is toxic only alongside its own group, so no single word predicts the label.
    posts = [
        (n, f"{generate_language_text(1, n, 5)} slur{n % 2} group{n // 2 % 2}")
        for n in range(800)
    ]
    true_labels = {n: int(n % 2 == n // 2 % 2) for n, _ in posts}
    docs = documents(spark, posts)
    labels = documents(spark, list(true_labels.items())[:600], LABEL_SCHEMA)

    def compute_accuracy(rank):
        predictions = collect_dicts(
            ToxicityModel.fit(docs, labels, rank=rank).predict(
                docs.filter("doc_id >= 600")
            )
        )
        return share(
            row["predicted"] == true_labels[row["doc_id"]] for row in predictions
        )

    assert compute_accuracy(rank=4) > 0.97 and compute_accuracy(rank=0) < 0.8


def test_toxicity_learns_rare_interaction_of_neutral_terms_in_sample_texts(
    spark, large
):
    # Each synthetic slur and group term appears in 5% of the texts. Half of the texts are toxic, with or without them.
    rows = table_rows(
        large, "SELECT DISTINCT text FROM documents ORDER BY md5(text) LIMIT 4000"
    )
    suffixes = [
        f" slur{n % 2} group{n // 2 % 2}" if n < 400 else " nitwit" * (n % 2)
        for n in range(len(rows))
    ]
    posts = [(n, row["text"] + suffixes[n]) for n, row in enumerate(rows)]
    true_labels = {n: int(n % 2 == n // 2 % 2) if n < 400 else n % 2 for n, _ in posts}
    docs = documents(spark, posts)
    labels = documents(spark, list(true_labels.items())[80:], LABEL_SCHEMA)

    def compute_accuracy(rank):
        predictions = collect_dicts(
            ToxicityModel.fit(docs, labels, rank=rank).predict(
                docs.filter("doc_id < 80")
            )
        )
        return share(
            row["predicted"] == true_labels[row["doc_id"]] for row in predictions
        )

    assert compute_accuracy(rank=8) >= 0.9 and compute_accuracy(rank=0) < 0.8


def test_scores_and_significant_pairs_match_brute_force(monkeypatch):
    monkeypatch.setattr(factorization, "TERMS_PER_BLOCK", 4)
    monkeypatch.setattr(factorization, "TEXTS_PER_BLOCK", 300)
    rng = np.random.default_rng(1)
    has_term = rng.random((1000, 10)) < 0.4
    term_matrix = TermMatrix(*np.nonzero(has_term), len(has_term))
    model = FactorizationMachine(0.3, rng.normal(size=10), rng.normal(size=(10, 3)))
    for terms, score in zip(
        map(np.flatnonzero, has_term), model.probabilities(term_matrix)
    ):
        interaction_sum = sum(
            model.vectors[i] @ model.vectors[j] for i, j in combinations(terms, 2)
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-0.3 - model.weights[terms].sum() - interaction_sum))
        )

    signs = np.where(
        has_term[:, 1] & has_term[:, 8], 1, rng.choice([-1, 1], len(has_term))
    )
    signs_by_pair = {
        pair: signs[has_term[:, pair].all(axis=1)]
        for pair in combinations(range(10), 2)
    }
    significant_terms = {
        term
        for pair, pair_signs in signs_by_pair.items()
        if abs(pair_signs.sum()) >= 6 * math.sqrt(len(pair_signs))
        for term in pair
    }
    search = PairSearch.of(term_matrix, signs > 0, np.full(len(has_term), 0.5), 10)
    assert (
        {
            term
            for block in range(3)
            for terms in search.paired_terms(block)
            for term in terms
        }
        == significant_terms
        >= {1, 8}
    )


def test_toxicity_handles_edge_case_rows_and_labels(spark):
    rows = [
        *(
            (n, f"{generate_language_text(1, n, 20)} {'Nitwits!' * (n % 2)}")
            for n in range(60)
        ),
        *enumerate(corpus.EDGE_CASE_TEXTS, 60),
    ]
    rows += [
        (None, "you nitwitted one"),
        (70, f"{generate_language_text(1, 0, 50_000)} NITWITS"),
        rows[0],
    ]
    labels = documents(
        spark,
        [*((n, n % 2) for n in range(62)), (1, 0), (None, 1), (2, None), (999, 1)],
        LABEL_SCHEMA,
    )
    docs = corpus.with_conflicting_columns(documents(spark, rows), "score", "toxic")
    predictions = collect_dicts(ToxicityModel.fit(docs, labels).predict(docs))
    corpus.assert_extra_columns_preserved(predictions)
    assert len(predictions) == len(rows) and all(
        row["predicted"] == (row["score"] >= 0.5) for row in predictions
    )
    assert {row["doc_id"] for row in predictions if row["predicted"]} == {
        *range(1, 60, 2),
        70,
        None,
    }

    untrained_model = ToxicityModel.fit(docs, labels.limit(0))
    assert {row["score"] for row in collect_dicts(untrained_model.predict(docs))} == {
        0.5
    }
    assert_rows_equal(untrained_model.predict(docs.limit(0)), [])


def test_toxicity_holdout_recall_and_false_positive_rate(spark, large):
    predictions = collect_dicts(
        toxicity(spark, large)
        .filter("held_out")
        .join(spark.read.parquet(f"{large}/labels.parquet"), "doc_id")
    )
    assert share(row["predicted"] for row in predictions if row["toxic"]) >= 0.85
    assert share(row["predicted"] for row in predictions if not row["toxic"]) <= 0.01
