from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import documents, replace_random_words, generate_words, text
from tests.support import collect_dicts

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "All rights reserved by the made-up company."


def write_dataset(spark, data_dir, rows):
    tables = {
        "documents": documents(
            spark,
            [(doc_id, value, None, None, len(value or "")) for doc_id, value in rows],
            SCHEMA,
        ),
        "labels": documents(spark, [], "doc_id bigint, quality int, toxic int"),
        "benchmark": documents(
            spark, [(1, text(1, 30))], "item_id bigint, text string"
        ),
    }
    tables["documents"] = corpus.with_conflicting_columns(
        tables["documents"], "kept", "n_dropped", "contaminated"
    )
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, "spam " * 99]),
        *((n, f"{text(n, 60)}\n{FOOTER}") for n in range(10, 15)),
        *(
            (n, replace_random_words(generate_words(2, 200), n, 1))
            for n in (20, 20, 21)
        ),
        (30, f"{text(30, 400)} {text(1, 30)}"),
        (None, text(40, 30_000)),
    ]
    write_dataset(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        assert (
            output_df := spark.read.parquet(f"{tmp_path}/{name}")
        ).dtypes == docs_df.dtypes
        docs_df, rows_by_stage[name] = output_df, collect_dicts(output_df)
    ids_by_stage = {
        name: sorted(row["doc_id"] or -1 for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }
    assert (
        ids_by_stage["quality_rules"]
        == ids_by_stage["line_dedup"]
        == [-1, *range(10, 15), 20, 20, 21, 30]
    )
    assert ids_by_stage["ngram_jaccard_join"] == [-1, *range(10, 15), 20, 30]
    assert ids_by_stage["benchmark_decontamination"] == [-1, *range(10, 15), 20]
    final_rows = rows_by_stage["benchmark_decontamination"]
    corpus.assert_extra_columns_preserved(final_rows)
    assert [row["doc_id"] for row in final_rows if FOOTER in row["text"]] == [14]
    assert all(
        row["n_chars"] == len(row["text"]) and row["kept"] == "extra"
        for row in final_rows
    )

    mixed_rows = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    assert mixed_rows and mixed_rows == collect_dicts(
        corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path))
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text(4, 60)),
        (4, text(4, 60)),
        (None, text(5, 50_000)),
    ]
    write_dataset(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet").selectExpr(
        "*", "'extra' AS shuffle_key"
    )
    result = collect_dicts(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    )
    corpus.assert_extra_columns_preserved(result)
    row_counts = Counter((row["doc_id"], row["text"]) for row in result)
    if name == "source_mixing":
        assert row_counts.keys() <= set(rows) and row_counts[rows[3]] % 2 == 0
        assert result and all(0 <= row["shuffle_key"] < 1 for row in result)
    else:
        assert row_counts == Counter(
            {"quality_rules": rows[3:], "ngram_jaccard_join": set(rows)}.get(name, rows)
        )


def test_handles_empty_corpus(spark, tmp_path):
    write_dataset(spark, tmp_path, [])
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
