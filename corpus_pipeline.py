"""Build a training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Every stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous
stage. ``sf_dir`` is the dataset directory, from which stages load the labels and the benchmark. All
stages but the last preserve their input columns. No stage truncates texts, and empty input yields
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from listing_lake.llm.decontamination import Decontaminator
from listing_lake.llm.jaccard_join import JaccardJoin
from listing_lake.llm.line_dedup import drop_repeated_lines
from listing_lake.llm.mixing import repetition_rates, replicate
from listing_lake.llm.quality import QualityModel, trusted_texts
from listing_lake.llm.rows import (
    configure_for_long_texts,
    checkpoint_rows,
    load_corpus,
    pack_rows,
    unpack_rows,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and resemble those labelled good.

    Null, empty and short texts are dropped. Duplicate rows are kept or dropped together. If no document
    is labelled good, only the base rules apply.
    """
    model = QualityModel.fit(
        docs, trusted_texts(docs, load_corpus(spark, sf_dir, "labels"))
    )
    return unpack_rows(model.judge(pack_rows(docs)).filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines that occur in at least five documents, and update ``n_chars``.

    No rows are dropped, and null and empty texts are unchanged. Duplicate rows count as one document and
    get the same cleaned text.
    """
    configure_for_long_texts(spark)
    cleaned = drop_repeated_lines(pack_rows(docs))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return unpack_rows(
        cleaned.withColumn(
            "row", when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the lowest id in each cluster of exact and near duplicates.

    Identical rows count as duplicates. Texts without words, including null and empty ones, belong to no
    cluster and are kept.
    """
    configure_for_long_texts(spark)
    return JaccardJoin(docs).deduplicated()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Texts without words, including null and empty ones, are kept. Duplicate rows are kept or dropped together.
    """
    flagged = Decontaminator().mark(
        pack_rows(docs), load_corpus(spark, sf_dir, "benchmark")
    )
    return unpack_rows(flagged.filter(~col("contaminated")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so each source's share is proportional to the square root of its size.

    Null and empty texts are sampled like any other document of their source, and duplicate rows are sampled
    identically. Adds the columns ``copy`` and ``shuffle_key``, replacing any existing ones with those names.
    """
    configure_for_long_texts(spark)
    return replicate(docs, repetition_rates(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet between stages."""
    docs = load_corpus(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = checkpoint_rows(stage(spark, docs, sf_dir)).rows
    return final_stage(spark, docs, sf_dir)
