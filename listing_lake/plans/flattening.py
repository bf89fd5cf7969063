"""Flatten nested documents into wide rows, handling schema drift."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    exists,
    inline,
    lit,
    md5,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructField

from listing_lake.functions.columns import column
from listing_lake.operators.flatten import (
    explode_columns,
    flatten_structs,
    get_leaf_paths,
)
from listing_lake.operators.json_shapes import (
    InferredFields,
    explode_shape_fields,
    variant_shape,
)
from listing_lake.operators.schemas import align, fields_by_name, is_same_type
from listing_lake.records.documents import (
    BULKY_COLUMNS,
    accepted,
    body_rejection_reason,
    flatten_documents,
    is_gzip_name,
    judge_documents,
    parse_bodies,
    document_root,
)
from listing_lake.records.properties import (
    KEY_COLUMN,
    COLUMN_PREFIX,
    TRANSIT_STOPS_COLUMN,
)
from listing_lake.records.property_rows import build_property_rows
from listing_lake.sources.dataset import load_table, create_scratch_lake
from listing_lake.sources.lake import Lake
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.objects import read_objects
from listing_lake.sources.parsed import ParsedDocuments, parsed_once
from listing_lake.sources.storage import WriteResult, observe_metrics, run_concurrently

log = logging.getLogger(__name__)


def _quarantine_and_infer_fields(
    parsed: ParsedDocuments, lake: Lake, name: str, run: date | str
) -> InferredFields:
    """Quarantine rejected documents and infer the fields of the valid ones."""
    quarantine_result, fields = run_concurrently(
        lake.spark, lambda: lake.quarantine(parsed.rejected(), name, run), parsed.fields
    )
    log.info("quarantined %d documents", quarantine_result.count)
    return fields


@contextmanager
def loadable_rows(
    objects: DataFrame, lake: Lake, run: date | str
) -> Iterator[DataFrame]:
    """Yield flattened property rows for the valid objects and quarantine the rest.

    Inside the ``with`` block, the DataFrame can be reused without rereading or reparsing any object.
    """
    with parsed_once(judge_documents(objects)) as parsed:
        yield build_property_rows(
            parsed.accepted(),
            _quarantine_and_infer_fields(parsed, lake, "documents", run),
        )


def flatten_folder(folder: str, lake: Lake, run: date | str) -> DataFrame:
    """Save each JSON object in a folder's ``*.gz`` files as one row of a flat table.

    The schema, including column names, casing and types, is inferred entirely from the data. The
    folder is listed once, and each file is opened and parsed once.
    """
    objects = parse_bodies(
        read_objects(lake.spark, folder, "*.gz").filter(is_gzip_name())
    )
    rejection_reason = when(col("body").isNull(), "bad_gzip").otherwise(
        body_rejection_reason()
    )
    validation_status = when(col("document").isNotNull(), "ok").otherwise(
        rejection_reason
    )
    with parsed_once(objects.withColumn("verdict", validation_status)) as parsed:
        schema = _quarantine_and_infer_fields(parsed, lake, "json", run).struct_at()
        if not get_leaf_paths(schema, BULKY_COLUMNS):
            log.info("the documents in %s have no fields to save", folder)
            return lake.spark.range(0).select()
        result = lake.save(
            flatten_documents(parsed.accepted(), schema), "flat_documents", run
        )
    log.info(
        "flattened %d documents into %d columns", result.count, len(result.rows.columns)
    )
    return result.rows


def flat_staged(staged: DataFrame) -> DataFrame:
    """Flatten staged documents already parsed into structs, excluding ``BULKY_COLUMNS``."""
    return flatten_structs(staged, BULKY_COLUMNS)


def save_flattened_documents(
    staged: DataFrame, lake: Lake, run: date | str
) -> WriteResult:
    """Flatten staged documents and save them as Parquet for the load steps."""
    observed_df, observation = observe_metrics(staged)
    result = lake.save(flat_staged(observed_df), "flat_staged", run)
    log.info(
        "flattened %d staged documents into %d rows",
        observation.get["count"],
        result.count,
    )
    return result


def _build_column_stats(
    rows: DataFrame, column_metadata: dict[str, dict[str, str | None]]
) -> DataFrame:
    """Return one row per column with its metadata, ``non_null`` count and total ``table_rows``."""

    def build_stats_struct(name: str, metadata: dict[str, str | None]) -> Column:
        metadata_cols = (
            lit(value).cast("string").alias(key) for key, value in metadata.items()
        )
        return struct(*metadata_cols, count(column(name)).alias("non_null"))

    stats_array = array(
        *(
            build_stats_struct(name, metadata)
            for name, metadata in column_metadata.items()
        )
    )
    stats_df = rows.agg(stats_array.alias("entries"), count("*").alias("table_rows"))
    return stats_df.select(inline("entries"), "table_rows")


def describe_flat_table(flat_df: DataFrame) -> DataFrame:
    """Return the type and non-null count of each column, omitting all-null columns."""
    if not flat_df.columns:
        schema = "column_name string, kind string, non_null bigint, table_rows bigint"
        return create_local_df(flat_df.sparkSession, [], schema)
    column_metadata = {
        field.name: {
            "column_name": field.name,
            "kind": (
                "array"
                if isinstance(field.dataType, ArrayType)
                else field.dataType.simpleString()
            ),
        }
        for field in flat_df.schema
    }
    return _build_column_stats(flat_df, column_metadata).filter(col("non_null") > 0)


def _classify_schema_change(
    stored_field: StructField | None, source_field: StructField | None
) -> str:
    if stored_field is None or source_field is None:
        return "added" if stored_field is None else "removed"
    return (
        "same"
        if is_same_type(stored_field.dataType, source_field.dataType)
        else "retyped"
    )


def union_with_merged_schema(
    stored_df: DataFrame, source_df: DataFrame, lake: Lake, run: date | str
) -> DataFrame:
    """Save the union of both tables using their merged schema, and report schema changes per column."""
    union_df = lake.save(
        DataFrame.unionByName(*align(stored_df, source_df)), "aligned", run
    ).rows
    stored_fields = fields_by_name(stored_df.schema)
    source_fields = fields_by_name(source_df.schema)

    def get_type_name(field: StructField | None) -> str | None:
        return None if field is None else field.dataType.simpleString()

    column_metadata = {
        field.name: {
            "column_name": name,
            "change": _classify_schema_change(
                stored_fields.get(name), source_fields.get(name)
            ),
            "stored_type": get_type_name(stored_fields.get(name)),
            "source_type": get_type_name(source_fields.get(name)),
            "merged_type": get_type_name(field),
        }
        for name, field in fields_by_name(union_df.schema).items()
    }
    return _build_column_stats(union_df, column_metadata).drop("table_rows")


def build_field_history(objects: DataFrame) -> DataFrame:
    """Return valid document counts and date ranges per field and type, excluding fields inside arrays."""
    shapes = (
        accepted(judge_documents(objects))
        .groupBy(variant_shape(document_root()).alias("shape"))
        .agg(
            count("*").alias("documents"),
            F.min("search_date").alias("first_date"),
            F.max("search_date").alias("last_date"),
        )
    )
    fields = explode_shape_fields(shapes.withColumn("digest", md5("shape")))
    fields_outside_arrays = fields.filter(~exists("path", lambda key: key.isNull()))
    # A key containing a dot can have the same path as a nested field; deduplicate to count it once.
    field_paths = (
        fields_outside_arrays.withColumn("field_path", array_join("path", "."))
        .drop("path")
        .distinct()
    )
    return field_paths.groupBy("field_path", "json_type").agg(
        F.sum("documents").alias("documents"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def flatten_staged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return all staged documents flattened for the load steps, excluding ``BULKY_COLUMNS``."""
    return save_flattened_documents(
        load_table(spark, data_dir, "staged_documents"),
        create_scratch_lake(spark),
        "all",
    ).rows


def explode_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each staged document into tag and transit stop pairs, keeping rows with null or empty arrays."""
    flat_df = flatten_structs(load_table(spark, data_dir, "staged_documents"))
    arrays_df = flat_df.select(
        "object_name",
        col(KEY_COLUMN).alias("id"),
        f"{COLUMN_PREFIX}tags",
        TRANSIT_STOPS_COLUMN,
    )
    exploded_df = explode_columns(
        arrays_df, {f"{COLUMN_PREFIX}tags": "tag", TRANSIT_STOPS_COLUMN: "stop"}
    )
    return exploded_df.select(
        "object_name", "id", "tag_pos", "tag", "stop_pos", "stop_distance", "stop_name"
    )


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which property table columns the staged batch would add, remove or retype."""
    source_df = flat_staged(load_table(spark, data_dir, "staged_documents")).drop(
        "object_name"
    )
    stored_df = load_table(spark, data_dir, "property_table")
    return union_with_merged_schema(
        stored_df, source_df, create_scratch_lake(spark), "all"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types in the API's documents, and when each was first and last seen."""
    return build_field_history(load_table(spark, data_dir, "raw_documents"))
