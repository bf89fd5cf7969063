"""Parse and validate detail documents: the API's JSON for one listing, enriched with search metadata."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from listing_lake.functions import json_values as jv
from listing_lake.functions.dates import stamp_date
from listing_lake.operators.flatten import flatten_structs
from listing_lake.operators.json_shapes import infer_fields, variant_shape
from listing_lake.operators.latest import get_latest_records
from listing_lake.operators.projection import with_columns_evaluated_once

DETAILS_KEY = "propertyDetails"
DETAILS_PATH = f"{jv.WRAPPED_VALUE_PATH}.{DETAILS_KEY}"

# A ``json_values`` function that takes a variant column and a JSON path.
FieldReader = Callable[[Column, str], Column]

# Large flattened columns that the property table does not need.
BULKY_COLUMNS = (
    "propertyDetails_images",
    "propertyDetails_pdfs",
    "propertyDetails_commuteTimes_defaultPois_transportations",
    "viewData_viewDataWeb_webView_structuredData",
)

# Readers for the ``propertyDetails`` fields that jobs depend on. Their types are fixed so that
# one malformed document cannot change them; the types of all other fields are inferred.
KNOWN_FIELDS: dict[str, FieldReader] = {
    "id": jv.as_integer,
    "normalizedPrice": jv.as_floor,
    "currency": jv.as_text,
    "category": jv.as_text,
    "title": jv.as_text,
    "surface": jv.as_double,
    "rooms": jv.as_double,
    "floor": jv.as_text,
    "yearBuilt": jv.as_floor,
    "tags": jv.as_text_list,
    "highlighted": jv.as_boolean,
    "propertyId": jv.as_text,
    "searchCity": jv.as_text,
    "searchRadius": jv.as_text,
    "searchDate": jv.as_text,
    "address.street": jv.as_text,
    "address.zip": jv.as_text,
    "address.geo.lat": jv.as_double,
    "address.geo.lon": jv.as_double,
    "energy.label": jv.as_text,
    "energy.heating": jv.as_text,
}

# Sort order for a listing's documents; the last is the latest. Ingestion time is ignored.
DOCUMENT_ORDER = ["search_date", "city", "radius", "object_name"]


def document_root() -> Column:
    """Return the root JSON object wrapped in the ``document`` column."""
    return jv.member(col("document"), jv.WRAPPED_VALUE_PATH)


def detail(path: str, read: FieldReader = jv.member) -> Column:
    """Extract the field at a dotted path under ``propertyDetails`` in the ``document`` column."""
    return read(col("document"), f"{DETAILS_PATH}.{path}")


def known(path: str) -> Column:
    """Extract one of ``KNOWN_FIELDS`` from the ``document`` column as its fixed type."""
    return detail(path, KNOWN_FIELDS[path])


def parse_bodies(df: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``document`` column, which is null unless the body is exactly one JSON object."""
    parsed = with_columns_evaluated_once(df, _parsed=jv.parse_wrapped_json(col("body")))
    value = col("_parsed")
    return with_columns_evaluated_once(
        parsed, document=when(jv.is_single_json_object(value), value)
    ).drop("_parsed")


def body_rejection_reason() -> Column:
    """Return ``not_json`` or ``no_details`` if a parsed body is not a detail document, otherwise null.

    An unparseable body is reported as ``too_large`` if it may be valid but exceed the parser's limits.
    """
    document = col("document")
    has_details = jv.is_object(document, DETAILS_PATH)
    parse_error = when(length("body") > jv.MAX_STRING_LENGTH, "too_large").otherwise(
        "not_json"
    )
    return when(document.isNull(), parse_error).when(~has_details, "no_details")


def is_gzip_name() -> Column:
    """Check whether the object name ends in ``.gz``, which excludes notes and partial uploads."""
    return col("object_name").endswith(".gz")


def is_definitely_after(day: date) -> Column:
    """Check, without parsing, whether ``body`` can be ruled out for searches up to ``day``. Never null.

    True if the text contains ``searchDate`` exactly once, with a later date, and has no Unicode escape
    that could encode a letter of that key. All other bodies must be parsed to determine their date.
    """
    body, key = col("body"), '"searchDate"'
    date_str = regexp_extract(
        left(substring_index(body, key, -1), lit(16)), '^ ?: ?"([0-9]{6})"', 1
    )
    is_key_unique = octet_length(substring_index(body, key, 2)) == octet_length(body)
    is_unambiguous = (
        is_key_unique
        & ~body.contains("\\u004")
        & ~body.contains("\\u006")
        & ~body.contains("\\u007")
    )
    is_later = concat(lit("20"), nullif(date_str, lit(""))) > day.isoformat().replace(
        "-", ""
    )
    return (is_later & is_unambiguous).eqNullSafe(True)


def judge_documents(objects: DataFrame) -> DataFrame:
    """Parse and validate objects, adding ``document``, ``id``, ``search_date`` and ``verdict``.

    ``verdict`` is ``ok`` or the first failed check: ``not_gz``, ``bad_gzip``, ``not_json``,
    ``too_large``, ``no_details``, ``no_id`` or ``bad_date``.
    """
    parsed = with_columns_evaluated_once(
        parse_bodies(objects), id=known("id"), _stamp=detail("searchDate", jv.as_string)
    )
    with_search_date = with_columns_evaluated_once(
        parsed, search_date=stamp_date(col("_stamp"))
    ).drop("_stamp")
    verdict = coalesce(
        when(~is_gzip_name(), "not_gz").when(col("body").isNull(), "bad_gzip"),
        body_rejection_reason(),
        when(col("id").isNull(), "no_id").when(col("search_date").isNull(), "bad_date"),
        lit("ok"),
    )
    return with_columns_evaluated_once(with_search_date, verdict=verdict)


def accepted(validated: DataFrame) -> DataFrame:
    """Return the objects that passed validation, adding their search ``city`` and ``radius``."""
    search_columns = {"city": known("searchCity"), "radius": known("searchRadius")}
    return (
        validated.filter(col("verdict") == "ok")
        .drop("verdict")
        .withColumns(search_columns)
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the objects that failed validation, with their ``verdict`` and original ``body``."""
    return validated.filter(col("verdict") != "ok").select(
        "object_name", "verdict", "body"
    )


def build_document_history(objects: DataFrame, **fields: Column) -> DataFrame:
    """Return ``id``, the ``DOCUMENT_ORDER`` columns, ``price`` and ``fields`` for every valid document."""
    return accepted(judge_documents(objects)).select(
        "id",
        *DOCUMENT_ORDER,
        known("normalizedPrice").alias("price"),
        *(value.alias(name) for name, value in fields.items()),
    )


def get_latest_documents(
    history: DataFrame, *extra_keys: str, **aggregates: Column
) -> DataFrame:
    """Return the latest document per listing, optionally also grouped by ``extra_keys`` such as the date."""
    return get_latest_records(
        history, ["id", *extra_keys], DOCUMENT_ORDER, **aggregates
    )


def _cast_documents(
    documents: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    typed = with_columns_evaluated_once(
        documents, _typed=col("document").try_cast(ArrayType(schema))[0]
    )
    return typed.select(*passthrough_cols, "_typed.*")


def parse_nested_documents(objects: DataFrame) -> DataFrame:
    """Parse objects into ``object_name`` and nested columns with an inferred schema; null if unparseable."""
    parsed = parse_bodies(objects)
    shapes = parsed.select(variant_shape(document_root()).alias("shape")).distinct()
    return _cast_documents(parsed, infer_fields(shapes).struct_at(), "object_name")


def flatten_documents(
    documents: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Flatten the ``document`` column, dropping ``BULKY_COLUMNS`` and keeping ``passthrough_cols``."""
    return flatten_structs(
        _cast_documents(documents, schema, *passthrough_cols), BULKY_COLUMNS
    )
