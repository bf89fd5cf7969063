"""Field-level diffs between consecutive documents of a listing."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    coalesce,
    col,
    inline,
    lag,
    lead,
    map_values,
    map_zip_with,
    struct,
    when,
)

from listing_lake.functions.columns import is_distinct_from
from listing_lake.records.documents import (
    DETAILS_KEY,
    build_document_history,
    get_latest_documents,
)
from listing_lake.sources.dataset import load_table

# Fetch metadata records which search fetched a document and when, so it can differ for an unchanged listing.
_METADATA_POINTERS = frozenset(
    f"/{DETAILS_KEY}/{name}"
    for name in ("propertyId", "searchCity", "searchRadius", "searchDate")
)
_NUMBER_PATTERN = re.compile(r"(-?)([0-9]+)\.?([0-9]*)(?:[eE](.+))?")
# Numbers that would need more padding zeros than this are written in exponent notation.
_MAX_ZEROS = 20


class _CanonicalNumber(str):
    """A JSON number normalized so that all notations of the same exact value give the same string."""

    def __new__(cls, text: str):
        sign, whole, fraction, exponent = _NUMBER_PATTERN.fullmatch(text).groups()
        padded_digits = (whole + fraction).lstrip("0")
        digits = padded_digits.rstrip("0")
        power = int(exponent or 0) - len(fraction) + len(padded_digits) - len(digits)
        if not digits:
            return super().__new__(cls, "0")
        if not -len(digits) - _MAX_ZEROS <= power <= _MAX_ZEROS:
            return super().__new__(cls, f"{sign}{digits}e{power}")
        digits = digits.zfill(1 - power) + "0" * power
        return super().__new__(
            cls, sign + (f"{digits[:power]}.{digits[power:]}" if power < 0 else digits)
        )


def _to_canonical_json(value) -> str:
    """Serialize a parsed value to canonical JSON, so two outputs match if and only if the values are equal."""
    if isinstance(value, list):
        return f"[{','.join(map(_to_canonical_json, value))}]"
    if isinstance(value, dict):
        members = zip(
            map(json.dumps, value), map(_to_canonical_json, value.values()), strict=True
        )
        return f"{{{','.join(sorted(map(':'.join, members)))}}}"
    return value if isinstance(value, _CanonicalNumber) else json.dumps(value)


def _flatten_fields(body: str) -> dict[str, str]:
    """Flatten a document into a map from JSON Pointer to canonical JSON value.

    Arrays are treated as leaf values. Nulls and fetch metadata are skipped.
    """
    fields = {}
    stack = [
        ("", json.loads(body, parse_float=_CanonicalNumber, parse_int=_CanonicalNumber))
    ]
    while stack:
        pointer, value = stack.pop()
        if pointer in _METADATA_POINTERS or value is None:
            continue
        if isinstance(value, dict):
            stack += (
                (f"{pointer}/{key.replace('~', '~0').replace('/', '~1')}", child)
                for key, child in value.items()
            )
        else:
            fields[pointer.encode(errors="replace").decode()] = _to_canonical_json(
                value
            )
    return fields


def _field_maps(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [[*_flatten_fields(body).items()] for body in bodies.to_pylist()],
        pa.map_(pa.string(), pa.string()),
    )


def changed_fields(raw_documents: DataFrame) -> DataFrame:
    """Return one row per listing, day and field that differs from the listing's previous document.

    Only the latest document of each day is used, so the per-listing window sees one row per day.
    Numbers are compared by exact value, and arrays as a whole and in order. No schema is assumed.
    Each document is flattened once, and listings with a single document are skipped.
    """
    daily_documents = get_latest_documents(
        build_document_history(raw_documents, body=col("body")), "search_date"
    )
    listing_window = Window.partitionBy("id").orderBy("search_date")
    has_neighbour = coalesce(
        *(offset_fn("search_date").over(listing_window) for offset_fn in (lag, lead))
    ).isNotNull()
    comparable_documents = daily_documents.withColumn(
        "has_neighbour", has_neighbour
    ).filter("has_neighbour")
    flattened = comparable_documents.withColumn(
        "fields", arrow_udf(_field_maps, "map<string, string>")("body")
    )
    with_previous = flattened.withColumn(
        "before", lag(struct("search_date", "price", "fields")).over(listing_window)
    )

    def diff_field(path: Column, old: Column, new: Column) -> Column:
        change = struct(
            path.alias("field_path"), old.alias("old_value"), new.alias("new_value")
        )
        return when(is_distinct_from(old, new), change)

    changes = with_previous.filter(col("before").isNotNull()).select(
        "id",
        "search_date",
        col("before.search_date").alias("previous_date"),
        is_distinct_from(col("before.price"), col("price")).alias("repriced"),
        inline(
            array_compact(
                map_values(map_zip_with("before.fields", "fields", diff_field))
            )
        ),
    )
    old, new = col("old_value"), col("new_value")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("altered")
    )
    return changes.select(
        "id",
        "search_date",
        "field_path",
        "previous_date",
        change_type.alias("change"),
        "old_value",
        "new_value",
        "repriced",
    )


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field that an upsert would overwrite, even where the price did not change."""
    return changed_fields(load_table(spark, data_dir, "raw_documents"))
