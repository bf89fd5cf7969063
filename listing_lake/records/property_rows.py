"""Flatten detail documents into property table rows without losing values to schema drift."""

import logging
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, is_variant_null, lit, when
from pyspark.sql.types import StructType, VariantType

from listing_lake.functions import json_values as jv
from listing_lake.operators.json_shapes import InferredFields, Path
from listing_lake.operators.projection import with_columns_evaluated_once
from listing_lake.records.documents import (
    BULKY_COLUMNS,
    DETAILS_KEY,
    KNOWN_FIELDS,
    document_root,
)

log = logging.getLogger(__name__)

_READERS_BY_PATH = {
    (DETAILS_KEY, *path.split(".")): reader for path, reader in KNOWN_FIELDS.items()
}
_NUMERIC_KINDS = {"integer", "decimal"}
# JSON types accepted by each reader. The text reader accepts all types.
_KINDS_BY_READER = {
    jv.as_integer: {"integer"},
    jv.as_floor: _NUMERIC_KINDS,
    jv.as_double: _NUMERIC_KINDS,
    jv.as_boolean: {"boolean"},
    jv.as_text_list: {"array"},
}


def _is_flattened(fields: InferredFields, path: Path) -> bool:
    """Check whether the objects at ``path`` are flattened into columns."""
    return "object" in fields.kinds[path] and path not in _READERS_BY_PATH


def _is_always_object(fields: InferredFields, path: Path) -> bool:
    return _is_flattened(fields, path) and len(fields.kinds[path]) == 1


def _build_struct_type(
    fields: InferredFields, path: Path, numbered: bool
) -> StructType:
    """Build the schema of the object at ``path``, with variant leaves and fields named by key or position.

    Positional names avoid collisions between keys that differ only in case.
    """
    struct = StructType()
    for index, key in enumerate(sorted(fields.keys[path])):
        child_path = (*path, key)
        child_type = (
            _build_struct_type(fields, child_path, numbered)
            if _is_always_object(fields, child_path)
            else VariantType()
        )
        struct.add(f"f{index}" if numbered else key, child_type)
    return struct


def _variant_to_struct(fields: InferredFields, path: Path, value: Column) -> Column:
    return value.try_cast(_build_struct_type(fields, path, numbered=False)).cast(
        _build_struct_type(fields, path, numbered=True)
    )


def _iter_leaves(
    fields: InferredFields, path: Path, struct: Column
) -> Iterator[tuple[Path, Column]]:
    """Recursively yield the path and variant value of each leaf field under ``struct``."""
    for index, key in enumerate(sorted(fields.keys[path])):
        child_path = (*path, key)
        value = struct[f"f{index}"]
        if _is_always_object(fields, child_path):
            yield from _iter_leaves(fields, child_path, value)
        elif _is_flattened(fields, child_path):
            yield from _iter_leaves(
                fields, child_path, _variant_to_struct(fields, child_path, value)
            )
            yield child_path, when(~jv.is_object(value), value)
        else:
            yield child_path, value


def _iter_columns(
    fields: InferredFields, reader, values: dict[Path, Column]
) -> Iterator[tuple[str, Column]]:
    """Yield the suffix and value of each output column for fields that share a flattened name."""
    first, *others = values.values() or [lit(None).cast("variant")]
    if others:
        log.warning("these fields share a column: %s", ", ".join(map(".".join, values)))
        non_null_values = F.filter(
            array(first, *others),
            lambda value: value.isNotNull() & ~is_variant_null(value),
        )
        first, *others = (get(non_null_values, index) for index in range(len(values)))
    if reader:
        yield "", reader(first, "$")
        kinds = set().union(*(fields.kinds[path] for path in values))
        if not kinds <= _KINDS_BY_READER.get(reader, kinds):
            yield "__text", when(reader(first, "$").isNull(), jv.as_text(first))
    else:
        yield "", (
            jv.as_text(first)
            if others
            else first.try_cast(fields.type_at(*values, without={"object"}))
        )
    for position, value in enumerate(others, 2):
        yield f"__{position}", jv.as_text(value)


def build_property_rows(documents: DataFrame, fields: InferredFields) -> DataFrame:
    """Flatten the ``document`` column into columns with lowercase names, keeping ``object_name``.

    Known fields are always present with their fixed types; a value of another type goes to
    ``<name>__text``. An object is flattened even if other documents have a non-object value at the
    same path, which gets its own column. Fields with the same flattened name, such as ``title`` and
    ``Title``, share a column; if a document has several, the extra values go to ``<name>__2`` and so
    on. These rules do not depend on which documents are in the same batch.
    """
    leaves = dict(_iter_leaves(fields, (), col("_fields")))
    readers = {
        "_".join(path).lower(): reader for path, reader in _READERS_BY_PATH.items()
    }
    leaves_by_name = defaultdict(dict, {name: {} for name in readers})
    for path in sorted(leaves, key=lambda path: (path not in _READERS_BY_PATH, path)):
        leaves_by_name["_".join(path).lower()][path] = leaves[path]

    columns = {"object_name": col("object_name")}
    for name in sorted(leaves_by_name.keys() - set(map(str.lower, BULKY_COLUMNS))):
        for suffix, value in _iter_columns(
            fields, readers.get(name), leaves_by_name[name]
        ):
            unique_name = name + suffix
            while unique_name in columns or (
                unique_name != name and unique_name in leaves_by_name
            ):
                unique_name += "_"
            columns[unique_name] = value
    with_struct = with_columns_evaluated_once(
        documents, _fields=_variant_to_struct(fields, (), document_root())
    )
    return with_struct.select(*(value.alias(name) for name, value in columns.items()))
