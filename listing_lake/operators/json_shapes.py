"""Schema inference for a table of JSON documents.

A document's *shape* is its Spark schema string, such as ``OBJECT<id: BIGINT, tags: ARRAY<STRING>>``.
There are far fewer shapes than documents, so documents are grouped by shape and only shapes are parsed.
Spark's built-in schema inference is not used, as it silently merges fields that differ only in case.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    lower,
    regexp_replace,
    schema_of_variant,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# More fields than this implies that keys contain data values, which cannot be mapped to columns.
MAX_FIELDS = 100_000

# The keys from the document root to a field. None represents the elements of an array.
Path = tuple[str | None, ...]

_JSON_TYPES = {
    "BIGINT": "integer",
    "DOUBLE": "decimal",
    "VOID": "null",
    "VARIANT": "mixed",
}
_SCALAR_TYPES = {
    frozenset({"integer"}): LongType(),
    frozenset({"decimal"}): DoubleType(),
    frozenset({"integer", "decimal"}): DoubleType(),
    frozenset({"boolean"}): BooleanType(),
}
_FIELD_OR_END = re.compile(r"(?:(`(?:[^`]|``)*`|\w+): )?([A-Z]+)(<?)|>")


def variant_shape(document: Column) -> Column:
    """Return the schema string of a variant, with decimal precision and scale removed."""
    precision_pattern = r"(`[^`]*`)|(DECIMAL)\([0-9]+,[0-9]+\)"
    return regexp_replace(schema_of_variant(document), precision_pattern, "$1$2")


def _fields(shape: str) -> Iterator[tuple[Path, str]]:
    parent_keys = []
    for token in _FIELD_OR_END.finditer(shape):
        key, type_name, open_bracket = token.groups()
        if type_name is None:
            parent_keys.pop()
            continue
        if key and key.startswith("`"):
            key = key[1:-1].replace("``", "`")
        if parent_keys:
            yield (*parent_keys[1:], key), _JSON_TYPES.get(type_name, type_name.lower())
        if open_bracket:
            parent_keys.append(key)


def explode_shape_fields(shapes_df: DataFrame) -> DataFrame:
    """Explode ``shape`` into one row per field, with the field's ``path`` and ``json_type``.

    The type is ``object``, ``array``, ``string``, ``boolean``, ``integer``, ``decimal`` or ``null``,
    or ``mixed`` for array elements of different types.
    """
    passthrough_schema = shapes_df.drop("shape").schema
    passthrough_cols = passthrough_schema.names

    def parse_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_shapes = enumerate(batch["shape"].to_pylist())
            # Without passthrough columns, shapes sharing a field give identical rows, so deduplicate them.
            if fields := {
                (i if passthrough_cols else 0, *field): None
                for i, shape in indexed_shapes
                for field in _fields(shape)
            }:
                row_indices, paths, types = zip(*fields, strict=True)
                passthrough_arrays = {
                    name: batch[name].take(list(row_indices))
                    for name in passthrough_cols
                }
                field_arrays = {
                    "path": pa.array(paths, pa.list_(pa.string())),
                    "json_type": pa.array(types),
                }
                yield pa.record_batch(passthrough_arrays | field_arrays)

    field_schema = StructType.fromDDL("path array<string>, json_type string")
    return shapes_df.mapInArrow(
        parse_shapes, StructType(passthrough_schema.fields + field_schema.fields)
    )


@dataclass(frozen=True)
class InferredFields:
    """The non-null JSON types (``kinds``) and child ``keys`` observed at each document path."""

    kinds: defaultdict[Path, set[str]]
    keys: defaultdict[Path, set[str]]

    def struct_at(self, path: Path = ()) -> StructType:
        """Return the schema of the objects at ``path``, which defaults to the document root."""
        return StructType(
            [
                StructField(key, self.type_at((*path, key)))
                for key in sorted(self.keys[path])
            ]
        )

    def type_at(self, path: Path, without: Collection[str] = ()) -> DataType:
        """Return the Spark type of the values at ``path``, ignoring the JSON types in ``without``.

        A mix of integers and decimals widens to double. Other type conflicts fall back to string.
        """
        json_types = self.kinds[path].difference(without)
        child_keys = self.keys[path]
        if json_types == {"array"}:
            return ArrayType(self.type_at((*path, None)))
        # Structs in arrays are stored unflattened, so they need at least one field and no case collisions.
        is_storable = 0 < len(child_keys) == len({key.lower() for key in child_keys})
        if json_types == {"object"} and (None not in path or is_storable):
            return self.struct_at(path)
        return _SCALAR_TYPES.get(frozenset(json_types), StringType())


def infer_fields(
    shapes_df: DataFrame, excluded_arrays: Collection[str] = ()
) -> InferredFields:
    """Infer the fields of JSON objects from the distinct shapes in the ``shape`` column.

    The contents of arrays whose flattened names are in ``excluded_arrays`` are not collected and
    do not count towards ``MAX_FIELDS``.
    """
    fields_df = explode_shape_fields(
        shapes_df.select("shape").filter(col("shape").isNotNull())
    )
    array_depth = array_position(
        transform("path", lambda key: key.isNull()), True
    ).cast("int")
    array_name = lower(array_join(F.slice("path", 1, array_depth), "_"))
    included_df = fields_df.filter(
        (array_depth == 0)
        | ~array_name.isin([name.lower() for name in excluded_arrays])
    )
    field_rows = included_df.distinct().limit(MAX_FIELDS + 1).collect()
    if len(field_rows) > MAX_FIELDS:
        raise ValueError(f"the documents have more than {MAX_FIELDS} different fields")
    fields = InferredFields(defaultdict(set), defaultdict(set))
    for path, json_type in field_rows:
        fields.kinds[tuple(path)] |= {json_type} - {"null"}
        fields.keys[tuple(path[:-1])] |= {path[-1]} - {None}
    return fields
