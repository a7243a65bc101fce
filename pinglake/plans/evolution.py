"""Schema evolution for the curated table: add typed columns as agencies start sending new fields.

Each load infers the types of its undeclared fields and stores them as Parquet columns. When a field's type changes, it
gets an additional physical column, so existing files are never rewritten. Readers see one column per field, cast to
the narrowest common type of its physical columns.
"""

import json
import re
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from pinglake.functions.geo import DEFAULT_PRECISION
from pinglake.operators.heatmaps import heatmap
from pinglake.plans.curate import curated_rows, write_heatmap
from pinglake.session import cached
from pinglake.sources.curated import CuratedTable
from pinglake.sources.files import Folder
from pinglake.sources.ping_json import STANDARD_FIELDS, parse_standard_fields

_FIELD_REGISTRY_FILE = "_fields.json"
# Other jobs write these columns to the table, so incoming fields must not be stored under these names.
_RESERVED_COLUMNS = ("exact_region", "extra_fields", "load_id")
# Maps type names in a VARIANT schema to their table DDL equivalents.
_TYPE_NAME_REPLACEMENTS = {"OBJECT<": "STRUCT<"}


def _to_storage_type(dtype: DataType) -> DataType | None:
    """Map a type inferred from JSON to a storage type, or None if all values are null. Mixed types become strings."""
    match dtype:
        case NullType():
            return None
        case LongType() | BooleanType():
            return dtype
        case FractionalType():
            return DoubleType()
        case ArrayType():
            return ArrayType(_to_storage_type(dtype.elementType) or NullType())
        case StructType() if len({name.lower() for name in dtype.names}) == len(dtype):
            fields = ((field.name, _to_storage_type(field.dataType)) for field in dtype)
            return StructType(
                [
                    StructField(name, field_type)
                    for name, field_type in fields
                    if field_type is not None
                ]
            )
    return StringType()


def _widen_types(one: DataType, other: DataType) -> DataType:
    match one, other:
        case (NullType(), known_type) | (known_type, NullType()):
            return known_type
        case NumericType(), NumericType() if one != other:
            return DoubleType()
        case ArrayType(), ArrayType():
            return ArrayType(_widen_types(one.elementType, other.elementType))
        case StructType(), StructType():
            fields = {field.name: field.dataType for field in one}
            fields |= {
                field.name: _widen_types(
                    fields.get(field.name, NullType()), field.dataType
                )
                for field in other
            }
            return _to_storage_type(
                StructType([StructField(*field) for field in fields.items()])
            )
    return one if one == other else StringType()


def _fill_unknown_types(dtype: DataType) -> DataType:
    """Replace null types (from empty arrays) and empty structs with strings, since Parquet cannot store them."""
    match dtype:
        case ArrayType():
            return ArrayType(_fill_unknown_types(dtype.elementType))
        case StructType() if dtype.fields:
            return StructType(
                [
                    StructField(field.name, _fill_unknown_types(field.dataType))
                    for field in dtype
                ]
            )
        case NullType() | StructType():
            return StringType()
    return dtype


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _cast_value(value: Column, stored_type: DataType, target_type: DataType) -> Column:
    if _fill_unknown_types(stored_type) == target_type:
        return value
    if stored_type == StructType():
        variant = F.parse_json(value)
    else:
        variant = (
            value.cast("variant")
            if isinstance(stored_type, AtomicType)
            else F.to_variant_object(value)
        )
    return variant.try_cast(target_type)


def _infer_field_types(df: DataFrame) -> dict[str, DataType]:
    """Infer the type of each undeclared field that has a non-null value. Collects one row per field to the driver."""
    schema_rows = (
        df.select(F.explode("undeclared"))
        .groupBy("key")
        .agg(F.schema_of_variant_agg("value"))
        .collect()
    )
    schemas = {
        name: re.sub(
            r"`[^`]*`|OBJECT<", lambda m: _TYPE_NAME_REPLACEMENTS.get(m[0], m[0]), ddl
        )
        for name, ddl in schema_rows
    }
    field_types = {
        name: _to_storage_type(DataType.fromDDL(schemas[name]))
        for name in sorted(schemas)
    }
    return {name: dtype for name, dtype in field_types.items() if dtype is not None}


class EvolvingTable:
    """Curates JSON Lines into ``table``, keeping every undeclared top-level field as a typed column."""

    def __init__(self, table: CuratedTable):
        self._table = table
        self._folder = Folder(table.uri)

    def curate(self, lines: DataFrame, precision: int = DEFAULT_PRECISION) -> None:
        """Append one row per non-blank line of ``lines`` (``file_key``, ``line_text``) and overwrite the heatmap."""
        pings = parse_standard_fields(lines).selectExpr(
            *STANDARD_FIELDS, "file_key AS source_key", "undeclared"
        )
        with cached(curated_rows(pings, precision)) as curated_df:
            field_types = _infer_field_types(curated_df)
            column_names = self._register(field_types, curated_df.columns)
            typed_columns = (
                F.col("undeclared")[f]
                .try_cast(_fill_unknown_types(dtype))
                .alias(column_names[f])
                for f, dtype in field_types.items()
            )
            self._table.append(
                curated_df.select("*", *typed_columns).drop("undeclared")
            )
            write_heatmap(heatmap(curated_df, precision), self._table.uri)

    def read(self) -> DataFrame:
        """Return all rows with one column per field. Conflicting field names get a suffix such as ``_1``."""
        df, columns_by_field = self._table.read(), {}
        for name, (field, dtype) in self._columns().items():
            columns_by_field.setdefault(field, {})[name] = dtype
        for column_types in columns_by_field.values():
            target_type, (first_name, *other_names) = (
                _fill_unknown_types(reduce(_widen_types, column_types.values())),
                column_types,
            )
            # A failed load may have registered a column without writing it.
            values = [
                _cast_value(F.col(_quote_identifier(n)), dtype, target_type)
                for n, dtype in column_types.items()
                if n in df.columns
            ]
            df = df.withColumn(
                first_name, F.coalesce(*values, F.lit(None).cast(target_type))
            ).drop(*other_names)
        return df

    def _columns(self) -> dict[str, tuple[str, DataType]]:
        """Return the source field and type of each physical column, in registration order."""
        if not self._folder.exists(_FIELD_REGISTRY_FILE):
            return {}
        registry = StructType.fromJson(
            json.loads(self._folder.read(_FIELD_REGISTRY_FILE))
        )
        return {
            column.name: (column.metadata["field"], column.dataType)
            for column in registry
        }

    def _register(
        self, field_types: dict[str, DataType], standard_columns: list[str]
    ) -> dict[str, str]:
        """Return each field's physical column name, registering a column for every new (field, type) pair."""
        columns = self._columns()
        existing_columns = self._table.read([]).columns if self._table.exists() else []
        used_names = {
            name.lower()
            for name in (
                *columns,
                *existing_columns,
                *standard_columns,
                *_RESERVED_COLUMNS,
            )
        }
        for field, dtype in field_types.items():
            if (field, dtype) not in columns.values():
                base_name = field.lstrip("_") or "field"
                name = next(
                    n
                    for i in count()
                    if (n := f"{base_name}_{i}" if i else base_name).lower()
                    not in used_names
                )
                columns[name] = field, dtype
                used_names.add(name.lower())
        registry = [
            StructField(name, dtype, metadata={"field": field})
            for name, (field, dtype) in columns.items()
        ]
        self._folder.write(_FIELD_REGISTRY_FILE, StructType(registry).json().encode())
        return {
            field: name
            for name, (field, dtype) in columns.items()
            if field_types.get(field) == dtype
        }


def get_field_as(df: DataFrame, path: str, dtype: str) -> Column:
    """Return an ``EvolvingTable`` field or dotted path cast to ``dtype``, or null if the field does not exist."""
    name, *nested_path = path.split(".")
    if name not in df.columns:
        return F.lit(None).cast(dtype)
    return F.try_variant_get(
        F.to_variant_object(F.array(name)), ".".join(["$[0]", *nested_path]), dtype
    )
