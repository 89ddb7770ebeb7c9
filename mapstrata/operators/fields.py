"""Select, rename, cast and filter the fields of flat records. Names may contain dots and are case-insensitive."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapstrata.frames import aliased_columns, with_columns
from mapstrata.functions.sql import literal, quoted
from mapstrata.functions.typed import finite_or_null, cast_to_declared_type
from mapstrata.specs import LayerSpec


def select_fields(records: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named fields in the given order."""
    return records.select([quoted(name) for name in names])


def rename_fields(records: DataFrame, renames: Mapping[str, str | None]) -> DataFrame:
    """Rename the given fields, leaving the rest unchanged. Fields mapped to None are dropped."""
    new_names = {old.lower(): new for old, new in renames.items()}
    field_mapping = {
        column: new_names.get(column.lower(), column) for column in records.columns
    }
    return remap_fields(
        records, {old: new for old, new in field_mapping.items() if new is not None}
    )


def remap_fields(records: DataFrame, field_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename fields using a mapping. Unmapped fields are dropped; entries for missing fields are ignored."""
    existing_columns = {column.lower() for column in records.columns}
    return records.select(
        aliased_columns(
            **{
                new: quoted(old)
                for old, new in field_mapping.items()
                if old.lower() in existing_columns
            }
        )
    )


def cast_fields(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast fields of a trusted source to SQL types. An invalid value fails the job, regardless of ANSI mode."""

    def strict_cast(name: str, sql_type: str) -> str:
        error_expr = f"raise_error(concat({literal(f'{name} holds a value that is no {sql_type}: ')}, {quoted(name)}))"
        return f"IF({quoted(name)} IS NULL, NULL, coalesce(try_cast({quoted(name)} AS {sql_type}), {error_expr}))"

    return with_columns(
        records,
        **{name: strict_cast(name, sql_type) for name, sql_type in types.items()},
    )


def nullify_non_finite(records: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double field."""
    return with_columns(
        records,
        **{
            name: finite_or_null(quoted(name))
            for name, dtype in records.dtypes
            if dtype == "double"
        },
    )


def apply_field_specs(records: DataFrame, spec: LayerSpec) -> DataFrame:
    """Rename and cast string fields as declared in the layer spec. Undeclared fields pass through.

    Values that can't be cast become null. Descriptions and units are stored in the column metadata, which Parquet
    preserves.
    """
    columns = []
    for column in records.columns:
        if field := spec.field(column):
            cast_column = F.expr(cast_to_declared_type(quoted(column), field.type))
            columns.append(cast_column.alias(field.name, metadata=field.metadata()))
        else:
            columns.append(quoted(column))
    return records.select(columns)


def filter_not_null(records: DataFrame, column: str) -> DataFrame:
    """Keep records where the given field or geometry is not null. Empty strings and empty geometries are kept."""
    return records.filter(f"{quoted(column)} IS NOT NULL")


def drop_empty_keys(
    records: DataFrame, key: str, empty_key: str, condition: str = "true"
) -> DataFrame:
    """Drop records matching `condition` whose key is `empty_key`, the value it has when all its parts are missing."""
    return records.filter(
        f"NOT ({quoted(key)} <=> {literal(empty_key)} AND {condition})"
    )
