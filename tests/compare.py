"""Compare results with expected rows, ignoring row order and allowing floating-point tolerance."""

import json
import math
from types import SimpleNamespace

import pyarrow as pa


def _to_arrow(df):
    return df if isinstance(df, pa.Table) else df.toArrow()


def collect_rows(df):
    """Collect rows as objects with attribute access. Unlike `collect`, this keeps timestamps timezone-aware."""
    return [SimpleNamespace(**row) for row in _to_arrow(df).to_pylist()]


def is_close(found, expected):
    """Compare recursively with floating-point tolerance. Strings are parsed as JSON where a dict is expected."""
    if isinstance(expected, dict):
        found = json.loads(found) if isinstance(found, str) else found
        keys_match = isinstance(found, dict) and found.keys() == expected.keys()
        return keys_match and all(
            is_close(found[key], value) for key, value in expected.items()
        )
    if isinstance(expected, list | tuple):
        return (
            isinstance(found, list | tuple)
            and len(found) == len(expected)
            and all(map(is_close, found, expected))
        )
    if isinstance(found, float) and isinstance(expected, float | int):
        return math.isclose(
            found, expected, rel_tol=1e-11 if 3 < expected < 54 else 1e-7, abs_tol=1e-7
        )
    return found == expected


def _sort_rows(rows, is_double):
    """Sort by non-double columns first, since rounding differences in doubles could reorder rows."""

    def sort_key(row):
        sortable = [
            None if isinstance(value, dict) or str(value).startswith("{") else value
            for value in row
        ]
        exact = [value for value, double in zip(sortable, is_double) if not double]
        rounded = [
            value and round(value, 9)
            for value, double in zip(sortable, is_double)
            if double
        ]
        return [(value is None, value) for value in exact + rounded]

    return sorted(
        (
            list(vars(row).values() if isinstance(row, SimpleNamespace) else row)
            for row in rows
        ),
        key=sort_key,
    )


def assert_rows(df, expected):
    """Assert that a DataFrame or Arrow table has exactly the expected rows, each given as values in column order."""
    table = _to_arrow(df)
    is_double = [pa.types.is_float64(dtype) for dtype in table.schema.types]
    actual = _sort_rows(collect_rows(table), is_double)
    expected = _sort_rows(expected, is_double)
    for row, expected_row in zip(actual, expected):
        columns = zip(table.column_names, row, expected_row, strict=True)
        differences = {
            column: (value, target)
            for column, value, target in columns
            if not is_close(value, target)
        }
        assert (
            not differences
        ), f"in the row starting {row[:2]}, found and expected: {str(differences)[:900]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
