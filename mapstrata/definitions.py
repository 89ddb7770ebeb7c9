"""Reference SQL definitions of job results, in DuckDB's dialect. The tests compare job output against them."""

import re
from importlib.resources import files

_SQL_DIRS = [files("mapstrata") / package / "sql" for package in ("plans", "streaming")]


def load_sql(name: str) -> str:
    """Load `<name>.sql`, recursively replacing each `${other}` placeholder with the contents of `<other>.sql`."""
    for sql_dir in _SQL_DIRS:
        if (sql_file := sql_dir / f"{name}.sql").is_file():
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: load_sql(match[1]),
                sql_file.read_text(encoding="utf-8"),
            )
    raise KeyError(f"There is no SQL definition of {name}")
