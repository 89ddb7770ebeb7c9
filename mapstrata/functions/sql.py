"""Helpers for safely building Spark SQL expressions."""


def quoted(name: str) -> str:
    """Quote a column or field name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a value as a SQL literal. Floats become doubles rather than decimals; None becomes a null string."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if isinstance(value, str):
        # Escape "${" to prevent Spark's variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def struct_of(**fields: str) -> str:
    """Build a `named_struct` expression with the given fields, in order."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
