"""SQL predicates for string columns."""

from mapstrata.functions.sql import literal


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def is_blank(text: str) -> str:
    """Check whether the string is null, empty or only ASCII whitespace."""
    is_whitespace = matches(text, r"\s*+")
    return f"coalesce({is_whitespace}, true)"


def is_json_object(text: str) -> str:
    """Check whether the string is exactly one strict JSON object, with no trailing content.

    Spark stops parsing after the first value, so the string is wrapped in an array that ends with a sentinel.
    The parser only reaches the sentinel if there is no trailing content.
    """
    wrapped_json = f"""concat('[', {text}, ',{{"_end_of_text":"1"}}]')"""
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    sentinel_values = f"from_json({wrapped_json}, 'ARRAY<STRUCT<_end_of_text: STRING>>', {strict_options})._end_of_text"
    object_start_pattern = literal(r"\A\s*+\{")
    return f"coalesce({text} RLIKE {object_start_pattern} AND {sentinel_values} = array(NULL, '1'), false)"
