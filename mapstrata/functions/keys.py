"""Labels, join keys and stable IDs, shared by independent jobs so that their objects can be linked."""

from mapstrata.functions.sql import literal
from mapstrata.functions.text import is_blank

COUNTRY_ID = "nederland"

# Region IDs generated for records that have neither a name nor a code.
NAMELESS_MUNICIPALITY_ID = "nl."
NAMELESS_NEIGHBOURHOOD_ID = "nl.."


def address_label(street: str, number: str, letter: str, addition: str) -> str:
    """Format a label like `Kade 12 B III`, skipping nulls. A null number gives just the street; a null street gives null."""
    full_label = f"concat_ws(' ', {street}, string({number}), {letter}, {addition})"
    return f"IF({street} IS NULL OR {number} IS NULL, {street}, {full_label})"


def number_key(number: str, letter: str, addition: str) -> str:
    """Build a house number key like `12biii`, or null if the number is null.

    The key has no separators, so number 1 with addition `2` collides with number 12.
    """
    return address_key("''", number, letter, addition)


def address_key(postcode: str, number: str, letter: str, addition: str) -> str:
    """Concatenate the postcode and house number key, e.g. `1000aa12b`; null if the postcode or number is null."""
    return f"lower(concat({postcode}, string({number}), concat_ws('', {letter}, {addition})))"


def postcode_prefix(postcode: str, level: int) -> str:
    """Return the first four or five characters of a postcode, or the full, unmodified postcode at level 6."""
    if level not in (4, 5, 6):
        raise ValueError(f"Postcode levels are 4, 5 and 6, not {level}")
    return postcode if level == 6 else f"substring({postcode}, 1, {level})"


def composite_key(*pieces: str) -> str:
    """Build a dot-separated key. Null components become empty strings, so their separators are preserved."""
    return (
        "concat_ws('.', "
        + ", ".join(f"coalesce({piece}, '')" for piece in pieces)
        + ")"
    )


def province_id(name: str) -> str:
    """Build the ID `nl.prov.<lowercase name>`."""
    return composite_key("'nl.prov'", f"lower({name})")


def municipality_id(name: str, code: str) -> str:
    """Build the ID `nl.<name>`, falling back to `nl.<code>` if the name is blank."""
    return composite_key("'nl'", f"IF({is_blank(name)}, {code}, {name})")


def district_id(
    municipality_name: str, name: str, municipality_code: str, code: str
) -> str:
    """Build the ID `nl.<municipality>.<district>` from names, falling back to codes if both names are null or empty."""
    name_key = composite_key("'nl'", municipality_name, name)
    code_key = composite_key("'nl'", municipality_code, code)
    return (
        f"IF(concat_ws('', {municipality_name}, {name}) = '', {code_key}, {name_key})"
    )


def neighbourhood_id(code: str, name: str) -> str:
    """Build the ID `nl.<code>.<name>`."""
    return composite_key("'nl'", code, name)


def object_id(layer: str, local_id: str) -> str:
    """Build the cross-layer object ID `<layer>:<local id>`. `layer` is a plain name, not a SQL expression."""
    if ":" in layer:
        raise ValueError(f"A layer name can't hold a colon: {layer!r}")
    return f"concat({literal(layer + ':')}, string({local_id}))"
