"""Layer and field metadata specifications."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace
from typing import Any

DEFAULT_BASE_URI = "https://data.example/"
DEFAULT_ENDPOINT_CODE = "demo"


def _filter_known_fields(values: Mapping[str, Any], spec_class: type) -> dict[str, Any]:
    return {
        field.name: values[field.name]
        for field in fields(spec_class)
        if field.name in values
    }


@dataclass(frozen=True)
class FieldSpec:
    """Metadata for a single layer field. Units are labels only; values are never converted."""

    name: str
    type: str | None = None
    description: str | None = None
    unit: str | None = None
    lang: str | None = None
    equivalent_property: str | None = None

    def metadata(self) -> dict[str, str]:
        """Return the non-null properties, excluding the name, as Spark column metadata."""
        return {
            key: value
            for key, value in asdict(self).items()
            if key != "name" and value is not None
        }


@dataclass(frozen=True)
class LayerSpec:
    """Metadata for a layer. `omit_nulls` controls whether null attributes are dropped from published objects."""

    name: str
    title: str | None = None
    description: str | None = None
    data_sources: tuple[str, ...] = ()
    category: str | None = None
    subcategory: str | None = None
    rdf_type: str | None = None
    licence: str | None = None
    owner: str | None = None
    webservice_url: str | None = None
    update_rate: int | None = None
    context: Mapping[str, Any] | None = None
    fields: tuple[FieldSpec, ...] = ()
    omit_nulls: bool = False

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> "LayerSpec":
        """Build a spec from parsed JSON. Unknown keys are ignored; `update_rate` may be a string."""
        field_dicts = (
            field
            for field in values.get("fields") or ()
            if isinstance(field, Mapping) and field.get("name")
        )
        rate = str(values.get("update_rate")).strip(" ").removeprefix("+")
        converted = {
            "fields": tuple(
                FieldSpec(**_filter_known_fields(field, FieldSpec))
                for field in field_dicts
            ),
            "data_sources": tuple(values.get("data_sources") or ()),
            "update_rate": int(rate) if rate.isdecimal() else None,
        }
        return cls(**_filter_known_fields(values, cls) | converted)

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    def field(self, name: str) -> FieldSpec | None:
        """Return the field with the given name (case-insensitive), or None if there is no match."""
        return next(
            (field for field in self.fields if field.name.lower() == name.lower()), None
        )

    def with_default_types(self, types: Mapping[str, str]) -> "LayerSpec":
        """Return a copy with default types applied to untyped fields and any missing fields added."""
        types_by_name = {name.lower(): field_type for name, field_type in types.items()}
        existing = [
            replace(field, type=field.type or types_by_name.get(field.name.lower()))
            for field in self.fields
        ]
        added = [
            FieldSpec(name, field_type)
            for name, field_type in types.items()
            if self.field(name) is None
        ]
        return replace(self, fields=(*existing, *added))

    def with_vocabulary(self, base_uri: str, endpoint_code: str) -> "LayerSpec":
        """Return a copy whose JSON-LD context points to the layer's field vocabulary URI."""
        return replace(
            self,
            context={"@vocab": f"{base_uri}{endpoint_code}/layers/{self.name}/fields/"},
        )
