"""Configuration for the CLI and import runs."""

import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path

from pyspark.sql import SparkSession

from mapstrata.functions.projection import needs_conversion
from mapstrata.plans.deliveries import Delivery
from mapstrata.sources.database import Database
from mapstrata.sources.datasets import ARCHIVE_DATASETS, TABLE_OF_DATASET
from mapstrata.sources.inputs import Inputs
from mapstrata.specs import DEFAULT_BASE_URI, DEFAULT_ENDPOINT_CODE

CONFIG_ENV_VAR = "MAPSTRATA_CONFIG"


class ConfigError(ValueError):
    """Raised when the configuration is missing or invalid."""


@dataclass(frozen=True)
class Config:
    """Settings for the input sources, the output store and the base URI of published layers."""

    store: str
    tables: str | None = None
    folders: Mapping[str, str] = field(default_factory=dict)
    database: Database | None = None
    csv_header: bool = True
    csv_line_breaks: bool = True
    register_dump: str | None = None
    srids: Mapping[str, int] = field(default_factory=dict)
    deliveries: Sequence[Delivery] = ()
    base_uri: str = DEFAULT_BASE_URI
    endpoint_code: str = DEFAULT_ENDPOINT_CODE

    def __post_init__(self) -> None:
        if not self.store:
            raise ConfigError("The configuration must name a store")
        if unknown := sorted(set(self.folders) - set(TABLE_OF_DATASET)):
            raise ConfigError(
                f"Folders are given for unknown datasets: {', '.join(unknown)}"
            )
        if unknown := sorted(set(self.srids) - {"road_segments", *ARCHIVE_DATASETS}):
            raise ConfigError(
                f"No coordinate system can be chosen for: {', '.join(unknown)}"
            )
        for srid in self.srids.values():
            needs_conversion(srid)

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "Config":
        """Load the configuration from the JSON file at `path`, falling back to `MAPSTRATA_CONFIG`."""
        path = path or os.environ.get(CONFIG_ENV_VAR)
        if not path:
            raise ConfigError(f"Pass a configuration file or set {CONFIG_ENV_VAR}")
        try:
            settings = dict(json.loads(Path(path).read_text(encoding="utf-8")))
            database = settings.pop("database", None)
            deliveries = [
                Delivery(**delivery) for delivery in settings.pop("deliveries", ())
            ]
            return cls(
                **settings,
                database=Database(**database) if database else None,
                deliveries=deliveries,
            )
        except (OSError, TypeError, ValueError) as error:
            raise ConfigError(
                f"The configuration in {path} can't be used: {error}"
            ) from error

    def inputs(self, spark: SparkSession) -> Inputs:
        common_fields = {option.name for option in fields(Inputs)} & {
            option.name for option in fields(self)
        }
        return Inputs(spark, **{name: getattr(self, name) for name in common_fields})
