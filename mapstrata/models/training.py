"""Shared model utilities: a deterministic train/test split, evaluation against a baseline, and persistence."""

import logging
import uuid

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mapstrata.frames import aliased_columns
from mapstrata.sinks.store import Store, Table

log = logging.getLogger(__name__)


def role(key_col: str, label_col: str) -> str:
    """Return SQL for a deterministic split: `unknown` for null labels, `test` for one key in five, else `train`."""
    return f"CASE WHEN {label_col} IS NULL THEN 'unknown' WHEN {key_col} % 5 = 0 THEN 'test' ELSE 'train' END"


def report_errors(
    store: Store, model_name: str, test_df: DataFrame, error: str, baseline_error: str
) -> None:
    """Log the mean model and baseline errors on the test set and write them to `models/<model_name>/errors`."""
    metrics = aliased_columns(
        n_held_out="count(*)",
        error=f"avg({error})",
        baseline_error=f"avg({baseline_error})",
    )
    table = store.table(f"models/{model_name}/errors")
    table.replace(test_df.agg(*metrics))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Model %s on %d held-out rows: error %s, baseline %s",
            model_name,
            *table.read().first(),
        )


def save_model(
    store: Store, model_name: str, model: MLWritable, **metadata: object
) -> None:
    """Save an MLlib model to a new folder, then register it as the current version with its scoring metadata."""
    folder = f"models/{model_name}/fitted/saved/{uuid.uuid4().hex}"
    model.save(f"{store.root}/{folder}")
    Table(
        store, f"models/{model_name}/fitted", description={"folder": folder, **metadata}
    ).create(StructType())


def find_current_model(store: Store, model_name: str) -> tuple[str, dict]:
    """Return the path and metadata of the current MLlib model."""
    version = store.table(f"models/{model_name}/fitted").current()
    if version is None:
        raise FileNotFoundError(f"Model {model_name} was never trained in {store.root}")
    return f"{store.root}/{version.description['folder']}", dict(version.description)
