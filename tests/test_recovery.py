"""Tests that jobs produce the same result when all executor state is lost mid-run."""

import time

import pytest

from mapstrata.frames import materialize
from mapstrata.plans import buildings, parking_areas, road_network
from tests.brute_force import parking, register, roads
from tests.compare import assert_rows


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (buildings.building_blocks, register.building_blocks),
        (road_network.garage_road_reach, roads.garage_road_reach),
    ],
)
def test_graph_jobs_recover_from_checkpoints(spark, awkward, losses, job, expected):
    assert_rows(job(spark, awkward.folder), expected(awkward))
    assert len(losses) > 3


def test_import_reparses_records_after_executor_loss(spark, awkward, store, losses):
    areas = parking_areas.parking_area_row_layer(spark, awkward.folder, store)
    assert_rows(areas, parking.parking_area_row_layer(awkward))
    assert len(losses) == 2


def test_checkpoint_removes_shuffle_files_and_preserves_config(spark):
    def list_shuffle_files():
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            path
            for path in disk_manager.getAllFiles().mkString("\n").splitlines()
            if path.endswith(".data")
        }

    initial_files = list_shuffle_files()
    initial_conf = spark.conf.getAll
    shuffled = spark.range(1000).repartition(4, "id")
    checkpointed = materialize(shuffled)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files:
        assert time.monotonic() < deadline
        time.sleep(0.05)
    assert spark.conf.getAll == initial_conf
    assert (
        sorted(checkpointed.collect()) == sorted(shuffled.collect())
        and list_shuffle_files() - initial_files
    )
