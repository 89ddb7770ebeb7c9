"""Test that models beat their baselines on held-out rows, never train on them, and can be reloaded for scoring."""

import math
from collections import Counter
from datetime import UTC, datetime
from statistics import median

import pytest

from mapstrata.models import (
    building_year,
    fine_dust,
    garage_forecast,
    typology,
    unit_usage,
)
from mapstrata.sources.inputs import Inputs
from tests.awkward import write_tables
from tests.brute_force.parking import reports_with_occupancy
from tests.brute_force.register import known_year
from tests.brute_force.tables import group_by, mean
from tests.compare import assert_rows, collect_rows


def expected_split(key, label):
    return "unknown" if label is None else "train" if key % 5 else "test"


def assert_reported_metrics(store, model_name, errors, baseline_errors):
    (metrics,) = collect_rows(store.table(f"models/{model_name}/errors").read())
    assert (metrics.n_held_out, metrics.error) == (
        len(errors),
        pytest.approx(mean(errors)),
    )
    assert metrics.baseline_error == pytest.approx(mean(baseline_errors), rel=0.01)


def test_building_year_model(spark, tables, sample, store):
    scored_df = building_year.building_year_model(spark, tables.folder, store)
    rows_by_id = group_by(tables.rows("buildings"), lambda row: row.identificatie)
    years = {
        n: min(filter(None, (known_year(r.bouwjaar) for r in rows)), default=None)
        for n, rows in rows_by_id.items()
    }
    assert_rows(
        scored_df.drop("predicted_year"),
        [(n, expected_split(n, year), year) for n, year in years.items()],
    )
    by_split = group_by(collect_rows(scored_df), lambda row: row.role)
    assert all(
        math.isfinite(row.predicted_year) for rows in by_split.values() for row in rows
    )
    if tables is sample:
        train_median = median(row.known_year for row in by_split["train"])
        errors = [abs(row.predicted_year - row.known_year) for row in by_split["test"]]
        baseline_errors = [
            abs(train_median - row.known_year) for row in by_split["test"]
        ]
        assert mean(errors) <= 0.4 * mean(baseline_errors)
        assert_reported_metrics(store, building_year.MODEL, errors, baseline_errors)


def test_building_year_model_ignores_test_labels_and_reloads_from_store(
    spark, sample, store, tmp_path
):
    expected = collect_rows(
        building_year.building_year_model(spark, sample.folder, store).select(
            "id", "predicted_year"
        )
    )
    relabelled = [
        vars(row) | ({} if row.identificatie % 5 else {"bouwjaar": 1600})
        for row in sample.rows("buildings")
    ]
    folder = write_tables(tmp_path, buildings=relabelled[::-1])
    assert_rows(
        building_year.building_year_model(spark, folder).select("id", "predicted_year"),
        expected,
    )
    features_df = building_year.extract_building_features(
        Inputs(spark, folder).table("buildings")
    )
    assert_rows(
        building_year.score(store, features_df).select("id", "predicted_year"), expected
    )


def test_unit_usage_model(spark, tables, sample, store):
    scored_df = unit_usage.unit_usage_model(spark, tables.folder, store)
    usages_by_id = group_by(tables.rows("unit_usages"), lambda row: row.identificatie)
    expected = []
    for unit_id in {row.identificatie for row in tables.by_sql("unit_rows")}:
        usages = {row.gebruiksdoel for row in usages_by_id[unit_id]} - {None}
        label = min(usages) if len(usages) == 1 else None
        expected.append(
            (
                unit_id,
                "mixed" if len(usages) > 1 else expected_split(unit_id, label),
                label,
            )
        )
    assert_rows(scored_df.drop("predicted_usage"), expected)
    by_split = group_by(collect_rows(scored_df), lambda row: row.role)
    train_label_counts = Counter(row.known_usage for row in by_split["train"])
    assert all(
        row.predicted_usage in train_label_counts
        for rows in by_split.values()
        for row in rows
    )
    if tables is sample:
        errors = [row.predicted_usage != row.known_usage for row in by_split["test"]]
        baseline_errors = [
            train_label_counts.most_common(1)[0][0] != row.known_usage
            for row in by_split["test"]
        ]
        assert sum(errors) <= 0.8 * sum(baseline_errors)
        assert_reported_metrics(store, unit_usage.MODEL, errors, baseline_errors)


def test_unit_usage_model_ignores_test_labels_and_duplicates(spark, sample, tmp_path):
    expected = collect_rows(
        unit_usage.unit_usage_model(spark, sample.folder).select(
            "id", "predicted_usage"
        )
    )
    tables = {
        name: list(map(vars, sample.rows(name)))
        for name in ("address_objects", "unit_buildings", "buildings")
    }
    usages = [
        vars(row) | ({} if row.identificatie % 5 else {"gebruiksdoel": "x"})
        for row in sample.rows("unit_usages")
    ]
    folder = write_tables(
        tmp_path,
        **{name: rows + rows[:500] for name, rows in tables.items()},
        unit_usages=usages * 2,
    )
    assert_rows(
        unit_usage.unit_usage_model(spark, folder).select("id", "predicted_usage"),
        expected,
    )


def test_unit_usage_model_supports_high_cardinality_labels(spark, tmp_path):
    units = [
        {"identificatie": n, "objecttype": "verblijfsobject", "oppervlakte": 2 + n}
        for n in range(625)
    ]
    usages = [{"identificatie": n, "gebruiksdoel": f"usage {n}"} for n in range(625)]
    folder = write_tables(tmp_path, address_objects=units, unit_usages=usages)
    rows = collect_rows(unit_usage.unit_usage_model(spark, folder))
    train_labels = {row.known_usage for row in rows if row.role == "train"}
    assert (len(rows), len(train_labels)) == (625, 500) and {
        row.predicted_usage for row in rows
    } <= train_labels


def test_pm25_imputation_model(spark, tables, sample, store):
    scored_df = fine_dust.sensor_gap_model(spark, tables.folder, store)
    valid_readings = [
        r
        for r in tables.by_sql("distinct_readings")
        if r.pm10 is not None and r.pm10 >= 0
    ]
    labels = {
        r.reading_no: r.pm25 if (r.pm25 or 0) >= 0 else None for r in valid_readings
    }
    assert_rows(
        scored_df.drop("predicted_pm25"),
        [(n, expected_split(n, pm25), pm25) for n, pm25 in labels.items()],
    )
    by_split = group_by(collect_rows(scored_df), lambda row: row.role)
    assert all(
        0 <= row.predicted_pm25 < math.inf for rows in by_split.values() for row in rows
    )
    if tables is sample:
        train_median = median(row.known_pm25 for row in by_split["train"])
        errors = [abs(row.predicted_pm25 - row.known_pm25) for row in by_split["test"]]
        baseline_errors = [
            abs(train_median - row.known_pm25) for row in by_split["test"]
        ]
        assert mean(errors) <= 0.25 * mean(baseline_errors)
        assert_reported_metrics(store, fine_dust.MODEL, errors, baseline_errors)


def test_garage_forecast(spark, tables, sample, store):
    scored_df = garage_forecast.garage_occupancy_forecast(spark, tables.folder, store)
    cutoff = datetime(2021, 11, 1, tzinfo=UTC)
    history = group_by(
        (pair for pair in reports_with_occupancy(tables) if pair[0].time < cutoff),
        lambda pair: pair[0].id,
    )
    held_out = [
        (r.id, r.time, value)
        for r, value in reports_with_occupancy(tables)
        if r.time >= cutoff and r.id in history
    ]
    assert_rows(scored_df.drop("forecast"), held_out)
    rows = collect_rows(scored_df)
    assert all(0 <= row.forecast <= 1 for row in rows)
    if tables is sample:
        errors = [abs(row.forecast - row.occupancy) for row in rows]
        baseline_errors = [
            abs(mean([value for _, value in history[row.id]]) - row.occupancy)
            for row in rows
        ]
        assert mean(errors) <= 0.5 * mean(baseline_errors)
        assert_reported_metrics(store, garage_forecast.MODEL, errors, baseline_errors)


def test_neighbourhood_clustering(spark, tables, sample, store):
    shares = {
        r.record_no: [getattr(r, name) for name in typology.PROFILE_COLUMNS]
        for r in tables.rows("region_shapes")
        if r.dataset == "buurt"
    }
    profiles = {
        n: tuple(values)
        for n, values in shares.items()
        if None not in values and min(values) >= 0
    }
    rows = collect_rows(typology.neighbourhood_typology(spark, tables.folder, store))
    clusters = group_by(rows, lambda row: row.cluster)
    centroids = {
        n: [mean(values) for values in zip(*(profiles[r.record_no] for r in members))]
        for n, members in clusters.items()
    }
    assert sorted(row.record_no for row in rows) == sorted(profiles)
    assert sorted(clusters) == list(range(min(5, len(set(profiles.values())))))
    assert all(
        row.distance
        == pytest.approx(math.dist(profiles[row.record_no], centroids[row.cluster]))
        for row in rows
    )
    assert_rows(
        store.table("models/neighbourhood_types").read(),
        [(n, len(clusters[n]), *centroids[n]) for n in clusters],
    )
    if tables is sample:
        global_mean = [mean(values) for values in zip(*profiles.values())]
        assert sum(row.distance**2 for row in rows) <= 0.3 * sum(
            math.dist(p, global_mean) ** 2 for p in profiles.values()
        )


@pytest.mark.parametrize("n_profiles", [1, 3, 5])
def test_up_to_five_distinct_profiles_get_separate_clusters(
    spark, tmp_path, n_profiles
):
    values = [0, 1, 2, 3, 90][:n_profiles] * 3
    records = [
        {
            "record_no": n,
            "dataset": "buurt",
            **dict.fromkeys(typology.PROFILE_COLUMNS, v),
        }
        for n, v in enumerate(values)
    ]
    rows = collect_rows(
        typology.neighbourhood_typology(
            spark, write_tables(tmp_path, region_shapes=records)
        )
    )
    assert {row.cluster for row in rows} == set(range(n_profiles))
    assert {row.distance for row in rows} == {0}
