"""Tests for parking stay costs, checked against hand-calculated cases and a minute-by-minute simulation."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from mapstrata.plans.parking_fares import DAY_NAMES, parking_stay_cost
from tests.awkward import make_source_records, odata_entry, write_tables
from tests.brute_force.parking import is_valid_at, parking_fare_table
from tests.brute_force.tables import group_by, integer
from tests.compare import assert_rows

FRIDAY = datetime(2021, 10, 29)

# Fields: regulation, day, time frame, duration band, amount, step size, special day.
FARES = [
    ("R1", "VRIJDAG", (900, 1800), (0, 120), "2", 60, None),
    ("R1", "VRIJDAG", (900, 1800), (0, 120), "1", 60, None),
    ("R1", "VRIJDAG", (900, 1800), (120, 999999), "3", 60, None),
    ("R1", "VRIJDAG", (2300, 100), (0, 999999), "0.5", 30, None),
    ("R1", "ZATERDAG", (900, 1200), (0, 999999), "1", 60, None),
    ("R1", "ZATERDAG", (1100, 1300), (0, 999999), "10", 60, None),
    ("R1", "ZONDAG", (0, 2400), (0, 999999), None, 60, None),
    ("R1", "MAANDAG", (0, 2400), (0, 999999), "5", 60, None),
    ("R1", "FEESTDAG", (1200, 1300), (0, 999999), "7", 60, 20211101),
    ("R1", "FEESTDAG", (0, 2400), (0, 999999), "0", 0, None),
    ("R1", "WOENSDAG", (0, 2400), (0, 999999), "10", 1440, None),
    ("R1", "DONDERDAG", (0, 2400), (0, 999999), "10", 1440, None),
    ("R2", "DINSDAG", (0, 2400), (0, 999999), "1", 60, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    fares = [
        odata_entry(
            PARKINGFARE_ID=fare_id,
            AreaManagerId=7,
            RegulationId=regulation,
            DayTimeFrame=day,
            StartTimeTimeFrame=time_frame[0],
            EndTimeTimeFrame=time_frame[1],
            StartDurationFarePart=duration_band[0],
            EndDurationFarePart=duration_band[1],
            AmountFarePart=amount,
            StepSizeFarePart=step,
            DateSpecialDay=special_day,
        )
        for fare_id, (
            regulation,
            day,
            time_frame,
            duration_band,
            amount,
            step,
            special_day,
        ) in enumerate(FARES)
    ]
    regulations = [
        odata_entry(
            AreaManagerId=7,
            AreaId=area,
            RegulationId=regulation,
            StartAreaRegulation="20200101000000",
        )
        for area, regulation in (
            ("one", "R1"),
            ("both", "R1"),
            ("both", "R2"),
            ("unknown", "R3"),
        )
    ]
    records = make_source_records(fare_entries=fares, regulation_entries=regulations)
    return write_tables(tmp_path_factory.mktemp("fares"), source_records=records)


@pytest.mark.parametrize(
    ("hours_after_friday", "minutes", "holidays", "cost", "paid", "unpriced"),
    [
        pytest.param(
            8,
            70,
            [],
            2,
            10,
            0,
            id="a step that is begun is paid whole, at the dearer of two rival fares",
        ),
        pytest.param(
            15,
            240,
            [],
            7,
            180,
            0,
            id="the third hour is in the next band and the evening is free",
        ),
        pytest.param(
            24.5,
            60,
            [],
            Decimal("0.5"),
            30,
            0,
            id="a night fare runs on into the next day",
        ),
        pytest.param(
            33, 300, [], 13, 240, 0, id="overlapping frames charge no minute twice"
        ),
        pytest.param(
            134, 1200, [], 10, 1200, 0, id="a day ticket stays valid past midnight"
        ),
        pytest.param(50, 45, [], 0, 0, 45, id="a fare without an amount is reported"),
        pytest.param(72, 1440, [], 7, 60, 0, id="a special day replaces the weekday"),
        pytest.param(
            9,
            120,
            [date(2021, 10, 29)],
            0,
            0,
            0,
            id="a given holiday takes the undated holiday fare",
        ),
    ],
)
def test_costs_match_hand_calculated_cases(
    spark, folder, hours_after_friday, minutes, holidays, cost, paid, unpriced
):
    prices = parking_stay_cost(
        spark, folder, FRIDAY + timedelta(hours=hours_after_friday), minutes, holidays
    )
    by_area = {row.area_id: row for row in prices.collect()}
    assert (
        by_area["one"].cost,
        by_area["one"].paid_minutes,
        by_area["one"].unpriced_minutes,
    ) == (cost, paid, unpriced)
    assert (
        by_area["both"].cost,
        by_area["both"].least_cost,
        by_area["both"].n_regulations,
    ) == (cost, 0, 2)
    assert by_area["unknown"].cost is None


@pytest.mark.parametrize(
    "start", [datetime(2021, 10, 29, 14), datetime(2022, 4, 17, 22, 10)]
)
def test_sample_costs_match_per_minute_simulation(spark, sample, start):
    fares_by_regulation = group_by(parking_fare_table(sample), lambda fare: fare[1:3])
    minutes = 1200

    def simulate_cost(fares):
        minutes_by_rate = Counter()
        for elapsed in range(minutes):
            now = start + timedelta(minutes=elapsed)
            valid = [
                fare
                for fare in fares
                if (fare[4] or date.min) <= now.date() <= (fare[5] or date.max)
            ]
            today = [f for f in valid if f[6] == now.date()] or [
                f for f in valid if f[3] == DAY_NAMES[now.weekday()]
            ]
            active = [
                f
                for f in today
                if f[7] <= 60 * now.hour + now.minute < f[8] and f[9] <= elapsed < f[10]
            ]
            minutes_by_rate.update(
                fare[11:13] for fare in active[:1] if fare[11] and fare[12]
            )
        total = sum(
            (
                math.ceil(n / step) * amount
                for (step, amount), n in minutes_by_rate.items()
            ),
            Decimal(0),
        )
        return total.quantize(Decimal("0.01"), ROUND_HALF_UP)

    costs = {
        regulation: simulate_cost(fares)
        for regulation, fares in fares_by_regulation.items()
    }
    expected = []
    entries = sample.entries("regulation_entries")
    current = (
        entry
        for entry in entries
        if is_valid_at(entry["StartAreaRegulation"], entry["EndAreaRegulation"], start)
    )
    for (manager, area), regulations in group_by(
        current, lambda e: (integer(e["AreaManagerId"]), e["AreaId"])
    ).items():
        area_costs = [
            costs[key]
            for entry in regulations
            if (key := (manager, entry["RegulationId"])) in costs
        ]
        expected.append(
            (
                manager,
                area,
                max(area_costs, default=None),
                min(area_costs, default=None),
            )
        )
    prices = parking_stay_cost(spark, sample.folder, start, minutes)
    assert_rows(
        prices.select("area_manager_id", "area_id", "cost", "least_cost"), expected
    )
