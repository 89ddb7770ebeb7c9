"""Calculate parking costs. Areas have dated regulations, which define fares by day, time frame and duration."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, materialize, with_columns
from mapstrata.functions.sql import struct_of
from mapstrata.functions.typed import (
    clock_minutes,
    is_valid_at,
    typed_compact_date,
    typed_decimal,
    typed_integer,
)
from mapstrata.operators.joins import look_up
from mapstrata.operators.ordering import descending, distinct_on
from mapstrata.plans.importer import write_table_with_rejects
from mapstrata.plans.parking_areas import DEFAULT_MOMENT
from mapstrata.sinks.store import Target
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.sources.records import parse_odata_fields, readable

# The feed's labels for the days of the week (starting on Monday) and for public holidays.
DAY_NAMES = (
    "MAANDAG",
    "DINSDAG",
    "WOENSDAG",
    "DONDERDAG",
    "VRIJDAG",
    "ZATERDAG",
    "ZONDAG",
)
HOLIDAY = "FEESTDAG"

_OPEN_END_YEAR = 2999
_MINUTES_PER_DAY = 1440
_AREA_KEYS = ["area_manager_id", "area_id"]
_REGULATION_KEYS = ["area_manager_id", "regulation_id"]

_REGULATION_FIELDS = (
    "AreaManagerId",
    "AreaId",
    "RegulationId",
    "StartAreaRegulation",
    "EndAreaRegulation",
)
_FARE_FIELDS = """
    PARKINGFARE_ID AreaManagerId RegulationId StartDateRegulation EndDateRegulation StartDurationFarePart
    EndDurationFarePart AmountFarePart StepSizeFarePart StartTimeTimeFrame EndTimeTimeFrame DayTimeFrame DateSpecialDay
""".split()


def typed_fares(parsed: DataFrame) -> DataFrame:
    """Cast fare fields and keep the last readable entry per fare.

    Invalid dates and times, and open-ended sentinel dates, become null.
    """
    date_fields = {
        "valid_from": "StartDateRegulation",
        "valid_to": "EndDateRegulation",
        "special_day": "DateSpecialDay",
    }
    time_fields = {
        "start_minute": "StartTimeTimeFrame",
        "end_minute": "EndTimeTimeFrame",
    }
    duration_fields = {
        "from_duration": "StartDurationFarePart",
        "to_duration": "EndDurationFarePart",
        "step_minutes": "StepSizeFarePart",
    }
    entries = readable(parsed).select(
        "record_no",
        *aliased_columns(
            fare_id=typed_integer("attributes.PARKINGFARE_ID"),
            area_manager_id=typed_integer("attributes.AreaManagerId"),
            regulation_id="attributes.RegulationId",
            day="attributes.DayTimeFrame",
            **{
                name: typed_compact_date(f"attributes.{field}")
                for name, field in date_fields.items()
            },
            **{
                name: typed_integer(f"attributes.{field}", "INT")
                for name, field in (time_fields | duration_fields).items()
            },
            amount=typed_decimal("attributes.AmountFarePart"),
        ),
    )
    return with_columns(
        distinct_on(
            entries.filter("fare_id IS NOT NULL"), ["fare_id"], descending("record_no")
        ).drop("record_no"),
        **{
            name: f"IF(year({name}) = {_OPEN_END_YEAR}, NULL, {name})"
            for name in date_fields
        },
        **{name: clock_minutes(name) for name in time_fields},
    )


def parking_fare_table(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Write the fare feed to the `parking_fares` table, with parsed dates, times in minutes and decimal amounts."""
    return write_table_with_rejects(
        spark,
        store,
        "parking_fares",
        _parse_fare_entries(Inputs.of(spark, source)),
        typed_fares,
    )


def _parse_fare_entries(inputs: Inputs) -> DataFrame:
    return parse_odata_fields(inputs.records("fare_entries"), _FARE_FIELDS)


def _read_fares(inputs: Inputs) -> DataFrame:
    return typed_fares(_parse_fare_entries(inputs))


def _get_active_regulations(inputs: Inputs, moment: datetime) -> DataFrame:
    """Return the distinct regulations active in each area at `moment`."""
    entries = readable(
        parse_odata_fields(inputs.records("regulation_entries"), _REGULATION_FIELDS)
    )
    active_entries = entries.filter(
        is_valid_at(
            "attributes.StartAreaRegulation", "attributes.EndAreaRegulation", moment
        )
    )
    columns = aliased_columns(
        area_manager_id=typed_integer("attributes.AreaManagerId"),
        area_id="attributes.AreaId",
        regulation_id="attributes.RegulationId",
    )
    return active_entries.select(columns).dropna(subset=_AREA_KEYS).distinct()


def _is_valid_on(date_expr: str) -> str:
    return f"coalesce(valid_from <= {date_expr}, true) AND coalesce({date_expr} <= valid_to, true)"


def parking_tariffs_at(
    spark: SparkSession, source: Source, moment: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Return each area's highest hourly rate for an arrival at `moment`."""
    inputs = Inputs.of(spark, source)
    minute = 60 * moment.hour + moment.minute
    applicable_fares = (
        _read_fares(inputs)
        .filter(_is_valid_on(f"DATE '{moment.date()}'"))
        .filter(
            f"day = '{DAY_NAMES[moment.weekday()]}' AND start_minute <= {minute} AND {minute} < end_minute"
        )
        .filter("from_duration = 0 AND step_minutes > 0 AND amount IS NOT NULL")
    )
    rates = applicable_fares.groupBy(_REGULATION_KEYS).agg(
        *aliased_columns(n="count(*)", rate="max(double(amount) * 60 / step_minutes)")
    )
    aggregations = aliased_columns(
        n_regulations="count(regulation_id)",
        n_fares="coalesce(sum(n), 0)",
        hourly_rate="max(rate)",
    )
    return (
        look_up(
            _get_active_regulations(inputs, moment), rates, _REGULATION_KEYS, "left"
        )
        .groupBy(_AREA_KEYS)
        .agg(*aggregations)
    )


def _stay_calendar(start: datetime, minutes: int, holidays: Collection[date]) -> str:
    """Return a SQL array of the days in a stay, with `midnight` as an offset in minutes from arrival.

    The preceding day is included because its overnight fares may still apply.
    """
    arrival_minute = 60 * start.hour + start.minute
    days = {
        offset: start.date() + timedelta(offset)
        for offset in range(-1, (arrival_minute + minutes - 1) // _MINUTES_PER_DAY + 1)
    }
    entries = (
        struct_of(
            on_date=f"DATE '{day}'",
            weekday=f"'{DAY_NAMES[day.weekday()]}'",
            is_holiday=str(day in holidays),
            midnight=str(offset * _MINUTES_PER_DAY - arrival_minute),
        )
        for offset, day in days.items()
    )
    return f"array({', '.join(entries)})"


def _get_chargeable_intervals(
    fares: DataFrame, calendar_expr: str, minutes: int
) -> DataFrame:
    """Return each regulation's fare intervals within a stay, with `since` and `until` in minutes from arrival."""
    frame_end_expr = (
        f"end_minute + IF(end_minute < start_minute, {_MINUTES_PER_DAY}, 0)"
    )
    daily_fares = with_columns(
        fares.dropna(subset=["start_minute", "end_minute"]).selectExpr(
            "*", f"inline({calendar_expr})"
        ),
        is_special=f"coalesce(special_day = on_date, day <=> '{HOLIDAY}' AND is_holiday)",
        since="greatest(midnight + start_minute, from_duration, 0)",
        until=f"least(midnight + {frame_end_expr}, to_duration, {minutes})",
    ).filter(
        f"{_is_valid_on('on_date')} AND (is_special OR day = weekday AND special_day IS NULL)"
    )

    # Aggregating leaves at most one row per regulation and interval, regardless of the number of fares.
    max_fare_expr = (
        "max(struct(try_divide(amount, step_minutes) AS rate, amount, step_minutes))"
    )
    intervals = daily_fares.groupBy(
        *_REGULATION_KEYS, "on_date", "is_special", "since", "until"
    ).agg(*aliased_columns(fare=max_fare_expr))
    partition_clause = f"PARTITION BY {', '.join(_REGULATION_KEYS)}"
    flagged_intervals = with_columns(
        intervals, has_special=f"any(is_special) OVER ({partition_clause}, on_date)"
    )
    applicable_intervals = flagged_intervals.filter(
        "is_special = has_special AND since < until"
    )
    preceding_window = f"{partition_clause} ORDER BY since, fare DESC, until ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return with_columns(
        applicable_intervals,
        since=f"greatest(since, max(until) OVER ({preceding_window}))",
    ).filter("since < until")


def parking_stay_cost(
    spark: SparkSession,
    source: Source,
    start: datetime = DEFAULT_MOMENT,
    minutes: int = 20 * 60,
    holidays: Collection[date] = (),
) -> DataFrame:
    """Calculate the cost of a stay in each area, using the regulations active on arrival.

    A fare bills the part of the stay within its time frame and duration band, rounded up to whole steps. No minute
    is billed twice: the remainder of a step carries over to later intervals with the same amount and step size, even
    past midnight. Special-day fares, or undated holiday fares on one of the `holidays`, override that day's regular
    fares. `cost` is the maximum across regulations and `least_cost` the minimum; both are null if none of the area's
    regulations has fares. `unpriced_minutes` counts minutes whose fare has no valid amount or step size.
    """
    if minutes < 1:
        raise ValueError(f"A stay lasts at least a minute, not {minutes}")
    inputs = Inputs.of(spark, source)
    fares = materialize(_read_fares(inputs))
    intervals = _get_chargeable_intervals(
        fares, _stay_calendar(start, minutes, holidays), minutes
    )
    steps_expr = (
        "IF(fare.step_minutes > 0, int(ceil(minutes / fare.step_minutes)), NULL)"
    )
    charges = with_columns(
        intervals.groupBy(*_REGULATION_KEYS, "fare").agg(
            *aliased_columns(minutes="sum(until - since)")
        ),
        charge=f"CASE WHEN fare.amount = 0 THEN 0 WHEN fare.amount > 0 THEN {steps_expr} * fare.amount END",
    )
    totals = aliased_columns(
        cost="sum(charge)",
        paid_minutes="sum(IF(charge > 0, minutes, 0))",
        unpriced_minutes="sum(IF(charge IS NULL, minutes, 0))",
    )
    regulation_costs = (
        fares.select(_REGULATION_KEYS)
        .distinct()
        .join(charges.groupBy(_REGULATION_KEYS).agg(*totals), _REGULATION_KEYS, "left")
    )
    price_expr = struct_of(
        cost="CAST(coalesce(cost, 0) AS DECIMAL(20,2))",
        regulation_id="regulation_id",
        paid_minutes="int(coalesce(paid_minutes, 0))",
        unpriced_minutes="int(coalesce(unpriced_minutes, 0))",
    )
    area_prices = look_up(
        _get_active_regulations(inputs, start),
        with_columns(regulation_costs, price=price_expr),
        _REGULATION_KEYS,
        "left",
    )
    aggregations = aliased_columns(
        n_regulations="count(regulation_id)",
        dearest="max(price)",
        least_cost="min(price.cost)",
    )
    return (
        area_prices.groupBy(_AREA_KEYS)
        .agg(*aggregations)
        .select(*_AREA_KEYS, "n_regulations", "dearest.*", "least_cost")
    )
