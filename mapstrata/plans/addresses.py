"""Labels, geocoding and statistics for addresses."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstrata.frames import aliased_columns, materialize, union_all, with_columns
from mapstrata.functions.keys import address_key, address_label, number_key
from mapstrata.functions.sql import literal, struct_of
from mapstrata.operators.joins import look_up
from mapstrata.operators.ordering import exact_median
from mapstrata.plans.importer import write_table
from mapstrata.plans.postcodes import postcode_centroids
from mapstrata.plans.register import (
    AREA_OR_NULL,
    get_addressed_units,
    get_unit_areas,
    unit_usages,
)
from mapstrata.sinks.store import Target
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.sources.records import readable

_HOUSE_NUMBER_COLUMNS = ("huisnummer", "huisletter", "huisnummertoevoeging")
_STREET_ID_COLUMN = "gerelateerdeopenbareruimte"

# 2^14 registers keep an HLL sketch under 17 kB and its standard error under 1%.
_SKETCH_BITS = 14


def address_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the display label and lookup keys for each address row."""
    inputs = Inputs.of(spark, source)
    streets = inputs.table("streets").groupBy(
        F.col("identificatie").alias(_STREET_ID_COLUMN)
    )
    street_names = streets.agg(*aliased_columns(street="min(openbareruimtenaam)"))
    return look_up(
        inputs.table("addresses"), street_names, _STREET_ID_COLUMN, "left"
    ).select(
        aliased_columns(
            id="identificatie",
            label=address_label("street", *_HOUSE_NUMBER_COLUMNS),
            number_key=number_key(*_HOUSE_NUMBER_COLUMNS),
            address_key=address_key("postcode", *_HOUSE_NUMBER_COLUMNS),
        )
    )


def address_geocoding(spark: SparkSession, source: Source) -> DataFrame:
    """Geocode manually entered addresses to a unit in the register, falling back to the postcode centroid."""
    inputs = Inputs.of(spark, source)
    postcode, house_number = (
        f"regexp_replace({field}, '[^A-Za-z0-9]', '')"
        for field in ("postcode", "huisnummer")
    )
    addresses = with_columns(
        readable(inputs.csv("address_csv")), pc6=f"nullif(upper({postcode}), '')"
    )
    addresses = addresses.select(
        "record_no",
        "ref",
        "pc6",
        *aliased_columns(
            pc4="left(pc6, 4)",
            address=f"lower(concat(pc6, coalesce({house_number}, '')))",
        ),
    )
    units = (
        get_addressed_units(inputs)
        .filter("lon IS NOT NULL")
        .groupBy(*aliased_columns(address="postcode_huisnummer"))
    )
    units = units.agg(
        *aliased_columns(
            unit_id="min(id)",
            n_units="count(*)",
            at_address="min_by(struct(lon, lat), id)",
        )
    )
    geocoded = look_up(addresses, units, "address", "left")
    centroids = postcode_centroids(inputs, ("pc4", "pc6")).filter("lon IS NOT NULL")
    for level in ("pc6", "pc4"):
        level_centroids = centroids.filter(f"level = '{level}'")
        level_centroids = level_centroids.selectExpr(
            f"prefix AS {level}", f"struct(lon, lat) AS at_{level}"
        )
        geocoded = look_up(geocoded, level_centroids, level, "left")

    levels = ("address", "pc6", "pc4")
    match_level_cases = " ".join(
        f"WHEN at_{level} IS NOT NULL THEN '{level}'" for level in levels
    )
    location = f"coalesce({', '.join(f'at_{level}' for level in levels)})"
    return geocoded.select(
        "record_no",
        "ref",
        *aliased_columns(level=f"CASE {match_level_cases} ELSE 'none' END"),
        "unit_id",
        *aliased_columns(
            n_candidates="coalesce(n_units, 0)",
            lon=f"{location}.lon",
            lat=f"{location}.lat",
        ),
    )


def town_stock_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate units, floor area and postcodes by town and usage, with subtotals for each and a grand total."""
    null_literal = literal(None)
    grand_total = struct_of(
        level="'all'", woonplaats=null_literal, gebruiksdoel=null_literal
    )
    grouping_sets = [
        struct_of(
            level="'town_usage'", woonplaats="woonplaats", gebruiksdoel="gebruiksdoel"
        ),
        struct_of(level="'town'", woonplaats="woonplaats", gebruiksdoel=null_literal),
        struct_of(
            level="'usage'", woonplaats=null_literal, gebruiksdoel="gebruiksdoel"
        ),
        grand_total,
    ]
    units = get_addressed_units(Inputs.of(spark, source))
    units = materialize(
        units.select(
            "woonplaats",
            "gebruiksdoel",
            "postcode",
            *aliased_columns(area=AREA_OR_NULL),
        )
    )

    def count_by_grouping_set(column: str) -> DataFrame:
        base_counts = units.groupBy("woonplaats", "gebruiksdoel", column).agg(
            *aliased_columns(n="count(*)")
        )
        return base_counts.selectExpr(
            f"explode(array({', '.join(grouping_sets)})) AS cell", column, "n"
        )

    area_counts = count_by_grouping_set("area")
    sums = area_counts.groupBy("cell").agg(
        *aliased_columns(n_units="sum(n)", total_area="sum(area * n)")
    )
    medians = exact_median(area_counts, ["cell"], "area", span_width=1024, weight="n")
    postcodes = (
        count_by_grouping_set("postcode")
        .groupBy("cell")
        .agg(*aliased_columns(n_postcodes="count(DISTINCT postcode)"))
    )
    # Emit a grand total row even when the register has no units.
    empty_total = units.agg(
        *aliased_columns(cell=grand_total, n_units="count(*)", n_postcodes="0L")
    ).filter("n_units = 0")
    totals = union_all(
        [sums.join(postcodes, "cell").join(medians, "cell", "left"), empty_total]
    )
    return totals.selectExpr(
        "cell.*", "n_units", "total_area", "median AS median_area", "n_postcodes"
    )


def floor_area_quantiles(
    spark: SparkSession, source: Source, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate floor area percentiles per usage, using mergeable sketches with a rank error of at most 0.1%."""
    inputs = Inputs.of(spark, source)
    units = unit_usages(inputs).join(
        get_unit_areas(inputs).filter("area IS NOT NULL"), "id"
    )
    units = units.selectExpr("area", "explode(usages) AS gebruiksdoel")
    area_quantiles = F.approx_percentile(
        "area", [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    summary = units.groupBy("gebruiksdoel").agg(
        area_quantiles.alias("area"), *aliased_columns(n_units="count(*)")
    )
    with_percentiles = summary.withColumn("percent", F.lit(list(percentiles)))
    per_percentile = with_percentiles.selectExpr(
        "gebruiksdoel", "n_units", "inline(arrays_zip(percent, area))"
    )
    return per_percentile.select("gebruiksdoel", "percent", "n_units", "area")


def town_summaries(inputs: Inputs) -> DataFrame:
    """Compute a row count and HLL sketches of distinct postcodes and address keys per town.

    Conflicting rows can assign a street to several towns. Its addresses are aggregated separately, keyed by the
    full `towns` array, so that they are not double-counted when rolling up a group of towns.
    """
    streets = inputs.table("streets").groupBy(
        F.col("identificatie").alias(_STREET_ID_COLUMN)
    )
    streets = streets.agg(
        *aliased_columns(towns="sort_array(collect_set(gerelateerdewoonplaats))")
    ).filter("size(towns) > 0")
    # HLL sketches ignore empty strings, so add a prefix to count the empty postcode too.
    summary_aggs = aliased_columns(
        n_rows="count(*)",
        postcodes=f"hll_sketch_agg(concat('#', postcode), {_SKETCH_BITS})",
        keys=f"hll_sketch_agg({address_key('postcode', *_HOUSE_NUMBER_COLUMNS)}, {_SKETCH_BITS})",
    )
    return (
        look_up(inputs.table("addresses"), streets, _STREET_ID_COLUMN)
        .groupBy("towns")
        .agg(*summary_aggs)
    )


def _count_estimate_aggs() -> list[Column]:
    estimates = {
        f"n_{sketch}": f"hll_sketch_estimate(hll_union_agg({sketch}))"
        for sketch in ("postcodes", "keys")
    }
    return aliased_columns(n_rows="coalesce(sum(n_rows), 0)", **estimates)


def estimate_counts_for_towns(
    summaries: DataFrame, towns: Iterable[int] | None = None
) -> DataFrame:
    """Merge the summaries for `towns` (default: all) into a row count and distinct postcode and key estimates."""
    if towns is not None:
        summaries = summaries.filter(F.arrays_overlap("towns", F.lit(list(towns))))
    return summaries.agg(*_count_estimate_aggs())


def distinct_address_counts(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Estimate distinct postcodes and address keys per town and overall, writing the sketches to `town_summaries`."""
    summaries = write_table(
        spark, store, "town_summaries", town_summaries(Inputs.of(spark, source))
    )
    per_town = summaries.selectExpr("*", "explode(towns) AS town").groupBy(
        *aliased_columns(scope="string(town)")
    )
    return union_all(
        [
            per_town.agg(*_count_estimate_aggs()),
            with_columns(estimate_counts_for_towns(summaries), scope="'all'"),
        ]
    )
