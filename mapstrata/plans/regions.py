"""Administrative regions and their census statistics, loaded from zipped shapefiles or a pre-extracted table.

Region ids are derived from names and codes, so that boundaries and statistics can be loaded separately and joined
later. Both source formats produce the same lower-case column names.
"""

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, run_concurrently, union_all, with_columns
from mapstrata.functions import keys
from mapstrata.functions.geometry import geometry_columns
from mapstrata.functions.projection import GRID_SRID
from mapstrata.functions.rings import has_valid_rings
from mapstrata.functions.text import is_blank
from mapstrata.functions.typed import typed_integer, typed_number
from mapstrata.operators.features import (
    join_attachments,
    build_layer,
    local_id,
    to_attachments,
    to_features,
)
from mapstrata.operators.fields import drop_empty_keys, rename_fields
from mapstrata.operators.geometries import with_geometry_from_rings
from mapstrata.operators.ordering import distinct_on
from mapstrata.plans.importer import Importer, write_table
from mapstrata.sinks.layers import append_layer, create_layer, read_layer, replace_layer
from mapstrata.sinks.store import Store, Target
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.sources.shapefiles import (
    repartition_records,
    filter_shape_records,
    unpack_archives,
)
from mapstrata.specs import LayerSpec

REGIONS_LAYER = "admr"

# The administrative level of each dataset: country, province, municipality, district and neighbourhood.
LEVELS = {"landsgrens": 0, "provincies": 1, "gemeente": 3, "wijk": 4, "buurt": 5}
CENSUS_DATASETS = ("gemeente", "wijk", "buurt")

# Maps the shapefile code and name fields to layer attribute names.
_FIELD_RENAMES = {
    "gm_code": "gemeente_code",
    "gm_naam": "gemeentenaam",
    "wk_code": "wijk_code",
    "wk_naam": "wijknaam",
    "bu_code": "buurt_code",
    "bu_naam": "buurtnaam",
    "provincien": "provincienaam",
    "landsnaam": "landsnaam",
}

_CENSUS_TEXT_FIELDS = (
    "gm_code",
    "gm_naam",
    "wk_code",
    "wk_naam",
    "bu_code",
    "bu_naam",
    "water",
    "postcode",
)

# The measures in a full census release, by output name. The shapefiles use the same names in upper case.
_MEASURES = """
    aantal_hh aant_inw aant_man aant_vrouw af_biblio af_brandw af_bso af_ijsbaan af_kdv af_oprith af_overst
    af_treinst af_ziek_e af_ziek_i auto_hh auto_land auto_tot av10ziek_e av10ziek_i av1_bso av1_kdv av20ziek_e
    av20ziek_i av3_bso av3_kdv av5_bso av5_kdv av5_ziek_e av5_ziek_i a_bst_b a_bst_nb a_lftj6j a_lfto6j bedr_auto
    bev_dichth dek_perc gem_hh_gr motor_2w opp_land opp_tot opp_water p_00_14_jr p_15_24_jr p_25_44_jr p_45_64_jr
    p_65_eo_jr p_ant_aru p_eenp_hh p_gehuwd p_gescheid p_hh_m_k p_hh_z_k p_marokko p_n_w_al p_ongehuwd p_over_nw
    p_surinam p_turkije p_verweduw p_west_al
""".split()

# Name prefixes of the decimal measures (distances and averages). All other measures are integers.
_DECIMAL_MEASURES = ("af_", "auto_hh", "av", "gem_")
_TYPED_MEASURES = {
    name: (
        typed_number(name)
        if name.startswith(_DECIMAL_MEASURES)
        else typed_integer(name, "INT")
    )
    for name in _MEASURES
}

# The measures present in every delivery, in report column order.
_KEY_MEASURES = """
    aant_inw aant_man aant_vrouw aantal_hh auto_tot bev_dichth p_00_14_jr p_15_24_jr p_25_44_jr p_45_64_jr
    p_65_eo_jr p_eenp_hh opp_land opp_water gem_hh_gr af_treinst
""".split()


def _case_by_dataset(**values: object) -> str:
    return (
        "CASE dataset "
        + " ".join(
            f"WHEN '{dataset}' THEN {value}" for dataset, value in values.items()
        )
        + " END"
    )


_CENSUS_IDS = {
    "gemeente": keys.municipality_id("gm_naam", "gm_code"),
    "wijk": keys.district_id("gm_naam", "wk_naam", "gm_code", "wk_code"),
    "buurt": keys.neighbourhood_id("bu_code", "bu_naam"),
}
LEVEL = _case_by_dataset(**LEVELS)
REGION_CODE = _case_by_dataset(gemeente="gm_code", wijk="wk_code", buurt="bu_code")
REGION_NAME = _case_by_dataset(
    landsgrens="landsnaam",
    provincies="provincien",
    gemeente="gm_naam",
    wijk="wk_naam",
    buurt="bu_naam",
)
IS_CENSUS = f"dataset IN {CENSUS_DATASETS}"


def get_neighbourhood_shapes(inputs: Inputs) -> DataFrame:
    """Return the neighbourhood records in `region_shapes` that have valid rings."""
    return inputs.table("region_shapes").filter(
        f"dataset = 'buurt' AND {has_valid_rings('rings')}"
    )


def unpack_regions(
    inputs: Inputs, datasets: tuple[str, ...] = tuple(LEVELS), *extra_fields: str
) -> DataFrame:
    """Extract the codes, names, shapes and any extra fields from the datasets' archives.

    A folder input may hold a whole country in one archive, so its records are repartitioned for downstream parallelism.
    """
    unpacked = unpack_archives(
        inputs.records(*datasets), [*_FIELD_RENAMES, *extra_fields]
    )
    return (
        repartition_records(unpacked)
        if inputs.folders.keys() & set(datasets)
        else unpacked
    )


def with_region_id(records: DataFrame) -> DataFrame:
    """Add `region_id`, and drop the municipalities and neighbourhoods that have neither name nor code."""
    region_id = _case_by_dataset(
        landsgrens=f"'{keys.COUNTRY_ID}'",
        provincies=keys.province_id("provincien"),
        **_CENSUS_IDS,
    )
    regions = with_columns(records, region_id=region_id)
    regions = drop_empty_keys(
        regions, "region_id", keys.NAMELESS_MUNICIPALITY_ID, "dataset = 'gemeente'"
    )
    return drop_empty_keys(
        regions, "region_id", keys.NAMELESS_NEIGHBOURHOOD_ID, "dataset = 'buurt'"
    )


def _with_target_id(records: DataFrame) -> DataFrame:
    """Add the `region_id` join key to statistics. Unlike `with_region_id`, this keeps unnamed municipalities."""
    statistics = with_columns(records, region_id=_case_by_dataset(**_CENSUS_IDS))
    return drop_empty_keys(
        statistics, "region_id", keys.NAMELESS_NEIGHBOURHOOD_ID, "dataset = 'buurt'"
    )


def build_region_features(records: DataFrame, layer: str = REGIONS_LAYER) -> DataFrame:
    """Convert region records to features with their level, codes and names as attributes."""
    regions = with_columns(with_region_id(records), title=REGION_NAME, admn_level=LEVEL)
    data_expr = f"struct(admn_level, {', '.join(_FIELD_RENAMES.values())})"
    return to_features(
        rename_fields(regions, _FIELD_RENAMES), layer, "region_id", "title", data_expr
    )


def _unpack_statistics(inputs: Inputs) -> DataFrame:
    return unpack_archives(
        inputs.records(*CENSUS_DATASETS),
        [*_CENSUS_TEXT_FIELDS, *_TYPED_MEASURES],
        geometry=False,
    )


def _build_statistics_attachments(unpacked: DataFrame, spec: LayerSpec) -> DataFrame:
    statistics = with_columns(
        _with_target_id(filter_shape_records(unpacked)), **_TYPED_MEASURES
    ).drop("dataset", "file_name")
    return to_attachments(
        rename_fields(statistics, _FIELD_RENAMES), spec.name, REGIONS_LAYER, "region_id"
    )


def _unpack_boundaries(inputs: Inputs) -> DataFrame:
    """Unpack the archives and add a lon/lat `geometry`. Datasets without a declared SRID default to `GRID_SRID`."""
    srids = {dataset: inputs.srids.get(dataset, GRID_SRID) for dataset in LEVELS}
    datasets_by_srid = {
        srid: tuple(dataset for dataset in LEVELS if srids[dataset] == srid)
        for srid in srids.values()
    }
    return union_all(
        with_geometry_from_rings(unpack_regions(inputs, datasets), srid)
        for srid, datasets in datasets_by_srid.items()
    )


def _build_boundary_features(unpacked: DataFrame, spec: LayerSpec) -> DataFrame:
    return build_region_features(filter_shape_records(unpacked), spec.name)


REGIONS_IMPORTER = Importer(
    (REGIONS_LAYER,),
    tuple(LEVELS),
    _unpack_boundaries,
    _build_boundary_features,
    omit_nulls=True,
)
STATISTICS_IMPORTER = Importer(
    ("cbs",),
    CENSUS_DATASETS,
    _unpack_statistics,
    _build_statistics_attachments,
    omit_nulls=True,
)


def admin_regions_layer(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Load layer `admr`: the boundaries of five administrative levels, with ids derived from names and codes."""
    code_columns = [
        f"data.{name}"
        for name in ("admn_level", "gemeente_code", "wijk_code", "buurt_code")
    ]
    regions = REGIONS_IMPORTER.run(spark, source, store)
    return regions.selectExpr(
        "archive_no", "ordinal", "id", "title", *code_columns, *geometry_columns()
    )


def region_statistics_layer(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Load layer `cbs`: census statistics as attachments to `admr` features. Return the key measures."""
    field_names = [
        _FIELD_RENAMES.get(name, name)
        for name in (*_CENSUS_TEXT_FIELDS, *_KEY_MEASURES)
    ]
    return STATISTICS_IMPORTER.run(spark, source, store).selectExpr(
        "archive_no",
        "ordinal",
        f"{local_id()} AS region_id",
        *(f"data.{name}" for name in field_names),
    )


def census_map(spark: SparkSession, source: Source, store: Target = None) -> DataFrame:
    """Load boundaries and statistics, join them on global id, and return each region's geometry and key measures.

    Ids are derived from names, so `code` distinguishes regions that share an id. Records are deduplicated on id and
    code, preferring land over water and then the latest archive. Geometry and statistics must come from the same
    source record, so duplicate deliveries do not fan out the join.
    """
    store = Store.of(spark, store)
    regions, statistics = run_concurrently(
        spark,
        lambda importer: importer.run(spark, source, store),
        (REGIONS_IMPORTER, STATISTICS_IMPORTER),
    )
    joined = join_attachments(statistics, regions).filter(
        "feature.archive_no = attachment.archive_no"
    )
    dataset_codes = zip(CENSUS_DATASETS, ("gemeente_code", "wijk_code", "buurt_code"))
    when_clauses = " ".join(
        f"WHEN {LEVELS[dataset]} THEN feature.data.{code}"
        for dataset, code in dataset_codes
    )
    with_code = with_columns(
        joined.filter("feature.ordinal = attachment.ordinal"),
        code=f"CASE feature.data.admn_level {when_clauses} END",
    )
    dedup_order = [
        "attachment.data.water <=> 'JA'",
        "feature.archive_no DESC",
        "feature.ordinal",
    ]
    return distinct_on(with_code, ["object_id", "code"], dedup_order).selectExpr(
        "object_id",
        "code",
        "feature.title",
        "feature.data.admn_level",
        *(f"attachment.data.{name}" for name in _KEY_MEASURES),
        *geometry_columns("feature.geometry"),
    )


def region_statistics_attach(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Pair census figures with every region of their id. Those that find none go to `orphans/region_statistics`."""
    records = Inputs.of(spark, source).table("region_shapes").filter(IS_CENSUS)
    statistics = _with_target_id(records).select("record_no", "region_id", "aant_inw")
    attachments = to_attachments(statistics, "cbs", REGIONS_LAYER, "region_id")
    regions = build_region_features(records)
    orphans = join_attachments(attachments, regions, "left_anti").select("attachment.*")
    write_table(spark, store, "orphans/region_statistics", orphans)
    return join_attachments(attachments, regions, "left").select(
        aliased_columns(
            statistic_no="attachment.record_no",
            region_no="feature.record_no",
            region_id=local_id(),
            orphan="feature.record_no IS NULL",
            admn_level="feature.data.admn_level",
            title="feature.title",
            aant_inw="attachment.data.aant_inw",
        )
    )


def layer_append(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    layer: str = "admr.by_level",
) -> DataFrame:
    """Build a region layer by appending one batch per level, each with only that level's code columns."""
    codes_by_dataset = {
        "gemeente": ["gemeente_code"],
        "wijk": ["gemeente_code", "wijk_code"],
        "buurt": ["gemeente_code", "wijk_code", "buurt_code"],
        "provincies": [],
        "landsgrens": [],
    }
    store = Store.of(spark, store)
    records = Inputs.of(spark, source).table("region_shapes")
    regions = with_geometry_from_rings(
        rename_fields(
            with_columns(records, title=REGION_NAME, admn_level=LEVEL), _FIELD_RENAMES
        )
    )
    create_layer(store, LayerSpec(layer, omit_nulls=True))
    for dataset, codes in codes_by_dataset.items():
        batch = regions.filter(f"dataset = '{dataset}'")
        data_expr = f"struct({', '.join(['admn_level', *codes])})"
        append_layer(
            store, layer, to_features(batch, layer, "record_no", "title", data_expr)
        )
    code_columns = [f"data.{code}" for code in codes_by_dataset["buurt"]]
    return read_layer(store, layer).select(
        "record_no", "data.admn_level", "title", *code_columns
    )


def household_rule(records: DataFrame) -> DataFrame:
    """Keep the neighbourhoods with a code and a known number of residents, and add their household size."""
    return with_columns(
        records.filter(f"NOT {is_blank('code')} AND residents >= 0"),
        id="concat('hood.', code)",
        title=f"IF({is_blank('name')}, code, name)",
        household_size="IF(households > 0, residents / households, NULL)",
    )


def custom_layer_hook(
    spark: SparkSession, source: Source, store: Target = None, layer: str = "households"
) -> DataFrame:
    """Load a layer of household sizes per neighbourhood, demonstrating `build_layer` with a custom transform."""
    store = Store.of(spark, store)
    records = Inputs.of(spark, source).table("region_shapes")
    renames = {
        "bu_code": "code",
        "bu_naam": "name",
        "aant_inw": "residents",
        "aantal_hh": "households",
    }
    neighbourhoods = with_geometry_from_rings(records.filter("dataset = 'buurt'"))
    replace_layer(
        store,
        LayerSpec(layer),
        build_layer(neighbourhoods, layer, list(renames), renames, household_rule),
    )
    attributes = [
        f"data.{name}" for name in ("residents", "households", "household_size")
    ]
    return read_layer(store, layer).select("record_no", "id", "title", *attributes)
