"""Run data quality checks on incoming regions and merge a new edition into the stored one."""

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, with_columns
from mapstrata.functions.rings import bounds, signed_area
from mapstrata.functions.text import is_blank
from mapstrata.functions.typed import non_negative_or_null, typed_integer
from mapstrata.operators.joins import look_up
from mapstrata.operators.ordering import distinct_on
from mapstrata.plans.importer import write_table
from mapstrata.plans.regions import (
    CENSUS_DATASETS,
    IS_CENSUS,
    REGION_CODE,
    REGION_NAME,
    unpack_regions,
    with_region_id,
)
from mapstrata.sinks.layers import screened
from mapstrata.sinks.store import Store, Target
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.sources.shapefiles import filter_shape_records, unpack_archives

EDITION_TABLE = "region_edition"
CHANGES_TABLE = "region_edition_changes"

_REGION_KEYS = ["dataset", "code"]


def audit_archives(archives: DataFrame) -> DataFrame:
    """Return one row per archive with a `readable` flag and, if readable, a summary of its contents."""
    unpacked = with_columns(unpack_archives(archives), positions="flatten(rings)")
    n_shells_expr = f"array_size(filter(rings, _ring -> {signed_area('_ring')} < 0))"
    shape_stats = with_columns(unpacked, n_shells=n_shells_expr, **bounds("positions"))
    count_exprs = {
        "n_records": "count(ordinal)",
        "n_deleted": "sum(n_deleted)",
        "n_null_shapes": "count(ordinal) - count(rings)",
        "n_shells": "sum(n_shells)",
        "n_holes": "sum(array_size(rings) - n_shells)",
        "n_points": "sum(array_size(positions))",
    }
    return shape_stats.groupBy("archive_no").agg(
        *aliased_columns(
            readable="count(problem) = 0",
            encoding="max(encoding)",
            fields="max(array_join(fields, ','))",
        ),
        *aliased_columns(
            **{
                name: f"IF(count(problem) = 0, coalesce({expr}, 0), NULL)"
                for name, expr in count_exprs.items()
            }
        ),
        *aliased_columns(
            min_x="min(west)", min_y="min(south)", max_x="max(east)", max_y="max(north)"
        ),
    )


def shapefile_archive_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit each incoming archive before loading: readability, attributes, deleted records and shapes."""
    return audit_archives(Inputs.of(spark, source).table("region_archives"))


def region_id_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find region ids shared by multiple records, which would attach one record's statistics to all of them."""
    regions = with_region_id(
        Inputs.of(spark, source).table("region_shapes").filter(IS_CENSUS)
    )
    aggregations = aliased_columns(
        n_records="count(*)",
        n_codes=f"count(DISTINCT coalesce({REGION_CODE}, ''))",
        n_water="count_if(water = 'JA')",
        first_record="min(record_no)",
    )
    return regions.groupBy("region_id").agg(*aggregations).filter("n_records > 1")


def region_hierarchy_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find districts and neighbourhoods with a parent code that is `blank` or `unknown` at the parent's level."""
    records = Inputs.of(spark, source).table("region_shapes").filter(IS_CENSUS)
    parent_keys = ["parent_dataset", "parent_code"]
    known_codes = (
        records.selectExpr("dataset", REGION_CODE).toDF(*parent_keys).distinct()
    )
    parents_expr = (
        f"stack(2, 'gemeente', gm_code, 'wijk', wk_code) AS ({', '.join(parent_keys)})"
    )
    parent_refs = records.selectExpr(
        "record_no", "dataset", f"{REGION_CODE} AS code", parents_expr
    )
    parent_refs = parent_refs.filter("dataset NOT IN ('gemeente', parent_dataset)")
    orphans = look_up(
        parent_refs,
        known_codes.filter(f"NOT {is_blank('parent_code')}"),
        parent_keys,
        "left_anti",
    )
    return orphans.select(
        *parent_refs.columns,
        *aliased_columns(gap=f"IF({is_blank('parent_code')}, 'blank', 'unknown')"),
    )


def region_statistics_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the published population of each municipality and district with the sum over its neighbourhoods."""
    records = with_columns(
        Inputs.of(spark, source).table("region_shapes"),
        code=REGION_CODE,
        residents=f"bigint({non_negative_or_null('aant_inw')})",
        percent_65=non_negative_or_null("p_65_eo_jr"),
    )
    land_regions = distinct_on(
        records.filter(f"water = 'NEE' AND NOT {is_blank('code')}"),
        _REGION_KEYS,
        ["record_no"],
    )
    parents_expr = "stack(2, 'gemeente', gm_code, 'wijk', wk_code) AS (dataset, code)"
    neighbourhoods = land_regions.filter("dataset = 'buurt'").selectExpr(
        parents_expr, "residents", "percent_65"
    )
    aggregations = aliased_columns(
        n_neighbourhoods="count(*)",
        n_unknown="count_if(residents IS NULL)",
        summed="sum(residents)",
        percent_65="try_divide(sum(residents * percent_65), sum(nvl2(percent_65, residents, NULL)))",
    )
    published = land_regions.filter("dataset != 'buurt'").selectExpr(
        *_REGION_KEYS, "residents AS published"
    )
    comparison = published.join(
        neighbourhoods.groupBy(_REGION_KEYS).agg(*aggregations), _REGION_KEYS, "left"
    )
    comparison = comparison.fillna(0, ["n_neighbourhoods", "n_unknown"])
    return comparison.selectExpr(
        "* EXCEPT (percent_65)", "published - summed AS difference", "percent_65"
    )


def _build_edition(
    records: DataFrame, residents_expr: str, order_by: list[str]
) -> DataFrame:
    """Deduplicate regions by dataset and code, keeping the first row according to `order_by`."""
    code_expr, name_expr = (
        f"IF({is_blank(expr)}, NULL, trim({expr}))"
        for expr in (REGION_CODE, REGION_NAME)
    )
    regions = with_columns(
        records, code=code_expr, name=name_expr, residents=residents_expr
    ).filter("code IS NOT NULL")
    return distinct_on(regions, _REGION_KEYS, order_by).select(
        *_REGION_KEYS, "name", "residents", "rings"
    )


def diff_editions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare the old and new editions and return each region's `action`: insert, update, delete or keep."""
    old, new = (
        edition.selectExpr(
            *_REGION_KEYS,
            f"true AS in_{label}",
            f"name AS {label}_name",
            f"residents AS {label}_residents",
        )
        for label, edition in (("old", old), ("new", new))
    )
    action_expr = """CASE
        WHEN in_old IS NULL THEN 'insert'
        WHEN in_new IS NULL THEN 'delete'
        WHEN old_name <=> new_name AND old_residents <=> new_residents THEN 'keep'
        ELSE 'update' END"""
    joined = old.join(new, _REGION_KEYS, "full")
    return joined.select(
        *_REGION_KEYS,
        *aliased_columns(action=action_expr),
        "old_name",
        "new_name",
        "old_residents",
        "new_residents",
    )


def region_edition_merge(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Merge the incoming archives into the stored regions and return the change log.

    If the store has no regions table, it is first seeded from `region_shapes`. Borders are resurveyed each year, so
    the table is fully overwritten. Merging the same archives again logs only `keep` actions.
    """
    inputs = Inputs.of(spark, source)
    store = Store.of(spark, store)
    edition_table = store.table(EDITION_TABLE)
    if edition_table.current() is None:
        edition_table.replace(
            _build_edition(
                inputs.table("region_shapes").filter(IS_CENSUS),
                "aant_inw",
                ["record_no"],
            )
        )
    with screened(
        store, EDITION_TABLE, unpack_regions(inputs, CENSUS_DATASETS, "aant_inw")
    ) as unpacked:
        new_edition = _build_edition(
            filter_shape_records(unpacked),
            typed_integer("aant_inw", "INT"),
            ["archive_no DESC", "ordinal"],
        )
        changes = write_table(
            spark,
            store,
            CHANGES_TABLE,
            diff_editions(edition_table.read(), new_edition),
        )
        edition_table.replace(new_edition)
    return changes
