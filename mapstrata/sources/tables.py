"""Schemas and readers for the raw Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RINGS_TYPE = "array<array<array<double>>>"

SCHEMAS = {
    "buildings": f"identificatie bigint, pandstatus string, bouwjaar int, geovlak {RINGS_TYPE}",
    "address_objects": f"""
        identificatie bigint, objecttype string, status string, oppervlakte int, hoofdadres bigint,
        geopunt struct<x: double, y: double, z: double>, geovlak {RINGS_TYPE}""",
    "unit_buildings": "identificatie bigint, gerelateerdpand bigint",
    "unit_usages": "identificatie bigint, gebruiksdoel string",
    "addresses": """
        identificatie bigint, huisnummer int, huisletter string, huisnummertoevoeging string, postcode string,
        gerelateerdeopenbareruimte bigint""",
    "streets": "identificatie bigint, openbareruimtenaam string, gerelateerdewoonplaats bigint",
    "towns": "identificatie bigint, woonplaatsnaam string",
    "region_shapes": f"""
        record_no bigint, dataset string, gm_code string, gm_naam string, wk_code string, wk_naam string,
        bu_code string, bu_naam string, provincien string, landsnaam string, water string, postcode string,
        aant_inw int, aant_man int, aant_vrouw int, aantal_hh int, auto_tot int, bev_dichth int, p_00_14_jr int,
        p_15_24_jr int, p_25_44_jr int, p_45_64_jr int, p_65_eo_jr int, p_eenp_hh int, opp_land int, opp_water int,
        gem_hh_gr double, af_treinst double, rings {RINGS_TYPE}""",
    "region_archives": "archive_no bigint, dataset string, file_name string, content binary",
    "road_segments": """
        wvk_id bigint, stt_naam string, gme_id bigint, wpsnaam string, beginkm double, eindkm double,
        rijrichtng string, wegnummer string, wegdeelltr string, hecto_lttr string, baansubsrt string, geom string""",
    "sensor_readings": """
        reading_no bigint, sensor_id bigint, srv_ts timestamp_ltz, fetched_at timestamp_ltz, rssi bigint, temp double,
        pm10 double, pm25 double, no2 double, humidity double, lat double, lon double""",
    "source_records": "record_no bigint, dataset string, file_name string, fetched_at timestamp_ltz, body string",
}
REGISTER_TABLES = (
    "buildings",
    "address_objects",
    "unit_buildings",
    "unit_usages",
    "addresses",
    "streets",
    "towns",
)


class InputError(ValueError):
    """Raised when an input is missing, unreadable or doesn't match the expected schema."""


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Stream a table's existing and new files. Any backlog is processed in size-limited micro-batches."""
    # The file stream source treats a plain path as a directory; a glob can also match a single file.
    path_glob = table_path(folder, f"{{{name}}}")
    # By default Spark silently skips files more than a week older than the newest, which could drop backfilled files.
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "3650000d"}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path_glob)


def check_schema(name: str, actual_schema: StructType) -> None:
    """Raise `InputError` if a declared column is missing or has the wrong type. Extra columns are allowed."""

    def get_column_types(schema: StructType) -> dict[str, str]:
        return {
            f.name.lower(): f.dataType.simpleString().replace(
                "timestamp_ntz", "timestamp"
            )
            for f in schema
        }

    actual_types = get_column_types(actual_schema)
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')} but should be {expected_type}"
        for column, expected_type in get_column_types(
            StructType.fromDDL(SCHEMAS[name])
        ).items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise InputError(f"In table {name}, " + "; ".join(mismatches))
