"""Source dataset definitions, grouped by file format."""

# The fields of each CSV dataset, in file order.
CSV_FIELDS = {
    "address_csv": ("ref", "postcode", "huisnummer"),
    "elm_csv": (
        "objectnummer",
        "monumentaal",
        "leeftijd",
        "Soort",
        "plantjaar",
        "stamdiameter",
        "hoogte",
        "beplantingssituatie",
        "locatie",
        "eigenaar",
        "stadsdeel",
        "lon",
        "lat",
    ),
    "monumental_csv": (
        "objectnummer",
        "boomsoort",
        "wetenschappelijke_naam",
        "plantjaar",
        "stamdiameter",
        "stamomtrek",
        "beschermwaarde",
        "toelichting",
        "referentienummer_stadsdeel",
        "volgnummer",
        "groep",
        "wkt",
    ),
    "payment_csv": (
        "AreaManagerId",
        "AreaId",
        "StartDatePaymentMethod",
        "PaymentMethod",
        "PaymentAtExit",
        "PaymentAtPaystation",
        "EndDatePaymentMethod",
    ),
    "sensor_csv": (
        "id",
        "sensorname",
        "srv_ts",
        "rssi",
        "temp",
        "pm10",
        "pm2.5",
        "no2",
        "humidity",
        "lat",
        "lon",
    ),
}

# The row tag of each XML dataset.
XML_TAGS = {
    "area_entries": "entry",
    "selling_point_entries": "entry",
    "regulation_entries": "entry",
    "fare_entries": "entry",
    "area_rows": "row",
}

DOCUMENT_DATASETS = ("garage_file", "garage_feed", "layer_spec")
ARCHIVE_DATASETS = ("landsgrens", "provincies", "gemeente", "wijk", "buurt")

# The source table for each dataset, used unless the dataset has its own input folder.
TABLE_OF_DATASET = {
    **dict.fromkeys((*CSV_FIELDS, *XML_TAGS, *DOCUMENT_DATASETS), "source_records"),
    **dict.fromkeys(ARCHIVE_DATASETS, "region_archives"),
}
