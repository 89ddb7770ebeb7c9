"""Tests for the file and database readers. All file contents are synthetic, and some are deliberately corrupted."""

import json
import random
import uuid
import zipfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from mapstrata.plans.region_checks import audit_archives
from mapstrata.plans.register import building_layer
from mapstrata.plans.roads import road_segment_layer
from mapstrata.sources import files
from mapstrata.sources.database import Database
from mapstrata.sources.records import (
    parse_csv,
    parse_feature_collections,
    parse_odata,
    parse_odata_fields,
    parse_odata_with_types,
    parse_row_fields,
    parse_xml_rows,
)
from tests.awkward import box, csv_record, odata_entry, xml_row
from tests.brute_force import regions, register, roads
from tests.compare import assert_rows
from tests.shapefile_writer import build_shapefile_members, build_zip


def records(spark, bodies):
    return spark.createDataFrame(
        list(enumerate(bodies)), "record_no bigint, body string"
    )


def test_arbitrary_csv_values_round_trip(spark):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a ,"\n\r\\#é\t', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(3000)
    ]
    rows.append(['very "long", ' * 20_000, "", "end"])
    parsed = parse_csv(
        records(spark, [csv_record(*row) for row in rows]), ["a", "b.c", "d"]
    ).drop("body")
    assert_rows(
        parsed,
        [[n, None, *(value or None for value in row)] for n, row in enumerate(rows)],
    )


def test_xml_text_is_unescaped_but_not_trimmed(spark):
    body = "<?xml version='1.0'?><row><!-- note --><a> x &amp; &#233;<![CDATA[<b>]]> </a><b/></row>\n"
    parsed = parse_xml_rows(
        records(spark, [body, body + "x", "<rows/>", "<row>&nbsp;</row>"])
    ).sort("record_no")
    assert [row.attributes for row in parsed.collect()] == [
        {"a": " x & é<b> ", "b": None},
        None,
        None,
        None,
    ]


def test_odata_nulls_differ_from_empty_strings_and_do_not_inherit_previous_value(spark):
    children = (
        '<d:A>x</d:A><d:B m:type="Edm.Int32" m:null="true"/><other/><d:C/><d:A>y</d:A>'
    )
    parsed = parse_odata_with_types(
        records(
            spark,
            [
                f"<entry><content><m:properties>{children}</m:properties></content></entry>"
            ],
        )
    )
    assert parsed.first().attributes == [
        ("A", None, "x"),
        ("B", "Edm.Int32", None),
        ("C", None, ""),
        ("A", None, "y"),
    ]


@pytest.mark.parametrize(
    ("parse_all", "parse_fields", "sound"),
    [
        (
            parse_xml_rows,
            parse_row_fields,
            "<row k='1'><A> x &amp; <![CDATA[<b>]]></A><!-- c --><B/><C> </C></row>",
        ),
        (parse_odata, parse_odata_fields, odata_entry(A=" x & y", B=None, C=" ", D="")),
    ],
)
def test_jvm_field_parser_is_as_strict_as_full_parser(
    spark, parse_all, parse_fields, sound
):
    rng = random.Random(1)
    declaration = "<?xml version='1.0'?>"
    prefixes = [
        "",
        " ",
        "\ufeff",
        declaration,
        f" {declaration}",
        "<!-- c -->",
        "<!DOCTYPE a>",
        "x",
        "<a/>",
    ]
    suffixes = [
        "",
        "\n",
        "<!-- c -->",
        "<?pi?>",
        "x",
        "<a/>",
        "<!--",
        sound,
        f"x{sound}",
    ]
    bodies = [
        None,
        "",
        "<row/>",
        "<entry/>",
        "<rows/>",
        *(f"{p}{sound}{s}" for p in prefixes for s in suffixes),
    ]
    bodies += [sound[:i] for i in range(len(sound))]
    bodies += [
        sound[:i] + rng.choice(["", *'&<>"/ ']) + sound[i + 1 :]
        for i in range(len(sound))
    ]
    columns = ["record_no", "problem", *(f"attributes.{field}" for field in "ABCE")]
    jvm_parsed = parse_fields(records(spark, bodies), "ABCE").select(columns)
    assert_rows(jvm_parsed, parse_all(records(spark, bodies)).select(columns).collect())


def test_only_strict_json_is_accepted(spark):
    invalid = [
        "{'features':[{'id':'a'}]}",
        '{"a":NaN}',
        '{"a":"\n"}',
        '{"a":01}',
        "{},{}",
        "{}]",
        "[{}]",
        "{a:1}",
    ]
    parsed = parse_feature_collections(
        records(spark, [' {"a":1,"a":[]}\n', *invalid]), ["Name"]
    )
    assert_rows(parsed.filter("problem IS NULL").select("record_no"), [[0]])


@pytest.mark.parametrize("split_bytes", ["40", "128m"])
def test_every_xml_element_is_either_read_or_rejected(spark, tmp_path, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    embedded_rows = "<row><n>no</n></row>" * 6
    (tmp_path / "a.xml").write_text(
        f"<?xml version='1.0'?><rows><row><n><![CDATA[<row>]]></n></row><row\n><n>spaced</n></row >"
        f"<!-- {embedded_rows} --><row/><row><rowid/><n><![CDATA[<!-- {embedded_rows}]]></n></row></rows>"
    )
    (tmp_path / "b.xml").write_text(
        "<row><n>lost its end<row><n>1</n></row><row><n>2</n>"
    )
    valid_rows = [
        (None, text) for text in ("<row>", "spaced", None, f"<!-- {embedded_rows}", "1")
    ]
    df = files.read_row_xml(session, str(tmp_path), {"n": "STRING"})
    assert_rows(df.select("problem", "n"), valid_rows + [("unreadable", None)] * 2)


def test_row_xml_preserves_document_order_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    for part in (1, 0):
        rows = "".join(
            xml_row(n=str(n), rowid="r") for n in range(part * 500, part * 500 + 500)
        )
        (tmp_path / f"{part}.xml").write_text(f"<response><row>{rows}</row></response>")
    rows = parse_xml_rows(
        files.with_record_numbers(files.read_xml_records(session, str(tmp_path), "row"))
    )
    assert_rows(
        rows.select("record_no", "attributes.n"), [(n + 1, str(n)) for n in range(1000)]
    )
    assert_rows(
        files.read_row_xml(session, str(tmp_path), {"n": "INT"}).select("n"),
        [[n] for n in range(1000)],
    )


def test_reads_odata_feed_with_namespaces_declared_only_on_root(spark, tmp_path):
    make_entry = "<entry><title/><content><m:properties><d:Id>{}</d:Id></m:properties></content></entry>".format
    (tmp_path / "FEED").write_text(
        f'<feed xmlns="a" xmlns:d="b" xmlns:m="c">{make_entry("007")}{make_entry("x")}<link/></feed>'
    )
    df = files.read_odata_xml(spark, str(tmp_path), {"Id": "INT"})
    assert_rows(df.selectExpr("attributes.Id AS text", "Id"), [("007", 7), ("x", None)])


@pytest.mark.parametrize("per_line", [False, True])
def test_reads_geojson_files(spark, tmp_path, per_line):
    line = {"type": "LineString", "coordinates": [[1, 2], [3, 4.5]]}
    features = [
        {"type": "Feature", "id": n, "properties": {"n": n}, "geometry": g}
        for n, g in enumerate([line, None])
    ]
    documents = (
        features if per_line else [{"type": "FeatureCollection", "features": features}]
    )
    text = "\n\n".join(
        json.dumps(document, indent=None if per_line else 2) for document in documents
    )
    (tmp_path / "a.json").write_text(text, encoding="utf-8-sig")
    (tmp_path / "b.json").write_text('{"features": [')
    df = files.read_geojson(spark, str(tmp_path), {"n": "INT"}, per_line)
    assert_rows(
        df.select("problem", "feature_id", "n", "geometry.north", "geometry.geojson"),
        [
            (None, "0", 0, 4.5, line),
            (None, "1", 1, None, None),
            ("unreadable", None, None, None, None),
        ],
    )


def test_reads_shapefiles_from_directory(spark, tmp_path):
    rings = [box(2, 2, 3, 3)[::-1], box(20, 0, 9, 9), box(0, 0, 9, 9)]
    features = [
        {"deleted": True, "rings": rings},
        {"naam": "Café", "n": 3, "rings": rings},
        {"rings": None},
    ]
    (tmp_path / "a é%.ZIP").write_bytes(
        build_zip(build_shapefile_members(["NAAM", "N"], features))
    )
    (tmp_path / "b.zip").write_bytes(b"no archive")
    (tmp_path / "c.zip").touch()
    df = files.read_shapefiles(spark, str(tmp_path), {"NAAM": "STRING", "N": "INT"})
    expected = [(2, "Café", 3, regions.rings_to_geojson(rings)), (3, None, None, None)]
    assert_rows(
        df.filter("problem IS NULL").select("ordinal", "NAAM", "N", "geometry.geojson"),
        expected,
    )
    assert sorted(
        row.file_name[-5:] for row in df.filter("problem IS NOT NULL").collect()
    ) == ["b.zip", "c.zip"]


def test_large_archive_or_csv_file_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "a.zip").write_bytes(
        build_zip(build_shapefile_members(["N"], [{"rings": [box(0, 0, 9, 9)]}] * 500))
    )
    (tmp_path / "a.csv").write_text("a,b\n" + '1,"x,""y"""\n' * 500)
    shapes_df = files.read_shapefiles(session, str(tmp_path), {})
    csv_df = files.read_csv(session, str(tmp_path / "a.csv"), line_breaks=False).filter(
        """b = 'x,"y"' """
    )
    for df in (shapes_df, csv_df):
        partition_ids = df.selectExpr("spark_partition_id()").collect()
        assert len(partition_ids) == 500 and len(set(partition_ids)) > 4


def test_corrupt_archives_do_not_fail_the_job(spark):
    rng = random.Random(1)
    members = build_shapefile_members(
        ["A"], [{"a": "x", "rings": [box(0, 0, 9, 9)]}] * 2
    )

    def corrupt(content):
        offset = rng.randrange(len(content))
        return content[:offset] + rng.randbytes(2) + content[offset + 2 :]

    contents = [
        build_zip({**members, name: corrupt(members[name])})
        for name in members
        for _ in range(700)
    ]
    for method in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        contents += map(corrupt, [build_zip(members, method=method)] * 2000)
    rows = [
        (archive_no, "buurt", "a.zip", content)
        for archive_no, content in enumerate(contents)
    ]
    archives = spark.createDataFrame(
        rows, "archive_no bigint, dataset string, file_name string, content binary"
    )
    audit = audit_archives(archives).collect()
    assert len(audit) == len(contents) and {row.readable for row in audit} == {
        True,
        False,
    }


def test_rejects_csv_header_that_does_not_match_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("lat,lon\n52,5\n")
    assert_rows(
        files.read_csv(spark, str(tmp_path), "lat double, lon double"), [(52, 5)]
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError),
        match="header does not conform|FAILED_READ_FILE",
    ):
        files.read_csv(spark, str(tmp_path), "lon double, lat double").collect()


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an empty, embedded in-memory Derby database with no log file. Derby cannot store NaN."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


@pytest.mark.parametrize("keys", [[], [None], [5], [None, -(2**62), 1, 1, 2, 2**62]])
def test_partitioned_jdbc_read_returns_each_row_exactly_once(spark, database_url, keys):
    spark.createDataFrame(
        [(key, " é") for key in keys], "k bigint, text string"
    ).write.jdbc(database_url, "t")
    assert_rows(
        Database(database_url, connections=3).read_table(spark, "t", "k"),
        [(key, " é") for key in keys],
    )
