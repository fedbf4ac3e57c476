"""Register files and deliveries. All texts and links here are made up for the tests."""

import math

import pytest
from pyspark.errors import PySparkException

from linkflow.plans import register
from linkflow.sources import files
from linkflow.sources.tables import SCHEMAS

TEXTS = ["plain", ' a;b "quoted" ', "line\nbreak", "line\r\nbreak\r", "", " ", '"', '""', "æøå 漢字 🙂", "back\\slash\\", "a,b", "#x", "\\n", "null", None, "tab\t", " x\u0085"]
NUMBERS = [0.1, -1e-7, 1.5e300, 123456789.123456789, None, 5e-324, 0.0, 1 / 3, 2.0**53 + 2]


@pytest.fixture(scope="module")
def values(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], NUMBERS[i % len(NUMBERS)], [2**62 + i, None][i % 2], [True, False, None][i % 3],
             [[(1.25, NUMBERS[0], None), (2.0, 3.0, 0.5)], []][: i % 3]) for i in range(200)]
    return spark.createDataFrame(rows, "id int, text string, number double, large long, flag boolean, geometry array<array<struct<x: double, y: double, z: double>>>")


def same(a, b) -> bool:
    return sorted(map(repr, a.select(*b.columns).collect())) == sorted(map(repr, b.collect()))


def test_every_value_survives_separated_text(spark, values, tmp_path):
    plain = values.drop("geometry")
    path = files.write_csv_locale(plain, f"{tmp_path}/text")
    assert same(files.read_csv_locale(spark, path, plain.schema), plain)
    with pytest.raises(PySparkException, match="stands for missing"):
        files.write_csv_locale(spark.createDataFrame([("-",)], "a string"), f"{tmp_path}/refused")


def test_every_value_survives_geojson(spark, values, tmp_path):
    properties = values.drop("geometry").schema
    path = files.write_geojson(values, f"{tmp_path}/features", "MultiLineString")
    assert same(files.read_geojson(spark, path, properties, "MultiLineString"), values)
    features = ",".join(r[0] for r in spark.read.text(path).collect())
    (tmp_path / "one.json").write_text('{"type": "FeatureCollection",\n "features": [%s]}' % features, encoding="utf-8")
    assert same(files.read_geojson(spark, f"{tmp_path}/one.json", properties, "MultiLineString", one_document=True), values)


def test_every_value_survives_json_documents(spark, values, tmp_path):
    assert same(files.read_ndjson(spark, files.write_ndjson(values, f"{tmp_path}/documents"), values.schema), values)


def links(spark, rows):
    full = [(i, a, b, 3, None, None, "F", speed, 2, 4, False, length, g) for i, a, b, speed, length, g in rows]
    return spark.createDataFrame(full, SCHEMAS["road_links"])


LINE = [[{"x": 1.0, "y": 2.0, "z": None}, {"x": 2.0, "y": 2.0, "z": 1.0}], [{"x": 2.0, "y": 2.0, "z": 1.0}]]


def test_documents_find_their_link(spark, tmp_path):
    table = links(spark, [("1;2", 1, 2, 50.5, 1234.5, LINE), ("b-WITH", 3, 4, None, 10.0, []), ("1;2", 1, 2, 50.5, 1234.5, LINE)])
    fields = lambda flags, trp: {f.name: None for f in SCHEMAS["link_docs"]["fields"].dataType} | {"with_metering": flags, "primary_trp": trp}
    docs = spark.createDataFrame([("1;2-WITH", fields([True], ["t"])), ("1;2-AGAINST", fields([], None)), ("b-WITH-WITH", fields([None, True], [])),
                                  ("b-WITH", fields([False], [])), ("1;2-WITH", fields([True], ["t"]))], SCHEMAS["link_docs"])
    found = register.import_register(spark, files.write_geojson(table.select(*register.LINK_PROPERTIES.names, "geometry"), f"{tmp_path}/links", "MultiLineString"),
                                     files.write_csv_locale(table.select(*register.FACTS.names), f"{tmp_path}/facts"), files.write_ndjson(docs, f"{tmp_path}/documents"))
    rows = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    one = (1, 2, 1234.5, math.log(1 + 1234.5 / 1000), 3, 50.5, 2, "F", False, 3)
    assert rows.keys() == {"1;2-WITH", "1;2-AGAINST", "b-WITH-WITH", "b-WITH"}
    assert rows["1;2-WITH"] == ("1;2", True, "t", *one) and rows["1;2-AGAINST"] == ("1;2", None, None, *one)
    assert rows["b-WITH-WITH"] == ("b-WITH", None, None, 3, 4, 10.0, math.log(1.01), 3, None, 2, "F", False, 0)
    assert rows["b-WITH"] == ("b", False, *(None,) * 11)


def test_deliveries_are_compared(spark, tmp_path):
    other = [[{"x": 9.0, "y": 2.0, "z": None}]]
    old = links(spark, [("same", 1, 2, 50.0, 1.0, LINE), ("faster", 1, 2, None, 1.0, LINE), ("a", 3, 4, 50.0, 1.0, LINE), ("b", 5, 6, 50.0, 1.0, LINE),
                        ("c", 7, 8, 50.0, 1.0, LINE), ("d", 7, 8, 50.0, 1.0, LINE), ("same", 1, 2, 50.0, 1.0, LINE)])
    new = links(spark, [("same", 1, 2, 50.0, 1.0, LINE), ("faster", 1, 2, 60.0, 2.0, LINE), ("a2", 3, 4, 70.0, 1.0, LINE), ("b2", 5, 6, 50.0, 1.0, other),
                        ("c2", 7, 8, 50.0, 1.0, LINE)])
    removed = spark.createDataFrame([("a", "x"), ("b", "x"), ("zz", "y"), ("a", "y")], SCHEMAS["removed_links"])
    found = {tuple(map(str, r)) for r in register.update_register(old, new, removed, str(tmp_path)).collect()}
    assert found == {tuple(map(str, r)) for r in [
        ("faster", "faster", "changed", ["length_m", "max_speed"], False), ("a", "a2", "renamed", ["max_speed"], True), ("b", None, "gone", None, True),
        (None, "b2", "new", None, False), ("c", None, "gone", None, False), ("d", None, "gone", None, False), (None, "c2", "new", None, False)]}
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/removed_links").collect())) == [("a2", "x"), ("a2", "y"), ("b", "x"), ("zz", "y")]
