"""File sources and sinks: locale CSV, NDJSON documents, GeoJSON, layers and snapshots.

A "layer" is one Parquet dataset under a bundle folder; a bundle is several layers
under one root, the way a multi-layer map container holds several tables.
Writers refuse to replace existing data unless asked, so a rerun never silently
overwrites the output of an earlier job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FRACTIONS = (T.DoubleType, T.FloatType, T.DecimalType)
# text keeps its quotes, outer blanks and line breaks; only a line feed outside quotes ends a row
_TEXT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_locale(df: DataFrame, path: str, sep: str = ";", dec: str = ",", null: str = "-") -> str:
    """Write separated text with a header, ``dec`` as decimal mark and ``null`` for missing values.

    ``read_csv_locale`` gives back every value. Text that equals ``null`` would come back as missing,
    so it is refused."""
    cols = []
    for f in df.schema:
        c = F.col(f"`{f.name}`").cast("string")
        if isinstance(f.dataType, _FRACTIONS):
            c = F.replace(c, F.lit("."), F.lit(dec))
        elif isinstance(f.dataType, T.StringType):
            c = F.when(c == null, F.raise_error(F.lit(f"{f.name} holds text that stands for missing values: {null}"))).otherwise(c)
        cols.append(F.coalesce(c, F.lit(null)).alias(f.name))
    df.select(*cols).write.mode("errorifexists").options(**_TEXT).csv(path, sep=sep, quoteAll=True)
    return path


def read_csv_locale(spark: SparkSession, path: str | list[str], schema: T.StructType, sep: str = ";", dec: str = ",", null: str = "-") -> DataFrame:
    """Read separated text with a header, ``dec`` as decimal mark and ``null`` for missing values.

    ``path`` may be a folder, a pattern or a list of files. A malformed number becomes null. Text may
    hold line breaks, so one task reads a file from start to end: deliver large tables as many files."""
    raw = spark.read.options(**_TEXT).csv(path, sep=sep, multiLine=True, nullValue=null,
                                          schema=T.StructType([T.StructField(f.name, T.StringType()) for f in schema]))
    cols = []
    for f in schema:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, _FRACTIONS):
            c = F.replace(F.trim(c), F.lit(dec), F.lit(".")).try_cast(f.dataType)
        elif not isinstance(f.dataType, T.StringType):
            c = F.trim(c).try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def write_ndjson(df: DataFrame, path: str) -> str:
    """Write rows as newline-delimited JSON documents."""
    df.select(F.to_json(F.struct("*"))).write.mode("errorifexists").text(path)
    return path


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read newline-delimited JSON documents; a broken document fails the job."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


#: Arrays around a single position, by type of geometry.
_DEPTHS = {"Point": 0, "LineString": 1, "MultiPoint": 1, "MultiLineString": 2, "Polygon": 2, "MultiPolygon": 3}


def _each(c: Column, depth: int, change: Callable[[Column], Column]) -> Column:
    return F.transform(c, lambda e: _each(e, depth - 1, change)) if depth else change(c)


def write_geojson(df: DataFrame, path: str, kind: str, geometry: str = "geometry") -> str:
    """Write rows as GeoJSON features of one ``kind`` (such as MultiLineString), one feature a line.
    Points have x, y and z; a position without z has two numbers."""
    position = lambda p: F.when(p["z"].isNull(), F.array(p["x"], p["y"])).otherwise(F.array(p["x"], p["y"], p["z"]))
    feature = F.struct(F.lit("Feature").alias("type"), F.struct(*[F.col(f"`{c}`") for c in df.columns if c != geometry]).alias("properties"),
                       F.struct(F.lit(kind).alias("type"), _each(F.col(geometry), _DEPTHS[kind], position).alias("coordinates")).alias("geometry"))
    df.select(F.to_json(feature)).write.mode("errorifexists").text(path)
    return path


def read_geojson(spark: SparkSession, path: str, properties: T.StructType, kind: str, one_document: bool = False) -> DataFrame:
    """Read GeoJSON features into property columns and ``geometry``, whose points have x, y and z.

    Features are read in parallel where each has a line of its own. ``one_document`` reads files that
    hold one FeatureCollection each."""
    coordinates: T.DataType = T.ArrayType(T.DoubleType())
    for _ in range(_DEPTHS[kind]):
        coordinates = T.ArrayType(coordinates)
    feature = T.StructType([T.StructField("properties", properties), T.StructField("geometry", T.StructType([T.StructField("coordinates", coordinates)]))])
    if one_document:
        collection = T.StructType([T.StructField("features", T.ArrayType(feature))])
        df = spark.read.schema(collection).json(path, multiLine=True, mode="FAILFAST").select(F.inline("features"))
    else:
        df = read_ndjson(spark, path, feature)
    point = lambda c: F.struct(*[F.get(c, F.lit(i)).alias(axis) for i, axis in enumerate("xyz")])
    return df.select("properties.*", _each(F.col("geometry.coordinates"), _DEPTHS[kind], point).alias("geometry"))


def read_layer(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """Read one named layer of a bundle."""
    return spark.read.parquet(f"{root.rstrip('/')}/{layer}")


def query_layer(spark: SparkSession, root: str, layer: str, sql: str) -> DataFrame:
    """Run SQL over a layer registered under its own name, e.g. ``SELECT * FROM links``."""
    read_layer(spark, root, layer).createOrReplaceTempView(layer)
    return spark.sql(sql)


def list_layers(spark: SparkSession, root: str) -> DataFrame:
    """The layer names of a bundle, as a one-column table."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()) if fs.exists(path) else []
    return spark.createDataFrame([(n,) for n in names], "layer string")


def read_polygons(spark: SparkSession, path: str, srid: int) -> DataFrame:
    """Read a polygon layer and stamp its coordinate system as a column."""
    return spark.read.parquet(path).withColumn("srid", F.lit(srid))


def area_by_id(areas: DataFrame, id_col: str, ids: list) -> DataFrame:
    """The polygons of the given area ids."""
    return areas.where(F.col(id_col).isin(list(ids)))


def counts_for(aadt: DataFrame, trps: DataFrame, key: str = "trp_id") -> DataFrame:
    """Count rows of the listed counters (distinct, non-null ids)."""
    ids = trps.select(key).where(F.col(key).isNotNull()).distinct()
    return aadt.join(ids, key, "left_semi")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Reload a saved data set."""
    return spark.read.parquet(path)


def write_snapshot(df: DataFrame, path: str, overwrite: bool = False) -> str:
    """Save a data set for a later job; refuses to replace an existing one unless asked."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return path


def write_layer(df: DataFrame, root: str, layer: str, append: bool | None = None) -> str:
    """Write one named layer. ``append=None`` refuses an existing layer, ``False`` replaces it,
    ``True`` appends to it."""
    mode = {None: "errorifexists", False: "overwrite", True: "append"}[append]
    path = f"{root.rstrip('/')}/{layer}"
    df.write.mode(mode).parquet(path)
    return path


def write_bundle(layers: dict[str, DataFrame], root: str, append: bool | None = None) -> dict[str, str]:
    """Write several layers under one root."""
    return {name: write_layer(df, root, name, append) for name, df in layers.items()}


def build_table(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A small table from literal rows (parameters, level lists, overrides)."""
    return spark.createDataFrame(rows, schema)
