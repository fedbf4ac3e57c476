"""Traffic-counter queries: placement on links, headings, yearly counts and factor curves.

A counter (traffic registration point) has one row per commission. Its place on the
network is the element and position of its latest commission; it lies on a link when
the position is strictly inside one of the link's measure intervals on that element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.functions import geometry as G
from linkflow.functions import text as X
from linkflow.operators import aggregates as A
from linkflow.operators import ordering as O
from linkflow.operators.linear_ref import linear_ref_join
from linkflow.plans.network import directed, distinct_links, orient, output_path
from linkflow.sources import files
from linkflow.sources.tables import Tables


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# ---- building blocks -------------------------------------------------------------------

def active_vehicle_counters(counters: DataFrame) -> DataFrame:
    """Commission rows of vehicle counters that are not retired (null status excluded)."""
    return counters.where((_c("traffic_type") == "VEHICLE") & (_c("operational_status") != "RETIRED"))


def latest_commission(counters: DataFrame) -> DataFrame:
    """One row per counter: its commission with the latest ``valid_from`` (ties by whole row)."""
    return O.first_per_key(counters.distinct(), ["trp_id"], ["valid_from"], descending=True)


def headings(directions: DataFrame) -> DataFrame:
    """Wide (from, to) heading names to long rows: to_heading is the metering direction."""
    pairs = F.array(F.struct(_c("to_heading").alias("heading"), F.lit(True).alias("with_metering")),
                    F.struct(_c("from_heading").alias("heading"), F.lit(False).alias("with_metering")))
    return directions.select("trp_id", F.inline(pairs)).distinct()


def counts_by_direction(aadt: DataFrame, directions: DataFrame) -> DataFrame:
    """Distinct yearly counts with their metering flag, matched on exact heading text."""
    return aadt.distinct().join(headings(directions), ["trp_id", "heading"], "inner")


def counter_links(counters: DataFrame, linear_refs: DataFrame, **kw) -> DataFrame:
    """(link_id, trp_id, registration_frequency) for each counter strictly inside a link's measures."""
    pts = latest_commission(counters).select("trp_id", "element_id", "position", "registration_frequency")
    pairs = linear_ref_join(pts, linear_refs.distinct(), **kw)
    return pairs.select("link_id", "trp_id", "registration_frequency").distinct()


def curve_estimates(curve: DataFrame) -> DataFrame:
    """Factor-curve rows with typed confidence bounds and se = (upper - lower) / 4."""
    up, lo = X.decimal_comma(_c("ci_upper")), X.decimal_comma(_c("ci_lower"))
    return (curve.withColumn("upper", up).withColumn("lower", lo)
            .withColumn("se", (_c("upper") - _c("lower")) / F.lit(4.0)))


def prefer_curve(base: DataFrame, curve: DataFrame, keys: tuple[str, ...] = ("trp_id", "year")) -> DataFrame:
    """Replace base counts by halved factor-curve estimates where curves exist for the key.

    ``base`` has trp_id, year, adt, se_mean (and any heading columns); every base row of
    a (trp_id, year) with curves is replaced by one row per curve row. Others keep
    their count and se_mean.
    """
    cur = (curve_estimates(curve.distinct()).where((_c("year") < 2022) & _c("adt").isNotNull())
           .select(*keys, F.floor(_c("adt") / F.lit(2)).cast("long").alias("__cadt"),
                   _c("se").alias("__cse"), _c("curve").alias("__curve")))
    keep_cols = [c for c in base.columns if c not in ("adt", "se_mean")]
    replaced = (base.join(cur, list(keys), "inner")
                .select(*keep_cols, _c("__cadt").alias("adt"), _c("__cse").alias("se"),
                        F.lit("curve").alias("source"), _c("__curve").alias("curve")))
    direct = (base.join(cur.select(*keys).distinct(), list(keys), "left_anti")
              .select(*keep_cols, _c("adt").cast("long").alias("adt"), _c("se_mean").alias("se"),
                      F.lit("direct").alias("source"), F.lit(None).cast("string").alias("curve")))
    return direct.unionByName(replaced)


def usable_counts(aadt: DataFrame) -> DataFrame:
    """Distinct counts with adt above 25 and coverage above 50 percent (or unknown)."""
    return aadt.distinct().where((_c("adt") > 25) & ((_c("coverage_pct") > 50) | _c("coverage_pct").isNull()))


def latest_counts(counts: DataFrame, by: tuple[str, ...] = ("trp_id",)) -> DataFrame:
    """Count rows of the largest year per group (ties kept); adt 0 becomes null."""
    return O.latest_per_group(counts, list(by), "year").withColumn("adt", F.nullif(_c("adt"), F.lit(0)))


# ---- queries -----------------------------------------------------------------------------

def counter_headings(spark: SparkSession, root: str) -> DataFrame:
    """Each counter's two direction names as rows with a metering flag."""
    return headings(Tables(spark, root).counter_directions).select("trp_id", "heading", "with_metering")


def counter_on_link(spark: SparkSession, root: str) -> DataFrame:
    """Each active vehicle counter placed on the road links it lies on."""
    t = Tables(spark, root)
    return counter_links(active_vehicle_counters(t.counters), t.linear_refs)


def counters_without_link(spark: SparkSession, root: str) -> DataFrame:
    """Counters whose element and position fall on no link, with the reason."""
    t = Tables(spark, root)
    pts = latest_commission(t.counters).select("trp_id", "element_id", "position")
    refs = t.linear_refs.distinct()
    placed = linear_ref_join(pts, refs).select("trp_id").distinct()
    ends = (refs.select("element_id", _c("start_measure").alias("position"))
            .union(refs.select("element_id", _c("end_measure").alias("position"))).distinct()
            .withColumn("__on_end", F.lit(True)))
    un = pts.join(placed, "trp_id", "left_anti").join(ends, ["element_id", "position"], "left")
    reason = (F.when(_c("element_id").isNull() | _c("position").isNull(), F.lit("no position"))
              .when(_c("__on_end"), F.lit("on boundary")).otherwise(F.lit("no link")))
    return un.select("trp_id", "element_id", "position", reason.alias("reason"))


def links_with_several_counters(spark: SparkSession, root: str) -> DataFrame:
    """Links carrying more than one counter, with the sorted counter ids."""
    t = Tables(spark, root)
    pts = latest_commission(t.counters).select("trp_id", "element_id", "position")
    pairs = linear_ref_join(pts, t.linear_refs.distinct()).select("link_id", "trp_id").distinct()
    g = pairs.groupBy("link_id").agg(F.count(F.lit(1)).alias("counters"),
                                     F.array_sort(F.collect_list("trp_id")).alias("trp_ids"))
    return g.where(_c("counters") > 1).select("link_id", F.col("counters").cast("long"), "trp_ids")


def curve_aadt_read(spark: SparkSession, root: str) -> DataFrame:
    """Factor-curve estimates with decimal-comma bounds typed and a standard error."""
    c = curve_estimates(Tables(spark, root).curve_aadt)
    return c.select("trp_id", "year", "adt", "upper", "lower", "se", "curve")


def prefer_factor_curve(spark: SparkSession, root: str) -> DataFrame:
    """Direct yearly counts, replaced by halved factor-curve estimates where those exist."""
    t = Tables(spark, root)
    base = usable_counts(t.counter_aadt).select("trp_id", "heading", "year", "adt", "se_mean")
    return prefer_curve(base, t.curve_aadt).select("trp_id", "heading", "year", "adt", "se", "source", "curve")


def counted_aadt_per_directed_link(spark: SparkSession, root: str) -> DataFrame:
    """Counted traffic per directed link and year, factor-curve estimates preferred."""
    t = Tables(spark, root)
    pairs = counter_links(active_vehicle_counters(t.counters), t.linear_refs)
    base = (usable_counts(t.counter_aadt).join(headings(t.counter_directions), ["trp_id", "heading"])
            .select("trp_id", "heading", "with_metering", "year", "adt", "se_mean"))
    counts = prefer_curve(base, t.curve_aadt)
    typ = F.when(_c("registration_frequency") == "CONTINUOUS", F.lit("K")).when(
        _c("registration_frequency") == "PERIODIC", F.lit("P"))
    return counts.join(pairs, "trp_id").select("link_id", "with_metering", "year", "trp_id",
                                               _c("adt").alias("aadt"), _c("se").alias("aadt_se"),
                                               typ.alias("type"))


def latest_aadt_per_counter(spark: SparkSession, root: str) -> DataFrame:
    """Latest counted year per counter with both directions of that year."""
    t = Tables(spark, root)
    c = counts_by_direction(t.counter_aadt, t.counter_directions)
    return latest_counts(c).select("trp_id", "with_metering", "year", "adt", "se_mean")


def directed_links_latest_count(spark: SparkSession, root: str) -> DataFrame:
    """Latest count per directed link from the counters on it, in the matching direction."""
    t = Tables(spark, root)
    links = directed(t.road_links).select("link_id", "with_metering")
    pairs = counter_links(active_vehicle_counters(t.counters), t.linear_refs).select("link_id", "trp_id")
    counts = latest_counts(counts_by_direction(t.counter_aadt, t.counter_directions), ("trp_id", "with_metering"))
    return (links.join(pairs, "link_id").join(counts, ["trp_id", "with_metering"])
            .select("link_id", "with_metering", "trp_id", "year", "adt", "se_mean"))


def counts_for_counters(spark: SparkSession, root: str) -> DataFrame:
    """Yearly directional counts of the continuous vehicle counters."""
    t = Tables(spark, root)
    ids = t.counters.where((_c("traffic_type") == "VEHICLE") & (_c("registration_frequency") == "CONTINUOUS"))
    return files.counts_for(t.counter_aadt.distinct(), ids.select("trp_id"))


def duplicate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counter, heading and year groups with more than one count row."""
    res = A.duplicates(Tables(spark, root).counter_aadt, ["trp_id", "heading", "year"])
    return res.select("trp_id", "heading", "year", F.col("rows").cast("long"),
                      F.col("distinct_rows").cast("long"), "same")


def aadt_heading(aadt: DataFrame, directions: DataFrame, counters: DataFrame) -> DataFrame:
    """Counts by metering direction for vehicle counters."""
    veh = counters.where(_c("traffic_type") == "VEHICLE").select("trp_id").distinct()
    return (counts_by_direction(aadt, directions).join(veh, "trp_id", "left_semi")
            .select("trp_id", "with_metering", "year", "adt", "se_mean"))


def aadt_heading_snapshot(spark: SparkSession, root: str, out: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Build the counts-by-metering-direction table, save it as a snapshot and return it.

    An existing snapshot at ``out`` is never replaced unless ``overwrite`` is set.
    """
    t = Tables(spark, root)
    df = aadt_heading(t.counter_aadt, t.counter_directions, t.counters)
    path = f"{output_path(spark, 'aadt-heading', out)}"
    files.write_snapshot(df, path, overwrite=overwrite)
    return files.read_snapshot(spark, path)


def aadt_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Five-number summary, mean and null count of yearly counts."""
    return A.numeric_summary(Tables(spark, root).counter_aadt, "adt")


def commissions(counters: DataFrame, directions: DataFrame) -> DataFrame:
    """One row per active vehicle counter: latest name and frequency, ordered commission
    periods, and its two headings."""
    c = active_vehicle_counters(counters).distinct()
    last = c.groupBy("trp_id").agg(F.max("valid_from").alias("valid_from"))
    named = (c.join(last, ["trp_id", "valid_from"], "left_semi").groupBy("trp_id")
             .agg(F.min(F.struct("name", "registration_frequency")).alias("__n")))
    periods = (c.select("trp_id", "valid_from", "valid_to").distinct().groupBy("trp_id")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "valid_from", _c("valid_to").isNull().alias("running"), "valid_to"))).alias("__p")))
    heads = (directions.distinct().groupBy("trp_id")
             .agg(F.min(F.struct("to_heading", "from_heading")).alias("__h")))
    out = named.join(periods, "trp_id").join(heads, "trp_id", "left")
    return out.select(
        "trp_id", F.col("__n.name").alias("name"), F.col("__n.registration_frequency").alias("registration_frequency"),
        F.transform("__p", lambda p: F.struct(p["valid_from"].alias("valid_from"), p["valid_to"].alias("valid_to")))
        .alias("periods"),
        F.size("__p").cast("int").alias("commissions"),
        F.col("__h.from_heading").alias("from_heading"), F.col("__h.to_heading").alias("to_heading"))


def counter_commissions(spark: SparkSession, root: str) -> DataFrame:
    """Active vehicle counters with their nested commission periods and headings."""
    t = Tables(spark, root)
    return commissions(t.counters, t.counter_directions)


def counter_period_text(spark: SparkSession, root: str) -> DataFrame:
    """Readable commission interval text per counter commission."""
    c = Tables(spark, root).counters.select("trp_id", "valid_from", "valid_to").distinct()
    return c.select("trp_id", "valid_from", "valid_to", X.interval_text(_c("valid_from"), _c("valid_to")).alias("period"),
                    _c("valid_to").isNull().alias("running"))


def counted_links_map_layer(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Map layer of all directed links with the latest count, name and periods of the counter on them.

    Of several counters on a link, the one with the latest count in the link's direction is shown; links
    without a counter stay with nulls. Geometries are in web map coordinates (EPSG:3857). Writes the
    layers 'links', which is returned, and 'commissions', with one row per periodic commission.
    """
    t = Tables(spark, root)
    active = active_vehicle_counters(t.counters).distinct()
    places = (O.latest_per_group(active, ["trp_id"], "valid_from").groupBy("trp_id")
              .agg(F.min(F.struct("name", "element_id", "position")).alias("__p")).select("trp_id", "__p.*"))
    on_link = linear_ref_join(places, t.linear_refs.distinct()).select("link_id", "trp_id").distinct()
    counts = (counts_by_direction(t.counter_aadt, t.counter_directions).where(_c("adt") > 0)
              .groupBy("trp_id", "with_metering").agg(F.max(F.struct("year", "adt")).alias("__n")))
    lonlat = F.transform("geometry", lambda line: F.transform(line, lambda p: G.utm_to_lonlat(p["x"], p["y"])))
    mapped = F.transform(lonlat, lambda line: F.transform(line, lambda p: G.web_mercator(p["lon"], p["lat"])))
    # both directions of a link share its geometry, so it is projected before they part
    links = orient(distinct_links(t.road_links).select("link_id", "direction", "road_category", mapped.alias("geometry"), "start_node", "end_node"),
                   swaps=(("start_node", "end_node"),)).select("link_id", "with_metering", "road_category", "geometry")
    shown = (links.select("link_id", "with_metering").join(on_link, "link_id").join(counts, ["trp_id", "with_metering"], "left")
             .groupBy("link_id", "with_metering")
             .agg(F.min(F.struct(F.coalesce(-F.col("__n.year"), F.lit(0)).alias("late"), "trp_id", "__n")).alias("__s"))
             .select("link_id", "with_metering", "__s.trp_id", F.col("__s.__n.year").alias("year"), F.col("__s.__n.adt").alias("adt")))
    periodic = (active.where(_c("registration_frequency") == "PERIODIC")
                .withColumn("period", X.interval_text(_c("valid_from"), _c("valid_to"))))
    periods = periodic.groupBy("trp_id").agg(F.array_join(F.array_sort(F.collect_set("period")), "; ").alias("commissions"))
    about = places.select("trp_id", "name").join(periods, "trp_id", "left")
    layer = (links.join(shown.join(about, "trp_id"), ["link_id", "with_metering"], "left")
             .select("link_id", "with_metering", "road_category", "trp_id", "name", "year", "adt", "commissions", "geometry"))
    path = output_path(spark, "counted-links", out)
    files.write_bundle({"links": layer, "commissions": periodic.select("trp_id", "name", "valid_from", "valid_to", "period", "element_id", "position")}, path)
    return files.read_layer(spark, path, "links")


def traffic_change_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Yearly traffic change per county, from counter directions counted in both of two successive years.

    Headings that differ in case or outer spaces only are one; of several counts of a year, the latest
    published one holds."""
    t = Tables(spark, root)
    counts = (usable_counts(t.counter_aadt).where(_c("heading").isNotNull())
              .groupBy("trp_id", F.lower(F.trim("heading")).alias("heading"), "year")
              .agg(F.max(F.struct("published_at", "adt"))["adt"].alias("adt")))
    by_year = Window.partitionBy("trp_id", "heading").orderBy("year")
    pairs = (counts.withColumn("before", F.lag(F.struct("year", "adt")).over(by_year))
             .where(F.col("before.year") == _c("year") - 1))
    county = (O.latest_per_group(t.counters.where(_c("traffic_type") == "VEHICLE"), ["trp_id"], "valid_from")
              .groupBy("trp_id").agg(F.min("county_name").alias("county_name")).where(_c("county_name").isNotNull()))
    total = lambda c: F.sum(F.col(c).cast("long"))
    return (pairs.join(county, "trp_id").groupBy("county_name", "year")
            .agg(F.count(F.lit(1)).alias("pairs"), total("before.adt").alias("adt_before"), total("adt").alias("adt_now"))
            .withColumn("change_pct", F.lit(100.0) * (_c("adt_now") / _c("adt_before") - 1)))


# ---- reference SQL (DuckDB dialect, views named after the input tables) -------------------

HEADINGS_CTE = """heads AS (
  SELECT DISTINCT trp_id, heading, with_metering FROM (
    SELECT trp_id, to_heading AS heading, true AS with_metering FROM counter_directions
    UNION ALL SELECT trp_id, from_heading, false FROM counter_directions))"""

LATEST_ROW_ORDER = ("valid_from DESC, name DESC NULLS LAST, traffic_type DESC NULLS LAST, "
                    "operational_status DESC NULLS LAST, registration_frequency DESC NULLS LAST, "
                    "valid_to DESC NULLS LAST, county_name DESC NULLS LAST, road_reference DESC NULLS LAST, "
                    "element_id DESC NULLS LAST, position DESC NULLS LAST")


def _latest_cte(name: str, where: str) -> str:
    return f"""{name} AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trp_id ORDER BY {LATEST_ROW_ORDER}) AS rn
  FROM (SELECT DISTINCT * FROM counters {where})) WHERE rn = 1)"""


ACTIVE = "WHERE traffic_type = 'VEHICLE' AND operational_status <> 'RETIRED'"
REFS_CTE = "refs AS (SELECT DISTINCT * FROM linear_refs)"
PLACED_COND = ("c.element_id = r.element_id AND ((c.position > r.start_measure AND c.position < r.end_measure) "
               "OR (c.position < r.start_measure AND c.position > r.end_measure))")
PAIRS_CTE = f"""{_latest_cte('lc', ACTIVE)}, {REFS_CTE},
pairs AS (SELECT DISTINCT r.link_id, c.trp_id, c.registration_frequency FROM lc c JOIN refs r ON {PLACED_COND})"""

COUNTER_HEADINGS_SQL = f"WITH {HEADINGS_CTE} SELECT * FROM heads"

COUNTER_ON_LINK_SQL = f"WITH {PAIRS_CTE} SELECT * FROM pairs"

COUNTERS_WITHOUT_LINK_SQL = f"""WITH {_latest_cte('lc', '')}, {REFS_CTE},
placed AS (SELECT DISTINCT c.trp_id FROM lc c JOIN refs r ON {PLACED_COND}),
ends AS (SELECT DISTINCT element_id, start_measure AS position FROM refs UNION SELECT element_id, end_measure FROM refs)
SELECT c.trp_id, c.element_id, c.position,
  CASE WHEN c.element_id IS NULL OR c.position IS NULL THEN 'no position'
       WHEN EXISTS (SELECT 1 FROM ends e WHERE e.element_id = c.element_id AND e.position = c.position) THEN 'on boundary'
       ELSE 'no link' END AS reason
FROM lc c WHERE c.trp_id NOT IN (SELECT trp_id FROM placed)"""

LINKS_WITH_SEVERAL_COUNTERS_SQL = f"""WITH {_latest_cte('lc', '')}, {REFS_CTE},
p AS (SELECT DISTINCT r.link_id, c.trp_id FROM lc c JOIN refs r ON {PLACED_COND})
SELECT link_id, count(*) AS counters, list_sort(list(trp_id)) AS trp_ids FROM p GROUP BY link_id HAVING count(*) > 1"""

CURVE_CTE = """cur AS (SELECT trp_id, year, adt, curve,
  try_cast(replace(trim(ci_upper), ',', '.') AS DOUBLE) AS upper,
  try_cast(replace(trim(ci_lower), ',', '.') AS DOUBLE) AS lower FROM curve_aadt)"""

CURVE_AADT_READ_SQL = f"WITH {CURVE_CTE} SELECT trp_id, year, adt, upper, lower, (upper - lower) / 4 AS se, curve FROM cur"

_USABLE = "(SELECT DISTINCT * FROM counter_aadt) WHERE adt > 25 AND (coverage_pct > 50 OR coverage_pct IS NULL)"
_CURVES = f"""{CURVE_CTE}, cv AS (SELECT DISTINCT trp_id, year, CAST(floor(adt / 2) AS BIGINT) AS cadt,
  (upper - lower) / 4 AS cse, curve FROM (SELECT DISTINCT * FROM cur) WHERE year < 2022 AND adt IS NOT NULL)"""

_CURVES_ALL = _CURVES.replace("SELECT DISTINCT trp_id, year, CAST", "SELECT trp_id, year, CAST")

PREFER_FACTOR_CURVE_SQL = f"""WITH {_CURVES_ALL},
base AS (SELECT trp_id, heading, year, adt, se_mean FROM {_USABLE})
SELECT b.trp_id, b.heading, b.year, c.cadt AS adt, c.cse AS se, 'curve' AS source, c.curve
FROM base b JOIN cv c USING (trp_id, year)
UNION ALL
SELECT trp_id, heading, year, CAST(adt AS BIGINT), se_mean, 'direct', CAST(NULL AS VARCHAR) FROM base b
WHERE NOT EXISTS (SELECT 1 FROM cv c WHERE c.trp_id = b.trp_id AND c.year = b.year)"""

COUNTED_AADT_PER_DIRECTED_LINK_SQL = f"""WITH {PAIRS_CTE}, {HEADINGS_CTE}, {_CURVES_ALL},
b2 AS (SELECT b.trp_id, b.heading, h.with_metering, b.year, b.adt, b.se_mean
       FROM (SELECT trp_id, heading, year, adt, se_mean FROM {_USABLE}) b JOIN heads h USING (trp_id, heading)),
counts AS (
  SELECT b.trp_id, b.with_metering, b.year, c.cadt AS aadt, c.cse AS aadt_se FROM b2 b JOIN cv c USING (trp_id, year)
  UNION ALL
  SELECT trp_id, with_metering, year, CAST(adt AS BIGINT), se_mean FROM b2 b
  WHERE NOT EXISTS (SELECT 1 FROM cv c WHERE c.trp_id = b.trp_id AND c.year = b.year))
SELECT p.link_id, c.with_metering, c.year, c.trp_id, c.aadt, c.aadt_se,
  CASE p.registration_frequency WHEN 'CONTINUOUS' THEN 'K' WHEN 'PERIODIC' THEN 'P' END AS type
FROM counts c JOIN pairs p USING (trp_id)"""

COUNTS_DIR_CTE = f"""{HEADINGS_CTE},
cd AS (SELECT a.trp_id, h.with_metering, a.year, a.adt, a.se_mean
       FROM (SELECT DISTINCT * FROM counter_aadt) a JOIN heads h USING (trp_id, heading))"""

LATEST_AADT_PER_COUNTER_SQL = f"""WITH {COUNTS_DIR_CTE}
SELECT trp_id, with_metering, year, nullif(adt, 0) AS adt, se_mean FROM cd
WHERE year = (SELECT max(year) FROM cd c2 WHERE c2.trp_id = cd.trp_id)"""

DIRECTED_LINKS_LATEST_COUNT_SQL = f"""WITH links AS (SELECT DISTINCT * FROM road_links),
directed AS (SELECT link_id, true AS with_metering FROM links WHERE direction IN (1, 3)
             UNION ALL SELECT link_id, false FROM links WHERE direction IN (2, 3)),
{PAIRS_CTE}, {COUNTS_DIR_CTE},
latest AS (SELECT * FROM cd WHERE year = (SELECT max(year) FROM cd c2
           WHERE c2.trp_id = cd.trp_id AND c2.with_metering = cd.with_metering))
SELECT d.link_id, d.with_metering, p.trp_id, l.year, nullif(l.adt, 0) AS adt, l.se_mean
FROM directed d JOIN pairs p USING (link_id) JOIN latest l ON l.trp_id = p.trp_id AND l.with_metering = d.with_metering"""

COUNTS_FOR_COUNTERS_SQL = """SELECT * FROM (SELECT DISTINCT * FROM counter_aadt)
WHERE trp_id IN (SELECT trp_id FROM counters WHERE traffic_type = 'VEHICLE' AND registration_frequency = 'CONTINUOUS'
                 AND trp_id IS NOT NULL)"""

DUPLICATE_COUNTS_SQL = """WITH g AS (SELECT trp_id, heading, year, count(*) AS rows FROM counter_aadt GROUP BY ALL HAVING count(*) > 1),
d AS (SELECT trp_id, heading, year, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM counter_aadt) GROUP BY ALL)
SELECT g.trp_id, g.heading, g.year, g.rows, d.distinct_rows, d.distinct_rows = 1 AS same
FROM g JOIN d ON g.trp_id IS NOT DISTINCT FROM d.trp_id AND g.heading IS NOT DISTINCT FROM d.heading
  AND g.year IS NOT DISTINCT FROM d.year"""

AADT_HEADING_SNAPSHOT_SQL = f"""WITH {COUNTS_DIR_CTE}
SELECT * FROM cd WHERE trp_id IN (SELECT trp_id FROM counters WHERE traffic_type = 'VEHICLE')"""

AADT_NUMERIC_SUMMARY_SQL = """SELECT CAST(min(adt) AS DOUBLE) AS min, quantile_cont(adt, 0.25) AS q1,
  quantile_cont(adt, 0.5) AS median, avg(adt) AS mean, quantile_cont(adt, 0.75) AS q3,
  CAST(max(adt) AS DOUBLE) AS max, count(*) FILTER (WHERE adt IS NULL) AS nulls FROM counter_aadt"""

COUNTER_COMMISSIONS_SQL = """WITH c AS (SELECT DISTINCT * FROM counters WHERE traffic_type = 'VEHICLE' AND operational_status <> 'RETIRED'),
last AS (SELECT trp_id, max(valid_from) AS vf FROM c GROUP BY trp_id),
named AS (SELECT c.trp_id, min({'name': c.name, 'f': c.registration_frequency}) AS n
          FROM c JOIN last l ON c.trp_id = l.trp_id AND c.valid_from = l.vf GROUP BY c.trp_id),
per AS (SELECT trp_id, list({'valid_from': valid_from, 'valid_to': valid_to} ORDER BY valid_from, valid_to NULLS LAST) AS periods
        FROM (SELECT DISTINCT trp_id, valid_from, valid_to FROM c) GROUP BY trp_id),
heads AS (SELECT trp_id, min({'t': to_heading, 'f': from_heading}) AS h FROM (SELECT DISTINCT * FROM counter_directions) GROUP BY trp_id)
SELECT n.trp_id, n.n.name AS name, n.n.f AS registration_frequency, p.periods,
       CAST(len(p.periods) AS INTEGER) AS commissions, h.h.f AS from_heading, h.h.t AS to_heading
FROM named n JOIN per p USING (trp_id) LEFT JOIN heads h USING (trp_id)"""

COUNTER_PERIOD_TEXT_SQL = """SELECT trp_id, valid_from, valid_to,
  strftime(valid_from, '%Y-%m-%d %H:%M:%S') || '--' || coalesce(strftime(valid_to, '%Y-%m-%d %H:%M:%S'), 'NA') AS period,
  valid_to IS NULL AS running
FROM (SELECT DISTINCT trp_id, valid_from, valid_to FROM counters)"""

# Of the map layer all but the geometry.
COUNTED_LINKS_MAP_LAYER_SQL = f"""
WITH {HEADINGS_CTE},
active AS (SELECT DISTINCT * FROM counters WHERE traffic_type = 'VEHICLE' AND operational_status <> 'RETIRED'),
places AS (SELECT * FROM active QUALIFY row_number() OVER (PARTITION BY trp_id ORDER BY valid_from DESC, name, element_id NULLS FIRST, position NULLS FIRST) = 1),
on_link AS (
  SELECT DISTINCT r.link_id, p.trp_id FROM places p JOIN linear_refs r ON p.element_id = r.element_id
  AND p.position > least(r.start_measure, r.end_measure) AND p.position < greatest(r.start_measure, r.end_measure)),
counts AS (
  SELECT trp_id, with_metering, year, max(adt) AS adt FROM counter_aadt JOIN heads USING (trp_id, heading)
  WHERE adt > 0 GROUP BY trp_id, with_metering, year QUALIFY row_number() OVER (PARTITION BY trp_id, with_metering ORDER BY year DESC) = 1),
links AS (
  SELECT DISTINCT link_id, road_category, unnest(CASE direction WHEN 1 THEN [true] WHEN 2 THEN [false] WHEN 3 THEN [true, false] ELSE [] END) AS with_metering
  FROM road_links),
periods AS (
  SELECT trp_id, string_agg(period, '; ' ORDER BY period) AS commissions FROM (
    SELECT DISTINCT trp_id, strftime(valid_from, '%Y-%m-%d %H:%M:%S') || '--' || coalesce(strftime(valid_to, '%Y-%m-%d %H:%M:%S'), 'NA') AS period
    FROM active WHERE registration_frequency = 'PERIODIC') GROUP BY trp_id)
SELECT l.link_id, l.with_metering, l.road_category, o.trp_id, p.name, c.year, c.adt, d.commissions
FROM links l LEFT JOIN on_link o USING (link_id) LEFT JOIN places p ON p.trp_id = o.trp_id
LEFT JOIN counts c ON c.trp_id = o.trp_id AND c.with_metering = l.with_metering LEFT JOIN periods d ON d.trp_id = o.trp_id
QUALIFY row_number() OVER (PARTITION BY l.link_id, l.with_metering ORDER BY c.year DESC NULLS LAST, o.trp_id) = 1"""

TRAFFIC_CHANGE_BY_COUNTY_SQL = """
WITH counts AS (
  SELECT trp_id, lower(trim(heading)) AS h, year, adt FROM counter_aadt
  WHERE adt > 25 AND (coverage_pct > 50 OR coverage_pct IS NULL) AND heading IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trp_id, lower(trim(heading)), year ORDER BY published_at DESC, adt DESC) = 1),
county AS (
  SELECT trp_id, county_name FROM counters WHERE traffic_type = 'VEHICLE'
  QUALIFY row_number() OVER (PARTITION BY trp_id ORDER BY valid_from DESC, county_name NULLS LAST) = 1)
SELECT county_name, b.year, count(*) AS pairs, sum(a.adt)::BIGINT AS adt_before, sum(b.adt)::BIGINT AS adt_now,
       100 * (sum(b.adt) / sum(a.adt) - 1) AS change_pct
FROM counts a JOIN counts b ON a.trp_id = b.trp_id AND a.h = b.h AND b.year = a.year + 1
JOIN county c ON c.trp_id = a.trp_id WHERE county_name IS NOT NULL GROUP BY county_name, b.year"""
