"""Relational operators: projection, derivation, filters, joins and set operations.

All operators are thin compositions of DataFrame methods so that Catalyst sees the
whole plan: projections prune Parquet columns, filters are pushed to the scan, and
joins pick broadcast or shuffle strategies at runtime under AQE.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# ---- projection and derivation ------------------------------------------------

def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep and rename columns: ``{new_name: source_path}``; dotted paths reach into structs."""
    return df.select(*[F.col(src).alias(new) for new, src in mapping.items()])


def select_prefix(df: DataFrame, keep: Sequence[str], prefix: str) -> DataFrame:
    """Keep ``keep`` plus every column whose name starts with ``prefix``."""
    return df.select(*keep, *[_c(c) for c in df.columns if c.startswith(prefix) and c not in keep])


def relocate(df: DataFrame, first: Sequence[str]) -> DataFrame:
    """Move columns to the front, keeping the others in order."""
    return df.select(*[_c(c) for c in first], *[_c(c) for c in df.columns if c not in first])


def derive(df: DataFrame, steps: Iterable[tuple[str, Column]]) -> DataFrame:
    """Computed columns where each later step sees the earlier ones."""
    for name, expr in steps:
        df = df.withColumn(name, expr)
    return df


def derive_across(df: DataFrame, cols: Sequence[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply the same function to many columns, in one projection."""
    return df.withColumns({c: fn(_c(c)) for c in cols})


def swap_columns(df: DataFrame, pairs: Sequence[tuple[str, str]], set_values: dict | None = None) -> DataFrame:
    """Exchange column pairs simultaneously (one projection reads the untouched row)."""
    swap = {}
    for a, b in pairs:
        swap[a], swap[b] = b, a
    set_values = set_values or {}
    out = []
    for c in df.columns:
        if c in set_values:
            v = set_values[c]
            out.append((v if isinstance(v, Column) else F.lit(v)).alias(c))
        elif c in swap:
            out.append(_c(swap[c]).alias(c))
        else:
            out.append(_c(c))
    return df.select(*out)


def conditional_assign(df: DataFrame, col: str, pred: Column, value) -> DataFrame:
    """``col[pred] <- value``; rows where ``pred`` is null keep their value."""
    v = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(col, F.when(pred, v).otherwise(_c(col)))


def apply_overrides(df: DataFrame, key: str, patches: DataFrame) -> DataFrame:
    """Patch named rows: non-null patch values replace the row's values, matched on ``key``.

    ``patches`` is a small hand-made table (checked size before broadcasting).
    """
    cols = [c for c in patches.columns if c != key]
    p = patches.select(_c(key), *[_c(c).alias(f"__new_{c}") for c in cols])
    if patches.count() <= 100_000:
        p = F.broadcast(p)
    j = df.join(p, key, "left")
    return j.select(*[F.coalesce(_c(f"__new_{c}"), _c(c)).alias(c) if c in cols else _c(c) for c in df.columns])


def recode_by(df: DataFrame, col: str, mapping: DataFrame, old: str, new: str, order: str) -> DataFrame:
    """Single-pass recode of ``col`` through a mapping table (``old`` -> ``new``).

    Values are matched against the original column only, so chains are not followed. When
    an old value is listed more than once, the row with the largest ``order`` wins (last
    wins); unmatched values keep their value. The mapping is reduced to one row per old
    value before the join, so rows never multiply.
    """
    m = (mapping.where(_c(old).isNotNull()).groupBy(old)
         .agg(F.max_by(_c(new), _c(order)).alias("__new"))
         .withColumnRenamed(old, "__old"))
    j = df.join(m, _c(col) == _c("__old"), "left")
    return j.withColumn(col, F.when(_c("__old").isNotNull(), _c("__new")).otherwise(_c(col))).drop("__old", "__new")


# ---- filters ------------------------------------------------------------------

def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no null in any of ``cols``."""
    return df.na.drop(how="any", subset=list(cols))


def in_list(c: Column, values: Sequence) -> Column:
    return c.isin(list(values))


def not_in_list(c: Column, values: Sequence) -> Column:
    """Negated membership that keeps null rows (a null value is not in any list)."""
    return F.coalesce(~c.isin(list(values)), F.lit(True))


def in_table(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows whose key occurs in ``other`` (semi join)."""
    return df.join(other, on, "left_semi")


def not_in_table(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows whose key does not occur in ``other`` (anti join; null keys are kept)."""
    return df.join(other, on, "left_anti")


def anti(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "left_anti")


def remove_listed(df: DataFrame, removal: DataFrame, key: str = "link_id",
                  removal_key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Drop listed rows; also return the listed ids that matched nothing."""
    rk = removal_key or key
    ids = removal.select(_c(rk).alias(key)).where(_c(key).isNotNull()).distinct()
    kept = df.join(ids, key, "left_anti")
    unmatched = ids.join(df.select(key), key, "left_anti")
    return kept, unmatched


# ---- joins ----------------------------------------------------------------------

def join_suffix(left: DataFrame, right: DataFrame, on: Sequence[str] | dict[str, str], how: str = "left",
                suffixes: tuple[str, str] = (".x", ".y"), null_safe: bool = False) -> DataFrame:
    """Join with explicit suffixes on colliding non-key columns.

    ``on`` is a list of shared key names or ``{left_key: right_key}``. Keys appear once,
    under the left name. ``null_safe`` makes null keys match each other.
    """
    pairs = list(on.items()) if isinstance(on, dict) else [(k, k) for k in on]
    lkeys, rkeys = {a for a, _ in pairs}, {b for _, b in pairs}
    shared = (set(left.columns) - lkeys) & (set(right.columns) - rkeys)
    lsel = [_c(c).alias(c + suffixes[0] if c in shared else c) for c in left.columns]
    rsel = [_c(c).alias(f"__r_{c}" if c in rkeys else (c + suffixes[1] if c in shared else c))
            for c in right.columns]
    lt, rt = left.select(*lsel), right.select(*rsel)
    cond = None
    for a, b in pairs:
        la, rb = lt[f"`{a}`"], rt[f"`__r_{b}`"]
        e = la.eqNullSafe(rb) if null_safe else (la == rb)
        cond = e if cond is None else cond & e
    j = lt.join(rt, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        keys = [F.coalesce(lt[f"`{a}`"], rt[f"`__r_{b}`"]).alias(a) for a, b in pairs]
    else:
        keys = [lt[f"`{a}`"] for a, _ in pairs]
    rest_l = [lt[f"`{c}`"] for c in lt.columns if c not in lkeys]
    rest_r = [rt[f"`{c}`"] for c in rt.columns if not c.startswith("__r_")]
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return j
    return j.select(*keys, *rest_l, *rest_r)


def match_first(df: DataFrame, key: str, lookup: DataFrame, lookup_key: str, value: str,
                order: str | None = None, out: str | None = None) -> DataFrame:
    """Positional lookup: attach ``value`` of the first lookup row with an equal key, else null.

    The lookup is de-duplicated on its key first (smallest ``order``), so rows never multiply.
    """
    order = order or value
    first = (lookup.groupBy(lookup_key)
             .agg(F.min_by(_c(value), _c(order)).alias(out or value))
             .withColumnRenamed(lookup_key, "__mk"))
    return df.join(first, _c(key) == _c("__mk"), "left").drop("__mk")


def normalise_by_max(df: DataFrame, col: str, out: str, na_rm: bool = True) -> DataFrame:
    """Divide a column by its global maximum (one aggregation job, used as a constant)."""
    agg = F.max(_c(col))
    if not na_rm:
        agg = F.when(F.count(_c(col)) == F.count(F.lit(1)), agg)
    m = df.agg(agg.alias("__max")).first()[0]
    return df.withColumn(out, F.try_divide(_c(col), F.lit(m).cast("double")))


# ---- set operations ---------------------------------------------------------------

def bind_rows(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name; missing columns become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def replace_where_better(base: DataFrame, better: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop base rows that have a better row on the same key, then append the better rows."""
    return base.join(better.select(*on).distinct(), list(on), "left_anti").unionByName(
        better, allowMissingColumns=True)


def identical(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: ``equal`` is true when both tables hold the same rows with the same multiplicity."""
    d1 = a.exceptAll(b).limit(1).count()
    d2 = b.exceptAll(a).limit(1).count()
    return a.sparkSession.createDataFrame([(d1 == 0 and d2 == 0,)], "equal boolean")


# ---- nested data ------------------------------------------------------------------

def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested struct columns into ``parent<sep>child`` columns (recursively)."""
    def walk(dtype: T.DataType, path: list[str]):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                yield from walk(f.dataType, path + [f.name])
        else:
            yield path
    cols = []
    for f in df.schema.fields:
        for p in walk(f.dataType, [f.name]):
            ref = F.col(".".join(f"`{x}`" for x in p))
            cols.append(ref.alias(sep.join(p)))
    return df.select(*cols)


def unnest_parallel(df: DataFrame, cols: Sequence[str], keep_empty: bool = True, pos: str = "pos") -> DataFrame:
    """Unnest several list columns in parallel.

    The row count of a row is its longest list (at least 1 when ``keep_empty``); a
    one-element list repeats on every row; an empty or null list gives null; lists of
    any other length raise an error.
    """
    sizes = [F.coalesce(F.size(_c(c)), F.lit(-1)) for c in cols]
    n = F.greatest(F.lit(1 if keep_empty else 0), *sizes) if len(sizes) > 1 else F.greatest(
        F.lit(1 if keep_empty else 0), sizes[0])
    df = df.withColumn("__n", n)
    bad = None
    for c, s in zip(cols, sizes):
        e = ~s.isin(-1, 0, 1) & (s != _c("__n"))
        bad = e if bad is None else bad | e
    df = df.withColumn("__n", F.when(bad, F.raise_error(F.lit("unnest: list lengths differ"))).otherwise(_c("__n")))
    df = df.withColumn(pos, F.explode(F.sequence(F.lit(0), _c("__n") - 1)))
    vals = {}
    for c, s in zip(cols, sizes):
        vals[c] = (F.when(s == 1, F.element_at(_c(c), 1))
                   .when(s > 1, F.element_at(_c(c), _c(pos) + 1)))
    return df.withColumns(vals).drop("__n")


def unnest(df: DataFrame, col: str, keep_empty: bool = False, out: str | None = None) -> DataFrame:
    """One row per list element; rows with an empty list drop out unless ``keep_empty``."""
    fn = F.explode_outer if keep_empty else F.explode
    return df.withColumn(out or col, fn(_c(col)))


def unnest_json(df: DataFrame, col: str, schema: T.DataType) -> DataFrame:
    """Parse a JSON text column holding a list of records into one row per record."""
    parsed = df.withColumn("__j", F.from_json(_c(col), schema))
    if isinstance(schema, T.ArrayType):
        return parsed.select(*[c for c in df.columns if c != col], F.inline_outer("__j"))
    return parsed.select(*[c for c in df.columns if c != col], "__j.*")


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (explicit tie-break required)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
