"""Mixing sources to target weights in blocks of equal numbers of words.

Blocks go to sources by Sainte-Laguë apportionment: each next block to the source with the highest
quotient target / (2 * blocks so far + 1). The same rule divides a source's blocks among its shards.
"""

from bisect import bisect_left
from fractions import Fraction
from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WEIGHTS = (5, 2, 1)


def targets(sizes: dict[str | None, int], weights=WEIGHTS, most: int = 3) -> dict[str | None, Fraction]:
    """Words wanted of each source. Sources by code point, null last, have the weights in turn and
    share the size of all by them. None gets over ``most`` times its own size; what it can't take
    is shared anew by weight among the others."""
    open_ = {s: Fraction(weights[i % len(weights)]) for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, out = Fraction(sum(sizes.values())), {}
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > most * sizes[s]]
        for s in full or list(open_):
            out[s] = Fraction(most * sizes[s]) if full else open_[s] * unit
            left -= out[s]
            del open_[s]
    return out


def apportion(votes: list[Fraction | int], seats: int) -> list[int]:
    """Sainte-Laguë apportionment of ``seats``; of equal quotients the first goes first.

    Seats are dealt in one step: a party has a seat for each of its quotients votes / (2k + 1) that is
    above a price, so only the price is searched for, and the few seats around it are dealt singly.
    """
    total = sum(votes)
    if not total or not seats:
        return [0] * len(votes)
    count = lambda price: [int(v / price + 1) // 2 for v in votes]  # odd divisors with a quotient of at least the price
    base = Fraction(total) / (2 * seats)
    steps = 1 << 40
    at = bisect_left(range(1, 4 * steps), True, key=lambda x: sum(count(base * x / steps)) <= seats)
    got = count(base * (at + 1) / steps)
    next_ = [(-Fraction(v) / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, got, strict=True))]
    heapify(next_)
    for _ in range(seats - sum(got)):
        i = next_[0][1]
        got[i] += 1
        heapreplace(next_, (-Fraction(votes[i]) / (2 * got[i] + 1), i))
    return got


def word_count(text: Column) -> Column:
    """Runs of other characters than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(sizes: DataFrame, seed: int = 0, weights=WEIGHTS, most: int = 3, block: int = 64,
                shard_words: int = 1 << 22, shards: int = 50_000) -> DataFrame:
    """How many words of each document a mix takes that has as many words as all documents.

    ``sizes`` is a written table (id, row, source, size; row is a hash of the text, so that the mix
    depends on the documents alone and not on how they are stored). It comes back with source_size,
    target (see ``targets``) and taken, which is at most ``most`` times the size. Documents lie end to end in seeded order in the shards of their source. A shard's quota
    takes all its blocks as often as it can, and the rest from blocks spread evenly from a seeded start,
    so a document that crosses a block's end may be taken in part. Shards are few enough (about
    ``shards`` and one a source) for their totals to go to the driver.
    """
    spark = sizes.sparkSession
    by_source = {r["source"]: r["n"] for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    total = sum(by_source.values())
    wanted = targets(by_source, weights, most)
    width = max(shard_words, -(-total // shards))
    plan = spark.createDataFrame([(s, max(1, -(-n // width)), n, float(wanted[s])) for s, n in by_source.items()],
                                 "source string, shards long, source_size long, target double")
    rows = (sizes.join(F.broadcast(plan), sizes["source"].eqNullSafe(plan["source"])).drop(plan["source"])
            .withColumn("shard", F.pmod(F.xxhash64("id", "row", F.lit(seed)), F.col("shards"))))
    in_shard: dict = {}
    for r in rows.groupBy("source", "shard").agg(F.sum("size").alias("n")).collect():
        in_shard.setdefault(r["source"], []).append((r["shard"], r["n"]))
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    quotas = []
    for s, seats in zip(names, apportion([wanted[s] for s in names], round(Fraction(total, block))), strict=True):
        parts = sorted(in_shard[s])
        for (shard, n), quota in zip(parts, apportion([n for _, n in parts], seats), strict=True):
            quotas.append((s, shard, -(-n // block), min(quota, most * -(-n // block))))
    quota = spark.createDataFrame(quotas, "source string, shard long, blocks long, quota long")
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("row", "id", F.lit(seed)), "id", "row")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = (rows.join(F.broadcast(quota), rows["source"].eqNullSafe(quota["source"]) & (rows["shard"] == quota["shard"]))
            .drop(quota["source"], quota["shard"])
            .withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
            .withColumn("turns", F.expr("if(blocks > 0, quota div blocks, 0)")).withColumn("rest", F.expr("if(blocks > 0, quota % blocks, 0)"))
            .withColumn("first", F.expr(f"if(blocks > 0, pmod(xxhash64(source, shard, {int(seed)}), blocks), 0)")))
    # of the first b blocks, (b + first) * rest div blocks - first * rest div blocks are in the rest
    before = lambda b: f"if(blocks > 0, (({b} + first) * rest) div blocks - (first * rest) div blocks, 0)"
    upto = lambda x: f"{block} * ({before(f'({x} div {block})')}) + ({x} % {block}) * (({before(f'({x} div {block} + 1)')}) - ({before(f'({x} div {block})')}))"
    return (rows.withColumn("taken", F.col("turns") * F.col("size") + F.expr(upto("end")) - F.expr(upto("start")))
            .select("id", "row", "source", "size", "source_size", "target", "taken"))
