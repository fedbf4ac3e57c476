"""Exact deduplication with an index of live text digests behind cuckoo filters."""

from array import array
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 4
_KICKS = 200
_FIELDS = "digest binary, keep struct<missing: boolean, id: bigint, row: bigint>, size bigint"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text, with each run of ASCII white space counted as one space; null as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


class CuckooIndex:
    """Live digests in buckets of four slots, each digest in one of two buckets.

    A slot has a 16-bit mark of its digest. Only where a mark is hit is the stored digest of
    that slot compared, so an answer is never a false positive. When no slot can be freed, the
    table doubles and is filled anew from the stored digests.
    """

    def __init__(self, expected: int = 1024):
        self.digests: list[bytes | None] = []
        self.values: list = []
        self._free: list[int] = []
        self._allot(max(2, 1 << (expected // _SLOTS).bit_length()))

    def __len__(self) -> int:
        return len(self.digests) - len(self._free)

    def _allot(self, buckets: int) -> None:
        self._buckets = buckets
        self._marks = array("H", bytes(2 * _SLOTS * buckets))
        self._rows = array("q", bytes(8 * _SLOTS * buckets))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2]) or 1
        one = int.from_bytes(digest[2:10]) & (self._buckets - 1)
        return mark, one, self._other(one, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995 >> 3) & (self._buckets - 1))

    def _slot(self, digest: bytes) -> int | None:
        mark, one, two = self._places(digest)
        for bucket in (one, two):
            for slot in range(bucket * _SLOTS, (bucket + 1) * _SLOTS):
                if self._marks[slot] == mark and self.digests[self._rows[slot]] == digest:
                    return slot
        return None

    def find(self, digest: bytes) -> int | None:
        """The row of a live digest in ``digests`` and ``values``."""
        slot = self._slot(digest)
        return None if slot is None else self._rows[slot]

    def insert(self, digest: bytes, value) -> None:
        """Add a digest that isn't live yet."""
        if self._free:
            row = self._free.pop()
            self.digests[row], self.values[row] = digest, value
        else:
            row = len(self.digests)
            self.digests.append(digest)
            self.values.append(value)
        if not self._place(digest, row):
            self._grow()

    def delete(self, digest: bytes) -> bool:
        """Remove a digest; False if it isn't live."""
        slot = self._slot(digest)
        if slot is None:
            return False
        row = self._rows[slot]
        self._marks[slot] = 0
        self.digests[row] = self.values[row] = None
        self._free.append(row)
        return True

    def _place(self, digest: bytes, row: int) -> bool:
        mark, bucket, two = self._places(digest)
        for turn in range(_KICKS):
            for b in (bucket, two):
                for slot in range(b * _SLOTS, (b + 1) * _SLOTS):
                    if not self._marks[slot]:
                        self._marks[slot], self._rows[slot] = mark, row
                        return True
            slot = two * _SLOTS + turn % _SLOTS
            mark, self._marks[slot] = self._marks[slot], mark
            row, self._rows[slot] = self._rows[slot], row
            bucket = two
            two = self._other(bucket, mark)
        return False

    def _grow(self) -> None:
        buckets = self._buckets
        done = False
        while not done:
            buckets *= 2
            self._allot(buckets)
            done = all(self._place(d, row) for row, d in enumerate(self.digests) if d is not None)


def _fold(batches, most: int | None = None):
    """Apply changes to one part of the index: a null size deletes the digest, others join it.
    With ``most``, what has gathered is passed on at that many digests, to bound memory."""
    index = CuckooIndex()
    for batch in batches:
        if most and len(index) >= most:
            yield from _live(index)
            index = CuckooIndex()
        for digest, keep, size in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if size is None:
                index.delete(digest)
                continue
            keep = (keep["missing"], keep["id"] or 0, keep["row"])
            row = index.find(digest)
            if row is None:
                index.insert(digest, (keep, size))
            else:
                best, n = index.values[row]
                index.values[row] = (min(best, keep), n + size)
    yield from _live(index)


def _live(index: CuckooIndex):
    live = [row for row, d in enumerate(index.digests) if d is not None]
    for at in range(0, len(live), 10_000):
        rows = live[at:at + 10_000]
        keeps = [{"missing": k[0], "id": None if k[0] else k[1], "row": k[2]} for k, _ in (index.values[r] for r in rows)]
        kind = pa.struct([("missing", pa.bool_()), ("id", pa.int64()), ("row", pa.int64())])
        yield pa.record_batch([pa.array([index.digests[r] for r in rows], pa.binary()), pa.array(keeps, kind),
                               pa.array([index.values[r][1] for r in rows], pa.int64())], ["digest", "keep", "size"])


def entries(docs: DataFrame) -> DataFrame:
    """Index entries of single documents, from columns digest (hex), id and row (a number that
    tells apart documents of equal or null ids)."""
    return docs.select(F.unhex("digest").alias("digest"),
                       F.struct(F.col("id").isNull().alias("missing"), F.col("id").cast("long").alias("id"), F.col("row").cast("long").alias("row")).alias("keep"),
                       F.lit(1).cast("long").alias("size"))


def update_index(index: DataFrame | None, added: DataFrame, deleted: DataFrame | None = None,
                 per_part: int = 500_000) -> DataFrame:
    """The index after deleting the digests in ``deleted`` (column digest, binary) and then adding
    ``added`` (see ``entries``): one row per live digest with the document to keep and the number
    of documents.

    Each scan task first folds its own rows, so a digest that many documents share crosses the
    network once a task. The digests are then dealt out by hash, about ``per_part`` rows a part,
    and each part is kept by a cuckoo filter of its own.
    """
    changes = added.mapInArrow(partial(_fold, most=200_000), _FIELDS)
    parts = max(1, -(-added.count() // per_part), int(added.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    if index is None:
        return changes.repartition(parts, "digest").mapInArrow(_fold, _FIELDS)
    parts = max(parts, -(-index.count() // per_part))
    steps = index.select("*", F.lit(0).alias("step")).unionByName(changes.select("*", F.lit(2).alias("step")))
    if deleted is not None:
        steps = steps.unionByName(deleted.select("digest", F.lit(1).alias("step")), allowMissingColumns=True)
    return (steps.repartition(parts, "digest").sortWithinPartitions("step").select("digest", "keep", "size")
            .mapInArrow(_fold, _FIELDS))


def group_copies(rows: DataFrame) -> DataFrame:
    """Give each document of ``rows`` (id, row, digest; a written table, as it's read twice) the
    document that stays of those with its digest: keep_id, group_size and kept are added.

    The smallest id stays; a null id stays only if all are null, and of equal ids the smallest
    ``row``. Exactly one document of each group is kept.
    """
    index = update_index(None, entries(rows)).select(F.lower(F.hex("digest")).alias("digest"), "keep", "size")
    return rows.join(index, "digest").select("id", "row", "digest", F.col("keep.id").alias("keep_id"), F.col("size").alias("group_size"),
                                             (F.col("keep.row") == F.col("row")).alias("kept"))
