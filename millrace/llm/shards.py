"""Cut a corpus into shards of near equal bytes without parting equal texts.

Texts stand in the order of their hash. Equal texts share a hash, so they form one atomic
group. The smallest shard capacity that a contiguous cut can meet is found by binary search
with a greedy check. The check runs over sums of hash ranges; only ranges that a cut falls
into are summed again in finer ranges, until every cut lies between two groups. The Spark
driver therefore sees a few thousand sums however large the corpus is.
"""

from __future__ import annotations

from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.store import written

FIRST_BITS = 12
MORE_BITS = 8
SLOT_BUCKETS = 256


class Range(NamedTuple):
    """Groups whose hash has the same first bits."""

    first: int
    bits: int
    size: int
    groups: int


class Cuts(NamedTuple):
    """alone: hashes of groups with a shard of their own. starts: first hash of each later shard."""

    alone: list[int]
    starts: list[int]


def text_hash(text: str | Column = "text") -> Column:
    """Groups and orders texts; a null text counts as an empty one."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text and one for its end."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1


def _sums(groups: DataFrame, bits: int) -> list[Range]:
    rows = groups.groupBy(F.shiftright("hash", 64 - bits).alias("head")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    return [Range(r["head"] << (64 - bits), bits, r["size"], r["n"]) for r in rows.collect()]


def fits(ranges: list[Range], capacity: int, shards: int) -> bool:
    """Whether filling shard after shard up to `capacity` needs no more than `shards`.

    A range of several groups counts as divisible, so the answer is never too strict.
    """
    used, n = 0, 1
    for r in ranges:
        if r.groups == 1:
            if r.size > capacity:
                return False
            if used + r.size > capacity:
                used, n = 0, n + 1
            used += r.size
        else:
            used += r.size
            if used > capacity:
                more = -(-used // capacity) - 1
                used, n = used - more * capacity, n + more
        if n > shards:
            return False
    return True


def smallest_capacity(ranges: list[Range], shards: int) -> int:
    """The least capacity for which `fits` holds."""
    total = sum(r.size for r in ranges)
    low, high = -(-total // shards), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(ranges, middle, shards) else (middle + 1, high)
    return low


def _place(ranges: list[Range], capacity: int, shards: int) -> tuple[list[int], set[int]]:
    """Cut within `capacity`, each shard as near as can be to its even part of what is left.

    Returns the number of the range that starts each later shard, and the ranges of several
    groups that a cut falls into.
    """
    ends = [0]
    for r in ranges:
        ends.append(ends[-1] + r.size)
    total = ends[-1]

    def around(x: int) -> tuple[int, int]:
        """Nearest places for a cut at or below x, and at or above x."""
        i = bisect_right(ends, x) - 1
        if ends[i] == x or i >= len(ranges) or ranges[i].groups > 1:
            return x, x
        return ends[i], ends[i + 1]

    least = [total] * (shards + 1)  # a later start would overfill the shards behind it
    for k in range(shards - 1, 0, -1):
        least[k] = around(max(0, least[k + 1] - capacity))[1]
    starts, inside, last = [], set(), 0
    for k in range(1, shards):
        low, high = max(last, least[k]), around(min(total, last + capacity))[0]
        aim = min(max(last + (total - last) // (shards - k + 1), low), high)
        last = min((x for x in around(aim) if low <= x <= high), key=lambda x: abs(x - aim), default=high)
        i = bisect_right(ends, last) - 1
        if ends[i] != last:
            inside.add(i)
        starts.append(i)
    return starts, inside


def find_cuts(groups: DataFrame, shards: int) -> Cuts:
    """Cut groups (hash, size) into shards whose largest is as small as it can be.

    A group larger than an even part gets a shard of its own first.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone: list[int] = []
    for r in groups.orderBy(F.desc("size"), "hash").limit(shards - 1).collect():
        if r["size"] * (shards - len(alone)) <= total:
            break
        alone.append(r["hash"])
        total -= r["size"]
    rest, left = groups.filter(~F.col("hash").isin(alone)) if alone else groups, shards - len(alone)
    ranges = sorted(_sums(rest, FIRST_BITS))
    while ranges:
        starts, inside = _place(ranges, smallest_capacity(ranges, left), left)
        if not inside:
            return Cuts(alone, [ranges[i].first if i < len(ranges) else 2**63 for i in starts])
        finer: list[Range] = []
        for bits in {ranges[i].bits for i in inside}:
            heads = [ranges[i].first >> (64 - bits) for i in inside if ranges[i].bits == bits]
            finer += _sums(rest.filter(F.shiftright("hash", 64 - bits).isin(heads)), min(64, bits + MORE_BITS))
        ranges = sorted([r for i, r in enumerate(ranges) if i not in inside] + finer)
    return Cuts(alone, [2**63] * (left - 1))


def shard_of(cuts: Cuts, value: Column) -> Column:
    """The shard of a text by its hash."""
    out = F.lit(len(cuts.alone))
    for start in cuts.starts:
        out = out + (value >= start).cast("int") if start < 2**63 else out
    for i, own in enumerate(cuts.alone):
        out = F.when(value == own, i).otherwise(out)
    return out.cast("int")


def text_groups(docs: DataFrame) -> DataFrame:
    """Bytes of each group of equal texts."""
    return docs.groupBy(text_hash().alias("hash")).agg(F.sum(text_size()).alias("size"))


def add_shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Documents with the shard of each in the column `shard`, which replaces one of that name.

    Null texts count as empty; equal texts share a shard; an empty table stays empty.
    """
    cuts = find_cuts(written(text_groups(docs), "text-groups"), shards)
    return docs.withColumn("shard", shard_of(cuts, text_hash()))


def shard_layout(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Where each document goes: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    `slot` numbers the rows of a shard from 0 without gaps. It is counted in buckets by
    doc_id, so no task numbers a whole shard. Repeated rows get slots of their own.
    """
    rows = written(
        docs.select("doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), text_hash().alias("hash")),
        "text-sizes",
    )
    groups = written(rows.groupBy("hash").agg(F.sum("size").alias("size")), "text-groups")
    placed = rows.select(
        "doc_id", "size", "text_crc32",
        shard_of(find_cuts(groups, shards), F.col("hash")).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "hash"), F.lit(SLOT_BUCKETS)).cast("int").alias("bucket"),
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    return (
        placed.withColumn("row", within)
        .join(offsets, ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("offset") + F.col("row") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
    )
