"""Remove long byte strings that occur anywhere else in the corpus, by a family of suffix arrays.

A suffix array of every byte would be many times the corpus, so suffixes begin at marks: of the
places in the first half of a string of the searched length, the one whose next few bytes have
the least hash. Equal strings have their mark at the same place, so two of them always put two
suffixes with the same beginning into the index.

Texts arrive in batches. A new batch gets an array of its suffixes, in the order of a hash of
their beginnings. It is scanned together with the arrays that are there, which tells the suffixes
that were met before, and arrays of equal size are merged, so few are left however many batches
came. Around suffixes that were met again, strings are then compared exactly: all strings of one
mark at once where their whole surroundings are repeated, and in blocks, then one by one, only at
the edges of repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.store import written
from millrace.llm.words import ByteHashes, sliding, text_bytes, text_chunks

#: Bytes whose hash decides where a mark is.
GRAM = 8

#: Strings that begin next to each other and are compared at once before single ones are.
BLOCK = 16

#: A key with more than this part of all rows, and this many, is joined in HEAVY_PARTS parts.
HEAVY_SHARE = 1e-3
HEAVY_LEAST = 1000
HEAVY_PARTS = 64

_DOC = ["doc_id", "text_key"]


@dataclass
class Marks:
    """The marks of some texts, and for each the strings that it marks: they begin at first..last."""

    text: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    head: np.ndarray
    around: np.ndarray
    hashes: ByteHashes
    offsets: np.ndarray


def find_marks(texts: pa.Array, length: int) -> Marks:
    """Marks of all strings of `length` bytes that lie within one text.

    `head` is the hash of the bytes behind the mark that all its strings share with it, `around`
    that of everything from the first string's begin to the last one's end.
    """
    data, offsets = text_bytes(texts)
    hashes = ByteHashes(data)
    reach = max(1, length // 2)
    gram = min(GRAM, length - reach + 1)
    # The place in the low half breaks ties to the left.
    order = (hashes.of_all(gram) & np.uint64(0xFFFFFFFF00000000)) | np.arange(max(0, len(data) - gram + 1), dtype=np.uint64)
    least = sliding(np.minimum, order, reach)[: max(0, len(data) - length + 1)] if len(data) >= length else order[:0]
    within = np.ones(len(least), dtype=bool)
    for cut in offsets[1:-1]:
        within[max(0, cut - length + 1) : cut] = False
    start = np.flatnonzero(within)
    mark = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.ones(len(mark), dtype=bool)
    begins[1:] = (mark[1:] != mark[:-1]) | (start[1:] != start[:-1] + 1)
    at = np.flatnonzero(begins)
    first, mark = start[at], mark[at]
    last = start[np.append(at[1:], len(start)) - 1] if len(at) else first
    around = hashes.of(first, last + length) + (mark - first).astype(np.uint64)
    return Marks(np.searchsorted(offsets, first, side="right") - 1, mark, first, last, hashes.of(mark, mark + length - reach + 1), around, hashes, offsets)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def suffixes(texts: DataFrame, length: int) -> DataFrame:
    """The marked suffixes of each text: doc_id, text_key, head, around."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                m = find_marks(chunk.column("text"), length)
                yield pa.record_batch([*_of_texts(chunk, m.text), _signed(m.head), _signed(m.around)], [*_DOC, "head", "around"])

    return texts.mapInArrow(rows, "doc_id long, text_key long, head long, around long")


@dataclass
class SuffixArrays:
    """Sorted arrays of the suffixes seen so far; each is for twice as many batches as the next."""

    levels: list[tuple[int, DataFrame]] = field(default_factory=list)

    def add(self, batch: DataFrame) -> DataFrame:
        """Take in the suffixes of a batch. Returns `head` and `copies` of those met more than once."""
        new = written(_merged(batch.withColumn("copies", F.lit(1).cast("long"))), "suffix-array")
        rows = new.withColumn("new", F.lit(True))
        for _, level in self.levels:
            rows = rows.unionByName(level.withColumn("new", F.lit(False)))
        met = rows.groupBy("head").agg(F.sum("copies").alias("copies"), F.bool_or("new").alias("new"))
        met = written(met.filter("new and copies > 1").drop("new"), "suffixes-met")
        size = 1
        while self.levels and self.levels[-1][0] == size:
            new = written(_merged(new.unionByName(self.levels.pop()[1])), "suffix-array")
            size *= 2
        self.levels.append((size, new))
        return met


def _merged(suffixes: DataFrame) -> DataFrame:
    return suffixes.groupBy("head").agg(F.sum("copies").alias("copies")).sortWithinPartitions("head")


def join_counted(rows: DataFrame, counted: DataFrame, key: str) -> DataFrame:
    """`rows` whose key is in `counted`, where `copies` is how many rows have it.

    Keys with over a thousandth of all rows, so fewer than a thousand keys, are dealt to many tasks.
    """
    total = counted.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    heavy = [r[0] for r in counted.filter(F.col("copies") > max(float(HEAVY_LEAST), total * HEAVY_SHARE)).select(key).collect()]
    if not heavy:
        return rows.join(counted.select(key), key, "left_semi")
    is_heavy = F.col(key).isin(heavy)
    part = F.when(is_heavy, F.pmod(F.xxhash64(*rows.columns), F.lit(HEAVY_PARTS)).cast("int")).otherwise(0)
    parts = F.explode(F.sequence(F.lit(0), F.when(is_heavy, HEAVY_PARTS - 1).otherwise(0)))
    return rows.withColumn("part", part).join(counted.select(key, parts.alias("part")), [key, "part"], "left_semi").drop("part")


def edge_blocks(texts: DataFrame, length: int) -> DataFrame:
    """The strings of the marks in the list `wanted`, in blocks: core, block, doc_id, text_key, run.

    `core` is the hash of what all strings of a full block share, `block` that of all their bytes.
    `run` is where the first string begins in its text, times BLOCK, plus how many more follow it.
    """
    size = max(1, min(BLOCK, length // 2))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                m = find_marks(chunk.column("text"), length)
                which = _listed(m.text, m.around, chunk.column("wanted"))
                # Blocks are counted from the mark to the left, so equal strings fall into equal ones.
                low = (m.place - m.last)[which] // size
                n = (m.place - m.first)[which] // size - low + 1
                which = np.repeat(which, n)
                number = np.arange(len(which)) - np.repeat(np.cumsum(n) - n - low, n)
                right = m.place[which] - size * number
                first, last = np.maximum(m.first[which], right - size + 1), np.minimum(m.last[which], right)
                core = m.hashes.of(right, right - size + 1 + length) + number.astype(np.uint64)
                block = m.hashes.of(first, last + length) + (right - first).astype(np.uint64)
                text = m.text[which]
                run = (first - m.offsets[text]) * BLOCK + last - first
                yield pa.record_batch([_signed(core), _signed(block), *_of_texts(chunk, text), pa.array(run)], ["core", "block", *_DOC, "run"])

    return texts.mapInArrow(rows, "core long, block long, doc_id long, text_key long, run long")


def edge_strings(texts: DataFrame, length: int) -> DataFrame:
    """Every string of the blocks in the list `runs`: string, doc_id, text_key, run."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                data, offsets = text_bytes(chunk.column("text"))
                text, start = _starts(chunk.column("runs"))
                strings = ByteHashes(data).of(start + offsets[text], start + offsets[text] + length)
                yield pa.record_batch([_signed(strings), *_of_texts(chunk, text), pa.array(start * BLOCK)], ["string", *_DOC, "run"])

    return texts.mapInArrow(rows, "string long, doc_id long, text_key long, run long")


def _of_texts(chunk: pa.RecordBatch, text: np.ndarray) -> list[pa.Array]:
    own = pa.array(text)
    return [chunk.column(c).take(own) for c in _DOC]


def _starts(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the begin of every string in lists of runs."""
    flat = np.asarray(runs.flatten(), dtype=np.int64)
    text = np.repeat(np.arange(len(runs)), np.asarray(runs.value_lengths().fill_null(0)))
    n = flat % BLOCK + 1
    return np.repeat(text, n), np.repeat(flat // BLOCK - np.cumsum(n) + n, n) + np.arange(n.sum())


def _listed(text: np.ndarray, values: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Places of the values that are in their text's list."""
    flat = np.asarray(lists.flatten(), dtype=np.int64).view(np.uint64)
    sizes = np.cumsum([0, *np.asarray(lists.value_lengths().fill_null(0))])
    bounds = np.searchsorted(text, np.arange(len(lists) + 1))
    found = [a + np.flatnonzero(np.isin(values[a:b], flat[c:d])) for a, b, c, d in zip(bounds, bounds[1:], sizes, sizes[1:]) if a < b and c < d]
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def _kinds(rows: DataFrame, key: str, *others: str) -> DataFrame:
    """One row of each kind, with its number of `copies`."""
    return rows.groupBy(key).agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in others])


def _at_edges(kinds: DataFrame, shared: str) -> DataFrame:
    """Kinds that differ although they have `shared` in common: some of their strings may be equal."""
    common = kinds.groupBy(shared).agg(F.count("*").alias("copies")).filter("copies > 1")
    return join_counted(kinds.drop("copies"), common, shared)


def with_repeats(docs: DataFrame, length: int, batches: int) -> DataFrame:
    """doc_id and text with `marks`, whose strings all occur elsewhere, and `runs` of other such strings."""
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    index, met, found = SuffixArrays(), None, None
    for i in range(batches):
        batch = written(suffixes(texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == i), length), "suffixes")
        again = index.add(batch.select("head"))
        met, found = (again, batch) if met is None else (met.unionByName(again), found.unionByName(batch))
    # The last sight of a suffix knows all copies.
    met = met.groupBy("head").agg(F.max("copies").alias("copies"))
    found = written(join_counted(found, met, "head"), "met-again")
    kinds = written(_kinds(found, "around", "head", *_DOC), "surroundings")

    wanted = _at_edges(kinds, "head").groupBy(*_DOC).agg(F.collect_list("around").alias("wanted"))
    blocks = written(edge_blocks(texts.join(wanted, _DOC), length), "edge-blocks")
    block_kinds = written(_kinds(blocks, "block", "core", *_DOC, "run"), "edge-block-kinds")
    runs = _at_edges(block_kinds, "core").groupBy(*_DOC).agg(F.collect_list("run").alias("runs"))
    strings = written(edge_strings(texts.join(runs, _DOC), length), "edge-strings")

    nothing = F.lit(None).cast("long")
    repeated = join_counted(found, kinds.filter("copies > 1"), "around").select(*_DOC, "around", nothing.alias("run"))
    for rows, key, all_kinds in ((blocks, "block", block_kinds), (strings, "string", _kinds(strings, "string"))):
        repeated = repeated.unionByName(join_counted(rows, all_kinds.filter("copies > 1"), key).select(*_DOC, nothing.alias("around"), "run"))
    lists = repeated.groupBy(*_DOC).agg(F.collect_set("around").alias("marks"), F.collect_set("run").alias("runs"))
    return texts.join(written(lists, "repeats"), _DOC, "left").select("doc_id", "text", "marks", "runs")


def _without_repeats(texts: DataFrame, length: int, schema: str, describe) -> DataFrame:
    """What `describe` makes of each text's bytes and the mask of those to keep."""
    names = [c.split()[0] for c in schema.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                data, offsets = text_bytes(chunk.column("text"))
                change = np.zeros(len(data) + 1, dtype=np.int32)
                if chunk.column("marks").null_count < chunk.num_rows:
                    m = find_marks(chunk.column("text"), length)
                    which = _listed(m.text, m.around, chunk.column("marks"))
                    text, start = _starts(chunk.column("runs"))
                    single = start + offsets[text]
                    np.add.at(change, np.concatenate([m.first[which], single]), 1)
                    np.add.at(change, np.concatenate([m.last[which], single]) + length, -1)
                keep = np.cumsum(change[:-1]) == 0
                made = [describe(data[a:b], keep[a:b]) for a, b in zip(offsets, offsets[1:])]
                yield pa.record_batch([chunk.column("doc_id"), *[pa.array(c) for c in zip(*made)]], names)

    return texts.mapInArrow(rows, schema)


def _summary(data: np.ndarray, keep: np.ndarray) -> tuple[int, int, int, str]:
    gone = np.diff(~keep, prepend=False)
    spans = int((gone & ~keep).sum())
    return len(data), int(len(keep) - keep.sum()), spans, hashlib.sha256(data[keep].tobytes()).hexdigest()


def repeated_bytes(docs: DataFrame, length: int = 400, batches: int = 4) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of each document.

    A byte of the UTF-8 text goes if it is in a string of `length` bytes that also begins anywhere
    else, in the same document or another; no copy stays. Spans are runs of such bytes, and the
    digest is of the others. Null texts are empty; texts shorter than `length` lose nothing.
    Repeated rows are copies of each other. The result does not depend on `batches`.
    """
    return _without_repeats(with_repeats(docs, length, batches), length, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", _summary)


def drop_repeated_bytes(docs: DataFrame, length: int = 400, batches: int = 4) -> DataFrame:
    """doc_id and text of each document without its repeated strings; null texts become empty.

    Where a cut goes through a character, the rest of it is dropped as well.
    """
    def remaining(data: np.ndarray, keep: np.ndarray) -> tuple[str]:
        return (data[keep].tobytes().decode("utf-8", "ignore"),)

    return _without_repeats(with_repeats(docs, length, batches), length, "doc_id long, text string", remaining)
