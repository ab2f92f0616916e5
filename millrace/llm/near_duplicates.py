"""Link documents whose word shingles overlap, by a join on parity sketches.

A sketch flips one bit for each shingle of a document. Shingles that two documents share cancel
out, so their sketches differ in at most as many bits as there are shingles in one but not the
other. For documents of one size band that number is at most some d. The sketch is cut into so
many parts that two similar documents agree in at least one whole part. Documents that share a
part are compared with each other in groups, first by short bit sketches; only texts that have a
likely partner by these are sent to be compared by their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import components
from millrace.llm.store import written
from millrace.llm.words import hash_words, mix, shingle_sets, text_chunks

#: Each size band ends at this many times its beginning.
BAND = 1.4

#: Most shingles and documents that a group is compared with at a time.
BLOCK_SHINGLES, BLOCK_DOCS = 1_000_000, 1024

SKETCH_ROWS = "doc_id long, text_key long, node long, n_shingles long, parts array<long>, bits array<long>"


def band_edges(largest: int) -> np.ndarray:
    """First size of each band, from 1 to past the largest."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, int(np.ceil(edges[-1] * BAND))))
    return np.array([*edges, int(np.ceil(edges[-1] * BAND))])


def most_different(sizes: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles in only one of two similar sets, given both sizes' sum."""
    return sizes * (100 - percent) // (100 + percent)


def parts_needed(different: np.ndarray) -> np.ndarray:
    """Parts of which one agrees if at most so many shingles differ.

    One more than shingles always does. Differing shingles fall into parts at random and often
    into the same, so for many of them fewer parts leave a chance below exp(-28) that all differ.
    """
    parts = different + 1
    fewer = np.maximum(2, parts // 4)
    while (short := (fewer < parts) & (fewer * (1 - 1 / fewer) ** different < 28)).any():
        fewer = np.where(short, np.minimum(parts, fewer + fewer // 16 + 1), fewer)
    return np.minimum(parts, fewer)


def spare_parts(different: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Parts added so that as many of the emptiest need not be looked up.

    With so many more parts, one more than these agree. Parts that agree hold the same shingles
    in both sets, so the emptiest are the same for both, and one that is not left out remains.
    """
    return np.where(needed > different, needed // 4, 0)


def sketch_parts(values: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch parts of each set, and how many keys each has.

    A set is in its own band, and in each later one that can hold a similar set. `values` are the
    sets' shingles one after the other.
    """
    edges = band_edges(int(sizes.max(initial=1)) * 100 // percent)
    different = most_different(2 * (edges[1:] - 1), percent)
    needed = parts_needed(different)
    spare = spare_parts(different, needed)
    own = np.searchsorted(edges, sizes, side="right") - 1
    keys, owner = [], []
    for step in range(len(edges)):
        band = np.minimum(own + step, len(edges) - 2)
        takes_part = (sizes > 0) & (100 * sizes >= percent * edges[band])
        if step and not takes_part.any():
            break
        parts = np.where(takes_part, (needed + spare)[band], 0)
        first = np.cumsum(parts) - parts
        member = np.repeat(takes_part, sizes)
        shingles, of = values[member], np.repeat(np.arange(len(sizes)), sizes)[member]
        at = first[of] + (shingles >> np.uint64(32)) % parts[of].astype(np.uint64)
        # A part's word has one parity bit for each residue; the xor of whole hashes settles
        # which shingles set them.
        words = np.zeros(parts.sum(), dtype=np.uint64)
        np.bitwise_xor.at(words, at.astype(np.int64), mix(shingles))
        set_of = np.repeat(np.arange(len(sizes)), parts)
        place = np.arange(len(words)) - first[set_of]
        held = np.bincount(at.astype(np.int64), minlength=len(words))
        left_out = np.zeros(len(words), dtype=bool)
        for few in range(4):
            spared = np.bincount(set_of[held <= few], minlength=len(sizes)) <= spare[band]
            left_out |= (held <= few) & spared[set_of]
        keys.append(mix(words ^ mix((band[set_of] * (1 << 32) + place).astype(np.uint64)))[~left_out])
        owner.append(set_of[~left_out])
    key, of = np.concatenate(keys), np.concatenate(owner)
    return key[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(sizes))


def bit_sketches(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parity bits of each set, as 64-bit words one after the other, and how many words each has.

    The number is a power of two that grows with the set. A longer sketch becomes a shorter one
    when its halves are laid over each other.
    """
    n_words = np.where(sizes > 0, 16 << np.ceil(np.log2(np.maximum(sizes / 1024, 1))).astype(np.int64), 0)
    of = np.repeat(np.arange(len(sizes)), sizes)
    bit = (values % (n_words[of] * 64).astype(np.uint64)).astype(np.int64)
    words = np.zeros(n_words.sum(), dtype=np.uint64)
    np.bitwise_xor.at(words, (np.cumsum(n_words) - n_words)[of] + bit // 64, np.uint64(1) << (bit % 64).astype(np.uint64))
    return words, n_words


def _list(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.view(np.int64)))


def _nodes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each distinct set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    return mix((sums[first[1:]] - sums[first[:-1]]) + np.diff(first).astype(np.uint64)).view(np.int64)


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's set and its sketch parts; of equal sets in a task only one has parts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for chunk in text_chunks(batch):
                values, first = shingle_sets(hash_words(chunk.column("text"), lower=True), words)
                sizes, nodes = np.diff(first), _nodes(values, first)
                new = np.array([n not in seen and not seen.add(n) for n in nodes.tolist()], dtype=bool)
                keys, n = sketch_parts(values[np.repeat(new, sizes)], np.where(new, sizes, 0), percent)
                bits = bit_sketches(values[np.repeat(new, sizes)], np.where(new, sizes, 0))
                columns = [chunk.column("doc_id"), chunk.column("text_key"), pa.array(nodes), pa.array(sizes), _list(keys, n), _list(*bits)]
                yield pa.record_batch(columns, ["doc_id", "text_key", "node", "n_shingles", "parts", "bits"])

    return docs.mapInArrow(rows, SKETCH_ROWS)


def _sets_of(texts: pd.Series, words: int) -> list[np.ndarray]:
    """The shingles of each text, as their hashes."""
    out = []
    for chunk in text_chunks(pa.record_batch([pa.array(texts, pa.large_string())], ["text"])):
        values, first = shingle_sets(hash_words(chunk.column("text"), lower=True), words)
        out += np.split(values, first[1:-1])
    return out


def similar_pairs(sets: list[np.ndarray], percent: int, split: int | None = None) -> list[tuple[int, int]]:
    """Links that hold similar sets together; those already held together get no more.

    With `split`, only sets before it are compared with sets from it on.
    """
    sizes = np.array([len(s) for s in sets])
    bits = 64 * int(np.clip(most_different(2 * sizes.max(initial=1), percent) // 4, 4, 64))
    sketch = np.stack([np.packbits(np.bincount((s % np.uint64(bits)).astype(np.int64), minlength=bits) & 1 == 1).view(np.uint64) for s in sets])
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for i in range(len(sets) if split is None else split):
        others = np.arange(i + 1 if split is None else split, len(sets))
        differ = np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1, dtype=np.int64)
        for j in others[differ <= most_different(sizes[others] + sizes[i], percent)].tolist():
            if find(i) != find(j):
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                    root[find(j)] = find(i)
                    links.append((i, j))
    return links


def _folded(bits: list[np.ndarray]) -> np.ndarray:
    """Bit sketches as rows of one length, that of the shortest."""
    least = min(map(len, bits))
    return np.stack([np.bitwise_xor.reduce(b.view(np.uint64).reshape(-1, least), axis=0) for b in bits])


def _likely(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The places whose bit sketch differs little enough from another's that it is compared with."""
    group = group.sort_values(["leader", "low", "high", "block"], ignore_index=True)
    place = group[["leader", "low", "high"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]).any(axis=1), True])
    sizes, blocks, bits = group["n_shingles"].to_numpy(), group["block"].to_numpy(), group["bits"].to_numpy()
    likely = np.zeros(len(group), dtype=bool)
    for start, end in zip(starts[:-1], starts[1:]):
        if end - start < 2:
            continue
        sketch, size, one_block = _folded(list(bits[start:end])), sizes[start:end], place[start, 1] == place[start, 2]
        firsts = end - start if one_block else int((blocks[start:end] == place[start, 1]).sum())
        for i in range(firsts):
            others = slice(i + 1 if one_block else firsts, None)
            near = np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1, dtype=np.int64) <= most_different(size[others] + size[i], percent)
            likely[start + i] |= near.any()
            likely[start:end][others] |= near
    return group.loc[likely, ["leader", "node", "block", "low", "high", "blocks", "n_shingles"]]


def _compare(group: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """Links between the texts of a task, each compared in every block of a group that it has a place in."""
    links = []
    shingles = dict(zip(group["node"], _sets_of(group["text"], words)))
    places = group.drop(columns="text").explode(["leader", "block", "low", "high"], ignore_index=True)
    for _, part in places.groupby(["leader", "low", "high"], sort=False):
        part = part.sort_values(["block", "node"])
        nodes = part["node"].to_numpy()
        split = None if part["low"].iat[0] == part["high"].iat[0] else int((part["block"] == part["low"]).sum())
        sets = [shingles[node] for node in nodes]
        if split != 0 and (split is None or split < len(sets)):
            links += [(nodes[i], nodes[j]) for i, j in similar_pairs(sets, percent, split)]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def similar_sets(texts: DataFrame, found: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the distinct sets of `found`, as `sketches` returns them."""
    # Both uses read one shuffle, dealt by part.
    parts = found.select("node", F.explode("parts").alias("part")).repartition("part")
    shared = parts.groupBy("part").agg(F.min("node").alias("leader"), F.max("node").alias("last")).filter("leader < last").drop("last")
    # A group holds all that share a part with its leader where it is the least to have it.
    members = written(parts.join(shared, "part").select("leader", "node").distinct(), "sketch-groups")
    # Only one row of equal sets is sure to have bits.
    about = [F.min("text_key").alias("text_key"), F.max("n_shingles").alias("n_shingles"), F.max("bits").alias("bits")]
    wanted = found.groupBy("node").agg(*about).join(members.select("node").distinct(), "node", "left_semi")
    size = members.join(wanted, "node").groupBy("leader").agg(F.sum("n_shingles").alias("n"), F.count("*").alias("docs"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_SHINGLES, F.col("docs") / BLOCK_DOCS)).cast("int")
    size = written(size.select("leader", blocks.alias("blocks"), "n"), "sketch-group-sizes")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = members.join(size, "leader").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("leader", "node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "blocks")

    def task(small: DataFrame, by: str) -> Column:
        tasks = max(1, (small.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES)
        return F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(by), F.lit(tasks))).otherwise(F.xxhash64("leader", "low", "high")).alias("task")

    sketched = dealt.join(wanted.drop("text_key"), "node").withColumn("task", task(size.filter("blocks = 1"), "leader"))
    schema = "leader long, node long, block int, low int, high int, blocks int, n_shingles long"
    likely = written(sketched.groupBy("task").applyInPandas(lambda group: _likely(group, percent), schema), "likely-copies")
    # Groups whose leaders follow one leader hold much the same texts. They are compared together
    # where they fit into a task, so that each text goes there once.
    ahead = likely.groupBy(F.col("node").alias("leader")).agg(F.min("leader").alias("ahead"))
    small = likely.filter("blocks = 1").groupBy("leader").agg(F.sum("n_shingles").alias("n")).join(ahead, "leader", "left").withColumn("ahead", F.coalesce("ahead", "leader"))
    fitting = small.groupBy("ahead").agg(F.sum("n").alias("n")).filter(F.col("n") <= BLOCK_SHINGLES).select("ahead")
    together = small.join(fitting, "ahead").select("leader", "ahead")
    places = likely.join(together, "leader", "left").withColumn("ahead", F.coalesce("ahead", "leader"))
    places = places.groupBy("node", task(small, "ahead")).agg(F.collect_list(F.struct("leader", "block", "low", "high")).alias("places"))
    places = places.join(wanted.select("node", "text_key"), "node")
    places = places.select("text_key", "task", "node", *[F.col(f"places.{c}") for c in ("leader", "block", "low", "high")])
    # Texts travel, not their sets: they take less than half the room.
    sent = texts.select("text_key", "text").join(places.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
    return sent.join(places, "text_key").drop("text_key").groupBy("task").applyInPandas(lambda group: _compare(group, words, percent), "a long, b long")


def _text_key(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, text_key, n_shingles, and the `root` and least doc_id of the group of each row.

    Texts without words have no root.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _text_key("text").alias("text_key"))
    found = written(sketches(texts, words, percent), "sketches")
    linked = components(written(similar_sets(texts, found, words, percent), "similar-sets"))
    own = found.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    own = own.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    roots = own.groupBy("root").agg(F.min("least").alias("least"))
    classes = own.select("node", "root").join(roots, "root")
    return found.select("doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(classes, "node", "left").drop("node")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    Documents are linked when at least `percent` of the shingles in either are in both;
    `component_id` is the smallest doc_id that links lead to. Texts without words, null ones
    included, are linked with nothing. Repeated rows are reported each; rows of one doc_id with
    different texts are linked by their own texts.
    """
    return _grouped(docs, words, percent).select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one of least doc_id; columns unchanged.

    Texts without words stay, but rows that repeat both doc_id and text count once.
    """
    groups = _grouped(docs, words, percent)
    first = groups.filter("root IS NOT NULL").groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("kept"))
    kept = first.select("kept.doc_id", "kept.text_key").unionByName(groups.filter("root IS NULL").select("doc_id", "text_key").distinct())
    kept = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_text"))
    own = docs.withColumn("_text_key", _text_key("text"))
    own = own.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("_kept_id")) & (F.col("_text_key") == F.col("_kept_text")), "left_semi")
    return own.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
