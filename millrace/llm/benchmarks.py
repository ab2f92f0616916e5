"""Find passages of benchmark items in documents.

A BM25 index of the items is asked with every passage of every document. An item's score is
divided by what the item itself would score, so one threshold fits all. As in block-max WAND,
an upper bound decides which items are scored at all: words that an item could not do without
have posting lists of their own, and the rest of its score counts as reached. What scores high
must also hold the item's question and its answer word for word, nearly: by shingles, or by
words in order, as one changed word breaks many shingles of a short text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.store import written
from millrace.llm.words import Words, grams, hash_words, text_chunks

K1, B = 1.2, 0.75
SHINGLE = 5

#: Items in one index; more items take more passes over the documents.
INDEX_ITEMS = 20_000

FOUND = "doc_id long, item_id long, score double, question double, answer double"


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the last sentence is the answer, if there are several."""
    ends = [m.end() for m in re.finditer(r"[.?!:]\s+", text.strip())]
    return (text.strip()[: ends[-1]], text.strip()[ends[-1] :]) if ends else (text, text)


def _shingles(words: np.ndarray) -> tuple[int, np.ndarray]:
    """Length and hashes of the shingles; a shorter part is one shingle."""
    size = max(1, min(SHINGLE, len(words)))
    return size, np.unique(grams(words, size))


def in_order(part: list[int], words: list[int]) -> int:
    """Most words of the part that stand in order in a stretch of `words` little longer than it."""
    places: dict[int, int] = {}
    for i, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << i
    step, every, most = max(1, len(part) // 5), (1 << len(part)) - 1, 0
    for start in range(0, len(words), step):
        # Each zero bit of `open_` is one more word of the longest common subsequence.
        open_ = every
        for word in words[start : start + len(part) + 2 * step]:
            if met := open_ & places.get(word, 0):
                open_ = ((open_ + met) | (open_ - met)) & every
        most = max(most, len(part) - open_.bit_count())
    return most


class ItemIndex:
    """BM25 weights of the words of some items."""

    def __init__(self, items: list[tuple[int, str]], in_items: dict[int, int], n_items: int, mean_words: float, threshold: float) -> None:
        self.ids, self.threshold = [i for i, _ in items], threshold
        hashed = lambda texts: hash_words(pa.array(texts, pa.string()), lower=True, marks=False)
        w = hashed([t for _, t in items])
        split = [split_item(t) for _, t in items]
        parts = [hashed(list(side)) for side in zip(*split)] if split else []
        self.parts = [[_shingles(p.hashes[a:b]) for p in parts for a, b in [(p.first[i], p.first[i + 1])]] for i in range(len(items))]
        self.texts = [[p.hashes[p.first[i] : p.first[i + 1]].tolist() for p in (*parts, w)] for i in range(len(items))]
        self.weights: list[tuple[np.ndarray, np.ndarray]] = []
        must, owner, weight, self.least = [], [], [], np.zeros(len(items))
        for i, (a, b) in enumerate(zip(w.first, w.first[1:])):
            words, at, n = np.unique(w.hashes[a:b], return_index=True, return_counts=True)
            df = np.array([in_items.get(int(x), 1) for x in words])
            score = np.log(1 + (n_items - df + 0.5) / (df + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * (b - a) / mean_words))
            score = score / score.sum() if len(score) else score
            self.weights.append((words, score))
            # Any words could be the needed ones; long ones are the rarest in other texts.
            length = (w.end - w.start)[a:b][at]
            chosen = np.argsort(-length, kind="stable")
            chosen = chosen[: int(np.searchsorted(np.cumsum(score[chosen]), 0.5)) + 1]
            self.least[i] = score[chosen].sum() - (1 - threshold) - 1e-9
            must.append(words[chosen])
            owner.append(np.full(len(chosen), i))
            weight.append(score[chosen])
        words = np.concatenate(must) if must else np.zeros(0, np.uint64)
        order = np.argsort(words, kind="stable")
        self.words, self.owner, self.weight = words[order], np.concatenate(owner)[order] if must else words, np.concatenate(weight)[order] if must else words
        self.half = max([32, *np.diff(w.first).tolist()])
        self.maybe = np.zeros(1 << 18, dtype=bool)
        self.maybe[self.words & np.uint64(len(self.maybe) - 1)] = True

    def candidates(self, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, passage and item wherever the upper bound reaches the threshold.

        Passage j of a text starts at its word j * half and has 2 * half words, so that every
        copy of an item lies whole in one.
        """
        at = np.flatnonzero(self.maybe[w.hashes & np.uint64(len(self.maybe) - 1)])
        low = np.searchsorted(self.words, w.hashes[at], side="left")
        n = np.searchsorted(self.words, w.hashes[at], side="right") - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        posting = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        at = np.repeat(at, n)
        text = np.searchsorted(w.first, at, side="right") - 1
        passage = (at - w.first[text]) // self.half
        # A word lies in the passage that starts before it and in the one before that.
        text, posting, passage = np.tile(text, 2), np.tile(posting, 2), np.concatenate([passage, passage - 1])
        rows = np.unique(np.stack([text, passage, self.owner[posting].astype(np.int64), posting])[:, passage >= 0], axis=1)
        if not rows.shape[1]:
            return rows[0], rows[1], rows[2]
        new = np.flatnonzero(np.append(True, (np.diff(rows[:3], axis=1) != 0).any(0)))
        reached = np.add.reduceat(self.weight[rows[3]], new)
        new = new[reached >= self.least[rows[2, new]]]
        return rows[0, new], rows[1, new], rows[2, new]

    def search(self, w: Words, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """Text, item, score and overlaps of each leak, the best passage of an item for a text."""
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for text, passage, item in zip(*[x.tolist() for x in self.candidates(w)]):
            a = w.first[text] + passage * self.half
            words = w.hashes[a : min(a + 2 * self.half, w.first[text + 1])]
            terms, weights = self.weights[item]
            score = float(weights[np.isin(terms, words)].sum())
            if score < self.threshold:
                continue
            held = [float(np.isin(part, grams(words, size)).mean()) if len(part) else 1.0 for size, part in self.parts[item]]
            nearly = False
            if min(held) < overlap:
                held, nearly = self._held_in_order(item, held, words.tolist())
            if nearly or min(held) >= overlap:
                best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (score, *held))
        for (text, item), found in best.items():
            yield text, self.ids[item], *found

    def _held_in_order(self, item: int, held: list[float], words: list[int]) -> tuple[list[float], bool]:
        """Overlaps by words where that is more, and whether the item is there but for one word.

        An answer of which no word is left is another answer.
        """
        *parts, text = self.texts[item]
        held = [max(h, in_order(part, words) / len(part)) if part else h for h, part in zip(held, parts)]
        return held, min(held) > 0 and in_order(text, words) >= len(text) - 1


def _distinct_words(items: DataFrame) -> DataFrame:
    """part and word of each item, once an item."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = hash_words(batch.column("text"), lower=True, marks=False)
            pairs = np.unique(np.stack([w.text_of_word().astype(np.uint64), w.hashes]), axis=1)
            part = np.array(batch.column("part"))[pairs[0].astype(np.int64)]
            yield pa.record_batch([pa.array(part, pa.int32()), pa.array(pairs[1].view(np.int64))], ["part", "word"])

    return items.select("part", "text").mapInArrow(rows, "part int, word long")


def item_indexes(items: DataFrame, threshold: float) -> Iterator[ItemIndex]:
    """An index for every INDEX_ITEMS items, with the word statistics of all of them."""
    known = items.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).filter(F.col("item_id").isNotNull() & F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")).distinct()
    n = known.count()
    parts = -(-n // INDEX_ITEMS)
    known = written(known.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, parts))).cast("int")), "benchmark-items")
    words = written(_distinct_words(known), "benchmark-words")
    in_items = words.groupBy("word").agg(F.count("*").alias("n"))
    mean_words = words.count() / max(1, n)
    for part in range(parts):
        texts = [(r["item_id"], r["text"]) for r in known.filter(F.col("part") == part).collect()]
        own = words.filter(F.col("part") == part).select("word").distinct().join(in_items, "word").toArrow()
        counts = dict(zip(np.array(own["word"], dtype=np.int64).view(np.uint64).tolist(), own["n"].to_pylist()))
        yield ItemIndex(texts, counts, n, mean_words, threshold)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, overlap: float = 0.8) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, score, question, answer.

    `score` is BM25 as a part of the item's own; `question` and `answer` are the parts of their
    five-word shingles that the passage holds, or of their words in order if fewer shingles than
    `overlap` are held. An item that lacks a single word is found too, unless that is its whole
    answer. Case and punctuation do not count. Null and empty
    texts, and items without words, match nothing; repeated rows are reported each.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    found = docs.sparkSession.createDataFrame([], FOUND)
    for index in item_indexes(items, threshold):
        found = found.unionByName(texts.mapInArrow(_searcher(index, overlap), FOUND))
    return found


def _searcher(index: ItemIndex, overlap: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                ids = part.column("doc_id")
                out = [(ids[text].as_py(), *rest) for text, *rest in index.search(hash_words(part.column("text"), lower=True, marks=False), overlap)]
                columns = list(zip(*out)) if out else [[]] * 5
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "score", "question", "answer"])

    return rows


def drop_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, overlap: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    for index in item_indexes(items, threshold):
        docs = docs.filter(~_leak_test(index, overlap)(F.lower("text")))
    return docs


def _leak_test(index: ItemIndex, overlap: float):
    @F.pandas_udf("boolean")
    def holds_item(texts: pd.Series) -> pd.Series:
        out = []
        for part in text_chunks(pa.record_batch([pa.array(texts, pa.string())], ["text"])):
            leaks = np.zeros(part.num_rows, dtype=bool)
            leaks[[text for text, *_ in index.search(hash_words(part.column("text"), lower=True, marks=False), overlap)]] = True
            out.append(leaks)
        return pd.Series(np.concatenate(out) if out else np.zeros(0, dtype=bool))

    return holds_item
