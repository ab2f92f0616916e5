"""Remove passages that stand earlier in the corpus, by looking up every phrase of a fixed length.

Texts are cut into blocks where their content says so: a block is marked by the word group whose
hash is the least around. Only blocks that several documents have can hold a repeat, and only
phrases there are looked up, by a join on their hashes; the first document with a phrase owns it.
A word goes if any phrase over it has an earlier owner, so repeats of every greater length are
found whole, also where they overlap or come from several documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.store import written
from millrace.llm.words import Words, sliding, grams, hash_words, text_chunks

#: Words that mark a block.
MARK = 4


def phrases(w: Words, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and block mark of every phrase that lies within one text."""
    values = grams(w.hashes, phrase)
    text = w.text_of_word()
    start = np.flatnonzero(text[: len(values)] == text[phrase - 1 :]) if len(values) else np.zeros(0, np.int64)
    marks = sliding(np.minimum, grams(w.hashes, MARK), phrase - MARK + 1)
    return values[start], start, marks[start]


def _firsts(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the first of equal values within each text."""
    order = np.lexsort((np.arange(len(values)), values, text))
    t, v = text[order], values[order]
    new = np.ones(len(v), dtype=bool)
    new[1:] = (v[1:] != v[:-1]) | (t[1:] != t[:-1])
    return np.sort(order[new])


def block_marks(texts: DataFrame, phrase: int) -> DataFrame:
    """The distinct block marks of each text: text_key, mark. Of equal texts in a task one counts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for chunk in text_chunks(batch):
                w = hash_words(chunk.column("text"))
                _, start, marks = phrases(w, phrase)
                text = np.searchsorted(w.first, start, side="right") - 1
                new_text = np.array([k not in seen and not seen.add(k) for k in chunk.column("text_key").to_pylist()], dtype=bool)
                # Neighbouring phrases mostly share their mark.
                new = new_text[text]
                new[1:] &= (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])
                text, marks = text[new], marks[new]
                kept = _firsts(text, marks)
                yield pa.record_batch([chunk.column("text_key").take(pa.array(text[kept])), pa.array(marks[kept].view(np.int64))], ["text_key", "mark"])

    return texts.select("text_key", "text").mapInArrow(rows, "text_key long, mark long")


def _lists(column: pa.Array) -> list[np.ndarray]:
    """The arrays of a list column, none for null."""
    flat = np.asarray(column.flatten(), dtype=np.int64).view(np.uint64)
    sizes = np.asarray(column.value_lengths().fill_null(0), dtype=np.int64)
    return np.split(flat, np.cumsum(sizes)[:-1]) if len(sizes) else []


def shared_phrases(texts: DataFrame, phrase: int) -> DataFrame:
    """Distinct phrases of each document in blocks that it shares: doc_id, phrase.

    `texts` has the shared marks of each document in the list `marks`.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                w = hash_words(chunk.column("text"))
                values, start, marks = phrases(w, phrase)
                text = np.searchsorted(w.first, start, side="right") - 1
                shared = _is_listed(text, marks, _lists(chunk.column("marks")))
                text, values = text[shared], values[shared]
                kept = _firsts(text, values)
                yield pa.record_batch([chunk.column("doc_id").take(pa.array(text[kept])), pa.array(values[kept].view(np.int64))], ["doc_id", "phrase"])

    return texts.mapInArrow(rows, "doc_id long, phrase long")


def _is_listed(text: np.ndarray, values: np.ndarray, lists: list[np.ndarray]) -> np.ndarray:
    """Whether each value is in its text's list."""
    out = np.zeros(len(values), dtype=bool)
    bounds = np.searchsorted(text, np.arange(len(lists) + 1))
    for i, listed in enumerate(lists):
        if len(listed) and bounds[i] < bounds[i + 1]:
            out[bounds[i] : bounds[i + 1]] = np.isin(values[bounds[i] : bounds[i + 1]], listed)
    return out


def _without_repeats(texts: DataFrame, phrase: int, schema: str, describe) -> DataFrame:
    """What `describe` makes of each text's words and the mask of those to keep.

    `texts` has the phrases that earlier documents own in the list `owned`, and in `copied`
    whether an earlier document has the same text.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                w = hash_words(chunk.column("text"))
                values, start, _ = phrases(w, phrase)
                text = np.searchsorted(w.first, start, side="right") - 1
                repeated = np.ones(len(values), dtype=bool)
                repeated[_firsts(text, values)] = False
                repeated |= _is_listed(text, values, _lists(chunk.column("owned")))
                repeated |= np.asarray(chunk.column("copied").to_pylist(), dtype=bool)[text]
                change = np.zeros(len(w.hashes) + 1, dtype=np.int64)
                np.add.at(change, start[repeated], 1)
                np.add.at(change, start[repeated] + phrase, -1)
                keep = np.cumsum(change[:-1]) == 0
                yield from describe(chunk, w, keep)

    return texts.mapInArrow(rows, schema)


def _summary(chunk: pa.RecordBatch, w: Words, keep: np.ndarray) -> Iterator[pa.RecordBatch]:
    n = np.diff(w.first)
    kept = np.concatenate([[0], np.cumsum(keep)])[w.first]
    digests = []
    for i, text in enumerate(chunk.column("text").cast(pa.large_binary())):
        words = (text.as_py() or b"").split()
        digests.append(hashlib.sha256(b" ".join(compress(words, keep[w.first[i] : w.first[i + 1]].tolist()))).hexdigest())
    yield pa.record_batch([chunk.column("doc_id"), pa.array(n), pa.array(n - np.diff(kept)), pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def _remaining(chunk: pa.RecordBatch, w: Words, keep: np.ndarray) -> Iterator[pa.RecordBatch]:
    texts = []
    for i, text in enumerate(chunk.column("text").cast(pa.large_binary())):
        words, mask = (text.as_py() or b"").split(), keep[w.first[i] : w.first[i + 1]]
        texts.append(text.as_py() if mask.all() else b" ".join(compress(words, mask.tolist())))
    yield pa.record_batch([chunk.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "text"])


def with_owned_phrases(docs: DataFrame, phrase: int) -> DataFrame:
    """doc_id and text with `owned`, the phrases that a document of smaller id has too, and
    `copied`, whether one has the whole text. Phrases are looked up for one of equal texts."""
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_key"))
    keys = written(texts.select("doc_id", "text_key"), "text-keys")
    firsts = keys.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    copies = keys.join(firsts, "text_key").filter("doc_id > first_id").groupBy("doc_id").agg(F.collect_set("text_key").alias("copies"))

    marks = written(block_marks(texts, phrase), "block-marks")
    shared = marks.groupBy("mark").agg(F.min("text_key").alias("least"), F.max("text_key").alias("most")).filter("least < most").select("mark")
    by_text = marks.join(shared, "mark").groupBy("text_key").agg(F.collect_set("mark").alias("marks"))
    by_doc = written(by_text.join(firsts, "text_key").select(F.col("first_id").alias("doc_id"), "text_key", "marks"), "shared-marks")
    found = written(shared_phrases(texts.join(by_doc, ["doc_id", "text_key"]), phrase), "shared-phrases")

    owners = found.groupBy("phrase").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("most")).filter("owner < most").drop("most")
    owned = found.join(owners, "phrase").filter("doc_id > owner").groupBy("doc_id").agg(F.collect_set("phrase").alias("owned"))
    lists = written(owned.join(copies, "doc_id", "full"), "owned-phrases")
    copied = F.coalesce(F.array_contains("copies", F.col("text_key")), F.lit(False))
    return texts.join(lists, "doc_id", "left").select("doc_id", "text", "owned", copied.alias("copied"))


def repeated_words(docs: DataFrame, phrase: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 of each document.

    A word goes if it is in a phrase that starts earlier in the same document or stands in one
    of smaller doc_id. The digest is of the words that stay, joined by one space. Null texts
    have no words. Repeated rows and rows of one doc_id are not earlier than each other.
    """
    return _without_repeats(with_owned_phrases(docs, phrase), phrase, "doc_id long, n_words long, n_removed long, kept_sha256 string", _summary)


def drop_repeats(docs: DataFrame, phrase: int = 20) -> DataFrame:
    """doc_id and text of each document without its repeated passages.

    Texts that lose nothing stay as they are; in others one space parts the words that stay.
    """
    return _without_repeats(with_owned_phrases(docs, phrase), phrase, "doc_id long, text string", _remaining)
