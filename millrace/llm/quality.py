"""Learned document quality: statistics of whole texts, scored by boosted trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.boosting import Trees, fit
from millrace.llm.store import written
from millrace.llm.words import grams, hash_words, text_chunks

STATISTICS = [
    "log_words", "word_length", "upper", "digits", "marks", "symbols", "bars", "exclamations", "stops", "lines",
    "repeated_next", "distinct_words", "distinct_pairs", "long_words", "single_letters", "wide_bytes",
]

#: Most labelled documents that the trees are fitted to, taken in the order of a hash.
TRAINING_ROWS = 40_000


def _byte_class(chars: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(chars)] = True
    return out


_CLASSES = {
    "upper": _byte_class(bytes(range(65, 91))),
    "digits": _byte_class(b"0123456789"),
    "marks": _byte_class(b".,;:!?'\"()-"),
    "symbols": _byte_class(b"#$%&*+<=>@[]\\^_`{}~/"),
    "bars": _byte_class(b"|"),
    "exclamations": _byte_class(b"!"),
    "stops": _byte_class(b"."),
    "lines": _byte_class(b"\n"),
    "wide_bytes": _byte_class(bytes(range(128, 256))),
}


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; all zero without words."""
    w = hash_words(texts)
    n = np.diff(w.first)
    text = w.text_of_word()
    count = lambda chosen: np.bincount(text[chosen], minlength=len(n))
    length = w.end - w.start
    out = {"log_words": np.log1p(n), "long_words": count(length > 20), "single_letters": count(length == 1)}
    bounds = np.append(w.start, len(w.data))[w.first]
    size = np.maximum(np.diff(bounds), 1)
    for name, members in _CLASSES.items():
        sums = np.concatenate([[0], np.cumsum(members[w.data])])
        out[name] = np.diff(sums[bounds]) / size
    out["word_length"] = np.bincount(text, length, len(n)) / np.maximum(n, 1)
    same = text[1:] == text[:-1]
    pairs = grams(w.hashes, 2)
    out["repeated_next"] = np.bincount(text[1:][same & (w.hashes[1:] == w.hashes[:-1])], minlength=len(n))
    out["distinct_words"] = _distinct(text, w.hashes, len(n))
    out["distinct_pairs"] = _distinct(text[1:][same], pairs[same], len(n))
    for name in ("long_words", "single_letters", "repeated_next", "distinct_words", "distinct_pairs"):
        out[name] = out[name] / np.maximum(n, 1)
    return np.where((n > 0)[:, None], np.stack([out[x] for x in STATISTICS], axis=1), 0.0).astype(np.float32)


def _distinct(text: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    order = np.lexsort((values, text))
    t, v = text[order], values[order]
    new = np.ones(len(t), dtype=bool)
    new[1:] = (t[1:] != t[:-1]) | (v[1:] != v[:-1])
    return np.bincount(t[new], minlength=texts)


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the array `statistics` of each document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                found = text_statistics(part.column("text"))
                offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(STATISTICS))
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, "doc_id long, statistics array<float>")


def is_held_out() -> Column:
    """A quarter of the documents by id, which is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def learn_quality(statistics: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees:
    """Fit trees to the labelled documents that are not held out.

    At most `training_rows` rows reach the Spark driver. Null labels are left out.
    """
    known = labels.filter("quality IN (0, 1)").select(F.col("doc_id").cast("long"), "quality").filter(~is_held_out())
    rows = statistics.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "quality").limit(training_rows).select("statistics", "quality").toArrow()
    values = np.array(rows["statistics"].combine_chunks().flatten(), dtype=np.float32).reshape(-1, len(STATISTICS))
    return fit(values, np.array(rows["quality"], dtype=np.float64))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out, score and predicted for each document.

    The score is the chance of label 1. Null and empty texts are scored like texts without
    words; repeated rows are scored each.
    """
    statistics = written(with_statistics(docs), "text-statistics")
    trees = learn_quality(statistics, labels, training_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch.column("statistics").flatten(), dtype=np.float32).reshape(-1, len(STATISTICS))
            yield pa.record_batch([batch.column("doc_id"), pa.array(trees.score(values), pa.float64())], ["doc_id", "score"])

    scored = statistics.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The documents that score at least `threshold`, columns unchanged."""
    trees = learn_quality(written(with_statistics(docs), "text-statistics"), labels, training_rows)

    @F.pandas_udf("double")
    def score(texts):
        out = [trees.score(text_statistics(part.column("text"))) for part in text_chunks(pa.record_batch([pa.array(texts, pa.string())], ["text"]))]
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    return docs.filter(score(F.col("text").cast("string")) >= threshold)
