"""Find licence notices in documents, reworded ones included.

Notices are fingerprinted by winnowed word triples in an inverted index. A shared fingerprint
names a notice and about where it would start; a banded alignment there tells how much of the
notice the document holds, and from where to where. Licences of one family share most words, so
of notices found in the same place only the one that fits best counts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import Words, grams, hash_words, text_chunks, winnow

GRAM, WINDOW = 3, 2
SCHEMA = "doc_id long, license string, coverage double, start int, end int"


def align(words: list[int], notice: list[int], band: int) -> tuple[int, int, int]:
    """Most words of the notice found in order: their number, and the first and last place.

    Word i of the notice may stand at most `band` places from place i + band of `words`.
    """
    none = (0, 0, 0)
    above: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(notice):
        row: dict[int, tuple[int, int, int]] = {}
        left = none
        for j in range(i, min(i + 2 * band + 1, len(words))):
            best = max(above.get(j, none), left, key=lambda x: (x[0], x[1] - x[2]))
            if words[j] == word:
                n, first, _ = above.get(j - 1, none)
                best = max(best, (n + 1, first if n else j, j), key=lambda x: (x[0], x[1] - x[2]))
            row[j] = left = best
        # What ends left of the band stays reachable from its first place.
        row[i - 1] = above.get(i - 1, none)
        above = row
    return max(above.values(), key=lambda x: (x[0], x[1] - x[2]), default=none)


class NoticeIndex:
    """Winnowed fingerprints of the notices' wordings."""

    def __init__(self, notices: Mapping[str, Sequence[str]]) -> None:
        self.names = [name for name, wordings in notices.items() for _ in wordings]
        texts = [text for wordings in notices.values() for text in wordings]
        self.words = self._hashed(texts)
        self.needed = [frozenset(words) for words in self._hashed([" ".join(re.findall(r"\{(.*?)\}", text)) for text in texts])]
        postings = defaultdict(list)
        for i, words in enumerate(self.words):
            triples = grams(np.array(words, dtype=np.uint64), GRAM)
            for at in np.flatnonzero(winnow(triples, WINDOW)):
                postings[int(triples[at])].append((i, int(at)))
        self.postings = dict(postings)
        self.keys = np.array(sorted(self.postings), dtype=np.uint64)

    @staticmethod
    def _hashed(texts: list[str]) -> list[list[int]]:
        w = hash_words(pa.array(texts, pa.string()), lower=True, marks=False)
        return [w.hashes[a:b].tolist() for a, b in zip(w.first, w.first[1:])]

    def search(self, w: Words, min_coverage: float) -> Iterator[tuple[int, str, float, int, int]]:
        """Text number, notice, coverage, first and last word of the best find in each place."""
        # Words in both, less those in only one of notice and span.
        fit = lambda find: 3 * find[1] - len(self.words[find[0]]) - (find[3] - find[2] + 1)
        finds: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        for text, *find in self._finds(w, min_coverage):
            finds[text].append(tuple(find))
        for text, found in finds.items():
            first = int(w.first[text])
            taken = np.zeros(int(w.first[text + 1]) - first, dtype=bool)
            for notice, n, a, b in sorted(found, key=fit, reverse=True):
                place = taken[a - first : b - first + 1]
                if 2 * place.sum() <= len(place):
                    place[:] = True
                    yield text, self.names[notice], n / len(self.words[notice]), a, b

    def _finds(self, w: Words, min_coverage: float) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, wording, words found, first and last of them, relatives' finds included."""
        triples = grams(w.hashes, GRAM)
        if not len(self.keys) or not len(triples):
            return
        found = self.keys[np.minimum(np.searchsorted(self.keys, triples), len(self.keys) - 1)] == triples
        places = np.flatnonzero(found & winnow(triples, WINDOW))
        texts = np.searchsorted(w.first, places, side="right") - 1
        starts: dict[tuple[int, int], list[int]] = defaultdict(list)
        for text, at in zip(texts.tolist(), places.tolist()):
            for notice, offset in self.postings[int(triples[at])]:
                starts[text, notice].append(at - offset)
        for (text, notice), where in sorted(starts.items()):
            words = self.words[notice]
            band, reached, first, end = max(2, len(words) // 10), None, int(w.first[text]), int(w.first[text + 1])
            for start in sorted(set(where)):
                if reached is not None and start <= reached:
                    continue
                begin = start - band
                inside = w.hashes[max(first, begin) : min(end, start + len(words) + band)].tolist()
                if not self.needed[notice].issubset(inside):
                    continue
                n, a, b = align([-1] * max(0, first - begin) + inside, words, band)
                a, b = begin + a, begin + b
                if n >= min_coverage * len(words) and self.needed[notice].issubset(w.hashes[a : b + 1].tolist()):
                    reached = start + band
                    yield text, notice, n, a, b


def find_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]], min_coverage: float = 0.8) -> DataFrame:
    """Each notice that a document holds: doc_id, license, coverage, start, end.

    `coverage` is the part of the notice's words found in order; the span is in code points,
    end exclusive. Case and punctuation do not count. Null and empty texts hold none; repeated
    rows are searched each. Each notice has one or more wordings, and words in braces must be found.
    Of notices in the same place, the one that fits best is reported.
    """
    index = NoticeIndex(notices)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                w, ids = hash_words(part.column("text"), lower=True, marks=False), part.column("doc_id")
                out = []
                for text, name, coverage, a, b in index.search(w, min_coverage):
                    begin = w.offsets[text]
                    characters = np.cumsum((w.data[begin : w.end[b]] & 0xC0) != 0x80)
                    start = int(characters[w.start[a] - begin]) - 1
                    out.append((ids[text].as_py(), name, coverage, start, int(characters[-1])))
                columns = list(zip(*out)) if out else [[]] * 5
                types = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "license", "coverage", "start", "end"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, SCHEMA)
