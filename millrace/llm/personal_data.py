"""Find personal data: by fixed patterns, and by contexts learned from what those find.

Emails, IP addresses, card and phone numbers found by the fixed patterns are the seeds. The
word before or behind an identifier and the kinds of characters in it form a lexical pattern, so
spellings that no fixed pattern knows share patterns with the seeds. Patterns and identifiers make up a graph: a pattern is as good as the identifiers that it holds, and an
identifier as good as its best patterns. After some rounds, identifiers in a high-scoring
pattern that no fixed pattern found are reported too. Everything is built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.store import written

KINDS = ("email", "ip", "card", "phone")

# Runs are taken whole and never given back, so that a long run is read once. A match may start
# only where a run starts, or where the match before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: A text without this has no match.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}

#: A word with a digit or an at sign.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"

SPAN = "struct<kind:string,start:int,end:int>"

#: Values of a list that are added up at a time.
RUN = 64


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit checks the others."""
    n = F.length(digits)

    def part(i: Column) -> Column:
        d = F.substring(digits, n - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda total, i: total + part(i)) % 10 == 0


def _is_valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of a list, `start` combined with all values up to it.

    Appending to a list copies it, so the list is done in short runs: first each run's own result,
    then, beginning with what comes before, the places inside it.
    """
    def scan(run: Column, first: Column) -> Column:
        state = F.struct(first.alias("last"), F.slice(F.array(first), 1, 0).alias("all"))
        step = lambda s, x: _with(combine(s["last"], x), lambda y: F.struct(y.alias("last"), F.array_append(s["all"], y).alias("all")))
        return F.aggregate(run, state, step, lambda s: s["all"])

    def join(runs: Column) -> Column:
        results = F.transform(runs, lambda run: F.aggregate(run, start, combine))
        before = F.slice(F.concat(F.array(start), scan(results, start)), F.lit(1), F.size(runs))
        return F.flatten(F.zip_with(runs, before, scan))

    first = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(RUN))
    return _with(F.transform(first, lambda i: F.slice(values, i, F.lit(RUN))), join)


def matches(text: Column, pattern: str) -> Column:
    """Each match with its place in code points and the text before and behind it, up to the next."""
    def place(found: Column, between: Column) -> Column:
        n = F.size(found)
        lengths = F.zip_with(F.slice(between, F.lit(1), n), found, lambda b, f: F.length(b) + F.length(f))
        ends = running(lengths, F.lit(0), lambda a, b: a + b)
        return F.arrays_zip(found.alias("found"), ends.alias("end"), F.slice(between, F.lit(1), n).alias("before"), F.slice(between, F.lit(2), n).alias("behind"))

    zipped = _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: _with(F.split(text, pattern, -1), lambda between: place(found, between)))
    return F.transform(zipped, lambda m: F.struct((m["end"] - F.length(m["found"])).alias("start"), m["end"].alias("end"), m["found"].alias("found"), m["before"].alias("before"), m["behind"].alias("behind")))


def fixed_spans(kind: str, text: Column) -> Column:
    """Places of the valid matches of a kind, in code points."""
    valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _is_valid(kind, m["found"]))
    spans = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.when(text.rlike(NEEDS[kind]), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def touched_kinds(words: Column, spans: Column) -> Column:
    """Places of words in order, each with the kind of a span that it touches.

    Words and spans are sorted together, a word by its end and a span by its start. A word
    touches a span if the furthest end of the spans before it lies behind the word's start.
    """
    reach = lambda end, kind: F.struct(end.alias("end"), kind.alias("kind"))
    none = reach(F.lit(-1), F.lit(""))
    as_word = F.transform(words, lambda w: F.struct(w["end"].alias("at"), F.lit(0).alias("is_span"), w["start"].alias("start"), none.alias("reach")))
    as_span = F.transform(spans, lambda s: F.struct(s["start"].alias("at"), F.lit(1).alias("is_span"), s["start"].alias("start"), reach(s["end"], s["kind"]).alias("reach")))

    def sweep(marks: Column) -> Column:
        furthest = running(F.transform(marks, lambda m: m["reach"]), none, lambda a, b: F.greatest(a, b))
        both = F.filter(F.arrays_zip(marks.alias("mark"), furthest.alias("furthest")), lambda x: x["mark"]["is_span"] == 0)
        return F.transform(both, lambda x: F.when(x["furthest"]["end"] > x["mark"]["start"], x["furthest"]["kind"]))

    return _with(F.sort_array(F.concat(as_word, as_span)), sweep)


def identifiers(docs: DataFrame) -> DataFrame:
    """Words with digits or at signs, once for each of their patterns.

    Gives their place and the kind of a fixed span that they touch. A pattern is the word before
    or behind, if there is one, with the kinds of characters: digits, letters and at signs.
    `docs` has doc_id, text_key, text and spans.
    """
    found = F.col("word.found")
    holds = [F.when(found.rlike(c), c).otherwise("") for c in ("[0-9]", r"\p{L}", "@")]
    before = F.lower(F.regexp_extract("word.before", r"(\S++)\s*+$", 1))
    behind = F.lower(F.regexp_extract("word.behind", r"^\s*+(\S++)", 1))
    pattern = lambda side, word: F.when(word != "", F.xxhash64(F.lit(side), word, *holds))
    patterns = F.array_compact(F.array(pattern("before", before), pattern("behind", behind)))
    words = docs.filter(F.col("text").rlike("[0-9@]")).select("doc_id", "text_key", "spans", matches(F.col("text"), IDENTIFIER).alias("words"))
    return (
        words.select("doc_id", "text_key", F.explode(F.arrays_zip(F.col("words").alias("word"), touched_kinds(F.col("words"), F.col("spans")).alias("kind"))).alias("at"))
        .select("doc_id", "text_key", "at.word", "at.kind")
        .select("doc_id", "text_key", "word.start", "word.end", F.xxhash64(found).alias("identifier"), F.explode(patterns).alias("pattern"), "kind")
    )


def good_patterns(words: DataFrame, rounds: int, threshold: float, support: int) -> DataFrame:
    """Patterns (pattern, kind) whose score reaches the threshold.

    A pattern's score for a kind is the mean score of its distinct identifiers, less the
    closer they are to too few; seeds score 1. An identifier takes the chance that at least
    one of its patterns is right. Patterns that hold fewer than `support` scored identifiers are
    left out, since so few say little about a context.
    """
    edges = written(words.groupBy("pattern", "identifier").agg(F.max("kind").alias("kind")), "identifier-patterns")
    counts = edges.groupBy("pattern").agg(F.count("*").alias("n"))
    scores = edges.filter("kind IS NOT NULL").select("identifier", "kind", F.lit(1.0).alias("score")).distinct()
    patterns = None
    for i in range(rounds):
        reached = edges.select("pattern", "identifier").join(scores, "identifier").groupBy("pattern", "kind").agg(F.sum("score").alias("sum"), F.count("*").alias("held"))
        patterns = reached.filter(F.col("held") >= support).join(counts, "pattern").select("pattern", "kind", (F.col("sum") / (F.col("n") + 1)).alias("score"))
        patterns = written(patterns, "pattern-scores")
        if i + 1 < rounds:
            miss = F.exp(F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9)))))
            found = edges.filter("kind IS NULL").select("pattern", "identifier").join(patterns, "pattern").groupBy("identifier", "kind").agg((1 - miss).alias("score"))
            seeds = edges.filter("kind IS NOT NULL").select("identifier", "kind", F.lit(1.0).alias("score")).distinct()
            scores = seeds.unionByName(found)
    return patterns.filter(F.col("score") >= threshold).groupBy("pattern").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def find_personal_data(docs: DataFrame, rounds: int = 3, threshold: float = 0.9, support: int = 20) -> DataFrame:
    """Personal data of each document.

    Returns doc_id, the number of fixed matches of each kind (n_email, n_ip, n_card, n_phone),
    base_sha256 over their places, `spans` with the learned ones among them, and how many
    those are (n_learned). Each needs a context that holds `support` known identifiers and is right
    in `threshold` of them. A null text counts as empty; repeated rows are reported each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key")).withColumn("spans", F.concat(*[fixed_spans(k, F.col("text")) for k in KINDS]))
    base = written(found.select("doc_id", "text_key", "spans"), "fixed-spans")
    words = written(identifiers(found), "identifiers")
    patterns = good_patterns(words, rounds, threshold, support)
    learned = (
        words.filter("kind IS NULL").drop("kind").join(patterns, "pattern")
        .groupBy("doc_id", "text_key", "start", "end").agg(F.min("kind").alias("kind")).groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("kind", F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"))).alias("learned"))
    )
    order = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    ranked = lambda spans: F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(order[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    more = F.coalesce("learned", F.array().cast(f"array<{SPAN}>"))
    same = (base["doc_id"].eqNullSafe(learned["doc_id"])) & (base["text_key"] == learned["text_key"])
    return base.join(learned, same, "left").select(
        base["doc_id"],
        *[_count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(_digest(F.col("spans")), 256).alias("base_sha256"),
        _digest(ranked(F.concat("spans", more))).alias("spans"),
        F.size(more).cast("long").alias("n_learned"),
    )
