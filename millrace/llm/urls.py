"""Judge URLs by rules, and where no rule fits by the words in their names.

Host names run words together. The most likely split into words is found by a Viterbi search
under the word frequencies of the pages' own text and of names that show their words with
hyphens; the unwanted words are always known. A multinomial naive Bayes model over host
and path words then learns from hosts that hold an unwanted seed word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.store import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: No part of a host name between dots is longer, so no longer word can stand in one.
LONGEST_WORD = 63

#: Words that name sites nobody wants to train on.
UNWANTED_WORDS = ("adult", "ads", "bets", "betting", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx")


#: Least share of all words that an unwanted word has in large corpora; in small ones it counts once at least.
LISTED_SHARE = 1e-6


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and paths that start with `path`."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty without "://"."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def word_counts(pages: DataFrame) -> DataFrame:
    """How often each word of ASCII letters stands in the visible text of the pages."""
    text = F.regexp_replace(F.lower("html"), r"(?s)<(script|style)\b.*?</\1>|<[^>]*+>", " ")
    word = F.explode(F.regexp_extract_all(text, F.lit("(?<![a-z])[a-z]++"), F.lit(0)))
    return pages.select(word.alias("word")).filter(F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.count("*").alias("n"))


def hyphen_words(hosts: DataFrame) -> DataFrame:
    """How many hosts show each word between hyphens."""
    name = F.explode(F.regexp_extract_all("host", F.lit("[a-z0-9]++(?:-[a-z0-9]++)+"), F.lit(0)))
    words = hosts.select(name.alias("name")).select(F.explode(F.split("name", "-")).alias("word"))
    return words.filter(F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.count("*").alias("n"))


def segment(name: str, logs: dict[str, float], unknown: float) -> list[str]:
    """The most likely words of a name. An unknown word of n letters has the log chance
    `unknown` - n log 10."""
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        scores = [
            (best[start] + logs.get(name[start:end], unknown - (end - start) * math.log(10)), start)
            for start in range(max(0, end - LONGEST_WORD), end)
        ]
        score, start = max(scores, key=lambda x: (x[0], -x[1]))
        best.append(score)
        back.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[back[end] : end])
        end = back[end]
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame, listed: Sequence[str] = ()) -> DataFrame:
    """Words of each distinct `name`. Only the counts of its own substrings reach a name.

    `listed` words are known even where `counts` lacks them.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    starts = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
    parts = names.select("name", starts).select("name", F.explode(F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1)), lambda n: F.substring("name", F.col("start"), n))).alias("word"))
    known = parts.distinct().join(counts, "word").groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", F.log(F.col("n") / total)))).alias("logs"))

    always = dict.fromkeys(listed, math.log(max(LISTED_SHARE, 1 / total)))

    def known_words(logs: dict[str, float] | None) -> dict[str, float]:
        seen = dict(logs or {})
        return seen | {word: max(share, seen.get(word, share)) for word, share in always.items()}

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            words = [segment(name, known_words(logs), -math.log(total)) for name, logs in zip(b["name"], b["logs"])]
            yield pd.DataFrame({"name": b["name"], "words": words})

    return names.join(known, "name", "left").mapInPandas(rows, "name string, words array<string>")


def learn_words(tokens: DataFrame, unwanted: Sequence[str], smoothing: float = 1.0) -> DataFrame:
    """Log odds of each token for unwanted urls, with the prior under the token "".

    `tokens` has url, token and in_host; urls with an unwanted host word are the examples.
    """
    marked = tokens.groupBy("url").agg(F.max((F.col("in_host") & F.col("token").isin(*unwanted)).cast("int")).alias("bad"))
    seen = written(tokens.join(marked, "url").groupBy("token").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")), "token-counts")
    all_bad, all_good, n = seen.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0)), F.count("*")).first()
    odds = F.log((F.col("bad") + smoothing) / (all_bad + smoothing * (n + 1))) - F.log((F.col("good") + smoothing) / (all_good + smoothing * (n + 1)))
    urls = marked.agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.coalesce(F.sum(1 - F.col("bad")), F.lit(0)).alias("good"))
    prior = urls.select(F.lit("").alias("token"), F.log((F.col("bad") + 1) / (F.col("good") + 1)).alias("odds"))
    return seen.select("token", odds.alias("odds")).unionByName(prior)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], unwanted: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """page_id, host, path, rule, verdict and odds of each page.

    The verdict is the longest fitting rule's, else "block" where the words make it likelier
    than not that the url is unwanted. Null urls and urls without words are allowed; repeated
    rows are judged each.
    """
    host, path = url_parts(F.col("url"))
    parts = written(pages.select("page_id", host.alias("host"), path.alias("path")), "url-parts")
    urls = parts.select("host", "path", F.xxhash64("host", "path").alias("url")).distinct()
    name = F.explode(F.regexp_extract_all("host", F.lit("[a-z0-9]+"), F.lit(0)))
    names = urls.select("host").distinct().select("host", name.alias("name"))
    counts = word_counts(pages).unionByName(hyphen_words(urls.select("host").distinct())).groupBy("word").agg(F.sum("n").alias("n"))
    words = written(split_names(names.select("name").distinct(), written(counts, "page-words"), unwanted), "name-words")
    host_words = written(names.join(words, "name").select("host", F.explode("words").alias("token")), "host-words")
    in_host = urls.join(host_words, "host").select("url", "token", F.lit(True).alias("in_host"))
    in_path = urls.select("url", F.explode(F.regexp_extract_all(F.lower("path"), F.lit("[a-z]+"), F.lit(0))).alias("token"), F.lit(False).alias("in_host"))
    tokens = written(in_host.unionByName(in_path), "url-tokens")
    odds = written(learn_words(tokens, unwanted), "token-odds")
    prior = odds.filter("token = ''").first()["odds"]
    scores = tokens.join(odds, "token").groupBy("url").agg((F.sum("odds") + prior).alias("odds"))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    return (
        parts.withColumn("url", F.xxhash64("host", "path")).join(scores, "url", "left").withColumn("by_rule", rule)
        .select("page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", F.when(F.col("odds") > 0, "block").otherwise("allow")).alias("verdict"), "odds")
    )
