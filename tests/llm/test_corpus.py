"""Corpus operators against plain versions of themselves, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import benchmarks, boosting, licenses, mixing, near_duplicates, neighbors, personal_data, quality, repeats, shards, urls
from millrace.llm.license_texts import LICENSE_TEXTS
from millrace.llm.words import hash_words

COLUMNS = "doc_id long, text string, lang string, source string"
ODD = [None, "", " \n\t", "one", "two words", "ends.", "é ü 😀", "same " * 50]


@pytest.fixture(scope="module")
def rows():
    """Random texts, their near and exact copies, a shared passage, odd texts and a repeated row."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rnd.choices(words, k=rnd.choice([3, 30, 90, 300]))) for _ in range(60)]
    passage = " ".join(rnd.choices(words, k=45))
    for t in texts[:25]:
        w = t.split()
        w[rnd.randrange(len(w))] = "changed"
        texts += [" ".join(w), t]
    texts += [f"{t} {passage} {t}" for t in texts[:6]] + ODD
    rnd.shuffle(texts)
    out = [(i, t, rnd.choice(["en", "de", None]), rnd.choice(["src1", "src12", None])) for i, t in enumerate(texts)]
    return [*out, out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_equal_comparing_all_pairs(docs, empty, rows):
    def shingles(text):
        w = _words((text or "").lower())
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and root[a] != root[b] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    found = near_duplicates.near_duplicates(docs, words=3, percent=90).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).isEmpty()


def test_near_duplicates_meet_from_different_tasks(spark):
    words = [f"w{i}" for i in range(162)]
    rows = [(1, " ".join(words[:152])), (2, " ".join(words))]
    apart = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    found = near_duplicates.near_duplicates(apart, words=3, percent=90).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(1, 150, 1), (2, 160, 1)}


def test_one_near_duplicate_stays_with_its_columns(docs):
    kept = near_duplicates.keep_one_of_each(docs.withColumn("node", F.lit(1)))
    assert kept.columns == [*docs.columns, "node"]
    groups = near_duplicates.near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in groups.select("component_id").distinct().collect())


def test_repeats_equal_a_walk_through_the_corpus(docs, empty, rows):
    seen, want = set(), {}
    for i, text in sorted({(i, t or "") for i, t, *_ in rows}):
        w = _words(text)
        gone = [False] * len(w)
        for a in range(len(w) - 19):
            phrase = tuple(w[a : a + 20])
            if phrase in seen:
                gone[a : a + 20] = [True] * 20
            seen.add(phrase)
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        want[i] = (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = repeats.repeated_words(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == want
    assert repeats.repeated_words(empty).isEmpty()


def test_shards_are_even_gapless_and_keep_equal_texts_together(docs, empty, rows):
    found = shards.shard_layout(docs, 4).collect()
    assert len(found) == len(rows)
    slots = {k: sorted(r.slot for r in found if r.shard == k) for k in range(4)}
    assert all(s == list(range(len(s))) for s in slots.values())
    text, sizes = {i: t or "" for i, t, *_ in rows}, {}
    shard_of = {}
    for r in found:
        assert shard_of.setdefault(text[r.doc_id], r.shard) == r.shard
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    largest = max(sum(r.size for r in found if text[r.doc_id] == t) for t in set(text.values()))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    assert shards.shard_layout(empty).isEmpty()


def test_smallest_capacity_equals_trying_all():
    rnd = random.Random(3)
    for _ in range(50):
        sizes = [rnd.randint(1, 30) for _ in range(rnd.randint(1, 15))]
        ranges = [shards.Range(i, 64, s, 1) for i, s in enumerate(sizes)]
        least = next(c for c in range(max(sizes), sum(sizes) + 1) if shards.fits(ranges, c, 3))
        assert shards.smallest_capacity(ranges, 3) == least


def test_mix_reaches_its_weights_and_gives_shortages_to_siblings(spark):
    supply = spark.createDataFrame([("a", "x", "1", 10), ("a", "x", "2", 1000), ("a", "y", "3", 1000), ("b", "x", "4", 50)], "domain string, lang string, source string, tokens long")
    dealt = {r.source: r.budget for r in mixing.source_budgets(supply, {}, 400 / 2060, 1).collect()}
    # b can use 50 of its 200, so a has 350; source 1 can use 10 of its 87.5, and its sibling has the rest.
    assert dealt == pytest.approx({"1": 10, "2": 165, "3": 175, "4": 50})


def test_mixed_documents_keep_their_columns(docs, empty):
    args = (F.lit("web"), {}, 1.5)
    copies = mixing.mix_copies(docs, *args)
    mixed = mixing.mix(docs, *args)
    assert copies.count() == docs.count() and mixed.columns == docs.columns
    assert mixed.count() == copies.agg(F.sum("copies")).first()[0]
    used, have = copies.agg(F.sum(F.col("tokens") * F.col("copies")), F.sum("tokens")).first()
    assert 1.2 * have < used <= 1.5 * have
    assert mixing.mix(empty, *args).isEmpty()


def test_mix_equals_a_walk_through_the_passes(spark):
    """A leaf of 20,000 documents, one that is taken in whole passes, and a document too long for the rest."""
    sizes = {"src1": [1 + i % 7 for i in range(20_000)], "src12": [3] * 500, "src20": [40] * 3}
    made = [(s, n) for s, all_sizes in sizes.items() for n in all_sizes]
    docs = spark.createDataFrame([(i, "w " * n, "en", s, 7) for i, (s, n) in enumerate(made)], f"{COLUMNS}, copies int")
    docs = docs.withColumnRenamed("copies", "_copies").withColumns({"_plan": F.lit("p"), "_leaf": F.lit("l"), "domain": F.lit("d"), "document": F.lit("e")})
    domain = F.when(F.col("source") == "src12", "small").otherwise("large")
    found = mixing.mix_copies(docs, domain, {}, 1.0, 2)
    total = sum(n for _, n in made)
    budgets = {"src12": 2 * 1500, "src20": 2 * 120, "src1": total - 3000 - 240}
    want = {}
    for source, budget in budgets.items():
        ids = [i for i, (s, _) in enumerate(made) if s == source]
        epochs, rest = divmod(budget, sum(made[i][1] for i in ids))
        order = spark.createDataFrame([(i, epochs) for i in ids], "doc_id long, epochs int").orderBy(mixing.place_in_epoch(1)).collect()
        fits = True
        for r in order:
            rest -= made[r.doc_id][1]
            fits = fits and rest >= 0
            want[r.doc_id] = epochs + fits
    assert {r.doc_id: r.copies for r in found.collect()} == want
    mixed = mixing.mix(docs, domain, {}, 1.0, 2)
    assert mixed.columns == docs.columns and mixed.filter("_copies = 7 and _plan = 'p' and domain = 'd'").count() == sum(want.values())


def test_nothing_is_taken_before_the_first_document_that_fits(spark):
    """Whatever the order, a document longer than the rest of the budget is never taken."""
    docs = spark.createDataFrame([(i, "w " * 10, "en", "s") for i in range(20_000)], COLUMNS)
    assert mixing.mix_copies(docs, F.lit("web"), {}, 5 / 200_000).agg(F.sum("copies")).first()[0] == 0


def test_personal_data_equals_plain_patterns(spark, empty):
    # Made-up addresses and numbers.
    texts = ["a@b.com_x@y.org", "x 1.2.3.4.5.6.7.8 and 1.2.3.400", "4111 1111 1111 1111, 4111-1111-1111-1112", "ring +1 (555) 010-4477 ü +12", "é 😀 q@w.de", None, ""]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.spans for r in found] == ["email:0:7,email:7:15", "ip:2:9,ip:10:17", "card:0:19", "phone:5:22", "email:4:10", "", ""]
    assert personal_data.find_personal_data(empty).isEmpty()


def test_learned_contexts_find_what_patterns_miss(spark):
    """Among made-up card numbers after one word, a mistyped one is found; elsewhere it is not."""
    def card(i):
        digits = f"41111111111{i:04d}"
        total = sum(int(c) if k % 2 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(digits))
        return digits, -total % 10

    right = [f"card: {digits}{check}" for digits, check in map(card, range(60))]
    digits, check = card(99)
    wrong = f"{digits}{(check + 1) % 10}"
    texts = [*right, f"card: {wrong}", f"part {wrong}"]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert sum(found[i].n_card for i in range(60)) == 60
    assert (found[60].n_card, found[60].n_learned, found[60].spans) == (0, 1, "card:6:22")
    assert (found[61].n_learned, found[61].spans) == (0, "")


def test_learned_contexts_find_spellings_without_a_fixed_pattern(spark):
    """Made-up phone numbers: those without a country's plus sign are found where the others stand."""
    known = [f"please ring +1-555-01{i:02d}-44{i:02d} today" for i in range(60)]
    texts = [*known, "please ring 555.0199/4477 today", "the part 555.0199/4477 fits"]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), support=20).collect()}
    assert all(found[i].n_phone == 1 and found[i].n_learned == 0 for i in range(60))
    assert (found[60].spans, found[61].spans) == ("phone:12:25", "")


def test_places_in_long_texts_equal_a_plain_search(spark):
    """Made-up text with many thousand numbers; places are right beyond the first run of matches."""
    rnd = random.Random(8)
    text = " ".join(rnd.choice(["ü", "10.0.0.7", "word", "a@b.org", "77", "999.1.1.1"]) for _ in range(60_000))
    [row] = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    spans = [f"email:{m.start()}:{m.end()}" for m in re.finditer("a@b.org", text)] + [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"10\.0\.0\.7", text)]
    assert hashlib.sha256(",".join(spans).encode()).hexdigest() == row.base_sha256


def test_identifiers_know_the_spans_that_they_touch(spark):
    text, spans = "in ab1 in c2 in d3 in e4", [("phone", 9, 17), ("ip", 23, 24)]
    rows = spark.createDataFrame([(1, 1, text, spans), (2, 2, text, [])], f"doc_id long, text_key long, text string, spans array<{personal_data.SPAN}>")
    kinds = {(r.doc_id, r.start): r.kind for r in personal_data.identifiers(rows).collect()}
    assert kinds == {(1, 3): None, (1, 10): "phone", (1, 16): "phone", (1, 22): "ip"} | {(2, i): None for i in (3, 10, 16, 22)}


def test_texts_of_unlike_length_are_linked_when_half_is_enough(spark):
    words = [f"w{i}" for i in range(402)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:212])), (3, " ".join(words[210:350]))], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates.near_duplicates(docs, words=3, percent=50).orderBy("doc_id").collect()] == [1, 1, 3]


def test_trees_learn_a_rule_and_survive_one_class():
    x = np.random.default_rng(1).random((2000, 3)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = boosting.fit(x[:1500], y[:1500])
    assert ((model.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    assert boosting.fit(x, np.ones(2000)).score(x[:1])[0] > 0.9
    assert boosting.fit(x[:0], y[:0]).score(x[:1])[0] == 0.5


def test_quality_tells_shouting_from_prose(spark, empty):
    texts = [("calm words in a row " * 5 + str(i), 1) if i % 3 else ("LOUD!! " * 20 + str(i), 0) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(texts)], "doc_id long, quality int")
    scores = quality.score_quality(docs, labels).collect()
    held = [r for r in scores if r.held_out and r.doc_id < 900]
    assert len(scores) == 302 and held and all(r.predicted == texts[r.doc_id][1] for r in held)
    assert quality.score_quality(empty, labels).isEmpty()


def test_licences_and_leaks_are_found_where_they_are(spark, empty):
    notice, item = LICENSE_TEXTS["ISC"][0], "What do seven grey herons eat at dawn by the mill? They eat small frogs and late moths."
    reworded = notice.replace("software", "program")
    docs = spark.createDataFrame([(1, f"é {reworded} end"), (2, f"start\n{item.upper()} end"), (3, "seven herons eat frogs"), (4, None)], "doc_id long, text string")
    (found,) = licenses.find_licenses(docs, {"ISC": [notice]}).collect()
    assert (found.doc_id, found.start) == (1, 2) and 0.9 < found.coverage < 1
    items = spark.createDataFrame([(7, item), (8, "Which other words would nobody write here? None of these."), (9, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmarks.find_leaks(docs, items).collect()] == [(2, 7)]
    assert sorted(r.doc_id for r in benchmarks.drop_leaks(docs.na.fill(""), items).collect()) == [1, 3, 4]
    assert benchmarks.find_leaks(empty, items).isEmpty() and licenses.find_licenses(empty, LICENSE_TEXTS).isEmpty()


def test_one_changed_word_does_not_hide_a_leak(spark):
    question, answer = "What do seven grey herons eat at dawn by the mill?", "Frogs and moths."
    words = f"{question} {answer}".split()
    changed = [" ".join(["before", *words[:i], "changed", *words[i + 1 :], "after"]) for i in range(len(words))]
    docs = spark.createDataFrame([*enumerate(changed), (100, f"{question} Nobody ever knew that.")], "doc_id long, text string")
    items = spark.createDataFrame([(7, f"{question} {answer}")], "item_id long, text string")
    assert sorted(r.doc_id for r in benchmarks.find_leaks(docs, items).collect()) == list(range(len(words)))


def test_licences_are_told_from_their_relatives():
    index = licenses.NoticeIndex(LICENSE_TEXTS)
    named = lambda text: [name for _, name, *_ in index.search(hash_words(pa.array([f"Some words before. {text} And some after."]), lower=True, marks=False), 0.8)]
    assert named("Licensed under CC BY 4.0.") == ["CC-BY-4.0 notice"]
    assert named("Licensed under CC BY-NC 4.0.") == ["CC-BY-NC-4.0 notice"]
    assert named("This work is licensed under the GNU General Public License, version 2.") == ["GPL-2.0 notice"]
    assert named("This work is licensed under the GNU Lesser General Public License, version 3.") == ["LGPL-3.0 notice"]
    assert named("Licensed under the Unheard-of License, Version 2.0.") == []
    assert [(name, t) for name, texts in LICENSE_TEXTS.items() for t in texts if named(t) != [name]] == []


def test_urls_follow_rules_then_names(spark):
    made = ["http://A.net/x?q", "https://shop.casino-bets.example.com/win", "ftp://good.example.com", None, "no-scheme/x", "x://net"]
    pages = spark.createDataFrame([(i, u, "<p>good shop win</p>") for i, u in enumerate(made)], "page_id long, url string, html string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, [urls.Rule("block", "net", "/")]).orderBy("page_id").collect()]
    assert got[0] == ("a.net", "/x", "net/", "block") and got[1][3] == "block"
    assert got[2:] == [("good.example.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("net", "", None, "allow")]
    assert urls.segment("goodshop", {"good": -1.0, "shop": -1.0}, -9.0) == ["good", "shop"]


def test_run_together_hosts_are_split_and_judged(spark):
    """No page shows the words of these names apart, but for one that does so with a hyphen."""
    made = {"casinobets": "block", "freepoker": "block", "cheap-pills": "block", "cheappills": "block", "goodshop": "allow", "gardenshop": "allow", "readgood": "allow"}
    rows = [(i, f"https://{name}.example.com/", "<p>good shop garden read win</p>" * 20) for i, name in enumerate(made)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), []).orderBy("page_id").collect()
    assert [r.verdict for r in got] == list(made.values())


def test_neighbours_equal_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)] + [(400, None), (401, [float("nan")] * 6), (402, [None] * 6)]
    vectors += [(500 + i, vectors[7][1]) for i in range(20)]
    found = neighbors.nearest_by_product(neighbors.quantize(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")), every=50).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors if i not in (400, 401, 402)}
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_only_texts_with_a_likely_partner_are_sent_to_be_compared():
    # Made-up shingle hashes of five texts in one group, of which only two are near copies.
    rnd = random.Random(11)
    sets = [np.array([rnd.getrandbits(63) for _ in range(n)], dtype=np.uint64) for n in (300, 300, 1500, 1500)]
    sets.append(np.concatenate([sets[0][:290], sets[1][:10]]))
    bits, n = near_duplicates.bit_sketches(np.concatenate(sets), np.array([len(s) for s in sets]))
    group = pd.DataFrame({"leader": 1, "node": range(5), "block": 0, "low": 0, "high": 0, "blocks": 1, "n_shingles": [len(s) for s in sets]})
    group["bits"] = np.split(bits.view(np.int64), np.cumsum(n)[:-1])
    assert sorted(near_duplicates._likely(group, 80)["node"]) == [0, 4]
