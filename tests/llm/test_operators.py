"""The text operators against plain Python versions, on small made-up rows.

Rows include nulls, empty texts, repeated rows and columns named like the
operators' own."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re

import numpy as np
import pytest

from cellshare.llm import languages, quality, toxicity
from cellshare.llm.benchmark_leaks import benchmark_leaks, spaced_mask
from cellshare.llm.components import connected_components
from cellshare.llm.line_dedup import PerfectHash, drop_common_lines
from cellshare.llm.mixture import cycled_weights, highest_quotients, mix_sources
from cellshare.llm.near_copies import near_copies
from cellshare.llm.nearest_vectors import nearest
from cellshare.llm.repeated_passages import remove_repeats
from cellshare.llm.text_arrays import Words, held_out
from cellshare.llm.url_filter import Rule, judge_urls, page_links

SCHEMA = "doc_id long, text string, source string, hashes string, _id string, found string, size int"


def _docs(spark, texts, sources=("a",)):
    """Documents with ids from 0 and columns that clash with inner names."""
    rows = [(i, x, sources[i % len(sources)], "h", "i", "f", 1) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages and odd ones."""
    rng = random.Random(3)
    base, passage, out = _words(rng, 150), _words(rng, 40), [None, "", " \n\t", "One", "one", "a b c d", "x " * 90]
    for i in range(60):
        words = list(base) if i % 2 else _words(rng, 120)
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = f"n{i}"
        if i % 7 == 0:
            words[20:20] = passage
        out.append(" ".join(words))
    return out + out[10:14]


def test_words_are_those_of_split():
    texts = [b"", b" a  b\n", b"a" * 3_000_000 + b" b", "é x y".encode()]
    assert Words(texts).counts.tolist() == [len(x.split()) for x in texts]
    assert Words([]).offsets.tolist() == [0]


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(None, 5), (7, 7), (100, 101)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_blocks_reach_aliases_unless_allowed(spark):
    rules = [Rule.parse(x) for x in ("allow com/", "block example.com/en/", "block net/es/")]
    link = '<link rel="canonical" href="%s">'
    pages = [
        (1, "https://a.net/es/1", link % "https://b.org/x"),
        (2, "HTTPS://B.org/x#t", None),
        (3, "http://c.org/", "<meta http-equiv='refresh' content='0; url=https://b.org/x'>"),
        (4, "http://d.com/k", link % "http://c.org/"),
        (5, "http://m.example.com/en/2", ""),
        (6, None, ""),
        (7, "no host", link % ""),
        (8, "http://e.org/", link % "http://gone.net/es/"),
        (9, "http://f.net/es/1", link % "../a/./page2.html?k=1"),
        (10, "http://f.net/a/page2.html?k=1", ""),
        (11, "http://f.net/a/page3", link % "page2.html?k=1"),
        (12, "http://f.net/page2.html?k=1", ""),
        (13, "http://f.net/es", ""),
        (14, "https://www.b.org/x/", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in judge_urls(table, page_links(table), rules).collect()}
    assert found == {
        1: ("a.net", "net/es/", "block"), 2: ("b.org", None, "block"), 3: ("c.org", None, "block"),
        4: ("d.com", "com/", "allow"), 5: ("m.example.com", "example.com/en/", "block"), 6: ("", None, "allow"),
        7: ("", None, "allow"), 8: ("e.org", None, "block"), 9: ("f.net", "net/es/", "block"),
        10: ("f.net", None, "block"), 11: ("f.net", None, "block"), 12: ("f.net", None, "allow"),
        13: ("f.net", None, "allow"), 14: ("www.b.org", None, "allow"),
    }
    targets = ["b", "/b", "//g.org/b", "?q", "#f", "../../b", "https://g.org"]
    table = spark.createDataFrame([(f"http://f.org{path}", link % x) for path in ("", "/a/c?k") for x in targets], "url string, html string")
    assert [r.target for r in page_links(table).collect()] == [
        "http://f.org/b", "http://f.org/b", "http://g.org/b", "http://f.org?q", "http://f.org", "http://f.org/b", "https://g.org",
        "http://f.org/a/b", "http://f.org/b", "http://g.org/b", "http://f.org/a/c?q", "http://f.org/a/c?k", "http://f.org/b", "https://g.org",
    ]


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 32)).astype(np.float32)
    odd = [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [None] * 32), (None, [1.0] * 32)]
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())) + odd, "vec_id long, embedding array<float>")
    found = nearest(rows, rows.where("vec_id % 50 = 0"), block_rows=400, query_rows=20).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for i in range(0, 1500, 50):
        cosine = unit @ unit[i]
        cosine[i] = -2
        own = [r for r in found if r.query_id == i]
        assert sorted(r["rank"] for r in own) == [1, 2, 3, 4, 5]
        assert all(abs(r.score - cosine[r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(-cosine)[:5].tolist()))
    assert len(found) == 150 and hits >= 0.9 * 150
    assert nearest(rows.limit(0), rows).count() == 0
    assert nearest(rows.where("vec_id < 3"), rows.where("vec_id = 1")).count() == 2


def test_leaks_with_changed_words(spark):
    rng = random.Random(5)
    items = [_words(rng, 30, 5000) for _ in range(4)]
    changed = list(items[1])
    changed[4] = changed[22] = "other"
    docs = [None, "", " ".join(_words(rng, 200, 5000))]
    for start, item in enumerate((items[0], changed, items[2][:15])):
        docs.append(" ".join([*_words(rng, 31 + start, 5000), *item, *_words(rng, 20, 5000)]).upper().replace(" ", ", "))
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(8, None), (None, "x"), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.doc_word for r in benchmark_leaks(_docs(spark, docs), bench).collect()}
    assert found == {(3, 0): 31, (4, 1): 32, (5, 2): 33}
    assert benchmark_leaks(_docs(spark, docs), bench.limit(0)).count() == 0


def test_every_choice_of_changed_words_leaves_a_seed_whole():
    for length, changed in [(15, 3), (12, 2), (8, 1), (5, 1), (4, 0), (1, 0)]:
        mask, least = spaced_mask(length, changed)
        places = [{at + i for i in mask} for at in range(length - mask[-1])]
        assert least == min(sum(not x & set(gone) for x in places) for gone in itertools.combinations(range(length), changed)) > 0
        assert len(mask) <= mask[-1] or length < 3


def _leaks_one_by_one(docs, items, length=15):
    """All leaks by laying each item over each document at every word."""
    found = {}
    for (i, doc), (k, item) in itertools.product(enumerate(docs), enumerate(items)):
        n = min(length, len(item))
        for shift in range(n - len(item), len(doc) - n + 1):
            equal = [0 <= j + shift < len(doc) and doc[j + shift] == x for j, x in enumerate(item)]
            inside = range(max(0, -shift), min(len(item), len(doc) - shift) - n + 1)
            most = max((sum(equal[j : j + n]) for j in inside), default=0)
            if 5 * most >= 4 * n:
                found[i, k] = max(found.get((i, k), (0,)), (most, n, max(shift, 0)))
    return found


def test_leaks_are_those_found_one_by_one(spark):
    rng = random.Random(8)
    items = [_words(rng, n, 5000) for n in (15, *range(1, 15), 40)]
    docs = []
    for changed in itertools.combinations(range(15), 3):
        docs.append([*_words(rng, len(docs) % 4), *("other" if i in changed else x for i, x in enumerate(items[0])), "end"])
    for item, start, times in itertools.product(items[1:], range(4), range(4)):
        copy = list(item)
        for place in rng.sample(range(len(copy)), min(times, len(copy))):
            copy[place] = "other"
        docs.append([*_words(rng, start), *copy])
    docs.append([x if i % 5 else "other" for i, x in enumerate(items[15])])
    docs += [_words(rng, 60, 3) for _ in range(5)]
    items.append(_words(rng, 20, 3))
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): tuple(r)[2:] for r in benchmark_leaks(_docs(spark, [" ".join(x) for x in docs]), bench).collect()}
    assert found == _leaks_one_by_one(docs, items)
    assert all((i, 0) in found for i in range(455))


def test_common_lines(spark):
    line, other = "A line that many documents hold, at least five of them.", "é" * 39
    texts = [f"own {i}\n {line.upper() if i % 2 else line}\t\n{other}" for i in range(6)] + [None, "", f"{line}\n{line}"]
    docs = _docs(spark, texts)
    found = {r.doc_id: r for r in drop_common_lines(docs, copies=3).collect()}
    assert [found[i].text for i in range(6)] == [f"own {i}\n{other}" for i in range(6)]
    assert (found[6].text, found[6].n_lines, found[7].n_lines, found[8].text) == ("", 1, 1, f"{line}\n{line}")
    assert [found[i].n_dropped for i in range(9)] == [1] * 6 + [0] * 3 and found[0].hashes == "h"
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(2).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    keys[:40, 0], keys[40:80, 1] = keys[0, 0], keys[40, 1]
    assert sorted(PerfectHash.build(keys).numbers(keys).tolist()) == list(range(5000))
    assert PerfectHash.build(keys[:0]).numbers(keys[:3]).tolist() == [-1, -1, -1]


def _copy_groups(texts, percent):
    """Each text's number of shingles and smallest linked text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies(spark, texts, percent):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(_docs(spark, texts), percent).collect()}
    assert found == _copy_groups(texts, percent)
    assert near_copies(_docs(spark, texts).limit(0), percent).count() == 0


@pytest.mark.parametrize("miss", [1e-5, 0])
def test_near_copies_around_the_least_similarity(spark, miss):
    """Copies of copies, each with a few words changed: many pairs just reach the
    threshold, many just miss it, and chains of links lead away from every text."""
    rng = random.Random(8)
    family = [[_words(rng, 150)] for _ in range(4)]
    for texts in family:
        for _ in range(40):
            copy = list(rng.choice(texts))
            for place in rng.sample(range(len(copy)), rng.randint(1, 5)):
                copy[place] = f"new{rng.randrange(10**6)}"
            texts.append(copy)
    texts = [" ".join(x) for texts in family for x in texts]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(_docs(spark, texts), 85, miss).collect()}
    assert found == _copy_groups(texts, 85)


def test_near_copies_of_all_texts_of_an_id(spark):
    rng = random.Random(4)
    one, other = _words(rng, 100), _words(rng, 100)
    rows = [(7, one), (7, other), (8, [*one, "end"]), (9, [*other, "end", "end"])]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in rows], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_copies(docs).collect())
    assert found == [(7, 96, 7), (7, 96, 7), (8, 97, 7), (9, 98, 7)]


def test_repeated_passages(spark, texts):
    words = [(x or "").split() for x in texts]
    windows = [[tuple(w[i : i + 35]) for i in range(len(w) - 34)] for w in words]
    times = collections.Counter(x for own in windows for x in own)
    expected = {}
    for i, (own, w) in enumerate(zip(windows, words, strict=True)):
        gone = {j for start, x in enumerate(own) if times[x] > 1 for j in range(start, start + 35)}
        expected[i] = (" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone))
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(_docs(spark, texts)).collect()}
    assert found == expected
    assert remove_repeats(_docs(spark, texts).limit(0)).count() == 0


def test_mixture_comes_near_its_targets(spark, texts):
    docs = _docs(spark, texts * 3, ("a", "b", "a", "c", None, "a"))
    rows = mix_sources(docs, cycled_weights(docs, (1, 2, 3)), block_words=8, shard_words=2000).collect()
    assert len(rows) == len(texts) * 3 and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    total = sum(len((x or "").split()) for x in texts * 3)
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - total) < 1e-6 and all(abs(taken[s] - t) <= 8 for s, t in target.items())
    assert mix_sources(docs.limit(0), cycled_weights(docs.limit(0), (1,))).count() == 0


def test_many_short_texts_make_many_shards(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "if(id % 10 = 0, 'two words', '') text", "'a' source")
    rows = mix_sources(docs, cycled_weights(docs, (1,)), block_words=2, shard_rows=100).collect()
    assert sum(r.taken for r in rows) == pytest.approx(600, abs=60) and all(r.taken <= 3 * r.size for r in rows)


def test_highest_quotients_one_by_one():
    rng = np.random.default_rng(4)
    for _ in range(50):
        weights, most = rng.integers(1, 50, 6).astype(float), rng.integers(0, 12, 6).astype(float)
        seats, out = int(rng.integers(0, 40)), np.zeros(6)
        for _ in range(int(min(seats, most.sum()))):
            out[np.argmax(np.where(out < most, weights / (2 * out + 1), -1))] += 1
        assert highest_quotients(weights, seats, most).tolist() == out.tolist()


def test_models_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{x}.parquet")) for x in ("documents", "labels"))
    out = held_out("doc_id", 3, 1)
    machine = toxicity.fit(docs, labels.where(~out), "toxic")
    rows = docs.where(out).join(labels, "doc_id").select("toxic", toxicity.score("text", machine).alias("s")).collect()
    assert sum((r.s >= 0.7) == (r.toxic == 1) for r in rows) >= 0.9 * len(rows)

    measured = quality.with_statistics(docs.select("doc_id", "text")).drop("text")
    model = quality.fit(measured, labels.where(~out), "quality")
    rows = measured.where(out).join(labels, "doc_id").select("quality", quality.score("statistics", model).alias("s")).collect()
    assert sum((r.s >= 0.3) == (r.quality == 1) for r in rows) >= 0.9 * len(rows)

    model = languages.fit(docs.where(~out))
    rows = languages.with_language(docs.where(out), model).select("lang", "language.*").toDF("own", "lang", "score").collect()
    assert sum(r.own == r.lang for r in rows) >= 0.95 * len(rows)
    odd = docs.sparkSession.createDataFrame([(x,) for x in (None, "", "12 !", "— … “”", "€ 100", "\U0001f600")], "text string")
    assert {tuple(r.language) for r in languages.with_language(odd, model).collect()} == {("und", 0.0)}


def test_rare_languages_are_learned(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "if(id = 77, 'zu xhosa', 'the text') text", "if(id = 77, 'zu', 'en') lang")
    model = languages.fit(docs, max_docs=100)
    assert model.languages == ["en", "zu"] and model.predict(b"xhosa zu")[0] == "zu"


def test_models_without_rows(spark):
    docs = _docs(spark, ["some text", None, ""])
    none = spark.createDataFrame([], "doc_id long, label int")
    assert {r[0] for r in docs.select(toxicity.score("text", toxicity.fit(docs, none, "label"))).collect()} == {0.5}
    measured = quality.with_statistics(docs)
    assert {r[0] for r in measured.select(quality.score("statistics", quality.fit(measured, none, "label"))).collect()} == {0.5}
    model = languages.fit(docs.selectExpr("*", "cast(null as string) lang"))
    assert {r[0] for r in languages.with_language(docs, model).select("language.lang").collect()} == {"und"}
