"""Ranked search, licence places and source differences against plain Python.  All texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from kibble.llm.license_scan import scan_licenses
from kibble.llm.license_texts import PHRASES, TEXTS
from kibble.llm.ranked_search import search
from kibble.llm.source_divergence import source_divergence, source_words

#: Columns whose names the operators might use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, word int, n_words string, rank int, doc int, id int"
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "kept", None, 3, 4) for r in rows], COLUMNS)


def some_rows(seed, n=400):
    """Documents in skewed words, with nulls, empty texts, copies and a hot source."""
    rng = random.Random(seed)
    words = [a + b for a in "bdfgklmnprstäñ" for b in ("a", "ei", "O", "u9", "x'y")]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = []
    for i in range(n):
        text = "".join(w + rng.choice((" ", ", ", "\n", "-", " 7 ")) for w in rng.choices(words, weights, k=rng.randrange(40)))
        rows.append((i, text, rng.choice(("de", "en", None)), "hot" if i % 3 else rng.choice(("a", "b", "", None))))
    rows += [(n + i, *rows[7][1:]) for i in range(30)] + [rows[3], rows[3]]
    return rows + [(n + 40, None, "de", "only empty"), (n + 41, "", "xx", "a"), (n + 42, "zz", "xx", "b"), (n + 43, "ba " * 400_000, "en", "long")]


def scores(rows, query):
    """(score, id) of each document, straight from the formula."""
    words = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS)) for _, text, *_ in rows]
    counts, total, n = [Counter(w) for w in words], sum(map(len, words)), sum(map(bool, words))
    terms = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (query or "").translate(CAPITALS)))
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for c in counts) + 1))) for t in terms}
    for (doc, *_), said, count in zip(rows, words, counts):
        m = 10 + 90 * len(said) * n // total
        yield sum(weight[t] * (10**9 * count[t] // (1000 * count[t] + 8 * m)) for t in terms if t in count), doc


@pytest.mark.parametrize("k", [1, 10, 1000])
def test_search_finds_the_highest_scores(spark, k):
    rows = some_rows(1) + [(None, "ba bei zz", "de", "a")]
    queries = [(1, "ba"), (2, "BO dei fu9 gx'y zz unknown"), (3, " ".join(r[1] for r in rows[:9])), (4, None), (5, "..."), (6, rows[7][1]), (None, "ñO")]
    found = search(table(spark, rows).repartition(5), spark.createDataFrame(queries, "item_id int, text string"), k)
    got = defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append((r["rank"], r.doc_id, r.score))
    for q, said in queries:
        best = sorted((-s, d) for s, d in scores(rows, said) if s > 0 and d is not None)[:k]
        assert got[q] == [(i + 1, d, -s) for i, (s, d) in enumerate(best)]


def test_search_without_documents_or_queries(spark):
    docs, queries = table(spark, some_rows(2, 20)), spark.createDataFrame([(1, "ba")], "item_id int, text string")
    assert search(docs.limit(0), queries).count() == 0
    assert search(docs, queries.limit(0)).count() == 0


def test_phrases_are_found_word_for_word(spark):
    rng = random.Random(3)
    pool = "under the mit license apache version 2 cc by nc BY Nc é".split()
    rows = [(i, rng.choice((" ", "-", "\n")).join(rng.choices(pool, k=rng.randrange(200))), "en", "a") for i in range(300)]
    rows += [(900, None, None, None), (901, "", "", ""), (902, "CC", "en", "a"), rows[5], (None, "cc by-nc", "en", "a"), (903, "x " * 700_000 + "cc by nc", "en", "a")]
    documents, places = scan_licenses(table(spark, rows), PHRASES)
    said = {(i, text): re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS)) for i, text, *_ in rows}
    assert sorted((str(r.doc_id), r.n_words) for r in documents.collect()) == sorted((str(i), len(said[i, text])) for i, text, *_ in rows)
    expected = []
    for (i, _), words in said.items():
        for label, phrase in PHRASES:
            phrase = phrase.split()
            expected += [(str(i), label, at, at + len(phrase) - 1) for at in range(len(words)) if words[at : at + len(phrase)] == phrase]
    assert sorted((str(r.doc_id), r.label, r.first_word, r.last_word) for r in places.collect()) == sorted(expected)


def test_changed_license_texts_are_found_once(spark):
    label, text = next((label, text) for label, text in TEXTS if label == "mit")
    words = text.split()
    changed = " ".join(words[:30] + ["whatsoever"] + words[30:60] + words[62:])
    half = " ".join(words[: len(words) // 2])
    rows = [(1, f"a b {text} c", "", ""), (2, f"{changed}\n{text}", "", ""), (3, half, "", ""), (4, " ".join(sorted(words)), "", "")]
    _, places = scan_licenses(table(spark, rows), TEXTS)
    got = sorted((r.doc_id, r.label, r.first_word, r.similarity == 1) for r in places.collect())
    assert [g[:2] for g in got] == [(1, label), (2, label), (2, label)]
    assert got[0] == (1, label, 2, True) and [g[3] for g in got[1:]] == [False, True]
    documents, places = scan_licenses(table(spark, rows).limit(0), TEXTS)
    assert documents.count() == places.count() == 0
    with pytest.raises(ValueError):
        scan_licenses(table(spark, rows), [("short", "two words")])


def differences(rows):
    """The report's rows, from counts of every word in every document."""
    docs = [(lang or "", source or "", Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS)))) for _, text, lang, source in rows]
    for lang in {d[0] for d in docs}:
        holding = Counter(w for of, _, words in docs if of == lang for w in words)
        kept = [w for w, n in holding.items() if n >= 3]
        share = {}
        for source in {None} | {s for of, s, _ in docs if of == lang}:
            times = sum((words for of, s, words in docs if of == lang and source in (None, s)), Counter())
            total = sum(times[w] for w in kept)
            share[source] = {w: (1 + 10**9 * (times[w] + 1) // (total + len(kept)), times[w]) for w in kept}
        usual = share.pop(None)
        f = lambda p, q: (p - q) ** 2 // q
        for source, own in share.items():
            pairs = [(other, sum(f(own[w][0], of[w][0]) for w in kept)) for other, of in share.items() if other != source]
            terms = [(w, f(own[w][0], usual[w][0])) for w in kept if own[w][1] and own[w][0] > usual[w][0]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                yield from ((lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(items) if part == "pair" or i < 20)


@pytest.mark.parametrize("block", [1 << 20, 50])
def test_source_divergence(spark, monkeypatch, block):
    monkeypatch.setattr("kibble.llm.source_divergence.BLOCK", block)
    rows = some_rows(4)
    got = source_divergence(table(spark, rows).repartition(4), top_words=20)
    assert sorted(map(tuple, got.collect())) == sorted(differences(rows))
    assert source_divergence(table(spark, rows).limit(0)).count() == 0


def test_words_of_sources_are_counted_without_what_parts_them(spark, monkeypatch):
    monkeypatch.setattr("kibble.llm.source_divergence.SLICE", 20)
    rows = [("en", "a", "Ba, (ba)\tBA7ba"), ("en", "a", "é\u00a0É ba-"), ("en", "b", "..."), ("en", "b", ""), ("en", "b", "[ba]")]
    got = source_words(spark.createDataFrame(rows, "lang string, source string, text string").coalesce(1))
    assert sorted(map(tuple, got.collect())) == [("en", "a", "ba", 5, 2), ("en", "a", "é\u00a0É", 1, 1), ("en", "b", "ba", 1, 1)]
