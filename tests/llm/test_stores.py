"""Token files, web archives, vector search, personal data and preferences.  All texts and numbers are made up."""

import base64
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kibble.llm.personal_data import KINDS, find_personal_data, mentions, span_list, trusted_patterns
from kibble.llm.preferences import preference_examples, with_whole_prompts
from kibble.llm.queries import tokenizer
from kibble.llm.token_store import open_tokens, read_tokens, train_dictionary, with_starts, write_tokens
from kibble.llm.tokens import word_encoder
from kibble.llm.vector_search import top_products
from kibble.llm.warc import read_archive, write_archive


def test_tokens_come_back_in_order(spark):
    rng = random.Random(1)
    texts = {i: " ".join(rng.choices(("wort", "satz", "text", "Zahl 12"), k=rng.choice((1, 50, 4000)))) for i in rng.sample(range(10_000), 70)}
    rows = [*texts.items(), (10_001, None), (10_002, ""), (None, "ohne Nummer")]
    store = write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), tokenizer())
    got = {r.doc_id: (r.before, r.ids) for r in read_tokens(with_starts(store)).collect()}
    rows.sort(key=lambda r: -1 if r[0] is None else r[0])
    at = 0
    for (i, _), ids in zip(rows, word_encoder(tokenizer()).encode(pa.array([t for _, t in rows]))):
        assert got.pop(i) == (at, ids + b"\2\0\0\0")
        at += len(ids) // 4 + 1
    assert not got
    one = read_tokens(store, store.index.where("doc_id = 10001")).collect()
    assert [r.ids for r in one] == [b"\2\0\0\0"]
    again = open_tokens(spark.newSession(), store.folder)
    assert sorted(r.ids for r in read_tokens(again).collect()) == sorted(r.ids for r in read_tokens(store).collect())


def test_dictionary_sample_is_bounded(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "concat('satz ', id % 50, ' und wort ', id) as text")
    assert 0 < len(train_dictionary(docs, tokenizer(), 2, 300, 4096)) <= 4096


def test_tokens_of_no_documents(spark):
    store = write_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer())
    assert read_tokens(store).count() == 0


def test_archive_round_trip(spark):
    pages = [(i, f"http://example.org/{i}?q=é x", f"<p>{i % 7}</p>\r\n\r\n" * (i % 5)) for i in range(60)]
    pages += [(100, None, None), (None, "http://example.org/x", "<b>only</b>"), (101, "http://example.org/\r\nX: y", "z" * 3_000_000)]
    index = write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3))
    got = {r.page_id: r for r in read_archive(index).collect()}
    last = {}
    for i, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if i is None else i)
    assert len(got) == len(pages)
    for i, url, html in pages:
        r, data = got[i], (html or "").encode()
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        first = i is None or last[html or ""] == i
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", last[html or ""]))
        assert r.payload == (data if first else None)
    some = read_archive(index.where("page_id % 9 = 0")).collect()
    assert {r.page_id for r in some} == {i for i, *_ in pages if i is not None and i % 9 == 0}
    assert write_archive(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_small_payloads_are_not_revisited_below_the_limit(spark):
    pages = spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], "page_id long, url string, html string")
    assert {r.record_type for r in write_archive(pages, min_revisit_bytes=2).collect()} == {"response"}


def test_search_against_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (900, 6)) * rng.choice((1, 1, 5), (900, 1))
    vectors[:300] = vectors[0]
    vectors[300:310] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [1, None, 3, 4, 5, 6]), (None, [1] * 6), (2002, [3, 4])]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<int>")
    got = {}
    for r in top_products(df, df.where("vec_id % 20 = 0"), 20).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    scores = vectors @ vectors.T
    for q in range(0, 900, 20):
        order = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[q, i], i))[:20]
        assert sorted(got.pop(q)) == [(n + 1, i, scores[q, i]) for n, i in enumerate(order)]
    assert not got
    few = spark.createDataFrame(rows[:5], "vec_id long, vector array<int>")
    assert top_products(few, few.where("vec_id = 0"), 20).count() == 4 and top_products(few.limit(0), few.limit(0), 20).count() == 0


@pytest.mark.parametrize("size", [10**4, 10**8, 10**9, 10**18])
def test_search_is_exact_for_large_values(spark, size, monkeypatch):
    monkeypatch.setattr("kibble.llm.vector_search.QUERY_BLOCK", 7)
    monkeypatch.setattr("kibble.llm.vector_search.SPLIT", 60)
    rng = random.Random(size)
    vectors = [[rng.randint(-size, size) for _ in range(5)] for _ in range(200)]
    vectors[50:60] = [[v + rng.choice((0, 1)) for v in vectors[50]] for _ in range(10)]
    df = spark.createDataFrame([*enumerate(vectors)], "vec_id long, vector array<long>")
    got = {}
    for r in top_products(df, df.where("vec_id % 10 = 0"), 9).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for q in range(0, 200, 10):
        score = lambda i: max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(vectors[q], vectors[i]))))
        order = sorted((i for i in range(200) if i != q), key=lambda i: (-score(i), i))[:9]
        assert sorted(got.pop(q)) == [(n + 1, i, score(i)) for n, i in enumerate(order)]
    assert not got


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for place, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), place, m.end()))
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_personal_data_by_form_equals_plain_search(spark):
    rng = random.Random(3)
    bits = ["a.b@c.de", "x@y", "@", ".", "+", "-", " ", "1.2.3.4", "300.1.1.1", "010.1.2.3.4.5.6.7", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-5678", "+1", "é\U0001f600", "word", "7", "_", "%", "c.d+e@f.gh", "\n"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 14))) for _ in range(1500)] + [""]
    long = {5000: ("a" * 200_000, ""), 5001: ("1 " * 60_000, ""), 5002: ("+1 " * 20_000, ""), 5003: ("1." * 60_000, ",".join(f"ip:{i}:{i + 7}" for i in range(0, 120_000, 8)))}
    df = spark.createDataFrame([*enumerate(texts), *((i, t) for i, (t, _) in long.items()), (9999, None), (None, "1.1.1.1")], "doc_id long, text string")
    got = {r.doc_id: r.f for r in find_personal_data(df).select("doc_id", span_list(F.col("formed")).alias("f")).collect()}
    assert got == {**{i: plain_spans(t) for i, t in enumerate(texts)}, **{i: e for i, (_, e) in long.items()}, 9999: "", None: "ip:0:7"}


def test_words_that_introduce_numbers_reveal_others(spark):
    rows = [(i, f"der text {i} hat telefon: +49 30 55{i:06d} und mehr") for i in range(30)]
    rows += [(100, "hier steht telefon: (030-555123), sonst nichts"), (101, "der text 123456 ist harmlos"), (102, "telefon: nein")]
    got = {r.doc_id: r.s for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", span_list(F.col("spans")).alias("s")).collect()}
    text = rows[30][1]
    assert got[100] == f"phone:{text.index('030')}:{text.index(')')}" and got[101] == got[102] == ""
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_patterns(edges, total, min_trust=0.6, min_values=5, turns=3):
    """Trusted patterns from (pattern, value, seed kind or None) of each occurrence, in plain Python."""
    seeds = {value: kind for _, value, kind in edges if kind is not None}
    sure, trusted = {value: (1.0, kind) for value, kind in seeds.items()}, {}
    for _ in range(turns):
        trusted = {}
        for pattern in {p for p, *_ in edges}:
            values = [v for p, v, _ in edges if p == pattern and v in sure]
            trust = sum(sure[v][0] for v in values) / total[pattern]
            if len(set(values)) >= min_values and trust >= min_trust:
                kinds = [sure[v][1] for v in set(values)]
                trusted[pattern] = trust, max(set(kinds), key=lambda k: (kinds.count(k), -k))
        sure = {value: (1.0, kind) for value, kind in seeds.items()}
        for p, v, _ in edges:
            if p in trusted and v not in seeds:
                sure[v] = max(sure.get(v, (0, 0)), trusted[p])
    return {p: kind for p, (_, kind) in trusted.items()}


def test_patterns_equal_plain_scoring(spark):
    rng = random.Random(5)
    words = [f"w{i}:" for i in range(12)]
    numbers = [f"+4930{i:07d}" for i in range(20)] + [f"0305{i:05d}" for i in range(60)]
    edges = []
    for i, word in enumerate(words):
        some = rng.sample(numbers[i * 4 : i * 4 + 16], 14)
        edges += [(word, v, 3 if v[0] == "+" else None) for v in rng.choices(some, k=30)]
    others = {word: rng.choice((0, 2, 25)) for word in words}
    lines = [f"{word} {value} x" for word, value, _ in edges] + [f"{word} nichts" for word, n in others.items() for _ in range(n)]
    docs = spark.createDataFrame([*enumerate(lines)], "doc long, text string").withColumn("text_hash", F.lit(0))
    got = {r.pattern: r.as_kind for r in trusted_patterns(mentions(docs), docs, 0.4, 5, 3).collect()}
    assert got == plain_patterns(edges, {word: 30 + others[word] for word in words}, 0.4)
    assert 3 < len(got) < 12 and any(all(k is None for p, _, k in edges if p == word) for word in got)


def test_revealed_numbers_reveal_further_words(spark):
    """All numbers are made up for the test."""
    rows = [(i, f"phone: +49 30 55{i:06d} end") for i in range(60)] + [(100 + i, f"phone: 030555{i:04d} end") for i in range(20)]
    rows += [(200 + i, f"rufnr: 030555{i:04d} end") for i in range(20)] + [(300, "rufnr: 0405551234 end"), (301, "nummer 0405551234 end")]
    got = {r.doc_id: r.s for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", span_list(F.col("spans")).alias("s")).collect()}
    assert got[100] == got[200] == got[300] == "phone:7:17" and got[301] == ""


def test_words_reveal_numbers_with_spaces(spark):
    """All numbers are made up for the test."""
    rows = [(i, f"text {i} phone: +1 826 55{i:05d} end") for i in range(30)] + [(50 + i, f"card: {n} end") for i, n in enumerate(["4111 1111 1111 1111", "4012 8888 8888 1881", "5555 5555 5555 4444", "5105 1051 0510 5100", "4222 2222 2222 2220"])]
    numbers = {100: ("phone", "826 555 4081"), 101: ("phone", "(826) 555-4081"), 102: ("phone", "826.555 4081"), 103: ("card", "4111 1111 1111 1112"), 104: ("phone", "(826)555-4081")}
    rows += [(i, f"my {kind}: {n}, or 12 34 56") for i, (kind, n) in numbers.items()] + [(200, "phone: 1 2 3x"), (201, "1 " * 60_000 + "x"), (202, "1 2 3 4" + "(" * 60_000 + "x")]
    got = {r.doc_id: r.s for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", span_list(F.col("spans")).alias("s")).collect()}
    assert {i: got[i] for i in numbers} == {i: f"{k}:{5 + len(k)}:{5 + len(k) + len(n)}" for i, (k, n) in numbers.items()}
    assert got[200] == got[201] == got[202] == ""


TURNS = "conv_id long, turn long, role string, text string"


def test_preferences_share_the_prompt(spark):
    start = [(1, 0, "user", "Frage"), (1, 1, "assistant", "Antwort"), (1, 2, "user", None)]
    good = [*start, start[0], (1, 3, "assistant", "gut"), (2, 0, "user", "gleich"), (3, 0, None, "nur hier"), (None, 0, "user", "x")]
    bad = [*start, (1, 3, "assistant", "schlecht"), (1, 4, "user", "hm"), (2, 0, "user", "gleich"), (None, 0, "user", "y")]
    got = {r.conv_id: r for r in preference_examples(spark.createDataFrame(good, TURNS), spark.createDataFrame(bad, TURNS)).collect()}
    r = got[1]
    assert r.prompt == "<|user|>\nFrage<|end|>\n<|assistant|>\nAntwort<|end|>\n<|user|>\n<|end|>\n"
    assert [r.chosen[a:b] for a, b in r.chosen_spans] == ["gut<|end|>"] and [r.rejected[a:b] for a, b in r.rejected_spans] == ["schlecht<|end|>"]
    assert r.rejected.endswith("<|user|>\nhm<|end|>\n")
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == ("<|user|>\ngleich<|end|>\n", "", "")
    assert (got[3].prompt, got[3].chosen, got[3].rejected) == ("", "<|user|>\nnur hier<|end|>\n", "")
    assert got[None].chosen != got[None].rejected and len(got) == 4


def test_long_conversations_continue_in_parts(spark):
    turns = [(1, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(300)]
    df = spark.createDataFrame(turns, TURNS)
    rows = preference_examples(df, df.where("turn < 299")).orderBy("part").collect()
    assert [r.part for r in rows] == [0, 1, 2] and "".join(r.prompt + r.chosen for r in rows).count("<|end|>") == 300
    assert rows[2].chosen == "<|assistant|>\nt299<|end|>\n" and rows[2].rejected == ""
    same = with_whole_prompts(preference_examples(df, df)).collect()
    assert [(r.part, r.prompt.count("<|end|>"), r.chosen, r.rejected) for r in same] == [(0, 300, "", "")]
    assert preference_examples(df.limit(0), df.limit(0)).count() == 0


def test_late_completions_get_the_whole_prompt(spark):
    turns = [(c, i, "user", f"t{i}") for c in (1, None) for i in range(300)] + [(2, 0, "user", "nur hier")]
    df = spark.createDataFrame(turns, TURNS)
    rows = with_whole_prompts(preference_examples(df, df.where("turn < 299 and (conv_id = 1 or conv_id is null)"))).collect()
    prompt = "".join(f"<|user|>\nt{i}<|end|>\n" for i in range(299))
    last = "<|user|>\nt299<|end|>\n"
    assert {(r.conv_id, r.part, r.prompt, r.chosen) for r in rows} == {(1, 2, prompt, last), (None, 2, prompt, last), (2, 0, "", "<|user|>\nnur hier<|end|>\n")}
