"""Toxicity, line removal, near-duplicates, benchmark leaks and packing against brute force.  All texts are made up."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kibble.llm import toxicity
from kibble.llm.components import components
from kibble.llm.decontamination import drop_leaks, find_leaks
from kibble.llm.fingerprints import text_fingerprint
from kibble.llm.line_dedup import remove_shared_lines
from kibble.llm.near_duplicates import anchors, drop_near_duplicates, near_duplicate_groups, near_links
from kibble.llm.packing import Packer, Piece, pack_documents
from kibble.llm.queries import tokenizer
from kibble.llm.tables import spread_join
from kibble.llm.text_groups import fingerprints, near_text_groups
from kibble.llm.tokens import word_encoder

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ne") for b in ("ra", "su", "ti", "vo") for c in ("n", "s", "l", "r", "m")]
COLUMNS = "doc_id long, text string, source string, row string, hash int, id int, doc int"


def words(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def table(spark, rows):
    """Documents with columns whose names the operators might use themselves."""
    return spark.createDataFrame([(*r, "kept", 1, None, 3) for r in rows], COLUMNS)


def test_toxicity_learns_pairs_of_terms(spark):
    """A group's name and an insult are harmless alone here; only together they count as toxic."""
    rng = random.Random(1)
    rows = []
    for i in range(800):
        group, insult = rng.random() < 0.5, rng.random() < 0.5
        text = " ".join(rng.choices(WORDS[:30], k=8) + ["gruppo"] * group + ["insulto"] * insult)
        rows.append((text, int(group and insult)))
    labelled = spark.createDataFrame(rows[:600], "text string, toxic int")
    model = toxicity.fit(labelled)
    held = spark.createDataFrame(rows[600:], "text string, toxic int").withColumn("score", toxicity.toxicity(F.col("text"), model))
    right = [(r.score >= 0.5) == bool(r.toxic) for r in held.collect()]
    assert sum(right) / len(right) > 0.95


def test_labelled_sample_is_bounded_and_keeps_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)] + [(None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 60, 2)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    every = toxicity.labelled_sample(docs, labels).collect()
    assert sorted((r.doc_id, r.text, r.toxic) for r in every) == [(i, f"text {i}", 0) for i in range(0, 40, 2)]
    few = toxicity.labelled_sample(docs, labels, max_rows=7).collect()
    assert len(few) == 7 and set(few) <= set(every)
    assert toxicity.labelled_sample(docs, labels.limit(0)).count() == 0


def test_toxicity_of_odd_texts(spark):
    model = toxicity.fit(spark.createDataFrame([("schlimm", 1), ("gut", 0), (None, 0), ("x", None)] * 5, "text string, toxic int"))
    docs = table(spark, [(1, None, "a"), (2, "", "a"), (3, "schlimm", None), (None, "gut " * 600_000, "a")])
    assert {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()} == {1, 2, None}
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.drop_toxic(docs.limit(0), model).count() == 0
    empty = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.drop_toxic(docs, empty).count() == 4


def test_terms_do_not_depend_on_neighbours():
    import pyarrow as pa

    texts = ["Alpha, beta!", None, "", "alpha", "x " * 700_000 + "alpha beta"]
    rows, terms = toxicity.hashed_terms(pa.array(texts))
    of = [set(terms[rows == i].tolist()) for i in range(len(texts))]
    assert of[3] < of[0] < of[4] and not of[1] and not of[2]


def test_shared_lines_against_exact_counts(spark):
    rng = random.Random(2)
    pool = [words(rng, 5) for _ in range(40)]
    rows = []
    for i in range(300):
        own = [words(rng, 12) for _ in range(6)]
        rows.append((i, "\n".join(own + rng.sample(pool[: 1 + i % 40], k=1 + (i % 40 > 3))), f"site{rng.randrange(12)}" if i % 3 else "hot"))
    rows += [(900, None, "a"), (901, "", "b"), (None, "\n\n", None), (5, rows[5][1], rows[5][2])]
    sites = {}
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if line.strip():
                sites.setdefault(line.strip().lower(), set()).add(site)
    for least in (3, 5, 9):
        expected = []
        for i, text, _ in rows:
            lines = (text or "").split("\n")
            goes = [bool(x.strip()) and len(sites[x.strip().lower()] - {None}) >= least for x in lines]
            small = sum(len(x) for x, g in zip(lines, goes) if g) <= 0.5 * sum(map(len, lines))
            expected.append((i, text if text is None or not small else "\n".join(x for x, g in zip(lines, goes) if not g)))
        got = remove_shared_lines(table(spark, rows), min_sites=least)
        assert got.columns == table(spark, rows).columns
        assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(expected, key=str)


def test_copies_keep_their_lines(spark):
    text = "one line of text\nanother line of text"
    docs = table(spark, [(i, text, f"s{i}") for i in range(20)])
    assert {r.text for r in remove_shared_lines(docs).collect()} == {text}
    assert remove_shared_lines(docs.limit(0)).count() == 0


def test_boilerplate_goes_however_large_its_part(spark):
    rng = random.Random(12)
    notice, copied = words(rng, 60), [words(rng, 30) for _ in range(8)]
    rows = [(i, f"{notice}\n{words(rng, 6)}", f"s{i}") for i in range(10)]
    rows += [(20 + i, "\n".join([*copied, words(rng, 1)][: 8 + i % 2]), f"s{i}") for i in range(10)] + [(40, notice + "\n", "s1")]
    got = {r.doc_id: r.text for r in remove_shared_lines(table(spark, rows)).collect()}
    assert got == {i: text.split("\n")[1] if i < 10 else text for i, text, _ in rows}


@pytest.mark.parametrize("notice, own", [(100, 6), (300, 6), (1000, 30)])
def test_texts_below_a_long_notice_are_no_copies(spark, notice, own):
    """Near-duplicates by fingerprint, as one long notice outweighs what 40 sites wrote below it."""
    rng = random.Random(notice)
    note = words(rng, notice)
    rows = [(i, f"{note}\n{words(rng, own)}", f"s{i}") for i in range(40)]
    got = {r.doc_id: r.text for r in remove_shared_lines(table(spark, rows)).collect()}
    assert got == {i: text.split("\n")[1] for i, text, _ in rows}


def test_copies_with_a_changed_word_keep_their_lines(spark):
    rng = random.Random(14)
    copied, below = "\n".join(words(rng, 2000) for _ in range(3)), rng.choices(WORDS, k=60)
    rows = [(i, copied + "\n" + " ".join(below[:i] + ["changed"] + below[i + 1 :]), f"s{i}") for i in range(20)]
    assert {r.doc_id: r.text for r in remove_shared_lines(table(spark, rows)).collect()} == {i: text for i, text, _ in rows}


def test_text_groups_equal_near_duplicate_groups(spark):
    rng = random.Random(13)
    rows = [(0, "", "s"), (1, "ein", "s"), (2, " zwei\tworte ", "s"), (3, "nun drei Worte", "s"), (4, None, "s")]
    for _ in range(30):
        base = rng.choices(WORDS, k=200)
        for _ in range(rng.choice((1, 2, 6))):
            base[rng.randrange(200)] = rng.choice(WORDS).upper()
            rows.append((len(rows), " ".join(base), "s"))
    docs = table(spark, rows)
    prints = {r.text_hash: r.fingerprint for r in fingerprints(docs, "doc_id", "text", 3).collect()}
    near = near_duplicate_groups(docs).where("fingerprint <> 0").collect()
    assert prints == {r.text_hash: r.fingerprint for r in near}
    root = {r.text_hash: r.root for r in near_text_groups(docs, "doc_id", "text").collect()}
    assert root and {(r.text_hash, root.get(r.text_hash, r.fingerprint)) for r in near} == {(r.text_hash, r.root) for r in near}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    from xxhash import xxh64_intdigest

    rng = random.Random(3)
    for n in (0, 1, 2, 3, 4, 50, 9000):
        text = words(rng, n).upper() + "\x0b É\xa0x"[: 9 * (n > 50)]
        parts = text.encode().lower().split()
        grams = [b" ".join(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
        hashes = [xxh64_intdigest(g, 42) for g in grams]
        expected = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
        assert text_fingerprint(text.encode(), 3) == expected


def test_neighbours_visit_each_others_home():
    rng = np.random.default_rng(4)
    prints = rng.integers(-(2**63), 2**63, 300)
    which, home = anchors(prints, 0)
    assert sorted(which) == list(range(300))
    home = dict(zip(which.tolist(), home.tolist()))
    for bits in ((), (5,), (3, 4), (10, 40), (45, 46), (22, 23), (62, 63)):
        near = prints.copy()
        for b in bits:
            near ^= np.int64(1) << np.int64(b) if b < 63 else np.int64(-(2**63))
        which, visited = anchors(near, 2)
        pairs = set(zip(which.tolist(), visited.tolist()))
        assert len(pairs) == len(which) and all((i, home[i]) in pairs for i in range(300))


def brute_groups(prints):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


def test_visited_anchors_are_not_broadcast(spark):
    """A fingerprint visits many anchors, so even a small table of them can fill the driver's memory."""
    few = spark.createDataFrame([(1,), (3,), (1 << 40,)], "fingerprint long")
    links = near_links(few)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, links.distinct().collect())) == [(1, 3), (1, 1 << 40)]


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        base = rng.choices(WORDS, k=150)
        for _ in range(rng.choice((1, 1, 3, 8))):
            copy = list(base)
            for _ in range(rng.choice((0, 0, 1, 2))):
                copy[rng.randrange(150)] = rng.choice(WORDS)
            rows.append((len(rows) * 7 % 10007, " ".join(copy), "s"))
    rows += [(50_000, None, "s"), (50_001, "", "s"), (50_002, " \n", "s"), rows[0], (None, "only one", "s")]
    rng.shuffle(rows)
    groups = brute_groups([text_fingerprint((t or "").encode(), 3) for _, t, _ in rows])
    members = {}
    for (i, _, _), g in zip(rows, groups):
        members.setdefault(g, []).append(i)
    expected = sorted(((i, min((x for x in members[g] if x is not None), default=None)) for (i, _, _), g in zip(rows, groups)), key=str)
    docs = table(spark, rows)
    got = near_duplicate_groups(docs)
    assert sorted(((r.doc_id, r.component_id) for r in got.collect()), key=str) == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted({c for _, c in expected}, key=str)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_documents_that_share_an_id_are_told_apart(spark):
    rng = random.Random(6)
    docs = table(spark, [(1, words(rng, 50), "s"), (1, words(rng, 50), "s")])
    assert drop_near_duplicates(docs).count() == 2


def test_copies_of_facts_are_not_broadcast(spark):
    rows, facts = spark.range(20).selectExpr("id % 3 AS key", "id"), spark.range(2).selectExpr("id AS key", "id + 5 AS fact")
    joined = spread_join(rows, facts, ["key"])
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.id, r.fact) for r in joined.collect()) == [(i, i % 3 + 5) for i in range(20) if i % 3 < 2]


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components(spark, shape):
    rng = random.Random(7)
    links = {"chain": [(i, i + 1) for i in range(200)], "star": [(999, i) for i in range(300)], "random": [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]}[shape]
    links += [(5000, 5001), (5001, 5000), (5000, 5001)]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    linked = {x for a, b in links if a != b for x in (a, b)}
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == sorted((x, root[x]) for x in linked)


def test_leaks_against_all_windows(spark):
    rng = random.Random(8)
    items = [(i, words(rng, rng.randint(8, 40))) for i in range(30)] + [(100, None), (101, ""), (102, "kurz gesagt")]
    rows = []
    for i in range(120):
        text = words(rng, 150).split()
        if i % 3 == 0:
            item = items[i % 30][1].split()
            for _ in range(i // 3 % 4):
                item[rng.randrange(len(item))] = "neu"
            text[40:40] = item
        rows.append((i, " ".join(text).capitalize(), "s"))
    rows += [(200, None, "s"), (201, "", "s"), (None, "Kurz gesagt!", "s"), (203, "x " * 900_000 + items[0][1], "s")]

    def alike(a, b):
        from collections import Counter

        return (a & b).total() / (a | b).total() if (a := Counter(a)) and (b := Counter(b)) else 0

    def grams(w):
        return [tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))]

    expected = set()
    for i, text, _ in rows[:-1]:
        w = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        for item, said in items:
            own = (said or "").split()
            if own and any(alike(grams(w[s : s + len(own)]), grams(own)) >= 0.8 for s in range(len(w) - len(own) + 1)):
                expected.add((i, item))
    docs, bench = table(spark, rows), spark.createDataFrame(items, "item_id int, text string")
    got = find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected | {(203, 0)} and len(got) == len(expected) + 1
    assert next(r.first_word for r in got if r.doc_id == 203) == 900_000
    leaking = {i for i, _ in expected} | {203}
    assert {r.doc_id for r in drop_leaks(docs, bench).collect()} == {i for i, *_ in rows} - leaking
    assert drop_leaks(docs, bench.limit(0)).count() == len(rows) and find_leaks(docs.limit(0), bench).count() == 0


def test_documents_shorter_than_the_item_leak_it(spark):
    rng = random.Random(14)
    item = rng.sample(WORDS, 40)
    cuts = {1: item[:-2], 2: item[2:], 3: item[1:-1], 4: item[:20], 5: item[:3], 6: item}
    docs = table(spark, [(i, " ".join(w), "s") for i, w in cuts.items()])
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")
    got = {r.doc_id: (r.item_id, r.similarity, r.first_word) for r in find_leaks(docs, bench).collect()}
    assert got == {1: (7, 34 / 36, 0), 2: (7, 34 / 36, 0), 3: (7, 34 / 36, 0), 6: (7, 1.0, 0)}
    assert {r.doc_id for r in drop_leaks(docs, bench).collect()} == {4, 5}


def test_encoder_equals_the_tokenizer(spark):
    import pyarrow as pa

    rng = random.Random(9)
    texts = [words(rng, 40), None, "", "It's WE'LL 12,5 x.y... a.́ éte İs ab　c\x85d 3.14., 'tis Σ. <|endoftext|> qK", "Wort. " * 300_000]
    encoder = word_encoder(tokenizer())
    plain = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert list(encoder.encode(pa.array(texts))) == plain


def test_packer_leaves_no_room_and_cuts_little():
    rng = random.Random(10)
    packer = Packer(256)
    sizes = [rng.choice((1, 30, 100, 200, 256, 700, rng.randint(1, 255))) for _ in range(3000)]
    for i, n in enumerate(sizes):
        packer.add(Piece(i, 0, np.arange(n, dtype="<u4").tobytes(), n))
    packer.finish()
    fills = [sum(map(len, w)) for w in packer.done]
    assert all(n & n - 1 == 0 for n in fills) and sum(n < 256 for n in fills) <= 8
    pieces = sorted((p for w in packer.done for p in w), key=lambda p: (p.row, p.start))
    back = {}
    for p in pieces:
        assert p.start * 4 == len(back.get(p.row, b""))
        back[p.row] = back.get(p.row, b"") + p.ids
    assert back == {i: np.arange(n, dtype="<u4").tobytes() for i, n in enumerate(sizes)}
    whole = sum(p.start == 0 and len(p) == p.total for p in pieces)
    assert whole > 0.85 * sum(n <= 256 for n in sizes)


def test_packed_documents_can_be_put_together(spark):
    import pyarrow as pa

    rng = random.Random(11)
    rows = [(i, words(rng, rng.choice((1, 20, 900, 3000))), "s") for i in range(80)] + [(100, None, "s"), (None, "", "s")]
    pieces = pack_documents(table(spark, rows).repartition(3), tokenizer(), size=1024).collect()
    texts = word_encoder(tokenizer()).encode(pa.array([t for _, t, _ in rows]))
    expected = {i: ids + b"\2\0\0\0" for (i, _, _), ids in zip(rows, texts)}
    for i, ids in expected.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == ids and {p.doc_tokens * 4 for p in own} == {len(ids)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0) and zlib.crc32(p.ids) and len(p.ids) == 4 * p.length
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 1024 and n & n - 1 == 0 for n in sequences.values())
    assert pack_documents(table(spark, rows).limit(0), tokenizer()).count() == 0
