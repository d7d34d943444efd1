"""Exact, near and line duplicates against brute force over small rows."""

import hashlib
import random
import re
from functools import partial

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meteoframe.llm import exact_dedup, line_dedup, simhash
from meteoframe.llm.components import connected

# Extra columns whose names the operators use inside, made up for the tests.
SCHEMA = "doc_id long, text string, keep_id string, count int"


def table(spark, texts):
    return spark.createDataFrame([(i, text, "x", None) for i, text in texts], SCHEMA).repartition(3)


TEXTS = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (1, None), (2, ""), (4, " "), (7, "é" * 5000), (8, "é" * 5000),
         (6, "a b"), (10, "c d"), (11, "c d")]


@pytest.mark.parametrize("hashed", [exact_dedup.content_hash, lambda text: F.substring(F.md5(text), 1, 0)])
def test_exact_duplicates(spark, hashed):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in TEXTS}
    groups = {}
    for i, text in plain.items():
        groups.setdefault(text, []).append(i)
    rows = exact_dedup.exact_duplicates(table(spark, TEXTS), hashed=hashed).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = groups[plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(own), len(own), r.doc_id == min(own))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()


def test_dropping_exact_duplicates_keeps_all_columns(spark):
    docs = table(spark, TEXTS)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 7, 9, 10, 11]


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_near_duplicates(spark):
    draw = random.Random(4)
    words = [draw.choice("the of and stone river cloud Path LIGHT nine ten é".split()) for _ in range(400)]
    texts = [(1000, None), (1001, " \n"), (1002, "One"), (1003, "one"), (1004, "one TWO")]
    for i in range(60):
        copy = words[:]
        for _ in range(draw.randrange(4)):
            copy[draw.randrange(400)] = f"new{i}"
        texts.append((i, " ".join(copy if i % 3 else draw.sample(words, 60))))
    prints = {i: plain_fingerprint(text) for i, text in texts}
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = simhash.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert len(set(expected.values())) < len(texts)
    kept = simhash.drop_near_duplicates(table(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_no_close_fingerprints_are_missed(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 40)
    draw = random.Random(5)
    codes = {draw.getrandbits(64) for _ in range(1500)}
    for code in list(codes)[:300]:
        for bit in draw.sample(range(64), draw.randrange(1, 5)):
            code ^= 1 << bit
        codes.add(code)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    links = simhash.close_links(spark.createDataFrame([(c,) for c in signed], "code long").repartition(3))
    found = {r.node: r.root for r in connected(links).collect()}
    nodes = {n for pair in pairs for n in pair}
    close = set(pairs)
    expected = components(sorted(nodes), lambda a, b: (a, b) in close)
    assert {n: found.get(n, n) for n in nodes} == expected and set(found) <= nodes


def test_components_of_a_long_chain(spark):
    chain = list(range(200))
    random.Random(6).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (500, 501), (501, 500), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected(links).collect()} == {**{n: 0 for n in range(1, 200)}, 501: 500}


def test_line_dedup(spark):
    shared = "this line stands in very many documents"
    block = ["first of two lines", "second of two lines"]
    texts = [(1, "\n".join(["alone here", *block, "end"])), (2, "\n".join(["own words", "", *block, "more"])),
             (3, "\n".join([block[1], "between them", block[0]])), (4, "short\nline"), (5, "short\nother"),
             (6, None), (7, ""), (8, "same words again and again\n" * 3), (9, "same words again and again\n" * 5),
             *[(i, f"{shared}\nonly in {i}") for i in range(20, 40)], (50, "alone here\nend"), (51, f"x\n  {shared} \ny")]
    rows = {r.doc_id: r for r in line_dedup.drop_shared_lines(table(spark, texts)).collect()}
    before = dict(texts)
    assert len(rows) == len(texts)
    assert (rows[2].text, rows[2].deleted, rows[2].repeats) == ("own words\n\nmore", [2, 3], [1])
    assert rows[3].text.count("\n") == 2 - len(rows[3].deleted) and "between them" in rows[3].text
    assert rows[9].text == "same words again and again\n" * 2
    assert all(rows[i].text == f"only in {i}" and rows[i].repeats == [20] for i in range(21, 40))
    assert rows[51].text == "x\ny"
    for untouched in (1, 4, 5, 6, 7, 8, 20, 50):
        assert (rows[untouched].text, rows[untouched].deleted) == (before[untouched], [])


def test_every_block_of_an_earlier_document_is_deleted(spark):
    """Blocks whose lines first stood in different documents, or in another order, too."""
    draw = random.Random(7)
    lines = [" ".join([f"w{i}"] * draw.choice([1, 1, 2, 3, 6])) for i in range(14)]
    texts = [(i, draw.sample(lines, draw.randrange(1, 9))) for i in range(60)]
    texts += [(100 + i, text) for i, text in texts[::4]] + [(200 + i, text[::-1] + texts[i - 1][1][:3]) for i, text in texts[1::9]]
    texts = [(i, list(dict.fromkeys(text))) for i, text in texts]
    rows = {r.doc_id: r for r in line_dedup.drop_shared_lines(table(spark, [(i, "\n".join(t)) for i, t in texts])).collect()}
    blocks, whole = set(), set()
    for i, text in texts:
        runs = [(a, b) for b in range(len(text) + 1) for a in range(b) if len(" ".join(text[a:b]).split()) >= 5]
        expected = {n for a, b in runs if tuple(text[a:b]) in blocks for n in range(a, b)}
        expected |= set(range(len(text))) if tuple(text) in whole else set()
        assert rows[i].deleted == sorted(expected)
        assert rows[i].text == "\n".join(line for n, line in enumerate(text) if n not in expected)
        blocks |= {tuple(text[a:b]) for a, b in runs}
        whole.add(tuple(text))


def test_shared_passages_are_aligned(spark):
    """Each passage is found whole, with its place in the earlier text, and a moved one is known as such."""
    lines = [f"line {n} of the first of these texts" for n in range(9)]
    texts = [(1, "\n".join(["", *lines])), (2, "\n".join([lines[7], lines[8], "between", *lines[:3], "", lines[3], "new", lines[5]]))]
    rows = {r.doc_id: r for r in line_dedup.drop_shared_lines(table(spark, texts)).collect()}
    assert rows[2].text == "between\n\nnew"
    assert [tuple(p) for p in rows[2].passages] == [(1, 1, [3, 4, 5, 7], False), (1, 6, [9], False), (1, 8, [0, 1], True)]
    assert rows[1].passages == []


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates, simhash.near_duplicates, simhash.drop_near_duplicates,
    line_dedup.drop_shared_lines, partial(exact_dedup.exact_duplicates, hashed=F.md5)])
def test_no_documents(spark, operator):
    assert operator(table(spark, TEXTS).limit(0)).count() == 0
