"""Phrases against a plain count of every phrase."""

import random
import re
from collections import Counter

from meteoframe.llm import phrases

SCHEMA = "text string, lang string, count int, words string"


def plain_collocations(rows, wanted, least):
    counts, totals = {}, Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        ranked = []
        for phrase, a in f.items():
            around = [b for longer, b in f.items() if len(phrase) == 2 < len(longer) and phrase in (longer[:2], longer[1:])]
            if len(phrase) > 1 and a >= least and not any(b >= least and 100 * b >= 50 * a for b in around):
                score, _, l, r = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                     for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        rows += [(lang, n, phrase.decode(), -a, l, r, totals[lang], -score)
                 for n, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:wanted], 1)]
    return sorted(rows)


def test_collocations(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 700)
    draw = random.Random(2)
    words = "a b c D dd é ß\x01 x1 İx 漢字 (e) f' -".split(" ")
    weights = [2 ** -(n / 2) for n in range(len(words))]
    rows = [(None, "en"), ("", None), ("a", "xx"), (" .\t", "en"), ("x1 " * 3000, "fr"), ("only three words " * 4, "sv")]
    for _ in range(300):
        text = "".join(word + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for word in draw.choices(words, weights, k=60))
        rows += [(text, draw.choice(["en", "en", "fr", None]))] * draw.choice([1, 1, 3])
    docs = spark.createDataFrame([(text, lang, 1, "w") for text, lang in rows], SCHEMA).repartition(5)
    for wanted, least in ((2000, 10), (25, 3)):
        found = phrases.collocations(docs, wanted, least)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(tuple(row) for row in found.collect()) == plain_collocations(rows, wanted, least)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_trie_counts_every_beginning():
    draw = random.Random(8)
    words = [b"w%d" % n for n in range(60)]
    wanted = {tuple(draw.choices(words, k=draw.randrange(1, 4))) for _ in range(900)}
    trie = phrases.Trie(wanted)
    text = draw.choices([*words, b".", b"new"], k=20_000)
    counts = trie.count(trie.coded(text))
    beginnings = {phrase[:n] for phrase in wanted for n in range(1, len(phrase) + 1)}
    plain = Counter(tuple(text[i:i + n]) for n in (1, 2, 3) for i in range(len(text) - n + 1))
    assert {trie.phrases[s]: int(c) for s, c in enumerate(counts) if c} == {p: plain[p] for p in beginnings if plain[p]}
