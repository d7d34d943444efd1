"""Language, quality and n-gram models: held-out accuracy and hand-made sums."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meteoframe.llm import language_id, ngram_scores, quality_rules, queries


def test_held_out_languages(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "lang")
    rows = queries.document_languages(spark, tables).join(docs, "doc_id").where("held_out and lang_pred != 'und'").collect()
    assert len(rows) > 150 and sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_undetermined_languages(spark):
    rows = [(1, "hello there you", "en"), (2, "bonjour à tous", "fr"), (3, "hallo", None), (4, None, "en"), (5, "12 + 3 ½", "fr")]
    docs = spark.createDataFrame(rows * 5, "id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.fit(docs), id_col="id").collect()}
    assert found.pop(3) in ("en", "fr")
    assert found == {1: "en", 2: "fr", 4: "und", 5: "und"}
    nothing = language_id.fit(docs.where("lang = 'none'"))
    assert {r.lang_pred for r in language_id.identify(docs, nothing, id_col="id").collect()} == {"und"}


def test_long_texts_are_counted_whole(monkeypatch):
    text = "Zażółć gęślą jaźń " * 40
    whole = language_id.ngram_counts(text)
    monkeypatch.setattr(language_id, "PIECE", 100)
    assert (language_id.ngram_counts(text) == whole).all() and whole.sum() == 3 * len(text) - 3


def test_held_out_quality(spark, tables):
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    rows = queries.document_quality(spark, tables).where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    ranked = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert ranked > 0.9
    assert sum(r.predicted for r in rows if r.quality == 1) > 0.95 * len(good)


def test_quality_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (3, "")], "doc_id long, text string")
    for rows in ([], [(1, 1), (2, 1)], [(1, 5), (None, 0)]):
        model = quality_rules.fit(docs, spark.createDataFrame(rows, "doc_id long, label int"))
        scores = [r[0] for r in docs.select(model.score(F.col("text"))).collect()]
        assert len(set(scores)) == 1 and 0 <= scores[0] <= 1


def test_rules_are_the_paths_of_the_trees():
    printed = """RandomForestClassificationModel: uid=x, numTrees=2
  Tree 0 (weight 1.0):
    If (feature 1 <= 0.5)
     If (feature 0 <= 2.0)
      Predict: 0.0
     Else (feature 0 > 2.0)
      Predict: 1.0
    Else (feature 1 > 0.5)
     Predict: 1.0
  Tree 1 (weight 1.0):
    Predict: 1.0"""
    low, high = (1, "<=", 0.5), (1, ">", 0.5)
    assert quality_rules.tree_rules(printed) == {(low,), (low, (0, "<=", 2.0)), (low, (0, ">", 2.0)), (high,)}


TRAINING = ["the cat sat", "The cat ran", "the dog sat down", None, "a cat sat", "the cat sat"]


def scored(spark, docs, training=TRAINING, order=3):
    """Each document's scores by a model of ``training``, whose rows have no id."""
    rows = [(i, text, 0) for i, text in docs] + [(None, text, 1) for text in training]
    table = spark.createDataFrame(rows, "doc_id long, text string, level int").repartition(2)
    found = ngram_scores.score(table, F.col("level") == 1, order=order).collect()
    assert len(found) == len(rows)
    return {r.doc_id: r for r in found if r.doc_id is not None}


def test_base_scores_and_counts(spark):
    counts = Counter(w for t in TRAINING for w in [*(t or "").lower().split(), "\n"])
    docs = {1: "the CAT flew", 2: None, 3: "zebra zebra the", 4: "down"}
    rows = scored(spark, docs.items())
    assert len(rows) == len(docs)
    space = counts.total() + len(counts) + 1
    for i, text in docs.items():
        tokens = [*(text or "").lower().split(), "\n"]
        assert (rows[i].n_tokens, rows[i].n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert rows[i].train_tokens == counts.total()
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / space) for t in tokens))
    assert scored(spark, [], []) == {}


def test_next_word_probabilities_add_up_to_one(spark):
    words = sorted({w for t in TRAINING for w in (t or "").lower().split()})
    for context in ("", "the", "the cat", "a cat", "cat sat", "unheard", "the unheard"):
        docs = [(i, f"{context} {w}") for i, w in enumerate([*words, "unheard"])] + [(-1, context)]
        scores = {i: r.score for i, r in scored(spark, docs).items()}
        ends = end_scores([f"{context} {w}" for w in [*words, "unheard"]] + [context])
        before = scores[-1] - ends[-1]
        total = sum(10 ** (scores[i] - ends[i] - before) for i in range(len(words) + 1)) + 10 ** ends[-1]
        assert total == pytest.approx(1, abs=1e-6)


def plain_counts(texts):
    sequences = [[*(t or "").lower().split(), "\n"] for t in texts]
    return Counter(tuple(s[i:i + n]) for s in sequences for n in (1, 2, 3) for i in range(len(s) - n + 1))


def plain_chance(counts, history, word):
    """Probability of ``word`` after ``history``, by the formula over plain counts of n-grams."""
    words = {g: c for g, c in counts.items() if len(g) == 1}
    discount = min(0.9, max(0.1, sum(c == 1 for c in words.values()) / len(words)))
    found = (counts[word,] - discount if counts[word,] else len(words) * discount) / sum(words.values())
    for size in range(1, len(history) + 1):
        context = tuple(history[-size:])
        if counts[context] >= 2:
            kept = {g[-1]: c - 0.75 for g, c in counts.items() if g[:-1] == context and c >= 2}
            found = (kept.get(word, 0) + (counts[context] - sum(kept.values())) * found) / counts[context]
    return found


def plain_score(counts, text):
    tokens = [*text.lower().split(), "\n"]
    return sum(math.log10(plain_chance(counts, tokens[max(0, i - 2):i], t)) for i, t in enumerate(tokens))


def end_scores(contexts):
    """log10 probability of the end after each text."""
    return [math.log10(plain_chance(plain_counts(TRAINING), c.lower().split()[-2:], "\n")) for c in contexts]


def test_rare_contexts_count_in_a_large_corpus(spark):
    """A pair seen twice among 1.5 million tokens still tells the next word."""
    training = [*["so it goes on and on " * 5000] * 50, "violet lantern", "violet lantern", "lantern", "violet"]
    docs = {1: "violet lantern", 2: "lantern violet", 3: "so it goes violet lantern on", 4: "unheard violet"}
    scores = {i: r.score for i, r in scored(spark, docs.items(), training).items()}
    counts = plain_counts(training)
    assert scores == pytest.approx({i: plain_score(counts, text) for i, text in docs.items()})
    assert scores[1] > scores[2] + 1


def test_blocks_and_spans_change_no_score(spark, monkeypatch):
    """Each text has the score of the formula, wherever blocks and spans are cut."""
    texts = [" ".join(TRAINING[i % 3] for i in range(n)) + " unheard the cat" for n in range(9)] + [None, "", "the", "the"]
    counts = plain_counts(TRAINING)
    expected = {i: pytest.approx(plain_score(counts, text or "")) for i, text in enumerate(texts)}
    for span, block in ((1, 1), (3, 10), (256, 1_000_000)):
        monkeypatch.setattr(ngram_scores, "SPAN", span)
        monkeypatch.setattr(ngram_scores, "BLOCK_TOKENS", block)
        monkeypatch.setattr(ngram_scores, "PART_TOKENS", block)
        assert {i: r.score for i, r in scored(spark, enumerate(texts)).items()} == expected


@pytest.mark.parametrize("keys", [
    [], [7], [5, 5, 5], [3, 1, 2, 1], [2**64 - 1, 0, 2**64 - 2, 1, 2**64 - 1], [2**63 + i % 7 for i in range(50)],
    [i * 31 % 17 << i % 60 for i in range(300)], [i * 7919 % 5003 + (i % 2 << 63) for i in range(5000)]])
def test_distinct_keys(keys):
    keys = np.array(keys, np.uint64)
    found, first, at = ngram_scores.distinct(keys)
    assert found.tolist() == sorted(set(keys.tolist()))
    assert (keys[first] == found).all() and (found[at] == keys).all()


def test_training_without_texts(spark):
    row = scored(spark, [(1, "a b")], [])[1]
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and math.isfinite(row.score)


def test_automaton_falls_back_to_shorter_contexts():
    """Word 0 was seen after word 1, and word 1 only by itself."""
    grams = pa.table({"size": [1, 1, 2], "key": [10, 20, 99], "prefix": [0, 0, 20], "suffix": [10, 20, 10],
                      "chance": [0.1, 0.2, 0.5], "free": [1.0, 0.4, 1.0]})
    machine = ngram_scores.build(np.array([10, 20, 30]), grams, -3.0, 2)
    found = machine.token_scores(np.array([1, 0, 1, 1, 2]), np.array([5]))
    assert found == pytest.approx([math.log10(0.2), math.log10(0.5), math.log10(0.2), math.log10(0.4 * 0.2), math.log10(0.4) - 3])


def test_longer_contexts_help_on_held_out_texts(spark):
    for order in (1, 2, 3):
        scores = {i: r.score for i, r in scored(spark, [(1, "the cat sat"), (2, "sat cat the")], order=order).items()}
        assert scores[1] == pytest.approx(scores[2]) if order == 1 else scores[1] > scores[2] + 0.5
