"""Phrases whose words stand together more often than their parts would by chance.

Phrases are counted by tries. A trie must fit into every worker, so it can't hold
whatever occurs in a large corpus; the search therefore has two steps.

First come bounds. Counts of hashed phrases, one length after another, are never
below the true ones, and only a phrase whose parts are frequent can be frequent
itself. Most phrases are ruled out so before they are counted at all, and the bounds
leave some thousand candidates for each language, however large the corpus is.

Then each language's candidates and their parts form a double-array trie. Every
worker takes all positions of its texts through it together, one word further at a
time, and counts the states they reach. All results come from these exact counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meteoframe.llm.tables import kept_table

LONGEST = 3
"""Words in the longest phrase."""
LEAST = 10
"""Occurrences of the rarest phrase."""
COVERED = 50
"""Percentage of a phrase's occurrences in one longer phrase from which it is left out."""
SPARE = 200
"""Candidates beyond the wanted number, should a bound be too high."""
UNKNOWN = "und"
"""The language of texts without one."""
MARK_BITS = 27
"""The set of frequent phrases is kept as 2 ** MARK_BITS marks, which is 16 MB."""
WORDS_AT_ONCE = 1 << 20
"""Words of whole texts that a worker handles together, which bounds its memory."""
BREAK = b"."
"""Stands for every sign that ends a piece of text, and for a text's end."""
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text, A-Z as a-z, with a break after each piece."""
    return (text or b"").translate(PLAIN).replace(BREAK, b" . ").split() + [BREAK]


def together(texts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The texts' words one after another, about :data:`WORDS_AT_ONCE` at a time."""
    waiting, size = [], 0
    for words in texts:
        waiting.append(words)
        size += len(words)
        if size >= WORDS_AT_ONCE:
            yield np.concatenate(waiting)
            waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)


def keyed(texts: Iterator[tuple[str, bytes | None]]) -> Iterator[np.ndarray]:
    """Hashes of each text's words; 0 is a break. They are those of Spark's
    ``xxhash64(lang, word)``."""
    for lang, text in texts:
        seed, words = xxh64_intdigest(lang.encode(), 42), words_of(text)
        keys = np.fromiter(map(xxh64_intdigest, words, repeat(seed)), np.uint64, len(words))
        keys[keys == keys[-1]] = 0
        yield keys


def longer_key(key, word):
    """The key of a phrase with one more word."""
    return (key << np.uint64(1) | key >> np.uint64(63)) ^ word


def column_key(words: list[Column]) -> Column:
    """:func:`longer_key` over columns of word hashes."""
    key = words[0]
    for word in words[1:]:
        key = F.shiftleft(key, 1).bitwiseOR(F.shiftrightunsigned(key, 63)).bitwiseXOR(word)
    return key


def marks(keys: DataFrame) -> np.ndarray:
    """A set of ``key`` as marks. Other keys may be marked too, but none is missed."""
    spot = F.shiftrightunsigned("key", 64 - MARK_BITS)
    bits = (keys.select(spot.alias("spot")).groupBy(F.shiftright("spot", 6).alias("slot"))
                .agg(F.expr("bit_or(shiftleft(1L, int(spot & 63)))").alias("bits")).toArrow())
    found = np.zeros(1 << MARK_BITS - 6, np.int64)
    found[bits["slot"].to_numpy()] = bits["bits"].to_numpy()
    return found.view(np.uint64)


def marked(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    spots = keys >> np.uint64(64 - MARK_BITS)
    return (found[spots >> np.uint64(6)] >> (spots & np.uint64(63)) & np.uint64(1)).astype(bool)


def in_texts(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes | None]]:
    return zip(batch.column(0).to_pylist(), (text.as_py() for text in batch.column(1)))


def word_counts(rows: DataFrame) -> DataFrame:
    """How often each word occurs in each language: ``lang``, ``word``, ``count``, ``key``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter[bytes]] = defaultdict(Counter)
            for lang, text in in_texts(batch):
                counts[lang].update(words_of(text))
            for lang, words in counts.items():
                del words[BREAK]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()),
                     pa.array(list(words.values()), pa.int64())], names=["lang", "word", "count"])

    found = rows.mapInArrow(counted, "lang string, word binary, count bigint")
    return kept_table(found.groupBy("lang", F.col("word").cast("string").alias("word")).agg(F.sum("count").alias("count"))
                           .withColumn("key", F.xxhash64("lang", "word")), "word_counts")


def phrase_bounds(rows: DataFrame, size: int, shorter: DataFrame, least: int) -> DataFrame:
    """Phrases of ``size`` words that may occur ``least`` times: their words' hashes
    ``w1``, ``w2``, ... and ``count``. ``shorter`` has the ``key`` of each frequent
    phrase with one word less."""
    frequent = rows.sparkSession.sparkContext.broadcast(marks(shorter))
    names = [f"w{n + 1}" for n in range(size)]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in together(keyed(text for batch in batches for text in in_texts(batch))):
            keys, whole = words, words != 0
            for n in range(1, size - 1):
                keys, whole = longer_key(keys[:-1], words[n:]), whole[:-1] & (words[n:] != 0)
            whole &= marked(frequent.value, keys)
            at = np.flatnonzero(whole[:-1] & whole[1:])
            _, first, counts = np.unique(longer_key(keys[at], words[at + size - 1]), return_index=True, return_counts=True)
            columns = [pa.array(words[at[first] + n].view(np.int64)) for n in range(size)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], names=[*names, "count"])

    found = rows.mapInArrow(counted, ", ".join(f"{name} bigint" for name in [*names, "count"]))
    return kept_table(found.groupBy(*names).agg(F.sum("count").alias("count")).where(F.col("count") >= least), "phrase_bounds")


def bounds(rows: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Upper bounds of all frequent phrases: ``lang``, ``words`` and ``count``."""
    frequent = words.where(F.col("count") >= least)
    found, shorter = frequent.select("lang", F.array("word").alias("words"), "count"), frequent.select("key")
    for size in range(2, LONGEST + 1):
        phrases = phrase_bounds(rows, size, shorter, least)
        names = [f"w{n + 1}" for n in range(size)]
        shorter = phrases.select(column_key([F.col(name) for name in names]).alias("key"))
        for name in names:
            word = frequent.select(F.col("key").alias(name), F.struct("lang", "word").alias(f"{name}_word"))
            phrases = phrases.join(word, name)
        named = phrases.select("w1_word.lang", F.array(*[f"{name}_word.word" for name in names]).alias("words"), "count")
        found = found.unionByName(named)
    return kept_table(found, "phrases")


def best(counts: DataFrame, wanted: int, least: int, among: DataFrame | None = None) -> DataFrame:
    """Each language's ``wanted`` best phrases by their ``counts`` and those of their
    parts: ``lang``, ``rank``, ``phrase``, ``words``, ``a``, ``l``, ``r``, ``score``, and the most
    frequent ``longer`` phrase around it. ``among`` limits what is ranked."""
    size = F.size("words")
    phrases = counts.where((size > 1) & (F.col("count") >= least)).withColumnRenamed("count", "a")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda width: F.transform(
        F.sequence(F.lit(1), size - width + 1), lambda start: F.slice("words", start, width))))
    around = (phrases.where(size > 2).select("lang", F.explode(spans).alias("part"), F.struct("a", "words").alias("longer"))
                     .groupBy("lang", F.col("part").alias("words")).agg(F.max("longer").alias("longer")))
    ranked = phrases if among is None else phrases.join(among.select("lang", "words"), ["lang", "words"], "left_semi")
    free = ranked.join(around, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer.a") < COVERED * F.col("a")))
    cuts = free.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("first", F.slice("words", F.lit(1), F.col("cut"))).withColumn("rest", F.slice("words", F.col("cut") + 1, size))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(part), F.col("count").alias(name)), ["lang", part])
    a, l, r = (F.col(name).cast("decimal(16,0)") for name in "alr")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a).cast("decimal(31,0)"), l * r)
    lowest = cuts.groupBy("lang", "words").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"),
                                               F.first("a").alias("a"), F.first("longer.words").alias("longer"))
    scored = lowest.select("lang", "words", F.array_join("words", " ").alias("phrase"), "a", "lowest.l", "lowest.r", "lowest.score", "longer")
    order = (F.desc("score"), F.desc("a"), "phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(200))
    inside = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    ranks = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return inside.where(F.col("rank") <= wanted).withColumn("rank", ranks).where(F.col("rank") <= wanted)


class Trie:
    """A double-array trie of phrases. A word's code added to a state's ``base`` is the
    next state, if that one's ``check`` is the state. State 0 is the beginning."""

    def __init__(self, phrases: set[tuple[bytes, ...]]):
        self.codes = {word: n for n, word in enumerate(sorted({word for phrase in phrases for word in phrase}), 1)}
        following: dict[tuple[bytes, ...], set[int]] = defaultdict(set)
        for phrase in phrases:
            for n, word in enumerate(phrase):
                following[phrase[:n]].add(self.codes[word])
        words, room = list(self.codes), len(self.codes) + 1
        self.base, self.check = np.zeros(2 * room, np.int64), np.full(2 * room, -1)
        self.phrases: dict[int, tuple[bytes, ...]] = {0: ()}
        states, start = {(): 0}, 1
        for phrase in sorted(following, key=len):
            state, codes = states[phrase], np.array(sorted(following[phrase]))
            while start < len(self.check) and self.check[start] >= 0:
                start += 1
            base = 0 if not phrase else start - int(codes[0])
            while base < 0 or (self.check[base + codes] >= 0).any():
                base += 1
            self.base[state], self.check[base + codes] = base, state
            missing = base + 2 * room - len(self.check)
            if missing > 0:
                self.base = np.append(self.base, np.zeros(missing + room, np.int64))
                self.check = np.append(self.check, np.full(missing + room, -1))
            for code in codes.tolist():
                states[phrase + (words[code - 1],)] = base + code
                self.phrases[base + code] = phrase + (words[code - 1],)

    def coded(self, words: list[bytes]) -> np.ndarray:
        """The words' codes; 0 is a word that no phrase has."""
        return np.fromiter(map(self.codes.get, words, repeat(0)), np.int32, len(words))

    def count(self, codes: np.ndarray) -> np.ndarray:
        """How often each state is reached from any position of the coded words."""
        codes = np.append(codes, np.zeros(LONGEST, np.int32))
        at = np.arange(len(codes) - LONGEST)
        states, counts = np.zeros_like(at), np.zeros(len(self.check), np.int64)
        for level in range(LONGEST):
            code = codes[at + level]
            reached = self.base[states] + code
            alive = (code > 0) & (self.check[reached] == states)
            at, states = at[alive], reached[alive]
            counts += np.bincount(states, minlength=len(counts))
        return counts


def trie_counts(rows: DataFrame, tries: dict[str, Trie]) -> DataFrame:
    """How often each phrase of the ``tries`` and each of its beginnings occurs in its
    language: ``lang``, ``words``, ``count``."""
    shared = rows.sparkSession.sparkContext.broadcast(tries)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in in_texts(batch):
                if lang in shared.value:
                    texts[lang].append(text)
            for lang, found in texts.items():
                trie = shared.value[lang]
                for codes in together(trie.coded(words_of(text)) for text in found):
                    counts[lang] = counts.get(lang, 0) + trie.count(codes)
        for lang, found in counts.items():
            reached = np.flatnonzero(found)
            phrases = [[word.decode() for word in shared.value[lang].phrases[state]] for state in reached.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(reached), pa.string()), pa.array(phrases, pa.list_(pa.string())), pa.array(found[reached])],
                names=["lang", "words", "count"])

    found = rows.mapInArrow(counted, "lang string, words array<string>, count bigint")
    return kept_table(found.groupBy("lang", "words").agg(F.sum("count").alias("count")), "trie_counts")


def collocations(docs: DataFrame, wanted: int = 2000, least: int = LEAST, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``wanted`` strongest phrases of two to :data:`LONGEST` words.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences), ``l`` and ``r``
    (those of its two parts), ``n`` (all words of the language) and ``score``:
    ``1000000 a a / (l r)``, rounded down, at the cut where it is lowest, and of these
    the first. Equal scores are ranked by ``a``, then by the phrase's bytes.

    Words lie between spaces or tabs, A-Z as a-z; a phrase lies within a piece of
    text without line breaks and the signs ``. , ; : ! ?``. It occurs ``least`` times or
    more, overlaps included, and is left out if at least half of its occurrences lie
    in one longer phrase. Null texts are empty, and a null language is ``und``.
    Repeated rows count each time; no rows give no phrases.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    words = word_counts(rows)
    candidates = kept_table(best(bounds(rows, words, least), wanted + SPARE, least), "phrase_candidates")
    phrases: dict[str, set[tuple[bytes, ...]]] = defaultdict(set)
    for lang, *found in candidates.select("lang", "words", "longer").toLocalIterator():
        for phrase in filter(None, found):
            plain = tuple(word.encode() for word in phrase)
            phrases[lang].update(plain[n:] for n in range(len(plain)))
    exact = trie_counts(rows, {lang: Trie(found) for lang, found in phrases.items()})
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return best(exact, wanted, least, candidates).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
