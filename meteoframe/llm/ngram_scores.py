"""Language-model scores from a weighted backoff automaton.

N-grams seen in training are states. A state has an arc for every word that was
seen after it; any other word follows the state's failure arc to the n-gram
without its first word, at a price, and tries again there. One pass from left to
right carries the state and adds up the logarithms.

The model grows with the corpus: every word is in it, and every longer n-gram
seen at least :data:`LEAST` times. So no worker holds it whole. Texts are handled
in blocks, and each block learns from the others only what its own texts need:
it sends the hashes of its distinct n-grams with their counts, and gets back the
counts in all training texts. From these it builds the part of the automaton that
its texts can reach. Hashes travel sorted and packed, at four to five bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meteoframe.llm.tables import kept_table

ORDER = 3
LEAST = 2
"""Least number of times that an n-gram of two or more words is seen."""
BLOCK_TOKENS = 2_000_000
"""Tokens from which a block of texts is full. A longer text is a block of its own."""
PART_TOKENS = 1_000_000
"""Tokens of the corpus for each part into which hashes are dealt to be added up."""
SPAN = 64
"""Tokens that the automaton reads in a row. All spans of a block advance together."""
DISCOUNT = 0.75
"""What each n-gram's count gives up to the words not seen in its context."""
SPARE_BITS = np.uint64(8)
"""Bits of a hash that stay behind: 56 tell the n-grams of 10 billion tokens apart."""
END = np.uint64(xxh64_intdigest(b"\n"))
"""Stands for the end of a text: no word is a line break."""


def token_hashes(texts: Iterator[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, text after text, and each text's number of tokens:
    the words between ASCII white space, A-Z as a-z, and an end."""
    hashes, sizes = [np.zeros(0, np.uint64)], []
    for text in texts:
        words = (text or b"").lower().split()
        hashes += [np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), [END]]
        sizes.append(len(words) + 1)
    return np.concatenate(hashes).astype(np.uint64), np.asarray(sizes, np.int64)


def ascending(keys: np.ndarray) -> np.ndarray:
    """The order that sorts ``keys`` (not negative). Plain sorting is several times faster
    than ``argsort``, so places are sorted in the lowest bits of the keys. Keys that
    differ only in the bits displaced by places are then put in order by themselves."""
    if not len(keys):
        return np.zeros(0, np.int64)
    keys = keys.astype(np.uint64)
    low = keys.min()
    free = np.uint64(min(63, 64 - int(keys.max() - low).bit_length()))
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    placed = np.sort((keys - low << free) & ~mask | np.arange(len(keys), dtype=np.uint64))
    order, high = (placed & mask).astype(np.int64), placed & ~mask
    ranked = keys[order]
    alike = np.unique(high[1:][(high[1:] == high[:-1]) & (ranked[1:] != ranked[:-1])])
    if len(alike) > 1000:
        return np.argsort(keys)
    for start, stop in zip(np.searchsorted(high, alike), np.searchsorted(high, alike, "right")):
        order[start:stop] = order[start:stop][np.argsort(ranked[start:stop])]
    return order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct ``keys``, a place of each, and the number of every key among them."""
    order = ascending(keys)
    ranked = keys[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[:len(keys)]
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(new) - 1
    return ranked[new], order[new], at


def found_at(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of ``wanted`` in the sorted ``keys``, -1 where absent."""
    if not len(keys):
        return np.full(len(wanted), -1)
    order = ascending(wanted)
    ranked = wanted[order]
    at = np.minimum(np.searchsorted(keys, ranked), len(keys) - 1)
    found = np.empty(len(wanted), np.int64)
    found[order] = np.where(keys[at] == ranked, at, -1)
    return found


def joined_key(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of the n-gram that is ``prefix`` but for its last word and ``suffix`` but for its first."""
    mixed = prefix * np.uint64(0x9E3779B97F4A7C15) + suffix
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


@dataclass
class Level:
    """The distinct n-grams of one size in a block: sorted ``keys``, the places of their
    ``prefix`` and ``suffix`` in the level below, and their ``own`` count in the
    block's training texts. A word has neither prefix nor suffix."""
    keys: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    own: np.ndarray


def levels(words: np.ndarray, tokens: np.ndarray, learned: np.ndarray, order: int) -> list[Level]:
    """All n-grams up to ``order`` of a block, none over a text's end. ``tokens`` are
    places in the sorted ``words``; ``learned`` marks the tokens of training texts."""
    none = np.zeros(0, np.int64)
    found = [Level(words, none, none, np.bincount(tokens[learned], minlength=len(words)))]
    inside = tokens != found_at(words, np.array([END]))
    ends, at = np.arange(len(tokens)), tokens
    for _ in range(1, order):
        below = found[-1].keys
        follows = np.flatnonzero((np.diff(ends) == 1) & inside[ends[:-1]])
        prefix, suffix, ends = at[follows], at[follows + 1], ends[follows + 1]
        keys, first, at = distinct(joined_key(below[prefix], below[suffix]))
        found.append(Level(keys, prefix[first], suffix[first], np.bincount(at[learned[ends]], minlength=len(keys))))
    return found


def packed(values: np.ndarray) -> bytes:
    """``values`` compressed byte by byte: all first bytes, then all second ones, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


AMOUNTS = pa.schema([("block", pa.int64()), ("level", pa.int32()), ("part", pa.int64()), ("size", pa.int64()),
                     ("keys", pa.binary()), ("amounts", pa.binary())])
AMOUNT_COLUMNS = "block bigint, level int, part bigint, size bigint, keys binary, amounts binary"
SUMS = "block bigint, level int, part bigint, size bigint, sums binary"


def dealt(block: int, level: int, keys: np.ndarray, amounts: np.ndarray, parts: int) -> pa.RecordBatch:
    """Sorted ``keys`` and their ``amounts`` as rows of :data:`AMOUNTS`, one for each part of all keys."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    numbers, starts = np.unique(part, return_index=True)
    cuts = [*starts.tolist(), len(keys)]
    short = keys >> SPARE_BITS
    rows = [{"block": block, "level": level, "part": number, "size": stop - start,
             "keys": packed(np.diff(short[start:stop], prepend=np.uint64(0))), "amounts": packed(amounts[start:stop])}
            for number, start, stop in zip(numbers.tolist(), cuts, cuts[1:])]
    return pa.RecordBatch.from_pylist(rows, AMOUNTS)


def summed(amounts: DataFrame, kind: type) -> DataFrame:
    """For every row of :data:`AMOUNTS` the ``sums`` over all blocks, key by key in the
    row's order. Keys are dealt by their hash, so a frequent word weighs no more than a
    rare one: each block sends it once."""
    def added(rows: pa.Table) -> pa.Table:
        sizes = rows["size"].to_pylist()
        keys = np.concatenate([np.cumsum(unpacked(k, n, np.uint64), dtype=np.uint64) for k, n in zip(rows["keys"].to_pylist(), sizes)])
        values = np.concatenate([unpacked(a, n, kind) for a, n in zip(rows["amounts"].to_pylist(), sizes)])
        _, _, at = distinct(keys)
        sums = np.bincount(at, weights=values)[at].astype(kind)
        own = [packed(part) for part in np.split(sums, np.cumsum(sizes)[:-1])]
        return rows.drop_columns(["keys", "amounts"]).append_column("sums", pa.array(own, pa.binary()))

    return amounts.groupBy("level", "part").applyInArrow(added, SUMS)


def received(sums: pa.Table, level: int, kind: type) -> np.ndarray:
    """A block's sums for one level, in the order of the keys that it sent."""
    rows = sums.filter(pa.array(sums["level"].to_numpy() == level)).sort_by("part")
    parts = [unpacked(data, size, kind) for data, size in zip(rows["sums"].to_pylist(), rows["size"].to_pylist())]
    return np.concatenate([np.zeros(0, kind), *parts])


@dataclass
class Automaton:
    """State 0 has no context. An arc's key is its state times ``n_words``, plus the
    word's number. All weights are log10 probabilities."""
    n_words: int
    arcs: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure: np.ndarray
    failure_weights: np.ndarray
    unseen: float
    order: int

    def token_scores(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each token's log10 probability, from the numbers of the texts' ``words``.

        Texts are read in spans. A state depends on the last ``order - 1`` words
        alone, so a span in the middle of a text first reads that many words before
        it, and then is in the state that the whole text before it leads to."""
        spans = -(-sizes // SPAN)
        text = np.repeat(np.arange(len(sizes)), spans)
        opens = (np.cumsum(sizes) - sizes)[text]
        begin = opens + SPAN * (np.arange(len(text)) - (np.cumsum(spans) - spans)[text])
        end = np.minimum(begin + SPAN, opens + sizes[text])
        at = np.maximum(begin - self.order + 1, opens)
        state, scores = np.zeros(len(at), np.int64), np.zeros(len(words))
        while len(at):
            found = self.step(state, words[at])
            own = at >= begin
            scores[at[own]] = found[own]
            at = at + 1
            more = at < end
            at, begin, end, state = at[more], begin[more], end[more], state[more]
        return scores

    def step(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Reads one word in each ``state``, which is changed, and returns its log10 probability."""
        scores, left = np.zeros(len(state)), np.arange(len(state))
        while len(left):
            arc = found_at(self.arcs, state[left] * self.n_words + word[left])
            taken, left, arc = left[arc >= 0], left[arc < 0], arc[arc >= 0]
            scores[taken] += self.weights[arc]
            state[taken] = self.targets[arc]
            scores[left[state[left] == 0]] += self.unseen
            left = left[state[left] > 0]
            scores[left] += self.failure_weights[state[left]]
            state[left] = self.failure[state[left]]
        return scores


def build(words: np.ndarray, grams: pa.Table, unseen: float, order: int) -> Automaton:
    """The automaton of ``grams`` (columns of :class:`Model`), which hold every n-gram's
    prefix and suffix too. A word's number is its place in the sorted ``words``."""
    size, key, prefix, suffix, chance, free = (grams[name].to_numpy() for name in ("size", "key", "prefix", "suffix", "chance", "free"))
    by_size = np.lexsort((key, size))
    size, key, prefix, suffix = size[by_size], key[by_size], prefix[by_size], suffix[by_size]
    chance, free = np.log10(chance[by_size]), np.log10(np.maximum(free[by_size], 1e-12))
    bounds = np.searchsorted(size, np.arange(1, order + 2))
    last, context, shorter = (np.zeros(len(key), np.int64) for _ in range(3))
    last[:bounds[1]] = found_at(words, key[:bounds[1]])
    for n in range(1, order):
        here, before = slice(bounds[n], bounds[n + 1]), slice(bounds[n - 1], bounds[n])
        ends_with = bounds[n - 1] + found_at(key[before], suffix[here])
        last[here] = last[ends_with]
        context[here] = 1 + bounds[n - 1] + found_at(key[before], prefix[here])
        shorter[here] = 1 + ends_with
    states = bounds[order - 1]
    arcs = context * len(words) + last
    by_arc = np.argsort(arcs)
    targets = np.where(np.arange(len(key)) < states, 1 + np.arange(len(key)), shorter)
    return Automaton(len(words), arcs[by_arc], chance[by_arc], targets[by_arc], np.append(0, shorter[:states]),
                     np.append(0.0, free[:states]), unseen, order)


@dataclass
class Block:
    """Some texts: their ids, numbers of tokens and whether they are ``learned`` from,
    their distinct ``words`` (sorted hashes) and ``tokens`` (each word's place)."""
    number: int
    doc_ids: list[int | None]
    sizes: np.ndarray
    learned: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Block:
        sizes = np.asarray(row["sizes"], np.int64)
        return cls(row["block"], row["doc_ids"], sizes, np.asarray(row["learned"], bool),
                   unpacked(row["words"], row["n_words"], np.uint64), unpacked(row["tokens"], int(sizes.sum()), np.int32))

    def levels(self, order: int) -> list[Level]:
        return levels(self.words, self.tokens, np.repeat(self.learned, self.sizes), order)


BLOCKS = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                    ("learned", pa.list_(pa.bool_())), ("n_words", pa.int64()), ("words", pa.binary()), ("tokens", pa.binary())])


def text_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (an id, a binary text, and whether it is learned from) in blocks of
    about :data:`BLOCK_TOKENS` tokens, one :class:`Block` a row."""
    def packed_block(parts: list[tuple], number: int) -> pa.RecordBatch:
        ids, learned, tokens, sizes = zip(*parts)
        hashes = np.concatenate(tokens)
        words, _, places = distinct(hashes)
        return pa.RecordBatch.from_pylist([{
            "block": TaskContext.get().partitionId() << 32 | number, "doc_ids": sum(ids, []), "sizes": np.concatenate(sizes).tolist(),
            "learned": sum(learned, []), "n_words": len(words), "words": packed(words), "tokens": packed(places.astype(np.int32))}], BLOCKS)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, number = [], 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                tokens, sizes = token_hashes(text.as_py() for text in part.column(1))
                parts.append((part.column(0).to_pylist(), part.column(2).to_pylist(), tokens, sizes))
                held += len(tokens)
                if held >= BLOCK_TOKENS:
                    yield packed_block(parts, number)
                    parts, held, number = [], 0, number + 1
        if held:
            yield packed_block(parts, number)

    return kept_table(rows.mapInArrow(blocks, "block bigint, doc_ids array<bigint>, sizes array<bigint>, learned array<boolean>, "
                                              "n_words bigint, words binary, tokens binary"), "text_blocks")


def shares(block: Block, counts: pa.Table, order: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The block's part of what each context leaves to words not seen after it: an
    n-gram's discount, or the whole count where it is not kept. Blocks divide a
    discount by their own counts. Level 0 has the numbers of training words, of
    distinct ones and of those seen once."""
    found = block.levels(order)
    totals = [received(counts, n, np.int64) for n in range(1, order + 1)]
    own, total = found[0].own, np.maximum(totals[0], 1)
    words = np.array([own.sum(), (own / total).sum(), own[total == 1].sum()], np.float64)
    yield pa.RecordBatch.from_pylist([{"block": block.number, "level": 0, "part": 0, "size": 3, "amounts": words.tobytes()}], AMOUNTS)
    for n in range(1, order):
        longer, total = found[n], totals[n]
        left = longer.own * np.where(total >= LEAST, DISCOUNT / np.maximum(total, 1), 1.0)
        freed = np.bincount(longer.prefix, weights=left, minlength=len(found[n - 1].keys)).astype(np.float32)
        contexts = totals[n - 1] >= LEAST
        yield dealt(block.number, n, found[n - 1].keys[contexts], freed[contexts], parts)


def block_grams(block: Block, counts: pa.Table, freed: pa.Table, discount: float, total: int, order: int) -> tuple[np.ndarray, pa.Table]:
    """The training count of each of the block's words, and its n-grams as :func:`build` takes them."""
    tables, below = [], None
    for n, level in enumerate(block.levels(order), 1):
        count = received(counts, n, np.int64)
        free = np.ones(len(count))
        if n < order:
            contexts = count >= LEAST
            free[contexts] = received(freed, n, np.float32) / count[contexts]
        if below is None:
            words, kept, chance = count, count > 0, (count - discount) / max(1, total)
            prefix = suffix = np.zeros(len(count), np.uint64)
        else:
            keys, counts_below, free_below, chance_below = below
            kept = count >= LEAST
            chance = ((count - DISCOUNT) / np.maximum(counts_below[level.prefix], 1)
                      + free_below[level.prefix] * chance_below[level.suffix])
            prefix, suffix = keys[level.prefix], keys[level.suffix]
        tables.append(pa.table({"size": np.full(kept.sum(), n), "key": level.keys[kept], "prefix": prefix[kept],
                                "suffix": suffix[kept], "chance": chance[kept], "free": free[kept]}))
        below = level.keys, count, free, chance
    return words, pa.concat_tables(tables)


def kept_alone(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a kept table, without the shuffle files that led to it: they are larger
    than the table, and nothing reads them again."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    try:
        return kept_table(df, name)
    finally:
        conf.set(setting, before)


def score(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """Scores all ``docs`` by a model of those where ``learned`` holds. Per document
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability with each word's count plus
    one) and ``score`` (the model's), of the whole text; null is empty.

    A word's count gives up the share of words seen once: together that is the
    chance of a new word (Good and Turing). In each context a count gives up
    ``DISCOUNT``; what is free, with the share of n-grams that are not kept, goes to
    the shorter context, so that the probabilities after each context add up to one.

    All words that training lacks share one probability in both scores. Rows that
    repeat an id are scored one by one. An empty text has its end alone. Without
    training texts every word is unseen."""
    blocks = text_blocks(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"), F.coalesce(learned, F.lit(False))))
    size = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    parts = 1 + size // PART_TOKENS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for n, level in enumerate(Block.of(row).levels(order), 1):
                    yield dealt(row["block"], n, level.keys, level.own, parts)

    def shared(block: pa.Table, counts: pa.Table) -> pa.Table:
        return pa.Table.from_batches(shares(Block.of(block.to_pylist()[0]), counts, order, parts))

    counts = kept_alone(summed(blocks.mapInArrow(counted, AMOUNT_COLUMNS), np.int64), "ngram_counts")
    left = kept_alone(blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(shared, AMOUNT_COLUMNS), "context_shares")
    numbers = (np.frombuffer(row.amounts) for row in left.where("level = 0").select("amounts").toLocalIterator())
    total, distinct, once = (int(round(n)) for n in sum(numbers, np.zeros(3)))
    discount = min(0.9, max(0.1, once / max(1, distinct)))
    unseen = float(np.log10(max(1, distinct) * discount / max(1, total)))

    def scored(block: pa.Table, sums: pa.Table) -> pa.Table:
        own = Block.of(block.to_pylist()[0])
        of_contexts = sums["of_contexts"].to_numpy()
        counts, grams = block_grams(own, sums.filter(pa.array(~of_contexts)), sums.filter(pa.array(of_contexts)), discount, total, order)
        by_token = (np.ones(len(own.tokens), np.int64), (counts > 0).astype(np.int64)[own.tokens],
                    np.log10((counts + 1) / (total + distinct + 1))[own.tokens],
                    build(own.words, grams, unseen, order).token_scores(own.tokens, own.sizes))
        starts = np.cumsum(own.sizes) - own.sizes
        n_tokens, n_known, base, found = (pa.array(np.add.reduceat(values, starts)) for values in by_token)
        return pa.table([pa.array(own.doc_ids, pa.int64()), n_tokens, n_known, pa.array(np.full(len(starts), total)), base, found],
                        names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    freed = summed(left.where("level > 0"), np.float32)
    sums = counts.withColumn("of_contexts", F.lit(False)).unionByName(freed.withColumn("of_contexts", F.lit(True)))
    return blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(
        scored, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
