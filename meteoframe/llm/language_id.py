"""Language identification: sparse multinomial logistic regression on TF-IDF
weights of hashed character n-grams.

Document frequencies cover every training text. The weights are learned by
follow-the-regularised-leader with elastic-net penalties on a bounded number of
texts of each language, some of which are set aside to calibrate the
temperature of the predicted chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.mixing import uniform

FEATURES = 1 << 16
"""Slots that character n-grams are hashed to."""
LONGEST = 3
"""Characters in the longest n-gram."""
PIECE = 1 << 20
"""Characters counted at once, which bounds the memory of a very long text."""
FIT_TEXTS = 1000
"""About how many texts of each language the weights are fitted on."""
EPOCHS = 3
UNDETERMINED = "und"


def ngram_counts(text: str) -> np.ndarray:
    """How often each slot's n-grams of 1 to LONGEST characters occur."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(letters), PIECE):
        for size in range(1, LONGEST + 1):
            part = letters[start:start + PIECE + size - 1]
            if len(part) < size:
                continue
            mixed = np.full(len(part) - size + 1, size, np.uint32)
            for place in range(size):
                mixed = (mixed ^ part[place:len(part) - size + 1 + place]) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
            counts += np.bincount(mixed & np.uint32(FEATURES - 1), minlength=FEATURES)
    return counts


@dataclass
class LanguageModel:
    """A fitted model: languages, slots' rarity, weights and temperature."""
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def weighted(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of length one."""
        values = (1 + np.log(counts)) * self.rarity[slots]
        return values / max(float(np.linalg.norm(values)), 1e-12)

    def logits(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.weighted(slots, counts) @ self.weights[slots]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its chance; a text without a letter is undetermined."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        counts = ngram_counts(text)
        slots = np.flatnonzero(counts)
        chances = softmax(self.logits(slots, counts[slots]) / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def follow_the_leader(model: LanguageModel, examples: list[tuple[np.ndarray, np.ndarray, int]], rate: float = 0.5,
                      steadiness: float = 1.0, sparsity: float = 1e-3, shrinkage: float = 1e-3, seed: int = 0) -> None:
    """Learn ``model.weights`` by FTRL-Proximal (McMahan et al., 2013): each weight
    has its own learning rate and stays zero until its gradients outweigh ``sparsity``."""
    pull, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            slots, counts, language = examples[i]
            values, now = model.weighted(slots, counts), model.weights[slots]
            error = softmax(values @ now)
            error[language] -= 1
            gradient = values[:, None] * error
            seen = squares[slots]
            grown = seen + gradient ** 2
            z = pull[slots] + gradient - (np.sqrt(grown) - np.sqrt(seen)) / rate * now
            pull[slots], squares[slots] = z, grown
            model.weights[slots] = np.where(np.abs(z) <= sparsity, 0, (np.sign(z) * sparsity - z)
                                            / ((steadiness + np.sqrt(grown)) / rate + shrinkage))


def calibrate(model: LanguageModel, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
    """Set the temperature that makes the held-back texts' languages likeliest."""
    if examples:
        logits = np.asarray([model.logits(slots, counts) for slots, counts, _ in examples])
        truth = np.asarray([language for *_, language in examples])
        choices = np.geomspace(0.02, 20, 200)
        loss = [-np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in choices]
        model.temperature = float(choices[int(np.argmin(loss))])


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts and, for each slot, of texts that have an n-gram of it."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts_seen = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                found += ngram_counts((text.as_py() or b"").decode("utf-8", "replace")) > 0
                texts_seen += 1
        present = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(present, -1)), pa.array(np.append(found[present], texts_seen))],
                                         names=["slot", "texts"])

    sums = (texts.mapInArrow(slots, "slot bigint, texts bigint").groupBy("slot").agg(F.sum("texts").alias("texts")).collect())
    frequency = np.zeros(FEATURES)
    total = 0
    for slot, count in sums:
        if slot < 0:
            total = count
        else:
            frequency[slot] = count
    return total, frequency


def fit(texts: DataFrame, fit_texts: int = FIT_TEXTS) -> LanguageModel:
    """A model of ``texts`` (``id``, ``text``, ``lang``); rows without a language are
    left out. All texts count for the n-grams' rarity, and about ``fit_texts`` of
    each language, chosen by a hash of the id, for the weights."""
    known = texts.where(F.col("lang").isNotNull())
    total, frequency = document_frequencies(known.select(F.col("text").cast("binary")))
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    model = LanguageModel(languages, np.log((1 + total) / (1 + frequency)) + 1, np.zeros((FEATURES, len(languages))))
    if not languages:
        return model

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [ngram_counts((text.as_py() or b"").decode("utf-8", "replace")) for text in batch.column(2)]
            slots = [np.flatnonzero(x) for x in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(slots, pa.list_(pa.int64())),
                 pa.array([x[s] for x, s in zip(counts, slots)], pa.list_(pa.int64()))], names=["id", "lang", "slots", "counts"])

    share = F.create_map(*[F.lit(x) for lang, size in sizes.items() for x in (lang, fit_texts / size)])[F.col("lang")]
    chosen = known.where(uniform(F.lit("fit"), "id") < share).select(F.col("id").cast("string").alias("id"), "lang", F.col("text").cast("binary").alias("text"))
    rows = chosen.mapInArrow(counted, "id string, lang string, slots array<bigint>, counts array<bigint>").collect()
    number = {language: i for i, language in enumerate(languages)}
    examples = [(np.asarray(r.slots, np.int64), np.asarray(r.counts, np.int64), number[r.lang])
                for r in sorted(rows, key=lambda r: r.id) if r.slots]
    follow_the_leader(model, [x for i, x in enumerate(examples) if i % 5])
    calibrate(model, examples[::5])
    return model


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, its calibrated chance, for every
    whole text. Null texts and texts without a letter are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(None if text.as_py() is None else text.as_py().decode("utf-8", "replace"))
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(predicted, "doc_id bigint, lang_pred string, score double")
