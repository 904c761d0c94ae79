"""Toxicity scores from two Kneser-Ney word models, one of toxic and one of ordinary texts.

Both classes have discounted word counts, and both fall back on one shared
distribution: after how many different words, in texts of either class, a word was
seen. Both give away the same share of their counts, so a word that neither has
counted proves nothing. Every word of the sample keeps its counts, however rare.

The classes' ordinary vocabulary differs by chance and by their mix of languages.
A text's log-ratios are therefore taken from that of its middle word, which takes out
what a whole language has in common. The other differences are small, but a text has
hundreds of words. So a word's log-ratio counts only beyond a margin. The margin is chosen, and the logistic curve
from evidence to probability is fitted, on training texts that the counts leave out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.hashing import U64, blocks, mix, text_bytes, word_hashes
from learnlytics.sources.tables import read_table

#: Most labelled texts of each class that the models are fitted to, and the share of them kept for margin and curve.
PER_CLASS = 4000
CURVE_SHARE = 4
#: Most ordinary texts for each toxic one.
ORDINARY_SHARE = 10
DISCOUNT = 0.75
MARGINS = (0.0, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0)
#: Words that every text has besides its own, so that a few words prove little.
EXTRA_WORDS = 10
THRESHOLD = 0.7
#: ASCII marks part words like white space.
PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def word_steps(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word and the word before it (0 for the first), as hashes, and the offsets of the texts."""
    data, offsets = text_bytes(column)
    word, before = word_hashes(PLAIN[data], offsets)
    last = np.concatenate([[U64(0)], word[:-1]])[: len(word)]
    last[before[:-1][np.diff(before) > 0]] = 0
    return word, last, before


@dataclass
class ToxicityModel:
    """Words, as sorted hashes, with their log-ratios (toxic over ordinary), and how evidence becomes a score."""

    words: np.ndarray
    ratios: np.ndarray
    margin: float = 0.0
    slope: float = 0.0
    shift: float = 0.0

    def evidence(self, texts: pa.Array, margins: tuple[float, ...] | None = None) -> np.ndarray:
        """The difference of the log-likelihoods per word, a column for each margin; 0 for texts without words."""
        word, _, before = word_steps(texts)
        ratio = np.zeros(len(word))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            ratio = np.where(self.words[at] == word, self.ratios[at], 0)
        length = np.diff(before)
        of = np.repeat(np.arange(len(length)), length)
        # What the middle word of a text shows is its language, not its tone.
        middle = before[:-1] + length // 2
        middle = np.where(length > 0, ratio[np.lexsort((ratio, of))][np.minimum(middle, len(ratio) - 1)], 0) if len(ratio) else length
        ratio = ratio - middle[of]
        found = [
            np.bincount(of, np.sign(ratio) * np.maximum(np.abs(ratio) - m, 0), len(length)) / (length + EXTRA_WORDS)
            for m in margins or (self.margin,)
        ]
        return np.stack(found, axis=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts)[:, 0] + self.shift, -500, 500)))

    def score(self, text: str | None) -> float:
        return float(self.scores(pa.array([text], pa.string()))[0])


def word_counts(sample: DataFrame) -> DataFrame:
    """``toxic`` and ``ordinary`` occurrences of each ``word``, repeats after the same word in a text not counted, and the different words ``before`` it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                word, last, before = word_steps(part["text"])
                of = np.repeat(np.arange(part.num_rows), np.diff(before))
                _, once = np.unique(mix(mix(last) + word) + of.astype(np.uint64), return_index=True)
                word, last, toxic = word[once], last[once], part["toxic"].to_numpy()[of[once]] > 0
                columns = [last.view(np.int64), word.view(np.int64), toxic.astype(np.int32), (~toxic).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "toxic", "ordinary"])

    found = sample.select("text", "toxic").mapInArrow(count, "a long, b long, toxic int, ordinary int")
    classes = [F.sum(c).alias(c) for c in ("toxic", "ordinary")]
    pairs = found.groupBy("a", "b").agg(*classes)
    return pairs.groupBy(F.col("b").alias("word")).agg(*classes, F.count(F.lit(1)).alias("before"))


def log_ratios(counts: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The log-ratio of each word from its ``counts`` in both classes (rows) and the words ``before`` it."""
    kept = np.maximum(counts - DISCOUNT, 0)
    totals = kept.sum(axis=1, keepdims=True)
    if not len(before) or not totals.all():
        return np.zeros(len(before))
    freed = 1 - kept.sum() / counts.sum()
    toxic, ordinary = (1 - freed) * kept / totals + freed * before / before.sum()
    return np.log(toxic / ordinary)


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve, by Newton's method with a weak pull to zero."""
    scale = float(evidence.std()) or 1.0
    x = np.stack([evidence / scale, np.ones(len(evidence))], axis=1)
    beta, pull = np.zeros(2), np.diag([0.05, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + pull, x.T @ (toxic - p) - pull @ beta)
        beta += np.clip(step, -5, 5)
    return float(beta[0] / scale), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fits the model to at most ``per_class`` texts of each class, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1, null rows are left out). A
    text labelled both ways counts as toxic. Without texts of both classes every
    score is 0.5.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    pick = F.xxhash64("doc_id")
    sizes = dict(marked.groupBy(F.col("toxic").cast("int")).count().collect())
    toxic = min(per_class, sizes.get(1, 0))
    limits = min(per_class, ORDINARY_SHARE * toxic), toxic
    chosen = [marked.where(F.col("toxic") == c).orderBy(pick, "doc_id").limit(n) for c, n in enumerate(limits)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    fold = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CURVE_SHARE))
    found = word_counts(sample.where(fold > 0)).toPandas()
    words, counts = found["word"].to_numpy(np.int64).view(np.uint64), found[["toxic", "ordinary"]].to_numpy(float).T
    order = np.argsort(words)
    model = ToxicityModel(words[order], log_ratios(counts, found["before"].to_numpy(float))[order])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sent.value.evidence(batch["text"], MARGINS)
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch["toxic"]], ["evidence", "toxic"])

    rest = sample.where(fold == 0).select("text", F.col("toxic").cast("int"))
    curve = rest.mapInArrow(weigh, "evidence array<double>, toxic int").toPandas()
    if curve["toxic"].nunique() < 2:
        return model
    evidence, label = np.stack(curve["evidence"]), curve["toxic"].to_numpy(float)
    fits = [fit_curve(column, label) for column in evidence.T]
    loss = [np.logaddexp(0, (1 - 2 * label) * (slope * column + shift)).mean() for column, (slope, shift) in zip(evidence.T, fits)]
    best = int(np.argmin(loss))
    return replace(model, margin=MARGINS[best], slope=fits[best][0], shift=fits[best][1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, columns: list[str], text_col: str = "text") -> DataFrame:
    """``columns`` of ``docs`` with the ``score`` of each text; null texts are scored like empty ones."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*columns).alias("row"), F.col(text_col).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(sent.value.scores(part["text"]))], ["row", "score"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(score, f"row {kind}, score double").select("row.*", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity by a model fitted to two thirds of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = score_toxicity(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
