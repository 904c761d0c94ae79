"""Language identification from text, markup, address and host.

The evidence is combined by Bayes' rule:

* the text: a model of byte trigrams for each language, fitted to labelled texts,
  beside a flat model for text in none of them;
* the language that the markup declares, as reliable as declarations of that
  kind prove to be;
* where the page comes from: how languages spread over its host, smoothed by its
  domain, that by the address suffix, and that by the whole table.

The last two are counted by grouped aggregation of what the texts alone say. A
document's own share is taken out of the counts, so that it is no witness for
itself.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.frames import stored
from learnlytics.llm.hashing import blocks, text_bytes
from learnlytics.sources.tables import read_table

#: Most labelled texts of each language that the text models are fitted to.
PER_LANGUAGE = 2000
UNKNOWN = "und"
#: Trigrams overlap and repeat, so each one counts as this part of an independent witness.
WEIGHT = 0.2
#: Documents that the smoothing of each level of the address stands for.
STRENGTH = 5.0
SYMBOLS = 32
BUCKETS = SYMBOLS**3

LETTER = np.zeros(256, np.int64)
LETTER[97:123] = LETTER[65:91] = np.arange(1, 27)
LETTER[128:] = 27 + np.arange(128) % 5
TAGS = re.compile(r"(?is)<(script|style|head)\b.*?</\1\s*>|<[^>]*>")
DECLARED = re.compile(r"""(?is)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""")


@dataclass
class TextModel:
    """Log-probabilities of trigrams (rows) in each language, the flat model last."""

    languages: list[str]
    table: np.ndarray


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The trigram numbers of all texts, and the text that each belongs to; only runs of letters count."""
    data, offsets = text_bytes(column)
    codes = LETTER[data]
    grams = codes[:-2] * SYMBOLS**2 + codes[1:-1] * SYMBOLS + codes[2:]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    good = (codes[1:-1] > 0) & ((codes[:-2] > 0) | (codes[2:] > 0)) & (owner[2:] == owner[:-2])
    return grams[good], owner[1:-1][good]


def fit_text_model(docs: DataFrame, per_language: int = PER_LANGUAGE) -> TextModel:
    """Fits trigram models to about ``per_language`` texts of each language of ``docs`` (``text``, ``lang``), or all if there are fewer."""
    known = docs.where("text is not null and lang is not null")
    sizes = dict(sorted(known.groupBy("lang").count().collect()))
    languages = list(sizes)
    counts = np.zeros((len(languages) + 1, BUCKETS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                grams, owner = trigrams(part["text"])
                pairs, times = np.unique(part["k"].to_numpy()[owner] * BUCKETS + grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"])

    if languages:
        number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
        share = F.array(*[F.lit(min(per_language / n, 1.0)) for n in sizes.values()])
        # The hash covers the whole row, so copies of one text are chosen one by one.
        place = F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 30)) / (1 << 30)
        sample = known.select("text", number.alias("k"), place.alias("place")).where(F.col("place") < share[F.col("k").cast("int")])
        rows = sample.select("text", "k").mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times")).toPandas()
        counts[rows["pair"].to_numpy(np.int64) // BUCKETS, rows["pair"].to_numpy(np.int64) % BUCKETS] = rows["times"]
    table = np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True))
    return TextModel([*languages, UNKNOWN], np.ascontiguousarray(table.T.astype(np.float32)))


def text_evidence(docs: DataFrame, model: TextModel) -> DataFrame:
    """Adds ``evidence``, the weighted log-likelihood of ``text`` in each language, and drops the text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != "text"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value.table
        for batch in batches:
            for part in blocks(batch, "text"):
                grams, owner = trigrams(part["text"])
                sums = [np.bincount(owner, table[grams, k], minlength=part.num_rows) for k in range(table.shape[1])]
                values = pa.array((WEIGHT * np.stack(sums, axis=1)).ravel(), pa.float64())
                ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * table.shape[1])
                yield pa.RecordBatch.from_arrays([*(part[c] for c in others), pa.ListArray.from_arrays(ends, values)], [*others, "evidence"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema)
    return docs.select(*others, "text").mapInArrow(weigh, f"{kinds}, evidence array<double>")


def normalised(scores: Column) -> Column:
    """Probabilities from log-scores."""
    raised = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def identify_languages(docs: DataFrame, model: TextModel) -> DataFrame:
    """``lang``, its ``probability`` and the text's own best ``text_lang`` for each row of ``docs``.

    ``docs`` has ``id``, ``text``, ``declared``, ``host``, ``domain`` and
    ``suffix``; all but the id may be null, and a null says nothing. Text without
    letters leaves the decision to the other evidence; with none, the language is
    the commonest one. Text unlike any known language gets ``und``.
    """
    names, count = model.languages, len(model.languages)
    rows = text_evidence(docs.select("id", "declared", "host", "domain", "suffix", "text"), model)
    rows = stored(rows.withColumn("own", normalised(F.col("evidence"))), "language-evidence")
    parts = [F.col("own")[k] for k in range(count)]

    sums = F.array(*[F.sum(p) for p in parts])

    def spread(found: DataFrame, key: str) -> DataFrame:
        """Adds ``n``, the counts of each value of ``key``; rows without one are told apart, lest they meet in one task."""
        known = lambda spare: F.struct(F.col(key).alias("value"), spare.alias("spare"))
        counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(sums.alias("n"))
        counts = counts.select(known(F.lit(None).cast("long")).alias("known"), "n")
        return found.withColumn("known", known(F.when(F.col(key).isNull(), F.xxhash64("id")))).join(counts, "known", "left").drop("known")

    def smoothed(n: Column, own: Column, lower: Column) -> Column:
        """Shares of the counts without the document's own part, drawn to ``lower``."""
        rest = F.zip_with(n, own, lambda a, b: F.greatest(a - b, F.lit(0.0)))
        size = F.aggregate(rest, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(rest, lower, lambda a, b: (a + STRENGTH * b) / (size + STRENGTH))

    evidence = ["suffix", "domain", "host", "declared"]
    overall = rows.agg(sums.alias("n"), *[F.count(c).alias(c) for c in evidence]).first()
    total = [n or 0.0 for n in overall["n"]]
    prior = (np.array(total) + 1) / (sum(total) + count)
    found = rows.withColumn("prior", F.array(*[F.lit(float(p)) for p in prior]))
    for level in evidence[:3]:
        if overall[level]:
            found = spread(found, level)
            found = found.withColumn("prior", F.coalesce(smoothed(F.col("n"), F.col("own"), F.col("prior")), F.col("prior"))).drop("n")
    found = spread(found, "declared")
    # How often a text of each language carries this declaration.
    said = F.zip_with("n", "own", lambda a, b: F.greatest(a - b, F.lit(0.0)))
    said = F.zip_with(said, F.array(*[F.lit(float(t)) for t in total]), lambda a, t: F.log((a + 0.5) / (t + 0.5 * count)))
    known = F.coalesce(said, F.array(*[F.lit(0.0)] * count))
    scores = F.zip_with(F.zip_with("evidence", known, lambda a, b: a + b), "prior", lambda a, p: a + F.log(p))
    final = found.withColumn("p", normalised(scores))
    name = lambda column: F.array(*map(F.lit, names))[F.array_position(column, F.array_max(column)).cast("int") - 1]
    return final.select("id", name(F.col("p")).alias("lang"), F.array_max("p").alias("probability"), name(F.col("own")).alias("text_lang"), "declared")


def page_parts(pages: DataFrame) -> DataFrame:
    """The text, declared language, host, domain and address suffix of raw ``pages``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, declared = [], []
            for page in batch["html"].to_pylist():
                mark = DECLARED.search(page or "")
                declared.append(mark[1].lower() if mark else None)
                texts.append(None if page is None else entities.unescape(TAGS.sub(" ", page)))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["host"], pa.array(texts, pa.string()), pa.array(declared, pa.string())], ["id", "host", "text", "declared"])

    host = F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("id"), F.when(host != "", host).alias("host"), F.col("html").cast("string"))
    rows = rows.mapInArrow(split, "id long, host string, text string, declared string")
    return rows.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, by text models fitted to the labelled documents."""
    model = fit_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(page_parts(read_table(spark, data_dir, "pages")), model).withColumnRenamed("id", "page_id")
