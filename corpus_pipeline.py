"""Crawled documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept. What it returns is written to the shared work folder and read
again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.decontaminate import benchmark_hits
from learnlytics.llm.frames import stored
from learnlytics.llm.language import UNKNOWN, fit_text_model, identify_languages
from learnlytics.llm.near_dedup import near_duplicates
from learnlytics.llm.packing import pack_documents, tokenized
from learnlytics.llm.repeats import without_repeats
from learnlytics.llm.tokens import default_tokenizer
from learnlytics.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row`` that tells apart documents with one id: the id and a hash of the text."""
    return docs.withColumn("row", F.xxhash64("doc_id", "text"))


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops blank documents and those in no known language; ``lang`` becomes the language found."""
    docs = numbered(docs.select(*COLUMNS).where(F.col("text").rlike(r"\S")))
    model = fit_text_model(docs)
    none = F.lit(None).cast("string")
    rows = docs.select(F.col("row").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"), none.alias("domain"), none.alias("suffix"))
    found = identify_languages(rows, model).where((F.col("lang") != UNKNOWN) & (F.col("text_lang") != UNKNOWN))
    found = found.select(F.col("id").alias("row"), F.col("lang").alias("found")).dropDuplicates(["row"])
    return docs.join(found, "row").withColumn("lang", F.col("found")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, that with the smallest id."""
    docs = docs.select(*COLUMNS).withColumn("text_hash", F.xxhash64("text"))
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    return docs.dropDuplicates(["doc_id", "text_hash"]).join(kept, same, "left_semi").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts long passages that occur more than once; documents with nothing left go."""
    cut = without_repeats(docs.select(*COLUMNS), as_text=True)
    cut = cut.withColumn("text", F.col("kept")).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.where(F.col("text").rlike(r"\S")).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    docs = numbered(docs.select(*COLUMNS))
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"), id_col="row")
    return docs.join(hits.where("n_hit > 0").select("row"), "row", "left_anti").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into training sequences: their pieces with token ids and places (``packing.sequences`` joins them)."""
    return pack_documents(tokenized(docs, default_tokenizer(), ids=True))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
