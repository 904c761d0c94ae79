"""File readers: text lines, CSV in three schema regimes, many paths as one input."""

from __future__ import annotations

import os

import pytest

from learnlytics.sources import files
from learnlytics.sources.tables import CHAPTERS, read_table
from learnlytics.sources.workspace import fresh_dir, shared_dir


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_text_lines_from_a_glob(spark, scratch):
    _write(f"{scratch}/logs/a.txt", "WARN: one\nERROR: two\n")
    _write(f"{scratch}/logs/b.txt", "FATAL: three\n")
    lines = files.read_text_lines(spark, [f"{scratch}/logs/*.txt"])
    assert sorted(r.value for r in lines.collect()) == ["ERROR: two", "FATAL: three", "WARN: one"]


def test_csv_regimes(spark, scratch):
    path = _write(f"{scratch}/exams.csv", "student_id,subject,score\n1,Math,71\n2,\"Art, Modern\",40\n")
    header = files.read_csv_header(spark, [path])
    assert [f.dataType.simpleString() for f in header.schema.fields] == ["string"] * 3
    inferred = files.read_csv_inferred(spark, [path])
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "string", "int"]
    assert {r.subject for r in inferred.collect()} == {"Math", "Art, Modern"}


def test_declared_csv_fails_on_bad_integer(spark, scratch):
    good = _write(f"{scratch}/c/good.csv", "1,10\n2,10\n")
    # A deliberately malformed course id, made up for the test.
    bad = _write(f"{scratch}/c/bad.csv", "3,ten\n")
    assert files.read_many(spark, [good], CHAPTERS, "csv").count() == 2
    with pytest.raises(Exception):
        files.read_many(spark, [good, bad], CHAPTERS, "csv").collect()


def test_many_parquet_paths_as_one_input(spark, sf0001, scratch):
    chapters = read_table(spark, sf0001, "chapters")
    chapters.limit(10).write.parquet(f"{scratch}/p/one")
    chapters.write.parquet(f"{scratch}/p/two")
    both = files.read_many(spark, [f"{scratch}/p/one", f"{scratch}/p/two"], CHAPTERS)
    assert both.count() == chapters.count() + 10


def test_shared_folder_comes_from_the_session(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(base + "/x/")
