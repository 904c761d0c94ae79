"""Web archives and languages of pages."""

from __future__ import annotations

import hashlib
import io
import random

import numpy as np
import pytest

from learnlytics.llm import language, warc
from learnlytics.sources.tables import read_table


@pytest.fixture(scope="module")
def pages(spark):
    # Pages made up for the test, some alike; one holds the bytes that open a gzip member.
    rng = random.Random(9)
    large = ["".join(rng.choice("<p>abc é</p>\r\n") for _ in range(2500)) for _ in range(5)]
    html = [rng.choice(large) for _ in range(60)] + ["short"] * 3 + [None, "", "\x1f\x08 WARC/1.1\r\n\r\n" * 90]
    rows = [(k, f"http://h{k % 3}.example.com/\n{k}" if k % 7 else None, h, "x") for k, h in enumerate(html)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, path string")


@pytest.mark.parametrize("split", [97, 5000, warc.SPLIT_BYTES])
def test_archives_round_trip(spark, scratch, pages, split):
    archives = warc.write_archives(pages.repartition(3), f"{scratch}/warc")
    got = {r.page_id: r for r in warc.read_archives(archives, split_bytes=split).collect()}
    rows = pages.collect()
    assert len(got) == len(rows)
    for r in rows:
        raw = (r.html or "").encode()
        latest = max(o.page_id for o in rows if (o.html or "") == (r.html or ""))
        refers = latest if len(raw) >= 1000 and latest != r.page_id else None
        own = got[r.page_id]
        assert (own.payload_bytes, own.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (own.record_type, own.refers_to) == ("revisit" if refers is not None else "response", refers)
        assert own.payload is None if refers is not None else bytes(own.payload) == raw


def test_every_record_belongs_to_one_range():
    rng = random.Random(1)
    data = b"".join(warc.record(k, None, rng.randbytes(rng.randint(0, 300)) + b"\x1f\x8b\x08" * 5, None) for k in range(40))
    for size in (50, 333, 10_000):
        found = []
        for start in range(0, len(data), size):
            found += [warc.parsed(r)["page_id"] for r in warc.records_in(io.BytesIO(data), start, min(len(data), start + size))]
        assert found == list(range(40))


def test_no_pages(spark, scratch, pages):
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{scratch}/none")).count() == 0


def test_languages_of_held_out_texts(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = language.fit_text_model(docs.where("doc_id % 2 = 0"))
    rest = docs.where("doc_id % 2 = 1").selectExpr("doc_id id", "text", "string(null) declared", "source host", "string(null) domain", "string(null) suffix")
    found = language.identify_languages(rest, model).join(docs.selectExpr("doc_id id", "lang truth"), "id")
    assert found.where("lang = truth").count() >= 0.97 * found.count()


def test_other_evidence_decides_without_text(spark, sf001):
    model = language.fit_text_model(read_table(spark, sf001, "documents"))
    known = [r.text for r in read_table(spark, sf001, "documents").where("lang = 'fr'").limit(20).collect()]
    rows = [(k, t, "fr", "a.example.fr", "example.fr", "fr") for k, t in enumerate(known)]
    rows += [(50, None, None, "a.example.fr", "example.fr", "fr"), (51, "123 456", "fr", None, None, None), (52, "漢字仮名交文 " * 50, None, None, None, None)]
    found = {r.id: r for r in language.identify_languages(spark.createDataFrame(rows, "id long, text string, declared string, host string, domain string, suffix string"), model).collect()}
    assert found[50].lang == found[51].lang == "fr" and found[52].lang == language.UNKNOWN
    assert language.identify_languages(spark.createDataFrame([], "id long, text string, declared string, host string, domain string, suffix string"), model).count() == 0


def test_page_parts(spark):
    # A page made up for the test.
    html = '<HTML class=a LANG="de-AT"><head><title>t</title></head><body><script>var x="<p>"</script>Gr&uuml;n</body>'
    row = language.page_parts(spark.createDataFrame([(1, "https://u:p@Www.Shop.Example.AT:80/x", html)], "page_id long, url string, html string")).first()
    assert (row.declared, row.host, row.domain, row.suffix, row.text.strip()) == ("de", "www.shop.example.at", "example.at", "at", "Grün")


def test_rows_without_an_address_are_spread_and_keep_their_language(spark, sf001):
    docs = read_table(spark, sf001, "documents").where("text is not null").limit(300)
    model = language.fit_text_model(docs, per_language=50)
    assert model.languages[-1] == language.UNKNOWN and np.isfinite(model.table).all()
    rows = docs.selectExpr("doc_id id", "text", "lang declared", "if(doc_id % 3 = 0, 'a.example', null) host", "cast(null as string) domain", "if(doc_id % 2 = 0, 'example', null) suffix")
    found = language.identify_languages(rows, model)
    assert found.count() == found.select("id").distinct().count() == rows.count()
    agree = found.join(docs.selectExpr("doc_id id", "lang truth"), "id").where("truth is not null")
    assert agree.where("lang = truth").count() > 0.9 * agree.count()
