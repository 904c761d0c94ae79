"""The Merkle manifest against a plain recursive version, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from learnlytics.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root over ``nodes`` and, for each, its siblings by level as (left, right)."""
    proofs, owner = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in owner[k]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        owner = [[leaf for k in run for leaf in owner[k]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


def plain(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for key, lang, text in rows:
        trees.setdefault(lang, []).append((key is not None, key or 0, digest(field(key) + field(lang) + field(text)), key))
    order = sorted(trees, key=lambda v: (v is not None, (v or "").encode()))
    found = {lang: climb([leaf for _, _, leaf, _ in sorted(trees[lang])]) for lang in order}
    root, tops = climb([found[lang][0] for lang in order])
    out = []
    for lang, above in zip(order, tops):
        subroot, proofs = found[lang]
        for (_, _, leaf, key), proof in zip(sorted(trees[lang]), proofs):
            out.append((str(key), leaf, subroot, root, "".join(a + b for a, b in proof + above)))
    return sorted(out)


# One language above a block, one at an exact power of the fan-out, a lone row, null and repeated values.
SIZES = {"en": 1100, "de": 512, "é": 1, None: 70, "": 9, **{f"x{k}": k for k in range(1, 70)}}


@pytest.mark.parametrize("levels", [1, 2, manifest.LEVELS])
def test_manifest_equals_a_plain_tree(spark, levels):
    rng = random.Random(levels)
    rows = [(rng.randrange(5000), lang, rng.choice(["", None, "Ünï", "text"])) for lang, n in SIZES.items() for _ in range(n)]
    rows += [(None, "en", "x"), (None, "en", None), rows[0], rows[0]]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "z", 1) for r in rows], "doc_id long, lang string, text string, leaf string, block int").repartition(4)
    found = manifest.merkle_manifest(docs, ["doc_id", "lang", "text"], "lang", "doc_id", keep=["doc_id"], levels=levels)
    proof = F.col("proof")
    got = found.select("doc_id", "leaf", "subroot", "root", manifest.siblings(proof).alias("s"), manifest.folded_root(F.col("leaf"), proof).alias("f"),
                       manifest.folded_root(F.sha2("leaf", 256), proof).alias("wrong")).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.s) for r in got) == plain(rows)
    assert all(r.f == r.root != r.wrong for r in got)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None)], "doc_id long, lang string")
    row = manifest.merkle_manifest(one, ["doc_id", "lang"], "lang", "doc_id").first()
    assert row.leaf == row.subroot == row.root == digest("1:1-") and row.proof == []
    assert manifest.merkle_manifest(one.limit(0), ["doc_id", "lang"], "lang", "doc_id").count() == 0
