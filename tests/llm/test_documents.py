"""The document operators on small made-up texts, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from learnlytics.llm import class_model, decontaminate, fingerprint, near_dedup, packing, repeats, token_files, toxicity
from learnlytics.llm.tokens import Encoder, default_tokenizer

SPACES = " \t\n\x0b\x0c\r"
# ``id``, ``row`` and ``score`` are extra columns whose names the operators use themselves.
COLUMNS = "doc_id long, text string, id string, row int, score string"


def frame(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", None, None) for i, t in zip(ids, texts)], COLUMNS)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def split_words(text):
    return "".join(" " if c in SPACES else c for c in lower(text)).split(" ")


@pytest.fixture(scope="module")
def texts():
    """Random texts made up for the test: near and exact copies, shared passages, nulls, blanks and a long one."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    out = []
    for _ in range(40):
        own = [rng.choice(words) for _ in range(rng.randint(1, 150))]
        out.append(" ".join(own))
        for _ in range(rng.randint(0, 3)):
            copy = list(own)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
        if rng.random() < 0.3:
            out.append(" ".join(own[:20]) + " " + passage + "\n" + " ".join(own[20:]))
    out += [None, "", "   \t\n", "one", "One", "a b c d", "A b\tc d", "x" * 700, "x" * 450, "日本語 " * 90, "word " * 9000]
    return out


@pytest.mark.parametrize(("share", "options"), [(85, {"threshold": 0.85}), (80, {})])
def test_near_duplicates_equal_all_pairs(spark, texts, share, options):
    sets = []
    for text in texts:
        own = [w for w in split_words(text) if w]
        sets.append({tuple(own[k : k + 5]) for k in range(max(len(own) - 4, min(len(own), 1)))})
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= share * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_dedup.near_duplicates(frame(spark, texts), **options).collect()}
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in got.items()} == {
        k: (len(s), group[k], group[k] == k) for k, s in enumerate(sets)
    }


def test_pipeline_drops_near_copies_from_four_fifths(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    own = [f"w{k}" for k in range(104)]
    copy = [*own[:50], "other", *own[51:90], "another", *own[91:]]  # 90 of 110 shingles are common
    docs = [(k, " ".join(t), "en", "web", 1) for k, t in enumerate([own, copy])]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    assert [r.doc_id for r in pipeline.drop_near_duplicates(spark, docs, "").collect()] == [0]


def test_large_groups_are_compared_in_blocks(spark, texts, monkeypatch):
    whole = near_dedup.near_duplicates(frame(spark, texts)).collect()
    monkeypatch.setattr(near_dedup, "BUCKET_BLOCK", 2)
    monkeypatch.setattr(near_dedup, "FAMILY_BLOCK_BYTES", 900)
    assert sorted(near_dedup.near_duplicates(frame(spark, texts)).collect()) == sorted(whole)


def test_repeats_equal_a_plain_search(spark, texts):
    raw = [(t or "").encode() for t in texts]
    times = Counter(b[s : s + 200] for b in raw for s in range(len(b) - 199))
    expected = []
    for k, b in enumerate(raw):
        gone = bytearray(len(b) + 1)
        for s in range(len(b) - 199):
            if times[b[s : s + 200]] > 1:
                gone[s : s + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(b, gone) if not g)
        runs = sum(1 for s in range(len(b)) if gone[s] and (s == 0 or not gone[s - 1]))
        expected.append((k, len(b), len(b) - len(kept), runs, kept))
    got = repeats.without_repeats(frame(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in got) == expected
    assert any(0 < e[2] < e[1] for e in expected)


def test_short_near_copies_are_not_repeats(spark):
    rng = random.Random(9)
    # Texts made up for the test, little longer than a repeated string, and copies of each with one letter changed.
    texts = []
    for _ in range(700):
        own = [rng.choice("abcd ") for _ in range(rng.randint(198, 216))]
        texts.append("".join(own))
        for _ in range(3):
            copy = list(own)
            copy[rng.randrange(len(copy))] = "x"
            texts.append("".join(copy))
    times = Counter(t[s : s + 200] for t in texts for s in range(len(t) - 199))
    expected = {}
    for k, t in enumerate(texts):
        gone = {p for s in range(len(t) - 199) if times[t[s : s + 200]] > 1 for p in range(s, s + 200)}
        expected[k] = len(gone)
    got = repeats.without_repeats(frame(spark, texts)).select("doc_id", "n_removed").collect()
    assert {r.doc_id: r.n_removed for r in got} == expected
    assert 0 < sum(n > 0 for n in expected.values()) < len(texts)


def test_decontamination_equals_a_plain_search(spark):
    normal = lambda t: "".join(c if c.isdigit() and c < "\x80" or "a" <= c <= "z" or c >= "\x80" else " " for c in lower(t)).split(" ")
    plain = lambda t: [w for w in normal(t) if w]
    rng = random.Random(2)
    # Test items and texts made up for the test.
    items = [(k, " ".join(rng.choice("red blue oak é7 sun".split()) for _ in range(n))) for k, n in enumerate([3, 9, 10, 11, 14, 25])]
    items += [(9, None), (10, ""), (11, "Why? Because."), (2, "seven eight"), (None, "lost item here")]
    docs = [f"start {rng.choice(items[:6])[1].upper()}, end {k}" if k % 3 else "nothing-here" for k in range(40)]
    docs += [None, "", "why!because", "a SEVEN...eight b", "the lost item here", "oak " * 300]
    windows = [(i, own[s : s + 10]) for i, t in items for own in [plain(t)] for s in range(max(len(own) - 9, min(len(own), 1)))]
    expected = {}
    for k, t in enumerate(docs):
        own, hit, names = plain(t), set(), set()
        for i, w in windows:
            for s in range(len(own) - len(w) + 1):
                if own[s : s + len(w)] == w:
                    hit.update(range(s, s + len(w)))
                    names.update([] if i is None else [str(i)])
        expected[k] = len(own), len(hit), sorted(names)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (decontaminate.BLOCK, 3):
        got = decontaminate.benchmark_hits(frame(spark, docs), bench, block=block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected
    for r in got:
        inside = " ".join(docs[r.doc_id][s.start : s.end] for s in r.spans) if r.spans else ""
        assert len(plain(inside)) == r.n_hit


@pytest.mark.parametrize("symbols", [1, 3, 128])
def test_words_with_one_symbol_are_told_apart(monkeypatch, symbols):
    monkeypatch.setattr(decontaminate, "SYMBOLS", symbols)
    # Windows and texts made up for the test; the window without items hits, but names none.
    windows = {(b"red",): {"1"}, (b"red", b"oak"): {"1", "2"}, (b"blue", b"sun", b"sea"): {"3"}, (b"lost",): set()}
    texts = ["Red oak, blue sun", "a blue sun sea red", "sun sea oak", "lost", "", None]
    empty = pa.array([[]] * len(texts), pa.list_(pa.int64())), pa.array([[]] * len(texts), pa.list_(pa.string()))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts), *empty], ["id", "text", "hit", "items"])
    (got,) = decontaminate.scanner(lambda: windows)(iter([batch]))
    assert got["n_words"].to_pylist() == [4, 5, 3, 1, 0, 0]
    assert got["hit"].to_pylist() == [[0, 1], [1, 2, 3, 4], [], [0], [], []]
    assert got["items"].to_pylist() == [["1", "2"], ["1", "3"], [], [], [], []]


def test_symbols_stay_few_with_many_words():
    windows = [(b"a%d" % k, b"b%d" % k) for k in range(3000)]
    automaton, symbols = decontaminate.symbol_automaton(windows)
    assert len(symbols) == 6000 and {*symbols.values()} == {*range(1, decontaminate.SYMBOLS + 1)}
    text = [symbols[w] for w in windows[2999]]
    assert [*automaton.iter(tuple(text))] == [(1, 2)]


def test_fingerprints_follow_the_next_document(spark, texts):
    ids = [3 * k - 50 for k in range(len(texts))]
    got = {r.doc_id: r for r in fingerprint.edit_fingerprints(frame(spark, texts, ids)).collect()}
    assert len(got) == len(texts)
    for k, i in enumerate(ids):
        own, after = texts[k] or "", texts[(k + 1) % len(texts)] or ""
        cut = len(own) // 4
        edited = own[: len(own) - cut] + after[:cut]
        assert got[i].n_chars == len(own) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == fingerprint.fingerprint(own).tobytes().hex()
        assert got[i].near_next == fingerprint.likeness(fingerprint.fingerprint(own), fingerprint.fingerprint(after))
    long = [r for k, r in enumerate(got.values()) if r.n_chars > 400]
    assert np.mean([r.near_edited for r in long]) > 0.2


def test_fingerprint_depends_on_order():
    rng = random.Random(1)
    parts = ["".join(rng.choice("abcdefgh ") for _ in range(60)) for _ in range(20)]
    own = fingerprint.fingerprint("".join(parts))
    # The same content: turning the parts round reverses most pairs, moving one part only a few.
    turned, moved = "".join(reversed(parts)), "".join(parts[1:] + parts[:1])
    assert fingerprint.likeness(own, fingerprint.fingerprint(turned)) < 0.2
    assert fingerprint.likeness(own, fingerprint.fingerprint(moved)) > 0.6


def test_token_files_round_trip(spark, scratch, texts):
    encoder = Encoder(open(default_tokenizer(), encoding="utf-8").read())
    expected, start = [], 0
    for k, text in enumerate(texts):
        ids = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    for unit in ("byte", "bit"):
        docs = frame(spark, texts).repartition(5)
        files = token_files.write_token_files(docs, f"{scratch}/{unit}", default_tokenizer(), unit=unit)
        assert sorted(map(tuple, token_files.read_token_files(spark, files).collect())) == expected


def test_pieces_are_encoded_like_whole_texts():
    rng = random.Random(3)
    encoder = Encoder(open(default_tokenizer(), encoding="utf-8").read())
    odd = ["".join(rng.choice(["a", "'s", " ", " ", "\n", "\t", "1", "é", "!", ".", "…", "　", "日"]) for _ in range(rng.randint(0, 14))) for _ in range(20000)]
    marked = ["".join(rng.choice(["a", " ", "\n", "!", "<|endoftext|>", "<|endoftext", "|>"]) for _ in range(rng.randint(0, 9))) for _ in range(2000)]
    assert encoder.counts(pa.array(["<|endoftext|>", "end <|endoftext|>"])).tolist() == [1, 3]
    for part in (odd[:2500], odd[2000:], marked, ["", None], []):
        ids, offsets = encoder.batch(pa.array(part, pa.string()))
        expected = encoder.encode([t or "" for t in part])
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [e.tolist() for e in expected]
        assert encoder.counts(pa.array(part, pa.string())).tolist() == [len(e) for e in expected]


def test_packing_covers_every_token_once(spark):
    sizes = [None, 0, 1, 64, 65, 700, 12, 30, 30, 30] + [random.Random(k).randint(1, 90) for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long").coalesce(2)
    rows = packing.pack_documents(docs, (16, 32, 64)).collect()
    covered, bins = Counter(), {}
    for r in rows:
        covered[r.doc_id] += r.piece_length
        if r.bin is not None:
            bins.setdefault((r.bin, r.bin_length), []).append((r.bin_offset, r.piece_length))
    assert covered == Counter({k: n or 0 for k, n in enumerate(sizes)})
    assert len({b for b, _ in bins}) == len(bins)
    for (_, length), pieces in bins.items():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= length and (length == 16 or end > length // 2)
    assert sum(sum(n for _, n in p) for p in bins.values()) > 0.9 * sum(length for _, length in bins)


def test_several_lengths_cost_less_than_the_largest_alone():
    draw = np.random.default_rng(5)
    # Where half of all pieces need the largest length, shorter ones save little.
    even, natural = draw.integers(1, 8193, 3000), draw.lognormal(6.2, 1.1, 3000).astype(int).clip(1, 8192)
    for sizes, most in ((even, 1.0), (natural, 0.95), (np.full(500, 1000), 0.95)):
        spent = {}
        for lengths in (packing.LENGTHS, packing.LENGTHS[-1:]):
            bins, offsets, final = packing.pack(sizes, lengths)
            filled = np.bincount(bins, sizes, minlength=len(final))
            assert (filled <= final).all() and set(final) <= set(lengths)
            spent[lengths] = sum(map(packing.cost, final))
        assert spent[packing.LENGTHS] < most * spent[packing.LENGTHS[-1:]]


def test_small_pieces_share_a_bin_with_a_large_one():
    bins, _, final = packing.pack(np.array([900, 60, 64, 2000]), (1024, 2048))
    assert sorted(final) == [1024, 2048] and bins[0] == bins[1] == bins[2] != bins[3]


def test_packed_sequences_hold_the_ids_of_their_documents(spark, texts):
    docs = frame(spark, [*texts, None, "", "word " * 9000], [*range(len(texts)), 900, 901, 902])
    packed = packing.pack_documents(packing.tokenized(docs, default_tokenizer(), ids=True), (64, 256, 1024)).cache()
    encoder = Encoder(open(default_tokenizer(), encoding="utf-8").read())
    expected = {r.doc_id: [*encoder.encode([r.text or ""])[0].tolist(), token_files.END_ID] for r in docs.collect()}
    found = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        found.setdefault(r.doc_id, []).extend(r.tokens)
    assert found == expected
    whole = {r.bin: r for r in packing.sequences(packed).collect()}
    for r in packed.where("bin is not null").collect():
        joined = whole[r.bin]
        assert joined.tokens[r.bin_offset : r.bin_offset + r.piece_length] == r.tokens and r.doc_id in joined.doc_ids
        assert len(joined.tokens) <= joined.bin_length
    assert sum(len(r.tokens) for r in whole.values()) == sum(map(len, expected.values()))


def test_word_model_counts_and_base_score(spark, texts):
    train, rest = texts[::2], texts[1::2]
    known = Counter(w for t in train for w in [*(w for w in split_words(t) if w), "\0end"])
    total, kinds = sum(known.values()), len(known)
    model, counts = class_model.fit_class_model(frame(spark, train))
    assert (model.total, model.distinct) == (total, kinds)
    got = {r.doc_id: r for r in class_model.score_texts(frame(spark, rest), model, counts).collect()}
    for k, text in enumerate(rest):
        own = [*(w for w in split_words(text) if w), "\0end"]
        base = sum(math.log10((known[w] + 1) / (total + kinds + 1)) for w in own)
        assert (got[k].n_tokens, got[k].n_known) == (len(own), sum(known[w] > 0 for w in own))
        assert math.isclose(got[k].base_score, base, rel_tol=1e-9) and got[k].score < 0


def test_exchange_finds_alternating_classes():
    rng = np.random.default_rng(0)
    bigrams = np.zeros((20, 20))
    for _ in range(4000):
        a, b = rng.integers(0, 10), 10 + rng.integers(0, 10)
        bigrams[a, b] += 1
        bigrams[b, a] += 1
    found = class_model.exchange_clusters(bigrams, 2)
    assert len(set(found[:10])) == len(set(found[10:])) == 1 and found[0] != found[10]


def test_best_classes_raise_the_likelihood_most():
    rng = np.random.default_rng(1)
    bigrams, classes = rng.poisson(0.7, (30, 30)).astype(float), 5
    own = np.append(rng.integers(0, classes - 1, 29), classes - 1)

    def table(of):
        member = np.eye(classes)[of]
        return member.T @ bigrams @ member

    member = np.eye(classes)[own]
    alone = np.diag(bigrams)
    others = bigrams - np.diag(alone)
    counts = np.hstack([others @ member, others.T @ member, alone[:, None]])
    word, slot = np.nonzero(counts)
    found = class_model.best_classes(table(own), own, word, slot, counts[word, slot])
    for k in range(29):
        value = [class_model.likelihood(table(np.where(np.arange(30) == k, c, own))) for c in range(classes - 1)]
        assert math.isclose(value[found[k]], max(value), rel_tol=1e-12)
    assert found[29] == classes - 1


@pytest.mark.parametrize("head", [class_model.HEAD, 400])
def test_rare_words_are_placed_by_their_neighbours(spark, monkeypatch, head):
    monkeypatch.setattr(class_model, "HEAD", head)
    rng = random.Random(6)
    # Made-up words of two kinds that take turns; all end alike.
    kinds = [[f"{kind}{k}zz" for k in range(700)] for kind in "pq"]
    texts = [" ".join(rng.choice(kinds[k % 2]) for k in range(60)) for _ in range(600)]
    model, counts = class_model.fit_class_model(frame(spark, texts))
    found = {r.word: r["class"] for r in counts.collect()}
    members = Counter()
    for kind, names in enumerate(kinds):
        hashes, _, _ = class_model.tokens(pa.array([" ".join(names)]))
        members.update((found[h], kind) for h in hashes[:-1].tolist())
    assert sum(max(members[c, 0], members[c, 1]) for c in set(found.values())) >= 0.97 * 1400
    # The same score by hand, whether a word is in the head or joined.
    row = class_model.score_texts(frame(spark, ["p1zz q2zz new p3zz"]), model, counts).first()
    n = {r.word: r.n for r in counts.collect()}
    hashes, endings, _ = class_model.tokens(pa.array(["p1zz q2zz new p3zz"]))
    own = [found.get(h, model.class_of_ending[e]) for h, e in zip(hashes.tolist(), endings)]
    steps = zip([class_model.CLASSES - 1, *own], own, hashes.tolist())
    score = sum(model.transition[a, b] - model.class_size[b] + math.log10(n.get(h, 0) + class_model.PSEUDO) for a, b, h in steps)
    assert math.isclose(row.score, score, rel_tol=1e-9)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    # Neutral stand-ins for abusive words, made up for the test.
    plain, bad = [f"w{k}" for k in range(60)], ["grumph", "blarg", "snork"]
    rows = [(k, " ".join(rng.choice(bad if k % 4 == 0 and rng.random() < 0.1 else plain) for _ in range(80)), int(k % 4 == 0)) for k in range(800)]
    docs, labels = frame(spark, [t for _, t, _ in rows]), spark.createDataFrame([(k, y) for k, _, y in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 600"), labels.where("doc_id < 600"))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.where("doc_id >= 600"), model, ["doc_id"]).collect()}
    right = sum((got[k] >= toxicity.THRESHOLD) == bool(y) for k, _, y in rows[600:])
    assert right >= 0.97 * len(got)
    assert 0 <= model.score(None) == model.score("") < toxicity.THRESHOLD
    none = toxicity.fit_toxicity(docs.limit(0), labels.limit(0))
    assert none.score("anything") == 0.5


def test_empty_tables(spark, scratch):
    docs = frame(spark, [])
    assert near_dedup.near_duplicates(docs).count() == 0
    assert repeats.without_repeats(docs).count() == 0
    assert fingerprint.edit_fingerprints(docs).count() == 0
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_hits(docs, bench).count() == 0
    assert decontaminate.benchmark_hits(frame(spark, ["a b"]), bench).first().n_hit == 0
    files = token_files.write_token_files(docs, f"{scratch}/none", default_tokenizer())
    assert token_files.read_token_files(spark, files).count() == 0
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0
    model, counts = class_model.fit_class_model(docs)
    assert class_model.score_texts(frame(spark, ["a b", None]), model, counts).count() == 2


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{k}" for k in range(80))
    docs = frame(spark, [text, text, "other words", text, None], [4, 4, 4, None, 7])
    rows = sorted((r.doc_id is None, r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect())
    assert rows == [(False, 4, 4, True)] * 3 + [(False, 7, 7, True), (True, None, None, True)]
    assert Counter(r.n_removed > 0 for r in repeats.without_repeats(docs).collect()) == {True: 3, False: 2}
    assert fingerprint.edit_fingerprints(docs).count() == 5


def test_pipeline_keeps_clean_documents(spark, sf0001):
    pipeline = pytest.importorskip("corpus_pipeline") if os.path.exists("corpus_pipeline.py") else pytest.skip("no pipeline here")
    packed = pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() > 0.7 * spark.read.parquet(f"{sf0001}/documents.parquet").count()
