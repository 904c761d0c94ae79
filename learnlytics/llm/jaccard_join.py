"""Exact Jaccard self-join of word-shingle sets by partitioning the universe of shingles.

Two sets of sizes ``x`` and ``y`` that are to be linked differ in at most ``h``
shingles, a share of ``x + y``. So when all shingles are dealt into ``m`` segments
by their hash, at least ``m - h`` segments hold the same shingles in both sets.
A hash of what a set holds in a segment is a key; linked sets share keys.

* Sizes are cut into bands, each with its own ``m``. A set is indexed in its own
  band, and also in the band below when a partner can be there.
* How a band is indexed follows from costs (``allocation``). Small sets have too
  few shingles for ``h + 1`` telling segments. They get half as many, and each one
  is also indexed without any one of its shingles: then a segment still matches
  when it differs by one, and ``h`` differences can spoil only half as many.
* Larger sets get more than ``h + 1`` segments. Each set then leaves out as many
  as it can spare: first those with the fewest shingles, and last, when all keys are
  counted, a few whose keys are the most common. All sets leave out in one order, so
  two linked sets keep a common key. A passage that stands in a great many documents
  thus rarely brings them together.

Sets joined by the keys left form a family. In each family the full sets are
compared, those of large families in pairs of blocks, so no task holds a whole
family. A parity bitmap gives a least difference and saves most comparisons.
Nothing is estimated: no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.llm.frames import components, stored, whole_groups
from learnlytics.llm.hashing import U64, blocks, mix, text_bytes
from learnlytics.llm.near_dedup import Parts, edge_batch, paired_blocks, set_keys
from learnlytics.llm.sketch import shingle_sets
from learnlytics.sources.tables import read_table

WIDTH = 4
BAND_GROWTH = 2
#: What a nearly empty segment costs, in keys: many sets share it by chance.
WEAK_COST = 50
#: One in this many segments is only left out once it is known how common its key is.
COUNTED_SHARE = 16
FAMILY_BLOCK_SHINGLES = 700_000
#: Bits of the filter for the texts to compare. It has this size whatever the data; when it fills up, more texts are shuffled.
FILTER_BITS = 1 << 26


def most_differences(x: int | np.ndarray, y: int | np.ndarray, share: int) -> int | np.ndarray:
    """The most shingles in which linked sets of ``x`` and ``y`` shingles can differ."""
    return (100 - share) * (x + y) // (100 + share)


def allocation(size: int, differences: int) -> tuple[int, bool]:
    """The cheapest number of segments for sets of ``size``, and whether to index one-deletion neighbours."""
    if not differences:
        return 0, False  # only equal sets are linked

    def cost(segments: int, keys: int, spare: int) -> float:
        load = size / segments
        weak = segments * (1 + load) * math.exp(-load)
        return keys + WEAK_COST * max(0.0, weak + 2 * math.sqrt(weak) - spare)

    counts = np.unique(np.linspace(differences + 1, 2 * differences + 8, 40).astype(int)).tolist()
    options = [(cost(m, m, m - differences - 1), m, False) for m in counts]
    half = differences // 2 + 1
    options.append((cost(half, half + size, 0), half, True))
    return min(options)[1:]


@cache
def bands(share: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least size, the segments and the use of one-deletion neighbours of each band of sizes."""
    low = [1]
    while low[-1] < 1 << 40:
        low.append(max(low[-1] + 1, int(low[-1] * BAND_GROWTH)))
    plans = [allocation(top - 1, most_differences(top - 1, (top - 1) * 100 // share, share)) for top in low[1:]]
    return np.array(low[:-1]), np.array([m for m, _ in plans]), np.array([d for _, d in plans])


def segment_keys(items: np.ndarray, offsets: np.ndarray, share: int, below: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of sorted sets in their own band or the one ``below``: the keys, their offsets and the spare of each set.

    The spare is how many more keys a set may leave out.
    """
    low, segments, deletions = bands(share)
    size = np.diff(offsets)
    band = np.searchsorted(low, size, side="right") - 1
    if below:
        reached = (band > 0) & (share * size <= 100 * (low[band] - 1))
        differ = most_differences(size, low[band] - 1, share)
        band = np.where(reached, band - 1, -1)
    else:
        differ = most_differences(size, size * 100 // share, share)
    count = np.where((band >= 0) & (size > 0), segments[band], 0)
    by_one = deletions[band] & (count > 0)

    own = np.repeat(np.arange(len(size)), size)
    used = count[own] > 0
    items, own = items[used], own[used]
    first = np.concatenate([[0], np.cumsum(count)])
    place = first[own] + ((items >> U64(32)) * count[own].astype(np.uint64) >> U64(32)).astype(np.int64)
    held = np.bincount(place, minlength=first[-1])
    ends = np.cumsum(held)
    codes = mix(items + U64(0x7F4A7C15))
    sums = np.concatenate([[U64(0)], np.cumsum(codes, dtype=np.uint64)])
    sums = sums[ends] - sums[ends - held]
    of = np.repeat(np.arange(len(size)), count)
    salt = mix(((band[of] << 40) + np.arange(first[-1]) - first[of] + 1).astype(np.uint64))
    keys = mix(sums + salt)

    # The emptiest segments go first, in an order that is the same for all sets. What is
    # kept for later is the same for all sets of a band that have as much to spare.
    spare = np.where(by_one, 0, np.maximum(count - differ - 1, 0))
    weak = np.bincount(of[held < 2], minlength=len(size))
    now = np.minimum(spare, np.maximum(weak, spare - 1 - count // COUNTED_SHARE))
    order = np.lexsort((keys, held, of))
    gone = order[np.arange(len(of)) - first[of] < now[of]]
    left = np.ones(len(keys), bool)
    left[gone] = False
    spare = spare - now

    near = by_one[own]
    all_keys = np.concatenate([keys[left], mix(sums[place[near]] - codes[near] + salt[place[near]])])
    all_of = np.concatenate([of[left], own[near]])
    order = np.argsort(all_of, kind="stable")
    return all_keys[order].view(np.int64), np.concatenate([[0], np.cumsum(np.bincount(all_of, minlength=len(size)))]), spare


def common(small: np.ndarray, large: np.ndarray) -> int:
    """The number of elements that two sorted sets have in common."""
    at = np.searchsorted(large, small)
    return int((large[np.minimum(at, len(large) - 1)] == small).sum())


def parity_bits(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of bits for each set: bit ``b`` tells whether an odd number of elements falls on it.

    Two sets differ in at least as many elements as their rows differ in bits.
    """
    sets = len(offsets) - 1
    words = max(4, len(items) // sets // 32)
    bit = ((items & U64(0xFFFFFFFF)) * U64(64 * words) >> U64(32)).astype(np.int64)
    out = np.zeros(sets * words, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    np.bitwise_xor.at(out, owner * words + bit // 64, U64(1) << (bit % 64).astype(np.uint64))
    return out.reshape(sets, words)


def joining_links(items: np.ndarray, offsets: np.ndarray, block: np.ndarray, share: int) -> Iterator[tuple[int, int]]:
    """Links that join the sets of a group into parts; with two blocks, only links across them."""
    bits, size, parts = parity_bits(items, offsets), np.diff(offsets), Parts(len(block))
    across = bool((block != block[0]).any())
    for i in range(len(block)):
        if across and block[i] != block[0]:
            continue
        others = np.flatnonzero(block != block[i]) if across else np.arange(i + 1, len(block))
        others = others[parts.label[others] != parts.label[i]]
        differ = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        near = differ <= most_differences(size[i], size[others], share)
        near &= 100 * np.minimum(size[i], size[others]) >= share * np.maximum(size[i], size[others])
        for j in others[near][np.argsort(differ[near], kind="stable")].tolist():
            if parts.label[i] == parts.label[j]:
                continue
            both = common(*sorted((items[offsets[k] : offsets[k + 1]] for k in (i, j)), key=len))
            if 100 * both >= share * (int(size[i] + size[j]) - both):
                parts.join(i, j)
                yield i, j


def with_ids_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``id`` may be in ``wanted``: all that are, and a few by chance.

    So a join with few rows does not shuffle all texts.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = wanted.select(place.alias("place")).selectExpr("place div 64 AS word", "shiftleft(1L, CAST(place % 64 AS INT)) AS bit")
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"]
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def inside(at: pd.Series) -> pd.Series:
        at = at.to_numpy(np.int64)
        return pd.Series(sent.value[at // 64] >> (at % 64) & 1 == 1)

    return docs.where("id is not null").where(inside(place))


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, width: int = WIDTH) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Rows are linked when their sets of ``width``-word shingles have at least
    ``threshold`` (in whole hundredths) of their union in common;
    ``component_id`` is the smallest id that links lead to. Words are lower-cased
    in A-Z and split at ASCII white space; a text of fewer words is one shingle.
    Texts without words, null ones included, are linked with nothing, and so are
    rows without an id. Rows that repeat an id are judged by their own texts.
    Other columns of ``docs`` are ignored. An empty table gives no rows.
    """
    share = round(100 * threshold)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                items, offsets = shingle_sets(*text_bytes(part["text"]), width)
                columns = [part["id"], pa.array(np.diff(offsets)), pa.array(set_keys(items, offsets))]
                for below in (False, True):
                    keys, ends, spare = segment_keys(items, offsets, share, below)
                    columns += [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys)), pa.array(spare, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "node", "own", "own_spare", "below", "below_spare"])

    columns = "id long, n_shingles long, node long, own array<long>, own_spare long, below array<long>, below_spare long"
    rows = stored(docs.mapInArrow(indexed, columns), "segment-keys")
    named = rows.where("n_shingles > 0 and id is not null").groupBy("node")
    classes = stored(named.agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles")), "shingle-classes")

    # Of equal sets only one is indexed.
    indexes = named.agg(
        F.first(F.array(*[F.struct(F.lit(b).alias("band"), F.col(f"{b}_spare").alias("spare"), F.col(b).alias("keys")) for b in ("own", "below")])).alias("indexes")
    )
    entries = indexes.select("node", F.inline("indexes")).select("node", F.hash("band").alias("band"), F.col("spare").cast("int").alias("spare"), F.explode("keys").alias("key"))
    shared = entries.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("sets > 1")
    commonest = Window.partitionBy("node", "band").orderBy(F.col("sets").desc(), "key")
    kept = shared.withColumn("nth", F.row_number().over(commonest)).where("nth > spare")
    # Keys are nodes of the graph too, so sets with a common key end in one family.
    families = components(kept.select(F.col("node").alias("a"), F.col("key").alias("b")))
    sized = stored(families.join(classes.select("node", "id", "n_shingles"), "node"), "shingle-families")

    count = sized.groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / FAMILY_BLOCK_SHINGLES).cast("long").alias("count"), F.count(F.lit(1)).alias("sets")
    )
    compared = sized.join(count.where("sets > 1").drop("sets"), "root")
    texts = compared.join(with_ids_of(docs, compared), "id").select("root", "node", "count", "text")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["root", "low", "high"]):
            found = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                group = table.slice(a, b - a)
                parts = [shingle_sets(*text_bytes(part["text"]), width) for part in blocks(group, "text")]
                items = np.concatenate([own for own, _ in parts])
                size = np.concatenate([np.diff(ends) for _, ends in parts])
                node = group["node"].to_numpy()
                right = set_keys(items, np.concatenate([[0], np.cumsum(size)])) == node  # an id may also stand at another text
                if right.sum() < 2:
                    continue
                items, size, node = items[np.repeat(right, size)], size[right], node[right]
                links = joining_links(items, np.concatenate([[0], np.cumsum(size)]), group["block"].to_numpy()[right], share)
                found += [(node[i], node[j]) for i, j in links]
            yield edge_batch(found)

    joined = components(paired_blocks(texts, "root", "count").mapInArrow(linked, "a long, b long"))
    joined = joined.join(classes.select("node", "id"), "node")
    smallest = joined.groupBy("root").agg(F.min("id").alias("linked_id"))
    found = classes.select("node", F.col("id").alias("least")).join(joined.join(smallest, "root").select("node", "linked_id"), "node", "left")
    alone = (F.col("n_shingles") == 0) | F.col("id").isNull()
    return (
        rows.select("id", "n_shingles", "node")
        .join(found, "node", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(alone, F.col("id")).otherwise(F.coalesce("linked_id", "least")).alias("component_id"),
        )
    )


def joined_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents that links from 0.85 lead to."""
    return jaccard_groups(read_table(spark, data_dir, "documents"), threshold=0.85)
