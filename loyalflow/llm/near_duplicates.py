"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Instead of hashing every table's key afresh, a
small collection of half keys (a few minhashes each) is computed, and each pair of half keys
forms the key of one table. Documents of equal sets form a class first. A half key that only
one class has can't be part of a shared key, so most documents leave before any pair is made.

Tables with shared keys give candidates. Never are all pairs of a bucket formed: each member
meets one pivot of fitting size, and links found are confirmed on the full sets. In the next
round the pivot comes from the bucket's largest component and meets only members outside it, and
rounds go on until one of all tables finds no link. Similar documents share many tables (about a
quarter at the least similarity), hence many pivots. Each round links whole components of the
rounds before. No pair is confirmed twice, and only the sets of new pairs are moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.components import connected_components
from loyalflow.llm.storage import Scratch, stored
from loyalflow.llm.text import Words, blocks, mix, split_words, window_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 80  # percent
HALF_KEYS = 14
HASHES_PER_HALF = 3
#: The first rounds take one in so many buckets, which link most near copies; later rounds take all.
FIRST_BUCKETS = (32, 4)


def _shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, with their offsets by text.

    A shingle is 48 bits of its words' hash. A text of fewer words is one shingle.
    """
    hashes, counts = word_hashes(words.vocabulary)[words.code], words.counts
    found = []
    for k in range(1, width + 1):
        row = words.row
        n = max(0, len(row) - k + 1)
        inside = row[:n] == row[k - 1 : k - 1 + n]
        if k < width:
            inside &= counts[row[:n]] == k
            if not inside.any():
                continue
        at = np.flatnonzero(inside)
        if k == width:
            shingle = window_hashes(hashes, k)[at]
        else:
            shingle = window_hashes(hashes[at[:, None] + np.arange(k)].reshape(-1), k)[::k]
        found.append(row[at].astype(np.uint64) << np.uint64(48) | shingle >> np.uint64(16))
    keys = np.concatenate([np.empty(0, np.uint64), *found])
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]]
    starts = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), starts


def _classes(shingles: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A 128-bit digest of each set; null for an empty one."""
    full = np.diff(starts) > 0
    out = np.zeros((len(full), 2), np.uint64)
    for k in range(2 if full.any() else 0):
        out[full, k] = mix(np.add.reduceat(mix(shingles ^ np.uint64(k + 1 << 60)), starts[:-1][full]))
    data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(full), [None, pa.py_buffer(np.ascontiguousarray(out))])
    return pc.if_else(pa.array(full), data.cast(pa.binary()), pa.scalar(None, pa.binary()))


def _half_keys(shingles: np.ndarray, starts: np.ndarray, halves: int, hashes: int) -> pa.Array:
    """Half keys of each set, each from the minima of a few hash functions."""
    full = np.diff(starts) > 0
    out = np.zeros((len(full), halves), np.uint64)
    scrambled = mix(shingles)
    factors = mix(np.arange(halves * hashes, dtype=np.uint64)) | np.uint64(1)
    for k, factor in enumerate(factors if full.any() else []):
        least = np.minimum.reduceat((scrambled * factor >> np.uint64(32)).astype(np.uint32), starts[:-1][full])
        out[full, k // hashes] = mix(out[full, k // hashes] ^ least)
    ends = pa.array(np.arange(len(full) + 1) * halves, pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(out.reshape(-1).view(np.int64)))


def _source(documents: DataFrame, key: str, text: str) -> DataFrame:
    return documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Size, class and half keys of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            shingles, starts = _shingles(split_words(pc.ascii_lower(block.column("text"))), width)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("key"),
                    pa.array(np.diff(starts), pa.int64()),
                    _classes(shingles, starts),
                    _half_keys(shingles, starts, HALF_KEYS, HASHES_PER_HALF),
                ],
                ["key", "n_shingles", "class", "halves"],
            )

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"key {kind}, n_shingles long, class binary, halves array<long>")


def _shared_keys(sketches: DataFrame, keep: Scratch) -> DataFrame:
    """(bucket, class, n, count) for each pair of half keys that several classes have; they are ``count``."""
    halves = sketches.where("class is not null").select("class", "n_shingles", F.posexplode("halves").alias("place", "half"))
    digest = F.xxhash64("class")
    repeated = halves.groupBy("place", "half").agg(F.min(digest).alias("a"), F.max(digest).alias("b")).where("a != b").select("place", "half")
    members = halves.join(keep(repeated, "repeated_half_keys"), ["place", "half"])
    own = F.map_from_entries(F.collect_set(F.struct("place", "half")))
    members = members.groupBy("class").agg(F.first("n_shingles").alias("n"), own.alias("own")).where(F.size("own") > 1)
    tables = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in combinations(range(HALF_KEYS), 2)))
    keys = (
        members.select("class", "n", "own", F.explode(tables).alias("t"))
        .select("class", "n", F.col("t.i").alias("i"), F.col("t.j").alias("j"), F.col("own")[F.col("t.i")].alias("x"), F.col("own")[F.col("t.j")].alias("y"))
        .where("x is not null and y is not null")
        .select("class", "n", F.xxhash64("i", "j", "x", "y").alias("bucket"))
    )
    keys = keep(keys, "keys")
    shared = keep(keys.groupBy("bucket").count().where("count > 1"), "shared_keys")
    return keep(keys.join(shared, "bucket"), "buckets")


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The shingle sets of the wanted classes, read from one document of each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            shingles, starts = _shingles(split_words(pc.ascii_lower(block.column("text"))), width)
            sets = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([_classes(shingles, starts), sets], ["class", "shingles"])

    texts = docs.join(wanted.select("key"), "key", "left_semi").select("text")
    sets = texts.mapInArrow(cut, "class binary, shingles array<long>")
    return sets.join(wanted.select("class"), "class", "left_semi").groupBy("class").agg(F.first("shingles").alias("shingles"))


def _candidates(
    buckets: DataFrame, components: DataFrame | None, turn: int, percent: int, keep: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Pairs of each bucket's pivot, another one every turn, with its members in other components.

    Sets of too different sizes can't be similar enough and make no pair. Also returns the buckets
    for later turns: once all have taken part, those of two classes or of a single component have
    no pair left.
    """
    rest = buckets
    if turn < len(FIRST_BUCKETS):
        buckets = buckets.where(F.pmod("bucket", F.lit(FIRST_BUCKETS[turn])) == 0)
    buckets = buckets.drop("count")
    if components is None:
        members = buckets.withColumn("component", F.col("class"))
        order = F.xxhash64("class", F.lit(turn))
    else:
        # The least class of a component belongs to it without being listed.
        sizes = components.groupBy("component").count()
        found = components.join(sizes, "component").select(F.col("node").alias("class"), "component", "count")
        found = keep(found.union(sizes.select(F.col("component").alias("class"), "component", "count")), "component_sizes")
        members = keep(buckets.join(found, "class", "left").withColumn("component", F.coalesce("component", "class")), "members")
        order = F.struct(-F.coalesce("count", F.lit(0)), F.xxhash64("bucket", "class", F.lit(turn)))
    pivot = F.min(F.struct(order.alias("o"), "class", "component", "n"))
    pivots = members.groupBy("bucket").agg(pivot.alias("p"), F.min("component").alias("least"), F.max("component").alias("most"))
    pivots = keep(pivots.where("least != most").select("bucket", "p"), "pivots")
    if turn == len(FIRST_BUCKETS):
        rest = keep(rest.where("count > 2").join(pivots, "bucket", "left_semi"), "open_buckets")
    pairs = (
        members.join(pivots, "bucket")
        .where(F.col("component") != F.col("p.component"))
        .where(100 * F.least("n", "p.n") >= percent * F.greatest("n", "p.n"))
        .select(F.least("class", "p.class").alias("a"), F.greatest("class", "p.class").alias("b"))
        .distinct()
    )
    return pairs, rest


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, keep: Scratch) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    wanted = keep(pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct(), "classes_of_pairs")
    sets = sets.join(wanted, "class", "left_semi")
    left, right = (sets.select(F.col("class").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab")
    joined = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return joined.where(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


def _joined(components: DataFrame | None, links: DataFrame, keep: Scratch) -> DataFrame:
    """The components after new links, found from links between the components before."""
    if components is None:
        return connected_components(links, keep)
    of = {x: components.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab"}
    between = links.join(of["a"], "a", "left").join(of["b"], "b", "left").select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    moved = connected_components(between, keep)
    after = components.join(moved.select(F.col("node").alias("component"), F.col("component").alias("into")), "component", "left")
    return keep(after.select("node", F.coalesce("into", "component").alias("component")).union(moved), "components")


def group_near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = SIMILARITY
) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Words stand between ASCII white space, A-Z in lower case. Two documents are linked if
    their shingle sets share at least ``percent`` of their union; groups are what links
    connect. Returns one row per input row: ``key``, n_shingles, component_id (the least key
    of the group) and kept (true for that document). Null, empty and blank texts have no
    shingles and are groups of their own. Other columns are not read.
    """
    docs, keep = _source(documents, key, text), Scratch()
    sketches = keep(_sketches(docs, shingle), "sketches")
    classes = keep(sketches.where("class is not null").groupBy("class").agg(F.min("key").alias("key")), "classes")
    buckets = _shared_keys(sketches, keep)
    wanted = keep(classes.join(buckets.select("class").distinct(), "class", "left_semi"), "candidate_classes")
    sets = keep(_sets(docs, wanted, shingle), "shingle_sets")

    components = tried = None
    for turn in count():
        pairs, buckets = _candidates(buckets, components, turn, percent, keep)
        pairs = keep(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        tried = pairs if tried is None else tried.union(pairs)
        found = keep(_confirmed(pairs, sets, percent, keep), "confirmed")
        if not found.isEmpty():
            components = _joined(components, found, keep)
        elif turn >= len(FIRST_BUCKETS):
            break

    least = classes.select("class", F.col("key").alias("least"))
    if components is not None:
        groups = least.join(components.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
        groups = keep(groups, "groups")
        first = groups.groupBy("component").agg(F.min("least").alias("least"))
        least = groups.drop("least").join(first, "component").select("class", "least")
    out = sketches.select("key", "n_shingles", "class").join(keep(least, "least_keys"), "class", "left")
    component = F.coalesce("least", "key")
    out = out.select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"), (F.col("key") == component).alias("kept")
    )
    out = stored(out, "near_duplicates")
    keep.delete()
    return out
