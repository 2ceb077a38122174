"""The prefix tree of conversations: which openings they share, and what sharing saves.

A node is a sequence of first turns, known by a digest. Most conversations leave the others
after a few turns, and all prefixes from there on are theirs alone. A count-min sketch of all
digests finds them: an estimate of one is proof, since estimates are never too low. Those tails
become nodes where they are read. Only the other prefixes, which may be shared, are grouped
exactly, without their texts.

Every node is owned by its smallest conversation. If a conversation owns a node, it also owns
its longer prefixes. Sums over a subtree therefore come from sums along each conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalflow.llm.storage import stored

#: Counters in each row of the sketch are this many times the prefixes, up to a bound that keeps
#: the whole sketch at 16 MB. Beyond it more prefixes are grouped exactly; results don't change.
SPACE = 4
LARGEST = 1 << 25
ROWS = 4
SLICE = 1 << 16
#: Conversation ids that are joined to one text before they are hashed in order.
IDS = 256
ROOT = b""
NO_ENDS = sha256().hexdigest()
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_bytes")


def gather_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation (``key``, turns): its (role, text) pairs by turn, null first.

    A null role or text becomes empty. Equal turn numbers are ordered by role, then text;
    repeated rows stay. Rows without a key belong to no conversation.
    """
    filled = lambda name: F.coalesce(F.col(name), F.lit(""))
    row = F.struct(F.col(turn).alias("turn"), filled(role).alias("role"), filled(text).alias("text"))
    grouped = turns.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return grouped.select(key, F.transform("turns", lambda x: F.struct(x["role"], x["text"])).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """The digest of every prefix of a conversation, with the size of the prefix's last text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("turns")
            said = zip(*(pc.fill_null(pc.struct_field(lists.flatten(), name), "").to_pylist() for name in ("role", "text")))
            digests, sizes = [], []
            for length in pc.fill_null(lists.value_lengths(), 0).to_pylist():
                before, own, size = ROOT, [], []
                for role, text in islice(said, length):
                    role, text = role.encode(), text.encode()
                    before = blake2b(b"%s%d:%s%s" % (before, len(role), role, text), digest_size=16).digest()
                    own.append(before)
                    size.append(len(text))
                digests.append(own)
                sizes.append(size)
            columns = [batch.column("conv"), pa.array(digests, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["conv", "path", "bytes"])

    kind = conversations.schema["conv"].dataType.simpleString()
    return conversations.mapInArrow(digest, f"conv {kind}, path array<binary>, bytes array<long>")


def _slots(digests: pa.Array, width: int) -> np.ndarray:
    """The counter of each digest in each row of the sketch, rows one after another."""
    halves = np.frombuffer(b"".join(digests.to_pylist()) or b"", np.uint64).reshape(-1, 2)
    rows = np.arange(ROWS, dtype=np.uint64)
    return ((halves[:, :1] + rows * halves[:, 1:]) % np.uint64(width) + rows * np.uint64(width)).astype(np.int64)


def _sketch(paths: DataFrame, width: int) -> np.ndarray:
    """Which counters were met at least once, and which at least twice, as packed bits.

    No more is needed to prove that a prefix occurs once. Each task sends the slices that it
    has touched, and slices are merged apart from each other.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(ROWS * width, np.uint8)
        for batch in batches:
            at, n = np.unique(_slots(batch.column("path").flatten(), width), return_counts=True)
            counters[at] = np.minimum(2, counters[at] + np.minimum(2, n))
        parts = counters.reshape(-1, SLICE)
        for k in np.flatnonzero(parts.any(axis=1)):
            bits = [np.packbits(parts[k] >= least).tobytes() for least in (1, 2)]
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k]), "once": [bits[0]], "twice": [bits[1]]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(row[name], np.uint8) for name in ("once", "twice"))
                if row["slice"] in merged:
                    before = merged[row["slice"]]
                    once, twice = once | before[0], twice | before[1] | once & before[0]
                merged[row["slice"]] = once, twice
        for k, (once, twice) in merged.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k]), "once": [once.tobytes()], "twice": [twice.tobytes()]})

    schema = "slice long, once binary, twice binary"
    sketch = np.zeros((ROWS * width // SLICE, SLICE // 8), np.uint8)
    for row in paths.select("path").mapInArrow(count, schema).repartition("slice").mapInArrow(merge, schema).select("slice", "twice").collect():
        sketch[row["slice"]] = np.frombuffer(row["twice"], np.uint8)
    return sketch.reshape(-1)


def _screened(paths: DataFrame) -> DataFrame:
    """``paths`` with the depth from which on a conversation is proven to be alone (0: nowhere)."""
    prefixes = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    width = SLICE
    while width < min(LARGEST, SPACE * prefixes):
        width *= 2
    repeated = paths.sparkSession.sparkContext.broadcast(_sketch(paths, width))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("path")
            slots = _slots(lists.flatten(), width)
            single = ~(repeated.value[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool).all(axis=1)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            alone = [int(own.argmax()) + 1 if own.any() else 0 for own in np.split(single, ends[:-1])] if len(ends) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone, pa.int32())], [*batch.schema.names, "alone"])

    kind = paths.schema["conv"].dataType.simpleString()
    return paths.mapInArrow(screen, f"conv {kind}, path array<binary>, bytes array<long>, alone int")


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ids of the conversations that end at each node, in ascending order.

    A node may have any number of them. Ids are sorted across tasks and joined to short texts
    first; these are then hashed one after another and never held together.
    """
    kind = ends.schema["conv"].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, convs, begins = batch.column("node").to_pylist(), batch.column("conv"), []
            for k, node in enumerate(nodes):
                if not begins or node != nodes[k - 1] or k - begins[-1] == IDS:
                    begins.append(k)
            texts = [",".join(map(str, convs[begin:end].to_pylist())) for begin, end in zip(begins, [*begins[1:], len(nodes)])]
            columns = [pa.array([nodes[k] for k in begins], pa.binary()), convs.take(pa.array(begins, pa.int64())), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, sha256()
        for batch in batches:
            done = []
            for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if at == node:
                    running.update(b",")
                else:
                    if node is not None:
                        done.append((node, running.hexdigest()))
                    node, running = at, sha256()
                running.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], kind) for k, kind in enumerate((pa.binary(), pa.string()))], ["node", "ends"])
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends": [running.hexdigest()]})

    runs = ends.repartitionByRange("node", "conv").sortWithinPartitions("node", "conv").mapInArrow(join, f"node binary, first {kind}, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends string")


def build_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per node of the prefix tree of ``conversations``, the root included.

    ``conversations`` has one row per integer ``key`` with an array of (role, text) turns, as
    ``gather_turns`` makes it; no array is a conversation without turns, which ends at the root.
    Returns ``key`` (the node's smallest conversation), depth, parent (that of the node one turn
    shorter, null for the root), n_convs (conversations that begin this way), n_children, n_leaves
    (childless nodes in the subtree), saved_bytes (text bytes of the subtree that need not be
    stored or computed again for all but one conversation) and ends (SHA-256 of the ascending,
    comma-joined keys of conversations that end here). Rows without a key are left out; no
    conversations give no nodes.
    """
    named = conversations.select(F.col(key).alias("conv"), F.col(turns).alias("turns")).where(F.col("conv").isNotNull())
    paths = stored(_screened(stored(_paths(named), "paths")), "screened_paths")
    length, tailed = F.size("path"), F.col("alone") > 0

    # From depth ``alone`` on, a conversation shares nothing: a chain of nodes of its own.
    last = F.col("depth") == length
    chain = paths.where(tailed).withColumn("depth", F.explode(F.sequence("alone", length)))

    def single(table: DataFrame, parent: Column) -> DataFrame:
        ends = F.when(last, F.sha2(F.col("conv").cast("string"), 256)).otherwise(NO_ENDS)
        counts = [F.lit(1), (~last).cast("int"), F.lit(1), F.lit(0)]
        return table.select("conv", "depth", parent.alias("parent"), *(n.cast("long").alias(name) for n, name in zip(counts, COUNTS)), ends.alias("ends"))

    tails = single(chain.where(F.col("depth") > F.col("alone")), F.col("conv"))

    # The prefixes before that may be shared; each conversation meets the node of each of them.
    before = F.when(tailed, F.slice("path", F.lit(1), F.greatest(F.col("alone") - 1, F.lit(0)))).otherwise(F.col("path"))
    steps = paths.select("conv", tailed.alias("tailed"), "bytes", length.alias("length"), F.posexplode(before).alias("place", "node")).select(
        "conv", "tailed", "length", (F.col("place") + 1).alias("depth"), F.col("bytes")[F.col("place")].alias("size"), "node"
    )
    nodes = stored(steps.groupBy("node").agg(F.min("conv").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("longest")), "nodes")
    along = Window.partitionBy("conv").orderBy("depth")
    below = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    owned, final = F.col("owner") == F.col("conv"), F.lead("depth").over(along).isNull()
    leaf = owned & (F.col("longest") == F.col("depth"))
    met = steps.join(nodes, "node").select(
        "conv",
        "depth",
        "node",
        "owner",
        "n_convs",
        F.lag("owner").over(along).alias("above"),
        final.alias("final"),
        F.when(final, F.col("tailed")).otherwise(F.lead(owned).over(along)).cast("long").alias("child"),
        (F.sum(leaf.cast("long")).over(below) + F.col("tailed").cast("long")).alias("leaves"),
        F.sum(F.when(owned, (F.col("n_convs") - 1) * F.col("size")).otherwise(0)).over(below).alias("saved"),
    )
    met = stored(met, "met_nodes")
    shared = met.groupBy("node").agg(
        F.min("owner").alias("conv"),
        F.min("depth").alias("depth"),
        F.min(F.when(owned, F.col("above"))).alias("parent"),
        F.min("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_bytes"),
    )
    ends = _hashed_ends(paths.where(~tailed).select(F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT)).alias("node"), "conv"))
    ends = stored(ends, "ends")
    shared = shared.join(ends, "node", "left").withColumn("ends", F.coalesce("ends", F.lit(NO_ENDS)))

    # The first node of a chain hangs on the last shared one, or on the root.
    hung = met.where("final").select("conv", F.col("owner").alias("parent"))
    heads = single(chain.where(F.col("depth") == F.col("alone")).join(hung, "conv", "left"), F.col("parent"))
    grown = stored(shared.select(*heads.columns).union(heads), "grown_nodes")

    top, everyone = paths.agg(F.min("conv"), F.count(F.lit(1))).first()
    at_root = ends.where(F.col("node") == F.lit(ROOT)).first()
    sums = [F.count(F.lit(1)), F.greatest(F.sum("n_leaves"), F.lit(1)), F.coalesce(F.sum("saved_bytes"), F.lit(0))]
    root = grown.where("depth = 1").agg(*(n.alias(name) for n, name in zip(sums, COUNTS[1:]))).where(F.lit(everyone > 0))
    top = F.lit(top).cast(paths.schema["conv"].dataType)
    root = root.select(
        top.alias("conv"),
        F.lit(0).alias("depth"),
        F.lit(None).cast(paths.schema["conv"].dataType).alias("parent"),
        F.lit(everyone).cast("long").alias("n_convs"),
        *COUNTS[1:],
        F.lit(at_root["ends"] if at_root else NO_ENDS).alias("ends"),
    )
    below_root = grown.withColumn("parent", F.when(F.col("depth") == 1, top).otherwise(F.col("parent")))
    return root.union(below_root).union(tails).withColumnRenamed("conv", key)
