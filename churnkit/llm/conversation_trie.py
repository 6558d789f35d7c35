"""A trie of conversations: which beginnings they share, and how many words that saves.

A model that keeps the state of a beginning it has read needs to read it only
once for all conversations that start with it. The trie has a node for every
distinct sequence of first turns, from the empty one on.

1. Each turn becomes an id of fixed size, and a conversation a path of ids. Equal
   paths are put together, so copies cost no further work.
2. All paths start in one container. A container with too many bytes bursts: the
   ids that its paths share become nodes of their own, its trie head, and the
   paths are dealt to new containers by the next turn id. This repeats until
   every container is small or holds a single path. Containers live on as groups
   of a table, so they burst side by side.
3. The paths of a container are sorted and swept once. Paths with a common
   beginning lie next to each other, so a stack of open nodes is enough.
4. The heads add up what the containers below them found, the deepest ones first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.llm import tables
from churnkit.llm.source_mixing import word_count

#: A turn id: 16 bytes for role and text, and 4 for the number of words in the text.
TURN_BYTES = 20
_WORD_BYTES = 4
_CONTAINER_BYTES = 4 << 20
_ID_RUN_BITS = 8
_ROWS_AT_ONCE = 10_000
_NO_ENDS = sha256(b"").hexdigest()

_NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("above", pa.int64()), ("is_top", pa.bool_()),
])
_NODES_DDL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, above long, is_top boolean"
)
_RESULT = _NODES.names[:8]


def conversation_paths(turns: DataFrame) -> DataFrame:
    """conv_id and path (binary, ``TURN_BYTES`` a turn) for each conversation of ``turns``.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number, null
    first; those with equal numbers by role and text, of which the first 100
    characters and then the id decide. Null roles and texts read as empty. Every
    row is a turn, repeated ones too. Rows without conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    words = F.unhex(F.lpad(F.hex(word_count(text)), 2 * _WORD_BYTES, "0"))
    ids = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.left(text, F.lit(100)).alias("start"), F.concat(digest, words).alias("id")
    )
    in_order = "listagg(id) within group (order by turn asc nulls first, role, start, id)"
    return ids.groupBy("conv_id").agg(F.expr(in_order).alias("path"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _distinct_paths(conversations: DataFrame) -> DataFrame:
    """path, members, least (smallest conv_id) and ends (digest of all ids) of equal conversations.

    The ids of a group are joined into short runs first, which come in order to
    the one task that hashes them, so no task ever holds a whole group.
    """
    run = F.shiftright("conv_id", _ID_RUN_BITS).alias("run")
    runs = conversations.groupBy("path", run).agg(
        F.count("*").alias("members"),
        F.min("conv_id").alias("least"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[tuple] = []
        for path, group in groupby(_rows(batches), key=lambda row: row[0]):
            digest, members, least = sha256(), 0, None
            for _, _, n, first, ids in group:
                digest.update(("," if members else "").encode() + ids.encode())
                members, least = members + n, first if least is None else least
            ready.append((path, members, least, digest.hexdigest()))
            if len(ready) == _ROWS_AT_ONCE:
                yield packed(ready)
                ready = []
        if ready:
            yield packed(ready)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["path", "members", "least", "ends"])

    ordered = runs.repartition("path").sortWithinPartitions("path", "run")
    return ordered.mapInArrow(hashed, "path binary, members long, least long, ends string")


def _shared_beginning(low: bytes, high: bytes) -> bytes:
    """The turn ids that two paths have in common; if they come first and last in a container, all its paths do."""
    size = min(len(low), len(high))
    differs = np.flatnonzero(np.frombuffer(low, np.uint8, size) != np.frombuffer(high, np.uint8, size))
    size = int(differs[0]) if len(differs) else size
    return low[:size - size % TURN_BYTES]


def _heads(rows: DataFrame) -> DataFrame:
    """One row for each container of ``rows``: what its paths share, and its members."""
    bounds = rows.groupBy("container", "depth", "parent_conv_id", "above").agg(
        F.sum("members").alias("members"), F.min("least").alias("least"), F.min("path").alias("low"), F.max("path").alias("high")
    )

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("low").to_pylist(), batch.column("high").to_pylist())
            paths = pa.array([_shared_beginning(*x) for x in both], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], paths], names=[*batch.schema.names[:6], "shared"])

    schema = "container long, depth long, parent_conv_id long, above long, members long, least long, shared binary"
    return tables.stored(bounds.mapInArrow(shared, schema))


def _burst(rows: DataFrame) -> tuple[list[DataFrame], list[tuple[DataFrame, DataFrame]]]:
    """Small containers, and for each round the trie heads with the paths that end there.

    A round bursts all containers that are too large, at the first turn in which their paths differ.
    """
    small, heads = [], []
    while True:
        rows = tables.stored(rows)
        sizes = rows.groupBy("container").agg(F.sum(F.octet_length("path")).alias("size"), F.count("*").alias("n"))
        large = tables.stored(sizes.filter((F.col("size") > _CONTAINER_BYTES) & (F.col("n") > 1)).select("container"))
        if large.isEmpty():
            return [*small, rows], heads
        large = tables.sent_if_small(large)
        small.append(rows.join(large, "container", "left_anti"))
        rows = rows.join(large, "container", "left_semi")
        head = _heads(rows)
        joined = rows.select("container", "path", "members", F.col("least").alias("own_least"), "ends").join(
            tables.sent_if_small(head.drop("members", "parent_conv_id", "above"), 10_000), "container"
        )
        size = F.octet_length("shared")
        rest = F.substr("path", size + 1)
        heads.append((head, joined.filter(F.octet_length("path") == size).select("container", "ends")))
        rows = joined.filter(F.octet_length("path") > size).select(
            F.xxhash64("container", F.substr(rest, F.lit(1), F.lit(TURN_BYTES))).alias("container"),
            (F.col("depth") + size / TURN_BYTES).cast("long").alias("depth"),
            F.col("least").alias("parent_conv_id"),
            F.col("container").alias("above"),
            rest.alias("path"), "members", F.col("own_least").alias("least"), "ends",
        )


def sweep(paths: Iterable[tuple[bytes, int, int, str]]) -> tuple[list, ...]:
    """The trie of sorted, distinct paths, each with its members, smallest id and digest of ids.

    Returns a list for each of parent (its index, -1 for a top), depth, least,
    members, children, leaves, saved words and ends. Parents come before their children.
    """
    parent, depth, least, members, words, ends = [], [], [], [], [], []
    open_: list[int] = []
    before = b""
    for path, n, smallest, ended in paths:
        shared = 0
        while shared < len(before) and before[shared:shared + TURN_BYTES] == path[shared:shared + TURN_BYTES]:
            shared += TURN_BYTES
        del open_[shared // TURN_BYTES:]
        for at in range(shared, len(path), TURN_BYTES):
            parent.append(open_[-1] if open_ else -1)
            depth.append(len(open_))
            words.append(int.from_bytes(path[at + TURN_BYTES - _WORD_BYTES:at + TURN_BYTES]))
            open_.append(len(ends))
            ends.append(_NO_ENDS)
            members.append(0)
            least.append(smallest)
        members[open_[-1]], least[open_[-1]], ends[open_[-1]] = n, smallest, ended
        before = path
    children, leaves, saved = [0] * len(parent), [0] * len(parent), [0] * len(parent)
    for node in range(len(parent) - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * words[node]
        if (up := parent[node]) >= 0:
            members[up] += members[node]
            least[up] = min(least[up], least[node])
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    return parent, depth, least, members, children, leaves, saved, ends


def _swept(containers: DataFrame) -> DataFrame:
    """The nodes of all containers. A task holds one container at a time, or several small ones."""
    columns = ["container", "path", "members", "least", "ends", "depth", "parent_conv_id", "above"]

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[list] = [[] for _ in _NODES]
        for _, group in groupby(_rows(batches), key=lambda row: row[0]):
            first = next(group)
            top_depth, top_parent, above = first[5:]
            rows = (row[1:5] for part in ((first,), group) for row in part)
            parent, depth, least, *counts, ends = sweep(rows)
            made = (
                least, [top_depth + d for d in depth], [top_parent if p < 0 else least[p] for p in parent],
                *counts, ends, [above] * len(parent), [p < 0 for p in parent],
            )
            for column, new in zip(ready, made):
                column += new
            if len(ready[0]) >= _ROWS_AT_ONCE:
                yield packed(ready)
                ready = [[] for _ in _NODES]
        if ready[0]:
            yield packed(ready)

    def packed(ready: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(ready, _NODES.types)], schema=_NODES)

    ordered = containers.select(columns).repartition("container").sortWithinPartitions("container", "path")
    return ordered.mapInArrow(nodes, _NODES_DDL)


def _turn_words(path: Column) -> Column:
    """Words of each turn on a path, from the last bytes of their ids."""
    number = lambda i: F.conv(F.hex(F.substr(path, (i * TURN_BYTES - _WORD_BYTES + 1).cast("int"), F.lit(_WORD_BYTES))), 16, 10)
    return F.transform(F.sequence(F.lit(1), (F.octet_length(path) / TURN_BYTES).cast("int")), lambda i: number(i).cast("long"))


def _head_nodes(head: DataFrame, ended: DataFrame, below: DataFrame) -> DataFrame:
    """The nodes of trie heads: a chain for each head, whose last node has the containers ``below`` as children."""
    sums = below.groupBy(F.col("above").alias("container")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved")
    )
    chain = head.join(sums, "container").join(ended, "container", "left").select("*", F.posexplode(_turn_words(F.col("shared"))).alias("at", "words"))
    from_here = Window.partitionBy("container").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_last = F.col("at") == F.octet_length("shared") / TURN_BYTES - 1
    return tables.stored(chain.select(
        F.col("least").alias("conv_id"),
        (F.col("depth") + F.col("at")).alias("depth"),
        F.when(F.col("at") == 0, F.col("parent_conv_id")).otherwise(F.col("least")).alias("parent_conv_id"),
        F.col("members").alias("n_convs"),
        F.when(is_last, F.col("children")).otherwise(1).alias("n_children"),
        "n_leaves",
        (F.col("saved") + (F.col("members") - 1) * F.sum("words").over(from_here)).alias("saved_tokens"),
        F.when(is_last & F.col("ends").isNotNull(), F.col("ends")).otherwise(_NO_ENDS).alias("ends_sha256"),
        "above",
        (F.col("at") == 0).alias("is_top"),
    ))


def trie_nodes(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of ``conversations`` (conv_id, path), which have distinct ids.

    conv_id is the smallest of those that start so, and parent_conv_id that of
    the beginning one turn shorter (null at the root). n_convs counts the
    conversations, n_children the beginnings one turn longer, n_leaves those
    below that nothing continues. saved_tokens sums, over the node and all below
    it, the words of the last turn times the conversations that needn't read it
    again. ends_sha256 is the digest of the ids, in ascending order and joined by
    commas, of conversations that end here. An empty path counts at the root; an
    empty table has no nodes. The turn ids of one conversation must fit in a
    task: 200 MB for ten million turns.
    """
    root = F.lit(bytearray(TURN_BYTES))
    small, heads = _burst(_distinct_paths(conversations).select(
        F.lit(0).cast("long").alias("container"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(None).cast("long").alias("above"), F.concat(root, "path").alias("path"), "members", "least", "ends",
    ))
    containers = small[0]
    for more in small[1:]:
        containers = containers.unionByName(more)
    nodes = _swept(containers)
    if not heads:
        return nodes.select(_RESULT)
    nodes = result = tables.stored(nodes)
    tops = nodes.filter("is_top").select("above", "n_leaves", "saved_tokens")
    for head, ended in reversed(heads):
        made = _head_nodes(head, ended, tops)
        result = result.unionByName(made)
        tops = tops.unionByName(made.filter("is_top").select(tops.columns))
    return result.select(_RESULT)


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of the ``conversations`` table."""
    return trie_nodes(conversation_paths(tables.conversations(spark, data_dir)))
