"""Group documents whose sets of five-word shingles are alike, exactly and without comparing all pairs.

1. Every document is reduced to its shingle set. Equal sets are one from here on.
2. A set's sketch is its k smallest shingle hashes under one hash function.
   Sets that share one of their smallest values meet in that value's list. Members
   of lists that are too long meet in lists of their rarer values instead, of which
   each enters so many that sets that are alike must share one.
3. In a list, the sketches of two sets give an estimate of their similarity.
   Sets that may be alike form loose groups, which are small parts of the corpus.
4. Pages that share a template make large loose groups without being alike. Such
   a group is divided by its members' rarest shingles, of which alike sets share one.
5. Within a group the full sets are compared, and links that reach the
   threshold join documents into components.

Two sets with a similarity of 0.75 miss each other in step 2 with a probability
of about 0.25 ** 12, and sets of up to 64 shingles are estimated exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import tables
from churnkit.llm.grouping import components, in_blocks, map_groups
from churnkit.llm.textarrays import FOLDED_CODES, SpanHash, blocks, mix, powers, word_spans

SHINGLE_WORDS = 5
#: Sets are alike if 100 * intersection >= PERCENT * union.
PERCENT = 75
SKETCH_SIZE = 64
#: Values of a sketch whose lists a set enters.
_LISTED = 12
_LIST_MEMBERS = 4000
#: Estimates have a standard error of 0.06 at most; the margin below the threshold is four of them.
_LOOSE = 0.5
#: Loose groups with more members are divided before full sets are compared.
_GROUP_MEMBERS = 500
#: A task compares sets of at most about so many documents and shingles at once.
_TASK_MEMBERS, _TASK_SHINGLES = 3000, 4_000_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles.

    Upper-case A-Z counts as lower case. A text with fewer than five words has
    one shingle of all its words; one without words has none.
    """
    for block in blocks(texts):
        starts, ends, first = word_spans(block)
        words = mix(SpanHash(block.data, FOLDED_CODES)(starts, ends) ^ mix((ends - starts).astype(np.uint64)))
        factors = powers(0xD6E8FEB86659FD93, SHINGLE_WORDS + 1)[1:]
        n = max(0, len(words) - SHINGLE_WORDS + 1)
        shingles = mix(sum(words[i:n + i] * factors[i] for i in range(SHINGLE_WORDS)))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mix(np.sum(words[a:b] * factors[:b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]


def _smallest(own: np.ndarray) -> np.ndarray:
    """The sketch of a sorted set, as values that fit a signed column."""
    return (own[:SKETCH_SIZE] >> np.uint64(1)).astype(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (a digest of the whole set) and sketch (its smallest hashes, in order)."""
    schema = "doc_id long, n_shingles long, set_id binary, sketch array<long>"
    arrow = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("sketch", pa.list_(pa.int64()))])

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, smallest = [], [], []
            for own in shingle_sets(batch.column(1)):
                sizes.append(len(own))
                ids.append(blake2b(own.tobytes(), digest_size=16).digest())
                smallest.append(_smallest(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(smallest, pa.list_(pa.int64()))],
                schema=arrow,
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketched, schema)


class _Sketches:
    """The sketches of a group's members one after the other, and estimates from their unions."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes, self.ends = values, sizes, np.cumsum(sizes)
        self.starts = self.ends - sizes
        _, self.codes = np.unique(values, return_inverse=True)
        self.marked = np.zeros(len(values) + 1, dtype=np.int32)
        self.last = np.where(sizes < SKETCH_SIZE, np.iinfo(np.int64).max, values[self.ends - 1])

    def maybe_alike(self, i: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others``, all after member i, whose estimated similarity with it is high enough."""
        own = slice(self.starts[i], self.ends[i])
        self.marked[self.codes[own]] = 1
        common = np.add.reduceat(self.marked[self.codes[self.ends[i]:]], self.starts[i + 1:] - self.ends[i])[others - i - 1]
        self.marked[self.codes[own]] = 0
        # The union is known up to the smaller of the two last values, and has all of that sketch.
        whole = np.where(self.last[others] > self.last[i], self.sizes[i], self.sizes[others])
        near = common >= _LOOSE * whole
        found = []
        for j, shared in zip(others[near].tolist(), common[near].tolist()):
            a, b = (i, j) if self.last[i] <= self.last[j] else (j, i)
            seen = self.sizes[a] + np.searchsorted(self.values[self.starts[b]:self.ends[b]], self.last[a], "right")
            if shared >= _LOOSE * (seen - shared):
                found.append(j)
        return np.array(found, dtype=np.int64)


def _link_members(ids: np.ndarray, sketches_: _Sketches, confirm: Callable[[int, int], bool] | None = None) -> pa.Table:
    """Link each member to the smallest id of its component; pairs within one are not compared again."""
    label = np.arange(len(ids))
    for i in range(len(ids) - 1):
        others = i + 1 + np.flatnonzero(label[i + 1:] != label[i])
        for j in sketches_.maybe_alike(i, others).tolist() if len(others) else ():
            if label[j] != label[i] and (confirm is None or confirm(i, j)):
                label[label == label[j]] = label[i]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, ids)
    target = smallest[label]
    return pa.table({"a": ids[ids != target], "b": target[ids != target]})


def _loosely_linked(group: pa.Table) -> pa.Table | None:
    """Links between members of a list whose union sketch shows enough common values."""
    if len(group) < 2:
        return None
    sketch = group["sketch"].chunk(0)
    return _link_members(group["doc_id"].to_numpy(), _Sketches(sketch.flatten().to_numpy(), sketch.value_lengths().to_numpy()))


def _similar(group: pa.Table) -> pa.Table | None:
    """Links between documents of a group whose full sets are alike."""
    sets = list(shingle_sets(group["text"].chunk(0)))
    filled = [i for i, own in enumerate(sets) if len(own)]
    if len(filled) < 2:
        return None
    group, sets = group.take(filled), [sets[i] for i in filled]
    smallest = [_smallest(own) for own in sets]
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum([len(own) for own in sets])[:-1])
    marked, marked_for = np.zeros(len(values), dtype=bool), [0]

    def confirm(i: int, j: int) -> bool:
        if marked_for[0] != i or not marked[codes[i][0]]:
            marked[codes[marked_for[0]]] = False
            marked[codes[i]] = True
            marked_for[0] = i
        common = np.count_nonzero(marked[codes[j]])
        return 100 * common >= PERCENT * (len(codes[i]) + len(codes[j]) - common)

    sizes = np.array([len(own) for own in smallest])
    return _link_members(group["doc_id"].to_numpy(), _Sketches(np.concatenate(smallest), sizes), confirm)


def _rarest_values(sets: DataFrame) -> DataFrame:
    """doc_id and key: of each sketch so many values, common ones last, that sketches of alike sets share one.

    If two sets have all but a part of their values in common, then under any
    order that holds for all sets, the first values of both, one more than that
    part, have one in common. The part is a quarter for whole sets. Sketches of
    larger sets are samples, for which half allows for chance.
    """
    values = sets.select("doc_id", F.explode("sketch").alias("key"))
    common = tables.stored(values.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > _LIST_MEMBERS))
    of_set = values.join(tables.sent_if_small(common), "key").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("n", "key"))).alias("common")
    )
    last = F.coalesce(F.col("common.key"), F.array().cast("array<long>"))
    # The larger of two alike sets has at most a third more shingles, so both sketches are whole sets.
    is_whole = F.col("n_shingles") * 100 <= SKETCH_SIZE * PERCENT
    n_listed = F.floor(F.size("sketch") * F.when(is_whole, 1 - PERCENT / 100).otherwise(1 - _LOOSE)).cast("int") + 1
    ordered = F.concat(F.array_except("sketch", last), last)
    return sets.join(of_set, "doc_id", "left").select("doc_id", F.explode(F.slice(ordered, F.lit(1), n_listed)).alias("key"))


def _inverted_lists(sets: DataFrame) -> DataFrame:
    """key and doc_id of the members of lists with at least two members; long lists are dealt as pairs of blocks."""
    postings = tables.stored(sets.select("doc_id", F.explode(F.slice("sketch", 1, _LISTED)).alias("key")))
    sizes = tables.stored(postings.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"))
    short = postings.join(tables.sent_if_small(sizes.filter(F.col("n") <= _LIST_MEMBERS)).select("key"), "key").select("key", "doc_id")
    long = sizes.filter(F.col("n") > _LIST_MEMBERS)
    if long.isEmpty():
        return short
    # Sets that meet in long lists only are all among the members of these.
    crowded = tables.stored(postings.join(tables.sent_if_small(long).select("key"), "key").select("doc_id").distinct())
    rarest = tables.stored(_rarest_values(tables.stored(sets.join(tables.sent_if_small(crowded), "doc_id"))))
    n_blocks = F.ceil(F.count("*") / _LIST_MEMBERS).alias("n_blocks")
    sizes = tables.stored(rarest.groupBy("key").agg(n_blocks, F.count("*").alias("n")).filter("n > 1").drop("n"))
    listed = rarest.join(tables.sent_if_small(sizes), "key").withColumn("key", F.xxhash64("key"))
    return short.union(in_blocks(listed, "key", "n_blocks", "doc_id").select("key", "doc_id"))


def _shingle_rows(texts: DataFrame) -> DataFrame:
    """A row for each shingle in the set of each text, with the text's group (key), doc_id and n_shingles."""
    schema = "key long, doc_id long, n_shingles long, shingle long"

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, doc_id, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_sets(batch.column(2))):
                same = [np.full(len(own), value, dtype=np.int64) for value in (key, doc_id, len(own))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, same), pa.array(own.view(np.int64))], names=["key", "doc_id", "n_shingles", "shingle"])

    return texts.select("key", "doc_id", "text").mapInArrow(listed, schema)


def _rare_first_links(texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all alike texts of each group ``key``, but not texts that share only common shingles.

    Let a group's shingles be ordered by how many of its texts have them. Then
    the first seventh (and one more) of a set and the first quarter (and one
    more) of an alike set that is no smaller have a shingle in common. So every
    set looks up its first quarter among the first sevenths of sets that are at
    most a quarter smaller, and is linked with the smallest doc_id listed there.
    Shingles of one text only come first and are never looked up.
    """
    rows = tables.stored(_shingle_rows(texts))
    common = tables.stored(rows.groupBy("key", "shingle").agg(F.count("*").alias("n_texts")).filter("n_texts > 1"))
    sets = rows.join(common, ["key", "shingle"]).groupBy("key", "doc_id", "n_shingles").agg(
        F.array_sort(F.collect_set(F.struct("n_texts", "shingle"))).alias("shared")
    )
    n_alone = F.col("n_shingles") - F.size("shared")
    first = lambda part: (F.floor(F.col("n_shingles") * (100 - PERCENT) / part) + 1 - n_alone).cast("int")
    # Sizes of alike sets lie in the same class or in two that follow each other.
    size_class = F.floor(F.log("n_shingles") / F.log(F.lit(101 / PERCENT)))
    looked_up = sets.withColumn("n_first", first(100)).filter("n_first > 0").select(
        "key", "doc_id", size_class.alias("own_class"), first(100 + PERCENT).alias("n_listed"),
        F.posexplode(F.slice("shared.shingle", F.lit(1), F.col("n_first"))).alias("place", "shingle"),
    )
    looked_up = tables.stored(looked_up)
    place = ["key", "shingle", "size_class"]
    smallest = looked_up.filter("place < n_listed").withColumnRenamed("own_class", "size_class").groupBy(place).agg(F.min("doc_id").alias("b"))
    classes = F.explode(F.array("own_class", F.col("own_class") - 1)).alias("size_class")
    return looked_up.select("key", "shingle", "doc_id", classes).join(smallest, place).select(F.col("doc_id").alias("a"), "b")


def _groups_to_compare(loose: DataFrame, docs: DataFrame) -> DataFrame:
    """key and node: the loose groups (component, node), large ones divided into smaller groups."""
    sizes = loose.groupBy("component").agg(F.count("*").alias("n_members"))
    sized = tables.stored(loose.join(sizes, "component").select(F.col("component").alias("key"), "node", "n_members"))
    large = tables.stored(sized.filter(F.col("n_members") > _GROUP_MEMBERS).select("key", F.col("node").alias("doc_id")))
    small = sized.filter(F.col("n_members") <= _GROUP_MEMBERS).select("key", "node")
    if large.isEmpty():
        return small
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(tables.sent_if_small(large), "doc_id")
    return small.union(components(_rare_first_links(texts)).select("component", "node"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to. Null, empty and
    blank texts have no shingles and are linked with nothing. Rows with the same
    doc_id count as linked. Other columns are not read.
    """
    sketched = tables.stored(sketches(docs))
    classes = tables.stored(
        sketched.filter("n_shingles > 0").groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first"))
    )
    sets = classes.select("first.*")
    members = sets.select("doc_id", "sketch").join(tables.sent_if_small(tables.stored(_inverted_lists(sets))), "doc_id")
    loose = components(map_groups(members, "key", _loosely_linked, "a long, b long"))

    groups = _groups_to_compare(loose, docs)
    grouped = tables.stored(groups.join(sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node"))
    n_blocks = F.ceil(F.greatest(F.count("*") / _TASK_MEMBERS, F.sum("n_shingles") / _TASK_SHINGLES)).alias("n_blocks")
    placed = tables.stored(
        grouped.join(grouped.groupBy("key").agg(n_blocks), "key").select("key", F.col("node").alias("doc_id"), "n_blocks")
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(tables.sent_if_small(placed), "doc_id")
    similar = map_groups(in_blocks(texts, "key", "n_blocks", "doc_id"), "key", _similar, "a long, b long")
    exact = tables.stored(components(similar))

    of_set = classes.select("set_id", F.col("first.doc_id").alias("node")).join(exact, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return sketched.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest doc_id stays."""
    dropped = near_duplicate_groups(docs).filter("NOT kept").select(F.col("doc_id").alias("__dropped"))
    return docs.join(tables.stored(dropped), F.col("doc_id") == F.col("__dropped"), "left_anti")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the ``documents`` table."""
    return near_duplicate_groups(tables.documents(spark, data_dir))
