"""Near-duplicate documents by MinHash with tensored banding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.llm.bpe import text_slices
from ontime.operators.graph import connected_components
from ontime.workspace import checkpoint_root

SIDE = 8  # hashes in each of the two collections
DEPTH = 3  # minhashes in a hash
PRIME = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each computed once until there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    """One table for all tasks of a Python worker."""
    return WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(32))) * PRIME
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words, with A-Z
    in lower case; of all its words if it has fewer, none if it has none."""
    words = text.lower().split()
    each = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    width = min(width, len(each))
    if not width:
        return each
    runs = np.full(len(each) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mixed(runs + each[i : len(each) - width + 1 + i])
    return np.unique(runs)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, content, left, right): the set's size, its digest
    and two collections of ``SIDE`` hashes, each of ``DEPTH`` minhashes."""
    seeds = mixed(np.arange(1, 2 * SIDE * DEPTH + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, content, hashes = [], [], np.zeros((len(batch), 2 * SIDE), np.uint64)
            for start, texts in text_slices(batch, "text"):
                for row, text in enumerate(texts, start):
                    found = shingles(text, width)
                    sizes.append(len(found))
                    content.append(xxhash.xxh128_digest(found.tobytes()))
                    if len(found):
                        lowest = np.array([((found ^ s) * PRIME).min() for s in seeds]).reshape(-1, DEPTH)
                        hashes[row] = mixed(mixed(mixed(lowest[:, 0]) + lowest[:, 1]) + lowest[:, 2])
            flat = hashes.view(np.int64).reshape(len(batch), 2, SIDE)
            side = lambda i: pa.FixedSizeListArray.from_arrays(pa.array(flat[:, i].ravel()), SIDE).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(content, pa.binary()), side(0), side(1)],
                ["doc_id", "n_shingles", "content", "left", "right"],
            )

    schema = "doc_id long, n_shingles long, content binary, left array<long>, right array<long>"
    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(sign, schema)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """(node, shingles): each text's shingle hashes, packed."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch, "text", 1 << 20):
                sets = pa.array([shingles(t, width).tobytes() for t in texts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(start, len(texts)), sets], ["node", "shingles"])

    return docs.mapInArrow(collect, "node long, shingles binary")


def alike(percent: int) -> Column:
    """Whether the packed sets ``a`` and ``b`` share ``percent`` of their union."""

    @F.arrow_udf("boolean")
    def reach(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return reach("a", "b")


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, node, n, rest): the rarest shingles of each of ``sets``
    (node, shingles), with the number of its shingles from there on.

    Two sets that share ``percent`` of their union have one of these in common,
    if each gives as many as it may lack, and one more.  Shingles that one set
    alone has count among the rarest but are left out.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, packed in zip(batch.column("node"), batch.column("shingles")):
                found = np.frombuffer(packed.as_buffer(), np.int64)
                same = lambda x: pa.array(np.full(len(found), x, np.int64))
                yield pa.RecordBatch.from_arrays([same(node.as_py()), same(len(found)), pa.array(found)], ["node", "n", "shingle"])

    spelled = sets.select("node", "shingles").mapInArrow(spell, "node long, n long, shingle long")
    common = spelled.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    by_node = Window.partitionBy("node")
    rest = F.count(F.lit(1)).over(by_node) - F.row_number().over(by_node.orderBy("texts", "shingle")) + 1
    return spelled.join(common, "shingle").withColumn("rest", rest).where(f"rest >= ceil(n * {percent} / 100)").select("shingle", "node", "n", "rest")


def meetings(rare: DataFrame, components: DataFrame, percent: int, everyone: bool) -> DataFrame:
    """(src, dst, m, n): pairs of nodes of different components that may share
    ``percent`` of their union, judged by :func:`rare_shingles`.

    The first rare shingle that both have must leave enough others after it in
    either set, so an edited copy with too many shingles of its own meets none
    of the other copies.  Of the nodes with one shingle only those outside its
    largest component need to meet the others: all of them, or only the two of
    the largest component that have most shingles left and the highest hash.
    """
    rows = rare.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = rows.groupBy("shingle", "component").agg(
        F.count(F.lit(1)).alias("size"),
        F.max(F.struct("rest", F.xxhash64("node", "shingle").alias("hash"), "node", "n")).alias("fullest"),
        F.max(F.struct(F.xxhash64("node", "shingle").alias("hash"), "node", "n", "rest")).alias("random"),
    )
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("size", "component", "fullest", "random")).alias("largest"), F.count(F.lit(1)).alias("parts"))
    largest = largest.where("parts > 1").select("shingle", "largest.*")
    few = rows.join(largest.select("shingle", F.col("component").alias("main")), "shingle").where("component != main")
    few = few.select("shingle", F.col("node").alias("src"), "component", F.col("n").alias("m"), F.col("rest").alias("left"))
    if not everyone:
        both = F.explode(F.array(*[F.struct(f"{c}.node", f"{c}.n", f"{c}.rest") for c in ("fullest", "random")]))
        rows = largest.select("shingle", "component", both.alias("one")).select("shingle", "component", "one.*")
    others = rows.select("shingle", F.col("node").alias("dst"), F.col("component").alias("other"), "n", "rest")
    enough = f"{100 + percent} * least(left, rest) >= {percent} * (m + n)"
    return few.join(others, "shingle").where("component != other").where(enough).select("src", "dst", "m", "n")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles share
    ``percent`` of their union; component_id is the smallest doc_id that links
    reach and ``kept`` marks the document that has it.

    Equal sets are one node.  The key of each of the ``SIDE ** 2`` tables
    combines one hash of the left and one of the right collection, so 48
    minhashes do the work of 384.  Nodes that share a key are compared on
    their full sets.  A pair at the threshold shares no key with a chance of
    0.6%, one at 90% similarity with less than one in 10,000.

    First each node meets two hubs among all that share a key with it: the one
    that shares most keys with most nodes, as the original of many edited copies
    does, and the one with the highest hash.  This joins groups of copies of any
    size.  Of the nodes that share a key but no component yet, all those meet
    whose rare shingles can't rule a link out (:func:`meetings`), after some
    of them have met in the same way to join most of what belongs together.

    A text without words (null, empty) is linked with nothing.  Rows with one
    doc_id count as one document; rows without a doc_id are kept and have no
    component.  Other columns are ignored and an empty table gives an empty
    result.
    """
    checkpoint_root(docs.sparkSession)
    signed = signatures(docs, width).checkpoint()
    nodes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("content").agg(
        F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "left", "right")]
    )
    keys = F.expr("flatten(transform(left, (a, i) -> transform(right, (b, j) -> xxhash64(i, j, a, b))))")
    tables = nodes.select("node", "n_shingles", F.explode(keys).alias("key"))
    shared = tables.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    open_ = tables.join(shared, "key").checkpoint()
    involved = open_.select("node").distinct()
    texts = docs.select(docs["doc_id"].cast("long").alias("node"), docs["text"]).join(involved, "node")
    sets = shingle_sets(texts, width).checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        """(src, dst) of the pairs (src, dst, m, n) that are alike."""
        close = pairs.where(f"100 * least(m, n) >= {percent} * greatest(m, n)").select("src", "dst").distinct()
        left, right = sets.toDF("src", "a"), sets.toDF("dst", "b")
        return close.join(left, "src").join(right, "dst").where(alike(percent)).select("src", "dst")

    def apart(components: DataFrame) -> DataFrame:
        """The nodes that share a key with a node of another component."""
        rows = open_.join(components, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
        spread = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        return rows.join(spread, "key", "left_semi").select("node").distinct()

    popular = open_.groupBy("node").agg(F.sum("n").alias("popularity"))
    this = lambda *order: F.max(F.struct(*order, F.xxhash64("node").alias("hash"), "node", "n_shingles"))
    hubs = open_.join(popular, "node").groupBy("key").agg(this("popularity").alias("popular"), this().alias("random"))
    met = open_.join(hubs, "key").groupBy("node", "n_shingles").agg(F.max("popular").alias("popular"), F.max("random").alias("random"))
    hub = F.explode(F.array(*[F.struct(f"{c}.node", f"{c}.n_shingles") for c in ("popular", "random")]))
    stars = met.select(F.col("node").alias("src"), F.col("n_shingles").alias("m"), hub.alias("hub"))
    links = linked(stars.select("src", F.col("hub.node").alias("dst"), "m", F.col("hub.n_shingles").alias("n")).where("src != dst")).checkpoint()
    components = connected_components(links)
    rare = rare_shingles(sets.join(apart(components), "node", "left_semi"), percent).checkpoint()
    some = linked(meetings(rare, components, percent, everyone=False)).checkpoint()
    # For now only nodes without any link so far join the component they met.
    new = some.join(components.toDF("dst", "component"), "dst").join(components.select(F.col("node").alias("src")), "src", "left_anti")
    joined = components.union(new.groupBy("src").agg(F.min("component"))).checkpoint()
    others = linked(meetings(rare, joined, percent, everyone=True)).checkpoint()
    if not (some.isEmpty() and others.isEmpty()):
        components = connected_components(links.union(some).union(others))
    same = nodes.select("content", "node").join(components, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node", "doc_id")).otherwise(F.col("doc_id"))
    return signed.join(same, "content", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
