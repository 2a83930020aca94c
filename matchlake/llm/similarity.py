"""Jaccard join of documents on word n-grams, through groups with token unions.

Each document is the set of its word n-grams. Two documents link if their sets are
similar enough; the join finds the components of all links, in four steps:

1. Candidates. Two sets that are similar differ in few tokens only. Split the
   token space into more parts than that, and some parts hold the same tokens
   in both. Tasks send one hash for each part of each set; only hashes that
   different sets share are kept. Equal sets count as one from here on.
2. Hubs. In a family of near copies most sets are like the one they were made from.
   Each set is compared with one other only: the set, among those it shares parts
   with, whose own parts are the most common. What links is one component.
3. Groups. Parts whose sets are all in one component are done with. The sets of the
   others are sorted by the most common part they hold and cut into small groups, so
   that texts made of the same passages meet in few groups. Each group stores
   its members' tokens, sorted: the group's token union with the members that hold
   each token. A set is compared with a group only if the group holds another
   component and as many of the set's parts as a similar set would.
4. Bounds and links. A set's overlap with the token union bounds its overlap with any
   member; a group whose bound is too small stays closed. In an open group the exact
   overlap with every member is counted, and as many links are returned as connect
   what is linked. Components of these are components of all links.

Step 1 misses no pair: for sets of up to ``b`` tokens with similarity of at least
``percent``, at most ``d = 2b(100 - percent)/(100 + percent)`` tokens are in one
set only, so at most ``d`` parts differ. There are ``2d + 2`` parts; those that
a set fills, less those that may differ, are the least it shares with a similar set.
The few sets that fill no more parts than may differ send each token as well: two of
them have tokens in common, and one of them shares a part with any other set like it.
Set sizes are grouped in
overlapping classes, since the number of parts depends on size.

Defined results: documents without words have no set, size 0 and no links;
texts of fewer words than an n-gram are one n-gram; repeated rows are linked to
each other like other equal documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.blobs import by_range, pack, unpack
from matchlake.llm.ordering import numbered
from matchlake.llm.ranges import default_blocks
from matchlake.llm.storage import saved
from matchlake.llm.words import SPACED_LOWER, mix, split_words, text_chunks, window_hashes, windows
from matchlake.operators.components import connected_components

GROWTH = 1.5


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text."""
    words = split_words(texts, SPACED_LOWER)
    hashes, at = windows(words, size)
    first = np.searchsorted(at, words.first)
    for d, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        yield window_hashes(words.hashes[a:b], b - a) if 0 < b - a < size else np.unique(hashes[first[d]:first[d + 1]])


def set_id(tokens: np.ndarray) -> int:
    return int(mix(tokens).sum(dtype=np.uint64).view(np.int64))


def part_hashes(tokens: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """One hash for each part of a set, in every size class that the set belongs to.

    Also returns how many of them any similar set has in common with it, at least.
    """
    n, share, out, needs = len(tokens), percent / 100, [], []
    low = percent / (100 - percent)  # smaller sets are similar to equal sets only
    scrambled = mix(tokens)
    number = 0
    while low <= n + 1e-6:
        high = low * GROWTH
        if n <= high / share + 1e-6:
            differing = int((high + high / share) * (100 - percent) / (100 + percent) + 1e-6)
            parts = 2 * differing + 2
            part = (tokens >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            first = np.flatnonzero(np.diff(part, prepend=~part[:1]))
            held = mix(np.add.reduceat(scrambled, first)) + part[first] * np.uint64(0x9E3779B97F4A7C15)
            out.append(mix(held + np.uint64(2 * number)))
            if len(first) <= differing:
                out.append(mix(scrambled + np.uint64(2 * number + 1)))
            # A set this large differs from a similar one in fewer tokens than the largest of its class.
            needs.append(max(1, len(first) - int((n + n / share) * (100 - percent) / (100 + percent) + 1e-6)))
        low, number = high, number + 1
    return (np.concatenate(out), min(needs)) if out else (np.zeros(0, np.uint64), 1)


def _sets(size: int, percent: int):
    def sets(batches):
        for batch in batches:
            found = [(len(s), set_id(s) if len(s) else None, part_hashes(s, percent)[1]) for _, chunk in text_chunks(batch.column("text").to_pylist()) for s in shingle_sets(chunk, size)]
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", "n_shingles", "set_id", "need"])
    return sets


def _parts(size: int, percent: int, ranges: int):
    def send(batches):
        for batch in batches:
            for _, chunk in text_chunks(batch.column("text").to_pylist(), 1 << 23):
                hashes, owners, seen = [], [], set()
                for _, texts in text_chunks(chunk):
                    for tokens in shingle_sets(texts, size):
                        if len(tokens) and (own := set_id(tokens)) not in seen:
                            seen.add(own)
                            hashes.append(part_hashes(tokens, percent)[0])
                            owners.append(np.full(len(hashes[-1]), own, np.int64))
                if not hashes:
                    continue
                every, owner = np.concatenate(hashes), np.concatenate(owners)
                order = np.argsort(every)
                every, owner = every[order], owner[order]
                rows = [(i, pack(every[at]), owner[at].tobytes()) for i, at in by_range(every, ranges)]
                columns = list(zip(*rows)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())], names=["part", "hashes", "owners"])
    return send


def _shared_parts(table: pa.Table) -> pa.Table:
    """Part hashes that more than one set has, with those sets."""
    hashes = np.concatenate([unpack(x) for x in table.column("hashes").to_pylist()])
    owners = np.concatenate([np.frombuffer(x, np.int64) for x in table.column("owners").to_pylist()])
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    new = np.flatnonzero((np.diff(hashes, prepend=~hashes[:1]) != 0) | (np.diff(owners, prepend=~owners[:1]) != 0))
    hashes, owners = hashes[new], owners[new]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    count = np.diff(np.append(first, len(hashes)))
    shared = np.repeat(count > 1, count)
    return pa.table({"shared": hashes[shared].view(np.int64), "set_id": owners[shared]})


def _tokens(size: int):
    def tokens(batches):
        doc_id, held = None, b""
        for batch in batches:
            sets = []
            for own, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                if own != doc_id:  # the rows of a document follow one another
                    doc_id, held = own, next(shingle_sets([text], size)).tobytes()
                sets.append(held)
            yield batch.drop_columns(["text"]).append_column("tokens", pa.array(sets, pa.binary()))
    return tokens


class TokenGroup:
    """The token union of a group, with the members that hold each token."""

    def __init__(self, members: list[np.ndarray]):
        tokens = np.concatenate(members)
        order = np.argsort(tokens, kind="stable")
        self.holders = np.repeat(np.arange(len(members), dtype=np.int32), [len(m) for m in members])[order]
        self.union, first = np.unique(tokens[order], return_index=True)
        self.first = np.append(first, len(tokens))
        self.sizes = np.array([len(m) for m in members])

    def linked(self, tokens: np.ndarray, percent: int) -> np.ndarray:
        """Members similar to the set ``tokens``; none if the union already rules them out."""
        at = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        at = at[self.union[at] == tokens]
        if 100 * len(at) < percent * len(tokens):
            return np.zeros(0, np.int64)
        overlap = np.zeros(len(self.sizes), np.int64)
        for some in np.split(at, range(4096, len(at), 4096)):
            start, n = self.first[some], self.first[some + 1] - self.first[some]
            holders = self.holders[np.repeat(start - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())]
            overlap += np.bincount(holders, minlength=len(self.sizes))
        return np.flatnonzero(100 * overlap >= percent * (self.sizes + len(tokens) - overlap))


def _links(percent: int):
    def links(visits: pa.Table) -> pa.Table:
        asks = visits.column("asks").to_numpy()
        members, queries = visits.filter(~asks), visits.filter(asks)
        out: list[tuple[int, int]] = []
        if members.num_rows and queries.num_rows:
            ids = members.column("doc_id").to_numpy()
            group = TokenGroup([np.frombuffer(t, np.uint64) for t in members.column("tokens").to_pylist()])
            label, place = np.arange(len(ids)), {int(d): i for i, d in enumerate(ids)}
            for doc_id, tokens in zip(queries.column("doc_id").to_pylist(), queries.column("tokens").to_pylist()):
                labels, one = np.unique(label[near], return_index=True) if len(near := group.linked(np.frombuffer(tokens, np.uint64), percent)) else (near, near)
                out += [(doc_id, int(ids[i])) for i in near[one]]
                if len(labels) and (own := place.get(doc_id)) is not None:
                    labels = np.append(labels, label[own])
                if len(labels) > 1:
                    label[np.isin(label, labels)] = labels[0]
        columns = list(zip(*out)) or [[], []]
        return pa.table({"a": pa.array(columns[0], pa.int64()), "b": pa.array(columns[1], pa.int64())})
    return links


def _compared(docs: DataFrame, visits: DataFrame, members: DataFrame, size: int, percent: int, task_tokens: int) -> DataFrame:
    """Links ``a, b`` between the documents of ``visits`` and the ``members`` of the groups they visit.

    Both hold ``doc_id, n_shingles, visited``. The visits of a group are split over
    tasks of about ``task_tokens`` tokens, each with all members of the group.
    """
    tasks = visits.groupBy("visited").agg(F.ceil(F.sum("n_shingles") / task_tokens).cast("int").alias("tasks"))
    roles = visits.join(tasks, "visited").select(
        "doc_id", "visited", F.pmod(F.xxhash64("doc_id"), F.col("tasks")).cast("int").alias("task"), F.lit(True).alias("asks")
    ).unionByName(members.join(tasks, "visited").select(
        "doc_id", "visited", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), F.lit(False).alias("asks")))
    # The rows of a document follow one another, so its shingles are made once for all its roles.
    texts = docs.join(saved(roles, "roles"), "doc_id").select("doc_id", "visited", "task", "asks", "text")
    return saved(texts.mapInArrow(_tokens(size), "doc_id long, visited long, task int, asks boolean, tokens binary")
                 .groupBy("visited", "task").applyInArrow(_links(percent), "a long, b long"), "links")


def _hub_visits(shared: DataFrame, firsts: DataFrame) -> DataFrame:
    """For each set, the one to compare it with first: ``set_id, hub``."""
    common = shared.groupBy("shared").agg(F.count("*").alias("sets"))
    central = shared.join(common, "shared").groupBy("set_id").agg(F.sum("sets").alias("sets")).join(firsts, "set_id").select(
        "set_id", (F.col("sets") / F.col("n_shingles")).alias("central"))
    hubs = shared.join(central, "set_id").groupBy("shared").agg(F.max(F.struct("central", "set_id")).alias("hub"))
    return (shared.join(hubs, "shared").where("hub.set_id <> set_id").groupBy("set_id", F.col("hub.set_id").alias("hub")).agg(F.count("*").alias("n"))
            .groupBy("set_id").agg(F.max(F.struct("n", "hub")).alias("most")).join(firsts, "set_id").where("most.n >= need").select("set_id", "most.hub"))


def _with_components(firsts: DataFrame, links: DataFrame) -> DataFrame:
    """``firsts`` with ``component``, the smallest document linked to the set's first one."""
    components = connected_components(links, "a", "b").withColumnRenamed("node", "first")
    return firsts.join(components, "first", "left").withColumn("component", F.coalesce("component", "first"))


def _group_visits(shared: DataFrame, classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Visits of sets to groups that may link them to another component, and the groups' members."""
    # Of two components the larger is visited, so that a large family asks nobody.
    sizes = classes.groupBy("component").agg(F.count("*").alias("sets"))
    order = classes.join(sizes, "component").select("set_id", "n_shingles", F.struct("sets", "component").alias("of"))
    parts = shared.join(order, "set_id")
    top = parts.groupBy("shared").agg(F.min("of").alias("least"), F.max("of").alias("top")).where("least <> top").drop("least")
    parts = saved(parts.join(top, "shared"), "open-parts")
    able = parts.groupBy("set_id").agg(F.count("*").alias("n")).join(classes, "set_id").where("n >= need").select("set_id", (F.col("n") - F.col("need") + 1).alias("enough"))
    # Two sets with that many parts in common share one of the rarest of each, so passages that many texts hold lead nowhere.
    common = parts.groupBy("shared").agg(F.count("*").alias("sets"))
    own = Window.partitionBy("set_id")
    ranked = parts.join(able, "set_id").join(common, "shared").withColumn("rarity", F.row_number().over(own.orderBy("sets", "shared")))
    rare = saved(ranked.withColumn("near", F.max(F.struct("sets", "shared")).over(own)["shared"]).where("rarity <= enough"), "rare-parts")
    # Sets with the same most common part have much in common: side by side they fill few groups, so whoever shares it visits few.
    near = rare.where("rarity = 1").select("set_id", "near").join(classes, "set_id").select("near", "set_id", F.col("first").alias("doc_id"), "n_shingles")
    members = saved(numbered(near, ["near", "n_shingles", "set_id"], "place").select("set_id", "doc_id", "n_shingles", F.shiftright("place", 7).alias("visited")), "set-groups")
    placed = rare.join(members.select("set_id", "visited"), "set_id")
    held = placed.groupBy("shared", "visited").agg(F.max("of").alias("holds"), F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    asking = rare.where("of < top").select("shared", "set_id", "n_shingles", "of")
    alike = f"100 * most >= {percent} * n_shingles and 100 * n_shingles >= {percent} * least"
    visits = asking.join(held, "shared").where("of < holds").where(alike).select("set_id", "visited").distinct()
    return saved(visits.join(members.drop("visited"), "set_id").select("doc_id", "n_shingles", "visited"), "group-visits"), members.select("doc_id", "n_shingles", "visited")


def similar_documents(docs: DataFrame, size: int, percent: int, task_tokens: int = 1 << 21) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id``.

    Documents link when ``100 * overlap >= percent * union`` of their ``size``-word
    shingle sets. ``component_id`` is the smallest id reachable by links.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).where("doc_id is not null")
    ranges = default_blocks(docs)
    sets = saved(docs.mapInArrow(_sets(size, percent), "doc_id long, n_shingles long, set_id long, need long"), "shingle-sets")
    shared = saved(docs.select("text").mapInArrow(_parts(size, percent, ranges), "part int, hashes binary, owners binary")
                   .repartition(ranges, "part").groupBy("part").applyInArrow(_shared_parts, "shared long, set_id long"), "shared-parts")
    firsts = saved(sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles"), F.max("need").alias("need")), "distinct-sets")

    # A set that shares fewer parts with all others than a similar set would share is out.
    able = shared.groupBy("set_id").agg(F.count("*").alias("n")).join(firsts, "set_id").where("n >= need").select("set_id")
    shared = saved(shared.join(able, "set_id"), "able-parts")
    asked = saved(_hub_visits(shared, firsts), "hub-visits")
    one = lambda key: asked.select(F.col(key).alias("set_id"), F.col("hub").alias("visited")).distinct().join(firsts, "set_id").select(F.col("first").alias("doc_id"), "n_shingles", "visited")
    links = _compared(docs, one("set_id"), one("hub"), size, percent, task_tokens)

    classes = saved(_with_components(firsts.join(able, "set_id", "left_semi"), links), "hub-components")
    links = links.unionByName(_compared(docs, *_group_visits(shared, classes, percent), size, percent, task_tokens))
    classes = _with_components(firsts, links).select("set_id", "component")
    return sets.join(classes, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_per_component(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, columns unchanged."""
    copies = similar_documents(docs, size, percent).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
