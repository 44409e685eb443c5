"""Exact Jaccard join of documents on word n-grams, with a token-group matrix.

Two documents link when their sets of word n-grams have at least a given
Jaccard similarity. The join finds all links without comparing all pairs:

1. Equal sets collapse to one representative.
2. The n-grams of a set are dealt by hash into more bins than two linked sets
   can differ in, so linked sets agree in the whole content of at least one bin.
   All sets with a bin's content gather around the first of them, their leader,
   so two linked sets meet in at least one such star. Stars that lie within another are left out.
3. Inside a star the sets are cut into small groups of similar ones. A matrix
   holds the union of n-grams of each group. The overlap of a set with a union
   bounds its overlap with every member, and only groups that reach the
   overlap a link needs are opened.
4. Links join sets into components. Sets of one component are not compared again.

In a star too large for one task, every set is first compared with the leader. Those that
link are settled and dealt over tasks; only the others travel to all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.components import components
from pitchside.llm.hashes import BASE, LETTERS, mix
from pitchside.llm.line_dedup import is_marked, marked
from pitchside.sources.workspace import stored

#: Ratio of set sizes that share a number of bins.
SIZE_STEP = 1.5
#: Sets per row of the token-group matrix.
GROUP_SETS = 32
#: n-grams of a star, about, that one task holds.
TILE_SHINGLES = 500_000
#: Sets whose bins are packed together.
PACKED_SETS = 2048
#: n-grams, about, of the sets' bins that one task looks through at a time; they have fewer bins.
PART_SHINGLES = 1_000_000

_ALL = (1 << 64) - 1


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse in 64 bits, for texts of up to 2**bits bytes."""
    tables = []
    for base in (BASE, pow(BASE, -1, _ALL + 1)):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        tables.append(np.multiply.accumulate(powers))
    return tables[0], tables[1]


def shingle_hashes(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``n``-grams of words; fewer words count as one n-gram."""
    text = b" ".join(text.lower().split())  # on bytes, both know ASCII only
    if not text:
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(text, np.uint8)
    powers, inverse = _powers(max(16, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(LETTERS[raw] * powers[:len(raw)], out=sums[1:])
    gaps = np.flatnonzero(raw == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(raw)]])
    if len(starts) >= n:
        starts, ends = starts[:len(starts) - n + 1], ends[n - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    # Equal substrings have equal sums once shifted back to the start.
    return np.unique(mix((sums[ends] - sums[starts]) * inverse[starts]))


@lru_cache(maxsize=1024)
def _bins(level: int, similarity: tuple[int, int]) -> tuple[int, int]:
    """For linked sets of a size class: the most elements they differ in, and the number of bins.

    There are enough bins for more than that to have content in nearly every set.
    """
    part, whole = similarity
    differ = int(2 * SIZE_STEP**(level + 1) * (whole - part) / (whole + part) + 1e-6)
    smallest, bins = SIZE_STEP**level * part / whole, differ + 1
    while bins < 4 * differ + 8:
        empty = bins * np.exp(-smallest / bins)
        if bins - empty - 4 * np.sqrt(empty) > differ:
            break
        bins += 1 + bins // 64
    return differ, bins


def bin_contents(shingles: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """Hashes of the bins of a set, such that linked sets have at least one in common.

    Linked sets of sizes a and b differ in at most (a + b)(1 - s) / (1 + s)
    elements, which lie in as many bins at most. A set with content in more
    bins than that shares one of them. The rare set with content in fewer also
    gives its empty bins, since those may be all that it shares. The number of bins is
    set by a size class; a set also joins the next class if a linked set can be there.
    """
    part, whole = similarity
    size, found = len(shingles), []
    if not size:
        return shingles
    level = int(np.floor(np.log(size) / np.log(SIZE_STEP) + 1e-9))
    for k in (level, level + 1):
        if k > level and size * whole < SIZE_STEP**k * part * (1 - 1e-9):
            continue
        differ, bins = _bins(k, similarity)
        where = (mix(shingles + np.uint64(k + 1)) % np.uint64(bins)).astype(np.int64)
        order = np.argsort(where, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(where[order]) != 0])
        filled = where[order][first]
        content = np.add.reduceat(mix(shingles[order] ^ np.uint64(BASE)), first)
        if len(first) <= differ:
            empty = np.setdiff1d(np.arange(bins), filled)
            filled, content = np.r_[filled, empty], np.r_[content, np.zeros(len(empty), np.uint64)]
        found.append(mix(content ^ mix((filled + (k << 40)).astype(np.uint64))))
    return np.concatenate(found)


def link_sets(sets: list[np.ndarray], similarity: tuple[int, int], tile: np.ndarray | None = None) -> np.ndarray:
    """For each of several sets the position of the first of its component, found through a token-group matrix.

    With ``tile`` (False or True for every set) only pairs across the tiles are compared.
    """
    part, whole = similarity
    parent = np.arange(len(sets))
    # Sets whose lowest hashes agree are similar; neighbours in this order form the groups.
    order = sorted(range(len(sets)), key=lambda i: (bool(tile is not None and tile[i]), sets[i][:3].tolist()))
    sizes = np.array([len(sets[i]) for i in order])
    tokens, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    group_of = np.arange(len(order)) // GROUP_SETS
    # The matrix by columns: which groups' unions hold a token.
    cells = np.unique(flat.astype(np.int64) * (group_of[-1] + 1) + np.repeat(group_of, sizes))
    column, group = np.divmod(cells, group_of[-1] + 1)
    edges = np.searchsorted(column, np.arange(len(tokens) + 1))
    label = np.arange(len(order))
    side = None if tile is None else np.array([tile[i] for i in order])
    marked = np.zeros(len(tokens), np.int64)
    for q in range(len(order)):
        own = flat[starts[q]:ends[q]]
        counts = edges[own + 1] - edges[own]
        cell = np.repeat(edges[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        overlap = np.bincount(group[cell], minlength=group_of[-1] + 1)
        marked[own] = 1
        for g in np.flatnonzero(overlap * whole >= part * sizes[q]):
            # Open the group: earlier members that are not in the set's component yet.
            low, high = g * GROUP_SETS, min((g + 1) * GROUP_SETS, q)
            members = low + np.flatnonzero(label[low:high] != label[q])
            if side is not None:
                members = members[side[members] != side[q]]
            if not len(members):
                continue
            offset = starts[members[0]]
            hits = np.concatenate([[0], np.cumsum(marked[flat[offset:ends[members[-1]]]])])
            common = hits[ends[members] - offset] - hits[starts[members] - offset]
            linked = members[common * whole >= part * (sizes[members] + sizes[q] - common)]
            for other in np.unique(label[linked]):
                label[label == max(other, label[q])] = min(other, label[q])
        marked[own] = 0
    for component in np.unique(label):
        members = np.array(order)[label == component]
        parent[members] = members.min()
    return parent


def _set_rows(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            ids, sizes, prints = batch.column(0)[at:at + 256], [], []
            for text in batch.column(1)[at:at + 256].to_pylist():
                shingles = shingle_hashes((text or "").encode(), n)
                sizes.append(len(shingles))
                prints.append((int(shingles.sum(dtype=np.uint64).view(np.int64)),
                               int(np.bitwise_xor.reduce(mix(shingles)).view(np.int64)) if len(shingles) else 0))
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(sizes, pa.int64()), pa.array([p[0] for p in prints], pa.int64()),
                pa.array([p[1] for p in prints], pa.int64())], names=["doc_id", "n_shingles", "sum", "mixed"])


def pack_bins(bins: np.ndarray, ids: np.ndarray) -> tuple[bytes, bytes]:
    """Bins cut to their upper 40 bits, and the steps between their ids byte by byte, which compress well."""
    steps = np.diff(ids, prepend=np.int64(0)).view(np.uint8).reshape(-1, 8)
    return bins.view(np.uint8).reshape(-1, 8)[:, 3:].tobytes(), steps.T.tobytes()


def unpack_bins(bins: bytes, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`pack_bins` was given, but for the lower bits of the bins."""
    steps = np.ascontiguousarray(np.frombuffer(ids, np.uint8).reshape(8, -1).T)
    whole = np.zeros(steps.shape, np.uint8)
    whole[:, 3:] = np.frombuffer(bins, np.uint8).reshape(-1, 5)
    return whole.view(np.uint64)[:, 0], np.cumsum(steps.view(np.int64)[:, 0])


def _bin_rows(batches: Iterator[pa.RecordBatch], n: int, similarity: tuple[int, int], parts: int) -> Iterator[pa.RecordBatch]:
    """The bins of many sets at a time, a row for each of ``parts``; of equal sets among them, those of the first."""
    for batch in batches:
        for at in range(0, batch.num_rows, PACKED_SETS):
            ids = batch.column(0)[at:at + PACKED_SETS].to_numpy()
            seen, owners, bins = set(), [], []
            for own, text in zip(ids, batch.column(1)[at:at + PACKED_SETS]):
                shingles = shingle_hashes(text.as_py().encode(), n)
                content = hashlib.sha256(shingles).digest()
                if len(shingles) and content not in seen:
                    seen.add(content)
                    bins.append(bin_contents(shingles, similarity))
                    owners.append(np.full(len(bins[-1]), own))
            if not bins:
                continue
            flat, owner = np.concatenate(bins), np.concatenate(owners)
            part = (flat % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            flat, owner, edges = flat[order], owner[order], np.searchsorted(part[order], np.arange(parts + 1))
            filled = np.flatnonzero(np.diff(edges))
            packed = [pack_bins(flat[edges[k]:edges[k + 1]], owner[edges[k]:edges[k + 1]]) for k in filled]
            yield pa.RecordBatch.from_arrays([
                pa.array(filled, pa.int64()), pa.array(np.full(len(filled), ids.min()), pa.int64()),
                pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.binary())],
                names=["part", "lowest", "bins", "ids"])


def _leader_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that share a bin with an earlier one, beside the first that has it, from rows ordered by part.

    Of the bins met before only the first owner is held, however many sets share one.
    """
    none = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    current, known, waiting, held = None, none, [], 0

    def settle() -> pa.RecordBatch:
        nonlocal known, waiting, held
        bins, ids = (np.concatenate(x) for x in zip(known, *waiting))
        order = np.argsort(bins, kind="stable")
        bins, ids = bins[order], ids[order]
        first = np.r_[True, bins[1:] != bins[:-1]]
        leaders = ids[first][np.cumsum(first) - 1]
        known, waiting, held = (bins[first], ids[first]), [], 0
        apart = leaders != ids
        pairs = pa.table({"leader": leaders[apart], "doc_id": ids[apart]}).group_by(["leader", "doc_id"]).aggregate([])
        return pa.RecordBatch.from_arrays([pairs[c].combine_chunks() for c in ("leader", "doc_id")], names=["leader", "doc_id"])

    for batch in batches:
        for part, bins, ids in zip(batch.column("part").to_pylist(), batch.column("bins"), batch.column("ids")):
            if waiting and (part != current or held > PART_SHINGLES):
                yield settle()
            if part != current:
                current, known = part, none
            waiting.append(unpack_bins(bins.as_py(), ids.as_py()))
            held += len(waiting[-1][0])
    if waiting:
        yield settle()


def shared_bins(texts: DataFrame, n: int, similarity: tuple[int, int], parts: int) -> DataFrame:
    """Sets that have a bin in common with an earlier one, as ``leader, doc_id``; equal sets may be left out.

    The bins of all sets are far more data than the texts' ids, so they are shuffled
    once, packed, and never stored.
    """
    return (texts.mapInArrow(lambda batches: _bin_rows(batches, n, similarity, parts),
                             "part long, lowest long, bins binary, ids binary")
            .repartition(parts, "part").sortWithinPartitions("part", "lowest")
            .mapInArrow(_leader_rows, "leader long, doc_id long").distinct())


def texts_of(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` is in ``members``, and a few others.

    Joins would shuffle every text to find those; the ids are looked up in a fixed number of bits instead.
    """
    marks = marked(members.select(F.xxhash64("doc_id")))

    @F.pandas_udf("boolean")
    def wanted(ids: pd.Series) -> pd.Series:
        return pd.Series(is_marked(marks, ids.to_numpy()))
    return texts.where(wanted(F.xxhash64("doc_id")))


def widest_stars(stars: DataFrame) -> DataFrame:
    """``stars`` without those whose sets all lie in one star of an earlier leader too, where they are compared anyway.

    Near copies share many bins, and the first set that has a bin is not always the same. Of the stars
    that a leader lies in, only the one with the earliest leader is looked at, so the joins grow with the rows.
    """
    earliest = stars.where("leader < doc_id").groupBy(F.col("doc_id").alias("leader")).agg(F.min("leader").alias("earlier"))
    wide = stars.select(F.col("leader").alias("earlier"), "doc_id", F.lit(True).alias("there"))
    inner = (stars.join(earliest, "leader").join(wide, ["earlier", "doc_id"], "left")
             .groupBy("leader").agg(F.count_if(F.col("there").isNull()).alias("outside")).where("outside = 0"))
    return stars.join(inner, "leader", "left_anti")


def star_tasks(stars: DataFrame, texts: DataFrame, n: int, similarity: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Where the sets of every star are compared, and the links with leaders that are known before.

    A task is a ``leader`` with ``low`` and ``high``. With ``across``, only sets of different ``side`` are compared.
    """
    part, whole = similarity
    large = stored(stars.groupBy("leader").agg(F.sum("n_shingles").alias("size")).where(F.col("size") > TILE_SHINGLES)
                   .select("leader"), "large-stars")

    def near_leader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = lru_cache(maxsize=4)(lambda text: shingle_hashes(text.encode(), n))
        for batch in batches:
            leaders, ids, own, first = (batch.column(c) for c in range(4))
            near = []
            for text, leader in zip(own, first):
                a, b = shingle_hashes(text.as_py().encode(), n), held(leader.as_py())
                common = len(np.intersect1d(a, b, assume_unique=True))
                near.append(common * whole >= part * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([leaders, ids], names=["a", "b"]).filter(pa.array(near, pa.bool_()))

    first = texts.join(large, texts["doc_id"] == large["leader"], "left_semi").dropDuplicates(["doc_id"]).toDF("leader", "leader_text")
    # Written first, so that Spark knows how few they are and leaves the texts where they are.
    followers = stored(stars.join(large, "leader", "left_semi"), "large-star-members")
    near = stored(followers.join(texts, "doc_id").join(stored(first, "leader-texts"), "leader")
                  .select("leader", "doc_id", "text", "leader_text").mapInArrow(near_leader, "a long, b long"), "leader-links")

    settled = near.select(F.col("a").alias("leader"), F.col("b").alias("doc_id"), F.lit(True).alias("settled")).distinct()
    members = stars.join(settled, ["leader", "doc_id"], "left").withColumn("settled", F.coalesce("settled", F.lit(False)))

    def tiles(of: Column) -> Column:
        return F.ceil(F.coalesce(F.sum(F.when(of, F.col("n_shingles"))), F.lit(0)) / TILE_SHINGLES).cast("int")
    counts = members.groupBy("leader").agg(tiles(F.col("settled")).alias("near"), tiles(~F.col("settled")).alias("far"))
    own = F.pmod(F.xxhash64("doc_id"), F.when(F.col("settled"), F.col("near")).otherwise(F.col("far"))).cast("int")

    def task(low: Column, high: Column, side: Column, across: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"), side.alias("side"), across.alias("across"))

    def up_to(count: str, use) -> Column:
        return F.transform(F.filter(F.sequence(F.lit(0), F.col(count)), lambda i: i < F.col(count)), use)
    mine, yes, no = F.col("tile"), F.lit(True), F.lit(False)
    with_near = up_to("near", lambda t: task(t, mine, no, yes))
    with_far = up_to("far", lambda t: task(-1 - F.least(t, mine), F.greatest(t, mine), mine > t, mine != t))
    tasks = F.when(F.col("settled"), up_to("far", lambda t: task(mine, t, yes, yes))).otherwise(F.concat(with_near, with_far))
    placed = members.join(counts, "leader").withColumn("tile", own).select("leader", "doc_id", F.explode(tasks).alias("task"))
    return stored(placed.select("leader", "doc_id", "task.*"), "star-tasks"), near


def similar_documents(docs: DataFrame, n: int = 5, similarity: tuple[int, int] = (4, 5),
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents whose word ``n``-gram sets link, as ``doc_id, n_shingles, component_id``.

    Two documents link when their Jaccard similarity is at least the fraction
    ``similarity``. Words are compared with A-Z in lower case; a text with fewer than
    ``n`` words is one n-gram, and a text without words or a null text is
    empty and linked with nothing. ``component_id`` is the smallest id that links
    reach. Ids must be whole numbers; rows repeated under one id are one document
    with a row each, and null ids form no links between different texts. Other
    columns are ignored, and an empty table gives no rows.
    """
    part, whole = similarity
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = stored(source.mapInArrow(lambda batches: _set_rows(batches, n),
                                    "doc_id long, n_shingles long, sum long, mixed long"), "shingle-sets")
    key = ["n_shingles", "sum", "mixed"]
    classes = stored(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*key)
                     .agg(F.min("doc_id").alias("first")), "shingle-classes")

    # A representative per class, gathered around the first one with the same content in a bin.
    texts = source.where("text is not null")
    shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    pairs = shared_bins(texts.where("doc_id is not null"), n, similarity, 1 + shingles // PART_SHINGLES)
    firsts = sets.join(classes, key).select("doc_id", "first", "n_shingles").distinct()
    found = (stored(pairs, "shared-bins").join(firsts.toDF("leader", "a", "a_size"), "leader")
             .join(firsts.toDF("doc_id", "b", "b_size"), "doc_id").where("a <> b"))
    members = F.array(*[F.struct(F.col("a").alias("leader"), F.col(c).alias("doc_id"), F.col(f"{c}_size").alias("n_shingles"))
                        for c in ("a", "b")])
    stars = stored(found.select(F.explode(members).alias("m")).select("m.*").distinct(), "shingle-stars")
    stars = stored(widest_stars(stars), "widest-stars")
    texts = texts_of(stars, texts)
    placed, links = star_tasks(stars, texts, n, similarity)

    def joined(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        keep = np.unique(ids, return_index=True)[1]  # a repeated row adds nothing
        found = [shingle_hashes(t.encode(), n) for t in block["text"].take(pa.array(keep)).to_pylist()]
        side = block["side"].to_numpy()[keep] if block["across"][0].as_py() else None
        return pa.table({"a": ids[keep], "b": ids[keep][link_sets(found, similarity, side)]})

    links = links.unionByName(placed.join(texts, "doc_id").groupBy("leader", "low", "high")
                              .applyInArrow(joined, "a long, b long"))
    found = components(links).select(F.col("node").alias("first"), "component")
    of_class = stored(classes.join(found, "first", "left")
                      .select(*key, F.coalesce("component", "first").alias("component")), "shingle-components")
    return sets.select("doc_id", *key).join(of_class, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))

