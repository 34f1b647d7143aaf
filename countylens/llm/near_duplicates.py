"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its runs of five words. BagMinHash gives it a
signature whose registers agree with those of another document as often as the
multisets overlap. Each shingle starts Poisson processes over its multiplicity,
which is cut into ranges that double in size, so a shingle that occurs a
thousand times costs about ten processes. Every register keeps the earliest
point that falls to it.

Signatures are cut into bands. Documents with an equal band are compared with
the leader of that band, never all with all, and a link holds only if the exact
overlap of their multisets reaches the threshold. The leader is the document
that shares bands with most others; when bands choose again, those with most
links lead.

Leaders join most of a group cheaply, but two documents far from every leader
are not compared. An exact join finds all links that are left. Two similar texts
share one of the rarest shingles of each, and only shingles that occur in
several groups count, so texts whose group is settled drop out. Texts joined by
rare shingles are compared all with all, as products of matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.llm import bytetext as bt
from countylens.llm.blocks import Block, ask, over_blocks, partitions, stored, write_blocks
from countylens.llm.components import connected_components
from countylens.session import materialise

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two documents with a similarity of 0.8 share one of 20 bands of 5 registers in 99.96 % of cases.
BANDS, BAND_REGISTERS = 20, 5
#: Times that bands choose a leader; an exact join finds the links that are left, so more passes only save it work.
LEADER_PASSES = 2
#: Texts on each side of one task's comparison of all with all.
SIDE = 1024
#: Clusters of up to so many texts share tasks.
SMALL_CLUSTER = 64
#: Shingles with more pairs of texts than this are counted by matrix products, the others pair by pair.
_DENSE_PAIRS = 4096

_ELEMENT = np.uint64((1 << 48) - 1)


def shingle_bags(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, as row * 2^48 + hash in order, and how often each occurs.

    A row of fewer words than a shingle has one of all its words. A row without words has one of its bytes.
    """
    words, first = bt.hashed_words(data, offsets)
    counts = np.diff(first)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(len(counts)), shingles)
    starts = first[rows] + bt.expand(shingles)
    hashes = bt.span_hashes(bt.prefix_hashes(words), starts, starts + np.minimum(counts, size)[rows])
    bare = np.flatnonzero(counts == 0)
    hashes = np.concatenate([hashes, bt.text_hashes(data, offsets[bare], offsets[bare + 1])])
    rows = np.concatenate([rows, bare]).astype(np.uint64)
    return np.unique(rows << np.uint64(48) | hashes >> np.uint64(16), return_counts=True)


def bag_signatures(keys: np.ndarray, counts: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """BagMinHash signature of each row's multiset (rows x registers)."""
    owner = (keys >> np.uint64(48)).astype(np.int64)
    element = bt.mix(keys & _ELEMENT)
    weight = np.bincount(owner, counts, rows)
    # Ranges of multiplicities: 1, 2, 3-4, 5-8 and so on, as many as the count reaches.
    ranges = np.ceil(np.log2(counts)).astype(np.int64) + 1
    process = np.repeat(np.arange(len(keys)), ranges)
    level = bt.expand(ranges)
    rate = np.where(level > 0, 2.0 ** (level - 1), 1.0)
    seed = bt.mix(element[process] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.full(rows * registers, np.inf)
    # Only points before a limit are drawn. It fills all registers of most rows; the others get a later one.
    limit = np.where(weight > 0, registers / np.maximum(weight, 1) * (np.log(registers) + 3), 0.0)
    missing = weight > 0
    while missing.any():
        going = np.flatnonzero(missing[owner[process]])
        time, point = np.zeros(len(going)), 0
        while len(going):
            draw = bt.mix(seed[going] + np.uint64(point))
            time = time - np.log1p(-(draw >> np.uint64(11)).astype(np.float64) / 2.0**53) / rate[going]
            early = time <= limit[owner[process[going]]]
            going, time, draw = going[early], time[early], bt.mix(draw[early])
            span = rate[going].astype(np.uint64)
            place = np.where(level[going] > 0, span + np.uint64(1) + (draw >> np.uint64(32)) % span, np.uint64(1))
            counted = place <= counts[process[going]].astype(np.uint64)
            register = (draw & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
            np.minimum.at(first, (owner[process[going]] * registers + register.astype(np.int64))[counted], time[counted])
            point += 1
        missing &= np.isinf(first.reshape(rows, registers)).any(axis=1)
        limit[missing] *= 2
    return first.reshape(rows, registers).astype(np.float32)


def _bands(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    values = signatures.view(np.uint32).astype(np.uint64).reshape(len(signatures), BANDS, BAND_REGISTERS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for i in range(BAND_REGISTERS):
        out = bt.mix(out * np.uint64(31) + values[:, :, i])
    return out.view(np.int64)


def _sign(texts: DataFrame) -> DataFrame:
    """Bag digest and band hashes of each text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, bands = [], [np.zeros((0, BANDS), np.int64)]
            for _, data, offsets in bt.slices(batch.column(1)):
                rows = len(offsets) - 1
                keys, counts = shingle_bags(data, offsets)
                owner = (keys >> np.uint64(48)).astype(np.int64)
                digest = np.zeros((rows, 2), dtype=np.uint64)
                for i in (0, 1):
                    np.add.at(digest[:, i], owner, bt.mix(bt.mix(keys & _ELEMENT) + np.uint64(i)) * counts.astype(np.uint64))
                digests += [row.tobytes() for row in digest]
                bands.append(_bands(bag_signatures(keys, counts, rows, BANDS * BAND_REGISTERS)))
            values = np.concatenate(bands).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * BANDS), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), lists], names=["id", "bag", "bands"])
        bt.give_back_memory()

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"id {kind}, bag binary, bands array<long>")


def bag_similarity(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of the texts in each row of two columns."""
    out = np.zeros(len(ones))
    for row in range(0, len(ones), 64):
        sides = [shingle_bags(*bt.column_bytes(column.slice(row, 64))) for column in (ones, others)]
        (a, in_a), (b, in_b) = sides
        both, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        size = min(64, len(ones) - row)
        count = lambda keys, counts: np.bincount((keys >> np.uint64(48)).astype(np.int64), counts, size)
        shared = count(both, np.minimum(in_a[at_a], in_b[at_b]))
        out[row : row + size] = shared / (count(a, in_a) + count(b, in_b) - shared)
    bt.give_back_memory()
    return pa.array(out)


def _links(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    overlap = F.arrow_udf(bag_similarity, "double")
    return pairs.join(left, "a").join(right, "b").filter(overlap("text_a", "text_b") >= similarity).select("a", "b")


def _members(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each row's multiset as a set: distinct numbers for the first, second and further times a shingle occurs, and their rows."""
    keys, counts = shingle_bags(block.data, block.offsets)
    times = bt.expand(counts).astype(np.uint64)
    keys = np.repeat(keys, counts)
    return bt.mix(bt.mix(keys & _ELEMENT) + times * np.uint64(0x9E3779B97F4A7C15)), (keys >> np.uint64(48)).astype(np.int64)


def _holders(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct shingles of a block, and the component that has each; 0 for several."""
    members, row = _members(block)
    marks = (block.column("mark").to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    order = np.argsort(members)
    members, marks = members[order], marks[row[order]]
    first = np.flatnonzero(np.append(True, members[1:] != members[:-1])[: len(members)])
    if len(first):
        low, high = np.minimum.reduceat(marks, first), np.maximum.reduceat(marks, first)
        members, marks = members[first], np.where(low == high, low, np.uint32(0))
    # 48 bits are sent: two shingles that agree in them only make texts be compared in vain. As shingles
    # are sorted, the upper byte hardly changes and takes next to no room by itself.
    parts = [(members >> np.uint64(shift)).astype(kind) for shift, kind in _SENT_BITS]
    return members, [*parts, marks]


#: Where the parts of a shingle's upper 48 bits begin, and their types.
_SENT_BITS = ((56, np.uint8), (48, np.uint8), (16, np.uint32))


def _spread(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each shingle 0 if one component has it, else a number that grows with the blocks that have it."""
    *sent, marks = values
    keys = sum(part.astype(np.uint64) << np.uint64(shift) for part, (shift, _) in zip(sent, _SENT_BITS))
    order = np.argsort(keys)
    keys, marks = keys[order], marks[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    out = np.zeros(len(keys), dtype=np.uint8)
    if len(first):
        low, high = np.minimum.reduceat(marks, first), np.maximum.reduceat(marks, first)
        count = np.diff(np.append(first, len(keys)))
        level = np.where((low != high) | (low == 0), 1 + np.round(8 * np.log2(count)), 0).astype(np.uint8)
        out[order] = np.repeat(level, count)
    return out, np.zeros(0)


def _open_texts(block: Block, parts: int, similarity: float) -> pa.RecordBatch:
    """Texts that can be similar to one of another component, with the shingles that others have, rarest first."""
    members, row = _members(block)
    keys, which = np.unique(members, return_inverse=True)
    level = block.answer("spread", keys, parts, np.uint8)[which]
    rows = len(block.rows)
    size, held = np.bincount(row, minlength=rows), np.bincount(row[level > 0], minlength=rows)
    # So many shingles at least are in both of two similar texts; one of them is among the ``rare`` first.
    least = np.maximum(np.ceil(similarity * size - 1e-6), 1).astype(np.int64)
    rare = held - least + 1
    kept = np.flatnonzero(rare > 0)
    used = np.flatnonzero((level > 0) & (rare[row] > 0))
    used = used[np.lexsort((members[used], level[used], row[used]))]
    offsets = np.append(0, np.cumsum(held[kept])).astype(np.int32)
    shingles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(members[used].view(np.int64)))
    named = [block.column(name).take(pa.array(kept)) for name in ("id", "component")]
    numbers = [pa.array(x[kept].astype(np.int32)) for x in (size, rare)]
    return pa.RecordBatch.from_arrays([*named, *numbers, shingles], names=["id", "component", "size", "rare", "shingles"])


def shared_counts(ones: tuple[np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """How many members each set on one side shares with each on the other; a side is its members and their sets."""
    out = np.zeros(shape)
    common = np.intersect1d(ones[0], others[0])
    if not len(common):
        return out
    sides = []
    for members, owner in (ones, others):
        at = np.minimum(np.searchsorted(common, members), len(common) - 1)
        found = np.flatnonzero(common[at] == members)
        found = found[np.argsort(at[found], kind="stable")]
        sides.append((at[found], owner[found], np.bincount(at[found], minlength=len(common))))
    (at_a, own_a, in_a), (at_b, own_b, in_b) = sides
    dense = in_a * in_b > _DENSE_PAIRS
    begin = np.cumsum(in_b) - in_b
    few = np.flatnonzero(~dense[at_a])
    upto = np.cumsum(in_b[at_a[few]])
    for part in np.split(few, np.searchsorted(upto, np.arange(1 << 21, upto[-1] if len(upto) else 0, 1 << 21))):
        times = in_b[at_a[part]]
        pairs = np.repeat(own_a[part], times) * shape[1] + own_b[np.repeat(begin[at_a[part]], times) + bt.expand(times)]
        out += np.bincount(pairs, minlength=out.size).reshape(shape)
    column = np.cumsum(dense) - 1
    for first in range(0, int(dense.sum()), 2048):
        tables = []
        for (at, own, _), rows in zip(sides, shape):
            some = np.flatnonzero(dense[at] & (column[at] >= first) & (column[at] < first + 2048))
            table = np.zeros((rows, 2048), dtype=np.float32)
            table[own[some], column[at[some]] - first] = 1
            tables.append(table)
        out += tables[0] @ tables[1].T
    return out


def _compare_all(texts: pa.Table, similarity: float) -> pa.Table:
    """Links between components among the texts of two sides, one for each two components."""
    texts = texts.combine_chunks()
    component = texts["component"].combine_chunks().dictionary_encode().indices.to_numpy()
    size = texts["size"].to_numpy()
    lists = texts["shingles"].combine_chunks()
    members = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    rows, sides = [], []
    for name in ("one", "other"):
        on = texts[name].to_numpy()
        rows.append(np.flatnonzero(on))
        sides.append((members[on[row]], (np.cumsum(on) - 1)[row[on[row]]]))
    shared = shared_counts(*sides, (len(rows[0]), len(rows[1])))
    alike = shared / (size[rows[0]][:, None] + size[rows[1]] - shared) >= similarity
    a, b = np.nonzero(alike & (component[rows[0]][:, None] != component[rows[1]]))
    a, b = rows[0][a], rows[1][b]
    _, first = np.unique(np.minimum(component[a], component[b]).astype(np.int64) << 32 | np.maximum(component[a], component[b]), return_index=True)
    return pa.table({"a": texts["id"].take(pa.array(a[first])), "b": texts["id"].take(pa.array(b[first]))})


def links_between(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) that join all similar texts of different components.

    ``texts`` has the columns ``id``, ``component`` and ``text``.
    """
    blocks = write_blocks(texts.select("id", "component", F.xxhash64("component").alias("mark"), "text"))
    parts = partitions(blocks)
    answered, _ = ask(blocks, _holders, _spread, "spread")
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component {kind}, size int, rare int, shingles array<long>"
    unsettled = stored(over_blocks(answered, lambda block: _open_texts(block, parts, similarity), schema), "unsettled")

    rare = unsettled.select("id", "component", F.explode(F.slice("shingles", F.lit(1), F.col("rare"))).alias("shingle"))
    first = rare.groupBy("shingle").agg(F.min("id").alias("first"), F.min("component").alias("low"), F.max("component").alias("high"))
    first = stored(first.filter("low != high").select("shingle", "first"), "rare_shingles")
    joined = materialise(rare.join(first, "shingle").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())
    clusters = connected_components(joined).select(F.col("node").alias("id"), F.col("component").alias("cluster"))

    # Small clusters share a task. A large one is cut into parts, each compared with each; one component's parts are not.
    members = unsettled.select("id", "component").join(clusters, "id").distinct()
    counts = members.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    whole = counts.groupBy("cluster").agg(F.sum("n").alias("all"), F.sum(F.when(F.col("n") <= SIDE, F.col("n"))).alias("rest"))
    counts = materialise(counts.join(whole, "cluster"))
    small = F.col("all") <= SMALL_CLUSTER
    bins = counts.agg(F.ceil(F.sum(F.when(small, F.col("n"))) / SIDE)).first()[0] or 1
    alone = F.col("n") > SIDE
    number = F.when(alone, F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / SIDE))).otherwise(F.pmod(F.xxhash64("component"), F.ceil(F.col("rest") / SIDE)))
    placed = members.join(counts, ["cluster", "component"]).select(
        "id",
        F.when(small, F.xxhash64(F.pmod(F.xxhash64("cluster"), F.lit(bins)))).otherwise(F.xxhash64("cluster", F.lit("large"))).alias("group"),
        F.when(~small & alone, F.col("component")).alias("only"),
        F.when(small, F.lit(0)).otherwise(number).alias("number"),
    )
    placed = materialise(placed.withColumn("part", F.xxhash64("group", "only", "number")))
    one = placed.select("group", "only", "part").distinct()
    other = one.select("group", F.col("only").alias("other_only"), F.col("part").alias("other_part"))
    cells = one.join(other, "group").filter("part <= other_part and (only is null or other_only is null or only != other_only)")
    cells = cells.select(F.xxhash64("part", "other_part").alias("cell"), "part", "other_part")
    sides = cells.select("cell", F.explode(F.array_distinct(F.array("part", "other_part"))).alias("side"), "part", "other_part")
    sides = sides.select("cell", F.col("side").alias("part"), (F.col("side") == F.col("part")).alias("one"), (F.col("side") == F.col("other_part")).alias("other"))
    dealt = unsettled.join(placed.select("id", "part").join(sides, "part"), "id").select("cell", "id", "component", "size", "shingles", "one", "other")
    return dealt.groupBy("cell").applyInArrow(lambda texts: _compare_all(texts, similarity), f"a {kind}, b {kind}")


def group_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Class of each document: the smallest id of the documents it is linked with, directly or through others.

    Returns the distinct ids with ``class_id``; a document without near-duplicates has its own id.
    Words are compared in lower case, without punctuation. Texts without any word, such as null and
    empty ones, are alike only if they are equal. Rows with a null id are left out; of several rows
    with one id and different texts, one counts.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    signed = materialise(_sign(texts))
    # Equal multisets are one class whatever their number; only one document of each goes on.
    classes = signed.groupBy("bag").agg(F.min(F.struct("id", "bands")).alias("first"))
    classes = materialise(classes.select("bag", "first.id", "first.bands"))
    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    # The document that most others share bands with is likely the least changed copy of its group.
    near = banded.join(shared, "band").groupBy("id").agg(F.sum("n").alias("near"))
    banded = materialise(classes.select("id", "bands").join(near, "id"))
    candidates = stored(texts.join(banded, "id", "left_semi").select("id", "text"), "candidates")

    groups = links = tested = None
    for _ in range(LEADER_PASSES):
        members = banded.select("id", "bands", "near", F.lit(0).alias("linked"), F.col("id").alias("component"))
        if groups is not None:
            members = banded.join(groups, F.col("id") == F.col("node"), "left")
            members = members.select("id", "bands", "near", F.coalesce("linked", F.lit(0)).alias("linked"), F.coalesce("component", "id").alias("component"))
        members = members.select(F.explode("bands").alias("band"), "id", "near", "linked", "component")
        leader = F.max_by(F.struct("id", "component"), F.struct("linked", "near", "id")).alias("leader")
        leaders = members.groupBy("band").agg(leader, F.min("component").alias("low"), F.max("component").alias("high"))
        leaders = leaders.filter("low != high").select("band", F.col("leader.id").alias("leader"), F.col("leader.component").alias("led"))
        pairs = members.join(leaders, "band").filter("component != led")
        pairs = pairs.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        # As tables, small sets of pairs have a known size and go to the texts instead of moving them.
        tested = pairs = stored(pairs, "pairs")
        found = stored(_links(candidates, pairs, similarity), "links")
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        linked = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("linked"))
        groups = connected_components(links).join(linked, "node")

    settled = classes.select("id", F.col("id").alias("component"))
    if groups is not None:
        settled = classes.join(groups, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("component"))
    found = stored(links_between(texts.join(settled, "id").select("id", "component", "text"), similarity), "links")
    if not found.isEmpty():
        groups = connected_components(found if links is None else links.union(found))

    classes = classes.select("bag", "id")
    if groups is None:
        classes = classes.withColumnRenamed("id", "class_id")
    else:
        classes = classes.join(groups, F.col("id") == F.col("node"), "left").select("bag", F.coalesce("component", "id").alias("class_id"))
    own = signed.select("id", "bag").join(classes, "bag")
    return own.groupBy(F.col("id").alias(id_column)).agg(F.min("class_id").alias("class_id"))


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each class, that with the smallest id, with all its columns; rows with a null id stay."""
    classes = group_near_duplicates(documents, similarity, id_column, text_column)
    dropped = classes.filter(F.col(id_column) != F.col("class_id")).select(id_column)
    return documents.join(dropped, id_column, "left_anti")
