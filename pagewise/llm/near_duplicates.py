"""Documents alike in their word shingles: an exact Jaccard join by partitioned sets.

Two sets with a Jaccard similarity of at least t differ in few elements: at most
(1 - t) / (1 + t) of their summed sizes. Hashing the universe of shingles into more segments than
that leaves at least one segment in which both sets agree. So every set is cut into segments
(as many as its size band needs), each segment's content becomes one signature, and only sets with a
common signature are compared. Small sets would have nearly empty segments; they get half
as many, and signatures for each segment with any one element deleted, so that one difference in
a segment is forgiven. There are a few more segments than the bound needs, so the larger set of
a pair may leave some out: it asks with those whose signatures are rarest among all
documents, the fullest first. Signatures of passages that many documents share cost nothing then.

Sets with a common signature are first compared with two of them only, which mostly connects them all. The rest
meet again by their rarest elements: many changed copies of one text have common signatures, though
few of them are similar, and these differ in elements that hardly any other copy has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.llm.memory import release
from pagewise.llm.tables import partitions, read, saved, spare_name
from pagewise.llm.text import BASE, LOWER, Spans, blocks, mix, windows, words
from pagewise.operators.graph import link_components

SHINGLE = 5
#: Least similarity, in hundredths.
SIMILARITY = 80
#: Sets of fewer elements than this use one-deletion signatures.
SMALL = 64
#: Bytes of the shortest sketch; longer ones have one to two bits for each element of their set.
SKETCH_BYTES = 8
#: Counters of signatures: blocks that tasks add up apart, and counters in each.
COUNTERS = (256, 4096)
SEED = np.uint64(0xD6E8FEB86659FD93)


def most_differences(sizes: np.ndarray) -> np.ndarray:
    """Elements in which two similar sets can differ, if the larger has this size."""
    return 2 * sizes * (100 - SIMILARITY) // (100 + SIMILARITY)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text of a block, and where each text's begin.

    ASCII letters count in lower case. A text of fewer words than a shingle has one
    shingle of all its words; a text without words has none.
    """
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    hashes = Spans(data).hashes(starts, ends)
    found, at = windows(hashes, first, SHINGLE)
    edges = np.searchsorted(at, first)
    sets = []
    for i in range(len(offsets) - 1):
        own = found[edges[i] : edges[i + 1]]
        if len(own):
            own = np.sort(own)
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif first[i + 1] > first[i]:
            own = np.array([first[i + 1] - first[i]], np.uint64)
            for j in range(first[i], first[i + 1]):
                own = mix(own * np.uint64(BASE) + hashes[j : j + 1])
        sets.append(own)
    sizes = np.array([len(x) for x in sets], np.int64)
    return np.concatenate(sets) if sets else found, np.concatenate((np.zeros(1, np.int64), np.cumsum(sizes)))


def _set_keys(elements: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A 63-bit key for each set, alike for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(elements ^ SEED), dtype=np.uint64)))
    return mix(sums[edges[1:]] - sums[edges[:-1]] + np.diff(edges).astype(np.uint64)) >> np.uint64(1)


def signatures(elements: np.ndarray, edges: np.ndarray, keys: np.ndarray, up: bool, costs: np.ndarray, count_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of many sets, each with twice the key of its set, plus one if the set asks with it.

    ``costs`` has how often signatures occur, by their remainder; ``count_only`` adds to it
    instead. Any choice of segments finds all similar sets, only the work differs. Bands hold the sizes from a power of two to the next. With ``up``, the sets stand in the
    band above their own, as the smaller partners of sets there, and never ask.
    """
    sizes = np.diff(edges)
    band = np.frexp(sizes.astype(float))[1] + up
    if up:
        chosen = sizes * 100 // SIMILARITY >= 1 << (band - 1)
        rows = np.repeat(chosen, sizes)
        elements, keys, sizes, band = elements[rows], keys[chosen], sizes[chosen], band[chosen]
    if not len(keys):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    small = (1 << band) <= SMALL
    bound = most_differences((1 << band) - 1)
    segments = np.where(small, bound // 2 + 2, bound + bound // 4 + 2)
    base = np.concatenate((np.zeros(1, np.int64), np.cumsum(segments)))
    owner = np.repeat(np.arange(len(keys)), sizes)
    # elements are sorted, and so are their segments
    place = base[owner] + ((elements >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    content = mix(elements + SEED)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(content, dtype=np.uint64)))
    cuts = np.searchsorted(place, np.arange(base[-1] + 1))
    total, count = sums[cuts[1:]] - sums[cuts[:-1]], np.diff(cuts)
    holder = np.repeat(np.arange(len(keys)), segments)
    name = mix((np.arange(base[-1]) - base[holder]).astype(np.uint64) * np.uint64(64) + band[holder].astype(np.uint64))
    whole = mix(total + name)
    slot = (whole % np.uint64(len(costs))).astype(np.int64)
    if count_only:
        costs += np.bincount(slot, minlength=len(costs)).astype(costs.dtype)
        return whole, whole
    asks = np.zeros(base[-1], bool)
    if not up:
        # with one element deleted, little would be left of a small set's other segments
        order = np.lexsort((-count, np.where(small[holder], 0, costs[slot]), holder))
        differences = most_differences(sizes)
        # a set too small to differ at all is alike only to its equals, which share its key
        needed = np.where(differences == 0, 0, np.where(small, differences // 2 + 1, differences + 1))
        asks[order] = np.arange(base[-1]) - base[holder] < needed[holder]
    marked = keys[holder] * np.uint64(2) + asks
    found, owners = [whole], [marked]
    less = small[owner]
    if less.any():
        at = place[less]
        found.append(mix(total[at] - content[less] + name[at]))
        owners.append(marked[at])
    return np.concatenate(found), np.concatenate(owners)


def set_facts(documents: DataFrame) -> DataFrame:
    """``id``, ``n`` (set size), ``set_key`` and ``sketch`` of each document (``id``, ``text``).

    Bit i of the sketch is the parity of the elements that hash to i, so sketches differ in
    no more bits than their sets in elements. Lengths of sketches are powers of two: the halves
    of a longer one, added, are the sketch of half its length.
    """

    @F.arrow_udf("n bigint, set_key bigint, sketch binary")
    def facts(texts: pa.Array) -> pa.Array:
        sizes, keys, sketches = [], [], []
        for _, data, offsets in blocks(texts):
            elements, edges = shingle_sets(data, offsets)
            sizes.append(np.diff(edges))
            keys.append(_set_keys(elements, edges))
            bits = np.maximum(SKETCH_BYTES * 8, 1 << np.frexp(sizes[-1].astype(float))[1].astype(np.int64))
            ends = np.cumsum(bits)
            first, own = (np.repeat(x, sizes[-1]) for x in (ends - bits, bits))
            odd = np.bincount(first + (elements & (own - 1).astype(np.uint64)).astype(np.int64), minlength=int(ends[-1])) & 1
            packed = np.packbits(odd.astype(np.uint8))
            sketches += [packed[a:b].tobytes() for a, b in zip((ends - bits) // 8, ends // 8, strict=True)]
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(join(sizes)), pa.array(join(keys).astype(np.int64)), pa.array(sketches, pa.binary())], ["n", "set_key", "sketch"])

    return documents.select("id", facts(F.col("text")).alias("f")).select("id", "f.*")


def signature_counts(documents: DataFrame) -> np.ndarray:
    """How often signatures occur among all documents (``text``), by their remainder: four megabytes, whatever the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        seen = np.zeros(COUNTERS[0] * COUNTERS[1], np.int64)
        for batch in batches:
            for _, data, offsets in blocks(batch["text"]):
                elements, edges = shingle_sets(data, offsets)
                filled = np.diff(edges) > 0
                signatures(elements, np.append(edges[:-1][filled], edges[-1]), edges[1:][filled], False, seen, count_only=True)
        yield from counters(dict(enumerate(seen.reshape(COUNTERS))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch["block"].to_pylist(), batch["seen"], strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(part.as_buffer(), np.int64)
        yield from counters(sums)

    def counters(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        used = {b: x.tobytes() for b, x in parts.items() if x.any()}
        yield pa.RecordBatch.from_arrays([pa.array(used.keys(), pa.int32()), pa.array(used.values(), pa.binary())], ["block", "seen"])

    schema = "block int, seen binary"
    found = documents.select("text").mapInArrow(count, schema).repartition(partitions(documents.sparkSession), "block").mapInArrow(add, schema)
    total = np.zeros(COUNTERS, np.float32)
    for row in found.collect():  # one row for each block
        total[row["block"]] = np.frombuffer(row["seen"], np.int64)
    return total.ravel()


def candidate_groups(documents: DataFrame) -> DataFrame:
    """``askers`` and ``others``: keys of sets with a common signature, by whether they ask with it; equal groups once for each task."""
    buckets = partitions(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(signature_counts(documents))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        seen: set[int] = set()  # copies within a task sign once

        def new_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            elements, edges = shingle_sets(data, offsets)
            keys, sizes = _set_keys(elements, edges), np.diff(edges)
            new = np.zeros(len(keys), bool)
            for i, (key, size) in enumerate(zip(keys.tolist(), sizes.tolist(), strict=True)):
                if size and key not in seen:
                    seen.add(key)
                    new[i] = True
            elements, keys, sizes = elements[np.repeat(new, sizes)], keys[new], sizes[new]
            return elements, np.concatenate((np.zeros(1, np.int64), np.cumsum(sizes))), keys

        for batch in batches:
            for _, data, offsets in blocks(batch["text"]):
                each = new_sets(data, offsets)
                parts = [signatures(*each, up, shared.value) for up in (False, True)]
                sign, owner = (np.concatenate(x) for x in zip(*parts, strict=True))
                bucket = (sign % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                # the bucket and half of the other bits tell signatures apart well enough; sets are compared anyway
                sign, owner = (sign[order] >> np.uint64(32)).astype("<u4"), owner[order].astype("<u8")
                used = [b for b in range(buckets) if cuts[b + 1] > cuts[b]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int32()), *[pa.array([x[cuts[b] : cuts[b + 1]].tobytes() for b in used], pa.binary()) for x in (sign, owner)]], ["bucket", "signs", "owners"]
                )

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(s.as_buffer(), o.as_buffer()) for b in batches for s, o in zip(b["signs"], b["owners"], strict=True)]
        if not parts:
            return
        sign, owner = (np.concatenate([np.frombuffer(p[i], t) for p in parts]) for i, t in ((0, "<u4"), (1, "<u8")))
        parts.clear()
        order = np.argsort(sign, kind="stable")
        sign, owner = sign[order], owner[order]
        edges = np.flatnonzero(np.concatenate(([True], sign[1:] != sign[:-1], [True])))
        several = np.flatnonzero(np.diff(edges) > 1)
        seen, groups = set(), []
        for a, b in zip(edges[several].tolist(), edges[several + 1].tolist(), strict=True):
            own = owner[a:b]
            asks = (own & np.uint64(1)).astype(bool)
            if not asks.any():
                continue
            askers = np.unique(own[asks] >> np.uint64(1))
            others = np.setdiff1d(own[~asks] >> np.uint64(1), askers)
            if len(askers) + len(others) > 1 and (name := (askers.tobytes(), others.tobytes())) not in seen:
                seen.add(name)
                groups.append((askers.astype(np.int64), others.astype(np.int64)))
        del sign, owner, edges, seen
        for i in range(0, len(groups), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.list_(pa.int64())) for c in zip(*groups[i : i + 10_000], strict=True)], ["askers", "others"])
        groups.clear()
        release()

    signed = documents.select("text").mapInArrow(sign, "bucket int, signs binary, owners binary")
    return signed.repartition(buckets, "bucket").mapInArrow(group, "askers array<bigint>, others array<bigint>")


def sketch_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Bits in which two sketches differ, at the length of the shorter one."""
    shorter = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, shorter)) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum())


def similar_pairs(pairs: DataFrame, facts: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the distinct pairs (``a``, ``b``) of set keys whose sets are similar enough."""
    side = lambda s: facts.select(F.col("set_key").alias(s), F.col("id").alias(f"{s}_id"), F.col("n").alias(f"{s}_n"), F.col("sketch").alias(f"{s}_sketch"))

    @F.arrow_udf("bigint")
    def apart(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([sketch_distance(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair)) for pair in zip(left, right, strict=True)], pa.int64())

    known = pairs.join(side("a"), "a").join(side("b"), "b").filter(100 * F.least("a_n", "b_n") >= SIMILARITY * F.greatest("a_n", "b_n"))
    close = apart("a_sketch", "b_sketch") * (100 + SIMILARITY) <= (F.col("a_n") + F.col("b_n")) * (100 - SIMILARITY)
    near = saved(known.filter(close).select("a", "b", "a_id", "b_id"), "near-sets")

    @F.arrow_udf("binary")
    def elements(texts: pa.Array) -> pa.Array:
        found = []
        for _, data, offsets in blocks(texts):
            values, edges = shingle_sets(data, offsets)
            found += [values[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.array(found, pa.binary())

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right, strict=True):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.concatenate((a, b))
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= SIMILARITY * (len(both) - common))
        return pa.array(out, pa.bool_())

    wanted = saved(near.select(F.explode(F.array("a_id", "b_id")).alias("id")).distinct(), "near-ids")
    sets = saved(documents.filter(bloom(wanted, "id")(F.col("id"))).join(wanted, "id").select("id", elements(F.col("text")).alias("set")), "sets")
    left, right = (sets.select(F.col("id").alias(f"{s}_id"), F.col("set").alias(f"{s}_set")) for s in "ab")
    return near.join(left, "a_id").join(right, "b_id").filter(similar("a_set", "b_set")).select("a", "b")


BLOOM_BITS = 1 << 23


def _bloom_places(x: np.ndarray) -> list[np.ndarray]:
    return [(mix(x.astype(np.uint64) + np.uint64(i)) % np.uint64(BLOOM_BITS)).astype(np.int64) for i in (1, 2)]


def bloom_table(ids: DataFrame, column: str) -> np.ndarray:
    """One megabyte of marks for the values of a long column, whatever their number; see :func:`may_hold`."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(BLOOM_BITS, bool)
        for batch in batches:
            for at in _bloom_places(batch[column].to_numpy()):
                marks[at] = True
        yield pa.RecordBatch.from_pydict({"marks": [np.packbits(marks).tobytes()]})

    total = np.zeros(BLOOM_BITS // 8, np.uint8)
    for row in ids.select(column).coalesce(8).mapInArrow(mark, "marks binary").toLocalIterator():
        total |= np.frombuffer(row["marks"], np.uint8)
    return total


def may_hold(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are marked: all that the table was made of, and few others."""
    hits = [table[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 for at in _bloom_places(values)]
    return (hits[0] & hits[1]).astype(bool)


def bloom(ids: DataFrame, column: str):
    """A filter for a long column that passes all of ``ids`` and few others.

    Used before a join, to keep rows without a partner out of the shuffle.
    """
    shared = ids.sparkSession.sparkContext.broadcast(bloom_table(ids, column))

    @F.arrow_udf("boolean")
    def held(values: pa.Array) -> pa.Array:
        return pa.array(may_hold(shared.value, values.to_numpy(zero_copy_only=False)))

    return held


def unconnected(members: DataFrame, parts: DataFrame) -> DataFrame:
    """``members`` (``g``, ``m``) of groups that lie in several components, with their component ``c``."""
    placed = members.join(parts, F.col("m") == F.col("node"), "left").select(*members.columns, F.coalesce("component", "m").alias("c"))
    split = placed.groupBy("g").agg(F.min("c").alias("low"), F.max("c").alias("high")).filter("low < high").select("g")
    return placed.join(split, "g")


def rare_elements(members: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Elements ``g`` by which similar sets among ``members`` (``m``) meet, with the set's size ``n`` and the element's place ``at``.

    Elements are in order of how many members have them. Two similar sets have their first common element early in
    both, since all before it are differences. Changed copies of one text differ in rare elements, and so do
    documents that have one passage in common, so few of them meet.
    """

    @F.arrow_udf("array<bigint>")
    def elements(texts: pa.Array) -> pa.Array:
        values, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, data, offsets in blocks(texts):
            found, edges = shingle_sets(data, offsets)
            values.append(found)
            sizes.append(np.diff(edges))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(values).view(np.int64)))

    known = saved(members.select("m").distinct().join(nodes, F.col("m") == F.col("set_key")).select("m", F.col("id").alias("first"), "n"), "set-members")
    texts = documents.filter(bloom(known, "first")(F.col("id"))).join(known, F.col("id") == F.col("first"))
    single = texts.dropDuplicates(["m"]).select("m", "n", F.explode(elements("text")).alias("g"))
    shared = single.withColumn("held", F.count("*").over(Window.partitionBy("g"))).filter("held > 1")
    ordered = shared.groupBy("m", "n").agg(F.array_sort(F.collect_list(F.struct("held", "g"))).alias("own"))
    # those that no other member has come before all these
    alone = F.col("n") - F.size("own")
    early = F.slice("own", F.lit(1), F.greatest(F.lit(0), F.floor(F.col("n") * (100 - SIMILARITY) / 100) + 1 - alone).cast("int"))
    return ordered.select("m", "n", alone.alias("alone"), F.posexplode(early).alias("at", "e")).select("e.g", "m", "n", (F.col("alone") + F.col("at")).alias("at"))


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (the smallest ``key`` reachable over similar documents) for each row.

    Documents without words are similar to none, not even to each other. Equal texts are
    one node, however many there are. Rows without ``key`` are left out.
    """
    documents = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null")
    facts = saved(set_facts(documents), "set-facts")
    # one document stands for all with the same set; saved so that a very common set can be split in the last join
    nodes = saved(facts.filter("n > 0").groupBy("set_key").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "set-nodes")
    groups = saved(candidate_groups(documents), "set-groups")
    pair = lambda a, b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))

    # first, everyone in a group is compared with a few of them; mostly that connects the group
    # the least and the greatest key: groups of nearly the same sets then have the same hubs, and the same pairs
    hubs = F.array_distinct(F.array(F.element_at("askers", 1), F.element_at("askers", -1)))
    spokes = F.transform(hubs, lambda hub: F.transform(F.filter(F.concat("askers", "others"), lambda x: x != hub), lambda x: pair(hub, x)))
    star = groups.select(F.explode(F.flatten(spokes)).alias("p")).select("p.*").distinct()
    links = saved(similar_pairs(star, nodes, documents), "set-links")
    parts = saved(link_components(links, "a", "b"), "set-parts")

    # members of a group that are not connected yet meet again by their rare elements
    several = groups.filter(F.size("askers") + F.size("others") > 2)
    members = several.select(F.xxhash64("askers", "others").alias("g"), F.explode(F.concat("askers", "others")).alias("m")).distinct()
    placed = saved(unconnected(saved(rare_elements(unconnected(members, parts), nodes, documents), "set-elements"), parts), "set-rests")
    # no more than the elements from the first common one on can be common
    possible = f"{100 + SIMILARITY} * least(n - at, n2 - at2) >= {SIMILARITY} * (n + n2)"
    other = lambda rows: rows.select("g", *[F.col(c).alias(f"{c}2") for c in ("m", "c", "n", "at")])

    # again first with one of them, that with the fewest rarer elements
    middle = placed.groupBy("g").agg(F.min(F.struct("at", "m", "c", "n")).alias("hub")).select("g", "hub.*")
    near = placed.join(other(middle), "g").filter(f"c != c2 and {possible}").select(pair(F.col("m"), F.col("m2")).alias("p")).select("p.*").distinct()
    tried = saved(near.join(star, ["a", "b"], "left_anti"), "set-pairs")
    links = saved(links.unionByName(similar_pairs(tried, nodes, documents)), "set-links")
    parts = saved(link_components(links, "a", "b"), "set-parts")

    placed = saved(unconnected(placed.drop("c"), parts), "set-rests")
    rest = placed.join(other(placed), "g").filter(f"c < c2 and {possible}").select(pair(F.col("m"), F.col("m2")).alias("p")).select("p.*").distinct()
    more = saved(similar_pairs(rest.join(star.unionByName(tried), ["a", "b"], "left_anti"), nodes, documents), "set-links")
    parts = link_components(links.unionByName(more), "a", "b")

    named = nodes.select("set_key", "id").join(parts, F.col("set_key") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_key"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = saved(named.join(least, "component").select(F.col("set_key").alias("k"), "component_id"), "set-names")
    # documents without words find no partner here
    own = F.when(F.col("n") > 0, F.col("set_key"))
    return facts.withColumn("own", own).join(named, F.col("own") == F.col("k"), "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without those that have a near duplicate with a smaller ``key``, directly or through others."""
    copy = spare_name(documents, "_copy")
    copies = near_duplicate_groups(documents, key, text).filter(F.col("component_id") < F.col(key)).select(F.col(key).alias(copy))
    return documents.join(saved(copies, "copies"), F.col(key) == F.col(copy), "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their groups of near duplicates."""
    return near_duplicate_groups(read(spark, folder, "documents"))
