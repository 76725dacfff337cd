"""Near-duplicate documents: an exact Jaccard join on word shingles, by PartEnum signatures.

Two sets whose similarity reaches the threshold differ in at most k shingles,
where k follows from their sizes. So sizes are split into bands, and for each
pair of neighbouring bands the shingles are dealt into n1 parts of three. With
more than k / 2 parts, one has at most one difference, and there two of its three
thirds are equal in both sets. The hashes of all such pairs of thirds are a set's
signatures: similar sets share at least one.

Sets that share a signature are first compared by size and by a small parity map of
their shingles: two maps never differ in more bits than the sets do in shingles, so no
similar pair is lost. What passes forms families, directly or through others, and within
these the shingles themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifa.llm.components import connected_components
from tarifa.llm.exchange import bucket_bits, dealt, joined, packed, text_bytes
from tarifa.llm.pretokens import mix, ragged
from tarifa.llm.words import Words, sequence_hashes, words_of
from tarifa.session import materialize

SHINGLE = 5
#: Two sets are similar when SIMILAR[1] * intersection >= SIMILAR[0] * union.
SIMILAR = (80, 100)
#: Shingles so common that they tell nothing: at most so many, each in this share of a slice's documents.
COMMON_SHINGLES, COMMON_SHARE = 1 << 16, 0.01
#: A family with more shingles than this in all is compared in pairs of blocks.
FAMILY_BLOCK = 1 << 20
#: So many times the text of other exchanges meets in one bucket of signatures; they are small and need no words.
BUCKET_SHARE = 2


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order, their number and a hash of the whole set.

    Letters A to Z count as small ones. A text of fewer words is one shingle; one
    without words has none.
    """
    n, counts, hashes = len(words.counts), words.counts, words.hashes(lower=True)
    text = words.text
    found = sequence_hashes(hashes, SHINGLE)
    whole = np.flatnonzero(np.arange(len(found)) + SHINGLE <= words.first[1:][text[: len(found)]])
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    single = np.array([sequence_hashes(hashes[words.first[i] : words.first[i + 1]], counts[i])[0] for i in short], np.uint64)
    values, owner = np.concatenate([found[whole], single]), np.concatenate([text[whole], short]).astype(np.int64)
    # One sort for both: the text's number stands above the leading bits of the shingle.
    top = np.uint64(max(1, n.bit_length()))
    order = np.argsort(owner.astype(np.uint64) << (np.uint64(64) - top) | values >> top)
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])]) if len(values) else np.zeros(0, bool)
    values, owner = values[new], owner[new]
    sizes = np.bincount(owner, minlength=n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(7)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return values, sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))


def size_band(sizes: np.ndarray) -> np.ndarray:
    """Similar sets lie in one band or in neighbouring ones; band i ends below (10 / 8) ** i."""
    edges = _band_edges()
    return np.searchsorted(edges, sizes, side="right")


def _band_edges() -> np.ndarray:
    """The smallest size of each band: a set similar to one of size s has at most s / 0.8 shingles."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * SIMILAR[1] // SIMILAR[0] + 1)
    return np.array(edges)


def parts_of_band(band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First-level parts for sets of a band and the one below it, and how many of them may be spared.

    ``spared`` more parts than needed are made: so many may be without any telling shingle.
    """
    largest = _band_edges()[band] - 1
    differences = 2 * largest * (SIMILAR[1] - SIMILAR[0]) // (SIMILAR[1] + SIMILAR[0])
    needed = differences // 2 + 1
    spared = np.where(needed > 2, needed * 15 // 100 + 1, 0)
    return needed + spared, spared


def signatures(values: np.ndarray, sizes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of the sets, and the set of each.

    A signature without shingles, or with common ones only, is left out where its
    set has no more such parts than are spared: then any similar set still
    shares a telling one.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    telling = common[np.minimum(np.searchsorted(common, values), len(common) - 1)] != values if len(common) else np.ones(len(values), bool)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(11)), dtype=np.uint64)])
    out = [], []
    for upper in (0, 1):
        band = size_band(sizes) + upper
        n_parts, spared = parts_of_band(band)
        n_parts = np.where(sizes > 0, n_parts, 0)
        first = (np.cumsum(n_parts) - n_parts) * 3
        total = int(n_parts.sum())
        # The shingles of a set are in order, so those of a third stand together.
        third = first[owner] + ((values >> np.uint64(32)) * (n_parts[owner] * 3).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        edges = np.concatenate([[0], np.cumsum(np.bincount(third, minlength=total * 3))])
        held = (sums[edges[1:]] - sums[edges[:-1]]).reshape(total, 3)
        tells = np.bincount(third[telling], minlength=total * 3).reshape(total, 3) > 0
        part_owner = np.repeat(np.arange(len(sizes)), n_parts)
        place = (np.arange(total) - np.repeat(np.cumsum(n_parts) - n_parts, n_parts)).astype(np.uint64)
        tag = mix(place * np.uint64(64) + band[part_owner].astype(np.uint64))
        pairs = ((0, 1), (0, 2), (1, 2))
        void = np.stack([~(tells[:, a] | tells[:, b]) for a, b in pairs])
        many = np.bincount(part_owner[void.any(axis=0)], minlength=len(sizes)) > spared
        for i, (a, b) in enumerate(pairs):
            kept = ~void[i] | many[part_owner]
            out[0].append(mix(held[kept, a] * np.uint64(3) + mix(held[kept, b] + np.uint64(i)) + tag[kept]))
            out[1].append(part_owner[kept])
    return np.concatenate(out[0]), np.concatenate(out[1])


def parity_maps(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A map of each set with about half to one bit per shingle: whether a bit was hit an odd number of times.

    Its length is a power of two, so the halves of a map, combined by XOR, are the map of half that length.
    """
    widths = 1 << np.maximum(6, np.frexp(sizes)[1] - 1)
    ends = np.cumsum(widths)
    at = np.repeat(ends - widths, sizes) + (mix(values) & np.repeat(widths - 1, sizes).astype(np.uint64)).astype(np.int64)
    bits = packed(np.packbits(np.bincount(at, minlength=int(widths.sum())).astype(np.uint8) & 1))
    return pa.array([bits[(b - w) // 8 : b // 8] for b, w in zip(ends.tolist(), widths.tolist(), strict=True)], pa.binary())


def may_be_similar(size: int, parity: np.ndarray, sizes: np.ndarray, parities: np.ndarray) -> np.ndarray:
    """Whether sizes and parity maps allow that sets are similar to one."""
    low, high = SIMILAR
    apart = np.bitwise_count(parities ^ parity).sum(axis=1, dtype=np.int64)
    return (high * np.minimum(sizes, size) >= low * np.maximum(sizes, size)) & ((high + low) * apart <= (high - low) * (sizes + size))


def possible_links(nodes: np.ndarray, sizes: np.ndarray, maps: list[bytes]) -> list[tuple[int, int]]:
    """Links that connect all pairs of the sets that may be similar; at most one for each set.

    A set found by another one needs no search among those found before.
    """
    width = min(map(len, maps))
    parities = np.zeros((len(maps), width // 8), np.uint64)
    for i, own in enumerate(maps):
        folded = np.frombuffer(own, np.uint64)
        while len(folded) > width // 8:
            folded = folded[: len(folded) // 2] ^ folded[len(folded) // 2 :]
        parities[i] = folded
    links, left, queue = [], np.arange(len(nodes)), []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        i = queue.pop()
        near = may_be_similar(sizes[i], parities[i], sizes[left], parities[left])
        links += [(int(nodes[i]), int(nodes[j])) for j in left[near]]
        queue += left[near].tolist()
        left = left[~near]
    return links


def stars(links: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """As few links as connect the same nodes: from the smallest node of what is connected to each other one."""
    parent = {}

    def root(i: int) -> int:
        while (above := parent.setdefault(i, i)) != i:
            parent[i] = parent[above]
            i = above
        return i

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return [(least, i) for i in parent if (least := root(i)) != i]


def families(docs: DataFrame, sets: DataFrame, common: Broadcast, bits: int) -> DataFrame:
    """``node, root`` of every set that shares a signature with another one to which it may be similar."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0)):
                values, sizes, nodes = shingle_sets(words)
                _, first = np.unique(nodes, return_index=True)
                once = np.zeros(len(nodes), bool)
                once[first] = sizes[first] > 0
                names, owner = signatures(values[np.repeat(once, sizes)], sizes[once], common.value)
                own = nodes[once].view(np.int64)[owner]
                order = np.argsort(names)
                names, own = names[order], own[order]
                short = (names << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
                rows = []
                for bucket, at in dealt(names, bits):
                    # Each node once, and for each name its place among them, in two bytes if that is enough.
                    there, places = np.unique(own[at], return_inverse=True)
                    rows.append({"bucket": bucket, "names": packed(short[at]), "nodes": packed(there), "places": packed(places.astype(np.uint16 if len(there) <= 1 << 16 else np.uint32))})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def meet(there: pa.Table) -> pa.Table:
        names, nodes = joined(there["names"], np.uint32), [np.zeros(0, np.int64)]
        for own, places, of in zip(there["nodes"], there["places"], there["names"], strict=True):
            kind = np.uint16 if 2 * len(places.as_buffer()) == len(of.as_buffer()) else np.uint32
            nodes.append(np.frombuffer(own.as_buffer(), np.int64)[np.frombuffer(places.as_buffer(), kind)])
        nodes = np.concatenate(nodes)
        order = np.argsort(names)
        same = names[order[1:]] == names[order[:-1]]
        order = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(names) else order
        names, nodes = names[order], nodes[order]
        order = np.lexsort((nodes, names))
        names, nodes = names[order], nodes[order]
        new = np.concatenate([[True], (names[1:] != names[:-1]) | (nodes[1:] != nodes[:-1])]) if len(names) else np.zeros(0, bool)
        names, nodes = names[new], nodes[new]
        starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])) if len(names) else np.zeros(0, np.int64)
        # Copies with few changes share hundreds of signatures, and so the same list of sets time and again.
        sizes = np.diff(starts, append=len(names))
        lists = mix(np.add.reduceat(mix(nodes.view(np.uint64) + np.uint64(5)), starts) + sizes.astype(np.uint64)) if len(starts) else names.astype(np.uint64)
        lists, first = np.unique(lists, return_index=True)
        lists, starts, sizes = lists[sizes[first] > 1], starts[first][sizes[first] > 1], sizes[first][sizes[first] > 1]
        return pa.table({"list": np.repeat(lists.view(np.int64), sizes), "node": nodes[ragged(starts, sizes)]})

    def connect(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("list", "ascending"), ("node", "ascending")])
        lists, nodes, sizes = (rows[c].to_numpy() for c in ("list", "node", "n_shingles"))
        maps, links = rows["parity"].to_pylist(), []
        edges = np.flatnonzero(np.diff(lists, prepend=lists[0] - 1, append=lists[-1] + 1)).tolist()
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            links += possible_links(nodes[a:b], sizes[a:b], maps[a:b])
        links = np.array(stars(links), np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    schema = pa.schema([("bucket", pa.int64()), ("names", pa.binary()), ("nodes", pa.binary()), ("places", pa.binary())])
    signed = docs.select("text").mapInArrow(sign, "bucket long, names binary, nodes binary, places binary")
    members = signed.groupBy("bucket").applyInArrow(meet, "list long, node long").distinct().join(sets.select("node", "n_shingles", "parity"), "node")
    dealt_out = members.withColumn("part", F.shiftrightunsigned("list", 64 - bits))
    return connected_components(dealt_out.groupBy("part").applyInArrow(connect, "a long, b long"))


def similar_links(nodes: np.ndarray, family: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what is similar, within each family.

    The set with the most shared shingles is compared with its whole family
    first. A set that is connected with it by then needs no comparison of its own;
    every other one is compared with the whole family too. So each pair is either
    compared or known to be connected.
    """
    owner = np.repeat(np.arange(len(nodes), dtype=np.int32), sizes)
    keys = mix(values + mix(family.view(np.uint64))[owner])
    order = np.argsort(keys)
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    several = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    # Only shingles of several sets go on; the rest count in the sizes.
    order, keys = order[several], keys[several]
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    starts, posting, by_set = np.flatnonzero(new), owner[order], np.argsort(order)
    lengths = np.diff(starts, append=len(keys))
    feature, owner = (np.cumsum(new) - 1)[by_set], posting[by_set]
    shared = np.bincount(owner, lengths[feature], minlength=len(nodes))
    held = np.bincount(owner, minlength=len(nodes))
    at, parent, links = np.cumsum(held) - held, list(range(len(nodes))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    hub = -1
    for i in np.lexsort((nodes, -shared, family)).tolist():
        if hub < 0 or family[hub] != family[i]:
            hub = i
        elif root(i) == root(hub):
            continue
        own = feature[at[i] : at[i] + held[i]]
        members = posting[ragged(starts[own], lengths[own])]
        if len(members) > len(nodes):
            common = np.bincount(members, minlength=len(nodes))
            others = np.flatnonzero(common)
            common = common[others]
        else:
            others, common = np.unique(members, return_counts=True)
        for j in others[SIMILAR[1] * common >= SIMILAR[0] * (sizes[i] + sizes[others] - common)].tolist():
            if root(i) != root(j):
                parent[root(i)] = root(j)
                links.append((int(nodes[i]), int(nodes[j])))
    return links


def possibly_among(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """The rows whose 64-bit hash may be among the wanted ones, so that few others take part in a join.

    All tasks get a map of 2 ** 25 bits (4 MB), whatever the number of hashes; a fuller one only lets more rows through.
    """
    slot = lambda hashed: F.shiftrightunsigned(hashed, 39)
    bits = wanted.select(slot(F.col(wanted.columns[0])).alias("slot")).groupBy(F.shiftright("slot", 15).alias("_page")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(32767))).alias("_bits")
    )
    position = slot(key).bitwiseAND(F.lit(32767))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    there = F.getbit(byte, position.bitwiseAND(F.lit(7)).cast("int")) == 1
    return rows.join(F.broadcast(bits), F.shiftright(slot(key), 15) == F.col("_page")).where(there).select(*rows.columns)


def similar_sets(docs: DataFrame, kin: DataFrame) -> DataFrame:
    """``node, root`` of every set that is similar to another one, directly or through others.

    ``kin`` names for each set of a family a document that has it.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0)):
                values, sizes, nodes = shingle_sets(words)
                ends = np.cumsum(sizes)
                _, first = np.unique(nodes, return_index=True)
                rows = first[sizes[first] > 0].tolist()
                yield pa.RecordBatch.from_pydict({"node": nodes.view(np.int64)[rows], "shingles": pa.array([packed(values[ends[i] - sizes[i] : ends[i]]) for i in rows], pa.binary())})

    def link(rows: pa.Table) -> pa.Table:
        nodes, first = np.unique(rows["node"].to_numpy(), return_index=True)
        rows = rows.take(pa.array(first))
        sizes = pc.binary_length(rows["shingles"]).to_numpy().astype(np.int64) // 8
        links = similar_links(nodes, rows["root"].to_numpy(), joined(rows["shingles"], np.uint64), sizes)
        links = np.array(stars(links), np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    named = kin.select(F.col("least").alias("_key_id"), F.col("text_hash").alias("_key_text"))
    docs = possibly_among(docs, F.xxhash64("text"), named.select("_key_text"))
    # An inner join: a semi-join would be moved before the filter, with all texts. Each key is there once.
    wanted = docs.join(named, docs["doc_id"].cast("long").eqNullSafe(named["_key_id"]) & (F.xxhash64(docs["text"]) == named["_key_text"]))
    found_in = wanted.select("text").mapInArrow(sets, "node long, shingles binary")
    return connected_components(found_in.join(compared_groups(kin), "node").groupBy("group", "pair").applyInArrow(link, "a long, b long"))


def compared_groups(kin: DataFrame) -> DataFrame:
    """``node, root, group, pair``: sets of one family that may be similar share at least one group and pair.

    Small families share a group. A large one is cut into cells of one size band
    and about ``FAMILY_BLOCK`` shingles, and each pair of cells is compared
    whose bands are equal or neighbours: other sizes are too far apart.
    """
    n_groups = 1 + 8 * (kin.agg(F.sum("n_shingles")).first()[0] or 0) // FAMILY_BLOCK
    families_of = kin.groupBy("root").agg(F.sum("n_shingles").alias("shingles"))
    placed = kin.join(families_of, "root")
    small = placed.where(F.col("shingles") <= FAMILY_BLOCK).select("node", "root", F.pmod(F.xxhash64("root"), F.lit(n_groups)).alias("group"), F.lit("").alias("pair"))
    large = placed.where(F.col("shingles") > FAMILY_BLOCK).withColumn("band", F.floor(F.log("n_shingles") / np.log(SIMILAR[1] / SIMILAR[0])))
    bands = large.groupBy("root", "band").agg(F.ceil(F.sum("n_shingles") / FAMILY_BLOCK).alias("blocks"))
    cells = bands.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    other = cells.select("root", F.col("band").alias("band_2"), F.col("block").alias("block_2"))
    near = (F.col("band_2") == F.col("band") + 1) | ((F.col("band_2") == F.col("band")) & (F.col("block_2") >= F.col("block")))
    pairs = cells.join(other, "root").where(near).withColumn("pair", F.concat_ws(" ", "band", "block", "band_2", "block_2"))
    sides = pairs.select("root", "band", "block", "pair").union(pairs.select("root", "band_2", "block_2", "pair")).distinct()
    dealt_out = large.join(bands, ["root", "band"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).join(sides, ["root", "band", "block"])
    return small.unionByName(dealt_out.select("node", "root", F.col("root").alias("group"), "pair"))


def components(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, root, component_id`` for each row of the documents.

    ``root`` names what is linked, whatever the ids, and is null for a text without words.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                values, sizes, nodes = shingle_sets(words)
                shingles, counts = np.unique(values, return_counts=True)
                common = shingles[counts >= max(4, COMMON_SHARE * len(sizes))].view(np.int64)
                n = len(sizes)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(words.row, n), "text_hash": batch.column(2).slice(words.row, n),
                    "n_shingles": sizes, "node": pa.array(nodes.view(np.int64), mask=sizes == 0),
                    "parity": parity_maps(values, sizes), "common": pa.array([common.tolist(), *[None] * (n - 1)], pa.list_(pa.int64())),
                })

    columns = "doc_id long, text_hash long, n_shingles long, node long, parity binary, common array<long>"
    described = materialize(docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(describe, columns), "sets")
    common = described.select(F.explode("common").alias("shingle")).groupBy("shingle").count().orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES)
    common = np.sort(np.array([r[0] for r in common.collect()], np.int64).view(np.uint64))
    sets = described.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.min_by("text_hash", F.coalesce("doc_id", F.lit(1 << 62))).alias("text_hash"),
        F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity"),
    )
    kin = families(docs, sets, docs.sparkSession.sparkContext.broadcast(common), max(3, bucket_bits(text_bytes(docs)) - BUCKET_SHARE))
    roots = similar_sets(docs, materialize(kin.join(sets.drop("parity"), "node"), "families"))
    sets = sets.join(roots, "node", "left")
    sets = sets.select("node", "least", F.coalesce("root", "node").alias("root"))
    classes = sets.join(sets.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "root", "component_id")
    return described.join(classes, "node", "left").select("doc_id", "text_hash", "n_shingles", "root", "component_id")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of the documents.

    Documents are linked when their sets of shingles are similar; equal sets are.
    ``component_id`` is the smallest id that links lead to, the document itself
    included. Texts that are null or without words are linked with nothing.
    """
    return components(docs).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group, one row with the smallest id stays.

    Rows are told apart by id and text, so other texts under the same id are not
    touched. A row without an id stays only where its whole group has none. Texts
    without words are kept.
    """
    rows = materialize(components(docs).where("root is not null").drop("n_shingles"), "components")
    first = rows.where("doc_id <=> component_id")
    # Several rows of a group may share its smallest id, or all have none.
    tied = first.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.min("text_hash").alias("text_hash"), F.first("doc_id").alias("doc_id")).where("n > 1")
    dropped = rows.where("not doc_id <=> component_id").unionByName(first.join(tied.select("root"), "root", "left_semi"))

    def named(keys: DataFrame) -> tuple[DataFrame, Column]:
        keys = keys.select(F.col("doc_id").alias("_key_id"), F.col("text_hash").alias("_key_text")).distinct()
        return keys, docs["doc_id"].cast("long").eqNullSafe(keys["_key_id"]) & (F.xxhash64(docs["text"]) == keys["_key_text"])

    one = docs.join(*named(tied), "left_semi").withColumn("_key_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_key_text"])
    return docs.join(*named(dropped), "left_anti").unionByName(one.drop("_key_text"))
