"""Find texts whose word n-gram sets are nearly equal, by the rarest n-grams that they share.

All n-grams are put in one order, those of the fewest texts first. If two sets
have a Jaccard similarity of at least t, the first n-gram in that order which
they share is within the first (1 - t) of both, give or take one. An n-gram of
one text only links it with nothing, so a text with enough of its own has no
candidates at all. Only sets that are connected by such early shared n-grams
are compared, exactly.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.llm import hashing as H
from wearcast.llm.batches import map_texts, pieces
from wearcast.llm.components import components, local_roots
from wearcast.session import cut_lineage, read_table

#: Bytes of text whose n-grams are dealt out together, and n-grams that are counted together.
DEALT_BYTES, COUNTED = 1 << 22, 1 << 20
#: Signatures that a task remembers, to link texts that share one without shuffling it again.
REMEMBERED = 1 << 20
#: Rows of the broadcast bit table in ``possible_members``, with 64 bits each.
BIT_ROWS = 1 << 20


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its word n-grams, A-Z in lower case."""
    data, offsets = H.text_bytes(texts)
    values, ends = H.ngram_hashes(*H.word_hashes(H.lower_ascii(data), offsets), words, short=True)
    sets = []
    for start, end in pairwise(ends.tolist()):
        one = np.sort(values[start:end])
        sets.append(one[np.append(True, one[1:] != one[:-1])] if len(one) else one)
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(np.append(0, np.cumsum([len(x) for x in arrays])).astype(np.int32), flat.view(np.int64))


class SharedSignatures:
    """The signatures that one task gave last, each with the set that had it.

    A frequent signature thus leaves a task a few times at most, however many
    of its texts share it. The memory has a fixed size: a forgotten signature
    is given again.
    """

    def __init__(self, size: int = REMEMBERED):
        self.signs, self.owners = np.zeros(size, np.uint64), np.zeros(size, np.uint64)

    def split(self, signs: np.ndarray, owner: int) -> tuple[np.ndarray, np.ndarray]:
        """The signatures not remembered, which now are, and the earlier sets that had the others."""
        at = (signs % np.uint64(len(self.signs))).astype(np.int64)
        known = (self.signs[at] == signs) & (self.owners[at] != 0)
        earlier = np.unique(self.owners[at[known]])
        self.signs[at[~known]], self.owners[at[~known]] = signs[~known], owner
        return signs[~known], earlier


def fingerprints(sets: list[np.ndarray], salt: int = 0) -> np.ndarray:
    return np.array([H.mix(s ^ np.uint64(salt)).sum() for s in sets], np.uint64).view(np.int64)


def measured_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document: doc_id, n_shingles and two fingerprints of its set."""

    def measure(texts: pa.Array) -> dict:
        sets = shingle_sets(texts, words)
        return {"n_shingles": np.array([len(s) for s in sets], np.int64), "f1": fingerprints(sets), "f2": fingerprints(sets, 0x5DEECE66D)}

    return map_texts(docs, measure, "n_shingles long, f1 long, f2 long")


def _dealt(words: int, buckets: int):
    """Deal the shingles of texts to buckets by hash: one row for each bucket and run of texts.

    ``owner`` has each shingle's place in ``sets``, the first fingerprints of
    the run's sets, which come in a row with a negative bucket of its own.
    """

    def run(batches):
        seen: set[int] = set()
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch, limit=DEALT_BYTES):
                sets = [own for small in pieces(piece) for own in shingle_sets(small.column("text"), words)]
                new = {}
                for f, own in zip(fingerprints(sets).tolist(), sets, strict=True):
                    if len(own) and f not in seen:
                        new[f] = own
                        seen.add(f)
                if not new:
                    continue
                sizes = np.array([len(s) for s in new.values()], np.int32)
                shingles = H.mix(np.concatenate(list(new.values())))
                bucket = (shingles >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
                token = shingles.astype(np.uint32)[order]
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                rows = [(number, -1 - number, sizes.tobytes(), np.array(list(new), np.int64).tobytes())]
                rows += [(number, b, owner[i:j].tobytes(), token[i:j].tobytes()) for b, (i, j) in enumerate(pairwise(ends.tolist())) if i < j]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=["run", "bucket", "owner", "token"])
                number += 1

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """For one bucket: the shingles that several sets have, with the number of these sets."""
    if table.column("bucket")[0].as_py() < 0:
        return table.append_column("held", pa.array([b""] * len(table), pa.binary()))
    tokens = [np.frombuffer(x, np.uint32) for x in table.column("token").to_pylist()]
    every = np.sort(np.concatenate(tokens))
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    held = np.diff(np.append(first, len(every))).astype(np.int32)
    twice, held = every[first[held > 1]], held[held > 1]
    made = []
    for own, token in zip(table.column("owner").to_pylist(), tokens, strict=True):
        place = np.minimum(np.searchsorted(twice, token), max(len(twice) - 1, 0))
        some = twice[place] == token if len(twice) else np.zeros(len(token), bool)
        made.append((np.frombuffer(own, np.int32)[some].tobytes(), token[some].tobytes(), held[place[some]].tobytes()))
    owner, token, count = (pa.array(x, pa.binary()) for x in zip(*made, strict=True))
    return pa.table({"run": table.column("run"), "bucket": table.column("bucket"), "owner": owner, "token": token, "held": count})


def first_shared(sizes: np.ndarray, owner: np.ndarray, token: np.ndarray, held: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the shingles that several sets have, those by which similar sets are found, and the set each one is of.

    ``sizes`` counts all shingles of each set. Those not given in ``token``
    are its own alone and come first in the order.
    """
    order = np.lexsort((token, held, owner))
    owner, token = owner[order], token[order]
    shared = np.bincount(owner, minlength=len(sizes))
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(shared) - shared, shared)
    early = sizes - (percent * sizes.astype(np.int64) + 99) // 100 + 1
    chosen = rank < (early - (sizes - shared))[owner]
    return owner[chosen], token[chosen]


def _signed(percent: int):
    """For one run of texts: the signatures of its sets that may be similar to others."""
    shared = []  # of one task, which gets its own copy of this function

    def run(table: pa.Table) -> pa.Table:
        if not shared:
            shared.append(SharedSignatures())
        bucket = table.column("bucket").to_numpy()
        at = int(np.flatnonzero(bucket < 0)[0])
        sizes, sets = np.frombuffer(table.column("owner")[at].as_py(), np.int32), np.frombuffer(table.column("token")[at].as_py(), np.int64)
        rest = table.filter(pa.array(bucket >= 0))
        owner, token, held = (np.frombuffer(b"".join(rest.column(c).to_pylist()), kind) for c, kind in (("owner", np.int32), ("token", np.uint32), ("held", np.int32)))
        counts = [len(x) // 4 for x in rest.column("token").to_pylist()]
        token = np.repeat(bucket[bucket >= 0].astype(np.uint64) << np.uint64(32), counts) | token
        owner, token = first_shared(sizes, owner, token, held, percent)
        some, starts = np.unique(owner, return_index=True)
        signs, earlier = [], []
        for i, (a, b) in zip(some.tolist(), pairwise([*starts.tolist(), len(owner)]), strict=True):
            new, known = shared[0].split(H.mix(np.unique(token[a:b])), sets[i].astype(np.uint64))
            signs.append(new)
            earlier.append(known)
        return pa.table({"f1": sets[some], "signatures": _lists(signs), "earlier": _lists(earlier)})

    return run


def signed_sets(docs: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """Signatures of the sets that may be similar to others: f1 (first fingerprint), signatures and ``earlier``.

    Similar sets have a signature in common. ``earlier`` has first fingerprints
    of sets of the same task that gave signatures which this set has too and
    which are left out here.
    """
    columns = "run long, bucket long, owner binary, token binary"
    dealt = docs.select("text").mapInArrow(_dealt(words, buckets), columns)
    repeated = dealt.groupBy("bucket").applyInArrow(_repeated, f"{columns}, held binary")
    return repeated.groupBy("run").applyInArrow(_signed(percent), "f1 long, signatures array<long>, earlier array<long>")


def common_counts(left: list[np.ndarray], right: list[np.ndarray], width: int = 8192) -> np.ndarray:
    """Elements that each set of ``left`` has in common with each set of ``right``."""
    shared = np.zeros((len(left), len(right)), np.int64)
    a, b = np.concatenate(left), np.concatenate(right)
    both = np.intersect1d(a, b)
    place = [(np.searchsorted(both, x), np.repeat(np.arange(len(sets)), [len(s) for s in sets])) for x, sets in ((a, left), (b, right))]
    for start in range(0, len(both), width):
        tables = []
        for (at, owner), x, sets in zip(place, (a, b), (left, right), strict=True):
            at = np.minimum(at, len(both) - 1)
            here = (both[at] == x) & (at >= start) & (at < start + width)
            table = np.zeros((len(sets), min(width, len(both) - start)), np.float32)
            table[owner[here], at[here] - start] = 1
            tables.append(table)
        shared += (tables[0] @ tables[1].T).astype(np.int64)
    return shared


def _compare(words: int, percent: int):
    """For the rows of one tile pair: each text's links across it, and its smallest linked text."""

    def run(table: pa.Table) -> pa.Table:
        first = table.column("tile").to_numpy() == table.column("i")[0].as_py()
        one_tile = table.column("i")[0].as_py() == table.column("j")[0].as_py()
        ids = table.column("node").to_numpy()
        copies = table.column("copies").to_numpy()
        sets = [s for batch in table.to_batches() for piece in pieces(batch) for s in shingle_sets(piece.column("text"), words)]
        x = np.flatnonzero(first)
        y = x if one_tile else np.flatnonzero(~first)
        sizes = np.array([len(s) for s in sets])
        shared = common_counts([sets[i] for i in x], [sets[i] for i in y])
        linked = 100 * shared >= percent * (sizes[x][:, None] + sizes[y][None, :] - shared)
        if one_tile:
            np.fill_diagonal(linked, False)
        a, b = np.nonzero(linked)
        order = np.argsort(ids)
        rank = np.argsort(order)
        root = ids[order][local_roots(rank[x[a]], rank[y[b]], len(ids))][rank]
        links = np.zeros(len(ids), np.int64)
        links[x] += linked @ copies[y]
        if not one_tile:
            links[y] += copies[x] @ linked
        some = links > 0
        return pa.table({"node": ids[some], "root": root[some], "links": links[some]})

    return run


def possible_members(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose ``key`` is in ``wanted``, and some others whose hash value is the same.

    Placed before a join, it keeps most texts that the join would drop out of
    the shuffle. The bit table that is broadcast has ``BIT_ROWS`` rows at most;
    the more keys are wanted, the more other rows pass.
    """
    row = F.expr(f"xxhash64(`{key}`) & {BIT_ROWS - 1}")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(`{key}`), 58) AS int))")
    bits = wanted.groupBy(row.alias("bit_row")).agg(F.bit_or(bit).alias("bits"))
    marked = table.withColumns({"own_row": row, "own_bit": bit})
    return marked.join(F.broadcast(bits), F.expr("own_row = bit_row AND (bits & own_bit) <> 0"), "left_semi").select(table.columns)


def with_tiles(members: DataFrame, percent: int, tile: int) -> DataFrame:
    """Add ``tile`` to the members (root, node, n_shingles) of candidate groups: about ``tile`` texts share one.

    A group of up to ``tile`` texts is one tile. A larger one is cut by size
    band and then by hash, so that no task has to sort a whole group.
    """
    members = cut_lineage(members.withColumn("band", F.floor(F.log("n_shingles") / math.log(100 / percent))), "members")
    group = Window.partitionBy("root")  # one row for each size band
    cuts = (members.groupBy("root", "band").agg(F.count("*").alias("held"))
            .select("root", "band", F.ceil(F.col("held") / tile).alias("cuts"), (F.sum("held").over(group) <= tile).alias("small")))
    number = F.shiftleft("band", 32) + F.pmod(F.xxhash64("node"), "cuts")
    return cut_lineage(members.join(cuts, ["root", "band"]).withColumn("tile", F.when(F.col("small"), 0).otherwise(number))
                       .drop("band", "cuts", "small"), "tiles")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, tile: int = 512) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent``/100 or more.

    One row per document: doc_id, n_shingles, component_id (the smallest
    doc_id it reaches by links, itself included) and n_links (documents it is
    linked with directly). Texts without a word have no shingles and no links;
    rows of one doc_id count as one node; a NULL doc_id gets no component.
    Other columns are not read.

    Equal sets are compared once. Texts connected by shared signatures form a
    candidate group; its members are compared in tiles of about ``tile`` texts
    of similar size, so that a large group is spread over many tasks and tiles
    of too different sizes are skipped. Only one row per text and tile
    pair leaves a task.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    narrow = cut_lineage(measured_sets(docs, words), "measures")
    shingles = narrow.agg(F.sum("n_shingles")).first()[0] or 0
    signed = cut_lineage(signed_sets(docs.where("doc_id IS NOT NULL"), words, percent, shingles // COUNTED + 1), "signatures")
    distinct = cut_lineage(narrow.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("n_shingles", "f1", "f2")
                           .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "sets")
    heads = Window.partitionBy("s").orderBy("f1")
    stars = (signed.select("f1", F.explode("signatures").alias("s")).select("f1", F.first("f1").over(heads).alias("head"))
             .union(signed.select("f1", F.explode("earlier"))).where("f1 <> head").distinct())
    groups = components(stars.select(F.col("head").alias("a"), F.col("f1").alias("b"))).withColumnRenamed("node", "f1")

    members = with_tiles(distinct.join(groups, "f1"), percent, tile)
    tiles = members.groupBy("root", "tile").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    other = tiles.select("root", F.col("tile").alias("j"), F.col("low").alias("low_j"))
    pairs = (tiles.join(other, "root").where(f"tile <= j AND low_j * {percent} <= high * 100")
             .select("root", F.col("tile").alias("i"), "j"))
    sides = pairs.select("root", "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("tile"))
    texts = (possible_members(docs.withColumnRenamed("doc_id", "node"), members, "node")
             .join(members.select("node", "root", "tile", "copies"), "node"))
    found = cut_lineage(texts.join(sides, ["root", "tile"]).groupBy("root", "i", "j")
                        .applyInArrow(_compare(words, percent), "node long, root long, links long"), "links")

    roots = components(found.select(F.col("root").alias("a"), F.col("node").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (distinct.join(roots.withColumnRenamed("root", "lowest"), "node", "left").join(linked, "node", "left")
               .select("n_shingles", "f1", "f2", F.coalesce("lowest", "node").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return narrow.join(classes, ["n_shingles", "f1", "f2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of ``documents`` that share at least 90 % of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)
