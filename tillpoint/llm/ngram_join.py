"""Link texts whose sets of word 5-grams are similar, and number the resulting groups.

Two sets with a Jaccard similarity of 0.8 share one of their first shingles, if every set lists its
shingles in one common order and about a fifth of them are looked at. Frequent shingles come last
in that order, so that a passage found in many texts links none of them by itself. Texts
with a first shingle in common form a bucket, and buckets with the same smallest id form one, as
near copies share many shingles. Buckets are compared in two steps:

1. Each text with the smallest id of its bucket. In a group of near copies this links most
   texts, with one comparison per text.
2. Buckets that still hold unconnected texts are cut into tiles of similar size and compared tile by
   tile. A bitmap per text, with one hashed bit per shingle, bounds the overlap of a pair from
   above; only pairs that can reach the similarity get an exact intersection of sorted arrays.

No true link between unconnected texts is missed. Links inside a group are not enumerated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillpoint.llm.words import hashed_words, scramble, slices, texts
from tillpoint.session import saved

SHINGLE = 5
PERCENT = 80
#: At most so many shingles are known as frequent, which bounds their broadcast to 24 MB.
MOST_FREQUENT = 2_000_000
COUNTED_AT_ONCE = 5_000_000
#: A tile holds about so many texts and so many shingles at most, 16 MB of them.
TILE = 1024
TILE_SHINGLES = 2_000_000
TILE_PAIR = ["key", "band", "deal", "band_2", "deal_2"]
#: In buckets of up to so many texts, Spark lists the pairs; larger ones are cut into tiles.
SMALL_BUCKET = 16
#: Size of the bitmap that picks the texts to compare: 8 MB. Beyond some millions of such texts it
#: lets others pass, which the join after it removes.
PICK_BITS = 1 << 26


def shingle_sets(part: pa.RecordBatch) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes."""
    hashes, starts = hashed_words(part)
    found = fold(hashes, SHINGLE)
    return [distinct(found[i:j - SHINGLE + 1]) if j - i >= SHINGLE else fold(hashes[i:j], j - i)
            for i, j in zip(starts, starts[1:], strict=False)]


def distinct(x: np.ndarray) -> np.ndarray:
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])]


def fold(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbours, none for size 0."""
    n = len(hashes) - size + 1
    if not size or n < 1:
        return hashes[:0]
    key = np.full(n, size, np.uint64)
    for i in range(size):
        key = scramble(key + hashes[i:i + n])
    return key


def repeated_shingles(batches):
    """Shingles that several texts of one task share, with the number of these texts."""
    def repeated(held):
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"shingle": keys[counts > 1].view(np.int64),
                                           "texts": counts[counts > 1]})
    held, n = [], 0
    for part in slices(batches):
        held += shingle_sets(part)
        n += len(part) + sum(map(len, held[-len(part):]))
        if n >= COUNTED_AT_ONCE:
            yield repeated(held)
            held, n = [], 0
    if held:
        yield repeated(held)


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles, sorted, and their rank by frequency. They only affect speed."""
    found = saved(texts(docs).mapInArrow(repeated_shingles, "shingle long, texts long")
                  .groupBy("shingle").agg(F.sum("texts").alias("texts")), "repeated-shingles")
    least = 2
    while found.where(F.col("texts") >= least).count() > MOST_FREQUENT:
        least *= 2
    rows = found.where(F.col("texts") >= least).toArrow()
    keys, counts = rows["shingle"].to_numpy().view(np.uint64), rows["texts"].to_numpy()
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    ranks = np.empty(len(keys), np.int32)
    ranks[np.lexsort((keys, counts))] = np.arange(len(keys))
    return keys, ranks


def first_shingles(frequent):
    """Size, digest, bitmap and first shingles of each text's set; frequent ones apart."""
    def run(batches):
        known, ranks = frequent.value
        for part in slices(batches):
            sets = shingle_sets(part)
            rare, common = [], []
            for x in sets:
                size = len(x) - (len(x) * PERCENT + 99) // 100 + 1 if len(x) else 0
                at = np.searchsorted(known, x)
                at[at == len(known)] = 0
                is_common = known[at] == x if len(known) else np.zeros(len(x), bool)
                rare.append(x[~is_common][:size].view(np.int64))
                left = at[is_common]
                left = left[np.argsort(ranks[left])][:size - len(rare[-1])] if len(left) else left
                common.append(known[left].view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                "digest": [xxhash.xxh3_128_digest(x.tobytes()) for x in sets],
                "bits": [bitmap(x).tobytes() for x in sets],
                "rare": pa.array(rare, pa.list_(pa.int64())),
                "common": pa.array(common, pa.list_(pa.int64()))})
    return run


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One hashed bit per shingle, in a power of two of 64-bit words that fits the set's size."""
    words = 1 << max(0, len(shingles) // 16).bit_length()
    bits = np.zeros(words * 64, bool)
    bits[(shingles >> np.uint64(20)) & np.uint64(words * 64 - 1)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def stack(bitmaps: list[bytes], words: int) -> np.ndarray:
    """Bitmaps of one width as rows of ``words`` words; wider ones are folded."""
    bits = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(bitmaps), -1, words)
    return np.bitwise_or.reduce(bits, axis=1)


def reaches(overlap, size_a, size_b):
    """Whether sets of these sizes and this overlap are similar enough."""
    return 100 * overlap >= PERCENT * (size_a + size_b - overlap)


def may_reach(a: np.ndarray, b: np.ndarray, size_a, size_b):
    """Whether bitmaps of equal width leave room for enough overlap."""
    missing_a = np.bitwise_count(a & ~b).sum(-1, dtype=np.int64)
    missing_b = np.bitwise_count(b & ~a).sum(-1, dtype=np.int64)
    return reaches(np.minimum(size_a - missing_a, size_b - missing_b), size_a, size_b)


def pick_sets(picked):
    """Shingles of the texts whose bit is set in ``picked``."""
    def run(batches):
        bits = picked.value
        for batch in batches:
            place = batch["place"].to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array((bits[place >> 3] >> (place & 7)) & 1 > 0))
            for part in slices([batch]):
                sets = shingle_sets(part)
                yield pa.RecordBatch.from_pydict({"id": part["doc_id"], "shingles": [x.tobytes() for x in sets]})
    return run


def sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """id and shingles of the texts in ``ids``, without moving the other texts."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(PICK_BITS))
    rows = (ids.select((place("id") + 1).alias("place"))
            .groupBy(F.expr("bitmap_bucket_number(place)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits")).collect())
    picked = np.zeros((PICK_BITS >> 15, 4096), np.uint8)
    for row in rows:
        picked[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    sent = docs.sparkSession.sparkContext.broadcast(picked.ravel())
    return (texts(docs.withColumn("place", place("doc_id")), "place")
            .mapInArrow(pick_sets(sent), "id long, shingles binary")
            .join(ids, "id", "left_semi"))


def pairs_by_bits(batches):
    """Pairs whose sizes and bitmaps leave room for enough overlap."""
    for batch in batches:
        a, b = (np.array(batch[c].to_pylist(), object) for c in ("bits_a", "bits_b"))
        n_a, n_b = (batch[c].to_numpy() for c in ("n_a", "n_b"))
        widths = np.stack([[len(x) // 8 for x in a], [len(x) // 8 for x in b]], axis=1).reshape(-1, 2)
        fit = np.zeros(len(batch), bool)
        for width in np.unique(widths, axis=0):
            rows = np.flatnonzero((widths == width).all(1))
            left, right = (stack(x[rows].tolist(), width.min()) for x in (a, b))
            fit[rows] = may_reach(left, right, n_a[rows], n_b[rows])
        yield batch.select(["a", "b"]).filter(pa.array(fit))


def pairs_by_shingles(batches):
    """Pairs whose sets really are similar enough."""
    for batch in batches:
        fit = []
        for a, b in zip(batch["shingles_a"], batch["shingles_b"], strict=True):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            fit.append(bool(reaches(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))))
        yield batch.select(["a", "b"]).filter(pa.array(fit, pa.bool_()))


def like_sized(a: str, b: str) -> Column:
    """Whether sets of the sizes in these columns can be similar enough."""
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def with_columns_of_both(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Add the columns of ``table`` for both ids of each pair (a, b)."""
    for side in "ab":
        pairs = pairs.join(table.withColumnsRenamed({c: f"{c}_{side}" for c in table.columns if c != "id"})
                           .withColumnRenamed("id", side), side)
    return pairs


def similar_pairs(docs: DataFrame, pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar enough: first by bitmap, then by exact overlap."""
    close = saved(with_columns_of_both(pairs, sizes)
                  .mapInArrow(pairs_by_bits, "a long, b long"), "close-pairs")
    ids = close.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return saved(with_columns_of_both(close, sets_of(docs, ids))
                 .mapInArrow(pairs_by_shingles, "a long, b long"), "links")


def connect(links: DataFrame) -> DataFrame:
    """id and the smallest id connected to it, for every end of ``links`` (a, b).

    Each round hangs the neighbours of an id under the smallest of them, first the larger ones and
    then the smaller ones, until every group is a star.
    """
    def smallest(edges: DataFrame, by: str, other: str) -> DataFrame:
        return edges.join(edges.groupBy(by).agg(F.min(other).alias("top")), by)

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    state = None
    while True:
        both = links.union(links.select("b", "a")).distinct()
        up = (smallest(both, "a", "b").where("b > a")
              .select(F.col("b").alias("a"), F.least("top", "a").alias("b")).where("a > b").distinct())
        low = smallest(up, "a", "b")
        links = saved(low.select("a", F.col("top").alias("b"))
                      .union(low.select(F.col("b").alias("a"), F.col("top").alias("b")))
                      .where("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


class Tile:
    """Texts of two tiles, or of a single one that is compared with itself."""

    def __init__(self, group: pa.Table):
        bits = group["bits"].to_pylist()
        words = min(map(len, bits)) // 8
        self.bits = np.concatenate([stack([x], words) for x in bits])
        self.ids, self.n, side = (group[c].to_numpy() for c in ("id", "n", "side"))
        self.component = group["component"].to_numpy().copy()
        self.left, self.right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if not len(self.right):
            self.right = self.left

    def partners(self, i: int) -> np.ndarray:
        """Unconnected texts on the right that may be similar to text ``i`` by size and bitmap."""
        right = self.right
        return right[may_reach(self.bits[i], self.bits[right], self.n[i], self.n[right])
                     & (self.component[right] != self.component[i])]


def texts_with_partners(group: pa.Table) -> pa.Table:
    """Texts that may be similar to an unconnected one, by their bitmaps, with these."""
    tile = Tile(group)
    found = np.zeros(len(tile.ids), bool)
    for i in tile.left:
        partners = tile.partners(i)
        found[partners] = True
        found[i] |= len(partners) > 0
    return pa.table({"id": tile.ids[found], "bits": group["bits"].filter(pa.array(found))})


def link_tiles(group: pa.Table) -> pa.Table:
    """Links that connect all texts which are similar, by exact overlap.

    Texts that a link has connected are not compared again, so there are fewer links than texts.
    """
    tile = Tile(group)
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
    found, component = [], tile.component
    for i in tile.left:
        for j in tile.partners(i):
            if component[i] != component[j] and reaches(
                    len(np.intersect1d(sets[i], sets[j], assume_unique=True)), tile.n[i], tile.n[j]):
                found.append((tile.ids[i], tile.ids[j]))
                component[component == component[j]] = component[i]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def open_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """The ``members`` (key, id, n) of buckets that hold unconnected texts, with component and the bucket's size."""
    known = (members.select("key", "id", "n").join(components, "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    buckets = known.groupBy("key").agg(F.count("*").alias("rows"), F.sum("n").alias("shingles"),
                                       F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return saved(known.join(buckets.select("key", "rows", "shingles"), "key"), "open-buckets")


def further_links(docs: DataFrame, known: DataFrame, sizes: DataFrame) -> DataFrame:
    """Links between the unconnected texts of the buckets in ``known``."""
    small, large = known.where(F.col("rows") <= SMALL_BUCKET), known.where(F.col("rows") > SMALL_BUCKET)
    other = small.select("key", *[F.col(c).alias(f"{c}_2") for c in ("id", "n", "component")])
    listed = small.join(other, "key").where(
        (F.col("id") < F.col("id_2")) & (F.col("component") != F.col("component_2"))
        & like_sized("n", "n_2")
    ).select(F.col("id").alias("a"), F.col("id_2").alias("b"))
    # Only texts that have a partner by their bitmaps send their shingles.
    open_texts = saved(tiled(large).join(sizes.select("id", "bits"), "id").groupBy(TILE_PAIR)
                       .applyInArrow(texts_with_partners, "id long, bits binary").distinct(), "open-texts")
    exact = (tiled(large.join(open_texts, "id", "left_semi")).join(open_texts, "id")
             .join(sets_of(docs, open_texts.select("id")), "id")
             .groupBy(TILE_PAIR).applyInArrow(link_tiles, "a long, b long"))
    return similar_pairs(docs, listed.distinct(), sizes).union(saved(exact, "links"))


def tiled(members: DataFrame) -> DataFrame:
    """The texts of large buckets, once for each two tiles to compare, with the side they are on.

    A tile holds texts of one size band; larger bands are dealt into several tiles.
    """
    band = F.floor(F.log("n") / F.log(F.lit(100 / PERCENT)) + 1e-9)
    deals = F.ceil(F.greatest(F.col("rows") / TILE, F.col("shingles") / TILE_SHINGLES))
    dealt = members.select("key", "id", "n", "component", band.alias("band"), F.pmod(F.xxhash64("id"), deals).alias("deal"))
    tiles = dealt.groupBy("key", "band", "deal").agg(F.min("component").alias("low"),
                                                     F.max("component").alias("high"))
    other = tiles.select("key", *[F.col(c).alias(f"{c}_2") for c in ("band", "deal", "low", "high")])
    pairs = tiles.join(other, "key").where(
        "(band_2 = band and deal_2 >= deal or band_2 = band + 1) and least(low, low_2) < greatest(high, high_2)"
    ).select(TILE_PAIR)
    left = dealt.join(pairs, ["key", "band", "deal"]).withColumn("side", F.lit(0))
    # A tile that is compared with itself is sent once.
    right = (dealt.withColumnsRenamed({"band": "band_2", "deal": "deal_2"})
             .join(pairs.where("band <> band_2 or deal <> deal_2"), ["key", "band_2", "deal_2"]).withColumn("side", F.lit(1)))
    return left.unionByName(right)


def group_similar(docs: DataFrame) -> DataFrame:
    """The group of similar texts that each row of ``docs`` belongs to.

    Columns: doc_id, n_shingles and component_id, the smallest doc_id that links reach. Texts of
    fewer than five words have one shingle, their whole sequence. NULL texts and texts without
    words have none and stay alone. doc_id should be unique; a row without one gets the group of
    the texts with the same shingles, or NULL if there is none.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))
    firsts = saved(texts(docs).mapInArrow(first_shingles(frequent), (
        "doc_id long, n_shingles long, digest binary, bits binary, rare array<long>, common array<long>")), "shingles")
    same = saved(firsts.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("id")), "same-sets")
    # From here on, one text stands for all with the same shingles.
    single = firsts.join(same.where("id is not null"), [firsts["doc_id"] == same["id"],
                                                        firsts["digest"] == same["digest"]], "left_semi")
    rare = single.select(F.explode("rare").alias("key"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"))
    bucket, member = Window.partitionBy("key"), F.struct("id", "n")
    rare = rare.select("key", "id", "n", F.min(member).over(bucket).alias("hub"), F.max("id").over(bucket).alias("last"))
    # Frequent shingles may have very many texts, so these are combined before they move.
    common = single.select(F.explode("common").alias("key"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"))
    common = common.join(common.groupBy("key").agg(F.min(member).alias("hub"), F.max("id").alias("last")), "key")
    members = saved(rare.unionByName(common).where("hub.id < last")
                    .select(F.col("hub.id").alias("key"), F.col("hub.n").alias("hub_n"), "id", "n").distinct(), "buckets")
    sizes = single.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bits")

    pairs = members.where((F.col("key") < F.col("id")) & like_sized("n", "hub_n")).select(
        F.col("key").alias("a"), F.col("id").alias("b"))
    links = similar_pairs(docs, pairs, sizes)
    known = open_buckets(members, connect(links))
    components = connect(links.union(further_links(docs, known, sizes)))
    groups = same.join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return firsts.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have the smallest doc_id of their group, with all columns.

    Rows without words or without a doc_id stay.
    """
    dropped = group_similar(docs).where("doc_id > component_id").select(F.col("doc_id").alias("dropped id"))
    return docs.join(dropped, docs["doc_id"] == F.col("dropped id"), "left_anti")
