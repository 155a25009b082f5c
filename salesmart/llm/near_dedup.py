"""Groups of near-duplicate documents from MinHash signatures.

A document is the set of its word shingles.  Its signature has 36 values of 16 bits,
each the hash of the set's least shingle under one ordering; two documents agree in a
value with the probability of their Jaccard similarity.  The signature is cut into 9
chunks of 4 values.  Of two signatures that differ in at most 17 values, one chunk
differs in at most one value (9 chunks with two errors each make 18), so every chunk is
indexed four times, each time without one value: such a pair always shares an index
key.  At a similarity of 0.8 a pair shares none with a probability of 2e-7.

Documents with equal sets are one class and are compared once.  The members of a key are
compared, on their full sets, with one of them only, its hub: the one whose keys have the
most members, as a copied text has among its copies.  That settles most pairs.  Two members
that aren't both linked with the hub can only be linked with each other

* if they share a shingle that the hub lacks.  They are indexed again by these shingles,
  the rarest first and only as many as linked sets can differ in, and such pairs are
  compared if the counts known by then allow a link.  A document does so only under hubs
  that have half of its shingles; linked ones meet under several, with the same certainty
  as in the index; or
* if both are smaller than the hub and lie mostly within it.  If all but ``FEW`` such members
  are connected, the others are compared with all of them; else they are a new group with a
  hub of its own.

(Otherwise what they have in common lies within the hub, and is too little already for a
link with the hub.)  So the pairs of a large group of copies are never made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import components, stored
from salesmart.llm.repeats import NO_ID
from salesmart.llm.shingles import counted_shingles
from salesmart.llm.text import blocks, flat_bytes, mix

CHUNKS, CHUNK = 9, 4
FEW = 64
FILTER_BITS = 2**26
_orders = np.random.default_rng(7).integers(0, 2**63, CHUNKS * CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def index_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of chunk keys for each set; no set is empty."""
    values = np.empty((len(first), CHUNKS * CHUNK), np.uint64)
    for i, factor in enumerate(_orders):
        values[:, i] = mix(np.minimum.reduceat(hashes * factor, first)) >> np.uint64(48)
    values = values.reshape(-1, CHUNKS, CHUNK)
    keys = np.empty((len(first), CHUNKS, CHUNK), np.uint64)
    for left_out in range(CHUNK):
        keys[:, :, left_out] = np.arange(CHUNKS) * CHUNK + left_out
        for i in range(CHUNK):
            if i != left_out:
                keys[:, :, left_out] = keys[:, :, left_out] << np.uint64(16) | values[:, :, i]
    return keys.reshape(len(first), -1)


def _sign(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        hashes, _, bounds = counted_shingles(*flat_bytes(block.column("text")), size)
        count = np.diff(bounds)
        full = np.flatnonzero(count)
        content, keys = np.zeros((len(count), 2), np.uint64), np.zeros(0, np.uint64)
        if len(full):
            for i, values in enumerate((mix(hashes), mix(~hashes))):
                content[full, i] = np.add.reduceat(values, bounds[full])
            keys = index_keys(hashes, bounds[full])
        places = np.append(0, np.cumsum(np.where(count > 0, CHUNKS * CHUNK, 0)))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc"), pa.array(count), pa.array([x.tobytes() for x in content], pa.binary()), pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(keys.ravel().view(np.int64)))],
            ["doc", "n_shingles", "content", "keys"],
        )


def _compare(size: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether a document and its hub have ``percent`` of their union in common, and the shingles that the hub lacks."""
    for block in blocks(batches, ("text", "other")):
        one, _, one_bounds = counted_shingles(*flat_bytes(block.column("text")), size)
        others = block.column("other").dictionary_encode()  # many documents have the same hub
        two, _, two_bounds = counted_shingles(*flat_bytes(others.dictionary), size)
        hubs = [np.sort(two[a:b]) for a, b in zip(two_bounds, two_bounds[1:], strict=False)]
        outside, near = [], []
        for hub, a, b in zip(others.indices.to_pylist(), one_bounds, one_bounds[1:], strict=False):
            place = np.minimum(np.searchsorted(hubs[hub], one[a:b]), len(hubs[hub]) - 1)
            outside.append(one[a:b][hubs[hub][place] != one[a:b]])
            common = b - a - len(outside[-1])
            near.append(100 * common >= percent * (b - a + len(hubs[hub]) - common))
        edges = np.append(0, np.cumsum([len(x) for x in outside]))
        elements = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(outside).view(np.int64)))
        kept = block.drop_columns(["text", "other"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(near), elements], [*kept.schema.names, "near", "outside"])


def _among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose doc is in ``wanted``, and a few others.

    Hashes of the wanted ones are bits in a table of at most 8 MB, so the rows, whole
    texts, are dropped where they are read and not shuffled for a join.
    """
    place = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS))
    bits = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("bucket"))
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)


def _links(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, root) for all documents that have a link; root is the smallest one they are connected with.

    ``members`` has grp, head (a document), n (the size of its set) and weight (how many
    members its groups have); ``texts`` has doc and text.
    """
    kind = members.schema["head"].dataType.simpleString()
    links = roots = None
    texts = stored(_among(texts, members.select(F.col("head").alias("doc"))).groupBy("doc").agg(F.min("text").alias("text")))

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs.distinct())
        one, other = (_among(texts, pairs.select(F.col(x).alias("doc"))) for x in ("head", "hub"))
        both = pairs.join(one.toDF("head", "text"), "head").join(other.toDF("hub", "other"), "hub").select(*pairs.columns, "text", "other")
        schema = ", ".join(f"{x} {kind if x in ('head', 'hub') else 'long'}" for x in pairs.columns)
        return both.mapInArrow(partial(_compare, size, percent), f"{schema}, near boolean, outside array<long>")

    def connected(found: DataFrame) -> None:
        nonlocal links, roots
        near = found.where("near").select(F.greatest("head", "hub").alias("high"), F.least("head", "hub").alias("low"))
        roots = components(near if links is None else near.union(links))
        links = roots.where("node != root").toDF("high", "low")

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(roots, F.col("head") == F.col("node"), "left").withColumn("root", F.coalesce("root", "head")).drop("node")

    while True:
        hubs = members.groupBy("grp").agg(F.max(F.struct("weight", "n", "head")).alias("x")).select("grp", F.col("x.head").alias("hub"), F.col("x.n").alias("hub_n"), F.col("x.weight").alias("hub_weight"))
        found = stored(compared(members.join(hubs, "grp").where("head != hub").select("head", "n", "weight", "hub", "hub_n", "hub_weight")))
        connected(found)

        close = 2 * F.size("outside") <= F.col("n")  # linked sets also meet under a hub that has half of each
        main = found.where(close).groupBy("head").agg(F.max(F.struct("hub_weight", "hub", "hub_n")).alias("main"))
        own = placed(found.where(close)).select("head", "root", "n", "hub", (F.col("n") - F.size("outside")).alias("inside"), F.explode("outside").alias("element"))
        own = own.withColumn("grp", F.xxhash64("hub", "element")).drop("element")
        often = own.groupBy("grp").agg(F.count("*").alias("often"), F.min("root").alias("least"), F.max("root").alias("most")).where("often > 1")
        often = often.select("grp", "often", (F.col("least") < F.col("most")).alias("open"))
        shared = own.join(often, "grp").groupBy("head", "root", "n", "hub", "inside").agg(F.array_sort(F.collect_list(F.struct("often", "grp", "open"))).alias("shared"))
        shared = shared.select("head", "root", "n", "hub", "inside", F.size("shared").alias("more"), F.posexplode("shared").alias("at", "x"))
        rest = F.col("inside") + F.col("more") - F.col("at")  # shingles that no other member has come first, then the rarest
        finer = shared.withColumn("rest", rest).where(F.col("x.open") & (100 * F.col("rest") >= percent * F.col("n"))).join(main, "head")
        finer = stored(finer.select("x.grp", "head", "root", "n", "hub", "main", "inside", "more", "rest"))
        common = F.least(F.least("a.inside", "b.inside") + F.least("a.more", "b.more"), "a.rest", "b.rest")
        possible = (100 + percent) * common >= percent * (F.col("a.n") + F.col("b.n"))
        # What has to hold under every hub is tested first under the heaviest, if it is the same for both.
        there = (F.col("a.main.hub") != F.col("b.main.hub")) | (F.col("a.hub") == F.col("a.main.hub")) | (F.col("a.main.hub_n") > F.greatest("a.n", "b.n"))
        apart = (F.col("a.root") != F.col("b.root")) & (F.col("a.head") > F.col("b.head"))
        pairs = finer.alias("a").join(finer.alias("b"), (F.col("a.grp") == F.col("b.grp")) & apart & there & possible)
        pairs = pairs.select(F.col("a.head").alias("head"), F.col("b.head").alias("hub"))

        within = found.where((F.col("n") < F.col("hub_n")) & (100 * (F.col("n") - F.size("outside")) >= percent * F.col("n")))
        within = placed(within.select("hub", "head", "n", "weight"))
        others = within.groupBy("hub", "root").count().groupBy("hub").agg((F.sum("count") - F.max("count")).alias("others")).where("others > 0")
        within = stored(within.join(others, "hub"))
        few = within.where(F.col("others") <= FEW)
        alike = 100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")
        inner = few.alias("a").join(few.alias("b"), (F.col("a.hub") == F.col("b.hub")) & apart & alike)
        more = compared(pairs.union(inner.select("a.head", "b.head")))
        more = stored(more.where("near").select("head", "hub", "near"))
        if not more.isEmpty():
            connected(more)

        within = within.where(F.col("others") > FEW)
        if within.isEmpty():
            return roots
        within = placed(within.drop("root"))
        split = within.groupBy("hub").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("hub")
        members = stored(within.join(split, "hub").select(F.xxhash64("hub").alias("grp"), "head", "n", "weight"))
        if members.isEmpty():
            return roots


def _groups(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """doc, n_shingles and root (the smallest document of its group) for each row of ``texts`` (doc, text)."""
    kind = texts.schema["doc"].dataType.simpleString()
    signed = stored(texts.mapInArrow(partial(_sign, size), f"doc {kind}, n_shingles long, content binary, keys array<long>"))
    classes = signed.where("n_shingles > 0").groupBy("content", "n_shingles").agg(F.min("doc").alias("head"), F.first("keys").alias("keys"))
    keys = classes.select(F.explode("keys").alias("grp"), "head", F.col("n_shingles").alias("n"))
    shared = keys.join(keys.groupBy("grp").count().where("count > 1"), "grp").groupBy("head", "n").agg(F.sum("count").alias("weight"), F.collect_list("grp").alias("grp"))
    members = stored(shared.withColumn("grp", F.explode("grp")))
    roots = _links(texts, members, size, percent)
    heads = classes.join(roots, F.col("head") == F.col("node"), "left").select("content", "n_shingles", F.coalesce("root", "head").alias("root"))
    return signed.drop("keys").join(heads, ["content", "n_shingles"], "left").select("doc", "n_shingles", F.coalesce("root", "doc").alias("root"))


def near_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """For each document: doc_id, n_shingles, component_id (the smallest id it is linked with) and kept.

    A-Z count as a-z, words are parted by ASCII white space.  Documents without words
    (or text) have no shingles and no links.  Rows that share a ``doc_id`` share a
    component; rows without one count as one last document, with null ids.
    """
    found = _groups(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text")), size, percent)
    given = lambda x: F.nullif(F.col(x), F.lit(NO_ID))
    return found.select(given("doc").alias("doc_id"), "n_shingles", given("root").alias("component_id"), (F.col("doc") == F.col("root")).alias("kept"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows with the same id and text are one document, and one of them stays.  Rows with
    the same id and different texts are different documents, as are rows without an id,
    which come last.
    """
    content = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    name = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).cast("decimal(19)") * F.lit(2**32).cast("decimal(10)") + content.cast("decimal(10)")
    named = docs.withColumn("_name", name.cast("decimal(30)"))
    found = _groups(named.select(F.col("_name").alias("doc"), F.coalesce("text", F.lit("")).alias("text")), size, percent)
    found = stored(found.groupBy("doc").agg(F.count("*").alias("times"), F.min("root").alias("root")))
    kept = named.join(found.where("times > 1 or doc != root").select(F.col("doc").alias("_name")), "_name", "left_anti")
    again = named.join(found.where("times > 1 and doc = root").select(F.col("doc").alias("_name")), "_name", "left_semi")
    return kept.union(again.dropDuplicates(["_name"])).drop("_name")
