"""Join documents on the Jaccard similarity of their word n-grams by an LSH forest.

Every tree of the forest is a trie: a text's path in it is a row of MinHash
values.  Two texts of similarity s share the first p steps in one of t trees
with probability 1 - (1 - s ** p) ** t.  The join starts with the longest
prefix that is likely enough to find a pair at the lowest similarity wanted.
Texts below one node are candidates, whole groups of which are compared
exactly.  The links found, each weighted by how likely it was to be found, tell
how many are still missing; until few enough are, prefixes are shortened by a
step and the larger groups below those nodes compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.llm.arrow import batches, texts
from trailhead.llm.links import broadcast_if_small, found_links, in_block_pairs, linked_groups
from trailhead.llm.shingles import min_hashes, mixed, shingle_set
from trailhead.operators.graphs import connected_components
from trailhead.session import stored

TREES = 24
DEPTH = 8
STEP_BYTES = 2
# The share of links to find, at the lowest similarity wanted and over all links.
LEAST_RECALL = 0.95
RECALL = 0.995
BLOCK_SHINGLES = 2_000_000
COLUMNS = 4096

SIGNED = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()),
                    ("paths", pa.list_(pa.binary()))])
SETS = pa.schema([("text_key", pa.int64()), ("shingles", pa.list_(pa.int64()))])


def recall(similarity: np.ndarray | float, length: int) -> np.ndarray | float:
    """How likely a pair shares a prefix of ``length`` steps in one of the trees."""
    return 1 - (1 - similarity ** length) ** TREES


def longest_prefix(similarity: float) -> int:
    """The longest prefix that finds pairs of ``similarity`` with ``LEAST_RECALL``."""
    return max([1, *(length for length in range(1, DEPTH + 1) if recall(similarity, length) >= LEAST_RECALL)])


def tree_paths(shingles: np.ndarray) -> list[bytes]:
    """A set's path in every tree, ``STEP_BYTES`` a step."""
    steps = mixed(min_hashes(shingles, TREES * DEPTH)).astype(f">u{STEP_BYTES}").reshape(TREES, DEPTH)
    return [path.tobytes() for path in steps]


def text_key(shingles: np.ndarray) -> int:
    """One number for a set of shingles; texts of equal sets share it."""
    return int(mixed(np.array([np.bitwise_xor.reduce(mixed(shingles + np.uint64(1))) + np.uint64(len(shingles))]))
               .view(np.int64)[0])


def similar_documents(documents: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Find all documents whose sets of five-word shingles have a Jaccard similarity of ``min_similarity`` or more.

    Reads doc_id and text; returns a row per document: doc_id, class_id, the
    smallest doc_id it reaches by links, and n_links, how many other documents
    it is linked with directly.  text_hash (``xxhash64``) tells rows of one
    doc_id apart, and is_first marks the document of the smallest doc_id, then
    text_hash, among all it reaches, null ids last.  Copies, texts of equal sets, are grouped
    before anything is compared and counted in the links.  A text without
    words links with nothing and is its own class, and a null doc_id gets a
    null class unless linked to others.  Repeated rows count once for links.

    Every pair of different texts in a group of candidates is compared,
    however large the group; blocks of it are spread over tasks, and only
    counts and the smallest text reached leave a task.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    place = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "text_hash")

    def sign(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def signed():
            for batch in batches_in:
                for doc_id, text, text_hash in zip(batch.column(0), texts(batch.column(1)), batch.column(2).to_pylist()):
                    shingles = shingle_set(text)
                    if len(shingles):
                        yield ((doc_id.as_py(), text_hash, text_key(shingles), len(shingles), tree_paths(shingles)),
                               TREES * DEPTH * STEP_BYTES)
                    else:
                        yield (doc_id.as_py(), text_hash, None, 0, []), 0
        return batches(signed(), SIGNED)

    signed = stored(rows.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        sign, "doc_id long, text_hash long, text_key long, n_shingles long, paths array<binary>"), "signed")
    unique = stored(
        signed.filter("text_key is not null").groupBy("text_key", "doc_id")
        .agg(F.first("paths").alias("paths"), F.first("n_shingles").alias("n_shingles"), F.min("text_hash").alias("text_hash"))
        .groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.min(place).alias("first_place"), F.count(F.lit(1)).alias("copies"),
                                 F.first("paths").alias("paths"), F.first("n_shingles").alias("n_shingles")),
        "unique-texts")

    length = longest_prefix(min_similarity)
    found = _compared_below(unique, rows, length, min_similarity)
    while length > 1 and _found_share(found) < RECALL:
        length -= 1
        found = _compared_below(unique, rows, length, min_similarity)
    links = linked_groups(found)
    classes = (unique.select(F.col("text_key").alias("id"), "first_id", "first_place", "copies").join(links, "id", "left")
               .select(F.col("id").alias("text_key"), "first_id", "first_place", F.coalesce("component_id", "id").alias("component_id"),
                       (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    smallest = classes.groupBy("component_id").agg(F.min("first_id").alias("class_id"), F.min("first_place").alias("first"))
    return (signed.select("doc_id", "text_hash", "text_key")
            .join(stored(classes.drop("first_place").join(smallest, "component_id"), "classes"), "text_key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_hash",
                    (F.col("first").isNull() | place.eqNullSafe(F.col("first"))).alias("is_first")))


def _compared_below(unique: DataFrame, rows: DataFrame, length: int, min_similarity: float) -> DataFrame:
    """Compare all texts that hang together by nodes at depth ``length``: id, n_links, low, n_found and n_expected."""
    nodes = (unique.select("text_key", F.posexplode("paths").alias("tree", "path"))
             .select("text_key", F.xxhash64("tree", F.substring("path", 1, STEP_BYTES * length)).alias("node")))
    shared = (nodes.groupBy("node").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
              .filter("low < high").select("node", "low"))
    candidates = connected_components(nodes.join(shared, "node"), "text_key", "low").select(
        F.col("v").alias("text_key"), F.col("label").alias("candidates"))
    members = stored(unique.drop("paths", "first_place").join(candidates, "text_key"), "candidates")

    def collect(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets():
            for batch in batches_in:
                for key, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                    shingles = shingle_set(text)
                    if len(shingles) and text_key(shingles) == key:
                        yield (key, shingles.view(np.int64)), 8 * len(shingles)
        return batches(sets(), SETS)

    # One document stands for each candidate text.
    wanted = broadcast_if_small(members.select(F.col("first_id").alias("doc_id"), "text_key"))
    sets = (rows.join(wanted, rows["doc_id"].eqNullSafe(wanted["doc_id"])).select("text_key", "text")
            .mapInArrow(collect, "text_key long, shingles array<long>"))
    dealt = in_block_pairs(sets.join(broadcast_if_small(members.drop("first_id")), "text_key"), ["candidates"], "text_key",
                           sized=members, weight="n_shingles", block_weight=BLOCK_SHINGLES)

    def compare(table: pa.Table) -> pa.Table:
        keys, first = np.unique(table["text_key"].to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        blocks, copies = table["block"].to_numpy(), table["copies"].to_numpy()
        a, b = table["block_a"][0].as_py(), table["block_b"][0].as_py()
        left, right = np.flatnonzero(blocks == a), np.flatnonzero(blocks == b)
        similarity = jaccard(table["shingles"].combine_chunks(), left, right)
        similar = similarity >= min_similarity
        if a == b:
            similar &= keys[left][:, None] < keys[right][None, :]
        found = found_links(keys[left], keys[right], similar, copies[left], copies[right])
        # A link stands for all those as similar, of which this share is found.
        stands_for = np.where(similar, 1 / recall(np.maximum(similarity, min_similarity), length), 0)
        counts = [np.concatenate([n.sum(1)[similar.any(1)], n.sum(0)[similar.any(0)]]).astype(float) for n in (similar, stands_for)]
        return pa.table(dict(zip(("id", "n_links", "low", "n_found", "n_expected"), (*found, *counts))))

    return stored(dealt.groupBy("candidates", "block_a", "block_b").applyInArrow(
        compare, "id long, n_links long, low long, n_found double, n_expected double"), "found-links")


def _found_share(found: DataFrame) -> float:
    """The estimated share of all links that was found."""
    n_found, n_expected = found.agg(F.sum("n_found"), F.sum("n_expected")).first()
    return n_found / n_expected if n_expected else 1.0


def jaccard(sets: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact similarities of all pairs of two selections of sets.

    Shingles that at least two sets share become columns of two 0/1 matrices,
    a few thousand at a time; products of those count the common ones.
    """
    lengths = np.diff(sets.offsets.to_numpy())
    _, column, seen = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), lengths)
    shared = seen[column] > 1
    renumbered = np.cumsum(seen > 1) - 1
    row, column = row[shared], renumbered[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[row[part], column[part] - start] = 1
        common += has[left] @ has[right].T
    return common / (lengths[left][:, None] + lengths[right][None, :] - common)
