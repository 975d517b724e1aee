"""Remove lines that repeat, exactly or nearly, anywhere in a set of documents.

Only DataFrame functions are used.  A line's character shingles give it a
MinHash signature; lines that agree in a band of it share a bucket.  Each line
is compared with the leaders of its buckets by the exact Jaccard similarity of
their shingles.  Lines of one leader that this leaves apart are then compared
with each other, unless their rarest shingles rule out that they are similar.
Of each connected component of similar lines the first one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.llm.links import broadcast_if_small
from trailhead.operators.graphs import connected_components
from trailhead.session import stored

# At 80 % similarity a pair shares one of seven bands of three values with probability 0.993.
BANDS = 7
ROWS = 3
# Flipping some bits of a hash changes which of a set is lowest.
FLIPS = (0, 0x5555555555555555, ~0x5555555555555555)
# A shingle of more lines than this counts as common.
COMMON = 8
# Lines of one group are compared with other groups in blocks of about this many.
BLOCK_LINES = 64
# Blocks with one rare shingle meet each other in parts of about this many.
PART_BLOCKS = 512
# Shorter lines, such as headings or list marks, recur without being copies.
MIN_CHARS = 20
# Twelve characters from the start of each word, and from every character of a word with over twelve left.
# The possessive quantifiers (+) keep no places to go back to, which makes matching faster.
SHINGLE = "(?s)(?=(.{1,12}+))(?:[^ ]{1,12}+(?![^ ]) *+|.)"


def shingles(line: Column) -> Column:
    """A line's character shingles, which cover all of it.

    Starting at words keeps their number in proportion to the words.  Text
    without spaces, such as Chinese or a long URL, is read window by window.
    """
    return F.regexp_extract_all(line, F.lit(SHINGLE), F.lit(1))


def document_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The lines of at least ``min_chars`` characters: doc_id, doc (a hash of id and text), pos, line and line_key.

    Case and spaces around a line make no difference.
    """
    # Lower-casing the whole text first is done once; that of a line would be repeated by the filter.
    lines = documents.select(F.col("doc_id"), F.xxhash64("doc_id", "text").alias("doc"),
                             F.posexplode(F.split(F.lower("text"), "\n")).alias("pos", "line"))
    return (lines.withColumn("line", F.trim("line")).filter(F.length("line") >= min_chars)
            .withColumn("line_key", F.xxhash64("line")))


def drop_repeated_lines(documents: DataFrame, min_similarity: float = 0.8, min_chars: int = MIN_CHARS) -> DataFrame:
    """Keep the first of all lines that are copies of each other or at least ``min_similarity`` alike.

    Reads doc_id and text and returns all columns of ``documents`` with the
    text's remaining lines, followed by ``n_lines`` and ``n_dropped``, which
    replace columns of these names.  The first line is that of the smallest
    doc_id, a null one before all, then the earliest in its text.  Similarity
    passes on: a line goes if a chain of similar ones leads to an earlier
    line.  Lines of fewer than ``min_chars`` characters without the spaces
    around them always stay, and so do empty ones; where 20 characters are a
    full sentence, as in Chinese, a lower limit fits.  A null text stays null, and rows equal in doc_id and text count as
    one document and come back alike.
    """
    lines = document_lines(documents, min_chars)
    # One row per different line: its signature, and whether it occurs more than once.
    values = lines.select("line_key", F.posexplode(shingles(F.col("line"))).alias("at", "shingle"))
    lowest = [F.min(_band_value(i // ROWS).bitwiseXOR(F.lit(FLIPS[i % ROWS]))).alias(f"low_{i}")
              for i in range(BANDS * ROWS)]
    values = values.select("line_key", "at", F.xxhash64("shingle").alias("value_0"))
    values = values.withColumn("value_1", F.xxhash64("value_0"))
    signed = values.groupBy("line_key").agg(F.count_if(F.col("at") == 0).alias("occurrences"), *lowest)
    bands = [F.xxhash64(F.lit(b), *[f"low_{b * ROWS + r}" for r in range(ROWS)]) for b in range(BANDS)]
    signed = stored(signed.select("line_key", (F.col("occurrences") > 1).alias("repeats"),
                                  F.array(*bands).alias("bands")), "line-signatures")

    buckets = stored(_leaders(signed.select("line_key", F.explode("bands").alias("band"))), "line-buckets")
    near = stored(buckets.select("line_key").unionByName(buckets.select(F.col("leader").alias("line_key"))).distinct()
                  .withColumn("near", F.lit(True)), "near-lines")
    # Lines that share two bands share one, so only those of a bucket can meet here.
    closer = _leaders(signed.join(near, "line_key").select("line_key", F.explode(_doubled()).alias("band")))
    pairs = buckets.unionByName(closer).distinct()
    wanted = stored(signed.filter("repeats").select("line_key").join(near, "line_key", "full")
                    .select("line_key", F.coalesce("near", F.lit(False)).alias("near")), "wanted-lines")
    places = stored(lines.join(broadcast_if_small(wanted), "line_key")
                    .select("doc_id", "doc", "pos", "line_key", F.when(F.col("near"), F.col("line")).alias("line")),
                    "line-places")

    # The first place and the text of every different line.
    known = stored(places.groupBy("line_key").agg(F.min(F.struct("doc_id", "doc", "pos")).alias("first"),
                                                  F.max("line").alias("line")), "different-lines")
    hashed = F.transform(shingles(F.col("line")), lambda s: F.xxhash64(s))
    sets = stored(known.filter("line is not null").select("line_key", F.array_distinct(hashed).alias("shingles")), "line-shingles")
    similar = _compared(pairs, sets, min_similarity)
    groups = stored(connected_components(similar, "line_key", "leader").select(
        F.col("v").alias("line_key"), F.col("label").alias("group")), "line-groups")
    across = _across_groups(buckets, groups, sets, min_similarity)
    joined = stored(connected_components(across, "group", "other_group").select(
        F.col("v").alias("group"), F.col("label").alias("joined_group")), "joined-groups")
    grouped = (known.select("line_key", "first").join(groups, "line_key", "left")
               .withColumn("group", F.coalesce("group", "line_key")).join(broadcast_if_small(joined), "group", "left"))
    kept = (grouped.groupBy(F.coalesce("joined_group", "group")).agg(F.min("first").alias("first"))
            .select("first.doc", "first.pos"))
    # One place is one key, however often its line occurs.
    dropped = stored(places.join(kept, ["doc", "pos"], "left_anti").groupBy("doc").agg(F.collect_set("pos").alias("gone")),
                     "dropped-lines")

    lines = F.split("row.text", "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("gone", i)), "\n"))
    names = [c for c in documents.columns if c.lower() not in ("n_lines", "n_dropped")]
    return (documents.select(F.struct(*names).alias("row"), F.xxhash64("doc_id", "text").alias("doc"))
            .join(broadcast_if_small(dropped, F.size("gone") + 2), "doc", "left")
            .select(*[(text if c.lower() == "text" else F.col("row").getField(c)).alias(c) for c in names],
                    F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                    F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_dropped")))


def _band_value(band: int) -> Column:
    """A shingle's hash for one band: its own stretch of the leading bits of two 64-bit hashes.

    Bands need values of their own to miss a pair independently; those within
    a band may hang together, which only makes similar lines agree more often.
    """
    return F.shiftleft(f"value_{band // 4}", 12 * (band % 4))


def _doubled() -> Column:
    """Keys of two neighbouring bands at once, which only lines of higher similarity share often."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda i: F.xxhash64(F.get("bands", i), F.get("bands", (i + 1) % BANDS)))


def _leaders(entries: DataFrame) -> DataFrame:
    """Each line with the smallest line of every bucket (``band``) it shares: line_key and leader.

    Comparing with the leaders takes work in proportion to the lines, however
    many of them share a bucket, and joins up most copies.
    """
    shared = (entries.groupBy("band").agg(F.min("line_key").alias("leader"), F.max("line_key").alias("last"))
              .filter("leader < last").select("band", "leader"))
    # One row per shared bucket is small enough to look up, which spares sorting all entries.
    return (entries.join(shared.hint("shuffle_hash"), "band").filter("line_key != leader")
            .select("line_key", "leader").distinct())


def _compared(pairs: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """The ``pairs`` of line_key and leader, any other line, whose shingle sets are similar enough."""
    left = sets.select("line_key", F.col("shingles").alias("own"))
    right = sets.select(F.col("line_key").alias("leader"), F.col("shingles").alias("other"))
    total = F.size("own") + F.size("other")
    # The array of one number lets the costly intersection be taken once per pair.
    alike = F.exists(F.array(F.size(F.array_intersect("own", "other"))), lambda n: n / (total - n) >= min_similarity)
    return pairs.join(left, "line_key").join(right, "leader").filter(alike).select(*pairs.columns)


def _across_groups(buckets: DataFrame, groups: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """Groups (group and other_group) with similar lines among those that share a leader with lines of other groups.

    Two sets of n and m shingles are similar if they share s / (1 + s) of
    n + m.  In any fixed order of all shingles, at least so many are then left
    in both from the first shared one on, itself included.  So it stands near the front of both, and
    with the rarest first few others meet there.

    A group's lines are compared block by block.  One row for two blocks, not
    for two lines, leaves the join, and comparing them ends with the first
    similar pair, since one link joins the groups.  No similar pair is missed.
    """
    share = min_similarity / (1 + min_similarity)
    held = buckets.join(groups, "line_key", "left").withColumn("group", F.coalesce("group", "line_key"))
    mixed = held.groupBy("leader").agg(F.min("group").alias("least"), F.max("group").alias("most")).filter("least < most")
    apart = stored(held.join(mixed.hint("shuffle_hash"), "leader").select("line_key", "group").distinct(), "lines-apart")
    sizes = apart.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_LINES).alias("blocks"))
    # A block's key begins with the number of blocks, so the larger group is always on the same side.
    block = F.struct("blocks", "group", F.pmod(F.xxhash64("line_key"), "blocks").alias("nth"))
    lines = stored(apart.join(sizes, "group").select("line_key", block.alias("block")).join(sets, "line_key"), "blocks-apart")

    each = lines.select("line_key", "block", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    # The others count as equally rare, which leaves few to look up.
    common = stored(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("seen")).filter(F.col("seen") > COMMON),
                    "common-shingles")
    rank = F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "shingle")
    ranked = (each.join(broadcast_if_small(common), "shingle", "left").groupBy("line_key", "block", "size")
              .agg(F.sort_array(F.collect_list(rank)).alias("ranked")))
    # The small additions keep rounding from losing a pair.
    front = F.floor(F.col("size") * (1 - min_similarity) + 1e-6).cast("int") + 1
    fronts = stored(ranked.select("block", "size", F.posexplode(F.slice("ranked", F.lit(1), front)).alias("at", "entry"))
                    .groupBy("entry.shingle", "block")
                    .agg(F.collect_set(F.struct("size", (F.col("size") - F.col("at")).alias("left"))).alias("places")), "line-fronts")
    shared = stored(fronts.groupBy("shingle").agg(F.min("block.group").alias("least"), F.max("block.group").alias("most"),
                                                  F.ceil(F.count(F.lit(1)) / PART_BLOCKS).cast("int").alias("parts"))
                    .filter("least < most").select("shingle", "parts"), "shared-shingles")
    fronts = fronts.join(broadcast_if_small(shared), "shingle")
    one = fronts.select("shingle", "block", "places", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    other = fronts.select("shingle", F.col("block").alias("other_block"), F.col("places").alias("other_places"),
                          F.pmod(F.xxhash64("block"), "parts").cast("int").alias("part"))

    def enough(shared: Column, a: Column, b: Column) -> Column:
        return shared + 1e-6 >= (a + b) * share

    def any_two(first: str, second: str, condition: Callable[[Column, Column], Column]) -> Column:
        return F.exists(first, lambda a: F.exists(second, lambda b: condition(a, b)))

    meet = any_two("places", "other_places", lambda a, b: enough(F.least(a["left"], b["left"]), a["size"], b["size"]))
    apart = (F.col("block.group") != F.col("other_block.group")) & (F.col("block") < F.col("other_block"))
    pairs = one.join(other, ["shingle", "part"]).filter(apart & meet).select("block", "other_block").distinct()

    members = stored(lines.groupBy("block").agg(F.collect_list("shingles").alias("sets")), "compared-blocks")
    similar = any_two("sets", "other_sets", lambda a, b: enough(F.least(F.size(a), F.size(b)), F.size(a), F.size(b))
                      & enough(F.size(F.array_intersect(a, b)), F.size(a), F.size(b)))
    return (pairs.join(members, "block")
            .join(members.select(F.col("block").alias("other_block"), F.col("sets").alias("other_sets")), "other_block")
            .filter(similar).select("block.group", F.col("other_block.group").alias("other_group")))
