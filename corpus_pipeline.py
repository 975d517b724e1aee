"""From raw documents to packed training sequences in four stages.

Each stage is written as Parquet to the shared folder and the next one starts
from that table, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.linededup import drop_repeated_lines
from trailhead.llm.links import broadcast_if_small
from trailhead.llm.ngramjoin import similar_documents
from trailhead.llm.packing import pack_documents
from trailhead.llm.queries import ACCEPTED_QUALITY, quality_classifier
from trailhead.llm.wordbpe import tokenizer_path
from trailhead.session import stored


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose compression score reaches the accepted quality, with all their columns.

    A null text is scored like an empty one, and repeated rows share one fate.
    """
    return docs.filter(quality_classifier(spark, sf_dir).score(F.col("text")) >= ACCEPTED_QUALITY)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those that consisted of nothing else go.

    Documents that were null, empty or blank before stay.  ``n_chars``, where there is one, is counted again; all other
    columns come back as they were, whatever their names.
    """
    others = [c for c in docs.columns if c != "text"]
    left = drop_repeated_lines(docs.select("doc_id", "text", F.struct(*others).alias("row")))
    emptied = (F.col("n_dropped") > 0) & (F.trim(F.translate("text", "\n\r\t", "   ")) == "")
    kept = left.filter(~F.coalesce(emptied, F.lit(False)))
    values = {"text": F.col("text")} | {c: F.col("row").getField(c) for c in others}
    if "n_chars" in others:
        values["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[values[c].alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest doc_id of each group of similar ones; repeated rows stay once.

    Texts under a null or repeated doc_id are judged one by one.  Only rows that occur more than once are shuffled
    with their texts; the others are looked up by doc_id and a hash of the text.
    """
    rows = (similar_documents(docs).groupBy("doc_id", "text_hash")
            .agg(F.bool_and("is_first").alias("is_first"), F.count(F.lit(1)).alias("n")))
    odd = stored(rows.filter(~F.col("is_first") | (F.col("n") > 1)).select(
        F.col("doc_id").alias("odd_id"), "text_hash", "is_first"), "copies")

    def same(copies: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(copies["odd_id"]) & (F.xxhash64(docs["text"]) == copies["text_hash"])

    every, repeated = broadcast_if_small(odd), broadcast_if_small(odd.filter("is_first"))
    once = docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(every, same(every), "left_anti").unionByName(once)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of at most 4096 tokens; a null or empty text is its end token alone."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality classifier", accept_quality),
    ("line dedup", drop_lines),
    ("n-gram join", one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces; no documents give no pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
