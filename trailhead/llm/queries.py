"""The operators with production settings, each over its whole table: (spark, sf_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.alignment import encode_with_both, link_support, token_groups
from trailhead.llm.bestfit import pack_best_fit
from trailhead.llm.bytebpe import decode_documents, encode_documents
from trailhead.llm.compression import CompressionClassifier, fit_classifier
from trailhead.llm.linededup import drop_repeated_lines
from trailhead.llm.links import finite
from trailhead.llm.ngramjoin import similar_documents
from trailhead.llm.packing import pack_documents
from trailhead.llm.tokenstore import read_token_store, write_token_store
from trailhead.llm.urltemplates import judge_urls
from trailhead.llm.vectordedup import near_duplicate_vectors
from trailhead.llm.vectorsearch import to_integers, top_inner_products
from trailhead.llm.wordbpe import tokenizer_path
from trailhead.session import fresh_dir

ACCEPTED_QUALITY = 0.3
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One of the tables in ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def token_id_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids, end id included, to a token store and check them off as read back."""
    path = fresh_dir(spark, "token-store")
    write_token_store(table(spark, sf_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents by byte-level BPE, decode the ids again and return digests of both."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(table(spark, sf_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("content", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens and return the pieces with a digest of their ids."""
    pieces = pack_documents(table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def best_fit_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of at most 2048 tokens as possible, cutting only longer ones."""
    pieces = pack_best_fit(table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=0)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the tokens of two tokenizers in all documents, with a digest of each document's groups."""
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    encoded = encode_with_both(table(spark, sf_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    groups = token_groups(encoded, *files).withColumn("groups_sha256", digest).drop("groups")
    return groups.join(link_support(encoded, *files), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all embeddings of a label with a cosine of at least 0.93 and keep one of each component."""
    return near_duplicate_vectors(table(spark, sf_dir, "embeddings"), min_cosine=0.93)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five embeddings of largest integer inner product for every fiftieth one."""
    vectors = table(spark, sf_dir, "embeddings").filter(finite(F.col("embedding")))
    whole = vectors.select("vec_id", to_integers(F.col("embedding")).alias("embedding"))
    return top_inner_products(whole, F.col("vec_id") % 50 == 0, k=5)


def similar_document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles are at least 80 % alike."""
    return similar_documents(table(spark, sf_dir, "documents"), min_similarity=0.8).select("doc_id", "class_id", "n_links")


def held_out(doc_id: str) -> Column:
    """One document in five is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_classifier(spark: SparkSession, sf_dir: str) -> CompressionClassifier:
    """A classifier learnt from the labelled documents that are not held out."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    return fit_classifier(table(spark, sf_dir, "documents"), labels.filter(~held_out("doc_id")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of all documents by compression."""
    score = quality_classifier(spark, sf_dir).score(F.col("text"))
    return (table(spark, sf_dir, "documents").select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED_QUALITY).cast("int")))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the URLs of all pages; a page is labelled through the document whose number ends its path."""
    pages = table(spark, sf_dir, "pages").select(F.col("page_id").alias("url_id"), "url")
    doc_id = F.regexp_extract("url", r"://[^?#]*/(\d{1,18})(?:\.\w+)?/?(?:[?#]|$)", 1)
    labels = (pages.select("url_id", doc_id.alias("number"))
              .join(table(spark, sf_dir, "labels").select(F.col("doc_id").cast("string").alias("number"),
                                                          F.col("quality").alias("good")), "number"))
    return judge_urls(pages, labels.select("url_id", "good"), URL_RULES).withColumnRenamed("url_id", "page_id")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones, exactly or nearly."""
    return drop_repeated_lines(table(spark, sf_dir, "documents").select("doc_id", "text"), min_similarity=0.8)
