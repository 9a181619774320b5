"""Queries that run each operator on a full corpus table, as functions of ``(spark, data_dir)``.

A corpus directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each as ``NAME.parquet``. Large
outputs such as token ids and payloads are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staypipe.llm.batches import utf8_bytes
from staypipe.llm.decontamination import find_contamination
from staypipe.llm.exact_dedup import mark_exact_duplicates
from staypipe.llm.extraction import extract_main_text
from staypipe.llm.jaccard import jaccard_components
from staypipe.llm.packing import chunk_documents, pack_chunks
from staypipe.llm.quality import QualityModel, score_quality, train_quality_model
from staypipe.llm.sharding import assign_shards, group_links
from staypipe.llm.token_store import write_token_store
from staypipe.llm.tokens import tokenizer_file
from staypipe.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from staypipe.llm.warc import write_warc
from staypipe.scratch import create_scratch_folder, workspace

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Return true for the third of the documents that is held out to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def url_verdicts(spark: SparkSession, data_dir: str, labelled: DataFrame) -> DataFrame:
    """Allow or block each page URL by ``URL_RULES``, falling back to a model trained on ``labelled`` (url, blocked)."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, train_url_model(labelled), URL_RULES).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_corpus_quality_model(spark, data_dir))
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the id of the page it was diffed against."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "neighbour_id",
        "n_shared",
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark"), window_words=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by row count, co-locating identical texts."""
    text = utf8_bytes("text")
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("content"),
    )
    with workspace(spark) as checkpoint:
        doc_metadata = checkpoint(doc_metadata)
        sharded = assign_shards(
            doc_metadata.drop("content"),
            group_links(doc_metadata, "content"),
            shards=16,
        )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication. The digest is for reporting only."""
    docs = read_corpus_table(spark, data_dir, "documents")
    marked = mark_exact_duplicates(
        docs.select(
            "doc_id", "text", F.sha2(utf8_bytes("text"), 256).alias("text_sha256")
        )
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 3-word shingle Jaccard similarity >= 90%."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, min_percent=90
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = chunk_documents(docs, tokenizer_file(), capacity=2048).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_chunks(
        chunks.drop("ids"), docs.count(), capacity=2048, skewed_like=docs
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to a token store in scratch space and read them back through its index."""
    folder = f"{create_scratch_folder(spark, 'tokens')}/store"
    store = write_token_store(
        read_corpus_table(spark, data_dir, "documents"), folder, tokenizer_file()
    )
    return store.scan(spark).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in scratch space and read the records back through their index."""
    archives = write_warc(
        read_corpus_table(spark, data_dir, "pages"),
        f"{create_scratch_folder(spark, 'warc')}/archives",
    )
    return archives.read_resolved(archives.index).selectExpr(
        "page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )
