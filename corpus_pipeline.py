"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the corpus
directory containing the labels and benchmark items. All stages but the last filter ``docs`` without modifying rows.
Each stage inherits its handling of nulls, duplicate rows and empty tables from the underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staypipe.llm.decontamination import drop_contaminated
from staypipe.llm.exact_dedup import drop_exact_duplicates
from staypipe.llm.jaccard import drop_near_duplicates
from staypipe.llm.packing import pack_documents
from staypipe.llm.quality import drop_low_quality
from staypipe.llm.queries import train_corpus_quality_model, read_corpus_table
from staypipe.llm.tokens import tokenizer_file
from staypipe.scratch import materialize, workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, all documents are kept."""
    return drop_low_quality(docs, train_corpus_quality_model(spark, sf_dir))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the largest doc_id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest doc_id in each connected component.

    Documents are linked at 80% Jaccard similarity of five-word shingles. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their CRC32, and its position in a 2,048-token sequence."""
    return pack_documents(docs, tokenizer_file(), capacity=2048).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_distinct_texts),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. Each stage's output is written as Parquet and read by the next."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with workspace(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
