"""Read and write indexed WARC archives.

Writing produces a Parquet index with the file, offset, length, URL and digest of every record. Readers filter the
index like any table and fetch only the matching records: byte ranges are sorted, and adjacent ones are coalesced
into a single read. Archives are never scanned, and an archive of any size can be split across many tasks.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staypipe.filesystem import FileSystem
from staypipe.llm.batches import utf8_bytes
from staypipe.llm.files import MAX_READ_BYTES, create_file, create_folder, read_ranges
from staypipe.llm.records import Record, map_records
from staypipe.llm.warc_format import (
    RESPONSE,
    REVISIT,
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from staypipe.operators.skew import lookup_join
from staypipe.scratch import workspace, write_parquet
from staypipe.session import shuffle_partitions

_METADATA_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string"
_INDEX_SCHEMA = f"{_METADATA_SCHEMA}, file string, offset bigint, length bigint"


def _write_archive(folder: str, date: str, pages: Iterator[Record]) -> Iterator[Record]:
    """Write one partition's pages to an archive and yield their index rows. A task retry writes the same file."""
    file_name = f"pages-{TaskContext.get().partitionId():08}.warc.gz"
    if (first_page := next(pages, None)) is None:
        return
    with create_file(f"{folder}/{file_name}") as archive:
        offset = archive.write(build_warcinfo_record(file_name, date))
        for page in chain([first_page], pages):
            length = archive.write(build_page_record(page, date))
            yield page | {
                "payload": None,
                "file": file_name,
                "offset": offset,
                "length": length,
            }
            offset += length


def _read_records(folder: str, ranges: Iterator[Record]) -> Iterator[Record]:
    for location, gzip_member in read_ranges(folder, ranges):
        record = parse_record(gzip_member)
        if (
            record["payload"] is not None
            and hashlib.sha1(record["payload"]).hexdigest() != record["payload_digest"]
        ):
            raise ValueError(
                f"the payload at byte {location['offset']} of {location['file']} does not match its digest"
            )
        yield record


@dataclass(frozen=True)
class WarcCollection:
    """A directory of WARC archives and their index."""

    spark: SparkSession
    folder: str

    @property
    def index(self) -> DataFrame:
        """One row per record: (page_id, url, record_type, refers_to, payload_digest, file, offset, length)."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self, selected_df: DataFrame) -> DataFrame:
        """Read (page_id, url, record_type, refers_to, payload_digest, payload) for the index rows in ``selected_df``.

        The read fails if a payload does not match its digest. Revisit records have a null payload.
        """
        num_partitions = shuffle_partitions(self.spark)
        offset_bucket = F.expr(f"offset div {MAX_READ_BYTES}")
        ranges = selected_df.select("file", "offset", "length").repartition(
            num_partitions, "file", offset_bucket
        )
        read_partition = partial(
            _read_records, FileSystem(self.spark, self.folder).qualified(self.folder)
        )
        return map_records(
            ranges.sortWithinPartitions("file", "offset"),
            read_partition,
            f"{_METADATA_SCHEMA}, payload binary",
        )

    def read_resolved(self, selected_df: DataFrame) -> DataFrame:
        """Like ``read``, but fill each revisit's payload from its response, even if that response is not selected."""
        is_response = F.col("record_type") == RESPONSE
        join_keys = ["payload_digest"]
        revisits_df = selected_df.filter(~is_response)
        referenced_df = self.index.filter(is_response).join(
            revisits_df.select(join_keys).distinct(), join_keys, "semi"
        )
        deduplicated_df = referenced_df.groupBy(join_keys).agg(
            F.min(F.struct("file", "offset", "length")).alias("place")
        )
        originals_df = self.read(deduplicated_df.select("place.*"))
        resolved_df = lookup_join(
            self.read(revisits_df).drop("payload"),
            originals_df.select(*join_keys, "payload"),
            join_keys,
            skewed_like=revisits_df,
            scatter_by=["page_id"],
        )
        return self.read(selected_df.filter(is_response)).unionByName(resolved_df)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> WarcCollection:
    """Write one WARC record per row of ``pages`` to ``folder``, which must not already exist.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest page_id becomes a response and the others become revisits. Null ids
    sort lowest, and rows tied for the largest id are all responses. Every URL, including null, round-trips exactly.
    """
    spark = pages.sparkSession
    folder = create_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads_df = pages.select(
        F.col("page_id").cast("bigint"), "url", utf8_bytes("html").alias("payload")
    )
    # SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    with workspace(spark) as store:
        large_df = payloads_df.filter(F.octet_length("payload") >= min_revisit_bytes)
        groups_df = large_df.groupBy("content").agg(
            F.max(F.struct("page_id", "url")).alias("last"), F.expr("count(*) AS n")
        )
        duplicates_df = store(groups_df.filter("n > 1"))
        joined_df = lookup_join(
            payloads_df,
            duplicates_df,
            ["content"],
            skewed_like=duplicates_df,
            weight="n",
            scatter_by=["page_id"],
        )
        refers_to = F.expr("nullif(last.page_id, page_id)")
        records_df = joined_df.select(
            "page_id",
            "url",
            "payload",
            F.sha1("payload").alias("payload_digest"),
            F.when(refers_to.isNull(), RESPONSE)
            .otherwise(REVISIT)
            .alias("record_type"),
            refers_to.alias("refers_to"),
            F.col("last.url").alias("refers_to_url"),
        )
        sorted_df = records_df.sortWithinPartitions("url", "page_id", "payload_digest")
        write_parquet(
            map_records(
                sorted_df, partial(_write_archive, folder, date), _INDEX_SCHEMA
            ),
            f"{folder}/index",
        )
    return WarcCollection(spark, folder)
