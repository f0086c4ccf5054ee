"""Incremental exact deduplication of a corpus against a persistent digest index.

The index is a Parquet table bucketed and sorted by SHA-256. New digests are repartitioned to match its buckets
for a sort-merge join, so the index itself is never shuffled, regardless of its size. Only built-in Spark SQL
operations are used.
"""

import json
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import text_or_empty
from skyledger.llm.steps import CheckpointStore
from skyledger.session import get_shuffle_partitions
from skyledger.sources.files import Folder

_LAYOUT = "layout.json"
_ENTRIES = "entries"


class DigestIndex:
    """An index mapping the digest of each ingested text to the id of its canonical document.

    The index is stored at ``path`` and can be reopened by later sessions. ``buckets`` only applies on creation and
    defaults to the session's shuffle partition count. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        if not folder.exists(_LAYOUT):
            folder.make(_ENTRIES)
            folder.write_text(
                _LAYOUT,
                json.dumps({"buckets": buckets or get_shuffle_partitions(spark)}),
            )
        self.buckets = int(json.loads(folder.read_text(_LAYOUT))["buckets"])
        self._spark = spark
        self._table = f"digest_index_{uuid5(NAMESPACE_URL, folder.uri).hex}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{location}}""",
            location=f"{folder.uri}/{_ENTRIES}",
        )

    def entries(self) -> DataFrame:
        """Return every indexed ``digest`` with its ``keep_id``."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def _merge(self, digests_df: DataFrame, how: str) -> DataFrame:
        return digests_df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows not in the index, partitioned to match its buckets. Expects unique ``digest`` values."""
        return self._merge(digests_df, "left_anti")

    def admit(self, docs: DataFrame) -> DataFrame:
        """Insert a batch's new digests into the index and return the canonical document for each row.

        Duplicates must be byte-identical. Indexed texts keep their existing canonical document; for new texts, the
        row with the largest id is kept. Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in the
        batch with that text), ``kept`` and ``text_sha256``. The operation is idempotent: retrying a batch, for
        example after a failure, inserts only the missing digests and returns the same result.

        Null text is treated as empty, and long texts are hashed in full. Null ids rank lowest. Rows with the same id
        and text are all counted and get the same result. Other columns are ignored. Empty input gives empty output.
        """
        digest = F.unhex(F.sha2(text_or_empty(), 256))
        with CheckpointStore(self._spark) as checkpoints:
            digests_df = checkpoints.result(
                docs.select(F.col("doc_id").cast("long"), digest.alias("digest"))
            )
            groups_df = checkpoints.table(
                digests_df.groupBy("digest").agg(
                    F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
                )
            )
            self.unseen(groups_df.select("digest", "keep_id")).write.insertInto(
                self._table
            )
            # Join a materialised table rather than an aggregate so AQE can split partitions skewed by duplicates.
            canonical_df = checkpoints.result(
                self._merge(groups_df.drop("keep_id"), "inner")
            )
        return digests_df.join(canonical_df, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
