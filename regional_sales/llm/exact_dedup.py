"""Exact deduplication as a stateful stream.

Documents arrive as a stream of digests. For each digest, a keyed state on
disk (RocksDB, saved with the stream's checkpoint) holds how many documents
had it, the largest identifier, and where that document's content lies. State
has no watermark and never expires, so a copy is found however late it comes,
and a stopped run resumes from its checkpoint.

Equal digests are hits, not yet proof: the bytes of all texts under a digest
are then compared in full, and the job stops if two of them differ. Copies
are combined before that shuffle, so a text with very many copies costs no
more than one with few.

Null texts count as empty. Of equal texts the row with the largest
identifier stays (null is smallest); of repeated rows one stays.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import keep_rows, shared_folder

FILES_PER_BATCH = 10_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def digest_of(text_column: str):
    return F.sha2(F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary"), 256)


def remember_digests(spark: SparkSession, arrivals: str, schema: T.StructType, checkpoint: str,
                     files_per_batch: int = FILES_PER_BATCH) -> None:
    """Take in the rows (digest, id, row, file) that are new in the folder `arrivals`, then stop."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Each partition has a store of its own; without this, each also takes megabytes of disk ahead of need.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    stream = session.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option(
        "maxFileAge", "36500d").parquet(arrivals)
    counted = stream.groupBy("digest").agg(F.max(F.struct("id", "row", "file")).alias("keeper"),
                                           F.count("row").alias("size"))
    counted.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def remembered(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state of a finished run: (digest, keeper, size)."""
    state = spark.read.format("statestore").load(checkpoint)
    keeper, size = state.schema["value"].dataType.names
    return state.select("key.digest", F.col("value")[keeper].alias("keeper"), F.col("value")[size].alias("size"))


def exact_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One row per document: id, `keep_id`, `keep_file`, `group_size`, `kept` and `text_sha256`."""
    spark = documents.sparkSession
    folder = shared_folder(spark, "digests")
    documents.select(digest_of(text_column).alias("digest"), F.col(id_column).alias("id"),
                     F.monotonically_increasing_id().alias("row"), F.input_file_name().alias("file")).write.parquet(
        f"{folder}/arrivals")
    arrivals = spark.read.parquet(f"{folder}/arrivals")
    remember_digests(spark, f"{folder}/arrivals", arrivals.schema, f"{folder}/state", files_per_batch)
    texts = documents.select(digest_of(text_column).alias("digest"),
                             F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    compared = texts.groupBy("digest", "text").agg(F.count("*").alias("n")).groupBy("digest").agg(
        F.count("*").alias("texts"), F.sum("n").alias("n"))
    groups = remembered(spark, f"{folder}/state").join(compared, "digest").where(
        F.when((F.col("texts") == 1) & (F.col("n") == F.col("size")), True).otherwise(
            F.raise_error(F.lit("different texts share a digest, or the table changed during the run")).cast("boolean")))
    return arrivals.join(groups, "digest").select(
        F.col("id").alias(id_column), F.col("keeper.id").alias("keep_id"), F.col("keeper.file").alias("keep_file"),
        F.col("size").alias("group_size"), (F.col("row") == F.col("keeper.row")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    kept = exact_groups(documents, id_column, text_column).where("kept").select(
        F.col("text_sha256").alias("digest"), F.xxhash64(id_column).alias("id"))
    return keep_rows(documents, kept, {"digest": digest_of(text_column), "id": F.xxhash64(id_column)})
