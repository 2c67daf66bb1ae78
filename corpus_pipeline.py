"""Five-stage pipeline from raw documents to packed training sequences, checkpointed to Parquet.

Each stage takes a session, the previous stage's output and the input directory. All stages except
the last preserve the input columns, regardless of their names. Empty input produces empty output,
and no stage truncates text.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.files import CommitLog, Location
from gaugeflow.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from gaugeflow.llm.jobs import (
    SOURCE_WEIGHTS,
    default_tokenizer,
    list_pieces,
    read_table,
)
from gaugeflow.llm.language_id import drop_rejected, train_language_model
from gaugeflow.llm.minhash import SimilaritySettings
from gaugeflow.llm.mixing import (
    plan_curriculum,
    build_ramp_schedules,
    build_training_order,
)
from gaugeflow.llm.near_dedup import drop_near_duplicates
from gaugeflow.llm.packing import pack_documents
from gaugeflow.session import new_shared_folder, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled rows and drop the documents it rejects.

    Texts that are null or contain no letters are dropped. Unlabelled rows are classified like any
    other. If no row has a label, all remaining documents are kept.
    """
    return drop_rejected(docs, train_language_model(docs))


def keep_first_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_shared_folder(spark, "digests").uri)
    )


def keep_first_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs, SimilaritySettings(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, up to three times each, and return them in training order.

    A null source is treated as a separate source. Documents with no words are dropped.
    """
    plan = plan_curriculum(
        docs, build_ramp_schedules(docs, SOURCE_WEIGHTS), whole_documents=True
    )
    return build_training_order(plan).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null texts, and return the pieces with their ids.

    Each input file is a contiguous section of the curriculum and is packed independently, so
    reading in ``section``, ``step_id`` order preserves the curriculum.
    """
    section = F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1)
    pieces = list_pieces(pack_documents(docs, default_tokenizer(), section=section))
    return pieces.withColumn("section", F.col("section").try_cast("long"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_first_of_equal_texts),
    ("near_dedup", keep_first_of_similar_texts),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to its own subdirectory of ``out_dir``, which defaults to a new directory
    under ``spark.checkpoint.dir``. Rerunning with the same ``out_dir`` resumes after the last
    completed stage.
    """
    base_dir = (
        Location(spark, str(out_dir)) if out_dir else new_shared_folder(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        commit_log = CommitLog(base_dir / name)
        if not (commit := commit_log.latest()):
            attempt_dir = f"rows-{uuid.uuid4().hex}"
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(
                    (base_dir / name / attempt_dir).uri
                )
            commit = commit_log.add({"rows": attempt_dir}, after=None)
        docs = spark.read.parquet((base_dir / name / commit["rows"]).uri)
    return docs
