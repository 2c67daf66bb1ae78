"""Corpus jobs, each of which applies one operator to a full input table and returns a report.

The input directory holds ``documents``, ``pages``, ``conversations`` and ``embeddings`` as
``NAME.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.chat import (
    assemble_examples,
    content_part,
    format_parts,
    extract_loss_text,
    parse_turns,
)
from gaugeflow.llm.exact_dedup import DigestIndex, mark_exact_duplicates
from gaugeflow.llm.language_id import identify_languages, train_language_model
from gaugeflow.llm.minhash import SimilaritySettings
from gaugeflow.llm.mixing import plan_curriculum, build_ramp_schedules
from gaugeflow.llm.near_dedup import mark_near_duplicates
from gaugeflow.llm.neighbours import find_nearest_neighbours
from gaugeflow.llm.packing import pack_documents
from gaugeflow.llm.phrases import rank_top_phrases, mine_phrases
from gaugeflow.llm.quality import score_quality
from gaugeflow.llm.repair import repair_conversations, report_repairs
from gaugeflow.llm.substring_dedup import remove_repeated_passages
from gaugeflow.llm.tokens import ID_BYTES
from gaugeflow.llm.url_filter import apply_url_rules, build_validity_intervals
from gaugeflow.llm.warc import read_archives, write_archives
from gaugeflow.session import new_shared_folder

SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds it"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the records."""
    archive_dir = out_dir or new_shared_folder(spark, "warc").uri
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pack_and_list_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 256, 512 or 1024 tokens, and list the pieces."""
    docs = read_table(spark, data_dir, "documents")
    return list_pieces(
        pack_documents(docs, tokenizer_file or default_tokenizer())
    ).drop("section", "ids")


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its stored ``ids`` and their CRC-32."""
    ids = F.substr("ids", F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES)
    pieces = sequences.select("*", F.inline("pieces")).withColumn("ids", ids)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        *(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("row_id", "tier", "section", "step_id", "worker", "ids"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 85%."""
    docs = read_table(spark, data_dir, "documents")
    return mark_near_duplicates(docs, SimilaritySettings(shingle_words=3, percent=85))


def exact_copy_groups(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Flag the document to keep for each text. Runs that share ``index_dir`` are incremental."""
    index = DigestIndex(spark, index_dir or new_shared_folder(spark, "digests").uri)
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"), index)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def build_chat_examples(
    spark: SparkSession, data_dir: str, prompts_per_example: int | None = None
) -> DataFrame:
    """Format all conversations for training. Turns may have typed ``parts`` or plain ``text``."""
    turns = read_table(spark, data_dir, "conversations")
    typed_turns = turns if "parts" in turns.columns else _with_text_part(turns)
    return assemble_examples(format_parts(typed_turns), prompts_per_example)


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain ``text`` turns, parse the output back and compute checksums per conversation.

    Partial SHA-256 digests can't be merged, so unlike the formatting itself, this audit needs each
    conversation in a single row.
    """
    formatted = F.col("formatted")
    newline = F.lit("\n")
    loss_text = extract_loss_text(formatted, F.col("loss_spans"))
    parsed_columns = {"turns": parse_turns(formatted), "learned": loss_text}
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    conversations = assemble_examples(format_parts(_with_text_part(turns)))
    return conversations.withColumns(parsed_columns).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def _with_text_part(turns: DataFrame) -> DataFrame:
    return turns.withColumn("parts", F.array(content_part("text", text=F.col("text"))))


def classify_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ``captures`` using the ``url_lists`` rules in effect at each one's fetch time."""
    intervals = build_validity_intervals(read_table(spark, data_dir, "url_lists"))
    return apply_url_rules(read_table(spark, data_dir, "captures"), intervals)


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the long passages that appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def build_curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix with as many words as the corpus, and list documents by first position."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_curriculum(
        docs, build_ramp_schedules(docs, SOURCE_WEIGHTS), carry=["doc_id", "source"]
    )
    report = plan.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "row.source",
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    )
    return report.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def find_top_phrases(
    spark: SparkSession, data_dir: str, per_language: int = 2000
) -> DataFrame:
    """Return the top bigram and trigram collocations per language, counted over all texts."""
    return rank_top_phrases(
        mine_phrases(read_table(spark, data_dir, "documents")), per_language
    )


def report_conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's defects and the minimum-cost edits that repair them."""
    return report_repairs(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's keep decision, quality probability and failed rules."""
    return score_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality", "objections"),
    )
