"""Corpus jobs: each runs one operator over its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import decontamination, exact_duplicates, length_packing, line_runs, near_duplicates, packing, periodic_runs, quality, repeated_spans, secret_scan, token_files, warc
from feedline.llm.tables import documents_table
from feedline.llm.tokens import read_tokenizer
from feedline.session import read_table


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id."""
    return exact_duplicates.exact_duplicate_groups(documents_table(spark, tables_dir), keep="largest")


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document because at least 10 documents hold them.

    The table's rows arrive as four batches, as a growing corpus would.
    """
    docs = documents_table(spark, tables_dir)
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    batches = [docs.where(batch == i) for i in range(4)]
    kept = line_runs.drop_common_lines(batches, min_docs=10)
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, written to seekable files and read back from them."""
    files = token_files.write_token_files(documents_table(spark, tables_dir), read_tokenizer(), end_id=0)
    read = token_files.read_token_files(files)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, one row per piece of a document."""
    pieces = packing.pack_documents(documents_table(spark, tables_dir), read_tokenizer(), capacity=2048, end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def whole_document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in few sequences of 2048 tokens, only longer documents cut; one row per piece."""
    tokenizer = read_tokenizer(name="word_bpe_49k.json")
    pieces = length_packing.pack_whole_documents(documents_table(spark, tables_dir), tokenizer, capacity=2048, end_id=0)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives, then read back capture by capture."""
    files = warc.write_archives(read_table(spark, tables_dir, "pages"))
    captures = warc.read_captures(files, payloads=False)
    return captures.select(
        "metadata.page_id", "capture.payload_bytes", "capture.payload_digest", "capture.record_type", "metadata.refers_to"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of the plain findings, and all spans."""
    found = secret_scan.scan_secrets(documents_table(spark, tables_dir))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


ACCEPTED_SCORE = 0.3


def _held_out(doc_id: str) -> Column:
    """A fifth of the documents, never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of them."""
    described = quality.describe_texts(documents_table(spark, tables_dir))
    model = quality.fit_on_labels(described, read_table(spark, tables_dir, "labels"), usable=~_held_out("id"))
    scored = quality.score_texts(described, model)
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates each document belongs to, and its number of links."""
    return near_duplicates.near_duplicate_classes(documents_table(spark, tables_dir))


def repeated_span_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because 20 words in a row were there before."""
    kept = repeated_spans.remove_repeated_spans(documents_table(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark text or an excerpt of it, give or take 8% of its characters."""
    return decontamination.benchmark_passages(documents_table(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document: its repeating stretches, the longest one, and a digest of the text without the repetitions."""
    found = periodic_runs.collapse_repetitions(docs)
    # The longest; of equal ones that which starts first, then the one with the smaller period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-best["start"]).alias("start"),
        best["length"].alias("length"),
        (-best["period"]).alias("period"),
        F.floor(best["length"] * 1000 / -best["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
