"""Word jobs over text lines and documents.

All of them share one flatten step: split each text into tokens (see
``eventloom.functions.text``) and emit ``(id, pos, token)``.  Totals are a
hash aggregate; running counts, count windows and changelogs are ordered
per-word scans in token order ``(id, pos)`` that stay parallel for the most
common words (``eventloom.operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import explode_tokens, word_counts
from eventloom.operators import running
from eventloom.operators.ordered import common_key_blocks, default_blocks
from eventloom.sources.tables import labelled, read_lines, read_table, write_lines
from eventloom.streaming.runner import stateful_scan_job, upsert_job
from eventloom.workspace import new_run_dir

TEXT_LINES_SCHEMA = "line_id BIGINT, line STRING"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines", TEXT_LINES_SCHEMA)


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every text line: line_id, pos, token."""
    return explode_tokens(text_lines(spark, data_dir), "line", ["line_id"])


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct token over all text lines: word, count."""
    return word_counts(line_tokens(spark, data_dir))


def word_totals_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, label: str = "") -> DataFrame:
    """Word totals written as a table and printed as labelled lines.

    Returns the stored table read back.
    """
    out_dir = out_dir or new_run_dir(spark, "word_totals")
    word_totals(spark, data_dir).write.parquet(f"{out_dir}/table")
    stored = spark.read.parquet(f"{out_dir}/table")
    write_lines(stored.select(labelled(label, F.col("word"), F.col("count")).alias("line")), f"{out_dir}/print")
    return stored


def word_totals_print(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each word total as the text line ``word,count``, written to a text folder and read back."""
    out_dir = out_dir or new_run_dir(spark, "word_totals_print")
    totals = word_totals(spark, data_dir)
    lines = totals.select(F.concat(F.col("word"), F.lit(","), F.col("count").cast("string")).alias("line"))
    write_lines(lines, f"{out_dir}/lines")
    return read_lines(spark, f"{out_dir}/lines")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of documents: doc_id, pos, token."""
    return explode_tokens(documents(spark, data_dir), "text", ["doc_id"])


def document_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct token over all document texts: word, count."""
    return word_counts(document_tokens(spark, data_dir))


def running_word_count_of(tokens: DataFrame, order: list[str], id_col: str, block=None, cut=None) -> DataFrame:
    """Running count of each word in token order."""
    scanned = running.running_count(tokens, ["token"], order, block=block, cut=cut)
    return scanned.select(
        F.col(id_col), F.col("pos").cast("int").alias("pos"), F.col("token").alias("word"),
        F.col("_pos").alias("running_count"),
    )


def count_window_word_count_of(
    tokens: DataFrame, order: list[str], id_col: str, size: int = 2, slide: int = 1, block=None, cut=None
) -> DataFrame:
    """Tokens in a sliding count window per word: every token weighs 1."""
    weighted = tokens.withColumn("_one", F.lit(1).cast("long"))
    fired = running.count_window_sum(weighted, ["token"], order, "_one", size, slide, block=block, cut=cut)
    return fired.select(
        F.col(id_col), F.col("pos").cast("int").alias("pos"), F.col("token").alias("word"),
        F.col("_window_sum").alias("window_sum"),
    )


def document_cut(spark: SparkSession, data_dir: str) -> dict[str, Column]:
    """How a scan cuts document tokens: whether a token's word is cut, and the token's block."""
    docs = documents(spark, data_dir).select("doc_id")
    cut, block = common_key_blocks(document_tokens(spark, data_dir), ["token"], "doc_id", default_blocks(docs), ranges_of=docs)
    return {"cut": cut, "block": block}


def document_blocks(spark: SparkSession, data_dir: str) -> Column:
    """Token blocks: ranges of doc_id for the most common words, one block for each other word."""
    return document_cut(spark, data_dir)["block"]


def document_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each word over documents in (doc_id, pos) order."""
    return running_word_count_of(
        document_tokens(spark, data_dir), ["doc_id", "pos"], "doc_id", **document_cut(spark, data_dir)
    )


def document_count_window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count window of size 2 and slide 1 per word over documents."""
    return count_window_word_count_of(
        document_tokens(spark, data_dir), ["doc_id", "pos"], "doc_id", **document_cut(spark, data_dir)
    )


def word_count_changelog_of(tokens: DataFrame) -> DataFrame:
    scanned = running.running_count(tokens, ["token"], ["line_id", "pos"])
    log = running.count_changelog(scanned)
    return log.select(
        "line_id", F.col("pos").cast("int").alias("pos"), F.col("token").alias("word"), "is_add",
        F.col("_value").alias("word_count"),
    )


# ------------------------------------------------------------ streaming jobs

RUNNING_WORD_SCHEMA = "line_id BIGINT, pos INT, word STRING, running_count BIGINT"
WINDOW_WORD_SCHEMA = "line_id BIGINT, pos INT, word STRING, window_sum BIGINT"


def _line_tokens_of(batch: DataFrame) -> DataFrame:
    return explode_tokens(batch, "line", ["line_id"])


def running_word_count_stream(spark: SparkSession, lines: DataFrame, work_dir: str, slices: int = 2,
                              label: str = "running") -> DataFrame:
    """Running word count over lines streamed in line_id order; state carried per word."""
    body = dict(
        keys=["token"],
        prepare=_line_tokens_of,
        scan=lambda rows, init: running.running_count(rows, ["token"], ["line_id", "pos"], init=init, with_state=True),
        emit=lambda out: out.select(
            "line_id", F.col("pos").cast("int").alias("pos"), F.col("token").alias("word"),
            F.col("_pos").alias("running_count"),
        ),
        print_dir=f"{work_dir}/print",
        print_line=lambda r: r.select(labelled(label, F.col("word"), F.col("running_count")).alias("value")),
    )
    return stateful_scan_job(lines, "line_id", body, RUNNING_WORD_SCHEMA, work_dir, slices)


def count_window_word_count_stream(spark: SparkSession, lines: DataFrame, work_dir: str, slices: int = 2,
                                   size: int = 2, slide: int = 1, label: str = "window") -> DataFrame:
    """Count-window word count over lines streamed in line_id order."""
    def scan(rows, init):
        weighted = rows.withColumn("_one", F.lit(1).cast("long"))
        return running.count_window_sum(weighted, ["token"], ["line_id", "pos"], "_one", size, slide,
                                        init=init, with_state=True)

    body = dict(
        keys=["token"],
        prepare=_line_tokens_of,
        scan=scan,
        emit=lambda out: out.select(
            "line_id", F.col("pos").cast("int").alias("pos"), F.col("token").alias("word"),
            F.col("_window_sum").alias("window_sum"),
        ),
        print_dir=f"{work_dir}/print",
        print_line=lambda r: r.select(labelled(label, F.col("word"), F.col("window_sum")).alias("value")),
    )
    return stateful_scan_job(lines, "line_id", body, WINDOW_WORD_SCHEMA, work_dir, slices)


def running_word_count(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running count of each word, text lines streamed in (line_id, pos) order."""
    return running_word_count_stream(spark, text_lines(spark, data_dir), work_dir or new_run_dir(spark, "running_word_count"))


def count_window_word_count(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Count window of size 2 and slide 1 per word, text lines streamed in order."""
    return count_window_word_count_stream(spark, text_lines(spark, data_dir), work_dir or new_run_dir(spark, "count_window_word_count"))


def word_totals_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Word counts merged batch by batch into a stored table keyed by word."""
    return upsert_job(
        text_lines(spark, data_dir), "line_id", ["word"],
        lambda b: word_counts(_line_tokens_of(b)), "word STRING, count BIGINT",
        work_dir or new_run_dir(spark, "word_totals_upsert"),
    )


CHANGELOG_SCHEMA = "line_id BIGINT, pos INT, word STRING, is_add BOOLEAN, word_count BIGINT"


def word_count_changelog(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Retraction changelog of the count per word, text lines streamed in order: one or two rows per token."""
    body = dict(
        keys=["token"],
        prepare=_line_tokens_of,
        scan=lambda rows, init: running.running_count(rows, ["token"], ["line_id", "pos"], init=init, with_state=True),
        emit=lambda out: running.count_changelog(out).select(
            "line_id", F.col("pos").cast("int").alias("pos"), F.col("token").alias("word"), "is_add", F.col("_value").alias("word_count")),
    )
    return stateful_scan_job(text_lines(spark, data_dir), "line_id", body, CHANGELOG_SCHEMA, work_dir or new_run_dir(spark, "word_count_changelog"))
