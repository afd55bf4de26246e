"""Lines that recur across documents, counted in levelled sorted runs.

Every batch of documents adds one run: the hashes of its lines, sorted, with
the number of documents that hold each.  Lines that an earlier run has already
found in enough documents are settled: an anti-join against the runs leaves
them out, so the lines that recur most are stored once and not in every run.
When a level has ``fan_in`` runs they are merged into one run of the next
level, so an index fed by many batches stays a handful of tables and each hash
is rewritten only once per level.
Everything here is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tables import whole_text
from feedline.sinks.tables import save_table

BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RUN_SCHEMA = "h1 long, h2 long, docs long"


def lines_of(text_col: str) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(whole_text(text_col), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def key_hashes(key: Column) -> list[Column]:
    """128 bits in two columns, so that different keys do not meet."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2")]


class LineRuns:
    """An index of line hashes that grows batch by batch.

    A line is counted until one run has it in ``min_docs`` documents.  With
    ``min_docs=1`` each batch adds only the lines that no earlier one had.
    """

    def __init__(self, spark: SparkSession, *, min_docs: int = 10, fan_in: int = 4, min_chars: int = 1):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark, self.min_docs, self.fan_in, self.min_chars = spark, min_docs, fan_in, min_chars
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        if len(runs) == 1:
            return runs[0]
        return reduce(DataFrame.unionByName, runs).groupBy("h1", "h2").agg(F.sum("docs").alias("docs"))

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def common(self) -> DataFrame:
        """``h1`` and ``h2`` of the lines that at least ``min_docs`` documents hold."""
        return self._merged(self._runs()).where(F.col("docs") >= self.min_docs).select("h1", "h2")

    def unsettled(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` (with h1 and h2) whose line no run has in ``min_docs`` documents yet."""
        runs = [run.where(F.col("docs") >= self.min_docs).select("h1", "h2") for run in self._runs()]
        return lines.join(reduce(DataFrame.unionByName, runs), ["h1", "h2"], "left_anti") if runs else lines

    def add(self, docs: DataFrame, *, text_col: str = "text") -> None:
        """Add one batch; each row counts as one document, whatever its id."""
        keys = F.array_distinct(F.transform(lines_of(text_col), line_key))
        each = docs.select(F.explode(keys).alias("key")).where(F.length("key") >= self.min_chars)
        run = each.select(*key_hashes(F.col("key"))).groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("docs"))
        self._store(self.unsettled(run), 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(save_table(run.sortWithinPartitions("h1", "h2"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fan_in:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._store(merged, level + 1)


def drop_lines(docs: DataFrame, unwanted: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines whose hashes (h1, h2) are in ``unwanted``.

    The text column keeps its other lines in order, joined by line feeds;
    ``n_lines`` (before dropping) and ``n_dropped`` are added, replacing
    columns of those names.  Rows repeated with one id are told apart by their
    text.  Null and empty texts hold one empty line.
    """
    row_key = [F.col(f"`{id_col}`").cast("string").alias("_id"), F.xxhash64(whole_text(text_col)).alias("_text_hash")]
    each = docs.select(*row_key, F.posexplode(lines_of(text_col)).alias("_pos", "_line"))
    hashed = each.select("_id", "_text_hash", "_pos", *key_hashes(line_key(F.col("_line"))))
    found = hashed.join(unwanted.select("h1", "h2"), ["h1", "h2"], "left_semi")
    # One document's line numbers at most.
    per_doc = found.groupBy("_id", "_text_hash").agg(F.collect_set("_pos").alias("_drop"))
    left = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), *row_key).alias("l")
    right = per_doc.alias("r")
    same = F.col("l._id").eqNullSafe(F.col("r._id")) & (F.col("l._text_hash") == F.col("r._text_hash"))
    lines = F.split(F.coalesce(F.col(f"_row.`{text_col}`").cast("string"), F.lit("")), "\n", -1)
    parts = left.join(right, same, "left").select("_row", "_drop", lines.alias("_lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_drop"))
    text = F.when(F.col("_drop").isNull(), F.col(f"_row.`{text_col}`")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    )
    others = [F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    return parts.select(
        *others,
        text.alias(text_col),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_common_lines(batches: list[DataFrame], *, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents of all ``batches`` without the lines that ``min_docs`` of them share."""
    runs = LineRuns(batches[0].sparkSession, min_docs=min_docs)
    for batch in batches:
        runs.add(batch, text_col=text_col)
    common = save_table(runs.common(), "common-lines")
    return drop_lines(reduce(DataFrame.unionByName, batches), common, id_col=id_col, text_col=text_col)
