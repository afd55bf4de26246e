"""Exact duplicates by sorting the texts themselves.

Sampled splitters range-partition the normalised texts, each partition sorts
its share externally, and equal texts then stand next to each other, where
neighbours are compared in full.  The splitters also include the document id,
so a text that makes up a third of the corpus is spread over many partitions;
only the first and the last group of a partition can continue in another one,
and those few are joined up by their digest afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.tables import bounded_batches, whole_text
from feedline.sinks.tables import save_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PREFIX_CHARS = 32

_GROUPS = "id long, text_sha256 string, keep_id long, group_size long, first_of_id boolean, edge boolean"


def normalised(text_col: str) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null reads as empty."""
    return F.translate(whole_text(text_col), UPPER, UPPER.lower())


def _sorted_by_content(docs: DataFrame, id_col: str, text_col: str, keep: str, payload: list[Column]) -> DataFrame:
    """Rows dealt out and sorted by text, the preferred id of equal texts first."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    bounded_batches(docs.sparkSession)
    by_id = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), normalised(text_col).alias("text"), *payload)
    keyed = rows.withColumn("sha", F.sha2("text", 256)).withColumn("head", F.substring("text", 1, PREFIX_CHARS))
    dealt = keyed.repartitionByRange("head", "sha", by_id)
    return dealt.sortWithinPartitions("head", "sha", "text", by_id).drop("head")


def _new_texts(texts: pa.Array, before: str | None) -> np.ndarray:
    """Whether each text differs from the one before it, compared in full."""
    new = np.ones(len(texts), dtype=bool)
    new[0] = before is None or texts[0].as_py() != before
    if len(texts) > 1:
        new[1:] = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
    return new


def _measure_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and kept id of each run of equal texts; holds only the open run's ids."""
    before, at_start = None, True
    ids, shas, new = [], [], []

    def emit(upto: int, edge_last: bool) -> pa.RecordBatch:
        nonlocal at_start
        starts = np.flatnonzero(all_new[:upto])
        sizes = np.diff(np.append(starts, upto))
        run = np.repeat(np.arange(len(starts)), sizes)
        edge = np.zeros(len(starts), dtype=bool)
        edge[0] |= at_start
        edge[-1] |= edge_last
        at_start = False
        own = all_ids.slice(0, upto)
        codes = pc.fill_null(own, np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        first = all_new[:upto].copy()
        first[1:] |= codes[1:] != codes[:-1]
        return pa.RecordBatch.from_arrays(
            [own, all_shas.slice(0, upto), own.take(pa.array(starts[run])), pa.array(sizes[run]), pa.array(first), pa.array(edge[run])],
            names=["id", "text_sha256", "keep_id", "group_size", "first_of_id", "edge"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("text")
        new.append(_new_texts(texts, before))
        before = texts[-1].as_py()
        ids.append(batch.column("id"))
        shas.append(batch.column("sha"))
        starts = np.flatnonzero(new[-1])
        if not len(starts):
            continue
        all_new, all_ids, all_shas = np.concatenate(new), pa.concat_arrays(ids), pa.concat_arrays(shas)
        upto = len(all_new) - len(new[-1]) + int(starts[-1])
        if upto:
            yield emit(upto, False)
        new, ids, shas = [all_new[upto:]], [all_ids.slice(upto)], [all_shas.slice(upto)]
    if new:
        all_new, all_ids, all_shas = np.concatenate(new), pa.concat_arrays(ids), pa.concat_arrays(shas)
        yield emit(len(all_new), True)


def exact_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document with its group of equal texts.

    Texts are equal when identical after lower-casing A-Z.  Returns ``id_col``,
    ``keep_id`` (the smallest or largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.  Null texts count as
    empty.  A null id is kept only if its group has no other; of repeated rows
    with the same id and text, one is kept.  An empty table gives no rows.
    """
    ordered = _sorted_by_content(docs, id_col, text_col, keep, [])
    groups = save_table(ordered.mapInArrow(_measure_groups, _GROUPS), "exact-groups")
    best = F.min if keep == "smallest" else F.max
    # At most two groups per partition touch an edge.
    edges = groups.where("edge").groupBy("text_sha256").agg(best("id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
    joined = groups.join(F.broadcast(edges), "text_sha256", "left")
    keep_id = F.when(F.col("_size").isNotNull(), F.col("_keep")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"),
        (F.col("first_of_id") & F.col("id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each run, marked when its run touches an end of the partition."""
    before, held, at_start = None, None, True

    def marked(rows: pa.RecordBatch, edges: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows["id"], rows["sha"], rows["row"], pa.array(edges)], names=["id", "sha", "row", "edge"])

    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("text")
        starts = np.flatnonzero(_new_texts(texts, before))
        before = texts[-1].as_py()
        if not len(starts):
            continue
        if held is not None:
            yield marked(held, np.array([at_start]))
            at_start = False
        if len(starts) > 1:
            edges = np.zeros(len(starts) - 1, dtype=bool)
            edges[0] = at_start
            at_start = False
            yield marked(batch.take(pa.array(starts[:-1])), edges)
        held = batch.take(pa.array(starts[-1:]))
    if held is not None:
        yield marked(held, np.array([True]))


def drop_exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` with one row left of each group of equal texts.

    Same rules as :func:`exact_duplicate_groups`; all columns are returned
    unchanged, whatever their names.
    """
    schema = docs.schema
    payload = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    ordered = _sorted_by_content(docs, id_col, text_col, keep, [payload])
    fields = ordered.select("id", "sha", "row", F.lit(True).alias("edge")).schema
    firsts = save_table(ordered.mapInArrow(_first_of_each, fields), "exact-firsts")
    # Two rows per partition at most; a text over several partitions has a first row in each.
    sure = firsts.where("not edge").select("row.*")
    order = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    chosen = (
        firsts.where("edge")
        .withColumn("_rank", F.row_number().over(Window.partitionBy("sha").orderBy(order)))
        .where("_rank = 1")
        .select("row.*")
    )
    return sure.unionByName(chosen).to(schema)
