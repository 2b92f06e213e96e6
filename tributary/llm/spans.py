"""Where patterns match in whole texts, as native expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters before a match that tell its context.
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """A kind of span: Java pattern, and SQL on the match ``m`` that says whether it counts."""

    name: str
    pattern: str
    counts: str = "true"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _matches(kind: Kind, order: int) -> str:
    """SQL for an array of all matches of ``kind`` in ``text``: each with its text and what precedes it."""
    pattern = _literal(kind.pattern)
    return (
        f"if(text rlike {pattern}, filter(zip_with(regexp_extract_all(text, {pattern}, 0), split(text, {pattern}),"
        f" (m, gap) -> struct({order} AS `order`, length(gap) + length(m) AS step, m AS found,"
        f" right(gap, {CONTEXT_CHARS}) AS before, {kind.counts} AS counts)), s -> s.found IS NOT NULL), array())"
    )


def find_spans(docs: DataFrame, kinds: list[Kind]) -> DataFrame:
    """Every span of ``kinds`` in ``docs`` (``row``, ``doc_id``, ``text``), and at least one row for each document.

    Returns ``row``, ``doc_id``, ``kind``, ``order`` (the kind's place in ``kinds``), ``start``, ``end`` (code
    points, end exclusive), ``found`` and ``before``. Matches of a kind are leftmost and do not overlap; those
    that do not count are left out, as is any retry inside them. A document without spans, or with a NULL text,
    has one row without a kind. Texts are read once and stay where they are: only their spans are shuffled,
    by document, where positions add up from one match to the next.
    """
    arrays = [f"transform({_matches(k, i)}, (s, i) -> struct(i, s))" for i, k in enumerate(kinds)]
    each = docs.select("row", "doc_id", F.explode_outer(F.expr(f"concat({', '.join(arrays)})")).alias("at"))
    spans = each.select("row", "doc_id", "at.i", "at.s.*").repartition("row")
    so_far = Window.partitionBy("row", "order").orderBy("i")
    names = F.array(*[F.lit(k.name) for k in kinds])
    end = F.sum("step").over(so_far)
    return spans.select(
        "row",
        "doc_id",
        F.when(F.col("counts"), F.get(names, F.col("order"))).alias("kind"),
        "order",
        (end - F.length("found")).alias("start"),
        end.alias("end"),
        "found",
        "before",
    )


def listed(spans: str) -> Column:
    """``kind:start:end`` of each span in an array of (start, order, end, kind), sorted and comma-joined."""
    return F.array_join(F.expr(f"transform(sort_array({spans}), s -> concat_ws(':', s.kind, s.start, s.end))"), ",")


def by_document(spans: DataFrame, base: list[str]) -> DataFrame:
    """One row for each document: how often each ``base`` kind occurs, a hash of those spans, and all spans."""
    span = F.struct("start", "order", "end", "kind")
    grouped = spans.groupBy("row", "doc_id").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in base],
        F.collect_list(F.when(F.col("kind").isin(base), span)).alias("base"),
        F.collect_list(F.when(F.col("kind").isNotNull(), span)).alias("every"),
    )
    return grouped.select(
        "doc_id",
        *[f"n_{k}" for k in base],
        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
        listed("every").alias("spans"),
    )
