"""Judging web captures by the blocklist entries that were in force when each was fetched.

A list changes over time: a target (a domain, or a domain with the start of a path) is added, removed, added
again. The dated changes become validity intervals, and each capture is joined to the intervals of its own
domain and path at its fetch time. A capture is thus never judged by an entry that came later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list``, ``target``, ``since`` and ``until`` (NULL: still valid) from ``changes`` of lists.

    ``changes`` has ``list``, ``target``, ``listed`` (true: added, false: removed) and ``changed_at``. Of
    changes at the same instant a removal comes last. Repeated changes do no harm. Rows without a target,
    time or ``listed`` are ignored; upper case and a trailing slash or dot in a target make no difference.
    """
    known = changes.where("target IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL").select(
        "list", F.regexp_replace(F.lower("target"), r"[/.]+$", "").alias("target"), "listed", "changed_at"
    )
    state = known.groupBy("list", "target", "changed_at").agg(F.min("listed").alias("listed"))
    history = Window.partitionBy("list", "target").orderBy("changed_at")
    return (
        state.withColumn("until", F.lead("changed_at").over(history))
        .where("listed")
        .select("list", "target", F.col("changed_at").alias("since"), "until")
    )


def targets_of(url: str) -> str:
    """SQL for every target that covers the URL column: its host and parent domains, and each start of its path.

    Scheme, user, port, query and fragment play no role; case only does in none of the parts.
    """
    bare = f"regexp_replace(lower({url}), '^[a-z][a-z0-9+.-]*://|[?#].*$', '')"
    host = f"regexp_replace(regexp_replace(split_part({bare}, '/', 1), '^.*@', ''), '[.]?(:[0-9]*)?$', '')"
    labels, steps = f"split({host}, '[.]')", f"filter(split({bare}, '/'), (s, i) -> i > 0 AND s <> '')"
    domains = f"transform(sequence(1, size({labels})), i -> array_join(slice({labels}, i, size({labels})), '.'))"
    paths = (
        f"if(size({steps}) = 0, array(), transform(sequence(1, greatest(1, size({steps}))),"
        f" i -> concat({host}, '/', array_join(slice({steps}, 1, i), '/'))))"
    )
    return f"array_distinct(concat({domains}, {paths}))"


def judged(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``capture`` and the ``reasons`` (``list``, ``target``) that spoke against it when it was fetched.

    ``captures`` has a unique ``capture``, a ``url`` and ``fetched_at``. An entry counts from the instant it
    was added until just before its removal. Every capture returns one row; a NULL URL or time has no reasons.
    Only the keys of captures are shuffled. One very common domain is spread by Spark's skew join, as the
    intervals of a target are few.
    """
    intervals = validity_intervals(changes)
    keyed = captures.select("capture", "fetched_at", F.explode(F.expr(targets_of("url"))).alias("target"))
    found = (
        keyed.join(intervals, "target")
        .where("fetched_at >= since AND (until IS NULL OR fetched_at < until)")
        .groupBy("capture")
        .agg(F.sort_array(F.collect_set(F.struct("list", "target"))).alias("reasons"))
    )
    none = F.expr("filter(array(named_struct('list', '', 'target', '')), r -> false)")
    return captures.select("capture").join(found, "capture", "left").withColumn("reasons", F.coalesce("reasons", none))
