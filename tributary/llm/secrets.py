"""Finding credentials in texts, also those whose parts only mean something together.

A labelled value, an access key or a long hexadecimal string is reported by itself. An unlabelled random
string, a user name or the address of a service is weak evidence: it is reported only when the parts that
complete a credential lie within the same scope, a stretch of text around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.spans import Kind, by_document, find_spans
from tributary.sources.tables import read_table

#: Characters between two parts, to either side, within which they belong together.
SCOPE_CHARS = 200

_ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

STRONG = [
    Kind("assign", _ASSIGN, f"""length(regexp_extract(m, '{_ASSIGN.replace(chr(92), chr(92) * 2).replace("'", chr(92) + "'")}', 2)) >= 8"""),
    Kind("access", "AKIA[A-Z0-9]+", "length(m) >= 16"),
    Kind("hex", "[0-9a-f]{32,}"),  # shorter runs never count, and longer ones are whole
]
WEAK = [
    Kind("identifier", r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}"""),
    Kind("secret", "[A-Za-z0-9+/_-]{20,}", "m rlike '[0-9]' AND m rlike '[a-z]' AND m rlike '[A-Z]'"),
    Kind("endpoint", r"""(?:https?|ftp|ssh|jdbc:[a-z]+|[a-z]+sql|mongodb|redis|amqps?)://[^\s"'<>]+"""),
]


def find_credentials(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """Spans of credentials in ``docs`` (``row``, ``doc_id``, ``text``), in the form of ``find_spans``.

    Strong kinds always stand. Parts are in scope of each other if the gap between them is at most ``scope``
    characters. The nearest end before and the nearest start after a part tell, so no pairs are built: an unlabelled ``secret`` needs an access key or an
    ``identifier`` in scope, an ``identifier`` a secret of any kind, an ``endpoint`` both. An unlabelled secret
    inside a strong span is that span's own value and is left out.
    """
    spans = find_spans(docs, STRONG + WEAK)
    until = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    onward = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)

    def in_scope(*kinds: str) -> Column:
        part = F.col("kind").isin(*kinds)
        before = F.max(F.when(part, F.col("end"))).over(until) >= F.col("start") - scope
        after = F.min(F.when(part, F.col("start"))).over(onward) <= F.col("end") + scope
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    strong = F.col("kind").isin([k.name for k in STRONG])
    covered = F.coalesce(F.max(F.when(strong, F.col("end"))).over(until) > F.col("start"), F.lit(False))
    spans = spans.withColumn("kind", F.when((F.col("kind") != "secret") | ~covered, F.col("kind")))
    has_name, has_secret = in_scope("access", "identifier"), in_scope("assign", "hex", "secret")
    complete = (
        F.when(F.col("kind") == "secret", has_name)
        .when(F.col("kind") == "identifier", has_secret)
        .when(F.col("kind") == "endpoint", has_name & has_secret)
        .otherwise(True)
    )
    return spans.withColumn("kind", F.when(complete, F.col("kind")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of all credentials in every document."""
    docs = read_table(spark, tables_dir, "documents")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return by_document(find_credentials(rows), [k.name for k in STRONG])
