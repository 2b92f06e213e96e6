"""Finding personal data, also identifiers that no fixed pattern names.

E-mail and network addresses, card and phone numbers have known forms. They are the seeds: the words before
them are patterns, and codes, numbers and spelled-out addresses after the same words are instances that may be
personal data as well. Patterns and instances vouch for each other in rounds, and what follows a pattern of high
confidence is reported as an ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.spans import Kind, by_document, find_spans
from tributary.sources.tables import read_table

ROUNDS = 3
#: A pattern that finds new identifiers has followed this many different seeds, and has this confidence.
MIN_SEEDS, MIN_CONFIDENCE = 3, 0.6

_DIGITS = "length(regexp_replace(m, '[^0-9]', ''))"
_PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# A match starts where its run of characters starts, or where the last match ended. Saying so, and never giving
# back characters that cannot help, keeps very long runs linear and changes no match.
KNOWN = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", f"m rlike '^{_PART}([.]{_PART}){{3}}$'"),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){13,}+", f"{_DIGITS} <= 19 AND luhn_check(regexp_replace(m, '[^0-9]', ''))"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"{_DIGITS} BETWEEN 10 AND 15"),
]

_AT, _DOT = r"\x20?[(\[{]\x20?(?i:at)\x20?[)\]}]\x20?", r"(?:\x20?[(\[{]\x20?|\x20)(?i:dot)(?:\x20?[)\]}]\x20?|\x20)"
_NAME, _HOST = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++", "[A-Za-z0-9-]++"
_SPELLED_OUT = f"{_NAME}(?:{_AT}{_HOST}(?:(?:[.]|{_DOT}){_HOST})++|\\x20(?i:at)\\x20{_HOST}(?:{_DOT}{_HOST})++)"
# Letters and digits, also in groups: 555 0199 22, AB12CD345, GB29 NWBK 6016 1331 9268 19.
_CODE = r"(?<![0-9A-Za-z])[A-Za-z]*+[0-9](?:[\x20.-]?(?:[A-Z]{1,4}[\x20-]?)?[0-9])*+[A-Za-z]*+"
#: What can be a new identifier: an e-mail address in words, or a code of six characters with three digits.
CANDIDATE = Kind(
    "id",
    f"{_SPELLED_OUT}|{_CODE}",
    f"length(regexp_replace(m, '[^0-9A-Za-z]', '')) >= 6 AND ({_DIGITS} >= 3 OR m rlike '(?i)[^a-z]at[^a-z]')",
)


def pattern_confidence(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``pattern``, ``confidence`` and ``seeds`` (how many it precedes) from ``edges`` (``pattern``, ``instance``, ``seed``).

    A seed is believed fully. A pattern's confidence is the belief in its instances over their number plus
    one, and another instance is believed as far as at least one of its patterns is right. Each instance of a
    pattern counts once, however often a text was copied. Sums are checkpointed before they are joined, so that
    Spark can split a very common pattern or instance.
    """
    state = edges.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    state = state.withColumn("belief", F.col("seed").cast("double")).checkpoint()
    for number in range(rounds):
        patterns = state.groupBy("pattern").agg(
            (F.sum("belief") / (F.count("*") + 1)).alias("confidence"), F.count_if("seed").alias("seeds")
        ).checkpoint()
        if number == rounds - 1:
            return patterns
        doubt = F.exp(F.sum(F.log1p(-F.col("confidence"))))
        believed = state.join(patterns, "pattern").groupBy("instance").agg((1 - doubt).alias("found")).checkpoint()
        state = (
            state.join(believed, "instance")
            .withColumn("belief", F.when(F.col("seed"), F.lit(1.0)).otherwise(F.col("found")))
            .drop("found")
            .checkpoint()
        )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in ``docs`` (``row``, ``doc_id``, ``text``), in the form of ``find_spans``.

    A pattern is the two words before a span, in lower case; spans that start a text or follow one word have
    none. An ``id`` is left out where a span of a known kind starts inside it or covers its start.
    """
    spans = find_spans(docs, [*KNOWN, CANDIDATE])
    context = F.regexp_extract(F.lower("before"), r"(\S+\s+\S+)\s*$", 1)
    known = F.col("kind") != CANDIDATE.name
    spans = spans.withColumn("pattern", F.when(F.col("kind").isNotNull() & (context != ""), context)).checkpoint()
    edges = spans.where("pattern IS NOT NULL").select("pattern", F.col("found").alias("instance"), known.alias("seed"))
    trusted = pattern_confidence(edges).where((F.col("seeds") >= MIN_SEEDS) & (F.col("confidence") >= MIN_CONFIDENCE))
    new = spans.where(~known).join(trusted.select("pattern"), "pattern")
    taken = spans.where(known).select("row", F.col("start").alias("from"), F.col("end").alias("to"))
    apart = (F.col("new.row") == F.col("taken.row")) & (F.col("from") < F.col("end")) & (F.col("start") < F.col("to"))
    new = new.alias("new").join(taken.alias("taken"), apart, "left_anti").select(*[f"new.{c}" for c in spans.columns])
    settled = spans.withColumn("kind", F.when(known, F.col("kind")))  # keeps a row for each document
    return settled.unionByName(new).drop("pattern")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of all personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return by_document(find_personal_data(rows), [k.name for k in KNOWN])
