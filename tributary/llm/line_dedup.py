"""Removing lines that repeat across documents, word for word or with one word changed.

Exact copies are found by the hash of the line, whatever its length. Two longer lines are within one edit if leaving
out one word of each, or of the longer one, makes them equal. So each line is keyed by its neighbourhood: hashes of all
its variants with one word left out. Lines that share a key are compared word by word, and a line goes if one that
stays is its partner. Only lines that share their first or last words with another can have a partner, so only these
emit variants. All steps are native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import scratch_path
from tributary.sources.tables import read_table

#: Words from which on lines with one word changed count as repeats; shorter ones differ by what they say.
MIN_WORDS = 5
#: Characters that make up for a word in scripts written without spaces.
CHARS_PER_WORD = 2
#: Rounds in which the earliest of several partners stays. What is open after them is settled in hashed order, which
#: takes few more rounds, however long the chains of partners are.
ORDERED_ROUNDS = 8
#: Bits of the filter that most lines stop at before their texts are shuffled: at most a million groups of 64.
FILTER_BITS = 1 << 26

#: Words that two lines within one edit share at the front or the back: a power of two, up to half the shorter line.
_SHARED = "shiftleft(1, cast(floor(log2({n})) AS int) - 1)"

#: Thai and Lao, Burmese, Khmer, Japanese and Chinese characters, for a Java character class.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank with its ``place`` in the corpus and the ``key`` that its copies share."""
    lines = docs.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.where(F.col("line").rlike(r"[^\s\p{Z}]")).select(
        "line",
        F.struct("doc_id", "row", "at").alias("place"),
        F.struct(F.xxhash64("line").alias("a"), F.hash("line").alias("b")).alias("key"),
    )


def _words() -> Column:
    """Words of ``line``, split at single spaces or tabs; each character of a script without spaces is one."""
    characters = F.regexp_extract_all("line", F.lit(rf"[{_UNSPACED}]|[^\s\p{{Z}}{_UNSPACED}]+"), F.lit(0))
    spaced = F.split(F.replace("line", F.lit("\t"), F.lit(" ")), " ")
    return F.when(F.col("line").rlike(f"[{_UNSPACED}]"), characters).otherwise(spaced)


def _min_size(min_words: int) -> Column:
    """Least size of ``_words`` for a line of ``min_words`` words."""
    return F.when(F.col("line").rlike(f"[{_UNSPACED}]"), CHARS_PER_WORD * min_words).otherwise(min_words)


def _ends(shorter: str) -> list[str]:
    """SQL: hashes of the first and the last ``words`` that a line shares with a partner if the shorter has ``shorter`` words."""
    shared = _SHARED.format(n=shorter)
    return [f"xxhash64(1, {shared}, slice(words, 1, {shared}))", f"xxhash64(2, {shared}, slice(words, -{shared}, {shared}))"]


def _distinct_lines(lines: DataFrame, min_words: int) -> DataFrame:
    """Each distinct line's ``key``, first ``place``, number of ``copies`` and hashed ``ends``, as a written table.

    Lines of fewer than ``min_words`` words have no ``ends``.
    """
    # A partner with one word less shares another number of words only where the size is a power of two.
    crosses = "size(words) & (size(words) - 1) = 0"
    ends = _ends("size(words)") + [f"if({crosses}, {end}, NULL)" for end in _ends("size(words) - 1")]
    names = [f"end{i}" for i in range(len(ends))]
    hashed = lines.withColumns({"words": _words(), "least": _min_size(min_words)}).select(
        "key", "place", *[F.expr(f"if(size(words) >= least, {end}, NULL)").alias(name) for name, end in zip(names, ends)]
    )
    distinct = hashed.groupBy("key").agg(
        F.min("place").alias("place"), F.count("*").alias("copies"), *[F.min(n).alias(n) for n in names]
    )
    path = scratch_path(lines.sparkSession, "distinct-lines")
    distinct.select("key", "place", "copies", F.array_compact(F.array(*names)).alias("ends")).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def _possibly_at(lines: DataFrame, places: DataFrame) -> DataFrame:
    """``lines`` without most of those that are not at one of ``places``; none that is at one is lost.

    The places are marked in a bit set of fixed size, which is small enough to broadcast whatever their number.
    """
    bit = F.pmod(F.xxhash64("place"), F.lit(FILTER_BITS))
    marked = (
        places.select(bit.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("group"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 AS int)))").alias("bits"))
    )
    hashed = lines.withColumn("bit", bit).withColumn("group", F.shiftright("bit", 6))
    return hashed.join(F.broadcast(marked), "group").where("getbit(bits, cast(bit & 63 AS int)) = 1").select(lines.columns)


def _with_possible_partner(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """First places and words of the distinct lines that start or end like another one."""
    ends = distinct.select("place", "key", F.explode("ends").alias("end"))
    common = ends.groupBy("end").agg(F.count("*").alias("lines")).where("lines > 1")
    # Read from checkpoints, the sides of these joins are plain shuffles, and Spark splits a very common start.
    places = ends.join(common.checkpoint(), "end").select("place", "key").distinct().checkpoint()
    found = _possibly_at(lines.select("place", "line"), places).join(places, "place")
    return found.select("place", "key", _words().alias("words")).checkpoint()


def _variants(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``place`` of each line with the hashed ``variant`` keys of its one-edit neighbourhood, by role.

    The roles: a line with one word *changed*, the *longer* and the *shorter* of two lines. Lines that differ in
    one word share the hash without that word; a line with one word more shares, without it, the hash of the
    shorter line. Word hashes are combined by exclusive or, which makes leaving a word out as cheap for a very
    long line; the first hash binds each word to its place, the second to the half of the line that stays whole.
    """
    fold = "aggregate({words}, 0L, (a, h) -> a ^ h)"
    sized = lines.withColumn("n", F.size("words"))
    placed = sized.withColumn("hashes", F.expr("transform(words, (w, i) -> xxhash64(w, i))"))
    loose = sized.withColumn("hashes", F.expr("transform(words, w -> xxhash64(w))"))
    placed, loose = (h.withColumn("all", F.expr(fold.format(words="hashes"))) for h in (placed, loose))
    front, back = _ends("n")
    less_front, less_back = _ends("n - 1")
    # A word left out of the front half leaves the back whole, and the other way round.
    half = "if(2 * i < n, less_back, less_front)"
    longer = loose.withColumns({"less_front": F.expr(less_front), "less_back": F.expr(less_back)})
    return (
        placed.select("place", F.expr("explode(transform(hashes, (h, i) -> xxhash64(n, i, all ^ h)))").alias("variant")),
        longer.select("place", F.expr(f"explode(transform(hashes, (h, i) -> xxhash64(n - 1, {half}, all ^ h)))").alias("variant")),
        loose.select("place", F.expr(f"explode(transform(array({front}, {back}), s -> xxhash64(n, s, all)))").alias("variant")),
    )


def _one_edit_apart(a: str, b: str) -> str:
    """SQL: word arrays ``a`` and ``b`` differ in exactly one word, or the longer has exactly one more."""
    longer, shorter = f"if(size({a}) >= size({b}), {a}, {b})", f"if(size({a}) >= size({b}), {b}, {a})"
    first = f"array_position(zip_with({longer}, {shorter}, (x, y) -> x <=> y), false)"
    rest = f"slice({longer}, {first} + 1, size({longer}))"
    same = f"slice({shorter}, {first} + if(size({a}) = size({b}), 1, 0), size({longer}))"
    return f"abs(size({a}) - size({b})) <= 1 AND {rest} = {same}"


def _partners(lines: DataFrame) -> DataFrame:
    """``place`` and ``key`` of lines by ``group``: those of one group are one edit apart from each other."""
    changed, longer, shorter = _variants(lines)
    # Lines that share a key without the changed word are compared with the earliest of them.
    met = changed.groupBy("variant").agg(F.count("*").alias("lines"), F.min("place").alias("earlier")).where("lines > 1")
    same_size = changed.join(met.checkpoint(), "variant").select(
        "place", "earlier", F.struct(F.col("variant").alias("a"), F.lit(0).alias("b")).alias("group")
    )
    # A longer line meets the one text that it has one word more than, or a few with the same words.
    grown = longer.withColumnRenamed("place", "long").join(shorter.withColumnRenamed("place", "short"), "variant")
    grown = grown.select(F.greatest("long", "short").alias("place"), F.least("long", "short").alias("earlier")).distinct()
    pair = F.struct(F.xxhash64("place", "earlier").alias("a"), F.hash("place", "earlier").alias("b"))
    pairs = same_size.where("earlier < place").unionByName(grown.withColumn("group", pair))
    later = lines.select("place", "key", F.col("words").alias("now"))
    earlier = lines.select(F.col("place").alias("earlier"), F.col("key").alias("earlier_key"), F.col("words").alias("before"))
    checked = pairs.join(later, "place").join(earlier, "earlier").where(_one_edit_apart("now", "before"))
    both = F.array(F.struct("place", "key"), F.struct(F.col("earlier").alias("place"), F.col("earlier_key").alias("key")))
    return checked.select("group", F.inline(both)).distinct()


def _edited(lines: DataFrame, ordered_rounds: int) -> DataFrame:
    """``key`` of the lines that go because a line that stays is one edit apart.

    In each round, lines that come first in all their groups stay, and the others of these groups go.
    """
    undecided, number = _partners(lines).checkpoint(), 0
    gone = undecided.select("key").where("false")
    while not undecided.isEmpty():
        turn = F.struct((F.lit(0).cast("long") if number < ordered_rounds else F.xxhash64("place")).alias("draw"), "place")
        first = undecided.groupBy("group").agg(F.min(turn)["place"].alias("first")).checkpoint()
        led = undecided.join(first, "group").groupBy("place").agg(F.min(F.col("place") == F.col("first")).alias("stays"))
        settled = first.join(led.where("stays").select(F.col("place").alias("first")), "first").checkpoint()
        removed = undecided.join(settled, "group").where("place <> first").select("place", "key").distinct().checkpoint()
        gone = gone.unionByName(removed.select("key"))
        undecided = undecided.join(settled, "group", "left_anti").join(removed, "place", "left_anti").checkpoint()
        number += 1
    return gone


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, ordered_rounds: int = ORDERED_ROUNDS) -> DataFrame:
    """``row`` and ``at`` of every line of ``docs`` (``row``, ``doc_id``, ``text``) that another one makes redundant.

    The earliest line is that of the smallest ``doc_id`` (NULL before all), then the first in the input. An
    exact copy of any line that is not blank is redundant; a line with one word changed, added or lost only if
    both have ``min_words`` words and the other line stays. Of such lines the earliest stays; only in chains that
    ``ordered_rounds`` rounds do not settle can it be a later one. In scripts without spaces, characters take the place of words, and the
    least length is CHARS_PER_WORD times as many.
    """
    lines = _lines(docs)
    distinct = _distinct_lines(lines, min_words)
    edited = _edited(_with_possible_partner(lines, distinct), ordered_rounds).withColumn("first", F.lit(None).cast(lines.schema["place"].dataType))
    copied = distinct.where("copies > 1").withColumnRenamed("place", "first")
    # A key that is in both goes by the missing place: none of its lines is early enough to stay.
    redundant = edited.select("key", F.lit(True).alias("edited"), "first").unionByName(
        copied.select("key", F.lit(False).alias("edited"), "first")
    )
    # Read from a checkpoint, both sides of the join are plain shuffles, and Spark splits a very common line.
    found = lines.select("place", "key").join(redundant.checkpoint(), "key")
    return found.where("edited OR place <> first").select("place.row", "place.at").distinct()


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with redundant lines taken out of ``text``; all rows and other columns stay.

    A NULL text stays NULL, and a text that loses all its lines becomes empty. ``n_chars`` follows the new
    text where the table has such a column.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    gone = repeated_lines(rows.select("row", "doc.doc_id", "doc.text"), min_words)
    gone = gone.groupBy("row").agg(F.sort_array(F.collect_list("at")).alias("gone"))
    # What lies between two removed lines is taken over as a whole.
    kept = F.expr(
        "transform(sequence(1, size(bounds) - 1),"
        " k -> slice(lines, bounds[k - 1] + 2, bounds[k] - bounds[k - 1] - 1))"
    )
    joined = (
        rows.join(gone, "row", "left")
        .withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("doc.text", "\n")))
        .withColumn("bounds", F.concat(F.array(F.lit(-1)), "gone", F.array(F.size("lines"))))
        .withColumn("text", F.coalesce(F.array_join(F.flatten(kept), "\n"), "doc.text"))
    )
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return joined.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that only it, or it first, contributes to the corpus."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents"))
