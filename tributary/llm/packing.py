"""Packing tokenised documents into training sequences of a fixed length by best fit.

The plan is made over the histogram of piece lengths, not over documents: its size depends on the sequence
length alone. Documents then take the planned slots by joining on their rank within their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.ranks import rank_within
from tributary.llm.tokens import MARKERS, rank_file, text_encoder
from tributary.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Texts encoded together, and characters after which a group of texts is closed early.
_BATCH_TEXTS, _BATCH_CHARS = 256, 4_000_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"
SLOTS = "length long, from_rank long, to_rank long, first_sequence long, per_sequence long, first_offset long"


def tokenized_pieces(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, ranks_path: str | None = None, markers: dict[str, int] | None = None
) -> DataFrame:
    """Documents as token ids plus an end mark, cut into pieces of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text`` and ignores other columns. A NULL or empty text is the end mark alone. Only
    documents longer than ``capacity`` are cut; all pieces but the first are then full. ``start`` counts the
    document's tokens before the piece, ``ids`` holds little-endian 32-bit ids. Repeated rows stay repeated.
    Names of special tokens are ordinary text, except for those in ``markers``, which become the ids given there.
    """
    with open(ranks_path or rank_file(), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file, about 1 MB
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def grouped(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
        keys, texts, chars = [], [], 0
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            keys.append(key.as_py())
            texts.append(text.as_py() or "")
            chars += len(texts[-1])
            if len(texts) == _BATCH_TEXTS or chars > _BATCH_CHARS:
                yield keys, texts
                keys, texts, chars = [], [], 0
        if texts:
            yield keys, texts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(ranks.value, markers)
        for batch in batches:
            for keys, texts in grouped(batch):
                rows = []
                for key, ids in zip(keys, encode(texts), strict=True):
                    ids += end
                    total, start = len(ids) // 4, 0
                    length = total % capacity or min(capacity, total)
                    for piece in range(-(-total // capacity)):
                        rows.append((key, piece, start, length, ids[4 * start : 4 * (start + length)]))
                        start, length = start + length, capacity
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def planned_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over ``counts`` (pieces by length): runs of slots as rows of ``SLOTS``.

    Sequences with equal room are kept as ranges, and a whole range takes pieces of one length at once. In a
    run, the piece of rank r sits in sequence ``first_sequence + (r - from_rank) // per_sequence``.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by tokens left: (first, sequences)
    runs, opened = [], 0
    for length in sorted((n for n, count in counts.items() if count), reverse=True):
        rank, left, free = 0, counts[length], length
        while left:
            while free <= capacity and not room[free]:
                free += 1
            if free > capacity:
                free = capacity
                first, sequences = opened, -(-left // (capacity // length))
                opened += sequences
            else:
                first, sequences = room[free].pop()
            each = free // length
            taken = min(left, sequences * each)
            full, rest = divmod(taken, each)
            runs.append((length, rank, rank + taken, first, each, capacity - free))
            for start, n, used in ((first, full, each), (first + full, int(rest > 0), rest)):
                if n:
                    room[free - used * length].append((start, n))
            if untouched := sequences - full - (rest > 0):
                room[free].append((first + sequences - untouched, untouched))
            rank, left = rank + taken, left - taken
    return runs


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a slot for each in as few sequences as best fit needs.

    ``pieces`` needs ``length`` (1 to ``capacity``); every other column is carried along, but for an
    earlier ``sequence_id`` and ``offset``, which the new ones replace. Offsets in a sequence are gapless from 0. Which of two equally long pieces takes which slot carries no meaning.
    """
    staged = pieces.drop("sequence_id", "offset").withColumn("_piece", F.monotonically_increasing_id()).checkpoint()
    ranked = rank_within(staged.select("_piece", "length"), ["length"], [], "_rank")
    # One row for each length up to the capacity, whatever the number of documents.
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(planned_slots(counts, capacity), SLOTS).alias("slot")
    inside = F.col("_rank") - F.col("from_rank")
    fits = (F.col("slot.length") == F.col("piece.length")) & (inside >= 0) & (F.col("_rank") < F.col("to_rank"))
    placed = ranked.alias("piece").join(F.broadcast(slots), fits)
    return staged.join(
        placed.select(
            "_piece",
            F.expr("first_sequence + (_rank - from_rank) div per_sequence").alias("sequence_id"),
            (F.col("first_offset") + inside % F.col("per_sequence") * F.col("piece.length")).alias("offset"),
        ),
        "_piece",
    ).drop("_piece")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = tokenized_pieces(read_table(spark, tables_dir, "documents"), markers=MARKERS)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
