"""Jobs over the change logs: landed log files and relayed events.

Both inputs become the same event table (position + whole event bytes):

* ``log_segments`` - landed log files; the longest copy of each file is split
  into events (``sources.segments``);
* ``log_events`` - relayed events; repeats, late and broken rows collapse to
  one valid event per position (``sources.relay``).

From there every job is a composition of operators: native header parsing,
native table-map parsing, the as-of schema binding (one window), the row
decoder (the only Python step), image selection, value conversions and rules.
Each job function takes the folder of input tables and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import values as V
from tributary.functions.binary import byte_at
from tributary.operators import headers as H
from tributary.operators import rules as R
from tributary.operators.binding import bind_rejects, bind_schema as bind
from tributary.operators.catalog import layout_history as layout_runs
from tributary.operators.catalog import table_catalog as catalog_of
from tributary.operators.decode import changes_of, decode_bound, decode_rejects
from tributary.operators.images import select_image as choose_image
from tributary.operators.images import typed_orders, update_changes
from tributary.operators.payloads import record_json
from tributary.operators.replica import row_history as history_of
from tributary.session import scratch_path
from tributary.sources import relay, segments
from tributary.sources.listings import consumer_lag as lag_of
from tributary.sources.listings import latest_listed_position as listed_start
from tributary.sources.listings import purgeable_logs as purgeable
from tributary.sources.tables import read_table

EVENT_COLUMNS = ["source", "log_file", "file_seq", "log_pos", "event"]


# ------------------------------------------------------------------ events


def archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.scan_log(read_table(spark, tables_dir, "log_segments"))


def relayed_events(spark: SparkSession, tables_dir: str, cluster_by_file: bool = False) -> DataFrame:
    return relay.dedupe_relayed_events(read_table(spark, tables_dir, "log_events"), cluster_by_file).select(*EVENT_COLUMNS)


def all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of landed files and relayed events together (different servers)."""
    return archive_events(spark, tables_dir).select(*EVENT_COLUMNS).unionByName(relayed_events(spark, tables_dir))


def scan_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole events of the longest copy of each landed log file, in file order."""
    return archive_events(spark, tables_dir)


# Reference SQL (DuckDB) for the relayed-event jobs.  Header fields are read
# from the hex text of the event: uint32 little-endian at byte offset o is the
# hex digit pairs at 2o+7, 2o+5, 2o+3 and 2o+1 (1-based), read as one number.
VALID_RELAYED_EVENTS_SQL = r"""
WITH r AS (
  SELECT source, log_file, log_pos, landed_at, event, hex(event) AS h FROM log_events
)
SELECT source, log_file, log_pos, landed_at, event FROM r
WHERE event IS NOT NULL AND octet_length(event) >= 19
  AND ('0x' || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2))::UBIGINT = octet_length(event)
  AND ('0x' || substr(h, 33, 2) || substr(h, 31, 2) || substr(h, 29, 2) || substr(h, 27, 2))::UBIGINT = log_pos
"""

DEDUPED_EVENTS_SQL = f"""
SELECT source, log_file, CAST(regexp_extract(log_file, '\\.([0-9]+)$', 1) AS BIGINT) AS file_seq, log_pos,
       min(landed_at) AS landed_at, arg_min(event, landed_at) AS event
FROM ({VALID_RELAYED_EVENTS_SQL}) v
GROUP BY source, log_file, log_pos
"""

EVENTS_AFTER_START_SQL = f"""
SELECT source, log_file, file_seq, log_pos, event FROM ({DEDUPED_EVENTS_SQL}) d
WHERE source = 'core-primary' AND (file_seq > 1 OR (file_seq = 1 AND log_pos > 8000))
"""

RELAY_GAPS_SQL = f"""
WITH d AS (
  SELECT source, log_file, log_pos,
         log_pos - octet_length(event) AS start,
         coalesce(lag(log_pos) OVER (PARTITION BY source, log_file ORDER BY log_pos), 4) AS prev_end
  FROM ({DEDUPED_EVENTS_SQL}) x
)
SELECT source, log_file, prev_end AS gap_start, start AS gap_end FROM d WHERE start <> prev_end
"""


def dedupe_relayed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid relayed event per position, earliest landed copy."""
    return relay.dedupe_relayed_events(read_table(spark, tables_dir, "log_events"))


def event_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.event_headers(all_events(spark, tables_dir))


def row_events_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.row_events_only(all_events(spark, tables_dir))


def log_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.log_formats(all_events(spark, tables_dir))


def statement_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.statement_log(all_events(spark, tables_dir))


def table_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_of(all_events(spark, tables_dir))


def layout_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout_runs(catalog_of(all_events(spark, tables_dir)))


def bind_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rows event with the position and names of the table map it uses."""
    return bind(all_events(spark, tables_dir)).drop("layout", "event")


def latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each server's newest event position present in the log data."""
    newest = F.max(F.struct("file_seq", "log_pos", "log_file")).alias("_m")
    return (
        all_events(spark, tables_dir)
        .groupBy("source")
        .agg(newest)
        .select("source", F.col("_m.log_file").alias("log_file"), F.col("_m.file_seq").alias("file_seq"), F.col("_m.log_pos").alias("log_pos"))
    )


def after_position(df: DataFrame, seq, pos) -> DataFrame:
    """Rows whose event ends after (seq, pos): a later file, or the same file and a greater offset."""
    return df.where((F.col("file_seq") > seq) | ((F.col("file_seq") == seq) & (F.col("log_pos") > pos)))


def seek_position(
    spark: SparkSession,
    tables_dir: str,
    source: str = "core-primary",
    log_file: str = "mysql-bin.000001",
    offset: int = 8000,
) -> DataFrame:
    """One server's relayed events after a start position, in log order."""
    seq = int(log_file.rsplit(".", 1)[1])
    events = relay.dedupe_relayed_events(read_table(spark, tables_dir, "log_events")).where(F.col("source") == source)
    return after_position(events, seq, offset).select(*EVENT_COLUMNS).orderBy("file_seq", "log_pos")


def relay_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relay.relay_gaps(relay.dedupe_relayed_events(read_table(spark, tables_dir, "log_events"), cluster_by_file=True))


def latest_segment_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.latest_segment_copies(read_table(spark, tables_dir, "log_segments"))


# ----------------------------------------------------------------- changes


def decoded(spark: SparkSession, tables_dir: str, selector=None) -> DataFrame:
    """Decoder output over all events (changes and decode rejects).

    ``selector`` (a condition on database and table) skips rows events that
    no rule can match before any Python runs.
    """
    bound = bind(all_events(spark, tables_dir))
    if selector is not None:
        bound = bound.where(selector)
    return decode_bound(bound)


def decode_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per changed row of every rows event, with both images."""
    return changes_of(decoded(spark, tables_dir))


def _images(spark: SparkSession, tables_dir: str, update_image: str = "after", selector=None) -> DataFrame:
    return choose_image(changes_of(decoded(spark, tables_dir, selector)), update_image)


def select_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _images(spark, tables_dir, "after")


def select_image_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _images(spark, tables_dir, "before")


def match_source(spark: SparkSession, tables_dir: str, database: str = "shop", table: str = "") -> DataFrame:
    """Changes of one database (and/or table), by exact name."""
    return R.match_source(_images(spark, tables_dir), database, table).select(
        "source", "log_file", "log_pos", "row_idx", "database", "table"
    )


def to_envelope_with_op(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON records of every change that also carry the operation."""
    images = _images(spark, tables_dir)
    texts = R.CellRow(F.col("image")).texts(())
    return images.select(
        "source", "log_file", "log_pos", "row_idx", record_json(F.col("database"), F.col("table"), texts, F.col("op")).alias("envelope")
    )


def _cells(spark: SparkSession, tables_dir: str, name: str, conv) -> DataFrame:
    images = _images(spark, tables_dir).select("source", "log_file", "log_pos", "row_idx", F.posexplode("image").alias("col_idx", "cell"))
    v = V.cell_value(F.col("cell"))
    return images.select(
        "source", "log_file", "log_pos", "row_idx", "col_idx", F.col("cell.type_code").alias("type_code"), conv(v).alias(name)
    )


def as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir, "text", V.as_text)


def as_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir, "value", V.as_int)


def as_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir, "value", V.as_double)


def as_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir, "value", V.as_timestamp)


def as_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bytes of every cell; ENUM and SET cells have the width that their table map declares."""
    known = decoded(spark, tables_dir).where(F.col("error").isNull())
    images = choose_image(known, extra=("layout",)).select(
        "source", "log_file", "log_pos", "row_idx", F.posexplode(F.arrays_zip("image", "layout")).alias("col_idx", "c")
    )
    width = F.greatest(F.coalesce(byte_at(F.col("c.layout.meta"), 1), F.lit(1)), F.lit(1))
    value = V.as_bytes(V.cell_value(F.col("c.image")), width)
    return images.select(
        "source", "log_file", "log_pos", "row_idx", "col_idx", F.col("c.image.type_code").alias("type_code"), value.alias("value")
    )


def typed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """shop.orders changes with natively typed columns c0..c6."""
    return typed_orders(_images(spark, tables_dir, selector=(F.col("database") == "shop") & (F.col("table") == "orders")))


def update_changed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return update_changes(changes_of(decoded(spark, tables_dir)))


def row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that each logged source row has had, with the times between which it held."""
    return history_of(changes_of(decoded(spark, tables_dir)))


# ------------------------------------------------------------------- rules

RECORD_KEYS = ["source", "log_file", "log_pos", "row_idx"]


def rules_on_changes(spark: SparkSession, tables_dir: str, rule_set: str = "big-items") -> DataFrame:
    """A stored rule set over decoded changes of all tables; one text record per match."""
    rules = R.load_rule_set(read_table(spark, tables_dir, "rule_sets"), rule_set).rules
    images = _images(spark, tables_dir, selector=R.table_selector(rules))
    return R.rules_on_cells(images, rules, keep=RECORD_KEYS)


def rules_on_typed_changes(spark: SparkSession, tables_dir: str, rule_set: str = "orders-shipped") -> DataFrame:
    """A stored rule set over the typed shop.orders change table.

    The typed columns keep their logged type codes, so conversions match the
    same rules applied to generic decoded cells.
    """
    rules = R.load_rule_set(read_table(spark, tables_dir, "rule_sets"), rule_set).rules
    typed = typed_table(spark, tables_dir)
    recs = R.rules_on_table(typed, "shop", "orders", rules, keep=RECORD_KEYS, row_columns=[f"c{i}" for i in range(7)])
    return recs.select(*RECORD_KEYS, "rule_idx", "database", "table", "columns")


# ---------------------------------------------------------------- quality


def _rejects_union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def isolate_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input the decoding could not use, once, with its stage and reason; written as a table of rejects."""
    split = segments.split_once(read_table(spark, tables_dir, "log_segments"))
    resolved = relay.relayed_events_and_rejects(read_table(spark, tables_dir, "log_events"))
    events = (
        split.where(F.col("kind") == "event")
        .select(*EVENT_COLUMNS)
        .unionByName(resolved.where(F.col("error").isNull()).select(*EVENT_COLUMNS))
    )
    bound = bind(events)
    rejects = _rejects_union(
        [
            segments.scan_rejects(split),
            relay.relay_rejects(resolved),
            bind_rejects(bound),
            decode_rejects(decode_bound(bound)),
        ]
    )
    path = scratch_path(spark, "rejects")
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return isolate_errors(spark, tables_dir).groupBy("source", "stage").agg(F.count(F.lit(1)).alias("rejects"))


# ---------------------------------------------------------------- listings

LISTING_TIME = datetime(2026, 2, 8, tzinfo=timezone.utc)

# Reference SQL (DuckDB) for the listing jobs.
LISTED_START_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM log_listings WHERE listed_at <= TIMESTAMPTZ '2026-02-08 00:00:00+00'),
s AS (SELECT source, max(listed_at) AS listed_at FROM l GROUP BY source),
f AS (SELECT l.*, CAST(regexp_extract(log_name, '\.([0-9]+)$', 1) AS BIGINT) AS file_seq
      FROM l JOIN s USING (source, listed_at))
SELECT source, m.log_name AS log_name, m.file_seq AS file_seq, m.file_size AS file_size, listed_at
FROM (SELECT source, arg_max({'log_name': log_name, 'file_seq': file_seq, 'file_size': file_size}, file_seq) AS m,
             any_value(listed_at) AS listed_at
      FROM f GROUP BY source)
"""

CONSUMER_LAG_SQL = r"""
WITH saves AS (
  SELECT consumer, m.source AS source, m.log_file AS saved_file, m.log_pos AS saved_pos
  FROM (SELECT consumer, arg_max({'source': source, 'log_file': log_file, 'log_pos': log_pos}, saved_at) AS m
        FROM (SELECT DISTINCT * FROM resume_points) GROUP BY consumer)
),
l AS (SELECT DISTINCT * FROM log_listings),
snap AS (
  SELECT l.source, l.log_name, l.file_size, CAST(regexp_extract(l.log_name, '\.([0-9]+)$', 1) AS BIGINT) AS seq
  FROM l JOIN (SELECT source, max(listed_at) AS listed_at FROM l GROUP BY source) m USING (source, listed_at)
),
head AS (
  SELECT source, m.log_name AS head_file, m.file_size AS head_size, m.seq AS head_seq
  FROM (SELECT source, arg_max({'log_name': log_name, 'file_size': file_size, 'seq': seq}, seq) AS m
        FROM snap GROUP BY source)
)
SELECT s.consumer, s.source, s.saved_file, s.saved_pos, h.head_file, h.head_size,
       CASE WHEN s.saved_file IS NOT NULL AND s.saved_pos IS NOT NULL AND h.head_file IS NOT NULL
            THEN h.head_seq - CAST(regexp_extract(s.saved_file, '\.([0-9]+)$', 1) AS BIGINT) END AS files_behind,
       CASE WHEN s.saved_file IS NOT NULL AND s.saved_pos IS NOT NULL AND h.head_file IS NOT NULL
            THEN (SELECT max(file_size) FROM snap x WHERE x.source = s.source AND x.log_name = s.saved_file) - s.saved_pos
                 + (SELECT coalesce(sum(file_size), 0) FROM snap x WHERE x.source = s.source
                    AND x.seq > CAST(regexp_extract(s.saved_file, '\.([0-9]+)$', 1) AS BIGINT)) END AS bytes_behind
FROM saves s LEFT JOIN head h USING (source)
"""


PURGEABLE_LOGS_SQL = r"""
WITH saves AS (
  SELECT m.source AS source, CAST(regexp_extract(m.log_file, '\.([0-9]+)$', 1) AS BIGINT) AS seq, m.log_pos AS log_pos
  FROM (SELECT arg_max({'source': source, 'log_file': log_file, 'log_pos': log_pos}, saved_at) AS m
        FROM resume_points GROUP BY consumer)
  WHERE m.log_file IS NOT NULL AND m.log_pos IS NOT NULL
),
files AS (
  SELECT DISTINCT source, log_name, file_size, CAST(regexp_extract(log_name, '\.([0-9]+)$', 1) AS BIGINT) AS seq
  FROM log_listings JOIN (SELECT source, max(listed_at) AS listed_at FROM log_listings GROUP BY source) USING (source, listed_at)
),
needs AS (
  SELECT f.*, (SELECT count(*) FROM saves s WHERE s.source = f.source
               AND (s.seq < f.seq OR (s.seq = f.seq AND s.log_pos < f.file_size))) AS needed_by
  FROM files f
)
SELECT source, log_name AS log_file, file_size, needed_by,
       needed_by = 0 AND seq < max(seq) OVER (PARTITION BY source) AS purgeable
FROM needs
"""


def latest_listed_position(spark: SparkSession, tables_dir: str, at: datetime = LISTING_TIME) -> DataFrame:
    return listed_start(read_table(spark, tables_dir, "log_listings"), at)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lag_of(read_table(spark, tables_dir, "resume_points"), read_table(spark, tables_dir, "log_listings"))



def purgeable_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which listed log files each server can delete because every consumer has finished them."""
    return purgeable(read_table(spark, tables_dir, "resume_points"), read_table(spark, tables_dir, "log_listings"))


# ------------------------------------------------------------- rule sets


def layout_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The widest logged layout of every (database, table): one row per table."""
    return (
        catalog_of(all_events(spark, tables_dir))
        .groupBy("database", "table")
        .agg(F.max(F.size("columns")).alias("width"))
    )


def validate_rule_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored rule document checked: valid, or the first problem found.

    Positions are checked against the widest layout of the named table seen in
    the logs, so a rule that reads past the end of a table fails here instead
    of at run time.
    """
    return R.validate_documents(read_table(spark, tables_dir, "rule_sets"), layout_widths(spark, tables_dir))


def rule_change_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged change that the newest valid version of a rule set forwards differently from the valid one before it."""
    versions = R.latest_two_versions(read_table(spark, tables_dir, "rule_sets"), validate_rule_sets(spark, tables_dir))
    # The rules make a large expression; planning it again for every stage of decoding would take longer than the work.
    return R.changed_records(_images(spark, tables_dir).checkpoint(), versions, RECORD_KEYS)


def rule_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records produced by each filter of the newest valid version of every rule set.

    All rule sets are evaluated in one pass over the decoded changes; filters
    without any match are reported with 0.
    """
    rule_sets = read_table(spark, tables_dir, "rule_sets")
    chosen = R.newest_valid_rule_sets(rule_sets, validate_rule_sets(spark, tables_dir))
    counts = R.rule_hits(_images(spark, tables_dir), chosen).groupBy("name", "rule_idx").agg(F.count(F.lit(1)).alias("records"))
    slots = [(name, version, i) for name, version, rs in chosen for i in (range(len(rs.filters)) if rs.filters else [-1])]
    every = spark.createDataFrame(slots, "name string, version int, rule_idx int")
    return every.join(counts, ["name", "rule_idx"], "left").select(
        "name", "version", "rule_idx", F.coalesce(F.col("records"), F.lit(0).cast("bigint")).alias("records")
    )
