"""Forwarding: changes through a rule set, as JSON payloads, to an endpoint.

A forward run validates its rule set before reading any log data, decodes
the events once into a staged table under the shared work folder (cutting
the lineage, so delivery and the returned result never decode twice), turns
matching changes into one payload per rows event, delivers the payloads in
log order per server and writes every reject - bad files, unbound or
undecodable events, undelivered payloads - to a rejects table beside it.

Endpoints default to a recording folder under the shared work folder
(``file://``), so a run without a receiver still shows what would be sent.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators import rules as R
from tributary.operators.binding import bind_rejects, bind_schema
from tributary.operators.decode import changes_of, decode_bound, decode_rejects
from tributary.operators.images import select_image
from tributary.operators.payloads import batch_payloads, record_json
from tributary.operators.transactions import rows_events_by_transaction
from tributary.session import scratch_path
from tributary.sinks.http import delivery_rejects, deliver
from tributary.sources import relay, segments
from tributary.sources.listings import latest_listed_position, latest_saves
from tributary.sources.tables import read_table

EVENT_COLUMNS = ["source", "log_file", "file_seq", "log_pos", "event"]
PAYLOAD_COLUMNS = ["source", "log_file", "file_seq", "log_pos", "payload"]
LISTING_TIME = datetime(2026, 2, 8, tzinfo=timezone.utc)


def _stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def payloads_of_events(
    events: DataFrame, rules: R.RuleSet, start: DataFrame | None = None, done: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(payloads, rejects) of rows events under a rule set.

    ``start`` (source, file_seq, log_pos) keeps only rows events that end
    after the given position of their source; table maps before it still bind
    the rows after it, because binding runs first.  ``done`` (source, log_file,
    log_pos) does the same with a position for each log file, and a file that it
    lacks is new.  Decoding output is staged.
    """
    bound = bind_schema(events)
    if done is not None:
        reached = done.select("source", "log_file", F.col("log_pos").alias("_done"))
        bound = bound.join(reached, ["source", "log_file"], "left").where(F.col("log_pos") > F.coalesce("_done", F.lit(0))).drop("_done")
    unbound = bind_rejects(bound)
    todo = bound.where(F.col("map_log_pos").isNotNull())
    if start is not None:
        s = start.select("source", F.col("file_seq").alias("_s_seq"), F.col("log_pos").alias("_s_pos"))
        todo = todo.join(s, "source").where(
            (F.col("file_seq") > F.col("_s_seq")) | ((F.col("file_seq") == F.col("_s_seq")) & (F.col("log_pos") > F.col("_s_pos")))
        ).drop("_s_seq", "_s_pos")
    decoded = decode_bound(todo).drop("layout")
    selector = R.table_selector(rules)
    if selector is not None:  # undecodable events of every table are rejects
        decoded = decoded.where(selector | F.col("error").isNotNull())
    decoded = _stage(decoded, "decoded")
    images = select_image(changes_of(decoded))
    records = R.rules_on_cells(images, rules, keep=["source", "log_file", "file_seq", "log_pos", "row_idx"])
    payloads = batch_payloads(records, ["source", "log_file", "file_seq", "log_pos"], ["row_idx"])
    return _stage(payloads, "payloads"), _union([unbound, decode_rejects(decoded)])


def _rule_set(spark: SparkSession, tables_dir: str, name: str) -> R.RuleSet:
    """The newest version of a rule set, validated before any log data is read."""
    return R.load_rule_set(read_table(spark, tables_dir, "rule_sets"), name).rules


def _endpoint(spark: SparkSession, endpoint: str | None) -> str:
    return endpoint or "file://" + scratch_path(spark, "endpoint")


def archive_payloads(spark: SparkSession, tables_dir: str, rule_set: str = "customer-sync") -> tuple[DataFrame, DataFrame]:
    """Payloads and rejects of every rows event in landed log files."""
    rules = _rule_set(spark, tables_dir, rule_set)
    split = segments.split_once(read_table(spark, tables_dir, "log_segments"))
    events = split.where(F.col("kind") == "event").select(*EVENT_COLUMNS)
    payloads, rejects = payloads_of_events(events, rules)
    return payloads, _union([segments.scan_rejects(split), rejects])


def forward_archive(
    spark: SparkSession, tables_dir: str, rule_set: str = "customer-sync", endpoint: str | None = None
) -> DataFrame:
    """Forward landed log files through a rule set; returns the payloads sent.

    Rejects (scan, bind, decode and deliver) are written beside the run.
    """
    payloads, rejects = archive_payloads(spark, tables_dir, rule_set)
    ledger = deliver(payloads, _endpoint(spark, endpoint))
    _stage(_union([rejects, delivery_rejects(ledger)]), "rejects")
    return payloads.select("source", "log_file", "log_pos", "payload")


def http_sink(spark: SparkSession, tables_dir: str, rule_set: str = "customer-sync", endpoint: str | None = None) -> DataFrame:
    """Deliver the payloads of a forward run; one ledger row per payload. Rejects are written beside the run."""
    payloads, rejects = archive_payloads(spark, tables_dir, rule_set)
    ledger = deliver(payloads, _endpoint(spark, endpoint))
    _stage(_union([rejects, delivery_rejects(ledger)]), "rejects")
    return ledger.select("source", "log_file", "log_pos", "delivered", "attempts")


def relayed_payloads(spark: SparkSession, tables_dir: str, rules: R.RuleSet, start: DataFrame | None = None):
    events = relay.dedupe_relayed_events(read_table(spark, tables_dir, "log_events")).select(*EVENT_COLUMNS)
    return payloads_of_events(events, rules, start)


def transaction_payloads(events: DataFrame, rules: R.RuleSet) -> tuple[DataFrame, DataFrame]:
    """(payloads, rejects): one payload for each whole transaction with a record, and rows events that belong to none.

    A transaction is whole if no event is missing between its ``BEGIN`` and its commit and all its rows events decode.
    Payloads have the position of the commit, ``begin_pos`` and ``committed_at``. Each reject has one row.
    """
    position = ["source", "log_file", "log_pos"]
    events = _stage(events, "events")  # read by several steps
    bound = bind_schema(events)
    decoded = _stage(decode_bound(bound).drop("layout"), "decoded")
    broken = _stage(bind_rejects(bound).unionByName(decode_rejects(decoded)), "broken")
    members = rows_events_by_transaction(events).join(broken.select(*position, F.lit(True).alias("broken")), position, "left")
    whole = F.min(F.col("unbroken") & F.col("broken").isNull()).over(Window.partitionBy("source", "log_file", "begin_pos"))
    members = _stage(members.withColumn("whole", whole), "transactions")

    records = R.rules_on_cells(select_image(changes_of(decoded)), rules, keep=[*position, "row_idx"])
    entry = F.struct("log_pos", "rule_idx", "row_idx", record_json(F.col("database"), F.col("table"), F.col("columns")).alias("json"))
    gathered = (
        records.join(members.where("whole").select(*position, "file_seq", "begin_pos", "end_pos", "committed_at"), position)
        .groupBy("source", "log_file", "file_seq", "begin_pos", "end_pos", "committed_at")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    payload = F.concat(F.lit("["), F.array_join("entries.json", ","), F.lit("]"))
    payloads = gathered.select(
        "source", "log_file", "file_seq", F.col("end_pos").alias("log_pos"), "begin_pos", "committed_at", payload.alias("payload")
    )
    held_back = members.where("NOT whole AND broken IS NULL").select(*position).join(events.select(*position, "event"), position)
    reason = F.lit("not part of a whole committed transaction").alias("error")
    rejects = held_back.select(*position, F.lit("transaction").alias("stage"), reason, F.col("event").alias("data"))
    return _stage(payloads, "payloads"), broken.unionByName(rejects)


def forward_transactions(
    spark: SparkSession, tables_dir: str, rule_set: str = "any-db-first-col", endpoint: str | None = None
) -> DataFrame:
    """Deliver matching relayed changes one committed transaction at a time, in log order for each server."""
    rules = _rule_set(spark, tables_dir, rule_set)
    events = relay.dedupe_relayed_events(read_table(spark, tables_dir, "log_events")).select(*EVENT_COLUMNS)
    payloads, rejects = transaction_payloads(events, rules)
    ledger = deliver(payloads, _endpoint(spark, endpoint))
    _stage(_union([rejects, delivery_rejects(ledger)]), "rejects")
    return payloads.select("source", "log_file", "log_pos", "begin_pos", "committed_at", "payload")


def forward_from_latest(
    spark: SparkSession,
    tables_dir: str,
    rule_set: str = "orders-shipped",
    at: datetime = LISTING_TIME,
    endpoint: str | None = None,
) -> DataFrame:
    """Forward relayed changes after each server's last listed position at ``at``.

    A server without a snapshot at ``at`` has no start and sends nothing.
    """
    rules = _rule_set(spark, tables_dir, rule_set)
    listed = latest_listed_position(read_table(spark, tables_dir, "log_listings"), at)
    start = listed.select("source", "file_seq", F.col("file_size").alias("log_pos"))
    payloads, rejects = relayed_payloads(spark, tables_dir, rules, start)
    ledger = deliver(payloads, _endpoint(spark, endpoint))
    _stage(_union([rejects, delivery_rejects(ledger)]), "rejects")
    return payloads.select("source", "log_file", "log_pos", "payload")


def forward_from_resume_point(
    spark: SparkSession, tables_dir: str, rule_set: str = "audit-admin", endpoint: str | None = None
) -> DataFrame:
    """Restart every consumer from its latest saved position.

    Each consumer gets the payloads of its source after its position, in log
    order; afterwards its new resume point (the last delivered event) is
    written as a resume_points table under the shared work folder.
    """
    rules = _rule_set(spark, tables_dir, rule_set)
    saves = latest_saves(read_table(spark, tables_dir, "resume_points").distinct())
    saves = saves.where(F.col("log_file").isNotNull() & F.col("log_pos").isNotNull()).select(
        "consumer", "source", F.regexp_extract("log_file", r"\.([0-9]+)$", 1).cast("bigint").alias("_c_seq"), F.col("log_pos").alias("_c_pos")
    )
    earliest = saves.groupBy("source").agg(F.min(F.struct("_c_seq", "_c_pos")).alias("_m")).select(
        "source", F.col("_m._c_seq").alias("file_seq"), F.col("_m._c_pos").alias("log_pos")
    )
    payloads, rejects = relayed_payloads(spark, tables_dir, rules, earliest)
    per_consumer = payloads.join(saves, "source").where(
        (F.col("file_seq") > F.col("_c_seq")) | ((F.col("file_seq") == F.col("_c_seq")) & (F.col("log_pos") > F.col("_c_pos")))
    )
    sent = _stage(per_consumer.select("consumer", *PAYLOAD_COLUMNS), "consumer-payloads")
    ledger = deliver(sent, _endpoint(spark, endpoint), keys=("consumer", "source"))
    _stage(_union([rejects, delivery_rejects(ledger)]), "rejects")
    last = ledger.where("delivered").groupBy("consumer", "source").agg(F.max(F.struct("file_seq", "log_pos", "log_file")).alias("_m"))
    _stage(
        last.select(
            "consumer",
            "source",
            F.col("_m.log_file").alias("log_file"),
            F.col("_m.log_pos").alias("log_pos"),
            F.current_timestamp().alias("saved_at"),
        ),
        "resume-points",
    )
    return sent.select("consumer", "source", "log_file", "log_pos", "payload")


def archive_to_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode landed log files into a change table partitioned by database and table.

    The table (``changes``) and its rejects (``rejects``) are written under
    ``out_dir`` (default: ``archive`` in the shared work folder); a rerun
    replaces both, so every change is there once.
    """
    from tributary.operators.decode import CHANGE_COLUMNS
    from tributary.session import checkpoint_dir

    out = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/archive"
    split = segments.split_once(read_table(spark, tables_dir, "log_segments"))
    events = split.where(F.col("kind") == "event").select(*EVENT_COLUMNS)
    bound = bind_schema(events)
    decoded = _stage(decode_bound(bound).drop("layout"), "decoded")
    changes_of(decoded).write.mode("overwrite").partitionBy("database", "table").parquet(f"{out}/changes")
    _union([segments.scan_rejects(split), bind_rejects(bound), decode_rejects(decoded)]).write.mode("overwrite").parquet(
        f"{out}/rejects"
    )
    return spark.read.parquet(f"{out}/changes").select(*CHANGE_COLUMNS)
