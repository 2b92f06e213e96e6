"""POST payloads to an HTTP endpoint, in log order per server, with retries.

Payloads are clustered by source and sorted by position within each
partition, so one task sends one source's payloads one after another: a
payload goes out only after every earlier position of its source is settled
(delivered or given up).  A 2xx answer is success; other answers and transport
errors are retried with a growing pause, up to ``max_attempts`` in all, after
which the payload is rejected (stage ``deliver``).

Delivery runs once: the results are written as a ledger under the shared work
folder and read back, so later actions on the result never send again.  A
task retried after a lost executor re-sends its payloads (at-least-once
delivery); every request carries its log position in the ``X-Log-Position``
header so that the receiver can drop repeats.

Endpoints are ``http://`` or ``https://`` URLs.  A ``file://`` URL names a
folder that records every request as one JSON line per payload (one file per
task attempt), which is useful for dry runs and for checking what would be
sent.  Other transports can be passed in as a factory.
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.request
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import scratch_path

LEDGER_FIELDS = (
    "log_file string, file_seq bigint, log_pos bigint, delivered boolean, attempts int, status int, error string, "
    "payload string"
)


class HttpTransport:
    """Plain HTTP POST with ``urllib``; returns the status code."""

    def __init__(self, url: str, timeout: float = 30.0):
        self.url = url
        self.timeout = timeout

    def post(self, body: bytes, headers: dict) -> int:
        req = urllib.request.Request(self.url, data=body, headers=headers, method="POST")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status
        except urllib.error.HTTPError as exc:
            return exc.code

    def close(self):
        pass


class FolderTransport:
    """Records each request as a JSON line in a file of its own per task attempt."""

    def __init__(self, url: str):
        folder = url[len("file://") :]
        os.makedirs(folder, exist_ok=True)
        self.path = os.path.join(folder, f"requests-{uuid.uuid4().hex}.jsonl")
        self.handle = None

    def post(self, body: bytes, headers: dict) -> int:
        if self.handle is None:
            self.handle = open(self.path, "a", encoding="utf-8")
        self.handle.write(json.dumps({"headers": headers, "body": body.decode("utf-8")}) + "\n")
        self.handle.flush()
        return 200

    def close(self):
        if self.handle is not None:
            self.handle.close()


def default_transport(url: str):
    if url.startswith("file://"):
        return FolderTransport(url)
    if url.startswith(("http://", "https://")):
        return HttpTransport(url)
    raise ValueError(f"unsupported endpoint {url!r}")


def _sender(endpoint: str, transport_factory, max_attempts: int, pause: float, keys: list[str]):
    def send(frames):
        import pandas as pd

        transport = (transport_factory or default_transport)(endpoint)
        try:
            for pdf in frames:
                delivered, attempts, statuses, errors, kept = [], [], [], [], []
                for src, name, pos, body in zip(pdf["source"], pdf["log_file"], pdf["log_pos"], pdf["payload"]):
                    headers = {"Content-Type": "application/json", "X-Log-Position": f"{src}/{name}/{pos}"}
                    ok, status, error, n = False, None, None, 0
                    while n < max_attempts and not ok:
                        n += 1
                        try:
                            status = int(transport.post(body.encode("utf-8"), headers))
                            ok = 200 <= status < 300
                            error = None if ok else f"endpoint answered {status}"
                        except Exception as exc:  # transport errors are retried like bad answers
                            status, error = None, f"{type(exc).__name__}: {exc}"
                        if not ok and n < max_attempts and pause:
                            time.sleep(pause * (2 ** (n - 1)))
                    delivered.append(ok)
                    attempts.append(n)
                    statuses.append(status)
                    errors.append(error)
                    kept.append(None if ok else body)
                yield pd.DataFrame(
                    {
                        **{k: pdf[k] for k in keys},
                        "log_file": pdf["log_file"],
                        "file_seq": pdf["file_seq"],
                        "log_pos": pdf["log_pos"],
                        "delivered": delivered,
                        "attempts": pd.array(attempts, dtype="int32"),
                        "status": pd.array(statuses, dtype="Int32"),
                        "error": errors,
                        "payload": kept,
                    }
                )
        finally:
            transport.close()

    return send


def deliver(
    payloads: DataFrame,
    endpoint: str,
    max_attempts: int = 3,
    transport_factory=None,
    pause: float = 0.2,
    ledger_path: str | None = None,
    keys: tuple[str, ...] = ("source",),
) -> DataFrame:
    """Send every payload and return the delivery ledger.

    ``payloads`` has the ``keys`` columns (by default source), log_file,
    file_seq, log_pos and payload; each key value's payloads are sent in
    (file_seq, log_pos) order.  The ledger has the keys, the position,
    delivered, attempts, the last status and error, and the payload only for
    rejected deliveries.
    """
    spark: SparkSession = payloads.sparkSession
    keys = list(keys)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        payloads.select(*keys, "log_file", "file_seq", "log_pos", "payload")
        .repartition(parts, *keys)
        .sortWithinPartitions(*keys, "file_seq", "log_pos")
    )
    key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ordered.schema.fields if f.name in keys)
    schema = f"{key_fields}, {LEDGER_FIELDS}"
    results = ordered.mapInPandas(_sender(endpoint, transport_factory, max_attempts, pause, keys), schema)
    path = ledger_path or scratch_path(spark, "deliveries")
    results.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def delivery_rejects(ledger: DataFrame) -> DataFrame:
    """Payloads that were never delivered, as rejects (stage ``deliver``)."""
    return ledger.where(~F.col("delivered")).select(
        "source",
        "log_file",
        "log_pos",
        F.lit("deliver").alias("stage"),
        F.coalesce(F.col("error"), F.lit("not delivered")).alias("error"),
        F.col("payload").cast("binary").alias("data"),
    )
