"""Delivery order, retries and rejects of the HTTP sink, with recording transports."""

import json
import os
import sys
import tempfile

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tributary.sinks.http import deliver, delivery_rejects


class FlakyTransport:
    """Fails the first attempts of chosen payloads, then answers 200; logs every attempt."""

    def __init__(self, url):
        self.folder = url
        self.handle = open(os.path.join(url, f"log-{os.getpid()}-{id(self)}.jsonl"), "a")

    def post(self, body, headers):
        payload = json.loads(body)
        self.handle.write(json.dumps({"pos": headers["X-Log-Position"], "n": payload["n"]}) + "\n")
        self.handle.flush()
        if payload["fail"] == "always":
            return 503
        if payload["fail"] == "once":
            marker = os.path.join(self.folder, "failed-" + headers["X-Log-Position"].replace("/", "_"))
            if not os.path.exists(marker):
                open(marker, "w").close()
                raise ConnectionError("made-up transport failure for the test")
        return 204

    def close(self):
        self.handle.close()


# Python workers do not import this test module, so its transport is shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sent(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("log-"):
            with open(os.path.join(folder, name)) as fh:
                lines += [json.loads(x) for x in fh]
    return lines


def test_retries_order_and_rejects(spark):
    rows = []
    for src in ("a", "b"):
        for seq in (2, 1):
            for pos in (300, 100, 200):
                fail = "always" if (src, seq, pos) == ("a", 1, 200) else "once" if pos == 300 else "no"
                body = json.dumps({"n": f"{src}{seq}{pos}", "fail": fail})
                rows.append((src, f"bin.{seq:06d}", seq, pos, body))
    payloads = spark.createDataFrame(rows, "source string, log_file string, file_seq bigint, log_pos bigint, payload string")
    folder = tempfile.mkdtemp(prefix="sink-test-")
    ledger = deliver(payloads, folder, transport_factory=FlakyTransport, pause=0)
    got = {(r["source"], r["file_seq"], r["log_pos"]): (r["delivered"], r["attempts"]) for r in ledger.collect()}
    assert got[("a", 1, 200)] == (False, 3)
    assert got[("a", 2, 300)] == (True, 2)
    assert got[("b", 1, 100)] == (True, 1)
    assert len(got) == 12
    order = {}
    for line in sent(folder):
        order.setdefault(line["n"][0], []).append(line["n"][1:])
    for src, seen in order.items():
        firsts = list(dict.fromkeys(seen))
        assert firsts == sorted(firsts, key=lambda n: (int(n[0]), int(n[1:])))
    rejects = delivery_rejects(ledger).collect()
    assert [(r["source"], r["log_pos"], r["stage"]) for r in rejects] == [("a", 200, "deliver")]
    assert ledger.where(F.col("delivered")).where(F.col("payload").isNotNull()).count() == 0
