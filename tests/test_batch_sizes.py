"""What splitting and decoding pass on at once stays small, however much a batch holds. All logs here are made up."""

import pyarrow as pa
from log_builder import INSERT, Log

from tributary.operators.decode import _decode_batches
from tributary.sources.segments import MAGIC, _split_batches


def test_large_batches_are_decoded_in_parts():
    log = Log()
    log.table(7, "shop", "people")
    for n in range(60):
        log.rows(INSERT, 7, *[(i, "x") for i in range(n, n + 2000)])
    inserts = log.events[-60:]
    layout = [{"type_code": 8, "meta": b"", "nullable": True}, {"type_code": 15, "meta": b"\x64\x00", "nullable": True}]
    names = {"source": "web", "log_file": "bin.000001", "file_seq": 1, "database": "shop", "table": "people", "layout": layout}
    batch = pa.RecordBatch.from_pylist([{**names, "log_pos": e[2], "event": e[3]} for e in inserts])
    found = list(_decode_batches([batch]))
    assert sum(len(b) for b in found) == 120_000 and not any(b["error"].null_count < len(b) for b in found)
    assert max(len(b) for b in found) <= 50_000
    places = [(pos, i) for b in found for pos, i in zip(b["log_pos"].to_pylist(), b["row_idx"].to_pylist(), strict=True)]
    assert places == [(e[2], i) for e in inserts for i in range(2000)]


def test_large_files_are_split_in_parts():
    event = bytes(9) + (1_000_000).to_bytes(4, "little") + bytes(999_987)
    file = {"source": "web", "log_file": "bin.000001", "file_seq": 1, "content": MAGIC + 30 * event, "start": 4}
    found = list(_split_batches([pa.RecordBatch.from_pylist([file])]))
    assert sum(b["kind"].to_pylist().count("event") for b in found) == 30
    assert max(b.nbytes for b in found) < 10_000_000
