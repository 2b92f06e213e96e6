"""Events decoded together give what each gives by itself. All values here are made up."""

import random

import pyarrow as pa
from test_decode_fixtures import image, rows_event

from tributary.operators.decode import _decode_batches, _decode_each

#: Type code, metadata and bytes of a value (a number: so many random ones; None: a text with its length before it).
COLUMNS = [(1, "", 1), (2, "", 2), (9, "", 3), (3, "", 4), (8, "", 8), (13, "", 1), (5, "08", 8), (15, "6400", None), (246, "0802", 4)]
COLUMNS += [(246, "2808", 19), (10, "", 3), (18, "03", 7), (17, "06", 7), (19, "02", 4), (16, "0304", 5), (254, "f701", 1), (252, "01", None), (7, "", 4)]


def _value(size):
    if size is not None:
        return random.randbytes(size).hex()
    text = random.choice(["", "plain", "été 中文", "\udcff\udcfe"]).encode("utf-8", "surrogateescape")
    return (bytes([len(text)]) + text).hex()


def _image():
    nulls = random.choice([0, 0, random.getrandbits(len(COLUMNS))])
    return image([_value(size) for k, (_, _, size) in enumerate(COLUMNS) if not nulls >> k & 1], nulls, len(COLUMNS))


def test_events_decoded_together_equal_single_ones():
    random.seed(3)
    events = [rows_event(kind, 7, len(COLUMNS), [_image() for _ in range(2 * random.randint(1, 4))]) for kind in (30, 31, 32, 23) * 12]
    events[5], events[9] = events[5][:-2], events[9][:30]
    layout = [{"type_code": code, "meta": bytes.fromhex(meta), "nullable": True} for code, meta, _ in COLUMNS]
    names = {"source": "web", "log_file": "bin.000001", "file_seq": 1, "database": "shop", "table": "people", "layout": layout}
    batch = pa.RecordBatch.from_pylist([{**names, "log_pos": k, "event": e} for k, e in enumerate(events)])

    def rows(batches):
        return pa.Table.from_batches(batches).sort_by([("log_pos", "ascending"), ("row_idx", "ascending")]).combine_chunks()

    together, single = rows(_decode_batches([batch])), rows(_decode_each(batch, range(len(events))))
    assert together.num_rows > len(events) and together["error"].null_count == together.num_rows - 2
    for name in single.column_names:
        assert together[name].equals(single[name]), name
