"""Small binary logs for tests, written event by event. Everything in them is made up."""

import struct

FORMAT, QUERY, STOP, ROTATE, XID, TABLE_MAP, INSERT, UPDATE, DELETE = 15, 2, 3, 4, 16, 19, 30, 31, 32
#: Start of event times: 2026-02-01 00:00:00 UTC.
DAY = 1769904000


class Log:
    """The bytes of one log file and its events; every method returns the position just past its event.

    Tables have columns BIGINT and then VARCHAR(100), all of which can be NULL. Rows are tuples of an int and
    strings; ``...`` leaves a cell out of an image.
    """

    def __init__(self, source="web", name="bin.000001", checksums=False):
        self.source, self.name, self.content, self.events = source, name, b"\xfebin", []
        self.add(FORMAT, struct.pack("<H50sIB", 4, b"5.7.14-log", DAY, 19) + b"\x00" * 40 + bytes([checksums]) + b"\x00" * 4)

    def add(self, kind, body=b"", seconds=0):
        size = 19 + len(body)
        end = len(self.content) + size
        event = struct.pack("<IBIIIH", DAY + seconds, kind, 7, size, end, 0) + body
        self.content += event
        self.events.append((self.source, self.name, end, event))
        return end

    def query(self, sql, seconds=0, schema=b""):
        return self.add(QUERY, struct.pack("<IIBHH", 5, 1, len(schema), 0, 0) + schema + b"\x00" + sql.encode(), seconds)

    def table(self, table_id, database, table, columns=2):
        names = b"".join(bytes([len(n)]) + n.encode() + b"\x00" for n in (database, table))
        types = bytes([columns, 8]) + b"\x0f" * (columns - 1) + bytes([2 * (columns - 1)]) + b"\x64\x00" * (columns - 1)
        return self.add(TABLE_MAP, table_id.to_bytes(6, "little") + b"\x01\x00" + names + types + b"\xff" * ((columns + 7) // 8))

    def rows(self, kind, table_id, *images, seconds=0):
        """``images`` are rows; for an update, each row before and then after it."""
        sides = images[:2] if kind == UPDATE else images[:1]
        body = table_id.to_bytes(6, "little") + b"\x01\x00" + struct.pack("<H", 2) + bytes([len(images[0])])
        for side in sides:
            body += _bits([cell is not ... for cell in side])
        for image in images:
            cells = [cell for cell in image if cell is not ...]
            body += _bits([cell is None for cell in cells])
            for cell in cells:
                if isinstance(cell, int):
                    body += struct.pack("<q", cell)
                elif cell is not None:
                    body += bytes([len(cell.encode())]) + cell.encode()
        return self.add(kind, body, seconds)

    def xid(self, seconds=0):
        return self.add(XID, struct.pack("<Q", 99), seconds)


def _bits(flags):
    return sum(1 << i for i, flag in enumerate(flags) if flag).to_bytes((len(flags) + 7) // 8, "little")


def relayed(spark, *logs, landed="2026-02-02"):
    """``log_events`` rows of whole logs."""
    rows = [event for log in logs for event in log.events]
    table = spark.createDataFrame(rows, "source string, log_file string, log_pos long, event binary")
    return table.selectExpr("source", "log_file", "log_pos", f"timestamp '{landed}' AS landed_at", "event")


def events(spark, *logs):
    """Events as operators take them."""
    return relayed(spark, *logs).selectExpr(
        "source", "log_file", "cast(split(log_file, '[.]')[1] AS long) AS file_seq", "log_pos", "event"
    )
