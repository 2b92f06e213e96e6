from datetime import datetime as dt

from tributary.llm.url_filters import judged


def test_only_entries_in_force_at_fetch_time_count(spark):
    day = lambda n: dt(2026, 1, n)
    changes = [("spam", "Bad.example", True, day(5)), ("spam", "bad.example", False, day(10)), ("spam", "bad.example", True, day(20))]
    changes += [("spam", "bad.example", True, day(5)), ("adult", "ok.example/x/", True, day(1)), ("adult", None, True, day(1))]
    captures = [
        ("http://www.bad.example/a", day(4), []),
        ("http://www.bad.example:80/a", day(5), ["bad.example"]),
        ("https://user@BAD.example", day(9), ["bad.example"]),
        ("http://bad.example", day(10), []),
        ("http://bad.example?q=1", day(25), ["bad.example"]),
        ("http://notbad.example", day(25), []),
        ("http://ok.example/x/y?z", day(2), ["ok.example/x"]),
        ("http://ok.example/xy", day(2), []),
        (None, day(2), []),
        ("", None, []),
    ]
    table = spark.createDataFrame([(i, u, t) for i, (u, t, _) in enumerate(captures)], "capture long, url string, fetched_at timestamp")
    listed = spark.createDataFrame(changes, "list string, target string, listed boolean, changed_at timestamp")
    got = {r.capture: [x.target for x in r.reasons] for r in judged(table, listed).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(captures)}
    assert all(not r.reasons for r in judged(table, listed.where("false")).collect())
