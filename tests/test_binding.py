"""Which table map applies to a rows event. All logs here are made up."""

from log_builder import INSERT, Log, events

from tributary.operators import binding


def test_only_table_maps_that_differ_are_parsed(spark, monkeypatch):
    log = Log()
    expected = []
    for table, columns in (("people", 2), ("people", 2), ("orders", 3), ("people", 2), ("people", 2)):
        map_at = log.table(7, "shop", table, columns)
        for _ in range(2):
            expected.append((log.rows(INSERT, 7, (1, *"ab"[: columns - 1])), map_at, table, columns))
    parsed, parse = [], binding.with_table_map
    monkeypatch.setattr(binding, "with_table_map", lambda df, body: parsed.append(df.where(body.isNotNull())) or parse(df, body))
    bound = binding.bind_schema(events(spark, log)).selectExpr("log_pos", "map_log_pos", "`table`", "size(layout)")
    assert sorted(map(tuple, bound.collect())) == expected
    assert parsed[0].count() == 3
