import random

from tributary.llm.line_dedup import repeated_lines, without_repeated_lines


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = (a, b) if len(a) > len(b) else (b, a)
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_lines_go_if_a_line_that_stays_is_within_one_word(spark):
    random.seed(5)
    lines = lambda: [" ".join(random.choices("abc", k=random.randint(3, 9))) for _ in range(random.randint(0, 5))]
    texts = [(d, "\n".join(lines())) for d in range(150)]
    long = [f"w{i}" for i in range(3000)]  # one very long line, then with a word changed, added and lost
    texts += [(200, " ".join(long)), (201, " ".join([*long[:9], "x", *long[10:]])), (202, " ".join([*long, "x"])), (203, " ".join(long[1:]))]
    stay, seen, want = [], set(), set()
    for doc, text in texts:
        for at, line in enumerate(text.split("\n")):
            words = line.split(" ")
            if line == "":
                continue
            if line in seen:
                want.add((doc, at))
            elif len(words) >= 5 and any(_near(words, e) for e in stay):
                want.add((doc, at))
            elif len(words) >= 5:
                stay.append(words)
            seen.add(line)
    docs = spark.createDataFrame([(d, d, t) for d, t in texts], "row long, doc_id long, text string").repartition(4)
    assert {(r.row, r.at) for r in repeated_lines(docs, ordered_rounds=1000).collect()} == want

    # In hashed order other lines stay, but never two partners, and every line that goes has a partner that stays.
    found = {(r.row, r.at) for r in repeated_lines(docs, ordered_rounds=0).collect()}
    lines = {(d, at): line.split(" ") for d, t in texts for at, line in enumerate(t.split("\n")) if line.count(" ") >= 4}
    kept = [words for place, words in lines.items() if place not in found]
    assert not any(_near(a, b) for i, a in enumerate(kept) for b in kept[:i])
    assert all(any(_near(lines[place], k) for k in kept) for place in found & lines.keys())


def test_chains_of_small_changes_keep_what_no_other_line_resembles(spark):
    chain = ["a b c d e f", "x b c d e f", "x y c d e f", "x y z d e f"]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(chain)], "row long, doc_id long, text string")
    assert {r.row for r in repeated_lines(docs).collect()} == {1, 3}


def test_texts_keep_their_other_lines_and_columns(spark):
    same = "this line stands in many texts"
    rows = [
        (1, f"first\n{same}\nlast", 1, "a"),
        (2, f"{same}\n\nown words of the second text\n{same}", 1, "b"),
        (3, "this line stands in most texts", 1, "c"),
        (4, None, None, "d"),
        (5, "", 0, "e"),
        (5, "short\n\n \n\n \nshort", 16, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, line string")
    got = without_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [
            (1, f"first\n{same}\nlast", len(same) + 11, "a"),
            (2, "\nown words of the second text", 29, "b"),
            (3, "", 0, "c"),
            (4, None, None, "d"),
            (5, "", 0, "e"),
            (5, "short\n\n \n\n ", 11, None),
        ],
        key=str,
    )
    assert without_repeated_lines(docs.where("false")).count() == 0


def test_short_lines_and_lines_without_spaces_repeat_too(spark):
    texts = [
        "All rights reserved.\n本网站的所有内容均受版权法保护\nname\tcity\tyear\tprice\tcolour\n第一章完\nhttps://example.com/page/1",
        "All rights reserved.\n本网站的所有内容均受版权法保护\nname\tcity\tyear\tprice\tcolour\n第一章完\nhttps://example.com/page/1",
        "All rights deserved.\n本网站的所有内容都受版权法保护\nname\tcity\tyear\tprice\tsize\n第二章完\nhttps://example.com/page/2",
        "สงวนลิขสิทธิ์ตามกฎหมายทุกประการ\n" * 2,
    ]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row long, doc_id long, text string")
    # The third text has one word or character changed in each line; only its longer lines count as repeats.
    want = {(1, 0), (1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (3, 1)}
    assert {(r.row, r.at) for r in repeated_lines(docs).collect()} == want
