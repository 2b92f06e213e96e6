import itertools
import random

import numpy as np
import regex

from tributary.llm.contamination import alignment_scores, keep_uncontaminated, leaked_items


def _smith_waterman(a, b):
    above, best = [0] * (len(b) + 1), 0
    for x in a:
        here = [0]
        for j, y in enumerate(b):
            here.append(max(0, above[j] + (1 if x == y else -1), above[j + 1] - 1, here[j] - 1))
        above, best = here, max(best, *here)
    return best


def test_alignment_scores_equal_the_textbook_recurrence():
    random.seed(6)
    pairs = [([random.randint(2, 5) for _ in range(random.randint(1, 12))] for _ in "ab") for _ in range(200)]
    pairs = [tuple(map(np.array, p)) for p in pairs]
    got = alignment_scores([a for a, _ in pairs], [b for _, b in pairs])
    assert got.tolist() == [_smith_waterman(a, b) for a, b in pairs]


def test_copied_and_edited_items_are_found_and_clean_texts_stay(spark):
    random.seed(7)
    word = lambda: "".join(random.choices("abcdefgh", k=6))
    items = [[word() for _ in range(30)] for _ in range(5)]
    edited = list(items[1])
    for i in range(4, 30, 5):
        edited[i] = word()  # one word in five, as far apart as can be
    noise = lambda: [word() for _ in range(200)]
    texts = {
        1: noise() + items[0] + noise(),
        2: noise() + edited,
        3: [w.upper() + "!" for w in items[2]],
        4: noise(),
        5: items[3][:10] + noise(),  # a third of an item
        6: [],
    }
    rows = [(d, " ".join(t), d) for d, t in texts.items()] + [(7, None, 7), (1, " ".join(texts[1]), 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long")
    table = [(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, ""), (10, "two words"), (None, "no id at all")]
    benchmark = spark.createDataFrame(table, "item_id long, text string")
    found = {(r.row, r.item_id): r.score for r in leaked_items(docs, benchmark).collect()}
    assert found.keys() == {(1, 0), (8, 0), (2, 1), (3, 2)}
    assert found[1, 0] == 1.0 and 0.6 <= found[2, 1] < 0.7
    kept = keep_uncontaminated(docs, benchmark)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [4, 5, 6, 7]
    assert keep_uncontaminated(docs, benchmark.where("false")).count() == len(rows)
    assert keep_uncontaminated(docs.where("false"), benchmark).count() == 0


def test_short_items_are_found_wherever_they_were_edited(spark):
    items, texts = [], []
    for size, changed, added in [(5, 1, 0), (6, 1, 0), (8, 0, 2), (10, 2, 0), (10, 0, 4), (12, 2, 0)]:
        for places in itertools.combinations(range(1, size), changed or added):
            item = [f"w{len(items)}x{i}" for i in range(size)]
            copy = [("new " if i in places else "") + ("" if i in places and changed else w) for i, w in enumerate(item)]
            items.append((len(items), " ".join(item)))
            texts.append((len(texts), "some words before " + " ".join(copy) + " and some after"))
    docs = spark.createDataFrame(texts, "row long, text string")
    found = leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.row, r.item_id) for r in found} == {(i, i) for i in range(len(items))}


def _plain_words(text):
    """Words as a plain scan sees them: Chinese and Thai characters one by one."""
    return regex.findall(r"[฀-໿㐀-鿿--[\p{P}\p{S}\p{Z}]]|[\p{L}\p{M}\p{N}--[฀-໿㐀-鿿]]+", text.lower(), regex.V1)


def test_leaks_equal_an_alignment_of_all_pairs(spark):
    random.seed(9)
    scripts = [
        (" ", "which of the following is a true or false answer to this question".split()),
        ("", list("人工智能可以帮助学生理解复杂的问题并找到答案")),
        ("", list("ปัญญาประดิษฐ์ช่วยให้นักเรียนเข้าใจ")),
    ]
    items, texts = [], []
    for space, words in scripts:
        for _ in range(12):
            item = random.choices(words, k=random.randint(3, 25))
            items.append(space.join(item))
            for edits in range(5):
                copy = list(item)
                for _ in range(edits):
                    at = random.randrange(len(copy) + 1)
                    copy[at : at + random.randint(0, 1)] = random.choices(words, k=random.randint(0, 2))
                noise = lambda: random.choices(words, k=random.randint(0, 30))
                texts.append(space.join([*noise(), *copy, *noise()]))
    items += ["“Hello”, said the fox — again…", "第一题：水的沸点是多少？"]
    texts += ['he wrote: "hello" said the fox, again', "答案见下。第一题，水的沸点是多少", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string").repartition(4)
    # Two texts share each id of an item.
    benchmark = spark.createDataFrame([(i // 2, t) for i, t in enumerate(items)], "item_id long, text string")
    want = {}
    for row, text in enumerate(texts):
        for i, item in enumerate(items):
            a, b = _plain_words(item), _plain_words(text or "")
            score = _smith_waterman(a, b) / len(a)
            if score >= 0.6:
                want[row, i // 2] = max(score, want.get((row, i // 2), 0))
    got = {}
    for r in leaked_items(docs, benchmark).collect():
        got[r.row, r.item_id] = max(r.score, got.get((r.row, r.item_id), 0))
    assert got == want and {(180, 18), (181, 18)} <= want.keys()
