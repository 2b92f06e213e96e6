import random
import re

import pytest
from pyspark.sql import functions as F

from tributary.llm import personal_data, secrets

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Made-up fragments, put together at random; none is a real credential or person.
PARTS = ["token", "=", " : ", '"', "abcdefgh12", "password", "AKIA", "ABCDEFGHIJ12", "0123456789abcdef" * 2, " ", "é", "😀"]
PARTS += ["a@b.c", "_d@e.f.g", "1.2.3.4", ".5.6", "300.1.1.1", "4111 1111 1111 1111", "00", "-", "+1 (234) 567-8901", ")", "\n", "@"]


def _luhn(digits):
    values = [int(c) for c in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _strong_secrets(text):
    yield from ((m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 8)
    yield from ((m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16)
    yield from ((m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32)


def _known_personal_data(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        yield m.start(), m.end(), "email"
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            yield m.start(), m.end(), "ip"
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 14 <= len(digits(m)) <= 19 and _luhn(digits(m)):
            yield m.start(), m.end(), "card"
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(digits(m)) <= 15:
            yield m.start(), m.end(), "phone"


@pytest.mark.parametrize(
    "find, kinds, expected",
    [
        (secrets.find_credentials, secrets.STRONG, _strong_secrets),
        (personal_data.find_personal_data, personal_data.KNOWN, _known_personal_data),
    ],
)
def test_known_kinds_match_a_plain_scan(spark, find, kinds, expected):
    random.seed(8)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 30))) for _ in range(2000)]
    texts += [None, "", "1" * 20_000 + "a" * 30_000 + ".1" * 9_000 + " a@" + "b.c" * 9_000]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row long, doc_id long, text string")
    spans = find(docs).collect()
    assert {s.row for s in spans} == set(range(len(texts)))
    names = {k.name for k in kinds}
    got = {(s.row, s.start, s.end, s.kind) for s in spans if s.kind in names}
    assert got == {(i, *span) for i, t in enumerate(texts) for span in expected(t or "")}


def test_weak_parts_count_only_together(spark):
    value, user, url = "aB3dE6gH9jK2mN5pQ8sT1", "login: deploy_bot", "https://store.example.com/x"  # invented
    texts = [value, user, url, f"{user} {value}", f"{user} {value} {url}", f"{user}{' ' * 400}{value}", f"{url} {value}"]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row long, doc_id long, text string")
    found = {}
    for s in secrets.find_credentials(docs).where("kind IS NOT NULL").collect():
        found.setdefault(s.row, set()).add(s.kind)
    assert found == {3: {"identifier", "secret"}, 4: {"identifier", "secret", "endpoint"}}


def test_scope_is_the_gap_between_parts(spark):
    key, user = "aB3dE6gH9jK2mN5pQ8sT1" * 15, "user: bob"  # invented
    texts = [f"{key} {user}", f"{user} {key}", f"{key}{' ' * 200}{user}", f"{key}{' ' * 201}{user}", f"{user}{' ' * 201}{key}"]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row long, doc_id long, text string")
    found = secrets.find_credentials(docs).where("kind IS NOT NULL").collect()
    assert sorted((s.row, s.kind) for s in found) == [(i, k) for i in range(3) for k in ("identifier", "secret")]


def test_words_before_known_data_reveal_new_identifiers(spark):
    # Invented people and numbers.
    known = [f"Please write to reach me +1 (555) 010-{1000 + i} today" for i in range(8)]
    texts = [*known, "you can reach me 555 0199 22 later", "the total was 555 0199 23 in May", known[0]]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row long, doc_id long, text string")
    new = personal_data.find_personal_data(docs).where("kind = 'id'").collect()
    assert [(s.row, s.found) for s in new] == [(8, "555 0199 22")]


def test_new_identifiers_take_many_forms(spark):
    # Invented people, accounts and codes.
    known = [f"{i} questions go to write me at person{i}@mail{i}.example today" for i in range(12)]
    new = ["GB29NWBK60161331926819", "GB29 NWBK 6016 1331 9268 19", "AB12CD345", "jane (at) example (dot) com"]
    new += ["jane at example dot com", "jane[at]mail.example.com", "555 0199 22"]
    other = ["home", "noon", "12", "example.com"]
    texts = [*known, *[f"please write me at {x}, thanks" for x in new + other], *[f"parts of type {x}, thanks" for x in new]]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row long, doc_id long, text string")
    found = personal_data.find_personal_data(docs).where("kind = 'id'").collect()
    assert sorted((s.row, s.found) for s in found) == [(len(known) + i, x) for i, x in enumerate(new)]
    assert personal_data.find_personal_data(docs.where("false")).count() == 0
