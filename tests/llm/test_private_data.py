"""Personal data: strict formats against their definition, and the model on
made-up sentences it has not seen. All names and numbers here are invented."""

import random
import re

import pytest

from termweave.llm import private_data as private


def plain_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 10 <= len(d) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (r, ok) in rules.items() for m in re.finditer(r, text) if ok(m.group(), re.sub("[^0-9]", "", m.group()))]


def test_strict_formats_on_random_strings():
    rng = random.Random(3)
    pieces = ["a@b.c", "_d@e.f", "@", ".", "-", " ", "+", "(", ")", "1.2.3.4", "255", "300", "4111 1111 1111 1111", "4111-1111", "+1 (017) 555-7713", "x", "é", "00012.7", "\n", "٣"]
    found = 0
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))
        assert private.strict_spans(text) == plain_spans(text), text
        found += len(plain_spans(text))
    assert found > 2000


def test_long_runs_are_read_once():
    for run in ("x", "7", "a.", "1.", "+1 ", "a@"):
        private.strict_spans(run * 200_000)
        list(private.proposals(run * 200_000))


@pytest.fixture(scope="module")
def model(spark):
    return private.fit_model(spark)


def test_model_on_unseen_sentences(model):
    judged = [(label, model.score(x) >= model.thresholds[kind]) for kind, x, label in private.examples(seed=7, count=1500)]
    private_found = [hit for label, hit in judged if label]
    assert sum(private_found) > 0.9 * len(private_found)
    assert sum(hit for label, hit in judged if not label) < 0.02 * len(judged)


def test_spans_and_redaction(spark, docs, model):
    text = "Call +1 (017) 555-7713 or mail jane.doe (at) example (dot) org, see 10.0.0.1"
    table = docs.unionByName(spark.createDataFrame([(900, text)], "doc_id bigint, text string"), allowMissingColumns=True)
    rows = private.find_private_data(table, model).collect()
    assert len(rows) == table.count()
    found = {r["doc_id"]: r for r in rows}
    assert found[900]["redacted"] == "Call <PHONE> or mail <EMAIL>, see <IP>"
    assert [(s["kind"], s["strict"]) for s in found[900]["spans"]] == [("phone", True), ("email", False), ("ip", True)]
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert all(found[d]["redacted"] == t and not found[d]["spans"] for d, t in texts.items())
    assert private.find_private_data(docs.limit(0), model).count() == 0
