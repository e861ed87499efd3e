"""Documents turned around for filling in their middle, and turned back."""

import hashlib

import pytest

from termweave.llm import fill_middle


def expected(doc_id, text):
    text = text or ""
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return n, "plain", None, None, text
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.fixture(scope="module", params=[1 << 13, 7])
def chunk(request):
    before, fill_middle.CHUNK = fill_middle.CHUNK, request.param
    yield request.param
    fill_middle.CHUNK = before


def test_outputs_and_restored_texts(spark, docs, chunk):
    more = spark.createDataFrame([(900, "a <M> b", None), (901, "é🙂" * 40_000, None), (None, "no id at all", None)], "doc_id bigint, text string, lang string")
    table = docs.unionByName(more, allowMissingColumns=True)
    texts = [(r["doc_id"], r["text"]) for r in table.select("doc_id", "text").collect()]
    want = sorted((str(d), *map(str, expected(d, t))) for d, t in texts)
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert sorted(tuple(map(str, r)) for r in fill_middle.fill_in_middle(table).collect()) == want

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sums = sorted((str(d), sha(expected(d, t)[-1]), sha(t or "")) for d, t in texts)
    got = fill_middle.checked_digests(table).select("doc_id", "output_sha256", "restored_sha256").collect()
    assert sorted((str(r[0]), r[1], r[2]) for r in got) == sums


def test_empty_table(no_docs):
    assert fill_middle.fill_in_middle(no_docs).count() == fill_middle.checked_digests(no_docs).count() == 0
