"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from termweave.llm import exact_dedup, passages, simhash
from termweave.llm.components import connected_components


def test_exact_copies(docs):
    groups, rows = defaultdict(list), docs.select("doc_id", "text").collect()
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", "", text or "")].append((-len(text or ""), doc_id))
    want = Counter()
    for key, members in groups.items():
        best = min(members)
        for i, member in enumerate(sorted(members)):
            want[member[1], best[1], len(members), i == 0, hashlib.sha256(key.encode()).hexdigest()] += 1
    for bits in (exact_dedup.FILTER_BITS, 64):  # a full filter only costs work
        got = exact_dedup.mark_copies(docs, filter_bits=bits).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
        assert Counter(map(tuple, got)) == want
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(m)[1] for m in groups.values())


def plain_simhash(text, size):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs):
    prints = {d: plain_simhash(t, 3) for d, t in docs.select("doc_id", "text").collect()}
    group = {d: d for d in prints}
    changed = True
    while changed:
        least = {d: min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 2) for d in prints}
        changed, group = least != group, least
    got = simhash.mark_near_copies(docs, 3, 2).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {d: (f"{p:016x}", group[d]) for d, p in prints.items()}
    kept = simhash.drop_near_copies(docs, 3, 2)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


@pytest.mark.parametrize("limit", [simhash.LARGE_BUCKET, 2])
def test_links_within_the_radius_are_never_missed(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "LARGE_BUCKET", limit)
    base = 0x0123456789ABCDEF
    flips = [(a, b) for a in range(0, 62, 7) for b in range(a + 1, 63, 9)]
    far = [base ^ (1 << a) ^ (1 << b) for a, b in flips]
    links = simhash.near_links(spark.createDataFrame([(x,) for x in {base, *far}], "fingerprint bigint"), 2)
    roots = connected_components(links).collect()
    assert len(roots) == len(set(far)) and {r["root"] for r in roots} == {min(base, *far)}


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(path + star, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 160), 100)}


@pytest.mark.parametrize("busy", [passages.BUSY_ANCHOR, 1])
def test_passages(docs, monkeypatch, busy):
    monkeypatch.setattr(passages, "BUSY_ANCHOR", busy)
    size, rows = 200, [(d, (t or "").encode()) for d, t in docs.select("doc_id", "text").collect()]
    strings = Counter(data[i : i + size] for _, data in rows for i in range(len(data) - size + 1))
    want = {}
    for doc_id, data in rows:
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if strings[data[i : i + size]] > 1:
                gone[i : i + size] = b"\x01" * size
        spans = [(m.start(), len(m.group())) for m in re.finditer(b"\x01+", bytes(gone))]
        want[doc_id] = (len(data), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    got = {r["doc_id"]: (r["n_bytes"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in passages.remove_passages(docs).collect()}
    assert got == want and any(spans for _, spans, _ in want.values())


def test_empty_tables(no_docs):
    assert exact_dedup.mark_copies(no_docs).count() == exact_dedup.drop_copies(no_docs).count() == 0
    assert simhash.mark_near_copies(no_docs, 3, 2).count() == simhash.drop_near_copies(no_docs, 3, 2).count() == 0
    assert passages.remove_passages(no_docs).count() == 0
