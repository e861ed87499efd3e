"""Quality rules, address rules, shards and source mixing."""

import re
from collections import Counter

import pytest

from termweave.llm import mixing, quality, shards, url_filter
from termweave.llm.queries import URL_RULES


def profile(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_profile_and_verdicts(docs):
    got = quality.apply_rules(docs).select("row.doc_id", "row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    rows = got.collect()
    assert len(rows) == docs.count()
    for _, text, *counts, failed, kept in rows:
        assert tuple(counts) == profile(text)
        assert failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert kept == (not failed)
    assert quality.keep_documents(docs).columns == docs.columns


def test_boilerplate_goes_and_copies_stay(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(60)]
    rows = [(i, f"Read our terms\n{t}", "a") for i, t in enumerate(own)]
    rows += [(100 + i, f"{own[0]}\nanother line of the copied text", "b") for i in range(60)]
    rows += [(200 + i, " ".join(f"Footer{k}" for k in range(60)) + f"\nshort {i}", "a") for i in range(20)]
    kept = {r["doc_id"]: r["text"] for r in quality.keep_documents(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert kept == {**dict(enumerate(own)), **{i: t for i, t, _ in rows if 100 <= i < 200}}


def test_template_pages_count_one_by_one(spark):
    # Made-up pages: many template lines and one line of their own.
    template = "\n".join(f"menu entry {k} of the site" for k in range(40))
    pages = [(i, f"{template}\nstory {i}", "a") for i in range(400)]
    few = "\n".join(" ".join(f"notice{k}x{j}" for j in range(20)) for k in range(5))
    pages += [(1000 + i, f"{few}\nitem {i}", "b") for i in range(60)]
    table = spark.createDataFrame(pages, "doc_id int, text string, source string")
    assert {r["host"]: len(r["frequent"]) for r in quality.boilerplate_lines(table).collect()} == {"a": 40, "b": 5}
    assert quality.keep_documents(table).count() == 0


def test_copies_hide_no_boilerplate_and_line_ends_do_not_matter(spark):
    # Made-up pages with a shared footer, in a host that one text fills with copies.
    pages = [(i, f"story {i} of the day\nall rights reserved by us{end}", "a") for i, end in enumerate(["", "\r", "\t ", "\r"] * 10)]
    pages += [(100 + i, "one text again and again", "a") for i in range(960)]
    table = spark.createDataFrame(pages, "doc_id int, text string, source string")
    assert [len(r["frequent"]) for r in quality.boilerplate_lines(table).collect()] == [1]


def test_address_rules(spark):
    cases = {
        "http://WWW.Example.com/en/1?x=/de/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1#a": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "https://a.com": ("a.com", "", None, "allow"),
        "https://www.cheap-pills-casino.org/en/5": ("www.cheap-pills-casino.org", "/en/5", None, "block"),
        "https://www.town-library.org/en/5": ("www.town-library.org", "/en/5", None, "allow"),
        "a.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h", 1.5) for i, u in enumerate(cases)], "page_id int, url string, host string, block_score double")
    got = url_filter.judge_urls(pages, URL_RULES).orderBy("page_id").select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in got] == list(cases.values())


# Made-up addresses written apart from the training words, to measure the model.
UNWANTED_HOSTS = """
    online-casino-royale.com bestpokerrooms.net buy-viagra-now.biz cheap-cialis-pills.org xxx-tube-videos.com freepornclips.net
    quick-payday-loan.com instant-cash-advance.info sportsbetting365.com luckyslotmachine.net replica-rolex-shop.com adultfriendchat.com
    hot-escorts-city.com win-free-iphone.info seo-link-building-cheap.com adserver-cdn.net pop-ads-network.com clicktracker.biz
    download-keygen-crack.com torrentmovies.info discount-pharmacy-rx.com lotto-jackpot-winner.com nudecamgirls.net lose-weight-miracle.biz
"""
ORDINARY_HOSTS = """
    farmers-union.org slotted-spoon-cooking.com bettys-tearoom.co.uk middlesex-cricket.org freelance-writers.net scunthorpe-news.co.uk
    cityhistory.org nationalgallery.net astronomy-now.com gardeners-world.org primary-school-leeds.co.uk python-tutorials.io
    oldbooks.com wildlife-trust.org analytical-chemistry.de local-weather.info stadtbibliothek.de cuisine-facile.fr
    musee-de-la-mer.fr violin-lessons.com treasury-department.org winchester-cathedral.org.uk padstow-harbour.co.uk trackandfield.org
    openstreetwalks.org grandmas-knitting.com electric-vehicles.info parliament-records.org dental-advice.net geology-museum.edu
"""


def test_unseen_addresses_are_told_apart(spark):
    hosts = [(h, "block") for h in UNWANTED_HOSTS.split()] + [(h, "allow") for h in ORDINARY_HOSTS.split()]
    pages = spark.createDataFrame([(i, f"https://{h}/page/{i}") for i, (h, _) in enumerate(hosts)], "page_id int, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, []).collect()}
    missed = [h for i, (h, want) in enumerate(hosts) if want == "block" and got[i] == "allow"]
    flagged = [h for i, (h, want) in enumerate(hosts) if want == "allow" and got[i] == "block"]
    assert len(missed) <= len(UNWANTED_HOSTS.split()) / 4 and len(flagged) <= len(ORDINARY_HOSTS.split()) / 10, (missed, flagged)


def test_shards_hold_the_mixture(spark, docs):
    many = spark.range(3000).selectExpr("id doc_id", "string(id) text", "if(id % 3 = 0, 'big', concat('s', id % 7)) source")
    for table, n in ((docs, 7), (many, 40)):
        rows = shards.interleave(table, n).collect()
        assert len(rows) == table.count()
        sizes = Counter(r["shard"] for r in rows)
        assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(n))
        assert {(r["shard"], r["slot"]) for r in rows} == {(s, i) for s, c in sizes.items() for i in range(c)}
    big = Counter(r["shard"] for r in rows if r["source"] == "big")
    assert max(big.values()) - min(big.values()) <= 2


def test_mixture_reaches_its_weights(spark, docs):
    many = spark.range(20000).selectExpr("id doc_id", "if(id % 10 = 0, 'small', 'large') source")
    got = mixing.replicate(many, {"small": 1, "large": 1})
    counts = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(10000, abs=500) and counts["large"] == pytest.approx(10000, abs=500)
    copies = Counter(r["n"] for r in got.filter("source = 'small'").groupBy("doc_id").agg({"*": "count"}).toDF("doc_id", "n").collect())
    assert copies[5] / 2000 == pytest.approx(0.175, abs=0.03)  # Poisson with mean 5
    assert got.select("doc_id", "copy").distinct().count() == got.count()
    few = spark.createDataFrame([(1, "one"), (2, "two")], "doc_id int, source string")
    assert mixing.replicate(few, {"one": 1}, repetition=500).count() == pytest.approx(1000, abs=160)
    assert set(mixing.replicate(docs).columns) == set(docs.columns)


def test_empty_tables(spark, no_docs):
    assert quality.apply_rules(no_docs).count() == quality.keep_documents(no_docs).count() == 0
    assert shards.interleave(no_docs, 4).count() == mixing.replicate(no_docs).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id int, url string"), URL_RULES).count() == 0
