"""Related documents, against a plain comparison of all pairs."""

import math
import os
from collections import defaultdict

import pytest

from termweave.operators.related import PARTITIONS, best_documents, related_documents
from termweave.plans import index

MATRIX = "doc_id string, term string, tfidf double"


def by_hand(matrix, k):
    vectors = defaultdict(dict)
    for doc_id, term, score in matrix:
        if score > 0:
            vectors[doc_id][term] = score
    norms = {d: math.sqrt(sum(x * x for x in v.values())) for d, v in vectors.items()}
    out = {}
    for a, one in vectors.items():
        found = []
        for b, other in vectors.items():
            similarity = sum(x * other[t] for t, x in one.items() if t in other) / norms[a] / norms[b]
            if a != b and similarity > 0:
                found.append((-round(similarity, 6), b, similarity))
        for rank, (_, b, similarity) in enumerate(sorted(found)[:k], 1):
            out[a, rank] = (b, pytest.approx(similarity))
    return out


def result(df):
    rows = df.collect()
    found = {(r["doc_id"], r["rank"]): (r["related_id"], r["similarity"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("block_documents", [3, 1000])
def test_all_pairs_ties_and_zero_scores(spark, block_documents):
    matrix = [(f"d{i}", f"t{(i * j) % 7}", float(1 + (i + j) % 3)) for i in range(25) for j in range(1, 4)]
    matrix = list({(d, t): (d, t, s) for d, t, s in matrix}.values())
    matrix += [("same-a", "own", 2.0), ("same-b", "own", 5.0), ("alone", "single", 1.0), ("zero", "t1", 0.0), ("é", "t1", 1.0)]
    got = result(related_documents(spark.createDataFrame(matrix, MATRIX), 4, block_documents))
    assert got == by_hand(matrix, 4)
    assert got["same-a", 1] == ("same-b", pytest.approx(1.0)) and ("alone", 1) not in got and ("zero", 1) not in got


def test_empty_matrix(spark):
    assert related_documents(spark.createDataFrame([], MATRIX)).count() == 0


def test_stored_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    matrix = [tuple(r) for r in index.tfidf_matrix(spark, folder).collect()]
    got, want = result(index.related_documents(spark, folder)), by_hand(matrix, 10)
    assert got.keys() == want.keys() and all(got[key][1] == want[key][1] for key in want)


def test_written_rows_do_not_grow_with_the_number_of_blocks(spark):
    matrix = spark.createDataFrame([(f"d{i:03d}", f"t{i % 5}", 1.0 + i % 3) for i in range(90)], MATRIX)
    found = related_documents(matrix, 1, 1)
    written = spark.read.parquet(*found.inputFiles())
    assert written.filter("similarity > 0").count() <= 90 * PARTITIONS
    assert result(found) == result(related_documents(matrix, 1))


def test_matches_of_queries_do_not_grow_with_the_number_of_blocks(spark):
    matrix = spark.createDataFrame([(f"d{i:03d}", f"t{i % 5}", 1.0 + i % 3) for i in range(60)], MATRIX)
    queries = spark.createDataFrame([(i, [f"t{i % 5}"]) for i in range(20)], "query_id bigint, terms array<string>")
    found = best_documents(queries, matrix, 1, 1, 1)
    assert spark.read.parquet(*found.inputFiles()).filter("similarity > 0").count() <= 20 * PARTITIONS
    assert sorted(found.collect()) == sorted(best_documents(queries, matrix, 1).collect())
