"""Vector search, vector links and page archives against brute force, with odd rows."""

import base64
import collections
import hashlib
import os
import random

import numpy as np

from ledgerline.llm import archives, lattice, nearest
from table_checks import data_dir


def test_largest_products_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.integers(-9, 9, 6) * (1 + i % 5)).astype(float).tolist()) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(20)] + [(500, [0.0] * 6), (501, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
             for r in nearest.largest_products(vectors, vectors.where("vec_id % 20 = 0"), 4).collect()}
    expected = {}
    for query, v in rows:
        if query % 20 == 0:
            scores = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != query and len(w) == len(v))[:4]
            expected |= {(query, k + 1): (i, -s) for k, (s, i) in enumerate(scores)}
    assert found == expected


def test_linked_vectors_have_exact_counts_and_high_recall(spark, monkeypatch):
    monkeypatch.setattr(lattice, "CELL_VECTORS", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 32))
    units = np.concatenate([centres, centres[:20] + rng.normal(size=(20, 32)) * 0.08,
                            np.repeat(centres[:1], 150, 0) + rng.normal(size=(150, 32)) * 0.03])
    rows = [(i, i % 2 if i < 80 else 0, u.tolist()) for i, u in enumerate(units)]
    odd = [(900, 0, None), (901, 0, [0.0] * 32), (902, None, rows[0][2]), (903, 0, [float("nan")] * 32)]
    found = {r["vec_id"]: r for r in lattice.near_equal_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, label int, v array<double>")).collect()}
    unit = units / np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([r[1] for r in rows])
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    counts = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (counts <= links.sum(axis=1)).all() and counts.sum() >= 0.9 * links.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, *_ in odd)


def test_runs_merge_in_order():
    rng = random.Random(1)
    for count in (0, 1, 2, 3, 7):
        runs = [sorted(((str(rng.randrange(9)), "", None, rng.choice([None, 1, 2, 3])) for _ in range(rng.randrange(6))),
                       key=archives._order) for _ in range(count)]
        merged = [archives._order(row) for row in archives.merge_runs(runs)]
        assert merged == sorted(archives._order(row) for run in runs for row in run)


def test_archived_pages_come_back_with_one_response_per_payload(spark):
    folder = data_dir("odd")
    payloads = collections.defaultdict(list)
    for row in spark.read.parquet(os.path.join(folder, "pages.parquet")).collect():
        payloads[row["html"] or ""].append(row["page_id"])
    expected = collections.Counter()
    for html, ids in payloads.items():
        kept = max((i for i in ids if i is not None), default=None)
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        expected.update((i, len(html.encode()), digest, *(("response", None) if i == kept else ("revisit", kept))) for i in ids)
    found = archives.archived_pages(spark, folder).collect()
    assert collections.Counter(tuple(row)[:5] for row in found) == expected
    keys = [(row["url_key"], row["captured_at"]) for row in found]
    assert keys == sorted(keys)
