"""Ranked search, SimHash groups, near copies around a common text and centroid clusters against plain versions, on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from payguard.llm import centroid_clusters, ranked_search, simhash_groups

WORDS = [f"word{i}" for i in range(400)]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts():
    draw = random.Random(8)
    found = [" ".join(draw.choice(WORDS[:draw.randint(5, 400)]) for _ in range(draw.randint(1, 80))) for _ in range(60)]
    for text in found[:15]:
        found += [text, text.upper(), text + " more"]
    return [*found, None, "", " \n", "ÄÖ ß-ß 日本, word1", "word1\0word2", "a", "a b", "word3 " * 3000, "!?"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 2, text, 1, "x") for i, text in enumerate(texts())] + [(None, "word1 without an id", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, rank int, print string").repartition(4).persist()


def test_search_equals_a_scoring_of_all_documents(spark, docs):
    tokens = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
    counts = {i * 2: Counter(tokens(text)) for i, text in enumerate(texts())}
    n, total = sum(map(bool, counts.values())), sum(sum(c.values()) for c in counts.values())
    df = Counter(term for c in counts.values() for term in c)
    items = [(1, "word1 word2 word2 WORD3"), (2, "日本 ß unknown"), (3, None), (4, ""), (5, " ".join(WORDS)), (6, "nowhere"), (None, "word1"), (7, "word9"), (7, "word8")]
    want = []
    for item, text in [*items[:6], (7, "word8 word9")]:
        weight = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) for term in set(tokens(text))}
        scores = []
        for doc, c in counts.items():
            length = 10 + 90 * sum(c.values()) * n // total
            score = sum(w * (10**9 * c[term] // (1000 * c[term] + 8 * length)) for term, w in weight.items() if term in c)
            scores += [(-score, doc)] if score else []
        want += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    found = ranked_search.search(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == want and len(want) > 20


def plain_groups(ids, linked):
    group = {i: i for i in ids}
    for a, b in combinations(ids, 2):
        if linked(a, b) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_simhash_groups_equal_a_comparison_of_all_pairs(docs):
    prints = {}
    for i, text in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i * 2] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = plain_groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups.simhash_groups(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_links_within_large_groups_of_similar_prints(spark):
    draw = random.Random(3)
    centre = draw.getrandbits(63)
    prints = {centre}
    for _ in range(400):
        changed = centre
        for _ in range(draw.randint(1, 6)):
            changed ^= 1 << draw.randrange(20 if draw.random() < 0.8 else 63)
        prints.add(changed)
    pairs = [tuple(r) for r in simhash_groups.links(spark.createDataFrame([(p,) for p in prints], "print long")).distinct().collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
    linked = {frozenset(pair) for pair in pairs}
    want, got = (plain_groups(sorted(prints), test) for test in (lambda a, b: (a ^ b).bit_count() <= 3, lambda a, b: frozenset((a, b)) in linked))
    assert want == got


def plain_clusters(rows, count=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest())[:count]]
    for left in range(rounds, -1, -1):
        nearest = [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]
        for n in range(len(centroids) if left else 0):
            mine = [v for (_, v), (_, cluster) in zip(kept, nearest) if cluster == n]
            centroids[n] = [sum(column) // len(mine) for column in zip(*mine)] if mine else centroids[n]
    fits = lambda x: x if x < 1 << 63 else None
    inertia = Counter()
    for distance, n in nearest:
        inertia[n] += distance
    return [(i, n, fits(distance), fits(inertia[n]), fits(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for (i, _), (distance, n) in zip(kept, nearest)]


@pytest.mark.parametrize("rows", [0, 5, 300, "huge"])
def test_clusters_equal_a_search_of_all_centroids(spark, rows):
    draw = random.Random(2)
    vectors = [(i, [float(draw.randint(-40, 40)) / 64 * (1 + i % 3) for _ in range(64)]) for i in range(60 if rows == "huge" else rows)]
    vectors += vectors[:3]
    if rows == "huge":
        vectors += [(1001, [1e30] * 64), (1002, [-3e38] + [2.0] * 63)]
    odd = [(2001, None), (2002, []), (2003, [1.0] * 63), (2004, [None] + [1.0] * 63), (2005, [float("nan")] * 64), (2006, [float("inf")] * 64), (None, [1.0] * 64)]
    table = spark.createDataFrame([(*row, 3) for row in vectors + odd], "vec_id long, embedding array<float>, cluster int").repartition(3)
    found = centroid_clusters.clusters(table).collect()
    exact = [(r.vec_id, r.embedding) for r in table.collect()]
    assert sorted(map(tuple, found), key=str) == sorted(plain_clusters(exact), key=str)


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "word1")], "item_id long, text string")
    assert simhash_groups.simhash_groups(none).count() == 0
    assert ranked_search.search(none, items).count() == 0 and ranked_search.search(docs, items.limit(0)).count() == 0
