"""Conversation tries, centroid clusters and chunked encoding against brute-force versions and the library.

All texts and chats here are made up for the tests.
"""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from wayfare.llm import prefix_trie as trie
from wayfare.llm.centroid_clusters import CentroidWalk, cluster_vectors
from wayfare.llm.chunked_bpe import ChunkedTokenizer, encode_in_chunks, read_ranks
from wayfare.llm.queries import read_vocabulary

CONVERSATIONS = "conv_id bigint, turns array<struct<role:string,text:string>>, depth string"
VECTORS = "vec_id bigint, embedding array<double>, cluster string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- conversation tries


def expected_nodes(rows):
    members, held = defaultdict(list), {}
    for place, (conv, turns) in enumerate(rows):
        held[place] = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(held[place]) + 1):
            members[held[place][:depth]].append((conv, place))
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    out = []
    for node, own in members.items():
        ends = ",".join(str(c) for c, place in sorted(own) if held[place] == node)
        parent = min(members[node[:-1]])[0] if node else None
        out.append((min(own)[0], len(node), parent, len(own), children[node], leaves[node], saved[node], sha(ends)))
    return sorted(out, key=str)


def chats(seed):
    rng = random.Random(seed)
    turns = [("user", "é"), ("assistant", "b" * 9), ("user", "b" * 9), (None, None), ("user", "c")]
    rows = [(i, rng.choices(turns, weights=(9, 3, 1, 1, 1), k=rng.randrange(7))) for i in range(60)]
    rows += [(100 + i, rows[7][1]) for i in range(40)] + [*[(200 + i, turns * (12 + i % 2) + turns[i % 3 :]) for i in range(9)], (-5, None), (300, [])]
    return rows + rows[:2]


@pytest.mark.parametrize("turns_per_shard", [10, 60, 10**6])
def test_trie_equals_brute_force(spark, monkeypatch, turns_per_shard):
    monkeypatch.setattr(trie, "TURNS_PER_SHARD", turns_per_shard)
    monkeypatch.setattr(trie, "CONVERSATIONS_PER_BLOCK", 16)
    rows = chats(turns_per_shard)
    table = spark.createDataFrame([(*r, "other") for r in [*rows, (None, rows[0][1])]], CONVERSATIONS)
    assert sorted(map(tuple, trie.prefix_trie(table).collect()), key=str) == expected_nodes(rows)


def test_trie_without_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], CONVERSATIONS)).count() == 0


def test_padded_matrix_in_narrow_parts(monkeypatch):
    monkeypatch.setattr(trie, "COLUMNS", 2)
    rng = random.Random(3)
    rows = list({tuple(rng.choices((-4, 0, 9), k=2 * rng.randrange(8))) for _ in range(200)})
    length = np.array([len(r) // 2 for r in rows])
    order, shared = trie.sorted_with_shared(np.array([x for r in rows for x in r]), np.cumsum(length) - length, length)
    ranked = [rows[i] for i in order]
    assert ranked == sorted(rows)
    for a, b, found in zip(ranked, ranked[1:], shared[1:]):
        same = [a[k : k + 2] == b[k : k + 2] for k in range(0, min(len(a), len(b)), 2)]
        assert found == (same + [False]).index(False)


# ---------------------------------------------------------------- centroid clusters


def test_walk_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(2)
    for spread in (2, 50):
        centroids, vectors = rng.integers(-spread, spread, (9, 4)), rng.integers(-spread, spread, (500, 4))
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        number, distance = CentroidWalk(centroids).nearest(vectors)
        assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def expected_clusters(vectors, clusters, rounds):
    cells = {i: [math.floor(64 * x) for x in v] for i, v in vectors}
    centroids = [cells[i] for i in sorted(cells, key=lambda i: sha(f"1:{i}"))[:clusters]]

    def assign():
        found = {}
        for i, v in cells.items():
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found[i] = (distances.index(min(distances)), min(distances))
        return found

    for _ in range(rounds):
        near = assign()
        for k in range(len(centroids)):
            own = [cells[i] for i in cells if near[i][0] == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    near = assign()
    total = sum(d for _, d in near.values())
    return {i: (k, d, sum(e for n, e in near.values() if n == k), total, centroids[k]) for i, (k, d) in near.items()}


@pytest.mark.parametrize("count", [3, 80])
def test_clusters_equal_brute_force(spark, count):
    rng = random.Random(count)
    vectors = [(i, [rng.uniform(-2, 2) for _ in range(5)]) for i in range(count - 1)] + [(count, [-900.5, 0.0, 1e5, 3.25, -0.01])]
    odd = [None, [], [1.0] * 4, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("-inf")] * 5, [1e300] * 5]
    rows = [(*v, "other") for v in vectors] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = cluster_vectors(spark.createDataFrame(rows, VECTORS), clusters=6, rounds=2, dims=5).collect()
    assert len(found) == count and {r[0]: tuple(r[1:]) for r in found} == expected_clusters(vectors, 6, 2)


def test_clusters_without_vectors_and_with_equal_ones(spark):
    assert cluster_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    same = cluster_vectors(spark.createDataFrame([(1, [1.0, 2.0], "x")] * 5, VECTORS), clusters=3, dims=2).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in same] == [(0, 0, 0)] * 5


# ---------------------------------------------------------------- chunked encoding


@pytest.fixture(scope="module")
def library():
    ranks = read_ranks(read_vocabulary("byte_bpe_50k.tiktoken"))
    return ranks, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_chunks_are_stitched_as_the_library_splits(library):
    ranks, whole = library
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "é", "日", "12", "'s", "'ll", "'", ".", "<|endoftext|>", "\xa0", "́", "😀", "\U00011de0", "a" * 30, " " * 30]
    tokenizers = [ChunkedTokenizer(ranks, chunk, overlap) for chunk, overlap in ((40, 12), (7, 4), (1 << 18, 1 << 10))]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randint(0, 90)))
        assert all(t.encode(text) == whole.encode_ordinary(text) for t in tokenizers)


def test_encoded_texts_in_a_table(spark, library):
    texts = [None, "", "It's  12.5\n", "word " * 120_000, "x" * 600_000, "It's  12.5\n", " " * 2_000_000 + "é"]
    table = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens string")
    for row in encode_in_chunks(table, read_vocabulary("byte_bpe_50k.tiktoken")).collect():
        text = texts[row.doc_id] or ""
        # The library's pattern fails on white space of this length, which is a token each.
        ids = [220] * 1_999_999 + library[1].encode_ordinary(" é") if row.doc_id == 6 else library[1].encode_ordinary(text)
        assert (row.token_ids, row.n_tokens) == (ids, len(ids))
        assert (row.ids_sha256, row.decoded_sha256) == (sha(" ".join(map(str, ids))), sha(text))
