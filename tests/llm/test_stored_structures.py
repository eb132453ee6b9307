"""Token index, clusters and manifest against plain versions of what they state."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hubcast.llm import merkle, token_index, zone_clusters
from hubcast.llm.packing import default_tokenizer

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids int, start int, path string"


def rows_of(texts, source=lambda i: "a"):
    """Documents with three more columns, named like some that the operators return."""
    return [(i, t, "en", source(i), len(t or ""), 1, 2, "x") for i, t in texts]


# --- token index ---

@pytest.mark.parametrize("ids", [[], [0], [1] * 700, [0, 5, 0, 65535, 1]])
def test_matrix_of_few_ids(ids):
    check_matrix(np.array(ids, np.uint16))


def test_matrix_of_many_ids():
    check_matrix((np.random.default_rng(1).zipf(1.3, 5000) % 3000).astype(np.uint16))


def check_matrix(ids):
    matrix = token_index.WaveletMatrix.build(ids)
    assert matrix.decode().tolist() == ids.tolist()
    assert matrix.access(np.arange(len(ids))).tolist() == ids.tolist()
    for token in {*ids[:50].tolist(), 2, 70_000}:
        low, high = matrix.span(token)
        places = np.flatnonzero(ids == token).tolist()
        assert high - low == len(places)
        assert [p for part in matrix.occurrences(token) for p in part.tolist()] == places


@pytest.mark.parametrize("shard", [token_index.SHARD, 40])
def test_index_round_trip(spark, tmp_path, shard):
    texts = [(7, "two words"), (3, None), (5, ""), (4, "long text " * 500), (None, "no id"), (9, "é\n \t漢字"),
             (9, "é\n \t漢字"), *((i, f"word {i} of many, {i}") for i in range(20, 60))]
    plain = Tokenizer.from_file(default_tokenizer())
    index = token_index.write_index(spark.createDataFrame(rows_of(texts), DOCS), default_tokenizer(),
                                    str(tmp_path / "index"), shard)
    start, expected, places = 0, [], defaultdict(list)
    for doc_id, text in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
        for offset, token in enumerate(ids):
            places[token].append((doc_id, offset))
    found = token_index.read_documents(index).collect()
    assert sorted(((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in found), key=lambda r: r[1]) == expected
    common = [token for token, _ in Counter({t: len(p) for t, p in places.items()}).most_common(3)]
    counts = {r.token: r.occurs for r in token_index.count_tokens(index, [*common, 65_000]).collect()}
    assert counts == {**{t: len(places[t]) for t in common}, 65_000: 0}
    assert Counter(map(tuple, token_index.find_token(index, common[1]).collect())) == Counter(places[common[1]])
    files = len(list((tmp_path / "index").glob("*.parquet")))
    assert files >= index.count() > (10 if shard == 40 else 0)


def test_index_of_no_documents(spark, tmp_path):
    index = token_index.write_index(spark.createDataFrame([], DOCS), default_tokenizer(), str(tmp_path / "index"))
    assert token_index.read_documents(index).count() == token_index.find_token(index, 1).count() == 0


def test_indexed_documents(spark, tmp_path):
    spark.createDataFrame(rows_of([(2, "b c"), (1, None)]), DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    rows = token_index.indexed_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert tuple(rows[0]) == (1, 0, 1, zlib.crc32(np.array([1], "<u4").tobytes())) and rows[1].start == 1


# --- clusters ---

VECTORS = "vec_id bigint, embedding array<double>, cluster string, cells int"


def plain_clusters(rows, k, rounds):
    cells = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    order = sorted(cells, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [cells[i] for i in order[:k]]

    def assigned():
        return {i: min((int(((c - m) ** 2).sum()), n) for n, m in enumerate(centroids)) for i, c in cells.items()}

    for _ in range(rounds):
        near = assigned()
        for n in range(len(centroids)):
            own = [cells[i] for i in cells if near[i][1] == n]
            if own:
                centroids[n] = sum(own) // len(own)
    return {i: (n, d) for i, (d, n) in assigned().items()}, [list(map(int, c)) for c in centroids]


@pytest.mark.parametrize("n,spread", [(600, 0.01), (300, 1.0), (5, 1.0)])
def test_clusters_equal_plain_k_means(spark, n, spread):
    draw = np.random.default_rng(n)
    centres = draw.normal(size=(7, 8))
    rows = [(i, (centres[0 if i % 3 == 0 else i % 7] + spread * draw.normal(size=8)).tolist()) for i in range(n)]
    rows += [(10_000 + i, rows[0][1]) for i in range(n // 3)] + [(20_000, [0.0] * 8)]
    odd = [(1, None), (2, []), (3, [1.0] * 7), (4, [None] + [1.0] * 7), (5, [float("nan")] * 8), (6, [float("-inf")] * 8)]
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows + [(30_000 + i, v) for i, v in odd]], VECTORS)
    found = zone_clusters.cluster(table.repartition(3), k=6, rounds=3, length=8)
    members, centroids = plain_clusters(rows, 6, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.members.collect()} == members
    assert found.centroids.tolist() == centroids


def test_bounds_leave_one_centroid_to_tight_blocks():
    centroids = np.array([[0, 0], [100, 100], [0, 100]])
    assert zone_clusters.candidates(np.array([1, 1]), np.array([5, 4]), centroids).tolist() == [0]
    assert zone_clusters.candidates(np.array([0, 50]), np.array([0, 50]), centroids).tolist() == [0, 2]


def test_clusters_of_odd_tables(spark, tmp_path):
    huge = [(1, [1e300] * 64, "", 0), (1, [1e300] * 64, "", 0), (None, [-1e300] * 64, "", 0), (2, [0.5] * 64, "", 0)]
    for name, rows in (("none", []), ("huge", huge)):
        spark.createDataFrame(rows, VECTORS).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        found = zone_clusters.clustered_embeddings(spark, str(tmp_path / name)).collect()
        assert len(found) == len(rows) and all(r.distance == r.inertia == 0 for r in found)


# --- manifest ---

def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes, place):
    """Top of the tree over ``nodes`` and the siblings met on the way from ``place``."""
    way = []
    while len(nodes) > 1:
        first = place // 3 * 3
        way.append((nodes[first:place], nodes[place + 1:first + 3]))
        nodes, place = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], place // 3
    return nodes[0], way


def plain_manifest(rows):
    trees, out = defaultdict(list), {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees[row[3]].append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {name: [plain_leaf(r, r[1]) for r in trees[name]] for name in names}
    tops = [climb(leaves[name], 0)[0] for name in names]
    for at, name in enumerate(names):
        for place, row in enumerate(trees[name]):
            subroot, way = climb(leaves[name], place)
            root, on = climb(tops, at)
            even = zlib.crc32(str(row[0]).encode()) % 2 == 0
            node = plain_leaf(row, row[1].replace("\n", "") if even and row[1] is not None else row[1])
            for before, after in way + on:
                node = h(*before, node, *after)
            siblings = [s for before, after in way + on for s in before + after]
            out[row[0]] = (leaves[name][place], subroot, root, h(*siblings), node, node == root)
    return out


@pytest.mark.parametrize("levels", [merkle.LEVELS, 2, 1])
def test_manifest_equals_plain_tree(spark, tmp_path, monkeypatch, levels):
    """One source holds most rows; others hold one, a full run of three, or ten."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    names = {**{i: "é" for i in range(3)}, 3: "z", **{i: None for i in range(4, 14)}, 14: "", 15: "Z"}
    texts = [(i, None if i % 11 == 5 else "" if i % 11 == 6 else f"line {i}\nnext\n漢" if i % 2 else f"line {i}")
             for i in range(120)]
    rows = rows_of(texts, lambda i: names.get(i, "hot"))
    spark.createDataFrame(rows, DOCS).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    found = merkle.document_manifest(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain_manifest(rows) and len(found) == 120
    assert 20 < sum(not r.verified for r in found) < 100


def test_a_version_shares_all_but_the_way_up():
    leaves = [h(str(i)) for i in range(20)]
    nodes = merkle.subtree(leaves, None)
    own = merkle.copied(h("new"), merkle.steps(nodes, 13))
    changed = merkle.subtree([*leaves[:13], h("new"), *leaves[14:]], None)
    assert [set(new) - set(old) for old, new in zip(nodes, changed)] == [{digest} for digest in own]


def test_manifest_of_odd_tables(spark):
    shape = "tree string, doc_id bigint, leaf string, changed string, way int, root int"
    assert merkle.manifest(spark.createDataFrame([], shape)).count() == 0
    lone = merkle.manifest(spark.createDataFrame([(None, None, h("a"), None, 1, 1)], shape)).first()
    assert (lone.leaf, lone.subroot, lone.root, lone.way, lone.version) == (h("a"), h("a"), h("a"), [], [h("a")])
    same = merkle.manifest(spark.createDataFrame([("a", 1, h("a"), None, 1, 1)] * 4, shape)).collect()
    assert len(same) == 4 and all(r.version[-1] == r.root for r in same)
