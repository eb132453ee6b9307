import numpy as np
import pytest
from pyspark.sql import functions as F

from hubcast.llm import near_vectors, nearest, urls
from hubcast.llm.components import connected_components

VECTORS = "vec_id bigint, embedding array<float>, label int"
ODD = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, [float("inf")] + [1.0] * 15, 1),
       (904, [None] + [1.0] * 15, 1), (905, [1.0] * 16, None)]


def clustered(seed, n=400):
    """Vectors around a few centres, in one crowded and several loose clusters."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(20, 16))
    return [(i, (centres[i % 20 if i % 3 else 0] + draw.normal(size=16) * 0.08).astype(np.float32).tolist(), i % 2)
            for i in range(n)]


def units(rows):
    x = np.array([r[1] for r in rows], float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@pytest.mark.parametrize("most", [20_000, 60])
def test_near_vectors_equal_brute_force(spark, most):
    rows = clustered(1)
    rows += [(500 + i, rows[7][1], rows[7][2]) for i in range(30)]
    x, label = units(rows), np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.98) & (label[:, None] == label[None, :])
    component = np.array([r[0] for r in rows])
    for _ in rows:
        component = np.where(near, component[None, :], 10_000).min(axis=1)
    found = near_vectors.near_duplicates(spark.createDataFrame(rows + ODD, VECTORS), most=most).toPandas()
    found = found.set_index("vec_id")
    for i, row in enumerate(rows):
        assert found.loc[row[0]].tolist() == [near[i].sum() - 1, component[i], component[i] == row[0]]
    for row in ODD:
        assert found.loc[row[0]].tolist() == [0, row[0], True]


def test_near_vectors_of_an_empty_table(spark):
    assert near_vectors.near_duplicates(spark.createDataFrame([], VECTORS)).count() == 0


def test_nearest_recall_and_scores(spark):
    rows = clustered(2, 3000)
    table = spark.createDataFrame(rows + ODD, VECTORS)
    found = nearest.nearest(table, table.where("vec_id % 50 = 0")).toPandas()
    x, hits = units(rows), 0
    for query, own in found.groupby("query_id"):
        scores = x @ x[query]
        scores[query] = -2
        best = np.lexsort((np.arange(len(x)), -scores))[:5]
        hits += len(set(best) & set(own["vec_id"]))
        assert own.sort_values("rank")["score"].tolist() == pytest.approx(sorted(scores[own["vec_id"]], reverse=True))
        assert sorted(own["rank"]) == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * 60


def test_nearest_with_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (2, [2.0, 0.0], 1)], VECTORS)
    found = nearest.nearest(table, table.where("vec_id = 0")).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found)] == [(1, 2, 1.0), (2, 3, 1.0)]
    assert nearest.nearest(table.limit(0), table).count() == 0


def test_equal_neighbours_are_ordered_by_id(spark):
    vector = np.random.default_rng(1000).normal(size=16).tolist()
    rows = [(i, vector if i % 2 else np.random.default_rng(i).normal(size=16).tolist(), 1) for i in range(101)]
    table = spark.createDataFrame(rows, VECTORS)
    found = nearest.nearest(table, table.where("vec_id = 51")).collect()
    assert [r.vec_id for r in sorted(found)] == [1, 3, 5, 7, 9]


def test_lone_vectors_still_get_all_their_neighbours(spark):
    """Scattered vectors lie in leaves of one or two, fewer than a query asks for."""
    rows = [(i, np.random.default_rng(i).normal(size=16).tolist(), 1) for i in range(40)]
    table = spark.createDataFrame(rows, VECTORS)
    found = nearest.nearest(table, table).toPandas()
    assert (found.groupby("query_id").size() == 5).all() and found["query_id"].nunique() == 40


def test_url_rules_and_parts(spark):
    cases = {
        "http://A.Example.ORG/es/x?y#z": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://shop.com/de/?a=://b": ("shop.com", "/de/", "com/de/", "block"),
        "http://org": ("org", "", None, None),
        "no host/es/": ("", "", None, None),
        "": ("", "", None, None),
    }
    pages = spark.createDataFrame([*enumerate(cases), (99, None)], "page_id bigint, url string")
    rows = {r.page_id: r for r in urls.judge(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict if verdict else rows[i].verdict in ("allow", "block")
    assert (rows[99].host, rows[99].rule) == ("", None)


def test_boosted_trees_learn_from_labelled_urls(spark):
    """Blocked addresses have many digits and parameters; the trees see only unlabelled ones of each kind."""
    bad = [f"http://s{i}.bad/{i * 7919 % 10**9}/{i}?a=1&b=2&c={i}" for i in range(300)]
    good = [f"http://s.good/news/about-{'word' * (i % 5 + 1)}" for i in range(300)]
    new = ["http://q.new/918273645/77?a=1&b=2&c=9", "http://q.new/news/about-wordword"]
    rules = (urls.Rule("block", "bad", "/"), urls.Rule("allow", "good", "/"))
    pages = spark.createDataFrame(list(enumerate(bad + good + new)), "page_id bigint, url string")
    rows = {r.page_id: r.verdict for r in urls.judge(pages, rules).where("rule is null").collect()}
    assert rows == {600: "block", 601: "allow"}


def test_a_repeated_url_does_not_fill_the_sample(spark, monkeypatch):
    monkeypatch.setattr(urls, "SAMPLE", 400)
    bad = [f"http://s{i}.bad/{i * 7919 % 10**9}/{i}?a=1&b=2&c={i}" for i in range(300)]
    good = [f"http://s.good/news/about-{'word' * (i % 5 + 1)}-{i}" for i in range(300)]
    known = spark.createDataFrame([(u,) for u in bad + good], "url string")
    hot = known.orderBy(F.xxhash64("url")).first().url
    pages = spark.createDataFrame(list(enumerate(bad + good + [hot] * 500 + ["http://q.new/918273645/77?a=1&b=2&c=9"])),
                                  "page_id bigint, url string")
    rules = (urls.Rule("block", "bad", "/"), urls.Rule("allow", "good", "/"))
    assert [r.verdict for r in urls.judge(pages, rules).where("rule is null").collect()] == ["block"]


def test_suffixes_are_counted_over_all_labelled_urls(spark, monkeypatch):
    monkeypatch.setattr(urls, "SAMPLE", 40)
    rows = [(f"http://a.s{i % 50}/{i}", f"a.s{i % 50}", f"/{i}", "block" if i % 3 else "allow") for i in range(1000)]
    _, suffixes, _ = urls.fit(spark.createDataFrame(rows, "url string, host string, path string, ruled string"))
    assert suffixes.count() == 50
    assert suffixes.selectExpr("sum(expm1(suffix_seen))").first()[0] > 400


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(5, 5), (None, 3), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    expected = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 180)} | {200: 200, 201: 200}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
