"""Near-duplicates, vector search, url filter, fixity and quality scores."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from assayer.llm import components, fixity, near_duplicates, quality_model, url_filter, vector_search


def invented(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


def brute_components(texts: dict[int, str | None], size: int) -> dict[int, int]:
    sets = {i: near_duplicates.shingle_set(t, size) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    order = sorted(texts)
    for n, i in enumerate(order):
        for j in order[:n]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in texts}


@pytest.mark.parametrize("size", [2, 5])
def test_components_match_all_pairs(spark, odd_texts, size):
    draw = random.Random(size)
    texts = dict(enumerate(odd_texts))
    for _ in range(4):  # chains of small changes, star-like groups and exact copies
        words = base = invented(draw, 120)
        for step in range(25):
            words = list(words if step % 2 else base)
            for _ in range(draw.randint(0, 6)):
                words[draw.randrange(len(words))] = invented(draw, 1)[0]
            texts[len(texts)] = " ".join(words)
        texts[len(texts)] = " ".join(base).upper()
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, post int")
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, size).collect()}
    expected = brute_components(texts, size)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert all(r["n_shingles"] == len(near_duplicates.shingle_set(texts[i], size)) and r["kept"] == (expected[i] == i) for i, r in found.items())


def test_near_duplicates_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, None), (3, "")], "doc_id long, text string")
    found = sorted((str(r["doc_id"]), r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs, 2).collect())
    assert found == [("1", 1, True), ("1", 1, True), ("2", 2, True), ("3", 3, True), ("None", None, True)]
    assert near_duplicates.near_duplicates(docs.limit(0), 2).count() == 0


def test_connected_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 200), (200, 100), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), 100: 100, 200: 100}


@pytest.mark.parametrize("k", [1, 5])
def test_search_equals_all_scores(spark, k):
    draw = random.Random(k)
    vectors = [(i, [draw.gauss(0, 1) for _ in range(7)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(40)]  # many equal ones
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 7), (903, [float("inf")] * 7), (None, [1.0] * 7), vectors[3]]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("slice", F.lit("x"))
    found = vector_search.nearest_vectors(table, table.where("vec_id % 10 = 0"), k).collect()
    whole = {i: [int(x * 256 // 1) for x in v] for i, v in vectors}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_search_of_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [-1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.nearest_vectors(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, -65536)]
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0
    assert vector_search.nearest_vectors(table, table.limit(0)).count() == 0


def test_urls(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"), url_filter.Rule("allow", "www.example.com", "/en/")]
    cases = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://x.org/cheap-pills#z": ("x.org", "/cheap-pills", None, "block"),
        "http://x.org/cheap-cheap": ("x.org", "/cheap-cheap", None, "allow"),
        "http://x.org/spam": ("x.org", "/spam", None, "block"),
        "http://spammer.org/": ("spammer.org", "/", None, "allow"),
        "nothing": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(cases.values())


def test_vocabulary_knows_forms_and_host_names():
    vocabulary = url_filter.Vocabulary(url_filter.STRICT, url_filter.SOFT, url_filter.NAMING)
    blocked = [
        "http://adult-films.org/", "http://free-bets.org/1", "http://ads.paper.org/x", "http://ad.paper.org/x", "http://a.org/best-casinos", "http://a.org/freeporn",
        "http://onlinecasino24.org", "http://a.org/betting-bonuses", "http://a.org/cheaper-loans", "http://a.org/escorts",
    ]
    allowed = [
        "http://a.org/adult-education", "http://a.org/bet-bets-betting", "http://govern.ad/", "http://alphabet.org/", "http://pornic.org/", "http://essex.org/free",
        "http://specialist.org/winter", "http://a.org/?u=http://adult.org/", "a.org/poker", "",
    ]
    assert [u for u in blocked if vocabulary.weight(u) < url_filter.ENOUGH] == []
    assert [u for u in allowed if vocabulary.weight(u) >= url_filter.ENOUGH] == []


def test_audit_finds_exactly_the_damage(spark):
    rows = [(i, f"http://h/{i}", f"<p>{i}</p>" * (1 + i % 7)) for i in range(400)] + [(None, "u", "x"), (7, "again", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    intact = fixity.archive_pages(pages, 100, range_bytes=2000)
    assert fixity.audit_replicas(intact, fixity.archive_pages(pages.repartition(5), 100, range_bytes=2000)).count() == 0
    hurt = pages.where("page_id <> 199 OR page_id IS NULL").withColumn("html", F.when(F.col("page_id").isin(3, 250), F.reverse("html")).otherwise(F.col("html")))
    found = fixity.audit_replicas(intact, fixity.archive_pages(hurt, 100, range_bytes=2000)).orderBy("file", "offset").collect()
    assert [(r["file"], r["damage"]) for r in found] == [(0, "changed"), (1, "missing"), (2, "changed")]
    assert fixity.audit_replicas(intact, intact.limit(0)).where("damage = 'missing'").count() == 401
    assert fixity.audit_replicas(intact.limit(0), intact.limit(0)).count() == 0


def test_audit_equals_a_comparison_of_all_records(spark):
    draw = random.Random(9)
    left = {(file, at * 100): f"record {file} {at}" for file in range(12) for at in range(40)}
    right = {place: draw.choice([r, r, r, r, r[::-1], r + "!"]) for place, r in left.items() if place[0] % 3 or draw.random() < 0.9}
    right |= {(file, 4000): "one more" for file in (1, 2, 30)}

    def hashes(replica):
        rows = [(file, offset, record, "x") for (file, offset), record in replica.items()]
        return fixity.record_hashes(spark.createDataFrame(rows, "file long, offset long, record string, hash string"), range_bytes=700)

    expected = {(*place, "missing" if place not in right else "extra" if place not in left else "changed") for place in left | right if left.get(place) != right.get(place)}
    assert {tuple(r)[:3] for r in fixity.audit_replicas(hashes(left), hashes(right)).collect()} == expected


def test_archived_records_are_valid_warc(spark):
    pages = spark.createDataFrame([("http://h/é", "<p>é</p>"), (None, None)], "url string, html string")
    for record in [r[0] for r in pages.select(fixity.warc_record(F.col("url"), F.col("html"))).collect()]:
        head, _, rest = record.encode().partition(b"\r\n\r\n")
        first, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert first == "WARC/1.1" and {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(fields)
        assert len(rest) == int(fields["Content-Length"]) + 4 and rest.endswith(b"\r\n\r\n")


def test_equal_replicas_have_one_equal_root(spark):
    pages = spark.range(300).selectExpr("id AS page_id", "'u' AS url", "string(id) AS html")

    def root(side):
        return [r["hash"] for r in fixity.merkle_tree(fixity.archive_pages(side, 10))[0].collect()]

    intact = root(pages)
    assert len(intact) == 1 and root(pages.repartition(3)) == intact != root(pages.where("page_id <> 7"))


def test_scores_tell_held_out_texts_apart(spark):
    draw = random.Random(5)
    good, bad = invented(draw, 80), [w + draw.choice(["$$$", "***"]) for w in invented(draw, 80)]
    texts = [(i, " ".join(draw.choices(good if i % 3 else bad, k=draw.randint(30, 200))), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame([*texts, (900, None, 1), (901, "x", None), (902, "", 0)], "doc_id long, text string, quality int")
    model = quality_model.fit_quality_model(table, table.where("doc_id % 4 > 0"))
    found = {r["doc_id"]: r["score"] for r in quality_model.score_quality(table.where("doc_id % 4 = 0"), model).collect()}
    right = [(found[i] >= 0.5) == bool(q) for i, _, q in texts if i % 4 == 0]
    assert sum(right) >= 0.95 * len(right) and 0 <= found[900] <= 1
    assert quality_model.fit_quality_model(table, table.where("quality = 1")).score("x") > 0.5
    assert quality_model.fit_quality_model(table, table.limit(0)).score("x") == 0.5
