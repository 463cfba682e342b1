"""Filters that learn from labels, on small corpora made up here."""

import random

from marquee.llm import toxicity, url_filter

def test_deep_branches_are_told_apart(spark):
    paths = [f"a/b/c/d/ads/{i}" for i in range(60)] + ["a/b/c/d/text/of/news"]
    pages = spark.createDataFrame([(i, f"http://x.org/{p}") for i, p in enumerate(paths)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge(pages, [("block", "x.org", "a/b/c/d/ads/")]).collect()}
    assert got == dict.fromkeys(range(60), "block") | {60: "allow"}


def test_an_unlabelled_url_on_a_blocked_template_is_rejected(spark):
    pages = [(i, f"http://x.org/de/{i}") for i in range(60)] + [(100 + i, f"http://x.org/en/{i}") for i in range(9)]
    pages += [(200 + i, f"http://y.org/en/{i}") for i in range(9)] + [(300, "http://x.org/info/about/us"), (301, None)]
    rows = spark.createDataFrame(pages, "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge(rows, [("block", "x.org", "de/")]).collect()}
    assert len(got) == len(pages)
    assert {got[i] for i in range(60)} == {("x.org/de/", "block")}
    # Both branches go on with a number; the longer path and the host without labels are not judged by them.
    assert {got[100 + i] for i in range(9)} == {(None, "block")}
    assert {got[i] for i in (*range(200, 209), 300, 301)} == {(None, "allow")}


def test_a_small_language_gets_voters(spark):
    rng = random.Random(5)
    plain = {"one": [f"w{chr(97 + i)}ord" for i in range(26)], "two": [f"m{chr(97 + i)}ot" for i in range(26)]}
    bad = {"one": "nastyish", "two": "vilainou"}
    docs, labels = [], []
    for i in range(1500):
        lang = "two" if i % 25 == 0 else "one"
        toxic = int(i % 4 == 0)
        words = rng.choices(plain[lang], k=30) + [bad[lang]] * toxic
        docs.append((i, " ".join(words)))
        labels.append((i, toxic))
    # Toxic texts of the second language are 1 in 25 of all toxic ones.
    known = spark.createDataFrame([x for x in labels if x[0] % 10 != 4], "doc_id long, toxic int")
    weights = toxicity.train(spark.createDataFrame(docs, "doc_id long, text string"), known)
    tests = [(1, "moot vilainou maot"), (2, "moot maot"), (3, "word nastyish"), (4, "word"), (5, None), (6, "")]
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score(spark.createDataFrame(tests, "doc_id long, text string"), weights).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False}
