"""Quality rules, URL verdicts and source mixing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import mixing, quality_rules, queries, url_filter


def test_counts(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h\na b c d e f g h\n é# \n é#\n\n", "s")],
                                 "doc_id long, text string, source string")
    r = quality_rules.judge(docs).first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (18, 20, 2, 1, 16)
    assert r.base_failed and not r.kept


def test_template_lines_go_and_copies_stay(spark, prose):
    menu = "Home About Contact"
    rows = [(i, f"{menu}\n" + "\n".join(prose(12, 100 * i + k) for k in range(i % 7 + 2)), "site") for i in range(40)]
    rows += [(100 + i, f"{prose(40, 7)}\n{prose(40, 8)}", "site") for i in range(60)]  # copies of one page
    rows += [(200 + i, f"{menu} \n" * 12 + "\n" * i + prose(3, i), "site") for i in range(5)]  # little but the menu
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    verdict = {r.doc_id: r for r in quality_rules.judge(docs, max_documents=6, max_repeat_percent=100).collect()}
    assert all(verdict[i].kept and list(verdict[i].template_lines) == [0] for i in range(40))
    assert all(verdict[100 + i].kept for i in range(60))
    assert not any(verdict[200 + i].kept for i in range(5))
    cleaned = quality_rules.clean(docs, max_documents=6)
    assert cleaned.columns == docs.columns
    assert cleaned.where(F.contains("text", F.lit(menu))).count() == 0
    assert cleaned.where("doc_id = 3").first().text == rows[3][1].removeprefix(menu + "\n")


def test_template_lines_are_counted_by_document(spark, prose):
    def page(i: int, *lines: str) -> str:
        return "\n".join([*lines, *(prose(12, 1000 * i + k) for k in range(4))])

    def edited(i: int) -> str:
        words = prose(300, 5).split()
        words[i * 7] = f"edit{i}"
        return "\n" * (i % 9) + "\n".join(" ".join(words[k:k + 10]) for k in range(0, 300, 10))

    rows = [(i, page(i, "Home About Contact"), "fixed layout") for i in range(30)]
    rows += [(100 + i, page(100 + i, *["so it goes"] * 30 * (i == 0)), "refrain") for i in range(30)]
    rows += [(200 + i, page(200 + i, *["It rained."] * (i < 8)), "large") for i in range(200)]
    rows += [(500 + i, edited(i), "near copies") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = quality_rules.judge(docs, max_documents=6, max_repeat_percent=100).where("size(template_lines) > 0").collect()
    assert {r.doc_id: r.template_lines for r in got} == {i: [0] for i in range(30)}


def test_rules_take_odd_rows(odd, nothing):
    assert quality_rules.judge(odd).count() == odd.count()
    assert quality_rules.judge(nothing).count() == 0
    assert quality_rules.clean(odd).columns == odd.columns


def test_listed_and_mined_url_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    urls = [("http://WWW.Example.com/en/1?x=/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
            ("http://a.example.com/en/#x", "a.example.com", "/en/", "example.com/en/", "block"),
            ("http://notexample.com/en/2", "notexample.com", "/en/2", "com/", "allow"),
            ("x://com", "com", "", None, "allow"), (None, "", "", None, "allow"), ("plain", "", "", None, "allow"),
            ("https://b.net/es/casino/9", "b.net", "/es/casino/9", "net/es/", "block"),
            ("https://c.org/casino/10", "c.org", "/casino/10", None, "block"),
            ("https://c.org/news/10", "c.org", "/news/10", None, "allow")]
    pages = spark.createDataFrame([(i, u[0], 1) for i, u in enumerate(urls)], "page_id long, url string, host int")
    labelled = pages.where("url is not null").select("url", F.contains("url", F.lit("casino")).alias("unwanted"))
    got = url_filter.judge(pages, rules, labelled, min_support=0.1, min_confidence=0.9).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [u[1:] for u in urls]
    assert url_filter.judge(pages.limit(0), rules, labelled.limit(0)).count() == 0


def test_listed_rules_do_not_spread_to_clean_pages(spark, scratch):
    # Made-up pages: those below /es are on the block list, and only the casino's documents are poor.
    hosts = {"shop.net/es": 1, "shop.net/de": 1, "casino.org/de": 0, "news.org/de": 1}
    rows = [(i, f"https://{host}/{i}.html?page=7", good) for i, (host, good) in enumerate([*hosts.items()] * 20)]
    spark.createDataFrame(rows, "page_id long, url string, good int").write.parquet(f"{scratch}/pages.parquet")
    spark.createDataFrame([(i, good, 0) for i, _, good in rows if i % 3], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    verdicts = {r.page_id: r.verdict for r in queries.page_verdicts(spark, str(scratch)).collect()}
    assert verdicts == {i: "block" if "/es/" in url or "casino" in url else "allow" for i, url, _ in rows}


def _water_fill(sizes, weights, percent, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, sum(sizes.values()) * percent / 100
    while True:
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_mix_meets_its_targets(spark, prose):
    rows = [(i, prose(1 + i * 7 % 90, i), [None, "a", "b", "B", "é", "c"][i * i % 6]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    want = _water_fill(sizes, (5, 2, 1), 150, 2)
    got = mixing.mix(docs, buckets=8).collect()
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert own[0].source_size == size and own[0].target == pytest.approx(want[source])
        assert abs(sum(r.taken for r in own) - want[source]) <= 1
    assert all(r.epochs * r.size <= r.taken <= 2 * r.size for r in got)
    assert sorted(got) == sorted(mixing.mix(docs.repartition(7), buckets=8).collect())


def test_better_documents_come_first(spark, prose):
    docs = spark.createDataFrame([(i, prose(20, i), "s", 0.01 if i % 2 else 1.0) for i in range(400)],
                                 "doc_id long, text string, source string, good double")
    taken = mixing.mix(docs, percent=50, quality=F.col("good")).groupBy(F.col("doc_id") % 2).sum("taken").collect()
    by = dict(map(tuple, taken))
    assert by[0] > 20 * by[1]


def test_mix_takes_odd_rows(odd, nothing):
    assert mixing.mix(odd).count() == odd.count()
    assert mixing.mix(nothing).count() == 0
    assert mixing.sample(odd).columns == [*odd.columns, "taken"]
