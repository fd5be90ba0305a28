from pricelab.llm.urls import fit_urls, judge_urls


def test_rules_come_first_and_the_model_judges_the_rest(spark):
    # Made-up URLs.
    good = [(f"https://{n}.example.org/en/{i}", 0) for i, n in enumerate(["library", "museum", "garden", "school", "weather"] * 4)]
    bad = [(f"https://{n}.example.org/en/{i}", 1) for i, n in enumerate(["casino-win", "free-casino", "casino", "casino-club"] * 5)]
    model = fit_urls(spark.createDataFrame(good + bad, "url string, bad int"))
    rows = {
        "https://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://WWW.Example.COM/en/1?x=/fr/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/#a": ("x.net", "/es/", "net/es/", "block"),
        "http://best-casino-win.example.org/en/7#/x/": ("best-casino-win.example.org", "/en/7", None, "block"),
        "http://library.example.org?q=1://b/c": ("library.example.org", "", None, "allow"),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(rows)], "page_id long, url string, host string")
    got = judge_urls(pages, model).orderBy("page_id").collect()
    for r, (host, path, rule, verdict) in zip(got, rows.values(), strict=True):
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ((verdict,) if verdict else ("allow", "block"))
    assert judge_urls(pages.limit(0), model).count() == 0
