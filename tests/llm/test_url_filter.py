from pastcast.llm.url_filter import judge_urls, site_rule, word_rule

RULES = [site_rule(True, "org/"), site_rule(False, "example.org/es/"), site_rule(False, "example.org/en/1"), word_rule(False, "bets")]


def test_verdicts(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://badexample.org/es/x": ("badexample.org", "/es/x", "org/", "allow"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "https://free-bets.net/": ("free-bets.net", "/", None, "block"),
        "https://alphabets.net/": ("alphabets.net", "/", None, "allow"),
        "https://bets.org/a": ("bets.org", "/a", "org/", "allow"),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(cases)], "page_id long, url string, rule string")
    rows = judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(cases.values())
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}
