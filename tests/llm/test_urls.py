import random

from pyspark.sql import functions as F

from churnlens.llm import urls


def test_parts_rules_and_terms(spark):
    rules = ["com/", "example.com/en/", "www.example.com/en/", "net/es/"]
    cases = {  # url: host, path, rule
        "http://A.Example.com/en/1?x=/2#y": ("a.example.com", "/en/1", "example.com/en/"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://com/": ("com", "/", "com/"), "http://telecom/": ("telecom", "/", None), "http://x.com": ("x.com", "", None),
        "ftp://h?a://b/c": ("h", "", None), "no scheme": ("", "", None), "": ("", "", None), None: ("", "", None),
        "a\nb://É.net/es/Q#": ("É.net", "/es/Q", "net/es/"),
    }
    host, path = urls.url_parts(F.col("url"))
    found = spark.createDataFrame([(u,) for u in cases], "url string").select("url", host.alias("h"), path.alias("p"), urls.matching_rule(host, path, rules).alias("r"))
    assert {r.url: (r.h, r.p, r.r) for r in found.collect()} == cases


def plain_terms(url, terms):
    """Every position of every term, tried one by one."""
    text = (url or "").lower()
    free = lambda i: not 0 <= i < len(text) or not text[i].isalnum()
    return {t: w for t, w in terms if any(text.startswith(t, i) and free(i - 1) and free(i + len(t)) for i in range(len(text)))}


def test_terms_need_boundaries():
    terms = (("xxx", 1.0), ("porn", 1.0), ("free", 0.5), ("win", 0.5), ("bets", 0.5))
    find = lambda url: set(urls.find_terms(url, terms))
    assert find("http://xxx.org/porn-XXX") == {"xxx", "porn"}
    assert find("http://axxx.org/window/freebets") == set()
    assert find("http://free-bets.org/free_free/win") == {"free", "bets", "win"}
    assert find(None) == find("") == set() and urls.find_terms("http://xxx", ()) == {}


def test_terms_equal_a_plain_search():
    rng, terms = random.Random(3), (("a", 0.1), ("ab", 0.2), ("b-a", 0.3), ("aba", 0.4), ("\u00e9a", 0.5))
    for _ in range(3000):
        url = "".join(rng.choices("abAB-/.\u00e9\u0130", k=rng.randint(0, 12)))
        assert urls.find_terms(url, terms) == plain_terms(url, terms), url


def test_verdicts(spark):
    rows = spark.createDataFrame([("a://free.org/free",), ("a://free.org/bets",), ("a://xxx/",), (None,)], "url string")
    judge = lambda weights: [r[0] for r in rows.select("url", urls.term_hits(weights)(F.col("url")).alias("t")).select(urls.is_unwanted(F.col("t"))).collect()]
    assert judge(urls.TERM_WEIGHTS) == [False, True, True, False]
    table = spark.createDataFrame([("Free", 0.3), ("free", 1.0), ("xxx", 0.9), ("bets", None), ("", 5.0), (None, 5.0), ("org", -1.0)], "term string, weight double")
    assert urls.read_terms(table) == {"free": 1.0, "xxx": 0.9}
    assert judge(urls.read_terms(table)) == [True, True, False, False]
    assert judge(urls.read_terms(table.limit(0))) == [False] * 4
