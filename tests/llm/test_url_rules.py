import re

import numpy as np

from quiver.llm import url_rules

RULES = [("com", "/", "allow"), ("b.com", "/x", "block"), ("a.b.com", "/", "allow"), ("org", "", "block"), ("b.com", "/x", "block")]
URLS = [
    None, "", "no scheme", "http://", "HTTP://A.B.Com/x?y", "https://b.com/x/1#z", "http://b.com", "http://zb.com/x", "x://q.ORG?u",
    "http://org/", "http://c.a.b.com/xy", "http://b.com./x", "a://b://c.com/", "http://É.b.com/xé\nz", "http://com/", "http://.com/a", "http://b.com/x/1#z",
]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in m[1]) if m else ""
    path = m[2] if m else ""
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts_equal_a_plain_search(spark):
    urls = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(URLS)], "page_id bigint, url string, host string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = sorted(map(tuple, url_rules.judge(urls, rules).collect()))
    assert found == [(i, *plain(u)) for i, u in enumerate(URLS)]
    assert url_rules.judge(urls.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_rules.judge(urls, rules.limit(0)).collect()} == {"allow"}


def test_the_bloom_filter_passes_all_keys_and_few_others(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 20_000)
    bloom = url_rules.BlockedBloom.build(spark.createDataFrame([(int(k),) for k in keys[:5000]], "key bigint"))
    assert bloom.may_contain(keys[:5000]).all()
    assert bloom.may_contain(keys[5000:]).mean() < 0.02
