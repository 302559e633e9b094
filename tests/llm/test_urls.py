import random
import re

from tabprop.llm.urls import judge_urls


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max((f[0], f[1]) for f in fits) if fits else None
    won = [f for f in fits if f[:2] == best]
    return host, path, won[0][2] if won else None, max(f[3] for f in won) if won else "allow"


def test_matches_trying_every_rule(spark):
    rng = random.Random(4)
    labels = ["com", "example", "www", "a", "b", "co", "com-x", "É", ""]
    paths = ["", "/", "/en", "/en/", "/en/a", "/e", "/b\n/c"]
    hosts = [".".join(rng.choice(labels) for _ in range(rng.randrange(1, 5))) for _ in range(60)]
    rules = [(rng.choice(hosts), rng.choice(paths), rng.choice(("allow", "block"))) for _ in range(150)] + [
        ("com", "/", "allow"), ("com", "/", "block"), ("", "/", "block")]
    urls = [None, "", "no scheme", "x://", "http://A.COM", "http://com/?q", "https://com#/en/", "http://a://com/en/"]
    urls += [f"http://{rng.choice(hosts).upper() if rng.random() < .3 else rng.choice(hosts)}{rng.choice(paths)}{rng.choice(('', '?x=/', '#y', 'z'))}"
             for _ in range(600)] + ["http://www.example.com/en/hot"] * 500
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, None, None)], "page_id bigint, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = [tuple(r) for r in judge_urls(pages.repartition(6), table).collect()]
    assert {r[0]: r[1:] for r in got if r[0] is not None} == {i: plain(u, rules) for i, u in enumerate(urls)}
    assert len(got) == len(urls) + 1
    assert judge_urls(pages.limit(0), table).count() == 0
    assert {r.verdict for r in judge_urls(pages, table.limit(0)).collect()} == {"allow"}
