import hashlib
import random

from tabprop.llm.warc import file_system, look_up, write_archives, write_index


def test_round_trip(spark, tmp_path):
    rng = random.Random(2)
    bodies = ["x" * 999, "y" * 1000, "é" * 500, "a\r\n\r\nb" * 300, "", None, "z" * 400000]
    rows = [(i, f"http://{rng.choice('ABC')}.com/{rng.randrange(60)}?q", rng.choice(bodies)) for i in range(400)]
    rows += [(1000, None, "no url" * 300), (1001, "bad\r\nurl: x", None), (1002, "http://a.com/only", "one" * 900)]
    pages = spark.createDataFrame(rows + [(None, "http://a.com/", "y" * 1000)], "page_id bigint, url string, html string")
    folder = str(tmp_path / "archives")
    index = write_index(write_archives(pages.repartition(5), folder), folder, block=50)
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(i, last.get(html or "", -1))
    want = []
    for i, _, html in rows:
        body = (html or "").encode()
        to = last[html or ""] if len(body) >= 1000 and last[html or ""] != i else None
        want.append((i, len(body), hashlib.sha1(body).hexdigest(), "response" if to is None else "revisit", to))
    got = [tuple(r) for r in look_up(pages, index).collect()]
    assert sorted(r for r in got if r[0] is not None) == sorted(want)
    assert [r[3] for r in got if r[0] is None] == ["response"]

    def found(*urls):
        return look_up(spark.createDataFrame([(u,) for u in urls], "url string"), index, payload=True).collect()

    assert index.agg({"n": "sum"}).first()[0] == len(rows) + 1
    some = {r[1] for r in rows[:50]}
    assert sorted(c["page_id"] for c in found(*some, *some, "http://nowhere.org/")) == sorted(i for i, u, _ in rows if u in some)
    one, = found("http://a.com/only")
    assert (one["page_id"], bytes(one["payload"])) == (1002, b"one" * 900)
    assert found("http://nowhere.org/") == found() == []


def test_one_url_over_many_blocks(spark, tmp_path):
    pages = spark.range(500).selectExpr("id as page_id", "if(id % 10 = 0, concat('http://b.com/', id), 'http://a.com/') as url",
                                        "string(id) as html")
    index = write_index(write_archives(pages.unionByName(pages), str(tmp_path)), str(tmp_path), block=7)
    assert sorted(r["page_id"] for r in look_up(pages, index).collect()) == sorted([*range(500)] * 2)


def test_stores_by_the_names_that_spark_uses(monkeypatch):
    asked = []
    monkeypatch.setattr("tabprop.llm.warc.fs", type("Store", (), {"FileSystem": type("Any", (), {"from_uri": asked.append})}))
    for path in ("s3a://bucket/a", "dbfs:/a/b", "hdfs://host/a", "/a"):
        file_system(path)
    assert asked == ["s3://bucket/a", "/dbfs/a/b", "hdfs://host/a", "/a"]


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert look_up(pages, write_index(write_archives(pages, str(tmp_path)), str(tmp_path))).count() == 0
