from datetime import datetime, timedelta

from tessera.llm.url_lists import host, listed_when_fetched

DAY = datetime(2024, 1, 1)


def day(n):
    return None if n is None else DAY + timedelta(days=n)


def test_lists_hold_as_of_the_fetch(spark):
    changes = [("spam.example", 2, True), ("spam.example", 2, True), ("SPAM.example", 5, False), ("spam.example", 7, True), ("a.b.example", 1, True), ("a.b.example", 1, False), ("example", 9, True), (None, 1, True), ("x.example", None, True), ("b.example", 3, True), ("b.example", 4, True), ("b.example", 6, False)]
    urls = ["http://spam.example/x", "https://user:pw@Sub.Spam.Example.:8080?q", "http://notspam.example", "ftp://a.b.example/", "nonsense", None, ""]
    captures = [(u, day(n), "kept", "old") for u in urls for n in (0, 2, 4, 5, 6, 7, 9, None)]
    frame = spark.createDataFrame([*captures, captures[1]], "url string, fetched_at timestamp, entry string, host string")
    got = listed_when_fetched(frame, spark.createDataFrame([(e, day(n), on) for e, n, on in changes], "entry string, changed_at timestamp, listed boolean")).collect()
    assert len(got) == len(captures) + 1
    valid = {"spam.example": [(2, 5), (7, 99)], "b.example": [(3, 6)], "example": [(9, 99)]}
    hosts = {urls[0]: "spam.example", urls[1]: "sub.spam.example", urls[2]: "notspam.example", urls[3]: "a.b.example"}
    for r in got:
        name = hosts.get(r.url)
        assert r.host == name and r.entry == "kept"
        want = sorted(e for e, spans in valid.items() for a, b in spans if name and r.fetched_at and (name == e or name.endswith("." + e)) and day(a) <= r.fetched_at < day(b))
        assert (r.entries, r.listed) == (want, bool(want))


def test_hosts(spark):
    hosts = {"http://a@b@evil.example/": "evil.example", "http://[2001:DB8::1]:80/": "[2001:db8::1]", "http://a.example/x@y": "a.example", "http://a.example\\@b.example": "a.example", "http:///x": None}
    got = spark.createDataFrame([(u,) for u in hosts], "url string").select("url", host("url"))
    assert dict(map(tuple, got.collect())) == hosts


def test_empty_tables(spark):
    captures = spark.createDataFrame([("http://a.example", DAY)], "url string, fetched_at timestamp")
    changes = spark.createDataFrame([], "entry string, changed_at timestamp, listed boolean")
    assert [r.listed for r in listed_when_fetched(captures, changes).collect()] == [False]
    assert listed_when_fetched(captures.limit(0), changes).collect() == []
