"""Column functions on small, odd inputs (all rows made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirescope.functions import text as tx


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_split_title_company(spark):
    cases = {
        "a, b, c": ("a, b", "c"),
        "a,": ("a,", None),
        "a,   ": ("a", ""),
        "Udvikler": ("Udvikler", None),
        "Senior, Acme A/S\t": ("Senior", "Acme A/S"),
        "x\n, y": ("x\n", "y"),
        None: (None, None),
    }
    for headline, (title, company) in cases.items():
        assert _one(spark, tx.title_part("v"), headline) == title, headline
        assert _one(spark, tx.company_part("v"), headline) == company, headline


def test_html_location(spark):
    cases = {
        '<span class="jix_robotjob--area">Aarhus</span>': "Aarhus",
        '<span id="a1" class="jix_robotjob--area">Vejle </span>': "Vejle ",
        '<span class="jix_robotjob--area"><b>Odense</b></span>': None,
        '<span class="jix_robotjob--area x">Odense</span>': None,
        '<span class="jix_robotjob--area"><b>A</b></span><span class="jix_robotjob--area">B</span>': "B",
        "<p>none</p>": None,
    }
    for html, expected in cases.items():
        assert _one(spark, tx.html_location("v"), html) == expected, html


def test_html_to_text(spark):
    df = spark.createDataFrame(
        [("<p>a &amp;\tb</p>\n<script>x()</script>", "<p>short</p>"), (None, "<b>s</b>  t"), ("", "<p>x</p>"),
         (None, None)],
        "full string, short string")
    got = [r["t"] for r in df.select(tx.html_to_text("full", "short").alias("t")).collect()]
    assert got == ["a &amp; b x()", "s t", "", None]


def test_url_host(spark):
    cases = {
        "https://www.jobfeed.example/job/1": "www.jobfeed.example",
        "http://Host.example:8080/x": "Host.example:8080",
        "https://a.example?q=1/x": "a.example?q=1",
        "HTTP://upper.example/job": None,
        "mailto:job@x.example": None,
        "/relative/path": None,
        "": None,
        "https://": None,
    }
    for url, expected in cases.items():
        assert _one(spark, tx.url_host("v"), url) == expected, url


def test_link_hosts_and_first_link(spark):
    schema = "o array<struct<link:string,title:string>>"
    options = [(None, "x"), ("https://A.example/x", "a"), ("https://a.example/y", "b"), ("mailto:j@x", "c"),
               ("http://b.example", "d")]
    assert _one(spark, tx.link_hosts("v"), options, "v " + schema[2:]) == ["a.example", "b.example"]
    assert _one(spark, tx.first_link("v"), options, "v " + schema[2:]) == "https://A.example/x"
    assert _one(spark, tx.link_hosts("v"), None, "v " + schema[2:]) == []
    assert _one(spark, tx.first_link("v"), [(None, "x")], "v " + schema[2:]) is None


def test_remote_flag(spark):
    df = spark.createDataFrame(
        [("dev", "aarhus", "not remote"), ("dev", None, None), ("remote-first", None, None),
         ("dev", "work from home", None), ("dev", "x", "mulighed for hjemmearbejde")],
        "t string, l string, d string")
    got = [r["r"] for r in df.select(tx.remote_flag("t", "l", "d").alias("r")).collect()]
    assert got == [True, False, True, True, True]


def test_words(spark):
    assert _one(spark, tx.words("v"), "c# og øl-2024, x_y") == ["c", "og", "øl", "2024", "x", "y"]
    assert _one(spark, F.size(tx.words("v")), None) == 0
