from pyspark.sql import functions as F

from rcflow.functions.family import modality_of
from rcflow.functions.json import boolean_true, integer_field, string_field, strict_object
from rcflow.functions.time import interval_ms

FAMILY_CASES = [
    ("mediawikidata", "wikimedia"),
    ("wiktionarywikidata", "wikidata"),
    ("commonswiktionary", "wiktionary"),
    ("testcommonswiki", "wikicommons"),
    ("abcdef", "wikipedia"),
    ("ENWIKI", "wikipedia"),
    ("WIKIDATAWIKI", "wikiother"),
    ("simplewiki", "wikiother"),
    ("sewikimedia", "wikiother"),
    ("cebwiki", "wikiother"),
    ("", "wikiother"),
    ("enwiki", "wikipedia"),
    ("éèwiki", "wikipedia"),  # six code points
]


def test_family_rules(spark):
    df = spark.createDataFrame([(w,) for w, _ in FAMILY_CASES], "wiki string")
    got = dict(df.select("wiki", modality_of(F.col("wiki")).alias("m")).collect())
    assert got == dict(FAMILY_CASES)


def test_null_wiki_is_other(spark):
    df = spark.createDataFrame([(None,)], "wiki string")
    assert df.select(modality_of(F.col("wiki"))).first()[0] == "wikiother"


def test_strict_object(spark):
    # Made-up JSON texts, several deliberately broken, for the test.
    cases = {
        '{"wiki":"a"}': True,
        ' {"a":1} ': True,
        "{}": True,
        '{"wiki":': False,
        "[1]": False,
        "": False,
        '""': False,
        "null": False,
        '"edit"': False,
        '{"wiki":"a","wiki":"b"}': False,
        '{"a":{"b":1,"b":2}}': False,
        "{wiki:'enwiki'}": False,
        "{'wiki':'enwiki'}": False,
        '{"a":1} x': False,
        '{"a":1}{"b":2}': False,
        '{"a":1},{"b":2}': False,
        '{"a":1}]': False,
        '{"a":1}] {"b":2}': False,
        '{"a":1},0]': False,
        '{"a":1}]]': False,
        '{"a":1}\n': True,
        '{"s":"}{"}': True,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = dict(df.select("v", strict_object(F.col("v")).isNotNull()).collect())
    assert got.pop(None) is False
    assert got == cases


def test_typed_fields(spark):
    doc = '{"s":"x","n":123456,"z":null,"o":{"k":1},"b":true,"f":"true","l":{"old":5}}'
    df = spark.createDataFrame([(doc,)], "v string").select(strict_object(F.col("v")).alias("d"))
    r = df.select(
        string_field(F.col("d"), "$.s"), string_field(F.col("d"), "$.n"), string_field(F.col("d"), "$.z"),
        string_field(F.col("d"), "$.o"), string_field(F.col("d"), "$.missing"),
        boolean_true(F.col("d"), "$.b"), boolean_true(F.col("d"), "$.f"),
        integer_field(F.col("d"), "$.l.old"), integer_field(F.col("d"), "$.s"),
    ).first()
    assert list(r) == ["x", None, None, None, None, True, False, 5, None]


def test_interval_parsing():
    assert interval_ms("1 hour") == 3_600_000
    assert interval_ms("10 minutes") == 600_000
    assert interval_ms("10 seconds") == 10_000
    assert interval_ms(250) == 250


def test_utc_date_ignores_session_zone(spark):
    import datetime as dt

    from rcflow.functions.time import floor_time, utc_date, utc_hour_of_day

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP'2026-03-02 23:30:00 UTC' AS t")
        r = df.select(utc_date(F.col("t")), utc_hour_of_day(F.col("t")), F.unix_millis(floor_time(F.col("t"), "1 hour"))).first()
        assert r[0] == dt.date(2026, 3, 2) and r[1] == 23 and r[2] == 1772492400000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
