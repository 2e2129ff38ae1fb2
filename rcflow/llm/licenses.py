"""Licences named in texts, found by ordered signature rules.

A text is read as lower-case words. Each rule is a regular expression over
words with one space between them, and has a keyword, set in angle brackets.
Only where a keyword stands are rules tried, and only those of this keyword
whose distinctive word stands near it. Where what two rules found lies one within
the other, the rule of higher rank stays, or else the wider one. All of this is
DataFrame work: texts are read once, and only the words around keywords leave them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rcflow.llm.staging import staged
from rcflow.llm.words import ascii_lower

#: Digits, letters and everything beyond ASCII make up words.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words on either side of a keyword in which a rule may match.
_AROUND = 17

#: Phrases that name a family of licences, in words.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, distinctive word, and how texts name the licence. As a keyword, "license" stands for both spellings.
NAMES = [
    ("mit", "mit", "mit <license>"),
    ("mit", "expat", "expat <license>"),
    ("x11", "x11", "x11 <license>"),
    ("mit-0", "attribution", "mit no attribution <license>"),
    ("apache-2.0", "apache", "apache (?:software )?<license>(?: version| v)? v?2(?: 0)?"),
    ("apache-1.1", "apache", "apache (?:software )?<license>(?: version)? 1 1"),
    ("apache-1.0", "apache", "apache (?:software )?<license>(?: version)? 1 0"),
    ("gpl-1.0", "general", "(?:gnu )?general public <license>(?: gpl)?(?: version)? 1(?: 0)?"),
    ("gpl-2.0", "general", "(?:gnu )?general public <license>(?: gpl)?(?: version| v)? v?2(?: 0)?"),
    ("gpl-3.0", "general", "(?:gnu )?general public <license>(?: gpl)?(?: version| v)? v?3(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?<gpl>(?: version| v)? v?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?<gpl>(?: version| v)? v?3(?: 0)?"),
    ("gpl-2.0", "gplv2", "(?:gnu )?<gplv2>"),
    ("gpl-3.0", "gplv3", "(?:gnu )?<gplv3>"),
    ("lgpl-2.0", "lesser", "(?:gnu )?(?:lesser|library) general public <license>(?: lgpl)?(?: version| v)? 2(?: 0)?"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public <license>(?: lgpl)?(?: version| v)? 2 1"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public <license>(?: lgpl)?(?: version| v)? 3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?<lgpl>"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?<lgpl>(?: version| v)? v?2 1"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?<lgpl>(?: version| v)? v?3(?: 0)?"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public <license>(?: agpl)?(?:(?: version| v)? v?3(?: 0)?)?"),
    ("agpl-3.0", "agpl", "(?:gnu )?<agpl>(?: version| v)? v?3(?: 0)?"),
    ("gfdl", "documentation", "(?:gnu )?free documentation <license>"),
    ("bsd", "bsd", "<bsd> (?:style )?licen[sc]e"),
    ("bsd-2-clause", "bsd", "<bsd> 2 clause(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause|two clause) <bsd>(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", "<bsd> 3 clause(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause|three clause) <bsd>(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", "(?:original|old|4 clause|four clause) <bsd>(?: licen[sc]e)?"),
    ("0bsd", "0bsd", "<0bsd>"),
    ("isc", "isc", "isc <license>"),
    ("zlib", "zlib", "zlib(?: libpng)? <license>"),
    ("bsl-1.0", "boost", "boost software <license>(?:(?: version)? 1 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public <license>(?: version)? 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public <license>(?: version| v)? 2(?: 0)?"),
    ("mpl-2.0", "mpl", "<mpl>(?: version| v)? 2 0"),
    ("epl-1.0", "eclipse", "eclipse public <license>(?: version| v)? 1 0"),
    ("epl-2.0", "eclipse", "eclipse public <license>(?: version| v)? 2 0"),
    ("eupl-1.2", "union", "european union public <license>(?:(?: version| v)? 1 2)?"),
    ("cpl-1.0", "common", "common public <license>(?:(?: version)? 1 0)?"),
    ("cddl-1.0", "distribution", "common development and distribution <license>(?:(?: version)? 1 0)?"),
    ("artistic-1.0", "artistic", "artistic <license>(?: 1 0)?"),
    ("artistic-2.0", "artistic", "artistic <license>(?: version)? 2(?: 0)?"),
    ("afl-3.0", "academic", "academic free <license>(?:(?: version| v)? 3 0)?"),
    ("osl-3.0", "software", "open software <license>(?: version| v)? 3 0"),
    ("psf-2.0", "python", "python software foundation <license>(?:(?: version)? 2)?"),
    ("php-3.01", "php", "php <license>(?:(?: version)? 3 01)?"),
    ("openssl", "openssl", "openssl <license>"),
    ("postgresql", "postgresql", "postgresql <license>"),
    ("ruby", "ruby", "ruby <license>"),
    ("vim", "vim", "vim <license>"),
    ("w3c", "w3c", "w3c software(?: notice and)? <license>"),
    ("ncsa", "illinois", "university of illinois(?: ncsa)? open source <license>"),
    ("lppl-1.3c", "latex", "latex project public <license>(?:(?: version)? 1 3c?)?"),
    ("ofl-1.1", "font", "(?:sil )?open font <license>(?:(?: version)? 1 1)?"),
    ("upl-1.0", "permissive", "universal permissive <license>(?:(?: version| v)? 1 0)?"),
    ("mulanpsl-2.0", "mulan", "mulan permissive software <license>(?:(?: version| v)? v?2)?"),
    ("ms-pl", "microsoft", "microsoft public <license>"),
    ("ms-rl", "reciprocal", "microsoft reciprocal <license>"),
    ("cecill-2.1", "cecill", "<cecill>(?: 2 1)?"),
    ("wtfpl", "wtfpl", "<wtfpl>"),
    ("unlicense", "unlicense", "<unlicense>"),
    ("odbl-1.0", "database", "open database <license>(?:(?: version| v)? 1 0)?"),
    ("odc-by-1.0", "commons", "open data commons attribution <license>(?:(?: version| v)? 1 0)?"),
    ("etalab-2.0", "ouverte", "<license> ouverte(?: 2 0)?"),
    ("ogl-uk-3.0", "government", "open government <license>(?:(?: version| v)? v?3 0)?"),
    ("dl-de-by-2.0", "datenlizenz", "<datenlizenz> deutschland namensnennung(?: version)?(?: 2 0)?"),
    ("busl-1.1", "business", "business source <license>(?:(?: version)? 1 1)?"),
    ("sspl-1.0", "server", "server side public <license>(?:(?: version| v)? 1)?"),
    ("elastic-2.0", "elastic", "elastic <license>(?:(?: version| v)? 2 0)?"),
    ("openrail", "responsible", "responsible ai <license>"),
    ("llama", "llama", "llama (?:[0-9]+ )*community <license>"),
    ("cc0-1.0", "cc0", "<cc0>(?: 1 0)?"),
    ("cc0-1.0", "zero", "creative <commons> zero(?:(?: v)? v?1 0)?"),
    ("public-domain", "domain", "(?:in|into|to) the public <domain>"),
    ("proprietary", "rights", "all rights <reserved>"),
]
#: Parts of Creative Commons licences, as texts spell them out, and the versions.
_CC_PARTS = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?", "sa": "share ?alike"}
_CC_KINDS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_GRANT = ("(?:licen[sc]ed|released|distributed|available|published|provided|shared|offered|issued|covered) (?:under|by) "
          "(?:(?:the )?terms (?:and conditions )?of )?(?:the |an? )?")
#: How sure a rule of each rank is: tagged by an identifier, granted, named, or only a family's phrase.
CONFIDENCE = (1.0, 0.9, 0.6, 0.5)
_RULES = "keyword string, near string, pattern string, label string, rank int, nr int, base boolean"


def _spelled(label: str) -> str:
    return re.sub("[-.]", " ", label)


def signature_rules() -> list[tuple]:
    """All rules in order: keyword, distinctive word, pattern, label, rank, number, and whether it is a family's phrase."""
    names = list(NAMES)
    for kind in _CC_KINDS:
        for version in _CC_VERSIONS:
            label, number = f"cc-{kind}-{version}", _spelled(version)
            long = " ".join(_CC_PARTS[p] for p in kind.split("-"))
            names.append((label, "cc", f"<cc> {_spelled(kind)}(?: v)? {number}"))
            names.append((label, "attribution", f"creative <commons> {long} {number}"))
            names.append((label, "attribution", f"creative <commons> {long}(?: international| unported| generic)? licen[sc]e(?: version)? {number}"))
    # Labels of several names have one identifier.
    tags = [(label, _spelled(label).split()[0], f"spdx licen[sc]e <identifier> {_spelled(label)}(?: only| or later)?")
            for label in dict.fromkeys(label for label, *_ in names)]
    grants = [(label, near, _GRANT + pattern) for label, near, pattern in names]
    phrases = [(label, words.split()[0], " ".join([*words.split()[:-1], f"<{words.split()[-1]}>"])) for words, label in PHRASES.items()]
    ranked = [(rank, rule) for rank, rules in enumerate((tags, grants, names, phrases)) for rule in rules]
    either = lambda rank, pattern: pattern if rank == 3 else pattern.replace("<license>", "<licen[sc]e>")
    return [(re.search("<(.+)>", pattern)[1], near, rf"(?<![^ ]){either(rank, pattern)}(?![^ ])", label, rank, nr, rank == 3)
            for nr, (rank, (label, near, pattern)) in enumerate(ranked)]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, keywords: list[str]) -> Column:
    """Where keywords stand in an array of words, each with the words around it and itself in angle brackets."""
    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(keywords + ["licence"]), i)), lambda i: i.isNotNull())

    def around(i: Column) -> Column:
        before = F.slice(words, F.greatest(i + 1 - _AROUND, F.lit(1)), F.least(i, F.lit(_AROUND)))
        after = F.slice(words, i + 2, F.lit(_AROUND))
        word = F.get(words, i)
        marked = F.array(F.concat(F.lit("<"), word, F.lit(">")))
        keyword = F.when(word == "licence", "license").otherwise(word)
        return F.struct(i.alias("at"), keyword.alias("keyword"), F.array_join(F.concat(before, marked, after), " ").alias("around"))

    return F.transform(places, around)


def _detections(spark: SparkSession, places: DataFrame) -> DataFrame:
    """What the rules find at ``places`` (``row, at, keyword, around``): ``first`` and ``last`` word, and the rule."""
    rules = F.broadcast(spark.createDataFrame(signature_rules(), _RULES))  # some hundred rows
    tried = places.join(rules, "keyword").where(F.contains("around", "near"))
    found = tried.withColumn("found", F.expr("regexp_extract(around, pattern, 0)")).where("found != ''")
    return found.select("row", "label", "rank", "nr", "base",
                        (F.col("at") - _spaces(F.substring_index("found", "<", 1))).cast("long").alias("first"),
                        (F.col("at") + _spaces(F.substring_index("found", ">", -1))).cast("long").alias("last"))


def _standing(found: DataFrame) -> DataFrame:
    """``found`` with ``stands``: false where one of the same or a higher rank covers the same words or more."""
    earlier = (Window.partitionBy("row").orderBy("first", F.desc("last"), "rank", "nr")
               .rowsBetween(Window.unboundedPreceding, -1))
    reach = F.array(*[F.max(F.when(F.col("rank") <= r, F.col("last"))).over(earlier) for r in range(len(CONFIDENCE))])
    reached = F.coalesce(F.get("reach", F.col("rank")), F.lit(-1))
    return found.withColumn("reach", reach).withColumn("stands", reached < F.col("last")).drop("reach")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which licences each text of ``docs`` names, and where.

    Returns a row for each row of ``docs``: its id, ``n_words``; ``n_base``,
    the places where one of :data:`PHRASES` stands, with ``first_word`` and
    ``last_word``, the least and greatest of them (null without any), and ``base_labels``; ``labels``
    of these and of all rules whose finds stand; ``score``, how sure the surest of them is (0 without any);
    and ``spans``, the finds that stand (first and last word, label). Words count from 0. Labels are
    distinct, sorted and joined by commas.

    Null and blank texts have no words. Repeated rows are rows of their own.
    Other columns are left out. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    keywords = sorted({rule[0] for rule in signature_rules()})
    text = F.coalesce(F.col(text_col), F.lit(""))
    # What holds a keyword holds one of these; the others are not split into words.
    stems = r"(?i)licen[sc]|gpl|bsd|mpl|reserved|identifier|commons|domain|lizenz|cecill|wtfpl|\bcc"
    words = F.when(text.rlike(stems), F.regexp_extract_all(ascii_lower(text), F.lit(_WORD), F.lit(0)))
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                       F.regexp_count(text, F.lit(_WORD_ANY_CASE)).cast("long").alias("n_words"),
                       F.explode(F.array(words)).alias("words"))  # split once, however often the words are read
    rows = staged(rows.select("id", "row", "n_words", _places(F.col("words"), keywords).alias("places")), "license-places")
    found = _standing(_detections(spark, rows.select("row", F.inline("places"))))
    base = F.col("base")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    span = F.when(F.col("stands"), F.struct("first", "last", "label"))
    by_row = found.groupBy("row").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first"))).alias("first_word"),
        F.max(F.when(base, F.col("first"))).alias("last_word"), labels(base).alias("base_labels"),
        labels(base | F.col("stands")).alias("labels"),
        F.max(F.get(F.array(*[F.lit(c) for c in CONFIDENCE]), F.col("rank"))).alias("score"),
        F.array_sort(F.collect_list(span)).alias("spans"))
    none = lambda c, value: F.coalesce(F.col(c), value).alias(c)
    return rows.join(by_row, "row", "left").select(
        F.col("id").alias(id_col), "n_words", none("n_base", F.lit(0).cast("long")), "first_word", "last_word",
        none("base_labels", F.lit("")), none("labels", F.lit("")), none("score", F.lit(0.0)),
        none("spans", F.array().cast("array<struct<first: long, last: long, label: string>>")))
