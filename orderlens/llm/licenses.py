"""Find licence notices in texts with an ordered table of signature rules.

A rule is a regular expression over the plain words of a text. A text is only looked
at if it holds one of a few gate words, and a rule is only tried if the text holds the
rule's own keyword. Where findings overlap, one that lies inside another is
suppressed; of two for the same words the one with the smaller priority number stays.
Everything is one projection of built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.columns import let, lower_ascii, text_of

_NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GATE = (
    f"licen[sc]|spdx|public{_NOT_A_WORD}domain|rights{_NOT_A_WORD}reserved|of{_NOT_A_WORD}charge|redistribution"
    f"|permission{_NOT_A_WORD}to|written{_NOT_A_WORD}(?:permission|consent)|apache{_NOT_A_WORD}2|altered{_NOT_A_WORD}source"
    f"|advertising{_NOT_A_WORD}materials|endorse{_NOT_A_WORD}or|holders{_NOT_A_WORD}be{_NOT_A_WORD}liable|neighboring"
    f"|reserved{_NOT_A_WORD}font|software{_NOT_A_WORD}is{_NOT_A_WORD}furnished|(?:released|distributed|published){_NOT_A_WORD}under"
)


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


# The words of a version such as "4.0 International" after a Creative Commons name
_CC_VERSION = "(?: [1-4] [05](?: (?:international|unported|generic|\\w+))?)?"

# label, keyword, and the names that notices use, as patterns over lower-case words
LICENSES = (
    ("mit", "mit", "mit"),
    ("mit-0", "mit", "mit no attribution|mit 0"),
    ("isc", "isc", "isc"),
    ("x11", "x11", "x11"),
    ("bsd-2-clause", "bsd", "(?:simplified |2 clause |two clause )bsd|bsd (?:2|two) clause|freebsd"),
    ("bsd-3-clause", "bsd", "(?:new |revised |modified |3 clause |three clause )bsd|bsd (?:3|three) clause"),
    ("bsd-4-clause", "bsd", "(?:original |4 clause )bsd|bsd (?:4|four) clause"),
    ("bsd", "bsd", "bsd"),
    ("apache", "apache", "apache(?: software)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)? (?:version )?1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)? (?:version |v)?2(?: 0)?"),
    ("gpl", "general public", "(?:gnu )?general public"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl-2.0", "general public", "(?:gnu )?general public license (?:version |v)2(?: 0)?"),
    ("gpl-3.0", "general public", "(?:gnu )?general public license (?:version |v)3(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl ?v?3(?: 0)?"),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public"),
    ("lgpl", "library general", "(?:gnu )?library general public"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("agpl", "agpl", "(?:gnu )?agpl(?: ?v?3(?: 0)?)?"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation"),
    ("mpl-1.1", "mozilla", "mozilla public license (?:version |v)?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license (?:version |v)?2 0"),
    ("mpl", "mozilla", "mozilla public"),
    ("epl-1.0", "eclipse", "eclipse public license (?:version |v)?1 0"),
    ("epl-2.0", "eclipse", "eclipse public license (?:version |v)?2 0"),
    ("epl", "eclipse", "eclipse public"),
    ("eupl", "european union", "european union public"),
    ("cddl", "common development", "common development and distribution"),
    ("cpl", "common public", "common public"),
    ("artistic-2.0", "artistic", "artistic license 2 0"),
    ("artistic", "artistic", "artistic"),
    ("bsl-1.0", "boost", "boost software"),
    ("busl-1.1", "business source", "business source"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("python", "python", "python software foundation"),
    ("postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl"),
    ("php", "php", "php"),
    ("ruby", "ruby", "ruby"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl-1.1", "open font", "(?:sil )?open font"),
    ("odbl", "open database", "open database"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cc-by-sa", "creative commons", f"creative commons attribution share ?alike{_CC_VERSION}"),
    ("cc-by-nc-sa", "creative commons", f"creative commons attribution non ?commercial share ?alike{_CC_VERSION}"),
    ("cc-by-nc-nd", "creative commons", f"creative commons attribution non ?commercial no ?deriv\\w*{_CC_VERSION}"),
    ("cc-by-nc", "creative commons", f"creative commons attribution non ?commercial{_CC_VERSION}"),
    ("cc-by-nd", "creative commons", f"creative commons attribution no ?deriv\\w*{_CC_VERSION}"),
    ("cc-by", "creative commons", f"creative commons attribution{_CC_VERSION}"),
)

# How a notice refers to a licence: pattern around the name, priority, confidence.
FORMS = (
    ("spdx license identifier (?:{name})(?: only| or later)?", 0, 1.0),
    ("(?:licensed|released|distributed|published) under (?:the )?(?:terms of the )?(?:{name})(?: licen[sc]e)?", 1, 0.95),
    ("(?:subject to|governed by|covered by) (?:the )?(?:terms of the )?(?:{name}) licen[sc]e", 2, 0.9),
    ("(?:{name}) style licen[sc]e", 3, 0.7),
    ("(?:{name}) licen[sc]ed?", 3, 0.8),
)

# Notices that don't put a licence's name in one of these forms: openings and clauses of the licence texts,
# headers of source files, choices between licences, and notices that reserve or give up rights.
PHRASES = (
    Rule("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy", 1, 0.95),
    Rule("mit", "software is furnished", "permit persons to whom the software is furnished to do so", 2, 0.9),
    Rule("mit", "holders be liable", "in no event shall the authors or copyright holders be liable", 4, 0.6),
    Rule("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose", 1, 0.9),
    Rule("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 1, 0.9),
    Rule("bsd-3-clause", "endorse or promote", "neither the names? of .{1,120}? may be used to endorse or promote products derived", 1, 0.95),
    Rule("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software", 1, 0.95),
    Rule("bsd", "bsd style", "bsd style license that can be found in the license file", 1, 0.9),
    Rule("apache-2.0", "apache org", "apache org licenses license 2 0", 1, 0.95),
    Rule("apache-2.0", "apache license", "apache license version 2 0 january 2004", 0, 1.0),
    Rule("gpl-2.0", "version 2 june 1991", "gnu general public license version 2 june 1991", 0, 1.0),
    Rule("gpl-3.0", "version 3 29 june 2007", "gnu general public license version 3 29 june 2007", 0, 1.0),
    Rule("lgpl-2.1", "version 2 1 february 1999", "gnu lesser general public license version 2 1 february 1999", 0, 1.0),
    Rule("lgpl-3.0", "version 3 29 june 2007", "gnu lesser general public license version 3 29 june 2007", 0, 1.0),
    Rule("agpl-3.0", "version 3 19 november 2007", "gnu affero general public license version 3 19 november 2007", 0, 1.0),
    *(
        Rule(f"{label}-{version}", keyword, f"{name} public license as published by the free software foundation (?:either )?version {words}", 0, 0.95)
        for label, keyword, name, versions in (
            ("gpl", "gnu general", "gnu general", ("2.0", "3.0")),
            ("lgpl", "lesser general", "gnu lesser general", ("2.1", "3.0")),
            ("agpl", "affero", "gnu affero general", ("3.0",)),
        )
        for version in versions
        for words in [version.removesuffix(".0").replace(".", " ")]
    ),
    Rule("mpl-2.0", "mozilla", "subject to the terms of the mozilla public license v 2 0", 0, 0.95),
    Rule("mpl-1.1", "mozilla", "subject to the mozilla public license version 1 1", 0, 0.95),
    Rule("epl-2.0", "eclipse", "made available under the terms of the eclipse public license (?:v |version )?2 0", 0, 0.95),
    Rule("epl-1.0", "eclipse", "made available under the terms of the eclipse public license (?:v |version )?1 0", 0, 0.95),
    Rule("bsl-1.0", "boost", "boost software license version 1 0", 0, 0.95),
    Rule("zlib", "altered source", "altered source versions must be plainly marked as such", 1, 0.9),
    Rule("unlicense", "unencumbered", "free and unencumbered software released into the public domain", 1, 0.95),
    Rule("wtfpl", "what the fuck", "do what the fuck you want to public license", 1, 0.95),
    Rule("cc0-1.0", "waived all", "waived all copyright and related or neighboring rights", 1, 0.9),
    Rule("ofl-1.1", "reserved font", "with reserved font name", 1, 0.8),
    # a choice names several licences, of which each is found by itself
    Rule("mit", "mit", "(?:(?<=apache or )|(?<=gpl or )|(?<=bsd or )|(?<= 0 or ))mit|mit(?= or (?:apache|gpl|bsd|lgpl|mpl))", 2, 0.85),
    Rule("apache-2.0", "apache 2 0", "(?:(?<=mit or )|(?<=gpl or )|(?<=bsd or )|(?<= 0 or ))apache 2 0|apache 2 0(?= or (?:mit|gpl|bsd|lgpl|mpl))", 2, 0.85),
    Rule("public-domain", "public domain", "(?:released into|dedicated to|placed in|in) the public domain", 2, 0.8),
    Rule("proprietary", "all rights reserved", "all rights reserved", 9, 0.5),
    Rule("proprietary", "without", "without (?:the )?(?:prior )?(?:express )?written (?:permission|consent) of the (?:publisher|author|owner|copyright holder)", 8, 0.7),
)

# The plain names that every report counts, whatever surrounds them.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def rules() -> tuple[Rule, ...]:
    """All signature rules: every form of every licence name, and the phrases."""
    named = (
        Rule(label, keyword, form.format(name=name), priority, confidence)
        for label, keyword, name in LICENSES
        for form, priority, confidence in FORMS
    )
    return (*named, *PHRASES)


def _places(words: Column, pattern: Column) -> Column:
    """First and last word of each match of a pattern in words that single spaces join."""
    begin, end = "\x01", "\x02"  # no word holds control characters
    marked = F.split(F.regexp_replace(words, pattern, F.lit(f"{begin}$0{end}")), " ")

    def numbers(mark: Callable, parts: Column) -> Column:
        return F.filter(
            F.transform(parts, lambda word, k: F.when(mark(word), k)), lambda k: k.isNotNull()
        )

    return let(
        marked,
        lambda parts: F.arrays_zip(
            numbers(lambda w: w.startswith(begin), parts).alias("first"),
            numbers(lambda w: w.endswith(end), parts).alias("last"),
        ),
    )


def findings(words: Column, table: tuple[Rule, ...]) -> Column:
    """Every match of every rule: first, last, priority, label, confidence."""
    literal = F.array(
        *(
            F.struct(
                F.lit(r.keyword).alias("keyword"),
                F.lit(rf"(?<![^ ])(?:{r.pattern})(?![^ ])").alias("pattern"),
                F.lit(r.priority).alias("priority"),
                F.lit(r.label).alias("label"),
                F.lit(r.confidence).alias("confidence"),
            )
            for r in table
        )
    )
    gated = F.filter(literal, lambda r: F.contains(words, r["keyword"]))
    return F.flatten(
        F.transform(
            gated,
            lambda r: F.transform(
                _places(words, r["pattern"]),
                lambda place: F.struct(
                    place["first"].alias("first"),
                    (-place["last"]).alias("minus_last"),
                    r["priority"].alias("priority"),
                    r["label"].alias("label"),
                    r["confidence"].alias("confidence"),
                ),
            ),
        )
    )


def unsuppressed(found: Column) -> Column:
    """Distinct labels and best confidence of the findings that don't lie inside another one."""
    start = F.struct(
        F.lit(-1).alias("reach"),
        F.array().cast("array<string>").alias("labels"),
        F.lit(0.0).alias("score"),
    )

    def step(kept: Column, finding: Column) -> Column:
        # in order of start, longest first: what ends within an earlier one lies inside it
        outside = -finding["minus_last"] > kept["reach"]
        return F.struct(
            F.greatest(kept["reach"], -finding["minus_last"]).alias("reach"),
            F.when(outside, F.array_union(kept["labels"], F.array(finding["label"])))
            .otherwise(kept["labels"])
            .alias("labels"),
            F.when(outside, F.greatest(kept["score"], finding["confidence"])).otherwise(kept["score"]).alias("score"),
        )

    return F.aggregate(F.sort_array(found), start, step)


def scan(documents: DataFrame, table: tuple[Rule, ...] | None = None, text: str = "text") -> DataFrame:
    """``documents`` with the column ``licenses``.

    It is a struct of n_words, base (places of the base phrases: first, last, label),
    labels (sorted) and score (0 to 1). A null text is empty, and repeated rows are scanned one by one. An input
    column named ``licenses`` is replaced.
    """
    table = table or rules()
    base_rules = tuple(Rule(label, phrase, phrase, 0, 0.8) for phrase, label in BASE_PHRASES.items())
    no_findings = F.array().cast("array<struct<first:int,minus_last:int,priority:int,label:string,confidence:double>>")

    def details(plain: Column) -> Column:
        words = F.trim(F.regexp_replace(plain, _NOT_A_WORD, " "))

        def of_words(w: Column) -> Column:
            return F.struct(findings(w, base_rules).alias("base"), unsuppressed(findings(w, table)).alias("kept"))

        return F.when(plain.rlike(_GATE), let(words, of_words)).otherwise(
            F.struct(no_findings.alias("base"), unsuppressed(no_findings).alias("kept"))
        )

    def result(plain: Column) -> Column:
        return let(
            details(plain),
            lambda d: F.struct(
                F.regexp_count(plain, F.lit(_NOT_A_WORD.replace("[", "[^", 1))).cast("long").alias("n_words"),
                d["base"].alias("base"),
                F.array_sort(F.array_union(d["kept"]["labels"], d["base"]["label"])).alias("labels"),
                F.greatest(
                    d["kept"]["score"], F.when(F.size(d["base"]) > 0, F.lit(0.8)).otherwise(0.0)
                ).alias("score"),
            ),
        )

    return documents.withColumn("licenses", let(lower_ascii(text_of(text)), result))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and where the base phrases stand."""
    found = F.col("licenses")
    base = found["base"]
    return scan(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first"]).cast("long").alias("first_word"),
        F.array_max(base["first"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base["label"])), ",").alias("base_labels"),
        F.array_join(found["labels"], ",").alias("labels"),
        found["score"].alias("score"),
    )
