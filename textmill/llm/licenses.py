"""Find software and content licences that texts name, quote or tag.

A few hundred signatures, each a regular expression over a text's words, are
made from licence names and the ways to refer to them.  A signature is only
tried on texts that hold its keyword.  Where one detection lies within another
of the same or a higher priority, it goes: "gnu general public license version
3" says more than the "general public license" in it.

Everything runs as DataFrame expressions.  Words are runs of digits, letters and
non-ASCII characters, with A-Z in lower case; "Version 2.0" is ``version 2 0``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.text import free_name
from textmill.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that always count, whatever surrounds them: label, words.
FIXED = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

_V = r"(?: licen[cs]e)?(?: version)? v?"
_LATER = r"(?: 0)?(?: only| or later| or any later version)?"
# Licence names: label, a keyword that every match holds, pattern.
NAMES = [
    ("mit", "mit licen", r"mit licen[cs]e"),
    ("mit", "expat licen", r"expat licen[cs]e"),
    ("mit-0", "mit no attribution", r"mit no attribution(?: licen[cs]e)?"),
    ("x11", "x11 licen", r"x11 licen[cs]e"),
    ("apache-2", "apache", rf"apache(?: software)?{_V}2(?: 0)?"),
    ("apache-1", "apache", rf"apache(?: software)?{_V}1(?: [01])?"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e"),
    ("gpl-3", "general public", rf"(?:gnu )?general public{_V}3{_LATER}"),
    ("gpl-2", "general public", rf"(?:gnu )?general public{_V}2{_LATER}"),
    ("gpl-1", "general public", rf"(?:gnu )?general public{_V}1{_LATER}"),
    ("gpl", "general public licen", r"(?:gnu )?general public licen[cs]e"),
    ("gpl-3", " gpl", rf"(?:gnu )?gpl{_V}3{_LATER}"),
    ("gpl-2", " gpl", rf"(?:gnu )?gpl{_V}2{_LATER}"),
    ("gpl", " gpl", r"(?:gnu gpl|gpl licen[cs]e)"),
    ("lgpl-3", "lesser general public", rf"(?:gnu )?lesser general public{_V}3{_LATER}"),
    ("lgpl-2-1", "lesser general public", rf"(?:gnu )?lesser general public{_V}2 1(?: only| or later| or any later version)?"),
    ("lgpl", "lesser general public", r"(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl-2", "library general public", rf"(?:gnu )?library general public{_V}2{_LATER}"),
    ("lgpl", "library general public", r"(?:gnu )?library general public licen[cs]e"),
    ("lgpl-3", " lgpl", rf"(?:gnu )?lgpl{_V}3{_LATER}"),
    ("lgpl-2-1", " lgpl", rf"(?:gnu )?lgpl{_V}2 1(?: only| or later)?"),
    ("lgpl", " lgpl", r"(?:gnu )?lgpl"),
    ("agpl-3", "affero general public", rf"(?:gnu )?affero general public{_V}3{_LATER}"),
    ("agpl", "affero general public", r"(?:gnu )?affero general public licen[cs]e"),
    ("agpl-3", " agpl", rf"(?:gnu )?agpl{_V}3{_LATER}"),
    ("agpl", " agpl", r"(?:gnu )?agpl"),
    ("gfdl", "free documentation licen", r"(?:gnu )?free documentation licen[cs]e"),
    ("mpl-2", "mozilla public", rf"mozilla public{_V}2(?: 0)?"),
    ("mpl-1-1", "mozilla public", rf"mozilla public{_V}1 1"),
    ("mpl", "mozilla public", r"mozilla public licen[cs]e"),
    ("mpl-2", " mpl", rf"mpl{_V}2(?: 0)?"),
    ("epl-2", "eclipse public", rf"eclipse public{_V}2(?: 0)?"),
    ("epl-1", "eclipse public", rf"eclipse public{_V}1(?: 0)?"),
    ("epl", "eclipse public", r"eclipse public licen[cs]e"),
    ("cpl-1", "common public licen", r"common public licen[cs]e"),
    ("cddl", "common development and distribution", r"common development and distribution licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd licen[cs]e)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)"),
    ("0bsd", "0bsd", r"0bsd"),
    ("bsd", "bsd licen", r"bsd licen[cs]e"),
    ("isc", "isc licen", r"isc licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("bsl-1", "boost software", rf"boost software{_V}1(?: 0)?"),
    ("bsl-1", "boost software", r"boost software licen[cs]e"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("artistic-2", "artistic", rf"artistic{_V}2(?: 0)?"),
    ("artistic", "artistic licen", r"artistic licen[cs]e"),
    ("psf-2", "python software foundation", r"python software foundation licen[cs]e(?: version 2)?"),
    ("php-3", "php licen", r"php licen[cs]e(?: version)?(?: v?3(?: 01?)?)?"),
    ("ruby", "ruby licen", r"ruby licen[cs]e"),
    ("openssl", "openssl licen", r"openssl licen[cs]e"),
    ("postgresql", "postgresql licen", r"postgresql licen[cs]e"),
    ("eupl-1-2", "european union public", r"european union public licen[cs]e(?: version)?(?: v?1 2)?"),
    ("cecill", "cecill", r"cecill(?: [bc])?(?: licen[cs]e)?"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e"),
    ("osl-3", "open software licen", r"open software licen[cs]e(?: version)?(?: v?3(?: 0)?)?"),
    ("afl-3", "academic free licen", r"academic free licen[cs]e(?: version)?(?: v?3(?: 0)?)?"),
    ("ofl-1-1", "open font licen", r"(?:sil )?open font licen[cs]e(?: version)?(?: v?1 1)?"),
    ("odbl-1", "open database licen", r"open database licen[cs]e"),
    ("odbl-1", "odbl", r"odbl"),
    ("odc-by-1", "open data commons attribution", r"open data commons attribution licen[cs]e"),
    ("pddl-1", "public domain dedication and licen", r"public domain dedication and licen[cs]e"),
    ("cc0-1", "cc0", r"cc0(?: 1(?: 0)?)?(?: universal)?"),
    ("cc-by-nc-sa", " cc by nc", r"cc by nc sa(?: [1-4](?: [05])?)?"),
    ("cc-by-nc-nd", " cc by nc", r"cc by nc nd(?: [1-4](?: [05])?)?"),
    ("cc-by-nc", " cc by nc", r"cc by nc(?: [1-4](?: [05])?)?"),
    ("cc-by-sa", " cc by sa", r"cc by sa(?: [1-4](?: [05])?)?"),
    ("cc-by-nd", " cc by nd", r"cc by nd(?: [1-4](?: [05])?)?"),
    ("cc-by", " cc by", r"cc by(?: [1-4](?: [05])?)"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[cs]e"),
    ("upl-1", "universal permissive", r"universal permissive licen[cs]e"),
    ("blueoak-1", "blue oak model", r"blue oak model licen[cs]e"),
    ("elastic-2", "elastic licen", r"elastic licen[cs]e(?: version)?(?: v?2(?: 0)?)?"),
    ("sspl-1", "server side public", r"server side public licen[cs]e"),
    ("busl-1-1", "business source", r"business source licen[cs]e"),
    ("openrail", "openrail", r"openrail(?: m)?(?: licen[cs]e)?"),
]

# How a text may refer to a licence: words around its name, priority, and how sure that makes the finding.
REFERENCES = [
    (r"(?:licen[cs]ed|released|distributed|redistributed|published|provided|made available|available) (?:to you )?under (?:the )?(?:terms of )?(?:the )?{}", 3, 1.0),
    (r"spdx licen[cs]e identifier {}", 3, 1.0),
    (r"(?:subject to|governed by|covered by|according to) (?:the )?(?:terms of )?(?:the )?{}", 2, 0.9),
    (r"{}", 1, 0.6),
]

# Sentences that stand in the licences themselves: label, keyword, pattern.
QUOTES = [
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use copy modify", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use in source", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "neither the name of", r"neither the name of (?:\S+ ){1,12}may be used to endorse or promote products"),
    ("bsd-4-clause", "all advertising materials", r"all advertising materials mentioning features or use of this software"),
    ("zlib", "the origin of this software", r"the origin of this software must not be misrepresented"),
    ("unlicense", "free and unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what", r"you just do what the \S+ you want to"),
    ("gpl", "free software you can redistribute", r"free software you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("bsl-1", "permission is hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("public-domain", "to the public domain", r"(?:dedicated|released|placed) (?:in)?to the public domain"),
    ("proprietary", "all rights reserved", r"all rights reserved(?: no part of| unauthori[sz]ed copying)"),
]


class Signature(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float
    fixed: bool = False


def signatures() -> list[Signature]:
    """All signatures in order; of equal detections the earlier signature's stays."""
    fixed = [Signature(label, f" {words}", f" {words}(?= )", 2, 0.9, True) for label, words in FIXED]
    quotes = [Signature(label, keyword, f" {pattern}(?= )", 3, 1.0) for label, keyword, pattern in QUOTES]
    named = [
        Signature(label, keyword, f" {way.format(f'(?:{pattern})')}(?= )", priority, confidence)
        for way, priority, confidence in REFERENCES
        for label, keyword, pattern in NAMES
    ]
    return fixed + quotes + named


def _normalised(text: Column) -> Column:
    """The words of ``text``, a space before and after each."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), _NO_WORD, " ")


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("bigint")


def _scan(words: Column, rules: list[Signature]) -> Column:
    """``n_words``, and ``found``: for every match its rule, its number among the rule's, the words since the one before, and its words."""
    by_keyword: dict[str, list[Column]] = {}
    for number, rule in enumerate(rules):
        by_keyword.setdefault(rule.keyword, []).append(F.struct(F.lit(number).alias("rule"), F.lit(rule.pattern).alias("pattern")))
    groups = F.array(*[F.struct(F.lit(k).alias("keyword"), F.array(*r).alias("rules")) for k, r in by_keyword.items()])

    def locate(rule: Column) -> Column:
        matches = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
        steps = F.zip_with(
            F.slice(F.split(words, rule["pattern"], -1), F.lit(1), F.size(matches)),
            matches,
            lambda before, match: F.struct(_spaces(before).alias("before"), _spaces(match).alias("length")),
        )
        return F.transform(steps, lambda s, i: F.struct(rule["rule"].alias("rule"), i.alias("nth"), s["before"].alias("before"), s["length"].alias("length")))

    tried = F.flatten(F.transform(F.filter(groups, lambda g: F.contains(words, g["keyword"])), lambda g: g["rules"]))
    return F.struct((_spaces(words) - 1).alias("n_words"), F.flatten(F.transform(tried, locate)).alias("found"))


def _of_rule(values: list[object], rule: str) -> Column:
    """The value that a list has for the rule in column ``rule``."""
    return F.array(*[F.lit(v) for v in values])[F.col(rule)]


def find_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licenses`` to every row of ``docs``, in place of its text.

    ``licenses`` lists detections by place: ``start`` and ``end`` (words from
    0, end exclusive), ``label``, ``confidence`` and ``fixed``.  A detection
    within another of the same or a higher priority is left out, unless it is
    of a fixed phrase.  Null and empty texts, and those that name no licence,
    have an empty list; repeated rows are kept.  ``docs`` must not have columns
    of the two names.
    """
    rules = signatures()
    row, scan = free_name(docs, "_row"), free_name(docs, "_scan")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    # In an array of one, the words are made once and not for every rule.
    scanned = F.transform(F.array(_normalised(F.col(text_col))), lambda words: _scan(words, rules))[0]
    stored = materialize(docs.select(*kept, F.monotonically_increasing_id().alias(row), scanned.alias(scan)), "license-scan")

    found = stored.filter(F.size(f"{scan}.found") > 0).select(F.col(row).alias("row"), F.inline(f"{scan}.found"))
    one_rule = Window.partitionBy("row", "rule").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("before") + F.col("length")).over(one_rule)
    placed = found.repartition("row").select(
        "row", "rule", (end - F.col("length")).alias("start"), end.alias("end"), _of_rule([r.priority for r in rules], "rule").alias("priority")
    )
    # Whatever comes earlier in this order and ends no sooner holds the detection.
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("priority"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.lit(None).cast("bigint")
    for level in sorted({r.priority for r in rules}):
        reached = F.max(F.when(F.col("priority") >= level, F.col("end"))).over(earlier)
        reach = F.when(F.col("priority") == level, reached).otherwise(reach)
    fixed = _of_rule([r.fixed for r in rules], "rule")
    resolved = placed.withColumn("reach", reach).filter(fixed | F.col("reach").isNull() | (F.col("reach") < F.col("end")))
    license_found = F.struct(
        "start", "end", _of_rule([r.label for r in rules], "rule").alias("label"),
        _of_rule([r.confidence for r in rules], "rule").alias("confidence"), fixed.alias("fixed"),
    )
    by_row = resolved.groupBy(F.col("row").alias(row)).agg(F.sort_array(F.collect_list(license_found)).alias("_licenses"))
    none = F.array().cast(by_row.schema["_licenses"].dataType)
    joined = stored.alias("s").join(by_row.withColumnRenamed(row, "_found_row").alias("f"), F.col(f"s.{row}") == F.col("f._found_row"), "left")
    return joined.select(
        *[F.col(f"s.`{c}`") for c in docs.columns if c != text_col],
        F.col(f"s.{scan}.n_words").alias("n_words"),
        F.coalesce("f._licenses", none).alias("licenses"),
    )
