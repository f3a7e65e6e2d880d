"""Licence scans against a plain search for the fixed phrases, and hand-worked overlaps.

All texts are made up for the test.
"""

from __future__ import annotations

import random
import re

from textmill.llm import licenses


def plain(text):
    """Places of the fixed phrases, found word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for label, phrase in licenses.FIXED:
        own = phrase.split()
        found += [(i, i + len(own), label) for i in range(len(words)) if words[i : i + len(own)] == own]
    return len(words), sorted(found)


def labels(df):
    return {r.doc_id: [d.label for d in r.licenses] for r in df.collect()}


def test_fixed_phrases_match_plain_search(documents):
    rng = random.Random(4)
    parts = ["Under the", "MIT", "license", "Apache License,", "version", "2.0", "CC BY-NC", "cc-by", "nc", "é", "\n", "--", "x", "İ", "\x00"]
    texts = [None, "", " -- ", "cc by nc cc by nc", "CC BY-NC 4.0"]
    texts += [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(150)]
    texts.append("word, " * 60_000 + "Released under the MIT License. " * 500)
    rows = list(enumerate(texts)) + [(3, texts[3])]
    result = licenses.find_licenses(documents(rows).repartition(3)).collect()
    assert len(result) == len(rows)
    for r in result:
        found = sorted((d.start, d.end, d.label) for d in r.licenses if d.fixed)
        assert (r.n_words, found) == plain(texts[r.doc_id]), texts[r.doc_id]


def test_longer_and_surer_detections_win(documents):
    texts = [
        "This work is licensed under the GNU General Public License, version 3.",
        "see the GNU Lesser General Public License for more",
        "CC BY-NC-SA 4.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Mit Lizenz und mit Apache gesprochen",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "the Artistic License and the GPL v2 or later",
    ]
    assert labels(licenses.find_licenses(documents(list(enumerate(texts))))) == {
        0: ["gpl-3"], 1: ["lgpl"], 2: ["cc-by-nc", "cc-by-nc-sa"], 3: ["apache-2"], 4: [], 5: ["mit"], 6: ["artistic", "gpl-2"],
    }


def shortest_readings(pattern):
    """All texts that a signature's pattern stands for, with optional parts left out and one letter for each class."""
    pattern = re.sub(r"\[(.)[^\]]*\]", r"\1", pattern.replace("(?= )", "").replace("\\S+", "x"))
    group = re.search(r"\(\?:([^()]*)\)(\?|\{1,12\})?", pattern)
    if not group:
        return {re.sub(r".\?", "", pattern)}
    choices = [""] if group[2] == "?" else group[1].split("|")
    return set().union(*[shortest_readings(pattern[: group.start()] + c + pattern[group.end() :]) for c in choices])


def test_every_match_holds_its_keyword():
    """Otherwise the search for keywords would hide matches."""
    assert len(licenses.signatures()) > 200
    for rule in licenses.signatures():
        for text in shortest_readings(rule.pattern):
            assert rule.keyword in text and re.search(rule.pattern, text + " "), (rule, text)


def test_clashing_columns_and_empty_table(spark, documents):
    assert licenses.find_licenses(documents([])).count() == 0
    names = ["row", "rule", "start", "end", "_row", "_scan", "_licenses", "_found_row", "priority", "found", "before"]
    docs = spark.createDataFrame([(1, "the MIT License", *range(len(names)))], ["doc_id", "text", *names])
    found = licenses.find_licenses(docs).first()
    assert [found[n] for n in names] == list(range(len(names))) and found.licenses[0].label == "mit"
