"""The command line runs the jobs from plain text files to text folders (made-up input)."""

from __future__ import annotations

import os
import tempfile

from textmill.cli import run


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def read_lines(folder):
    out = []
    for root, _, files in os.walk(folder):
        for f in sorted(files):
            if f.startswith("part-"):
                with open(os.path.join(root, f), encoding="utf-8") as fh:
                    out.extend(fh.read().splitlines())
    return sorted(out)


def test_wordcount_and_lookup_from_text(spark):
    root = tempfile.mkdtemp(prefix="cli-")
    write(root + "/text", "a.txt", ["b a  b", " B a\tb "])
    run(["wordcount", root + "/text", root + "/wc"], spark)
    assert read_lines(root + "/wc") == sorted(["B\t1", "a\t1", "a\tb\t1", "b\t2"])
    write(root + "/students", "s.csv", ["1,Zoe", "1,Anna", "2,Bo", "2,\t"])
    write(root + "/exams", "e.csv", ["1,math,90", "2,art,1", "1,art,75,late"])
    run(["lookup", root + "/students", root + "/exams", root + "/lk"], spark)
    assert read_lines(root + "/lk") == sorted(["1,Anna,math,90", "1,Anna,art,75"])
    run(["etl", root + "/text", root + "/etl"], spark)
    assert read_lines(root + "/etl") == []
