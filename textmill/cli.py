"""Command line: run a line job from input text files to an output folder.

    python -m textmill wordcount <in> <out>
    python -m textmill distinct  <in> <out>
    python -m textmill max       <in> <out>
    python -m textmill sort      <in> <out>
    python -m textmill join      <students> <exams> <out>
    python -m textmill lookup    <students> <exams> <out>
    python -m textmill etl       <in> <out>

Inputs are files, folders or globs of UTF-8 text.  Each job replaces its
output folder and refuses one that holds an input; bad lines are written to
``<out>-quarantine``.  Run it with ``spark-submit`` on a cluster, or directly
for a local session.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from textmill.operators import joins
from textmill.plans import corpus, frequencies, logs, numbers, roster
from textmill.session import build_session
from textmill.sources.files import text_scan


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with an order key in the ``offset`` column.

    Plain text carries no byte offsets, so the key is the line's split start
    and position inside the split, which orders the lines of each file.
    """
    return text_scan(spark, path, with_order=True).withColumnRenamed("line_key", "offset")


def run(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command line and run one job; ``spark`` defaults to a recommended session."""
    parser = argparse.ArgumentParser(prog="textmill", description="Batch jobs over text lines.")
    parser.add_argument("job", choices=["wordcount", "distinct", "max", "sort", "join", "lookup", "etl"])
    parser.add_argument("paths", nargs="+", help="input path(s) followed by the output folder")
    args = parser.parse_args(argv)
    two_inputs = args.job in ("join", "lookup")
    if len(args.paths) != (3 if two_inputs else 2):
        parser.error("expected <students> <exams> <out>" if two_inputs else "expected <in> <out>")
    spark = spark or build_session()
    out = args.paths[-1]
    quarantine = out.rstrip("/") + "-quarantine"
    if args.job == "wordcount":
        corpus.write_word_count(_lines(spark, args.paths[0]), out)
    elif args.job == "distinct":
        corpus.write_distinct_words(_lines(spark, args.paths[0]), out)
    elif args.job == "max":
        numbers.write_max_value(_lines(spark, args.paths[0]), out, quarantine)
    elif args.job == "sort":
        frequencies.write_bucketed_sort(_lines(spark, args.paths[0]), out, quarantine)
    elif args.job == "join":
        students = joins.comma_fields(_lines(spark, args.paths[0]))
        exams = joins.comma_fields(_lines(spark, args.paths[1]))
        roster.write_student_exam_join(students, exams, out, quarantine)
    elif args.job == "lookup":
        students = joins.comma_fields(_lines(spark, args.paths[0]))
        exams = joins.comma_fields(_lines(spark, args.paths[1]))
        roster.write_lookup_join(students, exams, out, quarantine)
    elif args.job == "etl":
        logs.write_log_etl(_lines(spark, args.paths[0]), out, quarantine)


if __name__ == "__main__":
    run()
