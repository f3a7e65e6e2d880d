"""Jobs over plain-text lines: word counts, distinct words, rankings and whole files.

Each report takes a folder of tables and reads ``corpus_lines`` from it.  Jobs
that write text take an explicit output folder; the report versions write to
a fresh folder in the session's work area and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.operators import ordering, sketches, words
from textmill.operators.joins import broadcast_if_small
from textmill.plans.sql_parts import WORDS
from textmill.session import fresh_dir, materialize
from textmill.sources.files import many_small_files, positioned_lines, text_scan
from textmill.sources.sinks import check_output, read_text_output, text_sink
from textmill.sources.tables import read_lines

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt FROM (SELECT unnest({WORDS}) AS word FROM corpus_lines) GROUP BY word
"""

DISTINCT_WORDS_SQL = f"""
SELECT DISTINCT word FROM (SELECT unnest({WORDS}) AS word FROM corpus_lines)
"""

WORD_COUNT_RANKED_SQL = f"""
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS pos FROM ({WORD_COUNT_SQL})
"""

WORD_COUNT_BUCKETED_SORT_SQL = f"""
SELECT bucket, word, cnt, row_number() OVER (PARTITION BY bucket ORDER BY cnt DESC, word) AS pos
FROM (SELECT word, cnt, CAST(CASE WHEN cnt >= 68 THEN 2 WHEN cnt >= 34 THEN 1 ELSE 0 END AS INTEGER) AS bucket
      FROM ({WORD_COUNT_SQL}))
"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT path, word, count(*) AS cnt FROM (SELECT path, unnest({WORDS}) AS word FROM corpus_lines) GROUP BY path, word
"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT path, word, cnt, rank FROM (
  SELECT path, word, cnt, row_number() OVER (PARTITION BY path ORDER BY cnt DESC, word) AS rank
  FROM ({WORD_COUNT_PER_FILE_SQL})
) WHERE rank <= 10
"""

WORD_PAIR_COUNT_SQL = f"""
WITH t AS (SELECT {WORDS} AS tk FROM corpus_lines),
p AS (SELECT unnest(list_zip(tk[1:len(tk)-1], tk[2:len(tk)])) AS z FROM t WHERE len(tk) >= 2)
SELECT z[1] AS first, z[2] AS second, count(*) AS cnt FROM p GROUP BY 1, 2
"""

CORPUS_TOKEN_OCCURRENCES_SQL = f"""
SELECT path, "offset", unnest({WORDS}) AS word FROM corpus_lines
"""

WHOLE_FILE_READ_SQL = """
SELECT path, string_agg(value || chr(10), '' ORDER BY "offset") AS content FROM corpus_lines GROUP BY path
"""

INVERTED_INDEX_SQL = f"""
SELECT word, count(*) AS files, list({{'path': path, 'cnt': cnt}} ORDER BY path) AS postings
FROM ({WORD_COUNT_PER_FILE_SQL}) GROUP BY word
"""

CORPUS_LINE_DEDUP_REPORT_SQL = """
SELECT * FROM (SELECT path, "offset", value, min("offset") OVER (PARTITION BY path, value) AS first_offset FROM corpus_lines)
WHERE "offset" > first_offset
"""


def parse_count_text(lines: DataFrame) -> DataFrame:
    """Parse 'word<TAB>cnt' lines back into ``(word, cnt)``, splitting at the last tab.

    Words may hold tabs themselves, so only the last tab separates the count.
    """
    v = F.col("value")
    count_text = F.substring_index(v, "\t", -1)
    word = v.substr(F.lit(1), F.length(v) - F.length(count_text) - 1)
    return lines.select(word.alias("word"), count_text.cast("bigint").alias("cnt"))


def write_word_count(lines: DataFrame, out_dir: str) -> None:
    """Count the words of ``lines`` and replace ``out_dir`` with 'word<TAB>cnt' lines."""
    text_sink(words.word_count(lines), out_dir, ["word", "cnt"], sep="\t", inputs=[lines])


def read_word_count(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read a word count text folder back into typed ``(word, cnt)`` rows."""
    return parse_count_text(read_text_output(spark, out_dir))


def write_distinct_words(lines: DataFrame, out_dir: str) -> None:
    """Replace ``out_dir`` with each distinct word of ``lines`` on its own line."""
    text_sink(words.distinct_words(lines), out_dir, ["word"], inputs=[lines])


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the corpus, written as text and returned as read back from it."""
    out = fresh_dir(spark, "word_count")
    write_word_count(read_lines(spark, tables_dir, "corpus_lines"), out)
    return read_word_count(spark, out)


def word_count_text_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows parsed from the word count's text output, so later jobs can use it."""
    out = fresh_dir(spark, "word_count_text")
    write_word_count(read_lines(spark, tables_dir, "corpus_lines"), out)
    return read_word_count(spark, out)


def distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words of the corpus, written as text and returned as read back from it."""
    out = fresh_dir(spark, "distinct_words")
    write_distinct_words(read_lines(spark, tables_dir, "corpus_lines"), out)
    return read_text_output(spark, out).select(F.col("value").alias("word"))


def word_count_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All words by frequency, most frequent first, with their 1-based rank ``pos``."""
    counts = words.word_count(read_lines(spark, tables_dir, "corpus_lines"))
    ranked = ordering.number_rows(counts, [F.col("cnt").desc(), F.col("word").asc()], label="word-rank")
    return ranked.select("word", "cnt", "pos")


def write_bucketed_word_counts(counts: DataFrame, out_dir: str, inputs=()) -> None:
    """Replace ``out_dir`` with one folder per count range, lines in position order.

    The rows are range-partitioned and sorted by bucket, count descending and
    word, and written without another shuffle, so the part files of each
    bucket folder, taken in name order, hold the lines in position order.
    """
    check_output(out_dir, [counts, *inputs])
    with_bucket = counts.withColumn("bucket", ordering.range_bucket("cnt"))
    ordered = with_bucket.orderBy(*ordering.bucket_order("cnt", "word"))
    ordered.select(F.concat_ws("\t", "word", F.col("cnt").cast("string")).alias("value"), "bucket").write.mode(
        "overwrite"
    ).partitionBy("bucket").text(out_dir)


def word_count_bucketed_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts split into the three fixed count ranges, each ordered by count descending."""
    lines = read_lines(spark, tables_dir, "corpus_lines")
    # The counts feed both the bucket files and the positions: count once.
    counts = materialize(words.word_count(lines), "word-counts")
    write_bucketed_word_counts(counts, fresh_dir(spark, "word_count_buckets"), inputs=[lines])
    ranked = ordering.bucketed_sort(counts, "cnt", tie="word")
    return ranked.select("bucket", "word", "cnt", "pos")


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts for each text file separately."""
    return words.word_count_per_file(read_lines(spark, tables_dir, "corpus_lines"))


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each file, ties broken by word, with their rank."""
    counts = words.word_count_per_file(read_lines(spark, tables_dir, "corpus_lines"))
    return words.top_k_per_group(counts, "path", k=k).select("path", "word", "cnt", F.col("rank").cast("int"))


def word_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each pair of adjacent words within a line, over the whole corpus."""
    return words.count_word_pairs(read_lines(spark, tables_dir, "corpus_lines"))


def corpus_token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence: the line's ``path`` and ``offset`` and the ``word``."""
    return words.explode_tokens(read_lines(spark, tables_dir, "corpus_lines"), keep=("path", "offset"))


def render_files(lines: DataFrame, out_dir: str, names_dir: str) -> None:
    """Write one text file per ``path`` holding its lines in offset order, each ending in LF.

    Rows are hash-partitioned by file, so each file is written by exactly one
    task, and sorted by offset inside the task.  A path may be longer than a
    folder name can be, so the files land in ``file=<hash of the path>``
    folders, and ``names_dir`` becomes a Parquet table of ``file, path``.
    """
    check_output(out_dir, [lines])
    check_output(names_dir, [lines])
    named = lines.withColumn("file", F.coalesce(F.sha2("path", 256), F.lit("unnamed")))
    named.select("file", "path").distinct().write.mode("overwrite").parquet(names_dir)
    ordered = named.repartition("file").sortWithinPartitions("file", "offset")
    ordered.select("value", "file").write.mode("overwrite").partitionBy("file").text(out_dir)


def read_rendered_files(spark: SparkSession, out_dir: str, names_dir: str) -> DataFrame:
    """Read files written by ``render_files`` back whole: ``(path, content)``."""
    files = many_small_files(spark, out_dir, "value string, file string")
    names = broadcast_if_small(spark.read.parquet(names_dir), ["file", "path"])
    return files.join(names, "file").select("path", F.col("value").alias("content"))


def read_rendered_lines(spark: SparkSession, out_dir: str, names_dir: str) -> DataFrame:
    """Read files written by ``render_files`` line by line: ``(path, offset, value)``, the offset in bytes."""
    lines = positioned_lines(spark, out_dir, "value string, file string").drop("path")
    names = broadcast_if_small(spark.read.parquet(names_dir), ["file", "path"])
    return lines.join(names, "file").select("path", "offset", "value")


def whole_file_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the corpus as one file per path, then read each file back whole."""
    out = fresh_dir(spark, "rendered_files")
    render_files(read_lines(spark, tables_dir, "corpus_lines"), out, out + "-names")
    return read_rendered_files(spark, out, out + "-names")


def count_words_in_files(spark: SparkSession, path: str) -> DataFrame:
    """Word counts of the text files in a folder: ``(word, cnt)``."""
    return words.word_count(text_scan(spark, path))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words, within 2% of the exact count."""
    tokens = words.explode_tokens(read_lines(spark, tables_dir, "corpus_lines"))
    return sketches.approx_distinct(tokens, "word", name="distinct_words")


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Words holding at least ``share`` of all tokens, with their counts."""
    lines = read_lines(spark, tables_dir, "corpus_lines")
    total = lines.agg(words.total_tokens(lines).alias("n")).first()["n"] or 0
    return sketches.heavy_hitters(words.word_count(lines), total, share)


def write_inverted_index(lines: DataFrame, out_dir: str) -> None:
    """Replace ``out_dir`` with a Parquet table of ``word, files, postings``.

    ``postings`` lists the files that hold the word, by path, with the word's
    occurrences in each.  Words are counted per file before they are gathered,
    so a word's row grows with the files and not with its occurrences.
    """
    check_output(out_dir, [lines])
    postings = F.sort_array(F.collect_list(F.struct("path", "cnt")))
    counts = words.word_count_per_file(lines)
    counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"), postings.alias("postings")).write.mode("overwrite").parquet(out_dir)


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search index of the corpus: for every word the files that hold it, and how often."""
    out = fresh_dir(spark, "inverted_index")
    write_inverted_index(read_lines(spark, tables_dir, "corpus_lines"), out)
    return spark.read.parquet(out)


def corpus_line_dedup_report(spark: SparkSession, tables_dir: str, slice_bytes: int = 1 << 22) -> DataFrame:
    """Lines that repeat an earlier line of their file, with the offset of the first one.

    A hash that comes once shows that a line doesn't repeat, so most text is
    never sorted; only lines of equal hashes are compared.  A value may fill most
    of a huge file, so its lines are looked up slice by slice of the file.
    """
    lines = read_lines(spark, tables_dir, "corpus_lines").withColumn("hash", F.xxhash64("path", "value"))
    hashes = lines.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    # Written first, so that the join knows how few they are.
    likely = lines.join(materialize(hashes, "repeated-hashes"), "hash", "left_semi").drop("hash")
    likely = materialize(likely, "repeated-lines").withColumn("slice", F.floor(F.col("offset") / slice_bytes))
    slices = likely.groupBy("path", "value", "slice").agg(F.min("offset").alias("low"))
    firsts = slices.select("path", "value", "slice", F.min("low").over(Window.partitionBy("path", "value")).alias("first_offset"))
    repeats = likely.join(firsts, ["path", "value", "slice"]).filter(F.col("offset") > F.col("first_offset"))
    return repeats.select("path", "offset", "value", "first_offset")
