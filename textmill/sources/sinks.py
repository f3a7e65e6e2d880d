"""Text sinks that replace their output folder, with a guard against eating the input."""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.sources.text_folders import LINES_PER_FILE, Store


class OutputOverlapsInput(ValueError):
    """Raised when an output folder equals or contains a file the job reads."""


def _qualified(location: str, encoded: bool) -> str:
    """``location`` with its file system named, special characters as they are, and no ``..`` left.

    Spark lists input files as encoded URIs; a caller's path is taken literally.
    """
    spark = SparkSession.active()
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(location)) if encoded else jvm.org.apache.hadoop.fs.Path(location)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{posixpath.normpath(uri.getPath())}"


def check_output(output: str, inputs: Iterable[DataFrame | str]) -> None:
    """Refuse ``output`` when it equals or contains any input file or folder.

    Overwriting a folder deletes it first, so writing into a folder that holds
    the input would destroy the input before it is read.
    """
    out = _qualified(output, encoded=False)
    for source in inputs:
        if isinstance(source, str):
            held = {_qualified(source, encoded=False)}
        else:
            files = source.inputFiles()
            folders = {f.rpartition("/")[0] for f in files}
            # A file can only equal the output if its folder is the output's parent.
            held = {_qualified(f, encoded=True) for f in folders}
            if posixpath.dirname(out) in held:
                held |= {_qualified(f, encoded=True) for f in files}
        for found in held:
            if found == out or found.startswith(out.rstrip("/") + "/"):
                raise OutputOverlapsInput(f"output folder {output} holds input {found}")


def render_fields(cols: Sequence[Column | str], sep: str = "\t") -> Column:
    """Join fields with ``sep``, unquoted; a null field renders as ''."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def text_sink(
    df: DataFrame,
    path: str,
    cols: Sequence[Column | str] | None = None,
    sep: str = "\t",
    inputs: Iterable[DataFrame | str] = (),
) -> None:
    """Replace ``path`` with UTF-8 text, one line per row: the fields joined by ``sep``.

    With a single column the line is that column alone.
    """
    check_output(path, [df, *inputs])
    fields = list(cols) if cols is not None else list(df.columns)
    lines = df.select(render_fields(fields, sep).alias("value"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", LINES_PER_FILE).text(path)


def read_text_output(spark: SparkSession, path: str) -> DataFrame:
    """The lines that ``text_sink`` wrote, exactly: ``value``.

    Readers of single lines drop a U+FEFF at the start of a file, which may
    belong to the first value.  So files are read whole, each by one task; the
    sink limits their lines.
    """
    pieces = F.split("value", "\n", -1)
    written = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    return spark.read.text(path, wholetext=True).select(F.explode(written).alias("value"))


def routed_text_sink(df: DataFrame, path: str, line: Column, route: Column, inputs: Iterable[DataFrame | str] = ()) -> None:
    """Write text lines to files named by ``route``: those of 'a/b/C' go to ``path/a/b/C-r-00000`` and so on.

    ``path`` must not exist yet.  Spark writes a folder for every route under
    ``path/_routes``; its files are then renamed, which moves no data on a file
    system but copies them on an object store.  Routes must be usable as
    relative file names.
    """
    check_output(path, [df, *inputs])
    store = Store(df.sparkSession, path)
    if store.exists(""):
        raise FileExistsError(f"output folder {path} exists")
    # Spark's folder for a long route would exceed what a name may have, so it is named by a hash.
    folder = F.when(F.octet_length("route") > 80, F.md5("route")).otherwise(F.col("route"))
    routed = df.select(line.alias("line"), route.alias("route")).withColumn("folder", folder)
    long = {r.folder: r.route for r in routed.filter("folder != route").select("folder", "route").distinct().collect()}
    partitioned_text_sink(routed.select("line", "folder"), f"{path}/_routes", "line", ["folder"])
    numbers: Counter[str] = Counter()
    moves = []
    for file in store.files("_routes"):
        name = unquote(file.partition("/")[0].partition("=")[2])
        name = long.get(name, name)
        moves.append((f"_routes/{file}", f"{name}-r-{numbers[name]:05d}"))
        numbers[name] += 1
    store.move_all(moves)
    store.remove_own("_routes")


def partitioned_text_sink(
    df: DataFrame,
    path: str,
    line: Column | str,
    by: Sequence[str],
    inputs: Iterable[DataFrame | str] = (),
    rebalance: bool = True,
) -> None:
    """Replace ``path`` with text lines routed into ``col=value`` folders by ``by``.

    With ``rebalance`` the rows are shuffled by the partition columns with a
    rebalance hint: adaptive execution then splits hot partitions into several
    tasks and merges small ones, so one busy folder does not become one huge
    task and quiet folders do not become many tiny files.  Pass
    ``rebalance=False`` when the frame is already sorted with ``by`` first, to
    keep that order inside the files.
    """
    check_output(path, [df, *inputs])
    line_col = F.col(line) if isinstance(line, str) else line
    out = df.select(line_col.alias("value"), *by)
    if rebalance:
        out = out.hint("rebalance", *by)
    out.write.mode("overwrite").partitionBy(*by).text(path)
