"""Readers for landed delimited files.

Files are read as text with Spark's CSV source and cast by a declared schema,
so codes keep their leading zeros and bad values become NULL instead of
failing the load. Column names are normalised to snake_case on load.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text tokens read as missing values in landed delimited files.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
# Spark jobs that look into files side by side.
FILES_AT_ONCE = 8


def snake_case(name: str) -> str:
    """'LoanNumber' -> 'loan_number', 'STATE_NAME' -> 'state_name', 'Area Title' -> 'area_title'."""
    s = re.sub(r"[^0-9A-Za-z]+", "_", name.strip())
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    return re.sub(r"_+", "_", s).strip("_").lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; fail if two names collide."""
    names = [snake_case(c) for c in df.columns]
    seen = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def null_tokens_to_null(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Text columns holding a missing-value token become NULL."""
    toks = list(tokens)
    if not toks:
        return df
    return df.select(*[
        F.when(F.col(f"`{f.name}`").isin(toks), F.lit(None).cast("string"))
        .otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields])


def _cast(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return c
    if isinstance(target, T.StringType):
        return c.cast("string")
    if isinstance(target, T.IntegralType) and isinstance(source, T.StringType):
        # '4321.0' is a whole number written as a float by earlier tools; decimals are slow, so only such text takes them.
        whole = F.trim(c).try_cast("decimal(38,10)")
        return F.coalesce(F.trim(c).try_cast(target), F.when(whole == F.floor(whole), whole.try_cast(target)))
    if isinstance(target, (T.DoubleType, T.FloatType)):
        v = c.try_cast(target)
        return F.when(~F.isnan(v), v)
    return c.try_cast(target)


def cast_to_schema(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Select the declared columns in order, cast without failing; absent columns are NULL.

    NaN in floating columns becomes NULL, so it cannot pass a ``> 0`` filter.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in types:
            cols.append(_cast(F.col(f"`{f.name}`"), types[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols += [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return df.select(*cols)


def source_filename() -> Column:
    """Base name of the file a row came from; Spark gives it percent-encoded, with '+' as it is."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def literal_path(path: str) -> str:
    """A path that Spark's readers take as it is, though it holds characters of a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def _csv_reader(spark: SparkSession, sep: str, multi_line: bool) -> DataFrameReader:
    return (spark.read.option("header", True).option("sep", sep).option("quote", '"')
            .option("escape", '"').option("inferSchema", False)
            .option("multiLine", multi_line).option("mode", "PERMISSIVE"))


def scan_csv(spark: SparkSession, paths: str | Sequence[str], sep: str = ",",
             schema: T.StructType | None = None, with_filename: bool = False,
             multi_line: bool = False, null_tokens: Sequence[str] = NULL_TOKENS,
             header: Sequence[str] | None = None) -> DataFrame:
    """Read headed delimited text as strings, normalise names, map NA tokens, cast by ``schema``.

    Doubled quotes inside quoted fields are unescaped; invalid UTF-8 bytes
    become U+FFFD. All files in one call must share a header; see
    ``scan_csv_by_header`` for files whose columns differ. A path may be a
    pattern; ``literal_path`` names a file whose name looks like one. With a known
    ``header`` no file is opened to look it up.
    """
    reader = _csv_reader(spark, sep, multi_line)
    if header is not None:
        reader = reader.schema(T.StructType([T.StructField(name, T.StringType()) for name in header]))
    df = reader.csv(paths if isinstance(paths, str) else list(paths))
    if with_filename:
        df = df.withColumn("filename", source_filename())
    df = null_tokens_to_null(normalize_columns(df), null_tokens)
    return cast_to_schema(df, schema, keep_extra=True) if schema is not None else df


def scan_delimited(spark: SparkSession, path: str, sep: str = "|",
                   schema: T.StructType | None = None) -> DataFrame:
    """A lookup file with another separator, such as the pipe-separated state list."""
    return scan_csv(spark, path, sep=sep, schema=schema)


def _lines_are_records(spark: SparkSession, path: str, sep: str) -> bool:
    """Whether every line of a file is a record by itself, as when no quoted field holds a line break.

    Tasks can then share the file. Lines that readers of lines and of whole
    files may take differently, such as those with stray quotes, count as none.
    """
    field = rf'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^"\r{re.escape(sep)}]*+)'
    line, returns = F.col("value"), F.col("value").endswith("\r")
    record = line.rlike(rf"\A{field}(?:{re.escape(sep)}{field})*+\r?\z") & line.rlike(r"[^\x00-\x20]")
    found = spark.read.option("lineSep", "\n").text(path).agg(
        F.every(line.isin("", "\r") | record).alias("whole"), F.every(returns).alias("all"), F.some(returns).alias("any")).first()
    return bool(found["whole"]) and found["all"] == found["any"]


def scan_csv_by_header(spark: SparkSession, paths: Sequence[str], sep: str = ",",
                       schema: T.StructType | None = None, with_filename: bool = True,
                       multi_line: bool = False) -> DataFrame:
    """Read the named files, whose headers may differ, aligning columns by name.

    Spark's CSV reader aligns files by position, so files are grouped by header
    and each group is read on its own; the groups are stacked by name, new
    columns widening the table. Only the first line of a file is read for its
    header. With ``multi_line`` quoted fields may hold line breaks; a file that has
    any is read by one task, others are shared out. Paths are taken literally.
    """
    reader = _csv_reader(spark, sep, multi_line=False)
    files = [literal_path(path) for path in paths]
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        headers = pool.map(lambda path: tuple(reader.csv(path).columns), files)
        broken = pool.map(lambda path: multi_line and not _lines_are_records(spark, path, sep), files)
        layouts = list(zip(headers, broken))
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for layout, path in zip(layouts, files):
        groups.setdefault(layout, []).append(path)
    # A file without any line has no columns and no rows.
    frames = [scan_csv(spark, group, sep=sep, with_filename=with_filename, multi_line=whole, null_tokens=(), header=header)
              for (header, whole), group in sorted(groups.items()) if header or len(groups) == 1]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    out = null_tokens_to_null(out)
    return cast_to_schema(out, schema, keep_extra=True) if schema is not None else out


def list_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """(path, filename) of the files under ``path`` whose names match; their contents are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select("path", F.substring_index("path", "/", -1).alias("filename"))


def with_source_filename(df: DataFrame, column: str = "filename") -> DataFrame:
    """Tag each row of a file-based DataFrame with its file's base name."""
    return df.withColumn(column, source_filename())
