"""Landed files: listing, parsing into labelled items, and parse failures.

Files are a DataFrame (path, modificationTime, length, content), as Spark's
binaryFile source yields it.  Plain text is parsed with built-in expressions;
HTML and PDF go through small per-file Python helpers in Arrow batches.  Callers
add parsers for other file types, or replace these, by file extension.  A file
that cannot be parsed becomes a failure row instead of stopping the run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.parsers import ParseError, parse_html, parse_pdf
from lectern.functions.text import extension, file_name, stem
from lectern.sources.folder import FolderSource, microseconds

TEXT_EXTENSIONS = ("txt",)
HTML_EXTENSIONS = ("html", "htm")
PDF_EXTENSIONS = ("pdf",)
SUPPORTED = TEXT_EXTENSIONS + HTML_EXTENSIONS + PDF_EXTENSIONS

Parser = Callable[[bytes], list[tuple[str, str]]]
"""Turns a file's content into its items: (label, text) in order."""

ParserFactory = Callable[[], Parser]
"""Builds a parser once per task, so that what it loads is loaded once."""

PARSERS: dict[str, ParserFactory] = {
    **dict.fromkeys(HTML_EXTENSIONS, lambda: parse_html),
    **dict.fromkeys(PDF_EXTENSIONS, lambda: parse_pdf),
}

ITEM_COLUMNS = ["path", "title", "item_index", "label", "text"]


def read_landing_files(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    modified_after: datetime | None = None,
) -> DataFrame:
    """All files under `folder`, at any depth: path, modificationTime, length, content.

    Empty files and names starting with "_" or "." are files like others.  `glob` selects by
    file name and `modified_after` by time, to the microsecond, before any content is read;
    a time without a zone is in UTC.
    """
    spark.dataSource.register(FolderSource)
    reader = spark.read.format(FolderSource.name())
    if glob:
        reader = reader.option("glob", glob)
    if modified_after is not None:
        reader = reader.option("modified_after", str(microseconds(modified_after)))
    return reader.load(folder)


def _named(files: DataFrame) -> DataFrame:
    name = file_name("path")
    return files.withColumn("_name", name).withColumn("_ext", extension(F.col("_name")))


def list_source_files(files: DataFrame) -> DataFrame:
    """Every landed file: path, file_name, extension, length, modificationTime, content_md5."""
    named = _named(files)
    return named.select(
        "path",
        F.col("_name").alias("file_name"),
        F.col("_ext").alias("extension"),
        "length",
        "modificationTime",
        F.md5("content").alias("content_md5"),
    )


def _valid_utf8(content) -> F.Column:
    return F.is_valid_utf8(content.cast("string"))


def parse_text_files(files: DataFrame) -> DataFrame:
    """Items of .txt files: one "text" item per line, cut only at "\\n".

    Empty lines and the piece after a final "\\n" are items too; "\\r" stays in
    the text.  One leading byte-order mark is dropped.  Files that are not
    valid UTF-8 give no items (see parse_failures).  All built-in expressions.
    """
    named = _named(files).where(
        F.col("_ext").isin(*TEXT_EXTENSIONS) & (F.col("length") > 0) & _valid_utf8(F.col("content"))
    )
    text = F.regexp_replace(F.col("content").cast("string"), "^\\x{FEFF}", "")
    return named.select(
        "path",
        stem(F.col("_name")).alias("title"),
        F.posexplode(F.split(text, "\n", -1)).alias("item_index", "text"),
    ).select("path", "title", F.col("item_index").cast("int"), F.lit("text").alias("label"), "text")


_PARSED = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("item_index", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


FILES_AT_ONCE = 64
"""Files whose items a task holds at a time; items take many times a file's size."""


def _parse_batches(parsers: Mapping[str, ParserFactory]):
    def run(batches):
        schema = pa.schema(
            [
                ("path", pa.string()),
                ("title", pa.string()),
                ("item_index", pa.int32()),
                ("label", pa.string()),
                ("text", pa.string()),
                ("error", pa.string()),
            ]
        )
        built: dict[str, Parser] = {}
        for batch in (b.slice(at, FILES_AT_ONCE) for b in batches for at in range(0, b.num_rows, FILES_AT_ONCE)):
            cols = {k: [] for k in schema.names}
            paths = batch.column("path").to_pylist()
            titles = batch.column("_title").to_pylist()
            exts = batch.column("_ext").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, title, ext, content in zip(paths, titles, exts, contents):
                if ext not in built:
                    built[ext] = parsers[ext]()
                try:
                    items = built[ext](content)
                    error = None
                except ParseError as err:
                    items, error = [], str(err)
                except UnicodeDecodeError:
                    items, error = [], "encoding"
                except Exception as err:  # any other parser failure is reported, not raised
                    items, error = [], "unreadable" if ext == "pdf" else f"error: {type(err).__name__}"
                if error is not None:
                    rows = [(None, None, None, error)]
                else:
                    rows = [(i, label, text, None) for i, (label, text) in enumerate(items)]
                for i, label, text, err in rows:
                    cols["path"].append(path)
                    cols["title"].append(title)
                    cols["item_index"].append(i)
                    cols["label"].append(label)
                    cols["text"].append(text)
                    cols["error"].append(err)
            yield pa.RecordBatch.from_pydict(cols, schema=schema)

    return run


def _parse_markup(files: DataFrame, parsers: Mapping[str, ParserFactory]) -> DataFrame:
    """Items, or an error, of the files that have a parser, dealt evenly over the cluster."""
    named = _named(files).where(F.col("_ext").isin(*parsers) & (F.col("length") > 0))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return named.select("path", stem(F.col("_name")).alias("_title"), "_ext", "content").repartition(tasks).mapInArrow(
        _parse_batches(parsers), _PARSED
    )


def _built_in(extensions: tuple[str, ...]) -> dict[str, ParserFactory]:
    return {e: PARSERS[e] for e in extensions}


def parse_html_files(files: DataFrame) -> DataFrame:
    """Items of .html/.htm files: p as text, h1 as title, h2-h6 as section_header, li, footer."""
    return _parse_markup(files, _built_in(HTML_EXTENSIONS)).where(F.col("error").isNull()).select(*ITEM_COLUMNS)


def parse_pdf_files(files: DataFrame) -> DataFrame:
    """Items of .pdf files: the text layer's paragraphs in reading order, titled by the file stem."""
    return _parse_markup(files, _built_in(PDF_EXTENSIONS)).where(F.col("error").isNull()).select(*ITEM_COLUMNS)


def parse_outcomes(files: DataFrame, parsers: Mapping[str, ParserFactory] | None = None) -> DataFrame:
    """What every file gives when parsed once: its items, or one row with an `error` instead.

    Parsers are chosen by extension (case ignored); `parsers` adds some by lower-case extension,
    or replaces the built-in ones.  Columns: path, title (file stem), item_index, label, text,
    error.  Errors: empty (length 0), unsupported (no parser for the extension), encoding (text
    not valid UTF-8), unreadable (a PDF that cannot be opened or decoded), and what a parser of
    the caller's own fails with.  A file that parses but holds no text gives no row.
    """
    parsers = {**PARSERS, **(parsers or {})}
    plain = files.where(~_has_extension(parsers))
    encoded = F.col("_ext").isin(*TEXT_EXTENSIONS)
    error = (
        F.when(F.col("length") == 0, "empty")
        .when(~F.col("_ext").isin(*TEXT_EXTENSIONS, *parsers), "unsupported")
        .when(encoded & ~F.col("_ext").isin(*parsers) & ~_valid_utf8(F.col("content")), "encoding")
    )
    failed = _named(files).select("path", error.alias("error")).where("error is not null")
    found = parse_text_files(plain).unionByName(failed, allowMissingColumns=True)
    return found.unionByName(_parse_markup(files, parsers)).select(*ITEM_COLUMNS, "error")


def items_of(outcomes: DataFrame) -> DataFrame:
    return outcomes.where("error is null").select(*ITEM_COLUMNS)


def failures_of(outcomes: DataFrame) -> DataFrame:
    return outcomes.where("error is not null").select("path", F.col("error").alias("reason"))


def parse_documents(files: DataFrame, parsers: Mapping[str, ParserFactory] | None = None) -> DataFrame:
    """Items of every file that `parse_outcomes` can parse: path, title, item_index, label, text."""
    return items_of(parse_outcomes(files, parsers))


def parse_failures(files: DataFrame, parsers: Mapping[str, ParserFactory] | None = None) -> DataFrame:
    """Files that `parse_outcomes` cannot parse, with the reason."""
    return failures_of(parse_outcomes(files, parsers))


def _has_extension(extensions) -> F.Column:
    return F.coalesce(extension(file_name("path")).isin(*extensions), F.lit(False))
