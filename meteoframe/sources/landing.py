"""Landing CSV files, one row per text line, parsed with each file's own header.

The landing zone keeps delivered files as ``(file_id, path, arrived_at,
line_no, line)`` rows. Parsing is a Spark job: headers (line 1 of each file)
are split and mapped to the 23 observation columns once per file, joined back
to that file's data lines on ``file_id``, and every field is split, null-token
checked and typed by JVM expressions (regular expressions with possessive
quantifiers, so a long quoted note cannot cause backtracking blow-ups). Files
are bounded in size, so the ``file_id`` shuffle has no hot key even when one
reporting area sends many files.

Quoting rule: a field that starts with a double quote runs to its closing
quote, ``""`` inside it is one quote; any other field runs to the next comma."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.schema import (DATE_COLUMN, HEADER_NAMES, MEASURE_COLUMNS, NULL_TOKENS,
                               OBSERVATION_COLUMNS)

_QUOTED = r'"(?:[^"]|"")*+"[^,]*'
_PLAIN = r'(?:[^,"][^,]*)?'
# One field after its leading comma (lines are prefixed with a comma so every
# field match consumes at least one character).
FIELD_PATTERN = r',(' + _QUOTED + r'|[^,]*)'
# A line whose every quoted field is closed.
BALANCED_PATTERN = r'^(?:' + _QUOTED + '|' + _PLAIN + r')(?:,(?:' + _QUOTED + '|' + _PLAIN + r'))*+$'
_UNQUOTE = r'^"((?:[^"]|"")*+)"(.*)$'
DATE_TEXT_PATTERN = r'^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z'
MEASURE_TEXT_PATTERN = r'^[ \t\n\r\f\x0B]*+[0-9.+-]++[ \t\n\r\f\x0B]*+\z'

MALFORMED_REASONS = ("header_collision", "unbalanced_quote", "field_count")


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, _UNQUOTE, 1)
    rest = F.regexp_extract(field, _UNQUOTE, 2)
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
                  ).otherwise(field)


def _raw_fields(line: Column) -> Column:
    """CSV fields of a line, still quoted. Without quotes every comma parts two fields."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).otherwise(quoted)


def split_fields(line: Column) -> Column:
    """CSV fields of a line as an array of unquoted strings (used for headers;
    data lines unquote only the fields a column reads)."""
    return F.transform(_raw_fields(line), _unquote)


def is_balanced(line: Column) -> Column:
    return ~line.contains('"') | line.rlike(BALANCED_PATTERN)


def null_token(value: Column) -> Column:
    """The field, or null when it is one of the missing-value tokens."""
    return F.when(~value.isin(NULL_TOKENS), value)


def parse_date_text(text: Column) -> Column:
    """Year-month-day with 1-2 digit month and day naming a real day, else null."""
    return F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("date"))


def parse_measure(text: Column) -> Column:
    """Decimal text, with or without white space around it, as a double, else null.

    Decimal text is digits with an optional sign and point. Forms that a plain cast
    would also take, like ``1e5``, ``Infinity`` or ``2d``, stay null."""
    return F.when(text.rlike(MEASURE_TEXT_PATTERN), text.try_cast("double"))


def _expected_lower() -> Column:
    return F.array(*[F.lit(c) for c in OBSERVATION_COLUMNS])


def _equals(name: str):
    return lambda x: x == F.lit(name)


def header_columns(header: Column) -> list[Column]:
    """From a file's split header: field count, whether two names map to one
    column, and the 1-based header position of each observation column."""
    lower = F.transform(header, F.lower)
    hits = F.array(*[F.size(F.filter(lower, _equals(c))) for c in OBSERVATION_COLUMNS])
    return [
        F.size(header).alias("n_columns"),
        F.exists(hits, lambda n: n > 1).alias("collision"),
        *[F.array_position(lower, F.lit(c)).cast("int").alias(f"_pos_{c}") for c in OBSERVATION_COLUMNS],
    ]


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: header names and the header facts of ``header_columns``."""
    hdr = lines.where(F.col("line_no") == 1).select("file_id", split_fields(F.col("line")).alias("header"))
    return hdr.select("file_id", "header", *header_columns(F.col("header")))


def _made_once(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with their column ``name`` behind an ``explode`` of one element. Spark moves
    no filter past it; a moved one would make the column again, and all that it is made of."""
    return rows.select(*[column for column in rows.columns if column != name], F.explode(F.array(name)).alias(name))


def _with_fields(lines: DataFrame) -> DataFrame:
    """Split each line once: raw (still quoted) fields, their count and
    whether every quote is closed. Unquoting is left to the fields a column
    actually uses."""
    return (_made_once(lines.withColumn("_fields", _raw_fields(F.col("line"))), "_fields")
                 .withColumn("_n_fields", F.size("_fields"))
                 .withColumn("_balanced", is_balanced(F.col("line"))))


def _with_reason(joined: DataFrame) -> DataFrame:
    reason = (F.when(F.col("collision"), F.lit("header_collision"))
               .when(~F.col("_balanced"), F.lit("unbalanced_quote"))
               .when(F.col("_n_fields") != F.col("n_columns"), F.lit("field_count")))
    return joined.withColumn("reason", reason)


def by_file(lines: DataFrame) -> DataFrame:
    """Lines dealt out by file over the session's shuffle partitions: parsing
    takes far longer than reading, and each file's header is needed beside its lines."""
    return lines.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_id")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line 2 on, not empty) joined to their file's header, with
    their split fields and a ``reason`` that is null for a loadable line."""
    data = _with_fields(by_file(lines.where((F.col("line_no") > 1) & (F.col("line") != ""))))
    return _with_reason(data.join(file_headers(lines), "file_id", "inner"))


def classify_file_rows(files: DataFrame) -> DataFrame:
    """The same classification for files held as one row each,
    ``(file_id, path, arrived_at, lines)``: the header is the row's first line,
    so no join is needed and the step is stateless (stream-friendly)."""
    header = split_fields(F.element_at(F.col("lines"), 1))
    # Two steps: in one, Spark would examine the header again for every line.
    per_file = files.select("file_id", "path", "arrived_at", "lines", *header_columns(header))
    data = (per_file.select("*", F.posexplode("lines").alias("_i", "line")).drop("lines")
                    .withColumn("line_no", (F.col("_i") + 1).cast("int")).drop("_i")
                    .where((F.col("line_no") > 1) & (F.col("line") != "")))
    return _with_reason(_with_fields(data))


def _quoted_field(name: str) -> Column:
    # try_element_at: the optimizer may evaluate a field before the line's
    # field count is checked, so a short line must give null, not an error.
    pos = F.col(f"_pos_{name}")
    return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))


def _raw_field(name: str) -> Column:
    return _unquote(_quoted_field(name))


def conformed_columns() -> list[Column]:
    """The 23 typed observation columns from their texts, which are in the array ``_texts``."""
    out = []
    for place, name in enumerate(OBSERVATION_COLUMNS):
        text = F.get("_texts", F.lit(place))
        typed = parse_date_text(text) if name == DATE_COLUMN else parse_measure(text) if name in MEASURE_COLUMNS else text
        out.append(typed.alias(name))
    return out


def parse_landing(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed, conformed observation row per loadable data line, keyed by
    ``(file_id, line_no)``; absent columns are null, repeats stay."""
    return _loadable(classify_lines(lines), keep)


def _loadable(classified: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The typed rows of loadable lines. All fields are unquoted under one rule: with one for each
    column, Spark would generate a method too long for the JVM to compile."""
    names = ["file_id", "line_no", *keep]
    fields = F.array(*[_quoted_field(name) for name in OBSERVATION_COLUMNS])
    texts = F.transform(fields, lambda field: null_token(_unquote(field)))
    good = classified.where(F.col("reason").isNull()).select(*names, texts.alias("_texts"))
    return _made_once(good, "_texts").select(*names, *conformed_columns())


def parse_file_rows(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``parse_landing`` for one-row-per-file input."""
    return _loadable(classify_file_rows(files), keep)


def malformed_file_rows(files: DataFrame) -> DataFrame:
    return (classify_file_rows(files).where(F.col("reason").isNotNull())
            .select("file_id", "line_no", "line", "reason"))


def as_file_rows(lines: DataFrame) -> DataFrame:
    """Group landing lines into one row per file with its lines in order.
    A delivered file is bounded in size, so its group is too."""
    return (lines.groupBy("file_id")
                 .agg(F.first("path").alias("path"), F.first("arrived_at").alias("arrived_at"),
                      F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_l"))
                 .select("file_id", "path", "arrived_at", F.col("_l.line").alias("lines")))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be loaded, verbatim, with the reason."""
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select("file_id", "line_no", "line", "reason"))


def date_failures(lines: DataFrame) -> DataFrame:
    """Loaded lines whose date text is present but not a valid date."""
    good = classify_lines(lines).where(F.col("reason").isNull() & (F.col("_pos_date") > 0))
    text = _raw_field(DATE_COLUMN)
    return (good.where(null_token(text).isNotNull() & parse_date_text(text).isNull())
                .select("file_id", "line_no", text.alias("date_text")))


def schema_report(lines: DataFrame) -> DataFrame:
    """Per file: expected columns its header lacks (``missing``), unmatched
    names (``extra``) and names sharing a column with another (``collision``)."""
    hdr = lines.where(F.col("line_no") == 1).select("file_id", split_fields(F.col("line")).alias("header"))
    names = hdr.select("file_id", F.col("header"),
                       F.posexplode("header").alias("_i", "column_name"))
    lower_hdr = F.transform(F.col("header"), F.lower)
    lname = F.lower(F.col("column_name"))
    matched = F.array_contains(_expected_lower(), lname)
    shared = F.size(F.filter(lower_hdr, lambda x: x == lname)) > 1
    header_rows = names.select(
        "file_id",
        F.when(~matched, F.lit("extra")).when(shared, F.lit("collision")).alias("status"),
        "column_name",
        (F.col("_i") + 1).cast("int").alias("position"),
    ).where(F.col("status").isNotNull())
    expected = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(c).alias("lname"),
                                  F.lit(i + 1).alias("pos"))
                         for i, (n, c) in enumerate(zip(HEADER_NAMES, OBSERVATION_COLUMNS))])
    missing = (hdr.select("file_id", F.transform(F.col("header"), F.lower).alias("_lh"),
                          F.explode(expected).alias("e"))
                  .where(~F.array_contains(F.col("_lh"), F.col("e.lname")))
                  .select("file_id", F.lit("missing").alias("status"),
                          F.col("e.name").alias("column_name"),
                          F.col("e.pos").cast("int").alias("position")))
    return header_rows.unionByName(missing)


def file_shape(lines: DataFrame) -> DataFrame:
    """Per file: data rows (non-empty lines after the header) and header fields."""
    per_file = (lines.groupBy("file_id")
                     .agg(F.first("path").alias("path"), F.first("arrived_at").alias("arrived_at"),
                          F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("n_rows"),
                          F.max(F.when(F.col("line_no") == 1, F.size(split_fields(F.col("line")))))
                           .cast("int").alias("n_columns")))
    return per_file.select("file_id", "path", "arrived_at", "n_rows", "n_columns")


def preview(lines: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` parsed rows of every file, in line order."""
    parsed = parse_landing(lines)
    w = Window.partitionBy("file_id").orderBy("line_no")
    ranked = parsed.withColumn("preview_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("preview_rank") <= n).select(
        "file_id", "line_no", "preview_rank", *OBSERVATION_COLUMNS)


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files whose whole content (line texts in line order) repeats an earlier file.

    Each file gets an order-sensitive content signature (line count, total
    length and two independent sums of per-line hashes of (line_no, line)),
    computed as a partial aggregate. Files sharing a signature are compared
    line by line with the earliest file of that signature only, so the check
    is linear in the number of copies, never pairwise."""
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(20,0)")
    h2 = F.hash(F.col("line_no"), F.col("line")).cast("decimal(20,0)")
    sig = (lines.groupBy("file_id")
                .agg(F.first("arrived_at").alias("arrived_at"),
                     F.count(F.lit(1)).alias("n_lines"),
                     F.sum(F.length("line").cast("bigint")).alias("_len"),
                     F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")))
    sig_cols = ["n_lines", "_len", "_h1", "_h2"]
    first = (sig.groupBy(*sig_cols)
                .agg(F.min_by("file_id", F.struct("arrived_at", "file_id")).alias("original_file_id"),
                     F.count(F.lit(1)).alias("_copies"))
                .where(F.col("_copies") > 1))
    candidates = (sig.join(first, sig_cols)
                     .where(F.col("file_id") != F.col("original_file_id"))
                     .select("file_id", "original_file_id", "n_lines"))
    mine = lines.select("file_id", "line_no", "line").join(candidates.select("file_id", "original_file_id"), "file_id")
    originals = candidates.select(F.col("original_file_id").alias("file_id")).distinct()
    theirs = (lines.join(originals, "file_id", "left_semi")
                   .select(F.col("file_id").alias("original_file_id"), "line_no", F.col("line").alias("_oline")))
    same = (mine.join(theirs, ["original_file_id", "line_no"], "left")
                .groupBy("file_id")
                .agg(F.count_if(F.col("_oline").isNull() | (F.col("_oline") != F.col("line"))).alias("_diff")))
    return (candidates.join(same, "file_id")
                      .where(F.col("_diff") == 0)
                      .select("file_id", "original_file_id", "n_lines"))


def load_summary(lines: DataFrame) -> DataFrame:
    """The loader's per-file report: data lines loaded, lines set aside for
    each reason, and loaded rows whose date is missing or not a valid date.

    One pass over the classified lines, aggregated per file (files are
    bounded, and the aggregate is partial anyway)."""
    classified = classify_lines(lines)
    date_text = null_token(_raw_field(DATE_COLUMN))
    loaded = F.col("reason").isNull()
    per_file = classified.groupBy("file_id").agg(
        F.count_if(loaded).alias("n_loaded"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in MALFORMED_REASONS],
        F.count_if(loaded & date_text.isNull()).alias("n_undated"),
        F.count_if(loaded & date_text.isNotNull() & parse_date_text(date_text).isNull()).alias("n_bad_dates"),
    )
    files = lines.groupBy("file_id").agg(F.first("path").alias("path"), F.first("arrived_at").alias("arrived_at"))
    counts = ["n_loaded", *[f"n_{r}" for r in MALFORMED_REASONS], "n_undated", "n_bad_dates"]
    return (files.join(per_file, "file_id", "left")
                 .select("file_id", "path", "arrived_at",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))
