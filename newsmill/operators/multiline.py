"""Comment exports read as well-formed CSV: a quoted field may hold line feeds, so one record can
span several physical lines.

Whether a line starts inside a quoted field depends on every line before it. Each line is parsed once for
either case, and the lines of a file are cut into blocks:

1. inside a block, window functions follow the quotes twice, as if the block began outside or inside a field;
2. a table with one row per block composes the blocks of a file and tells how each really begins;
3. every line takes the case that holds for its block.

No file is read by a single task, and only records that do span lines are put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmill.functions.csv import FIELD_PATTERN, csv_fields, field, last_field, rating_of, title_of, without_cr
from newsmill.functions.time import utc_time
from newsmill.operators.comments import HEADER_FIRST_FIELD, RATING_FIELDS, TITLE_FIELDS
from newsmill.operators.common import landed
from newsmill.session import work_root

# A raw quoted field that is never closed: an opening quote, then only non-quotes and "" pairs.
# Possessive runs keep Java's matcher iterative on long comments.
_UNCLOSED = r'^"[^"]*+(?:""[^"]*+)*+$'

CASES = {"outside": False, "inside": True}


def _shape(text: Column) -> tuple[Column, Column]:
    """(ends inside a quoted field, number of field separators) of ``text`` parsed from a field
    start, from one pass of the field pattern."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    last = F.try_element_at(raw, F.lit(-1))
    return F.coalesce(last.rlike(_UNCLOSED), F.lit(False)), (F.size(raw) - 1).cast("long")


def _begins_inside(df: DataFrame, file: list[str], order: list[str], begins: dict[str, bool]) -> DataFrame:
    """For every piece of text (a line or a block), whether it begins inside a quoted field, in one column per
    assumed beginning of the whole. ``end_outside`` and ``end_inside`` tell how the piece ends when it begins
    outside or inside.

    A piece keeps the state, flips it, or ends the same way in both cases. The state is thus the last such
    fixed end, flipped once for every flip since."""
    so_far = Window.partitionBy(*file).orderBy(*order)
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    flips = F.col("end_outside") & ~F.col("end_inside")
    df = df.withColumn("_odd", F.coalesce(F.sum(flips.cast("int")).over(earlier), F.lit(0)) % 2 == 1)
    fixed = F.when(F.col("end_outside") == F.col("end_inside"), F.col("end_outside") != F.col("_odd"))
    df = df.withColumn("_fixed", F.last(fixed, ignorenulls=True).over(earlier))
    return df.withColumns({c: F.coalesce("_fixed", F.lit(b)) != F.col("_odd") for c, b in begins.items()}).drop("_odd", "_fixed")


def record_lines(lines: DataFrame, block: int = 1 << 14) -> DataFrame:
    """Every line's ``line_id`` with ``inside`` (starts inside a quoted field), ``ends_inside``, ``record`` (the
    line_id at which its record begins) and ``seps_before`` (field separators of its record before it). Lines
    follow each other by (line_no, line_id) within their file."""
    text = without_cr("line")
    end_outside, seps_outside = _shape(text)
    end_inside, seps_inside = _shape(F.concat(F.lit('"'), text))
    part, order = ["file_name", "block"], ["line_no", "line_id"]
    t = lines.select(
        "file_name",
        F.floor(F.col("line_no") / block).alias("block"),
        *order,
        end_outside.alias("end_outside"),
        end_inside.alias("end_inside"),
        seps_outside.alias("seps_outside"),
        seps_inside.alias("seps_inside"),
    )
    t = _begins_inside(t, part, order, {f"in_{c}": b for c, b in CASES.items()})
    through = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seps = {c: F.when(F.col(f"in_{c}"), F.col("seps_inside")).otherwise(F.col("seps_outside")) for c in CASES}
    t = t.withColumns({f"sum_{c}": F.sum(seps[c]).over(through) for c in CASES})
    start = {c: F.struct("line_id", (F.col(f"sum_{c}") - seps[c]).alias("seps")) for c in CASES}
    t = t.withColumns({f"start_{c}": F.last(F.when(~F.col(f"in_{c}"), start[c]), ignorenulls=True).over(through) for c in CASES})
    case = {
        c: F.struct(
            F.col(f"in_{c}").alias("inside"),
            F.when(F.col(f"in_{c}"), F.col("end_inside")).otherwise(F.col("end_outside")).alias("ends_inside"),
            (F.col(f"sum_{c}") - seps[c]).alias("before"),
            F.col(f"sum_{c}").alias("through"),
            F.col(f"start_{c}").alias("start"),
        )
        for c in CASES
    }
    # Read twice below; the checkpoint in the shared folder keeps the parse from running again.
    work_root(lines.sparkSession)
    t = t.select(*part, *order, *[case[c].alias(c) for c in CASES]).checkpoint(eager=True)

    last = t.groupBy(*part).agg(F.max_by(F.struct(*CASES), F.struct(*order)).alias("last"))
    blocks = last.select(*part, *[F.col(f"last.{c}.ends_inside").alias(f"end_{c}") for c in CASES], "last")
    blocks = _begins_inside(blocks, ["file_name"], ["block"], {"begins_inside": False})
    real = F.when(F.col("begins_inside"), F.col("last.inside")).otherwise(F.col("last.outside"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*part, "begins_inside", real.alias("real"))
    blocks = blocks.withColumn("seps", F.coalesce(F.sum("real.through").over(earlier), F.lit(0)))
    opened = F.struct(F.col("real.start.line_id").alias("line_id"), (F.col("seps") + F.col("real.start.seps")).alias("seps"))
    opened = F.last(F.when(F.col("real.start").isNotNull(), opened), ignorenulls=True).over(earlier)
    # The record still open where a block begins, its separators counted from the block's own beginning.
    blocks = blocks.withColumn("opened", opened).select(
        *part, "begins_inside", F.struct("opened.line_id", (F.col("opened.seps") - F.col("seps")).alias("seps")).alias("opened")
    )

    t = t.join(blocks, part).withColumn("is", F.when(F.col("begins_inside"), F.col("inside")).otherwise(F.col("outside")))
    start = F.coalesce("is.start", "opened")
    return t.select("line_id", "is.inside", "is.ends_inside", start["line_id"].alias("record"), (F.col("is.before") - start["seps"]).alias("seps_before"))


def records(lines: DataFrame, first_fields: int | None = None, block: int = 1 << 14) -> DataFrame:
    """One row per CSV record that is neither empty nor a header: ``line_id``, ``file_name`` and ``line_no`` of
    the line where it begins, and its ``fields``. With ``first_fields`` only the lines that hold so many fields
    are put together, which bounds a record whatever the length of its comment; otherwise a record is
    whole, even where a quote that is never closed runs to the end of its file."""
    spanning = record_lines(lines, block).where(F.col("inside") | F.col("ends_inside"))
    place = ["line_no", "line_id", "file_name"]
    marked = lines.select(*place, without_cr("line").alias("text")).join(
        spanning.select("line_id", "record", "seps_before"), "line_id", "left"
    )
    alone = marked.where(F.col("record").isNull()).select(*place, "text")
    parts = marked.where(F.col("record").isNotNull())
    if first_fields is not None:
        parts = parts.where(F.col("seps_before") < first_fields)
    joined = parts.groupBy("record").agg(F.array_sort(F.collect_list(F.struct(*place, "text"))).alias("parts"))
    first = F.col("parts")[0]
    text = F.array_join(F.transform("parts", lambda p: p["text"]), "\n")
    whole = alone.unionByName(joined.select(*[first[c].alias(c) for c in place], text.alias("text"))).where(F.col("text") != "")
    # A generator's output is a column of its own, so filters on it do not repeat the split.
    split = whole.select(*place, F.inline(F.array(F.struct(csv_fields("text").alias("fields")))))
    return split.where(field("fields", 0) != HEADER_FIRST_FIELD)


def comments_per_title(lines: DataFrame, block: int = 1 << 14) -> DataFrame:
    titled = records(lines, TITLE_FIELDS, block).where(F.size("fields") >= TITLE_FIELDS)
    titled = titled.select(title_of(field("fields", 1)).alias("video_title")).where(F.col("video_title") != "")
    return titled.groupBy("video_title").agg(F.count(F.lit(1)).alias("comment_count"))


def typed_comments(recs: DataFrame) -> DataFrame:
    """The comment table: records of at least six fields with typed columns. Unquoted commas cut a comment into
    several fields, so everything between the time and the rating is the comment. A time or rating that
    cannot be read is null."""
    n = F.size("fields")
    return recs.where(n >= RATING_FIELDS).select(
        "line_id",
        "file_name",
        "line_no",
        field("fields", 0).alias("video_id"),
        title_of(field("fields", 1)).alias("video_title"),
        field("fields", 2).alias("comment_id"),
        utc_time(field("fields", 3)).alias("published_at"),
        F.array_join(F.slice("fields", F.lit(5), n - 5), ",").alias("comment"),
        rating_of(last_field("fields")).alias("rating"),
    )


def short_records(recs: DataFrame) -> DataFrame:
    """Records with too few fields for a comment, to be looked at: where they begin and what they hold."""
    short = recs.where(F.size("fields") < RATING_FIELDS)
    return short.select("line_id", "file_name", "line_no", F.size("fields").alias("field_count"), "fields")


def load_comment_table(lines: DataFrame, table: str, rejected: str) -> DataFrame:
    """Write the comment table to ``table`` and short records to ``rejected``, both new folders, and return the
    table as written."""
    recs = landed(records(lines), "comment-records")
    comments = typed_comments(recs)
    comments.write.parquet(table)
    short_records(recs).write.parquet(rejected)
    return lines.sparkSession.read.schema(comments.schema).parquet(table)
