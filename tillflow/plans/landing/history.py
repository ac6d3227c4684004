"""What became of every landed line, and how the figures of past sales days changed.

Each public function takes a SparkSession and the folder holding `landing_files.parquet` and
`landing_lines.parquet`, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators import landing as L
from tillflow.operators import versions as V
from tillflow.plans.landing.view import LandingView


def line_outcomes_of(view: LandingView) -> DataFrame:
    """(file_id, line_no, outcome, transaction_id): why a line never reaches the keyed table, or a
    null outcome and its key if it does."""
    known = view.catalog.select("file_id", "status")
    lines = view.lines.select("file_id", "line_no", L.strip_line_end(F.col("text")).alias("text"))
    placed = lines.join(known, "file_id", "left").join(view.readable, "file_id", "left").withColumn("fields", L.split_fields(F.col("text")))
    typed = placed.select("file_id", "line_no", "status", "text", *L.feed_columns(view.aliases))
    outcome = (
        F.when(F.col("status").isNull(), F.lit("no_file"))
        .when(F.col("status") != "read", F.col("status"))
        .when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("text") == "", F.lit("blank"))
        .when(F.col("transaction_id").isNull(), F.lit("no_key"))
        .when(F.col("amount").isNull(), F.lit("no_amount"))
    )
    judged = typed.select("file_id", "line_no", outcome.alias("outcome"), "transaction_id")
    return judged.withColumn("transaction_id", F.when(F.col("outcome").isNull(), F.col("transaction_id")))


def trace_lines_of(view: LandingView, chunk_lines: int = 1 << 16) -> DataFrame:
    """Each landed line with its outcome and, if it was replaced, the line that replaced it.

    A key's lines are linked within chunks of `chunk_lines` lines of a file first, then from the last of
    each chunk to the first of the next. So a key with very many lines is spread over many tasks; the
    second step sees one line per chunk.
    """
    lines = line_outcomes_of(view).withColumn("chunk", F.floor(F.col("line_no") / chunk_lines))
    in_chunk = Window.partitionBy("transaction_id", "file_id", "chunk")
    linked = lines.withColumns({
        "next_here": F.lead("line_no").over(in_chunk.orderBy("line_no")),
        "first_here": F.min("line_no").over(in_chunk),
    })
    inner = F.col("transaction_id").isNull() | F.col("next_here").isNotNull()  # all others end a chunk
    across = Window.partitionBy("transaction_id", F.when(inner, F.col("file_id")), F.when(inner, F.col("chunk"))).orderBy("file_id", "line_no")
    ends = linked.withColumn("next_chunk", F.when(~inner, F.lead(F.struct("file_id", F.col("first_here").alias("line_no"))).over(across)))
    here = F.when(F.col("transaction_id").isNotNull() & F.col("next_here").isNotNull(), F.struct("file_id", F.col("next_here").alias("line_no")))
    following = ends.withColumn("next", F.coalesce(here, "next_chunk"))
    return following.select(
        "file_id", "line_no",
        F.coalesce(
            "outcome",
            F.when(F.col("next").isNull(), F.lit("current"))
            .when(F.col("next.file_id") == F.col("file_id"), F.lit("replaced_in_file"))
            .otherwise(F.lit("replaced_later")),
        ).alias("outcome"),
        F.col("next.file_id").alias("next_file_id"),
        F.col("next.line_no").alias("next_line_no"),
    )


def trace_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Account for every landed line: current, replaced and by which line, rejected, or never read."""
    return trace_lines_of(LandingView.from_tables(spark, folder))


def run_dates(files: DataFrame) -> DataFrame:
    """(file_id, run_date): the day on which a daily run finds each file.

    A file lands after all files with a smaller file_id, so it is found on the newest day on which any
    file up to it was modified, whatever its own modification time says.
    """
    dated = files.select("file_id", F.to_date("modified_at").alias("modified_on"))
    return V.running_max(dated, "file_id", "modified_on").select("file_id", F.col("greatest").alias("run_date"))


def restated_days_of(view: LandingView, days: int = 2) -> DataFrame:
    """Per sales day its figures when it closed, `days` days later, and its figures now.

    A key's row holds from the run that brought it until the run that replaces it. So one look at each
    run's rows tells whether they counted when their day closed and whether they count now.
    """
    rows = view.accepted.join(run_dates(view.files), "file_id")
    latest = rows.groupBy("transaction_id", "run_date").agg(
        F.max_by(F.struct(F.to_date("transaction_time").alias("sales_day"), "amount"), F.struct("file_id", "line_no")).alias("row"))
    until = F.lead("run_date").over(Window.partitionBy("transaction_id").orderBy("run_date"))
    spans = latest.withColumn("until", until).select("run_date", "until", "row.*").where("sales_day is not null")
    closing = F.date_add("sales_day", days)
    closed = (F.col("run_date") <= closing) & (F.col("until").isNull() | (F.col("until") > closing))
    final = F.col("until").isNull()
    value = lambda held: F.coalesce(F.sum(F.when(held, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    figures = spans.where(closed | final).groupBy("sales_day").agg(
        F.count_if(closed).alias("closed_records"), value(closed).alias("closed_value"),
        F.count_if(final).alias("final_records"), value(final).alias("final_value"),
    )
    return figures.withColumn("restated_value", (F.col("final_value") - F.col("closed_value")).cast("decimal(28,2)"))


def restated_days(spark: SparkSession, folder: str, days: int = 2) -> DataFrame:
    """How late and corrected transactions changed each sales day after its figures were closed."""
    return restated_days_of(LandingView.from_tables(spark, folder), days)
