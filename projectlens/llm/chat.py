"""Chat logs as training text: events folded into messages, messages rendered.

A log holds ``message`` events and later changes to them: ``delta`` appends
streamed text, ``edit`` and ``regenerate`` replace what the message said so
far. Built from SQL functions only.

Rendered turns read ``### role: text</turn>`` and a line break. A backslash
marks signs inside a role or text that would read as part of the template, so
splitting at ``</turn>`` and removing the marks gives back every character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from projectlens.llm.columns import let

TURN_END = "</turn>\n"
HEADER = r"^### (?:[^\\:]|\\.)*+: "


def escape(text: Column, signs: str = "#") -> Column:
    return F.regexp_replace(text, rf"[\\{signs}]|(?<=<)/(?=turn>)", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of a log.

    ``events`` has conv_id, turn, seq, event, role and text. Events apply by
    turn, then seq; ties go by role and text, null turns come first. Every
    ``message`` event is a message, repeated rows too; other events change the
    turn's latest message, or start it when there is none. Null texts and
    roles are empty; an unknown event counts as ``delta``.
    """
    log = Window.partitionBy("conv_id").orderBy("turn", "seq", "role", "text")
    begins = F.coalesce(F.col("event") == "message", F.lit(False)) | ~F.col("turn").eqNullSafe(F.lag("turn").over(log)) \
        | (F.row_number().over(log) == 1)
    placed = (events.withColumn("begins", begins).withColumn("place", F.row_number().over(log))
              .withColumn("message", F.sum(F.col("begins").cast("long")).over(log.rowsBetween(Window.unboundedPreceding, 0))))
    anew = F.when(F.col("begins") | F.col("event").isin("edit", "regenerate"), F.col("place"))
    pieces = placed.withColumn("since", F.max(anew).over(Window.partitionBy("conv_id", "message")))
    said = F.when(F.col("place") >= F.col("since"), F.struct("place", F.coalesce("text", F.lit("")).alias("text")))
    return pieces.groupBy("conv_id", "message").agg(
        F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), -F.col("place"))), F.lit("")).alias("role"),
        F.array_join(F.transform(F.array_sort(F.collect_list(said)), lambda s: s["text"]), "").alias("text"))


def render(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss``, the spans to learn.

    A span names the turn (from 0) and its start and length in characters
    within that turn; it covers the text of ``learned`` roles, without the template.
    """
    header = F.concat(F.lit("### "), escape(F.col("role"), "#:"), F.lit(": "))
    turns = messages.select("conv_id", "message", "role", header.alias("header"), escape(F.col("text")).alias("body"))
    turn = F.struct("message", F.concat("header", "body", F.lit(TURN_END)).alias("text"),
                    F.struct((F.col("message") - 1).cast("int").alias("turn"), F.length("header").alias("start"),
                             F.length("body").alias("length")).alias("span"), (F.col("role") == learned).alias("learned"))
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("formatted"),
                           F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["span"]).alias("loss"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Adds what the rendered text says: ``turns`` (role, text) and ``learned`` (texts under the spans)."""
    def turn(part: Column) -> Column:
        header = F.regexp_extract(part, HEADER, 0)
        return let(F.length(header), lambda size: F.struct(
            unescape(F.substring(part, F.lit(5), size - 6)).alias("role"),
            unescape(F.substring(part, size + 1, F.length(part))).alias("text")))

    parts = F.split("formatted", TURN_END)
    return rendered.withColumn("turns", let(parts, lambda ps: F.transform(
        F.slice(ps, F.lit(1), F.size(ps) - 1), turn))).withColumn("learned", let(parts, lambda ps: F.transform(
            "loss", lambda s: unescape(F.substring(F.get(ps, s["turn"]), s["start"] + 1, s["length"])))))
