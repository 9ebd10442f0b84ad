"""Chat formatting: conversations of typed content parts become one training text each, with the
spans a model learns from and the attachments that stand behind placeholders.

A turn is written as ``<s>[INST]role[/INST]text</s>``. A visitor flattens its parts in order: text
goes in as it is, and an image, audio or document part becomes a placeholder, repeated as
often as the part expands to tokens. Control strings that occur inside texts or roles are escaped
by a backslash after their first character, which :func:`unescaped` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedyard.operators.columns import evaluate_once

TURN, TEXT, END = "<s>[INST]", "[/INST]", "</s>"
# Placeholders, and the units of a part (image tiles, audio seconds, document pages) in tokens.
PLACEHOLDERS = {"image": ("[IMG]", 256), "audio": ("[AUDIO]", 25), "document": ("[DOC]", 512)}
_CONTROL = r"(/?s>|/?INST\]|IMG\]|AUDIO\]|DOC\])"
PART_TYPE = "struct<kind:string,text:string,ref:string,units:bigint>"


def escaped(text: Column) -> Column:
    """``text`` without control strings: a backslash is put behind the first character of each, and
    one more into each string that looks escaped already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """What :func:`escaped` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def text_part(text: Column) -> Column:
    """A turn's parts when it has text only."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("bigint").alias("units")))


def _attachment(part: Column) -> Column:
    """Kind, reference and token count of a part; null if it isn't an attachment."""
    units = F.coalesce(part["units"], F.lit(1))
    tokens = F.lit(None).cast("bigint")
    for kind, (_, each) in PLACEHOLDERS.items():
        tokens = F.when(part["kind"] == kind, units * each).otherwise(tokens)
    return F.when(part["kind"].isin(*PLACEHOLDERS), F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.alias("tokens")))


def _placeholders(attachment: Column) -> Column:
    shown = F.lit("")
    for kind, (mark, _) in PLACEHOLDERS.items():
        shown = F.when(attachment["kind"] == kind, F.repeat(F.lit(mark), attachment["tokens"].cast("int"))).otherwise(shown)
    return shown


def flattened(turns: DataFrame) -> DataFrame:
    """``turns`` with ``shown``, what their ``parts`` are written as, and ``attachments`` in order.

    Texts with no attachment between them are put together before they are escaped, so no control string
    can arise where two of them meet.
    """
    parts = F.filter(F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>")), lambda p: p["kind"].isin("text", *PLACEHOLDERS))
    known = evaluate_once(turns, _parts=parts)
    at = F.filter(F.transform("_parts", lambda p, i: F.when(p["kind"] != "text", i + 1)), lambda i: i.isNotNull())
    split = evaluate_once(known, _texts=F.transform("_parts", lambda p: F.coalesce(p["text"], F.lit(""))),
                          attachments=F.filter(F.transform("_parts", _attachment), lambda a: a.isNotNull()),
                          _stops=F.concat(F.array(F.lit(0)), at, F.array(F.size("_parts") + 1)))
    between = F.transform(F.sequence(F.lit(1), F.size("_stops") - 1), lambda k: F.concat(
        escaped(F.array_join(F.slice("_texts", F.get("_stops", k - 1) + 1, F.get("_stops", k) - F.get("_stops", k - 1) - 1), "")),
        F.coalesce(_placeholders(F.get("attachments", k - 1)), F.lit(""))))
    return split.withColumn("shown", F.array_join(between, "")).drop("_parts", "_texts", "_stops")


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, formatted, loss_spans, attachments, expanded_tokens``.

    ``turns`` has ``conv_id, turn, role, parts``, the parts typed as in ``PART_TYPE``. ``loss_spans`` are
    the (start, length) in characters of what ``learn_from`` says; ``attachments`` list kind, reference
    and token count in the order of their placeholders. Turns are sorted by number, those without one
    first, ties by role and content; repeated rows are turns of their own. Null roles, texts and
    part lists count as empty, parts of an unknown kind add nothing, rows without ``conv_id`` form one
    conversation. An empty table gives an empty result; other columns are ignored.

    Texts are escaped row by row before the shuffle; a conversation is one row of the result, so
    its turns meet in one task, and nothing else does.
    """
    said = flattened(turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "parts"))
    written = said.withColumn("head", F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT)))
    earlier = W.partitionBy("conv_id").orderBy("turn", "role", "shown", "attachments").rowsBetween(W.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.length("head") + F.length("shown") + len(END)).over(earlier), F.lit(0))
    rows = written.select("conv_id", F.struct(
        "turn", "role", "shown", (before + F.length("head")).cast("int").alias("start"), "head", "attachments").alias("row"),
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    spans = F.transform(F.filter("rows", lambda r: r["role"] == learn_from), lambda r: F.struct(
        r["start"].alias("start"), F.length(r["shown"]).alias("length")))
    attachments = F.flatten("rows.attachments")
    return rows.select(
        "conv_id", F.size("rows").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("rows", lambda r: F.concat(r["head"], r["shown"], F.lit(END))), "").alias("formatted"),
        spans.alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn, read back from a formatted conversation."""
    ended = F.split(formatted, END, -1)
    return F.transform(F.slice(ended, 1, F.size(ended) - 1), lambda turn: F.struct(
        unescaped(F.substring_index(F.substr(turn, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescaped(F.substring_index(turn, TEXT, -1)).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns (``conv_id, turn, role, text``) and describe what the formatted
    conversations say when they are read back: turns, learned text and total length."""
    chats = format_chats(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    # Stored values are what is read back; the generator keeps each from being computed per use.
    said = F.array_join(F.transform(
        read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    return chats.select("conv_id", "formatted", "loss_spans").select(
        "conv_id", F.size(read_turns(F.col("formatted"))).cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"))
