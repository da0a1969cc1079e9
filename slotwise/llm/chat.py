"""Chat transcripts from typed content parts.

A turn is a list of parts: text, or an image, audio clip or document that is named
by a reference.  Texts are written out, other parts become placeholders in order,
with a record of what each stands for and how many tokens it will take.  The
transcript marks turns with control strings; where a text has such a string itself,
it is escaped, and ``unescape`` gives the text back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.words import filled, let

# A control string is broken by a backslash after its first character; a text that
# has backslashes there already gets one more, so that unescaping is exact.
_CONTROL_REST = r"/?s>|/?INST\]|IMG\]|AUDIO\]|DOC\]"
TURN, BODY, END = "<s>", "[INST]", "[/INST]</s>"
PART_SCHEMA = "array<struct<kind: string, text: string, ref: string, amount: double>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(filled(text), rf"([<\[])(\\*)(?={_CONTROL_REST})", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\(?={_CONTROL_REST})", "$1$2")


@dataclass(frozen=True)
class Media:
    """How parts of other kinds than text are written: the placeholder, and the tokens
    that one unit of ``amount`` takes (an image's pixels, a clip's seconds, a document's pages)."""

    kinds: dict[str, tuple[str, float]] = field(default_factory=lambda: {
        "image": ("[IMG]", 1 / 784), "audio": ("[AUDIO]", 12.5), "document": ("[DOC]", 256.0)})

    def is_text(self, part: Column) -> Column:
        return ~F.coalesce(part["kind"], F.lit("text")).isin(*self.kinds)

    def placeholder(self, part: Column) -> Column:
        """What stands for the part in the transcript; null for texts."""
        out = F.lit(None).cast("string")
        for kind, (placeholder, _) in self.kinds.items():
            out = F.when(part["kind"] == kind, placeholder).otherwise(out)
        return out

    def visit(self, parts: Column) -> Column:
        """The parts as they stand in the transcript.

        The texts between two placeholders are escaped as one, so that pieces of a
        control string in neighbouring parts cannot join into one.
        """
        def write(others: Column) -> Column:  # places of the parts that are no texts, from 0
            def stretch(k: Column) -> Column:
                first = F.coalesce(F.get(others, k - 1) + 1, F.lit(0))
                end = F.coalesce(F.get(others, k), F.size(parts))
                texts = F.transform(F.slice(parts, first + 1, end - first), lambda p: filled(p["text"]))
                return F.concat(escape(F.array_join(texts, "")), filled(self.placeholder(F.get(parts, end))))

            return F.array_join(F.transform(F.sequence(F.lit(0), F.size(others)), stretch), "")

        places = F.transform(parts, lambda p, i: F.when(~self.is_text(p), i))
        return let(F.array_compact(places), write)

    def attachment(self, part: Column) -> Column:
        """What a placeholder stands for."""
        rate = F.lit(0.0)
        for kind, (_, tokens) in self.kinds.items():
            rate = F.when(part["kind"] == kind, tokens).otherwise(rate)
        tokens = F.greatest(F.lit(1), F.ceil(F.coalesce(part["amount"], F.lit(0.0)) * rate))
        return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                        tokens.cast("long").alias("n_tokens"))


def text_part(text: Column) -> Column:
    """A turn's parts where it has a text only."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("amount")))


def format_chats(turns: DataFrame, learn_from: str = "assistant", media: Media = Media()) -> DataFrame:
    """One transcript per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (``PART_SCHEMA``); parts of
    an unknown or null kind are texts.  Returns ``conv_id``, ``transcript``,
    ``loss_spans`` (``start`` and ``length`` in code points of what a model learns from:
    the bodies of ``learn_from``'s turns) and ``attachments`` in order.  Turns with the
    same number follow each other by role and body, and repeated rows are repeated
    turns.  Null roles, texts and parts are empty; rows without ``conv_id`` form one
    conversation.
    """
    parts = F.coalesce("parts", F.array())
    body = media.visit(parts)
    attached = F.transform(F.filter(parts, lambda p: ~media.is_text(p)), media.attachment)
    rows = turns.select(
        "conv_id", "turn", filled(F.col("role")).alias("role"), body.alias("body"), attached.alias("attached"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))
    rows = rows.withColumn("head_chars", F.length(head)).withColumn(
        "written", F.concat(head, "body", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "body").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum(F.length("written")).over(before), F.lit(0)))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "start", "role", "head_chars", F.length("body").alias("length"), "written", "attached"))).alias("t"))
    return whole.select(
        "conv_id", F.array_join("t.written", "").alias("transcript"),
        F.transform(F.filter("t", lambda x: x["role"] == learn_from), lambda x: F.struct(
            (x["start"] + x["head_chars"]).cast("int").alias("start"), x["length"].alias("length"))
        ).alias("loss_spans"),
        F.flatten("t.attached").alias("attachments"))


def read_turns(transcript: Column) -> Column:
    """The turns of a transcript: an array of ``role`` and ``text``, unescaped.
    Placeholders stay as they are."""
    def turn(written: Column) -> Column:
        role = F.substring_index(written, BODY, 1)
        return F.struct(
            unescape(F.substring(role, len(TURN) + 1, F.length(role))).alias("role"),
            unescape(F.substring(written, F.length(role) + len(BODY) + 1, F.length(written))).alias("text"))

    parts = F.split(transcript, r"\[/INST\]</s>")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def loss_text(transcript: Column, spans: Column) -> Column:
    """All text that a model learns from, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(transcript, s["start"] + 1, s["length"]))), "")
