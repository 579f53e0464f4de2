"""Chat formatting: rows of turns to one training string per conversation, and back.

Everything is a Spark expression over the sorted array of a conversation's turns.  The
format marks each run of same-role turns once::

    <|im_start|>role\\nfirst text<|im_sep|>second text<|im_end|>\\n

Control strings of this and of other common chat formats that occur inside a text get a
backslash after their first character, so no text can forge a marker; reading undoes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
_CONTROL = r"(\|im_(?:start|sep|end)\||\|(?:start|end)oftext\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def _write_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _read_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _run_starts(turns: Column) -> Column:
    """The places (from 1) of turns whose role differs from that of the turn before, and the place after the last turn."""
    places = F.sequence(F.lit(1), F.size(turns))
    begins = F.filter(places, lambda i: (i == 1) | (F.get(turns, i - 1).role != F.get(turns, i - 2).role))
    return F.concat(begins, F.array(F.size(turns) + 1))


def _runs(turns: Column, starts: Column) -> Column:
    """Runs of adjacent turns with one role: the role, and the texts in order."""
    return F.transform(F.slice(starts, 1, F.size(starts) - 1), lambda start, i: F.struct(
        F.get(turns, start - 1).role.alias("role"),
        F.slice(turns, start, F.get(starts, i + 1) - start).text.alias("texts"),
    ))


def _piece(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def format_chats(turns: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``pieces``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``pieces`` cuts ``formatted`` into consecutive parts, each flagged whether it is under the
    loss mask: the texts of ``trained_roles`` are, markers and other texts are not.

    A null role or text counts as empty.  Turns with a null number come first, turns with equal
    numbers are ordered by role and text, and repeated rows are repeated turns.  Rows without a
    ``conv_id`` form one conversation.  An empty table gives no rows.
    """
    never = F.lit(False)
    pieces = F.flatten(F.transform("blocks", lambda block: F.concat(
        F.array(_piece(F.concat(F.lit(START), _write_role(block.role), F.lit("\n")), never)),
        F.flatten(F.transform(block.texts, lambda text, i: F.array(
            _piece(F.when(i > 0, SEPARATOR).otherwise(""), never),
            _piece(escape(text), block.role.isin(*trained_roles)),
        ))),
        F.array(_piece(F.lit(END), never)),
    )))
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        ))).alias("turns"))
        .select("conv_id", "turns", _run_starts(F.col("turns")).alias("starts"))
        .select("conv_id", _runs(F.col("turns"), F.col("starts")).alias("blocks"))
        .select("conv_id", pieces.alias("pieces"))
        .select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda block: block != "")
    def turns(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(len(START) + 1)), "\n", 1)
        body = F.substr(block, F.length(role) + len(START) + 2)
        return F.transform(F.split(body, r"<\|im_sep\|>", -1), lambda text: F.struct(
            _read_role(role).alias("role"), unescape(text).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def trained_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p.trained), lambda p: unescape(p.text)), "")


def summarise_chats(turns: DataFrame) -> DataFrame:
    """Format every conversation and report what can be read back from the output."""
    back = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return (
        format_chats(turns)
        .select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                trained_text(F.col("pieces")).alias("loss"), F.length("formatted").alias("length"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(back, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.col("length").cast("long").alias("formatted_chars"),
        )
    )
