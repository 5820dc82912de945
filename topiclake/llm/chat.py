"""Chat conversations as training text, with DataFrame functions only.

A template declares how a turn is written, which roles may follow which, and
whose text is trained on.  Each conversation becomes a list of segments with a
loss flag; their texts, put together, are the formatted conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A turn is ``### role: text</turn>`` and a line feed.

    ``follows`` is the state machine over roles: the roles allowed after each,
    with "" for the start; a conversation may end after any role in ``ends``.
    """

    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    ends: tuple[str, ...] = ("user", "assistant")


END = "</turn>\n"

# Control strings in a text get a backslash after their first character, one more than they have;
# reading takes one away.  So no text holds a control string, and every text comes back as it was.
def escape(text: Column) -> Column:
    text = F.regexp_replace(text, r"(?i)<(\\*)(/turn>)", r"<\\$1$2")
    return F.regexp_replace(text, r"#(\\*)(## )", r"#\\$1$2")


def unescape(text: Column) -> Column:
    text = F.regexp_replace(text, r"(?i)<\\(\\*)(/turn>)", r"<$1$2")
    return F.regexp_replace(text, r"#\\(\\*)(## )", r"#$1$2")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per conversation: id, segments array<struct<text, loss>>, first_error.

    Turns are put in order of ``turn_column`` (nulls first; ties by role, then
    text); repeated rows stay.  A null role or text is empty.  ``first_error``
    is the number, from 1, of the first turn whose role may not come there,
    one more than the turns if the conversation ends too early, or null if the
    order is valid; the conversation is formatted either way.
    """
    value = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    row = F.struct(F.col(turn_column).alias("turn"), value(role_column).alias("role"), value(text_column).alias("text"))
    talks = turns.groupBy(id_column).agg(F.array_sort(F.collect_list(row), _by_turn).alias("turns"))

    def write(turn: Column) -> Column:
        trained = turn["role"].isin(*template.trained)
        return F.array(
            _segment(F.concat(F.lit("### "), F.url_encode(turn["role"]), F.lit(": ")), F.lit(False)),
            _segment(escape(turn["text"]), trained),
            _segment(F.lit(END), F.lit(False)),
        )

    allowed = F.array(*[F.lit(f"{before}\n{after}") for before, roles in template.follows.items() for after in roles])

    def step(state: Column, role: Column) -> Column:
        known = F.array_contains(allowed, F.concat(state["role"], F.lit("\n"), role))
        number = state["number"] + 1
        error = F.coalesce(state["error"], F.when(~known, number))
        return F.struct(role.alias("role"), number.alias("number"), error.alias("error"))

    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("number"), F.lit(None).cast("int").alias("error"))
    finish = lambda state: F.coalesce(state["error"], F.when(~state["role"].isin(*template.ends), state["number"] + 1))
    return talks.select(
        id_column,
        F.flatten(F.transform("turns", write)).alias("segments"),
        F.aggregate(F.transform("turns", lambda turn: turn["role"]), start, step, finish).alias("first_error"),
    )


def _by_turn(left: Column, right: Column) -> Column:
    def compare(name: str, otherwise: Column) -> Column:
        one, two = left[name], right[name]
        return (
            F.when(one.isNull() & two.isNotNull(), -1).when(one.isNotNull() & two.isNull(), 1).when(one < two, -1).when(one > two, 1).otherwise(otherwise)
        )

    return compare("turn", compare("role", compare("text", F.lit(0))))


def read_turns(formatted: Column) -> Column:
    """array<struct<role, text>> of a formatted conversation."""
    pieces = F.slice(F.split(formatted, END, -1), F.lit(1), F.size(F.split(formatted, END, -1)) - 1)

    def read(piece: Column) -> Column:
        head = F.regexp_extract(piece, r"^### ([^:]*): ", 0)
        role = F.url_decode(F.regexp_extract(piece, r"^### ([^:]*): ", 1))
        return F.struct(role.alias("role"), unescape(F.substring(piece, F.length(head) + 1, F.length(piece))).alias("text"))

    return F.transform(pieces, read)


def summarize(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Read the segments back: turns, trained text and size of each conversation, as digests.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` all text under the loss flag.  ``first_error`` is passed on.
    """
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    table = formatted.select(id_column, "first_error", whole.alias("whole"), trained.alias("trained")).withColumn("turns", read_turns(F.col("whole")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return table.select(
        id_column,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("whole").cast("bigint").alias("formatted_chars"),
        "first_error",
    )
