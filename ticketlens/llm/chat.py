"""Turning chat records of different layouts into one training format.

Records are JSON texts. The nested field names of a record are hashed to a
fingerprint, which selects a declarative layout that says where the turns
are. Turns are then written with control strings around them. Control strings
inside a text are escaped, so turns and the training mask can be read back
exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"
#: Longer records are read without a variant, which holds 16 MB at most.
_VARIANT_BYTES = 1 << 23
_TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Messages:
    """A list of messages under ``path``; ``roles`` renames roles."""

    path: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> str:
        return f"OBJECT<{self.path}: ARRAY<OBJECT<{', '.join(sorted([self.role, self.text]))}>>>"

    def turns(self, read: Callable[[str, str], Column]) -> Column:
        listed = read(self.path, f"array<struct<{self.role}: string, {self.text}: string>>")
        names = F.create_map(*(F.lit(x) for pair in self.roles.items() for x in pair)) if self.roles else None

        def turn(m: Column) -> Column:
            role = m[self.role] if names is None else F.coalesce(F.try_element_at(names, m[self.role]), m[self.role])
            return F.struct(role.alias("role"), F.coalesce(m[self.text], F.lit("")).alias("text"))

        return F.transform(listed, turn)


@dataclass(frozen=True)
class Fields:
    """One field per turn; several fields of a role in a row make one turn,
    joined by an empty line where they hold text."""

    fields: tuple[tuple[str, str], ...]

    def paths(self) -> str:
        return f"OBJECT<{', '.join(sorted(name for name, _ in self.fields))}>"

    def turns(self, read: Callable[[str, str], Column]) -> Column:
        turns: list[tuple[str, list[Column]]] = []
        for name, role in self.fields:
            text = F.coalesce(read(name, "string"), F.lit(""))
            if turns and turns[-1][0] == role:
                turns[-1][1].append(F.when(text != "", text))
            else:
                turns.append((role, [text]))
        return F.array(*(F.struct(F.lit(r).alias("role"), F.concat_ws("\n\n", *t).alias("text")) for r, t in turns))


LAYOUTS = {
    "messages": Messages("messages", "role", "content"),
    "conversations": Messages("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    "instruction": Fields((("instruction", "user"), ("output", "assistant"))),
    "instruction_input": Fields((("instruction", "user"), ("input", "user"), ("output", "assistant"))),
    "prompt_response": Fields((("prompt", "user"), ("response", "assistant"))),
    "prompt_completion": Fields((("prompt", "user"), ("completion", "assistant"))),
    "system_prompt_response": Fields((("system", "system"), ("prompt", "user"), ("response", "assistant"))),
}


def field_paths(record: Column) -> Column:
    """The nested field names of a variant, without the types of values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY<|OBJECT<)[A-Z]+(\([0-9, ]+\))?", "")


def without_values(record: Column) -> Column:
    """A JSON text with empty strings as values and only one of equal objects
    that follow each other: it has the same field names in little space."""
    string = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
    emptied = F.regexp_replace(record, rf'("{string}"\s*+:)|("){string}(")', "$1$2$3")
    return F.regexp_replace(emptied, r"(\{[^{}\[\]]*+\},\s*+)(?:\1)++", "$1")


def canonical_turns(records: DataFrame, record: str = "record", layouts: dict | None = None) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` to JSON records; columns
    that have these names already are replaced.

    A record that is NULL, not valid JSON or of an unknown layout keeps its
    fingerprint, if any, and has a NULL layout and NULL turns, for review.
    NULL texts become empty; repeated rows give repeated results. Records that
    are too long for a variant are recognised without their string values and
    read by the schema of their layout."""
    layouts = layouts or LAYOUTS
    text = F.col(f"`{record}`")
    long = F.octet_length(text) > _VARIANT_BYTES
    # ``turns`` first holds the parsed record.
    marked = records.withColumn(
        "turns", F.try_parse_json(F.when(long, without_values(text)).otherwise(text))
    ).withColumn("fingerprint", F.sha2(field_paths(F.col("turns")), 256))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for key, layout in layouts.items():
        fits = F.col("fingerprint") == F.sha2(F.lit(layout.paths()), 256)
        short = layout.turns(lambda path, kind: F.variant_get("turns", f"$.{path}", kind))
        by_schema = layout.turns(lambda path, kind: F.from_json(text, f"`{path}` {kind}")[path])
        name = F.when(fits, F.lit(key)).otherwise(name)
        turns = F.when(fits & long, by_schema.cast(_TURNS)).when(fits, short.cast(_TURNS)).otherwise(turns)
    return marked.withColumn("layout", name).withColumn("turns", turns)


def gather_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Conversations stored as one row per turn: ``conversation`` and its
    ``turns`` in order. NULL roles and texts become empty; turns of equal
    number are ordered by role and text; a NULL conversation is one like others."""
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.groupBy(conversation).agg(F.sort_array(F.collect_list(said)).alias("turns"))


def escape(text: Column) -> Column:
    """No result holds ``<|``: a backslash goes before the bar, also where
    backslashes stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_turns(turns: Column, trained: str = "assistant") -> Column:
    """Struct of ``formatted``, the text of a conversation, and ``loss``, the
    stretches of it to train on (start and length in characters): the texts
    of the turns by ``trained``."""

    def head(t: Column) -> Column:
        role = F.replace(escape(F.coalesce(t["role"], F.lit(""))), F.lit("\n"), F.lit(BREAK))
        return F.concat(F.lit(START), role, F.lit("\n"))

    parts = F.transform(
        turns,
        lambda t: F.struct(
            head(t).alias("head"), escape(t["text"]).alias("body"), F.coalesce(t["role"] == trained, F.lit(False)).alias("on")
        ),
    )
    empty = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("loss"))

    def step(done: Column, p: Column) -> Column:
        start, length = done["at"] + F.length(p["head"]), F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END) + 1).alias("at"),
            F.when(p["on"], F.concat(done["loss"], span)).otherwise(done["loss"]).alias("loss"),
        )

    formatted = F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(END + "\n"))), "")
    return F.struct(formatted.alias("formatted"), F.aggregate(parts, empty, step)["loss"].alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns that ``format_turns`` wrote."""
    parts = F.split(formatted, r"<\|im_start\|>")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def read_trained(formatted: Column, loss: Column) -> Column:
    """The texts under the training mask, in order."""
    return F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"], s["length"])))


def format_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``formatted`` and ``loss`` to JSON chat records of any known layout,
    in place of columns that have these names already; see ``canonical_turns``
    for the others, where both are NULL. A record without turns gives an empty
    text."""
    turned = canonical_turns(records, record)
    both = turned.withColumn("loss", F.when(F.col("turns").isNotNull(), format_turns(F.col("turns"))))
    return both.withColumn("formatted", F.col("loss.formatted")).withColumn("loss", F.col("loss.loss"))


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and
    its trained texts as counts and SHA-256 digests."""
    turns, trained = read_turns(F.col("formatted")), read_trained(F.col("formatted"), F.col("loss"))
    read = formatted.withColumn("_turns", turns).withColumn("_trained", F.array_join(trained, ""))
    spoken = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("_trained").cast("long").alias("loss_chars"),
        F.sha2("_trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
