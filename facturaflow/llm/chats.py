"""Bring chat records of many layouts into one form, and format them for training.

Records from different sources name and nest their parts differently. The paths of the
fields that a record has are hashed to a fingerprint, and the fingerprint selects the
layout, a plain declaration of where roles and texts are. All layouts lead to the same
list of turns, which one template turns into text. Everything is built from column
functions, so records never leave the engine.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Turns(NamedTuple):
    """Where turns are: ``each`` names a list with one turn in each element, or is empty.

    ``role`` is the field of the role, or with ``=`` in front the role itself. Fields that a
    record may lack are ``optional``.
    """
    role: str
    text: str
    each: str = ""
    optional: bool = False

    def paths(self) -> list[str]:
        fields = [self.text] if self.role.startswith("=") else [self.role, self.text]
        return [f"{self.each}[].{f}" if self.each else f for f in fields]


#: Layouts of records by name: in turn order, where each turn or list of turns is.
LAYOUTS = {
    "messages": [Turns("role", "content", "messages")],
    "conversations": [Turns("from", "value", "conversations")],
    "prompt": [Turns("=system", "system", optional=True), Turns("=user", "prompt"),
               Turns("=assistant", "response")],
    "instruction": [Turns("=system", "system", optional=True), Turns("=user", "instruction"),
                    Turns("=user", "input", optional=True), Turns("=assistant", "output")],
}
#: Other names of roles.
ROLES = {"human": "user", "gpt": "assistant"}

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def field_paths(record: Column) -> Column:
    """Path of every field in a variant, as ``a.b`` or, inside a list, ``a[].b``."""
    # OBJECT<a: ARRAY<OBJECT<b: STRING>>> is read from left to right, with the paths of the
    # brackets that are open
    tokens = F.regexp_extract_all(F.schema_of_variant(record), F.lit(r"(`[^`]+`: |\w+: |ARRAY<|OBJECT<|>)"), F.lit(1))
    none = F.array().cast("array<string>")
    start = F.struct(none.alias("open"), F.lit("").alias("here"), none.alias("paths"))

    def read(state: Column, token: Column) -> Column:
        opened, here, paths = state["open"], state["here"], state["paths"]
        name = F.translate(F.substring(token, F.lit(1), F.length(token) - 2), "`", "")
        inside = F.element_at(opened, -1)
        path = F.when(inside == "", name).otherwise(F.concat(inside, F.lit("."), name))
        item = F.concat(here, F.lit("[]"))
        return (F.when(token == "OBJECT<", F.struct(F.array_append(opened, here).alias("open"), here.alias("here"),
                                                    paths.alias("paths")))
                .when(token == "ARRAY<", F.struct(F.array_append(opened, item).alias("open"), item.alias("here"),
                                                  paths.alias("paths")))
                .when(token == ">", F.struct(F.slice(opened, 1, F.size(opened) - 1).alias("open"), here.alias("here"),
                                             paths.alias("paths")))
                .otherwise(F.struct(opened.alias("open"), path.alias("here"),
                                    F.array_append(paths, path).alias("paths"))))

    return F.aggregate(tokens, start, read)["paths"]


def fingerprint(paths: Column) -> Column:
    """Hash of those paths that some layout uses; other fields make no difference."""
    used = F.array(*[F.lit(p) for p in sorted({p for turns in LAYOUTS.values() for t in turns for p in t.paths()})])
    return F.xxhash64(F.array_join(F.array_intersect(used, paths), "\n"))


def variants(turns: list[Turns]) -> list[list[Turns]]:
    """A layout with and without each of its optional turns."""
    spare = [t for t in turns if t.optional]
    return [[t for t in turns if t not in left] for n in range(len(spare) + 1) for left in combinations(spare, n)]


def turns_at(record: Column, layout: list[Turns]) -> Column:
    """The turns of a record in a known layout."""
    def turn(source: Column, at: Turns) -> Column:
        role = F.lit(at.role[1:]) if at.role.startswith("=") else F.try_variant_get(source, f"$.{at.role}", "string")
        known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        return F.struct(F.coalesce(F.try_element_at(known, role), role, F.lit("")).alias("role"),
                        F.coalesce(F.try_variant_get(source, f"$.{at.text}", "string"), F.lit("")).alias("text"))

    def found(at: Turns) -> Column:
        if not at.each:
            return F.array(turn(record, at))
        return F.transform(F.try_variant_get(record, f"$.{at.each}", "array<variant>"), lambda item: turn(item, at))

    return F.concat(*[found(at) for at in layout])


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``layout`` and ``turns`` (role, text) in place of the column ``record``.

    ``record`` is a variant, or JSON text up to 128 MB. Missing and null roles and texts
    count as empty, and other values as their JSON text. Records in no known layout, null
    and broken ones among them, stay with null in both columns.
    """
    kind = dict(records.dtypes)[record]
    value = F.col(record) if kind == "variant" else F.try_parse_json(record)
    found = records.withColumn("_value", value).withColumn("_print", fingerprint(field_paths(F.col("_value"))))
    layout = turns = None
    for name, declared in LAYOUTS.items():
        for form in variants(declared):
            paths = F.array(*[F.lit(p) for t in form for p in t.paths()])
            hit, own = F.col("_print") == fingerprint(paths), turns_at(F.col("_value"), form)
            layout = F.when(hit, name) if layout is None else layout.when(hit, name)
            turns = F.when(hit, own) if turns is None else turns.when(hit, own)
    return found.withColumns({"layout": layout, "turns": turns}).drop("_value", "_print", record)


def escaped(text: Column) -> Column:
    """``text`` without control strings: a backslash goes between ``<`` and ``|``, one more
    where there are some, so that it can be taken out again."""
    return F.regexp_replace(text, r"(<\\*)\|", r"$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(<\\*)\\\|", r"$1|")


def training_pieces(turns: Column, trained_role: str = TRAINED_ROLE) -> Column:
    """The formatted conversation in pieces (text, trained), which joined give all of it.

    Only the texts of ``trained_role`` are trained on. Roles are written as in a URL, which
    leaves plain names as they are.
    """
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
        piece(escaped(t["text"]), t["role"] == trained_role),
        piece(F.lit(TURN_END), F.lit(False)))))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    parts = F.split(formatted, r"\Q" + TURN_END + r"\E")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        F.url_decode(F.substring(F.substring_index(part, "\n", 1), F.lit(len(TURN_START) + 1), F.length(part))).alias("role"),
        unescaped(F.substring(part, F.instr(part, F.lit("\n")) + 1, F.length(part))).alias("text")))


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``layout``, the ``formatted`` text and its ``pieces``.

    Every record stays, those in no known layout with nulls; a record without turns gives
    an empty text. See :func:`canonical_turns` and :func:`training_pieces`.
    """
    found = canonical_turns(records, record).withColumn("pieces", training_pieces(F.col("turns"))).drop("turns")
    return found.withColumn("formatted", F.array_join(F.col("pieces.text"), ""))


def formatted_digests(chats: DataFrame) -> DataFrame:
    """What can be read back from formatted chats (conv_id, formatted, pieces): number and
    digest of the turns, length and digest of the text trained on, and length of it all."""
    joined = lambda parts: F.array_join(parts, "")
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("pieces", lambda p: p["trained"]), lambda p: unescaped(p["text"]))
    read = chats.select("conv_id", turns.alias("turns"), joined(trained).alias("trained"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined(F.col("turns")), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars")
