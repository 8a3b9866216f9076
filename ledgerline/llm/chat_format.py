"""Chat records of many layouts as one training format, with the assistant's texts marked for the loss.

A record is a JSON object. The paths of its known fields are hashed, and the hash selects a
mapping from that layout to turns of a role and a text. Turns are then written as

    ### user: text</turn>
    ### assistant: text</turn>

Control strings inside a text are broken by a backslash, so they can't be taken for the real
ones, and backslashes are doubled, so the texts can be read back as they were. All steps are
DataFrame expressions.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "### ", "</turn>\n"

#: Layouts: paths of the fields that make one up, and the SQL of its turns over the variant v.
LAYOUTS = [
    (("$.role", "$.text"), "array(struct({role} AS role, {text} AS text))"),
    (("$.role", "$.content"), "array(struct({role} AS role, {content} AS text))"),
    (("$.messages[0].role",), "try_variant_get(v, '$.messages', 'array<struct<role string, content string>>')"),
    (("$.conversations[0].from",), "try_variant_get(v, '$.conversations', 'array<struct<from string, value string>>')"),
    (("$.prompt", "$.completion"), "array(struct('user' AS role, {prompt} AS text), struct('assistant' AS role, {completion} AS text))"),
    (("$.prompt", "$.response"), "array(struct('user' AS role, {prompt} AS text), struct('assistant' AS role, {response} AS text))"),
    (("$.instruction", "$.output"), "array(struct('user' AS role, {instruction} AS text), struct('assistant' AS role, {output} AS text))"),
    (
        ("$.instruction", "$.input", "$.output"),
        "array(struct('user' AS role, concat_ws('\\n\\n', {instruction}, nullif({input}, '')) AS text), struct('assistant' AS role, {output} AS text))",
    ),
]
TURNS = "array<struct<role: string, text: string>>"
#: Other names of the two roles.
ROLES = {"human": "user", "gpt": "assistant"}


def read_turns(records: DataFrame, id_col: str = "conv_id", record_col: str = "record", order_col: str | None = None) -> DataFrame:
    """The turns of JSON records: id_col, place (order of the record, place in it), role and text.

    Fields that no layout names are ignored. Records that are null, are no JSON or match no
    layout give no turns; unknown_layouts lists the last kind. Null roles and texts are empty.
    order_col orders the records that share an id.
    """
    order = F.col(order_col).cast("long") if order_col else F.lit(0).cast("long")
    rows = records.select(F.col(id_col), order.alias("record_place"), F.try_parse_json(record_col).alias("v"))
    rows = rows.withColumn("layout", _fingerprint())
    turns = F.coalesce(*[F.when(F.col("layout") == _hash(paths), F.expr(_with_fields(sql)).cast(TURNS)) for paths, sql in LAYOUTS])
    rows = rows.select(id_col, "record_place", F.posexplode(turns).alias("place", "turn"))
    role = F.coalesce("turn.role", F.lit(""))
    for other, name in ROLES.items():
        role = F.when(role == other, name).otherwise(role)
    place = F.struct("record_place", "place").alias("place")
    return rows.select(id_col, place, role.alias("role"), F.coalesce("turn.text", F.lit("")).alias("text"))


def unknown_layouts(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Schemas of the JSON records that no mapping covers, and how many records have each."""
    rows = records.select(F.try_parse_json(record_col).alias("v")).where("v IS NOT NULL").withColumn("layout", _fingerprint())
    rows = rows.where(~F.col("layout").isin(*[_hash(paths) for paths, _ in LAYOUTS]))
    return rows.groupBy(F.schema_of_variant("v").alias("schema")).agg(F.count("*").alias("records"))


def format_chats(turns: DataFrame, id_col: str = "conv_id", loss_role: str = "assistant") -> DataFrame:
    """One text for each conversation, from the columns id_col, place, role and text of read_turns.

    Returns id_col, formatted and loss: for each turn of loss_role its number (from 0), and the
    start and length in characters of its text within that turn as formatted. Turns go by place;
    those with one place go by role and text. Rows with a null id form one conversation.
    """
    head = F.concat(F.lit(START), F.replace(_escape(F.col("role")), F.lit(": "), F.lit(":\\ ")), F.lit(": "))
    body = _escape(F.col("text"))
    learned = F.when(F.col("role") == loss_role, F.struct(F.length(head).alias("start"), F.length(body).alias("length")))
    turn = F.struct("place", "role", "text", F.concat(head, body, F.lit(END)).alias("formatted"), learned.alias("loss"))
    rows = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    loss = F.expr("filter(transform(turns, (t, i) -> struct(i AS turn, t.loss.start AS start, t.loss.length AS length)), s -> s.start IS NOT NULL)")
    return rows.select(id_col, F.array_join("turns.formatted", "").alias("formatted"), loss.alias("loss"))


def read_chats(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Read formatted conversations back: id_col, turns (role and text) and loss_texts, as they were given."""
    cut = F.expr(f"filter(split(formatted, '{_LITERAL_END}'), part -> part <> '')")
    rows = chats.select(id_col, "loss", cut.alias("parts"))
    role = f"substring_index(substring(part, {len(START) + 1}), ': ', 1)"
    text = f"substring(part, {len(START) + 3} + length({role}))"
    return rows.select(
        id_col,
        F.expr(f"transform(parts, part -> struct({_plain(role)} AS role, {_plain(text)} AS text))").alias("turns"),
        F.expr(f"transform(loss, s -> {_plain('substring(parts[s.turn], s.start + 1, s.length)')})").alias("loss_texts"),
    )


_LITERAL_END = END.replace("\n", "\\n")


def _fingerprint() -> Column:
    """Hash of the known field paths that the variant v has.

    If these are more than any one layout's, the hash is that of the layout with the most fields
    among those that v has in full, so that an extra field does no harm.
    """
    known = sorted({path for paths, _ in LAYOUTS for path in paths})
    has = {path: F.try_variant_get("v", path, "variant").isNotNull() for path in known}
    own = F.xxhash64(F.concat_ws(" ", *[F.when(has[path], path) for path in known]))
    fullest = sorted((paths for paths, _ in LAYOUTS), key=len, reverse=True)
    within = [F.when(reduce(and_, [has[path] for path in paths]), _hash(paths)) for paths in fullest]
    return F.when(own.isin(*map(_hash, fullest)), own).otherwise(F.coalesce(*within, own))


def _hash(paths: tuple[str, ...]) -> Column:
    return F.xxhash64(F.lit(" ".join(sorted(paths))))


def _with_fields(sql: str) -> str:
    """Fill in {name} by the top-level field of that name, as text."""
    return re.sub(r"\{(\w+)\}", r"try_variant_get(v, '$.\1', 'string')", sql)


def _escape(text: Column) -> Column:
    """Double the backslashes, then break control strings."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in (START, END.strip()):
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def _plain(text: str) -> str:
    """SQL that takes away the backslashes of _escape."""
    return f"regexp_replace({text}, '(?s)\\\\\\\\(.)', '$1')"
