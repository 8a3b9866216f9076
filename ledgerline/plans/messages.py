"""Text conversations and mail: who writes, what waits for an answer, and one inbox for all accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.unicode_text import plain_text
from ledgerline.operators.numbering import number_rows

#: A reaction quotes the message that it answers: "Loved “see you at 8”".
_REACTION = r'^(Loved|Liked|Laughed at|Emphasized|Disliked|Questioned|Reacted) [^\n\r\x{85}\x{2028}\x{2029}]{0,12}["“]'


def _texts(messages: DataFrame) -> DataFrame:
    return messages.where("channel = 'text' AND chat_id IS NOT NULL")


def awaiting_reply(messages: DataFrame) -> DataFrame:
    """Conversations whose last message is someone else's, unless it is automated (a short number) or a mere reaction."""
    last = F.max(F.struct("sent_at", "message_id", "is_from_me", "sender", "text", "has_attachment")).alias("last")
    chats = _texts(messages).groupBy("chat_id").agg(last).select("chat_id", "last.*")
    waiting = chats.where(~F.col("is_from_me") & ~F.coalesce(F.col("sender").rlike(r"\A[0-9]{3,6}\z"), F.lit(False)))
    waiting = waiting.where(~F.coalesce(F.col("text").rlike(_REACTION), F.lit(False)))
    empty = F.when(F.col("has_attachment"), "<attachment/no text>").otherwise("")
    shown = F.when(F.coalesce("text", F.lit("")) == "", empty).otherwise(F.col("text"))
    return waiting.select("chat_id", "message_id", "sender", "sent_at", shown.alias("last_message"))


def conversation_summary(messages: DataFrame) -> DataFrame:
    """Every conversation with its name, counts and last message, most recently active first.

    One without a name goes by its senders.
    """
    people = F.array_join(F.array_sort(F.collect_set(F.when(F.col("sender") != "", F.col("sender")))), ", ")
    chats = _texts(messages).groupBy("chat_id").agg(
        F.max(F.when(F.col("chat_name") != "", F.col("chat_name"))).alias("name"),
        people.alias("people"),
        F.count("*").alias("message_count"),
        F.count_if(~F.col("is_from_me")).alias("inbound_count"),
        F.max(F.struct("sent_at", "message_id", "text", "is_from_me")).alias("last"),
    )
    return chats.select(
        "chat_id", F.coalesce("name", F.nullif("people", F.lit(""))).alias("chat_name"), "message_count", "inbound_count",
        F.col("last.sent_at").alias("last_message_at"), F.col("last.text").alias("last_message"), F.col("last.is_from_me").alias("last_from_me"),
    ).orderBy(F.desc("last_message_at"))


def message_search(messages: DataFrame, search_text: str) -> DataFrame:
    """Messages that contain a text, in any case."""
    found = messages.where(F.contains(F.lower("text"), F.lower(F.lit(search_text))))
    return found.select("message_id", "chat_id", "sender", "sent_at", "text")


def merged_inbox(messages: DataFrame) -> DataFrame:
    """The mail of all accounts as one list, numbered from the newest."""
    items = messages.where("channel = 'mail'").select(
        "account", F.col("message_id").alias("item_id"), F.col("sent_at").alias("received_at"), plain_text("sender").alias("sender"),
        plain_text("subject").alias("subject"), plain_text("text").alias("snippet"),
        F.coalesce(F.array_contains("labels", "UNREAD"), F.lit(False)).alias("unread"),
    )
    items = items.withColumn("subject", F.when(F.col("subject") == "", "(no subject)").otherwise(F.col("subject")))
    placed = number_rows(items, [F.desc("received_at"), F.asc_nulls_first("account"), F.asc("item_id")], "position")
    return placed.select("position", *items.columns)


def message_contacts(messages: DataFrame) -> DataFrame:
    """Who writes: each sender's number or address once, however it is written, with a name and message counts.

    A mail address is named by the sender field around it, a phone number by the name of a chat
    in which nobody else writes; of several names the most frequent one counts. Short automated
    numbers stay as they are. contact is the address in lower case or the last ten digits.
    """
    sender = plain_text("sender")
    inbound = messages.where(~F.col("is_from_me")).select("chat_id", "chat_name", "channel", "sent_at", sender.alias("sender")).where("sender <> ''")
    address = F.lower(F.regexp_extract("sender", r"([^\s<>\"]+@[^\s<>\"]+)", 1))
    digits = F.regexp_replace("sender", r"[^0-9]", "")
    keyed = inbound.withColumn("contact", F.when(address != "", address).when(digits != "", F.expr("right(regexp_replace(sender, '[^0-9]', ''), 10)")).otherwise(F.lower("sender")))
    alone = keyed.where("chat_id IS NOT NULL").groupBy("chat_id").agg(
        F.min("contact").alias("contact"), F.max("contact").alias("other"), F.max(F.nullif(F.trim("chat_name"), F.lit(""))).alias("chat"), F.count("*").alias("n")
    ).where("contact = other AND chat IS NOT NULL").select("contact", F.col("chat").alias("name"), "n")
    display = F.trim(F.regexp_replace(F.regexp_extract("sender", r"^(.*)<[^<>]*>\s*$", 1), '"', ""))
    shown = keyed.withColumn("name", display).where("name <> ''").groupBy("contact", "name").agg(F.count("*").alias("n"))
    counted = alone.unionByName(shown.select("contact", "name", "n")).groupBy("contact", "name").agg(F.sum("n").alias("n"))
    names = counted.groupBy("contact").agg(F.max_by("name", F.struct("n", "name")).alias("name"))
    people = keyed.groupBy("contact").agg(
        F.count("*").alias("message_count"), F.count_distinct("chat_id").alias("chat_count"),
        F.min("sent_at").alias("first_message_at"), F.max("sent_at").alias("last_message_at"),
    )
    return people.join(names, "contact", "left").select("contact", "name", "message_count", "chat_count", "first_message_at", "last_message_at")
