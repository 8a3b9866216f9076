"""Conversations, search, contacts and the merged inbox. All messages, names and numbers are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_rows
from ledgerline.plans import messages as ms

COLUMNS = (
    "message_id string, channel string, account string, chat_id string, chat_name string, sender string, is_from_me boolean, "
    "sent_at timestamp, subject string, text string, has_attachment boolean, labels array<string>"
)


def at(minute):
    return dt.datetime(2026, 6, 1, 12, minute)


def chat(i, chat_id, minute, text, sender="+1 200 555 0011", name=None, mine=False, file=False):
    return (i, "text", None, chat_id, name, None if mine else sender, mine, at(minute), None, text, file, None)


def mail(i, account, minute, sender, subject, text, labels=None):
    return (i, "mail", account, None, None, sender, False, at(minute), subject, text, False, labels)


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([
        chat("m1", "a", 1, "hi"), chat("m2", "a", 2, "20% CAFÉ voucher", mine=True),
        chat("m3", "b", 1, "x", name="Choir"), chat("m4", "b", 3, "", sender="b@example.com", name="Choir", file=True), chat("m3b", "b", 3, "tie", mine=True),
        chat("m5", "c", 4, "Loved “see you”"), chat("m6", "d", 4, "Loved it", sender=None), chat("m7", "e", 4, "code 1", sender="24074"),
        chat("m8", "f", 5, "20% cafe", sender="12005550011", name="Ann"), chat("m9", None, 6, "stray"), chat("m10", "g", 6, None, sender=""),
        mail("i1", "work", 1, "Ann B &lt;Ann@Example.com&gt;", "AT&amp;amp;T  news​", " a\n\tb ", ["INBOX", "UNREAD"]),
        mail("i2", None, 1, None, " ﻿", None, ["unread"]), mail("i3", "home", 2, "ann@example.com", "s", "20% Café"), mail("i0", "work", 1, "x", "s", "t"),
    ], COLUMNS)


def test_awaiting_reply(table):
    got = {r.chat_id: (r.message_id, r.last_message) for r in ms.awaiting_reply(table).collect()}
    assert got == {"b": ("m4", "<attachment/no text>"), "d": ("m6", "Loved it"), "f": ("m8", "20% cafe"), "g": ("m10", "")}


def test_conversation_summary(table):
    rows = ms.conversation_summary(table).collect()
    got = {r.chat_id: tuple(r)[1:] for r in rows}
    assert got["a"] == ("+1 200 555 0011", 2, 1, at(2), "20% CAFÉ voucher", True)
    assert got["b"] == ("Choir", 3, 2, at(3), "", False) and got["d"][0] is None and got["g"][0] is None and len(got) == 7
    assert [r.last_message_at for r in rows] == sorted((r.last_message_at for r in rows), reverse=True)


def test_search_ignores_case_but_not_accents(table):
    assert {r.message_id for r in ms.message_search(table, "20% Café").collect()} == {"m2", "i3"}


def test_merged_inbox(table):
    assert [tuple(r) for r in ms.merged_inbox(table).orderBy("position").collect()] == [
        (1, "home", "i3", at(2), "ann@example.com", "s", "20% Café", False),
        (2, None, "i2", at(1), "", "(no subject)", "", False),
        (3, "work", "i0", at(1), "x", "s", "t", False),
        (4, "work", "i1", at(1), "Ann B <Ann@Example.com>", "AT&amp;T news", "a b", True),
    ]


def test_contacts_are_named_by_their_own_chats_and_mails(table):
    got = {r.contact: (r["name"], r.message_count) for r in ms.message_contacts(table).collect()}
    assert got["2005550011"] == ("Ann", 5) and got["ann@example.com"] == ("Ann B", 2) and got["24074"] == (None, 1)
    assert got["b@example.com"] == (None, 1)


def test_numbers_follow_the_order_of_the_whole_table(spark):
    table = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("key"), F.lit(None).cast("int").alias("none"))
    got = number_rows(table, [F.desc("none"), F.desc("key")], "place")
    assert got.where("place <> 5000 - key").count() == 0 and got.count() == 5000
    assert number_rows(table.limit(0), [F.asc("key")], "place").collect() == []
