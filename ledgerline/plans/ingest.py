"""Ingest: type and key the raw feeds, fill gaps from the second export, reconcile.

The primary feed (`ledger_feed`) and the second export (`aux_export`) describe
the same accounts with opposite signs: expenses are negative in the feed and
positive in the export. Everything here is narrow, map-side column work except
the aggregations and the band joins, which shuffle on account and amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parsing import (
    parse_clock_time,
    parse_date,
    parse_iso_date,
    parse_money,
    parse_plain_decimal,
    money_text,
    week_start_sunday,
)
from ledgerline.functions.text import account_match_name, is_blank, joined_key, sha256_hex
from ledgerline.operators.matching import band_join
from ledgerline.sources.tables import AUX_COLUMNS, BALANCE_COLUMNS, FEED_COLUMNS

# Days a second-export row may sit from its feed twin and still be the same movement.
MATCH_DAYS = 4

LEDGER_COLUMNS = [
    "transaction_key", "origin", "transaction_date", "description", "full_description", "source_category",
    "amount", "account_name", "account_number_masked", "institution", "transaction_month",
    "transaction_week", "transaction_id", "account_id", "check_number", "date_added", "categorized_by",
    "source", "source_payload",
]


def raw_payload(cols: list[str]) -> F.Column:
    """The raw row as JSON text, nulls kept, for provenance and fingerprints."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def parsed_dates(feed: DataFrame) -> DataFrame:
    """Every raw feed date cell with its parsed date."""
    return feed.select(F.col("date").alias("raw_date"), parse_date("date").alias("transaction_date"))


def parsed_amounts(feed: DataFrame) -> DataFrame:
    """Every raw feed amount cell with its parsed two-decimal amount."""
    return feed.select(F.col("amount").alias("raw_amount"), parse_money("amount").alias("amount"))


def feed_key(date: F.Column, description: F.Column, amount: F.Column, account_id: F.Column,
             account: F.Column, transaction_id: F.Column) -> F.Column:
    """The transaction id when present, else a SHA-256 of the row's identifying fields."""
    fallback = sha256_hex(
        joined_key(date.cast("string"), description, money_text(amount), F.coalesce(account_id, account))
    )
    return F.when(~is_blank(transaction_id), transaction_id).otherwise(fallback)


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Typed feed rows: dates and amounts parsed, a key per row, unusable rows dropped.

    Repeated deliveries stay; provenance JSON of the raw row is kept in `source_payload`.
    """
    # One expression for three cells: written out for each, the code for a row is too long to be compiled.
    other_dates = F.transform(F.array("month", "week", "date_added"), parse_date)
    typed = feed.withColumn("_dates", other_dates).select(
        parse_date("date").alias("transaction_date"),
        F.col("description"),
        F.col("full_description"),
        F.col("category").alias("source_category"),
        parse_money("amount").alias("amount"),
        F.col("account").alias("account_name"),
        F.col("account_no").alias("account_number_masked"),
        F.col("institution"),
        F.get("_dates", F.lit(0)).alias("transaction_month"),
        F.get("_dates", F.lit(1)).alias("transaction_week"),
        F.col("transaction_id"),
        F.col("account_id"),
        F.col("check_number"),
        F.get("_dates", F.lit(2)).alias("date_added"),
        F.col("categorized_by"),
        F.col("source"),
        raw_payload(FEED_COLUMNS).alias("source_payload"),
    ).where(F.col("transaction_date").isNotNull() & F.col("amount").isNotNull())
    keyed = typed.withColumn(
        "transaction_key",
        feed_key(F.col("transaction_date"), F.col("description"), F.col("amount"), F.col("account_id"),
                 F.col("account_name"), F.col("transaction_id")),
    ).withColumn("origin", F.lit("feed"))
    return keyed.select(*LEDGER_COLUMNS)


NORMALIZED_FEED_COLUMNS = [
    "transaction_key", "transaction_date", "description", "full_description", "source_category", "amount",
    "account_name", "account_number_masked", "institution", "transaction_month", "transaction_week",
    "transaction_id", "account_id", "check_number", "date_added", "categorized_by", "source",
]


def surrogate_keys(normalized: DataFrame) -> DataFrame:
    """One row per transaction key: whether it is the row's own id or a hash, and how many rows carry it."""
    src = F.when(~is_blank("transaction_id"), F.lit("transaction_id")).otherwise(F.lit("hash"))
    return normalized.groupBy("transaction_key").agg(
        F.max(src).alias("key_source"), F.count(F.lit(1)).alias("row_count")
    )


def account_coverage(normalized: DataFrame) -> DataFrame:
    """Date range the feed covers per account (trimmed, upper-cased name)."""
    return normalized.groupBy(account_match_name("account_name").alias("coverage_account")).agg(
        F.min("transaction_date").alias("coverage_start"), F.max("transaction_date").alias("coverage_end")
    )


def _usable_aux(aux: DataFrame) -> F.Column:
    return (
        (F.lower(F.trim("status")) == "posted")
        & (F.lower(F.trim("transaction_type")) == "regular")
        & (F.lower(F.trim("excluded")) == "false")
        & parse_iso_date("transaction_date").isNotNull()
        & parse_plain_decimal("amount").isNotNull()
    )


def aux_key(occurrence: F.Column) -> F.Column:
    """SHA-256 of a raw export row's JSON fingerprint and its number among identical rows."""
    return sha256_hex(F.concat(sha256_hex(raw_payload(AUX_COLUMNS)), F.lit("#"), occurrence.cast("string")))


def number_identical(aux: DataFrame) -> DataFrame:
    """Give identical raw export rows distinct, stable keys.

    Identical rows (all 13 columns equal, nulls equal) are counted with one grouped
    aggregate and re-expanded with their occurrence number 1..n. No sort of a hot group is
    needed.
    """
    counted = aux.groupBy(*AUX_COLUMNS).agg(F.count(F.lit(1)).cast("int").alias("n_identical"))
    expanded = counted.withColumn("occurrence", F.explode(F.sequence(F.lit(1), F.col("n_identical"))))
    return expanded.withColumns({"aux_key": aux_key(F.col("occurrence")), "source_payload": raw_payload(AUX_COLUMNS)})


def aux_occurrences(aux: DataFrame) -> DataFrame:
    """Usable export rows (posted, regular, not excluded, ISO date, plain amount), numbered.

    The filter runs before numbering; it depends only on row content, so identical rows are
    kept or dropped together and their keys equal those of the unfiltered numbering.
    """
    numbered = number_identical(aux.where(_usable_aux(aux)))
    return numbered.select(
        "aux_key",
        parse_iso_date("transaction_date").alias("transaction_date"),
        "name",
        parse_plain_decimal("amount").alias("amount"),
        "account_name",
        "account_mask",
        "occurrence",
        "n_identical",
        "category",
        "source_payload",
    )


AUX_OCCURRENCE_COLUMNS = [
    "aux_key", "transaction_date", "name", "amount", "account_name", "account_mask", "occurrence", "n_identical",
]


def _feed_match_keys(feed_rows: DataFrame) -> DataFrame:
    return feed_rows.select(
        account_match_name("account_name").alias("f_account"),
        F.col("amount").alias("f_amount"),
        F.abs("amount").alias("f_abs_amount"),
        F.col("transaction_date").alias("f_date"),
    )


def missing_from_feed(occ: DataFrame, feed_rows: DataFrame, *, signed: bool) -> DataFrame:
    """Export rows with no feed row on the same account within MATCH_DAYS days.

    `signed`: the feed amount must equal minus the export amount (gap fill); otherwise only
    absolute amounts must agree (reconciliation).
    """
    keys = _feed_match_keys(feed_rows)
    probe = occ.withColumn("_acct", account_match_name("account_name")).withColumn(
        "_amt", (-F.col("amount")) if signed else F.abs("amount")
    )
    return band_join(
        probe, keys, [("_acct", "f_account"), ("_amt", "f_amount" if signed else "f_abs_amount")],
        "transaction_date", "f_date", MATCH_DAYS, how="left_anti",
    ).drop("_acct", "_amt")


def missing_exports(normalized: DataFrame, aux: DataFrame) -> DataFrame:
    """The rows of `aux_occurrences` that lie inside the feed's coverage and that the feed is missing.

    Identical rows are missing together. So they are looked for first, and only the missing ones,
    which are few, are numbered.
    """
    rows = aux.where(_usable_aux(aux)).select(
        parse_iso_date("transaction_date").alias("transaction_date"), parse_plain_decimal("amount").alias("amount"),
        "account_name", F.struct(*AUX_COLUMNS).alias("raw"),
    )
    cov = account_coverage(normalized)
    inside = rows.join(
        F.broadcast(cov),  # one row for each account
        (account_match_name(rows["account_name"]) == cov["coverage_account"])
        & rows["transaction_date"].between(cov["coverage_start"], cov["coverage_end"]),
        "left_semi",
    )
    return aux_occurrences(missing_from_feed(inside, normalized, signed=True).select("raw.*"))


def gap_fill(normalized: DataFrame, aux: DataFrame) -> DataFrame:
    """The transactions table: typed feed rows plus export rows the feed is missing.

    An export row is added when its account is covered by the feed at its date and no feed
    row on that account has the opposite amount within MATCH_DAYS days. Added rows take the
    feed's sign. Running it again on its own output with the same export adds nothing. The
    result has the columns of `normalized`.
    """
    added = missing_exports(normalized, aux).select(
        F.col("aux_key").alias("transaction_key"),
        F.lit("aux").alias("origin"),
        "transaction_date",
        F.col("name").alias("description"),
        F.col("name").alias("full_description"),
        F.col("category").alias("source_category"),
        (-F.col("amount")).cast("decimal(18,2)").alias("amount"),
        "account_name",
        F.col("account_mask").alias("account_number_masked"),
        F.lit(None).cast("string").alias("institution"),
        F.trunc("transaction_date", "month").alias("transaction_month"),
        week_start_sunday("transaction_date").alias("transaction_week"),
        F.lit(None).cast("string").alias("transaction_id"),
        F.lit(None).cast("string").alias("account_id"),
        F.lit(None).cast("string").alias("check_number"),
        F.col("transaction_date").alias("date_added"),
        F.lit("aux").alias("categorized_by"),
        F.lit("aux").alias("source"),
        "source_payload",
    )
    return normalized.unionByName(added.select(*normalized.columns))


GAP_FILLED_COLUMNS = [
    "transaction_key", "origin", "transaction_date", "description", "source_category", "amount",
    "account_name", "account_number_masked",
]


def reconcile_missing_in_feed(normalized: DataFrame, occ: DataFrame) -> DataFrame:
    """Export rows with no feed row by absolute amount, account name and date within MATCH_DAYS."""
    return missing_from_feed(occ, normalized, signed=False).select(
        "aux_key", "transaction_date", "name", "amount", "account_name"
    )


def reconcile_missing_in_aux(normalized: DataFrame, occ: DataFrame) -> DataFrame:
    """Feed rows on export accounts with no export row by absolute amount, account and date."""
    aux_accounts = occ.select(account_match_name("account_name").alias("_acct")).distinct()
    feed = normalized.withColumn("_acct", account_match_name("account_name")).withColumn(
        "_abs", F.abs("amount")
    )
    on_aux_accounts = feed.join(aux_accounts, "_acct", "left_semi")
    aux_keys = occ.select(
        account_match_name("account_name").alias("a_account"),
        F.abs("amount").alias("a_abs"),
        F.col("transaction_date").alias("a_date"),
    )
    unmatched = band_join(
        on_aux_accounts, aux_keys, [("_acct", "a_account"), ("_abs", "a_abs")],
        "transaction_date", "a_date", MATCH_DAYS, how="left_anti",
    )
    return unmatched.select("transaction_key", "transaction_date", "description", "amount", "account_name")


BALANCE_HISTORY_COLUMNS = [
    "balance_key", "balance_date", "balance_time_utc", "account_name", "account_number_masked", "institution",
    "balance", "account_id", "balance_id", "account_type", "account_class", "source",
]


def balance_history(raw: DataFrame, manual: DataFrame | None = None, as_of=None) -> DataFrame:
    """Typed balance snapshots with a stable key per snapshot.

    `manual` (hand-kept balances with the same columns) is re-dated to `as_of` and unioned.
    """
    typed = raw.select(
        parse_date("date").alias("balance_date"),
        parse_clock_time("time").alias("balance_time_utc"),
        F.col("time").alias("_time_text"),
        F.col("account").alias("account_name"),
        F.col("account_no").alias("account_number_masked"),
        F.col("institution"),
        parse_money("balance").alias("balance"),
        F.col("account_id"),
        F.col("balance_id"),
        F.col("type").alias("account_type"),
        F.lower("class").alias("account_class"),
        F.col("source"),
        raw_payload(BALANCE_COLUMNS).alias("source_payload"),
    ).where(F.col("balance_date").isNotNull() & F.col("balance").isNotNull())
    fallback = sha256_hex(
        joined_key(F.col("balance_date").cast("string"), F.col("_time_text"),
                   F.coalesce(F.col("account_id"), F.col("account_name")))
    )
    keyed = typed.withColumn(
        "balance_key", F.when(~is_blank("balance_id"), F.col("balance_id")).otherwise(fallback)
    ).drop("_time_text")
    out = keyed.select(*BALANCE_HISTORY_COLUMNS, "source_payload")
    if manual is not None:
        redated = manual.withColumn("balance_date", F.lit(as_of).cast("date"))
        out = out.unionByName(redated, allowMissingColumns=True)
    return out
