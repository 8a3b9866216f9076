"""The gold transaction table and the chain that builds it.

raw feeds -> typed, gap-filled ledger -> classified -> one row per key ->
vendor identity and canonical category -> cross-source evidence and transfer
pairs -> flow type, reason and confidence -> manual flow overrides -> account
backfill -> flow measures -> gold.

Each step is a DataFrame function; Catalyst sees the whole chain, and the only
stage boundaries are the shuffles on transaction_key and on the match keys.
`build_gold` is the live chain; `gold_refresh` materialises it once so the
marts read a stored table instead of recomputing it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parsing import parse_iso_date, parse_plain_decimal
from ledgerline.functions.text import is_blank, mask4, norm_key
from ledgerline.operators.latest import frequent_values
from ledgerline.operators.matching import lone_partners, unique_matches
from ledgerline.plans import classify as cl
from ledgerline.plans import ingest
from ledgerline.plans import vendors as vd
from ledgerline.sources.sinks import cut_lineage, files_state
from ledgerline.plans.flow import TEXT_SIGNS, FlowConfig, add_flows, flow_measures, with_text_signs

# What a review reads of a gold row.
REVIEW_ROW_COLUMNS = [
    "transaction_key", "transaction_date", "date_added", "account_id", "account_name", "vendor_id", "vendor_name", "amount",
    "category_id", "flow_type", "flow_confidence", "flow_expense_amount",
]
# Days apart the two legs of a transfer may post.
TRANSFER_PAIR_DAYS = 3


@dataclass(frozen=True)
class ModelConfig:
    """Parameters of the gold model."""

    # Export categories are trusted as reviewed evidence up to this date only.
    reviewed_through: dt.date = dt.date(2026, 7, 9)
    flow: FlowConfig = field(default_factory=FlowConfig)


class Chain:
    """Lazily built stages of the model over one set of input tables.

    Stages are DataFrames built once per chain and shared by every query that needs them.
    Stages named in `written` (by default the one-row-per-key `base`, which four later steps
    read) are written once to the session's shared checkpoint folder and read back:
    their consumers then scan a stored, column-pruned table instead of re-running the
    chain, and a lost executor re-reads files instead of recomputing from the raw feeds.
    Written stages are shared by chains over the same, unchanged input files in one session.

    `payload` keeps the raw feed row as JSON text in every stage. It repeats all cells and is
    longer than the rest of a row, so only a chain whose result holds it should carry it.
    """

    WRITTEN_DEFAULT = ("base",)
    _shared: dict[tuple, DataFrame] = {}

    def __init__(self, tables, cfg: ModelConfig | None = None, written: tuple[str, ...] | None = None, payload: bool = False):
        self.t = tables
        self.cfg = cfg or ModelConfig()
        self.written = self.WRITTEN_DEFAULT if written is None else written
        self.payload = payload
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, fn):
        if name in self._memo:
            return self._memo[name]
        if name in self.written:
            spark = self.t.spark
            base_dir = getattr(self.t, "base_dir", None)
            state = files_state(spark, base_dir) if base_dir else id(self.t)
            key = (spark.sparkContext.applicationId, base_dir, state, repr(self.cfg), self.payload, name)
            df = Chain._shared.get(key)
            if df is None:
                df = cut_lineage(fn(), f"stage-{name}", compression="zstd")
                Chain._shared[key] = df
        else:
            df = fn()
        self._memo[name] = df
        return df

    # ingest -------------------------------------------------------------------------------
    @property
    def normalized(self) -> DataFrame:
        rows = ingest.normalize_feed(self.t["ledger_feed"])
        return self._get("normalized", lambda: rows if self.payload else rows.drop("source_payload"))

    @property
    def aux_occ(self) -> DataFrame:
        return self._get("aux_occ", lambda: ingest.aux_occurrences(self.t["aux_export"]))

    @property
    def ledger(self) -> DataFrame:
        return self._get("ledger", lambda: ingest.gap_fill(self.normalized, self.t["aux_export"]))

    @property
    def balances(self) -> DataFrame:
        return self._get("balances", lambda: ingest.balance_history(self.t["balance_feed"]))

    # classification -----------------------------------------------------------------------
    @property
    def classified(self) -> DataFrame:
        return self._get(
            "classified", lambda: cl.classify(self.ledger, self.t["class_rules"], self.t["override_log"])
        )

    @property
    def deduplicated(self) -> DataFrame:
        def latest() -> DataFrame:
            frequent = frequent_values(self.normalized, "transaction_key")
            return cl.classify_latest(self.ledger, self.t["class_rules"], self.t["override_log"], frequent)

        return self._get("deduplicated", latest)

    @property
    def resolved(self) -> DataFrame:
        return self._get(
            "resolved",
            lambda: vd.resolve_vendors(
                self.deduplicated, self.t["override_log"], self.t["vendor_aliases"], self.t["vendor_rules"]
            ),
        )

    @property
    def base(self) -> DataFrame:
        """One row per key with vendor identity, transfer/refund flags, mapped category and the flow signs of its text."""
        return self._get(
            "base",
            lambda: with_text_signs(
                vd.map_categories(
                    vd.transfer_refund_flags(self.resolved), self.t["vendor_category_map"],
                    self.t["category_aliases"], self.t["category_catalog"],
                ),
                self.cfg.flow,
            ),
        )

    @property
    def cross_matches(self) -> DataFrame:
        return self._get(
            "cross_matches",
            lambda: cross_source_matches(self.base, self.t["aux_export"], self.t["category_aliases"]),
        )

    @property
    def transfer_pairs(self) -> DataFrame:
        return self._get("transfer_pairs", lambda: transfer_pairs(self.base))

    @property
    def evidence(self) -> DataFrame:
        return self._get(
            "evidence",
            lambda: with_pairs(self.reviewed, self.transfer_pairs),
        )

    @property
    def reviewed(self) -> DataFrame:
        """The base rows with reviewed export categories."""
        return self._get(
            "reviewed",
            lambda: merge_evidence(self.base, self.cross_matches, self.t["category_catalog"], self.cfg.reviewed_through),
        )

    @property
    def gold_level(self) -> DataFrame:
        """Rows with reviewed categories, spend and income measures; account fields as delivered.

        Transfer pairs only matter for flows and are not looked for here.
        """
        return self._get("gold_level", lambda: with_spend_measures(self.reviewed))

    @property
    def account_level(self) -> DataFrame:
        """The gold-level rows with account fields after backfill."""
        return self._get("account_level", lambda: with_backfilled_accounts(self.gold_level, self.known_accounts))

    @property
    def flows(self) -> DataFrame:
        return self._get("flows", lambda: assign_flows(with_pairs(self.gold_level, self.transfer_pairs), self.cfg.flow))

    @property
    def flow_overrides(self) -> DataFrame:
        return self._get("flow_overrides", lambda: flow_overrides(self.t["override_log"]))

    @property
    def known_accounts(self) -> DataFrame:
        return self._get("known_accounts", lambda: known_accounts(self.base))

    @property
    def backfill(self) -> DataFrame:
        return self._get("backfill", lambda: account_backfill(self.base, self.known_accounts))

    @property
    def gold(self) -> DataFrame:
        return self._get("gold", lambda: finish_gold(self.flows, self.flow_overrides, self.known_accounts))

    @property
    def review_rows(self) -> DataFrame:
        """The gold rows with only what candidates and their flags are made from."""
        return self._get("review_rows", lambda: self.gold.select(*REVIEW_ROW_COLUMNS))


def base_aux_rows(aux: DataFrame) -> DataFrame:
    """Every export row (no status filter), with the key of a row that no other is identical to.

    Identical rows match nothing, so they need no numbers.
    """
    return aux.select(
        ingest.aux_key(F.lit(1)).alias("aux_key"),
        parse_iso_date("transaction_date").alias("aux_date"),
        parse_plain_decimal("amount").alias("aux_amount"),
        mask4("account_mask").alias("aux_mask4"),
        F.col("name").alias("aux_name"),
        F.col("category").alias("aux_category"),
        F.col("parent_category").alias("aux_parent_category"),
        F.lower(F.trim("transaction_type")).alias("aux_transaction_type"),
        (F.lower(F.trim("excluded")) == "true").alias("aux_excluded"),
    )


def cross_source_matches(base: DataFrame, aux: DataFrame, category_aliases: DataFrame) -> DataFrame:
    """Base rows paired with export rows on date, opposite amount and last four digits, mutually unique.

    The export category is looked up in the active aux-system aliases before counting, so an
    alias table with two rows for one label multiplies candidates and suppresses the match.
    """
    a = base_aux_rows(aux).where(
        F.col("aux_date").isNotNull() & F.col("aux_amount").isNotNull() & (F.col("aux_mask4") != "")
    )
    b = base.select(
        "transaction_key",
        F.col("transaction_date").alias("date"),
        (-F.col("amount")).alias("amount"),
        mask4("account_number_masked").alias("mask4"),
    )
    aliases = category_aliases.where(F.col("active") & (F.col("source_system") == "aux")).select(
        norm_key("source_parent_category").alias("_ap"),
        norm_key("source_category").alias("_ac"),
        F.col("category_id").alias("aux_category_id"),
    )
    a = a.join(
        aliases,
        (norm_key(a["aux_parent_category"]) == aliases["_ap"]) & (norm_key(a["aux_category"]) == aliases["_ac"]),
        "left",
    ).withColumnsRenamed({"aux_date": "date", "aux_amount": "amount", "aux_mask4": "mask4"})
    kept = unique_matches(b, a, ["date", "amount", "mask4"])
    return kept.select(
        "transaction_key", "aux_key", "aux_name", "aux_category", "aux_parent_category", "aux_category_id",
        "aux_transaction_type", "aux_excluded",
    )


def account_identity(account_id="account_id", account_name="account_name") -> F.Column:
    return F.coalesce(F.col(account_id), F.col(account_name), F.lit(""))


def transfer_pairs(base: DataFrame) -> DataFrame:
    """Transfer-kind rows paired with their opposite leg on another account within three days.

    A pair counts only if neither row has another possible partner.
    """
    rows = base.where(F.col("amount") != 0).select(
        F.col("transaction_key").alias("key"), "amount", F.col("transaction_date").alias("date"), account_identity().alias("account"), "category_kind"
    )
    legs = rows.where("category_kind = 'transfer'").drop("category_kind").withColumn("amount", -F.col("amount"))
    rows = rows.drop("category_kind")
    pairs = lone_partners(legs, rows, TRANSFER_PAIR_DAYS)
    back = lone_partners(rows.join(pairs.select(F.col("partner").alias("key")).distinct(), "key", "left_semi"), legs, TRANSFER_PAIR_DAYS)
    both = pairs.join(back.select(F.col("key").alias("partner")), "partner", "left_semi")
    return both.select(F.col("key").alias("transaction_key"), F.col("partner").alias("paired_transaction_key"))


def with_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the key of the opposite leg, `paired_transaction_key`, to transfers that have one."""
    return rows.join(pairs, "transaction_key", "left").select(*rows.columns, "paired_transaction_key")


def merge_evidence(base: DataFrame, matches: DataFrame, catalog: DataFrame, reviewed_through: dt.date) -> DataFrame:
    """Reviewed export categories replace source-labelled base categories inside the reviewed window."""
    k = catalog.where(F.col("active")).select(
        F.col("category_id").alias("_k_id"),
        F.col("category_name").alias("_k_name"),
        F.col("parent_category").alias("_k_parent"),
        F.col("category_kind").alias("_k_kind"),
    )
    m = matches.select(
        "transaction_key", "aux_key", "aux_category_id",
        F.col("aux_category").alias("flow_evidence_aux_category"),
        F.col("aux_transaction_type").alias("flow_evidence_aux_type"),
        F.col("aux_excluded").alias("flow_evidence_aux_excluded"),
    )
    j = base.join(m, "transaction_key", "left")
    j = j.join(k, (F.col("aux_category_id") == F.col("_k_id")) & (F.col("_k_id") != "unclassified"), "left")
    applies = (
        F.col("_k_id").isNotNull()
        & (F.col("transaction_date") <= F.lit(reviewed_through))
        & F.col("classification_source").isin("source", "uncategorized")
    )
    replaced = {
        "category_id": F.when(applies, F.col("_k_id")).otherwise(F.col("category_id")),
        "canonical_category": F.when(applies, F.col("_k_name")).otherwise(F.col("canonical_category")),
        "parent_category": F.when(applies, F.col("_k_parent")).otherwise(F.col("parent_category")),
        "category_kind": F.when(applies, F.col("_k_kind")).otherwise(F.col("category_kind")),
        "classification_source": F.when(applies, F.lit("aux:reviewed")).otherwise(F.col("classification_source")),
    }
    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in base.columns]
    return j.select(
        *cols, "aux_key", "aux_category_id", "flow_evidence_aux_category", "flow_evidence_aux_type",
        "flow_evidence_aux_excluded",
    )


def with_spend_measures(rows: DataFrame) -> DataFrame:
    """spend_amount / income_amount / refund_amount from the label flags, plus calendar and vendor id."""
    a = F.col("amount")
    zero = F.lit(0).cast("decimal(18,2)")
    return rows.select(
        "*",
        F.when((a < 0) & ~F.col("is_transfer"), -a).otherwise(zero).alias("spend_amount"),
        F.when((a > 0) & ~F.col("is_transfer") & ~F.col("is_refund"), a).otherwise(zero).alias("income_amount"),
        F.when(F.col("is_refund"), a).otherwise(zero).alias("refund_amount"),
        vd.vendor_id("vendor_name").alias("vendor_id"),
        F.coalesce(
            F.col("inferred_vendor_name"),
            F.concat(
                F.lit(vd.UNRESOLVED_PREFIX),
                F.substring(F.sha2(F.coalesce("description", "full_description", "transaction_key"), 256), 1, 8),
            ),
        ).alias("observed_vendor_name"),
        F.year("transaction_date").alias("transaction_year"),
        F.quarter("transaction_date").alias("transaction_quarter"),
        F.when(a < 0, "outflow").when(a > 0, "inflow").otherwise("neutral").alias("cash_flow_direction"),
    )


def assign_flows(rows: DataFrame, cfg: FlowConfig) -> DataFrame:
    signed = rows if TEXT_SIGNS[0] in rows.columns else with_text_signs(rows, cfg)
    return add_flows(signed, cfg).drop(*TEXT_SIGNS)


def flow_overrides(override_log: DataFrame) -> DataFrame:
    """Latest manual flow override per key: type as written, fixed reason, full confidence."""
    o = cl.overrides_of_kind(override_log, "flow")
    return o.select(
        "transaction_key",
        F.col("value").alias("flow_type"),
        F.lit("manual_flow_override").alias("flow_reason"),
        F.lit(1.0).cast("double").alias("flow_confidence"),
    )


ACCOUNT_FIELDS = ["account_id", "account_name", "institution"]


def known_accounts(base: DataFrame) -> DataFrame:
    """The account of each last four digits that are seen with one account id only, by its latest row."""
    rows = base.select("transaction_date", *ACCOUNT_FIELDS, mask4("account_number_masked").alias("_m4"))
    known = rows.where(~is_blank("account_id") & (F.col("_m4") != ""))
    seen = known.groupBy("_m4", *ACCOUNT_FIELDS).agg(F.max("transaction_date").alias("transaction_date"))
    ident = seen.groupBy("_m4").agg(
        F.countDistinct("account_id").alias("_id_count"), F.max(F.struct("transaction_date", *ACCOUNT_FIELDS)).alias("_known")
    )
    return ident.where("_id_count = 1").select("_m4", "_known")


def with_backfilled_accounts(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Fill a blank account id, with name and institution, from the known account of its digits; add `backfilled`.

    Four digits have few values, so the known accounts are sent to the rows.
    """
    j = rows.withColumn("_m4", mask4("account_number_masked")).join(F.broadcast(known), "_m4", "left")
    fill = is_blank("account_id") & F.col("_known").isNotNull()
    filled = {c: F.when(fill, F.col("_known")[c]).otherwise(F.col(c)) for c in ACCOUNT_FIELDS}
    return j.select(*[filled[c].alias(c) if c in filled else c for c in rows.columns], fill.alias("backfilled"))


def account_backfill(base: DataFrame, known: DataFrame) -> DataFrame:
    """The account fields of each transaction after the blank ones are filled."""
    rows = base.select("transaction_key", *ACCOUNT_FIELDS, "account_number_masked")
    return with_backfilled_accounts(rows, known).drop("account_number_masked")


def finish_gold(flows: DataFrame, overrides: DataFrame, known: DataFrame) -> DataFrame:
    """Apply flow overrides and account backfill, then the flow measures."""
    o = overrides.select(
        "transaction_key", F.col("flow_type").alias("_o_type"), F.col("flow_reason").alias("_o_reason"),
        F.col("flow_confidence").alias("_o_conf"),
    )
    delivered = {f"feed_{c}": F.col(c) for c in ACCOUNT_FIELDS}
    j = with_backfilled_accounts(flows.withColumns(delivered).join(o, "transaction_key", "left"), known)
    renamed = {
        "flow_type": F.coalesce("_o_type", "flow_type"),
        "flow_reason": F.when(F.col("_o_type").isNotNull(), F.col("_o_reason")).otherwise(F.col("flow_reason")),
        "flow_confidence": F.when(F.col("_o_type").isNotNull(), F.col("_o_conf")).otherwise(F.col("flow_confidence")),
    }
    cols = [renamed[c].alias(c) if c in renamed else F.col(c) for c in flows.columns]
    return j.select(*cols, *delivered, "backfilled").select("*", *flow_measures())
