"""Vendor identity and canonical categories.

Vendor: override > alias (of the cleaned name) > vendor rule > cleaned name >
an 'Unresolved Vendor' placeholder. Category id: a per-transaction override
keeps its label's id; otherwise the vendor's current map row decides; otherwise
the label's id through the alias table or the canonical name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_vendor, computed_once, description_text, norm_key, sha256_hex
from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.rules import RuleList, regex_found
from ledgerline.plans.classify import is_refund_label, is_transfer_label, overrides_of_kind

UNRESOLVED_PREFIX = "Unresolved Vendor "


def cleaned_vendors(feed: DataFrame) -> DataFrame:
    """Each distinct raw description with its cleaned vendor name."""
    d = feed.select("description").where(F.col("description").isNotNull()).distinct()
    return d.select("description", clean_vendor("description").alias("cleaned_vendor"))


def resolve_vendors(
    base: DataFrame, override_log: DataFrame, aliases: DataFrame, vendor_rules: DataFrame
) -> DataFrame:
    """Add inferred_vendor_name, vendor_name and vendor_inference_source to one-row-per-key rows."""
    override = overrides_of_kind(override_log, "vendor").select(
        "transaction_key", F.col("value").alias("_ov_vendor"), F.lit(True).alias("_ov_hit")
    )
    alias = aliases.where(F.col("enabled")).select(
        F.col("alias_key").alias("_alias_key"),
        F.col("alias_name").alias("_alias_name"),
        F.col("canonical_vendor_name").alias("_alias_vendor"),
    )
    rules = RuleList.read(vendor_rules.select("rule_id", "priority", "vendor_name", "description_regex", "enabled"), ["priority", "rule_id"])

    def found(text: Column) -> Column:
        rule = rules.first(lambda rule: regex_found(text, rule["description_regex"]))
        name = computed_once(clean_vendor(text), lambda name: F.struct(name.alias("name"), norm_key(name).alias("probe")))
        return F.struct(name.alias("cleaned"), rule.alias("rule"))

    rows = base.withColumn("_found", computed_once(description_text("description", "full_description"), found))
    j = (
        rows.select(
            *base.columns, F.col("_found.cleaned.name").alias("inferred_vendor_name"),
            F.col("_found.cleaned.probe").alias("_alias_probe"), F.col("_found.rule").alias("_rule"),
        )
        .join(override, "transaction_key", "left")
        .join(alias, F.col("_alias_probe") == F.col("_alias_key"), "left")
    )
    placeholder = F.concat(
        F.lit(UNRESOLVED_PREFIX),
        F.substring(sha256_hex(F.coalesce("description", "full_description", "transaction_key")), 1, 8),
    )
    vendor = F.coalesce("_ov_vendor", "_alias_vendor", rules.value("_rule", "vendor_name"), "inferred_vendor_name", placeholder)
    source = (
        F.when(F.col("_ov_vendor").isNotNull(), F.lit("override"))
        .when(F.col("_alias_vendor").isNotNull(), F.concat(F.lit("alias:"), F.col("_alias_name")))
        .when(F.col("_rule").isNotNull(), F.concat(F.lit("rule:"), rules.value("_rule", "rule_id")))
        .when(F.col("inferred_vendor_name").isNotNull(), F.lit("normalized_description"))
        .otherwise(F.lit("unresolved"))
    )
    return j.select(
        *base.columns,
        "inferred_vendor_name",
        vendor.alias("vendor_name"),
        source.alias("vendor_inference_source"),
    )


def transfer_refund_flags(rows: DataFrame) -> DataFrame:
    return rows.withColumn("is_transfer", is_transfer_label("category")).withColumn(
        "is_refund", is_refund_label("category", "amount")
    )


def _label_lookup(category_aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Canonical ids by normalised label (`_k`): active feed aliases with blank parent, else canonical names."""
    active = catalog.where(F.col("active")).select("category_id", norm_key("category_name").alias("_k"))
    feed_alias = (
        category_aliases.where(
            F.col("active") & (F.col("source_system") == "feed")
            & (F.coalesce(F.col("source_parent_category"), F.lit("")) == "")
        )
        .select(norm_key("source_category").alias("_k"), F.col("category_id").alias("_alias_id"))
        .distinct()
    )
    known = active.select(F.col("category_id").alias("_alias_id"), "category_id").distinct()
    via_alias = feed_alias.join(known, "_alias_id", "left").select("_k", "category_id")
    return via_alias.unionByName(active.join(feed_alias, "_k", "left_anti").select("_k", "category_id"))


def label_category_ids(labels: DataFrame, category_aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Canonical id per source label: active feed alias with blank parent, else canonical-name match.

    `labels` has one column `source_label` (distinct). A label hit by several aliases with
    different ids yields one row per id; an alias pointing at an inactive or absent id gives null.
    """
    lookup = F.broadcast(_label_lookup(category_aliases, catalog))
    lab = labels.withColumn("_k", norm_key("source_label"))
    return lab.join(lookup, "_k", "left").select("source_label", "category_id").distinct()


def current_vendor_map(vendor_category_map: DataFrame) -> DataFrame:
    """Current map row per vendor: the latest enabled row by created_at."""
    enabled = vendor_category_map.where(F.col("enabled")).select("vendor_name", "created_at", "category_id")
    return latest_per_key(enabled, ["vendor_name"], ["created_at", "category_id"]).select(
        "vendor_name", F.col("category_id").alias("map_category_id")
    )


def attach_catalog(rows: DataFrame, catalog: DataFrame, id_col: str = "category_id") -> DataFrame:
    """Canonical name, parent and kind of the active catalog row for the id, else nulls."""
    active = catalog.where(F.col("active")).select(
        F.col("category_id").alias("_cat_id"),
        F.col("category_name").alias("canonical_category"),
        "parent_category",
        "category_kind",
    )
    return rows.join(active, rows[id_col] == active["_cat_id"], "left").drop("_cat_id")


def map_categories(
    rows: DataFrame, vendor_category_map: DataFrame, category_aliases: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add category_id, canonical_category, parent_category, category_kind; update classification_source."""
    # The lookups are short lists kept by hand, so they go to the rows and not the rows to them.
    label_ids = _label_lookup(category_aliases, catalog).groupBy("_k").agg(F.min("category_id").alias("_string_id"))
    vmap = current_vendor_map(vendor_category_map)
    j = rows.withColumn("_k", norm_key("category")).join(F.broadcast(label_ids), "_k", "left").join(vmap, "vendor_name", "left")
    is_override = F.col("classification_source") == "override"
    category_id = F.when(is_override, F.col("_string_id")).otherwise(
        F.coalesce("map_category_id", "_string_id")
    )
    source = F.when(is_override, F.col("classification_source")).when(
        F.col("map_category_id").isNotNull(), F.lit("vendor_map")
    ).otherwise(F.col("classification_source"))
    out = j.select(
        *[c for c in rows.columns if c != "classification_source"],
        category_id.alias("category_id"),
        source.alias("classification_source"),
        F.col("map_category_id").isNotNull().alias("has_vendor_map"),
    )
    return attach_catalog(out, catalog)


def vendor_id(vendor_name) -> F.Column:
    c = F.col(vendor_name) if isinstance(vendor_name, str) else vendor_name
    return sha256_hex(F.lower(c))
