"""Lookup-table administration: seed upserts and batch edits, one job per batch.

Parquet has no MERGE, so every upsert computes the whole next version of the
lookup table (they are small, curated tables) and the caller writes it as a new
version; a batch is validated completely before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import is_blank, norm_key
from ledgerline.operators.latest import latest_per_key


def upsert_by_id(target: DataFrame, seed: DataFrame, key: str, updated_at=None) -> DataFrame:
    """Upsert seed rows by id: matched ids take every seed field and are reactivated; new ids are inserted.

    Untouched target rows stay. `created_at` of matched rows is kept from the target.
    """
    cols = target.columns
    s = seed.select(*[c for c in cols if c in seed.columns]).withColumn("active", F.lit(True))
    kept_created = target.select(key, F.col("created_at").alias("_old_created"))
    s = s.join(kept_created, key, "left").withColumn(
        "created_at", F.coalesce("_old_created", F.lit(updated_at).cast("timestamp") if updated_at else F.col("created_at"))
    ).drop("_old_created")
    untouched = target.join(s.select(key), key, "left_anti")
    return untouched.unionByName(s, allowMissingColumns=True).select(*cols)


def alias_composite_key() -> F.Column:
    return F.concat_ws(
        "|", norm_key("source_system"), norm_key("source_parent_category"), norm_key("source_category")
    )


def upsert_category_aliases(target: DataFrame, seed: DataFrame) -> DataFrame:
    """Upsert aliases on the normalised (system, parent, label) key; seed rows become active."""
    cols = target.columns
    s = seed.withColumn("_k", alias_composite_key()).withColumn("active", F.lit(True))
    s = latest_per_key(s.select(*cols, "_k"), ["_k"], ["created_at"])
    t = target.withColumn("_k", alias_composite_key())
    untouched = t.join(s.select("_k"), "_k", "left_anti")
    return untouched.unionByName(s).drop("_k").select(*cols)


def seed_rules(target: DataFrame, seed: DataFrame, key: str, seed_note: str) -> DataFrame:
    """Insert new seed rules; update an existing rule only while it still carries `seed_note`.

    A rule someone edited (its notes no longer the seed note) is left alone.
    """
    cols = target.columns
    s = seed.select(*cols)
    t_note = target.select(key, F.col("notes").alias("_t_notes"), F.lit(True).alias("_stored"))
    s = s.join(t_note, key, "left")
    new_or_seeded = s.where(
        (F.col("_t_notes") == seed_note) | F.col("_stored").isNull()
    ).drop("_t_notes", "_stored")
    untouched = target.join(new_or_seeded.select(key), key, "left_anti")
    return untouched.unionByName(new_or_seeded).select(*cols)


def deactivate(target: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Set active = false on rows whose id is in `ids`."""
    flagged = ids.select(F.col(key).alias("_off")).distinct().withColumn("_hit", F.lit(True))
    j = target.join(flagged, target[key] == flagged["_off"], "left")
    return j.select(
        *[(F.when(F.col("_hit"), F.lit(False)).otherwise(F.col("active")).alias("active") if c == "active" else F.col(c))
          for c in target.columns]
    )


class BatchRejected(ValueError):
    """A batch line failed validation; nothing of the batch was applied."""


def alias_batch_problems(batch: DataFrame) -> DataFrame:
    """Lines with a blank alias or canonical name (any one rejects the whole batch)."""
    return batch.where(is_blank(F.trim("alias_name")) | is_blank(F.trim("canonical_vendor_name")))


def apply_alias_batch(aliases: DataFrame, batch: DataFrame, edited_at) -> DataFrame:
    """Next alias table after a batch of (line_order, alias_name, canonical_vendor_name) lines.

    key = lower-cased alias with characters outside a-z0-9 removed; per key the last line
    wins; matched keys take the line's names, are enabled and keep their other columns; new keys
    are inserted enabled. Callers check `alias_batch_problems` first and write nothing when it is
    not empty.
    """
    lines = batch.withColumn("alias_key", norm_key("alias_name"))
    last = latest_per_key(
        lines.select("alias_key", "line_order", "alias_name", "canonical_vendor_name"), ["alias_key"], ["line_order"]
    ).select("alias_key", "alias_name", "canonical_vendor_name", F.lit(True).alias("enabled"))
    stored = latest_per_key(aliases, ["alias_key"], ["created_at"]).drop("alias_name", "canonical_vendor_name", "enabled")
    edited = last.join(stored, "alias_key", "left").withColumn("created_at", F.coalesce("created_at", F.lit(edited_at).cast("timestamp")))
    return aliases.join(last.select("alias_key"), "alias_key", "left_anti").unionByName(edited)


def map_batch_rejects(batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every vendor-to-category line that would be refused, with its reason."""
    active = catalog.where(F.col("active")).select(F.col("category_id").alias("_ok_id"), F.lit(True).alias("_ok"))
    j = batch.join(active, batch["category_id"] == active["_ok_id"], "left")
    reason = F.when(is_blank(F.trim("vendor_name")), F.lit("blank_vendor")).when(
        F.col("_ok").isNull(), F.lit("unknown_category")
    )
    return j.select("line_no", "vendor_name", "category_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def apply_map_batch(vendor_category_map: DataFrame, batch: DataFrame, created_at) -> DataFrame:
    """Append validated map lines as enabled rows (the latest row per vendor is current)."""
    new = batch.select(
        "vendor_name", "category_id", F.lit(None).cast("string").alias("notes"), F.lit(True).alias("enabled"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )
    return vendor_category_map.unionByName(new, allowMissingColumns=True)


#: What a line of an edit batch can do.
EDIT_ACTIONS = ("replace_rule", "correct", "map_vendor")
EDIT_COLUMNS = "batch_id string, line_no long, action string, target string, field string, value string, pattern string, priority long"


def lookup_edit_problems(edits: DataFrame, rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every faulty line of edit batches with its problem: batch_id, line_no, problem.

    A rule is named by its id and must exist, and its pattern must be a regular expression: a
    broken one would stop every later classification. A correction needs a known field, and a
    vendor an active category.
    """
    known = rules.select(F.lit("replace_rule").alias("action"), F.col("rule_id").alias("_name")).distinct()
    active = catalog.where("active").select(F.lit("map_vendor").alias("action"), F.col("category_id").alias("_name")).distinct()
    named = F.when(F.col("action") == "replace_rule", F.col("target")).when(F.col("action") == "map_vendor", F.col("value"))
    lines = edits.withColumn("_name", named).join(known.unionByName(active).withColumn("_known", F.lit(True)), ["action", "_name"], "left")
    is_rule, is_vendor, is_fix = (F.col("action") == a for a in ("replace_rule", "map_vendor", "correct"))
    readable = F.expr("try_reflect('java.util.regex.Pattern', 'compile', pattern)").isNotNull()
    problem = (
        F.when(~F.coalesce(F.col("action").isin(*EDIT_ACTIONS), F.lit(False)), "unknown action")
        .when(is_blank(F.trim("target")), "blank target")
        .when(is_rule & F.col("_known").isNull(), "unknown rule")
        .when(is_rule & (is_blank("pattern") | ~readable), "unreadable pattern")
        .when(is_rule & is_blank(F.trim("value")), "blank category")
        .when(is_vendor & F.col("_known").isNull(), "unknown category")
        .when(is_fix & ~F.coalesce(F.col("field").isin("category", "vendor", "flow"), F.lit(False)), "unknown field")
        .when(is_fix & (F.col("value").isNull() | (F.col("field") != "category") & is_blank(F.trim("value"))), "blank value")
    )
    return lines.select("batch_id", "line_no", problem.alias("problem")).where("problem IS NOT NULL")


def edited_lookups(edits: DataFrame, rules: DataFrame, overrides: DataFrame, vendor_map: DataFrame, edited_at) -> dict[str, DataFrame]:
    """The lookup tables after checked edits: class_rules, override_log and vendor_category_map.

    Of several edits of one rule the last one stands, by batch and line. Rules keep the columns
    that an edit does not name. Corrections and vendor categories are added as new rows, of which
    readers take the latest.
    """
    at = F.lit(edited_at).cast("timestamp").alias("created_at")
    change = F.max(F.struct("batch_id", "line_no", "pattern", "priority", "value")).alias("_edit")
    changes = edits.where("action = 'replace_rule'").groupBy(F.col("target").alias("rule_id")).agg(change)
    new = {"description_regex": "_edit.pattern", "priority": "_edit.priority", "category": "_edit.value"}
    changed = rules.join(changes, "rule_id", "left").select(*[F.coalesce(new[c], c).alias(c) if c in new else F.col(c) for c in rules.columns])
    empty = F.lit(None).cast("string")
    fixes = edits.where("action = 'correct'").select(
        F.col("target").alias("transaction_key"), F.col("field").alias("override_type"), "value", empty.alias("subcategory"), empty.alias("notes"), at
    )
    mapped = edits.where("action = 'map_vendor'").select(
        F.col("target").alias("vendor_name"), F.col("value").alias("category_id"), empty.alias("notes"), F.lit(True).alias("enabled"), at
    )
    return {
        "class_rules": changed,
        "override_log": overrides.unionByName(fixes, allowMissingColumns=True),
        "vendor_category_map": vendor_map.unionByName(mapped, allowMissingColumns=True),
    }
