-- Every alias with the canonical category it points to.
SELECT a.source_system, a.source_parent_category, a.source_category, c.category_name AS canonical_category,
       c.parent_category AS canonical_parent, c.category_kind, a.active
FROM category_aliases a JOIN category_catalog c ON c.category_id = a.category_id
