-- One row per importance entry of the current models.
SELECT asset_id, unnest(entries, recursive := true), generate_subscripts(entries, 1) = top AS is_top
FROM ${current_documents}
