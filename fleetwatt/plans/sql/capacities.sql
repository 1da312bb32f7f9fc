-- The usable capacities of the plant register.
SELECT * FROM assets WHERE isfinite(capacity_mw) AND capacity_mw > 0
