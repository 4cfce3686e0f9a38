-- The trips that break no rule, as one batch.
-- uses: staged
SELECT *, 0 AS batch FROM staged WHERE len(broken) = 0
