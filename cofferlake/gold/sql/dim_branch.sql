-- Branches as Silver has them.
-- uses: stg_branch
SELECT * FROM stg_branch
