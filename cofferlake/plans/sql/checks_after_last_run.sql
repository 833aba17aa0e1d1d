-- All checks, with the incrementally loaded tables in place of the fully loaded ones.
-- uses: dq_suite
-- with: stg_account=incremental_merge, stg_hist_transactional=incremental_append
SELECT *, bool_and(failures = 0) OVER () AS run_passed FROM dq_suite
