-- Every row of every model, as the scheduled runs leave them.
-- uses: model_rows
-- with: stg_account=incremental_merge, stg_hist_transactional=incremental_append
FROM model_rows
