-- The values of the four Silver columns that have a list, and whether each is on it.
-- uses: stg_product, stg_account, stg_card, stg_hist_transactional
SELECT 'stg_product' AS model, 'schm_type' AS column_name, schm_type AS code,
       code IN ('SA', 'CA', 'FD', 'RD', 'LD') AS is_accepted
FROM stg_product
UNION ALL SELECT 'stg_account', 'acct_cls_flg', acct_cls_flg AS code, code IN ('Y', 'N') FROM stg_account
UNION ALL SELECT 'stg_card', 'card_type', card_type AS code, code IN ('DEBIT', 'CREDIT') FROM stg_card
UNION ALL SELECT 'stg_hist_transactional', 'tran_direction', tran_direction AS code, code IN ('CREDIT', 'DEBIT')
FROM stg_hist_transactional
