-- Each model's raw rows by what became of them.
-- uses: judged_rows
SELECT model,
       count(place) AS raw_rows,
       count(place) FILTER (record_id IS NULL) AS keyless_rows,
       count(record_id) FILTER (place > 1) AS superseded_rows,
       count(record_id) FILTER (place = 1 AND reason IS NOT NULL) AS rejected_rows,
       count(record_id) FILTER (place = 1 AND reason IS NULL) AS kept_rows
FROM unnest(['stg_customer', 'stg_branch', 'stg_product', 'stg_account', 'stg_card', 'stg_hist_transactional'])
     AS models(model)
LEFT JOIN judged_rows USING (model)
GROUP BY model
