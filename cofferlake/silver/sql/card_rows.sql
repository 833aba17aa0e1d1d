-- Every raw card record, cleaned, with its place among the records of its number and what is wrong with it.
-- uses: stg_account
SELECT card.*,
       holder.cust_id,
       row_number() OVER (
           PARTITION BY card_number
           ORDER BY card_expiry_date DESC, card.account_id, card_type, card_balance, closing_balance
       ) AS place,
       CASE WHEN holder.account_id IS NULL THEN 'UNKNOWN_ACCOUNT'
            WHEN (card_type IN ('DEBIT', 'CREDIT')) IS NOT TRUE THEN 'BAD_TYPE' END AS fault
FROM (
    SELECT nullif(trim(card_number, ' '), '') AS card_number,
           nullif(upper(trim(account_id, ' ')), '') AS account_id,
           ifnull(balance, 0) AS card_balance,
           upper(trim(card_type, ' ')) AS card_type,
           closing_balance, card_expiry_date
    FROM bank_card
) AS card
LEFT JOIN stg_account AS holder USING (account_id)
