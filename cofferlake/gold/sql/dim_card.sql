-- Cards with a masked number and their status.
-- uses: stg_card
SELECT card_number,
       format('{}-****-****-{}', card_number[:4], card_number[-4:]) AS masked_card_number,
       account_id, cust_id, card_type, card_expiry_date, is_expired,
       if(is_expired, 'EXPIRED', 'VALID') AS card_status
FROM stg_card
