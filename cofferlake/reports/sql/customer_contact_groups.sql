-- Each customer with the least, and the number, of all whom a chain of shared contacts leads to.
-- uses: stg_customer
WITH RECURSIVE contacts AS (
    SELECT cust_id, phone_number AS contact FROM stg_customer WHERE is_valid_phone
    UNION ALL SELECT cust_id, email FROM stg_customer WHERE is_valid_email
), related(cust_id, other) AS (
    SELECT cust_id, cust_id FROM stg_customer
    UNION
    SELECT related.cust_id, theirs.cust_id
    FROM related JOIN contacts AS ours ON ours.cust_id = other JOIN contacts AS theirs USING (contact)
)
SELECT cust_id, min(other) AS group_id, count(*) AS group_size FROM related GROUP BY cust_id
