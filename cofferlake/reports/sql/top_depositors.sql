-- Each branch's ten largest depositors.
-- uses: book
SELECT branch_id,
       (rank() OVER (PARTITION BY branch_id ORDER BY held DESC, cust_id))::INT AS depositor_rank,
       cust_id, held::DECIMAL(32, 2) AS deposits_npr, branch_share
FROM (
    SELECT branch_id, cust_id, sum(balance_npr) AS held, held / sum(held) OVER (PARTITION BY branch_id) AS branch_share
    FROM book
    WHERE balance_npr > 0 AND product_group <> 'LOAN' AND NOT is_closed
    GROUP BY branch_id, cust_id
)
WHERE cust_id IS NOT NULL
QUALIFY depositor_rank <= 10
