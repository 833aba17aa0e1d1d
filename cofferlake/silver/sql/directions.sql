-- The descriptions that put money into an account, and those that take it out.
SELECT 'CREDIT' AS direction,
       unnest(['Cash Deposit', 'Cheque Deposit', 'Fund Transfer - Inward', 'Remittance Credit',
               'Interest Credit', 'Salary Credit']) AS tran_particular
UNION ALL
SELECT 'DEBIT',
       unnest(['Cash Withdrawal', 'ATM Withdrawal', 'Cheque Withdrawal', 'Fund Transfer - Outward',
               'Mobile Banking Transfer', 'Standing Instruction Debit', 'Utility Bill Payment',
               'Loan EMI Payment', 'Service Charge Debit', 'POS Purchase'])
