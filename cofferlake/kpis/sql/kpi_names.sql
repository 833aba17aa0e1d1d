-- The code and the name of each KPI.
SELECT *
FROM (
    VALUES ('CASA_RATIO', 'CASA Ratio'),
           ('TOTAL_DEPOSITS', 'Total Deposits'),
           ('LOAN_PORTFOLIO', 'Loan Portfolio'),
           ('LOAN_TO_DEPOSIT_RATIO', 'Loan to Deposit Ratio'),
           ('ACTIVE_ACCOUNTS', 'Active Accounts'),
           ('AVG_DEPOSIT_BALANCE', 'Average Deposit Balance'),
           ('ACCOUNT_CLOSURE_RATE', 'Account Closure Rate'),
           ('ACCOUNTS_PER_CUSTOMER', 'Accounts per Customer'),
           ('CARD_PENETRATION', 'Card Penetration'),
           ('TXN_COUNT', 'Transaction Count'),
           ('TXN_VALUE', 'Transaction Value'),
           ('NET_CASH_FLOW', 'Net Cash Flow')
) AS names(kpi_code, kpi_name)
