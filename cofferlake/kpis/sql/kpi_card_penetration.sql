-- The share of open accounts with a card.
-- uses: ratio_kpis
SELECT * FROM ratio_kpis WHERE kpi_code = 'CARD_PENETRATION'
