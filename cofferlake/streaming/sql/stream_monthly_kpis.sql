-- The streamed monthly figures are those of a full build.
-- uses: monthly_flows
SELECT * FROM monthly_flows
