-- uses: enrich_failures
SELECT country, ticker, attr1, attr2, logged_on, false AS appended FROM faillist_history
UNION ALL
SELECT country, ticker, attr1, attr2, 20251115, true FROM enrich_failures
