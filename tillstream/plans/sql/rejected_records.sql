-- The invalid records of all feeds, each with its reason.
-- uses: records_appraised
SELECT feed, seq, reason, payload FROM records_appraised WHERE reason IS NOT NULL
