-- The province dictionary as one name per code.
-- uses: dictionary_entries
SELECT code, name FROM dictionary_entries WHERE edition = 0
