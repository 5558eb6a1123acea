-- The keyed store after publishing the province dictionary and then its update.
-- uses: dictionary_entries
SELECT 'dict:city' AS store_key, code AS field, arg_max(name, edition) AS value
FROM dictionary_entries
GROUP BY code
