-- Distinct records per hour and family of the topic name.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log)
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour,
       CASE WHEN contains(topic, 'mediawiki') THEN 'wikimedia'
            WHEN contains(topic, 'wikidata') THEN 'wikidata'
            WHEN contains(topic, 'wiktionary') THEN 'wiktionary'
            WHEN contains(topic, 'commonswiki') THEN 'wikicommons'
            WHEN length(topic) = 6 THEN 'wikipedia'
            ELSE 'wikiother' END AS family,
       count(*) AS records
FROM r GROUP BY 1, 2
