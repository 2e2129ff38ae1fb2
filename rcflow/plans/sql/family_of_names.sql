-- Family label of every distinct topic and site name.
SELECT wiki,
       CASE WHEN contains(wiki, 'mediawiki') THEN 'wikimedia'
            WHEN contains(wiki, 'wikidata') THEN 'wikidata'
            WHEN contains(wiki, 'wiktionary') THEN 'wiktionary'
            WHEN contains(wiki, 'commonswiki') THEN 'wikicommons'
            WHEN length(wiki) = 6 THEN 'wikipedia'
            ELSE 'wikiother' END AS modality
FROM (SELECT topic AS wiki FROM change_log UNION SELECT dbname FROM sites)
