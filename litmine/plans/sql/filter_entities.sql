SELECT term AS mention, label FROM entity_lexicon
WHERE label IN ('DISEASE', 'DESEASE') AND length(term) <= 30
