WITH phrases AS (
  SELECT DISTINCT trim(lower(k)) AS phrase FROM (SELECT unnest(keywords) AS k FROM articles)
  WHERE trim(lower(k)) <> ''
)
SELECT phrase, array_to_string(list_filter(list_filter(regexp_split_to_array(phrase, '[\s\x{1C}-\x{1F}\x{85}\p{Z}]+'), lambda w: w <> ''),
                        lambda w, i: list_position(list_filter(regexp_split_to_array(phrase, '[\s\x{1C}-\x{1F}\x{85}\p{Z}]+'), lambda w: w <> ''), w) = i), ' ') AS deduped FROM phrases
